"""Decide which cleaned rows can be trusted: keys that hold, parents that exist, times in order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.schemas import FOREIGN_KEYS, PRIMARY_KEYS

PARENTS = {child: (column, parent) for child, column, parent in FOREIGN_KEYS}
NOT_UNIQUE = ("feature_usage",)  # event ids are reused, so they identify nothing
PERIODS = {"subscriptions": ("start_date", "end_date"), "support_tickets": ("submitted_at", "closed_at")}
COPIES_PER_BLOCK = 100_000


def judge_rows(df: DataFrame, table: str, parent_keys: DataFrame | None = None) -> DataFrame:
    """Distinct rows of ``df`` with ``outcome`` and ``copies``, the number of equal rows.

    The outcome is the first that applies of ``missing_key``, ``conflicting_key`` (different rows
    share the key), ``orphan``, ``ends_before_start`` and ``accepted``.  It holds for one copy, or
    for all where the key is missing; the other copies are duplicates (see :func:`split_copies`).
    ``parent_keys`` holds the key of every accepted parent row, once.

    Few rows have a copy, so counting before the shuffle would keep nearly all rows of a task in
    memory.  They are dealt by value first.
    """
    rows = df.repartition(*df.columns).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    outcome = F.lit(None).cast("string")
    key = PRIMARY_KEYS[table]
    if table not in NOT_UNIQUE:
        shared = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
        rows = rows.join(shared.withColumnRenamed(key, "_key"), F.col(key) == F.col("_key"), "left")
        outcome = F.when(F.col(key).isNull(), "missing_key").when(F.col("_key").isNotNull(), "conflicting_key")
    if table in PARENTS:
        column, parent = PARENTS[table]
        known = parent_keys.select(F.col(PRIMARY_KEYS[parent]).alias("_parent"))
        rows = rows.join(known, F.col(column) == F.col("_parent"), "left")
        outcome = F.coalesce(outcome, F.when(F.col("_parent").isNull(), "orphan"))
    if table in PERIODS:
        start, end = PERIODS[table]
        outcome = F.coalesce(outcome, F.when(F.col(end) < F.col(start), "ends_before_start"))
    return rows.select(*df.columns, "copies", F.coalesce(outcome, F.lit("accepted")).alias("outcome"))


def split_copies(judged: DataFrame) -> DataFrame:
    """The judged rows with surplus copies as ``duplicate_row``, still with their number."""
    whole = F.col("outcome") == "missing_key"
    parts = F.array(
        F.struct(F.col("outcome"), F.when(whole, F.col("copies")).otherwise(1).alias("copies")),
        F.struct(F.lit("duplicate_row").alias("outcome"), F.when(whole, 0).otherwise(F.col("copies") - 1).alias("copies")))
    return judged.select(*[c for c in judged.columns if c not in ("outcome", "copies")], F.inline(parts)).where("copies > 0")


def repeat_copies(rows: DataFrame) -> DataFrame:
    """Each row as often as ``copies`` says, in blocks so that no array grows with the repeats."""
    blocks = rows.withColumn("_block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.expr(f"(copies - 1) DIV {COPIES_PER_BLOCK}"))))
    left = F.least(F.lit(COPIES_PER_BLOCK), F.col("copies") - F.col("_block") * COPIES_PER_BLOCK).cast("int")
    return blocks.withColumn("_copy", F.explode(F.sequence(F.lit(1), left))).drop("_block", "_copy", "copies")
