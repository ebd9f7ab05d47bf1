"""Ranking helpers that stay distributed.

A window with an ``ORDER BY`` but no ``PARTITION BY`` runs in a single task.  Global row
positions are instead computed in three steps: range-partition the rows on the sort key
(Spark samples the boundaries), checkpoint that layout to shared storage so every later use
sees the same partitions even if an executor is lost and work is recomputed, then number
rows inside each partition and add the row counts of all earlier partitions.  Only one
count per partition reaches the driver, a list bounded by the partition count.

Medians and other quantiles need no order at all: they are found by counting values in ever
narrower intervals.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from churnlens.operators.frames import unpivot_columns
from churnlens.session import ensure_checkpoint_dir


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their position 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k merged on one task, so only
    ``k`` rows per partition move; numbering those ``k`` rows is then trivial.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def _range_layout(df: DataFrame, order: list[Column]) -> DataFrame:
    """Rows range-partitioned on ``order`` with their partition number, checkpointed."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return (
        df.repartitionByRange(ranges, *order)
        .withColumn("_range", F.spark_partition_id())
        .checkpoint(eager=True)
    )


def global_position(df: DataFrame, order: list[Column], position_col: str = "position") -> DataFrame:
    """Add the 1-based position of each row in ``order`` over the whole DataFrame.

    Rows equal in every sort column are interchangeable and get consecutive positions in
    an unspecified order.
    """
    spark = df.sparkSession
    laid_out = _range_layout(df, order)
    sizes = laid_out.groupBy("_range").agg(F.count(F.lit(1)).alias("_size")).collect()
    offsets, running = [], 0
    for row in sorted(sizes, key=lambda r: r["_range"]):
        offsets.append((row["_range"], running))
        running += row["_size"]
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "_range int, _offset long")
    within = Window.partitionBy("_range").orderBy(*order)
    return (
        laid_out.join(F.broadcast(offset_df), "_range")
        .withColumn(position_col, F.col("_offset") + F.row_number().over(within))
        .drop("_range", "_offset")
    )


def running_total(df: DataFrame, order: list[Column], weight: str, out_col: str = "before") -> DataFrame:
    """Add the sum of ``weight`` over all rows strictly before each row in ``order``.

    Same layout as :func:`global_position`: range partitions checkpointed to shared
    storage, a running sum inside each partition and broadcast per-partition offsets.
    Rows must be distinct in the sort columns for "strictly before" to be well defined.
    """
    spark = df.sparkSession
    laid_out = _range_layout(df, order)
    sizes = laid_out.groupBy("_range").agg(F.sum(weight).alias("_size")).collect()
    offsets, running = [], 0
    for row in sorted(sizes, key=lambda r: r["_range"]):
        offsets.append((row["_range"], float(running)))
        running += row["_size"] or 0
    offset_df = spark.createDataFrame(offsets or [(0, 0.0)], "_range int, _offset double")
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        laid_out.join(F.broadcast(offset_df), "_range")
        .withColumn(out_col, F.col("_offset") + F.coalesce(F.sum(weight).over(within), F.lit(0)))
        .drop("_range", "_offset")
    )


BUCKETS = 4_096


def pick_ranks(counts: DataFrame, keys: list[str], wanted: dict[tuple, tuple[float, float, set[int]]]) -> dict[tuple, dict[int, float]]:
    """The values at the ``wanted`` ranks (from 0) of each group, found without sorting.

    ``wanted`` gives each group's smallest and largest value and its ranks.  Every pass counts the
    values of each open interval in equal buckets and goes on with the buckets that hold a wanted
    rank, from their smallest to their largest value, until those are equal.  One row per wanted
    rank leaves a pass.
    """
    spark = counts.sparkSession
    found: dict[tuple, dict[int, float]] = {group: {} for group in wanted}
    open_ = [(group, low, high, 0, sorted(ranks)) for group, (low, high, ranks) in wanted.items()]
    fields = ", ".join(f"{k} {counts.schema[k].dataType.simpleString()}" for k in keys)
    while True:
        for group, low, _, _, ranks in (i for i in open_ if i[1] == i[2]):
            found[group] |= dict.fromkeys(ranks, low)
        open_ = [i for i in open_ if i[1] != i[2]]
        if not open_:
            return found
        intervals = spark.createDataFrame([(*group, *rest) for group, *rest in open_], f"{fields}, _low double, _high double, _below long, _ranks array<long>")
        share = (F.col("_v") - F.col("_low")) / (F.col("_high") - F.col("_low"))
        bucket = F.when(F.col("_v") == F.col("_low"), -1).when(F.col("_v") == F.col("_high"), BUCKETS).otherwise(F.floor(share * BUCKETS))
        order = Window.partitionBy(*keys, "_low").orderBy("_bucket")
        hits = (counts.join(F.broadcast(intervals), keys).where("_v BETWEEN _low AND _high").withColumn("_bucket", bucket)
                .groupBy(*keys, "_low", "_below", "_ranks", "_bucket").agg(F.sum("_n").alias("_n"), F.min("_v").alias("_first"), F.max("_v").alias("_last"))
                .withColumn("_before", F.col("_below") + F.sum("_n").over(order) - F.col("_n"))
                .withColumn("_ranks", F.expr("filter(_ranks, r -> r >= _before AND r < _before + _n)")).where("size(_ranks) > 0"))
        open_ = [(tuple(r[k] for k in keys), r["_first"], r["_last"], r["_before"], r["_ranks"]) for r in hits.collect()]


def distribution(counted: DataFrame, keys: list[str], value: str, weight: str, shares: list[float],
                 expected: Iterable[tuple] = ()) -> DataFrame:
    """One row per combination of ``keys``: ``count``, ``mean``, sample ``std``, ``min``, ``max``, ``quantiles``.

    ``counted`` says how often (``weight``) each non-null ``value`` occurs, one row per value.  It is
    kept in memory or on local disk during the search and computed again where an executor is lost.
    Quantiles are exact and interpolate linearly between neighbouring values.  Rows with a null key
    are left out; ``std`` is null for a single value.  Combinations in ``expected`` always have a
    row, with a count of 0 where they have no values.  Groups are those of a report: one row of
    each is held by the driver.
    """
    named = counted.dropna(subset=keys).select(*keys, F.col(value).cast("double").alias("_v"), F.col(weight).cast("long").alias("_n"))
    counts = named.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        totals = counts.groupBy(*keys).agg(F.sum("_n").alias("_total"), (F.sum(F.col("_v") * F.col("_n")) / F.sum("_n")).alias("_mean"),
                                           F.min("_v").alias("_min"), F.max("_v").alias("_max")).collect()
        rows = {tuple(r[k] for k in keys): r for r in totals}
        fields = ", ".join(f"{k} {counts.schema[k].dataType.simpleString()}" for k in keys)
        means = counts.sparkSession.createDataFrame([(*group, r["_mean"]) for group, r in rows.items()], f"{fields}, _mean double")
        apart = F.col("_v") - F.col("_mean")
        squares = {tuple(r[k] for k in keys): r["_squares"] for r in counts.join(F.broadcast(means), keys)
                   .groupBy(*keys).agg(F.sum(F.col("_n") * apart * apart).alias("_squares")).collect()} if rows else {}
        places = {group: [share * (r["_total"] - 1) for share in shares] for group, r in rows.items()}
        values = pick_ranks(counts, keys, {group: (r["_min"], r["_max"], {f(p) for p in places[group] for f in (math.floor, math.ceil)}) for group, r in rows.items()})
    finally:
        counts.unpersist()
    out = [(*group, 0, None, None, None, None, [None] * len(shares)) for group in expected if tuple(group) not in rows]
    for group, r in rows.items():
        std = math.sqrt(squares[group] / (r["_total"] - 1)) if r["_total"] > 1 else None
        between = lambda p: values[group][math.floor(p)] * (1 - p % 1) + values[group][math.ceil(p)] * (p % 1)
        out.append((*group, r["_total"], r["_mean"], std, r["_min"], r["_max"], [between(p) for p in places[group]]))
    return counted.sparkSession.createDataFrame(out, f"{fields}, count long, mean double, std double, min double, max double, quantiles array<double>")


def value_counts(values: DataFrame, keys: list[str], value: str) -> DataFrame:
    """How often (``weight``) each non-null ``value`` occurs with each combination of ``keys``."""
    return values.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("weight"))


def medians(values: DataFrame, key: str, value: str) -> DataFrame:
    """``(key, median)``: the exact median of the non-null ``value`` of each ``key``."""
    found = distribution(value_counts(values, [key], value), [key], value, "weight", [0.5])
    return found.select(key, F.col("quantiles")[0].alias("median"))


def column_medians(df: DataFrame, columns: dict[str, str], keys: list[str] | None = None) -> DataFrame:
    """One row per combination of ``keys`` (one in all without any) with the exact median of each
    of ``columns``, which maps names of the result to columns of ``df``."""
    keys = keys or []
    long = unpivot_columns(df, list(columns.values()), keep=keys, value_type="double")
    found = distribution(value_counts(long, [*keys, "column_name"], "value"), [*keys, "column_name"], "value", "weight", [0.5])
    return found.groupBy(*keys).agg(*[
        F.max(F.when(F.col("column_name") == c, F.col("quantiles")[0])).alias(name) for name, c in columns.items()])
