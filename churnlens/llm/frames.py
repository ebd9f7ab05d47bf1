"""Small helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.session import ensure_checkpoint_dir

# Words are runs of characters other than these six ASCII white-space characters.
SPACES = " \t\n\x0b\f\r"
SPACE_CLASS = r"[\x20\x09-\x0D]"

BROADCAST_ROWS = 20_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame) -> DataFrame:
    """``df`` written once to the cluster's shared checkpoint folder and read from there."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Ask for a broadcast only when ``df`` (already saved) has at most ``rows`` rows.

    A larger table is returned as it is and takes part in an ordinary shuffled join.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def join_lookup(rows: DataFrame, table: DataFrame, on: list[str], spread: str, how: str = "inner",
                limit: int = BROADCAST_ROWS, copies: int = 16) -> DataFrame:
    """``rows`` with the columns of ``table`` (already saved, one row per key).

    Up to ``limit`` rows the table is broadcast.  A larger one is copied ``copies`` times and each
    row meets one copy, chosen by a hash of its column ``spread``, so that the rows of a frequent
    key are dealt to several tasks.
    """
    if table.limit(limit + 1).count() <= limit:
        return rows.join(F.broadcast(table), on, how)
    copied = table.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    return rows.withColumn("_copy", F.pmod(F.hash(spread), F.lit(copies))).join(copied, [*on, "_copy"], how).drop("_copy")


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))
