"""Small DataFrame building blocks shared by the operators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Union by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def side_by_side(*frames: DataFrame) -> DataFrame:
    """Columns of several single-row DataFrames as one row (an equi-join on a constant)."""
    keyed = [f.withColumn("_one", F.lit(1)) for f in frames]
    return reduce(lambda a, b: a.join(b, "_one"), keyed).drop("_one")


def distinct_counts(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """One row with the number of distinct non-null values of each of ``columns`` (name in the result to column).

    Each column is counted by itself, and a scan reads only that column.  Several distinct counts
    in one aggregation would copy every row once for each of them.
    """
    return side_by_side(*[df.agg(F.count_distinct(c).alias(name)) for name, c in columns.items()])


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a single-row DataFrame to every row of ``df``.

    The single row is broadcast; its size does not grow with the data.
    """
    return (
        df.withColumn("_one", F.lit(1))
        .join(F.broadcast(one_row.withColumn("_one", F.lit(1))), "_one")
        .drop("_one")
    )


def unpivot_columns(df: DataFrame, cols: list[str], keep: list[str] | None = None,
                    value_type: str = "string") -> DataFrame:
    """Long form ``(*keep, column_name, value)`` of the given columns."""
    keep = keep or []
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast(value_type).alias("value")) for c in cols
    ])
    return df.select(*keep, F.inline(pairs))
