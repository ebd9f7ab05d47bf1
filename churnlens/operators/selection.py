"""Choosing model inputs: which columns are candidates, and which survive pruning.

Candidate roles come from the schema; the data-dependent steps (distinct counts and
pairwise correlations) are single aggregates over a long form, and only column names
travel back to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.operators.analytics import correlation_matrix
from churnlens.operators.features import CHURN_HISTORY_FEATURES
from churnlens.operators.frames import unpivot_columns

ACCOUNT_EXCLUDED = (
    "account_id", "account_name", "signup_date", "churn_flag", "churn_flag_num", "target_churn",
    "usage_breadth_segment", "usage_intensity_segment", "support_burden_segment", "revenue_segment",
)
SUBSCRIPTION_EXCLUDED = (
    "subscription_id", "account_id", "start_date", "end_date", "signup_date", "churn_flag",
    "churn_flag_num", "target_churn_subscription",
)
LEAKAGE_COLUMNS = (
    "churn_subscription_count", "churn_rate", "churn_event_count", "total_refund_amount_usd",
    "reactivation_related_churn_count", "preceding_upgrade_churn_count",
    "preceding_downgrade_churn_count", *CHURN_HISTORY_FEATURES,
)


def column_roles(schema: T.StructType, excluded: tuple[str, ...]) -> list[tuple[str, str]]:
    """(column, role) in schema order: 'excluded', 'categorical' (text) or 'numeric'.

    Numeric candidates are numbers and booleans (read as 0/1); dates are excluded.
    """
    out = []
    for f in schema.fields:
        if f.name in excluded or isinstance(f.dataType, (T.DateType, T.TimestampType, T.TimestampNTZType)):
            out.append((f.name, "excluded"))
        elif isinstance(f.dataType, T.StringType):
            out.append((f.name, "categorical"))
        else:
            out.append((f.name, "numeric"))
    return out


def numeric_candidates(schema: T.StructType, excluded: tuple[str, ...]) -> list[str]:
    return [c for c, role in column_roles(schema, excluded) if role == "numeric"]


def as_numeric(df: DataFrame, cols: list[str]) -> DataFrame:
    """The given columns as doubles (booleans become 0/1), other columns untouched."""
    return df.withColumns({c: F.col(c).cast("int").cast("double") if isinstance(df.schema[c].dataType, T.BooleanType)
                           else F.col(c).cast("double") for c in cols})


def modeling_frame_profile(frame: DataFrame, excluded: tuple[str, ...] = ACCOUNT_EXCLUDED) -> DataFrame:
    """Role, numeric position and null count of every column of a modelling frame."""
    roles = column_roles(frame.schema, excluded)
    missing = frame.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c, _ in roles])
    long = unpivot_columns(missing, [c for c, _ in roles], value_type="bigint")
    positions, k = [], 0
    for c, role in roles:
        if role == "numeric":
            k += 1
            positions.append((c, role, k))
        else:
            positions.append((c, role, None))
    spark: SparkSession = frame.sparkSession
    meta = spark.createDataFrame(positions, "column_name string, role string, position int")
    return meta.join(long.withColumnRenamed("value", "missing"), "column_name").orderBy(
        F.asc_nulls_last("position"), "column_name"
    )


def distinct_counts(df: DataFrame, cols: list[str]) -> dict[str, int]:
    """Distinct values of each column, a null counting as one value."""
    long = unpivot_columns(df, cols, value_type="double")
    counted = long.groupBy("column_name").agg(
        (F.count_distinct("value") + F.max(F.when(F.col("value").isNull(), 1).otherwise(0))).alias("d")
    ).collect()
    return {r["column_name"]: r["d"] for r in counted}


def correlated_later(df: DataFrame, cols: list[str], threshold: float = 0.90) -> set[str]:
    """Columns that some earlier column (in ``cols`` order) correlates with above ``threshold``.

    Pairs use the rows where both values are present.  An earlier column counts even if it
    is itself flagged, so the result depends on the order of ``cols``.
    """
    if len(cols) < 2:
        return set()
    order = {c: i for i, c in enumerate(cols)}
    pos = df.sparkSession.createDataFrame(list(order.items()), "c string, i int")
    corr = correlation_matrix(df, cols)
    strong = corr.where(F.abs(F.col("correlation")) > threshold)
    strong = (
        strong.join(F.broadcast(pos.withColumnRenamed("c", "x").withColumnRenamed("i", "ix")), "x")
        .join(F.broadcast(pos.withColumnRenamed("c", "y").withColumnRenamed("i", "iy")), "y")
        .where(F.col("ix") < F.col("iy"))
    )
    return {r["y"] for r in strong.select("y").distinct().collect()}


def select_features(frame: DataFrame, candidates: list[str], leakage: tuple[str, ...] = LEAKAGE_COLUMNS,
                    max_distinct: int = 2, threshold: float = 0.90) -> list[tuple[str, int, str]]:
    """(column, position, status) for each candidate: 'leakage', 'near_constant',
    'correlated' or 'kept', the status naming the first stage that removes it."""
    stage1 = [c for c in candidates if c not in leakage]
    numeric = as_numeric(frame, stage1)
    counts = distinct_counts(numeric, stage1)
    stage2 = [c for c in stage1 if counts[c] > max_distinct]
    correlated = correlated_later(numeric, stage2, threshold)
    out = []
    for i, c in enumerate(candidates, start=1):
        if c in leakage:
            status = "leakage"
        elif c not in stage2:
            status = "near_constant"
        elif c in correlated:
            status = "correlated"
        else:
            status = "kept"
        out.append((c, i, status))
    return out


def leakage_free(candidates: list[str]) -> list[str]:
    return [c for c in candidates if c not in LEAKAGE_COLUMNS]

