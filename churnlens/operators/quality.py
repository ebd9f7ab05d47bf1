"""Data-quality audits.  Each audit returns a DataFrame report; none removes rows.

Audits over several columns unpivot them into (column, value) rows and aggregate once, so a
table is scanned once per audit however many columns it has.  Key checks count per key
first and join the small per-key counts, so a hot key is combined map-side instead of being
shuffled row by row.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from churnlens.functions.parse import col_sql, is_missing_sql
from churnlens.schemas import FOREIGN_KEYS, PRIMARY_KEYS, RAW_COLUMNS, kind_of
from churnlens.operators.frames import side_by_side, unpivot_columns
from churnlens.operators.frames import union_all as _union
from churnlens.operators.ranking import distribution, value_counts
from churnlens.operators.typing import lenient_column_sql

# ------------------------------------------------------------------ missing values, repeats


def missing_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Null count and share per column with at least one null, largest first."""
    frames = []
    for name, df in tables.items():
        agg = df.agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns],
        )
        long = unpivot_columns(agg, df.columns, keep=["_rows"], value_type="bigint")
        frames.append(long.select(
            F.lit(name).alias("table_name"), "column_name",
            F.col("value").alias("missing_count"),
            (F.lit(100.0) * F.col("value") / F.col("_rows")).alias("missing_pct"),
        ))
    return _union(frames).where(F.col("missing_count") > 0).orderBy(
        F.desc("missing_count"), "table_name", "column_name"
    )


def duplicate_row_counts(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct rows and surplus copies of whole rows per raw table.

    Only a 128-bit digest of each row is shuffled, so its texts never leave their task.  Each value
    comes after its length, so different rows never give the same text to digest.
    """
    frames = []
    for name, df in raw_tables.items():
        text = [F.col(c).cast("string") for c in df.columns]
        whole = F.concat_ws(",", *[F.coalesce(F.concat(F.length(c), F.lit(":"), c), F.lit("null")) for c in text])
        copies = df.groupBy(F.unhex(F.substring(F.sha2(whole, 256), 1, 32)).alias("_digest")).agg(F.count(F.lit(1)).alias("_n"))
        frames.append(copies.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("row_count"), F.count(F.lit(1)).alias("distinct_rows")).select(
            F.lit(name).alias("table_name"), "row_count", "distinct_rows", (F.col("row_count") - F.col("distinct_rows")).alias("duplicate_rows")))
    return _union(frames)


# ----------------------------------------------------------------------------- keys


def _key_counts(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("n"))


def key_profile(typed: dict[str, DataFrame]) -> DataFrame:
    """Missing, distinct and surplus primary keys per table, and whether rows = keys."""
    frames = []
    for name, df in typed.items():
        key = PRIMARY_KEYS[name]
        counts = _key_counts(df, key)
        frames.append(counts.agg(
            F.lit(name).alias("table_name"),
            F.lit(key).alias("key_column"),
            F.coalesce(F.sum("n"), F.lit(0).cast("bigint")).alias("row_count"),
            F.coalesce(F.sum(F.when(F.col("key_value").isNull(), F.col("n"))), F.lit(0).cast("bigint")).alias("null_keys"),
            F.count("key_value").alias("distinct_keys"),
        ))
    out = _union(frames).withColumn(
        "surplus_keys", F.col("row_count") - F.col("null_keys") - F.col("distinct_keys")
    )
    return out.withColumn("grain_ok", (F.col("null_keys") == 0) & (F.col("surplus_keys") == 0))


def duplicate_keys(typed: dict[str, DataFrame]) -> DataFrame:
    """Primary-key values carried by two or more rows, with their row count."""
    frames = []
    for name, df in typed.items():
        counts = _key_counts(df, PRIMARY_KEYS[name])
        frames.append(counts.where(F.col("key_value").isNotNull() & (F.col("n") > 1)).select(
            F.lit(name).alias("table_name"), "key_value", F.col("n").alias("duplicate_count")
        ))
    return _union(frames)


def orphan_counts(typed: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose foreign key is null or matches no parent key, per relation."""
    frames = []
    for child, fk, parent in FOREIGN_KEYS:
        per_key = _key_counts(typed[child], fk)
        parents = (
            typed[parent].select(F.col(PRIMARY_KEYS[parent]).alias("key_value"))
            .where(F.col("key_value").isNotNull()).distinct()
            .withColumn("_has_parent", F.lit(True))
        )
        joined = per_key.join(parents, "key_value", "left")
        frames.append(joined.agg(
            F.lit(child).alias("child_table"), F.lit(fk).alias("foreign_key"),
            F.lit(parent).alias("parent_table"),
            F.coalesce(F.sum("n"), F.lit(0).cast("bigint")).alias("child_rows"),
            F.coalesce(F.sum(F.when(F.col("_has_parent").isNull(), F.col("n"))), F.lit(0).cast("bigint")).alias("orphan_rows"),
        ))
    return _union(frames)


# ------------------------------------------------------------------- parsing and time


def temporal_violations(clean: dict[str, DataFrame]) -> DataFrame:
    """Subscriptions ending before they start and tickets closed before submission."""
    subs = clean["subscriptions"].where(F.col("start_date") > F.col("end_date")).select(
        F.lit("subscriptions").alias("table_name"),
        F.col("subscription_id").alias("record_id"),
        F.col("start_date").cast("timestamp_ntz").alias("start_value"),
        F.col("end_date").cast("timestamp_ntz").alias("end_value"),
    )
    tickets = clean["support_tickets"].where(F.col("submitted_at") > F.col("closed_at")).select(
        F.lit("support_tickets").alias("table_name"),
        F.col("ticket_id").alias("record_id"),
        F.col("submitted_at").alias("start_value"),
        F.col("closed_at").alias("end_value"),
    )
    return subs.unionByName(tickets)


def unparsed_values(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Raw values, not missing, that lenient cleaning turns into null, with row counts.

    One projection of each raw scan flags every typed cell that failed to parse; the
    flagged (column, raw value) cells are then exploded and counted per distinct value with
    map-side combining.  Parsing stays in the projection, so the generator only handles
    plain columns.
    """
    frames = []
    for name, df in raw_tables.items():
        typed_cols = [c for c in RAW_COLUMNS[name] if kind_of(name, c) != "text"]
        flags = df.selectExpr(*[
            f"CASE WHEN NOT {is_missing_sql(col_sql(c))} AND {lenient_column_sql(name, c)} IS NULL "
            f"THEN {col_sql(c)} END AS `_bad_{c}`"
            for c in typed_cols
        ])
        cells = F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"_bad_{c}").alias("raw_value")) for c in typed_cols
        ])
        failed = flags.select(F.inline(cells)).where(F.col("raw_value").isNotNull())
        frames.append(
            failed.groupBy("column_name", "raw_value")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name).alias("table_name"), "column_name", "raw_value", "row_count")
        )
    return _union(frames)


# ------------------------------------------------------------------- domains and stats

CATEGORICAL_COLUMNS = {
    "accounts": ("industry", "country", "referral_source", "plan_tier"),
    "subscriptions": ("plan_tier", "billing_frequency"),
    "support_tickets": ("priority",),
    "churn_events": ("reason_code",),
}
FLAG_COLUMNS = {
    t: tuple(c for c in RAW_COLUMNS[t] if kind_of(t, c) == "flag") for t in RAW_COLUMNS
}


def value_domains(clean: dict[str, DataFrame], top: int = 10) -> DataFrame:
    """Ten commonest values of each categorical and every value of each flag column."""
    frames = []
    for name, df in clean.items():
        cats = list(CATEGORICAL_COLUMNS.get(name, ()))
        flags = list(FLAG_COLUMNS.get(name, ()))
        if not cats and not flags:
            continue
        long = unpivot_columns(df, cats + flags)
        counts = long.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
            F.count(F.lit(1)).alias("row_count")
        )
        frames.append(counts.select(F.lit(name).alias("table_name"), "*"))
    counted = _union(frames)
    # One window partition per column, holding that column's distinct values only.
    w = Window.partitionBy("table_name", "column_name").orderBy(F.desc("row_count"), "value")
    ranked = counted.withColumn("rank", F.row_number().over(w))
    flag_pairs = [(t, c) for t, cs in FLAG_COLUMNS.items() for c in cs]
    is_flag = reduce(lambda a, b: a | b, [
        (F.col("table_name") == t) & (F.col("column_name") == c) for t, c in flag_pairs
    ])
    return ranked.where(is_flag | (F.col("rank") <= top)).select(
        "table_name", "column_name", "value", "row_count", "rank"
    )


NUMERIC_COLUMNS = {
    "accounts": ("seats",),
    "subscriptions": ("seats", "mrr_amount", "arr_amount"),
    "feature_usage": ("usage_count", "usage_duration_secs", "error_count"),
    "support_tickets": (
        "resolution_time_hours", "first_response_time_minutes", "satisfaction_score",
        "satisfaction_score_analytical",
    ),
    "churn_events": ("refund_amount_usd",),
}


def describe_long(long: DataFrame, group_cols: list[str], value: str = "value", groups: Iterable[tuple] = ()) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max per group of a long table.

    Quartiles are exact.  Each of ``groups`` has a row even without values: a count of 0 and no statistics.
    """
    found = distribution(value_counts(long, group_cols, value), group_cols, value, "weight", [0.25, 0.5, 0.75], groups)
    q = F.col("quantiles")
    return found.select(
        *group_cols, "count", "mean", "std", "min", q[0].alias("p25"), q[1].alias("median"), q[2].alias("p75"), "max")


def numeric_describe(clean: dict[str, DataFrame]) -> DataFrame:
    """Summary statistics of every numeric column after cleaning."""
    frames = []
    for name, cols in NUMERIC_COLUMNS.items():
        long = unpivot_columns(clean[name], list(cols), value_type="double")
        frames.append(long.select(F.lit(name).alias("table_name"), "column_name", "value"))
    return describe_long(_union(frames), ["table_name", "column_name"], groups=[(t, c) for t, cols in NUMERIC_COLUMNS.items() for c in cols])


# --------------------------------------------------------------------- business rules


def business_rule_counts(clean: dict[str, DataFrame]) -> DataFrame:
    """Counts of zero satisfaction, zero revenue and zero usage rows."""
    t = clean["support_tickets"].agg(F.count_if(F.col("satisfaction_score") == 0).alias("zero_satisfaction"))
    mrr0, arr0 = F.col("mrr_amount") == 0, F.col("arr_amount") == 0
    s = clean["subscriptions"].agg(
        F.count_if(mrr0).alias("zero_mrr"),
        F.count_if(arr0).alias("zero_arr"),
        F.count_if(mrr0 | arr0).alias("zero_mrr_or_arr"),
    )
    uc0, ud0 = F.col("usage_count") == 0, F.col("usage_duration_secs") == 0
    u = clean["feature_usage"].agg(
        F.count_if(uc0).alias("zero_usage_count"),
        F.count_if(ud0).alias("zero_duration"),
        F.count_if(uc0 & ud0).alias("zero_count_and_duration"),
    )
    return side_by_side(t, s, u)


def satisfaction_audit(tickets: DataFrame) -> DataFrame:
    """Tickets per satisfaction score, the share closed, and which scores are off-scale."""
    score = F.col("satisfaction_score")
    return tickets.groupBy("satisfaction_score").agg(
        F.count(F.lit(1)).alias("ticket_count"),
        F.avg(F.when(F.col("closed_at").isNotNull(), 1.0).otherwise(0.0)).alias("closed_share"),
    ).select(
        "satisfaction_score", "ticket_count", "closed_share",
        score.between(1, 5).alias("is_rated"),
        F.coalesce(score.isNotNull() & ~score.between(0, 5), F.lit(False)).alias("out_of_range"),
    )


def is_zero_revenue(df: DataFrame) -> Column:
    return F.coalesce((F.col("mrr_amount") == 0) | (F.col("arr_amount") == 0), F.lit(False))


def zero_revenue_audit(subscriptions: DataFrame) -> DataFrame:
    """Zero-revenue subscriptions by trial status, churn flag and plan."""
    long = unpivot_columns(
        subscriptions.withColumn("_zero", is_zero_revenue(subscriptions)),
        ["is_trial", "churn_flag", "plan_tier"], keep=["_zero"],
    )
    return long.where(F.col("value").isNotNull()).groupBy(
        F.col("column_name").alias("dimension"), "value"
    ).agg(
        F.count(F.lit(1)).alias("subscription_count"),
        F.count_if("_zero").alias("zero_revenue_count"),
    ).withColumn("zero_revenue_rate", F.col("zero_revenue_count") / F.col("subscription_count"))


def arr_consistency(subscriptions: DataFrame) -> DataFrame:
    """Subscriptions whose ARR is not exactly twelve times MRR, compared as decimals."""
    expected = (F.col("mrr_amount") * F.lit(12)).cast("decimal(14,2)")
    return subscriptions.where(
        F.col("mrr_amount").isNotNull() & F.col("arr_amount").isNotNull()
        & (F.col("arr_amount") != expected)
    ).select(
        "subscription_id", "mrr_amount", "arr_amount",
        expected.alias("expected_arr"),
        (F.col("arr_amount") - expected).cast("decimal(14,2)").alias("difference"),
    )


def zero_usage_audit(usage: DataFrame) -> DataFrame:
    """Per feature: rows with zero usage, zero duration, zero usage with errors, all zero."""
    uc0 = F.col("usage_count") == 0
    ud0 = F.col("usage_duration_secs") == 0
    return usage.where(F.col("feature_name").isNotNull()).groupBy("feature_name").agg(
        F.count(F.lit(1)).alias("usage_rows"),
        F.count_if(uc0).alias("zero_count_rows"),
        F.count_if(ud0).alias("zero_duration_rows"),
        F.count_if(uc0 & (F.col("error_count") > 0)).alias("zero_count_with_errors"),
        F.count_if(uc0 & ud0 & (F.col("error_count") == 0)).alias("all_zero_rows"),
    )


def table_census(layers: dict[str, dict[str, DataFrame]]) -> DataFrame:
    """Row and column counts of each table in each layer (e.g. 'raw' and 'typed')."""
    frames = []
    for layer, tables in layers.items():
        for name, df in tables.items():
            frames.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), F.lit(layer).alias("layer"), "row_count",
                F.lit(len(df.columns)).alias("column_count"),
            ))
    return _union(frames)
