"""Descriptive reports on revenue, usage, support and churn.

Reports are grouped aggregates (partial aggregation before every shuffle), bounded top-k
selections, or long-form unpivots aggregated once.  One-row headline figures from several
tables are placed side by side with a join on a constant key of single-row results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from churnlens.functions.arith import as_int_flag
from churnlens.functions.parse import flag_number
from churnlens.operators.comoments import pairwise_correlation
from churnlens.operators.frames import distinct_counts, side_by_side, unpivot_columns, with_scalars
from churnlens.operators.frames import union_all as _union
from churnlens.operators.quality import describe_long, is_zero_revenue
from churnlens.operators.ranking import column_medians, global_position, top_k
from churnlens.session import ensure_checkpoint_dir


def _sum_dec(c: str) -> Column:
    return F.sum(c).cast("decimal(22,2)")


def _mean(c: str) -> Column:
    return F.avg(F.col(c).cast("double"))


# ---------------------------------------------------------------------------- frequencies

FREQUENCY_COLUMNS = {
    "accounts": ("industry", "country", "referral_source", "plan_tier", "is_trial", "churn_flag"),
    "subscriptions": ("plan_tier", "billing_frequency", "is_trial", "churn_flag"),
    "feature_usage": ("is_beta_feature",),
    "support_tickets": ("priority", "escalation_flag", "satisfaction_score"),
    "churn_events": ("reason_code",),
}


def dimension_frequencies(clean: dict[str, DataFrame]) -> DataFrame:
    """Count and percentage of each value (nulls included) of the main dimensions."""
    frames = []
    for name, cols in FREQUENCY_COLUMNS.items():
        long = unpivot_columns(clean[name], list(cols))
        counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count"))
        frames.append(counts.select(F.lit(name).alias("table_name"), "*"))
    counted = _union(frames)
    # Every column's counts add up to its table's rows; the window holds one column's values.
    rows = F.sum("row_count").over(Window.partitionBy("table_name", "column_name"))
    return counted.select(
        "table_name", "column_name", "value", "row_count",
        (F.lit(100.0) * F.col("row_count") / rows).alias("pct"),
    )


# ---------------------------------------------------------------------------- revenue


def customer_base_kpis(accounts: DataFrame, subscriptions: DataFrame) -> DataFrame:
    a = accounts.agg(
        F.count(F.lit(1)).alias("total_accounts"),
        F.count_distinct("account_id").alias("distinct_accounts"),
        F.count_if(F.col("is_trial")).alias("trial_accounts"),
        F.count_if(F.col("churn_flag")).alias("churned_accounts"),
    )
    s = subscriptions.agg(
        F.count(F.lit(1)).alias("total_subscriptions"),
        F.count_distinct("subscription_id").alias("distinct_subscriptions"),
        F.count_if(F.col("is_trial")).alias("trial_subscriptions"),
        F.count_if(F.col("churn_flag")).alias("churned_subscriptions"),
    )
    return side_by_side(a, s)


def _revenue_measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("subscription_count"),
        _sum_dec("mrr_amount").alias("total_mrr"),
        _mean("mrr_amount").alias("mean_mrr"),
        _sum_dec("arr_amount").alias("total_arr"),
        _mean("arr_amount").alias("mean_arr"),
    ]


REVENUE_MEDIANS = {"median_mrr": "mrr_amount", "median_arr": "arr_amount"}
REVENUE_COLUMNS = ("subscription_count", "total_mrr", "mean_mrr", "median_mrr", "total_arr", "mean_arr", "median_arr")


def revenue_kpis(subscriptions: DataFrame) -> DataFrame:
    measures = subscriptions.agg(*_revenue_measures(), F.count_if(is_zero_revenue(subscriptions)).alias("zero_revenue_count"))
    return side_by_side(measures, column_medians(subscriptions, REVENUE_MEDIANS)).select(*REVENUE_COLUMNS, "zero_revenue_count")


def revenue_by_plan(subscriptions: DataFrame) -> DataFrame:
    planned = subscriptions.where(F.col("plan_tier").isNotNull())
    measures = planned.groupBy("plan_tier").agg(*_revenue_measures())
    return (
        measures.join(column_medians(planned, REVENUE_MEDIANS, ["plan_tier"]), "plan_tier", "left")
        .select("plan_tier", *REVENUE_COLUMNS)
        .orderBy(F.desc("total_mrr"), "plan_tier")
    )


def revenue_by_billing(subscriptions: DataFrame) -> DataFrame:
    return (
        subscriptions.where(F.col("billing_frequency").isNotNull())
        .groupBy("billing_frequency").agg(*_revenue_measures())
        .select("billing_frequency", "subscription_count", "total_mrr", "mean_mrr", "total_arr", "mean_arr")
    )


def churn_rate_by_dimension(accounts: DataFrame, subscriptions: DataFrame) -> DataFrame:
    dims = {
        "accounts": (accounts, ["industry", "country", "referral_source", "plan_tier"]),
        "subscriptions": (subscriptions, ["plan_tier", "billing_frequency", "is_trial", "auto_renew_flag"]),
    }
    frames = []
    for name, (df, cols) in dims.items():
        long = unpivot_columns(df.withColumn("_churn", as_int_flag(F.col("churn_flag"))), cols, keep=["_churn"])
        frames.append(
            long.where(F.col("value").isNotNull())
            .groupBy(F.col("column_name").alias("dimension"), "value")
            .agg(F.count(F.lit(1)).alias("row_count"), F.sum("_churn").cast("bigint").alias("churned"))
            .select(F.lit(name).alias("table_name"), "dimension", "value", "row_count", "churned",
                    (F.col("churned") / F.col("row_count")).alias("churn_rate"))
        )
    return _union(frames)


def _top_sum(df: DataFrame, col: str, k: int) -> DataFrame:
    """Sum of the ``k`` largest non-null values of ``col`` (all of them if fewer)."""
    values = df.where(F.col(col).isNotNull()).select(col)
    return values.orderBy(F.desc(col)).limit(k).agg(_sum_dec(col).alias("top"))


def revenue_concentration(subscriptions: DataFrame, sizes: tuple[int, ...] = (10, 50)) -> DataFrame:
    """Share of total MRR held by the N largest subscriptions, for each N."""
    total = subscriptions.agg(_sum_dec("mrr_amount").alias("total_mrr"))
    frames = [
        side_by_side(_top_sum(subscriptions, "mrr_amount", n).select(F.lit(n).alias("top_n"), F.col("top").alias("top_mrr")), total)
        for n in sizes
    ]
    return _union(frames).withColumn(
        "share_pct",
        F.when(F.col("total_mrr") != 0, F.lit(100.0) * F.col("top_mrr").cast("double") / F.col("total_mrr").cast("double")),
    )


def refund_concentration(churn: DataFrame, k: int = 10) -> DataFrame:
    """Share of all refunds paid in the ``k`` largest refund events."""
    top = _top_sum(churn, "refund_amount_usd", k).select(F.col("top").alias("top_refunds"))
    total = churn.agg(_sum_dec("refund_amount_usd").alias("total_refunds"))
    return side_by_side(top, total).withColumn(
        "share_pct",
        F.when(F.col("total_refunds") > 0,
               F.lit(100.0) * F.col("top_refunds").cast("double") / F.col("total_refunds").cast("double")),
    )


# ---------------------------------------------------------------------------- usage


def usage_kpis(usage: DataFrame) -> DataFrame:
    measures = usage.agg(
        F.count(F.lit(1)).alias("usage_rows"),
        F.sum("usage_count").alias("total_usage_count"),
        _mean("usage_count").alias("mean_usage_count"),
        F.sum("usage_duration_secs").alias("total_duration_secs"),
        _mean("usage_duration_secs").alias("mean_duration_secs"),
        F.sum("error_count").alias("total_errors"),
        _mean("error_count").alias("mean_errors"),
    )
    distinct = distinct_counts(usage, {"distinct_usage_ids": "usage_id", "distinct_subscriptions": "subscription_id", "distinct_features": "feature_name"})
    return side_by_side(measures, distinct).select("usage_rows", *distinct.columns, *measures.columns[1:])


def _ranked_within(long: DataFrame, group: str, order: list[Column], k: int) -> DataFrame:
    """Rank rows inside each ``group`` value and keep ranks 1..k.

    Used on per-feature or per-measure aggregates, so each window partition holds one row
    per distinct feature.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return long.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top_features(usage: DataFrame, k: int = 10) -> DataFrame:
    """Top features by usage rows, total usage count, total duration and total errors."""
    per_feature = usage.where(F.col("feature_name").isNotNull()).groupBy("feature_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("usage_count"), F.lit(0).cast("bigint")).alias("usage_count"),
        F.coalesce(F.sum("usage_duration_secs"), F.lit(0).cast("bigint")).alias("usage_duration_secs"),
        F.coalesce(F.sum("error_count"), F.lit(0).cast("bigint")).alias("error_count"),
    )
    long = unpivot_columns(
        per_feature, ["rows", "usage_count", "usage_duration_secs", "error_count"],
        keep=["feature_name"], value_type="bigint",
    ).withColumnRenamed("column_name", "metric")
    ranked = _ranked_within(long, "metric", [F.desc("value"), F.asc("feature_name")], k)
    return ranked.select("metric", "rank", "feature_name", "value")


ADOPTION_MEASURES = (
    "usage_event_count", "unique_features_used", "total_usage_count",
    "total_usage_duration_secs", "total_error_count", "beta_feature_usage_rate",
)


def feature_adoption(sub_usage: DataFrame) -> DataFrame:
    """Distribution across subscriptions of per-subscription usage measures."""
    df = sub_usage.withColumn(
        "used_beta", F.when(F.col("beta_feature_usage_rate") > 0, 1).otherwise(0)
    )
    measures = [*ADOPTION_MEASURES, "used_beta"]
    long = unpivot_columns(df, measures, value_type="double")
    return describe_long(long.withColumnRenamed("column_name", "measure"), ["measure"], groups=[(m,) for m in measures])


def usage_by_plan(sub_usage: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Per plan, mean usage of the subscriptions that have usage."""
    joined = sub_usage.join(subscriptions.select("subscription_id", "plan_tier"), "subscription_id")
    return joined.where(F.col("plan_tier").isNotNull()).groupBy("plan_tier").agg(
        F.count(F.lit(1)).alias("subscriptions"),
        _mean("unique_features_used").alias("mean_unique_features"),
        _mean("total_usage_count").alias("mean_total_usage"),
        _mean("total_usage_duration_secs").alias("mean_total_duration_secs"),
        _mean("total_error_count").alias("mean_total_errors"),
        F.avg(F.when(F.col("beta_feature_usage_rate") > 0, 1.0).otherwise(0.0)).alias("beta_share"),
    )


def feature_error_rates(usage: DataFrame, k: int = 10) -> DataFrame:
    """Features with the most errors per unit of usage."""
    per_feature = usage.where(F.col("feature_name").isNotNull()).groupBy("feature_name").agg(
        F.coalesce(F.sum("error_count"), F.lit(0).cast("bigint")).alias("total_errors"),
        F.coalesce(F.sum("usage_count"), F.lit(0).cast("bigint")).alias("total_usage"),
    ).withColumn(
        "error_rate",
        F.when(F.col("total_usage") != 0, F.col("total_errors").cast("double") / F.col("total_usage").cast("double")),
    )
    ranked = top_k(per_feature, [F.desc_nulls_last("error_rate"), F.asc("feature_name")], k)
    return ranked.select("rank", "feature_name", "total_errors", "total_usage", "error_rate")


# ---------------------------------------------------------------------------- support


def support_kpis(tickets: DataFrame) -> DataFrame:
    measures = tickets.agg(
        F.count(F.lit(1)).alias("ticket_rows"),
        F.count_if(F.col("escalation_flag")).alias("escalated"),
        F.count("satisfaction_score_analytical").alias("rated"),
        F.count_if(F.col("satisfaction_score") == 0).alias("unrated"),
        _mean("satisfaction_score_analytical").alias("mean_rated_score"),
    )
    return side_by_side(measures, distinct_counts(tickets, {"distinct_tickets": "ticket_id", "distinct_accounts": "account_id"})).withColumn(
        "escalated_pct", F.try_divide(F.lit(100.0) * F.col("escalated"), F.col("ticket_rows"))
    ).select(
        "ticket_rows", "distinct_tickets", "distinct_accounts", "escalated", "escalated_pct",
        "rated", "unrated", "mean_rated_score",
    )


def support_by_priority(tickets: DataFrame) -> DataFrame:
    known = tickets.where(F.col("priority").isNotNull())
    measures = known.groupBy("priority").agg(
        F.count(F.lit(1)).alias("ticket_count"),
        F.avg(flag_number("escalation_flag")).alias("escalation_rate"),
        _mean("resolution_time_hours").alias("mean_resolution_hours"),
        _mean("first_response_time_minutes").alias("mean_first_response_minutes"),
        _mean("satisfaction_score_analytical").alias("mean_rated_score"),
        F.count("satisfaction_score_analytical").alias("rated_count"),
    )
    middle = column_medians(known, {
        "median_resolution_hours": "resolution_time_hours",
        "median_first_response_minutes": "first_response_time_minutes",
        "median_rated_score": "satisfaction_score_analytical",
    }, ["priority"])
    return measures.join(middle, "priority", "left").select(
        "priority", "ticket_count", "escalation_rate", "mean_resolution_hours", "median_resolution_hours",
        "mean_first_response_minutes", "median_first_response_minutes", "mean_rated_score", "median_rated_score", "rated_count")


def support_burden_top(support: DataFrame, k: int = 10) -> DataFrame:
    """The accounts with most tickets and with most escalations."""
    measures = ["account_id", "ticket_count", "escalated_ticket_count", "avg_resolution_time_hours",
                "avg_first_response_time_minutes", "avg_satisfaction_score"]
    frames = []
    for name, col in (("tickets", "ticket_count"), ("escalations", "escalated_ticket_count")):
        best = top_k(support, [F.desc(col), F.asc("account_id")], k)
        frames.append(best.select(F.lit(name).alias("ranking"), "rank", *measures))
    return _union(frames)


# ---------------------------------------------------------------------------- churn events


def churn_kpis(churn: DataFrame) -> DataFrame:
    counts = {
        "reactivation": "is_reactivation",
        "prior_upgrade": "preceding_upgrade_flag",
        "prior_downgrade": "preceding_downgrade_flag",
    }
    measures = churn.agg(
        F.count(F.lit(1)).alias("event_rows"),
        _sum_dec("refund_amount_usd").alias("total_refund"),
        _mean("refund_amount_usd").alias("mean_refund"),
        F.count_if(F.col("refund_amount_usd") > 0).alias("refunded_events"),
        *[F.count_if(F.col(src)).alias(name) for name, src in counts.items()],
    )
    out = side_by_side(measures, distinct_counts(churn, {"distinct_events": "churn_event_id", "distinct_accounts": "account_id"}))
    cols = ["event_rows", "distinct_events", "distinct_accounts", "total_refund", "mean_refund", "refunded_events"]
    for name in counts:
        cols += [name, F.try_divide(F.lit(100.0) * F.col(name), F.col("event_rows")).alias(f"{name}_pct")]
    return out.select(*cols)


def refunds_by_reason(churn: DataFrame) -> DataFrame:
    return churn.where(F.col("reason_code").isNotNull()).groupBy("reason_code").agg(
        F.count(F.lit(1)).alias("events"),
        _sum_dec("refund_amount_usd").alias("total_refund"),
        _mean("refund_amount_usd").alias("mean_refund"),
        F.count_if(F.col("refund_amount_usd") > 0).alias("refunded_events"),
    ).orderBy(F.desc("total_refund"), "reason_code")


def repeat_churners(churn: DataFrame, k: int = 10) -> DataFrame:
    per_account = churn.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        F.count(F.lit(1)).alias("churn_events"),
        F.coalesce(_sum_dec("refund_amount_usd"), F.lit(0).cast("decimal(22,2)")).alias("total_refund"),
        F.coalesce(F.bool_or("is_reactivation"), F.lit(False)).alias("any_reactivation"),
        F.coalesce(F.bool_or("preceding_upgrade_flag"), F.lit(False)).alias("any_prior_upgrade"),
        F.coalesce(F.bool_or("preceding_downgrade_flag"), F.lit(False)).alias("any_prior_downgrade"),
    )
    best = top_k(per_account, [F.desc("churn_events"), F.asc("account_id")], k)
    return best.select("rank", "account_id", "churn_events", "total_refund", "any_reactivation",
                       "any_prior_upgrade", "any_prior_downgrade")


# ---------------------------------------------------------------------------- account table

COMPARISON_MEASURES = (
    "subscription_count", "total_mrr", "total_arr", "total_seats", "total_usage_count",
    "usage_event_count", "unique_features_used", "total_error_count", "ticket_count",
    "escalated_ticket_count", "avg_resolution_time_hours", "avg_first_response_time_minutes",
    "avg_satisfaction_score", "reactivation_related_churn_count", "preceding_upgrade_churn_count",
    "preceding_downgrade_churn_count",
)


def churn_comparison(account_tbl: DataFrame) -> DataFrame:
    """Churned against retained accounts: counts and sixteen mean measures."""
    return account_tbl.groupBy("churn_flag_num").agg(
        F.count(F.lit(1)).alias("account_count"),
        *[_mean(m).alias(f"mean_{m}") for m in COMPARISON_MEASURES],
    )


SEGMENT_SOURCES = (
    ("usage_breadth_segment", "unique_features_used"),
    ("usage_intensity_segment", "total_usage_count"),
    ("support_burden_segment", "ticket_count"),
    ("revenue_segment", "total_mrr"),
)
SEGMENT_LABELS = ("Low", "Medium", "High")


def account_segments(account_tbl: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Low, Medium or High thirds by position in each of four account measures.

    Position r (1..n) orders by value then account id; the bucket is
    ``max(1, ceil(3(r-1)/(n-1)))``, so n tied rows split as evenly as the formula allows.
    The four measures are ranked in one distributed pass over their long form
    (measure, value, account id).  The last Low and the last Medium row of each measure then tell
    every account row its labels, so the whole rows are neither shuffled nor joined.
    """
    sources = [src for _, src in SEGMENT_SOURCES]
    keep = [c for c in (keep or []) if c not in sources and c != "account_id"]
    ensure_checkpoint_dir(account_tbl.sparkSession)
    base = (
        account_tbl.select("account_id", *sources, *keep)
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    n = base.count()
    measures = F.array(*[
        F.struct(F.lit(label).alias("_segment"), F.col(src).cast("double").alias("_value"))
        for label, src in SEGMENT_SOURCES
    ])
    long = base.select("_row", "account_id", F.inline(measures))
    ranked = global_position(long, [F.col("_segment"), F.col("_value"), F.col("account_id"), F.col("_row")], "_pos")
    lasts = {(label, bucket): place * n + bucket * (n - 1) // 3 + 1 for place, label in enumerate(sorted(c for c, _ in SEGMENT_SOURCES)) for bucket in (1, 2)}
    rows = {r["_pos"]: r for r in ranked.where(F.col("_pos").isin(list(lasts.values()))).collect()} if n > 1 else {}  # two a measure

    def labelled(label: str, source: str) -> Column:
        here = F.struct(F.col(source).cast("double").alias("_value"), "account_id", "_row")
        up_to = lambda bucket: here <= F.struct(*[F.lit(rows[lasts[label, bucket]][c]).cast(long.schema[c].dataType).alias(c) for c in ("_value", "account_id", "_row")])
        named = F.when(up_to(1), SEGMENT_LABELS[0]).when(up_to(2), SEGMENT_LABELS[1]).otherwise(SEGMENT_LABELS[2]) if rows else F.lit(SEGMENT_LABELS[0])
        return named.alias(label)

    return base.select("account_id", *[labelled(*s) for s in SEGMENT_SOURCES], *keep, *sources)


def churn_by_segment(segmented: DataFrame) -> DataFrame:
    """Churn rate, churned accounts and size of each segment label."""
    long = unpivot_columns(segmented, [c for c, _ in SEGMENT_SOURCES], keep=["churn_flag_num"])
    return long.groupBy(F.col("column_name").alias("segment"), F.col("value").alias("label")).agg(
        F.count(F.lit(1)).alias("accounts"),
        F.sum("churn_flag_num").alias("churned"),
    ).withColumn("churn_rate", F.col("churned") / F.col("accounts"))


def plan_profile(account_tbl: DataFrame) -> DataFrame:
    return account_tbl.where(F.col("plan_tier").isNotNull()).groupBy("plan_tier").agg(
        F.count(F.lit(1)).alias("accounts"),
        *[_mean(m).alias(f"mean_{m}") for m in (
            "total_mrr", "unique_features_used", "total_usage_count", "total_error_count",
            "ticket_count", "avg_satisfaction_score",
        )],
        F.avg("churn_flag_num").alias("churn_rate"),
    )


CORRELATION_MEASURES = (
    "subscription_count", "total_mrr", "total_arr", "total_usage_count", "unique_features_used",
    "total_error_count", "ticket_count", "escalated_ticket_count", "avg_resolution_time_hours",
    "avg_first_response_time_minutes", "avg_satisfaction_score", "total_usage_duration_secs",
    "churn_event_count", "total_refund_amount_usd",
)


def correlation_matrix(df: DataFrame, cols: list[str] | tuple[str, ...] = CORRELATION_MEASURES) -> DataFrame:
    """Pearson correlation of every ordered pair (diagonal included), each over the rows
    where both values are present; null for zero variance or fewer than two rows."""
    return pairwise_correlation(df, list(cols))


def risk_score_top(account_tbl: DataFrame, k: int = 15) -> DataFrame:
    """Highest churn-risk accounts by a 0-6 score of churn flag, errors, tickets,
    satisfaction and feature breadth against their medians.  The score contains the churn
    label itself, so it describes past churn rather than predicting it."""
    medians = column_medians(account_tbl, {
        "_m_err": "total_error_count", "_m_tix": "ticket_count", "_m_sat": "avg_satisfaction_score", "_m_feat": "unique_features_used"})
    scored = with_scalars(account_tbl, medians).withColumn(
        "risk_score",
        (
            F.lit(2) * F.col("churn_flag_num").cast("int")
            + as_int_flag(F.col("total_error_count") > F.col("_m_err"))
            + as_int_flag(F.col("ticket_count") > F.col("_m_tix"))
            + as_int_flag(F.col("avg_satisfaction_score") < F.col("_m_sat"))
            + as_int_flag(F.col("unique_features_used") < F.col("_m_feat"))
        ).cast("int"),
    )
    best = top_k(scored, [F.desc("risk_score"), F.asc("account_id")], k)
    return best.select("rank", "account_id", "risk_score", "churn_flag_num", "total_error_count",
                       "ticket_count", "avg_satisfaction_score", "unique_features_used")


# ---------------------------------------------------------------------------- approximate


def approx_feature_reach(usage: DataFrame, subscriptions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct subscriptions and accounts reached per feature (HyperLogLog++).

    Subscriptions are counted over all usage rows.  For accounts, usage is first reduced
    to distinct (feature, subscription) pairs, combined map-side, so the hottest
    subscription contributes one row per feature before the lookup join to its owners.
    """
    u = usage.where(F.col("feature_name").isNotNull())
    subs_reached = u.groupBy("feature_name").agg(
        F.approx_count_distinct("subscription_id", rsd).alias("subscriptions_reached"))
    pairs = u.where(F.col("subscription_id").isNotNull()).select("feature_name", "subscription_id").distinct()
    owners = subscriptions.where(
        F.col("subscription_id").isNotNull() & F.col("account_id").isNotNull()
    ).select("subscription_id", "account_id").distinct()
    accounts_reached = pairs.join(owners, "subscription_id").groupBy("feature_name").agg(
        F.approx_count_distinct("account_id", rsd).alias("accounts_reached"))
    return subs_reached.join(accounts_reached, "feature_name", "left").select(
        "feature_name", "subscriptions_reached",
        F.coalesce("accounts_reached", F.lit(0).cast("bigint")).alias("accounts_reached"),
    )


def approx_duration_quantiles(usage: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of session duration per feature.

    Greenwald-Khanna sketches merge map-side; each answer is a value present in the data
    whose rank is within ``n / accuracy`` of the exact rank.
    """
    q = F.percentile_approx(F.col("usage_duration_secs").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return usage.where(F.col("feature_name").isNotNull() & F.col("usage_duration_secs").isNotNull()).groupBy(
        "feature_name").agg(q.alias("_q")).select(
        "feature_name", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


# ---------------------------------------------------------------------------- trends


def cohort_churn(account_tbl: DataFrame) -> DataFrame:
    """Accounts, churned accounts, churn rate and mean MRR per signup-month cohort.

    Accounts whose sign-up date did not parse form the cohort with a null month.
    """
    return account_tbl.groupBy(F.trunc("signup_date", "month").alias("signup_month")).agg(
        F.count(F.lit(1)).alias("accounts"),
        F.sum("churn_flag_num").cast("bigint").alias("churned_accounts"),
        F.avg("churn_flag_num").alias("churn_rate"),
        _mean("total_mrr").alias("mean_total_mrr"),
    )


def churn_reason_trend(churn: DataFrame) -> DataFrame:
    """Churn events, refunds and reactivations per reason code and calendar quarter."""
    dated = churn.where(F.col("reason_code").isNotNull() & F.col("churn_date").isNotNull())
    return dated.groupBy(
        "reason_code", F.trunc("churn_date", "quarter").alias("quarter_start")
    ).agg(
        F.count(F.lit(1)).alias("events"),
        F.coalesce(_sum_dec("refund_amount_usd"), F.lit(0).cast("decimal(22,2)")).alias("total_refund"),
        F.count_if(F.col("is_reactivation")).alias("reactivations"),
        F.count_distinct("account_id").alias("accounts"),
    )
