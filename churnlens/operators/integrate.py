"""Join and roll up the five tables into account- and subscription-level tables.

Every measure is aggregated *before* it is joined, so joins never fan out rows and each
shuffle carries at most one row per key.  Aggregations are algebraic (counts, sums, means
as sum/count, distinct counts), so Spark combines them map-side: a subscription or account
that owns a large share of all rows is reduced inside each input task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from churnlens.functions.parse import flag_number

# --------------------------------------------------------------------------- helpers


def left_join_preserving(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """``left LEFT JOIN right USING (key)`` written as an inner join plus an anti join.

    Adaptive execution can split a skewed key on either side of an inner join but only
    on the preserved side of an outer join.  When ``right`` is the large side and one key
    may own a big share of its rows, the inner join keeps that key splittable; left rows
    without a partner are added back with null right-hand columns.  Null keys never match.
    """
    right_cols = [c for c in right.columns if c != key]
    matched = left.join(right, key, "inner")
    partners = right.select(key).where(F.col(key).isNotNull()).distinct()
    unmatched = left.join(partners, key, "left_anti")
    for c in right_cols:
        unmatched = unmatched.withColumn(c, F.lit(None).cast(right.schema[c].dataType))
    return matched.select(left.columns + right_cols).unionByName(
        unmatched.select(left.columns + right_cols)
    )


def fill_numeric_nulls(df: DataFrame, value: int = 0, keep: Collection[str] = ()) -> DataFrame:
    """Replace nulls by ``value`` in every numeric column but those in ``keep``; others keep their nulls."""
    out = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.NumericType) and field.name not in keep:
            out.append(F.coalesce(F.col(field.name), F.lit(value).cast(field.dataType)).alias(field.name))
        else:
            out.append(F.col(field.name))
    return df.select(out)


def _any_true(c: str):
    return F.max(F.col(c).cast("int"))


def _mean(c: str):
    return F.avg(F.col(c).cast("double"))


# --------------------------------------------------------------- staging (strict) layer


def account_subscription_base(accounts: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Every typed account row joined to its typed subscription rows, 23 columns.

    Clashing columns are renamed (``initial_plan_tier``, ``account_seats``,
    ``account_is_trial``, ``account_churn_flag`` and ``subscription_*``); accounts without
    subscriptions appear once with null subscription columns.
    """
    acc = accounts.select(
        "account_id", "account_name", "industry", "country", "signup_date", "referral_source",
        F.col("plan_tier").alias("initial_plan_tier"),
        F.col("seats").alias("account_seats"),
        F.col("is_trial").alias("account_is_trial"),
        F.col("churn_flag").alias("account_churn_flag"),
    )
    sub = subscriptions.select(
        "account_id", "subscription_id", "start_date", "end_date",
        F.col("plan_tier").alias("subscription_plan_tier"),
        F.col("seats").alias("subscription_seats"),
        "mrr_amount", "arr_amount",
        F.col("is_trial").alias("subscription_is_trial"),
        "upgrade_flag", "downgrade_flag",
        F.col("churn_flag").alias("subscription_churn_flag"),
        "billing_frequency", "auto_renew_flag",
    )
    return left_join_preserving(acc, sub, "account_id")


def usage_summary(usage: DataFrame) -> DataFrame:
    """Per subscription usage measures of the staging view (null ids form one group)."""
    mean = lambda c: F.try_divide(F.sum(f"_s_{c}").cast("double"), F.sum(f"_c_{c}").cast("double"))
    return _usage_per_feature(usage, F.col("is_beta_feature").cast("int"), F.max).groupBy("subscription_id").agg(
        F.sum("_n").alias("usage_event_count"),
        F.count("feature_name").alias("unique_features_used"),
        F.sum("_s_usage_count").alias("total_feature_usage"),
        F.sum("_s_usage_duration_secs").alias("total_usage_duration_secs"),
        F.sum("_s_error_count").alias("total_error_count"),
        mean("usage_count").alias("avg_usage_count"),
        mean("usage_duration_secs").alias("avg_usage_duration_secs"),
        F.max("_beta").alias("used_beta_feature"),
    )


def support_summary(tickets: DataFrame) -> DataFrame:
    """Per account support measures; mean satisfaction includes unrated zeros."""
    return tickets.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("ticket_count"),
        F.count_if(F.col("escalation_flag")).alias("escalation_count"),
        _mean("resolution_time_hours").alias("avg_resolution_time_hours"),
        _mean("first_response_time_minutes").alias("avg_first_response_time_minutes"),
        _mean("satisfaction_score").alias("avg_satisfaction_score"),
    )


def churn_summary(churn: DataFrame) -> DataFrame:
    """Per account churn history of the staging view."""
    return churn.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("churn_event_count"),
        F.max("churn_date").alias("latest_churn_date"),
        F.sum("refund_amount_usd").alias("total_refund_amount_usd"),
        _any_true("preceding_upgrade_flag").alias("any_preceding_upgrade"),
        _any_true("preceding_downgrade_flag").alias("any_preceding_downgrade"),
        _any_true("is_reactivation").alias("any_reactivation"),
    )


def analytical_customer_base(typed: dict[str, DataFrame]) -> DataFrame:
    """The wide account-by-subscription table: base join plus the three summaries (42 columns).

    Summaries have one row per key, so these left joins never add rows; account measures
    repeat on each subscription row of an account.
    """
    base = account_subscription_base(typed["accounts"], typed["subscriptions"])
    usage = usage_summary(typed["feature_usage"]).where(F.col("subscription_id").isNotNull())
    support = support_summary(typed["support_tickets"]).where(F.col("account_id").isNotNull())
    churn = churn_summary(typed["churn_events"]).where(F.col("account_id").isNotNull())
    return (
        base.join(usage, "subscription_id", "left")
        .join(support, "account_id", "left")
        .join(churn, "account_id", "left")
        .select(
            base.columns
            + [c for c in usage.columns if c != "subscription_id"]
            + [c for c in support.columns if c != "account_id"]
            + [c for c in churn.columns if c != "account_id"]
        )
    )


# ----------------------------------------------------------------- analysis (lenient) layer


def subscription_rollup(subscriptions: DataFrame) -> DataFrame:
    """Per account subscription counts, seats, revenue and trial, churn and renewal rates."""
    s = subscriptions.where(F.col("account_id").isNotNull())
    return s.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("subscription_count"),
        F.sum(flag_number("is_trial")).alias("trial_subscription_count"),
        F.sum(flag_number("churn_flag")).alias("churn_subscription_count"),
        F.coalesce(F.sum("seats"), F.lit(0).cast("bigint")).alias("total_seats"),
        _mean("seats").alias("avg_subscription_seats"),
        F.coalesce(F.sum("mrr_amount"), F.lit(0).cast("decimal(22,2)")).alias("total_mrr"),
        F.coalesce(F.sum("arr_amount"), F.lit(0).cast("decimal(22,2)")).alias("total_arr"),
        _mean("mrr_amount").alias("avg_mrr"),
        _mean("arr_amount").alias("avg_arr"),
        F.avg(flag_number("is_trial")).alias("trial_rate"),
        F.avg(flag_number("churn_flag")).alias("churn_rate"),
        F.avg(flag_number("auto_renew_flag")).alias("auto_renew_rate"),
    )


_USAGE_MEASURES = (
    ("usage_count", "total_usage_count", "avg_usage_count"),
    ("usage_duration_secs", "total_usage_duration_secs", "avg_usage_duration_secs"),
    ("error_count", "total_error_count", "avg_error_count"),
)
USAGE_ROLLUP_COLUMNS = (
    "usage_event_count", "total_usage_count", "total_usage_duration_secs", "total_error_count",
    "unique_features_used", "beta_feature_usage_rate", "avg_usage_count",
    "avg_usage_duration_secs", "avg_error_count",
)


_USAGE_SUMS = ("_n", "_beta", *[f"_{part}_{src}" for part in "sc" for src, _, _ in _USAGE_MEASURES])


def _usage_per_feature(usage: DataFrame, beta: Column, combine: Callable[[str], Column] = F.sum) -> DataFrame:
    """Counts and sums per subscription and feature, with ``beta`` combined as told.

    Most subscriptions use a feature once or twice, so adding up before the shuffle would keep nearly
    every row of a task in memory and save nothing.  The rows are dealt first; the feature in the
    key spreads a subscription that owns a large share of them.
    """
    keys = ["subscription_id", "feature_name"]
    rows = usage.select(*keys, beta.alias("_flag"), *[src for src, _, _ in _USAGE_MEASURES])
    return rows.repartition(*keys).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        combine("_flag").alias("_beta"),
        *[F.sum(src).alias(f"_s_{src}") for src, _, _ in _USAGE_MEASURES],
        *[F.count(src).alias(f"_c_{src}") for src, _, _ in _USAGE_MEASURES],
    )


def _usage_measures(per_feature: DataFrame, key: str) -> DataFrame:
    """The usage measures per ``key`` from sums per ``key`` and feature."""
    out = per_feature.groupBy(key).agg(
        F.count("feature_name").alias("unique_features_used"), *[F.sum(c).alias(c) for c in _USAGE_SUMS]
    ).withColumnRenamed("_n", "usage_event_count")
    totals = [F.coalesce(F.col(f"_s_{src}"), F.lit(0).cast("bigint")).alias(tot) for src, tot, _ in _USAGE_MEASURES]
    return out.select(
        key,
        "usage_event_count",
        *totals,
        "unique_features_used",
        (F.col("_beta") / F.col("usage_event_count")).alias("beta_feature_usage_rate"),
        *[
            F.try_divide(F.col(f"_s_{src}").cast("double"), F.col(f"_c_{src}").cast("double")).alias(avg)
            for src, _, avg in _USAGE_MEASURES
        ],
    )


def subscription_usage_rollup(usage: DataFrame) -> DataFrame:
    """Per subscription usage measures from cleaned usage rows (repeats counted)."""
    known = usage.where(F.col("subscription_id").isNotNull())
    return _usage_measures(_usage_per_feature(known, flag_number("is_beta_feature")), "subscription_id")


def account_usage_rollup(usage: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Per account usage measures: usage paired with its subscription rows, then rolled up.

    A usage row pairs with every subscription row of its id, so repeated subscription rows
    multiply it.  Instead of materialising that join (whose hottest subscription holds a
    large share of all usage), usage is first reduced to partial sums per subscription and
    feature; that small table is joined to the subscription-to-account multiplicities and
    summed with the multiplicity as weight, per account and feature and then per account.
    So usage is read once, and distinct features are counted over the whole account.
    """
    owners = (
        subscriptions.where(F.col("subscription_id").isNotNull() & F.col("account_id").isNotNull())
        .groupBy("subscription_id", "account_id")
        .agg(F.count(F.lit(1)).alias("_m"))
    )
    known = usage.where(F.col("subscription_id").isNotNull())
    per_feature = _usage_per_feature(known, flag_number("is_beta_feature")).join(owners, "subscription_id").groupBy("account_id", "feature_name").agg(
        *[F.sum(F.col(c) * F.col("_m")).alias(c) for c in _USAGE_SUMS])
    return _usage_measures(per_feature, "account_id")


def support_rollup(tickets: DataFrame) -> DataFrame:
    """Per account support measures; mean satisfaction over rated tickets only."""
    t = tickets.where(F.col("account_id").isNotNull())
    return t.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("ticket_count"),
        F.sum(flag_number("escalation_flag")).alias("escalated_ticket_count"),
        _mean("resolution_time_hours").alias("avg_resolution_time_hours"),
        _mean("first_response_time_minutes").alias("avg_first_response_time_minutes"),
        _mean("satisfaction_score_analytical").alias("avg_satisfaction_score"),
    )


def churn_rollup(churn: DataFrame) -> DataFrame:
    """Per account churn event counts, refunds and counts of flagged events."""
    c = churn.where(F.col("account_id").isNotNull())
    return c.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("churn_event_count"),
        F.coalesce(F.sum("refund_amount_usd"), F.lit(0).cast("decimal(22,2)")).alias("total_refund_amount_usd"),
        F.sum(flag_number("is_reactivation")).alias("reactivation_related_churn_count"),
        F.sum(flag_number("preceding_upgrade_flag")).alias("preceding_upgrade_churn_count"),
        F.sum(flag_number("preceding_downgrade_flag")).alias("preceding_downgrade_churn_count"),
    )


def account_table(clean: dict[str, DataFrame], fill_means: bool = True) -> DataFrame:
    """One row per cleaned account row with its four rollups; numeric gaps become 0 (43 columns).

    With ``fill_means`` false, means (``avg_*``) of nothing stay null, so an account that never
    rated a ticket does not count as satisfied 0 out of 5.
    """
    acc = clean["accounts"].withColumns({
        "churn_flag_num": flag_number("churn_flag"),
        "is_trial_num": flag_number("is_trial"),
    })
    rollups = [
        subscription_rollup(clean["subscriptions"]),
        account_usage_rollup(clean["feature_usage"], clean["subscriptions"]),
        support_rollup(clean["support_tickets"]),
        churn_rollup(clean["churn_events"]),
    ]
    out = acc
    cols = list(acc.columns)
    for r in rollups:
        out = out.join(r, "account_id", "left")
        cols += [c for c in r.columns if c != "account_id"]
    return fill_numeric_nulls(out.select(cols), keep=() if fill_means else [c for c in cols if c.startswith("avg_")])


SUBSCRIPTION_FLAGS = ("is_trial", "churn_flag", "upgrade_flag", "downgrade_flag", "auto_renew_flag")


def subscription_table(clean: dict[str, DataFrame]) -> DataFrame:
    """One row per cleaned subscription row with account context and rollups (46 columns)."""
    subs = clean["subscriptions"]
    base = subs.withColumns({
        **{f"{f}_num": flag_number(f) for f in SUBSCRIPTION_FLAGS},
        "seats_num": F.col("seats").cast("double"),
        "mrr_amount_num": F.col("mrr_amount").cast("double"),
        "arr_amount_num": F.col("arr_amount").cast("double"),
    })
    context = clean["accounts"].where(F.col("account_id").isNotNull()).select(
        "account_id", "industry", "country", "referral_source", "signup_date"
    )
    usage = subscription_usage_rollup(clean["feature_usage"])
    support = support_rollup(clean["support_tickets"])
    churn = churn_rollup(clean["churn_events"])
    support = support.select("account_id", *[F.col(c).alias(f"account_{c}") for c in support.columns if c != "account_id"])
    churn = churn.select("account_id", *[F.col(c).alias(f"account_{c}") for c in churn.columns if c != "account_id"])
    out = (
        base.join(context, "account_id", "left")
        .join(usage, "subscription_id", "left")
        .join(support, "account_id", "left")
        .join(churn, "account_id", "left")
    )
    cols = (
        list(base.columns)
        + ["industry", "country", "referral_source", "signup_date"]
        + [c for c in usage.columns if c != "subscription_id"]
        + [c for c in support.columns if c != "account_id"]
        + [c for c in churn.columns if c != "account_id"]
    )
    out = fill_numeric_nulls(out.select(cols))
    return out.withColumn(
        "target_churn_subscription", F.when(F.col("churn_flag"), 1).otherwise(0)
    )


def class_balance(account_tbl: DataFrame, subscription_tbl: DataFrame) -> DataFrame:
    """Rows and share of each class of the account and subscription churn targets."""
    def one(df: DataFrame, flag: str, name: str) -> DataFrame:
        counted = df.select(F.when(F.col(flag), 1).otherwise(0).alias("class")).groupBy("class").agg(
            F.count(F.lit(1)).alias("row_count")
        )
        # At most two rows per target, so a whole-frame window is cheap here.
        total = F.sum("row_count").over(Window.partitionBy())
        return counted.select(
            F.lit(name).alias("target"), "class", "row_count",
            (F.col("row_count") / total).alias("share"),
        )
    return one(account_tbl, "churn_flag", "target_churn").unionByName(
        one(subscription_tbl, "churn_flag", "target_churn_subscription")
    )
