"""Revenue movements, behaviour before churn and the words of customer feedback."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from churnlens.operators.frames import with_scalars

LAST_MONTH = "2024-12-01"
MOVEMENTS = ("new_mrr", "reactivated_mrr", "expansion_mrr", "contraction_mrr", "churned_mrr")


def mrr_movements(subscriptions: DataFrame, last_month: str = LAST_MONTH) -> DataFrame:
    """Monthly bridge from opening to closing MRR, by what each account's revenue did.

    A subscription adds its MRR in the month it starts and takes it away in the month it ends, so
    only months in which an account changes are kept, never one row per account and month.
    """
    last = F.lit(last_month).cast("date")
    valid = subscriptions.where("account_id IS NOT NULL AND start_date IS NOT NULL").select(
        "account_id", F.trunc("start_date", "month").alias("first"), F.trunc("end_date", "month").alias("end"),
        F.greatest(F.coalesce("mrr_amount", F.lit(0)), F.lit(0)).cast("decimal(12,2)").alias("mrr"))
    changes = (valid.where("end IS NULL OR end > first").select("account_id", F.inline(F.array(
        F.struct(F.col("first").alias("month"), F.col("mrr").alias("change")),
        F.struct(F.col("end").alias("month"), (-F.col("mrr")).alias("change")))))
        .where(F.col("month") <= last).groupBy("account_id", "month").agg(F.sum("change").alias("change")))
    history = Window.partitionBy("account_id").orderBy("month")  # one row per month at most
    after = changes.withColumn("after", F.sum("change").over(history.rowsBetween(Window.unboundedPreceding, 0)))
    known = after.withColumn("peak", F.max("after").over(history.rowsBetween(Window.unboundedPreceding, -1)))
    before = F.col("after") - F.col("change")
    kind = (F.when(F.col("change") > 0, F.when(before > 0, "expansion_mrr").when(F.col("peak") > 0, "reactivated_mrr").otherwise("new_mrr"))
            .when(F.col("change") < 0, F.when(F.col("after") > 0, "contraction_mrr").otherwise("churned_mrr")))
    monthly = known.withColumn("kind", kind).groupBy("month").agg(
        *[F.sum(F.when(F.col("kind") == m, F.abs("change"))).alias(m) for m in MOVEMENTS])
    months = (valid.agg(F.min("first").alias("first")).where(F.col("first") <= last)
              .select(F.explode(F.sequence("first", last, F.expr("INTERVAL 1 MONTH"))).alias("month")))
    money = lambda c: c.cast("decimal(22,2)")
    filled = months.join(monthly, "month", "left").select("month", *[money(F.coalesce(m, F.lit(0))).alias(m) for m in MOVEMENTS])
    net = F.col("new_mrr") + F.col("reactivated_mrr") + F.col("expansion_mrr") - F.col("contraction_mrr") - F.col("churned_mrr")
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)  # one row per calendar month
    closed = filled.withColumn("closing_mrr", money(F.sum(net).over(so_far)))
    return closed.select("month", money(F.col("closing_mrr") - net).alias("opening_mrr"), *MOVEMENTS, "closing_mrr")


ACTIVITY = ("usage_count", "error_count", "ticket_count")


def daily_activity(usage: DataFrame, subscriptions: DataFrame, tickets: DataFrame) -> DataFrame:
    """Usage, errors and submitted tickets per account and day.

    Usage is summed per subscription and day before it meets its owners; a repeated subscription
    row counts its usage again, as in the account usage rollup.
    """
    used = usage.where("subscription_id IS NOT NULL AND usage_date IS NOT NULL").groupBy(
        "subscription_id", F.col("usage_date").alias("day")).agg(F.sum("usage_count").alias("u"), F.sum("error_count").alias("e"))
    owners = (subscriptions.where("subscription_id IS NOT NULL AND account_id IS NOT NULL")
              .groupBy("subscription_id", "account_id").agg(F.count(F.lit(1)).alias("m")))
    zero = F.lit(0).cast("bigint")
    by_usage = used.join(owners, "subscription_id").select(
        "account_id", "day", (F.col("u") * F.col("m")).alias("usage_count"), (F.col("e") * F.col("m")).alias("error_count"), zero.alias("ticket_count"))
    by_ticket = (tickets.where("account_id IS NOT NULL AND submitted_at IS NOT NULL")
                 .groupBy("account_id", F.to_date("submitted_at").alias("day")).agg(F.count(F.lit(1)).alias("ticket_count"))
                 .select("account_id", "day", zero.alias("usage_count"), zero.alias("error_count"), "ticket_count"))
    return by_usage.unionByName(by_ticket).groupBy("account_id", "day").agg(*[F.coalesce(F.sum(a), zero).alias(a) for a in ACTIVITY])


def usage_before_churn(clean: dict[str, DataFrame], windows: tuple[int, ...] = (30, 60, 90)) -> DataFrame:
    """Activity of each churned account before its latest churn, beside the retained accounts' mean."""
    accounts = clean["accounts"].where("account_id IS NOT NULL").select("account_id").distinct()
    events = clean["churn_events"].where("account_id IS NOT NULL").groupBy("account_id").agg(F.max("churn_date").alias("churn_date"))
    churned = accounts.join(events.where("churn_date IS NOT NULL"), "account_id")
    retained = accounts.join(events, "account_id", "left_anti")
    daily = daily_activity(clean["feature_usage"], clean["subscriptions"], clean["support_tickets"])
    spans = F.array(*[F.lit(w) for w in windows])

    def within(rows: DataFrame, *keys: str) -> DataFrame:
        age = F.datediff("churn_date", "day")
        near = rows.where((age >= 1) & (age <= max(windows)))
        spread = near.withColumn("window_days", F.explode(F.filter(spans, lambda w: w >= age)))
        return spread.groupBy(*keys, "window_days").agg(*[F.sum(a).alias(a) for a in ACTIVITY])

    own = within(daily.join(churned, "account_id"), "account_id")
    # Retained accounts are summed per calendar day first, then over the days before each churn date.
    per_day = daily.join(retained, "account_id", "left_semi").groupBy("day").agg(*[F.sum(a).alias(a) for a in ACTIVITY])
    before = churned.select("churn_date").distinct().select(
        "churn_date", F.explode(F.sequence(F.date_sub("churn_date", max(windows)), F.date_sub("churn_date", 1))).alias("day"))
    others = within(before.join(per_day, "day"), "churn_date").select(
        "churn_date", "window_days", *[F.col(a).alias(f"retained_{a}") for a in ACTIVITY])
    grid = with_scalars(churned.withColumn("window_days", F.explode(spans)), retained.agg(F.count(F.lit(1)).alias("_retained")))
    joined = grid.join(own, ["account_id", "window_days"], "left").join(others, ["churn_date", "window_days"], "left")
    return joined.select(
        "account_id", "window_days", "churn_date", *[F.coalesce(a, F.lit(0)).cast("bigint").alias(a) for a in ACTIVITY],
        *[F.try_divide(F.coalesce(f"retained_{a}", F.lit(0)).cast("double"), F.col("_retained").cast("double")).alias(f"retained_mean_{a}")
          for a in ACTIVITY])


def feedback_words(churn: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words per churn reason whose share of comments most exceeds that of other reasons."""
    comments = churn.where("reason_code IS NOT NULL AND feedback_text IS NOT NULL")
    words = F.array_distinct(F.transform(F.regexp_extract_all("feedback_text", F.lit(r"[\p{L}\p{M}]+"), F.lit(0)), F.lower))
    counted = comments.select("reason_code", F.explode(words).alias("word")).groupBy("reason_code", "word").agg(F.count(F.lit(1)).alias("comments"))
    everywhere = counted.withColumn("_word", F.sum("comments").over(Window.partitionBy("word")))  # one row per reason
    sizes = comments.groupBy("reason_code").agg(F.count(F.lit(1)).alias("_own"))
    totals = with_scalars(sizes, sizes.agg(F.sum("_own").alias("_all")))
    share = lambda a, b: F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))
    shares = everywhere.join(totals, "reason_code").select(
        "reason_code", "word", "comments", share(F.col("comments"), F.col("_own")).alias("reason_share"),
        share(F.col("_word") - F.col("comments"), F.col("_all") - F.col("_own")).alias("other_share"))
    order = Window.partitionBy("reason_code").orderBy(F.desc(F.round(F.col("reason_share") - F.col("other_share"), 9)), "word")
    ranked = shares.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("reason_code", "rank", "word", "comments", "reason_share", "other_share")
