"""Forecast which accounts churn within 90 days, from what was known at each quarter's start."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators.evaluation import binary_metrics
from churnlens.operators.sampling import with_class_weights
from churnlens.plans.tables import clean
from churnlens.session import new_run_dir
from churnlens.sources.sinks import publish

SNAPSHOTS = ("2023-04-01", "2023-07-01", "2023-10-01", "2024-01-01", "2024-04-01", "2024-07-01", "2024-10-01")
HORIZON_DAYS = 90
KEY = ["account_id", "snapshot_date"]


def snapshot_features(tables: dict[str, DataFrame], snapshots: tuple[str, ...] = SNAPSHOTS) -> DataFrame:
    """One row per account and snapshot date: what was known before that date, and ``churned_90d``.

    Only rows dated before the snapshot count, and an end or closing date on or after it is
    treated as not yet set.  Flags carry no date, so they are left out.
    """
    dates = F.array(*[F.lit(s).cast("date") for s in snapshots])
    snap = F.col("snapshot_date")

    def known(df: DataFrame, day: str) -> DataFrame:
        return df.withColumn("snapshot_date", F.explode(F.filter(dates, lambda s: s > F.to_date(day))))

    recent = lambda day, value: F.sum(F.when(F.datediff(snap, day) <= HORIZON_DAYS, value))
    # Adding up before the shuffle would keep nearly all keys of a task in memory, so rows are dealt first; the day spreads busy subscriptions.
    usage = tables["feature_usage"].where("subscription_id IS NOT NULL").select("subscription_id", "usage_date", "usage_count", "error_count")
    used = known(usage.repartition("subscription_id", "usage_date"), "usage_date").groupBy("subscription_id", "snapshot_date").agg(
        F.sum("usage_count").alias("u"), recent("usage_date", F.col("usage_count")).alias("u90"), recent("usage_date", F.col("error_count")).alias("e90"))
    started = known(tables["subscriptions"].where("account_id IS NOT NULL"), "start_date")
    owners = started.where("subscription_id IS NOT NULL").select("subscription_id", *KEY).distinct()
    by_usage = used.join(owners, ["subscription_id", "snapshot_date"]).groupBy(*KEY).agg(
        F.sum("u").alias("usage_count"), F.sum("u90").alias("usage_count_90d"), F.sum("e90").alias("error_count_90d"))
    ended = F.coalesce(F.col("end_date") < snap, F.lit(False))
    by_revenue = started.groupBy(*KEY).agg(
        F.sum(F.when(~ended, F.col("mrr_amount"))).alias("running_mrr"), F.count_if(~ended).alias("running_subscriptions"),
        F.count_if(ended).alias("ended_subscriptions"))
    closed = F.coalesce(F.to_date("closed_at") < snap, F.lit(False))
    by_support = known(tables["support_tickets"].where("account_id IS NOT NULL"), "submitted_at").groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("tickets"), recent("submitted_at", F.lit(1)).alias("tickets_90d"), F.count_if(~closed).alias("open_tickets"),
        F.avg(F.when(closed, F.datediff("closed_at", "submitted_at"))).alias("days_to_close"))
    events = tables["churn_events"].where("account_id IS NOT NULL AND churn_date IS NOT NULL")
    by_churn = known(events, "churn_date").groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("churn_events"), recent("churn_date", F.lit(1)).alias("churn_events_90d"))
    ahead = F.filter(dates, lambda s: (s <= F.col("churn_date")) & (F.datediff("churn_date", s) < HORIZON_DAYS))
    labels = events.select("account_id", F.explode(ahead).alias("snapshot_date")).distinct().withColumn("churned_90d", F.lit(1))
    out = tables["accounts"].where("account_id IS NOT NULL").select("account_id").distinct().withColumn("snapshot_date", F.explode(dates))
    for part in (by_usage, by_revenue, by_support, by_churn, labels):
        out = out.join(part, KEY, "left")
    return out.select(*KEY, *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in out.columns if c not in (*KEY, "churned_90d")],
                      F.coalesce("churned_90d", F.lit(0)).alias("churned_90d"))


def churn_early_warning(spark: SparkSession, source_dir: str) -> DataFrame:
    """Learn from all snapshots but the last and score every account for the last.

    Publishes ``churn_snapshots`` (features) and ``churn_early_warning_metrics``, and saves the
    fitted pipeline in the run's ``model`` folder.
    """
    run_dir = new_run_dir(spark, "churn_early_warning")
    table = publish(snapshot_features(clean(spark, source_dir)), "churn_snapshots", run_dir)
    latest = F.col("snapshot_date") == F.lit(SNAPSHOTS[-1]).cast("date")
    features = [c for c in table.columns if c not in (*KEY, "churned_90d")]
    model = Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True),
        LogisticRegression(labelCol="churned_90d", weightCol="weight", regParam=0.01, standardization=False),
    ]).fit(with_class_weights(table.where(~latest), "churned_90d"))
    model.save(f"{run_dir}/model")
    scored = model.transform(table.where(latest)).select(
        "account_id", "churned_90d", vector_to_array("probability")[1].alias("probability"), F.col("prediction").cast("int").alias("prediction"))
    publish(binary_metrics(scored.withColumn("model", F.lit("logistic")), "churned_90d"), "churn_early_warning_metrics", run_dir)
    return scored.drop("prediction")
