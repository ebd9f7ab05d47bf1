"""Alerts for accounts whose usage falls sharply from one quarter to the next.

Usage files are read as a stream.  Each batch is summed per subscription and quarter, then given to
the accounts that own the subscriptions, and kept as in :mod:`churnlens.streaming.usage`: a row counts
once, however late it comes and however often the job is stopped.  A late row can raise an alert or
take one back; ``changes`` records both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators.typing import clean_table
from churnlens.plans.tables import clean
from churnlens.session import new_run_dir
from churnlens.streaming.usage import current_total, drain, usage_file_stream

KEYS = ["account_id", "quarter"]
FIRST_QUARTER, LAST_QUARTER = "2023-01-01", "2024-10-01"


def drop_alerts(sums: DataFrame) -> DataFrame:
    """Quarters in which an account used less than half as much as in the quarter before, from sums per account and quarter."""
    covered = F.col("quarter").between(F.lit(FIRST_QUARTER).cast("date"), F.lit(LAST_QUARTER).cast("date"))
    both = sums.where(covered).select("account_id", F.inline(F.array(
        F.struct("quarter", "usage_count", F.lit(0).cast("bigint").alias("previous_usage_count")),
        F.struct(F.add_months("quarter", 3).alias("quarter"), F.lit(0).cast("bigint").alias("usage_count"), F.col("usage_count").alias("previous_usage_count")))))
    quarters = both.where(F.col("quarter") <= F.lit(LAST_QUARTER).cast("date")).groupBy(*KEYS).agg(
        F.sum("usage_count").alias("usage_count"), F.sum("previous_usage_count").alias("previous_usage_count"))
    return quarters.where("previous_usage_count > 0 AND 2 * usage_count < previous_usage_count")


def alert_changes(now: DataFrame, before: DataFrame) -> DataFrame:
    """Alerts that were ``raised``, ``withdrawn`` or ``updated`` (still standing, with other figures)."""
    current, earlier = (drop_alerts(sums).select(*KEYS, F.struct("usage_count", "previous_usage_count").alias(side))
                        for sums, side in ((now, "current"), (before, "earlier")))
    change = F.when(F.col("earlier").isNull(), "raised").when(F.col("current").isNull(), "withdrawn").otherwise("updated")
    figures = F.coalesce("current", "earlier")
    return current.join(earlier, KEYS, "full").where(~F.col("current").eqNullSafe(F.col("earlier"))).select(
        *KEYS, change.alias("change"), figures["usage_count"].alias("usage_count"), figures["previous_usage_count"].alias("previous_usage_count"))


def usage_drop_alerts(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Alerts as they stand after all usage files in ``source_dir``; calling it again with the same
    ``output_dir`` goes on with files that arrived since."""
    out = output_dir or new_run_dir(spark, "usage_drop_alerts")
    owners = (clean(spark, source_dir)["subscriptions"].where("subscription_id IS NOT NULL AND account_id IS NOT NULL")
              .groupBy("subscription_id", "account_id").agg(F.count(F.lit(1)).alias("times")))

    def per_account(batch: DataFrame, keys: list[str]) -> DataFrame:
        used = batch.groupBy("subscription_id", "quarter").agg(F.sum("usage_count").alias("used"))
        return used.join(owners, "subscription_id").groupBy(*keys).agg(
            F.coalesce(F.sum(F.col("used") * F.col("times")), F.lit(0)).cast("bigint").alias("usage_count"))

    stream = clean_table(usage_file_stream(spark, source_dir, max_files_per_trigger), "feature_usage").withColumn(
        "quarter", F.trunc("usage_date", "quarter"))
    drain(stream.where(F.col("subscription_id").isNotNull()), out, KEYS, ["account_id"], alert_changes, per_account)
    return drop_alerts(current_total(spark, out, KEYS))
