"""The staging job: raw exports to strictly typed tables and the wide analytical table.

Raw exports are read with every column as text, typed strictly, checked for key
uniqueness and orphans (the checks report and gate nothing), and joined into the
account-by-subscription analytical table.  Typed tables and the wide table are published
as fresh snapshots, so rerunning on the same input gives the same tables and never
appends copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlens.operators import integrate as I
from churnlens.operators import quality as Q
from churnlens.operators.typing import typed_table
from churnlens.plans.tables import raw, typed
from churnlens.session import new_run_dir
from churnlens.sources.sinks import publish


def _typed_published(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    df = typed_table(raw(spark, source_dir)[table], table)
    return publish(df, f"typed_{table}")


def typed_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Strictly typed accounts, written as the ``typed_accounts`` table."""
    return _typed_published(spark, source_dir, "accounts")


def typed_subscriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Strictly typed subscriptions, written as the ``typed_subscriptions`` table."""
    return _typed_published(spark, source_dir, "subscriptions")


def typed_feature_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Strictly typed usage events (repeated usage ids kept), written as a table."""
    return _typed_published(spark, source_dir, "feature_usage")


def typed_support_tickets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Strictly typed support tickets with strict date-time shapes, written as a table."""
    return _typed_published(spark, source_dir, "support_tickets")


def typed_churn_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Strictly typed churn events, written as the ``typed_churn_events`` table."""
    return _typed_published(spark, source_dir, "churn_events")


def account_subscription_base(spark: SparkSession, source_dir: str) -> DataFrame:
    t = typed(spark, source_dir)
    return I.account_subscription_base(t["accounts"], t["subscriptions"])


def usage_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return I.usage_summary(typed(spark, source_dir)["feature_usage"])


def support_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return I.support_summary(typed(spark, source_dir)["support_tickets"])


def churn_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return I.churn_summary(typed(spark, source_dir)["churn_events"])


def analytical_customer_base(spark: SparkSession, source_dir: str) -> DataFrame:
    return I.analytical_customer_base(typed(spark, source_dir))


def raw_table_census(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row and column counts of the raw tables and their typed forms."""
    r = raw(spark, source_dir)
    return Q.table_census({"raw": r, "typed": {t: typed_table(df, t) for t, df in r.items()}})


def key_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.key_profile(typed(spark, source_dir))


def duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.duplicate_keys(typed(spark, source_dir))


def orphan_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.orphan_counts(typed(spark, source_dir))


def run_staging(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> dict[str, DataFrame]:
    """Run the staging job and return its published tables and check reports.

    Typed tables are written first and every later step reads them back, so the checks
    and the wide table share one typing pass.
    """
    run_dir = output_dir or new_run_dir(spark, "staging")
    written = {
        t: publish(typed_table(df, t), f"typed_{t}", run_dir)
        for t, df in raw(spark, source_dir).items()
    }
    checks = {
        "key_profile": publish(Q.key_profile(written), "key_profile", run_dir),
        "duplicate_keys": publish(Q.duplicate_keys(written), "duplicate_keys", run_dir),
        "orphan_counts": publish(Q.orphan_counts(written), "orphan_counts", run_dir),
    }
    I.account_subscription_base(written["accounts"], written["subscriptions"]).createOrReplaceTempView(
        "account_subscription_base")
    I.usage_summary(written["feature_usage"]).createOrReplaceTempView("usage_summary")
    I.support_summary(written["support_tickets"]).createOrReplaceTempView("support_summary")
    I.churn_summary(written["churn_events"]).createOrReplaceTempView("churn_summary")
    wide = publish(I.analytical_customer_base(written), "analytical_customer_base", run_dir)
    return {**{f"typed_{t}": df for t, df in written.items()}, **checks,
            "analytical_customer_base": wide}


def staging_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole staging job; returns the published wide account-by-subscription table."""
    return run_staging(spark, source_dir)["analytical_customer_base"]
