"""The cleaning job: lenient typing of the raw exports, quality audits and CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators import features as FE
from churnlens.operators import integrate as I
from churnlens.operators import quality as Q
from churnlens.operators.frames import union_all
from churnlens.operators.typing import clean_table
from churnlens.operators.typing import typing_differences as differences_of
from churnlens.plans.tables import clean, raw
from churnlens.session import new_run_dir
from churnlens.sources.sinks import export_csv, publish, read_back_csv


def clean_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_table(raw(spark, source_dir)["accounts"], "accounts")


def clean_subscriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_table(raw(spark, source_dir)["subscriptions"], "subscriptions")


def clean_feature_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_table(raw(spark, source_dir)["feature_usage"], "feature_usage")


def clean_support_tickets(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_table(raw(spark, source_dir)["support_tickets"], "support_tickets")


def clean_churn_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_table(raw(spark, source_dir)["churn_events"], "churn_events")


def missing_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.missing_profile(clean(spark, source_dir))


def duplicate_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.duplicate_row_counts(raw(spark, source_dir))


def temporal_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.temporal_violations(clean(spark, source_dir))


def unparsed_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.unparsed_values(raw(spark, source_dir))


def value_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.value_domains(clean(spark, source_dir))


def numeric_describe(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.numeric_describe(clean(spark, source_dir))


def business_rule_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.business_rule_counts(clean(spark, source_dir))


def satisfaction_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.satisfaction_audit(clean(spark, source_dir)["support_tickets"])


def zero_revenue_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.zero_revenue_audit(clean(spark, source_dir)["subscriptions"])


def arr_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.arr_consistency(clean(spark, source_dir)["subscriptions"])


def zero_usage_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.zero_usage_audit(clean(spark, source_dir)["feature_usage"])


def typing_differences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where the staging tables and the cleaned tables would give a report different values."""
    return union_all([differences_of(df, table) for table, df in raw(spark, source_dir).items()])


def fingerprint(df: DataFrame) -> DataFrame:
    """One row: the row count and two order-independent sums of 64-bit row hashes.

    Two tables with the same rows (as a multiset) have the same fingerprint; comparing
    fingerprints costs one aggregation per table instead of shuffling every row.  Hashes pass
    over nulls, so which columns are null is hashed too; otherwise shifted columns would match.
    """
    cols = [x for c in df.columns for x in (F.col(c), F.col(c).isNull())]
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.xxhash64(*cols).cast("decimal(38,0)")).alias("h1"),
        F.sum(F.hash(*cols).cast("decimal(38,0)")).alias("h2"),
    )


def run_cleaning_export(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> dict[str, DataFrame]:
    """Clean, audit and export; every export is read back and compared with its source.

    Returns the audit reports and ``exports``, one row per dataset with its row count.
    Exports go to a fresh folder of this run, never to the input folder.  Raises if an
    export does not read back with the same rows.
    """
    run_dir = output_dir or new_run_dir(spark, "cleaning")
    if run_dir.rstrip("/") == source_dir.rstrip("/"):
        raise ValueError("the export folder must differ from the input folder")
    rows = []

    def export(df: DataFrame, name: str) -> DataFrame:
        """Write a dataset once and export that, so later datasets build on it too."""
        snapshot = publish(df, f"{name}_snapshot", run_dir + "/snapshots")
        path = f"{run_dir}/csv/{name}"
        export_csv(snapshot, path)
        written, read = fingerprint(snapshot).first(), fingerprint(read_back_csv(spark, path, snapshot.schema)).first()
        if written != read:
            raise ValueError(f"export {name} does not read back unchanged")
        rows.append((name, written["rows"]))
        return snapshot

    c = {table: export(df, f"{table}_clean") for table, df in clean(spark, source_dir).items()}
    accounts = export(I.account_table(c), "account_analytical")
    subscriptions = export(I.subscription_table(c), "subscription_analytical")
    export(FE.account_features(accounts), "account_features")
    export(FE.subscription_features(subscriptions), "subscription_features")
    reports = {
        "missing_profile": publish(Q.missing_profile(c), "missing_profile", run_dir),
        "duplicate_row_counts": publish(Q.duplicate_row_counts(raw(spark, source_dir)), "duplicate_row_counts", run_dir),
        "temporal_violations": publish(Q.temporal_violations(c), "temporal_violations", run_dir),
        "unparsed_values": publish(Q.unparsed_values(raw(spark, source_dir)), "unparsed_values", run_dir),
    }
    reports["exports"] = spark.createDataFrame(rows, "dataset string, row_count bigint")
    return reports


def quality_cleaning_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole cleaning job; returns one row per exported dataset with its row count."""
    return run_cleaning_export(spark, source_dir)["exports"]
