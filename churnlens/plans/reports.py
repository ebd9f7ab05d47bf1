"""Descriptive reports over the cleaned tables and the account table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlens.operators import analytics as A
from churnlens.operators import integrate as I
from churnlens.plans.tables import account_table, clean, subscription_table


def dimension_frequencies(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.dimension_frequencies(clean(spark, source_dir))


def customer_base_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    c = clean(spark, source_dir)
    return A.customer_base_kpis(c["accounts"], c["subscriptions"])


def revenue_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.revenue_kpis(clean(spark, source_dir)["subscriptions"])


def revenue_by_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.revenue_by_plan(clean(spark, source_dir)["subscriptions"])


def revenue_by_billing(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.revenue_by_billing(clean(spark, source_dir)["subscriptions"])


def churn_rate_by_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    c = clean(spark, source_dir)
    return A.churn_rate_by_dimension(c["accounts"], c["subscriptions"])


def revenue_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.revenue_concentration(clean(spark, source_dir)["subscriptions"])


def refund_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.refund_concentration(clean(spark, source_dir)["churn_events"])


def usage_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.usage_kpis(clean(spark, source_dir)["feature_usage"])


def top_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.top_features(clean(spark, source_dir)["feature_usage"])


def feature_adoption(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.feature_adoption(I.subscription_usage_rollup(clean(spark, source_dir)["feature_usage"]))


def usage_by_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    c = clean(spark, source_dir)
    return A.usage_by_plan(I.subscription_usage_rollup(c["feature_usage"]), c["subscriptions"])


def feature_error_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.feature_error_rates(clean(spark, source_dir)["feature_usage"])


def support_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.support_kpis(clean(spark, source_dir)["support_tickets"])


def support_by_priority(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.support_by_priority(clean(spark, source_dir)["support_tickets"])


def support_burden_top(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.support_burden_top(I.support_rollup(clean(spark, source_dir)["support_tickets"]))


def churn_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.churn_kpis(clean(spark, source_dir)["churn_events"])


def refunds_by_reason(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.refunds_by_reason(clean(spark, source_dir)["churn_events"])


def repeat_churners(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.repeat_churners(clean(spark, source_dir)["churn_events"])


def churn_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Do churned accounts differ from retained ones in revenue, usage and support?"""
    return A.churn_comparison(account_table(spark, source_dir))


def account_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Low, Medium or High label of every account row in four measures."""
    labels = [c for c, _ in A.SEGMENT_SOURCES]
    return A.account_segments(account_table(spark, source_dir)).select("account_id", *labels)


def churn_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.churn_by_segment(A.account_segments(account_table(spark, source_dir), keep=["churn_flag_num"]))


def plan_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.plan_profile(account_table(spark, source_dir))


def correlation_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.correlation_matrix(account_table(spark, source_dir))


def risk_score_top(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.risk_score_top(account_table(spark, source_dir))


# ------------------------------------------------------------------ integration tables


def subscription_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return I.subscription_rollup(clean(spark, source_dir)["subscriptions"])


def account_usage_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    c = clean(spark, source_dir)
    return I.account_usage_rollup(c["feature_usage"], c["subscriptions"])


def subscription_usage_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return I.subscription_usage_rollup(clean(spark, source_dir)["feature_usage"])


def support_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return I.support_rollup(clean(spark, source_dir)["support_tickets"])


def churn_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return I.churn_rollup(clean(spark, source_dir)["churn_events"])


def account_table_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 43-column account table."""
    return account_table(spark, source_dir)


def subscription_table_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 46-column subscription table."""
    return subscription_table(spark, source_dir)


def class_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    return I.class_balance(account_table(spark, source_dir), subscription_table(spark, source_dir))


def approx_feature_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    c = clean(spark, source_dir)
    return A.approx_feature_reach(c["feature_usage"], c["subscriptions"])


def approx_duration_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.approx_duration_quantiles(clean(spark, source_dir)["feature_usage"])


def cohort_churn(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.cohort_churn(account_table(spark, source_dir))


def churn_reason_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.churn_reason_trend(clean(spark, source_dir)["churn_events"])
