"""Staging queries against DuckDB SQL stating their expected results, row for row (as multisets)."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb
import pytest

from churnlens.plans import cleaning, modelling, reports, staging
from churnlens.plans.cleaning_sql import CLEANING_EXPECTED_SQL
from churnlens.plans.lifetime_sql import LIFETIME_EXPECTED_SQL
from churnlens.plans.modelling_sql import MODELLING_EXPECTED_SQL
from churnlens.plans.reports_sql import REPORTS_EXPECTED_SQL
from churnlens.plans.staging_sql import STAGING_EXPECTED_SQL
from churnlens.schemas import TABLES
from churnlens.streaming import alerts

QUERIES = {
    "typed_accounts": staging.typed_accounts,
    "typed_subscriptions": staging.typed_subscriptions,
    "typed_feature_usage": staging.typed_feature_usage,
    "typed_support_tickets": staging.typed_support_tickets,
    "typed_churn_events": staging.typed_churn_events,
    "usage_summary": staging.usage_summary,
    "support_summary": staging.support_summary,
    "churn_summary": staging.churn_summary,
    "account_subscription_base": staging.account_subscription_base,
    "analytical_customer_base": staging.analytical_customer_base,
    "key_profile": staging.key_profile,
    "duplicate_keys": staging.duplicate_keys,
    "orphan_counts": staging.orphan_counts,
    "raw_table_census": staging.raw_table_census,
    "duplicate_row_counts": cleaning.duplicate_row_counts,
    "clean_accounts": cleaning.clean_accounts,
    "clean_subscriptions": cleaning.clean_subscriptions,
    "clean_feature_usage": cleaning.clean_feature_usage,
    "clean_support_tickets": cleaning.clean_support_tickets,
    "clean_churn_events": cleaning.clean_churn_events,
    "subscription_rollup": reports.subscription_rollup,
    "account_usage_rollup": reports.account_usage_rollup,
    "subscription_usage_rollup": reports.subscription_usage_rollup,
    "support_rollup": reports.support_rollup,
    "churn_rollup": reports.churn_rollup,
    "account_table": reports.account_table_report,
    "revenue_kpis": reports.revenue_kpis,
    "usage_kpis": reports.usage_kpis,
    "churn_comparison": reports.churn_comparison,
    "dimension_frequencies": reports.dimension_frequencies,
    "customer_base_kpis": reports.customer_base_kpis,
    "revenue_by_plan": reports.revenue_by_plan,
    "revenue_by_billing": reports.revenue_by_billing,
    "churn_rate_by_dimension": reports.churn_rate_by_dimension,
    "support_kpis": reports.support_kpis,
    "support_by_priority": reports.support_by_priority,
    "churn_kpis": reports.churn_kpis,
    "refunds_by_reason": reports.refunds_by_reason,
    "business_rule_counts": cleaning.business_rule_counts,
    "zero_usage_audit": cleaning.zero_usage_audit,
    "arr_consistency": cleaning.arr_consistency,
    "zero_revenue_audit": cleaning.zero_revenue_audit,
    "temporal_violations": cleaning.temporal_violations,
    "satisfaction_audit": cleaning.satisfaction_audit,
    "top_features": reports.top_features,
    "feature_error_rates": reports.feature_error_rates,
    "repeat_churners": reports.repeat_churners,
    "support_burden_top": reports.support_burden_top,
    "usage_by_plan": reports.usage_by_plan,
    "plan_profile": reports.plan_profile,
    "risk_score_top": reports.risk_score_top,
    "account_features": modelling.account_features,
    "subscription_table": reports.subscription_table_report,
    "subscription_features": modelling.subscription_features,
    "class_balance": reports.class_balance,
    "feature_quality": modelling.feature_quality,
    "bounded_rate_checks": modelling.bounded_rate_checks,
    "chi_square_tests": modelling.chi_square_tests,
    "value_domains": cleaning.value_domains,
    "numeric_describe": cleaning.numeric_describe,
    "missing_profile": cleaning.missing_profile,
    "unparsed_values": cleaning.unparsed_values,
    "revenue_concentration": reports.revenue_concentration,
    "refund_concentration": reports.refund_concentration,
    "feature_adoption": reports.feature_adoption,
    "correlation_matrix": reports.correlation_matrix,
    "churn_by_segment": reports.churn_by_segment,
    "account_segments": reports.account_segments,
    "cohort_churn": reports.cohort_churn,
    "churn_reason_trend": reports.churn_reason_trend,
    "usage_drop_alerts": alerts.usage_drop_alerts,
    "adjusted_churn_odds": modelling.adjusted_churn_odds,
    "typing_differences": cleaning.typing_differences,
}
EXPECTED_SQL = {**LIFETIME_EXPECTED_SQL, **STAGING_EXPECTED_SQL, **CLEANING_EXPECTED_SQL, **REPORTS_EXPECTED_SQL, **MODELLING_EXPECTED_SQL}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _sorted(rows):
    """Normalised rows in a stable order (floats rounded only for ordering)."""
    normed = [tuple(_norm(v) for v in r) for r in rows]

    def key(row):
        return tuple((v is None, round(v, 4) if isinstance(v, float) else v if v is not None else 0,
                      type(v).__name__) for v in row)

    return sorted(normed, key=lambda r: repr(key(r)))


def _same(got, expected):
    assert len(got) == len(expected)
    for a, b in zip(got, expected):
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                assert x == pytest.approx(y, rel=1e-9, abs=1e-9)
            else:
                assert x == y


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def source(request, data_dir):
    path = data_dir / request.param
    if not path.exists():
        pytest.skip(f"{path} not present")
    con = duckdb.connect()
    con.execute("SET enable_progress_bar = false")
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    return str(path), con


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_expected_sql(spark, source, name):
    path, con = source
    ours = QUERIES[name](spark, path)
    theirs = con.execute(EXPECTED_SQL[name])
    cols = [d[0] for d in theirs.description]
    expected = _sorted(theirs.fetchall())
    got = _sorted(tuple(r[c] for c in cols) for r in ours.collect())
    _same(got, expected)
