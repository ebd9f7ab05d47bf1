"""Reports on five empty tables, and on tables with a column that never has a value."""

import pytest

from churnlens.operators import analytics, integrate, quality
from churnlens.operators.typing import clean_table
from churnlens.schemas import TABLES
from tests.helpers import raw_tables


@pytest.fixture(scope="module")
def empty(spark):
    return {t: clean_table(df, t) for t, df in raw_tables(spark).items()}


def test_reports_keep_their_rows(spark, empty):
    assert len(quality.numeric_describe(empty).collect()) == 12
    assert all(r["count"] == 0 and r["median"] is None for r in quality.numeric_describe(empty).collect())
    for report, table in ((analytics.support_kpis, "support_tickets"), (analytics.churn_kpis, "churn_events"), (analytics.usage_kpis, "feature_usage")):
        [row] = report(empty[table]).collect()
        assert row[0] == row[1] == 0  # rows and distinct keys
    assert len(analytics.feature_adoption(integrate.subscription_usage_rollup(empty["feature_usage"])).collect()) == 7


def test_column_without_values(spark):
    tickets = [{"ticket_id": f"T-{i}", "priority": "low", "first_response_time_minutes": str(i)} for i in range(5)]
    tables = {t: clean_table(df, t) for t, df in raw_tables(spark, support_tickets=tickets).items()}
    found = {(r.table_name, r.column_name): (r["count"], r["median"]) for r in quality.numeric_describe(tables).collect()}
    assert found["support_tickets", "first_response_time_minutes"] == (5, 2.0) and found["support_tickets", "resolution_time_hours"] == (0, None)


def test_repeated_rows_are_counted_exactly(spark):
    rows = [{"account_id": a, "industry": b} for a, b in (("x", None), (None, "x"), ("x", None), ("y", "z"), ("x", None))]
    found = {r.table_name: tuple(r)[1:] for r in quality.duplicate_row_counts(raw_tables(spark, accounts=rows)).collect()}
    assert found["accounts"] == (5, 3, 2) and set(found) == set(TABLES) and found["subscriptions"] == (0, 0, 0)


def test_no_row_is_copied_for_distinct_counts(spark, empty):
    plan = analytics.usage_kpis(empty["feature_usage"])._jdf.queryExecution().optimizedPlan().toString()
    assert "Expand" not in plan
