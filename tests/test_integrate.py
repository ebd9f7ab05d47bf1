"""Rollups, joins and the account and subscription tables on small hand-built exports."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from churnlens.operators import integrate as I
from churnlens.operators.typing import clean_tables, typed_tables
from tests.conftest import rows
from tests.helpers import raw_tables


@pytest.fixture(scope="module")
def exports(spark):
    return raw_tables(
        spark,
        accounts=[
            {"account_id": "A-1", "plan_tier": "Pro", "seats": "10", "is_trial": "no", "churn_flag": "yes"},
            {"account_id": "A-2", "plan_tier": "Basic", "seats": "5", "is_trial": "1", "churn_flag": "0"},
            {"account_id": "A-3", "plan_tier": "Basic", "seats": None, "is_trial": "0", "churn_flag": "0"},
            {"account_id": " ", "plan_tier": "Pro"},
        ],
        subscriptions=[
            {"subscription_id": "S-1", "account_id": "A-1", "mrr_amount": "100", "arr_amount": "1200",
             "seats": "3", "is_trial": "0", "churn_flag": "1", "auto_renew_flag": "yes"},
            {"subscription_id": "S-2", "account_id": "A-1", "mrr_amount": "50.5", "arr_amount": "606",
             "seats": "2", "is_trial": "1", "churn_flag": "0", "auto_renew_flag": "no"},
            {"subscription_id": "S-2", "account_id": "A-1", "mrr_amount": "50.5", "arr_amount": "606",
             "seats": "2", "is_trial": "1", "churn_flag": "0", "auto_renew_flag": "no"},
            {"subscription_id": "S-3", "account_id": "A-2", "mrr_amount": "0", "arr_amount": "0",
             "seats": "1", "is_trial": "yes", "churn_flag": "no"},
            {"subscription_id": "S-9", "account_id": None, "mrr_amount": "10"},
        ],
        feature_usage=[
            {"usage_id": "U-1", "subscription_id": "S-1", "feature_name": "api", "usage_count": "4",
             "usage_duration_secs": "40", "error_count": "1", "is_beta_feature": "True"},
            {"usage_id": "U-2", "subscription_id": "S-2", "feature_name": "api", "usage_count": "2",
             "usage_duration_secs": "20", "error_count": "0", "is_beta_feature": "False"},
            {"usage_id": "U-2", "subscription_id": "S-2", "feature_name": "sso", "usage_count": None,
             "usage_duration_secs": "10", "error_count": "0", "is_beta_feature": "no"},
            {"usage_id": "U-3", "subscription_id": "S-404", "feature_name": "api", "usage_count": "9"},
        ],
        support_tickets=[
            {"ticket_id": "T-1", "account_id": "A-1", "satisfaction_score": "0", "escalation_flag": "1",
             "resolution_time_hours": "2.5", "first_response_time_minutes": "10"},
            {"ticket_id": "T-2", "account_id": "A-1", "satisfaction_score": "4", "escalation_flag": "0",
             "resolution_time_hours": "1.5", "first_response_time_minutes": "20"},
            {"ticket_id": "T-3", "account_id": "A-1", "satisfaction_score": "5.0", "escalation_flag": "no"},
            {"ticket_id": "T-4", "account_id": "A-2", "satisfaction_score": "0"},
        ],
        churn_events=[
            {"churn_event_id": "C-1", "account_id": "A-1", "churn_date": "2024-01-31", "refund_amount_usd": "10.50",
             "is_reactivation": "1", "preceding_upgrade_flag": "0", "preceding_downgrade_flag": None},
            {"churn_event_id": "C-2", "account_id": "A-1", "churn_date": "2024-03-01", "refund_amount_usd": "1,000"},
        ],
    )


def test_support_means_with_and_without_unrated(spark, exports):
    typed = typed_tables(exports)
    clean = clean_tables(exports)
    staged = {r["account_id"]: r for r in rows(I.support_summary(typed["support_tickets"]))}
    rolled = {r["account_id"]: r for r in rows(I.support_rollup(clean["support_tickets"]))}
    assert staged["A-1"]["avg_satisfaction_score"] == pytest.approx(3.0)
    assert rolled["A-1"]["avg_satisfaction_score"] == pytest.approx(4.5)
    assert rolled["A-2"]["avg_satisfaction_score"] is None
    assert staged["A-1"]["escalation_count"] == 1 and rolled["A-1"]["escalated_ticket_count"] == 1.0


def test_account_usage_counts_features_once_and_multiplies_repeats(spark, exports):
    clean = clean_tables(exports)
    acc = {r["account_id"]: r for r in rows(I.account_usage_rollup(clean["feature_usage"], clean["subscriptions"]))}
    a1 = acc["A-1"]
    # S-2 has two identical subscription rows, so its two usage rows count twice.
    assert a1["usage_event_count"] == 1 + 2 * 2
    assert a1["total_usage_count"] == 4 + 2 * 2
    assert a1["unique_features_used"] == 2
    assert a1["beta_feature_usage_rate"] == pytest.approx(1 / 5)
    assert a1["avg_usage_count"] == pytest.approx((4 + 2 * 2) / 3)
    assert set(acc) == {"A-1"}  # the orphan S-404 usage and the null-account S-9 are dropped


def test_account_usage_matches_materialised_join(spark, exports):
    clean = clean_tables(exports)
    usage, subs = clean["feature_usage"], clean["subscriptions"]
    fast = I.account_usage_rollup(usage, subs)
    joined = usage.where(F.col("subscription_id").isNotNull()).join(
        subs.where(F.col("account_id").isNotNull()).select("subscription_id", "account_id"), "subscription_id")
    slow = joined.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("usage_event_count"),
        F.sum("usage_count").alias("total_usage_count"),
        F.count_distinct("feature_name").alias("unique_features_used"),
    )
    a = {r["account_id"]: (r["usage_event_count"], r["total_usage_count"], r["unique_features_used"]) for r in rows(fast)}
    b = {r["account_id"]: (r["usage_event_count"], r["total_usage_count"], r["unique_features_used"]) for r in rows(slow)}
    assert a == b


def test_account_table_fills_numeric_gaps_with_zero(spark, exports):
    table = I.account_table(clean_tables(exports))
    assert len(table.columns) == 43
    by_id = {r["account_id"]: r for r in rows(table)}
    a3 = by_id["A-3"]
    assert a3["subscription_count"] == 0 and a3["total_mrr"] == 0 and a3["seats"] == 0
    assert a3["avg_satisfaction_score"] == 0.0 and a3["churn_event_count"] == 0
    a1 = by_id["A-1"]
    assert a1["subscription_count"] == 3 and float(a1["total_mrr"]) == pytest.approx(201.0)
    assert a1["trial_subscription_count"] == 2.0 and a1["churn_flag_num"] == 1.0
    assert float(a1["total_refund_amount_usd"]) == pytest.approx(10.5)  # "1,000" does not parse
    assert table.count() == 4  # every account row, including the blank-key one


def test_subscription_table_shape_and_target(spark, exports):
    table = I.subscription_table(clean_tables(exports))
    assert len(table.columns) == 46
    assert table.count() == 5
    by_id = {}
    for r in rows(table):
        by_id.setdefault(r["subscription_id"], r)
    assert by_id["S-1"]["target_churn_subscription"] == 1
    assert by_id["S-1"]["account_ticket_count"] == 3
    assert by_id["S-9"]["account_ticket_count"] == 0


def test_base_keeps_accounts_without_subscriptions(spark, exports):
    typed = typed_tables(exports)
    base = I.account_subscription_base(typed["accounts"], typed["subscriptions"])
    assert len(base.columns) == 23
    got = sorted((r["account_id"], r["subscription_id"]) for r in base.collect() if r["account_id"])
    assert got == [("A-1", "S-1"), ("A-1", "S-2"), ("A-1", "S-2"), ("A-2", "S-3"), ("A-3", None)]
    assert base.count() == 6  # the blank-key account row appears once, unmatched
    wide = I.analytical_customer_base(typed)
    assert len(wide.columns) == 42 and wide.count() == 6


def test_rollups_survive_repartitioning(spark, exports):
    clean = clean_tables(exports)
    a = rows(I.account_table(clean), "account_id")
    shuffled = {t: df.repartition(7) for t, df in clean.items()}
    b = rows(I.account_table(shuffled), "account_id")
    assert a == b


def test_means_of_nothing_can_stay_null(spark, exports):
    clean = clean_tables(exports)
    found = {r.account_id: r for r in I.account_table(clean, fill_means=False).select(
        "account_id", "avg_satisfaction_score", "ticket_count").collect()}
    assert found["A-1"].avg_satisfaction_score == 4.5
    assert found["A-2"].avg_satisfaction_score is None and found["A-3"].avg_satisfaction_score is None
    assert found["A-3"].ticket_count == 0
