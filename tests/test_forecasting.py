"""The churn forecast uses nothing dated on or after a snapshot and beats chance."""

from __future__ import annotations

from churnlens.operators.typing import clean_tables
from churnlens.plans import forecasting
from churnlens.sources.sinks import read_published
from tests.helpers import raw_tables


def test_later_rows_change_no_feature(spark):
    rows = {
        "accounts": [{"account_id": "a"}],
        "subscriptions": [{"subscription_id": "s", "account_id": "a", "start_date": "2024-01-05", "mrr_amount": "10"}],
        "feature_usage": [{"subscription_id": "s", "usage_date": "2024-06-01", "usage_count": "3"}],
        "support_tickets": [{"account_id": "a", "submitted_at": "2024-06-30 23:00:00"}],
    }
    later = {
        "accounts": rows["accounts"] * 2,
        "subscriptions": [{**rows["subscriptions"][0], "end_date": "2024-07-01"}, {"subscription_id": "s", "account_id": "a", "start_date": "2024-07-01", "mrr_amount": "9"}],
        "feature_usage": rows["feature_usage"] + [{"subscription_id": "s", "usage_date": "2024-07-01", "usage_count": "5"}],
        "support_tickets": [{**rows["support_tickets"][0], "closed_at": "2024-07-01 00:00:00"}],
        "churn_events": [{"account_id": "a", "churn_date": "2024-09-28"}],
    }
    first, second = (forecasting.snapshot_features(clean_tables(raw_tables(spark, **r)), ("2024-07-01",)).collect() for r in (rows, later))
    assert len(first) == len(second) == 1
    assert first[0][:-1] == second[0][:-1] and (first[0].churned_90d, second[0].churned_90d) == (0, 1)
    assert (first[0].usage_count_90d, first[0].running_mrr, first[0].open_tickets) == (3, 10, 1)


def test_forecast_beats_chance(spark, data_dir):
    found = forecasting.churn_early_warning(spark, str(data_dir / "sf0.01")).collect()
    assert len({r.account_id for r in found}) == len(found) and all(0 <= r.probability <= 1 for r in found)
    metrics = read_published(spark, "churn_early_warning_metrics").first()
    assert metrics.roc_auc > 0.5
