"""Usage rows are dealt by key before they are added up, so a task holds its share of the keys only."""

from churnlens.operators.gating import judge_rows
from churnlens.operators.integrate import subscription_usage_rollup, usage_summary
from churnlens.operators.typing import clean_table, typed_table
from churnlens.plans.forecasting import snapshot_features
from churnlens.schemas import RAW_COLUMNS, TABLES, raw_schema
from churnlens.streaming.usage import partial_usage

ROWS = [("U-1", "S-1", "2024-01-01", "search", "2", "10", "0", "True"), ("U-2", "S-1", "2024-01-02", "search", "3", None, "1", "False"),
        ("U-3", "S-1", "2024-01-02", None, "1", "20", "0", None), ("U-4", None, "2024-01-02", "export", "7", "5", "0", "no")]


def raw_usage(spark):
    names = ["usage_id", "subscription_id", "usage_date", "feature_name", "usage_count", "usage_duration_secs", "error_count", "is_beta_feature"]
    return spark.createDataFrame(ROWS, ", ".join(f"{c} string" for c in names)).select(*RAW_COLUMNS["feature_usage"]).to(raw_schema("feature_usage"))


def dealt_first(df) -> bool:
    return "RepartitionByExpression" in df._jdf.queryExecution().optimizedPlan().toString()


def test_rollups_deal_rows_first(spark):
    lenient = subscription_usage_rollup(clean_table(raw_usage(spark), "feature_usage"))
    strict = usage_summary(typed_table(raw_usage(spark), "feature_usage"))
    assert dealt_first(lenient) and dealt_first(strict)
    (row,) = lenient.collect()
    assert (row.usage_event_count, row.total_usage_count, row.unique_features_used, row.avg_usage_duration_secs) == (3, 6, 1, 15.0)
    found = {r.subscription_id: r for r in strict.collect()}
    assert (found["S-1"].usage_event_count, found["S-1"].avg_usage_duration_secs, found[None].total_feature_usage) == (3, 15.0, 7)


def test_streamed_batches_deal_rows_first(spark):
    sums = partial_usage(clean_table(raw_usage(spark), "feature_usage"), ["usage_date", "feature_name", "subscription_id"])
    assert dealt_first(sums)
    assert sorted(r.sum_usage_count for r in sums.collect()) == [1, 2, 3, 7]


def test_rows_are_dealt_before_copies_are_counted(spark):
    judged = judge_rows(clean_table(raw_usage(spark).union(raw_usage(spark).limit(1)), "feature_usage"), "feature_usage", spark.createDataFrame([("S-1",)], "subscription_id string"))
    assert dealt_first(judged)
    assert sorted((r.usage_id, r.copies, r.outcome) for r in judged.collect()) == [
        ("U-1", 2, "accepted"), ("U-2", 1, "accepted"), ("U-3", 1, "accepted"), ("U-4", 1, "orphan")]


def test_snapshots_deal_usage_first(spark):
    empty = {t: clean_table(spark.createDataFrame([], raw_schema(t)), t) for t in TABLES}
    assert dealt_first(snapshot_features(empty | {"feature_usage": clean_table(raw_usage(spark), "feature_usage")}))
