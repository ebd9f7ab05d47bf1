"""Usage streams over files, table folders, late rows and restarts; all usage rows are made up."""

from __future__ import annotations

import pytest

from churnlens.schemas import raw_schema
from churnlens.streaming import alerts, usage
from tests.helpers import raw_frame

COLUMNS = {"usage_count": "2", "usage_duration_secs": "10", "error_count": "1", "is_beta_feature": "no"}


def write(spark, path, rows):
    """Rows of (subscription, date, feature) as one landed export."""
    schema = raw_schema("feature_usage")
    named = [{"usage_id": str(i), "subscription_id": s, "usage_date": d, "feature_name": f, **COLUMNS} for i, (s, d, f) in enumerate(rows)]
    data = [tuple(r.get(c) for c in schema.fieldNames()) for r in named]
    spark.createDataFrame(data, schema).repartition(2).write.parquet(str(path))


def days(df):
    return {(str(r.usage_date), r.feature_name): (r.usage_rows, r.total_usage_count, r.distinct_subscriptions) for r in df.collect()}


def test_rows_count_however_late_and_after_a_future_date(spark, tmp_path):
    landing, out = tmp_path / "in", str(tmp_path / "out")
    write(spark, landing / "feature_usage.parquet", [("S1", "2024-12-31", "a"), ("S2", "60000", "a")])  # the serial is in 2064
    usage.daily_feature_usage_stream(spark, str(landing), out)
    write(spark, landing / "feature_usage_2.parquet", [("S1", "2023-11-27", "a"), ("S1", "2024-12-31", "a"), ("S3", "2024-12-31", "a")])
    found = days(usage.daily_feature_usage_stream(spark, str(landing), out))
    assert found == {("2064-04-08", "a"): (1, 2, 1), ("2023-11-27", "a"): (1, 2, 1), ("2024-12-31", "a"): (3, 6, 2)}


def test_folding_and_repeated_attempts_change_nothing(spark, tmp_path):
    landing, out, keys = tmp_path / "in", str(tmp_path / "out"), ["subscription_id", "feature_name"]
    for i in range(3):
        write(spark, landing / f"feature_usage_{i}.parquet", [("S1", "2024-01-01", f"f{i}"), ("S2", "2024-01-01", "f0")])
        rollup = usage.usage_stream_rollup(spark, str(landing), out)
    before = sorted(rollup.collect())
    assert {r.subscription_id: (r.usage_event_count, r.unique_features_used) for r in before} == {"S1": (3, 3), "S2": (3, 1)}
    changes = {(r.batch, r.subscription_id): r.usage_event_count for r in spark.read.parquet(f"{out}/changes").collect()}
    assert changes == {(batch, s): batch + 1 for batch in range(3) for s in ("S1", "S2")}
    parts = spark.read.parquet(f"{out}/updates")
    repeated = parts.where("batch = 1").drop("batch", "kind", "attempt")
    repeated.write.parquet(f"{out}/updates/batch=1/kind=part/attempt=zz")  # as after a failure between write and commit
    usage.current_total(spark, out, keys, fold_after=1).count()
    assert sorted(usage.usage_stream_rollup(spark, str(landing), out).collect()) == before


def test_late_rows_raise_and_withdraw_alerts(spark, tmp_path):
    landing, out = tmp_path / "in", str(tmp_path / "out")
    owned = [{"subscription_id": s, "account_id": a} for s, a in (("S1", "A"), ("S2", "A"), ("S3", "B"), ("S3", "B"))]
    raw_frame(spark, "subscriptions", owned).write.parquet(f"{landing}/subscriptions.parquet")
    first, second, third = "2024-01-05", "2024-04-05", "2024-07-05"
    batches = [
        [("S1", first, "a")] * 5 + [("S1", second, "a")] * 2 + [("S3", second, "a")],
        [("S2", second, "a"), ("S9", second, "a")],  # late for A, whose alert no longer holds; S9 belongs to nobody
        [("S3", first, "a")] * 3 + [("S2", third, "a")],  # raises one for B
    ]
    found = []
    for i, rows in enumerate(batches):
        write(spark, landing / f"feature_usage_{i}.parquet", rows)
        found.append({(r.account_id, str(r.quarter)): (r.usage_count, r.previous_usage_count) for r in alerts.usage_drop_alerts(spark, str(landing), out).collect()})
    ended = {("A", "2024-07-01"): (0, 4), ("B", "2024-07-01"): (0, 4)}
    assert found[0] == {("A", "2024-04-01"): (4, 10), **ended}
    assert found[1] == {("A", "2024-07-01"): (0, 6), ("B", "2024-07-01"): (0, 4)}
    assert found[2] == {("A", "2024-07-01"): (2, 6), ("A", "2024-10-01"): (0, 2), ("B", "2024-04-01"): (4, 12), ("B", "2024-07-01"): (0, 4)}
    log = {(r.batch, r.account_id, str(r.quarter)): r.change for r in spark.read.parquet(f"{out}/changes").collect()}
    assert log == {
        (0, "A", "2024-04-01"): "raised", (0, "A", "2024-07-01"): "raised", (0, "B", "2024-07-01"): "raised",
        (1, "A", "2024-04-01"): "withdrawn", (1, "A", "2024-07-01"): "updated",
        (2, "A", "2024-07-01"): "updated", (2, "A", "2024-10-01"): "raised", (2, "B", "2024-04-01"): "raised",
    }


def test_missing_folder_is_an_error(spark, tmp_path):
    with pytest.raises(Exception):
        usage.usage_stream_rollup(spark, str(tmp_path / "nowhere"), str(tmp_path / "out"))
