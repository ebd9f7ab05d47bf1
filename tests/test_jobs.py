"""Whole jobs over the small export sets: laws that must hold on any data."""

from __future__ import annotations

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from churnlens.operators import analytics as A
from churnlens.operators import integrate as I
from churnlens.plans import cleaning, reports, staging, tables
from churnlens.schemas import TABLES
from churnlens.sources.sinks import export_csv, read_back_csv
from churnlens.streaming import usage as S
from tests.conftest import rows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def source(request, data_dir):
    path = data_dir / request.param
    if not path.exists():
        pytest.skip(f"{path} not present")
    return str(path)


def test_typing_and_cleaning_keep_every_row(spark, source):
    census = {(r["table_name"], r["layer"]): r["row_count"] for r in staging.raw_table_census(spark, source).collect()}
    clean = tables.clean(spark, source)
    for t in TABLES:
        assert census[(t, "raw")] == census[(t, "typed")] == clean[t].count()


def test_rollups_keep_totals(spark, source):
    c = tables.clean(spark, source)
    usage = c["feature_usage"]
    per_sub = I.subscription_usage_rollup(usage).agg(F.sum("usage_event_count"), F.sum("total_usage_count")).first()
    direct = usage.where(F.col("subscription_id").isNotNull()).agg(
        F.count(F.lit(1)), F.coalesce(F.sum("usage_count"), F.lit(0))).first()
    assert tuple(per_sub) == tuple(direct)
    tickets = I.support_rollup(c["support_tickets"]).agg(F.sum("ticket_count")).first()[0]
    assert tickets == c["support_tickets"].where(F.col("account_id").isNotNull()).count()


def test_wide_table_rows_equal_base_rows(spark, source):
    base = staging.account_subscription_base(spark, source).count()
    assert staging.analytical_customer_base(spark, source).count() == base


def test_account_table_grain_and_classes(spark, source):
    acc = tables.account_table(spark, source)
    assert acc.count() == tables.clean(spark, source)["accounts"].count()
    bal = {(r["target"], r["class"]): r for r in reports.class_balance(spark, source).collect()}
    assert sum(r["share"] for (t, _), r in bal.items() if t == "target_churn") == pytest.approx(1.0)


def test_segments_split_rows_in_thirds(spark, source):
    acc = tables.account_table(spark, source)
    n = acc.count()
    seg = A.account_segments(acc)
    assert seg.count() == n
    sizes = {r["usage_breadth_segment"]: r["c"] for r in
             seg.groupBy("usage_breadth_segment").agg(F.count(F.lit(1)).alias("c")).collect()}
    # Bucket sizes from the position formula, independent of the data.
    import math
    want = {}
    for r in range(1, n + 1):
        b = 1 if n == 1 else max(1, math.ceil(3 * (r - 1) / (n - 1)))
        want[b] = want.get(b, 0) + 1
    assert sizes == {{1: "Low", 2: "Medium", 3: "High"}[b]: c for b, c in want.items()}


def test_segments_of_tied_rows(spark):
    df = spark.createDataFrame([(f"A-{i:03d}", 1, 1, 1, 1) for i in range(500)],
                               "account_id string, unique_features_used int, total_usage_count int, ticket_count int, total_mrr int")
    seg = A.account_segments(df)
    got = {r["revenue_segment"]: r["c"] for r in seg.groupBy("revenue_segment").agg(F.count(F.lit(1)).alias("c")).collect()}
    assert got == {"Low": 167, "Medium": 166, "High": 167}
    lows = sorted(r["account_id"] for r in seg.where("revenue_segment = 'Low'").collect())
    assert lows == [f"A-{i:03d}" for i in range(167)]


@pytest.mark.parametrize("n", [0, 1, 2, 3, 50])
def test_segments_of_rows_without_id_or_value(spark, n):
    data = [(None if i % 3 else f"A-{i % 4}", i % 5, None if i % 2 else 7, i, 1, i) for i in range(n)]
    df = spark.createDataFrame(data, "account_id string, unique_features_used int, total_usage_count int, ticket_count int, total_mrr int, i int")
    seg = A.account_segments(df.repartition(3), keep=["i"])
    assert "Join" not in seg._jdf.queryExecution().optimizedPlan().toString()
    found = {r["i"]: r for r in seg.collect()}
    assert len(found) == n
    first = lambda x: (x is not None, x or 0)
    for label, source in A.SEGMENT_SOURCES:
        ordered = sorted(found.values(), key=lambda r: (first(r[source]), (r["account_id"] is not None, r["account_id"] or ""), ("Low", "Medium", "High").index(r[label])))
        buckets = [max(1, -(-3 * at // (n - 1))) if n > 1 else 1 for at in range(n)]
        assert [r[label] for r in ordered] == [A.SEGMENT_LABELS[b - 1] for b in buckets]


def test_correlation_with_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.1, 5.0), (3.0, 5.9, 5.0), (None, 1.0, 5.0)], "a double, b double, c double")
    corr = {(r["x"], r["y"]): r["correlation"] for r in A.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert len(corr) == 9
    assert corr[("a", "c")] is None and corr[("c", "c")] is None
    assert corr[("a", "b")] == pytest.approx(corr[("b", "a")])
    import numpy as np
    assert corr[("a", "b")] == pytest.approx(np.corrcoef([1.0, 2.0, 3.0], [2.0, 4.1, 5.9])[0, 1])
    assert corr[("a", "a")] == pytest.approx(1.0)


def test_describe_interpolates_quartiles(spark):
    from churnlens.operators.quality import describe_long
    df = spark.createDataFrame([("x", float(v)) for v in (1, 2, 3, 10)], "g string, value double")
    r = rows(describe_long(df, ["g"]))[0]
    assert r["median"] == pytest.approx(2.5) and r["p25"] == pytest.approx(1.75) and r["p75"] == pytest.approx(4.75)


def test_quality_audits_find_planted_defects(spark, source):
    keys = {r["table_name"]: r for r in staging.key_profile(spark, source).collect()}
    dup = staging.duplicate_keys(spark, source).groupBy("table_name").agg(F.sum(F.col("duplicate_count") - 1).alias("s"))
    for r in dup.collect():
        assert r["s"] == keys[r["table_name"]]["surplus_keys"]
    orphans = {r["child_table"]: r for r in staging.orphan_counts(spark, source).collect()}
    t = tables.typed(spark, source)
    subs_keys = t["subscriptions"].select("subscription_id").where("subscription_id IS NOT NULL").distinct()
    brute = t["feature_usage"].join(subs_keys, "subscription_id", "left_anti").count()
    assert orphans["feature_usage"]["orphan_rows"] == brute
    dups = {r["table_name"]: r for r in cleaning.duplicate_row_counts(spark, source).collect()}
    raw = tables.raw(spark, source)
    for name in TABLES:
        assert dups[name]["distinct_rows"] == raw[name].distinct().count()


def test_unparsed_values_are_not_missing_and_fail_to_parse(spark, source):
    out = cleaning.unparsed_values(spark, source)
    for r in out.collect():
        assert r["raw_value"].strip() not in ("", "NULL", "null", "NaN", "nan", "None")


def test_csv_export_round_trip(spark, tmp_path):
    # Made-up rows with awkward text: commas, quotes, newlines, Unicode, padding and nulls.
    # (Cleaned tables hold no empty strings: blank text is null there.)
    df = spark.createDataFrame(
        [("a, b", 'say "hi"', "line1\nline2", " padded ", "x"), (None, "ünïcødé ✓", "x", "\t", None)],
        "c1 string, c2 string, c3 string, c4 string, c5 string",
    ).withColumn("d", F.lit("2024-01-31").cast("date")).withColumn(
        "ts", F.lit("2024-01-31 12:00:00.123").cast("timestamp_ntz"))
    path = str(tmp_path / "out")
    export_csv(df, path)
    back = read_back_csv(spark, path, df.schema)
    assert df.exceptAll(back).count() == 0 and back.exceptAll(df).count() == 0


def _split_usage(source: str, target: Path, parts: int) -> list[Path]:
    table = pq.read_table(f"{source}/feature_usage.parquet")
    n = table.num_rows
    files = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        f = target / f"feature_usage_part{i}.parquet"
        pq.write_table(chunk, f)
        files.append(f)
    return files


def test_usage_stream_matches_batch_and_survives_restart(spark, small_dir, tmp_path):
    landing, staged = tmp_path / "landing", tmp_path / "staged"
    landing.mkdir()
    staged.mkdir()
    files = _split_usage(small_dir, staged, 3)
    out = str(tmp_path / "stream_out")
    for f in files[:2]:
        shutil.copy(f, landing / f.name)
    S.usage_stream_rollup(spark, str(landing), out, max_files_per_trigger=1)
    shutil.copy(files[2], landing / files[2].name)
    streamed = S.usage_stream_rollup(spark, str(landing), out, max_files_per_trigger=1)
    batch = I.subscription_usage_rollup(tables.clean(spark, small_dir)["feature_usage"])
    cols = batch.columns
    assert streamed.select(cols).exceptAll(batch).count() == 0
    assert batch.exceptAll(streamed.select(cols)).count() == 0


def test_daily_stream_matches_batch(spark, small_dir, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    _split_usage(small_dir, landing, 2)
    streamed = S.daily_feature_usage_stream(spark, str(landing), str(tmp_path / "out"), max_files_per_trigger=1)
    u = tables.clean(spark, small_dir)["feature_usage"].where("usage_date IS NOT NULL AND feature_name IS NOT NULL")
    batch = u.groupBy("usage_date", "feature_name").agg(
        F.count(F.lit(1)).alias("usage_rows"),
        F.coalesce(F.sum("usage_count"), F.lit(0)).cast("bigint").alias("total_usage_count"),
        F.coalesce(F.sum("error_count"), F.lit(0)).cast("bigint").alias("total_errors"),
        F.count_distinct("subscription_id").alias("distinct_subscriptions"),
    )
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_approximate_reports_are_close(spark, small_dir):
    c = tables.clean(spark, small_dir)
    approx = {r["feature_name"]: r for r in reports.approx_feature_reach(spark, small_dir).collect()}
    exact = c["feature_usage"].where("feature_name IS NOT NULL").groupBy("feature_name").agg(
        F.count_distinct("subscription_id").alias("s")).collect()
    for r in exact:
        assert abs(approx[r["feature_name"]]["subscriptions_reached"] - r["s"]) <= max(1, 0.05 * r["s"])


def test_fingerprint_ignores_order_and_sees_changes(spark):
    from churnlens.plans.cleaning import fingerprint
    a = spark.createDataFrame([(1, "x"), (2, None), (2, None)], "k int, v string")
    b = spark.createDataFrame([(2, None), (1, "x"), (2, None)], "k int, v string").repartition(3)
    c = spark.createDataFrame([(1, "x"), (2, None), (2, "y")], "k int, v string")
    assert fingerprint(a).first() == fingerprint(b).first()
    assert fingerprint(a).first() != fingerprint(c).first()


def test_cleaning_export_job_reads_back(spark, small_dir):
    out = cleaning.quality_cleaning_export(spark, small_dir)
    got = {r["dataset"]: r["row_count"] for r in out.collect()}
    assert len(got) == 9
    assert got["accounts_clean"] == got["account_analytical"] == got["account_features"]
    # Repeated account rows multiply subscription rows, so only the two derived sets match.
    assert got["subscription_analytical"] == got["subscription_features"] >= got["subscriptions_clean"]
