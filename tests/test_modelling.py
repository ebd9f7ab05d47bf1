"""Selection, enrichment, models and repeatability on small made-up frames."""

from __future__ import annotations

import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from churnlens.functions.parse import lenient_int_sql
from churnlens.operators import  selection, stats
from churnlens.operators.comoments import pairwise_correlation
from churnlens.operators.ranking import medians
from churnlens.operators.sampling import MedianImputer, class_weights
from churnlens.plans.cleaning import fingerprint
from churnlens.schemas import RAW_COLUMNS
from churnlens.sources.raw import read_raw


@pytest.fixture(scope="module")
def planted(spark):
    """``signal`` tells the label apart, ``noise`` does not."""
    rng = random.Random(1)
    rows = [(f"A-{i}", float(i % 4 == 0) * 2 + rng.gauss(0, 1), rng.gauss(0, 1), rng.expovariate(1) ** 2, int(i % 4 == 0)) for i in range(600)]
    return spark.createDataFrame(rows, "account_id string, signal double, noise double, skewed double, y int")


def test_selection_names_the_first_stage_that_removes(spark):
    rng = random.Random(2)
    rows = []
    for _ in range(200):
        a, b = rng.gauss(0, 1), rng.gauss(0, 1)
        near = a + rng.gauss(0, 0.3)
        rows.append((a, float(rng.random() > 0.5), near, near + rng.gauss(0, 0.3), b, a))
    frame = spark.createDataFrame(rows, "a double, two double, near double, chained double, b double, churn_rate double")
    found = {c: s for c, _, s in selection.select_features(frame, frame.columns)}
    # "chained" resembles only "near", which is itself dropped.
    assert found == {"a": "kept", "two": "near_constant", "near": "correlated", "chained": "correlated", "b": "kept", "churn_rate": "leakage"}


def test_medians_and_weights(spark):
    df = spark.createDataFrame([(1.0, None, 0), (2.0, 5.0, 0), (2.0, 7.0, 0), (9.0, None, 1)], "a double, b double, y int")
    assert MedianImputer.fit(df, ["a", "b"]).medians == {"a": 2.0, "b": 6.0}
    assert {r.y: (r.train_rows, r.weight) for r in class_weights(df, "y").collect()} == {0: (3, 4 / 6), 1: (1, 2.0)}
    rng = random.Random(3)
    values = spark.createDataFrame([(rng.choice("xyz"), float(rng.randint(0, 30))) for _ in range(500)], "k string, v double")
    exact = {r.k: r.m for r in values.groupBy("k").agg(F.median("v").alias("m")).collect()}
    assert {r.k: r["median"] for r in medians(values, "k", "v").collect()} == exact


def test_rank_test_is_null_without_variance(spark):
    df = spark.createDataFrame([(3.0, 0), (3.0, 1), (3.0, 1)], "v double, y int")
    row = stats.mann_whitney(df, ["v"], "y").first()
    assert row["u_statistic"] is None and row["p_value"] is None


def test_small_values_correlate_and_constants_do_not(spark):
    df = spark.createDataFrame([(1e-7, 2.0, 5.1), (2e-7, 4.0, 5.1), (3e-7, 6.0, 5.1)], "a double, b double, c double").repartition(3)
    found = {(r.x, r.y): r.correlation for r in pairwise_correlation(df, ["a", "b", "c"]).collect()}
    assert found["a", "a"] == pytest.approx(1) and found["a", "b"] == pytest.approx(1)
    assert all(v is None for (x, y), v in found.items() if "c" in (x, y))


def test_integers_round_by_the_first_fraction_digit(spark):
    cases = {"2.49999999999": 2, "2.5": 3, "-2.5": -3, "-2.49999999999": -2, ".5": 1, "7.": 7, "12.0": 12}
    df = spark.createDataFrame([(k,) for k in cases], "v string").selectExpr("v", f"{lenient_int_sql('v')} AS n")
    assert {r.v: r.n for r in df.collect()} == cases


def test_fingerprint_sees_shifted_columns(spark):
    a, b = (spark.createDataFrame([r], "x string, y string") for r in (("a", None), (None, "a")))
    assert fingerprint(a).first() != fingerprint(b).first()


def test_csv_blanks_are_not_nulls(spark, tmp_path):
    file = tmp_path / "a.csv"
    names = list(RAW_COLUMNS["accounts"])
    file.write_text(",".join(names) + "\n" + ",".join(["x", ""] + ['" a, ""b"""'] * (len(names) - 2)) + "\n")
    assert list(read_raw(spark, str(file), "accounts", "csv").first()) == ["x", ""] + [' a, "b"'] * (len(names) - 2)
