"""Hypothesis tests, splitting, resampling and holdout metrics against worked examples and
brute-force computations on small data built here."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from churnlens.operators import stats as ST
from churnlens.operators.sampling import (
    random_oversample, smote, stratified_split, holdout_quota,
)
from tests.conftest import rows


def test_mann_whitney_worked_example(spark):
    data = [(0, 1.0), (0, 2.0), (0, 2.0), (0, 4.0), (1, 2.0), (1, 5.0), (1, 6.0), (1, None)]
    df = spark.createDataFrame(data, "y int, f double")
    r = rows(ST.mann_whitney(df, ["f"], "y"))[0]
    assert r["u_statistic"] == pytest.approx(2.0)
    assert r["p_value"] == pytest.approx(0.199090, abs=1e-6)
    assert r["retained_median"] == pytest.approx(2.0) and r["churned_median"] == pytest.approx(5.0)
    assert r["mean_difference"] == pytest.approx(13 / 3 - 9 / 4)


def _brute_u(x0, x1):
    return sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in x0 for b in x1)


def test_mann_whitney_matches_pair_count(spark):
    rnd = random.Random(7)
    data = [(rnd.random() < 0.3 and 1 or 0, float(rnd.randint(0, 12))) for _ in range(300)]
    df = spark.createDataFrame(data, "y int, f double")
    r = rows(ST.mann_whitney(df, ["f"], "y"))[0]
    x0 = [v for y, v in data if y == 0]
    x1 = [v for y, v in data if y == 1]
    assert r["u_statistic"] == pytest.approx(_brute_u(x0, x1))


def test_mann_whitney_empty_class_gives_nulls(spark):
    df = spark.createDataFrame([(0, 1.0), (0, 2.0)], "y int, f double")
    r = rows(ST.mann_whitney(df, ["f"], "y"))[0]
    assert r["u_statistic"] is None and r["p_value"] is None


def test_chi_square_worked_example(spark):
    cells = [(0, 0, 30), (0, 1, 10), (1, 0, 15), (1, 1, 25)]
    data = [(flag, y) for flag, y, n in cells for _ in range(n)]
    df = spark.createDataFrame(data, "has_x int, y int")
    r = rows(ST.chi_square(df, ["has_x"], "y"))[0]
    assert r["chi_square"] == pytest.approx(9.955556, abs=1e-6)
    assert r["p_value"] == pytest.approx(0.001604, abs=1e-6)
    assert r["dof"] == 1
    assert r["churn_rate_when_0"] == pytest.approx(10 / 40) and r["churn_rate_when_1"] == pytest.approx(25 / 40)


def test_chi_square_degenerate_table_is_null(spark):
    df = spark.createDataFrame([(1, 0), (1, 1)], "has_x int, y int")
    r = rows(ST.chi_square(df, ["has_x"], "y"))[0]
    assert r["chi_square"] is None and r["p_value"] is None


def test_significance_direction(spark):
    mw = spark.createDataFrame([("a", 0.01, 1.0), ("b", 0.2, 1.0), ("c", 0.03, 0.0)],
                               "feature string, p_value double, mean_difference double")
    cs = spark.createDataFrame([("d", 0.04, 0.1, 0.3)],
                               "feature string, p_value double, churn_rate_when_0 double, churn_rate_when_1 double")
    got = {r["feature"]: r["direction"] for r in ST.significance_summary(mw, cs).collect()}
    assert got == {"a": "Higher in churned accounts", "c": "Higher in non-churned accounts",
                   "d": "Higher in churned accounts"}


@pytest.mark.parametrize("sizes,expected", [({0: 390, 1: 110}, {0: 78, 1: 22}),
                                            ({0: 4514, 1: 486}, {0: 903, 1: 97})])
def test_test_quota_largest_remainder(sizes, expected):
    assert holdout_quota(sizes) == expected


def test_stratified_split_is_exact_and_repeatable(spark):
    data = [(f"A-{i:05d}", 1 if i % 9 == 0 else 0) for i in range(1000)]
    df = spark.createDataFrame(data, "account_id string, target_churn int")
    a = stratified_split(df, "target_churn", "account_id")
    counts = {(r["target_churn"], r["split"]): r["n"] for r in
              a.groupBy("target_churn", "split").agg(F.count(F.lit(1)).alias("n")).collect()}
    n1 = sum(1 for _, y in data if y == 1)
    q = holdout_quota({0: 1000 - n1, 1: n1})
    assert counts[(0, "test")] == q[0] and counts[(1, "test")] == q[1]
    assert a.count() == 1000
    b = stratified_split(df.repartition(5), "target_churn", "account_id")
    assert {r["account_id"] for r in a.where("split = 'test'").collect()} == \
           {r["account_id"] for r in b.where("split = 'test'").collect()}


def test_random_oversample_balances(spark):
    data = [(f"A-{i}", 0) for i in range(312)] + [(f"B-{i}", 1) for i in range(88)]
    df = spark.createDataFrame(data, "account_id string, target_churn int")
    out = random_oversample(df, "target_churn", "account_id")
    by_class = {r["target_churn"]: r["n"] for r in out.groupBy("target_churn").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert by_class == {0: 312, 1: 312}
    drawn = {r["account_id"] for r in out.where("target_churn = 1").collect()}
    assert drawn <= {f"B-{i}" for i in range(88)}


def test_smote_rows_lie_between_minority_neighbours(spark):
    rnd = random.Random(5)
    data = [(f"A-{i}", 0, rnd.random(), rnd.random()) for i in range(60)]
    data += [(f"B-{i}", 1, 5 + rnd.random(), 5 + rnd.random()) for i in range(20)]
    df = spark.createDataFrame(data, "account_id string, target_churn int, f1 double, f2 double")
    out = smote(df, ["f1", "f2"], "target_churn", "account_id", k=5)
    synth = out.collect()
    assert len(synth) == 40
    assert all(r["synthetic"] and r["target_churn"] == 1 for r in synth)
    assert all(5 <= r["f1"] <= 6 and 5 <= r["f2"] <= 6 for r in synth)


# Published confusion matrices (TP, FN, FP, TN) and the metrics they imply.
PUBLISHED = [
    ((13, 9, 37, 41), (0.54, 0.26, 0.59, 0.36)),
    ((12, 10, 43, 35), (0.47, 0.22, 0.55, 0.31)),
    ((13, 9, 43, 35), (0.48, 0.23, 0.59, 0.33)),
    ((1, 21, 4, 74), (0.75, 0.20, 0.05, 0.07)),
    ((45, 52, 397, 506), (0.551, 0.102, 0.464, 0.167)),
    ((0, 97, 0, 903), (0.903, 0.0, 0.0, 0.0)),
]
