"""Choosing a model and explaining its scores, on made-up rows with a planted signal."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from churnlens.operators.sampling import with_folds


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(4)
    data = []
    for i in range(600):
        signal, noise = rng.gauss(0, 1), rng.gauss(0, 1)
        data.append((f"k{i}", signal if i % 11 else None, noise, 3.0, int(signal + rng.gauss(0, 0.7) > 0.8)))
    return spark.createDataFrame(data, "id string, signal double, noise double, constant double, y int").cache()


def test_folds_share_every_class(rows):
    sizes = [[r.n for r in with_folds(rows, "y", "id").where(F.col("y") == y).groupBy("fold").agg(F.count("*").alias("n")).collect()] for y in (0, 1)]
    assert all(len(s) == 5 and max(s) - min(s) <= 1 for s in sizes)
