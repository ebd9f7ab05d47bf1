"""Splits by account, skewness and recovered day numbers on made-up rows."""

import random
from collections import Counter, defaultdict
from datetime import datetime
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from churnlens.operators.recovery import recover_serial_dates
from churnlens.operators import sampling
from churnlens.operators.sampling import balanced_quota, group_disjoint_split, stratified_split
from tests.helpers import raw_tables


def test_quota_misses_each_class_by_one_group_at_most():
    rng = random.Random(3)
    for _ in range(400):
        groups = {(a, b): rng.randint(1, 9) for a, b in {(rng.randint(0, 30), rng.randint(0, 12)) for _ in range(rng.randint(1, 25))} if a + b}
        if not groups:
            continue
        quota = balanced_quota(groups, Fraction(1, 5))
        assert all(0 <= quota[k] <= n for k, n in groups.items())
        for c in (0, 1):
            exact = Fraction(sum(k[c] * n for k, n in groups.items()), 5)
            assert abs(sum(k[c] * n for k, n in quota.items()) - exact) <= max(map(sum, groups)), groups


@pytest.mark.parametrize("accounts", [1, 3, 200])
def test_no_account_is_on_both_sides(spark, accounts):
    rng = random.Random(accounts)
    rows = [(i, rng.choice((None, *[f"A-{int(rng.random() ** 3 * accounts)}"] * 9)), int(rng.random() < 0.2)) for i in range(900)]
    df = spark.createDataFrame(rows + rows[:3], "id int, account_id string, y int")
    found = [tuple(r) for r in group_disjoint_split(df, "y", "account_id").collect()]
    again = group_disjoint_split(df.repartition(5, "y"), "y", "account_id").collect()
    assert Counter(found) == Counter(map(tuple, again)) and Counter(f[:3] for f in found) == Counter(rows + rows[:3])
    sides = defaultdict(set)
    for _, account, _, split in found:
        sides[account].add(split)
    assert all(len(s) == 1 for account, s in sides.items() if account)
    largest = max(Counter(account for _, account, *_ in found if account).values())
    for c in (0, 1):
        own = [split for *_, y, split in found if y == c]
        assert abs(own.count("test") - len(own) / 5) <= largest
    assert group_disjoint_split(df.limit(0), "y", "account_id").count() == 0


@pytest.mark.parametrize("keyless", [0, 300])
def test_first_rows_of_each_class_in_hash_order_go_to_test(spark, monkeypatch, keyless):
    rows = [(None if i < keyless else f"A-{i}", i, int(i % 7 == 0)) for i in range(1000)]
    df = spark.createDataFrame(rows, "account_id string, i int, y int").repartition(4)
    order = Window.partitionBy("y").orderBy(*sampling._hash_order(df, "account_id", 42))
    expected = {r.i for r in df.withColumn("at", F.row_number().over(order)).where("at <= if(y = 1, 29, 171)").collect()}
    if not keyless:  # rows with keys of their own are never put in order
        monkeypatch.setattr(sampling, "global_position", None)
    split = stratified_split(df, "y", "account_id").collect()
    assert len(split) == 1000 and {r.i for r in split if r.split == "test"} == expected


def test_day_numbers_outside_the_usual_range(spark):
    signups = ["19999", " 60001 ", "60001.75", "0", "3000000", "20240105", "45000", "-5", "12.", "x", None]
    tables = raw_tables(spark, accounts=[{"signup_date": s} for s in signups], support_tickets=[{"closed_at": "60001.75"}] * 2)
    found = {(r.column_name, r.raw_value): (r.recovered_at, r.row_count) for r in recover_serial_dates(tables, 1, 2_958_465).collect()}
    assert found == {("signup_date", "19999"): (datetime(1954, 10, 2), 1), ("signup_date", " 60001 "): (datetime(2064, 4, 9), 1),
                     ("signup_date", "60001.75"): (datetime(2064, 4, 9), 1), ("closed_at", "60001.75"): (datetime(2064, 4, 9, 18), 2)}
