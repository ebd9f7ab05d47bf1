"""Repeatable splitting, weighting, imputation and resampling of a modelling frame.

Randomness comes from hashing ``seed:key`` (and ``seed:draw``) rather than from a random
number stream, so results do not depend on partitioning or on which executor recomputes a
lost partition.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.operators.frames import unpivot_columns, with_scalars
from churnlens.operators.neighbours import nearest_neighbours
from churnlens.operators.ranking import global_position, medians, pick_ranks, value_counts


def _unit_hash(*parts: Column) -> Column:
    """A number in [0, 1) derived from the MD5 of the parts joined by ':'."""
    h = F.conv(F.substring(F.md5(F.concat_ws(":", *[p.cast("string") for p in parts])), 1, 13), 16, 10)
    return h.cast("double") / F.lit(float(16 ** 13))


def _hash_order(df: DataFrame, key: str, seed: int) -> list[Column]:
    """A seeded random order of rows by ``key``.  Rows that share a key, as all with a null one do,
    are told apart by their other columns, so they spread over ranges too."""
    return [_unit_hash(F.lit(seed), F.col(key)), F.col(key), F.xxhash64(*df.columns)]


def holdout_quota(class_sizes: dict[int, int], test_share: float = 0.2) -> dict[int, int]:
    """Test rows per class: ``ceil(share * n)`` in total, shared by largest remainder."""
    n = sum(class_sizes.values())
    total = math.ceil(round(test_share * n, 9))
    exact = {c: test_share * s for c, s in class_sizes.items()}
    quota = {c: math.floor(round(v, 9)) for c, v in exact.items()}
    by_remainder = sorted(class_sizes, key=lambda c: (-(exact[c] - quota[c]), c))
    for c in by_remainder[: max(0, total - sum(quota.values()))]:
        quota[c] += 1
    return quota


def _cuts(df: DataFrame, label: str, order: Column, quota: dict) -> DataFrame:
    """Per ``label`` value the ``order`` of the last of its ``quota`` rows (``_cut``), how many rows share it
    (``_tied``) and how many of these are within the quota (``_left``).  Only counts leave their tasks."""
    counts = value_counts(df.select(label, order.alias("_v")), [label], "_v").withColumnRenamed("weight", "_n").persist(StorageLevel.MEMORY_AND_DISK)
    kind = df.schema[label].dataType.simpleString()
    try:
        ends = counts.groupBy(label).agg(F.min("_v").alias("low"), F.max("_v").alias("high")).collect()
        found = pick_ranks(counts, [label], {(r[label],): (r["low"], r["high"], {quota[r[label]] - 1}) for r in ends if quota[r[label]]})
        rows = [(c, quota[c], value) for (c,), values in found.items() for value in values.values()]
        cuts = df.sparkSession.createDataFrame(rows, f"{label} {kind}, _quota long, _cut double")
        own = counts.join(F.broadcast(cuts), label).groupBy(label, "_cut", "_quota").agg(
            F.sum(F.when(F.col("_v") < F.col("_cut"), F.col("_n")).otherwise(0)).alias("_before"),
            F.sum(F.when(F.col("_v") == F.col("_cut"), F.col("_n")).otherwise(0)).alias("_tied")).collect()
    finally:
        counts.unpersist()
    rows = [(r[label], r["_cut"], r["_tied"], r["_quota"] - r["_before"]) for r in own] + [(r[label], -1.0, 0, 0) for r in ends if not quota[r[label]]]
    return df.sparkSession.createDataFrame(rows, f"{label} {kind}, _cut double, _tied long, _left long")


def split_by_quota(df: DataFrame, label: str, quota: dict, key: str, seed: int, split_col: str) -> DataFrame:
    """Send ``quota[label]`` rows of each ``label`` value to 'test' and the rest to 'train'.

    Rows of a label are ordered by a seeded hash of the key (ties by key) and the first go to test.
    Rows stay where they are: the hash of the last test row decides.  Only where it is shared by
    rows of both sides, as by those without a key, are these rows put in order.
    """
    drawn, *ties = _hash_order(df, key, seed)
    cuts = _cuts(df, label, drawn, quota)
    marked = df.join(F.broadcast(cuts), label)
    open_ = (drawn == F.col("_cut")) & (F.col("_left") < F.col("_tied"))
    names = [c for c in marked.columns if c not in cuts.columns or c == label]
    side = lambda test: F.when(test, "test").otherwise("train").alias(split_col)
    decided = marked.where(~open_).select(*names, side(drawn <= F.col("_cut")))
    shared = cuts.where("_left < _tied").orderBy(label).collect()
    if not shared:
        return decided
    starts, running = [], 0
    for r in shared:
        starts.append((r[label], running))
        running += r["_tied"]
    start_df = df.sparkSession.createDataFrame(starts, f"{label} {df.schema[label].dataType.simpleString()}, _start long")
    ordered = global_position(marked.where(open_), [F.col(label), *ties], "_pos").join(F.broadcast(start_df), label)
    return decided.unionByName(ordered.select(*names, side(F.col("_pos") - F.col("_start") <= F.col("_left"))))


def stratified_split(df: DataFrame, label: str, key: str, test_share: float = 0.2,
                     seed: int = 42, split_col: str = "split") -> DataFrame:
    """Exact stratified holdout: each row gets ``split`` 'train' or 'test', class shares kept."""
    sizes = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    return split_by_quota(df, label, holdout_quota(sizes, test_share), key, seed, split_col)


def with_folds(df: DataFrame, label: str, key: str, folds: int = 5, seed: int = 42) -> DataFrame:
    """Deal rows to ``fold`` 0 to ``folds`` - 1; the folds' sizes in each class differ by one at most."""
    ordered = global_position(df, [F.col(label).asc(), *_hash_order(df, key, seed)], "_pos")
    return ordered.withColumn("fold", (F.col("_pos") % folds).cast("int")).drop("_pos")


def balanced_quota(groups: dict[tuple[int, int], int], test_share: Fraction) -> dict[tuple[int, int], int]:
    """How many groups of each kind go to test.  ``groups`` counts the groups with (a, b) rows of two classes.

    Every kind gives its share, rounded down, and for some kinds one group more.  These are chosen so
    that the test rows of each class miss the exact share by no more than one group's rows: while
    three kinds are undecided, their shares can be shifted against each other without changing
    either class's total until one is decided; of the last two, one is rounded up and one down.
    """
    quota = {kind: math.floor(n * test_share) for kind, n in groups.items()}
    undecided: list[list] = []
    for kind, n in sorted(groups.items()):
        if part := n * test_share - quota[kind]:
            undecided.append([kind, part])
        if len(undecided) < 3:
            continue
        (a, b), (c, d), (e, f) = (k for k, _ in undecided)
        shift = (c * f - d * e, b * e - a * f, a * d - b * c)
        if shift == (0, 0, 0):  # all have the same proportions
            shift = (c + d, -a - b, 0)
        step = min((Fraction(1 if s > 0 else 0) - x) / s for (_, x), s in zip(undecided, shift) if s)
        undecided = [[k, x + s * step] for (k, x), s in zip(undecided, shift)]
        for k, x in undecided:
            quota[k] += x == 1
        undecided = [u for u in undecided if 0 < u[1] < 1]
    undecided.sort(key=lambda u: -u[1])
    if undecided and (len(undecided) == 2 or undecided[0][1] >= Fraction(1, 2)):
        quota[undecided[0][0]] += 1
    return quota


def group_disjoint_split(df: DataFrame, label: str, group: str, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """A holdout for judging a model on groups that it has never seen: adds ``split``, 'train' or 'test'.

    All rows of a ``group`` value are on the same side, and each row without one is a group of its
    own.  ``label`` is 0 or 1; each class's test rows miss the exact share by at most the rows of the
    largest group.  The choice depends on ``seed`` alone, not on the order of rows.  Driver and
    broadcast hold one number for each combination of class counts, however many groups have it.
    """
    own = lambda c: F.count_if(F.col(label) == c)
    kind = lambda a, b: F.concat_ws(":", a.cast("string"), b.cast("string"))
    known = df.where(F.col(group).isNotNull()).groupBy(group).agg(kind(own(0), own(1)).alias("_kind"))
    alone = df.where(F.col(group).isNull()).withColumn("_kind", F.concat(F.lit("-"), kind((F.col(label) == 0).cast("int"), (F.col(label) == 1).cast("int"))))
    sizes = {r["_kind"]: r["n"] for r in known.select("_kind").unionByName(alone.select("_kind")).groupBy("_kind").agg(F.count(F.lit(1)).alias("n")).collect()}
    rows_of = lambda k: tuple(map(int, k.lstrip("-").split(":")))
    together: dict[tuple[int, int], int] = {}
    for k, n in sizes.items():
        together[rows_of(k)] = together.get(rows_of(k), 0) + n
    left = balanced_quota(together, Fraction(test_share).limit_denominator(10_000))
    quota = {}
    for k in sorted(sizes):  # rows without a group take what they can of their kind's quota
        quota[k] = min(sizes[k], left[rows_of(k)])
        left[rows_of(k)] -= quota[k]
    placed = split_by_quota(known, "_kind", quota, group, seed, "split").select(group, "split")
    single = split_by_quota(alone, "_kind", quota, label, seed, "split").select(*df.columns, "split")
    return df.join(placed, group).select(*df.columns, "split").unionByName(single)


def class_weights(train: DataFrame, label: str) -> DataFrame:
    """Rows per class and the balanced weight ``n / (2 * class rows)``."""
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("train_rows"))
    total = counts.agg(F.sum("train_rows").alias("_n"))
    return with_scalars(counts, total).select(
        label, "train_rows", (F.col("_n") / (F.lit(2.0) * F.col("train_rows"))).alias("weight")
    )


def with_class_weights(train: DataFrame, label: str, weight_col: str = "weight") -> DataFrame:
    """Attach the balanced class weight to each training row (one small broadcast)."""
    w = class_weights(train, label).select(label, F.col("weight").alias(weight_col))
    return train.join(F.broadcast(w), label)


class MedianImputer:
    """Fills nulls with medians learned from training rows (exact, midway for even counts)."""

    def __init__(self, medians: dict[str, float | None]):
        self.medians = medians

    @classmethod
    def fit(cls, train: DataFrame, cols: list[str]) -> "MedianImputer":
        found = medians(unpivot_columns(train, cols, value_type="double"), "column_name", "value").collect() if cols else []
        return cls(dict.fromkeys(cols) | {r["column_name"]: r["median"] for r in found})

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({
            c: F.coalesce(F.col(c).cast("double"), F.lit(m).cast("double")) for c, m in self.medians.items()
        })

    def to_frame(self, spark) -> DataFrame:
        return spark.createDataFrame(list(self.medians.items()), "feature string, train_median double")


def random_oversample(train: DataFrame, label: str, key: str, seed: int = 42,
                      minority: int = 1) -> DataFrame:
    """Keep the majority rows and replace the minority class by as many draws, with
    replacement, as the majority has rows.  Adds ``copy``: 1 for kept rows, 1..m for the
    m draws of one minority row.

    Draw i picks minority row ``floor(hash(seed:i) * n1)``; the draws are counted per
    picked row and joined to the indexed minority rows, so no row is shuffled per draw.
    """
    spark = train.sparkSession
    majority = train.where(F.col(label) != minority)
    pool = train.where(F.col(label) == minority)
    n0, n1 = majority.count(), pool.count()
    kept = majority.withColumn("copy", F.lit(1))
    if n1 == 0 or n0 == 0:
        return kept
    indexed = global_position(pool, _hash_order(pool, key, seed), "_idx")
    draws = spark.range(n0).select(
        (F.floor(_unit_hash(F.lit(seed), F.lit("draw"), F.col("id")) * n1) + 1).cast("long").alias("_idx")
    ).groupBy("_idx").agg(F.count(F.lit(1)).alias("_times"))
    drawn = (
        indexed.join(draws, "_idx")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("_times").cast("int"))))
        .drop("_idx", "_times")
    )
    return kept.unionByName(drawn)


def smote(train: DataFrame, features: list[str], label: str, key: str, k: int = 5,
          seed: int = 42, minority: int = 1) -> DataFrame:
    """Synthetic minority rows ``x + u (y - x)`` with y among x's k nearest minority rows.

    ``train`` must already be imputed (no nulls in ``features``).  Adds as many rows as
    balance the classes; returns only the synthetic rows with ``synthetic`` true, the
    minority label and the feature columns.
    """
    spark = train.sparkSession
    n0 = train.where(F.col(label) != minority).count()
    pool = train.where(F.col(label) == minority)
    n1 = pool.count()
    needed = n0 - n1
    if needed <= 0 or n1 < 2:
        return spark.createDataFrame([], f"synthetic boolean, {label} int, " + ", ".join(f"{c} double" for c in features))
    kk = min(k, n1 - 1)
    indexed = global_position(pool, _hash_order(pool, key, seed), "_idx").select("_idx", F.array(*[F.col(c).cast("double") for c in features]).alias("_vec"))
    neighbours = nearest_neighbours(indexed, kk)
    draws = spark.range(needed).select(
        (F.floor(_unit_hash(F.lit(seed), F.lit("base"), F.col("id")) * n1) + 1).cast("long").alias("_idx"),
        (F.floor(_unit_hash(F.lit(seed), F.lit("nb"), F.col("id")) * kk) + 1).cast("int").alias("_nb_rank"),
        _unit_hash(F.lit(seed), F.lit("gap"), F.col("id")).alias("_u"),
    )
    made = (
        draws.join(indexed, "_idx")
        .join(neighbours, ["_vec", "_nb_rank"])
        .withColumn("_new", F.zip_with("_vec", "_nb_vec", lambda x, y: x + F.col("_u") * (y - x)))
    )
    return made.select(
        F.lit(True).alias("synthetic"), F.lit(minority).cast("int").alias(label),
        *[F.col("_new")[i].alias(c) for i, c in enumerate(features)],
    )
