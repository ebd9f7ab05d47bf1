"""Vector codes against a plain computation that compares every vector with every entry."""

import hashlib
import math
import random

import numpy as np

from churnlens.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain(rows, parts=4, entries=256, rounds=4):
    """Codes, errors and codebooks by the definition, in Python's whole numbers."""
    kept = sorted((i, [math.floor(x * 1024) for x in v], label) for i, v, label, _ in rows
                  if v and all(x is not None and math.isfinite(x) for x in v))
    kept = [r for r in kept if len(r[1]) == len(kept[0][1])]
    width = len(kept[0][1]) // parts
    cut = lambda v, p: v[p * width:(p + 1) * width]
    books = [[cut(v, p) for _, v, _ in kept[:entries]] for p in range(parts)]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    closest = lambda v, book: min((apart(v, e), i) for i, e in enumerate(book))
    for _ in range(rounds):
        for p, book in enumerate(books):
            members = {}
            for _, v, _ in kept:
                members.setdefault(closest(cut(v, p), book)[1], []).append(cut(v, p))
            books[p] = [[sum(c) // len(c) for c in zip(*members[i])] if i in members else e for i, e in enumerate(book)]
    out = []
    for i, v, label in kept:
        found = [closest(cut(v, p), books[p]) for p in range(parts)]
        out.append((i, "".join(f"{e:02x}" for _, e in found), sum(d for d, _ in found), label))
    total = {label: sum(e for *_, e, l in out if l == label) for *_, label in out}
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    return sorted((i, code, error, total[label], digest) for i, code, error, label in out)


def test_against_all_comparisons(spark):
    rng = random.Random(8)
    centres = [[rng.gauss(0, 0.5) for _ in range(8)] for _ in range(6)]
    near = lambda c, spread: [float(np.float32(x + rng.gauss(0, spread))) for x in c]
    rows = [(i * 2, near(rng.choice(centres), rng.choice((0.001, 0.2))), rng.choice((1, 2, None)), "x") for i in range(700)]
    rows += [(9000 + i, rows[i % 3][1], 1, None) for i in range(60)] + [rows[5], rows[5]]
    rows += [(3, None, 1, None), (5, [], 1, None), (7, [1.0, None] * 4, 1, None), (9, [math.nan] * 8, 2, None), (11, [math.inf] * 8, 2, None), (13, [1.0] * 12, 2, None)]
    found = vector_codes.compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), entries=40).collect()
    assert sorted(map(tuple, found)) == plain(rows, entries=40)


def test_few_and_no_vectors(spark):
    rows = [(2, [0.5, -0.25, 0.0, 1.0], None, None), (1, [0.1, 0.1, 0.1, 0.1], None, None)]
    found = vector_codes.compress_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found)) == plain(rows)
    empty = vector_codes.compress_vectors(spark.createDataFrame([], SCHEMA))
    assert empty.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"] and empty.count() == 0


def test_shortlists_hold_every_nearest_entry_and_drop_far_ones():
    rng = np.random.default_rng(4)
    entries = rng.integers(-400, 400, (50, 4)).astype(float)
    entries[20] = entries[3]
    points = (rng.integers(-300, 300, (40, 1, 4)) + rng.integers(-30, 30, (40, 64, 4))).astype(float)
    listed = vector_codes.shortlists(points.min(axis=1), points.max(axis=1), points.mean(axis=1), entries)
    for block, row in zip(points, listed):
        assert row[vector_codes.nearest(block, entries)[0]].all()
    assert listed.mean() < 0.3


def test_hilbert_neighbours_are_adjacent():
    grid = np.array([(x, y) for x in range(16) for y in range(16)])
    path = grid[vector_codes.hilbert_order(grid)]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()
