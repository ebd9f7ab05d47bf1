"""Divergences against a plain computation over whole vocabularies; the texts are made up."""

import random
import re
from collections import Counter, defaultdict

import pandas as pd
import pytest

from churnlens.llm import divergence
from churnlens.llm.frames import join_lookup, saved
from tests.llm.rows import frame

WORDS = "the The THE of river Mond été naïve cloud data42x market spark_core x ÄPFEL äpfel 日本".split()


def expected(rows, least_docs, top):
    groups, having = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        groups[lang or "", source or ""].update(terms)
        having[lang or ""].update(set(terms))
    out = set()
    for lang in {lang for lang, _ in groups}:
        kept = [t for t, n in having[lang].items() if n >= least_docs]
        own = {s: {t: c[t] for t in kept} for (g, s), c in groups.items() if g == lang}
        whole = {t: sum(c[t] for c in own.values()) for t in kept}
        share = lambda c: {t: 1 + 1_000_000_000 * (c[t] + 2) // (sum(c.values()) + 2 * len(kept)) for t in kept}
        p, q = {s: share(c) for s, c in own.items()}, share(whole)
        apart = lambda x, y: (x - y) ** 2 // (x + y)
        for s in own:
            pairs = sorted((-sum(apart(p[s][t], p[o][t]) for t in kept), o.encode()) for o in own if o != s)
            terms = sorted((-apart(p[s][t], q[t]), t.encode()) for t in kept if own[s][t] and p[s][t] > q[t])[:top]
            for part, found in (("pair", pairs), ("term", terms)):
                out |= {(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("blocks", [(64, 4096), (3, 4)])
def test_against_whole_vocabularies(spark, blocks):
    rng = random.Random(6)
    rows = [(i, " ".join(rng.choices(WORDS, k=rng.randint(0, 30))), rng.choice(("en", "en", "de", None)), rng.choice([*"abcdefgh", None]), 1, "r", "k") for i in range(300)]
    rows += [(900, None, "xx", "lone", None, None, None), (901, "", "yy", "a", 0, "r", "k"), (902, "once", "yy", "b", 0, "r", "k"),
             (903, "market " * 50_000, "en", "a", 1, "r", "k"), rows[0], rows[0]]
    found = divergence.source_divergence(frame(spark, rows), 10, 3, *blocks).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == expected(rows, 10, 3)


def test_pairs_have_one_name_in_whatever_order_sources_arrive():
    cell = pd.DataFrame({"lang": "en", "source": ["a", "b", "c"], "absent": [5, 6, 7], "block": 0, "first": 0, "second": 0,
                         "width": 2, "places": [[0], None, [1]], "shares": [[90], None, [40]]})
    names = lambda slices: {(r.a, r.b): r.value for r in divergence.cell_sums(slices).itertuples()}
    assert names(cell) == names(cell[::-1]) == names(cell.iloc[[1, 2, 0]]) and set(names(cell)) == {("a", "b"), ("a", "c"), ("b", "c")}


def test_block_without_sources():
    cell = pd.DataFrame({"lang": "en", "source": ["a"], "absent": [5], "block": 1, "first": 0, "second": 1, "width": 1, "places": [None], "shares": [None]})
    assert divergence.cell_sums(cell).empty


def test_empty_table(spark):
    assert divergence.source_divergence(frame(spark, [])).count() == 0


def test_lookup_is_the_same_broadcast_or_spread(spark):
    rows = spark.createDataFrame([(i, "hot" if i % 3 else f"k{i % 7}") for i in range(500)] + [(1, None)], "i int, k string")
    table = saved(spark.createDataFrame([("hot", 1), ("k0", 2), ("k3", 3)], "k string, v int"))
    for how in ("inner", "left"):
        small, large = (sorted(map(str, join_lookup(rows, table, ["k"], "i", how, limit).collect())) for limit in (100, 1))
        assert small == large
