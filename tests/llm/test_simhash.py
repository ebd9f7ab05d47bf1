import random
import re

import numpy as np
import xxhash

from churnlens.llm import simhash
from churnlens.llm.components import connected_components
from tests.llm.rows import corpus, frame, prose


def expected_fingerprint(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(points, max_bits):
    """Smallest member of each point's component, by comparing all pairs."""
    root = {p: p for p in points}
    changed = True
    while changed:
        changed = False
        for a in points:
            for b in points:
                if (a ^ b).bit_count() <= max_bits and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


def test_fingerprints_match_brute_force():
    for _, text, *_ in corpus(20):
        assert simhash.fingerprint(text) == expected_fingerprint(text)


def test_groups_match_all_pairs(spark):
    rows = corpus()
    found = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(frame(spark)).collect()}
    prints = {r[0]: expected_fingerprint(r[1]) for r in rows}
    root = components(sorted(set(prints.values())), 4)
    smallest = {}
    for i, p in prints.items():
        smallest[root[p]] = min(i, smallest.get(root[p], i))
    assert found == {(i, smallest[root[p]]) for i, p in prints.items()}


def test_links_connect_what_all_pairs_connect(spark):
    rng = random.Random(4)
    points = set()
    for _ in range(40):  # chains whose steps flip up to five bits, so some break
        p = rng.getrandbits(64)
        for _ in range(rng.randint(1, 12)):
            points.add(p)
            for bit in rng.sample(range(64), rng.randint(1, 5)):
                p ^= 1 << bit
    signed = lambda p: p - (1 << 64) if p >> 63 else p
    for max_bits in (1, 4, 6):
        links = simhash.fingerprint_links(spark.createDataFrame([(signed(p),) for p in points], "fp long"), max_bits)
        found = {r.node: r.root for r in connected_components(links).collect()}
        groups = {}
        for p, root in components(sorted(points), max_bits).items():
            groups.setdefault(root, set()).add(signed(p))
        assert {frozenset(g) for g in groups.values() if len(g) > 1} == {
            frozenset(n for n in found if found[n] == root) for root in set(found.values())}


def test_one_of_each_group_stays(spark):
    docs = frame(spark)
    kept = simhash.drop_near_duplicates(docs)
    groups = {r.component_id for r in simhash.near_duplicates(docs).collect()}
    ids = [r.doc_id for r in kept.collect()]
    assert sorted(ids) == sorted(groups) and kept.columns == docs.columns
    assert simhash.drop_near_duplicates(frame(spark, [])).count() == 0


def test_missing_and_shared_ids_lose_no_text(spark):
    rng = random.Random(12)
    texts = [prose(rng, 80) for _ in range(5)]
    ids = [None, None, 7, 7, 3]
    rows = [(i, t, "en", "web", 0, "r", "k") for i, t in zip(ids, texts)]
    rows += [rows[0], rows[3], (9, texts[1], "en", "web", 0, "r", "k"), (None, texts[4], None, None, None, None, None)]
    kept = simhash.drop_near_duplicates(frame(spark, rows)).collect()
    assert sorted((r.text, r.doc_id or 0) for r in kept) == sorted(zip(texts, [0, 9, 7, 7, 3]))


def test_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(1000, 1001), (5, 5)], "a long, b long")
    found = {r.node: r.root for r in connected_components(edges).collect()}
    assert found == {i: 0 for i in range(301)} | {1000: 1000, 1001: 1000}


def test_dense_group_gets_one_link_per_member():
    base = np.uint64(0x0F0F)
    points = np.unique(base ^ (np.arange(16, dtype=np.uint64) << np.uint64(3)))
    assert len(simhash.spanning_links(points, 4)) == len(points) - 1
