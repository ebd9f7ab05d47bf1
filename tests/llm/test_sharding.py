import random
import zlib

import pytest

from churnlens.llm import sharding
from tests.llm.rows import corpus, frame


def smallest_capacity(sizes, shards):
    low, high = max(sizes), sum(sizes)
    while low < high:
        middle, used, room = (low + high) // 2, 1, (low + high) // 2
        for s in sizes:
            if s > room:
                used, room = used + 1, middle
            room -= s
        low, high = (low, middle) if used <= shards else (middle + 1, high)
    return low


@pytest.mark.parametrize("hot", [0, 5_000, 500_000])
def test_capacity_is_the_smallest_possible(spark, hot):
    rng = random.Random(hot)
    groups = sorted((rng.getrandbits(64) - 2**63, rng.randint(8, 900)) for _ in range(3000))
    groups[700] = (groups[700][0], 8 + hot)
    starts = sharding.shard_starts(spark.createDataFrame(groups, "key long, size long").repartition(4), 7)
    sizes = [0] * 7
    for key, size in groups:
        sizes[sum(key >= s for s in starts)] += size
    assert max(sizes) == smallest_capacity([s for _, s in groups], 7)


def test_a_frequent_text_leaves_no_shard_empty(spark):
    rng = random.Random(4)
    groups = sorted((rng.getrandbits(64) - 2**63, rng.randint(8, 900)) for _ in range(3000))
    total = sum(size for _, size in groups)
    groups[700], groups[701] = (groups[700][0], total // 2), (groups[701][0], total // 5)
    starts = sharding.shard_starts(spark.createDataFrame(groups, "key long, size long").repartition(4), 24)
    sizes = [0] * 24
    for key, size in groups:
        sizes[sum(key >= s for s in starts)] += size
    others = sorted(sizes)[:-2]
    assert min(sizes) > 0 and sorted(sizes)[-2:] == [total // 5, total // 2]
    assert max(others) < 1.1 * sum(others) / len(others)


def test_documents_are_placed_whole(spark):
    found = sharding.shard_documents(frame(spark), 6).collect()
    texts = {r[0]: r[1] or "" for r in corpus()}
    assert sorted(r.doc_id for r in found) == sorted(r[0] for r in corpus())
    shard_of = {}
    for r in found:
        text = texts[r.doc_id].encode()
        assert (r["size"], r.text_crc32) == (len(text) + 8, zlib.crc32(text))
        assert shard_of.setdefault(text, r.shard) == r.shard
    for shard in {r.shard for r in found}:
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert sharding.shard_documents(frame(spark, [])).count() == 0
