import random

from churnlens.llm import packing
from tests.llm.rows import corpus, frame


def test_sequences_hold_their_pieces():
    rng = random.Random(6)
    lengths = [min(4096, int(rng.paretovariate(0.9) * 40)) for _ in range(3000)] + [0, 0, 4096]
    where, offset, sizes = packing.pack(lengths)
    held = {}
    for length, sequence, at in zip(lengths, where.tolist(), offset.tolist()):
        held.setdefault(sequence, []).append((at, length))
    for sequence, pieces in held.items():
        at = 0
        for start, length in sorted(pieces):
            assert start == at
            at += length
        assert sizes[sequence] == min(c for c in packing.CAPACITIES if c >= at)
    assert sum(lengths) / sizes.sum() > 0.97


def test_mixed_lengths_cost_no_more_than_any_single_one():
    rng = random.Random(9)
    lengths = [rng.randint(1, 500) for _ in range(500)]
    cost = lambda sizes: sum(packing.sequence_cost(int(c)) for c in sizes)
    mixed = cost(packing.pack(lengths)[2])
    for capacity in packing.CAPACITIES:
        assert mixed <= cost(packing.pack(lengths, (capacity,))[2]) + 1e-6


def test_documents_are_cut_and_kept_whole(spark):
    found = packing.pack_documents(frame(spark), group_rows=50).collect()
    words = {r[0]: len((r[1] or "").split(" ")) for r in corpus()}
    totals = {}
    for r in found:
        totals.setdefault(r.doc_id, []).append((r.piece, r.start, r.length))
    long = max(words, key=words.get)
    assert [s for _, s, _ in sorted(totals[long])] == list(range(0, 30_000, 4096)) and sum(n for *_, n in totals[long]) == 30_000
    assert set(totals) == set(words) and len(totals[6]) == 3  # a row that occurs three times
    used = {}
    for r in found:
        used.setdefault(r.sequence_id, [r.capacity, 0])[1] += r.length
    assert all(total <= capacity for capacity, total in used.values())
    assert packing.pack_documents(frame(spark, [])).count() == 0
