"""Contiguous shards of near-equal size that never split a group of equal texts.

Groups are ordered by a 64-bit hash of their text and cut into contiguous shards so that the
largest shard is as small as it can be.  A capacity is feasible if filling shards greedily up
to it needs no more than the permitted number; binary search finds the smallest one.  A group
that alone sets the capacity gets a shard of its own, and the search goes on for the stretches
around it with the shards that remain, so one frequent text does not leave shards empty.

The driver never sees all groups.  It searches over sums of hash ranges, where a range's largest
group bounds how far a greedy cut inside it can be off.  Ranges in which a cut might fall are
split further by one aggregation, until every cut lies between two groups and the answer is exact.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from churnlens.llm.frames import broadcast_if_small, saved, text_or_empty

FIRST_BITS, MORE_BITS = 10, 6
CELLS = 512


@dataclass(frozen=True, order=True)
class HashRange:
    """Groups whose signed 64-bit key starts with the same ``bits`` bits, from ``low`` on."""

    low: int
    bits: int
    size: int
    largest: int
    groups: int


def _cuts(ranges: list[HashRange], ends: list[int], alone: set[int], capacity: int, shards: int, hopeful: bool) -> list[int]:
    """Where greedy filling cuts, as sizes from the start: at most (``hopeful``) or at least.

    Ranges whose ``low`` is in ``alone`` hold one group each and fill a shard whatever their size.
    """
    walls = sorted({wall for r, end in zip(ranges, ends) if r.low in alone for wall in (end - r.size, end)})
    lone_starts = {end - r.size for r, end in zip(ranges, ends) if r.low in alone}
    at, cuts = 0, []
    for _ in range(shards):
        if at >= ends[-1]:
            break
        full = at + capacity
        i = bisect_right(ends, full)
        wall = bisect_right(walls, at)
        if wall < len(walls) and (at in lone_starts or full >= walls[wall]):
            at = walls[wall]
        elif i == len(ends):
            at = ends[-1]
        else:
            start = ends[i] - ranges[i].size
            inside = 0 if ranges[i].groups == 1 else full if hopeful else full - ranges[i].largest + 1
            at = max(start, inside, at)
        cuts.append(at)
    return cuts


def _smallest_capacity(ranges: list[HashRange], ends: list[int], alone: set[int], shards: int, hopeful: bool) -> int:
    low, high = max(r.largest for r in ranges if r.low not in alone), ends[-1]
    while low < high:
        middle = (low + high) // 2
        if _cuts(ranges, ends, alone, middle, shards, hopeful)[-1] >= ends[-1]:
            high = middle
        else:
            low = middle + 1
    return high


def _split(groups: DataFrame, ranges: list[HashRange]) -> list[HashRange]:
    """The ranges, all of the same depth, divided by ``MORE_BITS`` more bits."""
    bits = ranges[0].bits
    deeper = min(64, bits + MORE_BITS)
    prefix = lambda b: F.shiftright("key", 64 - b) if b else F.lit(0)
    own = groups.where(prefix(bits).isin([r.low >> (64 - bits) for r in ranges])) if bits else groups
    return _ranges(own, deeper)


def _ranges(groups: DataFrame, bits: int) -> list[HashRange]:
    summed = groups.groupBy(F.shiftright("key", 64 - bits).alias("prefix")).agg(
        F.sum("size").alias("size"), F.max("size").alias("largest"), F.count(F.lit(1)).alias("groups"))
    return [HashRange(r["prefix"] << (64 - bits), bits, r["size"], r["largest"], r["groups"]) for r in summed.collect()]


def shard_starts(groups: DataFrame, shards: int) -> list[int]:
    """The smallest key of every shard but the first, for saved ``groups`` of ``key`` and ``size``.

    Sizes must be positive.  Fewer cuts come back when fewer shards suffice, as for an empty
    table or one of fewer groups than shards.
    """
    ranges, alone = sorted(_ranges(groups, FIRST_BITS)), set()
    while ranges:
        ends = list(accumulate(r.size for r in ranges))
        if len(alone) == len(ranges):
            return [r.low for r in ranges[1:]]
        least = _smallest_capacity(ranges, ends, alone, shards, hopeful=True)
        most = _smallest_capacity(ranges, ends, alone, shards, hopeful=False)
        setting = next((i for i, r in enumerate(ranges) if r.low not in alone and r.largest == most), None)
        if setting is not None and ranges[setting].groups == 1:
            alone.add(ranges[setting].low)
            continue
        spans = list(zip(_cuts(ranges, ends, alone, least, shards, hopeful=False), _cuts(ranges, ends, alone, most, shards, hopeful=True)))
        open_ranges = {setting} if setting is not None else {
            i for low, high in spans for i in range(bisect_right(ends, low), min(len(ranges), bisect_right(ends, high) + 1))
            if ranges[i].groups > 1}
        if not open_ranges:
            cuts = _cuts(ranges, ends, alone, most, shards, hopeful=False)
            return [ranges[bisect_right(ends, cut)].low for cut in cuts if cut < ends[-1]]
        kept = [r for i, r in enumerate(ranges) if i not in open_ranges]
        by_depth: dict[int, list[HashRange]] = {}
        for i in open_ranges:
            by_depth.setdefault(ranges[i].bits, []).append(ranges[i])
        ranges = sorted(kept + [r for same in by_depth.values() for r in _split(groups, same)])
    return []


def shard_documents(docs: DataFrame, shards: int = 24) -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot)`` for each row of ``docs``.

    ``size`` is the text's UTF-8 bytes (null: none) plus 8.  Equal texts share a shard; ``slot``
    numbers a shard's rows from 0 without gaps.  Repeated rows get slots of their own; other
    columns of ``docs`` are ignored; an empty table gives no rows.
    """
    text = text_or_empty()
    rows = saved(docs.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("key")))
    starts = shard_starts(saved(rows.groupBy("key").agg(F.sum("size").alias("size"))), shards)
    placed = rows.withColumns({
        "shard": sum(((F.col("key") >= F.lit(s)).cast("int") for s in starts), F.lit(0)),
        "_cell": F.pmod(F.xxhash64("doc_id", "key"), F.lit(CELLS)),
    })
    before = Window.partitionBy("shard").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = saved(placed.groupBy("shard", "_cell").count()
                  .select("shard", "_cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before")))
    within = Window.partitionBy("shard", "_cell").orderBy("doc_id", "key")
    return (placed.withColumn("_row", F.row_number().over(within))
            .join(broadcast_if_small(cells), ["shard", "_cell"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("_before") + F.col("_row") - 1).alias("slot")))
