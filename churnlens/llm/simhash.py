"""Near-duplicate documents by SimHash.

Two fingerprints link when at most ``max_bits`` of their 64 bits differ.  To find all links
without comparing all pairs, a fingerprint is embedded as the number of set bits in each of
its 2-bit segments.  Changing one bit changes one count by one, so the Manhattan distance of
two such points never exceeds the number of differing bits.  The segments are dealt to parts so
that linked fingerprints are at Manhattan distance 2 or less in at least one part; entering each
point in its own grid cell and in those next to it, part by part, then brings both to a common
cell.  Members of a cell are compared bit by bit.

Only distinct fingerprints enter the grid, so exact copies cost nothing there, and a cell
yields a spanning tree of its links instead of all of them, so a dense group stays linear.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.components import connected_components
from churnlens.llm.frames import saved

SEGMENTS = 32
BLOCK = 1 << 15
SEED = 42


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """The 64-bit SimHash of a text's word shingles, A-Z lower-cased; 0 for a text without words.

    A bit is set if more than half of the shingle hashes (XXH64, repeats included) have it.
    Shingles are hashed in blocks, so memory stays constant however long the text is.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    count = max(1, len(words) - shingle + 1)
    ends = ends[min(shingle, len(words)) - 1:]
    digest, votes = xxhash.xxh64_intdigest, np.zeros(64, dtype=np.int64)
    for at in range(0, count, BLOCK):
        spans = zip(starts[at:min(at + BLOCK, count)].tolist(), ends[at:at + BLOCK].tolist())
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], dtype="<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > count, bitorder="little").view("<u8")[0])


def simhash(shingle: int = 4):
    """A column function from text to its fingerprint as a signed long."""
    @F.pandas_udf("long")
    def column(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], dtype=np.uint64).view(np.int64))

    return column


def grid_cells(points: np.ndarray, max_bits: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each part: its number, the fingerprints entered and the cells (packed segment counts)."""
    one = np.uint64(1)
    counts = points - ((points >> one) & np.uint64(0x5555555555555555))  # set bits of each 2-bit segment
    parts = max_bits // 3 + 1
    for part, segments in enumerate(np.array_split(np.arange(SEGMENTS, dtype=np.uint64), parts)):
        own = counts & np.bitwise_or.reduce(np.uint64(3) << (segments * np.uint64(2)))
        yield part, points, own
        for segment in segments:
            shift = segment * np.uint64(2)
            value = (own >> shift) & np.uint64(3)
            for here, there in ((value < 2, own + (one << shift)), (value > 0, own - (one << shift))):
                yield part, points[here], there[here]


def _enter_cells(max_bits: int):
    def enter(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), BLOCK):
                points = frame["fp"].to_numpy()[at:at + BLOCK].view(np.uint64)
                for part, entered, cells in grid_cells(points, max_bits):
                    yield pd.DataFrame({"part": np.int32(part), "cell": cells.view(np.int64), "fp": entered.view(np.int64)})

    return enter


def spanning_links(points: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join distinct fingerprints wherever a chain of steps of ``max_bits`` or less does.

    Each fingerprint reached looks only at those not reached yet.  A dense group is reached in
    a few looks, so the work is close to linear for it.  Every link names the group's smallest
    member.
    """
    rest, links = np.sort(points), []
    while len(rest) > 1:
        root, queue, rest = int(rest[0]), [rest[0]], rest[1:]
        while queue and len(rest):
            near = np.bitwise_count(rest ^ queue.pop()) <= max_bits
            if near.any():
                queue.extend(rest[near])
                links.extend((int(p), root) for p in rest[near])
                rest = rest[~near]
    return links


def _link_cells(max_bits: int):
    """Find the links inside each cell; rows arrive sorted by cell, and a cell may span batches."""
    def pairs(cells: np.ndarray, points: np.ndarray) -> pd.DataFrame:
        edge = np.flatnonzero(np.any(cells[1:] != cells[:-1], axis=1)) + 1
        starts = np.concatenate([[0], edge])
        sizes = np.diff(np.concatenate([starts, [len(points)]]))
        two = starts[sizes == 2]  # most shared cells hold two fingerprints; compare those at once
        near = np.bitwise_count(points[two] ^ points[two + 1]) <= max_bits
        found = {(int(max(a, b)), int(min(a, b))) for a, b in zip(points[two][near], points[two + 1][near])}
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
            found.update(spanning_links(points[start:start + size], max_bits))
        links = np.array(sorted(found), dtype=np.uint64).reshape(-1, 2).view(np.int64)
        return pd.DataFrame({"a": links[:, 0], "b": links[:, 1]})

    def link(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        open_cells, open_points = [np.zeros((0, 2), dtype=np.int64)], [np.zeros(0, dtype=np.uint64)]
        for frame in frames:
            if not len(frame):
                continue
            cells = frame[["part", "cell"]].to_numpy(dtype=np.int64)
            points = frame["fp"].to_numpy().view(np.uint64)
            last = int(np.flatnonzero(np.any(cells != cells[-1], axis=1))[-1]) + 1 if np.any(cells != cells[-1]) else 0
            waiting = open_cells[-1]
            if last or (len(waiting) and np.any(waiting[-1] != cells[0])):
                yield pairs(np.concatenate([*open_cells, cells[:last]]), np.concatenate([*open_points, points[:last]]))
                open_cells, open_points = [], []
            open_cells.append(cells[last:])
            open_points.append(points[last:])
        cells = np.concatenate(open_cells)
        if len(cells) > 1:
            yield pairs(cells, np.concatenate(open_points))

    return link


def fingerprint_links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` between the distinct values of ``fp`` that connect what is near."""
    cells = fingerprints.mapInPandas(_enter_cells(max_bits), "part int, cell long, fp long")
    together = cells.repartition("part", "cell").sortWithinPartitions("part", "cell")
    return together.mapInPandas(_link_cells(max_bits), "a long, b long")


def _grouped(docs: DataFrame, shingle: int, max_bits: int) -> DataFrame:
    """``(doc_id, text_hash, fp, root)`` for each row of ``docs``; a group shares its ``root``."""
    marked = saved(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), simhash(shingle)(F.col("text")).alias("fp")))
    distinct = marked.select("fp").distinct()
    roots = connected_components(fingerprint_links(distinct, max_bits)).withColumnRenamed("node", "fp")
    return marked.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``(doc_id, fp, component_id)``: the smallest ``doc_id`` reachable over linked fingerprints.

    Null and empty texts have fingerprint 0 and link like any other.  Repeated rows give
    repeated results; a group whose ids are all null has a null ``component_id``; other columns
    of ``docs`` are ignored; an empty table gives no rows.
    """
    rows = saved(_grouped(docs, shingle, max_bits))
    smallest = rows.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return rows.join(smallest, "root").select("doc_id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """One row of each group of near-duplicates in ``docs``, columns unchanged.

    It is the one with the smallest ``doc_id``, null ids last and ties broken by the text's hash.
    Different texts that share an id are different documents; of rows with the same id and text
    one stays.
    """
    rows = saved(_grouped(docs, shingle, max_bits))
    order = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("text_hash"))
    first = rows.groupBy("root").agg(F.min(order).alias("first"))
    surplus = rows.join(first, "root").where(order != F.col("first")).select("doc_id", "text_hash").distinct()
    same = F.col("d.doc_id").eqNullSafe(F.col("s.doc_id")) & (F.xxhash64("d.text") == F.col("s.text_hash"))
    return docs.alias("d").join(surplus.alias("s"), same, "left_anti").dropDuplicates(["doc_id", "text"])
