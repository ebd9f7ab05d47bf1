"""Short codes for vectors: each part of a vector is replaced by the number of its nearest codebook entry.

The codebooks are fitted in rounds over all vectors.  Vectors are stored once, in flat blocks.  Each
part of a chunk of vectors is sorted along a Hilbert curve, so that a block holds neighbours, and
a block keeps the smallest and largest value of each component and their sums.  In each round the
distances between a block's box and the entries leave a shortlist: an entry is dropped if another
one is nearer to every point of the box.  A block with one entry left is assigned through its sums;
others compare their vectors with the shortlist only.  All values are whole numbers and all results exact.

Only sums per entry leave a task, so a round shuffles a few thousand rows whatever the input.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.frames import join_lookup, saved

SCALE = 1024
PARTS, ENTRIES, ROUNDS = 4, 256, 4
BLOCK = 64
CHUNK_VALUES = 1 << 22
EXACT = 1 << 53  # whole numbers up to here are exact in floating point

Codebooks = list[np.ndarray]


def hilbert_order(points: np.ndarray, bits: int = 4) -> np.ndarray:
    """The order of ``points`` (rows) along a Hilbert curve through ``2**bits`` steps of each dimension."""
    low, span = points.min(axis=0), np.ptp(points, axis=0)
    x = ((points - low) * ((1 << bits) - 1) // np.maximum(span, 1)).astype(np.uint8).T.copy()
    for level in range(bits - 1, 0, -1):
        bit, below = 1 << level, (1 << level) - 1
        for axis in x:
            turned = (axis & bit) != 0
            swap = np.where(turned, 0, (x[0] ^ axis) & below).astype(np.uint8)
            x[0] ^= np.where(turned, below, swap).astype(np.uint8)
            if axis is not x[0]:
                axis ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0).astype(np.uint8)
    x ^= flip
    planes = np.concatenate([(x >> level) & 1 for level in range(bits - 1, -1, -1)])
    return np.lexsort(np.packbits(planes, axis=0)[::-1])


def shortlists(low: np.ndarray, high: np.ndarray, means: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """For each block (row) and entry whether some point of the block's box may have the entry as its nearest.

    The entry nearest to the block's mean is the rival.  How much nearer it is than another entry
    changes linearly over the box, so the corner in the other entry's direction decides.
    """
    norms = (entries * entries).sum(axis=1)
    rival = np.argmin(norms - 2 * (means @ entries.T), axis=1)
    away = entries[None, :, :] - entries[rival][:, None, :]
    reach = np.maximum(low[:, None, :] * away, high[:, None, :] * away).sum(axis=2)
    apart = norms[None, :] - norms[rival][:, None] - 2 * reach
    return (apart < 0) | ((apart == 0) & (np.arange(len(entries))[None, :] <= rival[:, None]))


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest entry, the first of equally near ones, and its squared distance."""
    gap = (entries * entries).sum(axis=1) - 2 * (points @ entries.T)
    found = np.argmin(gap, axis=1)
    return found, gap[np.arange(len(points)), found] + (points * points).sum(axis=1)


PART = ("order", "vectors", "low", "high", "sums")


def store_blocks(vectors: DataFrame, parts: int = PARTS) -> DataFrame:
    """``vectors`` (id, label, array) as rows of many vectors each, every part sorted and cut into blocks."""
    def block_part(part: np.ndarray) -> dict[str, bytes]:
        order = hilbert_order(part)
        part, starts = part[order], np.arange(0, len(part), BLOCK)
        boxes = {"low": np.minimum.reduceat(part, starts), "high": np.maximum.reduceat(part, starts), "sums": np.add.reduceat(part, starts)}
        return {"order": order.astype(np.int32).tobytes(), "vectors": part.astype(np.int32).tobytes()} | {k: v.tobytes() for k, v in boxes.items()}

    def chunk(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        ids, labels, arrays = (c.combine_chunks() for c in pa.Table.from_batches(held).columns)
        whole = np.floor(arrays.flatten().to_numpy().reshape(len(ids), -1).astype(np.float64) * SCALE)
        if 8 * whole.shape[1] * np.abs(whole).max(initial=1) ** 2 >= EXACT:
            raise ValueError("vector components are too large for exact distances")
        stored = [block_part(part) for part in np.split(whole.astype(np.int64), parts, axis=1)]
        one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
        return pa.RecordBatch.from_arrays([one(ids), one(labels), pa.array([stored], pa.list_(pa.struct([(name, pa.binary()) for name in PART])))], names=["ids", "labels", "parts"])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                size += len(batch.column(2).flatten())
            if size >= CHUNK_VALUES:
                yield chunk(held)
                held, size = [], 0
        if held:
            yield chunk(held)

    id_type, label_type = (vectors.schema[i].dataType.simpleString() for i in (0, 1))
    fields = ",".join(f"{name}:binary" for name in PART)
    return saved(vectors.mapInArrow(build, f"ids array<{id_type}>, labels array<{label_type}>, parts array<struct<{fields}>>"))


def _read_part(stored: dict[str, bytes], width: int) -> tuple[np.ndarray, ...]:
    table = lambda name, kind: np.frombuffer(stored[name], dtype=kind).reshape(-1, width).astype(np.float64)
    return table("vectors", np.int32), *(table(name, np.int64) for name in ("low", "high", "sums"))


def _block_entries(stored: dict[str, bytes], entries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Each block's vectors, their sums and its shortlist of entries."""
    points, low, high, sums = _read_part(stored, entries.shape[1])
    sizes = np.minimum(BLOCK, len(points) - BLOCK * np.arange(len(sums)))
    for i, listed in enumerate(shortlists(low, high, sums / sizes[:, None], entries)):
        yield points[i * BLOCK:(i + 1) * BLOCK], sums[i], np.flatnonzero(listed)


def _entry_sums(chunks: DataFrame, codebooks: Codebooks) -> list[dict[int, tuple[int, list[int]]]]:
    """For each part, how many vectors each entry is nearest to, and their sum."""
    width = codebooks[0].shape[1]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(codebooks), len(codebooks[0]), width), dtype=np.int64)
        counts = np.zeros(sums.shape[:2], dtype=np.int64)
        for batch in batches:
            for row in batch.column(0):
                for part, (stored, entries) in enumerate(zip(row.as_py(), codebooks)):
                    for points, total, listed in _block_entries(stored, entries):
                        if len(listed) == 1:
                            counts[part, listed[0]] += len(points)
                            sums[part, listed[0]] += total.astype(np.int64)
                            continue
                        found = listed[nearest(points, entries[listed])[0]]
                        np.add.at(counts[part], found, 1)
                        np.add.at(sums[part], found, points.astype(np.int64))
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_pydict({"part": part.astype(np.int32), "entry": entry.astype(np.int32), "n": counts[part, entry], "sums": list(sums[part, entry])})

    found = chunks.select("parts").mapInArrow(add, "part int, entry int, n long, sums array<long>").groupBy("part", "entry").agg(
        F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[i].cast("decimal(20,0)")) for i in range(width)]).alias("sums"))
    out = [{} for _ in codebooks]
    for row in found.collect():
        out[row["part"]][row["entry"]] = row["n"], [int(x) for x in row["sums"]]
    return out


def fit_codebooks(chunks: DataFrame, codebooks: Codebooks, rounds: int = ROUNDS) -> Codebooks:
    """``codebooks`` after some rounds in which each entry becomes the rounded-down mean of its vectors."""
    for _ in range(rounds):
        codebooks = [entries.copy() for entries in codebooks]
        for entries, sums in zip(codebooks, _entry_sums(chunks, codebooks)):
            for entry, (n, total) in sums.items():
                entries[entry] = [x // n for x in total]
    return codebooks


def encode(chunks: DataFrame, codebooks: Codebooks) -> DataFrame:
    """``(id, label, code, error)`` of every vector: its entries in hexadecimal and its squared distance to them."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, labels, parts in zip(*batch.columns):
                n = len(ids.values)
                codes, errors = np.empty((n, len(codebooks)), dtype=np.uint8), np.zeros(n)
                for part, (stored, entries) in enumerate(zip(parts.as_py(), codebooks)):
                    done = []
                    for points, _, listed in _block_entries(stored, entries):
                        found, apart = nearest(points, entries[listed])
                        done.append((listed[found], apart))
                    order = np.frombuffer(stored["order"], dtype=np.int32)
                    codes[order, part] = np.concatenate([f for f, _ in done])
                    errors[order] += np.concatenate([a for _, a in done])
                digits = codes.tobytes().hex()
                step = 2 * len(codebooks)
                yield pa.RecordBatch.from_arrays([
                    ids.values, labels.values, pa.array([digits[i:i + step] for i in range(0, len(digits), step)], pa.string()),
                    pa.array(errors.astype(np.int64))], names=["id", "label", "code", "error"])

    kind = lambda name: chunks.schema[name].dataType.elementType.simpleString()
    return chunks.mapInArrow(assign, f"id {kind('ids')}, label {kind('labels')}, code string, error long")


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """``(vec_id, code, error, label_error, codebooks_sha256)`` for the rows of ``vec_id``, ``embedding`` and ``label``.

    Components are multiplied by 1,024 and rounded down.  The codebooks start as the vectors of the
    smallest ids; with fewer than ``entries`` vectors they are as short.  ``label_error`` adds up the
    errors of all vectors with the same label, null being one.  Left out are vectors that are null or
    empty, that hold a null or a number that is not finite, or whose length is not that of the smallest
    id's.  Repeated rows each get a code; an empty table gives no rows.  The length must be a multiple
    of ``parts``, and components beyond some ten thousand raise an error, since sums would not be exact.
    """
    finite = "forall(embedding, x -> coalesce(abs(x) < double('Infinity'), false))"
    usable = vectors.select("vec_id", "label", "embedding").where(f"size(embedding) > 0 AND {finite}")
    first = lambda df: df.orderBy("vec_id", "embedding").limit(entries).collect()
    seeds = first(usable)
    length = len(seeds[0]["embedding"]) if seeds else parts
    usable = usable.where(F.size("embedding") == length)
    if any(len(r["embedding"]) != length for r in seeds):
        seeds = first(usable)
    starting = np.floor(np.array([r["embedding"] for r in seeds]).reshape(-1, length) * SCALE)
    chunks = store_blocks(usable, parts)
    if not seeds:
        codebooks, coded = [], encode(chunks, [])
    else:
        codebooks = fit_codebooks(chunks, np.split(starting, parts, axis=1), rounds)
        coded = saved(encode(chunks, codebooks))
    text = ",".join(str(int(x)) for book in codebooks for x in book.ravel())
    coded = coded.withColumn("_label", F.coalesce(F.concat(F.lit("="), F.col("label").cast("string")), F.lit("")))
    errors = saved(coded.groupBy("_label").agg(F.sum("error").alias("label_error")))
    return join_lookup(coded, errors, ["_label"], "id").select(
        F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(hashlib.sha256(text.encode()).hexdigest()).alias("codebooks_sha256"))
