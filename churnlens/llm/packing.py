"""Best-fit packing of documents into training sequences of several permitted lengths.

Pieces are placed longest first, each into the open sequence that it fills best.  When none has
room a new one opens at the length that promises the least cost per token, given how full its
spare room is expected to get.  Several such expectations are tried and the cheapest outcome
stands.  At the end every sequence shrinks to the shortest permitted length that holds it.

Rows are dealt evenly to groups of bounded size and each group is packed in its own task.  Only
ids and lengths move; a group of 100,000 pieces leaves at most a few sequences part empty.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.frames import SPACE_CLASS, SPACES, saved, text_or_empty

CAPACITIES = (512, 1024, 2048, 4096)
EXPECTED_FILLS = (0.0, 0.5, 0.9, 1.0)


def sequence_cost(capacity: int) -> float:
    """Relative cost of a sequence: in proportion to its length, plus attention's quadratic part."""
    return capacity * (1 + capacity / 16_384)


def best_fit(lengths: Sequence[int], capacities: Sequence[int], opening: Callable[[int], int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, and each sequence's final length.

    ``opening`` gives the length of a new sequence for a piece.  No piece may exceed the
    longest permitted length; a piece of length 0 fits anywhere.
    """
    room: dict[int, list[int]] = defaultdict(list)  # open sequences by spare room
    rooms: list[int] = []  # the spare rooms that occur, ascending
    used: list[int] = []
    where, offset = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    for i in np.argsort(-np.asarray(lengths, dtype=np.int64), kind="stable").tolist():
        length = int(lengths[i])
        at = bisect_left(rooms, length)
        if at < len(rooms):
            spare = rooms[at]
            sequence = room[spare].pop()
            if not room[spare]:
                rooms.pop(at)
        else:
            spare, sequence = opening(length), len(used)
            used.append(0)
        where[i], offset[i] = sequence, used[sequence]
        used[sequence] += length
        left = spare - length
        if not room[left]:
            insort(rooms, left)
        room[left].append(sequence)
    sizes = np.array(sorted(capacities))
    return where, offset, sizes[np.searchsorted(sizes, np.array(used, dtype=np.int64))]


def pack(lengths: Sequence[int], capacities: Sequence[int] = CAPACITIES,
         cost: Callable[[int], float] = sequence_cost) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The cheapest of the best-fit packings over the expected fills; see :func:`best_fit`."""
    outcomes = []
    for fill in EXPECTED_FILLS:
        price = lambda length, c: cost(c) / max(1.0, length + fill * (c - length))
        cheapest = {}

        def opening(length: int) -> int:
            if length not in cheapest:
                cheapest[length] = min((c for c in capacities if c >= length), key=lambda c: price(length, c))
            return cheapest[length]

        outcome = best_fit(lengths, capacities, opening)
        outcomes.append((sum(cost(c) * n for c, n in zip(*np.unique(outcome[2], return_counts=True))), len(outcomes), outcome))
    return min(outcomes)[2]


def pack_documents(docs: DataFrame, capacities: Sequence[int] = CAPACITIES, group_rows: int = 100_000) -> DataFrame:
    """One row per piece of each row of ``docs`` (``doc_id``, ``text``), a word counting as a token.

    A text longer than the longest permitted sequence is cut into pieces of that length and a
    rest.  ``piece`` numbers them, ``start`` is the piece's first word in the text, ``length`` its
    words; ``sequence_id``, ``capacity`` and ``offset`` say where it went.  A text without words,
    or null, is one piece of length 0.  Repeated rows are packed each; other columns of ``docs``
    are ignored; an empty table gives no rows.
    """
    longest = max(capacities)
    words = F.size(F.filter(F.split(F.trim("_text", F.lit(SPACES)), SPACE_CLASS + "+"), lambda w: w != ""))
    counted = saved(docs.select("doc_id", text_or_empty().alias("_text")).select("doc_id", words.alias("words")))
    pieces = counted.select("doc_id", "words", F.explode(F.sequence(F.lit(0), F.greatest(F.col("words") - 1, F.lit(0)), F.lit(longest))).alias("start"))
    pieces = pieces.select("doc_id", (F.col("start") / longest).cast("int").alias("piece"), "start",
                           F.least(F.col("words") - F.col("start"), F.lit(longest)).alias("length"))
    groups = max(1, -(-pieces.count() // group_rows))
    dealt = saved(pieces.repartition(groups).withColumn("_group", F.spark_partition_id().cast("long")))

    def pack_groups(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = list(frames)
        if not rows:
            return
        frame = pd.concat(rows, ignore_index=True)
        where, offset, sizes = pack(frame["length"].to_numpy(), capacities)
        yield frame.assign(sequence_id=frame.pop("_group").to_numpy() * 2**32 + where, capacity=sizes[where], offset=offset)

    schema = dealt.drop("_group").schema.simpleString()[7:-1].replace(":", " ")
    return dealt.mapInPandas(pack_groups, f"{schema}, sequence_id long, capacity int, offset int")
