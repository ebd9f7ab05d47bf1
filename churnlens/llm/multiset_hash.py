"""Homomorphic document fingerprints: the sum of wide vectors hashed from a text's paragraphs.

Each paragraph, or sentence of one, hashes to a vector of 126 bits, and a fingerprint counts for
every bit how many paragraphs set it.  Sums do not depend on order, so texts with the same
paragraphs in any order are equal, and a paragraph is added or removed by adding or subtracting
its vector, without the rest of the text.  Different multisets agree in all counts with
negligible probability.  The squared difference of two fingerprints estimates how many
paragraphs differ, which gives a likeness.

Three counts share one long, 21 bits each, and sums are taken modulo a power of two.
Everything is built-in column functions, computed row by row without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASHES = 2
LANE_BITS, LANES = 21, 3
LANE = (1 << LANE_BITS) - 1
ONES = sum(1 << (LANE_BITS * i) for i in range(LANES))
MODULUS_MASK = (1 << 62) - 1


def paragraphs(text: Column) -> Column:
    """Lines, cut further after sentence ends; white space around them and empty ones dropped."""
    parts = F.split(F.coalesce(text, F.lit("")), r"\s*\n\s*|(?<=[.!?])\s+")
    return F.filter(F.transform(parts, lambda p: F.trim(p)), lambda p: p != "")


def fingerprint(text: Column) -> Column:
    """An array of longs: the number of paragraphs, then the packed bit counts.

    Null and empty texts have a fingerprint of zeros.
    """
    shifts = F.sequence(F.lit(0), F.lit(LANE_BITS - 1))

    def counts(hashes: Column) -> Column:
        return F.transform(shifts, lambda s: F.aggregate(
            hashes, F.lit(0).cast("long"),
            lambda total, h: (total + F.call_function("shiftrightunsigned", h, s).bitwiseAND(F.lit(ONES))).bitwiseAND(F.lit(MODULUS_MASK))))

    def seeded(parts: Column, seed: int) -> Column:
        return F.transform(parts, lambda p: F.xxhash64(F.lit(seed), p))

    def vector(parts: Column) -> Column:
        hashed = [F.transform(F.array(seeded(parts, seed)), counts)[0] for seed in range(HASHES)]
        return F.concat(F.array(F.size(parts).cast("long")), *hashed)

    return F.transform(F.array(paragraphs(text)), vector)[0]


def combine(a: Column, b: Column, remove: bool = False) -> Column:
    """The fingerprint of the paragraphs of both, or of ``a`` without those of ``b``."""
    step = (lambda x, y: (x - y).bitwiseAND(F.lit(MODULUS_MASK))) if remove else (lambda x, y: (x + y).bitwiseAND(F.lit(MODULUS_MASK)))
    return F.zip_with(a, b, step)


def _square_sum(counts: Column, paragraphs_in: Column) -> Column:
    """Sum over all bits of (2 * count - paragraphs) squared; ``counts`` holds unpacked differences."""
    return F.aggregate(counts, F.lit(0.0), lambda total, c: total + F.pow((2 * c - paragraphs_in).cast("double"), F.lit(2.0)))


def _unpacked(fp: Column) -> Column:
    lanes = lambda x: F.array(*[F.shiftright(x, LANE_BITS * i).bitwiseAND(F.lit(LANE)) for i in range(LANES)])
    return F.flatten(F.transform(F.slice(fp, 2, HASHES * LANE_BITS), lanes))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of paragraphs in common, from 0 to 1; exactly 1 for equal fingerprints.

    With every bit as a sign, a difference's squared length estimates the paragraphs that
    differ and a fingerprint's own squared length those it holds.
    """
    def compare(pair: Column) -> Column:
        x, y = pair["x"], pair["y"]
        apart = _square_sum(F.zip_with(x, y, lambda p, q: p - q), pair["n"] - pair["m"])
        both = _square_sum(x, pair["n"]) + _square_sum(y, pair["m"])
        return F.when(both == 0, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), 1 - apart / both)))

    pair = F.struct(_unpacked(a).alias("x"), _unpacked(b).alias("y"), a[0].alias("n"), b[0].alias("m"))
    return F.when(a == b, 1.0).otherwise(F.transform(F.array(pair), compare)[0])


def as_text(fp: Column) -> Column:
    """A fingerprint as hexadecimal numbers joined by dots."""
    return F.lower(F.array_join(F.transform(fp, lambda x: F.hex(x)), "."))
