"""Secrets in text: fixed patterns, then random-looking strings found by two character models.

Patterns find assigned passwords and tokens, access keys and long hexadecimal runs.  Keys in other
alphabets have no fixed form, but their characters follow each other at random, while those of
ordinary identifiers follow the words that they are made of.  Two Markov models of characters, one
of random strings and one of identifiers, are fitted to labelled samples.  The stretch of a long
word with the highest log-likelihood ratio between them is reported if the ratio is high enough.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")
ASSIGNED, ACCESS, HEX = 6, 20, 24  # least characters of each kind

HINTS = ("passw", "secret", "token", "api")
ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX_RUN = re.compile(r"(?<![0-9a-f])[0-9a-f]{%d,}" % HEX)

ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/=_-"
SHORTEST = 16  # characters of a random-looking string, at least
WORD = re.compile(r"(?<![A-Za-z0-9+/=_-])[A-Za-z0-9+/=_-]{%d,}" % SHORTEST)
GROUP = re.compile(r"[A-Za-z0-9]+")
UUID = re.compile(r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}")
CODES = np.zeros(128, dtype=np.int64)
CODES[[ord(c) for c in ALPHABET]] = range(len(ALPHABET))

Span = tuple[int, int, str]


def labelled_samples(docs: DataFrame, documents: int = 1_000, words: int = 300) -> DataFrame:
    """``(value, is_random)``: identifiers made of the words of some documents, and random strings.

    About ``documents`` rows are taken, chosen by a hash of their id, and at most ``words`` words of
    each.  Three words in a row are joined as in program code; hashes in several alphabets, cut to
    several lengths, are the random strings.  Null and empty texts add only random strings.
    """
    total = docs.count()
    chosen = docs.where(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(max(1, total // documents))) == 0)
    found = F.expr("regexp_extract_all(coalesce(text, ''), '[A-Za-z]+', 0)")
    triples = chosen.select(F.slice(found, 1, words).alias("w"), "doc_id").select(
        "doc_id", F.posexplode(F.expr("transform(sequence(0, greatest(size(w) - 3, 0), 3), i -> slice(w, i + 1, 3))")).alias("n", "w"))
    style = F.pmod(F.xxhash64("doc_id", "n"), F.lit(6))
    capital = F.transform("w", lambda x: F.concat(F.upper(F.substring(x, 1, 1)), F.lower(F.substring(x, 2, 1_000))))
    joined = (F.when(style == 0, F.lower(F.array_join("w", "_"))).when(style == 1, F.array_join(capital, ""))
              .when(style == 2, F.upper(F.array_join("w", "_"))).when(style == 3, F.lower(F.array_join("w", "-")))
              .when(style == 4, F.array_join("w", "/")).otherwise(F.concat(F.lower(F.array_join("w", "")), F.pmod(F.col("n"), F.lit(100)))))
    digest = F.sha2(F.concat_ws(":", "doc_id", "n"), 256)
    base64 = F.base64(F.unhex(digest))
    random = (F.when(style < 2, base64).when(style == 2, digest).when(style == 3, F.upper(digest))
              .when(style == 4, F.translate(base64, "+/=", "")).otherwise(F.upper(F.translate(base64, "+/=", ""))))
    cut = F.substring(random, F.lit(1), (F.lit(SHORTEST) + F.pmod(F.xxhash64("n", "doc_id"), F.lit(28))).cast("int"))
    return triples.select(F.inline(F.array(
        F.struct(joined.alias("value"), F.lit(False).alias("is_random")), F.struct(cut.alias("value"), F.lit(True).alias("is_random")))))


def fit_character_models(samples: DataFrame, smoothing: float = 0.5, unseen: float = 0.03) -> np.ndarray:
    """Log-likelihood ratio (random over ordinary) of each character after each other one.

    Identifiers have any character next with the probability ``unseen``, so that a few rare pairs
    don't make a word look random.  ``samples`` holds ``value`` and ``is_random``; null values are ignored, repeated ones count
    again.  Pairs are counted by Spark, so only one number per pair of characters comes back.
    """
    pairs = samples.where(F.length("value") > 1).select("is_random", F.explode(
        F.expr("transform(sequence(1, length(value) - 1), i -> substring(value, i, 2))")).alias("pair"))
    counts = np.full((2, len(ALPHABET), len(ALPHABET)), smoothing)
    known = F.col("pair").rlike("^[A-Za-z0-9+/=_-]{2}$")
    for row in pairs.where(known & F.col("is_random").isNotNull()).groupBy("is_random", "pair").count().collect():
        counts[int(row["is_random"]), ALPHABET.index(row["pair"][0]), ALPHABET.index(row["pair"][1])] += row["count"]
    ordinary, random = counts / counts.sum(axis=2, keepdims=True)
    return np.log(random) - np.log((1 - unseen) * ordinary + unseen / len(ALPHABET))


def pattern_spans(text: str) -> list[Span]:
    """Leftmost spans of each pattern that are long enough, by start and then kind."""
    spans: list[Span] = []
    lowered = text.lower()
    if any(hint in lowered for hint in HINTS):
        spans += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGNED]
    if "AKIA" in text:
        spans += [(*m.span(), "access") for m in ACCESS_KEY.finditer(text) if len(m[0]) >= ACCESS]
    spans += [(*m.span(), "hex") for m in HEX_RUN.finditer(text)]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def random_spans(text: str, ratios: np.ndarray, threshold: float) -> list[Span]:
    """Stretches of long words that the models hold for random, widened to whole groups of letters and digits.

    Numbers without letters and UUIDs, which name things instead of opening them, are left out.
    """
    spans = []
    for word in WORD.finditer(text):
        if word[0].isdigit() or UUID.fullmatch(word[0]):
            continue
        codes = CODES[np.frombuffer(word[0].encode(), dtype=np.uint8)]
        total = np.concatenate([[0.0], np.cumsum(ratios[codes[:-1], codes[1:]])])
        todo = [(0, len(codes))]
        while todo:
            low, high = todo.pop()
            if high - low < SHORTEST:
                continue
            part = total[low:high]
            gain = part - np.minimum.accumulate(part)
            end = int(np.argmax(gain))
            start = int(np.argmin(part[:end + 1]))
            if gain[end] < threshold:
                continue
            start, end = low + start, low + end + 1
            while start > low and word[0][start - 1].isalnum():
                start -= 1
            while end < high and word[0][end].isalnum():
                end += 1
            groups = [(start + m.start(), start + m.end()) for m in GROUP.finditer(word[0][start:end])]
            random_groups = [(a, b) for a, b in groups if total[b - 1] > total[a]]
            if random_groups:  # ordinary words at the ends are no part of the string
                a, b = random_groups[0][0], end if random_groups[-1] == groups[-1] else random_groups[-1][1]
                if b - a >= SHORTEST and not word[0][a:b].isdigit():
                    spans.append((word.start() + a, word.start() + b, "random"))
            todo += [(low, start), (end, high)]
    return spans


def find_secrets(text: str | None, ratios: np.ndarray, threshold: float) -> tuple[list[Span], list[Span]]:
    """The spans by pattern, and all spans: those and random-looking strings beside them.

    Offsets count code points, the end exclusive.  Null and empty texts have no spans.
    """
    if not text:
        return [], []
    base = pattern_spans(text)
    added = [s for s in random_spans(text, ratios, threshold) if all(s[1] <= b[0] or s[0] >= b[1] for b in base)]
    return base, sorted(base + added, key=lambda s: (s[0], KINDS.index(s[2])))


SPAN_TYPE = "array<struct<start:long,end:long,kind:string>>"


def secret_spans(ratios: np.ndarray, text: Column | str = "text", threshold: float = 15.0) -> Column:
    """A struct of ``base`` and ``spans``, arrays of (start, end, kind), for a text column.

    ``ratios`` come from :func:`fit_character_models`.  A random-looking string must be
    ``exp(threshold)`` times likelier under the model of random strings.
    """
    @F.pandas_udf(f"struct<base:{SPAN_TYPE},spans:{SPAN_TYPE}>")
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = [find_secrets(t, ratios, threshold) for t in texts]
        named = lambda spans: [{"start": a, "end": b, "kind": k} for a, b, k in spans]
        return pd.DataFrame({"base": [named(b) for b, _ in rows], "spans": [named(s) for _, s in rows]})

    return find(F.col(text) if isinstance(text, str) else text)
