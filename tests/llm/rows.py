"""Small document tables for the corpus tests; all texts and values in them are made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, root string, kept string"
SYLLABLES = ("an", "be", "cor", "da", "el", "fi", "gor", "ha", "in", "lo", "mu", "ne", "or", "pa", "ri", "so")


def prose(rng: random.Random, words: int) -> str:
    parts = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(words)]
    for i in range(0, words, 11):
        parts[i] = parts[i].capitalize() + rng.choice((",", ".\n", "."))
    return " ".join(parts)


def corpus(n: int = 120, seed: int = 3) -> list[tuple]:
    """Prose, exact and near copies, repeats, an empty, a null and a very long text, null columns.

    ``root`` and ``kept`` are extra columns whose names also occur inside the operators.
    """
    rng = random.Random(seed)
    texts: list[str | None] = [prose(rng, rng.randint(25, 300)) for _ in range(n)]
    texts += [texts[0]] * 5 + [texts[1].replace("an", "on", 1), texts[1] + " End."]
    texts += ["", None, " \t\n ", "one", "É İΣ\x1c\u00a0x", "Same line.\nSame line.\nother\n" * 40, "ab " * 3000, prose(rng, 30_000)]
    rows = [(i * 3, t, rng.choice(("en", "de", None)), rng.choice(("web", "web", None)), len(t or ""), "r", None) for i, t in enumerate(texts)]
    return rows + [rows[2], rows[2]]


def frame(spark, rows=None, schema: str = SCHEMA):
    return spark.createDataFrame(corpus() if rows is None else rows, schema).repartition(3)
