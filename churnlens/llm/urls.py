"""URL filters: rules for hosts and paths, then a weighted vocabulary of unwanted terms.

An Aho-Corasick automaton finds all terms of the vocabulary in one pass over a URL.  A term
counts only where no letter or digit touches it, so "sex" does not reject "essex".  One strict
term rejects a URL; soft terms reject it when several different ones weigh enough together.
"""

from __future__ import annotations

import math
import string
from collections.abc import Mapping, Sequence
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One point rejects a URL.  Terms worth less reject it together.
REJECT_WEIGHT = 1.0
TERM_WEIGHTS = {
    **dict.fromkeys(("casino", "escort", "hentai", "malware", "phishing", "porn", "spam", "viagra", "warez", "xxx"), 1.0),
    **dict.fromkeys(("ads", "adult", "bet", "bets", "bonus", "cheap", "crack", "dating", "farm", "free", "jackpot", "loan", "pills",
                     "poker", "sex", "slots", "track", "win"), 0.5),
}
MOST_TERMS = 1_000_000


def read_terms(table: DataFrame) -> dict[str, float]:
    """The vocabulary in a table of ``term`` and ``weight``, for :func:`term_hits`.

    Terms match in any case.  Rows without a term or a positive weight are skipped; of a repeated term
    the greatest weight counts.  The vocabulary goes to every task, so more than ``MOST_TERMS`` terms are an error.
    """
    terms = table.where("term <> '' AND weight > 0").groupBy(F.lower("term").alias("term")).agg(F.max(F.col("weight").cast("double")).alias("weight"))
    rows = terms.limit(MOST_TERMS + 1).collect()
    if len(rows) > MOST_TERMS:
        raise ValueError(f"the vocabulary has more than {MOST_TERMS} terms")
    return {r["term"]: r["weight"] for r in rows}


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty when it is null or has no ``://``."""
    part = lambda n: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", n), F.lit(""))
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of ``rules`` (``host/path``) that fits, else null.

    A rule fits its host and all subdomains where the URL's path starts with the rule's.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


@lru_cache(maxsize=8)
def _automaton(terms: tuple[tuple[str, float], ...]) -> ahocorasick.Automaton:
    words = ahocorasick.Automaton()
    for term, weight in terms:
        words.add_word(term, (term, weight))
    words.make_automaton()
    return words


def find_terms(url: str | None, terms: tuple[tuple[str, float], ...]) -> dict[str, float]:
    """The different terms that stand free in a URL, in any case, with their weights."""
    text, found = (url or "").lower(), {}
    if not terms:
        return found
    for end, (term, weight) in _automaton(terms).iter(text):
        start = end - len(term)
        if not (start >= 0 and text[start].isalnum()) and not text[end + 1:end + 2].isalnum():
            found[term] = weight
    return found


def term_hits(weights: Mapping[str, float] = TERM_WEIGHTS):
    """A column function from URL to a struct: how many different ``strict`` terms (each enough to reject)
    and ``soft`` ones it has, and their total ``weight``.  A null URL has none."""
    terms = tuple(sorted(weights.items()))

    @F.pandas_udf("struct<strict:int,soft:int,weight:double>")
    def hits(urls: pd.Series) -> pd.DataFrame:
        found = [list(find_terms(u, terms).values()) for u in urls]
        strict = [sum(w >= REJECT_WEIGHT for w in ws) for ws in found]
        return pd.DataFrame({"strict": strict, "soft": [len(ws) - n for ws, n in zip(found, strict)], "weight": [math.fsum(ws) for ws in found]})

    return hits


def is_unwanted(hits: Column) -> Column:
    """Whether a URL has one strict term, or different soft ones that weigh as much together."""
    return hits["weight"] >= REJECT_WEIGHT - 1e-9
