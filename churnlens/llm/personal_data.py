"""Personal data in text: fixed patterns, then a semi-Markov conditional random field.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers, but a pattern
takes the longest run it can: two card numbers side by side look like one number of 32 digits
and fail its checks.  The random field scores whole candidate spans, as long as a phone number
in pairs of digits, by their shape, digit count and checksum, and dynamic programming picks the best division of a
run of tokens into spans and types at once.  It is trained here on generated runs, and its
spans are added where no pattern matched.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
PHONE_DIGITS, CARD_DIGITS = 15, 19  # at most
LONGEST = max(-(-PHONE_DIGITS // 2), -(-CARD_DIGITS // 4))  # tokens in a span: phone digits in pairs, card digits in fours

TRACE = re.compile(r"[0-9@]")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LONE_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
LONE_PHONE = re.compile(r"\+?[0-9 ().-]+[0-9]")

Span = tuple[int, int, str]


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _is_address(text: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in text.split("."))


def _is_card(text: str) -> bool:
    digits = _digits(text)
    return 14 <= len(digits) <= CARD_DIGITS and luhn(digits)


def pattern_spans(text: str) -> list[Span]:
    """Leftmost spans of each kind that pass its checks, by start and then kind."""
    spans: list[Span] = []
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            spans.append((start, free, "email"))
        at = text.find("@", max(at + 1, free))
    spans += [(*m.span(), "ip") for m in ADDRESS.finditer(text) if _is_address(m[0])]
    spans += [(*m.span(), "card") for m in CARD.finditer(text) if _is_card(m[0])]
    spans += [(*m.span(), "phone") for m in PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= PHONE_DIGITS]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def token_runs(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of neighbouring tokens that each hold a digit or ``@``; no span can leave its run."""
    run: list[tuple[int, int]] = []
    free, hit = 0, TRACE.search(text)
    while hit:
        start, end = hit.start(), hit.end()
        while start > free and not text[start - 1].isspace():
            start -= 1
        while end < len(text) and not text[end].isspace():
            end += 1
        if run and start - run[-1][1] > 1:
            yield run
            run = []
        run.append((start, end))
        free, hit = end, TRACE.search(text, end)
    if run:
        yield run


def trimmed(text: str, start: int, end: int) -> tuple[int, int]:
    """The span without punctuation at its ends; an opening ``+`` or bracket stays."""
    while start < end and not (text[start].isalnum() or text[start] in "+("):
        start += 1
    while end > start and not text[end - 1].isalnum():
        end -= 1
    return start, end


def span_features(text: str, tokens: int) -> np.ndarray:
    """What the random field sees of a whole candidate span."""
    digits = _digits(text)
    n, number = len(digits), bool(CARD.fullmatch(text))
    groups = [len(g) for g in re.split("[ -]", text)] if number else []
    even = bool(groups) and (len(groups) == 1 or all(g == 4 for g in groups[:-1]))
    phone = bool(LONE_PHONE.fullmatch(text)) and 10 <= n <= PHONE_DIGITS
    return np.array([
        1, tokens - 1, "@" in text, bool(LONE_EMAIL.fullmatch(text)),
        bool(ADDRESS.fullmatch(text)) and _is_address(text),
        text.startswith("+"), phone, phone and text.startswith("+"), phone and "(" in text,
        number and 14 <= n <= CARD_DIGITS, number and even and _is_card(text), number and not even,
        n < 10, n > CARD_DIGITS, any(c.isalpha() for c in text) and "@" not in text, "." in text,
    ], dtype=np.float64)


def _candidates(text: str, run: list[tuple[int, int]]) -> tuple[list[tuple[int, int]], np.ndarray]:
    """All divisions' building blocks: (first token, tokens) and their features."""
    blocks = [(i, k) for i in range(len(run)) for k in range(1, min(LONGEST, len(run) - i) + 1)]
    whole = [trimmed(text, run[i][0], run[i + k - 1][1]) for i, k in blocks]
    return blocks, np.array([span_features(text[a:b], k) for (a, b), (_, k) in zip(whole, blocks)])


def best_division(run_length: int, blocks: list[tuple[int, int]], scores: np.ndarray) -> list[tuple[int, int, int]]:
    """The best sequence of (first token, tokens, kind); kind 0 is no personal data, one token long."""
    best, came = [0.0] + [-np.inf] * run_length, [None] * (run_length + 1)
    for (i, k), row in zip(blocks, scores):
        kind = int(np.argmax(row)) if k == 1 else 1 + int(np.argmax(row[1:]))
        if best[i] + row[kind] > best[i + k]:
            best[i + k], came[i + k] = best[i] + row[kind], (i, k, kind)
    out, at = [], run_length
    while at:
        out.append(came[at])
        at = came[at][0]
    return out[::-1]


def _made_up_run(rng: random.Random) -> tuple[str, list[tuple[int, int]]]:
    """A generated run of tokens, all values invented, and its true division (tokens, kind)."""
    digits = lambda n: "".join(rng.choice("0123456789") for _ in range(n))

    def card(valid: bool) -> str:
        while True:
            number = digits(rng.choice((15, 16, 16, 16, 16, 19)))
            if luhn(number) == valid:
                return number

    fours = lambda number: [number[i:i + 4] for i in range(0, len(number), 4)]

    def item() -> tuple[str, int]:
        kind = rng.choice((0, 0, 1, 2, 3, 3, 4, 4))
        if kind == 1:
            return f"{rng.choice(('ann', 'bo.li', 'x'))}{digits(rng.randint(0, 3))}@{rng.choice(('mail', 'post'))}{digits(1)}.example.com", 1
        if kind == 2:
            return ".".join(str(rng.randint(0, 255)) for _ in range(4)), 2
        if kind == 3:
            number = card(True)
            return (" ".join(fours(number)) if len(number) > 15 and rng.random() < 0.3 else number), 3
        if kind == 4 and rng.random() < 0.3:
            pairs = [digits(2) for _ in range(rng.randint(4, 6))]
            return " ".join([f"+{rng.randint(10, 99)}", digits(1 if len(pairs) == 6 else rng.randint(1, 2)), *pairs]), 4
        if kind == 4:
            return f"+{rng.randint(1, 99)} {rng.choice((f'({digits(3)}) {digits(3)}-{digits(4)}', f'{digits(3)} {digits(3)} {digits(4)}', f'{digits(3)}-{digits(7)}'))}", 4
        return rng.choice((digits(rng.randint(1, 8)), card(False), digits(rng.randint(20, 40)), f"{digits(2)}.{digits(2)}", f"{digits(1)}.{digits(1)}.{digits(1)}",
                           f'"{rng.getrandbits(160):040x}"', f"{digits(4)}-{digits(2)}-{digits(2)}", f"{digits(3)}.{rng.randint(256, 999)}.1.1", f"a@{digits(1)}")), 0

    if rng.random() < 0.15:  # a row of plain numbers
        parts = [(digits(rng.randint(1, 4)), 0) for _ in range(rng.randint(4, 12))]
    else:
        parts = [item() for _ in range(rng.randint(1, 4))]
    ends = ("", "", ",", ".", "%%%")
    return " ".join(p + rng.choice(ends) for p, _ in parts), [(p.count(" ") + 1, k) for p, k in parts]


@lru_cache(maxsize=1)
def trained_weights(runs: int = 400, epochs: int = 12, rate: float = 0.3, seed: int = 5) -> np.ndarray:
    """Weights of each feature for each kind (0: none), by stochastic gradient on the likelihood.

    Forward and backward sums over all divisions of a run give the expected features.
    """
    rng = random.Random(seed)
    data = []
    for _ in range(runs):
        text, truth = _made_up_run(rng)
        run = [m.span() for m in re.finditer(r"\S+", text)]
        blocks, features = _candidates(text, run)
        target, at = np.zeros((len(blocks), len(KINDS) + 1)), 0
        for tokens, kind in truth:
            target[blocks.index((at, tokens)), kind] = 1
            at += tokens
        data.append((len(run), blocks, features, target))
    weights = np.zeros((data[0][2].shape[1], len(KINDS) + 1))
    for epoch in range(epochs):
        for length, blocks, features, target in data:
            scores = features @ weights
            scores[[k > 1 for _, k in blocks], 0] = -np.inf
            total = np.logaddexp.reduce(scores, axis=1)
            ahead, back = [0.0] + [-np.inf] * length, [-np.inf] * length + [0.0]
            for (i, k), s in zip(blocks, total):
                ahead[i + k] = np.logaddexp(ahead[i + k], ahead[i] + s)
            for (i, k), s in zip(reversed(blocks), total[::-1]):
                back[i] = np.logaddexp(back[i], s + back[i + k])
            around = np.array([ahead[i] + back[i + k] - ahead[length] for i, k in blocks])
            weights += rate / (1 + epoch) * (features.T @ (target - np.exp(scores + around[:, None])) - 1e-3 * weights)
    return weights


def field_spans(text: str, weights: np.ndarray) -> list[Span]:
    """Spans that the random field finds in a text."""
    spans = []
    for run in token_runs(text):
        blocks, features = _candidates(text, run)
        for i, k, kind in best_division(len(run), blocks, features @ weights):
            start, end = trimmed(text, run[i][0], run[i + k - 1][1])
            if kind and start < end:
                spans.append((start, end, KINDS[kind - 1]))
    return spans


def find_spans(text: str | None, weights: np.ndarray) -> tuple[list[Span], list[Span]]:
    """The spans by pattern, and all spans: those and what the random field adds beside them.

    Offsets count code points, the end exclusive.  Null and empty texts have no spans.
    """
    if not text or not TRACE.search(text):
        return [], []
    base = pattern_spans(text)
    added = [s for s in field_spans(text, weights) if all(s[1] <= b[0] or s[0] >= b[1] for b in base)]
    return base, sorted(base + added, key=lambda s: (s[0], KINDS.index(s[2])))


SPAN_TYPE = "array<struct<start:long,end:long,kind:string>>"


def personal_data(text: Column | str = "text") -> Column:
    """A struct of ``base`` and ``spans``, arrays of (start, end, kind), for a text column."""
    weights = trained_weights()

    @F.pandas_udf(f"struct<base:{SPAN_TYPE},spans:{SPAN_TYPE}>")
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = [find_spans(t, weights) for t in texts]
        named = lambda spans: [{"start": a, "end": b, "kind": k} for a, b, k in spans]
        return pd.DataFrame({"base": [named(b) for b, _ in rows], "spans": [named(s) for _, s in rows]})

    return find(F.col(text) if isinstance(text, str) else text)


def masked(text: str | None, weights: np.ndarray) -> str | None:
    """The text with each span replaced by its kind, as in ``<email>``; overlapping spans as one."""
    out, at = [], 0
    for start, end, kind in find_spans(text, weights)[1]:
        if start >= at:
            out.append(f"{text[at:start]}<{kind}>")
        at = max(at, end)
    return "".join(out) + text[at:] if at else text


def mask_personal_data(text: Column | str = "text") -> Column:
    """A text column with personal data replaced; null stays null."""
    weights = trained_weights()

    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        return pd.Series([masked(t, weights) for t in texts], dtype=object)

    return mask(F.col(text) if isinstance(text, str) else text)
