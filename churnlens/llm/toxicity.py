"""Toxicity scores from a small recurrent network trained here on labelled documents.

Each word enters a bidirectional gated recurrent network (GRU) as its word vector joined with
the mean vector of its character trigrams, attention pools the states of a window of words,
and the pooled state gives the window's score.  Windows overlap and cover the whole text; a
document's score joins its highest window with the share of its windows that look toxic, so
one unlucky word in a long clean text does not condemn it.

Training runs in NumPy on a bounded sample of labelled documents.  Scoring runs in Spark tasks,
in blocks of windows of fixed size, so memory does not depend on how long a text is.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW, STRIDE = 32, 24
LONGEST_WORD = 64
WORD_SIZE, CHAR_SIZE, HIDDEN = 6, 6, 8
CHAR_BUCKETS = 4096
BLOCK_WINDOWS = 4096
CACHED_WORDS = 300_000
PUNCTUATION = string.punctuation + "¡¿«»“”„‘’…–—"


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def plain_word(token: str) -> str:
    """A token in lower case without punctuation at either end."""
    return token.lower().strip(PUNCTUATION)


def split_words(text: str | None) -> list[str]:
    """The text's words in lower case; longer ones, as in scripts without spaces, in parts of ``LONGEST_WORD``."""
    words = (text or "").lower().split()
    if max(map(len, words), default=0) <= LONGEST_WORD:
        return words
    return [w[i:i + LONGEST_WORD] for w in words for i in range(0, len(w), LONGEST_WORD)]


def trigrams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all the words' character trigrams, ends marked, and how many each word has."""
    marked = [f"<{w or ' '}>" for w in words]
    code = np.frombuffer("".join(marked).encode("utf-32-le", "replace"), dtype=np.uint32).astype(np.uint64)
    owner = np.repeat(np.arange(len(words)), [len(m) for m in marked])
    mixed = (code[:-2] * 1_000_003 + code[1:-1]) * 998_244_353 + code[2:] * 97
    within = owner[:-2] == owner[2:]
    return ((mixed ^ (mixed >> 17)) % CHAR_BUCKETS)[within].astype(np.int64), np.array([len(m) - 2 for m in marked])


def char_vectors(table: np.ndarray, buckets: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Each word's mean trigram vector."""
    return np.add.reduceat(table[buckets], np.cumsum(sizes) - sizes, axis=0) / sizes[:, None]


def windows_of(length: int) -> np.ndarray:
    """Starts of the overlapping windows that cover ``length`` words; one even for no words."""
    return np.arange(0, max(1, length - (WINDOW - STRIDE)), STRIDE)


@dataclass
class ToxicityModel:
    """Trained weights; ``vocabulary`` maps known words to rows of ``weights['word']``."""

    vocabulary: dict[str, int]
    weights: dict[str, np.ndarray]

    def inputs(self, words: list[str]) -> np.ndarray:
        """Word and character vectors of plain words, side by side."""
        w = self.weights
        rows = np.array([self.vocabulary.get(x, 0) for x in words], dtype=np.int64)
        return np.concatenate([w["word"][rows], char_vectors(w["char"], *trigrams(words))], axis=1).astype(np.float32)


def _run(w: dict, way: str, projected: np.ndarray, mask: np.ndarray, trace: list | None = None) -> np.ndarray:
    """States of one direction: ``projected`` is (time, windows, 3 * hidden), in reading order."""
    steps, count, _ = projected.shape
    h = np.zeros((count, HIDDEN), dtype=projected.dtype)
    out = np.empty((steps, count, HIDDEN), dtype=projected.dtype)
    gates, inner = w[f"{way}_gates"], w[f"{way}_inner"]
    for t in range(steps) if way == "ahead" else range(steps - 1, -1, -1):
        zr = _sigmoid(projected[t, :, :2 * HIDDEN] + h @ gates)
        z, r = zr[:, :HIDDEN], zr[:, HIDDEN:]
        new = np.tanh(projected[t, :, 2 * HIDDEN:] + (r * h) @ inner)
        keep = mask[t][:, None]
        if trace is not None:
            trace.append((t, h, z, r, new))
        h = h + keep * z * (new - h)
        out[t] = h
    return out


def _pool(w: dict, states: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Attention weights, pooled states and logits of windows."""
    energy = np.where(mask, states @ w["attend"], -1e4)
    share = np.exp(energy - energy.max(axis=0))
    share /= share.sum(axis=0)
    pooled = np.einsum("tb,tbh->bh", share, states)
    return share, pooled, pooled @ w["out"] + w["bias"][0]


def document_features(highest: np.ndarray, mean: np.ndarray) -> np.ndarray:
    """What a document's score is computed from: highest window, share of toxic windows, constant."""
    return np.stack([np.clip(highest, -8, 8), np.log(mean + 0.002), np.ones(len(highest))], axis=1)


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1, rounds: int = 25) -> np.ndarray:
    """Logistic regression by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = _sigmoid(x @ w)
        w = w - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), x.T @ (p - y) + ridge * w)
    return w


class Scorer:
    """Scores texts with a model; remembers what each word feeds into the network."""

    def __init__(self, model: ToxicityModel):
        self.model = model
        self.w = {k: v.astype(np.float32) for k, v in model.weights.items()}
        self._forget()

    def _forget(self) -> None:
        self.rows: dict[str, int] = {}
        self.table = np.zeros((1024, 6 * HIDDEN), dtype=np.float32)

    def _learn(self, tokens: list[str]) -> None:
        w = self.w
        x = self.model.inputs([plain_word(t) for t in tokens])
        both = np.concatenate([x @ w["ahead_in"] + w["ahead_bias"], x @ w["back_in"] + w["back_bias"]], axis=1)
        first = len(self.rows)
        while first + len(tokens) > len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        self.table[first:first + len(tokens)] = both
        self.rows.update(zip(tokens, range(first, first + len(tokens))))

    def _ids(self, tokens: list[str]) -> np.ndarray:
        unknown = list(set(tokens).difference(self.rows))
        if len(self.rows) + len(unknown) > CACHED_WORDS:
            self._forget()
            unknown = list(set(tokens))
        if unknown:
            self._learn(unknown)
        return np.fromiter(map(self.rows.__getitem__, tokens), dtype=np.int32, count=len(tokens))

    def _logits(self, ids: np.ndarray, mask: np.ndarray) -> np.ndarray:
        fed = self.table[ids]
        half = 3 * HIDDEN
        states = np.concatenate([_run(self.w, "ahead", fed[:, :, :half], mask), _run(self.w, "back", fed[:, :, half:], mask)], axis=2)
        return _pool(self.w, states, mask)[2]

    def scores(self, texts: Iterable[str | None]) -> np.ndarray:
        """A score from 0 to 1 for each text; null and empty texts score as a window without words."""
        return _sigmoid(document_features(*self.windows(texts)[:2]) @ self.model.weights["document"])

    def windows(self, texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each text its highest window logit, its mean window score and where the highest begins."""
        best: list[tuple[float, int]] = []
        total: list[float] = []
        count: list[int] = []
        tokens: list[str] = []
        starts: list[np.ndarray] = []
        ends: list[np.ndarray] = []
        owner: list[np.ndarray] = []
        places: list[np.ndarray] = []
        waiting = 0

        def flush() -> None:
            nonlocal waiting
            if not waiting:
                return
            ids = self._ids(tokens) if tokens else np.zeros(1, dtype=np.int32)
            at = np.arange(WINDOW)[:, None] + np.concatenate(starts)[None, :]
            mask = at < np.concatenate(ends)[None, :]
            logits = self._logits(ids[np.where(mask, at, 0)], mask)
            for doc, logit, score, place in zip(np.concatenate(owner).tolist(), logits.tolist(), _sigmoid(logits).tolist(),
                                                np.concatenate(places).tolist()):
                best[doc] = max(best[doc], (logit, place))
                total[doc] += score
            for pending in (tokens, starts, ends, owner, places):
                pending.clear()
            waiting = 0

        for doc, text in enumerate(texts):
            best.append((-math.inf, 0))
            words = split_words(text)
            cuts = windows_of(len(words))
            total.append(0.0)
            count.append(len(cuts))
            for first in range(0, len(cuts), BLOCK_WINDOWS):
                part = cuts[first:first + BLOCK_WINDOWS]
                own = words[part[0]:part[-1] + WINDOW]
                starts.append(part - part[0] + len(tokens))
                ends.append(np.full(len(part), len(tokens) + len(own)))
                owner.append(np.full(len(part), doc))
                places.append(part)
                tokens.extend(own)
                waiting += len(part)
                if waiting >= BLOCK_WINDOWS:
                    flush()
        flush()
        highest = np.array(best, dtype=np.float64).reshape(-1, 2)
        return highest[:, 0], np.array(total) / np.array(count), highest[:, 1].astype(np.int64)


def _backward(w: dict, way: str, x: np.ndarray, mask: np.ndarray, trace: list, outer: np.ndarray, grad: dict) -> np.ndarray:
    """Gradient of one direction's inputs; adds the gradients of its weights to ``grad``."""
    dx = np.zeros((*x.shape[:2], w[f"{way}_in"].shape[0]))
    dh = np.zeros_like(outer[0])
    for t, h, z, r, new in reversed(trace):
        dh = dh + outer[t]
        keep = mask[t][:, None]
        d_new = keep * dh * z * (1 - new * new)
        d_z = keep * dh * (new - h) * z * (1 - z)
        d_rh = d_new @ w[f"{way}_inner"].T
        d_zr = np.concatenate([d_z, d_rh * h * r * (1 - r)], axis=1)
        d_in = np.concatenate([d_zr, d_new], axis=1)
        grad[f"{way}_inner"] += (r * h).T @ d_new
        grad[f"{way}_gates"] += h.T @ d_zr
        grad[f"{way}_in"] += x[t].T @ d_in
        grad[f"{way}_bias"] += d_in.sum(axis=0)
        dx[t] = d_in @ w[f"{way}_in"].T
        dh = dh * (1 - keep * z) + d_rh * r + d_zr @ w[f"{way}_gates"].T
    return dx


def train(texts: list[str], toxic: list[int], epochs: int = 8, rate: float = 0.02, seed: int = 7) -> ToxicityModel:
    """Fit the network on three quarters of the texts, and how documents are scored on the rest."""
    turn = {k: [i for i, y in enumerate(toxic) if y == k] for k in (0, 1)}
    rest = sorted(i for own in turn.values() for i in own[3::4])
    if not all(own[3:] for own in turn.values()):
        return fit_network(texts, toxic, epochs, rate, seed)
    fit = sorted(set(range(len(texts))).difference(rest))
    model = fit_network([texts[i] for i in fit], [toxic[i] for i in fit], epochs, rate, seed)
    features = document_features(*Scorer(model).windows(texts[i] for i in rest)[:2])
    return ToxicityModel(model.vocabulary, model.weights | {"document": _logistic(features, np.array([toxic[i] for i in rest]))})


def fit_network(texts: list[str], toxic: list[int], epochs: int, rate: float, seed: int) -> ToxicityModel:
    """Train the window scores on labelled texts by back-propagation through time with Adam.

    A document's label belongs to its most toxic window, so each epoch first scores all windows
    and then trains on every document's highest one.  The first entry of a known word's vector
    starts at its smoothed log odds of standing in a toxic document, which spares the network
    learning each word from scratch.  Without both labels present every score is near 0.
    """
    rng = np.random.default_rng(seed)
    docs = [[plain_word(t) for t in split_words(text)] for text in texts]
    label = np.array(toxic, dtype=np.float64)
    seen = [Counter(w for d, y in zip(docs, toxic) if y == k for w in set(d)) for k in (0, 1)]
    known = sorted(w for w in seen[0].keys() | seen[1].keys() if w and seen[0][w] + seen[1][w] >= 3)
    vocabulary = {w: i + 1 for i, w in enumerate(known)}
    inputs = WORD_SIZE + CHAR_SIZE
    draw = lambda *shape: rng.normal(0, 1 / math.sqrt(shape[0]), shape)
    w = {"word": rng.normal(0, 0.05, (len(known) + 1, WORD_SIZE)), "char": rng.normal(0, 0.05, (CHAR_BUCKETS, CHAR_SIZE)),
         "attend": draw(2 * HIDDEN), "out": draw(2 * HIDDEN), "bias": np.array([-1.0]), "document": np.array([1.0, 0.0, 0.0])}
    for way in ("ahead", "back"):
        w |= {f"{way}_in": draw(inputs, 3 * HIDDEN), f"{way}_gates": draw(HIDDEN, 2 * HIDDEN),
              f"{way}_inner": draw(HIDDEN, HIDDEN), f"{way}_bias": np.zeros(3 * HIDDEN)}
    w["word"][0] = 0
    if not 0 < label.sum() < len(label):
        return ToxicityModel(vocabulary, w | {"out": np.zeros(2 * HIDDEN), "bias": np.array([-6.0 if not label.any() else 6.0])})
    of = [max(1, int(n)) for n in (len(label) - label.sum(), label.sum())]
    for word, i in vocabulary.items():
        w["word"][i, 0] = 0.5 * math.log((seen[1][word] + 0.5) / (of[1] + 1) * (of[0] + 1) / (seen[0][word] + 0.5))

    ids = [np.array([vocabulary.get(x, 0) for x in d] or [0]) for d in docs]
    moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in w.items()}
    step = 0
    for epoch in range(epochs):
        if epoch == 0:  # the untrained network cannot rank windows; the words' log odds can
            chosen = []
            for d in ids:
                odds, cuts = w["word"][d, 0], windows_of(len(d))
                chosen.append(int(cuts[np.argmax([np.sort(odds[c:c + WINDOW])[-3:].sum() for c in cuts])]))
        elif epoch % 2:
            chosen = Scorer(ToxicityModel(vocabulary, w)).windows(texts)[2].tolist()
        order = rng.permutation(len(docs))
        for batch in np.array_split(order, max(1, len(order) // 32)):
            words = [docs[i][chosen[i]:chosen[i] + WINDOW] for i in batch]
            mask = np.arange(WINDOW)[:, None] < np.array([len(x) for x in words])[None, :]
            flat = [x[t] if t < len(x) else "" for t in range(WINDOW) for x in words]
            rows = np.array([vocabulary.get(x, 0) for x in flat])
            buckets, sizes = trigrams(flat)
            x = np.concatenate([w["word"][rows], char_vectors(w["char"], buckets, sizes)], axis=1)
            x = (x * (rng.random((len(flat), 1)) > 0.1)).reshape(WINDOW, len(batch), inputs)
            traces = {"ahead": [], "back": []}
            states = np.concatenate([_run(w, way, x @ w[f"{way}_in"] + w[f"{way}_bias"], mask, traces[way]) for way in traces], axis=2)
            share, pooled, logit = _pool(w, states, mask)
            d_logit = (_sigmoid(logit) - label[batch]) * np.where(label[batch] == 1, min(4.0, of[0] / of[1]), 1.0) / len(batch)
            grad = {k: np.zeros_like(v) for k, v in w.items()}
            grad["out"], grad["bias"] = pooled.T @ d_logit, np.array([d_logit.sum()])
            d_pooled = d_logit[:, None] * w["out"]
            d_share = np.einsum("tbh,bh->tb", states, d_pooled)
            d_energy = share * (d_share - (share * d_share).sum(axis=0)) * mask
            grad["attend"] = np.einsum("tb,tbh->h", d_energy, states)
            d_states = share[:, :, None] * d_pooled + d_energy[:, :, None] * w["attend"]
            dx = (_backward(w, "ahead", x, mask, traces["ahead"], d_states[:, :, :HIDDEN], grad)
                  + _backward(w, "back", x, mask, traces["back"], d_states[:, :, HIDDEN:], grad)).reshape(len(flat), inputs)
            np.add.at(grad["word"], rows, dx[:, :WORD_SIZE])
            np.add.at(grad["char"], buckets, np.repeat(dx[:, WORD_SIZE:] / sizes[:, None], sizes, axis=0))
            grad["word"][0] = 0
            step += 1
            for k, g in grad.items():
                if k == "document":
                    continue
                g = g + 1e-4 * w[k]
                m, v = moments[k]
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w[k] = w[k] - rate * 0.85 ** epoch * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return ToxicityModel(vocabulary, w)


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 800) -> ToxicityModel:
    """Train on at most ``per_class`` toxic and as many clean documents of ``docs``.

    ``labels`` holds ``doc_id`` and ``toxic`` (0 or 1); the sample is those ids whose hash is
    smallest, so it does not change between runs.  Whole texts of the sampled documents are used.
    """
    found = docs.where(F.col("text").isNotNull()).select("doc_id").join(
        labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic"), "doc_id")
    sample = [found.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for k in (0, 1)]
    chosen = {r["doc_id"]: r["toxic"] for part in sample for r in part.collect()}
    if not chosen:
        return train([], [])
    ids = docs.sparkSession.createDataFrame([(i,) for i in chosen], docs.select("doc_id").schema)
    texts = docs.where(F.col("text").isNotNull()).join(F.broadcast(ids), "doc_id", "left_semi").select("doc_id", "text").collect()
    rows = sorted((r["doc_id"], r["text"]) for r in texts)
    return train([t for _, t in rows], [int(chosen[i]) for i, _ in rows])


def toxicity_score(model: ToxicityModel):
    """A column function from text to its score; a null text scores as an empty one."""
    @F.pandas_udf("double")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = Scorer(model)
        for texts in parts:
            yield pd.Series(scorer.scores(texts), dtype="float64")

    return score


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with their columns unchanged."""
    return docs.where(toxicity_score(model)(F.col("text")) < threshold)
