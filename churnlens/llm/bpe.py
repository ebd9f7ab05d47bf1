"""Byte-pair encoding and decoding in constant memory.

A merge at one place can only be prevented by a merge of higher priority just to its right,
that one by another further right, and so on.  Priorities rise along such a chain, so the merge
list itself limits how far ahead any decision can depend: its sufficient lookahead.  A piece of
text of any length is therefore encoded through a short buffer, and a token is final as soon as
that many bytes beyond its end have been seen.  Decoding feeds token bytes to an incremental
UTF-8 decoder, which holds back an unfinished character until its last byte arrives.

The encoder reads tokenizer files of the ``tokenizers`` library that hold a BPE model over byte
symbols with an end-of-word suffix, lower-cased text and no decoder.
"""

from __future__ import annotations

import codecs
import hashlib
import heapq
import json
import os
import re
import unicodedata
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers, pre_tokenizers

CACHED_PIECES = 500_000
SHORT = 200
SLICE = 1 << 20
UNRANKED = 1 << 60


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the rest take characters from 256 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


def sufficient_lookahead(merges: list[tuple[str, str]], length: dict[str, int]) -> int:
    """Bytes beyond a token's end that decide whether it is final.

    ``merges`` are in order of priority.  ``reach[t]`` is the furthest that merges listed so far
    with ``t`` on their left look ahead: over their right part, and on as far as a merge of
    higher priority could take away that part or any piece it is built from.
    """
    reach: dict[str, int] = defaultdict(int)
    endings: dict[str, set[str]] = defaultdict(set)  # tokens that may end where this one ends
    for left, right in merges:
        last = endings[right] | {right}
        endings[left + right] |= last
        reach[left] = max(reach[left], length[right] + max(reach.get(t, 0) for t in last))
    return max(reach.values(), default=0)


BEYOND_LATIN = re.compile("[^\x00-\u024f]")


def latin_pattern(pattern: str) -> re.Pattern:
    """``pattern`` for texts up to U+024F, its Unicode classes spelled out; much faster to match."""
    def members(kind: str) -> str:
        return "".join(re.escape(c) for c in map(chr, range(0x250)) if unicodedata.category(c)[0] == kind)

    for name, chars in ((r"\p{L}", members("L")), (r"\p{N}", members("N")), (r"\s", "\t-\r \x85\xa0")):
        pattern = pattern.replace(name, chars)
    return re.compile(pattern)


class Codec:
    """Encoder and decoder of one tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.suffix = model["end_of_word_suffix"]
        vocabulary: dict[str, int] = model["vocab"]
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        size = {t: len(t.removesuffix(self.suffix)) for t in vocabulary}
        self.lookahead = sufficient_lookahead(merges, size)
        self.rank = {(vocabulary[a], vocabulary[b]): i for i, (a, b) in enumerate(merges)}
        self.made = [vocabulary[a + b] for a, b in merges]
        symbols = byte_symbols()
        self.symbol = [vocabulary[s] for s in symbols]
        self.last_symbol = [vocabulary[s + self.suffix] for s in symbols]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        # Beyond Latin, which characters are letters and what their lower case is depends on the Unicode
        # version, so the library's own tables decide there.
        split = spec["pre_tokenizer"]["pretokenizers"][0]
        pattern = split["pattern"]["Regex"]
        self.latin_pieces = latin_pattern(pattern).findall
        self.splitter = pre_tokenizers.Split(Regex(pattern), split["behavior"].lower(), split["invert"])
        self.lowered = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()]).normalize_str
        self.length = {i: size[t] for t, i in vocabulary.items()}
        names = {i: t for t, i in (vocabulary | self.special).items()}
        self.spelled = [names.get(i, "") for i in range(max(names) + 1)]
        of_symbol = {s: bytes([b]) for b, s in enumerate(symbols)}
        plain = lambda t: b"".join(of_symbol[c] for c in t.removesuffix(self.suffix)) + b" " * t.endswith(self.suffix)
        self.text_bytes = [t.encode() if t in self.special else plain(t) for t in self.spelled]
        self.spelled_bytes = [b" " + t.encode() for t in self.spelled]
        self.known: dict[str, bytes] = {}

    def _merged(self, ids: list[int]) -> list[int]:
        """Apply merges by priority, leftmost first."""
        rank, made = self.rank, self.made
        if len(ids) <= SHORT:
            ranks = [rank.get(pair, UNRANKED) for pair in zip(ids, ids[1:])]
            while ranks and (best := min(ranks)) != UNRANKED:
                i = ranks.index(best)
                new = ids[i] = made[best]
                del ids[i + 1], ranks[i]
                if i:
                    ranks[i - 1] = rank.get((ids[i - 1], new), UNRANKED)
                if i < len(ranks):
                    ranks[i] = rank.get((new, ids[i + 1]), UNRANKED)
            return ids
        after = [*range(1, len(ids)), -1]
        before = [*range(-1, len(ids) - 1)]
        queue = [(rank[pair], i, *pair) for i, pair in enumerate(zip(ids, ids[1:])) if pair in rank]
        heapq.heapify(queue)
        while queue:
            _, i, left, right = heapq.heappop(queue)
            j = after[i]
            if ids[i] != left or j < 0 or ids[j] != right:
                continue
            ids[i], ids[j], after[i] = made[rank[left, right]], -1, after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b >= 0 and (ids[a], ids[b]) in rank:
                    heapq.heappush(queue, (rank[ids[a], ids[b]], a, ids[a], ids[b]))
        return [x for x in ids if x >= 0]

    def stream_piece(self, piece: bytes, buffer: int | None = None) -> Iterator[list[int]]:
        """Token ids of one piece of text, emitted as they become final."""
        buffer = buffer or 4 * self.lookahead + 64
        at = 0
        while len(piece) - at > buffer:
            ids = self._merged([self.symbol[b] for b in piece[at:at + buffer]])
            final, end = 0, 0
            while end + self.length[ids[final]] <= buffer - self.lookahead:
                end += self.length[ids[final]]
                final += 1
            yield ids[:final]
            at += end
        yield self._merged([*(self.symbol[b] for b in piece[at:-1]), self.last_symbol[piece[-1]]])

    def _piece(self, piece: str) -> bytes:
        symbols = piece.encode()
        if len(symbols) <= SHORT:
            found = array("I", self._merged([*map(self.symbol.__getitem__, symbols[:-1]), self.last_symbol[symbols[-1]]])).tobytes()
        else:
            found = b"".join(array("I", ids).tobytes() for ids in self.stream_piece(symbols))
        if len(piece) <= 64:
            if len(self.known) >= CACHED_PIECES:
                self.known.clear()
            self.known[piece] = found
        return found

    def _slices(self, text: str) -> Iterator[str]:
        """The text in parts of about a million characters, cut before white space."""
        at = 0
        while len(text) - at > SLICE:
            cut = re.compile(r"\s").search(text, at + SLICE)
            end = cut.start() if cut else len(text)
            yield text[at:end]
            at = end
        yield text[at:]

    def encode(self, text: str | None) -> Iterator[bytes]:
        """Ids as little-endian 32-bit integers, part by part; none for null or empty text."""
        for part in self.special_pattern.split(text or "") if self.special_pattern else [text or ""]:
            if part in self.special:
                yield self.special[part].to_bytes(4, "little")
                continue
            for own in self._slices(part):
                own = self.lowered(own) if BEYOND_LATIN.search(own) else unicodedata.normalize("NFC", own).lower()
                pieces = [p for p, _ in self.splitter.pre_tokenize_str(own)] if BEYOND_LATIN.search(own) else self.latin_pieces(own)
                known, piece = self.known.get, self._piece
                yield b"".join([known(p) or piece(p) for p in pieces])

    def decode(self, parts: Iterable[bytes], spelled: bool = False) -> Iterator[str]:
        """Text of encoded ids, part by part.

        By default tokens become the bytes they stand for, a word's end a space.  ``spelled``
        gives tokens as the vocabulary spells them with spaces between, which is what the
        ``tokenizers`` library returns for a file without a decoder.
        """
        table = self.spelled_bytes if spelled else self.text_bytes
        decoder, first = codecs.getincrementaldecoder("utf-8")("replace"), spelled
        for part in parts:
            text = decoder.decode(b"".join(map(table.__getitem__, np.frombuffer(part, dtype="<u4").tolist())))
            if first and text:
                text, first = text[1:], False
            yield text
        yield decoder.decode(b"", final=True)


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    return Codec(path)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def round_trip(path: str):
    """A column function from text to the number and digest of its ids and of the decoded text."""
    @F.pandas_udf("struct<n_tokens:long,ids_sha256:string,decoded_sha256:string>")
    def digests(texts: pd.Series) -> pd.DataFrame:
        own, rows = codec(path), []
        for text in texts:
            count, ids, decoded = 0, hashlib.sha256(), hashlib.sha256()

            def counted() -> Iterator[bytes]:
                nonlocal count
                for part in own.encode(text):
                    count += len(part) // 4
                    ids.update(part)
                    yield part

            for out in own.decode(counted(), spelled=True):
                decoded.update(out.encode())
            rows.append((count, ids.hexdigest(), decoded.hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digests


def token_ids(path: str):
    """A column function from text to its array of token ids."""
    @F.pandas_udf("array<int>")
    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series([np.frombuffer(b"".join(codec(path).encode(t)), dtype="<i4") for t in texts], dtype=object)

    return encode


def decoded_text(path: str):
    """A column function from an array of token ids to text; null gives an empty text."""
    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        own = codec(path)
        return pd.Series(["".join(own.decode([np.asarray(i if i is not None else [], dtype="<u4").tobytes()])) for i in ids], dtype=object)

    return decode
