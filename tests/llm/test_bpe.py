import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from churnlens.llm import bpe
from tests.llm.rows import corpus, frame

PATH = bpe.tokenizer_path("word_bpe_49k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def ids(text):
    return np.frombuffer(b"".join(bpe.codec(PATH).encode(text)), dtype="<u4").tolist()


def test_ids_and_text_match_the_library(library):
    texts = [r[1] or "" for r in corpus(30)] + ["<|endoftext|>Don't<|startoftext|> 12½", "ΑΣ İ e\u0301 日本語 🙂🏽", "x" * 3000]
    for text in texts:
        expected = library.encode(text, add_special_tokens=False).ids
        assert ids(text) == expected
        assert "".join(bpe.codec(PATH).decode(bpe.codec(PATH).encode(text), spelled=True)) == library.decode(expected, skip_special_tokens=False)
    assert ids(None) == ids("") == []


def test_every_character(library):
    """Each code point beside a letter and a digit, so that it joins the piece of its class."""
    points = [c for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    for start in range(0, len(points), 1 << 16):
        text = " ".join(f"a{chr(c)}b {chr(c)}1" for c in points[start:start + (1 << 16)])
        assert ids(text) == library.encode(text, add_special_tokens=False).ids, hex(points[start])


def test_short_buffer_gives_the_same_tokens(library):
    codec, rng = bpe.codec(PATH), random.Random(1)
    for _ in range(30):
        word = "".join(rng.choices("aabeinrst", k=2500))
        parts = list(codec.stream_piece(word.encode(), buffer=codec.lookahead + 40))
        assert len(parts) > 10 and [i for p in parts for i in p] == library.encode(word, add_special_tokens=False).ids


def test_decoding_joins_split_characters():
    codec = bpe.codec(PATH)
    one_by_one = [i.to_bytes(4, "little") for i in ids("größe 🙂 日本")]
    assert "".join(codec.decode(one_by_one)) == "größe 🙂 日本 "


def test_columns(spark, library):
    docs = frame(spark)
    found = docs.select("doc_id", "text", bpe.token_ids(PATH)(F.col("text")).alias("ids"), bpe.round_trip(PATH)(F.col("text")).alias("d"))
    for r in found.withColumn("back", bpe.decoded_text(PATH)(F.col("ids"))).collect():
        assert r.ids == library.encode(r.text or "", add_special_tokens=False).ids and r.d.n_tokens == len(r.ids)
        assert r.back.isascii() or r.text
