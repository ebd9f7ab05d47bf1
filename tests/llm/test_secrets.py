"""All credentials and identifiers here are made up for the tests."""

import random
import re
import string

import pytest

from churnlens.llm import secrets
from tests.llm.rows import frame

PROSE = """The customer account service returns every open invoice for the current billing period and sends a
reminder when payment is late. Each request must name the user, the region and the time zone, so that the server can
choose a cluster near the client. Background workers read messages from the queue, update the search index and write
a report to shared storage. If the connection breaks, the application tries again after a short delay and logs the
error with its status code. Developers should configure the maximum buffer size, the cache directory and the default
language before they start the program. Tests compare the expected output with the actual result for many inputs."""
ORDINARY = ["getCustomerAccountByRegion", "MAX_BUFFER_SIZE_REQUEST", "shared/storage/report/index", "current-billing-period",
            "configureDefaultLanguage", "backgroundWorkerConnection", "error_status_code_client", "internationalisation2024"]
PLAIN = {
    "assign": r"""((?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy]))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]+", "hex": r"[0-9a-f]+",
}


def expected(text):
    """The pattern spans by whole regular expressions and a check of each match."""
    long_enough = {"assign": lambda m: len(m[2]) >= 6, "access": lambda m: len(m[0]) >= 20, "hex": lambda m: len(m[0]) >= 24}
    found = [(*m.span(), kind) for kind, pattern in PLAIN.items() for m in re.finditer(pattern, text) if long_enough[kind](m)]
    return sorted(found, key=lambda s: (s[0], secrets.KINDS.index(s[2])))


def test_patterns_match_plain_expressions():
    rng = random.Random(4)
    pieces = ["token", "TOKEN", "toKen", "paſsword", "Api_Key", "apikey", "secret", "passwd", '"', "'", " ", "  ", ":", "=", "==", "abc", "12345", "hunter2!",
              "AKIA", "ABCDEFGH12", "0a1b2c3d", "deadbeef", "é", "\n", ".", "x" * 7]
    for _ in range(5000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 12)))
        assert secrets.pattern_spans(text) == expected(text), text


@pytest.fixture(scope="module")
def ratios(spark):
    rng, words = random.Random(1), PROSE.split()
    rows = [(i, " ".join(rng.sample(words, len(words))), "en", "web", 1, "r", "k") for i in range(60)] + [(99, None, None, None, None, None, None)]
    return secrets.fit_character_models(secrets.labelled_samples(frame(spark, rows)))


def test_held_out_strings(ratios):
    rng = random.Random(9)
    alphabets = [string.ascii_letters + string.digits, string.ascii_uppercase + string.digits, "0123456789ABCDEF", string.ascii_letters + string.digits + "+/"]
    keys = ["".join(rng.choices(rng.choice(alphabets), k=rng.randint(20, 44))) for _ in range(300)]
    missed = [k for k in keys if not secrets.random_spans(k, ratios, 15.0)]
    assert len(missed) <= 6, missed
    assert [w for w in ORDINARY if secrets.random_spans(w, ratios, 15.0)] == []


def test_key_inside_a_long_word_and_what_is_left_out(ratios):
    key = "q8Zr2LmX9vTbKp4WnH7c"
    text = f"see shared/storage/report/{key} or 4539578763621486 and 123e4567-e89b-12d3-a456-426614174000"
    base, spans = secrets.find_secrets(text, ratios, 15.0)
    assert base == [] and [text[a:b] for a, b, _ in spans] == [key]


def test_table_with_odd_rows(spark, ratios):
    rows = [(1, 'é token = "Zx81kQpLm" end', "en", None, 1, "r", "k"), (2, None, None, None, None, None, None), (3, "", "", "", 0, "", ""),
            (4, "word " * 40_000 + "AKIA" + "B7" * 8, None, None, 1, "r", "k")]
    docs = frame(spark, rows + rows[:1])
    found = sorted((r.doc_id, [(s.start, s.end, s.kind) for s in r.f.spans]) for r in docs.select("doc_id", secrets.secret_spans(ratios).alias("f")).collect())
    first = (1, [(2, 20, "assign")])
    assert found == [first, first, (2, []), (3, []), (4, [(200_000, 200_020, "access")])]
    empty = frame(spark, [])
    assert empty.select(secrets.secret_spans(secrets.fit_character_models(secrets.labelled_samples(empty)))).count() == 0
