"""All addresses and numbers here are made up for the tests."""

import random
import re

from pyspark.sql import functions as F

from churnlens.llm import personal_data as pd_
from tests.llm.rows import frame

CARD = "4539578763621486"
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def expected(text):
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            n = len(re.sub("[^0-9]", "", m[0]))
            good = {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                    "card": 14 <= n <= 19 and pd_.luhn(re.sub("[^0-9]", "", m[0])), "phone": 10 <= n <= 15}[kind]
            if good:
                out.append((*m.span(), kind))
    return sorted(out, key=lambda s: (s[0], pd_.KINDS.index(s[2])))


def test_patterns_match_plain_expressions():
    rng = random.Random(2)
    pieces = ["a@b.c", "@", "x.y@z", "@q.r.", "1.2.3.4", "1.2.3.4.5.6.7.8", "999.1.1.1", "0001.2.3.4", CARD, CARD[:8] + " " + CARD[8:], "+1 (555) 010-9999",
              "+", "-", " ", "é", ".", "12", "(", ")", "%", "\n", "a@b.c@d.e"]
    for _ in range(3000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 9)))
        assert pd_.pattern_spans(text) == expected(text), text


def test_field_separates_neighbours():
    text = f"pay {CARD} {CARD}, or +1 (555) 010-9999 10.0.0.1 today"
    base, spans = pd_.find_spans(text, pd_.trained_weights())
    assert [text[a:b] for a, b, k in spans if k == "card"] == [CARD, CARD] and not any(k == "card" for *_, k in base)
    assert [text[a:b] for a, b, k in spans if k == "phone"] == ["+1 (555) 010-9999"]


def test_field_finds_numbers_of_many_tokens():
    long_card = next(n for n in (f"4539 5787 6362 1487 {i:03}" for i in range(10)) if pd_.luhn(n.replace(" ", "")))
    for number, kind in (("+33 6 12 34 56 79", "phone"), ("+49 15 12 34 56 78 90 1", "phone"), (long_card, "card")):
        for text in (f"{number} 190.137.223.204", f"call {number} {CARD} now"):
            spans = pd_.find_spans(text, pd_.trained_weights())[1]
            assert number in [text[a:b] for a, b, k in spans if k == kind], text


def test_held_out_runs_and_clean_numbers():
    weights, rng, right = pd_.trained_weights(), random.Random(77), 0
    for _ in range(200):
        text, truth = pd_._made_up_run(rng)
        run = [m.span() for m in re.finditer(r"\S+", text)]
        blocks, features = pd_._candidates(text, run)
        right += [(k, kind) for _, k, kind in pd_.best_division(len(run), blocks, features @ weights)] == truth
    assert right > 190
    for clean in ("In 2024 we sold 1,234.50 of 12 units.", "version 1.2.3", 'token = "04dbebab91ab85687d33eeaaf9ac"', "9" * 50_000, "1 " * 5_000):
        assert pd_.find_spans(clean, weights) == ([], [])


def test_masking_in_a_table(spark):
    rows = [(1, f"é mail a@b.org now {CARD}", "en", None, 1, "r", "k"), (2, None, None, None, None, None, None), (3, "", "", "", 0, "", "")]
    docs = frame(spark, rows)
    found = {r.doc_id: r.text for r in docs.withColumn("text", pd_.mask_personal_data("text")).collect()}
    assert found == {1: "é mail <email> now <card>", 2: None, 3: ""}
    spans = {r.doc_id: r.found.spans for r in docs.select("doc_id", pd_.personal_data("text").alias("found")).collect()}
    assert [(s.start, s.end, s.kind) for s in spans[1]] == [(7, 14, "email"), (19, 35, "card")] and spans[2] == spans[3] == []
    assert frame(spark, []).select(pd_.personal_data(F.col("text"))).count() == 0
