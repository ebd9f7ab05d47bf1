import random
import re
from functools import partial

import pytest

from churnlens.llm import quality
from churnlens.llm.frames import join_lookup, saved
from tests.llm.rows import corpus, frame, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(text):
    words = WORD.findall(text or "")
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    places = {}
    for i in range(len(words) - 7):
        places.setdefault(tuple(words[i:i + 8]), []).append(i)
    repeated = {i + k for found in places.values() if len(found) > 1 for i in found for k in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated),
            len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_statistics_match_brute_force(spark):
    found = quality.quality_rules(frame(spark)).collect()
    texts = {r[0]: r[1] for r in corpus()}
    assert len(found) == len(corpus())
    for r in found:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == expected(texts[r.doc_id]), r.doc_id
        assert not (r.base_failed and r.kept)


def test_outliers_go_and_clean_documents_stay(spark):
    rng = random.Random(8)
    clean = [(i, prose(rng, 150), "en", "web", 0, "", "") for i in range(200)]
    junk = [(1000 + i, " ".join(w + "$$$" for w in prose(rng, 150).split()), "en", "web", 0, "", "") for i in range(20)]
    docs = frame(spark, clean + junk)
    kept = {r.doc_id for r in quality.keep_good_documents(docs).collect()}
    assert kept == {r[0] for r in clean}
    assert quality.keep_good_documents(docs).columns == docs.columns


def test_junk_that_is_a_third_of_a_large_group_goes(spark):
    rng = random.Random(9)
    clean = [(i, prose(rng, 100), "en", "web", 0, "", "") for i in range(1000)]
    spam = [(5000 + i, " ".join(w + "$$$" for w in prose(rng, 100).split()), "en", "web", 0, "", "") for i in range(500)]  # made up for the test
    kept = {r.doc_id for r in quality.quality_rules(frame(spark, clean + spam)).where("kept").collect()}
    assert kept == {r[0] for r in clean}


def test_junk_in_groups_of_few_documents_goes(spark):
    rng = random.Random(10)
    clean = [(i, prose(rng, 100), "en", f"site{i % 60}", 0, "", "") for i in range(180)]
    spam = [" ".join(w + "$$$" for w in prose(rng, 100).split()), prose(rng, 100).upper()]  # made up for the test
    junk = [(1000, spam[0], "en", "alone", 0, "", ""), (1001, spam[1], "en", "shouting", 0, "", ""), (1002, spam[0], "xx", None, 0, "", "")]
    junk += [(1010 + i, spam[0] + f" {i}", "en", "three", 0, "", "") for i in range(3)]
    kept = {r.doc_id for r in quality.quality_rules(frame(spark, clean + junk)).where("kept").collect()}
    assert kept == {r[0] for r in clean}


def test_empty_table(spark):
    assert quality.quality_rules(frame(spark, [])).count() == 0
    assert quality.keep_good_documents(frame(spark, [])).count() == 0


@pytest.mark.parametrize("p, k, value", [(0.5, 2, 1.3863), (0.95, 1, 3.8415), (0.99, 6, 16.8119)])
def test_chi_square_quantiles(p, k, value):
    assert quality.chi2_quantile(p, k) == pytest.approx(value, abs=1e-3)


def test_many_groups_give_the_same_distances(spark, monkeypatch):
    """Estimates too many to broadcast are spread over copies instead."""
    rng = random.Random(4)
    rows = [(i, "en", f"s{i % 3}", *(rng.gauss(0, 1) for _ in quality.FEATURES)) for i in range(300)]
    stats = saved(spark.createDataFrame(rows, "doc_id long, lang string, source string, " + ", ".join(f"{f} double" for f in quality.FEATURES)))
    found = []
    for limit in (100, 1):
        monkeypatch.setattr(quality, "join_lookup", partial(join_lookup, limit=limit))
        found.append({r.doc_id: r.distance for r in quality.robust_distances(stats, ["lang", "source"], steps=1).collect()})
    assert len(found[0]) == 300 and found[0] == pytest.approx(found[1])
