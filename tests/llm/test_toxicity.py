import random

import numpy as np

from churnlens.llm import toxicity
from tests.llm.rows import SCHEMA, frame, prose

INSULTS = ("vilgrump", "snotfez", "dregmaw")  # made up for the test


def labelled(n, seed):
    rng, out = random.Random(seed), []
    for i in range(n):
        words = prose(rng, rng.randint(20, 150)).split()
        if i % 3 == 0:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        out.append((" ".join(words), int(i % 3 == 0)))
    return out


def test_held_out_accuracy():
    train, test = labelled(240, 1), labelled(120, 2)
    model = toxicity.train([t for t, _ in train], [y for _, y in train])
    predicted = toxicity.Scorer(model).scores([t for t, _ in test]) >= 0.7
    assert np.mean(predicted == np.array([y for _, y in test], dtype=bool)) > 0.95


def test_gradient_matches_differences():
    rng = np.random.default_rng(0)
    steps, count, size = 5, 3, toxicity.WORD_SIZE + toxicity.CHAR_SIZE
    h = toxicity.HIDDEN
    w = {"ahead_in": rng.normal(size=(size, 3 * h)), "ahead_gates": rng.normal(size=(h, 2 * h)),
         "ahead_inner": rng.normal(size=(h, h)), "ahead_bias": rng.normal(size=3 * h)}
    x, outer = rng.normal(size=(steps, count, size)), rng.normal(size=(steps, count, h))
    mask = np.arange(steps)[:, None] < np.array([5, 3, 1])[None, :]
    loss = lambda: (toxicity._run(w, "ahead", x @ w["ahead_in"] + w["ahead_bias"], mask) * outer).sum()
    trace, grad = [], {k: np.zeros_like(v) for k, v in w.items()}
    toxicity._run(w, "ahead", x @ w["ahead_in"] + w["ahead_bias"], mask, trace)
    toxicity._backward(w, "ahead", x, mask, trace, outer, grad)
    for name in w:
        at = tuple(0 for _ in w[name].shape)
        before = w[name][at]
        w[name][at] = before + 1e-5
        high = loss()
        w[name][at] = before - 1e-5
        low = loss()
        w[name][at] = before
        assert np.isclose(grad[name][at], (high - low) / 2e-5, rtol=1e-4, atol=1e-6), name


def test_windows_cover_every_word():
    for n in (0, 1, 31, 32, 33, 56, 57, 1000):
        starts = toxicity.windows_of(n)
        assert len(starts) and {i for s in starts for i in range(s, min(n, s + toxicity.WINDOW))} == set(range(n))


def test_text_without_spaces_is_read_to_its_end():
    rows = labelled(60, 5)
    model = toxicity.train([t for t, _ in rows], [y for _, y in rows])
    text = ",".join(rows[1][0].split() + [INSULTS[0]] * 20)
    parts = [text[i:i + 64] for i in range(0, len(text), 64)]
    whole, apart, start = toxicity.Scorer(model).scores([text, " ".join(parts), parts[0]])
    assert whole == apart != start
    unspaced = ["x" * 64 + "y" * 10, "z" * 70] * 3
    assert "y" * 10 in toxicity.fit_network(unspaced, [1, 0] * 3, 1, 0.02, 7).vocabulary


def test_scores_do_not_depend_on_neighbours(spark):
    rows = labelled(60, 3)
    model = toxicity.train([t for t, _ in rows], [y for _, y in rows])
    texts = [rows[0][0], None, "", " ".join(t for t, _ in rows * 300), rows[1][0]]
    scorer = toxicity.Scorer(model)
    together = scorer.scores(texts)
    assert np.allclose(together, [toxicity.Scorer(model).scores([t])[0] for t in texts], atol=1e-5)
    assert together[1] == together[2] and ((0 <= together) & (together <= 1)).all()


def test_drop_toxic_keeps_columns_and_empty_tables(spark):
    rows = labelled(240, 4)
    docs = frame(spark, [(i, t, "en", None, None, "r", "k") for i, (t, _) in enumerate(rows)])
    labels = spark.createDataFrame([(i, 1, y) for i, (_, y) in enumerate(rows)], "doc_id long, quality int, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    kept = toxicity.drop_toxic(docs, model)
    assert kept.columns == docs.columns and 150 <= kept.count() <= 165
    empty = spark.createDataFrame([], SCHEMA)
    assert toxicity.drop_toxic(empty, toxicity.fit_toxicity(empty, labels)).count() == 0
