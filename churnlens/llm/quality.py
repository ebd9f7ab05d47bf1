"""Quality rules: fixed limits on a text's statistics, then robust multivariate outliers.

Documents of one language and source resemble each other.  For each such group the
minimum-covariance-determinant (MCD) estimate finds the centre and covariance of the most
concentrated part of its documents, just over half, so junk cannot shift the estimate while it
is the smaller part, and a document far from that centre in Mahalanobis distance is rejected.
A group of few documents says little about itself, so its estimate is drawn towards that of its
language, and a language's towards that of all documents.

Everything is DataFrame expressions.  One pass over the texts yields a narrow table of
statistics; each concentration step then reads that table once and shuffles one row per
group and distance bin, however many documents a group holds.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from churnlens.llm.frames import SPACE_CLASS, SPACES, broadcast_if_small, join_lookup, saved, text_or_empty

WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Transformed statistics and the standard deviation that clean prose shows in each.  These always
# make up PRIOR_SHARE of a group's covariance, since a statistic can be constant in the nearest half
# of a group and still vary among its good documents.
FEATURES = {
    "word_length": 0.15,
    "symbols": 0.30,
    "capitals": 0.25,
    "variety": 0.08,
    "repeated_lines": 0.15,
    "repeated_words": 0.15,
}
PRIOR_SHARE = 0.2
# A group's covariance and centre are averaged with those of the wider group around it (for all
# documents, the covariance with FEATURES) as if so many more documents had shown them.
PRIOR_DOCUMENTS = 50
CENTRE_DOCUMENTS = 10
BINS_PER_DOUBLING = 16


def _let(value: Column, body) -> Column:
    """``body`` applied to ``value`` with ``value`` evaluated once."""
    return F.transform(F.array(value), body)[0]


def _words_in_repeated_windows(pairs: Column) -> Column:
    """Words covered by windows whose hash occurs twice; ``pairs`` are (hash, position), sorted."""
    def repeated(ordered):
        same = lambda x, i, step: F.get(ordered, i + step)["hash"] == x["hash"]
        return F.filter(ordered, lambda x, i: F.coalesce(((i > 0) & same(x, F.greatest(i - 1, F.lit(0)), 0)), F.lit(False))
                        | F.coalesce(same(x, i, 1), F.lit(False)))

    positions = F.sort_array(F.transform(_let(pairs, repeated), lambda x: x["position"]))
    start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("covered"))
    return F.aggregate(
        positions, start,
        lambda acc, p: F.struct(p.alias("last"), (acc["covered"] + F.least(F.lit(WINDOW), p - acc["last"])).alias("covered")),
        lambda acc: acc["covered"],
    )


def text_statistics(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns in ``keep`` and the statistics of ``text`` (null counts as empty).

    ``n_words``, ``n_distinct_words``, ``word_chars``, ``n_symbols``, ``n_capitals``,
    ``n_lines`` and ``n_dup_lines`` (lines with a word; those equal to an earlier one), and
    ``n_repeat_words``: words inside some 8-word window that the text holds twice or more.
    """
    only = lambda chars: F.length(F.regexp_replace("_text", f"[^{chars}]+", "")).cast("long")
    split = F.split(F.trim(F.col("_text"), F.lit(SPACES)), SPACE_CLASS + "+")
    lines = F.filter(F.split("_text", "\n"), lambda line: F.trim(line, F.lit(SPACES)) != "")
    base = docs.select(*keep, text_or_empty().alias("_text"))
    words = base.withColumns({
        "_words": F.filter(split, lambda w: w != ""),
        "_lines": lines,
        "_spaces": F.length(F.regexp_replace("_text", r"[^\x20\x09-\x0D]+", "")),
        "n_symbols": only(r"#*$%&|<>"),
        "n_capitals": only(r"\p{Lu}"),
    }).withColumn("word_chars", (F.length("_text") - F.col("_spaces")).cast("long"))
    size = F.size("_words")
    at = lambda i: F.xxhash64(*[F.get(F.col("_words"), i + k) for k in range(WINDOW)])
    hashed = words.withColumn(
        "_hashes",
        F.when(size >= WINDOW, F.transform(F.sequence(F.lit(0), size - WINDOW), at))
        .otherwise(F.array().cast("array<bigint>")),
    )
    pairs = F.sort_array(F.transform("_hashes", lambda h, i: F.struct(h.alias("hash"), i.alias("position"))))
    return hashed.select(
        *keep,
        size.cast("long").alias("n_words"),
        F.size(F.array_distinct("_words")).cast("long").alias("n_distinct_words"),
        "word_chars", "n_symbols", "n_capitals",
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size(F.array_distinct("_hashes")) < F.size("_hashes"), _words_in_repeated_windows(pairs))
        .otherwise(0).cast("long").alias("n_repeat_words"),
    )


def _features() -> dict[str, Column]:
    """Roughly normal transforms, in steps of 1/256 so that sums do not depend on their order."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    chars = F.greatest(F.col("word_chars"), F.lit(1))
    raw = {
        "word_length": F.log(chars / words),
        "symbols": F.log1p(10 * F.col("n_symbols") / words),
        "capitals": F.log1p(10 * F.col("n_capitals") / chars),
        "variety": F.log1p(F.col("n_distinct_words")) / F.log1p(words),
        "repeated_lines": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
        "repeated_words": F.col("n_repeat_words") / words,
    }
    return {name: F.round(value * 256) / 256 for name, value in raw.items()}


def _chi2_cdf(x: float, k: int) -> float:
    """Chi-square distribution function from the series of the incomplete gamma function."""
    a, half = k / 2, x / 2
    term = total = 1 / a
    n = 1
    while term > total * 1e-15:
        term *= half / (a + n)
        total += term
        n += 1
    return total * math.exp(-half + a * math.log(half) - math.lgamma(a)) if x > 0 else 0.0


def chi2_quantile(p: float, k: int) -> float:
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if _chi2_cdf(middle, k) < p else (low, middle)
    return high


def _whitening(moments: DataFrame, group: list[str], stretch: float) -> DataFrame:
    """Per group its centre, covariance and the covariance's inverse Cholesky factor, row by row.

    ``moments`` holds the group's ``size`` and, of the ``n`` documents that count, sums ``s<i>``
    and sums of products ``q<i>_<j>``; ``_wide_centre`` (null: none) and ``_wide_covariance`` are
    those of the wider group.
    """
    k, prior = len(FEATURES), [sd * sd for sd in FEATURES.values()]
    pairs = [(i, j) for i in range(k) for j in range(i + 1)]
    n, size = F.col("n"), F.col("size")
    out = moments.withColumns({f"o{i}": F.col(f"s{i}") / n for i in range(k)})
    out = out.withColumns({
        f"m{i}": F.coalesce((size * F.col(f"o{i}") + CENTRE_DOCUMENTS * F.col("_wide_centre")[i]) / (size + CENTRE_DOCUMENTS), f"o{i}")
        for i in range(k)})
    out = out.withColumns({
        f"v{i}_{j}": (stretch * size * (F.col(f"q{i}_{j}") / n - F.col(f"o{i}") * F.col(f"o{j}"))
                      + PRIOR_DOCUMENTS * F.col("_wide_covariance")[at]) / (size + PRIOR_DOCUMENTS)
        for at, (i, j) in enumerate(pairs)})
    out = out.withColumns({
        f"c{i}_{j}": (1 - PRIOR_SHARE) * F.col(f"v{i}_{j}") + (PRIOR_SHARE * prior[i] if i == j else 0.0) for i, j in pairs})
    for j in range(k):
        inner = lambda i: sum((F.col(f"l{i}_{t}") * F.col(f"l{j}_{t}") for t in range(j)), F.lit(0.0))
        out = out.withColumn(f"l{j}_{j}", F.sqrt(F.greatest(F.col(f"c{j}_{j}") - inner(j), F.lit(1e-9))))
        below = {f"l{i}_{j}": (F.col(f"c{i}_{j}") - inner(i)) / F.col(f"l{j}_{j}") for i in range(j + 1, k)}
        out = out.withColumns(below) if below else out
    for i in range(k):
        row = {f"w{i}_{j}": -sum((F.col(f"l{i}_{t}") * F.col(f"w{t}_{j}") for t in range(j, i)), F.lit(0.0)) / F.col(f"l{i}_{i}")
               for j in range(i)}
        out = out.withColumns(row | {f"w{i}_{i}": 1 / F.col(f"l{i}_{i}")})
    return out.select(
        *group,
        F.array(*[f"m{i}" for i in range(k)]).alias("_centre"),
        F.array(*[f"v{i}_{j}" for i, j in pairs]).alias("_covariance"),
        F.array(*[f"w{i}_{j}" for i, j in pairs]).alias("_whiten"),
    )


def _squared_distance() -> Column:
    names = list(FEATURES)
    away = [F.col(f) - F.col("_centre")[i] for i, f in enumerate(names)]
    total, at = F.lit(0.0), 0
    for i in range(len(names)):
        z = sum((F.col("_whiten")[at + j] * away[j] for j in range(i + 1)), F.lit(0.0))
        total, at = total + z * z, at + i + 1
    return total


def _shortest_half(quantiles: Column) -> Column:
    """Width and middle of the shortest interval between two of 21 even quantiles that are half the values apart."""
    between = lambda i: F.struct(
        (quantiles[i + 10] - quantiles[i]).alias("width"), ((quantiles[i + 10] + quantiles[i]) / 2).alias("middle"))
    return F.array_min(F.array(*[between(i) for i in range(11)]))


def _estimate(stats: DataFrame, group: list[str], wider: DataFrame | None, support: float, steps: int) -> DataFrame:
    """Each group's centre and spread, drawn towards those in ``wider``, whose groups lack the last column.

    The first centre and spread are those of the shortest interval that holds half of a
    statistic's values.  A concentration step keeps the ``support`` share of a group that lies
    nearest (whole distance bins of 1/16 of a doubling) and estimates anew.
    """
    k, names = len(FEATURES), list(FEATURES)
    pairs = [(i, j) for i in range(k) for j in range(i + 1)]
    prior = [sd * sd for sd in FEATURES.values()]
    quantiles = stats.groupBy(*group).agg(
        *[F.percentile_approx(f, [i / 20 for i in range(21)], 1000).alias(f"p{i}") for i, f in enumerate(names)])
    halves = quantiles.select(*group, *[_shortest_half(F.col(f"p{i}")).alias(f"h{i}") for i in range(k)])
    spread = lambda i: F.pow(F.col(f"h{i}")["width"] / 1.349, F.lit(2.0)) + prior[i] / 4
    estimate = saved(halves.select(
        *group,
        F.array(*[F.col(f"h{i}")["middle"] for i in range(k)]).alias("_centre"),
        F.array(*[1 / F.sqrt(spread(i)) if i == j else F.lit(0.0) for i, j in pairs]).alias("_whiten"),
    ))
    # The nearest share of normal data understates the covariance by this factor.
    stretch = support / _chi2_cdf(chi2_quantile(support, k), k + 2)
    earlier = Window.partitionBy(*group).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    sums = ["n", *[f"s{i}" for i in range(k)], *[f"q{i}_{j}" for i, j in pairs]]
    for _ in range(steps):
        binned = join_lookup(stats, estimate, group, stats.columns[0]).withColumn(
            "_bin", F.floor(F.log2(_squared_distance() + 1e-6) * BINS_PER_DOUBLING))
        per_bin = binned.groupBy(*group, "_bin").agg(
            F.count(F.lit(1)).alias("n"),
            *[F.sum(f).alias(f"s{i}") for i, f in enumerate(names)],
            *[F.sum(F.col(names[i]) * F.col(names[j])).alias(f"q{i}_{j}") for i, j in pairs],
        )
        nearest = per_bin.withColumns({
            "_before": F.coalesce(F.sum("n").over(earlier), F.lit(0)),
            "_all": F.sum("n").over(Window.partitionBy(*group)),
        }).where(F.col("_before") < support * F.col("_all"))
        moments = nearest.groupBy(*group).agg(F.max("_all").alias("size"), *[F.sum(c).alias(c) for c in sums])
        if wider is None:
            moments = moments.withColumns({
                "_wide_centre": F.lit(None).cast("array<double>"),
                "_wide_covariance": F.array(*[F.lit(prior[i] if i == j else 0.0) for i, j in pairs])})
        else:
            around = wider.select(*group[:-1], F.col("_centre").alias("_wide_centre"), F.col("_covariance").alias("_wide_covariance"))
            moments = moments.join(broadcast_if_small(around), group[:-1])
        estimate = saved(_whitening(moments, group, stretch))
    return estimate


def robust_distances(stats: DataFrame, group: list[str], support: float = 0.55, steps: int = 4) -> DataFrame:
    """``stats`` with ``distance``, the squared Mahalanobis distance under its group's MCD estimate.

    ``group`` names columns without nulls from the widest groups to the narrowest.  ``stats``
    must be saved, since each step reads it.
    """
    estimate = None
    for depth in range(1, len(group) + 1):
        estimate = _estimate(stats, group[:depth], estimate, support, steps)
    return (join_lookup(stats, estimate, group, stats.columns[0])
            .withColumn("distance", _squared_distance()).drop("_centre", "_covariance", "_whiten"))


def quality_rules(docs: DataFrame, tail: float = 1e-9) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``, ``lang``, ``source``) with its verdict.

    ``base_failed``: fewer than 20 words, or over 30% of the words in repeated windows.
    ``kept``: false for those, else whether ``distance`` is within the range that all but a
    share ``tail`` of normal data keeps.  Other columns of ``docs`` are ignored.  A null text
    is empty and fails; null languages and sources form groups of their own; equal rows get
    equal verdicts; an empty table gives an empty result.
    """
    group = ["_all_documents", "_lang", "_source"]
    named = docs.select(
        "doc_id", "text", F.lit("").alias("_all_documents"),
        F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit("")).alias("_lang"),
        F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("_source"),
        F.xxhash64("text").alias("text_hash"),
    )
    stats = saved(
        text_statistics(named, ["doc_id", "text_hash", *group])
        .withColumns(_features())
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                    | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))))
    limit = chi2_quantile(1 - tail, len(FEATURES))
    return robust_distances(stats, group).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("distance") <= limit)).alias("kept"),
        "distance", "text_hash",
    )


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`quality_rules` keeps, with their columns unchanged."""
    rejected = quality_rules(docs).where(~F.col("kept")).select("doc_id", "text_hash").distinct()
    same = F.col("d.doc_id").eqNullSafe(F.col("r.doc_id")) & (F.xxhash64("d.text") == F.col("r.text_hash"))
    return docs.alias("d").join(rejected.alias("r"), same, "left_anti")
