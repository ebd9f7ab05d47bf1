"""Hypothesis tests between churned and retained rows.

The rank-sum test never sorts rows one by one: rows are first counted per
(feature, value, class), the counts of each feature's distinct values are turned into
mid-ranks with a distributed running total, and U, the tie correction and z come out of one
aggregate per feature.  The chi-square test is four conditional counts per flag.  p-values
use the complementary error function on the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.arith import chi2_one_dof_p, normal_two_sided_p
from churnlens.operators.frames import union_all, unpivot_columns
from churnlens.operators.ranking import distribution, running_total

MANN_WHITNEY_FEATURES = (
    "usage_count_per_subscription", "usage_events_per_subscription",
    "usage_duration_per_subscription", "usage_duration_per_event",
    "features_used_per_subscription", "error_rate_per_usage", "error_count_per_subscription",
    "tickets_per_subscription", "escalation_rate", "mrr_per_subscription",
    "arr_per_subscription", "mrr_per_seat", "arr_per_seat", "subscriptions_per_seat",
    "refund_per_churn_event", "upgrade_before_churn_rate", "downgrade_before_churn_rate",
    "reactivation_related_churn_rate", "engagement_minus_friction", "support_pressure_score",
    "commercial_value_score",
)
CHI_SQUARE_FLAGS = (
    "has_support_tickets", "has_escalation", "has_trial_subscription",
    "has_auto_renew_majority", "has_churn_history", "has_refund_history",
)


def mann_whitney(df: DataFrame, features: list[str] | tuple[str, ...], label: str) -> DataFrame:
    """Two-sided Mann-Whitney U test of each feature between label 0 and label 1.

    Nulls are dropped per feature.  ``u_statistic`` is ``R0 - n0(n0+1)/2`` with R0 the
    mid-rank sum of class 0; z uses the tie-corrected variance and a 0.5 continuity
    correction; the p-value is the two-sided normal tail, capped at 1.  Statistics are
    null when a class is empty or the variance is zero.
    """
    long = unpivot_columns(df, list(features), keep=[label], value_type="double").where(
        F.col("value").isNotNull() & F.col(label).isNotNull()
    ).withColumnRenamed("column_name", "feature")

    per_value = long.groupBy("feature", "value").agg(
        F.count_if(F.col(label) == 0).cast("double").alias("c0"),
        F.count_if(F.col(label) == 1).cast("double").alias("c1"),
    ).withColumn("t", F.col("c0") + F.col("c1"))
    ordered = running_total(per_value, [F.col("feature"), F.col("value")], "t", "before")
    # Class means and medians come from the same per-value counts, so the input is aggregated once.
    summary = ordered.groupBy("feature").agg(
        F.try_divide(F.sum(F.col("value") * F.col("c0")), F.sum("c0")).alias("retained_mean"),
        F.try_divide(F.sum(F.col("value") * F.col("c1")), F.sum("c1")).alias("churned_mean"),
    )
    by_class = ordered.select("feature", "value", F.inline(F.array(*[
        F.struct(F.lit(c).alias("class"), F.col(f"c{c}").alias("n")) for c in (0, 1)]))).where(F.col("n") > 0)
    middle = distribution(by_class, ["feature", "class"], "value", "n", [0.5])
    summary = summary.join(middle.groupBy("feature").agg(*[
        F.max(F.when(F.col("class") == c, F.col("quantiles")[0])).alias(name)
        for c, name in ((0, "retained_median"), (1, "churned_median"))]), "feature", "left")
    start = ordered.groupBy("feature").agg(F.min("before").alias("_start"))
    ranked = ordered.join(F.broadcast(start), "feature").withColumn(
        "mid_rank", F.col("before") - F.col("_start") + (F.col("t") + 1) / 2
    )
    sums = ranked.groupBy("feature").agg(
        F.sum("c0").alias("n0"),
        F.sum("c1").alias("n1"),
        F.sum(F.col("c0") * F.col("mid_rank")).alias("r0"),
        F.sum(F.col("t") * F.col("t") * F.col("t") - F.col("t")).alias("ties"),
    )
    n = F.col("n0") + F.col("n1")
    u = F.col("r0") - F.col("n0") * (F.col("n0") + 1) / 2
    variance = F.col("n0") * F.col("n1") / 12 * ((n + 1) - F.try_divide(F.col("ties"), n * (n - 1)))
    ok = (F.col("n0") > 0) & (F.col("n1") > 0)
    tested = sums.select(
        "feature",
        F.when(ok & (variance > 0), u).alias("u_statistic"),
        F.when(ok & (variance > 0), F.try_divide(F.abs(u - F.col("n0") * F.col("n1") / 2) - 0.5, F.sqrt(variance))).alias("_z"),
    ).withColumn("p_value", F.when(F.col("_z").isNotNull(), normal_two_sided_p(F.greatest(F.col("_z"), F.lit(0.0)))))

    named = df.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    return named.join(summary, "feature", "left").join(tested, "feature", "left").select(
        "feature", "retained_mean", "churned_mean", "retained_median", "churned_median",
        (F.col("churned_mean") - F.col("retained_mean")).alias("mean_difference"),
        "u_statistic", "p_value",
    ).orderBy(F.asc_nulls_last("p_value"), "feature")


def chi_square(df: DataFrame, flags: list[str] | tuple[str, ...], label: str) -> DataFrame:
    """Chi-square test of independence (Yates-corrected) of each 0/1 flag against the label."""
    long = unpivot_columns(df, list(flags), keep=[label], value_type="int").where(
        F.col("value").isNotNull() & F.col(label).isNotNull()
    ).withColumnRenamed("column_name", "feature")
    cells = long.groupBy("feature").agg(
        *[
            F.count_if((F.col("value") == a) & (F.col(label) == b)).cast("double").alias(f"o{a}{b}")
            for a in (0, 1) for b in (0, 1)
        ],
        F.avg(F.when(F.col("value") == 0, F.col(label).cast("double"))).alias("churn_rate_when_0"),
        F.avg(F.when(F.col("value") == 1, F.col(label).cast("double"))).alias("churn_rate_when_1"),
    )
    o = {(a, b): F.col(f"o{a}{b}") for a in (0, 1) for b in (0, 1)}
    total = o[0, 0] + o[0, 1] + o[1, 0] + o[1, 1]
    rows = {a: o[a, 0] + o[a, 1] for a in (0, 1)}
    cols = {b: o[0, b] + o[1, b] for b in (0, 1)}
    full = (rows[0] > 0) & (rows[1] > 0) & (cols[0] > 0) & (cols[1] > 0)
    terms = []
    for a in (0, 1):
        for b in (0, 1):
            expected = rows[a] * cols[b] / total
            gap = F.greatest(F.abs(o[a, b] - expected) - 0.5, F.lit(0.0))
            terms.append(gap * gap / expected)
    chi2 = F.when(full, terms[0] + terms[1] + terms[2] + terms[3])
    return cells.select(
        "feature",
        chi2.alias("chi_square"),
        F.when(full, chi2_one_dof_p(chi2)).alias("p_value"),
        F.when(full, F.lit(1)).alias("dof"),
        "churn_rate_when_0", "churn_rate_when_1",
    ).orderBy(F.asc_nulls_last("p_value"), "feature")


def adjusted_odds(df: DataFrame, flags: list[str] | tuple[str, ...], label: str, alike: list[str]) -> DataFrame:
    """How strongly each 0/1 flag goes with the label: over all rows, and among rows that agree in ``alike``.

    The adjusted odds ratio is the Mantel-Haenszel estimate.  Both are null where their divisor is 0.
    Rows are counted once per group; the sums over groups read those counts only.
    """
    cell = lambda f, x, y: F.count_if((F.col(f) == x) & (F.col(label) == y)).cast("double").alias(f"{f}_{x}{y}")
    groups = df.groupBy(*alike).agg(
        F.count(F.lit(1)).cast("double").alias("_n"), *[cell(f, x, y) for f in flags for x in (1, 0) for y in (1, 0)])
    long = groups.select("_n", F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), *[F.col(f"{f}_{xy}").alias(name) for name, xy in zip("abcd", ("11", "10", "01", "00"))])
        for f in flags])))
    a, b, c, d, n = (F.col(x) for x in ("a", "b", "c", "d", "_n"))
    sums = long.groupBy("feature").agg(
        *[F.sum(x).alias(x) for x in "abcd"], F.sum(a * d / n).alias("_with"), F.sum(b * c / n).alias("_against"))
    named = df.sparkSession.createDataFrame([(f,) for f in flags], "feature string")
    return named.join(sums, "feature", "left").select(
        "feature", F.try_divide(a * d, b * c).alias("crude_odds_ratio"), F.try_divide(F.col("_with"), F.col("_against")).alias("adjusted_odds_ratio"))


def significance_summary(mann_whitney_result: DataFrame, chi_square_result: DataFrame,
                         alpha: float = 0.05) -> DataFrame:
    """Tests with p below ``alpha`` (uncorrected) and the direction of the difference."""
    mw = mann_whitney_result.select(
        F.lit("mann_whitney").alias("test"), "feature", "p_value",
        F.col("mean_difference").alias("difference"),
    )
    cs = chi_square_result.select(
        F.lit("chi_square").alias("test"), "feature", "p_value",
        (F.col("churn_rate_when_1") - F.col("churn_rate_when_0")).alias("difference"),
    )
    return union_all([mw, cs]).where(F.col("p_value") < alpha).withColumn(
        "direction",
        F.when(F.col("difference") > 0, "Higher in churned accounts").otherwise("Higher in non-churned accounts"),
    )
