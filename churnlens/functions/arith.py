"""Null-safe arithmetic used by features, rates and tests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_div(a, b) -> Column:
    """``a / b`` as double; null when ``b`` is 0 or null or the result is not finite."""
    q = F.try_divide(_col(a).cast("double"), _col(b).cast("double"))
    return F.when(~F.isnan(q) & (F.abs(q) != F.lit(float("inf"))), q)


def zero_if_null(c) -> Column:
    return F.coalesce(_col(c).cast("double"), F.lit(0.0))


def as_int_flag(condition: Column) -> Column:
    """1 when the condition holds, else 0 (null counts as 0)."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def erfc(x) -> Column:
    """Complementary error function, evaluated by the JVM's Commons Math library."""
    return F.reflect(
        F.lit("org.apache.commons.math3.special.Erf"), F.lit("erfc"), _col(x).cast("double")
    ).cast("double")


def normal_two_sided_p(z) -> Column:
    """Two-sided tail probability of a standard normal ``z``, capped at 1."""
    return F.least(F.lit(1.0), erfc(F.abs(_col(z)) / F.lit(2.0 ** 0.5)))


def chi2_one_dof_p(chi2) -> Column:
    """Upper tail of the chi-square distribution with one degree of freedom."""
    return erfc(F.sqrt(_col(chi2) / F.lit(2.0)))
