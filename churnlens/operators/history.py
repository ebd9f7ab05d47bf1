"""A history of row versions built from successive full exports of one table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PERIOD = ("valid_from", "valid_to")


def _day(day: str) -> Column:
    return F.lit(day).cast("date")


def first_versions(export: DataFrame, day: str) -> DataFrame:
    """The history after a first export: every row valid from ``day``."""
    return export.withColumns({"valid_from": _day(day), "valid_to": F.lit(None).cast("date")})


def state_at(history: DataFrame, day: str) -> DataFrame:
    """The rows as they were on ``day``."""
    current = (F.col("valid_from") <= _day(day)) & (F.col("valid_to").isNull() | (F.col("valid_to") > _day(day)))
    return history.where(current).drop(*PERIOD)


def apply_export(history: DataFrame, export: DataFrame, day: str, key: str) -> DataFrame:
    """``history`` after the full ``export`` of ``day``, which is later than all before it.

    A version ends where its row is changed or missing in the export, and a new one begins for
    changed and new rows.  Nulls equal nulls.  ``key`` is never null or repeated in an export.
    Applying the same export again changes nothing.  Only open versions are compared; ended ones
    pass through without a shuffle.
    """
    values = [c for c in export.columns if c != key]
    was = history.where("valid_to IS NULL").select(key, F.struct(*values).alias("_old"), "valid_from")
    both = was.join(export.select(key, F.struct(*values).alias("_new")), key, "full")
    same = F.col("_old").eqNullSafe(F.col("_new"))
    version = lambda row, start, end: F.struct(F.col(row).alias("_row"), start.alias("valid_from"), end.cast("date").alias("valid_to"))
    versions = both.select(key, F.inline(F.array(
        version("_old", F.col("valid_from"), F.when(~same, _day(day))),
        version("_new", F.when(~same, _day(day)), F.lit(None)))))
    standing = versions.where("_row IS NOT NULL AND valid_from IS NOT NULL").select(key, "_row.*", *PERIOD)
    return history.where("valid_to IS NOT NULL").unionByName(standing)
