"""Recover dates that lenient cleaning cannot read, with formats that the caller knows."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions import parse as P
from churnlens.operators.quality import unparsed_values
from churnlens.schemas import COLUMN_KINDS

_FORMAT_PART = re.compile(r"'(?P<text>[^']+)'|(?P<digits>y+|M+|d+|H+|m+|s+|S+)|(?P<mark>[^A-Za-z'])")


def format_shape(fmt: str) -> str:
    """The regular expression of texts that fit a numeric date format such as ``dd/MM/yyyy``.

    A run of letters stands for that many digits, a single letter for one or two.  Quoted text and
    punctuation stand for themselves; month names and the like are not supported.
    """
    parts = list(_FORMAT_PART.finditer(fmt))
    if "".join(p.group() for p in parts) != fmt:
        raise ValueError(f"unsupported date format: {fmt}")
    shape = ""
    for part in parts:
        run = part["digits"]
        shape += re.escape(part["text"] or part["mark"]) if not run else "[0-9]{1,2}" if len(run) == 1 else f"[0-9]{{{len(run)}}}"
    return f"^{shape}$"


def _failed_dates(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Date and time values that cleaning cannot read, counted, with ``is_date`` for columns without a time."""
    kinds = {f"{t}.{c}": kind for t, columns in COLUMN_KINDS.items() for c, kind in columns.items() if kind in ("date", "timestamp")}
    place = F.concat_ws(".", "table_name", "column_name")
    failed = unparsed_values(raw_tables).where(place.isin(*kinds))
    return failed.withColumn("is_date", place.isin(*[name for name, kind in kinds.items() if kind == "date"]))


def _recovered(failed: DataFrame, moment: Column) -> DataFrame:
    return failed.select("table_name", "column_name", "raw_value", moment.alias("recovered_at"), "row_count").where("recovered_at IS NOT NULL")


def recover_dates(raw_tables: dict[str, DataFrame], formats: list[str]) -> DataFrame:
    """Date and time values that cleaning gives up on but that fit one of ``formats`` in full.

    One row per table, column and stored text with the moment read by the first format that gives
    a real date.  Values that cleaning reads keep their meaning and are not listed.
    """
    text = P.strip_whitespace_sql("raw_value")
    read = F.coalesce(*[
        F.expr(f"CASE WHEN {text} RLIKE {P.lit_sql(format_shape(f))} "
               f"AND try_to_timestamp({text}, {P.lit_sql(f)}) IS NOT NULL THEN to_timestamp_ntz({text}, {P.lit_sql(f)}) END")
        for f in formats])
    return _recovered(_failed_dates(raw_tables), F.when(F.col("is_date"), F.to_date(read).cast("timestamp_ntz")).otherwise(read))


def recover_serial_dates(raw_tables: dict[str, DataFrame], lowest: int, highest: int) -> DataFrame:
    """Numbers that cleaning rejects as dates but that count days from ``lowest`` to ``highest``, both included.

    Day 0 is that of spreadsheets.  The fraction is the time of day, to the microsecond, and is
    dropped in date columns.  One row per table, column and stored text.
    """
    text = P.strip_whitespace_sql("raw_value")
    number = f"CASE WHEN {text} RLIKE '^[0-9]+([.][0-9]+)?$' THEN try_cast({text} AS DECIMAL(38,28)) END"
    days = _failed_dates(raw_tables).withColumn("_days", F.expr(number)).where(F.floor("_days").between(lowest, highest))
    since = lambda unit, n: F.expr(f"timestampadd({unit}, CAST({n} AS BIGINT), TIMESTAMP_NTZ '{P.SERIAL_ORIGIN} 00:00:00')")
    return _recovered(days, F.when(F.col("is_date"), since("DAY", "floor(_days)")).otherwise(since("MICROSECOND", "round(_days * 86400000000, 0)")))
