"""Turn raw text tables into typed tables.

``typed_table`` is the strict staging load: spaces trimmed, only a few exact value shapes
accepted and everything else null.  ``clean_table`` is the lenient analysis load: it
recognises every value form the exports use.  Both keep every input row, repeats included,
and are plain projections written as SQL expressions, so they fuse with the scan and cost
one pass over the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from churnlens.functions import parse as P
from churnlens.schemas import RAW_COLUMNS, kind_of

# Accepted shapes of the two ticket timestamps in the strict load.
STRICT_TIMESTAMP_FORMATS = {
    "submitted_at": ("iso_date", "mdy_date"),
    "closed_at": ("iso_seconds", "iso_minutes", "mdy_minutes", "mdy_date"),
}
_SQL_TYPES = {"int": "INT", "score": "TINYINT", "money": "DECIMAL(12,2)", "hours": "DECIMAL(10,2)"}


def strict_column_sql(table: str, column: str) -> str:
    """SQL text of the strict parse of one raw column."""
    kind = kind_of(table, column)
    c = P.col_sql(column)
    if kind == "text":
        return P.strict_text_sql(c)
    if kind == "flag":
        return P.strict_flag_sql(c)
    if kind in ("int", "score"):
        return P.strict_int_sql(c, _SQL_TYPES[kind])
    if kind in ("money", "hours"):
        return P.strict_decimal_sql(c, _SQL_TYPES[kind])
    if kind == "date":
        return P.strict_date_sql(c, iso_only=(table, column) == ("accounts", "signup_date"))
    if kind == "timestamp":
        return P.strict_timestamp_sql(c, STRICT_TIMESTAMP_FORMATS[column])
    raise ValueError(kind)


def lenient_column_sql(table: str, column: str, prepared: str | None = None) -> str:
    """SQL text of the lenient parse of one raw column.

    For dates and timestamps ``prepared`` may name a column that already holds the
    normalised, single-spaced text, so that preparation runs once per value.
    """
    kind = kind_of(table, column)
    c = P.col_sql(column)
    if kind == "text":
        return P.lenient_text_sql(c)
    if kind == "flag":
        return P.lenient_flag_sql(c)
    if kind in ("int", "score"):
        return P.lenient_int_sql(c, _SQL_TYPES[kind])
    if kind in ("money", "hours"):
        return P.lenient_decimal_sql(c, _SQL_TYPES[kind])
    if kind in ("date", "timestamp"):
        v = P.col_sql(prepared) if prepared else P.prepared_datetime_sql(c)
        return P.lenient_date_sql(v) if kind == "date" else P.lenient_timestamp_sql(v)
    raise ValueError(kind)


def typed_table(raw: DataFrame, table: str) -> DataFrame:
    """Strictly typed staging form of a raw table, one row per input row."""
    return raw.selectExpr(*[f"{strict_column_sql(table, c)} AS {P.col_sql(c)}" for c in RAW_COLUMNS[table]])


def _lenient_inputs(raw: DataFrame, table: str) -> tuple[DataFrame, dict[str, str]]:
    """``raw`` with date and time text prepared once, before the format ladder, and each column's parse."""
    cols = RAW_COLUMNS[table]
    timed = [c for c in cols if kind_of(table, c) in ("date", "timestamp")]
    staged = raw.selectExpr(
        *[P.col_sql(c) for c in cols],
        *[f"{P.prepared_datetime_sql(P.col_sql(c))} AS `_prep_{c}`" for c in timed],
    )
    return staged, {c: lenient_column_sql(table, c, f"_prep_{c}" if c in timed else None) for c in cols}


def clean_table(raw: DataFrame, table: str) -> DataFrame:
    """Leniently cleaned analysis form of a raw table, one row per input row.

    Support tickets also get ``satisfaction_score_analytical``, the score with 0
    ("not rated") turned into null, so means can skip unrated tickets.
    """
    staged, parses = _lenient_inputs(raw, table)
    out = staged.selectExpr(*[f"{parse} AS {P.col_sql(c)}" for c, parse in parses.items()])
    if table == "support_tickets":
        out = out.selectExpr("*", "nullif(satisfaction_score, CAST(0 AS TINYINT)) AS satisfaction_score_analytical")
    return out


TYPING_OUTCOMES = ("same_rows", "strict_only_rows", "lenient_only_rows", "different_rows")


def typing_differences(raw: DataFrame, table: str) -> DataFrame:
    """Per column of a raw table, on how many rows strict typing and lenient cleaning agree.

    Every row is typed both ways side by side, so nothing has to be matched up again and the table
    is read once.  A value counts as the same when both are null or equal, as only strict or only
    lenient when one of them is null, and else as different.
    """
    staged, parses = _lenient_inputs(raw, table)
    both = staged.selectExpr(*[x for i, (c, lenient) in enumerate(parses.items())
                               for x in (f"{strict_column_sql(table, c)} AS s{i}", f"{lenient} AS l{i}")])
    judged = both.selectExpr(*[
        f"CASE WHEN s{i} <=> l{i} THEN 0 WHEN l{i} IS NULL THEN 1 WHEN s{i} IS NULL THEN 2 ELSE 3 END AS o{i}" for i in range(len(parses))])
    counts = judged.selectExpr(*[f"count_if(o{i} = {o}) AS n{i}_{o}" for i in range(len(parses)) for o in range(4)])
    rows = ", ".join(f"'{table}', '{c}', " + ", ".join(f"n{i}_{o}" for o in range(4)) for i, c in enumerate(parses))
    return counts.selectExpr(f"stack({len(parses)}, {rows}) AS (table_name, column_name, {', '.join(TYPING_OUTCOMES)})")


def typed_tables(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {t: typed_table(df, t) for t, df in raw.items()}


def clean_tables(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {t: clean_table(df, t) for t, df in raw.items()}
