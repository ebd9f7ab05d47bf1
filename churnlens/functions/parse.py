"""Expressions that type raw export text.

Two families live here.  *Strict* parsers reproduce a staging load: spaces trimmed, only a
few exact shapes accepted, everything else null.  *Lenient* parsers serve the analysis
layer: they recognise every value form the exports are known to use.

Each parser is written as Spark SQL text (the ``*_sql`` functions) and wrapped as a
``Column`` for DataFrame users.  Text keeps plan construction to one call per column, and
each date branch is one or two built-in calls with a fixed format, which keeps the
generated code small enough for the JIT compiler.  Nothing depends on the session time
zone: dates come from ``try_to_date`` and wall-clock times from ``to_timestamp_ntz``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole values that the exports use to mean "missing".
NULL_TOKENS = ("NULL", "null", "NaN", "nan", "None")
# Lower-cased flag spellings that mean true and false.
TRUE_TOKENS = ("1", "true", "yes", "y")
FALSE_TOKENS = ("0", "false", "no", "n")

# A plain decimal number: optional sign, digits, optional fraction.  No exponent, no commas.
PLAIN_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
# What most integers look like; they need neither trimming nor rounding.
FEW_DIGITS = r"\A[0-9]{1,9}\z"
# Characters treated as padding: the Unicode whitespace set, so no-break spaces count too.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
    "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
MDY_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
SLASH_ISO_DATE = r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$"
COMPACT_DATE = r"^[0-9]{8}$"
EPOCH_SECONDS = r"^[0-9]{10}$"
EPOCH_MILLIS = r"^[0-9]{13}$"
# A time of day after one space (whitespace runs are collapsed first).
_TIME = r" [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?$"
ISO_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}" + _TIME
MDY_DATETIME = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}" + _TIME

SERIAL_ORIGIN = "1899-12-30"  # day zero of spreadsheet serial dates
SERIAL_MIN, SERIAL_MAX = 20000, 60000  # numbers in this range are read as serial days


# ---------------------------------------------------------------- SQL text helpers


def lit_sql(value: str) -> str:
    """A Spark SQL string literal; non-ASCII and control characters as ``\\uXXXX``."""
    out = []
    for ch in value:
        if ch == "\\":
            out.append("\\\\")
        elif ch == "'":
            out.append("\\'")
        elif ch.isascii() and ch.isprintable():
            out.append(ch)
        else:
            out.append("\\u%04x" % ord(ch))
    return "'" + "".join(out) + "'"


def col_sql(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _in_list(values) -> str:
    return "(" + ", ".join(lit_sql(v) for v in values) + ")"


def _expr(c) -> str:
    """SQL text of a column given by name."""
    return col_sql(c)


_WS = lit_sql(WHITESPACE)
_TOKENS = _in_list(NULL_TOKENS)


# ---------------------------------------------------------------- text and missing values


def strict_text_sql(c: str) -> str:
    """Trim leading and trailing spaces (tabs kept); an empty result is null."""
    return f"nullif(trim({c}), '')"


def strip_whitespace_sql(c: str) -> str:
    return f"btrim({c}, {_WS})"


def is_missing_sql(c: str) -> str:
    """True for null, empty, all-whitespace or a whole-value null token."""
    return f"({c} IS NULL OR btrim({c}, {_WS}) = '' OR {c} IN {_TOKENS})"


def lenient_text_sql(c: str) -> str:
    """Null for missing values; any other text is kept exactly as given."""
    return f"(CASE WHEN NOT {is_missing_sql(c)} THEN {c} END)"


def _stripped_sql(c: str) -> str:
    s = strip_whitespace_sql(c)
    return f"(CASE WHEN {s} <> '' AND {s} NOT IN {_TOKENS} THEN {s} END)"


def normalized_sql(c: str) -> str:
    """Whitespace stripped, null tokens removed and one trailing ``.0`` dropped."""
    s = _stripped_sql(c)
    return f"(CASE WHEN endswith({s}, '.0') THEN substring({s}, 1, length({s}) - 2) ELSE {s} END)"


_WHITESPACE_RUN = r"\s+"


def single_spaced_sql(c: str) -> str:
    """Runs of whitespace inside a value collapsed to one space (for date-time text)."""
    return f"regexp_replace({c}, {lit_sql(_WHITESPACE_RUN)}, ' ')"


# ---------------------------------------------------------------- flags and numbers


def _flag_sql(v: str) -> str:
    return (f"(CASE WHEN lower({v}) IN {_in_list(TRUE_TOKENS)} THEN true "
            f"WHEN lower({v}) IN {_in_list(FALSE_TOKENS)} THEN false END)")


def strict_flag_sql(c: str) -> str:
    return _flag_sql(f"trim({c})")


def lenient_flag_sql(c: str) -> str:
    return _flag_sql(normalized_sql(c))


def _rounded_integer_sql(v: str, type_name: str) -> str:
    # Half away from zero, so only the first fraction digit matters; try_cast turns overflow into null.
    first_digit = f"regexp_replace({v}, '([.][0-9])[0-9]+$', '$1')"
    return (f"(CASE WHEN {v} RLIKE {lit_sql(PLAIN_NUMBER)} THEN "
            f"try_cast(round(try_cast({first_digit} AS DECIMAL(38,1)), 0) AS {type_name}) END)")


def _decimal_sql(v: str, type_name: str) -> str:
    return f"(CASE WHEN {v} RLIKE {lit_sql(PLAIN_NUMBER)} THEN try_cast({v} AS {type_name}) END)"


def strict_int_sql(c: str, type_name: str = "INT") -> str:
    return _rounded_integer_sql(f"trim({c})", type_name)


def lenient_int_sql(c: str, type_name: str = "INT") -> str:
    return (f"(CASE WHEN {c} RLIKE {lit_sql(FEW_DIGITS)} THEN try_cast({c} AS {type_name}) "
            f"ELSE {_rounded_integer_sql(_stripped_sql(c), type_name)} END)")


def strict_decimal_sql(c: str, type_name: str = "DECIMAL(12,2)") -> str:
    return _decimal_sql(f"trim({c})", type_name)


def lenient_decimal_sql(c: str, type_name: str = "DECIMAL(12,2)") -> str:
    return _decimal_sql(_stripped_sql(c), type_name)


# ---------------------------------------------------------------- dates and timestamps


def _date_sql(v: str, fmt: str) -> str:
    return f"try_to_date({v}, {lit_sql(fmt)})"


def _timestamp_sql(v: str, fmt: str) -> str:
    """Validity from ``try_to_timestamp``; the wall-clock value from ``to_timestamp_ntz``."""
    f = lit_sql(fmt)
    return f"(CASE WHEN try_to_timestamp({v}, {f}) IS NOT NULL THEN to_timestamp_ntz({v}, {f}) END)"


def _midnight_sql(date_sql: str) -> str:
    return f"CAST({date_sql} AS TIMESTAMP_NTZ)"


def strict_date_sql(c: str, iso_only: bool = False) -> str:
    """``yyyy-MM-dd`` or ``M/d/yyyy`` (space-trimmed) that is a real date, else null."""
    v = f"trim({c})"
    out = f"WHEN {v} RLIKE {lit_sql(ISO_DATE)} THEN {_date_sql(v, 'yyyy-MM-dd')} "
    if not iso_only:
        out += f"WHEN {v} RLIKE {lit_sql(MDY_DATE)} THEN {_date_sql(v, 'M/d/yyyy')} "
    return f"(CASE {out}END)"


# Shapes the strict timestamp parser can accept: (guarding pattern, format, has time).
STRICT_SHAPES = {
    "iso_date": (ISO_DATE, "yyyy-MM-dd", False),
    "mdy_date": (MDY_DATE, "M/d/yyyy", False),
    "iso_seconds": (r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$", "yyyy-MM-dd HH:mm:ss", True),
    "iso_minutes": (r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}$", "yyyy-MM-dd HH:mm", True),
    "mdy_minutes": (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}$", "M/d/yyyy H:mm", True),
}


def strict_timestamp_sql(c: str, formats: tuple[str, ...]) -> str:
    """Accept only the listed shapes, separated by single spaces, else null.

    Shapes: ``iso_date``, ``mdy_date`` (both read as midnight), ``iso_seconds``
    (``yyyy-MM-dd HH:mm:ss``), ``iso_minutes`` (``yyyy-MM-dd HH:mm``) and
    ``mdy_minutes`` (``M/d/yyyy H:mm``).
    """
    v = f"trim({c})"
    branches = []
    for name in formats:
        pattern, fmt, has_time = STRICT_SHAPES[name]
        value = _timestamp_sql(v, fmt) if has_time else _midnight_sql(_date_sql(v, fmt))
        branches.append(f"WHEN {v} RLIKE {lit_sql(pattern)} THEN {value}")
    return "(CASE " + " ".join(branches) + " END)"


def lenient_timestamp_sql(v: str) -> str:
    """Parse ``v`` (already normalised and single-spaced) as any export form of a time.

    Forms, tried in order: ISO or month-first dates with an optional ``H:mm[:ss]``,
    ``yyyy/MM/dd``, ``yyyyMMdd``, 10-digit epoch seconds, 13-digit epoch milliseconds
    (UTC), and numbers in [20000, 60000] as spreadsheet serial days whose fraction is the
    time of day.  Impossible values and any other text give null.
    """
    serial = f"try_cast({v} AS DECIMAL(20,10))"
    epoch = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
    origin = f"TIMESTAMP_NTZ '{SERIAL_ORIGIN} 00:00:00'"
    return (
        "(CASE "
        f"WHEN {v} RLIKE {lit_sql(ISO_DATE)} THEN {_midnight_sql(_date_sql(v, 'yyyy-MM-dd'))} "
        f"WHEN {v} RLIKE {lit_sql(ISO_DATETIME)} THEN {_timestamp_sql(v, 'yyyy-MM-dd H:mm[:ss]')} "
        f"WHEN {v} RLIKE {lit_sql(SLASH_ISO_DATE)} THEN {_midnight_sql(_date_sql(v, 'yyyy/MM/dd'))} "
        f"WHEN {v} RLIKE {lit_sql(MDY_DATE)} THEN {_midnight_sql(_date_sql(v, 'M/d/yyyy'))} "
        f"WHEN {v} RLIKE {lit_sql(MDY_DATETIME)} THEN {_timestamp_sql(v, 'M/d/yyyy H:mm[:ss]')} "
        f"WHEN {v} RLIKE {lit_sql(COMPACT_DATE)} THEN {_midnight_sql(_date_sql(v, 'yyyyMMdd'))} "
        f"WHEN {v} RLIKE {lit_sql(EPOCH_SECONDS)} THEN timestampadd(SECOND, CAST({v} AS BIGINT), {epoch}) "
        f"WHEN {v} RLIKE {lit_sql(EPOCH_MILLIS)} THEN timestampadd(MILLISECOND, CAST({v} AS BIGINT), {epoch}) "
        f"WHEN {v} RLIKE {lit_sql(PLAIN_NUMBER)} AND {serial} BETWEEN {SERIAL_MIN} AND {SERIAL_MAX} "
        f"THEN timestampadd(MICROSECOND, CAST(round({serial} * 86400000000, 0) AS BIGINT), {origin}) "
        "END)"
    )


def lenient_date_sql(v: str) -> str:
    """As :func:`lenient_timestamp_sql`, keeping the date only."""
    return f"to_date({lenient_timestamp_sql(v)})"


def prepared_datetime_sql(c: str) -> str:
    """The normalised, single-spaced text that the lenient date ladder reads."""
    return single_spaced_sql(normalized_sql(c))


# ---------------------------------------------------------------- Column wrappers


def strict_text(c: str) -> Column:
    return F.expr(strict_text_sql(_expr(c)))


def is_missing(c: str) -> Column:
    return F.expr(is_missing_sql(_expr(c)))


def lenient_text(c: str) -> Column:
    return F.expr(lenient_text_sql(_expr(c)))


def normalized(c: str) -> Column:
    return F.expr(normalized_sql(_expr(c)))


def strict_flag(c: str) -> Column:
    return F.expr(strict_flag_sql(_expr(c)))


def lenient_flag(c: str) -> Column:
    return F.expr(lenient_flag_sql(_expr(c)))


def flag_number(c: str) -> Column:
    """1.0 when the flag is true, else 0.0 (null counts as 0)."""
    return F.expr(f"(CASE WHEN {_expr(c)} THEN 1.0D ELSE 0.0D END)")


def strict_int(c: str, type_name: str = "INT") -> Column:
    return F.expr(strict_int_sql(_expr(c), type_name))


def lenient_int(c: str, type_name: str = "INT") -> Column:
    return F.expr(lenient_int_sql(_expr(c), type_name))


def strict_decimal(c: str, type_name: str = "DECIMAL(12,2)") -> Column:
    return F.expr(strict_decimal_sql(_expr(c), type_name))


def lenient_decimal(c: str, type_name: str = "DECIMAL(12,2)") -> Column:
    return F.expr(lenient_decimal_sql(_expr(c), type_name))


def strict_date(c: str, iso_only: bool = False) -> Column:
    return F.expr(strict_date_sql(_expr(c), iso_only))


def strict_timestamp(c: str, formats: tuple[str, ...]) -> Column:
    return F.expr(strict_timestamp_sql(_expr(c), formats))


def lenient_timestamp(c: str) -> Column:
    return F.expr(lenient_timestamp_sql(prepared_datetime_sql(_expr(c))))


def lenient_date(c: str) -> Column:
    return F.expr(lenient_date_sql(prepared_datetime_sql(_expr(c))))
