"""Value parsing: strict staging rules and lenient analysis rules, value by value."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from churnlens.functions import parse as P


def parsed(spark, values, column_fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(column_fn("v")).collect()]


D = dt.date(2024, 1, 31)


def test_lenient_missing_values_whole_values_only(spark):
    values = ["", "  ", "\t", " ", None, "NULL", "null", "NaN", "nan", "None", "Finance", " NULL "]
    out = parsed(spark, values, P.lenient_text)
    assert out[:10] == [None] * 10
    assert out[10] == "Finance"
    assert out[11] == " NULL "  # padded token is text, kept verbatim


def test_strict_text_trims_spaces_not_tabs(spark):
    assert parsed(spark, ["  a b  ", "\ta ", "   ", "NULL"], P.strict_text) == ["a b", "\ta", None, "NULL"]


def test_flags(spark):
    values = [" YES ", "y", "1", "True", "False", "n", "0", "t", "maybe", "1.0", "0.0", "-1", "2", None]
    strict = parsed(spark, values, P.strict_flag)
    lenient = parsed(spark, values, P.lenient_flag)
    assert strict[:7] == [True, True, True, True, False, False, False]
    assert strict[7:] == [None] * 7  # 1.0 and 0.0 are not strict flag tokens
    assert lenient == [True, True, True, True, False, False, False, None, None, True, False, None, None, None]


def test_integers_round_half_away_from_zero(spark):
    values = ["4.0", "4.5", "-2.5", "12", " 7 ", "x", "5 stars", "1e3", "1,234", "", None]
    assert parsed(spark, values, P.strict_int) == [4, 5, -3, 12, 7, None, None, None, None, None, None]
    assert parsed(spark, values, P.lenient_int) == [4, 5, -3, 12, 7, None, None, None, None, None, None]


def test_money_two_places_and_commas_null(spark):
    values = ["1234.5", "12.345", "1,234.50", "0", "-3", "abc"]
    assert parsed(spark, values, P.strict_decimal) == [
        Decimal("1234.50"), Decimal("12.35"), None, Decimal("0.00"), Decimal("-3.00"), None]


def test_lenient_date_ladder(spark):
    good = ["2024-01-31", "2024/01/31", "1/31/2024 9:05", "01/31/2024", "20240131", "20240131.0",
            "1706702400", "1706702400123", "45322", "45322.5", "2024-01-31  12:00", " 2024-01-31 ",
            "2024-01-31 23:59:59"]
    assert parsed(spark, good, P.lenient_date) == [D] * len(good)
    bad = ["19999", "60001", "2024-02-30", "soon", "TBD", "2024-01-31T12:00:00", "2024-01-31 25:00",
           "n/a", "", None]
    assert parsed(spark, bad, P.lenient_date) == [None] * len(bad)


def test_serial_day_100_is_in_1900(spark):
    # Numbers outside [20000, 60000] are not serial days.
    assert parsed(spark, ["100"], P.lenient_date) == [None]
    out = spark.range(1).select(F.date_add(F.lit("1899-12-30").cast("date"), 100)).first()[0]
    assert out == dt.date(1900, 4, 9)


def test_lenient_timestamp_keeps_time(spark):
    values = ["45322.5", "1706702400", "2024-01-31  12:00", "1/31/2024 12:00:00", "2024-01-31"]
    out = parsed(spark, values, P.lenient_timestamp)
    noon = dt.datetime(2024, 1, 31, 12, 0)
    assert out == [noon, noon, noon, noon, dt.datetime(2024, 1, 31)]
    # Fractional serial days resolve to the microsecond.
    frac = parsed(spark, ["45322.123456789"], P.lenient_timestamp)[0]
    assert frac == dt.datetime(2024, 1, 31) + dt.timedelta(microseconds=round(0.123456789 * 86400e6))


def test_strict_dates(spark):
    values = ["2024-03-07", "3/7/2024", "2024/03/07", "2024-02-30", " 2024-03-07 ", "20240307"]
    exp = dt.date(2024, 3, 7)
    assert parsed(spark, values, P.strict_date) == [exp, exp, None, None, exp, None]
    iso_only = parsed(spark, values, lambda c: P.strict_date(c, iso_only=True))
    assert iso_only == [exp, None, None, None, exp, None]


@pytest.mark.parametrize("formats,value,expected", [
    (("iso_date", "mdy_date"), "2024-03-07 09:05:00", None),
    (("iso_date", "mdy_date"), "3/7/2024", dt.datetime(2024, 3, 7)),
    (("iso_seconds", "iso_minutes", "mdy_minutes", "mdy_date"), "2024-03-07", None),
    (("iso_seconds", "iso_minutes", "mdy_minutes", "mdy_date"), "2024-03-07 09:05", dt.datetime(2024, 3, 7, 9, 5)),
    (("iso_seconds", "iso_minutes", "mdy_minutes", "mdy_date"), "2024-03-07  09:05:00", None),
    (("iso_seconds", "iso_minutes", "mdy_minutes", "mdy_date"), "3/7/2024 9:05", dt.datetime(2024, 3, 7, 9, 5)),
    (("iso_seconds", "iso_minutes", "mdy_minutes", "mdy_date"), "2024-03-07 24:00:00", None),
])
def test_strict_timestamps(spark, formats, value, expected):
    assert parsed(spark, [value], lambda c: P.strict_timestamp(c, formats)) == [expected]


def test_parsing_ignores_session_time_zone(spark):
    values = ["2024-03-10 02:30", "1706702400", "45322.5"]
    before = parsed(spark, values, P.lenient_timestamp)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = parsed(spark, values, P.lenient_timestamp)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


def test_plain_digits_skip_the_longer_parse(spark):
    texts = ["7", "007", "123456789", "2147483648", "300", "5\n", "5 ", " 5", "5.0", "4.5", "-1", "+3", "", "٥", "x", "1e3", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for kind in ("INT", "TINYINT"):
        whole = P._rounded_integer_sql(P._stripped_sql("t"), kind)
        assert "ELSE" in P.lenient_int_sql("t", kind)
        assert [r for r in df.selectExpr(f"{P.lenient_int_sql('t', kind)} AS a", f"{whole} AS b").collect() if r.a != r.b] == []
