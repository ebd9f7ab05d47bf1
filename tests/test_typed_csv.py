"""Types found from CSV files, and tables published under one name; all values are made up."""

import pytest

from churnlens.sources.sinks import publish, read_published

COLUMNS = {
    "flag": (["true", "FALSE", ""], "boolean"), "number": (["-12", "007", "NULL"], "bigint"), "large": (["9223372036854775807", "9223372036854775808", ""], "double"),
    "money": (["1", "2.50", "-0.1"], "double"), "day": (["2024-02-29", "", "1999-12-31"], "date"), "moment": (["2024-02-29", "2024-02-29 23:59:59.5", ""], "timestamp"),
    "not_a_day": (["2023-02-29", "2024-01-01", ""], "string"), "padded": ([" 1", "2", "3"], "string"), "broken": (['"1\n"', "2", "3"], "string"), "nothing": (["", "nan", "None"], "string"),
}


def test_one_current_version_by_name(spark):
    publish(spark.range(3), "versioned")
    publish(spark.range(5), "versioned")
    other = spark.newSession()
    assert other.table("versioned").count() == read_published(other, "versioned").count() == 5
    broken = spark.range(4).selectExpr("raise_error('made to fail') AS id")
    with pytest.raises(Exception, match="made to fail"):
        publish(broken, "versioned")
    assert other.table("versioned").count() == read_published(other, "versioned").count() == 5
