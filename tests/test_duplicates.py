"""Whole-row repeats on rows made up so that their values run together in different ways."""

from churnlens.operators.quality import duplicate_row_counts


def test_copies_are_told_from_rows_that_look_alike(spark, capsys):
    rows = [("a", "b,c"), ("a,b", "c"), ("a", None), ("a", ""), (None, "a"), ("null", "a"), ("a", "null"), ("1:a", "b"), ("é", "x"), ("a", "b,c"), ("a", "b,c"), (None, "a")]
    found = duplicate_row_counts({"t": spark.createDataFrame(rows, "p string, q string"), "none": spark.createDataFrame([], "p string")})
    assert {tuple(r) for r in found.collect()} == {("t", 12, 9, 3), ("none", 0, 0, 0)}
    found.explain()
    assert "Join" not in capsys.readouterr().out  # a join would shuffle whole rows
