"""Exports are cut into files of a bounded number of rows, since one task reads a whole file."""

from churnlens.sources import sinks


def test_long_exports_are_cut_into_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "CSV_FILE_ROWS", 10)
    rows = spark.range(25).coalesce(1).selectExpr("id", "concat('line ', id, '\n', 'next') AS note")
    sinks.export_csv(rows, f"{tmp_path}/out")
    assert len(list((tmp_path / "out").glob("*.csv"))) == 3
    assert sorted(sinks.read_back_csv(spark, f"{tmp_path}/out", rows.schema).collect()) == sorted(rows.collect())
