"""Builders of small raw tables for tests: every column text, unspecified columns null."""

from __future__ import annotations

from churnlens.schemas import RAW_COLUMNS, raw_schema


def raw_frame(spark, table: str, records: list[dict]):
    cols = RAW_COLUMNS[table]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in records], raw_schema(table))


def raw_tables(spark, **tables):
    return {t: raw_frame(spark, t, tables.get(t, [])) for t in RAW_COLUMNS}
