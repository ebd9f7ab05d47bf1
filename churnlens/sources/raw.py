"""Read raw exports with every column as text.

The raw layer stays exactly as exported: a declared all-text schema means nothing is
inferred and no value is turned into null on read.  Parquet and headered CSV are both
supported; CSV keeps quoted commas, quotes and newlines inside free text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from churnlens.schemas import RAW_COLUMNS, raw_schema


def _csv(reader: DataFrameReader, path: str) -> DataFrame:
    return reader.option("header", True).option("multiLine", True).option("escape", '"').csv(path)


def read_text_csv(spark: SparkSession, path: str) -> DataFrame:
    """Any CSV file with a header, all columns text and named by the header."""
    return _csv(spark.read.option("inferSchema", False).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False), path)


def read_csv_records(spark: SparkSession, path: str, table: str) -> DataFrame:
    """A headered CSV export as text, with ``malformed_record`` holding any record whose fields
    do not match the columns; it is null for sound records."""
    schema = raw_schema(table).add("malformed_record", "string")
    reader = spark.read.schema(schema).option("columnNameOfCorruptRecord", "malformed_record")
    return _csv(reader, path).fillna("", subset=list(RAW_COLUMNS[table]))


def read_raw(spark: SparkSession, path: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Scan one raw table with its all-text schema.

    CSV cannot tell a missing field from an empty one, and Spark reads both as null; here both
    are empty text, which cleaning counts as missing.
    """
    reader = spark.read.schema(raw_schema(table))
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "csv":
        return _csv(reader, path).fillna("")
    raise ValueError(f"unsupported raw format: {fmt}")
