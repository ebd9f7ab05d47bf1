"""Publish tables and export CSV.

A published table is written as a new Parquet snapshot under the job's output folder.  Only then
is the view of that name replaced, which the catalog does in one step: readers see the old version
or the new one, and a failed run changes nothing.  Sessions that share a catalog read the table by
its name.  A note beside the snapshots tells other sessions which version is current
(:func:`read_published`); each table has its own list of notes, so its length does not depend on
other tables.
Writers never delete: each run owns a fresh folder, so a rerun cannot remove data it did
not write and readers of an older snapshot are never disturbed.
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.session import new_run_dir, output_root

CSV_FILE_ROWS = 250_000  # a file whose fields may hold line breaks is read by one task
CSV_DATE_FORMAT = "yyyy-MM-dd"
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def publish(df: DataFrame, name: str, run_dir: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet, make it the current table ``name`` and return the written table."""
    spark = df.sparkSession
    path = f"{run_dir.rstrip('/')}/{name}" if run_dir else new_run_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return make_current(spark, path, name)


def make_current(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Make the Parquet table at ``path`` the current table ``name`` and return it."""
    written = spark.read.parquet(path)
    quoted = path.replace("`", "``")
    spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS SELECT * FROM parquet.`{quoted}`")
    note = spark.range(1).select(F.lit(path).alias("path"), F.lit(time.time_ns()).alias("written_at"))
    note.coalesce(1).write.mode("append").parquet(_snapshot_list(spark, name))
    return written


def _snapshot_list(spark: SparkSession, name: str) -> str:
    return f"{output_root(spark)}/_snapshots/{name}"


def read_published(spark: SparkSession, name: str) -> DataFrame:
    """The newest published table ``name``, whichever session wrote it."""
    try:
        notes = spark.read.schema("path string, written_at bigint").parquet(_snapshot_list(spark, name))
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        raise ValueError(f"no published table {name}") from None
    return spark.read.parquet(notes.agg(F.max_by("path", "written_at").alias("path")).first()["path"])


def _csv_ready(df: DataFrame) -> DataFrame:
    """Render dates and timestamps in the fixed export formats; other columns as they are."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.DateType):
            cols.append(F.date_format(F.col(f.name), CSV_DATE_FORMAT).alias(f.name))
        elif isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(_timestamp_text(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(cols)


def _timestamp_text(c):
    """``yyyy-MM-dd HH:mm:ss``, plus ``.ffffff`` (trailing zeros cut) only when the value
    has a fraction of a second, so whole-second values keep the fixed format and sub-second
    values (from epoch milliseconds or fractional serial days) still read back unchanged."""
    whole = F.date_format(c, CSV_TIMESTAMP_FORMAT)
    micros = F.date_format(c, "SSSSSS")
    fraction = F.regexp_replace(micros, "0+$", "")
    return F.when(micros == "000000", whole).otherwise(F.concat(whole, F.lit("."), fraction))


def export_csv(df: DataFrame, path: str) -> None:
    """Write headered CSV: fixed date formats, blank nulls, quoting for commas, quotes, newlines.

    Blank fields mean null, so an empty string cannot survive a round trip; the typed and
    cleaned tables never hold one (both turn blank text into null).
    """
    (
        _csv_ready(df).write.mode("errorifexists")
        .option("header", True)
        .option("maxRecordsPerFile", CSV_FILE_ROWS)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def _is_timestamp(t) -> bool:
    return isinstance(t, (T.TimestampType, T.TimestampNTZType))


def read_back_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export of :func:`export_csv` with its original schema."""
    text_schema = T.StructType([
        T.StructField(f.name, T.StringType() if _is_timestamp(f.dataType) else f.dataType, True)
        for f in schema.fields
    ])
    df = (
        spark.read.schema(text_schema)
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("dateFormat", CSV_DATE_FORMAT)
        .option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT)
        .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return df.select([
        F.col(f.name).cast(f.dataType).alias(f.name) if _is_timestamp(f.dataType) else F.col(f.name)
        for f in schema.fields
    ])
