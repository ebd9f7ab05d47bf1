"""Merge successive full exports of a table into a published history of versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators.history import apply_export, first_versions, state_at
from churnlens.plans.cleaning import fingerprint
from churnlens.session import new_run_dir
from churnlens.sources.sinks import make_current, read_published


def _remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run wrote."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def _check_keys(export: DataFrame, key: str, day: str) -> None:
    if not export.groupBy(key).count().where(F.col(key).isNull() | (F.col("count") > 1)).isEmpty():
        raise ValueError(f"the export of {day} has rows without {key} or with a repeated one")


def merge_exports(spark: SparkSession, exports: dict[str, str], key: str, name: str, start_anew: bool = False) -> DataFrame:
    """Apply ``exports`` (day to Parquet folder) in order of their days to the published table ``name``.

    The table becomes current only after the last export, so a failed run leaves the earlier one
    in place.  The versions of the table in between are deleted as soon as the next is written.
    An export that the history holds already changes nothing; one that is older than the newest
    change and differs from the history is an error, since later exports were judged without it.
    ``start_anew`` ignores the table published before.
    """
    try:
        history = None if start_anew else read_published(spark, name)
    except ValueError:
        history = None
    run_dir, written = new_run_dir(spark, name), None
    for day, path in sorted(exports.items()):
        export = spark.read.parquet(path)
        _check_keys(export, key, day)
        newest = None if history is None else history.agg(F.greatest(F.max("valid_from"), F.max("valid_to")).alias("d")).first()["d"]
        if newest is not None and day <= newest.isoformat():
            known = state_at(history, day).select(*export.columns)
            if fingerprint(known).first() != fingerprint(export).first():
                raise ValueError(f"the export of {day} comes too late")
            continue
        after = first_versions(export, day) if history is None else apply_export(history, export, day, key)
        earlier, written = written, f"{run_dir}/{day}"
        after.write.parquet(written)
        history = spark.read.parquet(written)
        if earlier:
            _remove_own(spark, earlier)
    if history is None:
        raise ValueError("there is no export to begin with")
    return make_current(spark, written, name) if written else history
