"""Usage measures kept current from usage exports arriving as files.

Raw usage files are read as a stream with the declared all-text schema and cleaned row by row
exactly as the batch cleaning does.  Each micro-batch writes its own sums, and the current
table is the total over all batches, so a row counts however late it arrives and whatever date
it bears, and no state has to expire.  The checkpoint makes a restarted query resume where it
stopped.  A batch repeated after a failure is written again under a new attempt, of which one
counts.  From time to time the batches so far are folded into one total to keep reads short.

Each batch also writes the rows of the current table that it changed, in full, under ``changes``,
for readers that follow the table instead of reading it whole.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions.parse import flag_number
from churnlens.operators.typing import clean_table
from churnlens.schemas import raw_schema
from churnlens.session import new_run_dir

_MEASURES = ("usage_count", "usage_duration_secs", "error_count")
FOLD_AFTER = 50


def usage_file_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw usage rows, all columns as text, from everything named ``feature_usage*.parquet``.

    Each may be a single file or a table's folder of part files; files added later are found.
    """
    reader = spark.readStream.schema(raw_schema("feature_usage"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{landing_dir.rstrip('/')}/feature_usage*.parquet")


def partial_usage(clean_usage: DataFrame, keys: list[str]) -> DataFrame:
    """Row counts, sums and non-null counts of the measures, and beta rows, per key.

    Keys seldom repeat within a task, so rows are dealt by key before they are added up; a task then
    holds its share of the keys instead of one entry for nearly every row that it reads.
    """
    return clean_usage.select(*keys, *_MEASURES, "is_beta_feature").repartition(*keys).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("usage_rows"),
        *[F.coalesce(F.sum(m), F.lit(0)).cast("bigint").alias(f"sum_{m}") for m in _MEASURES],
        *[F.count(m).alias(f"cnt_{m}") for m in _MEASURES],
        F.sum(flag_number("is_beta_feature")).cast("bigint").alias("beta_rows"),
    )


def _total(parts: DataFrame, keys: list[str]) -> DataFrame:
    measures = [c for c in parts.columns if c not in (*keys, "batch", "kind", "attempt")]
    return parts.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in measures])


def _write_part(output_dir: str, keys: list[str], entity: list[str], report: Callable[[DataFrame, DataFrame], DataFrame],
                summarise: Callable[[DataFrame, list[str]], DataFrame]):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark, attempt = batch.sparkSession, uuid.uuid4().hex[:12]
        part = f"{output_dir}/updates/batch={batch_id}/kind=part/attempt={attempt}"
        summarise(batch, keys).write.parquet(part)
        touched = spark.read.parquet(part).select(*entity).distinct()
        parts = _counted_parts(spark, output_dir)[0].join(touched, entity, "left_semi")
        report(_total(parts, keys), _total(parts.where(F.col("batch") < batch_id), keys)).write.parquet(f"{output_dir}/changes/batch={batch_id}/attempt={attempt}")
    return handle


def _counted_parts(spark: SparkSession, output_dir: str) -> tuple[DataFrame, int, int]:
    """The newest folded total with all later parts, one attempt of each; the last batch and how many."""
    written = spark.read.option("basePath", f"{output_dir}/updates").parquet(f"{output_dir}/updates")
    attempts = written.groupBy("batch", "kind").agg(F.min("attempt").alias("attempt")).collect()
    folded = max((r["batch"] for r in attempts if r["kind"] == "total"), default=-1)
    chosen = [r for r in attempts if (r["batch"], r["kind"]) == (folded, "total") or (r["kind"] == "part" and r["batch"] > folded)]
    return written.where(F.col("attempt").isin([r["attempt"] for r in chosen])), max((r["batch"] for r in attempts), default=-1), len(chosen)


def current_total(spark: SparkSession, output_dir: str, keys: list[str], fold_after: int = FOLD_AFTER) -> DataFrame:
    """Sums per key over all batches; folds them first when more than ``fold_after`` are apart."""
    parts, last, apart = _counted_parts(spark, output_dir)
    if apart > fold_after:
        _total(parts, keys).write.parquet(f"{output_dir}/updates/batch={last}/kind=total/attempt={uuid.uuid4().hex[:12]}")
        parts = _counted_parts(spark, output_dir)[0]
    return _total(parts, keys)


def drain(stream: DataFrame, output_dir: str, keys: list[str], entity: list[str], report: Callable[[DataFrame, DataFrame], DataFrame],
          summarise: Callable[[DataFrame, list[str]], DataFrame] = partial_usage) -> None:
    """Process every file present, in as many micro-batches as the source's options allow.

    ``summarise`` reduces a batch to sums per ``keys``.  Of every ``entity`` in the batch, ``report`` gets
    the sums with and without this batch and makes the rows of ``changes`` from them.
    Calling it again with the same ``output_dir`` continues from the checkpoint with files that
    arrived since.
    """
    query = (
        stream.writeStream.foreachBatch(_write_part(output_dir, keys, entity, report, summarise))
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def subscription_measures(sums: DataFrame) -> DataFrame:
    """Usage measures per subscription from sums per subscription and feature."""
    total = sums.groupBy("subscription_id").agg(
        F.sum("usage_rows").alias("rows"), F.sum("beta_rows").alias("beta"), F.count("feature_name").alias("features"),
        *[F.sum(f"{part}_{m}").alias(f"{part}_{m}") for m in _MEASURES for part in ("sum", "cnt")])
    mean = lambda m: F.try_divide(F.col(f"sum_{m}").cast("double"), F.col(f"cnt_{m}").cast("double"))
    return total.select(
        "subscription_id",
        F.col("rows").alias("usage_event_count"),
        *[F.col(f"sum_{m}").alias(f"total_{m}") for m in _MEASURES],
        F.col("features").alias("unique_features_used"),
        (F.col("beta") / F.col("rows")).alias("beta_feature_usage_rate"),
        *[mean(m).alias(f"avg_{m}") for m in _MEASURES],
    )


def usage_stream_rollup(spark: SparkSession, landing_dir: str, output_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-subscription usage measures maintained by a stream over ``landing_dir``."""
    out, keys = output_dir or new_run_dir(spark, "usage_stream_rollup"), ["subscription_id", "feature_name"]
    stream = clean_table(usage_file_stream(spark, landing_dir, max_files_per_trigger), "feature_usage")
    drain(stream.where(F.col("subscription_id").isNotNull()), out, keys, ["subscription_id"], lambda now, _: subscription_measures(now))
    return subscription_measures(current_total(spark, out, keys))


def daily_measures(sums: DataFrame) -> DataFrame:
    """Usage per day and feature from sums per day, feature and subscription."""
    return sums.groupBy("usage_date", "feature_name").agg(
        F.sum("usage_rows").alias("usage_rows"),
        F.sum("sum_usage_count").alias("total_usage_count"),
        F.sum("sum_error_count").alias("total_errors"),
        F.count("subscription_id").alias("distinct_subscriptions"),
    )


def daily_feature_usage_stream(spark: SparkSession, landing_dir: str, output_dir: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Per day and feature usage measures maintained by a stream that counts rows however late."""
    out = output_dir or new_run_dir(spark, "daily_feature_usage_stream")
    keys = ["usage_date", "feature_name", "subscription_id"]
    stream = clean_table(usage_file_stream(spark, landing_dir, max_files_per_trigger), "feature_usage")
    drain(stream.where(F.col("usage_date").isNotNull() & F.col("feature_name").isNotNull()), out, keys, keys[:2], lambda now, _: daily_measures(now))
    return daily_measures(current_total(spark, out, keys))
