"""Prepare a raw corpus for training: filter, deduplicate, mask and pack its documents.

``STAGES`` lists the steps.  Each takes ``(spark, docs, source_dir)`` and returns a DataFrame;
``run`` writes every step's result as Parquet and reads it back as the next one's documents, so
no step is repeated when an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm import packing, personal_data, quality, simhash, toxicity
from churnlens.llm.frames import read_table
from churnlens.session import new_run_dir


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that break the quality rules or are outliers of their language and source."""
    return quality.keep_good_documents(docs)


def keep_civil(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop toxic documents, by a model trained on the labelled ones among those given."""
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, read_table(spark, source_dir, "labels")))


def keep_distinct(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def mask_private(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    masked = docs.withColumn("text", personal_data.mask_personal_data("text"))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Lay the documents out in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", keep_good),
    ("toxicity", keep_civil),
    ("near-duplicates", keep_distinct),
    ("personal data", mask_private),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``source_dir``; the result is the packing."""
    folder = new_run_dir(spark, "corpus_pipeline")
    docs = read_table(spark, source_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        written = f"{folder}/stage-{number}"
        stage(spark, docs, source_dir).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
