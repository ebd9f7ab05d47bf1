"""Extra columns may carry the names that the corpus operators use for their own columns."""

import pytest
from pyspark.sql import functions as F

from churnlens.llm import packing, personal_data, quality, sharding, simhash, toxicity
from tests.llm.rows import corpus, frame

OWN_NAMES = ("_id", "_hash", "_text", "_words", "_lines", "_lang", "_source", "_cell", "_row", "_group", "text_hash", "fp", "root", "first",
             "node", "a", "b", "key", "size", "shard", "slot", "distance", "component_id", "score", "toxic", "words", "start", "piece")


@pytest.fixture(scope="module")
def docs(spark):
    return frame(spark, corpus(60)).withColumns({name: F.lit("x") for name in OWN_NAMES})


def test_filters_keep_all_columns(spark, docs):
    model = toxicity.train([], [])
    for kept in (quality.keep_good_documents(docs), simhash.drop_near_duplicates(docs), toxicity.drop_toxic(docs, model),
                 docs.withColumn("text", personal_data.mask_personal_data("text"))):
        assert kept.columns == docs.columns and kept.count() > 0


def test_tables_about_documents_have_every_row(spark, docs):
    rows = docs.count()
    assert simhash.near_duplicates(docs).count() == sharding.shard_documents(docs).count() == quality.quality_rules(docs).count() == rows
    assert packing.pack_documents(docs).where("piece = 0").count() == rows


def test_toxicity_model_with_extra_label_columns(spark, docs):
    labels = docs.select("doc_id", F.lit(0).alias("toxic"), F.lit("x").alias("text"))
    assert toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, labels)).count() == docs.count()
