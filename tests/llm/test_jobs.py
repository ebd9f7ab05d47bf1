"""Whole corpus jobs over a small folder of tables; all texts, labels and vectors are made up."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from churnlens.llm import jobs
from tests.llm.rows import corpus, prose

COLUMNS = {
    jobs.quality_verdicts: "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept",
    jobs.near_duplicate_groups: "doc_id fingerprint component_id", jobs.toxicity_scores: "doc_id held_out score predicted",
    jobs.document_shards: "doc_id size text_crc32 law shard slot grown_shard", jobs.secret_scan: "doc_id n_assign n_access n_hex base_sha256 spans",
    jobs.personal_data_spans: "doc_id n_email n_ip n_card n_phone base_sha256 spans", jobs.token_digests: "doc_id n_tokens ids_sha256 decoded_sha256",
    jobs.page_archives: "page_id payload_bytes payload_digest record_type refers_to", jobs.url_verdicts: "page_id host path rule verdict",
    jobs.vector_codes_of_embeddings: "vec_id code error label_error codebooks_sha256",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path, rng = str(tmp_path_factory.mktemp("corpus")), random.Random(5)
    rows = [(i, *r[1:5]) for i, r in enumerate(corpus(160))]
    rows += [(1_000 + i, prose(rng, 60) + " you vile rotten fool " * 3 + prose(rng, 40), "en", "web", 1) for i in range(60)]
    rows += [(2_000, prose(rng, 80) + " write to a.b@mail.example.com", "en", "web", 1), (2_001, "# $ % " * 400, "en", "web", 1)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(r[0], 1, int(1_000 <= r[0] < 2_000)) for r in rows], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    pages = [(i, f"http://h{i % 3}.com/{i}", f"<p>{'x' * (i % 4 * 80)}</p>") for i in range(30)] + [(99, None, None)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{path}/pages.parquet")
    vectors = [(i, [rng.gauss(0, 0.2) for _ in range(8)], i % 3) for i in range(300)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int").write.parquet(f"{path}/embeddings.parquet")
    return path


@pytest.mark.parametrize("job", COLUMNS, ids=lambda j: j.__name__)
def test_every_row_has_a_result(spark, folder, job):
    found = job(spark, folder)
    assert set(COLUMNS[job].split()) <= set(found.columns)
    key = found.columns[found.columns.index(COLUMNS[job].split()[0])]
    table = {"doc_id": "documents", "page_id": "pages", "vec_id": "embeddings"}[key]
    given = spark.read.parquet(f"{folder}/{table}.parquet")
    assert sorted(r[0] for r in found.select(key).collect()) == sorted(r[0] for r in given.select(key).collect())


def test_divergence_covers_all_sources(spark, folder):
    pairs = jobs.source_divergence(spark, folder).where("part = 'pair'").groupBy("lang").agg(F.count_distinct("source").alias("n")).collect()
    assert all(r.n > 1 for r in pairs)


def test_pipeline_decisions_take_effect(spark, folder):
    packed = {r.doc_id for r in corpus_pipeline.run(spark, folder).select("doc_id").distinct().collect()}
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    assert packed < set(docs) and 2_001 not in packed  # symbols only
    assert not any(1_000 <= i < 2_000 for i in packed)  # labelled and recognised as toxic
    copies = [i for i, text in docs.items() if text == docs[0]]
    assert len(copies) > 5 and len(packed & set(copies)) == 1
    assert 2_000 in packed and len(packed) > 120
