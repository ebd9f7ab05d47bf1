"""Corpus jobs over a folder of tables: each function takes ``(spark, source_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm import bpe, divergence, packing, personal_data, quality, secrets, sharding, simhash, toxicity, urls, vector_codes, warc
from churnlens.llm.frames import read_table
from churnlens.session import new_run_dir

# Hosts and paths with a fixed verdict; the longest that fits a URL decides.
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}

HELD_OUT = "crc32(cast(doc_id AS string)) % 3 = 1"


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's text statistics, outlier distance and quality verdict."""
    return quality.quality_rules(read_table(spark, source_dir, "documents")).drop("text_hash")


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group, named by its smallest id."""
    found = simhash.near_duplicates(read_table(spark, source_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's toxicity; a third of the ids stays out of training, to measure it."""
    docs = read_table(spark, source_dir, "documents")
    model = toxicity.fit_toxicity(docs.where(f"NOT {HELD_OUT}"), read_table(spark, source_dir, "labels"))
    scored = docs.select("doc_id", F.expr(HELD_OUT).alias("held_out"), toxicity.toxicity_score(model)(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every piece of every document goes in training sequences of mixed length."""
    return packing.pack_documents(read_table(spark, source_dir, "documents"))


def _span_list(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of pattern spans, and all spans."""
    found = read_table(spark, source_dir, "documents").select("doc_id", personal_data.personal_data("text").alias("found"))
    of_kind = lambda kind: F.size(F.filter("found.base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *[of_kind(kind) for kind in personal_data.KINDS],
        F.sha2(_span_list(F.col("found.base")), 256).alias("base_sha256"),
        _span_list(F.col("found.spans")).alias("spans"),
    )


def secret_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in every document: counts and a digest of pattern spans, and all spans."""
    docs = read_table(spark, source_dir, "documents")
    ratios = secrets.fit_character_models(secrets.labelled_samples(docs))
    found = docs.select("doc_id", secrets.secret_spans(ratios).alias("found"))
    of_kind = lambda kind: F.size(F.filter("found.base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *[of_kind(kind) for kind in ("assign", "access", "hex")],
        F.sha2(_span_list(F.col("found.base")), 256).alias("base_sha256"),
        _span_list(F.col("found.spans")).alias("spans"),
    )


def source_divergence(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each source's vocabulary is from the others of its language, and by which terms."""
    return divergence.source_divergence(read_table(spark, source_dir, "documents"))


def vector_codes_of_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding's four-byte code and what is lost by it."""
    return vector_codes.compress_vectors(read_table(spark, source_dir, "embeddings"))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's place in 24 shards of near-equal bytes that keep equal texts together."""
    placed = sharding.shard_documents(read_table(spark, source_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def page_archives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages as compressed WARC files and report every record as read back."""
    folder = new_run_dir(spark, "page_archives")
    warc.write_archives(read_table(spark, source_dir, "pages"), folder)
    number = lambda column: F.regexp_extract(column, "^urn:page:(-?[0-9]+)$", 1).try_cast("long")
    return warc.read_archives(spark, folder).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"), "problem")


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page's host, path and verdict, by rule or else by the terms in its URL."""
    pages = read_table(spark, source_dir, "pages")
    host, path = urls.url_parts(F.col("url"))
    split = pages.select("page_id", host.alias("host"), path.alias("path"), urls.term_hits()(F.col("url")).alias("terms"))
    ruled = split.withColumn("rule", urls.matching_rule(F.col("host"), F.col("path"), list(URL_RULES)))
    by_rule = F.element_at(F.create_map(*[F.lit(x) for pair in URL_RULES.items() for x in pair]), F.col("rule"))
    by_terms = F.when(urls.is_unwanted(F.col("terms")), "block").otherwise("allow")
    return ruled.select("page_id", "host", "path", "rule", F.coalesce(by_rule, by_terms).alias("verdict"),
                        F.col("terms.strict").alias("strict_terms"), F.col("terms.soft").alias("soft_terms"), F.col("terms.weight").alias("term_weight"))


def token_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's token count and digests of its token ids and of the text decoded from them."""
    digests = bpe.round_trip(bpe.tokenizer_path("word_bpe_49k.json"))
    found = read_table(spark, source_dir, "documents").select("doc_id", digests(F.col("text")).alias("found"))
    return found.select("doc_id", "found.*")
