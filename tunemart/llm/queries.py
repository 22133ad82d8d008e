"""Queries that run each corpus operator with its production settings on a directory of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemart.llm.boilerplate import remove_boilerplate
from tunemart.llm.columns import text_or_empty
from tunemart.llm.host_rules import evaluate_document_quality
from tunemart.llm.licenses import scan_licenses
from tunemart.llm.minhash import MinHash
from tunemart.llm.mixing import mix_sources
from tunemart.llm.near_duplicates import cluster_near_duplicates
from tunemart.llm.neighbours import VectorIndex
from tunemart.llm.packing import tokenize_and_chunk, pack_chunks
from tunemart.llm.sharding import assign_shards, record_size
from tunemart.llm.toxicity import train_toxicity_model
from tunemart.llm.warc import WarcArchive
from tunemart.operators.joins import lookup_join
from tunemart.session import materialize, new_work_dir
from tunemart.sources.tables import get_table_path

NUM_SHARDS = 24
TOXICITY_THRESHOLD = 0.7
TOKENIZER_FILE = "word_bpe_49k.json"
QUERY_SAMPLE_INTERVAL = 50
NUM_NEIGHBOURS = 5


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the `documents`, `labels`, `pages` or `embeddings` table."""
    return spark.read.parquet(get_table_path(data_dir, table_name))


def build_token_chunks(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and chunk documents with the production tokenizer, loaded from `$TOKENIZER_DIR` by default."""
    return tokenize_and_chunk(
        docs,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
        by_word=True,
    )


def is_held_out() -> Column:
    """Return whether a document is in the one-third holdout set used to evaluate the toxicity model."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards of nearly equal byte size, and list each document with its size and checksum."""
    manifest = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        record_size().alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )
    assigned = assign_shards(
        manifest, NUM_SHARDS, key=F.col("text_hash"), size=F.col("size")
    )
    return assigned.drop("text_hash").withColumn("grown_shard", F.lit(None).cast("int"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, using a model trained without the held-out labels."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored = train_toxicity_model(docs, labels.filter(~is_held_out())).score(docs)
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule all documents in a mix that weights each source by the square root of its size."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "source")
    return mix_sources(docs).withColumn("kept", F.col("slot").isNotNull())


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every document with the licenses that its text names or quotes."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences, and list each chunk with its sequence, offset and checksum."""
    chunks = build_token_chunks(read_corpus_table(spark, data_dir, "documents"))
    packed = pack_chunks(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    return packed.select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at 80% Jaccard similarity of their four-word shingles, and keep the first of each cluster."""
    return cluster_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), MinHash(shingle_words=4)
    )


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document's text without the lines that appear in five or more sources."""
    cleaned = remove_boilerplate(read_corpus_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "text", F.size("removed_lines").cast("long").alias("n_removed")
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back, and list each page with its resolved payload's size and digest."""
    archive = WarcArchive(spark, new_work_dir(spark, "warc"))
    archive.write(read_corpus_table(spark, data_dir, "pages"))
    records = materialize(
        archive.read()
        .withColumn("payload", F.length("payload").cast("long"))
        .drop("url")
    )
    responses = records.filter("record_type = 'response'").selectExpr(
        "record_id AS response_id",
        "page_id AS response_page",
        "payload AS payload_bytes",
        "payload_digest",
    )
    pages = records.selectExpr(
        "page_id", "record_type", "coalesce(refers_to, record_id) AS response_id"
    )
    return lookup_join(pages, responses.distinct(), "response_id").selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "if(record_type = 'revisit', response_page, null) AS refers_to",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each one whose id is a multiple of 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return VectorIndex(vectors).search(
        vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0), NUM_NEIGHBOURS
    )


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document against the base quality rules and its host's failure rate."""
    return evaluate_document_quality(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "any_failed",
        "host",
        "host_failure_rate",
        "host_rejected",
    )
