"""Jobs that run each corpus operator on a full table in a data directory and return compact, auditable results."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.llm import (
    bpe,
    cross_polytope,
    decontamination,
    language,
    licenses,
    sharding,
    simhash,
    suffix_dedup,
)
from ratingflow.llm.corpus import read_corpus, total_span_length, get_document_texts
from ratingflow.llm.toxicity import ClassifierChain

TOXICITY_THRESHOLD = 0.5


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings with a cosine similarity of at least 0.95, and flag each group's lowest id as ``kept``."""
    groups = cross_polytope.find_near_duplicates(
        read_corpus(spark, data_dir, "embeddings"), threshold=0.95
    )
    return groups.withColumn("kept", F.expr("vec_id = component_id"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and report its token count and checksums of both results."""
    return encode_documents(_read_documents(spark, data_dir)).drop("token_ids")


def encode_documents(docs: DataFrame) -> DataFrame:
    """Return each document's ``token_ids``, token count, and checksums of the ids and the decoded text."""
    decoded = bpe.encode(
        docs, tokenizer_path("word_bpe_49k.json"), drops_spaces=True, and_decode=True
    )
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        _array_sha256(F.col("token_ids").cast("array<string>"), " ").alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a classifier chain trained on the labelled documents, and flag the toxic ones."""
    scored = fit_toxicity(spark, data_dir).score(_read_documents(spark, data_dir))
    return scored.selectExpr(
        "doc_id",
        f"scores.toxic >= {TOXICITY_THRESHOLD} AS toxic",
        "scores.toxic AS toxic_probability",
        "scores.low_quality AS low_quality_probability",
    )


def fit_toxicity(spark: SparkSession, data_dir: str) -> ClassifierChain:
    """Fit a classifier chain on the two label categories: low quality, then toxic."""
    labels = read_corpus(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality = 0 AS low_quality", "toxic"
    )
    return ClassifierChain.fit(
        read_corpus(spark, data_dir, "documents"), labels, ["low_quality", "toxic"]
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of roughly equal byte size, by language, source and length."""
    dimensions = ["lang", "source", F.log1p("n_chars")]
    manifest = sharding.assign_shards(
        read_corpus(spark, data_dir, "documents"), dimensions, n_shards=8
    )
    return manifest.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the licences whose text or notice appears in each document."""
    return licenses.scan_licenses(_read_documents(spark, data_dir))


def repeat_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 100-byte substrings, and report each document's removal counts and output checksum."""
    docs = get_document_texts(_read_documents(spark, data_dir))
    return suffix_dedup.remove_spans(
        docs, suffix_dedup.find_repeated_spans(docs, window=100)
    ).select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        total_span_length("spans").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints over three-word shingles are within a Hamming distance of three."""
    groups = simhash.near_duplicates(
        _read_documents(spark, data_dir), shingle_words=3, max_distance=3
    )
    return groups.withColumn(
        "fingerprint", F.expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that fall within a ten-word overlap with a benchmark item."""
    contamination = decontamination.find_contamination(
        _read_documents(spark, data_dir),
        read_corpus(spark, data_dir, "benchmark"),
        window=10,
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _array_sha256(F.sort_array(F.col("item_ids").cast("array<string>")), ",").alias(
            "items_sha256"
        ),
        F.expr("n_hit > 0 AS contaminated"),
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each page's language from its text, markup and URL, using a text model trained on all documents."""
    model = language.TrigramLanguageModel.fit(_read_documents(spark, data_dir))
    return language.identify_languages(
        read_corpus(spark, data_dir, "pages", "page_id"), model
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, data_dir, "documents", "doc_id")


def _array_sha256(values: Column, separator: str) -> Column:
    return F.sha2(F.concat_ws(separator, values), 256)
