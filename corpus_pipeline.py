"""Prepare training tokens: filter toxic text, deduplicate, remove benchmark contamination, then tokenize.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the directory with the labels and benchmark tables.
All but the last return exactly the columns of ``documents``. Every stage drops rows with a null doc_id,
deduplicates by doc_id, processes texts without truncation, and returns an empty result for empty input. Null
texts are treated as empty, and nulls in other columns pass through.

    spark-submit corpus_pipeline.py --data corpus/ --output cleaned/
"""

from __future__ import annotations

import argparse
from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.llm import decontamination, jobs, simhash, suffix_dedup
from ratingflow.llm.corpus import (
    read_corpus,
    checkpoint_with_metrics,
    materialize_if_missing,
    deduplicate_by_key,
)
from ratingflow.session import build_session
from ratingflow.sources.versions import VersionedTable

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier chain trained on the labelled documents in ``sf_dir``."""
    docs = _deduplicate_documents(docs)
    scored = jobs.fit_toxicity(spark, sf_dir).score(docs)
    return _exclude_documents(
        docs, scored.filter(F.col("scores.toxic") >= jobs.TOXICITY_THRESHOLD)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest doc_id in each cluster of exact and near duplicates. Blank texts form one cluster."""
    docs = _deduplicate_documents(docs)
    clusters = simhash.near_duplicates(docs, shingle_words=3, max_distance=3)
    return _exclude_documents(docs, clusters.filter("doc_id != component_id"))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove every 100-byte substring that occurred earlier, and drop documents that become empty as a result."""
    docs = _deduplicate_documents(docs)
    deduplicated = suffix_dedup.remove_spans(
        docs, suffix_dedup.find_repeated_spans(docs, window=100)
    )
    column_updates = {
        "text": F.col("kept_text"),
        "n_chars": F.expr("if(size(spans) = 0, n_chars, length(kept_text))"),
    }
    return (
        deduplicated.filter("size(spans) = 0 OR kept_text != ''")
        .withColumns(column_updates)
        .select(*COLUMNS)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    docs = _deduplicate_documents(docs)
    contamination = decontamination.find_contamination(
        docs, read_corpus(spark, sf_dir, "benchmark"), window=10
    )
    return _exclude_documents(docs, contamination.filter("n_hit > 0"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, token count, and checksums of the ids and the decoded text."""
    return jobs.encode_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeats),
    ("benchmark_decontamination", drop_contaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each as Parquet in the shared directory."""
    docs = read_corpus(spark, sf_dir, "documents", "doc_id")
    for _, stage in STAGES:
        docs, _ = checkpoint_with_metrics(stage(spark, docs, sf_dir))
    return docs


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, output: str
) -> Iterator[tuple[str, DataFrame]]:
    """Like `run`, but save each stage's result to ``<output>/<name>`` and yield (name, result).

    Completed stages are skipped, so an interrupted run resumes from its last checkpoint. Use a new output
    directory when the input has changed.
    """
    docs = read_corpus(spark, sf_dir, "documents", "doc_id")
    for name, stage in STAGES:
        docs = materialize_if_missing(
            VersionedTable(spark, f"{output}/{name}"),
            partial(stage, spark, docs, sf_dir),
        )
        yield name, docs


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data",
        required=True,
        help="the folder with the tables documents, labels and benchmark",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="where each stage's result is kept, and a stopped run goes on",
    )
    args = parser.parse_args(argv)
    for name, docs in run_with_checkpoints(
        spark or build_session(), args.data, args.output
    ):
        print(f"{name}: {docs.count()} documents left")


def _deduplicate_documents(docs: DataFrame) -> DataFrame:
    return deduplicate_by_key(docs.select(*COLUMNS), "doc_id")


def _exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    # Checkpointing gives Spark size statistics, so it only shuffles the texts if the ids are too large to broadcast.
    excluded_ids, _ = checkpoint_with_metrics(excluded_docs.select("doc_id"))
    return docs.join(excluded_ids, "doc_id", "left_anti")


if __name__ == "__main__":
    main()
