"""Detect benchmark contamination in training text by winnowing (Schleimer, Wilkerson and Aiken 2003), in pure SQL.

Hash every k-gram of words, and select the minimum of every w consecutive hashes as a fingerprint. Texts that
share k + w - 1 consecutive words select the same fingerprint there. After a join on fingerprint, each match
is extended word by word in both directions, so no shared window is missed and hash collisions are rejected.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.llm.corpus import (
    total_span_length,
    get_document_texts,
    with_merged_spans,
)
from ratingflow.operators.lookup import LookupTable

# Words consist of ASCII letters, digits and any non-ASCII characters.
_SEPARATORS = "".join(char for char in map(chr, range(128)) if not char.isalnum())


def find_contamination(
    docs: DataFrame, items: DataFrame, window: int = 10, ngram_size: int = 6
) -> DataFrame:
    """Find the spans in ``docs`` that share ``window`` consecutive words with any of ``items`` (item_id, text).

    Items shorter than the window must match in full. Returns one row per document: ``doc_id``, ``n_words``,
    the matched word ``spans`` (start, end), their total length ``n_hit``, and the sorted matching ``item_ids``.

    Null and empty texts have no words and never match, and long texts are not truncated. Documents are
    deduplicated by id, and those with a null id are dropped. An item with a null id can match but is not
    listed, and items that share an id are listed once. Other columns are ignored.
    """
    if not 1 <= ngram_size <= window:
        raise ValueError("gram_words must be from 1 to window")
    context_size = window - ngram_size
    benchmark = _with_words(items, "item_id").filter("size(words) > 0")
    benchmark = benchmark.withColumn("k", F.expr(f"least(size(words), {ngram_size})"))
    benchmark = benchmark.withColumn(
        "w", F.expr(f"least(size(words), {window}) - k + 1")
    )
    benchmark_fingerprints = (
        _winnow(benchmark, context_size)
        .filter("is_kept")
        .selectExpr("fingerprint", "context AS test", "w", "item_id")
    )
    benchmark_lookup = LookupTable.of(benchmark_fingerprints.distinct(), "fingerprint")
    fingerprint_lookup = LookupTable.of(
        benchmark_lookup.rows.selectExpr("fingerprint", "true AS is_known").distinct(),
        "fingerprint",
    )

    # Run one pass per k-gram length. The smallest w selects every fingerprint that a larger one would.
    winnow_params = benchmark.groupBy("k").agg(F.min("w")).collect() or [
        (ngram_size, context_size + 1)
    ]
    params_sql = ", ".join(f"struct({k} AS k, {w} AS w)" for k, w in winnow_params)
    doc_fingerprints = _winnow(
        _with_words(get_document_texts(docs), "doc_id").selectExpr(
            "*", f"inline(array({params_sql}))"
        ),
        context_size,
    )
    # Always keep each document's first row to avoid a second scan for its word count.
    doc_fingerprints = doc_fingerprints.filter("is_kept OR place = 0").selectExpr(
        "doc_id", "size(words) AS n_words", "place", "fingerprint", "context"
    )
    candidates = _join_benchmark_fingerprints(
        _join_benchmark_fingerprints(doc_fingerprints, fingerprint_lookup).filter(
            "is_known OR place = 0"
        ),
        benchmark_lookup,
    )

    extended = candidates.withColumns(
        {
            side: F.expr(_matching_word_count_sql(side, context_size))
            for side in ("before", "after")
        }
    )
    is_match = F.expr("context.gram = test.gram AND before + after + 1 >= w")
    span = F.expr(
        "named_struct('start', place - before, 'end', place + size(test.gram) + after)"
    )
    doc_matches = extended.groupBy("doc_id").agg(
        F.max("n_words").cast("long").alias("n_words"),
        F.collect_set(F.when(is_match, span)).alias("spans"),
        F.sort_array(F.collect_set(F.when(is_match, F.col("item_id")))).alias(
            "item_ids"
        ),
    )
    return with_merged_spans(doc_matches).withColumn(
        "n_hit", total_span_length("spans")
    )


def _with_words(df: DataFrame, key: str) -> DataFrame:
    """Split text into words. One translate call lowercases only A-Z and replaces separators, much faster than a regex."""
    text = F.coalesce("text", F.lit(""))
    spaces = " " * len(_SEPARATORS)
    normalised = F.translate(
        text, ascii_uppercase + _SEPARATORS, ascii_lowercase + spaces
    )
    return df.select(key, F.array_remove(F.split(normalised, " "), "").alias("words"))


def _winnow(df: DataFrame, context_size: int) -> DataFrame:
    """Return each k-gram's hash, ``context`` and ``is_kept`` flag. A text with no k-grams yields a single row.

    A hash is the rightmost minimum of some window of w if it wins against at least w - 1 contiguous neighbours.
    """
    hashes_expr = "transform(sequence(1, size(words) - k + 1), i -> xxhash64(concat_ws(' ', slice(words, i, k))))"
    hashed = df.withColumn(
        "hashes", F.expr(f"if(size(words) >= k, {hashes_expr}, NULL)")
    )
    ngrams = hashed.selectExpr("*", "posexplode_outer(hashes) AS (place, fingerprint)")
    left_run_length = _count_leading_true_sql(
        [
            f"get(hashes, place - {offset}) >= fingerprint"
            for offset in range(1, context_size + 1)
        ]
    )
    right_run_length = _count_leading_true_sql(
        [
            f"get(hashes, place + {offset}) > fingerprint"
            for offset in range(1, context_size + 1)
        ]
    )
    context_expr = f"""named_struct(
        'before', reverse(slice(words, greatest(place - {context_size}, 0) + 1, least(place, {context_size}))),
        'gram', slice(words, place + 1, k),
        'after', slice(words, place + k + 1, {context_size}))"""
    positioned = ngrams.withColumn("place", F.expr("coalesce(place, 0)"))
    return positioned.selectExpr(
        "*",
        f"{left_run_length} + {right_run_length} + 1 >= w AS is_kept",
        f"{context_expr} AS context",
    )


def _matching_word_count_sql(side: str, context_size: int) -> str:
    return _count_leading_true_sql(
        [
            f"get(context.{side}, {offset}) = get(test.{side}, {offset})"
            for offset in range(context_size)
        ]
    )


def _count_leading_true_sql(conditions: list[str]) -> str:
    """Build SQL that counts the true ``conditions`` before the first false or null one."""
    return (
        f"if({conditions[0]}, 1 + {_count_leading_true_sql(conditions[1:])}, 0)"
        if conditions
        else "0"
    )


def _join_benchmark_fingerprints(
    fingerprints: DataFrame, lookup: LookupTable
) -> DataFrame:
    """Use a broadcast join if the benchmark is small enough, otherwise a sort-merge join with Spark's skew handling."""
    return fingerprints.join(
        lookup.rows.hint("broadcast" if lookup.fits_broadcast else "merge"),
        "fingerprint",
        "left",
    )
