"""Sparse TF-IDF vectors over a vocabulary of any size.

A term's weight is its count times the smoothed IDF, ln((1 + N) / (1 + df)) + 1. Vectors are L2-normalised.
A document is a string of space-separated words.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.functions import batches
from ratingflow.functions.text import MIN_TERM_LENGTH
from ratingflow.operators.lookup import (
    BROADCAST_BYTES_CONF,
    LookupTable,
    row_bytes_sql,
    get_int_conf,
)
from ratingflow.operators.ranking import add_row_numbers
from ratingflow.session import batch_udf, materialize

_OUTPUT_TYPES = {
    "terms": "array<string>",
    "term_idx": "array<int>",
    "term_weights": "array<double>",
    "n_unknown": "bigint",
}
# Terms are bucketed by IDF to rank them by frequency. A fitted IDF stays below 50, so there are at most 800 buckets.
_IDF_BAND, _MAX_BANDS = "floor(idf * 16)", 1_000
# Number of sparse entries to gather matrix rows for at a time, so the working set fits in the CPU cache.
_ENTRIES_PER_SLICE = 4_096
# Vectorising needs many times the memory of the input text, so batches are sliced by text size.
TEXT_BYTES_PER_SLICE = 4 << 20


def count_terms(
    documents: DataFrame, column: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``doc_freq`` and ``total_count`` per group and term. Only partial aggregates are shuffled."""
    tokenized = documents.selectExpr(
        *group_cols, f"sort_array(split({column}, ' ')) AS words"
    )
    # The outer explode keeps Spark from inferring a filter that would clean each text a second time.
    words = tokenized.selectExpr("*", "posexplode_outer(words) AS (place, term)")
    per_term = words.filter(f"length(term) >= {MIN_TERM_LENGTH}").groupBy(
        *group_cols, "term"
    )
    return per_term.agg(
        F.expr("count_if(term IS DISTINCT FROM get(words, place - 1)) AS doc_freq"),
        F.expr("count(*) AS total_count"),
    )


def compute_term_statistics(
    documents: DataFrame, column: str, n_documents: int | None = None
) -> DataFrame:
    """Return the result of `count_terms` with an added ``idf`` column."""
    if n_documents is None:
        n_documents = documents.count()
    return count_terms(documents, column).withColumn(
        "idf", F.expr(f"ln({n_documents + 1}D / (doc_freq + 1)) + 1")
    )


def fit_vocabulary(
    documents: DataFrame,
    column: str,
    max_terms: int | None = None,
    n_documents: int | None = None,
) -> DataFrame:
    """Compute term statistics and assign ``term_idx`` in code-point order.

    If ``max_terms`` is set, only that many of the most frequent terms are kept.
    """
    statistics = compute_term_statistics(documents, column, n_documents)
    if max_terms is not None:
        statistics = statistics.orderBy(F.desc("total_count"), "term").limit(max_terms)
    indexed = add_row_numbers(statistics, ["term"], "term_idx")
    return indexed.selectExpr(
        "term", "int(term_idx) AS term_idx", "doc_freq", "total_count", "idf"
    )


def slice_by_text_size(batch: pa.StructArray) -> list[pa.StructArray]:
    """Split a batch at document boundaries into slices with about `TEXT_BYTES_PER_SLICE` of ``text`` each."""
    offsets = batches.lengths_to_offsets(
        pc.binary_length(batch.field("text")).fill_null(0).to_numpy()
    )[:-1]
    boundaries = np.flatnonzero(np.diff(offsets // TEXT_BYTES_PER_SLICE)) + 1
    return [batch[start:end] for start, end in pairwise([0, *boundaries, len(batch)])]


@dataclass(frozen=True)
class SparseBatch:
    """Task-local TF-IDF vectors for a batch of documents, in sparse coordinate (COO) format.

    ``terms`` holds the vocabulary rows that the batch uses, in code-point order. ``documents``, ``places``
    and ``weights`` are parallel arrays of each entry's document index, index into ``terms`` and weight.
    """

    terms: pa.Table
    documents: np.ndarray
    places: np.ndarray
    weights: np.ndarray
    n_unknown: np.ndarray

    def output(self, name: str) -> pa.Array:
        if name == "n_unknown":
            return pa.array(self.n_unknown, pa.int64())
        lengths = np.bincount(self.documents, minlength=len(self.n_unknown))
        if name == "term_weights":
            return batches.to_list_array(lengths, self.weights)
        column = self.terms["term" if name == "terms" else name]
        return batches.to_list_array(
            lengths, batches.as_contiguous_array(column).take(self.places)
        )

    def times(self, column: str, width: int) -> np.ndarray:
        """Multiply the sparse vectors by the dense matrix stored in ``column``, one row per term."""
        matrix = batches.to_matrix(self.terms[column], width)
        product = np.zeros((len(self.n_unknown), width))
        starts = np.unique(
            np.searchsorted(self.documents, self.documents[::_ENTRIES_PER_SLICE])
        )
        for chunk in map(slice, starts, [*starts[1:], None]):
            doc_idx, offsets = np.unique(self.documents[chunk], return_index=True)
            product[doc_idx] = batches.segment_sum(
                matrix[self.places[chunk]] * self.weights[chunk, None], offsets
            )
        return product


class Vocabulary:
    """Vectorises documents with a (term, idf) table, which may have extra columns such as ``term_idx``.

    The most frequent terms are broadcast, up to the broadcast size limit. Only occurrences of the
    remaining rare terms are exploded and joined, so most words are never shuffled. Words shorter than
    ``min_length`` are ignored.
    """

    def __init__(self, table: DataFrame, min_length: int = MIN_TERM_LENGTH):
        self._terms = LookupTable.of(table, "term")
        self._min_length = min_length

    @classmethod
    def fit(
        cls, documents: DataFrame, column: str, max_terms: int | None = None
    ) -> Vocabulary:
        return cls(
            fit_vocabulary(documents, column, max_terms).select(
                "term", "term_idx", "idf"
            )
        )

    @property
    def rows(self) -> DataFrame:
        return self._terms.rows

    @property
    def size(self) -> int:
        return self._terms.n_rows

    def vectorize(
        self, documents: DataFrame, key: str, column: str, outputs: Sequence[str]
    ) -> DataFrame:
        """Add the columns named in ``outputs`` to every document. ``key`` must be unique per row.

        ``terms``, ``term_idx`` and ``term_weights`` list the in-vocabulary terms in code-point order, and
        ``n_unknown`` counts the occurrences of out-of-vocabulary terms.
        """
        prepared, transform = self.prepare(documents, key, column)

        def to_vectors(batch: pa.Array) -> pa.Array:
            chunks = (
                [sparse.output(name) for name in outputs]
                for sparse in map(transform, slice_by_text_size(batch))
            )
            return pa.concat_arrays(
                [pa.StructArray.from_arrays(chunk, list(outputs)) for chunk in chunks]
            )

        schema = ", ".join(f"{name} {_OUTPUT_TYPES[name]}" for name in outputs)
        vectorized = prepared.withColumn(
            "_vector",
            batch_udf(documents.sparkSession, to_vectors, schema)("text_input"),
        )
        return vectorized.select(*documents.columns, "_vector.*")

    def term_weights(self, documents: DataFrame, key: str, column: str) -> DataFrame:
        """Return one row per document and in-vocabulary term: key, term, ``weight`` and, if available, term_idx."""
        aliases = {"terms": "term", "term_idx": "term_idx", "term_weights": "weight"}
        if "term_idx" not in self.rows.columns:
            del aliases["term_idx"]
        vectors = self.vectorize(
            documents.select(key, column), key, column, list(aliases)
        )
        return vectors.select(
            key, F.inline(F.arrays_zip(*aliases)).alias(*aliases.values())
        )

    def prepare(
        self, documents: DataFrame, key: str, column: str
    ) -> tuple[DataFrame, Callable[..., SparseBatch]]:
        """Return the documents with a ``text_input`` column, and a function that vectorises a batch of it in a task.

        This lets a model consume text without a separate Python stage for vectorisation.
        """
        broadcast_index = self._frequent_index
        min_length = self._min_length
        fields = f"{column} AS text"
        if not self._terms.fits_broadcast:
            words = documents.selectExpr(
                key, f"explode(array_distinct(split({column}, ' '))) AS term"
            )
            rare = words.filter(f"length(term) >= {min_length}").join(
                F.broadcast(self._frequent), "term", "left_anti"
            )
            entries = F.collect_list(F.struct(*self.rows.columns)).alias("rare_terms")
            documents = documents.join(
                self._terms.join(materialize(rare)).groupBy(key).agg(entries),
                key,
                "left",
            )
            fields += ", rare_terms"
        prepared = documents.withColumn("text_input", F.expr(f"struct({fields})")).drop(
            "rare_terms"
        )
        return prepared, lambda batch: broadcast_index.value.weigh(batch, min_length)

    @cached_property
    def _frequent(self) -> DataFrame:
        """The terms in the lowest IDF buckets whose cumulative size is within the broadcast limit."""
        if self._terms.fits_broadcast:
            return self.rows
        sizes = self.rows.groupBy(F.expr(f"{_IDF_BAND} AS band")).agg(
            F.expr(f"sum({row_bytes_sql(self.rows)}) AS size")
        )
        bands = sizes.orderBy("band").take(_MAX_BANDS)
        limit = get_int_conf(self.rows.sparkSession, BROADCAST_BYTES_CONF)
        within_limit = [
            row.band
            for row, total in zip(bands, accumulate(row.size for row in bands))
            if total <= limit
        ]
        return self.rows.filter(
            f"{_IDF_BAND} <= {within_limit[-1]}" if within_limit else "false"
        )

    @cached_property
    def _frequent_index(self) -> Broadcast:
        return self.rows.sparkSession.sparkContext.broadcast(
            _TermIndex(self._frequent.toArrow().combine_chunks())
        )


class _TermIndex:
    """Executor-side lookup for the broadcast part of a vocabulary."""

    def __init__(self, table: pa.Table):
        self._table = table

    def weigh(self, batch: pa.StructArray, min_length: int) -> SparseBatch:
        words = pc.split_pattern(batch.field("text"), " ")
        encoded = words.flatten().dictionary_encode()
        word_doc_idx = pc.list_parent_indices(words).to_numpy()
        distinct_words = encoded.dictionary
        codes = encoded.indices.to_numpy()
        terms = self._rows_for(distinct_words, batch)
        word_term_idx = (
            pc.index_in(distinct_words, terms["term"]).fill_null(-1).to_numpy()[codes]
        )
        is_term = (pc.utf8_length(distinct_words).to_numpy() >= min_length)[codes]
        in_vocab = is_term & (word_term_idx >= 0)
        stride = terms.num_rows + 1

        flat_idx, counts = np.unique(
            word_doc_idx[in_vocab] * stride + word_term_idx[in_vocab],
            return_counts=True,
        )
        doc_idx, local_term_idx = np.divmod(flat_idx, stride)
        raw_weights = counts * terms["idf"].to_numpy()[local_term_idx]
        norms = np.sqrt(np.bincount(doc_idx, raw_weights * raw_weights, len(batch)))
        n_unknown = np.bincount(word_doc_idx[is_term & ~in_vocab], minlength=len(batch))
        return SparseBatch(
            terms, doc_idx, local_term_idx, raw_weights / norms[doc_idx], n_unknown
        )

    def _rows_for(self, words: pa.Array, batch: pa.StructArray) -> pa.Table:
        # Hash only the batch's words: indexing all terms would use several times the table's memory on each worker.
        rows = self._table.filter(pc.is_in(self._table["term"], words))
        if "rare_terms" in batch.type.names:
            entries = batch.field("rare_terms").flatten()
            deduplicated = entries.take(
                pc.index_in(entries.field("term").unique(), entries.field("term"))
            )
            rows = pa.concat_tables(
                [rows, pa.Table.from_struct_array(deduplicated).cast(rows.schema)]
            )
        return rows.sort_by("term")
