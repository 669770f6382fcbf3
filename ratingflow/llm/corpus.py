"""Shared helpers for corpus operators: deduplication, checkpointing, spans, and text as NumPy byte arrays."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.operators.lookup import LookupTable
from ratingflow.session import (
    map_batches,
    materialize_with_aggregates,
    settings_applied,
)
from ratingflow.sources.tables import repartition_small_scan, estimate_partition_count
from ratingflow.sources.versions import VersionedTable

SPACE = ord(" ")
# Bytes of text a task converts at a time, sized so that the resulting arrays fit in the CPU cache.
CHUNK_BYTES = 1 << 17
# Limit the Arrow batch size: each batch sent to a Python worker is held twice in off-heap memory.
SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": 4 << 20}

_CHECKPOINT_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True,
    **SMALL_BATCHES,
}
_WORD_BYTE_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else SPACE for byte in range(256)
)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def read_corpus(
    spark: SparkSession, data_dir: str, name: str, key: str | None = None
) -> DataFrame:
    """Read all columns of a table. If ``key`` is given, a single small file is repartitioned across all cores."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    return repartition_small_scan(df, key) if key else df


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Return one row per ``key``, keeping the greatest in struct order. Rows with a null key are dropped.

    Duplicate detection reads only the key column. If few keys are duplicated, only their rows are shuffled.
    """

    def select_max_per_key(subset: DataFrame) -> DataFrame:
        return (
            subset.groupBy(key)
            .agg(F.max(F.struct(*df.columns)).alias("row"))
            .select("row.*")
        )

    df = df.filter(F.col(key).isNotNull())
    duplicate_keys = df.groupBy(key).count().filter("count > 1").select(key)
    if duplicate_keys.isEmpty():
        return df
    duplicate_lookup = LookupTable.of(duplicate_keys, key)
    if not duplicate_lookup.fits_broadcast:
        return select_max_per_key(df)
    return select_max_per_key(duplicate_lookup.join(df, "left_semi")).unionByName(
        duplicate_lookup.join(df, "left_anti")
    )


def get_document_texts(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text``, deduplicated by ``doc_id``, with null text replaced by an empty string."""
    return deduplicate_by_key(
        docs.selectExpr("bigint(doc_id) AS doc_id", "coalesce(text, '') AS text"),
        "doc_id",
    )


def checkpoint_with_metrics(df: DataFrame, **aggregates: str) -> tuple[DataFrame, dict]:
    """Checkpoint ``df`` to shared storage, compute its metrics, and clean up the upstream shuffle files.

    `SMALL_BATCHES` applies to Python workers during the write.
    """
    with settings_applied(df.sparkSession, _CHECKPOINT_CONF):
        return materialize_with_aggregates(
            df, columnar=True, n_rows="count(*)", **aggregates
        )


def materialize_if_missing(
    table: VersionedTable, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Checkpoint to a table that persists across applications, skipping ``build_df`` if it is already complete."""
    existing = table.read_latest()
    if existing is not None:
        return existing
    df = build_df()
    with settings_applied(table.spark, _CHECKPOINT_CONF):
        return table.write(df)


def map_and_release(df: DataFrame, function: Callable, schema: str) -> DataFrame:
    """Run `map_batches` for memory-intensive tasks, then release freed memory to the operating system.

    Spark reuses Python workers, and the Arrow and NumPy allocators each retain their peak allocation.
    Over a chain of operators, a worker would otherwise grow to the sum of those peaks.
    """
    return map_batches(df, partial(_run_and_release_memory, function), schema)


def _run_and_release_memory(
    function: Callable, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    yield from function(batches)
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def partition_count(
    spark: SparkSession, total_work: int = 0, work_per_task: int = 1
) -> int:
    """Return the session's shuffle partition count, increased if a task would exceed ``work_per_task``."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        estimate_partition_count(spark, total_work, work_per_task),
    )


def with_merged_spans(df: DataFrame) -> DataFrame:
    """Sort each row's half-open ``spans`` (start, end) and merge overlapping or adjacent ones.

    With starts and ends sorted independently, a gap occurs wherever a start exceeds the previous end.
    """
    bounds = {
        "_starts": F.expr("sort_array(spans.start)"),
        "_ends": F.expr("sort_array(spans.end)"),
    }
    merge_expr = """zip_with(
        filter(_starts, (start, i) -> i = 0 OR start > _ends[i - 1]),
        filter(_ends, (end, i) -> i = size(_ends) - 1 OR _starts[i + 1] > end),
        (start, end) -> named_struct('start', start, 'end', end))"""
    return df.withColumns(bounds).withColumn("spans", F.expr(merge_expr)).drop(*bounds)


def total_span_length(spans_col: str) -> Column:
    return F.expr(
        f"aggregate({spans_col}, 0L, (total, span) -> total + span.end - span.start)"
    )


def weighted_slices(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices with total weight up to ``max_weight``. An oversized element gets its own slice."""
    cumulative_weights, start = np.cumsum(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_weights,
                    cumulative_weights[start] - weights[start] + max_weight,
                    "right",
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that the non-null text ``column`` holds at most ``max_bytes``, or one oversized value."""
    for batch in batches:
        for row_slice in weighted_slices(
            pc.binary_length(batch[column]).to_numpy(), max_bytes
        ):
            yield batch[row_slice]


def flatten_bytes(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of non-null string or binary values, and their offsets."""
    _, offset_buffer, data = (values := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
        offsets - offsets[0],
    )


def pad_text(text: str | Column) -> Column:
    """Prepare text for `flatten_normalised_bytes`: valid UTF-8, padded with spaces so that words cannot span rows."""
    return F.concat(
        F.lit(" "), F.make_valid_utf8(F.coalesce(text, F.lit(""))), F.lit(" ")
    )


def flatten_normalised_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like `flatten_bytes`, but lowercased, with ASCII, Latin-1 and typographic punctuation replaced by spaces."""
    flat, offsets = flatten_bytes(pc.utf8_lower(texts))
    data = np.frombuffer(flat.translate(_WORD_BYTE_TABLE), np.uint8).copy()
    two_byte_starts = np.flatnonzero(data == 0xC2)
    three_byte_starts = np.flatnonzero(data == 0xE2)
    data[two_byte_starts[:, None] + np.arange(2)] = SPACE
    data[
        three_byte_starts[data[three_byte_starts + 1] == 0x80][:, None] + np.arange(3)
    ] = SPACE
    return data, offsets


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded past the end of the data."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=1)


def hash_uint64(values: np.ndarray) -> np.ndarray:
    """Apply a fast bijective hash to 64-bit integers."""
    mixed = values * _GOLDEN_RATIO
    mixed ^= mixed >> np.uint64(29)
    return mixed
