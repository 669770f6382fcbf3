"""Use minimizers to prune the corpus suffixes that need sorting, without missing any repeated window.

Each sliding window has a seed (its minimizer), the fixed-length substring with the smallest hash, and an
anchor, the seed's start position. Both depend only on the window's bytes, so identical windows have the same
seed at the same offset. Adjacent windows usually share an anchor and form a segment. If a seed is unique in
the corpus, so are all windows in its segment.

Texts are processed as passages (doc_id, start, content), each at least one window long.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.llm.corpus import (
    CHUNK_BYTES,
    split_batches,
    sliding_uint64,
    flatten_bytes,
    map_and_release,
    partition_count,
    hash_uint64,
)

PASSAGE_SCHEMA = "doc_id long, start int, content binary"

_SEEDS_PER_TASK = 1 << 19
_POSITION_MASK = np.uint64((1 << 20) - 1)
_SEED_DTYPE = np.dtype(
    [
        ("hash", "u8"),
        ("doc_id", "i8"),
        ("start", "i4"),
        ("first", "i4"),
        ("count", "u2"),
        ("known", "?"),
    ]
)


class Segments(NamedTuple):
    """Per-segment arrays: passage index, first window offset, window count, anchor offset and seed hash."""

    row: np.ndarray
    first: np.ndarray
    count: np.ndarray
    anchor: np.ndarray
    hash: np.ndarray


@dataclass(frozen=True)
class AnchorSegmenter:
    window: int
    seed: int

    def expected_segments(self, n_windows: int) -> int:
        return 2 * n_windows // (self.window - self.seed + 2)

    def segments(self, data: bytes, offsets: np.ndarray) -> Segments:
        """Compute the segments of the passages concatenated in ``data``, with offsets relative to its start."""
        hashes = hash_uint64(
            _sliding_reduce(
                sliding_uint64(data),
                8,
                self.seed,
                lambda left, right: hash_uint64(left) + right,
            )
        )
        sort_keys = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        minimizers = _sliding_reduce(
            sort_keys, 1, self.window - self.seed + 1, np.minimum
        )[: len(data) - self.window + 1]
        start_limits = offsets[1:] - self.window + 1
        is_boundary = np.concatenate(
            [[True], minimizers[1:] != minimizers[:-1], [True]]
        )
        is_boundary[offsets[:-1]] = is_boundary[start_limits] = True
        boundaries = np.flatnonzero(is_boundary)
        row_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1
        in_bounds = boundaries[:-1] < start_limits[row_indices]
        starts = boundaries[:-1][in_bounds]
        anchors = (minimizers[starts] & _POSITION_MASK).astype(np.int64)
        return Segments(
            row_indices[in_bounds],
            starts,
            np.diff(boundaries)[in_bounds],
            anchors,
            hashes[anchors],
        )


def split_into_passages(texts: DataFrame, window: int) -> DataFrame:
    """Split texts into bounded-size passages with just enough overlap for each window to fit in one."""
    eligible_texts = texts.filter(f"octet_length(text) >= {window}").selectExpr(
        "doc_id", "binary(text) AS content"
    )
    starts = eligible_texts.selectExpr(
        "*", f"explode(sequence(0, length(content) - {window}, {CHUNK_BYTES})) AS start"
    )
    return starts.selectExpr(
        "doc_id",
        "start",
        f"substring(content, start + 1, {CHUNK_BYTES + window - 1}) AS content",
    )


def filter_by_repeated_seeds(
    passages: DataFrame, anchoring: AnchorSegmenter, n_windows: int
) -> DataFrame:
    """Keep the parts of ``passages`` whose seeds occur more than once. Hash collisions only cause false positives."""
    n_buckets = partition_count(
        passages.sparkSession, anchoring.expected_segments(n_windows), _SEEDS_PER_TASK
    )
    buckets = bucket_seeds(passages, anchoring, n_buckets).repartitionById(
        n_buckets, "bucket"
    )
    repeated_seeds = map_and_release(
        buckets, _filter_repeated_seeds, "doc_id long, start int, windows long"
    )
    candidates = repeated_seeds.groupBy("doc_id", "start").agg(
        F.collect_list("windows").alias("windows")
    )
    extract_fn = partial(_extract_passages, window=anchoring.window)
    return map_and_release(
        passages.join(candidates.hint("shuffle_hash"), ["doc_id", "start"]),
        extract_fn,
        PASSAGE_SCHEMA,
    )


def bucket_seeds(
    passages: DataFrame, anchoring: AnchorSegmenter, n_buckets: int
) -> DataFrame:
    """Return each task's packed ``seeds``, grouped by target ``bucket``.

    A seed's bucket depends on the other seeds in its block, so passages are sorted first for determinism:
    a task retried after executor loss must assign each seed to the same bucket as the first attempt.
    """
    partition_fn = partial(_partition_seeds, anchoring=anchoring, n_buckets=n_buckets)
    return map_and_release(
        passages.sortWithinPartitions("doc_id", "start"),
        partition_fn,
        "bucket int, seeds binary",
    )


def _sliding_reduce(
    values: np.ndarray, span: int, target_span: int, combine
) -> np.ndarray:
    """Widen sliding-window aggregates from ``span`` to ``target_span`` positions by repeated doubling."""
    while span < target_span:
        step = min(span, target_span - span)
        values = combine(values[:-step], values[step:])
        span = span + step
    return values


def _iter_seed_blocks(
    batches: Iterable[pa.RecordBatch], anchoring: AnchorSegmenter
) -> Iterator[np.ndarray]:
    block, size = [], 0
    for batch in split_batches(batches, "content"):
        data, offsets = flatten_bytes(batch["content"])
        segments = anchoring.segments(data, offsets)
        seeds = np.zeros(len(segments.row), _SEED_DTYPE)
        seeds["doc_id"], seeds["start"] = (
            batch["doc_id"].to_numpy()[segments.row],
            batch["start"].to_numpy()[segments.row],
        )
        seeds["hash"], seeds["first"], seeds["count"] = (
            segments.hash,
            segments.first - offsets[segments.row],
            segments.count,
        )
        block.append(seeds)
        if (size := size + len(seeds)) >= _SEEDS_PER_TASK:
            yield np.concatenate(block)
            block, size = [], 0
    if block:
        yield np.concatenate(block)


def _partition_seeds(
    batches: Iterable[pa.RecordBatch], anchoring: AnchorSegmenter, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Bucket one occurrence of each seed per block by its hash.

    The rest are known duplicates that need no further check, so they are bucketed by doc_id to avoid skew.
    """
    for seeds in _iter_seed_blocks(batches, anchoring):
        seeds["known"], is_redundant = _duplicate_masks(seeds["hash"])
        bucket_ids = np.where(
            is_redundant,
            seeds["doc_id"] % n_buckets,
            (seeds["hash"] % n_buckets).astype(np.int64),
        )
        order = np.argsort(
            bucket_ids.astype(np.min_scalar_type(n_buckets)), kind="stable"
        )
        unique_buckets, starts = np.unique(bucket_ids[order], return_index=True)
        # Transposing the bytes and preserving document order makes the positions compress well in the shuffle.
        parts = np.split(
            seeds.view(np.uint8).reshape(len(seeds), -1).take(order, axis=0), starts[1:]
        )
        yield pa.record_batch(
            {
                "bucket": unique_buckets.astype(np.int32),
                "seeds": [part.T.tobytes() for part in parts],
            }
        )


def _filter_repeated_seeds(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    packed = (part.as_py() for batch in batches for part in batch["seeds"])
    parts = [
        np.frombuffer(part, np.uint8).reshape(_SEED_DTYPE.itemsize, -1).T.tobytes()
        for part in packed
    ]
    seeds = np.frombuffer(b"".join(parts), _SEED_DTYPE)
    seeds = seeds[seeds["known"] | _duplicate_masks(seeds["hash"])[0]]
    windows = seeds["first"].astype(np.int64) << 16 | seeds["count"]
    yield pa.record_batch(
        {
            "doc_id": seeds["doc_id"].copy(),
            "start": seeds["start"].copy(),
            "windows": windows,
        }
    )


def _duplicate_masks(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: all occurrences of duplicated values, and all but one occurrence of each."""
    order = np.argsort(values)
    equals_previous = np.diff(values[order]) == 0
    is_redundant = np.zeros(len(values), bool)
    is_redundant[order[1:][equals_previous]] = True
    is_repeated = is_redundant.copy()
    is_repeated[order[:-1][equals_previous]] = True
    return is_repeated, is_redundant


def _extract_passages(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Extract one passage for each contiguous range of candidate windows."""
    for batch in split_batches(batches, "content", 1 << 22):
        doc_ids, starts, contents = [], [], []
        for doc_id, start, content, windows in zip(
            *batch.drop_columns("windows").to_pydict().values(), batch["windows"]
        ):
            offsets, counts = np.divmod(np.sort(windows.values.to_numpy()), 1 << 16)
            gaps = np.flatnonzero(offsets[1:] != (offsets + counts)[:-1]).tolist()
            for first, last in zip([0, *(gap + 1 for gap in gaps)], [*gaps, -1]):
                doc_ids.append(doc_id)
                starts.append(start + offsets[first])
                contents.append(
                    content[offsets[first] : offsets[last] + counts[last] + window - 1]
                )
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "start": np.array(starts, np.int32),
                "content": contents,
            }
        )
