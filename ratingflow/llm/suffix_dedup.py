"""Exact substring deduplication: remove repeats of fixed-length byte windows using a sparse suffix array.

1. `anchors` selects the candidate suffixes. Each is truncated to the bytes its windows cover, and
   includes its left context: the bytes those windows cover before the anchor.
2. `string_sort` sorts them across the cluster. Tasks shuffle front-coded runs and merge them with loser
   trees, producing the suffix array and its longest common prefix (LCP) lengths for each range partition.
3. Two windows are equal if their suffixes lie in the same LCP interval and their left contexts match.

A skewed seed can be too frequent for one task, e.g. a line that appears in a third of all pages. Its suffixes
are then scanned in chunks, and the unresolved ones are sorted again with one suffix per window. In that pass
matching suffixes are identical, so each run holds only one of them. The result is exact in both cases.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import batched, islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.llm.anchors import (
    AnchorSegmenter,
    split_into_passages,
    filter_by_repeated_seeds,
)
from ratingflow.llm.corpus import (
    split_batches,
    flatten_bytes,
    map_and_release,
    partition_count,
    checkpoint_with_metrics,
    get_document_texts,
    with_merged_spans,
)
from ratingflow.llm.string_sort import (
    MAX_KEY_BYTES,
    Record,
    SortedRecord,
    merge_runs,
    build_sorted_runs,
)
from ratingflow.session import materialize

MIN_WINDOW = 16
_SUFFIXES_PER_TASK = 120_000
_SAMPLES_PER_RANGE = 64
# A segment's location: (doc_id, start). Big-endian with an unsigned id, so byte order matches corpus order.
_PLACE, _ID_SHIFT = struct.Struct(">QI"), 1 << 63
_SPAN_STRUCT = struct.Struct(f">{_PLACE.size}sI")
# A document span: a confirmed duplicate if content is None, otherwise an unresolved passage.
_SpanMatch = tuple[int, int, int, bytes | None]
_SPAN_MATCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int32(),
        "end": pa.int32(),
        "content": pa.binary(),
    }
)


def find_repeated_spans(
    docs: DataFrame, window: int = 100, max_group: int = 4096
) -> DataFrame:
    """Return ``doc_id`` and ``spans``, the (start, end) UTF-8 byte ranges covered by windows that occurred earlier.

    Earlier means in a document with a smaller id, or at a lower offset in the same one. Windows may overlap but
    never cross documents. Documents without a span are omitted, including null, empty and short texts.
    Long texts are not truncated. Rows with a null doc_id are dropped, duplicate doc_ids count once, and other
    columns are ignored. ``max_group`` limits the suffixes buffered at once and does not affect the result.
    """
    if not MIN_WINDOW <= window <= MAX_KEY_BYTES:
        raise ValueError(f"window must be from {MIN_WINDOW} to {MAX_KEY_BYTES} bytes")
    window_count_sql = f"coalesce(sum(length(content) - {window - 1}), 0)"
    passages = split_into_passages(get_document_texts(docs), window)
    duplicates = None
    n_windows = passages.selectExpr(window_count_sql).first()[0]
    for anchoring, limit in (AnchorSegmenter(window, window // 2), max_group), (
        AnchorSegmenter(window, window),
        None,
    ):
        candidates, metrics = checkpoint_with_metrics(
            filter_by_repeated_seeds(passages, anchoring, n_windows),
            n_windows=window_count_sql,
        )
        matches, metrics = checkpoint_with_metrics(
            _sort_and_scan(candidates, anchoring, metrics["n_windows"], limit),
            n_windows=window_count_sql,
        )
        confirmed = matches.filter("content IS NULL")
        duplicates = confirmed if duplicates is None else duplicates.union(confirmed)
        passages = matches.filter("content IS NOT NULL").drop("end")
        n_windows = metrics["n_windows"]
        if not n_windows:
            break
    return with_merged_spans(
        duplicates.groupBy("doc_id").agg(
            F.collect_list(F.struct("start", "end")).alias("spans")
        )
    )


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Add ``spans``, ``kept_bytes`` and ``kept_text`` to every row, replacing any columns with those names.

    ``kept_bytes`` holds the bytes outside the spans. ``kept_text`` also drops characters split by a span boundary,
    so it is valid UTF-8. For a null text, ``kept_bytes`` is empty and ``kept_text`` is null.
    """
    joined = docs.drop("spans").join(spans.hint("shuffle_hash"), "doc_id", "left")
    input_columns = {
        "spans": F.expr("coalesce(spans, array())"),
        "kept_bytes": F.expr("binary(coalesce(text, ''))"),
    }

    def concat_gaps_sql(start: str, end: str) -> str:
        return f"""array_join(zip_with(
            concat(array(0), spans.end), concat(spans.start, array(length(kept_bytes))),
            (low, high) -> string(substring(kept_bytes, {start} + 1, {end} - {start}))), '')"""

    def align_to_char_sql(offset: str, step: int) -> str:
        boundary_clause = "WHEN substring(kept_bytes, {0} + 1, 1) NOT BETWEEN X'80' AND X'BF' THEN {0}"
        return f"CASE {' '.join(boundary_clause.format(f'{offset} + {step * n}') for n in range(4))} ELSE {offset} END"

    text_sql = f"if(size(spans) = 0, text, {concat_gaps_sql(align_to_char_sql('low', 1), align_to_char_sql('high', -1))})"
    output_columns = {
        "kept_text": F.expr(text_sql),
        "kept_bytes": F.expr(f"binary({concat_gaps_sql('low', 'high')})"),
    }
    return joined.withColumns(input_columns).withColumns(output_columns)


def _sort_and_scan(
    passages: DataFrame,
    anchoring: AnchorSegmenter,
    n_windows: int,
    max_group: int | None,
) -> DataFrame:
    splitters = _choose_splitters(passages, anchoring, n_windows)
    broadcast_splitters = passages.sparkSession.sparkContext.broadcast(splitters)
    build_runs = partial(
        _build_runs, anchoring=anchoring, splitters=broadcast_splitters
    )
    runs = map_and_release(
        passages, build_runs, "target int, run binary, copies binary"
    )
    scan = partial(
        _merge_and_scan,
        anchoring=anchoring,
        splitters=broadcast_splitters,
        max_group=max_group,
    )
    shuffled_runs = runs.repartitionById(len(splitters) + 1, "target")
    return map_and_release(
        shuffled_runs, scan, "doc_id long, start int, end int, content binary"
    )


def _iter_suffixes(
    batches: Iterable[pa.RecordBatch], anchoring: AnchorSegmenter, fraction: float = 1.0
) -> Iterator[tuple[bytes, bytes, bytes]]:
    """Yield (suffix, left context, location) for each segment, optionally sampling a random ``fraction``."""
    rng = np.random.default_rng(0)
    for batch in split_batches(batches, "content"):
        data, offsets = flatten_bytes(batch["content"])
        row, first_window, n_windows, anchor, _ = anchoring.segments(data, offsets)
        starts = batch["start"].to_numpy()[row] + first_window - offsets[row]
        segments = np.stack(
            [
                first_window,
                anchor,
                first_window + n_windows + anchoring.window - 1,
                batch["doc_id"].to_numpy()[row],
                starts,
            ]
        )
        for context_start, suffix_start, suffix_end, doc_id, start in zip(
            *segments[:, rng.random(len(row)) < fraction].tolist()
        ):
            yield data[suffix_start:suffix_end], data[
                context_start:suffix_start
            ], _PLACE.pack(doc_id + _ID_SHIFT, start)


def _choose_splitters(
    passages: DataFrame, anchoring: AnchorSegmenter, n_windows: int
) -> list[Record]:
    """Estimate balanced range partition bounds from a sample. A seed is split only if it fills a whole partition."""
    n_suffixes = max(1, anchoring.expected_segments(n_windows))
    n_partitions = partition_count(
        passages.sparkSession, n_suffixes, _SUFFIXES_PER_TASK
    )

    def sample_suffixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(
            _iter_suffixes(
                batches, anchoring, _SAMPLES_PER_RANGE * n_partitions / n_suffixes
            ),
            10_000,
        ):
            suffixes, contexts, _ = zip(*chunk)
            yield pa.record_batch({"suffix": list(suffixes), "lead": list(contexts)})

    sample = materialize(
        map_and_release(
            passages, sample_suffixes, "suffix binary, lead binary"
        ).distinct()
    )
    by_partition = sample.repartitionByRange(n_partitions, "suffix", "lead").groupBy(
        F.spark_partition_id()
    )
    splitters: set[Record] = set()
    for suffix, context in sorted(
        lower_bound
        for _, lower_bound in by_partition.agg(
            F.min(F.struct("suffix", "lead"))
        ).collect()
    )[1:]:
        seed_boundary = bytes(suffix[: anchoring.seed]), b""
        splitters.add(
            (bytes(suffix), bytes(context))
            if seed_boundary in splitters
            else seed_boundary
        )
    return sorted(splitters)


def _build_runs(
    batches: Iterable[pa.RecordBatch], anchoring: AnchorSegmenter, splitters: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Sort bounded blocks of suffixes into runs, keeping only the earliest of any identical segments in a block.

    Later occurrences are confirmed duplicates. They are emitted as ``copies``, spread evenly across partitions.
    """
    suffixes = _iter_suffixes(batches, anchoring)
    while True:
        earliest, duplicates = {}, []
        for suffix, context, location in islice(suffixes, _SUFFIXES_PER_TASK):
            if (
                existing := earliest.setdefault((suffix, context), location)
            ) is not location:
                earliest[suffix, context] = min(location, existing)
                duplicates.append(
                    _SPAN_STRUCT.pack(
                        max(location, existing), len(context) + len(suffix)
                    )
                )
        if not earliest:
            return
        unique_segments = (earliest.popitem() for _ in range(len(earliest)))
        records = (
            (suffix, context + location)
            for (suffix, context), location in unique_segments
        )
        partition_ids, runs = zip(*build_sorted_runs(records, splitters.value))
        duplicates_per_run = [
            b"".join(duplicates[i :: len(runs)]) for i in range(len(runs))
        ]
        yield pa.record_batch(
            {
                "target": pa.array(partition_ids, pa.int32()),
                "run": list(runs),
                "copies": duplicates_per_run,
            }
        )


def _merge_and_scan(
    batches: Iterable[pa.RecordBatch],
    anchoring: AnchorSegmenter,
    splitters: Broadcast,
    max_group: int | None,
) -> Iterator[pa.RecordBatch]:
    split_seeds = {
        key[: anchoring.seed]
        for key, context in splitters.value
        if context or len(key) > anchoring.seed
    }

    def iter_matches() -> Iterator[_SpanMatch]:
        runs = []
        for batch in batches:
            runs += batch["run"].to_pylist()
            for location, length in _SPAN_STRUCT.iter_unpack(
                flatten_bytes(batch["copies"])[0]
            ):
                yield _make_span_match(location, 0, length)
        for group, is_complete in _group_by_seed(
            merge_runs(runs), anchoring.seed, max_group
        ):
            is_complete = (
                is_complete and group[0][1][: anchoring.seed] not in split_seeds
            )
            if len(group) > 1 or not is_complete:
                yield from _find_repeated_windows(group, anchoring.window, is_complete)

    for chunk in batched(iter_matches(), 10_000):
        yield pa.record_batch(list(map(list, zip(*chunk))), schema=_SPAN_MATCH_SCHEMA)


def _group_by_seed(
    suffixes: Iterable[SortedRecord], seed_length: int, limit: int | None
) -> Iterator[tuple[list[SortedRecord], bool]]:
    """Yield each seed's suffixes in chunks of at most ``limit``, with a flag for whether the chunk has all of them."""
    group, is_complete = [], True
    for suffix in suffixes:
        is_new_seed = suffix[0] < seed_length
        if group and (is_new_seed or len(group) == limit):
            yield group, is_complete and is_new_seed
            group, is_complete = [], is_new_seed
        group.append(suffix)
    if group:
        yield group, is_complete


def _find_repeated_windows(
    group: Sequence[SortedRecord], window: int, is_complete: bool
) -> Iterator[_SpanMatch]:
    """Find the repeated windows among sorted suffixes of one seed, without comparing the suffixes again.

    ``interval_ids[n]`` identifies the suffix array interval that shares a suffix's first n bytes.
    """
    interval_ids, earliest = [0] * (window + 1), {}
    for rank, (lcp, suffix, payload) in enumerate(group):
        interval_ids = interval_ids[: lcp + 1] + [rank] * (len(suffix) - lcp)
        context = payload[: -_PLACE.size]
        segment = (payload[-_PLACE.size :], context, suffix, interval_ids)
        dedup_key = (interval_ids[-1], context)
        if (existing := earliest.setdefault(dedup_key, segment)) is not segment:
            earliest[dedup_key] = min(segment, existing)
            yield _make_span_match(
                max(segment[0], existing[0]), 0, len(context) + len(suffix)
            )
    if not is_complete:
        for location, context, suffix, _ in earliest.values():
            yield _make_span_match(
                location, 0, len(context) + len(suffix), context + suffix
            )
    elif len(earliest) > 1:
        seen = set()
        for location, context, _, interval_ids in sorted(earliest.values()):
            window_keys = [
                (interval_id, context[offset:])
                for offset, interval_id in enumerate(
                    interval_ids[window - len(context) :]
                )
            ]
            if not seen.isdisjoint(window_keys):
                # All windows of a segment overlap, so the first and last repeats define a single span.
                repeat_offsets = [
                    offset for offset, key in enumerate(window_keys) if key in seen
                ]
                yield _make_span_match(
                    location, repeat_offsets[0], repeat_offsets[-1] + window
                )
            seen.update(window_keys)


def _make_span_match(
    location: bytes, start_offset: int, end_offset: int, content: bytes | None = None
) -> _SpanMatch:
    shifted_id, start = _PLACE.unpack(location)
    return shifted_id - _ID_SHIFT, start + start_offset, start + end_offset, content
