"""Verify candidate pairs from hash buckets of any size by splitting each bucket into bounded tiles.

Candidate pairs exist only as index arrays within a task. Each task emits one row per matched member,
so the output for a bucket of n near-duplicates scales with its tile membership rather than its n^2 pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.functions.batches import lengths_to_offsets
from ratingflow.llm.corpus import partition_count, weighted_slices
from ratingflow.session import map_batches, materialize

Pairs = tuple[np.ndarray, np.ndarray]
# Takes a batch of complete tiles and returns a function that filters (probe, build) row indices to true matches.
Verifier = Callable[[pa.RecordBatch], Callable[[np.ndarray, np.ndarray], Pairs]]

_PAIR_BATCH_SIZE = 1 << 15


def assign_tiles(
    entries: DataFrame, tile_rows: int, probe_condition: str = "true"
) -> DataFrame:
    """Assign ``entries`` (bucket, id, is_home) to tiles so each probe/build pair in a bucket occurs in one tile.

    Entries matching ``probe_condition`` form the probe side (``is_visitor``), and home entries form the build
    side (``is_resident``). Each bucket is a grid of tiles with at most about ``tile_rows`` rows per side.
    Most buckets have no candidate pairs and are dropped here.
    """
    bucket_sizes = entries.groupBy("bucket").agg(
        F.expr("count(*) AS n_entries"),
        F.expr(f"ceil(count_if({probe_condition}) / {tile_rows}) AS height"),
        F.expr(f"ceil(count_if(is_home) / {tile_rows}) AS width"),
    )
    grids = bucket_sizes.filter("n_entries > 1 AND height > 0 AND width > 0").drop(
        "n_entries"
    )
    # Materialize the aggregate first: Spark only splits a skewed join when both inputs are plain shuffles.
    positioned = entries.join(materialize(grids), "bucket").selectExpr(
        "*", "pmod(xxhash64(id), height) AS y", "pmod(xxhash64(id), width) AS x"
    )
    row_tiles = "sequence(y * width, y * width + width - 1)"
    column_tiles = "sequence(x, height * width - 1, width)"
    tiles = f"array_union(if({probe_condition}, {row_tiles}, array()), if(is_home, {column_tiles}, array()))"
    side_exprs = (
        f"{probe_condition} AND tile DIV width = y AS is_visitor",
        "is_home AND tile % width = x AS is_resident",
    )
    return positioned.selectExpr("*", f"explode({tiles}) AS tile").selectExpr(
        *entries.columns, "tile", *side_exprs
    )


def link_tiles(tiles: DataFrame, verifier: Verifier) -> DataFrame:
    """Verify each tile's candidate pairs. Each row needs ``copies``, the number of identical items it represents.

    Returns ``id``; ``lowest_id``, an id it is connected to; and ``partners``, the total copies of the items it
    matched. An id may appear in several rows. Together, the rows have the same connectivity as the verified pairs.
    """
    partitioned = tiles.repartition(
        partition_count(tiles.sparkSession), "bucket", "tile"
    )
    link_fn = partial(_link_candidates, verifier=verifier)
    return map_batches(
        partitioned.sortWithinPartitions("bucket", "tile"),
        link_fn,
        "id long, lowest_id long, partners long",
    )


def _link_candidates(
    batches: Iterable[pa.RecordBatch], verifier: Verifier
) -> Iterator[pa.RecordBatch]:
    for batch in _iter_complete_tiles(batches):
        ids, row_to_node = np.unique(batch["id"].to_numpy(), return_inverse=True)
        roots = np.arange(len(ids))
        partner_counts = np.zeros(len(ids), np.int64)
        verify = verifier(batch)
        copies = batch["copies"].to_numpy()
        for candidates in _iter_candidate_pairs(batch):
            probe_idx, build_idx = verify(*candidates)
            np.add.at(partner_counts, row_to_node[probe_idx], copies[build_idx])
            np.add.at(partner_counts, row_to_node[build_idx], copies[probe_idx])
            _union_components(roots, row_to_node[probe_idx], row_to_node[build_idx])
        is_linked = partner_counts > 0
        yield pa.record_batch(
            {
                "id": ids[is_linked],
                "lowest_id": ids[roots[is_linked]],
                "partners": partner_counts[is_linked],
            }
        )


def _tile_indices(batch: pa.RecordBatch) -> np.ndarray:
    return lengths_to_offsets(
        (np.diff(batch["bucket"].to_numpy()) != 0)
        | (np.diff(batch["tile"].to_numpy()) != 0)
    )


def _iter_complete_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_tile_start = int(_tile_indices(combined).argmax())
        if last_tile_start:
            yield combined[:last_tile_start]
        pending = [combined[last_tile_start:]]
    yield from pending


def _iter_candidate_pairs(batch: pa.RecordBatch) -> Iterator[Pairs]:
    tile_ids = _tile_indices(batch)
    probe_idx, build_idx = (
        np.flatnonzero(batch[side].to_numpy(False))
        for side in ("is_visitor", "is_resident")
    )
    build_starts = np.searchsorted(tile_ids[build_idx], tile_ids[probe_idx])
    pair_counts = (
        np.searchsorted(tile_ids[build_idx], tile_ids[probe_idx], "right")
        - build_starts
    )
    for chunk in weighted_slices(pair_counts, _PAIR_BATCH_SIZE):
        offsets = lengths_to_offsets(pair_counts[chunk])
        positions = np.repeat(
            build_starts[chunk] - offsets[:-1], pair_counts[chunk]
        ) + np.arange(offsets[-1])
        yield np.repeat(probe_idx[chunk], pair_counts[chunk]), build_idx[positions]


def _union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Union the endpoints of each edge, updating ``roots`` in place to the smallest node in each component."""
    while (is_disjoint := roots[src] != roots[dst]).any():
        src = roots[src[is_disjoint]]
        dst = roots[dst[is_disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
