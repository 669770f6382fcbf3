"""Near-duplicate vector detection using multiprobe cross-polytope LSH (Andoni et al. 2015).

Each hash rotates a vector with three rounds of random sign flips and fast Hadamard transforms, and returns
the nearest signed axis. A table's key combines several hashes. In each table, a vector is indexed in its
best (home) bucket and also probes the next closest buckets. Every candidate pair is verified, either by
its exact cosine similarity or, within a dense cluster of near-duplicates, by the bound in `cliques`.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.functions.batches import from_matrix, to_matrix, unit_rows
from ratingflow.llm import cliques
from ratingflow.llm.buckets import Pairs, assign_tiles, link_tiles
from ratingflow.llm.components import connected_components
from ratingflow.llm.corpus import partition_count, hash_uint64, deduplicate_by_key
from ratingflow.session import map_batches, materialize, materialize_with_aggregates

# Below this dimension, sign flips and Hadamard transforms produce too few distinct rotations.
_MIN_WIDTH = 64
_AXES_PER_HASH = 3
_TRIAL_PAIRS = 4000
_VALUES_PER_BATCH = 1 << 16
_IS_VALID_EMBEDDING = """
    exists(embedding, x -> x != 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"""


def find_near_duplicates(
    vectors: DataFrame,
    threshold: float = 0.95,
    miss_rate: float = 1e-4,
    tile_rows: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Group ``vectors`` (vec_id, embedding) whose double-precision cosine similarity is at least ``threshold``.

    Returns ``vec_id``, ``n_links`` (the number of directly linked vectors) and ``component_id`` (the smallest
    reachable vec_id). Pairs below the threshold are never linked. The false negative rate is about ``miss_rate``
    at the threshold regardless of input size, lower for more similar pairs, and zero for identical vectors.

    Vectors that are null, empty, all zero or contain a null or non-finite value are never linked. Shorter
    vectors are zero-padded. Rows with a null vec_id are dropped, rows are deduplicated by vec_id,
    and other columns are ignored.
    """
    rows = deduplicate_by_key(
        vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding"), "vec_id"
    )
    valid_rows = rows.filter(_IS_VALID_EMBEDDING)
    distinct_vectors, metrics = materialize_with_aggregates(
        valid_rows.groupBy("embedding").agg(
            F.min("vec_id").alias("id"), F.count("*").alias("copies")
        ),
        n_vectors="count(*)",
        dimensions="coalesce(max(size(embedding)), 1)",
    )
    tables = CrossPolytopeLSH.planned(
        **metrics, threshold=threshold, miss_rate=miss_rate, seed=seed
    )
    links = materialize(
        _find_similar_pairs(distinct_vectors, tables, threshold, tile_rows)
    )
    partner_counts = links.groupBy("id").agg(F.sum("partners").alias("partners"))
    components = distinct_vectors.join(
        connected_components(links, "id", "lowest_id").join(partner_counts, "id"),
        "id",
        "left",
    )
    return rows.join(components, "embedding", "left").selectExpr(
        "vec_id",
        "coalesce(copies - 1, 0) + coalesce(partners, 0) AS n_links",
        "coalesce(component_id, id, vec_id) AS component_id",
    )


@dataclass(frozen=True)
class CrossPolytopeLSH:
    width: int
    n_hashes: int
    n_tables: int = 1
    n_probes: int = 6
    seed: int = 0

    @classmethod
    def planned(
        cls,
        n_vectors: int,
        dimensions: int,
        threshold: float,
        miss_rate: float,
        seed: int,
    ) -> CrossPolytopeLSH:
        """Choose a key length at which unrelated vectors rarely collide, and enough tables to meet ``miss_rate``.

        The per-table collision probability depends only on a pair's angle, so it is estimated from random pairs.
        """
        if not (0 < threshold <= 1 and 0 < miss_rate < 1):
            raise ValueError("threshold and miss_rate must lie between 0 and 1")
        width = max(_MIN_WIDTH, 1 << (dimensions - 1).bit_length())
        single_table = cls(
            width, max(2, math.ceil(math.log(32 * n_vectors + 1, 2 * width))), seed=seed
        )
        left, orthogonal = map(
            unit_rows, np.random.default_rng(seed).normal(size=(2, _TRIAL_PAIRS, width))
        )
        orthogonal = unit_rows(orthogonal - left * np.vecdot(left, orthogonal)[:, None])
        right = threshold * left + math.sqrt(1 - threshold**2) * orthogonal
        left = single_table.probes(left)[:, 0]
        right = single_table.probes(right)[:, 0]
        collision_rate = np.clip(
            (
                _probes_home_bucket(left, right) | _probes_home_bucket(right, left)
            ).mean(),
            1 / _TRIAL_PAIRS,
            0.9,
        )
        return replace(
            single_table,
            n_tables=math.ceil(math.log(miss_rate) / math.log(1 - collision_rate)),
        )

    def probes(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return bucket keys indexed by (vector, table, probe). Probe 0 is the vector's home bucket."""
        columns = np.ascontiguousarray(unit_vectors.T, np.float32)
        return np.stack(
            [
                self._probe_table(columns, table_idx)
                for table_idx in range(self.n_tables)
            ],
            axis=1,
        ).view(np.int64)

    def _probe_table(self, columns: np.ndarray, table_idx: int) -> np.ndarray:
        n_vectors = columns.shape[1]
        signs = np.random.default_rng([self.seed, table_idx]).choice(
            np.float32([-1, 1]), (self.n_hashes, 3, self.width, 1)
        )
        keys = np.full((n_vectors, 1), table_idx + 1, np.uint64)
        costs = np.zeros((n_vectors, 1), np.float32)
        for signs1, signs2, signs3 in signs:
            axes, gaps = _nearest_axes(
                hadamard_transform(
                    signs3
                    * hadamard_transform(signs2 * hadamard_transform(signs1 * columns))
                ).T
            )
            keys = (hash_uint64(keys)[:, :, None] + axes[:, None, :]).reshape(
                n_vectors, -1
            )
            costs = (costs[:, :, None] + gaps[:, None, :] ** 2).reshape(n_vectors, -1)
            best_probes = np.argsort(costs, axis=1, kind="stable")[:, : self.n_probes]
            keys = np.take_along_axis(keys, best_probes, 1)
            costs = np.take_along_axis(costs, best_probes, 1)
        return keys


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column, using log2(height) butterfly passes."""
    half = len(columns) // 2
    source = columns * len(columns) ** -0.5
    target = np.empty_like(source)
    for _ in range(half.bit_length()):
        np.add(source[0::2], source[1::2], out=target[:half])
        np.subtract(source[0::2], source[1::2], out=target[half:])
        source, target = target, source
    return source


def _find_similar_pairs(
    distinct_vectors: DataFrame,
    tables: CrossPolytopeLSH,
    threshold: float,
    tile_rows: int,
) -> DataFrame:
    """Link similar vectors. Only keys and ids are bucketed; embeddings are joined to the few buckets with candidates."""

    def add_probes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_size = max(64, _VALUES_PER_BATCH // tables.width)
        for rows in (
            batch[start : start + chunk_size]
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        ):
            probes = tables.probes(_directions(rows["embedding"], tables.width))
            yield rows.append_column(
                "probes", from_matrix(probes.reshape(len(rows), -1))
            )

    partitioned = distinct_vectors.repartition(
        partition_count(distinct_vectors.sparkSession), "id"
    )
    hashed = materialize(
        map_batches(
            partitioned,
            add_probes,
            f"{distinct_vectors.schema.toDDL()}, probes array<long>",
        )
    )
    verifier = partial(_build_verifier, tables=tables, threshold=threshold)
    clustered = cliques.assign_cliques(
        hashed, partial(_directions, width=tables.width), threshold, tile_rows
    )
    if clustered is None:
        return link_tiles(
            assign_tiles(_explode_probes(hashed, tables), tile_rows).join(hashed, "id"),
            verifier,
        )
    entries = cliques.exclude_intra_clique_pairs(
        _explode_probes(clustered, tables, "clique")
    ).drop("clique")
    non_clique_links = link_tiles(
        assign_tiles(entries, tile_rows, "visits").join(clustered, "id"), verifier
    )
    return non_clique_links.union(cliques.inner_links(clustered))


def _explode_probes(
    hashed: DataFrame, tables: CrossPolytopeLSH, *extra_cols: str
) -> DataFrame:
    return hashed.selectExpr(
        "id", *extra_cols, "posexplode(probes) AS (place, bucket)"
    ).selectExpr(
        "id",
        *extra_cols,
        "bucket",
        f"place DIV {tables.n_probes} AS table",
        f"place % {tables.n_probes} = 0 AS is_home",
    )


def _build_verifier(rows: pa.RecordBatch, tables: CrossPolytopeLSH, threshold: float):
    """Build a verifier that counts each pair only in the first bucket it collides in, so link counts can be summed."""
    ids = rows["id"].to_numpy()
    table_ids = rows["table"].to_numpy()
    unit_vectors = _directions(rows["embedding"], tables.width)
    probes = to_matrix(rows["probes"], tables.n_tables * tables.n_probes, np.int64)
    probes = probes.reshape(len(rows), tables.n_tables, tables.n_probes)
    clique_ids = (
        rows["clique"].fill_null(-1).to_numpy()
        if "clique" in rows.column_names
        else np.full(len(rows), -1)
    )

    def verify(probe_idx: np.ndarray, build_idx: np.ndarray) -> Pairs:
        mask = (clique_ids[probe_idx] < 0) | (
            clique_ids[probe_idx] != clique_ids[build_idx]
        )
        probe_idx, build_idx = probe_idx[mask], build_idx[mask]
        for earlier_table in range(tables.n_tables - 1):
            mask = (table_ids[probe_idx] <= earlier_table) | (
                probes[probe_idx, earlier_table, 0]
                != probes[build_idx, earlier_table, 0]
            )
            probe_idx, build_idx = probe_idx[mask], build_idx[mask]
        forward_hits = _probes_home_bucket(probes[probe_idx], probes[build_idx])
        reverse_hits = _probes_home_bucket(probes[build_idx], probes[probe_idx])
        first_table = (forward_hits | reverse_hits).argmax(axis=1)
        mask = (first_table == table_ids[probe_idx]) & (
            (ids[probe_idx] < ids[build_idx])
            | ~reverse_hits[np.arange(len(first_table)), first_table]
        )
        probe_idx, build_idx = probe_idx[mask], build_idx[mask]
        chunks = np.array_split(
            np.arange(len(probe_idx)),
            len(probe_idx) * tables.width // _VALUES_PER_BATCH + 1,
        )
        cosines = np.concatenate(
            [
                np.vecdot(
                    unit_vectors[probe_idx[chunk]], unit_vectors[build_idx[chunk]]
                )
                for chunk in chunks
            ]
        )
        return probe_idx[cosines >= threshold], build_idx[cosines >= threshold]

    return verify


def _probes_home_bucket(probes: np.ndarray, other_probes: np.ndarray) -> np.ndarray:
    return (probes == other_probes[..., :1]).any(axis=-1)


def _nearest_axes(rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's nearest signed axes, and the gap in magnitude between each axis and the nearest one."""
    magnitudes = np.abs(rotated, order="C")
    rows = np.arange(len(rotated))
    axes = np.empty((len(rotated), _AXES_PER_HASH), np.int64)
    for rank in range(_AXES_PER_HASH):
        axes[:, rank] = magnitudes.argmax(axis=1)
        magnitudes[rows, axes[:, rank]] = -1
    values = np.take_along_axis(rotated, axes, 1)
    return (2 * axes + (values < 0)).astype(np.uint64), np.abs(values[:, :1]) - np.abs(
        values
    )


def _directions(embeddings: pa.ListArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(embeddings), width))
    matrix[np.arange(width) < embeddings.value_lengths().to_numpy()[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    # Scaling by a power of two is exact and prevents overflow when squaring extreme values.
    return unit_rows(
        np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    )
