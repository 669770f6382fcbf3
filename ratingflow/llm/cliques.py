"""Link dense clusters of near-duplicate vectors without pairwise comparison.

Two vectors within half the threshold angle of the same centroid are within the threshold angle of each other.
They form a clique whose link counts follow from its size, so members only need to be compared with non-members.
The choice of centroids affects how much work is saved, but never whether a pair is considered.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.functions.batches import unit_rows
from ratingflow.operators.lookup import join_lookup
from ratingflow.session import batch_udf, map_batches, materialize

# Converts embeddings to a matrix of L2-normalised rows.
UnitVectorFn = Callable[[pa.ListArray], np.ndarray]

# Only this many of the largest buckets are used. Any other bucket holds under 0.1% of the vectors.
MAX_CENTROIDS = 1000
# Exclude vectors on the clique boundary so that rounding errors cannot link a pair below the threshold.
_BOUNDARY_TOLERANCE = 1e-9


def assign_cliques(
    hashed: DataFrame, to_unit_vectors: UnitVectorFn, threshold: float, min_rows: int
) -> DataFrame | None:
    """Add a nullable ``clique`` id to rows that have ``embedding`` and ``probes`` columns.

    Centroids come from home buckets with more than ``min_rows`` vectors. Returns None if there are no such buckets.
    """
    home_entries = hashed.selectExpr("probes[0] AS home", "embedding")
    hot_buckets = home_entries.groupBy("home").count().filter(f"count > {min_rows}")
    top_buckets = [
        home
        for home, _ in hot_buckets.orderBy(F.desc("count"), "home")
        .limit(MAX_CENTROIDS)
        .collect()
    ]
    if not top_buckets:
        return None
    min_cosine = math.sqrt((1 + threshold) / 2) + _BOUNDARY_TOLERANCE
    centroids = _merge_centroids(
        _sum_unit_vectors(home_entries, top_buckets, to_unit_vectors), min_cosine
    )

    def find_nearest_centroid(embeddings: pa.Array) -> pa.Array:
        cosines = to_unit_vectors(embeddings) @ centroids.T
        return pa.array(cosines.argmax(axis=1), mask=cosines.max(axis=1) < min_cosine)

    return materialize(
        hashed.withColumn(
            "clique",
            batch_udf(hashed.sparkSession, find_nearest_centroid, "long")("embedding"),
        )
    )


def inner_links(vectors: DataFrame) -> DataFrame:
    """Return each clique member's ``id``, the clique's ``lowest_id``, and the other members' copies as ``partners``."""
    totals = vectors.groupBy("clique").agg(
        F.min("id").alias("lowest_id"), F.sum("copies").alias("total")
    )
    return vectors.join(F.broadcast(totals), "clique").selectExpr(
        "id", "lowest_id", "total - copies AS partners"
    )


def exclude_intra_clique_pairs(entries: DataFrame) -> DataFrame:
    """Add a ``visits`` probe flag to entries (bucket, clique, is_home), skipping pairs in a bucket's largest clique.

    Each bucket is split in two. In one, all entries probe the non-members. In the other, non-members probe the clique.
    """
    clique_sizes = entries.dropna(subset="clique").groupBy("bucket", "clique").count()
    flagged = join_lookup(
        entries,
        clique_sizes.groupBy("bucket").agg(F.max_by("clique", "count").alias("main")),
        "bucket",
        "left",
    )
    flagged = flagged.withColumn("inside", F.expr("(clique = main) IS TRUE"))
    split_expr = """inline(array(
        struct(bucket, true AS visits, is_home AND NOT inside AS is_home),
        struct(xxhash64(bucket) AS bucket, isnotnull(main) AND NOT inside AS visits, is_home AND inside AS is_home)))"""
    return flagged.selectExpr(
        *entries.drop("bucket", "is_home").columns, split_expr
    ).filter("visits OR is_home")


def _sum_unit_vectors(
    home_entries: DataFrame, buckets: list[int], to_unit_vectors: UnitVectorFn
) -> np.ndarray:
    """Return a matrix with one row per home bucket, holding the sum of its unit vectors."""
    bucket_to_index = {bucket: index for index, bucket in enumerate(buckets)}

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit_vectors = to_unit_vectors(batch["embedding"])
            sums = np.zeros((len(buckets), unit_vectors.shape[1]))
            np.add.at(
                sums,
                [bucket_to_index[home] for home in batch["home"].to_pylist()],
                unit_vectors,
            )
            yield pa.record_batch({"cell": np.arange(sums.size), "part": sums.ravel()})

    partial_sums = map_batches(
        home_entries.filter(F.col("home").isin(buckets)),
        compute_partial_sums,
        "cell long, part double",
    )
    return (
        partial_sums.groupBy("cell")
        .sum("part")
        .toArrow()
        .sort_by("cell")[1]
        .to_numpy()
        .reshape(len(buckets), -1)
    )


def _merge_centroids(sums: np.ndarray, min_cosine: float) -> np.ndarray:
    """Merge each bucket's centroid into the first similar one, since a cluster often spans several buckets."""
    centroids = unit_rows(sums)
    merge_targets = (
        (centroids @ centroids.T >= min_cosine) | np.eye(len(centroids), dtype=bool)
    ).argmax(axis=1)
    return unit_rows((np.unique(merge_targets)[:, None] == merge_targets) @ sums)
