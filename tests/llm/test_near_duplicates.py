"""Test SimHash, cross-polytope LSH and their shared tiling and connected components against brute-force comparison."""

import random
import re
from collections import Counter
from itertools import combinations
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from ratingflow.llm import cliques, cross_polytope, jobs, simhash
from ratingflow.llm.buckets import assign_tiles
from ratingflow.llm.components import connected_components
from tests.compare import collect_rows
from tests.llm.samples import (
    make_edge_case_documents,
    collect_by_id,
    find_connected_components,
    make_random_text,
    stored,
    table,
)


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(1, len(words) - 2))
        if words
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * (hashes >> np.uint64(bit) & np.uint64(1)).sum() > len(hashes)
    )


def reference_duplicate_groups(fingerprints):
    return find_connected_components(
        fingerprints,
        (
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
        ),
    )


def test_simhash_matches_brute_force_on_edge_cases_and_dense_cluster(spark):
    base_words = make_random_text("family", 150).split()
    texts = {
        n: " ".join([*base_words[:n], "changed", *base_words[n + 1 :]])
        for n in range(150)
    }
    texts |= {200 + n: make_random_text("copied", 30) for n in range(100)}
    texts |= {
        -1: None,
        -2: "",
        -3: " \t\n",
        -4: "One",
        -5: "oNE",
        -6: "É b\x1cc\x0bd",
        -7: make_random_text("long", 80_000),
    }
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    actual = collect_by_id(
        simhash.near_duplicates(make_edge_case_documents(spark, texts), tile_rows=4)
    )
    assert {
        doc_id: row["fingerprint"] % 2**64 for doc_id, row in actual.items()
    } == fingerprints
    assert {
        doc_id: row["component_id"] for doc_id, row in actual.items()
    } == reference_duplicate_groups(fingerprints)
    assert (
        len(set(reference_duplicate_groups(fingerprints).values()))
        < len(set(fingerprints.values())) - 20
    )


def test_simhash_job_matches_brute_force(spark, small_dir):
    fingerprints = {
        doc_id: reference_simhash(text)
        for doc_id, text in stored(small_dir, "documents", "doc_id", "text").items()
    }
    expected = {
        n: {"fingerprint": f"{fingerprints[n]:016x}", "component_id": c}
        for n, c in reference_duplicate_groups(fingerprints).items()
    }
    assert collect_by_id(jobs.simhash_duplicates(spark, small_dir)) == expected


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4, 6])
def test_segment_chains_match_exactly_the_pairs_within_hamming_distance(distance):
    ring = simhash.SegmentRing(distance)
    rng = random.Random(1)
    patterns = [bits for size in range(4) for bits in combinations(range(64), size)]
    patterns += [
        rng.sample(range(64), size) for size in range(4, 9) for _ in range(3000)
    ]
    fingerprints = np.array(
        [0, *(sum(1 << bit for bit in bits) for bits in patterns)], np.uint64
    )
    ids = np.arange(len(fingerprints))
    matched_ids = set()
    for start, mask in ring.key_masks():
        batch = pa.record_batch(
            {
                "id": ids,
                "chain_start": np.full_like(ids, start),
                "fingerprint": fingerprints.view("i8"),
            }
        )
        bucket = ids[fingerprints & np.uint64(mask) == 0]
        matched_ids.update(
            ring.verifier(batch)(np.zeros_like(bucket), bucket)[1].tolist()
        )
    assert matched_ids == {
        pattern_id
        for pattern_id, bits in enumerate(patterns, 1)
        if len(bits) <= distance
    }


def test_hamming_distance_3_uses_32_bit_keys():
    assert Counter(
        mask.bit_count() for _, mask in simhash.SegmentRing(3).key_masks()
    ) == {32: 24}


def test_vector_links_match_brute_force_near_threshold_and_in_hot_buckets(spark):
    rng = np.random.default_rng(5)
    centroids = rng.normal(size=(120, 48))
    near_threshold = np.repeat(centroids, 4, axis=0) + 0.23 * rng.normal(size=(480, 48))
    matrix = np.vstack(
        [
            near_threshold,
            centroids[0] + 0.1 * rng.normal(size=(150, 48)),
            np.tile(near_threshold[9], (100, 1)),
        ]
    )
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    components = find_connected_components(
        range(len(unit_vectors)), zip(*np.nonzero(adjacency))
    )
    expected = {
        n: {"n_links": adjacency[n].sum(), "component_id": component_id}
        for n, component_id in components.items()
    }

    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 1.0],
    ] * 2
    expected |= {
        1000 + n: {"n_links": 0, "component_id": 1000 + n}
        for n in range(len(invalid_vectors))
    }
    parallel_vectors = {-1: [1e300, 2e300], -2: [1e-300, 2e-300, 0.0], -3: [1.0, 2.0]}
    expected |= dict.fromkeys(parallel_vectors, {"n_links": 2, "component_id": -3})
    rows = [
        *enumerate(matrix.tolist()),
        *enumerate(invalid_vectors, 1000),
        *parallel_vectors.items(),
        (-3, [1.0, 2.0]),
        (None, [1.0]),
    ]
    vectors_df = table(spark, rows, "vec_id long, embedding array<double>")
    assert (
        collect_by_id(
            cross_polytope.find_near_duplicates(vectors_df, tile_rows=32), "vec_id"
        )
        == expected
    )


def test_dense_clusters_with_outliers_and_duplicates_match_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(cliques, "inner_links", Mock(wraps=cliques.inner_links))
    rng = np.random.default_rng(8)
    centroid = rng.normal(size=64)
    cluster_specs = (
        (centroid, 0.04, 250),
        (centroid + 0.33 * rng.normal(size=64), 0.04, 200),
        (centroid, 0.19, 80),
    )
    matrix = np.vstack(
        [
            mean + noise * rng.normal(size=(size, 64))
            for mean, noise, size in cluster_specs
        ]
    )
    matrix = np.vstack([matrix, matrix[::9], rng.normal(size=(50, 64))])
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    components = find_connected_components(
        range(len(unit_vectors)), zip(*np.nonzero(adjacency))
    )
    vectors_df = table(
        spark, enumerate(matrix.tolist()), "vec_id long, embedding array<double>"
    )
    actual = collect_by_id(
        cross_polytope.find_near_duplicates(vectors_df, miss_rate=1e-8, tile_rows=32),
        "vec_id",
    )
    assert actual == {
        n: {"n_links": adjacency[n].sum(), "component_id": component_id}
        for n, component_id in components.items()
    }
    assert cliques.inner_links.called


def test_skips_pairwise_comparisons_within_tight_cluster(spark, monkeypatch):
    rng = np.random.default_rng(9)
    tile_row_counts = []
    link_tiles = cross_polytope.link_tiles

    def link_tiles_spy(tiles, verifier):
        tile_row_counts.append(tiles.count())
        return link_tiles(tiles, verifier)

    monkeypatch.setattr(cross_polytope, "link_tiles", link_tiles_spy)
    matrix = rng.normal(size=64) + 0.05 * rng.normal(size=(5000, 64))
    vectors_df = table(
        spark, enumerate(matrix.tolist()), "vec_id long, embedding array<double>"
    )
    actual = collect_by_id(cross_polytope.find_near_duplicates(vectors_df), "vec_id")
    assert actual == dict.fromkeys(range(5000), {"n_links": 4999, "component_id": 0})
    assert tile_row_counts == [0]


def test_embedding_job_keeps_unrelated_vectors(spark, tiny_dir):
    vectors = stored(tiny_dir, "embeddings", "vec_id", "embedding")
    unit_vectors = np.array(
        [vector / np.linalg.norm(vector) for vector in vectors.values()]
    )
    actual = collect_by_id(jobs.embedding_duplicates(spark, tiny_dir), "vec_id")
    assert [actual[vec_id]["n_links"] for vec_id in vectors] == list(
        (unit_vectors @ unit_vectors.T >= 0.95).sum(axis=1) - 1
    )
    assert all(
        row["kept"] == (vec_id == row["component_id"]) for vec_id, row in actual.items()
    )


@pytest.mark.parametrize("n_vectors", [10**3, 10**9])
def test_planned_lsh_maintains_recall_on_sparse_vectors_at_any_scale(n_vectors):
    lsh = cross_polytope.CrossPolytopeLSH.planned(
        n_vectors, 64, threshold=0.95, miss_rate=0.01, seed=0
    )
    axes, orthogonal_axes = np.array(list(combinations(np.eye(64), 2))).transpose(
        1, 0, 2
    )
    left_probes = lsh.probes(axes)
    right_probes = lsh.probes(0.95 * axes + (1 - 0.95**2) ** 0.5 * orthogonal_axes)
    assert (
        (left_probes == right_probes[..., :1]) | (right_probes == left_probes[..., :1])
    ).any(axis=(1, 2)).mean() > 0.98


def test_fast_transform_matches_hadamard_matrix():
    matrix = np.array(
        [
            [(-1) ** (row & column).bit_count() for column in range(16)]
            for row in range(16)
        ]
    )
    assert np.allclose(cross_polytope.hadamard_transform(np.eye(16)), matrix / 4)


def test_splits_hot_bucket_into_small_tiles_covering_each_pair_once(spark):
    entries_df = spark.range(201).selectExpr(
        "id", "id DIV 200 AS bucket", "id % 2 = 0 AS is_home"
    )
    tiles = {}
    for row in collect_rows(assign_tiles(entries_df, 20)):
        tiles.setdefault((row["bucket"], row["tile"]), []).append(row)
    row_pairs = [
        (left, right) for rows in tiles.values() for left in rows for right in rows
    ]
    candidate_pairs = [
        (left["id"], right["id"])
        for left, right in row_pairs
        if left["is_visitor"] and right["is_resident"]
    ]
    assert sorted(candidate_pairs) == [
        (left, right) for left in range(200) for right in range(0, 200, 2)
    ]
    assert max(map(len, tiles.values())) < 70


def test_connected_components_on_long_path_and_star_graph(spark):
    path = random.Random(2).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(100, 300)),
        (100, 999),
    ]
    result_df = connected_components(
        table(spark, [*edges, (7, 7), (None, 3)], "one long, other long"),
        "one",
        "other",
    )
    assert dict(result_df.collect()) == find_connected_components(
        {node for edge in edges for node in edge}, edges
    )


def test_empty_input_returns_no_duplicate_groups(spark):
    assert simhash.near_duplicates(table(spark, [])).isEmpty()
    assert cross_polytope.find_near_duplicates(
        table(spark, [], "vec_id long, embedding array<float>")
    ).isEmpty()
