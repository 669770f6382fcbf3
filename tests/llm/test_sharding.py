"""Test k-d tree sharding: shard balance, split boundaries and output files."""

import random
import re
import zlib
from collections import defaultdict

import pyarrow.parquet as pq

from ratingflow.llm import jobs, sharding
from ratingflow.session import settings_applied
from tests.compare import get_query_plan
from tests.llm.samples import collect_by_id, make_random_text, stored, table

POINTS_SCHEMA = "doc_id long, text string, x double, y string"


def assert_balanced_shards(manifest, texts, n_shards):
    text_bytes = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    assert {
        doc_id: (row["size"], row["text_crc32"]) for doc_id, row in manifest.items()
    } == {
        doc_id: (len(value) + 1, zlib.crc32(value))
        for doc_id, value in text_bytes.items()
    }
    shards = defaultdict(list)
    sizes = [row["size"] for row in manifest.values()]
    for doc_id in sorted(manifest):
        shards[manifest[doc_id]["shard"]].append(manifest[doc_id])
    assert sorted(shards) == list(range(n_shards))
    mean_shard_size = sum(sizes) / n_shards
    for rows in shards.values():
        assert [row["slot"] for row in rows] == list(range(len(rows)))
        assert abs(sum(row["size"] for row in rows) - mean_shard_size) < max(
            *sizes, 0.02 * mean_shard_size
        )


def test_splits_widest_dimension_at_weighted_median(spark, tmp_path):
    # Rows with x = 0 have the same total size as rows with x = 1 to 3. After that split, y is the wider dimension in both halves.
    rows = [
        (4 * x + y, f"{x}{y}".ljust(29 if x == 0 else 9), x, y)
        for x in range(4)
        for y in range(4)
    ]
    docs_df = table(spark, rows, "doc_id long, text string, x int, y int")
    with settings_applied(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        manifest_df = sharding.assign_shards(docs_df, ["x", "y"], target_bytes=60)
    sharding.write_shards(docs_df, manifest_df, str(tmp_path / "shards"))
    written_ids = [
        pq.read_table(tmp_path / "shards" / f"shard={shard}")["doc_id"].to_pylist()
        for shard in range(4)
    ]
    assert written_ids == [[0, 1], [2, 3], [4, 5, 8, 9, 12, 13], [6, 7, 10, 11, 14, 15]]


def test_shards_stay_balanced_with_edge_cases_and_many_duplicates(spark):
    rng = random.Random(6)
    texts = {n: make_random_text(n // 2, n % 400 // 2 % 30) for n in range(400)} | {
        400: None,
        401: make_random_text("long", 100),
    }
    texts |= {500 + n: make_random_text("copied", 20) for n in range(200)}
    x_values = [None, float("nan"), float("inf"), 1.0, 1.0, 1.0, 2.5]
    rows = [
        (n, text, rng.choice(x_values), rng.choice([None, "hot", "hot", ""]))
        for n, text in texts.items()
    ]
    docs_df = table(spark, [*rows, rows[7], (None, "no id", 1.0, "hot")], POINTS_SCHEMA)
    with settings_applied(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        manifest = collect_by_id(
            sharding.assign_shards(docs_df, ["x", "y"], n_shards=5)
        )
    assert_balanced_shards(manifest, texts, 5)
    assert all(
        manifest[n]["shard"] == manifest[n + 1]["shard"] for n in range(0, 400, 2)
    )


def test_handles_fewer_documents_than_shards_and_empty_input(spark):
    manifest = collect_by_id(
        sharding.assign_shards(
            table(spark, [(1, "a" * 10**6, None, None)], POINTS_SCHEMA),
            ["x"],
            n_shards=2,
        )
    )
    assert (manifest[1]["size"], manifest[1]["slot"]) == (10**6 + 1, 0)
    assert sharding.assign_shards(
        table(spark, [], POINTS_SCHEMA), ["x", "y"], n_shards=2
    ).isEmpty()


def test_job_assigns_eight_balanced_shards_without_python_udfs(spark, small_dir):
    manifest_df = jobs.shard_manifest(spark, small_dir)
    assert not re.search("Python|Arrow|Pandas", get_query_plan(manifest_df))
    assert_balanced_shards(
        collect_by_id(manifest_df), stored(small_dir, "documents", "doc_id", "text"), 8
    )
