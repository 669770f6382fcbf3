"""Tests for the join, ranking, sampling, metric and search operators, using small inline datasets."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ratingflow.operators import ranking, sampling, sketches, support
from ratingflow.operators.encoding import PersistentIdIndex, index_ids
from ratingflow.operators.lookup import BROADCAST_BYTES_CONF, LookupTable, join_lookup
from ratingflow.operators.scaling import Scaler
from ratingflow.session import materialize, settings_applied
from ratingflow.sources.tables import create_small_table
from tests.compare import (
    assert_same_rows,
    checking_stored_steps,
    get_query_plan,
    collect_rows,
)


def skewed_df(spark):
    """Return a DataFrame where a third of the rows have key 0 and another third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 97 + 1 END AS key"
    return spark.range(1_200, numPartitions=24).selectExpr("id", key_expr)


@pytest.mark.usefixtures("beyond_broadcast")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, how):
    lookup_df = spark.range(60).selectExpr("id AS key", "id * 2 AS value")
    assert_same_rows(
        join_lookup(skewed_df(spark), lookup_df, "key", how),
        collect_rows(skewed_df(spark).join(lookup_df, "key", how)),
    )


@pytest.mark.usefixtures("beyond_broadcast")
def test_salted_lookup_distributes_hot_and_null_keys_across_partitions(spark):
    with settings_applied(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = join_lookup(
            skewed_df(spark), spark.range(60).toDF("key"), "key", "left"
        )
        key_partitions = joined_df.select(
            "key", F.spark_partition_id().alias("task")
        ).collect()
    for key in (0, None):
        assert (
            max(Counter(row.task for row in key_partitions if row.key == key).values())
            <= 200
        )


@pytest.mark.usefixtures("beyond_broadcast")
def test_salted_lookup_splits_hot_key_from_single_input_partition(spark):
    fact_df = spark.range(1_000, numPartitions=1).selectExpr(
        "id AS review_id", "0L AS key"
    )
    with settings_applied(spark, {"spark.sql.adaptive.enabled": "false"}):
        partition_ids = (
            join_lookup(fact_df, spark.range(3).toDF("key"), "key")
            .select(F.spark_partition_id())
            .collect()
        )
    assert len(partition_ids) == 1_000 and max(Counter(partition_ids).values()) < 500


@pytest.mark.usefixtures("beyond_broadcast")
def test_hot_key_detection_with_keys_from_does_not_evaluate_fact_table(spark):
    fact_df = skewed_df(spark).filter("raise_error('computed') IS NULL")
    joined_df = LookupTable.of(spark.range(60).toDF("key"), "key").join(
        fact_df, keys_from=skewed_df(spark)
    )
    assert "_salt" in get_query_plan(joined_df)


def test_lookup_is_broadcast_only_within_size_threshold(spark):
    with settings_applied(spark, {BROADCAST_BYTES_CONF: "5000"}):
        lookup_dfs = (
            spark.range(10).selectExpr("id", f"space({n}) AS x") for n in (100, 1000)
        )
        small_plan, large_plan = (
            get_query_plan(join_lookup(spark.range(5), lookup_df, "id"))
            for lookup_df in lookup_dfs
        )
    assert "BroadcastHashJoin" in small_plan
    assert "Broadcast" not in large_plan


def test_row_numbers_are_consecutive_across_partitions(spark):
    with settings_applied(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = ranking.add_row_numbers(
            skewed_df(spark), [F.asc_nulls_last("key"), "id"], "place", start=1
        )
    assert numbered_df.select(F.spark_partition_id()).distinct().count() > 1
    sorted_rows = sorted(
        numbered_df.collect(), key=lambda row: (row.key is None, row.key or 0, row.id)
    )
    assert [row.place for row in sorted_rows] == list(range(1, 1_201))


def test_top_k_per_group_applies_limit_before_shuffle(spark):
    assert "Partial" in get_query_plan(
        ranking.top_k_per_group(skewed_df(spark), ["key"], ["id"], 1_000)
    )


@pytest.mark.parametrize(
    "values", [[], [4.0, 1.0], [*map(float, range(90)), *[88.0] * 30, None]]
)
def test_lower_median(spark, monkeypatch, values):
    monkeypatch.setattr(ranking, "MAX_COLLECTED_VALUES", 12)
    non_null_values = sorted(value for value in values if value is not None)
    median = ranking.lower_median(
        create_small_table(spark, [(value,) for value in values], "x double"), "x"
    )
    assert median == (
        non_null_values[(len(non_null_values) - 1) // 2] if non_null_values else None
    )


@pytest.mark.parametrize(("n_rows", "size"), [(0, 0), (1, 0), (5, 2), (7, 4)])
def test_sample_size_rounds_half_to_even(spark, n_rows, size):
    marked_df, n_sampled = sampling.mark_sample(spark.range(n_rows), "id", 0.5)
    assert n_sampled == size == marked_df.filter("picked").count()


def test_sample_is_uniform_and_depends_only_on_seed_and_keys(spark, monkeypatch):
    def get_sampled_ids(df, seed=1):
        return {
            row.id
            for row in sampling.mark_sample(df, "id", 0.5, seed)[0]
            .filter("picked")
            .collect()
        }

    df = spark.range(40_000)
    sampled_ids = get_sampled_ids(df)
    assert len(sampled_ids) == 20_000 and sampled_ids != get_sampled_ids(df, seed=2)
    assert all(
        abs(len(sampled_ids & set(range(start, start + 400))) - 200) <= 50
        for start in range(0, 40_000, 400)
    )
    monkeypatch.setattr(sampling, "MAX_BOUNDARY_ROWS", 2)
    assert sampled_ids == get_sampled_ids(df.orderBy(F.desc("id")).repartition(7))


@given(st.integers(0, 10**15))
def test_split_sizes(n):
    n_test = -(-n // 5)
    n_train = 4 * (n - n_test) // 5
    assert sampling.SplitSizes.of(n, 0.2, 0.2) == sampling.SplitSizes(
        n_train, n - n_test - n_train, n_test
    )


def test_mark_splits_produces_expected_row_counts(spark):
    marked_df, _ = sampling.mark_splits(spark.range(101), "id")
    assert Counter(row.split for row in marked_df.collect()) == {
        "train": 64,
        "validation": 16,
        "test": 21,
    }


@pytest.mark.parametrize(
    ("ratings", "target", "fives"),
    [
        ([1, 1, 2, 2, 2, None, float("nan"), *[5] * 10], 2, 2),
        ([1, 1, 1, 5], 3, 1),
        ([5, 5], 0, 0),
    ],
)
def test_rebalancing_downsamples_only_five_star_ratings(spark, ratings, target, fives):
    ratings_df = create_small_table(
        spark, list(enumerate(ratings)), "id int, rating double"
    )
    keep_condition, actual_target = sampling.build_downsampling_filter(ratings_df, "id")
    rows = ratings_df.withColumn("kept", keep_condition).collect()
    assert (
        actual_target == target
        and sum(row.kept for row in rows if row.rating == 5) == fives
    )
    assert all(row.kept for row in rows if row.rating != 5)


def test_support_cascade_runs_once_while_k_core_prunes_until_convergence(spark):
    chain_edges = [(f"i{i}", f"u{i + offset}") for i in range(4) for offset in (0, 1)]
    reviews_df = create_small_table(
        spark,
        [*chain_edges, ("i4", "u4"), ("firm", "v"), ("firm", "v")],
        "item_id string, user_id string",
    )
    assert support.apply_support_cascade(reviews_df, 2, 2).count() == 8
    assert [
        row.item_id for row in support.compute_k_core(reviews_df, 2, 2).collect()
    ] == ["firm", "firm"]


def test_ids_are_indexed_in_code_point_order(spark):
    ids = ["", "10", "9", "B", "a", "b", "ｚ", "😀"]
    df = create_small_table(
        spark, [(value,) for value in [None, *ids[::-1], "b"]], "user_id string"
    )
    assert dict(index_ids(df, "user").collect()) == {
        value: i for i, value in enumerate(ids)
    }


def test_persistent_index_is_append_only(spark, tmp_path):
    index = PersistentIdIndex(spark, str(tmp_path))
    index.extend(
        create_small_table(spark, [("m", "x")], "user_id string, item_id string")
    )
    next_batch_df = create_small_table(
        spark, [("z", "x"), ("a", None), ("m", "x")], "user_id string, item_id string"
    )
    assert (
        index.extend(next_batch_df).count(),
        index.extend(next_batch_df).count(),
    ) == (2, 0)
    assert sorted(index.read().collect()) == [
        ("item", "x", 0),
        ("user", "a", 1),
        ("user", "m", 0),
        ("user", "z", 2),
    ]
    assert len(list(tmp_path.iterdir())) == 2


def test_scaler_uses_population_standard_deviation(spark):
    df = create_small_table(spark, [([x, 0.1],) for x in (1, 2, 3)], "v array<double>")
    scaler = Scaler.fit(df, "v")
    scaled = np.array(sorted(row.v for row in scaler.transform(df, "v").collect()))
    assert scaled == pytest.approx(np.array([[-1.224745, 0], [0, 0], [1.224745, 0]]))
    assert Scaler.from_table(scaler.to_table(spark)) == scaler


def test_approx_frequent_values_returns_k_rows_for_uniform_data(spark, monkeypatch):
    monkeypatch.setattr(sketches, "TRACKED_VALUES", 16)
    assert (
        sketches.approx_frequent_values(
            spark.range(5_000).selectExpr("string(id) AS x"), "x", 8
        ).count()
        == 8
    )


@pytest.mark.parametrize("columnar", [False, True])
def test_plan_check_detects_single_partition_window_in_materialized_step(
    spark, columnar
):
    with checking_stored_steps(), pytest.raises(
        AssertionError, match="SinglePartition"
    ):
        materialize(
            spark.range(9).selectExpr("row_number() OVER (ORDER BY id) AS place"),
            columnar,
        )
