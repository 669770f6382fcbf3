"""Tests for bucket pruning in key lookups."""

import pytest
from pyspark.sql import functions as F

from ratingflow.sources.buckets import BucketedTable
from tests.compare import get_query_plan


@pytest.mark.parametrize("step", [1, -(10**12)])
def test_lookup_prunes_buckets_for_dense_and_sparse_keys(spark, step):
    df = spark.range(1_000).select(
        (F.col("id") * step).alias("review_id"), F.col("id").alias("place")
    )
    pruned_df = BucketedTable.of(df, "review_id", rows_per_bucket=50).around(
        df.filter("place IN (500, 501)")
    )
    assert "PartitionFilters: [_bucket" in get_query_plan(
        pruned_df, "formatted"
    ).replace("isnotnull(", "")
    positions = {row.place for row in pruned_df.collect()}
    assert {500, 501} <= positions and len(positions) < 200


def test_lookup_with_null_keys_in_empty_table_returns_no_rows(spark):
    bucketed_table = BucketedTable.of(spark.range(0), "id")
    assert bucketed_table.around(
        spark.range(2).selectExpr("nullif(id, 0) AS id")
    ).isEmpty()
