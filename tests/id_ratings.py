"""Synthetic ratings for tests that train on user and item IDs only."""

from pyspark.sql import SparkSession

from ratingflow.model.dataset import Dataset
from ratingflow.operators.features import FeatureSpace
from ratingflow.session import materialize


def make_id_ratings(
    spark: SparkSession, n_rows: int, n_users: int, n_items: int
) -> Dataset:
    """Generate pseudorandom user-item ratings with some null user IDs and a 60/20/20 train/validation/test split."""
    ratings_df = spark.range(n_rows).selectExpr(
        "id AS review_id",
        f"if(id % 97 = 0, NULL, string(pmod(xxhash64('user', id), {n_users}))) AS user_id",
        f"string(pmod(xxhash64('item', id), {n_items})) AS item_id",
        "double(1 + pmod(xxhash64('rating', id), 5)) AS rating",
        "CASE id % 5 WHEN 0 THEN 'test' WHEN 1 THEN 'validation' ELSE 'train' END AS split",
    )
    ratings_df = materialize(ratings_df)
    return Dataset(ratings_df, FeatureSpace.fit_ids(ratings_df), None)
