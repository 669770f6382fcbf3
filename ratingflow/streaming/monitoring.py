"""Monitor the prediction error of external scorers as their predictions arrive."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.functions.scalars import finite_or_null, is_finite, utc_date
from ratingflow.operators.lookup import LookupTable
from ratingflow.sources.buckets import BucketedTable
from ratingflow.streaming.job import StreamJob, deduplicate_stream


class ScorerErrors(StreamJob):
    """Computes MAE and RMSE per scorer and scoring date. Exact duplicates are dropped, however late they arrive.

    The first batch of a run scans all ratings. If more batches follow, the ratings are bucketed once, and
    each batch reads only the buckets that contain its reviews.
    """

    def __init__(self, spark: SparkSession, folder: str, reviews: DataFrame):
        super().__init__(spark, folder)
        self._ratings = reviews.filter(is_finite("rating")).select(
            "review_id", "rating"
        )
        self._has_scanned = False

    def transform(self, stream: DataFrame) -> DataFrame:
        # Add zero to normalize -0.0 to 0.0; the state store would otherwise treat them as distinct keys.
        return deduplicate_stream(
            stream.withColumn("prediction", F.expr("prediction + 0D")), stream.columns
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        ratings_df = (
            self._buckets.around(batch_df) if self._has_scanned else self._ratings
        )
        self._has_scanned = True
        lookup = LookupTable.for_keys_of(batch_df, ratings_df, "review_id")
        errors_df = lookup.join(batch_df, "left").withColumn(
            "error", finite_or_null("prediction") - F.col("rating")
        )
        sums_df = errors_df.groupBy(
            "scorer", utc_date("unix_seconds(scored_at)").alias("scored_day")
        ).agg(
            F.expr("count(error) AS n"),
            F.expr("count_if(error IS NULL) AS n_unusable"),
            F.expr("sum(abs(error)) AS absolute_sum"),
            F.expr("sum(error * error) AS squared_sum"),
        )
        self.table("sums").write(sums_df, batch_id)

    def result(self) -> DataFrame:
        grouped = self.table("sums").read_all().groupBy("scorer", "scored_day")
        return grouped.agg(
            F.expr("sum(n) AS n"),
            F.expr("sum(n_unusable) AS n_unusable"),
            F.expr("try_divide(sum(absolute_sum), sum(n)) AS mae"),
            F.expr("sqrt(try_divide(sum(squared_sum), sum(n))) AS rmse"),
        )

    @cached_property
    def _buckets(self) -> BucketedTable:
        return BucketedTable.of(self._ratings, "review_id")
