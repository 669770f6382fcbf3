"""Bucketed storage for jobs that repeatedly look up a few keys in a large table."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingflow.session import make_scratch_path
from ratingflow.sources.storage import Storage

_KEY_RANGES_PER_BUCKET = 8


@dataclass(frozen=True)
class BucketedTable:
    """A table hash-partitioned by key range, which co-locates adjacent keys and distributes sparse keys evenly."""

    rows: DataFrame
    bucket: Column

    @classmethod
    def of(
        cls, df: DataFrame, key: str, rows_per_bucket: int = 4_000_000
    ) -> BucketedTable:
        """Write ``df`` to the shared directory, bucketed by its unique integer ``key``.

        The copy is deleted when the application exits.
        """
        spark = df.sparkSession
        n_buckets = max(1, math.ceil(df.count() / rows_per_bucket))
        bucket_expr = F.expr(
            f"int(pmod(xxhash64({key} DIV {math.ceil(rows_per_bucket / _KEY_RANGES_PER_BUCKET)}), {n_buckets}))"
        )
        bucketed_df = df.withColumn("_bucket", bucket_expr)
        path = make_scratch_path(spark, "buckets")
        bucketed_df.repartition(n_buckets, "_bucket").write.partitionBy(
            "_bucket"
        ).parquet(path)
        Storage(spark, path).discard_at_exit(path)
        return cls(spark.read.schema(bucketed_df.schema).parquet(path), bucket_expr)

    def around(self, keys_df: DataFrame) -> DataFrame:
        """Return all rows in the buckets that ``keys_df`` hashes to. Partition pruning skips all other files."""
        bucket_ids = [
            bucket_id
            for (bucket_id,) in keys_df.select(self.bucket).distinct().collect()
        ]
        return self.rows.filter(F.col("_bucket").isin(bucket_ids)).drop("_bucket")
