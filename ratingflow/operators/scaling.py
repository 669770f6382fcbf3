"""Per-dimension z-score standardisation of vectors."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.functions.scalars import nested_literal, is_finite
from ratingflow.sources.tables import create_small_table


def explode_finite_elements(df: DataFrame, column: str) -> DataFrame:
    """Explode a vector column into ``dim`` and ``value``, dropping null, NaN and infinite values."""
    exploded_df = df.selectExpr(
        "*", f"posexplode(cast({column} AS array<double>)) AS (dim, value)"
    )
    return exploded_df.drop(column).filter(is_finite("value"))


@dataclass(frozen=True)
class Scaler:
    """A standard scaler that stores only the mean and population standard deviation of each dimension.

    A dimension that was constant or unseen during fitting standardises to 0.
    """

    means: list[float]
    deviations: list[float]

    @classmethod
    def fit(cls, df: DataFrame, column: str) -> Scaler:
        stats_df = (
            explode_finite_elements(df.select(column), column)
            .groupBy("dim")
            .agg(
                F.expr("avg(value) AS mean"),
                F.expr(
                    "if(min(value) = max(value), 0D, stddev_pop(value)) AS deviation"
                ),
            )
        )
        return cls.from_table(stats_df)

    @classmethod
    def from_table(cls, stats_df: DataFrame) -> Scaler:
        stats_by_dim = {
            row.dim: (row.mean, row.deviation) for row in stats_df.collect()
        }
        dense_stats = [
            stats_by_dim.get(dim, (0.0, 0.0))
            for dim in range(max(stats_by_dim, default=-1) + 1)
        ]
        return cls(
            [mean for mean, _ in dense_stats], [stddev for _, stddev in dense_stats]
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = list(zip(range(self.width), self.means, self.deviations))
        return create_small_table(spark, rows, "dim int, mean double, deviation double")

    @property
    def width(self) -> int:
        return len(self.means)

    def z_score(self, value: Column, dim: Column) -> Column:
        mean = F.get(nested_literal(self.means, "array<double>"), dim)
        stddev = F.get(nested_literal(self.deviations, "array<double>"), dim)
        return F.coalesce(F.try_divide(value - mean, stddev), F.lit(0.0))

    def transform(self, df: DataFrame, column: str) -> DataFrame:
        return df.withColumn(column, F.transform(column, self.z_score))
