"""Approximate aggregations using mergeable sketches, with a fixed shuffle size per task."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingflow.session import materialize
from ratingflow.sources.tables import create_small_table

# 2^15 HyperLogLog registers give distinct counts a standard error of about 0.6%.
_LOG_REGISTERS = 15
# Tracking this many values limits the error of each count to about 0.01% of all occurrences.
TRACKED_VALUES = 20_000


def approx_frequent_values(rows: DataFrame, column: str, k: int) -> DataFrame:
    """Return the approximate ``k`` most frequent non-null strings as (rank, value, est_count)."""
    top_values = (
        rows.dropna(subset=column)
        .selectExpr(f"approx_top_k({column}, {k}, {TRACKED_VALUES})")
        .first()[0]
    )
    if (
        len(top_values) < k
    ):  # The sketch omits values with counts within its error bound, so fall back to exact counts.
        top_values = (
            rows.dropna(subset=column)
            .groupBy(column)
            .count()
            .orderBy(F.desc("count"), column)
            .take(k)
        )
    sorted_values = sorted(top_values, key=lambda entry: (-entry[1], entry[0]))
    ranked_values = [(rank, *entry) for rank, entry in enumerate(sorted_values, 1)]
    return create_small_table(
        rows.sparkSession, ranked_values, f"rank int, {column} string, est_count bigint"
    )


def approx_distinct_counts(
    rows: DataFrame, group: str, arrays: Mapping[str, Column], total_label: str
) -> DataFrame:
    """Return the exact ``n_rows`` and the approximate distinct element count of each named array, per group.

    A grand total row, labelled ``total_label``, is computed by merging the per-group sketches.
    """
    zipped = F.arrays_zip(*(array.alias(name) for name, array in arrays.items()))
    elements = rows.select(group, F.posexplode_outer(zipped).alias("place", "element"))
    # Values are hashed first, since the sketch would skip the empty string.
    hashes = {
        name: F.expr(f"if(element.{name} IS NULL, NULL, xxhash64(element.{name}))")
        for name in arrays
    }
    sketches = (
        F.hll_sketch_agg(hashes[name], _LOG_REGISTERS).alias(name) for name in arrays
    )
    n_rows = F.expr("count_if(coalesce(place, 0) = 0) AS n_rows")
    group_sketches = materialize(elements.groupBy(group).agg(n_rows, *sketches))
    merged_sketches = (F.hll_union_agg(name) for name in arrays)
    rollup_df = group_sketches.union(
        group_sketches.agg(
            F.lit(total_label), F.expr("coalesce(sum(n_rows), 0)"), *merged_sketches
        )
    )
    estimates = (
        f"coalesce(hll_sketch_estimate({name}), 0) AS {name}" for name in arrays
    )
    return rollup_df.selectExpr(group, "n_rows", *estimates)
