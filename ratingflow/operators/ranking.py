"""Exact ranking, medians and deduplication without shuffling a whole table or key group into one task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingflow.functions.scalars import nested_literal
from ratingflow.session import materialize_with_aggregates

# monotonically_increasing_id stores the row index within a partition in this many low bits.
_ROW_BITS = 33
MAX_COLLECTED_VALUES = 10_000


def add_row_numbers(
    rows: DataFrame, order: Sequence[Column | str], name: str, start: int = 0
) -> DataFrame:
    """Add consecutive row numbers sorted by ``order``, beginning at ``start``.

    Rows are range-sorted and materialized, then each partition is offset by the row count of the preceding
    partitions. End ``order`` with a unique column, so that a frequent value can span partitions.
    """
    sorted_df = rows.orderBy(*order).withColumn(
        "_slot", F.monotonically_increasing_id()
    )
    indexed_df, stats = materialize_with_aggregates(
        sorted_df, partition=f"coalesce(shiftright(max(_slot), {_ROW_BITS}), 0)"
    )
    partition_id = F.expr(f"int(shiftright(_slot, {_ROW_BITS}))")
    partition_sizes = (
        dict(indexed_df.groupBy(partition_id).count().collect())
        if stats["partition"]
        else {}
    )
    offsets = accumulate(
        (partition_sizes.get(index, 0) for index in range(stats["partition"])),
        initial=start,
    )
    row_number = F.get(
        nested_literal(list(offsets), "array<bigint>"), partition_id
    ) + F.expr(f"_slot % {1 << _ROW_BITS}")
    return indexed_df.withColumn(name, row_number).drop("_slot")


def top_k_per_group(
    rows: DataFrame, group: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``rank``.

    Spark also applies rank limits of up to 1,000 before the shuffle, so a large group shuffles at most
    ``k`` rows per input partition.
    """
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn("rank", rank).filter(f"rank <= {k}")


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order``, using partial aggregation before the shuffle."""
    return _select_row_per_key(rows, key, order, "min_by")


def last_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order``, using partial aggregation before the shuffle."""
    return _select_row_per_key(rows, key, order, "max_by")


def _select_row_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], agg_function: str
) -> DataFrame:
    columns = rows.columns
    value_columns = ", ".join(f"`{name}`" for name in columns if name not in key)
    deduplicated_df = rows.groupBy(*key).agg(
        F.expr(
            f"{agg_function}(struct({value_columns}), struct({', '.join(order)})) AS _row"
        )
    )
    return deduplicated_df.selectExpr(
        *(name if name in key else f"_row.`{name}`" for name in columns)
    )


def lower_median(rows: DataFrame, column: str) -> float | None:
    """Return the exact median of a column's non-null values, using the lower middle value for an even count.

    Rows are first counted by value. While there are too many distinct values to collect, they are split
    at an approximate median and the half that cannot contain the result is discarded.
    """
    counts, stats = materialize_with_aggregates(
        rows.filter(f"{column} IS NOT NULL")
        .groupBy(F.col(column).alias("value"))
        .count(),
        n_values="count(*)",
        n_rows="coalesce(sum(count), 0)",
    )
    n_values = stats["n_values"]
    target_rank = (stats["n_rows"] + 1) // 2
    while n_values > MAX_COLLECTED_VALUES:
        in_lower_half = (
            F.col("value") <= counts.agg(F.percentile_approx("value", 0.5)).first()[0]
        )
        n_lower_values, n_lower_rows = (
            counts.filter(in_lower_half).agg(F.count("*"), F.sum("count")).first()
        )
        if target_rank <= n_lower_rows:
            counts = counts.filter(in_lower_half)
            n_values = n_lower_values
        else:
            counts = counts.filter(~in_lower_half)
            n_values = n_values - n_lower_values
            target_rank = target_rank - n_lower_rows
    for value, count in sorted(counts.collect()):
        target_rank -= count
        if target_rank <= 0:
            return value
    return None
