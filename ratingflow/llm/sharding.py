"""Build evenly sized shards that co-locate similar documents, using a k-d tree (Bentley 1975) in pure Spark SQL.

All cells of a tree level are split at once, each at the exact byte-weighted median of its widest dimension.
Only a few numeric columns per document are sorted. The text is read once and shuffled only on write.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from ratingflow.llm.corpus import deduplicate_by_key
from ratingflow.operators.ranking import add_row_numbers
from ratingflow.session import materialize, materialize_with_aggregates

# Capped because tables with one row per cell are broadcast.
MAX_SHARDS = 1 << 21
# Exact duplicates stay together as long as their total size is at most this fraction of a shard.
_WHOLE_GROUP_SHARE = 0.02


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[Column | str],
    target_bytes: int = 1 << 30,
    n_shards: int | None = None,
) -> DataFrame:
    """Return a manifest of ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` (0-based index in the shard).

    Cells are split until they hold ``target_bytes``, or the total size divided by ``n_shards`` if given.
    A document's size is its UTF-8 byte length plus one, and null text is treated as empty. Shard sizes deviate
    from the mean by less than the largest document or 2% of the mean. Identical texts share a shard unless their
    total size exceeds both limits. Ties are split at the median, even if all rows are tied.

    Numeric and temporal ``dimensions`` are normalised by their global range. Other types have no distance
    metric, so only equal values are co-located. Null and non-finite values sort first. Rows are deduplicated
    by doc_id, null doc_ids are dropped, and other columns are ignored.
    """
    axes = [f"axis_{i}" for i in range(len(dimensions))]
    raw = docs.select(
        "doc_id", F.coalesce("text", F.lit("")).cast("binary"), *dimensions
    ).toDF("doc_id", "text", *axes)
    doc_metadata = raw.selectExpr(
        "doc_id",
        "length(text) + 1L AS size",
        "crc32(text) AS text_crc32",
        "xxhash64(text) AS content",
        *(
            f"{_coordinate_sql(axis, raw.schema[axis].dataType)} AS {axis}"
            for axis in axes
        ),
    )
    unique_docs = deduplicate_by_key(materialize(doc_metadata), "doc_id")
    ranges = (f"coalesce(max({axis}) - min({axis}), 0)" for axis in axes)
    total_bytes, max_doc_bytes, *ranges = unique_docs.selectExpr(
        "coalesce(sum(size), 0)", "coalesce(max(size), 0)", *ranges
    ).first()
    n_shards = (
        max(1, math.ceil(total_bytes / target_bytes)) if n_shards is None else n_shards
    )
    if not axes or not 1 <= n_shards <= MAX_SHARDS:
        raise ValueError(
            f"sharding needs a dimension, and from 1 to {MAX_SHARDS} shards"
        )

    doc_units = materialize(
        _assign_units(
            unique_docs,
            max(max_doc_bytes, int(_WHOLE_GROUP_SHARE * total_bytes / n_shards)),
        )
    )
    # Each cell is identified by its first shard and tracks the number of shards it covers.
    root = doc_units.filter("doc_id = unit").selectExpr(
        "unit", "weight", "content", *axes, "0 AS shard", f"{n_shards} AS n_shards"
    )
    # Materialize the root, or Spark constant-folds its join key and falls back to a nested loop join.
    cells = materialize(root)
    for _ in range((n_shards - 1).bit_length()):
        cells = _bisect_cells(cells, dict(zip(axes, ranges)))

    assignments = doc_units.join(cells.select("unit", "shard"), "unit").select(
        "doc_id", "size", "text_crc32", "shard"
    )
    numbered = add_row_numbers(assignments, ["shard", "doc_id"], "slot")
    offsets = numbered.groupBy("shard").agg(F.min("slot").alias("first_slot"))
    return numbered.join(F.broadcast(offsets), "shard").selectExpr(
        *assignments.columns, "slot - first_slot AS slot"
    )


def write_shards(docs: DataFrame, manifest: DataFrame, path: str) -> None:
    """Write a new Parquet table partitioned by ``shard``, with each partition sorted by ``slot``."""
    sharded = docs.drop("shard", "slot").join(
        manifest.select("doc_id", "shard", "slot"), "doc_id"
    )
    sharded.repartition("shard").sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)


def _coordinate_sql(column: str, data_type: DataType) -> str:
    if isinstance(data_type, (NumericType, BooleanType)):
        return f"if(abs(double({column})) < double('Infinity'), double({column}), NULL)"
    if isinstance(data_type, (DateType, TimestampType, TimestampNTZType)):
        return f"double(unix_micros(timestamp({column})))"
    return f"if({column} IS NULL, NULL, double(xxhash64({column})))"


def _assign_units(docs: DataFrame, max_weight: int) -> DataFrame:
    """Add ``unit``, the smallest doc_id of the documents that must share a shard, and ``weight``, their total size."""
    groups = docs.groupBy("content").agg(
        F.min("doc_id").alias("first_id"), F.sum("size").alias("group_size")
    )
    group_fits = f"group_size <= {max_weight}"
    return docs.join(materialize(groups), "content").selectExpr(
        *docs.columns,
        f"if({group_fits}, first_id, doc_id) AS unit",
        f"if({group_fits}, group_size, size) AS weight",
    )


def _bisect_cells(cells: DataFrame, ranges: dict[str, float]) -> DataFrame:
    """Split every cell in two. Cells with an odd shard count are split in proportion to the shards on each side."""
    widths = (
        F.nvl(F.try_divide(F.max(axis) - F.min(axis), F.lit(extent)), F.lit(0))
        for axis, extent in ranges.items()
    )
    split_axes = cells.groupBy("shard").agg(F.array(*widths).alias("widths"))
    split_axes = split_axes.selectExpr(
        "shard", "int(array_position(widths, array_max(widths))) AS widest"
    )
    sort_key = F.element_at(F.array(*ranges), F.col("widest"))
    sorted_cells = cells.join(F.broadcast(split_axes), "shard").orderBy(
        "shard", sort_key, "content", "unit"
    )
    indexed_cells = materialize(
        sorted_cells.selectExpr(
            *cells.columns,
            "spark_partition_id() AS part",
            "monotonically_increasing_id() AS place",
        )
    )
    is_right_child = "place >= first_right"
    child_columns = {
        "shard": F.expr(f"if({is_right_child}, shard + int(n_shards DIV 2), shard)"),
        "n_shards": F.expr(f"int((n_shards + int({is_right_child})) DIV 2)"),
    }
    medians = F.broadcast(materialize(_weighted_medians(indexed_cells)))
    return (
        indexed_cells.join(medians, "shard")
        .withColumns(child_columns)
        .select(*cells.columns)
    )


def _weighted_medians(indexed_cells: DataFrame) -> DataFrame:
    """Return each cell's split point: the position at which its right child starts.

    Per-partition totals locate the sorted partition containing the median, so only its rows need a cumulative sum.
    """
    cell_window = Window.partitionBy("shard")
    partition_weights = indexed_cells.groupBy("shard", "n_shards", "part").agg(
        F.sum("weight").alias("weight")
    )
    target_weight = F.floor(
        F.sum("weight").over(cell_window) * F.expr("(n_shards DIV 2) / n_shards")
    )
    remaining_weight = (
        target_weight
        - F.sum("weight").over(cell_window.orderBy("part"))
        + F.col("weight")
    )
    median_partitions = partition_weights.withColumn(
        "lacking", remaining_weight
    ).filter("0 <= lacking AND lacking < weight")
    candidates = indexed_cells.join(
        F.broadcast(median_partitions.select("shard", "part", "lacking")),
        ["shard", "part"],
    )
    midpoints = candidates.withColumn(
        "middle",
        F.sum("weight").over(cell_window.orderBy("place")) - F.col("weight") / 2,
    )
    return midpoints.groupBy("shard").agg(
        F.expr("min(place) + count_if(middle < lacking) AS first_right")
    )
