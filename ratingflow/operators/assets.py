"""Match image files to products and identify pending downloads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.functions import names

URL_COLUMNS = ("image_urls_hi", "image_urls")


def build_manifest(
    products_df: DataFrame,
    keep: Sequence[str] = ("product_row",),
    url_columns: Sequence[str] = URL_COLUMNS,
) -> DataFrame:
    """Return the ``url`` and target ``file_name`` for each product row that has an ID and an image URL."""
    urls_df = products_df.select(
        *keep, "item_id", names.first_url(*url_columns).alias("url")
    )
    file_name = F.concat("item_id", names.url_extension("url"))
    return urls_df.dropna(subset=["item_id", "url"]).withColumn("file_name", file_name)


def get_pending_downloads(
    manifest_df: DataFrame, existing_files_df: DataFrame
) -> DataFrame:
    """Return the first manifest row for each file not yet downloaded, with its row and distinct URL counts."""
    per_url_df = manifest_df.groupBy("file_name", "url").agg(
        F.expr("min(struct(product_row, item_id, url)) AS earliest"),
        F.expr("count(*) AS n_rows"),
    )
    per_file_df = per_url_df.groupBy("file_name").agg(
        F.expr("min(earliest) AS earliest"),
        F.expr("sum(n_rows) AS n_rows"),
        F.expr("count(*) AS n_urls"),
    )
    pending_df = per_file_df.join(existing_files_df, "file_name", "left_anti")
    return pending_df.select(
        "file_name", "earliest.item_id", "earliest.url", "n_rows", "n_urls"
    )


def select_file_per_item(files_df: DataFrame) -> DataFrame:
    """Return the lexicographically first ``file_name`` for each item, using the file stem as ``item_id``."""
    return files_df.groupBy(names.stem("file_name").alias("item_id")).agg(
        F.expr("min(file_name) AS file_name")
    )


def match_products_to_files(products_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Add ``file_name`` to the first row for each ID. It is null for duplicate rows and IDs without a file."""
    first_rows_df = products_df.groupBy("item_id").agg(
        F.expr("min(product_row) AS product_row")
    )
    matched_df = first_rows_df.join(select_file_per_item(files_df), "item_id").drop(
        "item_id"
    )
    return products_df.join(matched_df, "product_row", "left")


def compute_coverage(products_df: DataFrame, file_sizes_df: DataFrame) -> DataFrame:
    """Report whether each product ID or file stem appears in the catalogue, the folder or both, with counts."""
    catalogue_df = products_df.selectExpr(
        "item_id AS asset_id", "false AS is_file", "0L AS n_bytes"
    ).dropna()
    files_df = file_sizes_df.select(
        names.stem("file_name").alias("asset_id"), F.expr("true AS is_file"), "n_bytes"
    )
    counts_df = (
        catalogue_df.unionByName(files_df)
        .groupBy("asset_id")
        .agg(
            F.expr("count_if(NOT is_file) AS n_product_rows"),
            F.expr("count_if(is_file) AS n_files"),
            F.expr("sum(n_bytes) AS n_bytes"),
        )
    )
    state_expr = "CASE WHEN n_files = 0 THEN 'no_file' WHEN n_product_rows = 0 THEN 'orphan' ELSE 'both' END AS state"
    return counts_df.selectExpr(
        "asset_id", state_expr, "n_product_rows", "n_files", "n_bytes"
    )
