"""Catalogue preparation and reconciliation against stored images."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.operators import assets, images, preparation, sampling, support
from ratingflow.operators.lookup import join_lookup
from ratingflow.plans.shop import read_cleaner, read_pictures
from ratingflow.sources.pictures import PictureFolder
from ratingflow.sources.tables import read_repartitioned, read_table


def prepare_products(
    spark: SparkSession, data_dir: str, picture_folder: str | None = None
) -> DataFrame:
    """Return cleaned text and a standardised image vector for each item with text and a readable image.

    Images are read from the flat ``picture_folder`` if given, otherwise from the image_files table.
    """
    pictures = (
        PictureFolder(spark, picture_folder)
        if picture_folder
        else read_pictures(spark, data_dir)
    )
    products = read_table(spark, data_dir, "products")
    catalogue = preparation.Catalogue.prepare(
        products, pictures, read_cleaner(spark, data_dir)
    )
    images.report_unreadable(catalogue.unreadable)
    return catalogue.standardized().rows.select(
        "item_id", "product_row", "item_text", "image_vec"
    )


def combine_product_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and combine each catalogue row's title, brand and description into ``item_text``."""
    products = read_repartitioned(spark, data_dir, "products", "product_row").filter(
        preparation.HAS_PRODUCT_TEXT
    )
    combined = preparation.with_item_text(products, read_cleaner(spark, data_dir))
    return combined.select("product_row", "item_id", "item_text")


def product_drop_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each catalogue row as kept or with its drop reason, and add the review count for its item id."""
    products = read_table(spark, data_dir, "products")
    image_checks = preparation.validate_item_images(
        products, read_pictures(spark, data_dir)
    )
    product_rows = products.selectExpr(
        "product_row", "item_id", f"{preparation.HAS_PRODUCT_TEXT} AS has_text"
    )
    items = (
        product_rows.groupBy("item_id")
        .agg(F.expr("min(product_row) FILTER (WHERE has_text) AS first_row"))
        .join(
            image_checks.selectExpr("item_id", "problem IS NULL AS readable"),
            "item_id",
            "left",
        )
        .join(
            support.count_by_key(
                read_table(spark, data_dir, "reviews"), "item_id", "n_reviews"
            ),
            "item_id",
            "left",
        )
    )
    outcome_expr = """
        CASE WHEN NOT has_text THEN 'no_text' WHEN item_id IS NULL THEN 'no_id'
             WHEN product_row > first_row THEN 'repeat' WHEN readable IS NULL THEN 'no_file'
             WHEN readable THEN 'kept' ELSE 'unreadable' END AS outcome"""
    joined = join_lookup(product_rows, items, "item_id", "left")
    return joined.selectExpr(
        "product_row", "item_id", outcome_expr, "coalesce(n_reviews, 0) AS n_reviews"
    )


def sample_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag a seeded random sample of exactly half of the catalogue rows."""
    products = read_table(spark, data_dir, "products").select("product_row", "item_id")
    flagged, sample_size = sampling.mark_sample(products, "product_row", 0.5)
    return flagged.selectExpr("*", f"{sample_size}L AS sample_size")


def image_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalogue row's image URL, preferring high resolution, and its target file name."""
    return assets.build_manifest(read_table(spark, data_dir, "products"))


def find_pending_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files in the manifest that are not yet stored, as a dry run of the download."""
    return assets.get_pending_downloads(
        image_manifest(spark, data_dir), read_pictures(spark, data_dir).names()
    )


def match_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each catalogue row to its stored image file. For duplicate ids, only the first row is matched."""
    products = read_table(spark, data_dir, "products").select("product_row", "item_id")
    return assets.match_products_to_files(
        products, read_pictures(spark, data_dir).names()
    )


def asset_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each id as a product with a file, a product without a file, or an orphan file."""
    files = read_table(spark, data_dir, "image_files").selectExpr(
        "file_name", "length(content) AS n_bytes"
    )
    return assets.compute_coverage(read_table(spark, data_dir, "products"), files)
