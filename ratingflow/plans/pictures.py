"""Image storage, decoding and embedding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.functions import names
from ratingflow.operators import assets, images, scaling
from ratingflow.operators.conv_network import ConvNetwork
from ratingflow.operators.images import Embedder, ImageModel, OnnxImageModel
from ratingflow.operators.patch_network import PatchNetwork
from ratingflow.plans.shop import read_pictures
from ratingflow.session import materialize, make_scratch_path
from ratingflow.sources.pictures import PictureFolder
from ratingflow.sources.tables import read_repartitioned, read_table


def list_assets(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the images as individual files in a flat folder, and list each file's stem, extension and size."""
    pictures = PictureFolder(spark, folder or make_scratch_path(spark, "pictures"))
    pictures.reindex()
    pictures.add(_files(spark, data_dir))
    name_cols = names.stem("file_name").alias("stem"), names.file_extension(
        "file_name"
    ).alias("suffix")
    return pictures.sizes().select("file_name", *name_cols, "n_bytes")


def read_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each file decodes to a complete image and, if so, its dimensions and channel sums."""
    summaries = Embedder().summarize(_files(spark, data_dir))
    return summaries.selectExpr(
        "file_name",
        "problem IS NULL AS readable",
        "width",
        "height",
        "sum_red",
        "sum_green",
        "sum_blue",
    )


def recover_truncated_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed every file, decoding truncated images as far as possible and padding the rest with black.

    ``state`` is complete, recovered or unreadable, and ``rows_read`` is the number of pixel rows decoded.
    """
    size_cols = ("width", "height", "rows_read")
    embedded = Embedder(allow_truncated=True).embed(
        _files(spark, data_dir), facts=("complete", *size_cols)
    )
    state_expr = "CASE WHEN complete THEN 'complete' WHEN NOT complete THEN 'recovered' ELSE 'unreadable' END AS state"
    return embedded.selectExpr("file_name", state_expr, *size_cols, "image_vec")


def image_tensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each readable image to a 32 x 32 RGB model input tensor, flattened in row-major order."""
    return (
        Embedder()
        .tensors(_files(spark, data_dir))
        .filter("problem IS NULL")
        .select("file_name", "pixels")
    )


def embed_images(
    spark: SparkSession, data_dir: str, embedder: Embedder = Embedder()
) -> DataFrame:
    """Compute an embedding for each readable image. The default model returns 48 block means."""
    embedded = materialize(embedder.embed(_files(spark, data_dir)))
    images.report_unreadable(embedded)
    return embedded.filter("problem IS NULL").select("file_name", "image_vec")


def embed_images_pretrained(
    spark: SparkSession, data_dir: str, onnx_path: str | None = None
) -> DataFrame:
    """Extract features from each product image with a pretrained convolutional network.

    The network is loaded from ``onnx_path`` (a model without a classifier head) if given, otherwise
    from the image_network table.
    """
    if onnx_path:
        return _embed_product_images(spark, data_dir, OnnxImageModel(spark, onnx_path))
    return _embed_product_images(
        spark, data_dir, ConvNetwork(read_table(spark, data_dir, "image_network"))
    )


def embed_images_by_patches(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Extract 1,280 colour and texture features per product image, for use when no pretrained network is available.

    The first run learns the filters from the images and saves them in ``folder`` for later runs to reuse.
    """
    network = PatchNetwork.stored(
        _files(spark, data_dir), folder or make_scratch_path(spark, "patch-filters")
    )
    return _embed_product_images(spark, data_dir, network)


def standardize_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-dimension z-score of every finite element in the precomputed image embeddings."""
    vectors = read_table(spark, data_dir, "embeddings")
    z_score = scaling.Scaler.fit(vectors, "embedding").z_score(
        F.col("value"), F.col("dim")
    )
    return scaling.explode_finite_elements(vectors, "embedding").select(
        "vec_id", "dim", z_score.alias("z")
    )


def _embed_product_images(
    spark: SparkSession, data_dir: str, model: ImageModel
) -> DataFrame:
    pictures = read_pictures(spark, data_dir)
    items = read_table(spark, data_dir, "products").select("item_id").distinct()
    embedded = pictures.decode(
        items.join(assets.select_file_per_item(pictures.names()), "item_id"),
        Embedder(model).embed,
    )
    return embedded.filter("problem IS NULL").select(
        "item_id", "file_name", "image_vec"
    )


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_repartitioned(spark, data_dir, "image_files", "file_name").select(
        "file_name", "content"
    )
