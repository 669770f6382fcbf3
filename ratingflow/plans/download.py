"""Download the images referenced by a catalogue dump into a folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ratingflow.operators import assets
from ratingflow.operators.cleaning import TextCleaner
from ratingflow.operators.harvest import harvest
from ratingflow.operators.images import Embedder, report_unreadable
from ratingflow.operators.preparation import Catalogue
from ratingflow.sources import dumps
from ratingflow.sources.pictures import PictureFolder
from ratingflow.sources.transport import HttpTransport, Transport

URL_KEYS = ("imageURLHighRes", "imageURL")
ID_KEY = "asin"


def download_pictures(
    spark: SparkSession,
    catalogue_path: str,
    picture_folder: str,
    url_keys: Sequence[str] = URL_KEYS,
    id_key: str = ID_KEY,
    row_key: str | None = None,
    transport: Transport = HttpTransport(),
    connections: int | None = None,
    retry: bool = False,
) -> DataFrame:
    """Download each catalogue line's image unless it is already stored, and return every line's outcome.

    ``url_keys`` are the JSON keys of the URL lists, in priority order. The job is resumable: a rerun skips
    saved files and retries missing and failed ones. See `harvest` for ``connections`` and for ``retry``,
    which is passed as ``ask_again``.
    """
    url_fields = tuple(
        dumps.Field(key, f"urls_{index}", dumps.URLS)
        for index, key in enumerate(url_keys)
    )
    dump_format = dumps.DumpFormat(
        "products", (dumps.Field(id_key, "item_id", dumps.ID), *url_fields)
    )
    products = dumps.read_dump(
        spark, catalogue_path, dump_format, "product_row", row_key
    )
    manifest = assets.build_manifest(
        products, url_columns=[field.column for field in url_fields]
    )
    folder = PictureFolder(spark, picture_folder)
    return harvest(
        manifest, folder, transport, connections=connections, ask_again=retry
    )


def download_and_prepare(
    products: DataFrame,
    folder: PictureFolder,
    cleaner: TextCleaner,
    transport: Transport = HttpTransport(),
    embedder: Embedder = Embedder(),
) -> DataFrame:
    """Download missing images to ``folder``, then prepare the products. ``fetched`` flags the new downloads."""
    outcomes = harvest(assets.build_manifest(products), folder, transport)
    catalogue = Catalogue.prepare(products, folder, cleaner, embedder)
    report_unreadable(catalogue.unreadable)
    downloaded = outcomes.filter("outcome = 'saved'").selectExpr(
        "file_name", "true AS fetched"
    )
    return (
        catalogue.standardized()
        .rows.join(downloaded, "file_name", "left")
        .fillna(False, "fetched")
    )


def build_folder_inventory(
    folder: PictureFolder, existing_files: DataFrame
) -> DataFrame:
    """Return each file's size, SHA-256 and ``origin``: 'held' if in ``existing_files``, otherwise 'fetched'."""
    files = folder.contents()
    checksums = files.selectExpr(
        "file_name",
        "bigint(length(content)) AS n_bytes",
        "sha2(content, 256) AS sha256",
    )
    inventory = checksums.join(
        existing_files.selectExpr("file_name", "'held' AS origin"), "file_name", "left"
    )
    return inventory.fillna("fetched", "origin").select(
        "file_name", "origin", "n_bytes", "sha256"
    )
