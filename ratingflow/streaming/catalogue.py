"""Streaming jobs for incoming catalogue lines and image files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.functions import names
from ratingflow.operators import assets, merging
from ratingflow.operators.harvest import harvest
from ratingflow.operators.images import Embedder
from ratingflow.sources import dumps
from ratingflow.sources.pictures import PictureFolder
from ratingflow.sources.transport import HttpTransport, Transport
from ratingflow.streaming.job import KeyedStreamJob, StreamJob, parse_new_lines

_DELIVERY_ORDER = ("received_at", "line_id")


class CatalogueUpsert(KeyedStreamJob):
    """Maintains the latest record per item by ``received_at``, even when lines arrive out of order."""

    key = "item_id"

    def transform(self, stream: DataFrame) -> DataFrame:
        valid_df = dumps.select_valid_rows(
            parse_new_lines(stream, dumps.PRODUCTS)
        ).filter("item_id IS NOT NULL")
        latest_record = F.max_by(
            F.struct("line_id", *merging.CATALOGUE.values), F.struct(*_DELIVERY_ORDER)
        )
        latest_df = valid_df.groupBy("item_id").agg(
            latest_record.alias("latest"), F.expr("count(*) AS n_versions")
        )
        return latest_df.select("item_id", "latest.*", "n_versions")


class ImageVectors(KeyedStreamJob):
    """Maintains, per file stem, the embedding of the file whose name sorts first; null if it is unreadable."""

    key = "stem"

    def __init__(
        self, spark: SparkSession, folder: str, embedder: Embedder = Embedder()
    ):
        super().__init__(spark, folder)
        self._embedder = embedder

    def transform(self, stream: DataFrame) -> DataFrame:
        embeddings_df = self._embedder.embed(stream.select("file_name", "content"))
        return embeddings_df.groupBy(names.stem("file_name").alias("stem")).agg(
            F.expr("count(*) AS n_files"),
            F.expr("min(file_name) AS file_name"),
            F.expr("min_by(image_vec, file_name) AS image_vec"),
        )


class PictureHarvest(StreamJob):
    """Downloads the images referenced by catalogue lines, which must arrive in ``received_at`` order.

    Each line's outcome is written to the ``outcomes`` table. Until that commit, a batch records a receipt
    for each saved file, so that after a restart it can report those files without downloading them again.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        pictures: PictureFolder,
        transport: Transport = HttpTransport(),
    ):
        super().__init__(spark, folder)
        self._pictures = pictures
        self._transport = transport

    def transform(self, stream: DataFrame) -> DataFrame:
        return assets.build_manifest(
            dumps.select_valid_rows(parse_new_lines(stream, dumps.PRODUCTS)),
            keep=_DELIVERY_ORDER,
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        outcomes = self.table("outcomes")
        if outcomes.versions(batch_id):
            return
        receipts = PictureFolder(self.spark, f"{self.folder}/receipts/batch-{batch_id}")
        is_first_attempt = not outcomes.storage.exists(receipts.path)
        outcomes.write(
            harvest(
                batch_df,
                self._pictures,
                self._transport,
                _DELIVERY_ORDER,
                receipt_folder=receipts,
            ),
            batch_id,
        )
        if is_first_attempt:
            outcomes.storage.discard(receipts.path)

    def result(self) -> DataFrame:
        saved_df = self.table("outcomes").read_all().filter("outcome = 'saved'")
        return saved_df.select("file_name", "line_id", "url", "n_bytes", "sha256")
