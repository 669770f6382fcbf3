"""Tables stored as numbered version directories, so that an interrupted write never exposes partial data."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession

from ratingflow.sources.storage import Storage


class VersionedTable:
    """A table of ``v<number>-<token>`` directories under one path. A marker file commits each version.

    Read the latest version of a snapshot table, or all versions of an append-only table. Nothing is
    overwritten or deleted, and uncommitted output from an interrupted writer is never read.
    Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        marker: str = "_SUCCESS",
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.marker = marker
        self.storage = Storage(spark, path)

    def versions(self, number: int | None = None) -> dict[int, str]:
        """Map committed version numbers to their directories, optionally restricted to version ``number``."""
        version_glob = "[0-9]*" if number is None else f"{number:06d}"
        markers = self.storage.glob(f"{self.path}/v{version_glob}-*/{self.marker}")
        folders = [marker.rpartition("/")[0] for marker in markers]
        return {
            int(folder.rpartition("/v")[2].partition("-")[0]): folder
            for folder in folders
        }

    def latest_folder(self) -> str | None:
        versions = self.versions()
        return versions[max(versions)] if versions else None

    def new_folder(self, number: int | None = None) -> str:
        """Return a unique output path for version ``number``, which defaults to the next version."""
        if number is None:
            number = max(self.versions(), default=0) + 1
        return f"{self.path}/v{number:06d}-{uuid.uuid4().hex[:8]}"

    def write(self, df: DataFrame, number: int | None = None) -> DataFrame:
        """Write a version and read it back. The write is skipped if version ``number`` is already committed."""
        folder = self.versions(number).get(number) if number is not None else None
        if folder is None:
            folder = self.new_folder(number)
            df.write.parquet(folder)
        return self.spark.read.schema(df.schema).parquet(folder)

    def read_latest(self) -> DataFrame | None:
        folder = self.latest_folder()
        return self._read([folder]) if folder else None

    def read_all(self, after: float = -math.inf, before: float = math.inf) -> DataFrame:
        """Read all versions numbered between ``after`` and ``before``, both exclusive."""
        return self._read(
            [
                folder
                for number, folder in self.versions().items()
                if after < number < before
            ]
        )

    def _read(self, folders: list[str]) -> DataFrame:
        if self.schema is not None:
            return self.spark.read.schema(self.schema).parquet(*folders)
        if not folders:
            raise FileNotFoundError(f"{self.path} has no complete version")
        return self.spark.read.parquet(*folders)
