"""Image storage backends: individual files in a flat directory, or rows in a table."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, suppress
from functools import cached_property
from itertools import batched
from typing import Protocol

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, LongType, StructField, StructType

from ratingflow.functions import names
from ratingflow.operators.lookup import LookupTable
from ratingflow.session import map_batches
from ratingflow.sources.file_index import FileIndex
from ratingflow.sources.storage import Storage
from ratingflow.sources.tables import repartition_small_scan, estimate_partition_count

_NAMES_PER_BATCH = 10_000
_FILES_PER_BATCH = 256
_INDEX_FOLDER = ".file-index"

ReadFiles = Callable[[pa.RecordBatch], Iterable[bytes]]
# Maps file rows to compact decoded results, using the given reader to load the bytes within each task.
Decode = Callable[[DataFrame, ReadFiles], DataFrame]


def content_column(batch: pa.RecordBatch) -> Iterable[bytes]:
    return batch["content"].to_pylist()


class PictureStore(Protocol):
    def names(self) -> DataFrame:
        """Return one row per ``file_name``."""

    def decode(self, requested_df: DataFrame, decoder: Decode) -> DataFrame:
        """Add the output of ``decoder`` to narrow rows that each reference a distinct, existing file."""


class PictureTable:
    """An image store backed by a table of (file_name, content) rows."""

    def __init__(self, files: DataFrame):
        self._files = files.select("file_name", "content")

    def names(self) -> DataFrame:
        return self._files.select("file_name")

    def decode(self, requested_df: DataFrame, decoder: Decode) -> DataFrame:
        """Decode images map-side. If the requested names are too large to broadcast, decode all images, then join."""
        files_df = repartition_small_scan(self._files, "file_name")
        lookup = LookupTable.of(requested_df, "file_name")
        if lookup.fits_broadcast:
            return decoder(lookup.join(files_df), content_column)
        return decoder(files_df, content_column).join(
            lookup.rows.hint("merge"), "file_name"
        )


class PictureFolder:
    """An image store backed by a directory shared by all executors. Subdirectories are ignored.

    Tasks open files directly because Spark's file sources skip empty files and names that start
    with an underscore or a period, and keep the entire listing in driver memory.

    Listing a flat directory cannot be parallelized, so index large ones with `reindex`. Jobs then
    read file names from the index, which `add` and downloads keep up to date.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = Storage(spark, path).absolute(path)
        self._index = FileIndex(spark, f"{self.path}/{_INDEX_FOLDER}")

    def names(self) -> DataFrame:
        """Return the file names with a sort-merge join hint.

        Spark would otherwise estimate the listing's size from its single seed row and broadcast it.
        """
        return self._held().hint("merge")

    def reindex(self) -> None:
        """Rebuild the file index, creating the directory if needed. Rerun after external writes."""
        self._index.start(
            self._listing()
            if Storage(self.spark, self.path).exists(self.path)
            else None
        )

    def record(self, candidates_df: DataFrame) -> None:
        """Add the candidate files that exist to the index, if there is one. Each ``file_name`` must be valid."""
        if self._index.exists():
            self._index.extend(
                _filter_batches(
                    candidates_df.select("file_name"), FolderReader(self.path).is_file
                )
            )

    def sizes(self) -> DataFrame:
        """Return one row per file with its size in ``n_bytes``, without reading file contents."""
        return _with_computed_column(
            self._held(),
            StructField("n_bytes", LongType()),
            FolderReader(self.path).size,
        )

    def decode(self, requested_df: DataFrame, decoder: Decode) -> DataFrame:
        """Read and decode each requested file in the same task, so its bytes never pass through Spark."""
        reader = FolderReader(self.path)
        repartitioned_df = requested_df.repartition(
            estimate_partition_count(self.spark), "file_name"
        )
        return decoder(
            repartitioned_df,
            lambda batch: map(reader.read, batch["file_name"].to_pylist()),
        )

    def contents(self) -> DataFrame:
        """Return one row per file with its ``content``."""
        return _with_computed_column(
            self._held(),
            StructField("content", BinaryType()),
            FolderReader(self.path).read,
        )

    def holding(
        self, requested_df: DataFrame, exclude: Callable[[str], bool] | None = None
    ) -> DataFrame:
        """Return rows whose ``file_name`` exists and does not match the ``exclude`` predicate.

        File names must be valid. The cost is independent of the number of other files in the directory.
        """
        reader = FolderReader(self.path)

        def should_include(file_name: str) -> bool:
            return reader.holds(file_name) and not (exclude and exclude(file_name))

        return _filter_batches(requested_df, should_include)

    def add(self, files: DataFrame) -> int:
        """Save (file_name, content) rows as files, skipping existing names, and return the number saved."""
        validated_name = F.when(
            names.is_valid_file_name("file_name"), F.col("file_name")
        ).otherwise(
            F.raise_error(F.concat(F.lit("not a legal file name: "), "file_name"))
        )
        with self.writer() as writer:

            def save_batches(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                for batch in batches:
                    n_saved_in_batch = sum(
                        writer.save(row["file_name"], row["content"])
                        for row in batch.to_pylist()
                    )
                    yield pa.record_batch({"n_saved": [n_saved_in_batch]})

            counts_df = map_batches(
                files.select(validated_name.alias("file_name"), "content"),
                save_batches,
                "n_saved bigint",
            )
            n_saved = counts_df.agg(F.sum("n_saved")).first()[0] or 0
        self.record(files)
        return n_saved

    @contextmanager
    def writer(self) -> Iterator[AtomicFolderWriter]:
        """Create the directory if needed and yield a writer with its own temporary staging subdirectory."""
        writer = AtomicFolderWriter.create(self.path, f".incoming-{uuid.uuid4().hex}")
        filesystem, root = writer.location
        try:
            yield writer
        finally:
            with suppress(
                OSError
            ):  # Tasks from a failed job may still be writing to the staging directory.
                filesystem.delete_dir(f"{root}/{writer.incoming}")

    def _held(self) -> DataFrame:
        return self._index.names() if self._index.exists() else self._listing()

    def _listing(self) -> DataFrame:
        """List file names in a single task, since a flat listing cannot be split, then repartition them."""
        reader = FolderReader(self.path)

        def list_names(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in batched(reader.names(), _NAMES_PER_BATCH):
                yield pa.record_batch({"file_name": chunk})

        listing_df = map_batches(
            self.spark.range(1, numPartitions=1), list_names, "file_name string"
        )
        return listing_df.repartition(estimate_partition_count(self.spark), "file_name")


def _filter_batches(df: DataFrame, predicate: Callable[[str], bool]) -> DataFrame:
    return (
        _with_computed_column(df, StructField("_passes", BooleanType()), predicate)
        .filter("_passes")
        .drop("_passes")
    )


def _with_computed_column(
    df: DataFrame, field: StructField, compute_value: Callable[[str], object]
) -> DataFrame:
    def add_column(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _FILES_PER_BATCH):
                chunk = batch.slice(start, _FILES_PER_BATCH)
                yield chunk.append_column(
                    field.name,
                    pa.array(map(compute_value, chunk["file_name"].to_pylist())),
                )

    repartitioned_df = df.repartition(
        estimate_partition_count(df.sparkSession), "file_name"
    )
    return map_batches(repartitioned_df, add_column, StructType([*df.schema, field]))


class FolderReader:
    """Reads a directory's files directly from within a Spark task."""

    def __init__(self, uri: str):
        self.uri = uri

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "location"}

    @cached_property
    def location(self) -> tuple[fs.FileSystem, str]:
        scheme, _, path = self.uri.partition(":")
        if scheme == "file":
            return fs.LocalFileSystem(), "/" + path.lstrip("/")
        return fs.FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else self.uri)

    def names(self) -> Iterator[str]:
        filesystem, root = self.location
        if isinstance(filesystem, fs.LocalFileSystem):
            with os.scandir(root) as entries:
                yield from (entry.name for entry in entries if entry.is_file())
        else:
            yield from (
                info.base_name
                for info in filesystem.get_file_info(fs.FileSelector(root))
                if info.is_file
            )

    def holds(self, file_name: str) -> bool:
        filesystem, root = self.location
        return (
            filesystem.get_file_info(f"{root}/{file_name}").type != fs.FileType.NotFound
        )

    def is_file(self, file_name: str) -> bool:
        filesystem, root = self.location
        return filesystem.get_file_info(f"{root}/{file_name}").is_file

    def size(self, file_name: str) -> int:
        filesystem, root = self.location
        return filesystem.get_file_info(f"{root}/{file_name}").size

    def read(self, file_name: str) -> bytes:
        filesystem, root = self.location
        with filesystem.open_input_file(f"{root}/{file_name}") as source:
            return source.readall()


class AtomicFolderWriter(FolderReader):
    """Writes files atomically, so each becomes visible only once it is fully written."""

    def __init__(self, uri: str, staging_dir: str):
        super().__init__(uri)
        self.incoming = staging_dir

    @classmethod
    def create(cls, uri: str, staging_dir: str) -> AtomicFolderWriter:
        """Return a writer, creating the directory and its staging subdirectory if needed."""
        writer = cls(uri, staging_dir)
        filesystem, root = writer.location
        filesystem.create_dir(f"{root}/{staging_dir}")
        return writer

    def save(self, file_name: str, content: bytes) -> bool:
        """Write the file, or return False if it already exists. This makes task retries idempotent."""
        if self.holds(file_name):
            return False
        self.put(file_name, content)
        return True

    def put(self, file_name: str, content: bytes) -> None:
        filesystem, root = self.location
        staging_path = f"{root}/{self.incoming}/{uuid.uuid4().hex}"
        with filesystem.open_output_stream(staging_path, compression=None) as target:
            target.write(content)
        filesystem.move(staging_path, f"{root}/{file_name}")
