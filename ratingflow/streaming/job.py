"""Base classes and helpers for restartable streaming jobs with exactly-once output."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratingflow.operators.ranking import last_per_key
from ratingflow.session import map_batches, materialize, settings_applied
from ratingflow.sources import dumps
from ratingflow.sources.tables import SCHEMAS
from ratingflow.sources.versions import VersionedTable

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def read_table_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files recursively from ``path``, using the named table's schema."""
    reader = spark.readStream.schema(SCHEMAS[table]).option("recursiveFileLookup", True)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(path)


class StreamJob(ABC):
    """Base class for a streaming job that stores its checkpoint and tables under one directory.

    Each micro-batch adds one version to each table, numbered by batch ID and containing only its own rows.
    Writes are idempotent: a batch replayed after a restart skips the versions it has already committed.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(
        self, stream: DataFrame, state_partitions: int | None = None, **trigger
    ) -> StreamingQuery:
        """Start the query or resume it from its checkpoint. ``trigger`` is passed to `DataStreamWriter.trigger`.

        ``state_partitions`` defaults to the session's shuffle partition count and cannot change after the first run.
        """
        writer = self.transform(stream).writeStream.outputMode(self.output_mode)
        writer = writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        # Materialize the batch so its stateful operators run exactly once, even if write_batch skips work.
        writer = writer.foreachBatch(
            lambda batch_df, batch_id: self.write_batch(materialize(batch_df), batch_id)
        )
        with settings_applied(
            self.spark,
            {_SHUFFLE_PARTITIONS_KEY: state_partitions} if state_partitions else {},
        ):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame, state_partitions: int | None = None) -> None:
        """Process all available data, then stop."""
        self.start(stream, state_partitions, availableNow=True).awaitTermination()

    def table(self, name: str, schema: str | None = None) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/{name}", schema)

    @abstractmethod
    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, whose state is managed by Spark."""

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output table as of the last committed batch."""


class KeyedStreamJob(StreamJob):
    """A streaming aggregation by ``key``. Batches write their updated rows; reads return the latest row per key.

    Changes are periodically compacted into a snapshot, which bounds the data merged on read.
    """

    output_mode = "update"
    batches_per_snapshot = 200
    key: str

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table("changes").write(
            batch_df.withColumn("batch", F.lit(batch_id).cast("bigint")), batch_id
        )
        if (batch_id + 1) % self.batches_per_snapshot == 0:
            self.table("snapshots").write(self._merged(), batch_id)

    def result(self) -> DataFrame:
        return self._merged().drop("batch")

    def _merged(self) -> DataFrame:
        snapshot_version = max(self.table("snapshots").versions(), default=None)
        if snapshot_version is None:
            df = self.table("changes").read_all()
        else:
            df = self.table("snapshots").read_all(after=snapshot_version - 1)
            df = df.union(
                self.table("changes", df.schema.toDDL()).read_all(
                    after=snapshot_version
                )
            )
        return last_per_key(df, [self.key], ["batch"])


def deduplicate_stream(stream: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Deduplicate by ``key_columns``, keeping the first row seen. No watermark is set, so late rows are accepted.

    Spark's stateful deduplication does no partial aggregation before its shuffle, so each Arrow batch is
    deduplicated map-side first. Otherwise, a row that is resent repeatedly would overload one state partition.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(key_columns)).append_column(
                "place", pa.array(np.arange(len(batch)))
            )
            first_indices = indexed_keys.group_by(
                key_columns, use_threads=False
            ).aggregate([("place", "min")])
            yield batch.take(first_indices["place_min"].to_numpy())

    return map_batches(stream, deduplicate_batches, stream.schema).dropDuplicates(
        list(key_columns)
    )


def parse_new_lines(stream: DataFrame, dump_format: dumps.DumpFormat) -> DataFrame:
    """Deduplicate lines by ``line_id``, however late the duplicates arrive, and parse them."""
    return dumps.parse_lines(deduplicate_stream(stream, ["line_id"]), dump_format)
