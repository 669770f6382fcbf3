"""Decode, resize and embed the ``content`` column of image files. Corrupt files never fail the job."""

from __future__ import annotations

import hashlib
import logging
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from ratingflow.functions import batches
from ratingflow.operators.lookup import join_lookup
from ratingflow.session import (
    map_batches,
    materialize,
    materialize_with_aggregates,
    make_scratch_path,
)
from ratingflow.sources import pixels
from ratingflow.sources.pictures import AtomicFolderWriter, ReadFiles, content_column
from ratingflow.sources.storage import Storage
from ratingflow.sources.versions import VersionedTable

logger = logging.getLogger(__name__)

ImageModel = Callable[[np.ndarray], np.ndarray]
"""Maps a float array of shape (n, height, width, 3) with values in [0, 255] to n outputs of any shape."""

_IMAGE_BATCH_SIZE = 256
# Formats supported by Spark's image data source. Files are loaded in chunks because the driver lists them.
_SPARK_FORMATS = {"JPEG", "PNG", "GIF", "BMP", "TIFF"}
_FILES_PER_LISTING = 500_000
_HANDOFF_PREFIX = "handed over as "
_METADATA_FIELDS = {
    "complete": (pa.bool_(), lambda image: image.complete),
    "width": (pa.int32(), lambda image: image.width),
    "height": (pa.int32(), lambda image: image.height),
    "rows_read": (pa.int32(), lambda image: image.rows_read),
    "sum_red": (pa.int64(), lambda image: int(image.sums[0])),
    "sum_green": (pa.int64(), lambda image: int(image.sums[1])),
    "sum_blue": (pa.int64(), lambda image: int(image.sums[2])),
}


def block_means(tensors: np.ndarray, grid: int = 4) -> np.ndarray:
    """Average-pool each channel over a square grid of blocks. This is the default image model."""
    n, height, width, channels = tensors.shape
    blocks = tensors.reshape(n, grid, height // grid, grid, width // grid, channels)
    return blocks.mean(axis=2, dtype=np.float64).mean(axis=3)


class OnnxImageModel:
    """A pretrained network from an ONNX file, such as an EfficientNet without its classification head.

    Expects channels-last input. The file is broadcast once and loaded once per task.
    """

    MAX_BYTES = 1 << 30

    def __init__(self, spark: SparkSession, path: str):
        storage = Storage(spark, path)
        if storage.size(path) > self.MAX_BYTES:
            raise ValueError(f"{path} is larger than {self.MAX_BYTES} bytes")
        self._graph: Broadcast = spark.sparkContext.broadcast(storage.read(path))

    @cached_property
    def _session(self):
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        return onnxruntime.InferenceSession(self._graph.value, options)

    def __call__(self, tensors: np.ndarray) -> np.ndarray:
        return self._session.run(None, {self._session.get_inputs()[0].name: tensors})[0]


@dataclass(frozen=True)
class Embedder:
    """Computes image embeddings with the given model and input size, optionally accepting truncated files."""

    model: ImageModel = block_means
    size: tuple[int, int] = (32, 32)
    allow_truncated: bool = False

    def embed(
        self,
        files_df: DataFrame,
        reader: ReadFiles = content_column,
        facts: Sequence[str] = (),
    ) -> DataFrame:
        """Replace ``content`` with the flattened model output ``image_vec``, or null and an error in ``problem``.

        ``reader`` can load the bytes from another source. ``facts`` selects metadata columns from `summarize` to add.
        """
        return self._decode(
            files_df, reader, facts, pa.field("image_vec", pa.list_(pa.float64()))
        )

    def tensors(self, files_df: DataFrame) -> DataFrame:
        """Replace ``content`` with the model input ``pixels``, or null and an error in ``problem``."""
        identity_embedder = replace(self, model=np.asarray)
        return identity_embedder._decode(
            files_df, content_column, (), pa.field("pixels", pa.list_(pa.float32()))
        )

    def summarize(
        self,
        files_df: DataFrame,
        reader: ReadFiles = content_column,
        facts: Sequence[str] = tuple(_METADATA_FIELDS),
    ) -> DataFrame:
        """Replace ``content`` with image metadata, or nulls and an error in ``problem``, without running the model."""
        return self._decode(files_df, reader, facts, None)

    def _decode(
        self,
        files_df: DataFrame,
        reader: ReadFiles,
        facts: Sequence[str],
        vector_field: pa.Field | None,
    ) -> DataFrame:
        """Decode images, falling back to Spark's image data source in batch jobs without Pillow.

        That source only reads files, so tasks write images they have no decoder for to a staging directory.
        """
        spark = files_df.sparkSession
        skip_fallback = pixels.HAS_PILLOW or files_df.isStreaming
        staging_dir = None if skip_fallback else make_scratch_path(spark, "undecoded")

        def decode(content: bytes) -> pixels.Picture | str:
            try:
                return pixels.decode(content, self.allow_truncated, self.size)
            except pixels.UnreadablePictureError as read_error:
                return str(read_error)
            except pixels.MissingDecoderError as decoder_error:
                if skip_fallback or decoder_error.kind not in _SPARK_FORMATS:
                    raise
                staged_name = f"{hashlib.sha256(content).hexdigest()}-{'whole' if decoder_error.complete else 'cut'}"
                AtomicFolderWriter.create(
                    f"{staging_dir}/{staged_name[:2]}", ".incoming"
                ).save(staged_name, content)
                return _HANDOFF_PREFIX + staged_name

        decoded_df = self._describe(
            files_df,
            "content",
            lambda batch: map(decode, reader(batch)),
            facts,
            vector_field,
        )
        if skip_fallback:
            return decoded_df
        is_staged = f"startswith(problem, '{_HANDOFF_PREFIX}')"
        decoded_df, staged_stats = materialize_with_aggregates(
            decoded_df, n_files=f"count_if({is_staged})"
        )
        if not staged_stats["n_files"]:
            return decoded_df
        fallback_df = self._decode_in_spark(
            spark, staging_dir, staged_stats["n_files"], facts, vector_field
        )
        join_key_expr = f"substring(problem, {len(_HANDOFF_PREFIX) + 1}) AS _copy"
        staged_df = decoded_df.where(is_staged).selectExpr(
            *files_df.drop("content").columns, join_key_expr
        )
        return decoded_df.where(f"{is_staged} IS NOT TRUE").unionByName(
            join_lookup(staged_df, fallback_df, "_copy").drop("_copy")
        )

    def _decode_in_spark(
        self,
        spark: SparkSession,
        staging_dir: str,
        n_files: int,
        facts: Sequence[str],
        vector_field: pa.Field | None,
    ) -> DataFrame:
        def decode_batch(batch: pa.RecordBatch) -> Iterator[pixels.Picture | str]:
            for image in (value.as_py() for value in batch["image"]):
                shape = (image["height"], image["width"])
                is_complete = image["origin"].endswith("whole")
                if min(shape) > 0:
                    bgr_pixels = np.frombuffer(image["data"], np.uint8).reshape(
                        *shape, -1
                    )
                    yield pixels.Picture.of(
                        [bgr_pixels[..., 2::-1]], shape, self.size, is_complete
                    )
                else:
                    yield "damaged" if is_complete else "cut off"

        storage = Storage(spark, staging_dir)
        decoded_dfs = []
        folders = storage.glob(f"{staging_dir}/*")
        n_listings = min(len(folders), math.ceil(n_files / _FILES_PER_LISTING))
        for i in range(n_listings):
            images_df = spark.read.format("image").load(folders[i::n_listings])
            keyed_df = images_df.selectExpr(
                "substring_index(image.origin, '/', -1) AS _copy", "image"
            )
            decoded_dfs.append(
                materialize(
                    self._describe(keyed_df, "image", decode_batch, facts, vector_field)
                )
            )
        storage.discard(staging_dir)
        return reduce(DataFrame.union, decoded_dfs)

    def _describe(
        self,
        df: DataFrame,
        input_col: str,
        decode_batch: Callable,
        facts: Sequence[str],
        vector_field: pa.Field | None,
    ) -> DataFrame:
        """Replace ``input_col`` with ``problem``, the requested metadata and an optional vector column.

        ``decode_batch`` takes a record batch and yields a decoded image or an error message for each row.
        """
        metadata_schema = pa.schema(
            {
                "problem": pa.string(),
                **{name: _METADATA_FIELDS[name][0] for name in facts},
            }
        )
        added_schema = (
            metadata_schema
            if vector_field is None
            else metadata_schema.append(vector_field)
        )
        base_schema = df.drop(input_col).schema

        def process_batches(
            input_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in input_batches:
                for start in range(0, len(batch), _IMAGE_BATCH_SIZE):
                    chunk = batch.slice(start, _IMAGE_BATCH_SIZE)
                    results = self._columns(
                        decode_batch(chunk), metadata_schema, vector_field
                    )
                    yield pa.record_batch(
                        chunk.select(base_schema.names).columns + results,
                        names=base_schema.names + added_schema.names,
                    )

        return map_batches(
            df,
            process_batches,
            StructType([*base_schema, *from_arrow_schema(added_schema)]),
        )

    def _columns(
        self,
        images: Iterable[pixels.Picture | str],
        metadata_schema: pa.Schema,
        vector_field: pa.Field | None,
    ) -> list[pa.Array]:
        records, tensors = [], []
        for image in images:
            if isinstance(image, str):
                records.append({"problem": image})
            else:
                records.append(
                    {
                        name: _METADATA_FIELDS[name][1](image)
                        for name in metadata_schema.names[1:]
                    }
                )
                tensors.append(image.pixels)
        columns = pa.RecordBatch.from_pylist(records, metadata_schema).columns
        if vector_field is None:
            return columns
        outputs = np.zeros((0, 0))
        if tensors:
            outputs = np.reshape(
                self.model(np.array(tensors, np.float32)), (len(tensors), -1)
            )
        valid_mask = np.array(["problem" not in record for record in records])
        return [
            *columns,
            batches.from_matrix(outputs, valid_mask).cast(vector_field.type),
        ]


def report_unreadable(files_df: DataFrame, path: str | None = None) -> None:
    """Write the name and error of each unreadable file to ``path`` (a shared scratch location by default)."""
    path = path or make_scratch_path(files_df.sparkSession, "unreadable-pictures")
    VersionedTable(files_df.sparkSession, path).write(
        files_df.where("problem IS NOT NULL").select("file_name", "problem")
    )
    logger.info("unreadable pictures are listed in %s", path)
