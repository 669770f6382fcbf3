"""Read and write the Parquet tables in a data directory."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import partial
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratingflow.session import run_concurrently
from ratingflow.sources.storage import Storage

# The columns that jobs use. Explicit schemas avoid a schema inference job on every read.
SCHEMAS = {
    "reviews": (
        "review_id bigint, item_id string, user_id string, rating double, review_text string, "
        "summary string, review_time bigint"
    ),
    "products": (
        "product_row bigint, item_id string, title string, brand string, description array<string>, "
        "image_urls_hi array<string>, image_urls array<string>"
    ),
    "review_lines": "line_id bigint, file_name string, received_at timestamp, raw_line string",
    "product_lines": "line_id bigint, file_name string, received_at timestamp, raw_line string",
    "image_files": "file_name string, modified_at timestamp, content binary",
    "photo_files": "file_name string, modified_at timestamp, content binary",
    "image_network": "layer string, unit bigint, bias float, weights array<float>",
    "url_responses": "url string, attempt int, status int, failure string, body binary",
    "lexicon": "word string, is_stop boolean, lemma string",
    "model_embeddings": "entity_id string, kind string, mf_vec array<float>, nn_vec array<float>",
    "model_terms": "term string, idf double, weights array<float>",
    "model_layers": "layer string, unit int, bias float, weights array<float>",
    "outside_scores": "review_id bigint, scorer string, prediction double, scored_at timestamp",
    "training_log": (
        "run_id bigint, epoch int, logged_at timestamp, emb_size int, batch_size int, loss double, "
        "rmse double, mae double, val_loss double, val_rmse double, val_mae double"
    ),
    "documents": "doc_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<double>",
}

_ROW_GROUP_BYTES = 128 << 20
_MAX_TASKS = 200_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def write_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], output_dir: str
) -> None:
    """Write each table as a new ``<name>.parquet`` in ``output_dir``."""
    run_concurrently(
        spark,
        *(
            partial(df.write.parquet, f"{output_dir}/{name}.parquet")
            for name, df in tables.items()
        ),
    )


def create_small_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a small list of rows, using Arrow so that scanning it needs no Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def read_repartitioned(
    spark: SparkSession, data_dir: str, name: str, key: str
) -> DataFrame:
    """Read a table, repartitioning if needed for expensive per-row work such as text cleaning or image decoding."""
    return repartition_small_scan(read_table(spark, data_dir, name), key)


def repartition_small_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan of a few small or gzipped files by its unique ``key`` to use all cores.

    Spark already splits other inputs well enough, so large tables are not shuffled.
    """
    spark = df.sparkSession
    files = [unquote(uri) for uri in df.inputFiles()]

    def is_single_split(path: str) -> bool:
        return (
            path.endswith(".gz") or Storage(spark, path).size(path) <= _ROW_GROUP_BYTES
        )

    if 0 < len(files) < estimate_partition_count(spark) and all(
        map(is_single_split, files)
    ):
        return df.repartition(estimate_partition_count(spark), key)
    return df


def estimate_partition_count(
    spark: SparkSession, total_work: int = 0, work_per_task: int = 1
) -> int:
    """Return a partition count, at least one per core, for a stage whose cost Spark cannot infer from input size."""
    return max(
        spark.sparkContext.defaultParallelism,
        min(math.ceil(total_work / work_per_task), _MAX_TASKS),
    )
