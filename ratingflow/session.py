"""Spark session setup and the shared checkpoint directory for intermediate results."""

from __future__ import annotations

import atexit
import gc
import io
import shutil
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratingflow.sources.storage import Storage

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Streaming state retains every line ID seen, so it must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_setup_lock = threading.RLock()
_contexts_with_package: weakref.WeakSet = weakref.WeakSet()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings. All jobs also run on a user-provided session."""
    merged_settings = {**DEFAULT_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName("ratingflow")
        .config(map=merged_settings)
        .getOrCreate()
    )


@contextmanager
def settings_applied(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
            if checkpoint_dir is None:
                if not sc.master.startswith("local"):
                    raise RuntimeError(
                        "set spark.checkpoint.dir to a folder that all executors share"
                    )
                checkpoint_dir = tempfile.mkdtemp(prefix="ratingflow-")
                atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
            sc.setCheckpointDir(checkpoint_dir)
        return sc.getCheckpointDir()


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame, columnar: bool = False) -> DataFrame:
    """Materialize ``rows`` in the shared directory so the result survives executor loss.

    Set ``columnar`` to write Parquet when the rows are wide and downstream steps each read only a few columns.
    """
    spark = rows.sparkSession
    if not columnar:
        get_shared_folder(spark)
        return rows.checkpoint()
    path = make_scratch_path(spark, "rows")
    rows.write.parquet(path)
    Storage(spark, path).discard_at_exit(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_aggregates(
    rows: DataFrame, columnar: bool = False, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Run `materialize` and evaluate named SQL aggregates in the same pass."""
    observation = Observation()
    agg_columns = [
        F.expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()
    ]
    return (
        materialize(rows.observe(observation, *agg_columns), columnar),
        observation.get,
    )


def release_finished_shuffles(spark: SparkSession) -> None:
    """Force garbage collection so Spark deletes unused shuffle files.

    Spark only deletes them after a GC, which a loop with low memory pressure never triggers.
    """
    gc.collect()
    spark._jvm.System.gc()


def run_concurrently(
    spark: SparkSession, *steps: Callable[[], Any], max_workers: int | None = None
) -> list[Any]:
    """Run independent steps concurrently so that short stages do not leave the cluster idle.

    If ``max_workers`` is set, at most that many steps run at a time and the rest are queued.
    """
    with ThreadPoolExecutor(max_workers or len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, func: Callable[..., Any], *iterables: Iterable
) -> list[Any]:
    """Map ``func`` over ``iterables`` using `run_concurrently`."""
    return run_concurrently(spark, *(partial(func, *args) for args in zip(*iterables)))


def batch_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF, shipping this package so workers can import it."""
    ship_package(spark)
    return F.arrow_udf(func, return_type)


def map_batches(rows: DataFrame, func: Callable, schema: str | StructType) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, shipping this package so workers can import it."""
    ship_package(rows.sparkSession)
    return rows.mapInArrow(func, schema)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, whether or not it is installed there."""
    sc = spark.sparkContext
    with _setup_lock:
        if sc in _contexts_with_package:
            return
        package_dir = Path(__file__).parent
        if (
            package_dir.is_dir()
        ):  # Otherwise it was loaded from an archive, which Spark already distributes.
            buffer = io.BytesIO()
            with zipfile.ZipFile(buffer, "w") as zip_file:
                for module_path in package_dir.rglob("*.py"):
                    zip_file.writestr(
                        module_path.relative_to(package_dir.parent).as_posix(),
                        module_path.read_bytes(),
                    )
            path = make_scratch_path(spark, package_dir.name) + ".zip"
            Storage(spark, path).write(path, buffer.getvalue())
            sc.addPyFile(path)
        _contexts_with_package.add(sc)
