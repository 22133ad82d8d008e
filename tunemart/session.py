"""Spark session setup, shared scratch storage, and concurrent job execution."""

from __future__ import annotations

import atexit
import io
import shutil
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from queue import Empty, Queue
from threading import Lock, Thread
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tunemart.storage.files import Files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
LIBRARY_ARCHIVE = "tunemart-library.zip"
MAX_CONCURRENT_JOBS = 16
OBSERVATION_WAIT_SECONDS = 600

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join to avoid sorting when every partition on one side is small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Loads receive their row counts as listener events, which Spark drops if a large job overflows the queue.
    "spark.scheduler.listenerbus.eventqueue.capacity": "100000",
    # A daily run generates more classes than the default codegen cache holds, and a backfill reuses them all.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_ship_library_lock = Lock()

Key = TypeVar("Key")
Result = TypeVar("Result")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Results do not depend on these settings."""
    builder = SparkSession.builder.appName("tunemart").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as reported counts. Reading it needs no Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def repartition_across_cores(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores before a step that is expensive relative to its input size.

    Spark sizes tasks by input bytes, so such a step would get very few. An explicit partition count is
    preserved unless the rows were just grouped by the same keys.
    """
    spark = rows.sparkSession
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return rows.repartition(num_partitions, *keys)


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan of compressed files if it has at most one task per core. Larger scans are not shuffled."""
    is_small = (
        df.rdd.getNumPartitions() <= df.sparkSession.sparkContext.defaultParallelism
    )
    return repartition_across_cores(df, *keys) if is_small else df


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by `spark.checkpoint.dir`.

    The setting is optional only in local mode, which falls back to a temporary directory removed on exit.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="tunemart-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def ship_library(spark: SparkSession) -> None:
    """Distribute this package so that Python workers can import it without having it installed.

    A package imported from an archive is skipped, since it was already distributed at submit time.
    """
    package_dir = Path(__file__).parent
    with _ship_library_lock:
        if not package_dir.is_dir() or any(
            name.endswith(LIBRARY_ARCHIVE) for name in spark.sparkContext.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in package_dir.rglob("*.py"):
                archive.write(module, module.relative_to(package_dir.parent))
        path = f"{new_work_dir(spark, 'library')}/{LIBRARY_ARCHIVE}"
        fs = Files(spark, path)
        fs.publish(path, buffer.getvalue())
        spark.sparkContext.addPyFile(fs.qualified(path))


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared directory and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the planner
    accurate size statistics.
    """
    spark = rows.sparkSession
    output_dir = new_work_dir(spark, "step")
    rows.write.parquet(output_dir)
    return spark.read.schema(rows.schema).parquet(output_dir)


def materialize_measuring(rows: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame and compute aggregate metrics in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return materialized_df, get_observed_metrics(observation)


def get_observed_metrics(
    observation: Observation, wait_seconds: float = OBSERVATION_WAIT_SECONDS
) -> dict:
    """Return a finished job's metrics, with a timeout because a dropped listener event would block forever."""
    metrics_queue: Queue[dict] = Queue()
    Thread(target=lambda: metrics_queue.put(observation.get), daemon=True).start()
    try:
        return metrics_queue.get(timeout=wait_seconds)
    except Empty:
        raise TimeoutError(
            "a job's counts were lost; raise spark.scheduler.listenerbus.eventqueue.capacity"
        ) from None


def run_concurrently(
    spark: SparkSession, jobs: Mapping[Key, Callable[[], Result]]
) -> dict[Key, Result]:
    """Run independent jobs concurrently, waiting for all to finish before raising the first failure."""
    with ThreadPoolExecutor(max_workers=MAX_CONCURRENT_JOBS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(job))
            for name, job in jobs.items()
        }
    return {name: future.result() for name, future in futures.items()}
