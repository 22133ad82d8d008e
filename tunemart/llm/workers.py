"""Spark session setup for operators that process text in Python workers."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tunemart.llm.words import CHUNK_BYTES
from tunemart.session import ship_library

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Slightly under two chunks, so that per-row overhead does not produce a tiny third chunk.
BATCH_BYTES = 2 * CHUNK_BYTES * 15 // 16


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to executors and set the Arrow batch size to `BATCH_BYTES` unless already configured.

    Spark's default is 64 MB. The JVM and the Python worker each hold about two copies of a batch off-heap,
    even though the operators process only one chunk at a time. The batch size does not affect results.
    """
    ship_library(spark)
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
