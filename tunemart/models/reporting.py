"""Storage of holdout evaluation metrics alongside each model."""

from __future__ import annotations

import logging
from dataclasses import asdict

from pyspark.sql import SparkSession

from tunemart.storage.records import RecordLog

log = logging.getLogger(__name__)


def log_metrics(spark: SparkSession, model_dir: str, metrics: object) -> None:
    """Log a dataclass of metrics and append it to the model's metrics history."""
    log.info("model at %s: %s", model_dir, metrics)
    RecordLog(spark, f"{model_dir}/quality").add(asdict(metrics))


def load_latest_metrics(spark: SparkSession, model_dir: str) -> dict | None:
    """Return the metrics of the latest training run, if any."""
    return RecordLog(spark, f"{model_dir}/quality").latest()
