"""Read feeds archived as tables, or restore them to files so that loads can be replayed.

No records are added or modified in the process.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import date
from urllib.parse import unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemart.operators.joins import lookup_join
from tunemart.session import (
    repartition_across_cores,
    repartition_if_small,
    new_work_dir,
)
from tunemart.sources.feeds import CATALOG_MAPPING, CatalogFeed, EventFeed
from tunemart.sources.json_records import parse_records
from tunemart.sources.tables import read_table
from tunemart.storage.files import Files

EVENT_FOLDER = "log_data"
CATALOG_FOLDER = "song_data"

# Applied to a URL-encoded path: restore slashes, and escape wildcards and leading underscores and dots.
_PATH_ESCAPES = {"%2F": "/", r"\*": "%2A", r"(^|[/.])_": "$1%5F", r"(^|/)\.": "$1%2E"}


@dataclass(frozen=True)
class Delivery:
    """A fully written directory, staged at `held` until it is published to `target`."""

    held: str
    target: str


def read_archived_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read archived event lines as `line_id`, `file_path` and `raw`, partitioned for parsing on all cores."""
    return repartition_if_small(
        read_table(spark, data_dir, "log_lines"), "line_id"
    ).withColumnRenamed("line", "raw")


def read_archived_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read archived catalog files as `file_path` and `raw`, partitioned for parsing on all cores."""
    return repartition_if_small(
        read_table(spark, data_dir, "song_files"), "file_path"
    ).withColumnRenamed("body", "raw")


def publish_deliveries(spark: SparkSession, deliveries: Iterable[Delivery]) -> None:
    """Move each delivery to its target atomically, so that readers never see a partial delivery."""
    for delivery in deliveries:
        Files(spark, delivery.target).move(delivery.held, delivery.target)


def stage_daily_deliveries(
    df: DataFrame, columns: Iterable[str], date_col: str, landing_dir: str
) -> list[Delivery]:
    """Stage `columns` as one Parquet delivery per value of `date_col`, and return the deliveries in date order."""
    return _stage_deliveries(
        df.select(*columns, F.col(date_col).alias("delivery")), "parquet", landing_dir
    )


def stage_event_file_deliveries(lines: DataFrame, root: str) -> list[Delivery]:
    """Stage archived lines (`file_path`, `line`) as one directory of part files per source file, named after it."""
    return _stage_deliveries(
        lines.select("line", _escape_path("file_path").alias("delivery")), "text", root
    )


def filter_lines_by_date(lines: DataFrame, days: Iterable[date]) -> DataFrame:
    """Keep the archived lines from the event files of the given dates."""
    return lines.filter(
        F.col("file_path").isin([EventFeed(EVENT_FOLDER).path(day) for day in days])
    )


def with_landing_date(files: DataFrame, deliveries_df: DataFrame) -> DataFrame:
    """Add `lands_on` to archived catalog files: the song's earliest `delivery_date` for valid files, else null."""
    valid_df = parse_records(
        files.selectExpr("file_path", "body AS raw"), CATALOG_MAPPING
    ).filter("reason IS NULL")
    song_dates_df = deliveries_df.groupBy("song_id").agg(
        F.min("delivery_date").alias("lands_on")
    )
    file_dates_df = lookup_join(valid_df, song_dates_df, "song_id", "inner").select(
        "file_path", "lands_on"
    )
    return files.join(file_dates_df, "file_path", "left")


def unpack_events(lines: DataFrame, root: str) -> EventFeed:
    """Restore archived event files under `root`."""
    publish_deliveries(lines.sparkSession, stage_event_file_deliveries(lines, root))
    return EventFeed(f"{root}/{EVENT_FOLDER}")


def unpack_catalog(files: DataFrame, root: str) -> CatalogFeed:
    """Restore the catalog directory's archived files (`file_path`, `body`) under `root`, keeping their names.

    Spark's writers cannot set file names, so the tasks write through Arrow. Task retries are
    idempotent: they write the same bytes to the same paths.
    """
    spark = files.sparkSession
    target_fs = Files(spark, root)
    target_fs.make_folder(f"{root}/{CATALOG_FOLDER}")
    uri = target_fs.task_uri(root)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, base_path = FileSystem.from_uri(uri)
        for batch in batches:
            paths = [f"{base_path}/{path}" for path in batch["file_path"].to_pylist()]
            for parent_dir in {path.rpartition("/")[0] for path in paths}:
                arrow_fs.create_dir(parent_dir)
            for path, body in zip(paths, batch["body"].to_pylist(), strict=True):
                with arrow_fs.open_output_stream(path, compression=None) as stream:
                    stream.write(body.encode())
            yield batch.select(["file_path"])

    # Escape empty and dot-only segments, which are not valid file names and could allow path traversal.
    safe_path = F.regexp_replace("file_path", r"/(\.*%*)(?=/|\z)", "/$1%")
    catalog_df = files.filter(
        F.col("file_path").startswith(f"{CATALOG_FOLDER}/")
    ).select(safe_path.alias("file_path"), "body")
    repartition_across_cores(catalog_df, "file_path").mapInArrow(
        write_files, "file_path string"
    ).write.format("noop").mode("append").save()
    return CatalogFeed(f"{root}/{CATALOG_FOLDER}")


def _stage_deliveries(df: DataFrame, file_format: str, root: str) -> list[Delivery]:
    spark = df.sparkSession
    staging_dir = new_work_dir(spark, "deliveries")
    df.write.format(file_format).partitionBy("delivery").save(staging_dir)
    partition_dirs = Files(spark, staging_dir).matching(f"{staging_dir}/delivery=*")
    return [
        Delivery(path, f"{root}/{unquote(path.rpartition('=')[2])}")
        for path in partition_dirs
    ]


def _escape_path(path_col: str) -> Column:
    """Escape an event file path so that it cannot leave its root or be treated as a glob or a hidden file."""
    escaped = F.url_encode(path_col)
    for pattern, replacement in _PATH_ESCAPES.items():
        escaped = F.regexp_replace(escaped, pattern, replacement)
    return escaped
