"""The two raw feeds: daily JSON Lines files of app events, and a directory tree of single-record catalog files."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemart import schemas
from tunemart.errors import MissingFeedError
from tunemart.sources.file_tree import read_tree
from tunemart.sources.json_paths import JsonMapping
from tunemart.storage.files import Files

# JSON paths of the fields sent by the app, in staging column order.
EVENT_PATHS = (
    "$.ts",
    "$.sessionId",
    "$.page",
    "$.artist",
    "$.song",
    "$.userId",
    "$.level",
    "$.location",
    "$.userAgent",
    "$.auth",
    "$.firstName",
    "$.lastName",
    "$.gender",
)
EVENT_MAPPING = JsonMapping.by_paths(schemas.EVENT_SCHEMA, EVENT_PATHS)
CATALOG_MAPPING = JsonMapping.by_name(schemas.CATALOG_RECORD_SCHEMA)

# By default a file stream ignores files that are a week older than the newest it has seen.
KEEP_OLD_FILES_OPTIONS = {"maxFileAge": "36500d"}

_DAILY_FILE_GLOB = "[0-9]*/[0-9]*/*-events.json"
_DAILY_FILE_PATTERN = r"/([0-9]{4})/([0-9]{2})/(\1-\2-[0-9]{2})-events\.json"


@dataclass(frozen=True)
class EventFeed:
    """Events under `folder`, at `YYYY/MM/YYYY-MM-DD-events.json`. A large day may be a folder of that name."""

    folder: str
    mapping: JsonMapping = EVENT_MAPPING

    def path(self, day: date) -> str:
        """Return the path of the event file for a date."""
        return f"{self.folder}/{day.year:04d}/{day.month:02d}/{day.isoformat()}-events.json"

    def days(self, spark: SparkSession) -> list[date]:
        """Return the sorted dates that have a file at the expected path."""
        file_dates = (
            _parse_date_from_path(path)
            for path in Files(spark, self.folder).matching(
                f"{self.folder}/{_DAILY_FILE_GLOB}"
            )
        )
        return sorted(day for day in file_dates if day)

    def read(self, spark: SparkSession, day: date) -> DataFrame:
        """Read one day's event lines as `file_path` and `raw`."""
        return read_lines(spark, self.path(day)).withColumn(
            "file_path", F.lit(self.path(day))
        )

    def stream(self, spark: SparkSession, **options: object) -> DataFrame:
        """Stream lines from daily files as they arrive, with columns `file_path`, `file_date` and `raw`."""
        lines_df = spark.readStream.options(**KEEP_OLD_FILES_OPTIONS, **options).text(
            f"{self.folder}/{_DAILY_FILE_GLOB}", lineSep="\n"
        )
        file_date = F.regexp_extract(
            "_metadata.file_path", _DAILY_FILE_PATTERN + r"(/[^/]+)?\z", 3
        ).try_cast("date")
        dated_df = lines_df.select(
            "_metadata.file_path",
            file_date.alias("file_date"),
            F.col("value").alias("raw"),
        )
        return dated_df.filter("file_date IS NOT NULL")


@dataclass(frozen=True)
class CatalogFeed:
    """Catalog records under `folder`: one JSON object per file, at any depth and with any file name.

    A `bundled` catalog uses JSON Lines files instead, which are far cheaper to list and open.
    """

    folder: str
    mapping: JsonMapping = CATALOG_MAPPING
    bundled: bool = False

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all catalog records as `file_path` and `raw`."""
        return read_tree(
            spark, _require_feed_path(spark, self.folder), by_line=self.bundled
        )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from a file, or recursively from a directory, as `file_path` and `raw`."""
    lines_df = spark.read.text(
        _require_feed_path(spark, path), lineSep="\n", recursiveFileLookup=True
    )
    return lines_df.select("_metadata.file_path", F.col("value").alias("raw"))


def _require_feed_path(spark: SparkSession, path: str) -> str:
    if not Files(spark, path).exists(path):
        raise MissingFeedError(path)
    return path


def _parse_date_from_path(path: str) -> date | None:
    match = re.search(_DAILY_FILE_PATTERN + "$", path)
    try:
        return date.fromisoformat(match[3]) if match else None
    except ValueError:
        return None
