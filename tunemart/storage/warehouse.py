"""Staging and star schema tables under a single root path."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tunemart import schemas
from tunemart.functions.epoch import event_date
from tunemart.storage.files import Files
from tunemart.storage.records import RecordLog
from tunemart.storage.statements import run_query, find_referenced_tables
from tunemart.storage.table import Table

STAGING_TABLES = ("stg_log", "stg_song")
STAR_TABLES = ("song_play_tbl", "user_tbl", "song_tbl", "artist_tbl", "time_tbl")

_TABLE_NAME_PATTERN = re.compile("[a-z][a-z0-9_]*")


class Warehouse:
    """The tables under `path`. `plays` and `times` grow with event volume, so they are partitioned by day."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.staged_events = Table(
            spark, f"{self.path}/staging/stg_log", schemas.STAGED_EVENT_SCHEMA
        )
        self.staged_catalog = Table(
            spark, f"{self.path}/staging/stg_song", schemas.CATALOG_RECORD_SCHEMA
        )
        self.rejected_events = Table(
            spark,
            f"{self.path}/quarantine/rejected_log",
            schemas.REJECTED_RECORD_SCHEMA,
        )
        self.rejected_catalog = Table(
            spark,
            f"{self.path}/quarantine/rejected_song",
            schemas.REJECTED_RECORD_SCHEMA,
        )
        self.plays = Table(
            spark,
            f"{self.path}/star/song_play_tbl",
            schemas.PLAY_SCHEMA,
            _play_partition_date(),
        )
        self.users = Table(spark, f"{self.path}/star/user_tbl", schemas.USER_SCHEMA)
        self.songs = Table(spark, f"{self.path}/star/song_tbl", schemas.SONG_SCHEMA)
        self.artists = Table(
            spark, f"{self.path}/star/artist_tbl", schemas.ARTIST_SCHEMA
        )
        self.times = Table(
            spark,
            f"{self.path}/star/time_tbl",
            schemas.TIME_SCHEMA,
            event_date("time_id"),
        )
        self.tables = {
            table.name: table
            for table in vars(self).values()
            if isinstance(table, Table)
        }

    def table(self, name: str) -> Table | None:
        """Return the built-in or user-defined table with this name, or None if it does not exist."""
        if name in self.tables:
            return self.tables[name]
        schema_json = (
            RecordLog(self.spark, f"{self.path}/own/{name}/schema").latest()
            if _TABLE_NAME_PATTERN.fullmatch(name)
            else None
        )
        return (
            Table(
                self.spark, f"{self.path}/own/{name}", StructType.fromJson(schema_json)
            )
            if schema_json
            else None
        )

    def declare(self, name: str, schema: StructType) -> Table:
        """Create an empty user-defined table. It can be redeclared with a different schema until its first load."""
        existing = self.table(name)
        if (
            not _TABLE_NAME_PATTERN.fullmatch(name)
            or name in self.tables
            or (existing and existing.head().version)
        ):
            raise ValueError(
                f"{name!r} is taken, or is not a name of lower-case letters, digits and underscores"
            )
        RecordLog(self.spark, f"{self.path}/own/{name}/schema").add(schema.jsonValue())
        return self.table(name)

    def table_names(self) -> list[str]:
        """List the built-in table names, followed by the user-defined ones."""
        schema_paths = Files(self.spark, self.path).matching(
            f"{self.path}/own/*/schema/[0-9]*.json"
        )
        return [*self.tables, *sorted({path.split("/")[-3] for path in schema_paths})]

    def sql(self, statement: str) -> DataFrame:
        """Run a Spark SQL query against the current snapshots, such as `SELECT count(*) FROM song_play_tbl`."""
        referenced_tables = find_referenced_tables(statement, self.table_names())
        return run_query(
            self.spark,
            statement,
            {name: self.table(name).read() for name in referenced_tables},
        )


def _play_partition_date() -> Column:
    """Return a play's partition date. Merges prune on the date of `unix_ts`, summaries on that of `creation_timestamp`.

    An adopted play whose two dates differ gets a null date, so that both find it. Plays with neither timestamp
    are never looked up, and go to a sentinel partition to avoid being rewritten by every load.
    """
    merge_date = event_date("unix_ts")
    summary_date = F.col("creation_timestamp").cast("date")
    null_ts_case = F.when(
        F.isnull("unix_ts"), F.coalesce(summary_date, F.expr("DATE '0001-01-01'"))
    )
    return null_ts_case.when(
        summary_date.isNull() | (summary_date == merge_date), merge_date
    )
