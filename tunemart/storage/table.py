"""A Parquet table with atomic, idempotent writes.

Spark cannot delete from plain Parquet, and an overwrite that fails midway loses rows. So each load
writes new folders and then publishes a small commit file that lists the active folders:

    TABLE/data/ID/day=2018-11-03/part-....parquet
    TABLE/commits/0000000007.json

Readers see the previous snapshot until that file appears. A table supports one writer at a time;
a load that hits a version conflict fails and leaves the table unchanged.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tunemart.functions.epoch import is_in_dates
from tunemart.operators.changes import (
    CHANGE_TYPE_COLUMN,
    DELETED,
    INSERTED,
    KEPT,
    UPDATED,
    with_change_type,
    merge_changes,
)
from tunemart.session import create_literal_df, get_observed_metrics
from tunemart.storage.files import Files
from tunemart.storage.records import RecordLog

log = logging.getLogger(__name__)

ANY_DAY = "any"
FILE = "_file"
# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class LoadId:
    """Idempotency key that ensures a retried load is applied only once. Batch IDs must increase per writer."""

    writer: str
    batch: int = 0


@dataclass(frozen=True)
class Commit:
    """Snapshot metadata for a table after one load. An updated row counts as both a delete and an insert.

    `folder_days` maps each active folder to its partition day; for a partially rewritten folder, it lists
    the remaining files. `writers` maps each writer to its last batch and the version that batch committed.
    `changed_days` lists the partitions in which the load inserted, deleted or updated rows.
    """

    version: int = 0
    rows: int = 0
    inserted: int = 0
    deleted: int = 0
    folder_days: dict[str, str] = field(default_factory=dict)
    writers: dict[str, dict[str, int]] = field(default_factory=dict)
    changed_days: list[str] = field(default_factory=lambda: [ANY_DAY])

    @property
    def rows_before(self) -> int:
        """The table's row count before the load."""
        return self.rows - self.inserted + self.deleted

    def last_batch(self, writer: str) -> int | None:
        """Return the writer's last committed batch ID, if any."""
        return self.writers[writer]["batch"] if writer in self.writers else None

    def folders(self, days: Collection[date] | None = None) -> list[str]:
        """Return the folders that may contain rows for the given days, or all folders by default."""
        partitions = (
            None if days is None else {ANY_DAY, *(day.isoformat() for day in days)}
        )
        return [
            folder
            for folder, day in self.folder_days.items()
            if partitions is None or day in partitions
        ]


class _PendingWrite(NamedTuple):
    """Uncommitted folders and their change metrics."""

    folder_days: dict[str, str]
    inserted: int
    deleted: int
    changed_days: Collection[str] = ()

    def in_place_of(
        self, base: Commit, folders: Iterable[str], rows: int
    ) -> _PendingWrite:
        """Return a copy that also records the deletion of `folders`, whose total row count is `rows`."""
        return self._replace(
            deleted=rows,
            changed_days={*self.changed_days, *map(base.folder_days.get, folders)},
        )


class Table:
    """A versioned table with a declared schema. A table with no commits is empty.

    Tables that grow over time set `day_of`, the date expression to partition by, so that loads read
    only the affected partitions. Rows with a null day and adopted files are never pruned.
    Writes take an optional `LoadId`; if it is already committed, the existing commit is returned.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        day_of: Column | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.name = self.path.rpartition("/")[2]
        self.schema = schema
        self.day_of = day_of
        self._files = Files(spark, self.path)
        self._root = self._files.qualified(self.path)
        self._commits = RecordLog(spark, f"{self.path}/commits")

    def head(self) -> Commit:
        """Return the latest commit."""
        return Commit(**(self._commits.latest() or {}))

    def commit(self, version: int) -> Commit:
        """Return the commit for a version; version 0 is the empty table."""
        return Commit(**self._commits.get(version)) if version else Commit()

    def finished(self, load: LoadId | None) -> Commit | None:
        """Return the writer's latest commit if this load is already committed, else None."""
        last_write = self.head().writers.get(load.writer) if load else None
        return (
            self.commit(last_write["version"])
            if last_write and last_write["batch"] >= load.batch
            else None
        )

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the current snapshot, optionally filtered to `days` and null days. Later loads don't affect it."""
        df = self._read_folders(self.head().folders(days))
        return (
            df
            if days is None
            else df.filter(self.day_of.isNull() | is_in_dates(self.day_of, days))
        )

    def read_to_match(self, batch_df: DataFrame, day_col: Column) -> DataFrame:
        """Read a superset of the rows a batch can match, pruned to its days if any day partitions exist."""
        is_partitioned = any(day != ANY_DAY for day in self.head().folder_days.values())
        return self.read(
            collect_distinct_days(batch_df, day_col) if is_partitioned else None
        )

    def read_located(self, days: Collection[date] | None = None) -> DataFrame:
        """Read a superset of the rows returned by `read`, with each row's file path in `FILE`."""
        return self._read_folders(self.head().folders(days), located=True)

    def read_only_in(self, commit: Commit, other: Commit) -> DataFrame:
        """Read the files referenced by `commit` but not by `other`."""
        folders = set(commit.folders())
        other_folders = set(other.folders())
        if other_folders <= folders:
            return self._read_folders(folders - other_folders)
        return self._read_folders(
            self._files_in(folders - other_folders)
            - self._files_in(other_folders - folders)
        )

    def days_changed_since(self, base: Commit) -> tuple[list[date], bool]:
        """Return the day partitions changed since `base`, and whether any unpartitioned rows changed."""
        versions = range(base.version + 1, self.head().version + 1)
        days = {
            day for version in versions for day in self.commit(version).changed_days
        }
        return _parse_dates(days), ANY_DAY in days

    def read_written_by(self, commit: Commit) -> DataFrame:
        """Read the rows written by a commit. For an append, these are exactly the appended rows."""
        return self.read_only_in(commit, self.commit(commit.version - 1))

    def days_written_by(self, commit: Commit) -> list[date]:
        """Return the day partitions written by a commit."""
        previous_folders = self.commit(commit.version - 1).folder_days
        return _parse_dates(
            day
            for folder, day in commit.folder_days.items()
            if folder not in previous_folders
        )

    def unused_folders(self) -> list[str]:
        """List folders and files orphaned by old versions and failed loads, for a retention job to delete between loads."""
        active_paths = set(map(self._locate, self.head().folders()))
        active_parents = {path.rpartition("/")[0] for path in active_paths}
        folders = self._files.matching(f"{self._root}/data/*/[!._]*")
        candidates = (
            (
                self._files.matching(f"{folder}/[!._]*")
                if folder in active_parents
                else [folder]
            )
            for folder in folders
        )
        return [
            path for paths in candidates for path in paths if path not in active_paths
        ]

    def new_folder(self) -> str:
        """Return a unique path inside the table for files that will be adopted."""
        return f"{self.path}/data/{uuid.uuid4().hex}"

    def adopt(self, path: str, rows: int | None = None) -> Commit:
        """Register existing Parquet files as the table's full contents. They are copy-on-write and never modified.

        Hive-partitioned (`column=value`) files are copied immediately: they cannot be read individually or with other files.
        """
        if self._files.last_matching(f"{path}/*=*"):
            return self.replace(self.spark.read.schema(self.schema).parquet(path))
        if rows is None:
            rows = self.spark.read.schema(self.schema).parquet(path).count()
        return self._publish_whole(self.head(), self._existing_files(path, rows), None)

    def adopt_table(self, source: Table) -> Commit:
        """Shallow-clone another table: adopt its active files and preserve their day partitions."""
        base, source_head = self.head(), source.head()
        folder_days = {
            source._locate(folder): day
            for folder, day in source_head.folder_days.items()
        }
        return self._publish_whole(
            base,
            _PendingWrite(folder_days, source_head.rows, 0, folder_days.values()),
            None,
        )

    def attach(self, path: str, rows: int, load: LoadId | None = None) -> Commit:
        """Append existing Parquet files by reference. `rows` is their row count."""
        if existing_commit := self.finished(load):
            return existing_commit
        return self._publish(self.head(), [], self._existing_files(path, rows), load)

    def replace(self, rows: DataFrame, load: LoadId | None = None) -> Commit:
        """Atomically overwrite the table with `rows`."""
        if existing_commit := self.finished(load):
            return existing_commit
        return self._publish_whole(
            self.head(), self._write(with_change_type(rows, INSERTED)), load
        )

    def append(self, rows: DataFrame, load: LoadId | None = None) -> Commit:
        """Append rows without reading or rewriting existing data."""
        if existing_commit := self.finished(load):
            return existing_commit
        return self._publish(
            self.head(), [], self._write(with_change_type(rows, INSERTED)), load
        )

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        days: Collection[date] | None = None,
        load: LoadId | None = None,
    ) -> Commit:
        """Rewrite some days or the whole table. `transform` returns its input and any new rows, tagged by `with_change_type`."""
        if existing_commit := self.finished(load):
            return existing_commit
        base = self.head()
        folders = base.folders(days)
        return self._publish(
            base, folders, self._write(transform(self._read_folders(folders))), load
        )

    def rewrite_files(
        self,
        transform: Callable[[DataFrame], DataFrame],
        files: Iterable[str],
        load: LoadId | None = None,
        *,
        rebalance: bool = True,
    ) -> Commit:
        """Like `rewrite`, but for specific files reported by `read_located`. Other files are left untouched.

        Disable `rebalance` if the output of `transform` is already partitioned by time.
        """
        if existing_commit := self.finished(load):
            return existing_commit
        base, files = self.head(), {
            self._files.qualified(unquote(file)) for file in files
        }
        path_prefixes = {
            file.rsplit("/", depth)[0]
            for file in files
            for depth in range(file.count("/"))
        }
        affected_folders = [
            folder for folder in base.folders() if self._locate(folder) in path_prefixes
        ]
        retained_files = {
            file: base.folder_days[folder]
            for folder in affected_folders
            for file in self._files_in([folder]) - files
        }
        pending = self._write(transform(self._read_folders(files)), rebalance)
        return self._publish(
            base,
            affected_folders,
            pending._replace(folder_days=retained_files | pending.folder_days),
            load,
        )

    def merge(
        self,
        rows: DataFrame,
        on: Sequence[str],
        *,
        retired: DataFrame | None = None,
        days: Collection[date] | None = None,
        load: LoadId | None = None,
    ) -> Commit:
        """Upsert: delete the keys in `retired` (by default those in `rows`) from the given days, then insert `rows`."""
        return self.rewrite(
            lambda existing_df: merge_changes(existing_df, rows, on, retired),
            days,
            load,
        )

    def delete(
        self, keys_df: DataFrame, on: Sequence[str], load: LoadId | None = None
    ) -> Commit:
        """Delete the rows whose key appears in `keys_df`."""
        return self.merge(self._read_folders([]), on, retired=keys_df, load=load)

    def recompute(
        self,
        transform: Callable[[DataFrame], DataFrame],
        days: Collection[date],
        load: LoadId | None = None,
    ) -> Commit:
        """Apply `transform` to the given day partitions and any unpartitioned rows, and overwrite them with the result."""
        if existing_commit := self.finished(load):
            return existing_commit
        base = self.head()
        folders = base.folders(days)
        existing_df = self._read_folders(folders)
        pending = self._write(with_change_type(transform(existing_df), INSERTED))
        return self._publish(
            base, folders, pending.in_place_of(base, folders, existing_df.count()), load
        )

    def compact(self, max_folders: int = 1) -> Commit:
        """Partition adopted rows by day and compact days spanning more than `max_folders` folders. Data is unchanged."""
        base = self.head()
        fragmented_days = [
            day
            for day, folder_count in Counter(base.folder_days.values()).items()
            if folder_count > max_folders
        ]
        needs_partitioning = self.day_of is not None and not all(
            map(_is_managed_folder, base.folders(days=[]))
        )
        return (
            self.rewrite(
                lambda rows: with_change_type(rows, KEPT), _parse_dates(fragmented_days)
            )
            if fragmented_days or needs_partitioning
            else base
        )

    def _write(self, changes_df: DataFrame, rebalance: bool = True) -> _PendingWrite:
        casts = [
            f"CAST(`{column.name}` AS {column.dataType.simpleString()}) AS `{column.name}`"
            for column in self.schema
        ]
        df = changes_df.selectExpr(*casts, CHANGE_TYPE_COLUMN)
        if self.day_of is not None:
            df = df.withColumn("day", self.day_of)
            # Rebalancing coalesces a small partition into one file and splits a skewed one across tasks.
            df = df.hint("rebalance", "day") if rebalance else df

        # Collect metrics in the write stage, where Spark counts each task once even if it is retried.
        observation = Observation()
        inserted = F.expr(
            f"count_if({CHANGE_TYPE_COLUMN} IN ({INSERTED}, {UPDATED})) AS inserted"
        )
        deleted = F.expr(
            f"count_if({CHANGE_TYPE_COLUMN} IN ({DELETED}, {UPDATED})) AS deleted"
        )
        day_expr = (
            f"'{ANY_DAY}'"
            if self.day_of is None
            else f"coalesce(string(day), '{ANY_DAY}')"
        )
        changed_days = F.expr(
            f"collect_set(if({CHANGE_TYPE_COLUMN} = {KEPT}, NULL, {day_expr})) AS changed_days"
        )
        writer = (
            df.observe(observation, inserted, deleted, changed_days)
            .filter(f"{CHANGE_TYPE_COLUMN} != {DELETED}")
            .drop(CHANGE_TYPE_COLUMN)
            .write
        )

        folder = self.new_folder()
        if self.day_of is None:
            writer.parquet(f"{folder}/day={ANY_DAY}")
        else:
            writer.partitionBy("day").parquet(folder)
        paths = self._files.matching(f"{folder}/day=*")
        folder_days = {
            path: path.rpartition("=")[2].replace(_NULL_PARTITION, ANY_DAY)
            for path in paths
        }
        return _PendingWrite(folder_days, **get_observed_metrics(observation))

    def _existing_files(self, path: str, rows: int) -> _PendingWrite:
        folder_days = {self._files.qualified(path): ANY_DAY} if rows else {}
        return _PendingWrite(
            folder_days, inserted=rows, deleted=0, changed_days=folder_days.values()
        )

    def _publish_whole(
        self, base: Commit, pending: _PendingWrite, load: LoadId | None
    ) -> Commit:
        return self._publish(
            base,
            base.folders(),
            pending.in_place_of(base, base.folders(), base.rows),
            load,
        )

    def _publish(
        self,
        base: Commit,
        removed_folders: Iterable[str],
        pending: _PendingWrite,
        load: LoadId | None,
    ) -> Commit:
        version = base.version + 1
        folder_days = {
            folder: base.folder_days[folder]
            for folder in sorted(base.folder_days.keys() - removed_folders)
        }
        folder_days |= {
            folder.removeprefix(f"{self._root}/"): day
            for folder, day in pending.folder_days.items()
        }
        writers = base.writers | (
            {load.writer: {"batch": load.batch, "version": version}} if load else {}
        )
        row_count = base.rows - pending.deleted + pending.inserted
        changed_days = sorted(set(pending.changed_days))
        commit = Commit(
            version,
            row_count,
            pending.inserted,
            pending.deleted,
            folder_days,
            writers,
            changed_days,
        )
        self._commits.add(asdict(commit), version)
        log_prefix = (
            f"{self.name} ({load.writer}, batch {load.batch})" if load else self.name
        )
        log.info(
            "%s: %d rows inserted, %d deleted, %d now",
            log_prefix,
            commit.inserted,
            commit.deleted,
            commit.rows,
        )
        return commit

    def _locate(self, folder: str) -> str:
        return f"{self._root}/{folder}" if _is_managed_folder(folder) else folder

    def _files_in(self, folders: Iterable[str]) -> set[str]:
        return {
            self._files.qualified(unquote(file))
            for file in self._read_folders(folders).inputFiles()
        }

    def _read_folders(self, folders: Iterable[str], located: bool = False) -> DataFrame:
        paths = sorted(map(self._locate, folders))
        if not paths:
            df = create_literal_df(self.spark, [], self.schema)
            file_path_col = F.lit("")
        else:
            df = self.spark.read.schema(self.schema).parquet(*paths)
            file_path_col = F.col("_metadata.file_path")
        return df.withColumn(FILE, file_path_col) if located else df


def collect_distinct_days(rows: DataFrame, day_col: Column) -> list[date]:
    """Return the sorted, distinct non-null days. Safe to collect: the size depends on the date range, not the row count."""
    return sorted(
        row[0]
        for row in rows.select(day_col.alias("day")).distinct().collect()
        if row[0] is not None
    )


def is_filed_by_day(file: str) -> bool:
    """Return whether a data file is in a specific day's partition folder."""
    return re.search(r"/day=[0-9-]+/[^/]+$", file) is not None


def _is_managed_folder(folder: str) -> bool:
    """Return whether the table owns a folder. Managed paths are relative so the table can move; adopted ones are absolute."""
    return folder.startswith("data/")


def _parse_dates(days: Iterable[str]) -> list[date]:
    return sorted(date.fromisoformat(day) for day in set(days) - {ANY_DAY})
