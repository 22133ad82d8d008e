"""Load the play fact table: resolve artist and song ids for staged plays, then upsert by timestamp and session."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunemart import schemas
from tunemart.functions.epoch import event_time
from tunemart.functions.events import is_play, played_title, user_id
from tunemart.operators.changes import (
    CHANGE_TYPE_COLUMN,
    DELETED,
    INSERTED,
    KEPT,
    count_copies,
    with_change_type,
    merge_changes,
)
from tunemart.operators.joins import lookup_join, lookup_distinct_keys
from tunemart.operators.ranking import first_per_key
from tunemart.operators.spans import TimeRanges
from tunemart.session import materialize, materialize_measuring
from tunemart.sources.tables import read_tables
from tunemart.storage.table import FILE, Commit, LoadId, Table, is_filed_by_day
from tunemart.storage.warehouse import Warehouse

PLAY_KEY = ("unix_ts", "session_id")
PLAYED_NAMES = ("artist", "title")
# Columns used to deduplicate fact rows; `creation_timestamp` is derived from `unix_ts`.
SOURCE_COLUMNS = schemas.drop_fields(schemas.PLAY_SCHEMA, "creation_timestamp").names
# `auth` is truncated to this many characters in the fact table.
USER_LOGGED_LENGTH = 25
# Maximum number of redelivered keys to broadcast when rewriting the files that contain them.
FEW_RESENT = 100_000


def artist_priority_order() -> list[Column]:
    """Return sort keys for artists that share a name: coordinates descending, so unknown ones (-9999) rank last."""
    coordinate_keys = [
        *_desc_sort_keys("artist_latitude"),
        *_desc_sort_keys("artist_longitude"),
    ]
    return [
        *coordinate_keys,
        *_asc_sort_keys("artist_location"),
        *_asc_sort_keys("artist_id"),
    ]


def song_priority_order() -> list[Column]:
    """Return sort keys for songs that share a title: year descending, nulls first."""
    return [-F.col("song_year").cast("bigint"), *_asc_sort_keys("song_id")]


def _desc_sort_keys(col_name: str) -> list[Column]:
    """Return ascending keys that sort null, then NaN, then numbers descending. Unlike `desc`, they work in a struct."""
    return [F.isnotnull(col_name), ~F.isnan(col_name), -F.col(col_name)]


def _asc_sort_keys(col_name: str) -> list[Column]:
    return [F.isnull(col_name), F.col(col_name)]


@dataclass(frozen=True)
class DimensionKeyResolver:
    """Resolves a play's artist name and song title to ids using independent exact-match lookups."""

    artists: DataFrame
    songs: DataFrame

    @classmethod
    def of(cls, warehouse: Warehouse) -> DimensionKeyResolver:
        """Create a resolver from the current snapshot of the dimensions; later loads don't affect it."""
        return cls(warehouse.artists.read(), warehouse.songs.read())

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> DimensionKeyResolver:
        """Create a resolver from the Parquet dimension tables in `data_dir`."""
        return cls(*read_tables(spark, data_dir, "artist_tbl", "song_tbl"))

    def link(self, plays: DataFrame, prefix: str = "") -> DataFrame:
        """Add `artist_id` and `song_id` columns, optionally prefixed, by looking up `artist` and `title`."""
        artist_lookup = build_artist_lookup(self.artists).toDF(
            "artist", f"{prefix}artist_id"
        )
        song_lookup = build_song_lookup(self.songs).toDF("title", f"{prefix}song_id")
        return lookup_join(
            lookup_join(plays, artist_lookup, "artist"), song_lookup, "title"
        )


def build_artist_lookup(artists: DataFrame) -> DataFrame:
    """Return the highest-priority `artist_id` for each `artist_name`."""
    named_artists = artists.filter("artist_name IS NOT NULL")
    return first_per_key(
        named_artists, ["artist_name"], artist_priority_order()
    ).select("artist_name", "artist_id")


def build_song_lookup(songs: DataFrame) -> DataFrame:
    """Return the highest-priority `song_id` for each `song_title`."""
    titled_songs = songs.filter("song_title IS NOT NULL")
    return first_per_key(titled_songs, ["song_title"], song_priority_order()).select(
        "song_title", "song_id"
    )


def choices(
    dimension: DataFrame, name_col: str, id_col: str, sort_keys: list[Column]
) -> DataFrame:
    """Return the highest-priority id and the number of `candidates` per `name_col` value, in one aggregation."""
    grouped = dimension.dropna(subset=name_col).groupBy(name_col)
    return grouped.agg(
        F.min_by(id_col, F.struct(*sort_keys)).alias(id_col),
        F.count("*").alias("candidates"),
    )


def extract_staged_plays(events: DataFrame, *extra_cols: str) -> DataFrame:
    """Select plays from staged events using the fact's column names, with `artist` and `title` in place of ids."""
    return events.filter(is_play()).select(
        F.col("ts").alias("unix_ts"),
        F.col("sessionid").alias("session_id"),
        "artist",
        played_title(),
        user_id(),
        "level",
        F.col("location").alias("user_location"),
        F.col("useragent").alias("user_agent"),
        F.substring("auth", 1, USER_LOGGED_LENGTH).alias("user_logged"),
        *extra_cols,
    )


def fact_rows(linked: DataFrame) -> DataFrame:
    """Build deduplicated fact rows from plays with resolved ids."""
    return (
        linked.select(*SOURCE_COLUMNS)
        .distinct()
        .withColumn("creation_timestamp", event_time("unix_ts"))
    )


def with_replaced_flag(plays: DataFrame) -> DataFrame:
    """Add a `replaced` flag to staged plays that is true when the same key appears with a later `file_date`."""
    redelivered_keys = (
        plays.dropna(subset=PLAY_KEY)
        .groupBy(*PLAY_KEY)
        .agg(
            F.min("file_date").alias("first_file"),
            F.max("file_date").alias("last_file"),
        )
        .filter("first_file < last_file")
        .drop("first_file")
    )
    is_replaced = F.expr("coalesce(file_date < last_file, false)")
    return (
        lookup_join(plays, redelivered_keys, PLAY_KEY)
        .withColumn("replaced", is_replaced)
        .drop("last_file")
    )


def compute_play_changes(
    existing: DataFrame, linked: DataFrame, retired: DataFrame
) -> DataFrame:
    """Return the `existing` fact rows and the new rows from `linked` plays, each tagged with its change type.

    Existing rows are tagged as deleted if their key is in `retired`. If linked plays have a `file_date`, only the
    latest file's rows are kept for each key. Rows with a null in their key replace nothing and are deduplicated
    only within their file.

    A single shuffle, range-partitioned by time, co-locates each key's rows and leaves them ready to write by day.
    """
    incoming = (
        linked
        if "file_date" in linked.columns
        else linked.withColumn("file_date", F.lit(None).cast("date"))
    )
    combined = (
        with_change_type(existing, KEPT)
        .unionByName(
            with_change_type(incoming.select(*SOURCE_COLUMNS, "file_date"), INSERTED),
            allowMissingColumns=True,
        )
        .unionByName(
            with_change_type(retired.select(*PLAY_KEY), DELETED),
            allowMissingColumns=True,
        )
    )
    # Rows with a null in their key only need to be co-located with their duplicates, so distribute them by row hash.
    null_key_hash = F.when(
        F.expr("unix_ts IS NULL OR session_id IS NULL"), F.xxhash64(*SOURCE_COLUMNS)
    )
    partition_cols = (*PLAY_KEY, "_keyless")
    value_cols = [name for name in SOURCE_COLUMNS if name not in PLAY_KEY]
    key_window = Window.partitionBy(*partition_cols).orderBy(
        F.desc(CHANGE_TYPE_COLUMN), F.desc("file_date"), *value_cols
    )
    running_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    flag_cols = {
        "_retired": F.max(CHANGE_TYPE_COLUMN).over(running_window) == DELETED,
        "_replaced": F.isnull("_keyless")
        & (F.col("file_date") < F.max("file_date").over(running_window)),
        "_repeat": F.row_number().over(key_window) > F.rank().over(key_window),
    }
    flagged = (
        combined.withColumn("_keyless", null_key_hash)
        .repartitionByRange(*partition_cols)
        .withColumns(flag_cols)
    )
    is_existing = F.col(CHANGE_TYPE_COLUMN) == KEPT
    is_new = F.col(CHANGE_TYPE_COLUMN) == INSERTED
    return flagged.filter(
        is_existing | (is_new & F.expr("NOT _repeat AND _replaced IS NOT TRUE"))
    ).select(
        *SOURCE_COLUMNS,
        F.when(is_new, event_time("unix_ts"))
        .otherwise(F.col("creation_timestamp"))
        .alias("creation_timestamp"),
        F.when(is_existing & F.col("_retired"), DELETED)
        .otherwise(F.col(CHANGE_TYPE_COLUMN))
        .alias(CHANGE_TYPE_COLUMN),
    )


def merge_plays(
    table: Table, plays: DataFrame, linked: DataFrame, load: LoadId | None = None
) -> Commit:
    """Upsert the fact rows of `linked` plays, replacing existing rows whose key appears in the staged `plays`.

    A batch has a few late-arriving plays for each of many past days, and most of them are new, so only the keys
    are compared first, within the batch's time ranges. Only files that contain a redelivered key are rewritten;
    new rows are appended alongside the other files. If there are few redelivered keys, single-day files are
    rewritten with those keys filtered out, avoiding a shuffle.
    """
    keys = plays.select(*PLAY_KEY).dropna()
    matched_keys, match_count, files = (
        _find_existing_keys(table, keys)
        if table.head().rows
        else (keys.limit(0), 0, [])
    )

    def build_changes(existing: DataFrame) -> DataFrame:
        if match_count > FEW_RESENT or not all(map(is_filed_by_day, files)):
            return compute_play_changes(existing, linked, matched_keys)
        new_rows = compute_play_changes(
            existing.limit(0), linked, matched_keys.limit(0)
        ).drop(CHANGE_TYPE_COLUMN)
        return merge_changes(existing, new_rows, PLAY_KEY, F.broadcast(matched_keys))

    return table.rewrite_files(build_changes, files, load, rebalance=False)


def _find_existing_keys(
    table: Table, keys: DataFrame
) -> tuple[DataFrame, int, list[str]]:
    """Return the keys of existing rows that match `keys`, their row count, and the files that contain them."""
    time_ranges = TimeRanges.of(keys, "unix_ts")
    candidates = (
        table.read_located(time_ranges.days)
        .filter(time_ranges.hold("unix_ts"))
        .select(*PLAY_KEY, FILE)
    )
    matches = candidates.join(keys.distinct(), list(PLAY_KEY), "left_semi")
    matched_keys, metrics = materialize_measuring(
        matches, count=F.count("*"), files=F.collect_set(FILE)
    )
    return matched_keys, metrics["count"], metrics["files"]


def load_plays(
    table: Table,
    events: DataFrame,
    linker: DimensionKeyResolver,
    load: LoadId | None = None,
) -> Commit:
    """Merge one batch of staged events into the fact table."""
    plays = extract_staged_plays(events)
    return merge_plays(
        table, plays, lookup_distinct_keys(plays, PLAYED_NAMES, linker.link), load
    )


def load_play_files(
    table: Table,
    events: DataFrame,
    linker: DimensionKeyResolver,
    load: LoadId | None = None,
) -> Commit:
    """Merge several daily files at once, with the same result as merging them in `file_date` order."""
    plays = extract_staged_plays(events, "file_date")
    return merge_plays(
        table, plays, lookup_distinct_keys(plays, PLAYED_NAMES, linker.link), load
    )


def preview_merge(
    fact: DataFrame, events: DataFrame, linker: DimensionKeyResolver
) -> DataFrame:
    """Return the outcome a merge would have for each key in a batch: `insert`, `replace` or `same`.

    Nearly all keys are new and occur once, which can be determined from the keys alone. Only the remaining keys
    need dimension lookups and a full row comparison.
    """
    plays = extract_staged_plays(events)
    fact = fact.filter(TimeRanges.of(plays, "unix_ts").hold("unix_ts"))
    key_counts = (
        count_copies(fact.select(*PLAY_KEY), plays.select(*PLAY_KEY))
        .dropna()
        .filter("new_copies > 0")
    )
    is_single_insert = F.expr("old_copies = 0 AND new_copies = 1")
    keys_to_compare = materialize(
        key_counts.filter(~is_single_insert).select(*PLAY_KEY)
    )
    existing, staged = (
        lookup_join(df, keys_to_compare, PLAY_KEY, "left_semi") for df in (fact, plays)
    )
    outcome = F.when(F.sum("old_copies") == 0, "insert").when(
        F.expr("every(old_copies = new_copies)"), "same"
    )
    compared = (
        count_copies(existing, fact_rows(linker.link(staged)))
        .groupBy(*PLAY_KEY)
        .agg(
            outcome.otherwise("replace").alias("outcome"),
            F.sum("old_copies").alias("old_rows"),
            F.sum("new_copies").alias("new_rows"),
        )
    )
    return compared.union(
        key_counts.filter(is_single_insert).select(
            *PLAY_KEY, F.lit("insert"), "old_copies", "new_copies"
        )
    )
