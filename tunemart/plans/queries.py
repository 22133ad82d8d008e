"""Entry points that run each load against a directory of Parquet tables.

The input directory is read-only. Each call creates a new warehouse in the shared work directory and returns
the rows persisted there. Loads that ingest raw JSON first unpack the archived feeds into files.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from contextlib import suppress
from dataclasses import replace
from datetime import date, timedelta
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemart.errors import DataError, MissingFeedError, SqlStatementError
from tunemart.plans import (
    daily,
    dimensions,
    export,
    fact,
    history,
    repairs,
    replay,
    reports,
    staging,
    summary,
)
from tunemart.plans.daily import FIRST_RUN_DATE, DailyLoad, RetryPolicy, Stopped
from tunemart.plans.fact import DimensionKeyResolver
from tunemart.plans.feedback import FEEDBACK_SCHEMA, build_feedback_fact
from tunemart.plans.journal import LOADED, Journal
from tunemart.plans.sql_loads import (
    CLIENT_KEY,
    STAGING_CLIENTS_SQL,
    WAREHOUSE_CLIENTS_SQL,
    load_from_sql,
)
from tunemart.plans.subscriptions import PAID_USERS_SCHEMA, build_paid_user_snapshots
from tunemart.schemas import ARTIST_SCHEMA, BIGINT, REJECTED_RECORD_SCHEMA, TEXT, record
from tunemart.session import (
    create_literal_df,
    materialize,
    run_concurrently,
    new_work_dir,
)
from tunemart.sources.archive import (
    read_archived_catalog,
    read_archived_events,
    filter_lines_by_date,
    unpack_catalog,
    unpack_events,
    with_landing_date,
)
from tunemart.sources.json_paths import JsonMapping
from tunemart.sources.tables import read_table, read_tables, working_copy
from tunemart.storage.table import Table
from tunemart.storage.warehouse import STAR_TABLES, Warehouse

log = logging.getLogger(__name__)

# Simulate an unreliable scheduler with one out-of-order request and one duplicate.
RUN_REQUESTS = tuple(date(2018, 11, day) for day in (3, 5, 4, 5, 4, 6, 7, 8, 9))

DEVICE_PATHS = f"file:{Path(__file__).resolve().with_name('device_paths.json')}"
DEVICE_COLUMNS = ("page", "device_kind", "app_version", "first_flag", "net_type")

# The caller blocks on the result, so retry failed steps immediately.
_NO_DELAY_RETRY_POLICY = RetryPolicy(delay=timedelta(0))


def run_day(
    spark: SparkSession, data_dir: str, day: date = FIRST_RUN_DATE
) -> DataFrame:
    """Run one daily load, from raw feeds through data quality checks, and return the fact table.

    Stages the day's events and the full catalog, merges the four dimensions, and resolves each play's dimension
    keys. A missing file or a failed quality check fails the run. Use `DailyLoad` directly for live feeds.
    """
    job = _create_daily_load(spark, data_dir, [day])
    job.run(day)
    return job.warehouse.plays.read()


def scheduled_runs(
    spark: SparkSession,
    data_dir: str,
    requests: Sequence[date] = RUN_REQUESTS,
    start: date = FIRST_RUN_DATE,
) -> DataFrame:
    """Process independent daily run requests as catalog files arrive, and report the outcome of each.

    Each request relies only on persisted state. It is skipped if its date has already succeeded, and waits if any
    earlier date from `start` onwards has not. A run stages all catalog files delivered by its date. Row counts
    reflect the stored tables after the request; `linked_rows` counts the plays matched to a song.
    """
    feeds_dir = new_work_dir(spark, "feeds")
    warehouse_path = working_copy(spark, data_dir, *STAR_TABLES).path
    event_feed = unpack_events(
        filter_lines_by_date(read_table(spark, data_dir, "log_lines"), requests),
        feeds_dir,
    )
    catalog_files = materialize(
        with_landing_date(*read_tables(spark, data_dir, "song_files", "stg_song"))
    )
    catalog_feed = unpack_catalog(catalog_files.filter("lands_on IS NULL"), feeds_dir)
    watermark = None
    rows = []
    for request_number, day in enumerate(requests, start=1):
        warehouse = Warehouse(spark, warehouse_path)
        job = DailyLoad(
            warehouse,
            event_feed,
            catalog_feed,
            retry=_NO_DELAY_RETRY_POLICY,
            start=start,
        )
        if not Journal(warehouse).is_loaded(day) and not job.awaited_by(day):
            due_files = catalog_files.filter(F.col("lands_on") <= day)
            unpack_catalog(
                (
                    due_files.filter(F.col("lands_on") > watermark)
                    if watermark
                    else due_files
                ),
                feeds_dir,
            )
            watermark = day
        status = job.serve(day)
        staged_count = (
            warehouse.staged_catalog.read().count() if status == LOADED else None
        )
        play_counts = (
            warehouse.plays.read().selectExpr("count(*)", "count(song_id)").first()
        )
        rows.append((request_number, day, status, staged_count, *play_counts))
    return create_literal_df(spark, rows, reports.REQUEST_REPORT_SCHEMA)


def backfill_days(
    spark: SparkSession,
    data_dir: str,
    first: date = FIRST_RUN_DATE,
    last: date | None = None,
) -> DataFrame:
    """Backfill every delivered date in order and report the rows inserted by each load.

    Use this to bring a new or stale warehouse up to date. The report has one row per date and table, including
    the row count after the load, which helps identify incomplete loads.
    """
    return reports.build_backfill_report(
        spark, _create_daily_load(spark, data_dir).backfill(first, last)
    )


def backfill_resume(
    spark: SparkSession,
    data_dir: str,
    first: date = FIRST_RUN_DATE,
    stop_in_run: int = 3,
) -> DataFrame:
    """Interrupt a backfill between one date's dimension and fact loads, restart it, and return the fact table.

    This exercises failure recovery: the restarted job relies only on persisted state and produces the same
    tables as an uninterrupted backfill.
    """
    job = _create_daily_load(spark, data_dir)
    run_days = [day for day in job.events.days(spark) if day >= first][:stop_in_run]
    with suppress(Stopped):
        replace(
            job,
            should_stop=lambda day, phase: (day, phase) == (run_days[-1], daily.FACT),
        ).backfill(first)
    restarted_job = replace(job, warehouse=Warehouse(spark, job.warehouse.path))
    restarted_job.backfill(first)
    return restarted_job.warehouse.plays.read()


def backfill_halt_on_error(
    spark: SparkSession,
    data_dir: str,
    first: date = FIRST_RUN_DATE,
    last: date = date(2018, 11, 9),
) -> DataFrame:
    """Backfill until a missing file, malformed line or failed quality check, and report each date's status.

    Use this when delayed data is preferable to gaps. Dates before the first `failed` date are `loaded`, and all
    later dates are `waiting`.
    """
    days = daily.calendar_days(first, last)
    job = replace(_create_daily_load(spark, data_dir, days), strict=True)
    with suppress(DataError):
        job.backfill(first, last, skip_missing=False)
    return reports.build_status_report(job.warehouse, days).drop("cause")


def rerun_past_day(
    spark: SparkSession, data_dir: str, day: date = FIRST_RUN_DATE
) -> DataFrame:
    """Load two consecutive dates, rerun the first, and report what the rerun changed in each table.

    A rerun can overwrite users and corrected plays with stale values. The report compares full rows, so
    `rows_added` and `rows_removed` reflect actual data changes.
    """
    next_day = day + timedelta(days=1)
    job = _create_daily_load(spark, data_dir, [day, next_day])
    job.run(day)
    commits_before = job.run(next_day)
    return reports.build_change_report(
        job.warehouse, commits_before, job.run(day, force=True)
    )


def backfill_late_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each staged day against the catalog as of that day and return the fact table.

    Joining all history to the current catalog would give old plays IDs that were not available at the time. A
    point-in-time lookup reproduces the results of the daily runs in a single pass.
    """
    warehouse = working_copy(spark, data_dir, "song_play_tbl", "song_tbl", "artist_tbl")
    replay.replay_with_growing_catalog(
        warehouse, *read_tables(spark, data_dir, "stg_log", "stg_song")
    )
    return warehouse.plays.read()


def dim_user_daily_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user dimension as if loaded once per staged day, with each row's load date.

    The latest file containing a user takes precedence, even if an earlier file has a later event. `loaded_on`
    is null for users who appear in no file.
    """
    users = working_copy(spark, data_dir, "user_tbl").users
    latest_records = materialize(
        replay.get_latest_user_records(read_table(spark, data_dir, "stg_log"))
    )
    replay.replay_users(users, latest_records)
    return users.read().join(
        latest_records.select("user_id", "loaded_on"), "user_id", "left"
    )


def load_dimensions(
    spark: SparkSession, data_dir: str, truncate: tuple[str, ...] = ()
) -> DataFrame:
    """Load all four dimensions from staging concurrently and report their row counts.

    Dimensions listed in `truncate` are fully refreshed from the batch. A replaced row counts as both a delete
    and an insert.
    """
    warehouse = working_copy(spark, data_dir, *dimensions.DIMENSIONS)
    events, catalog = read_tables(spark, data_dir, "stg_log", "stg_song")
    return reports.build_load_report(
        spark, dimensions.load_dimensions(warehouse, events, catalog, truncate)
    )


def fact_songplay_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full star schema from staging in an empty warehouse and return the fact table.

    This is the initial load. All staged history is processed as one batch in a single pass, regardless of how
    many days it spans.
    """
    warehouse = working_copy(spark, data_dir)
    daily.build_from_staging(
        warehouse, *read_tables(spark, data_dir, "stg_log", "stg_song")
    )
    return warehouse.plays.read()


def stage_log_day(
    spark: SparkSession,
    data_dir: str,
    day: date = date(2018, 11, 6),
    strict: bool = False,
) -> DataFrame:
    """Stage the previous day if available, overwrite it with `day`, and return the event staging table.

    Staging holds only the latest file, so no rows from the previous day remain. Malformed lines are
    quarantined; with `strict`, any in the file for `day` also fail the load.
    """
    warehouse = working_copy(spark, data_dir)
    previous_day = day - timedelta(days=1)
    lines = filter_lines_by_date(
        read_table(spark, data_dir, "log_lines"), [previous_day, day]
    )
    feed = unpack_events(lines, new_work_dir(spark, "feeds"))
    with suppress(MissingFeedError):
        staging.stage_events(warehouse, feed, previous_day)
    staging.stage_events(warehouse, feed, day, strict=strict)
    return warehouse.staged_events.read()


def stage_song_prefix(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Recursively stage all catalog files in the feed directory, mapping JSON keys to columns by name.

    The catalog arrives as one small file per song. Malformed files are quarantined; with `strict`, they also
    fail the load.
    """
    warehouse = working_copy(spark, data_dir)
    feed = unpack_catalog(
        read_table(spark, data_dir, "song_files"), new_work_dir(spark, "feeds")
    )
    staging.stage_catalog(warehouse, feed, strict=strict)
    return warehouse.staged_catalog.read()


def stage_nested_paths(
    spark: SparkSession,
    data_dir: str,
    document: str = DEVICE_PATHS,
    columns: tuple[str, ...] = DEVICE_COLUMNS,
) -> DataFrame:
    """Stage all archived event lines, extracting values from nested objects and arrays with a JSONPaths document.

    Newer clients send their device and flags as nested fields. The document maps these to columns without a
    code change.
    """
    column_types = dict.fromkeys(columns, TEXT)
    mapping = JsonMapping.from_document(spark, record(**column_types), document)
    lines = read_archived_events(spark, data_dir)
    warehouse = working_copy(spark, data_dir)
    table = Table(
        spark,
        f"{warehouse.path}/staging/stg_device",
        record(line_id=BIGINT, **column_types),
    )
    staging.stage(
        staging.JsonSource(staging.EVENT_FEED, data_dir, lines, mapping),
        table,
        warehouse.rejected_events,
    )
    return table.read()


def stage_load_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine all archived records that staging would reject and return the quarantine table.

    Each row includes the source location, rejection reason and raw text, so the upstream producer can fix the
    record.
    """
    quarantine = Table(spark, new_work_dir(spark, "quarantine"), REJECTED_RECORD_SCHEMA)
    quarantine.append(
        staging.get_rejected_records(
            read_archived_events(spark, data_dir),
            read_archived_catalog(spark, data_dir),
        )
    )
    return quarantine.read()


def catalog_cleansed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all staged artist records, cleansed for loading with placeholders for blank locations and coordinates."""
    return dimensions.cleanse_artists(read_table(spark, data_dir, "stg_song")).select(
        *ARTIST_SCHEMA.names
    )


def dim_artist_upsert(
    spark: SparkSession, data_dir: str, truncate: bool = False
) -> DataFrame:
    """Upsert staged artists and return the artist dimension.

    The catalog repeats the artist for each song, sometimes with featured artists in the name. Deduplication
    keeps the record with the shortest name.
    """
    table = working_copy(spark, data_dir, "artist_tbl").artists
    dimensions.load_artists(
        table, read_table(spark, data_dir, "stg_song"), truncate=truncate
    )
    return table.read()


def dim_song_upsert(
    spark: SparkSession, data_dir: str, truncate: bool = False
) -> DataFrame:
    """Upsert staged songs and return the song dimension.

    The merge key is song, artist and duration, so a changed duration inserts a new row rather than replacing
    the existing one.
    """
    table = working_copy(spark, data_dir, "song_tbl").songs
    dimensions.load_songs(
        table, read_table(spark, data_dir, "stg_song"), truncate=truncate
    )
    return table.read()


def dim_user_upsert(
    spark: SparkSession, data_dir: str, truncate: bool = False
) -> DataFrame:
    """Upsert each user's latest logged-in record and return the user dimension.

    This keeps names and subscription levels (free or paid) current. Users with only logged-out events are
    deleted and not reinserted.
    """
    table = working_copy(spark, data_dir, "user_tbl").users
    dimensions.load_users(
        table, read_table(spark, data_dir, "stg_log"), truncate=truncate
    )
    return table.read()


def dim_time_append_new(
    spark: SparkSession, data_dir: str, truncate: bool = False
) -> DataFrame:
    """Append staged timestamps missing from the time dimension and return the appended rows.

    Events from all pages are included. Calendar fields are derived in UTC, and existing rows are never updated.
    """
    table = working_copy(spark, data_dir, "time_tbl").times
    commit = dimensions.load_times(
        table, read_table(spark, data_dir, "stg_log"), truncate=truncate
    )
    return table.read_written_by(commit)


def dim_artist_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate and reload the artist dimension from staging.

    Unlike an upsert, this removes artists that are no longer in the feed.
    """
    return dim_artist_upsert(spark, data_dir, truncate=True)


def dim_song_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate and reload the song dimension from staging.

    Unlike an upsert, this removes withdrawn songs and the duplicates that accumulate when a key column is null.
    """
    return dim_song_upsert(spark, data_dir, truncate=True)


def dim_user_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate and reload the user dimension from staging.

    Unlike an upsert, this removes all users with no logged-in event in staging.
    """
    return dim_user_upsert(spark, data_dir, truncate=True)


def dim_time_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate and reload the time dimension from staging.

    Unlike an append, this removes timestamps absent from staging and recomputes all calendar fields.
    """
    return dim_time_append_new(spark, data_dir, truncate=True)


def dim_user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each user's subscription level history (SCD Type 2).

    The user dimension holds only the current level. These contiguous, non-overlapping free and paid periods
    support point-in-time lookups.
    """
    table = Table(
        spark, new_work_dir(spark, "user_level_history"), history.LEVEL_HISTORY_SCHEMA
    )
    table.replace(history.build_level_history(read_table(spark, data_dir, "stg_log")))
    return table.read()


def dim_artist_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each artist's version history across catalog deliveries (SCD Type 2).

    Plays are joined to artists by name, so a name change explains why an artist's plays start or stop matching
    on a given date.
    """
    table = Table(
        spark, new_work_dir(spark, "artist_history"), history.ARTIST_HISTORY_SCHEMA
    )
    table.replace(history.build_artist_history(read_table(spark, data_dir, "stg_song")))
    return table.read()


def dim_user_merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the user merge, particularly the users it would delete, without modifying any table."""
    return dimensions.preview_user_merge(
        *read_tables(spark, data_dir, "user_tbl", "stg_log")
    )


def dim_time_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append fact table timestamps missing from the time dimension and return the appended rows."""
    warehouse = working_copy(spark, data_dir, "song_play_tbl", "time_tbl")
    return warehouse.times.read_written_by(repairs.fill_time_gaps(warehouse))


def artist_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resolved artist ID and the number of matching artists for each name.

    Play events contain names rather than IDs. A name shared by several artists resolves to the one with the
    highest coordinates.
    """
    return fact.choices(
        read_table(spark, data_dir, "artist_tbl"),
        "artist_name",
        "artist_id",
        fact.artist_priority_order(),
    )


def song_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resolved song ID and the number of matching song rows for each title.

    Play events contain titles rather than IDs. A title shared by several songs resolves to the newest one.
    """
    return fact.choices(
        read_table(spark, data_dir, "song_tbl"),
        "song_title",
        "song_id",
        fact.song_priority_order(),
    )


def fact_songplay_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve dimension keys for the staged plays, upsert the plays, and return the fact table.

    A redelivered or corrected play replaces rows with the same timestamp and session. Plays with no matching
    artist or song are kept with null IDs.
    """
    table = working_copy(spark, data_dir, "song_play_tbl").plays
    fact.load_plays(
        table,
        read_table(spark, data_dir, "stg_log"),
        DimensionKeyResolver.from_folder(spark, data_dir),
    )
    return table.read()


def fact_merge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge staged plays into the fact table and report the deleted and inserted row counts.

    Deleted rows correspond to redelivered plays, so a high count suggests the feed is sending duplicates.
    """
    table = working_copy(spark, data_dir, "song_play_tbl").plays
    commit = fact.load_plays(
        table,
        read_table(spark, data_dir, "stg_log"),
        DimensionKeyResolver.from_folder(spark, data_dir),
    )
    return reports.build_load_report(spark, {table.name: commit})


def fact_merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the merge of staged plays for each key without modifying any table.

    Each key is classified as `insert`, `replace` or `same`. Review the result before loading a redelivered
    file.
    """
    plays, events = read_tables(spark, data_dir, "song_play_tbl", "stg_log")
    return fact.preview_merge(
        plays, events, DimensionKeyResolver.from_folder(spark, data_dir)
    )


def fact_relink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staged plays before the staged catalog, backfill their missing IDs, and return the repairs.

    This handles late-arriving dimensions: songs are often played before their catalog records arrive, and daily
    runs never revisit earlier plays. IDs that were already resolved are preserved.
    """
    warehouse = working_copy(spark, data_dir, "song_tbl", "artist_tbl")
    events, catalog = read_tables(spark, data_dir, "stg_log", "stg_song")
    old_resolver = DimensionKeyResolver.of(warehouse)
    loads = {
        "plays": partial(fact.load_plays, warehouse.plays, events, old_resolver),
        "artists": partial(dimensions.load_artists, warehouse.artists, catalog),
        "songs": partial(dimensions.load_songs, warehouse.songs, catalog),
    }
    run_concurrently(spark, loads)
    return repairs.relink_plays(
        warehouse.plays, events, old_resolver, DimensionKeyResolver.of(warehouse)
    )


def closed_account_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase users who closed their accounts and return the fact table.

    The users are deleted from the user dimension. Their plays are retained to keep charts and payouts accurate,
    with the user ID, location and user agent set to null.
    """
    warehouse = working_copy(spark, data_dir, "song_play_tbl", "user_tbl")
    repairs.erase_users(
        warehouse, repairs.get_closed_accounts(read_table(spark, data_dir, "stg_log"))
    )
    return warehouse.plays.read()


def daily_song_plays_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the fact table, merge staged plays, then incrementally refresh and return the summary.

    The summary provides dashboards with play and listener counts by date and song. Late-arriving and corrected
    plays affect past dates; only the affected dates are rewritten.
    """
    warehouse = working_copy(spark, data_dir, "song_play_tbl")
    summary.refresh_summary(warehouse)
    fact.load_plays(
        warehouse.plays,
        read_table(spark, data_dir, "stg_log"),
        DimensionKeyResolver.from_folder(spark, data_dir),
    )
    summary.refresh_summary(warehouse)
    return summary.get_summary_table(warehouse).read()


def star_wide_export(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Export denormalised plays to `path` (a new directory by default) and return the exported rows.

    The export has one wide row per play and is partitioned by date, so analysts do not need to handle duplicate
    song IDs in the song dimension.
    """
    path = path or new_work_dir(spark, "wide_plays")
    export.export_by_day(
        export.denormalise_plays(*read_tables(spark, data_dir, *STAR_TABLES)), path
    )
    return spark.read.schema(export.WIDE_PLAY_SCHEMA).parquet(path)


def sql_statement_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return a table of play counts by user and client using SQL statements.

    The first statement populates it from the fact table, and the second upserts the pairs with staged plays.
    The third exercises error handling by attempting a full refresh with an unknown column: the error is logged
    and the table is unchanged. `sql_loads.load_from_sql` and the `load` command accept arbitrary statements.
    """
    warehouse = working_copy(spark, data_dir, "song_play_tbl", "stg_log")
    target = "user_client_tbl"
    load_from_sql(warehouse, WAREHOUSE_CLIENTS_SQL, target, CLIENT_KEY)
    load_from_sql(warehouse, STAGING_CLIENTS_SQL, target, CLIENT_KEY)
    try:
        load_from_sql(
            warehouse,
            "SELECT user_id, device FROM song_play_tbl",
            target,
            truncate=True,
        )
    except SqlStatementError as error:
        log.warning("%s", error)
    return warehouse.table(target).read()


def fact_feedback_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a feedback fact table that attributes likes, dislikes and playlist additions to songs.

    These events do not identify a song, so each is attributed to the most recent play in its session. Dimension
    keys are resolved as in the play fact table.
    """
    table = Table(spark, new_work_dir(spark, "feedback"), FEEDBACK_SCHEMA)
    table.replace(
        build_feedback_fact(
            read_table(spark, data_dir, "stg_log"),
            DimensionKeyResolver.from_folder(spark, data_dir),
        )
    )
    return table.read()


def paid_users_daily(
    spark: SparkSession,
    data_dir: str,
    first: date = FIRST_RUN_DATE,
    last: date = date(2018, 11, 30),
) -> DataFrame:
    """Write and return end-of-day snapshots of the paid user count, including users gained and lost.

    Each user's level is forward-filled over days without events, so counts measure subscriptions, not activity.
    """
    table = Table(spark, new_work_dir(spark, "paid_users"), PAID_USERS_SCHEMA)
    table.replace(
        build_paid_user_snapshots(
            *read_tables(spark, data_dir, "user_tbl", "stg_log"), first, last
        )
    )
    return table.read()


def _create_daily_load(
    spark: SparkSession, data_dir: str, days: Iterable[date] | None = None
) -> DailyLoad:
    """Create a `DailyLoad` on a working copy, unpacking the catalog and the event files for `days` (default: all)."""
    feeds_dir = new_work_dir(spark, "feeds")
    lines = read_table(spark, data_dir, "log_lines")
    job_inputs = run_concurrently(
        spark,
        {
            "warehouse": partial(working_copy, spark, data_dir, *STAR_TABLES),
            "events": partial(
                unpack_events,
                lines if days is None else filter_lines_by_date(lines, days),
                feeds_dir,
            ),
            "catalog": partial(
                unpack_catalog, read_table(spark, data_dir, "song_files"), feeds_dir
            ),
        },
    )
    return DailyLoad(**job_inputs, retry=_NO_DELAY_RETRY_POLICY)
