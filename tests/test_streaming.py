"""Streaming tests for mid-batch failures and out-of-order events. All events are synthetic."""

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    DAY,
    NEXT_DAY,
    NOON_MS,
    assert_matches_sql,
    event,
    frame,
    collect_sorted_rows,
)
from tunemart import schemas
from tunemart.functions.epoch import DAY_MS, HOUR_MS, MINUTE_MS
from tunemart.sources.archive import stage_daily_deliveries, publish_deliveries
from tunemart.sources.tables import read_table
from tunemart.storage.files import Files
from tunemart.streaming import duckdb_sql, queries
from tunemart.streaming.activity import (
    AdvertAttribution,
    PlayDeduplication,
    ListeningSessions,
)
from tunemart.streaming.job import StreamJob
from tunemart.streaming.monitors import HourlyTraffic, UserState

MIDNIGHT_MS = NOON_MS + 12 * HOUR_MS
HALF_HOUR_MS = 30 * MINUTE_MS


@pytest.fixture
def started(spark, tmp_path):
    """Provide a factory that creates a job and returns a function to process one batch and collect the stored result."""

    def start(job_cls):
        job = job_cls(spark, str(tmp_path / "inbox"), str(tmp_path / "job"))

        def process_batch(*events):
            frame(spark, schemas.STAGED_EVENT_SCHEMA, events).write.mode(
                "append"
            ).parquet(job.inbox)
            job.catch_up()
            return collect_sorted_rows(job.result())

        return process_batch

    return start


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.stream_log_ingest, duckdb_sql.STREAM_LOG_INGEST_SQL),
        (queries.stream_fact_load, duckdb_sql.STREAM_FACT_LOAD_SQL),
        (queries.stream_artist_catalog, duckdb_sql.STREAM_ARTIST_CATALOG_SQL),
        (queries.stream_user_state, duckdb_sql.STREAM_USER_STATE_SQL),
        (queries.stream_hourly_traffic, duckdb_sql.STREAM_HOURLY_TRAFFIC_SQL),
        (queries.stream_play_dedup, duckdb_sql.STREAM_PLAY_DEDUP_SQL),
        (queries.stream_trending_artists, duckdb_sql.STREAM_TRENDING_ARTISTS_SQL),
        (queries.stream_listening_spells, duckdb_sql.STREAM_LISTENING_SPELLS_SQL),
        (queries.stream_advert_to_upgrade, duckdb_sql.STREAM_ADVERT_TO_UPGRADE_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_processing_is_exactly_once_despite_crash_after_every_write(
    spark, awkward, monkeypatch, query, sql
):
    catch_up = StreamJob.catch_up
    publish = Files.publish_text
    crashes = []

    def publish_and_crash(files, path, text):
        publish(files, path, text)
        raise OSError("crashed before the batch was recorded")

    def catch_up_with_retries(job):
        with monkeypatch.context() as patch:
            patch.setattr(Files, "publish_text", publish_and_crash)
            for _ in range(4):
                try:
                    return catch_up(job)
                except StreamingQueryException as error:
                    crashes.append(str(error))
        pytest.fail("the job keeps writing the same batch")

    monkeypatch.setattr(StreamJob, "catch_up", catch_up_with_retries)
    assert_matches_sql(query(spark, awkward, starts=3), sql, awkward)
    assert crashes and all("crashed before" in crash for crash in crashes)


def test_files_per_batch_splits_backlog_unless_job_requires_whole_days(
    spark, awkward, tmp_path
):
    job = ListeningSessions(spark, str(tmp_path / "inbox"), str(tmp_path / "job"))
    read_table(spark, awkward, "stg_log").repartition(4).write.parquet(job.inbox)
    job.start(files_per_batch=1).awaitTermination()
    assert job.spells.head().version == 4
    assert_matches_sql(job.result(), duckdb_sql.STREAM_LISTENING_SPELLS_SQL, awkward)
    with pytest.raises(ValueError, match="whole days"):
        PlayDeduplication(spark, job.inbox, str(tmp_path / "other job")).start(
            files_per_batch=1
        )


def test_late_play_merges_two_sessions_across_midnight(started):
    process_batch = started(ListeningSessions)
    before = MIDNIGHT_MS - HALF_HOUR_MS
    after = MIDNIGHT_MS + HALF_HOUR_MS
    assert process_batch(event(ts=before), event(ts=after)) == [
        (1, before, before, 1),
        (1, after, after, 1),
    ]
    assert process_batch(event(ts=MIDNIGHT_MS), event(ts=after)) == [
        (1, before, after, 3)
    ]


def test_play_within_gap_extends_multi_day_session(started):
    process_batch = started(ListeningSessions)
    end = NOON_MS + 4 * DAY_MS
    process_batch(*(event(ts=ts) for ts in range(NOON_MS, end, HALF_HOUR_MS)))
    after_gap = end + HALF_HOUR_MS + 1
    assert process_batch(event(ts=end), event(ts=after_gap)) == [
        (1, NOON_MS, end, 193),
        (1, after_gap, after_gap, 1),
    ]


def test_late_advert_is_joined_to_upgrade_exactly_once(started):
    process_batch = started(AdvertAttribution)
    upgrade = event(page="ConfirmUpgrade", ts=MIDNIGHT_MS)
    assert process_batch(upgrade) == []
    adverts = [
        event(page="Advert", ts=MIDNIGHT_MS - lag_ms)
        for lag_ms in (-1, 0, HOUR_MS, HOUR_MS + 1)
    ]
    pairs = process_batch(*adverts)
    assert [lag_ms for *_, lag_ms in pairs] == [HOUR_MS, 0]
    assert process_batch(upgrade, *adverts) == pairs


def test_far_future_timestamp_does_not_drop_late_events(started):
    process_batch = started(HourlyTraffic)
    process_batch(event(ts=NOON_MS), event(ts=NOON_MS + 3000 * DAY_MS))
    assert [row[1:] for row in process_batch(event(ts=NOON_MS + 1, page="Error"))] == [
        (2, 1, 0, 1, 0.5),
        (1, 1, 0, 0, 0.0),
    ]


def test_running_job_processes_files_as_they_arrive(spark, tmp_path):
    job = PlayDeduplication(spark, str(tmp_path / "inbox"), str(tmp_path / "job"))
    events = [
        event(song="One"),
        event(song="One ", file_date=NEXT_DAY),
        event(song=None, file_date=NEXT_DAY),
    ]
    deliveries = stage_daily_deliveries(
        frame(spark, schemas.STAGED_EVENT_SCHEMA, events),
        job.schema.names,
        "file_date",
        job.inbox,
    )
    streaming_query = job.start(every="100 milliseconds")
    try:
        for delivery in deliveries:
            publish_deliveries(spark, [delivery])
            streaming_query.processAllAvailable()
    finally:
        streaming_query.stop()
    job.catch_up()
    assert collect_sorted_rows(job.result(), "title", "file_date") == [
        ("", NEXT_DAY),
        ("One", DAY),
    ]


def test_late_event_does_not_overwrite_newer_state(started):
    process_batch = started(UserState)
    process_batch(event(ts=NOON_MS, level="paid"))
    assert process_batch(event(ts=NOON_MS - DAY_MS, level="free")) == [
        (1, NOON_MS - DAY_MS, NOON_MS, "paid", 1, None)
    ]
