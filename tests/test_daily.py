"""Tests for daily loads on two days of synthetic feeds. Null-key rows accumulate, exposing any load that ran twice."""

from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest

from tests.support import (
    DAY,
    NEXT_DAY,
    NOON_MS,
    frame,
    collect_sorted_rows,
    make_raw_event,
    write_file,
)
from tunemart import schemas
from tunemart.errors import (
    MalformedRecordsError,
    EarlierDateNotLoadedError,
    MissingFeedError,
    QualityGateError,
)
from tunemart.plans import daily
from tunemart.plans.daily import DailyLoad, RetryPolicy, Stopped
from tunemart.plans.journal import Journal
from tunemart.plans.reports import build_status_report
from tunemart.quality.rules import Rule
from tunemart.sources.feeds import CatalogFeed, EventFeed
from tunemart.storage.files import Files
from tunemart.storage.warehouse import STAR_TABLES, Warehouse

ROWS_AFTER_ONE_DAY = {
    "song_play_tbl": 2,
    "user_tbl": 1,
    "song_tbl": 1,
    "artist_tbl": 1,
    "time_tbl": 1,
}
ROWS_AFTER_BOTH_DAYS = {
    "song_play_tbl": 3,
    "user_tbl": 1,
    "song_tbl": 2,
    "artist_tbl": 1,
    "time_tbl": 2,
}


@pytest.fixture
def job(warehouse, tmp_path):
    events = EventFeed(str(tmp_path / "events"))
    catalog = CatalogFeed(str(tmp_path / "catalog"))
    write_file(
        Path(events.path(DAY)),
        make_raw_event(song="One", level="free"),
        make_raw_event(sessionId=None),
    )
    write_file(
        Path(events.path(NEXT_DAY)),
        make_raw_event(song="Two"),
        make_raw_event(ts=NOON_MS + 1, level="paid"),
    )
    write_file(
        Path(catalog.folder) / "one.json",
        {"song_id": "S1", "title": "One", "artist_id": "A1"},
    )
    return DailyLoad(warehouse, events, catalog, retry=RetryPolicy(delay=timedelta(0)))


def sizes(warehouse):
    return {name: warehouse.tables[name].read().count() for name in STAR_TABLES}


def get_load_statuses(warehouse):
    return [
        row.status for row in build_status_report(warehouse, [DAY, NEXT_DAY]).collect()
    ]


def inject_publish_failures(monkeypatch, table_name, times):
    """Fail the next `times` loads of a table after their data files are written, just before the commit."""
    original_publish = Files.publish_text
    failures = [OSError("the file system went away")] * times

    def flaky_publish(files, path, text):
        if f"/{table_name}/" in path and failures:
            raise failures.pop()
        original_publish(files, path, text)

    monkeypatch.setattr(Files, "publish_text", flaky_publish)


@pytest.mark.parametrize("phase", [daily.DIMENSIONS, daily.FACT, daily.QUALITY_GATE])
def test_stopped_backfill_resumes_from_persisted_state(spark, job, phase):
    with pytest.raises(Stopped):
        replace(job, should_stop=lambda *args: args == (DAY, phase)).backfill()
    assert get_load_statuses(job.warehouse) == ["stopped", "waiting"]

    restarted_job = replace(job, warehouse=Warehouse(spark, job.warehouse.path))
    commits = restarted_job.backfill()
    assert sizes(restarted_job.warehouse) == ROWS_AFTER_BOTH_DAYS
    assert restarted_job.backfill() == commits
    assert Journal(restarted_job.warehouse).latest(DAY).bad_lines == 0


def test_retries_failed_step_three_times_with_five_minute_delay(job, monkeypatch):
    delays = []
    monkeypatch.setattr(daily, "sleep", delays.append)
    inject_publish_failures(monkeypatch, "song_tbl", times=3)
    replace(job, retry=RetryPolicy()).run(DAY)
    assert delays == [300] * 3
    assert sizes(job.warehouse) == ROWS_AFTER_ONE_DAY


def test_failed_dimension_blocks_fact_load_and_rerun_skips_loaded_dimensions(
    job, monkeypatch
):
    inject_publish_failures(monkeypatch, "user_tbl", times=4)
    with pytest.raises(OSError):
        job.backfill()
    assert sizes(job.warehouse) == {
        **ROWS_AFTER_ONE_DAY,
        "user_tbl": 0,
        "song_play_tbl": 0,
    }
    assert get_load_statuses(job.warehouse) == ["failed", "waiting"]

    job.run(DAY)
    assert sizes(job.warehouse) == ROWS_AFTER_ONE_DAY


def test_strict_backfill_fails_on_malformed_record_and_resumes_after_fix(job):
    job, path = replace(job, strict=True), Path(job.events.path(DAY))
    valid_content = path.read_text()
    write_file(path, valid_content, "not JSON")
    with pytest.raises(MalformedRecordsError):
        job.backfill()
    failure = Journal(job.warehouse).latest(DAY)
    assert (failure.path, failure.bad_lines) == (str(path), 1)
    assert not any(sizes(job.warehouse).values())

    path.write_text(valid_content)
    job.backfill()
    assert sizes(job.warehouse) == ROWS_AFTER_BOTH_DAYS


def test_incomplete_earlier_date_blocks_run(job):
    with pytest.raises(MissingFeedError):
        job.backfill(DAY - timedelta(days=1), skip_missing=False)
    with pytest.raises(
        EarlierDateNotLoadedError, match="2018-11-03 waits for 2018-11-02"
    ):
        job.run(DAY)

    replace(job, in_order=False).run(DAY)
    assert get_load_statuses(job.warehouse) == ["loaded", "waiting"]


def test_failed_quality_gate_reruns_without_reloading_tables(job):
    with pytest.raises(QualityGateError, match="user_tbl"):
        replace(job, rules=[Rule("user_tbl", min_count=1)]).backfill()
    assert get_load_statuses(job.warehouse) == ["failed", "waiting"]

    job.run(DAY)
    assert sizes(job.warehouse) == ROWS_AFTER_ONE_DAY


def test_completed_date_reruns_only_when_forced(job):
    job.backfill()
    job.run(DAY)
    assert collect_sorted_rows(job.warehouse.users.read(), "level") == [("paid",)]

    job.run(DAY, force=True)
    assert collect_sorted_rows(job.warehouse.users.read(), "level") == [("free",)]
    assert sizes(job.warehouse) == {
        **ROWS_AFTER_BOTH_DAYS,
        "song_play_tbl": 4,
        "song_tbl": 3,
    }


def test_backfill_loads_songs_that_arrive_mid_run(job):
    def add_song_to_catalog(day, _phase):
        if day == NEXT_DAY:
            write_file(
                Path(job.catalog.folder) / "two.json", {"song_id": "S2", "title": "Two"}
            )
        return False

    replace(job, should_stop=add_song_to_catalog).backfill()
    assert ("S2",) in collect_sorted_rows(job.warehouse.plays.read(), "song_id")


def test_unprocessed_earlier_feed_blocks_run(job):
    third_day = NEXT_DAY + timedelta(days=1)
    write_file(Path(job.events.path(third_day)), make_raw_event())
    job.run(DAY)
    with pytest.raises(
        EarlierDateNotLoadedError, match="2018-11-05 waits for 2018-11-04"
    ):
        job.run(third_day)
    assert Journal(job.warehouse).latest(third_day) is None
    assert sizes(job.warehouse) == ROWS_AFTER_ONE_DAY


def test_missing_earlier_feed_blocks_scheduled_run(job):
    missing_day = DAY - timedelta(days=1)
    scheduled_job = replace(job, start=missing_day)
    assert [scheduled_job.serve(day) for day in (DAY, missing_day, DAY)] == [
        "waiting",
        "failed",
        "waiting",
    ]

    write_file(Path(job.events.path(missing_day)), make_raw_event())
    assert [
        scheduled_job.serve(day) for day in (missing_day, missing_day, NEXT_DAY)
    ] == ["loaded", "skipped", "waiting"]


def test_quality_gate_counts_rows_from_data_files_not_metadata(spark, job, tmp_path):
    frame(spark, schemas.PLAY_SCHEMA, []).write.parquet(str(tmp_path / "emptied"))
    job.warehouse.plays.adopt(str(tmp_path / "emptied"), rows=75)
    write_file(Path(job.events.path(DAY)), make_raw_event(page="Home"))
    with pytest.raises(QualityGateError, match=r"song_play_tbl: failed \(counted 0"):
        job.run(DAY)
