"""Staging tests. All feed files, including the malformed ones, are synthetic."""

import json
from pathlib import Path

import pytest

from tests.support import DAY, NEXT_DAY, collect_sorted_rows, make_raw_event, write_file
from tunemart import schemas
from tunemart.errors import MalformedRecordsError, MissingFeedError
from tunemart.plans.staging import (
    StagingResult,
    stage_catalog,
    stage_events,
    stage_lines,
)
from tunemart.schemas import BIGINT, TEXT, record
from tunemart.sources.feeds import EVENT_PATHS, CatalogFeed, EventFeed
from tunemart.sources.file_tree import PATHS_PER_ROW, list_tree, read_tree
from tunemart.sources.json_paths import JsonMapping
from tunemart.storage.table import Table


@pytest.fixture
def feed(tmp_path):
    return EventFeed(str(tmp_path / "events"))


def test_staging_overwrites_previous_day_and_quarantines_malformed_lines(
    warehouse, feed
):
    write_file(Path(feed.path(DAY)), make_raw_event(song="old"))
    path = write_file(
        Path(feed.path(NEXT_DAY)),
        make_raw_event(song="new"),
        "",
        '{"ts": 1',
        make_raw_event(song="new"),
    )
    stage_events(warehouse, feed, DAY)

    assert stage_events(warehouse, feed, NEXT_DAY) == StagingResult(
        accepted=2, rejected=1
    )
    assert (
        collect_sorted_rows(
            warehouse.staged_events.read(), "song", "userid", "file_date"
        )
        == [("new", "1", NEXT_DAY)] * 2
    )
    assert collect_sorted_rows(
        warehouse.rejected_events.read(), "file_path", "reason", "raw"
    ) == [(path, "not_object", '{"ts": 1')]
    assert collect_sorted_rows(warehouse.rejected_events.read(), "line_id") == [(None,)]


def test_failed_strict_load_leaves_staging_unchanged(warehouse, feed):
    write_file(Path(feed.path(DAY)), make_raw_event(song="old"))
    write_file(
        Path(feed.path(NEXT_DAY)),
        make_raw_event(song="new"),
        make_raw_event(sessionId="word"),
    )
    stage_events(warehouse, feed, DAY, strict=True)

    with pytest.raises(
        MalformedRecordsError, match="1 bad record.*2018-11-04-events.json"
    ):
        stage_events(warehouse, feed, NEXT_DAY, strict=True)
    assert collect_sorted_rows(warehouse.staged_events.read(), "song") == [("old",)]
    assert collect_sorted_rows(warehouse.rejected_events.read(), "bad_key") == [
        ("sessionId",)
    ]


def test_restaging_quarantines_only_new_malformed_records(warehouse, feed):
    for bad_line in ("first fault", "first fault", "second fault"):
        write_file(Path(feed.path(DAY)), bad_line, bad_line)
        assert stage_events(warehouse, feed, DAY) == StagingResult(
            accepted=0, rejected=2
        )
    assert (
        collect_sorted_rows(warehouse.rejected_events.read(), "raw")
        == [("first fault",)] * 2 + [("second fault",)] * 2
    )


def test_empty_file_clears_staging_and_missing_file_raises(warehouse, feed):
    write_file(Path(feed.path(DAY)), make_raw_event())
    stage_events(warehouse, feed, DAY)
    with pytest.raises(MissingFeedError, match="2018/11/2018-11-04-events.json"):
        stage_events(warehouse, feed, NEXT_DAY)
    assert warehouse.staged_events.read().count() == 1

    write_file(Path(feed.path(NEXT_DAY)))
    assert stage_events(warehouse, feed, NEXT_DAY) == StagingResult(
        accepted=0, rejected=0
    )
    assert warehouse.staged_events.read().count() == 0


def test_feed_days_ignores_misplaced_files_and_invalid_dates(spark, feed):
    for name in (
        "2018/11/2018-11-03",
        "2018/12/2018-11-04",
        "upload/2018-11-05",
        "2018/11/2018-11-31",
    ):
        write_file(Path(feed.folder) / f"{name}-events.json", make_raw_event())
    assert feed.days(spark) == [DAY]


def test_jsonpaths_document_maps_renamed_key(spark, warehouse, tmp_path):
    paths = ["$.user.number" if path == "$.userId" else path for path in EVENT_PATHS]
    document = write_file(tmp_path / "paths.json", {"jsonpaths": paths})
    feed = EventFeed(
        str(tmp_path / "events"),
        JsonMapping.from_document(spark, schemas.EVENT_SCHEMA, document),
    )
    write_file(Path(feed.path(DAY)), make_raw_event(user={"number": 8}))

    stage_events(warehouse, feed, DAY)
    assert collect_sorted_rows(warehouse.staged_events.read(), "userid") == [("8",)]
    with pytest.raises(ValueError, match="13 JSON paths were given for 9 columns"):
        JsonMapping.from_document(spark, schemas.CATALOG_RECORD_SCHEMA, document)


def test_catalog_is_read_recursively_regardless_of_file_extension(warehouse, tmp_path):
    write_file(tmp_path / "songs/top.json", {"song_id": "S1", "artist_latitude": 35.1})
    write_file(
        tmp_path / "songs/a/year=7/deep.gz",
        json.dumps({"song_id": "S2", "year": "1999"}, indent=2),
    )
    write_file(tmp_path / "songs/a/empty")
    write_file(tmp_path / "songs/a/bad.json", {"duration": "3:41"})
    write_file(tmp_path / "songs_old/beside.json", {"song_id": "S3"})
    feed = CatalogFeed(str(tmp_path / "songs"))

    for _ in range(2):
        assert stage_catalog(warehouse, feed) == StagingResult(accepted=2, rejected=1)
    staged = collect_sorted_rows(
        warehouse.staged_catalog.read(), "song_id", "year", "artist_latitude"
    )
    assert staged == [("S1", None, "35.1"), ("S2", 1999, None)]
    assert [
        row.file_path.split("/songs/")[1]
        for row in warehouse.rejected_catalog.read().collect()
    ] == ["a/bad.json"]
    with pytest.raises(MalformedRecordsError):
        stage_catalog(warehouse, feed, strict=True)


def test_bundled_catalog_is_parsed_as_json_lines(warehouse, tmp_path):
    write_file(
        tmp_path / "songs/a/bundle.json",
        {"song_id": "S1"},
        "cut off",
        {"song_id": "S2"},
    )
    assert stage_catalog(
        warehouse, CatalogFeed(str(tmp_path / "songs"), bundled=True)
    ) == StagingResult(2, rejected=1)


def test_stages_json_lines_folder_into_custom_table(spark, warehouse, tmp_path):
    write_file(
        tmp_path / "ratings/2018/one.json",
        {"song": "S1", "stars": 5},
        {"song": "S2", "stars": "many"},
    )
    write_file(tmp_path / "ratings/two.json", {"song": "S3", "stars": "4"})
    table = Table(spark, str(tmp_path / "stg_rating"), record(song=TEXT, stars=BIGINT))

    assert stage_lines(
        str(tmp_path / "ratings"), table, warehouse.rejected_events
    ) == StagingResult(accepted=2, rejected=1)
    assert collect_sorted_rows(table.read()) == [("S1", 5), ("S3", 4)]
    assert (
        warehouse.rejected_events.read()
        .first()
        .file_path.endswith("ratings/2018/one.json")
    )


@pytest.mark.parametrize("bundled", [False, True])
def test_stages_catalog_files_with_hidden_or_special_names(
    warehouse, tmp_path, bundled
):
    names = [
        "a.json",
        "_b.json",
        ".c.json",
        "_x/d.json",
        ".y/_z/1/2/3/e",
        "f g%20:*.json",
        "h._COPYING_",
        ".i.crc",
    ]
    for name in names:
        write_file(tmp_path / "the songs" / name, {"song_id": name})
    write_file(tmp_path / "the songs/.a.json.crc", "the checksum of a.json")

    feed = CatalogFeed(str(tmp_path / "the songs"), bundled=bundled)
    assert stage_catalog(warehouse, feed, strict=True) == StagingResult(
        accepted=len(names), rejected=0
    )
    assert collect_sorted_rows(warehouse.staged_catalog.read(), "song_id") == [
        (name,) for name in sorted(names)
    ]
    assert feed.read(warehouse.spark).inputFiles() == []


def test_small_files_are_batched_and_all_files_are_read_in_full(spark, tmp_path):
    contents = {f"a/b/c/{index}": str(index) for index in range(2 * PATHS_PER_ROW)} | {
        "a/b/long": "é" * 100_000
    }
    for name, content in contents.items():
        write_file(tmp_path / name, content)

    assert (
        sorted(len(row.paths) for row in list_tree(spark, str(tmp_path)).collect())
        == [1] + [PATHS_PER_ROW] * 2
    )
    actual = dict(read_tree(spark, str(tmp_path)).collect())
    assert actual == {
        f"file:{tmp_path}/{name}": content for name, content in contents.items()
    }
