"""Test the rules of each warehouse load in isolation, using small synthetic datasets."""

from datetime import datetime

import pytest

from tests.support import (
    DAY,
    NEXT_DAY,
    NOON_MS,
    event,
    frame,
    play,
    collect_sorted_rows,
)
from tunemart import schemas
from tunemart.errors import SqlStatementError
from tunemart.functions.epoch import DAY_MS
from tunemart.plans import dimensions, export, repairs, summary
from tunemart.plans.fact import DimensionKeyResolver, load_plays
from tunemart.plans.feedback import build_feedback_fact
from tunemart.plans.replay import replay_with_growing_catalog
from tunemart.plans.sql_loads import load_from_sql
from tunemart.storage.warehouse import Warehouse


@pytest.fixture
def events(spark):
    return lambda *rows: frame(spark, schemas.STAGED_EVENT_SCHEMA, rows)


@pytest.fixture
def catalog(spark):
    return lambda *rows: frame(spark, schemas.DELIVERED_CATALOG_RECORD_SCHEMA, rows)


@pytest.fixture
def linker(spark):
    artists = [
        ("A1", "Ada", "Unknown", -9999.0, -9999.0),
        ("A2", "Ada", "Lima", -12.0, -77.0),
        ("A3", "Bo", "Oslo", 59.9, 10.7),
        ("A4", "Bo", "Oslo", None, 10.7),
    ]
    songs = [
        ("S1", "One", "A1", 1999, 1.0),
        ("S2", "One", "A3", 2001, 1.0),
        ("S3", "Two", "A3", 0, 1.0),
    ]
    return DimensionKeyResolver(
        frame(spark, schemas.ARTIST_SCHEMA, artists),
        frame(spark, schemas.SONG_SCHEMA, songs),
    )


def test_artist_deduplication_keeps_record_with_shortest_name(catalog):
    catalog_df = catalog(
        {
            "artist_id": "A1",
            "artist_name": "Ada feat. Bo",
            "artist_location": "Oslo",
            "artist_latitude": "59.9",
        },
        {
            "artist_id": "A1",
            "artist_name": "Zed",
            "artist_location": " ",
            "artist_longitude": "n/a",
        },
        {"artist_id": "A1", "artist_name": None, "artist_location": "Lima"},
        {"artist_id": None, "artist_name": "Nobody"},
    )
    assert collect_sorted_rows(dimensions.build_artist_dimension(catalog_df)) == [
        ("A1", "Zed", "Unknown", -9999.0, None)
    ]


def test_song_upsert_inserts_new_row_when_duration_differs(warehouse, catalog):
    song = {"song_id": "S1", "artist_id": "A1", "title": "One", "duration": 1.0}
    dimensions.load_songs(
        warehouse.songs, catalog(song, song, {**song, "duration": None})
    )
    dimensions.load_songs(
        warehouse.songs, catalog({**song, "title": "Uno"}, {**song, "duration": 2.0})
    )
    assert collect_sorted_rows(warehouse.songs.read(), "duration", "song_title") == [
        (None, "One"),
        (1.0, "Uno"),
        (2.0, "One"),
    ]


def test_song_upsert_matches_on_nan_duration(warehouse, catalog):
    batch_df = catalog({"song_id": "S1", "artist_id": "A1", "duration": float("nan")})
    assert [
        dimensions.load_songs(warehouse.songs, batch_df).rows for _ in range(2)
    ] == [1, 1]


def test_user_merge_deletes_user_with_only_logged_out_events(spark, warehouse, events):
    warehouse.users.replace(
        frame(
            spark,
            schemas.USER_SCHEMA,
            [{"user_id": user_id, "level": "old"} for user_id in (1, 2, 3)],
        )
    )
    batch_df = events(
        event(userid="1", ts=NOON_MS, level="free"),
        event(userid="001", ts=NOON_MS + 1, level="paid"),
        event(userid="1", ts=NOON_MS + 2, level="free", auth="Logged Out"),
        event(userid="2", auth="Logged Out"),
    )
    preview_df = dimensions.preview_user_merge(warehouse.users.read(), batch_df)
    assert collect_sorted_rows(preview_df, "user_id", "outcome") == [
        (1, "change"),
        (2, "drop"),
    ]

    for expected_deleted in (2, 1):
        commit = dimensions.load_users(warehouse.users, batch_df)
        assert (commit.deleted, commit.inserted) == (expected_deleted, 1)
        assert collect_sorted_rows(warehouse.users.read(), "user_id", "level") == [
            (1, "paid"),
            (3, "old"),
        ]


def test_load_times_appends_each_timestamp_once_regardless_of_page(warehouse, events):
    batch_df = events(
        event(ts=NOON_MS + 999, page="Home"),
        event(ts=NOON_MS + 999),
        event(ts=None),
        event(ts=2**62),
    )
    assert [
        dimensions.load_times(warehouse.times, batch_df).inserted for _ in range(2)
    ] == [2, 0]
    assert collect_sorted_rows(warehouse.times.read()) == [
        (NOON_MS + 999, datetime(2018, 11, 3, 12), 2018, 11, 3, 12, "Saturday"),
        (2**62, None, None, None, None, None, None),
    ]


def test_truncation_is_configurable_per_dimension(warehouse, events, catalog):
    for entity_id in ("1", "2"):
        input_dfs = events(event(userid=entity_id)), catalog({"artist_id": entity_id})
        commits = dimensions.load_dimensions(
            warehouse, *input_dfs, truncate=["user_tbl"]
        )
    assert (commits["user_tbl"].rows, commits["artist_tbl"].rows) == (1, 2)
    with pytest.raises(ValueError, match="song_play_tbl"):
        dimensions.load_dimensions(warehouse, *input_dfs, truncate=["song_play_tbl"])


def test_artist_and_song_keys_are_resolved_independently(warehouse, events, linker):
    batch_df = events(
        event(sessionid=1, artist="Ada", song=" One "),
        event(sessionid=2, artist="Bo", song="\tOne"),
        event(sessionid=3, artist="Ada ", song="Two", auth="𝄞" * 30),
        event(sessionid=4, artist="Ada", song="One", page="Like"),
    )
    load_plays(warehouse.plays, batch_df, linker)
    assert collect_sorted_rows(
        warehouse.plays.read(), "session_id", "artist_id", "song_id", "user_logged"
    ) == [
        (1, "A2", "S2", "Logged In"),
        (2, "A4", None, "Logged In"),
        (3, None, "S3", "𝄞" * 25),
    ]


def test_reloading_plays_duplicates_only_rows_with_null_keys(
    spark, warehouse, events, linker
):
    warehouse.plays.replace(
        frame(
            spark,
            schemas.PLAY_SCHEMA,
            [play(session_id=session_id, song_id="old") for session_id in (1, 2)],
        )
    )
    batch_df = events(
        *[event(song="One")] * 2,
        event(song="Two"),
        event(sessionid=2, page="Home"),
        event(sessionid=None, song="Two"),
    )
    assert [
        load_plays(warehouse.plays, batch_df, linker).inserted for _ in range(2)
    ] == [3, 3]
    stored_rows = collect_sorted_rows(warehouse.plays.read(), "session_id", "song_id")
    assert stored_rows == [(None, "S3"), (None, "S3"), (1, "S2"), (1, "S3"), (2, "old")]


def test_insert_only_load_of_late_plays_rewrites_no_files(warehouse, events, linker):
    first_commit, second_commit = (
        load_plays(warehouse.plays, events(event(ts=None), event(sessionid=n)), linker)
        for n in (1, 2)
    )
    assert set(first_commit.folders()) < set(second_commit.folders())
    assert warehouse.plays.read().count() == 4


def test_corrected_play_rewrites_only_its_fact_and_summary_partitions(
    spark, warehouse, events, linker
):
    existing_plays = [
        play(NOON_MS + days * DAY_MS, song_id="S3") for days in (-1, 0, 1)
    ]
    warehouse.plays.replace(frame(spark, schemas.PLAY_SCHEMA, existing_plays))
    summary.refresh_summary(warehouse)

    merge_commit = load_plays(
        warehouse.plays, events(event(song="One", file_date=NEXT_DAY)), linker
    )
    refresh_commit = summary.refresh_summary(warehouse)
    summary_table = summary.get_summary_table(warehouse)
    assert (
        warehouse.plays.days_written_by(merge_commit)
        == summary_table.days_written_by(refresh_commit)
        == [DAY]
    )
    assert collect_sorted_rows(summary_table.read([DAY, NEXT_DAY])) == [
        (DAY, "S2", 1, 1),
        (NEXT_DAY, "S3", 1, 1),
    ]
    assert summary.refresh_summary(warehouse) == refresh_commit


def test_relinking_backfills_null_ids_without_overwriting_existing_ids(
    warehouse, events, linker
):
    old_resolver = DimensionKeyResolver(
        linker.artists.filter("artist_id = 'A1'"), linker.songs.filter("song_id = 'S1'")
    )
    batch_df = events(event(artist="Ada", song="Two"), event(artist="Cy", song="One"))
    load_plays(warehouse.plays, batch_df, old_resolver)

    repaired_df = repairs.relink_plays(warehouse.plays, batch_df, old_resolver, linker)
    assert collect_sorted_rows(repaired_df) == [(NOON_MS, 1, "A1", None, "A1", "S3")]
    assert collect_sorted_rows(warehouse.plays.read(), "artist_id", "song_id") == [
        (None, "S1"),
        ("A1", "S3"),
    ]


def test_erasure_deletes_user_and_anonymizes_their_plays(spark, warehouse, events):
    plays = [
        play(user_id=user_id, user_location="Oslo", user_agent="app")
        for user_id in (1, 1, 2, None)
    ]
    warehouse.plays.replace(frame(spark, schemas.PLAY_SCHEMA, plays))
    warehouse.users.replace(
        frame(spark, schemas.USER_SCHEMA, [{"user_id": 1}, {"user_id": 2}])
    )
    closed_accounts_df = repairs.get_closed_accounts(
        events(*(event(page="CloseAccount", userid=raw_id) for raw_id in (" 1", "")))
    )

    assert repairs.erase_users(warehouse, closed_accounts_df) == repairs.ErasureResult(
        users_deleted=1, plays_changed=2
    )
    assert repairs.erase_users(warehouse, closed_accounts_df) == repairs.ErasureResult(
        users_deleted=0, plays_changed=0
    )
    assert collect_sorted_rows(warehouse.users.read(), "user_id") == [(2,)]
    expected_pii = [
        (None, None, None),
        (None, None, None),
        (None, "Oslo", "app"),
        (2, "Oslo", "app"),
    ]
    assert (
        collect_sorted_rows(warehouse.plays.read(), *repairs.PII_COLUMNS)
        == expected_pii
    )


def test_single_pass_replay_matches_daily_incremental_loads(
    spark, warehouse, events, catalog, tmp_path
):
    record = {
        "song_id": "S1",
        "title": "One",
        "artist_id": "A1",
        "artist_name": "Ada & Bo",
        "delivery_date": DAY,
    }
    catalog_df = catalog(
        record,
        {**record, "title": "Two", "artist_name": "Ada", "delivery_date": NEXT_DAY},
    )
    events_df = events(
        *(
            event(sessionid=None, artist=artist, song="Two", file_date=day)
            for artist in ("Ada", "Ada & Bo")
            for day in (DAY, NEXT_DAY)
        )
    )
    for day in (DAY, NEXT_DAY):
        delivered_df = catalog_df.filter(catalog_df.delivery_date <= day)
        dimensions.load_artists(warehouse.artists, delivered_df)
        dimensions.load_songs(warehouse.songs, delivered_df)
        load_plays(
            warehouse.plays,
            events_df.filter(events_df.file_date == day),
            DimensionKeyResolver.of(warehouse),
        )

    replay_warehouse = Warehouse(spark, str(tmp_path / "replayed"))
    for name in replay_with_growing_catalog(replay_warehouse, events_df, catalog_df):
        assert collect_sorted_rows(
            replay_warehouse.tables[name].read()
        ) == collect_sorted_rows(warehouse.tables[name].read())


def test_merge_rewrites_only_adopted_files_containing_resent_plays(
    spark, warehouse, events, linker, tmp_path
):
    existing_df = frame(
        spark,
        schemas.PLAY_SCHEMA,
        [play(NOON_MS - days * DAY_MS, song_id="S3") for days in range(5)],
    )
    existing_df.coalesce(1).write.option("maxRecordsPerFile", 1).parquet(
        str(tmp_path / "old plays 100%")
    )
    warehouse.plays.adopt(str(tmp_path / "old plays 100%"))
    adopted_files = set(warehouse.plays.read().inputFiles())
    summary.refresh_summary(warehouse)

    edge_case_events = [
        event(ts=ts, sessionid=2)
        for ts in (None, -(2**63), 0, NOON_MS - DAY_MS, 2**63 - 1)
    ]
    load_plays(warehouse.plays, events(*edge_case_events), linker)
    assert len(adopted_files) == 5 and adopted_files < set(
        warehouse.plays.read().inputFiles()
    )
    summary.refresh_summary(warehouse)

    merge_commit = load_plays(warehouse.plays, events(event(song="One")), linker)
    assert len(adopted_files - set(warehouse.plays.read().inputFiles())) == 1
    assert collect_sorted_rows(
        warehouse.plays.read_written_by(merge_commit), "unix_ts", "song_id"
    ) == [(NOON_MS, "S2")]
    assert summary.get_summary_table(warehouse).days_written_by(
        summary.refresh_summary(warehouse)
    ) == [DAY]

    reload_commit = load_plays(
        warehouse.plays,
        events(*edge_case_events, event(ts=NOON_MS - 2 * DAY_MS)),
        linker,
    )
    assert (
        reload_commit.deleted,
        reload_commit.rows,
        warehouse.plays.read().count(),
    ) == (5, 11, 11)


def test_feedback_is_attributed_to_latest_play_with_unbounded_lookback(events, linker):
    batch_df = events(
        event(ts=NOON_MS - 1, page="Like"),
        *(event(ts=NOON_MS, song=song, artist="Ada") for song in ("Two", "One", None)),
        *(
            event(ts=NOON_MS, page="Dislike", userid=userid)
            for userid in ("7", "3", "")
        ),
        event(ts=NOON_MS + 9 * DAY_MS, page="AddToList"),
    )
    assert collect_sorted_rows(
        build_feedback_fact(batch_df, linker), "action", "user_id", "play_ts", "song_id"
    ) == [
        ("AddToList", 1, NOON_MS, "S2"),
        ("Dislike", 3, NOON_MS, "S2"),
        ("Like", 1, None, None),
    ]


def test_export_writes_date_partitioned_parquet_and_overwrites_previous_export(
    spark, tmp_path
):
    for days in ([DAY, NEXT_DAY], [NEXT_DAY, None]):
        export.export_by_day(
            frame(spark, export.WIDE_PLAY_SCHEMA, [{"play_date": day} for day in days]),
            str(tmp_path),
        )
    assert len(list(tmp_path.glob("play_date=*"))) == 2
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path)), "play_date") == [
        (None,),
        (NEXT_DAY,),
    ]
    assert spark.read.parquet(str(tmp_path), recursiveFileLookup=True).count() == 2


def test_sql_load_upserts_query_result_by_key(spark, warehouse):
    warehouse.users.replace(
        frame(
            spark,
            schemas.USER_SCHEMA,
            [{"user_id": 1, "level": "PAID"}, {"user_id": 2}],
        )
    )
    statement = "SELECT * EXCEPT (level), lower(level) AS level FROM {user_tbl} WHERE level != lower(level)"
    assert load_from_sql(warehouse, statement, "user_tbl", ["user_id"]).inserted == 1
    assert collect_sorted_rows(warehouse.users.read(), "user_id", "level") == [
        (1, "paid"),
        (2, None),
    ]


def test_sql_load_creates_appends_truncates_and_leaves_table_unchanged_on_error(
    warehouse,
):
    load_from_sql(warehouse, "SELECT id FROM range(3);", "numbers")
    assert (
        load_from_sql(warehouse, "SELECT id + 3 AS id FROM numbers", "numbers").rows
        == 6
    )
    expected_errors = {
        "SELECT missing FROM numbers": "UNRESOLVED_COLUMN",
        "SELECT 6 DIV id AS id FROM numbers": "DIVIDE_BY_ZERO",
        "SELECT id, 1 AS extra FROM numbers": "no columns",
        "DROP TABLE numbers": "PARSE_SYNTAX_ERROR",
    }
    for statement, error_pattern in expected_errors.items():
        with pytest.raises(SqlStatementError, match=error_pattern):
            load_from_sql(warehouse, statement, "numbers", truncate=True)
    load_from_sql(
        warehouse, "SELECT sum(id) AS id FROM numbers", "numbers", truncate=True
    )
    assert collect_sorted_rows(warehouse.table("numbers").read()) == [(15,)]
