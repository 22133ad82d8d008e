"""Tests for the CLI commands, using synthetic feeds."""

import json

import pytest

from tests.support import get_data_dir, collect_sorted_rows, make_raw_event, write_file
from tunemart.cli import main


@pytest.fixture
def command(spark, warehouse):
    return lambda name, *options: main(
        [name, "--warehouse", warehouse.path, *map(str, options)], spark
    )


@pytest.fixture
def feeds(tmp_path):
    write_file(
        tmp_path / "events/2018/11/2018-11-03-events.json", make_raw_event(song="One")
    )
    write_file(
        tmp_path / "events/2018/11/2018-11-04-events.json",
        make_raw_event(sessionId=2),
        "cut off",
    )
    write_file(
        tmp_path / "catalog/one.json",
        {"song_id": "S1", "title": "One", "artist_id": "A1"},
    )
    return ["--events", tmp_path / "events", "--catalog", tmp_path / "catalog"]


def test_strict_backfill_failure_is_reported_and_recoverable(
    command, feeds, warehouse, capsys
):
    assert command("backfill", *feeds, "--strict") == 1
    assert command("status", "--last", "2018-11-05") == 0
    stdout = capsys.readouterr().out
    assert all(
        expected in stdout
        for expected in ("loaded", "failed", "waiting", "1 bad record(s)")
    )

    assert command("run", *feeds, "--date", "2018-11-04", "--truncate", "song_tbl") == 0
    assert collect_sorted_rows(warehouse.plays.read(), "session_id", "song_id") == [
        (1, "S1"),
        (2, None),
    ]
    assert warehouse.songs.read().count() == 1


def test_stop_file_stops_run(command, feeds, warehouse, tmp_path):
    assert (
        command(
            "run",
            *feeds,
            "--date",
            "2018-11-03",
            "--stop-file",
            write_file(tmp_path / "stop"),
        )
        == 1
    )
    assert warehouse.staged_events.head().version == 0


def test_ingested_events_can_be_compacted_and_queried(
    spark, command, feeds, warehouse, tmp_path, capsys
):
    assert command("ingest", *feeds[:2], "--files-per-batch", 1) == 0
    assert warehouse.staged_events.head().version == 2
    write_file(
        tmp_path / "events/2018/11/2018-11-05-events.json", make_raw_event(sessionId=3)
    )
    assert command("ingest", *feeds[:2]) == 0
    assert command("compact") == 0
    assert "stg_log/data/" in capsys.readouterr().out

    assert (
        command(
            "sql", "SELECT sessionid FROM {stg_log}", "--output", tmp_path / "result"
        )
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "result"))) == [
        (1,),
        (2,),
        (3,),
    ]


def test_check_validates_adopted_tables_against_rules_file(command, tmp_path):
    assert command("check") == 1
    assert command("adopt", "--tables", get_data_dir("sf0.001")) == 0
    assert command("check") == 0

    rules = [
        {
            "table_name": "user_tbl",
            "query": "SELECT count(*) FROM {user_tbl} WHERE level = 'gold'",
        }
    ]
    assert (
        command(
            "check", "--rules", write_file(tmp_path / "rules.json", json.dumps(rules))
        )
        == 1
    )


def test_merge_dry_run_does_not_modify_warehouse(
    spark, command, feeds, warehouse, tmp_path
):
    assert command("backfill", *feeds) == 0
    head_before = warehouse.plays.head()
    assert (
        main(
            [
                "query",
                "fact_merge_counts",
                "--tables",
                warehouse.path,
                "--output",
                f"{tmp_path}/out",
            ],
            spark,
        )
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out")) == [
        ("song_play_tbl", 2, 1, 1, 2)
    ]
    assert warehouse.plays.head() == head_before


def test_runs_query_by_name(spark, capsys):
    assert (
        main(["query", "dq_count_records", "--tables", get_data_dir("sf0.001")], spark)
        == 0
    )
    assert capsys.readouterr().out.count("COUNT_OF_RECORDS") == 4


def test_load_upserts_sql_result_into_custom_table(command, warehouse):
    for statement in (
        "SELECT id, 'old' AS age FROM range(3)",
        "SELECT id, 'new' AS age FROM range(2, 4)",
    ):
        assert command("load", statement, "--into", "numbers", "--key", "id") == 0
    assert (
        command(
            "load", "SELECT nothing FROM numbers", "--into", "numbers", "--truncate"
        )
        == 1
    )
    assert collect_sorted_rows(warehouse.table("numbers").read()) == [
        (0, "old"),
        (1, "old"),
        (2, "new"),
        (3, "new"),
    ]
