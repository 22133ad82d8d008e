"""Test how often fact loads shuffle full play rows, and what they write, using small synthetic datasets."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import (
    DAY,
    NEXT_DAY,
    event,
    frame,
    play,
    collect_sorted_rows,
    settings,
)
from tunemart import schemas
from tunemart.plans import dimensions, fact, repairs, replay

SONG = {
    "song_id": "S1",
    "title": "One",
    "artist_id": "A1",
    "artist_name": "Ada",
    "delivery_date": NEXT_DAY,
}


@pytest.fixture
def catalog(spark):
    return frame(spark, schemas.DELIVERED_CATALOG_RECORD_SCHEMA, [SONG])


@pytest.fixture
def shuffles_of(spark, capsys, monkeypatch):
    """Return a function that runs a load with auto-broadcast off and lists the columns of each full-row play shuffle."""
    write_parquet = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.explain("formatted")
        write_parquet(writer, path)

    def capture_shuffles(load_fn):
        capsys.readouterr()
        with monkeypatch.context() as patch, settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
        ):
            patch.setattr(DataFrameWriter, "parquet", explain_and_write)
            load_fn()
        return re.findall(r"\) Exchange\nInput .*user_agent.*", capsys.readouterr().out)

    return capture_shuffles


def test_merging_daily_files_shuffles_plays_twice(
    spark, warehouse, catalog, shuffles_of, tmp_path
):
    existing_plays = [
        play(session_id=session_id, song_id="old")
        for session_id in (1, 2, 2, None, None)
    ]
    frame(spark, schemas.PLAY_SCHEMA, existing_plays).coalesce(1).write.parquet(
        str(tmp_path / "history")
    )
    warehouse.plays.adopt(str(tmp_path / "history"))
    dimensions.load_songs(warehouse.songs, catalog)
    null_key_events = [
        event(sessionid=None, song="One", file_date=day) for day in (DAY, DAY, NEXT_DAY)
    ]
    corrected_events = [
        event(level="paid"),
        *(
            event(song=song, file_date=NEXT_DAY)
            for song in ("One", " One", "Two", None)
        ),
    ]
    batch_df = frame(
        spark, schemas.STAGED_EVENT_SCHEMA, null_key_events + corrected_events
    )

    shuffles = shuffles_of(
        lambda: fact.load_play_files(
            warehouse.plays, batch_df, fact.DimensionKeyResolver.of(warehouse)
        )
    )
    stored_rows = collect_sorted_rows(warehouse.plays.read(), "session_id", "song_id")
    assert (
        stored_rows
        == [(None, "S1")] * 2
        + [(None, "old")] * 2
        + [(1, None), (1, "S1")]
        + [(2, "old")] * 2
    )
    assert (warehouse.plays.head().inserted, warehouse.plays.head().deleted) == (4, 1)
    assert len(shuffles) == 2


def test_relinking_shuffles_plays_only_for_key_lookup_and_write(
    spark, warehouse, catalog, shuffles_of
):
    play_events = [
        event(song="One"),
        event(song="One"),
        event(song="Two", userid="2"),
        event(sessionid=2, artist="Ada"),
    ]
    batch_df = frame(spark, schemas.STAGED_EVENT_SCHEMA, play_events)
    old_resolver = fact.DimensionKeyResolver.of(warehouse)
    fact.load_plays(warehouse.plays, batch_df, old_resolver)
    dimensions.load_songs(warehouse.songs, catalog)
    dimensions.load_artists(warehouse.artists, catalog)

    shuffles = shuffles_of(
        lambda: repairs.relink_plays(
            warehouse.plays,
            batch_df,
            old_resolver,
            fact.DimensionKeyResolver.of(warehouse),
        )
    )
    stored_rows = collect_sorted_rows(
        warehouse.plays.read(), "session_id", "user_id", "artist_id", "song_id"
    )
    assert stored_rows == [(1, 1, None, "S1"), (1, 2, None, None), (2, 1, "A1", None)]
    assert len(shuffles) == 3


def test_replay_with_growing_catalog_shuffles_plays_twice(
    spark, warehouse, catalog, shuffles_of
):
    session_days = [(1, DAY), (2, DAY), (2, NEXT_DAY)]
    batch_df = frame(
        spark,
        schemas.STAGED_EVENT_SCHEMA,
        [event(sessionid=n, song="One", file_date=day) for n, day in session_days],
    )

    shuffles = shuffles_of(
        lambda: replay.replay_with_growing_catalog(warehouse, batch_df, catalog)
    )
    assert collect_sorted_rows(warehouse.plays.read(), "session_id", "song_id") == [
        (1, None),
        (2, "S1"),
    ]
    assert len(shuffles) == 2


@pytest.mark.parametrize(("few", "shuffled"), [(2, False), (1, True)])
def test_existing_plays_are_shuffled_only_above_resend_threshold(
    spark, warehouse, shuffles_of, monkeypatch, few, shuffled
):
    existing_plays = [
        play(session_id=session_id, song_id="old") for session_id in (1, 1, 2, 2, None)
    ]
    warehouse.plays.replace(frame(spark, schemas.PLAY_SCHEMA, existing_plays))
    batch_df = frame(
        spark, schemas.STAGED_EVENT_SCHEMA, [event(), event(sessionid=None)]
    )
    monkeypatch.setattr(fact, "FEW_RESENT", few)

    shuffles = shuffles_of(
        lambda: fact.load_plays(
            warehouse.plays, batch_df, fact.DimensionKeyResolver.of(warehouse)
        )
    )
    stored_rows = collect_sorted_rows(warehouse.plays.read(), "session_id", "song_id")
    assert stored_rows == [
        (None, None),
        (None, "old"),
        (1, None),
        (2, "old"),
        (2, "old"),
    ]
    assert (warehouse.plays.head().inserted, warehouse.plays.head().deleted) == (2, 2)
    assert len(shuffles) == 2
    # Existing and new plays share an output file only if they go through the same shuffle.
    assert len(warehouse.plays.read().inputFiles()) == (1 if shuffled else 2)
