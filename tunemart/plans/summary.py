"""A summary table of plays per day and song, refreshed incrementally from the fact table."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemart.functions.epoch import is_in_dates
from tunemart.functions.events import play_date
from tunemart.schemas import BIGINT, DATE, TEXT, record
from tunemart.storage.table import Commit, LoadId, Table, collect_distinct_days
from tunemart.storage.warehouse import Warehouse

DAILY_SONG_PLAYS_SCHEMA = record(
    play_date=DATE, song_id=TEXT, plays=BIGINT, listeners=BIGINT
)

_SOURCE_TABLE = "song_play_tbl"


def summarise_plays(
    plays: DataFrame, days: Collection[date] | None = None
) -> DataFrame:
    """Count plays and distinct listeners per date and song, optionally filtered to `days`."""
    inputs = _select_summary_inputs(plays)
    if days is not None:
        inputs = inputs.filter(is_in_dates(F.col("play_date"), days))
    per_listener = inputs.groupBy("play_date", "song_id", "user_id").count()
    return per_listener.groupBy("play_date", "song_id").agg(
        F.sum("count").alias("plays"), F.count("user_id").alias("listeners")
    )


def get_summary_table(warehouse: Warehouse) -> Table:
    """Return the warehouse's daily song plays summary table."""
    return Table(
        warehouse.spark,
        f"{warehouse.path}/marts/daily_song_plays",
        DAILY_SONG_PLAYS_SCHEMA,
        F.col("play_date"),
    )


def refresh_summary(warehouse: Warehouse) -> Commit:
    """Refresh the summary, rewriting only the dates whose plays changed since the last refresh.

    The summary records the last fact table version it processed, so any number of merges, repairs or
    deletes can occur between refreshes.
    """
    summary = get_summary_table(warehouse)
    fact = warehouse.plays
    head_commit = fact.head()
    load_id = LoadId(_SOURCE_TABLE, head_commit.version)
    last_processed_version = summary.head().last_batch(_SOURCE_TABLE)
    if last_processed_version is None:
        return summary.replace(summarise_plays(fact.read()), load_id)

    base_commit = fact.commit(last_processed_version)
    changed_days, has_unpartitioned = fact.days_changed_since(base_commit)
    if has_unpartitioned:
        # Plays in adopted files or outside a day partition must be scanned to determine their dates.
        changed_plays = fact.read_only_in(base_commit, head_commit).union(
            fact.read_only_in(head_commit, base_commit)
        )
        changed_days = sorted(
            {*changed_days, *collect_distinct_days(changed_plays, play_date())}
        )
    return summary.recompute(
        lambda _: summarise_plays(fact.read(changed_days), changed_days),
        changed_days,
        load_id,
    )


def _select_summary_inputs(plays: DataFrame) -> DataFrame:
    return plays.select(play_date(), "song_id", "user_id").dropna(
        subset=["play_date", "song_id"]
    )
