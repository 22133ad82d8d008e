"""Song and artist rankings, and each artist's share of listening time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemart.functions.epoch import week_start
from tunemart.functions.events import listener_location, play_date
from tunemart.operators.joins import lookup_join, with_group_total
from tunemart.operators.ranking import top_n_per_key
from tunemart.session import materialize


def build_weekly_song_chart(
    plays: DataFrame, songs: DataFrame, top_n: int = 20
) -> DataFrame:
    """Return each week's `top_n` most played songs, with their overall rank in the previous week.

    To avoid ranking a full week, a song's previous rank is computed as one plus the number of songs ahead of it.
    """
    valid_plays = plays.dropna(subset=["song_id", "creation_timestamp"])
    weekly_counts = materialize(
        _count_plays_and_listeners(
            valid_plays, week_start(play_date()).alias("week_start"), "song_id"
        )
    )
    chart = top_n_per_key(
        weekly_counts, ["week_start"], [F.desc("plays"), "song_id"], top_n
    )

    prev_counts = weekly_counts.selectExpr(
        "date_add(week_start, 7) AS week_start", "song_id", "plays"
    )
    charted_prev_counts = prev_counts.join(
        chart, ["week_start", "song_id"], "left_semi"
    )
    prev_ranks = (
        lookup_join(
            prev_counts.toDF("week_start", "rival_id", "rival_plays"),
            charted_prev_counts,
            "week_start",
            "inner",
        )
        .filter("rival_plays > plays OR (rival_plays = plays AND rival_id <= song_id)")
        .groupBy("week_start", "song_id")
        .agg(F.expr("int(count(*)) AS previous_place"))
    )
    titles = songs.groupBy("song_id").agg(F.min("song_title").alias("song_title"))
    return (
        chart.join(prev_ranks, ["week_start", "song_id"], "left")
        .join(titles, "song_id", "left")
        .select(
            "week_start",
            "place",
            "song_id",
            "song_title",
            "plays",
            "listeners",
            "previous_place",
        )
    )


def rank_artists_by_location(
    plays: DataFrame, artists: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the `top_n` artists by distinct listeners in each listener location."""
    artist_counts = _count_plays_and_listeners(
        plays.dropna(subset="artist_id"), listener_location(), "artist_id"
    )
    chart = top_n_per_key(
        artist_counts,
        ["location"],
        [F.desc("listeners"), F.desc("plays"), "artist_id"],
        top_n,
    )
    with_names = lookup_join(
        chart, artists.select("artist_id", "artist_name"), "artist_id"
    )
    return with_names.select(
        "location", "place", "artist_id", "artist_name", "listeners", "plays"
    )


def compute_monthly_listening_share(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Compute each artist's monthly listening seconds and share of the total, assuming songs are played in full."""
    valid_songs = songs.filter("duration > 0 AND duration < double('inf')")
    durations = valid_songs.groupBy("song_id").agg(F.max("duration").alias("length"))
    song_counts = (
        plays.dropna(subset=["artist_id", "creation_timestamp"])
        .groupBy(
            F.trunc(play_date(), "month").alias("month_start"), "artist_id", "song_id"
        )
        .count()
    )
    artist_totals = materialize(
        lookup_join(song_counts, durations, "song_id")
        .groupBy("month_start", "artist_id")
        .agg(
            F.expr("sum(count) AS plays"),
            F.expr("sum(if(length IS NULL, count, 0)) AS untimed_plays"),
            F.expr("sum(count * coalesce(length, 0)) AS seconds"),
        )
    )
    with_total = with_group_total(artist_totals, "month_start", "seconds")
    return with_total.withColumn("share", F.try_divide("seconds", "total")).drop(
        "total"
    )


def _count_plays_and_listeners(plays: DataFrame, *keys: Column | str) -> DataFrame:
    return plays.groupBy(*keys).agg(
        F.count("*").alias("plays"), F.count_distinct("user_id").alias("listeners")
    )
