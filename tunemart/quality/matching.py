"""Artist and song match rates for staged plays, and diagnostics for failed lookups."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemart.functions.events import is_play, played_title
from tunemart.operators.joins import lookup_join
from tunemart.operators.ranking import first_per_key
from tunemart.operators.spelling import match_within_one_edit
from tunemart.plans.fact import DimensionKeyResolver, song_priority_order


def compute_match_rates(events: DataFrame, resolver: DimensionKeyResolver) -> DataFrame:
    """Count plays per file that match an artist, a song and both. `crossed` plays matched another artist's song."""
    play_counts = (
        events.filter(is_play()).groupBy("file_date", "artist", played_title()).count()
    )
    song_artist_pairs = (
        resolver.songs.select("song_id", "artist_id")
        .distinct()
        .withColumn("credited", F.lit(True))
    )
    both_matched = "artist_id IS NOT NULL AND song_id IS NOT NULL"
    return (
        lookup_join(
            resolver.link(play_counts), song_artist_pairs, ["song_id", "artist_id"]
        )
        .groupBy("file_date")
        .agg(
            F.expr("sum(count) AS plays"),
            F.expr("sum(if(artist_id IS NOT NULL, count, 0)) AS with_artist"),
            F.expr("sum(if(song_id IS NOT NULL, count, 0)) AS with_song"),
            F.expr(f"sum(if({both_matched}, count, 0)) AS with_both"),
            F.expr(
                f"sum(if({both_matched} AND credited IS NULL, count, 0)) AS crossed"
            ),
        )
        .withColumn("match_rate", F.expr("with_both / plays"))
    )


def find_artist_song_mismatches(
    events: DataFrame, resolver: DimensionKeyResolver
) -> DataFrame:
    """Find (artist, title) pairs that resolve to another artist's song although the artist has one with that title.

    The fact load looks up songs by title only, so when two songs share a title the newer one gets all plays.
    """
    play_counts = (
        events.filter(is_play())
        .groupBy("artist", played_title())
        .agg(F.count("*").alias("plays"))
    )
    resolved = resolver.link(play_counts).dropna(subset=["artist_id", "song_id"])
    join_keys = ["song_id", "artist_id"]
    mismatched = lookup_join(
        resolved, resolver.songs.select(*join_keys).distinct(), join_keys, "left_anti"
    )
    artist_songs = first_per_key(
        resolver.songs.dropna(subset=join_keys),
        ["song_title", "artist_id"],
        song_priority_order(),
    )
    artist_songs = artist_songs.selectExpr(
        "song_title AS title", "artist_id", "song_id AS own_song_id"
    )
    fixable = lookup_join(mismatched, artist_songs, ["title", "artist_id"], "inner")
    return fixable.select(
        "artist", "title", "plays", "artist_id", "song_id", "own_song_id"
    )


def find_unmatched_titles(
    events: DataFrame, songs: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Find played titles missing from both the song dimension and the staged catalog. Resent plays count once."""
    known_titles = (
        songs.selectExpr("song_title AS title")
        .union(catalog.select("title"))
        .distinct()
    )
    plays = events.filter(is_play()).select(
        played_title(), "ts", "sessionid", "artist", "file_date"
    )
    return (
        lookup_join(plays.filter("title != ''"), known_titles, "title", "left_anti")
        .groupBy("title")
        .agg(
            F.expr("count(DISTINCT struct(ts, sessionid)) AS plays"),
            F.expr("count(DISTINCT artist) AS artists"),
            F.expr("min(file_date) AS first_file_date"),
            F.expr("max(file_date) AS last_file_date"),
        )
    )


def suggest_artist_matches(events: DataFrame, artists: DataFrame) -> DataFrame:
    """Suggest an artist within edit distance 1 of each unmatched name, ignoring case, Unicode form and padding."""
    play_counts = (
        events.filter(is_play())
        .dropna(subset="artist")
        .groupBy("artist")
        .agg(F.count("*").alias("row_count"))
    )
    unmatched = play_counts.join(
        artists.selectExpr("artist_name AS artist").distinct(), "artist", "left_anti"
    )
    candidates = artists.dropna(subset="artist_name").select(
        _normalise_name("artist_name").alias("name"), "artist_id"
    )
    suggestions = match_within_one_edit(
        unmatched.withColumn("name", _normalise_name("artist")),
        candidates,
        "name",
        "artist_id",
    )
    return suggestions.select("artist", "row_count", "artist_id", "edits")


def _normalise_name(column_name: str) -> Column:
    # Use a UDF because Spark has no built-in Unicode normalisation.
    @F.arrow_udf("string")
    def to_nfc_lowercase(names: pa.Array) -> pa.Array:
        normalised = [
            text and unicodedata.normalize("NFC", text).lower()
            for text in names.to_pylist()
        ]
        return pa.array(normalised, pa.string())

    return F.trim(to_nfc_lowercase(column_name))
