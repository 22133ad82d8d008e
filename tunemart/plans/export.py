"""Export plays joined to their four dimensions, partitioned by date, for analysts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemart.functions.events import play_date
from tunemart.operators.joins import lookup_join
from tunemart.operators.ranking import first_per_key
from tunemart.schemas import BIGINT, DATE, DOUBLE, INT, TEXT, record
from tunemart.storage.files import Files

WIDE_PLAY_SCHEMA = record(
    unix_ts=BIGINT,
    session_id=BIGINT,
    user_id=BIGINT,
    level=TEXT,
    gender=TEXT,
    artist_id=TEXT,
    artist_name=TEXT,
    song_id=TEXT,
    song_title=TEXT,
    duration=DOUBLE,
    day_name=TEXT,
    hour_col=INT,
    play_date=DATE,
)


def denormalise_plays(
    plays: DataFrame,
    users: DataFrame,
    songs: DataFrame,
    artists: DataFrame,
    times: DataFrame,
) -> DataFrame:
    """Join plays to their dimensions, returning exactly one row per play.

    Songs are deduplicated by `song_id`, keeping the longest recording.
    """
    longest_first = [F.desc_nulls_last("duration"), F.asc_nulls_last("song_title")]
    unique_songs = first_per_key(
        songs.select("song_id", "song_title", "duration"), ["song_id"], longest_first
    )
    wide_df = lookup_join(
        plays, times.selectExpr("time_id AS unix_ts", "day_name", "hour_col"), "unix_ts"
    )
    wide_df = lookup_join(wide_df, users.select("user_id", "gender"), "user_id")
    wide_df = lookup_join(
        wide_df, artists.select("artist_id", "artist_name"), "artist_id"
    )
    wide_df = lookup_join(wide_df, unique_songs, "song_id")
    return wide_df.withColumn("play_date", play_date()).select(*WIDE_PLAY_SCHEMA.names)


def export_by_day(df: DataFrame, path: str) -> None:
    """Write plain Parquet partitioned by `play_date` directly under `path`, replacing the previous export.

    New partitions are moved into place only after all are written, so a failed write leaves the previous export
    intact. Nothing under `path` is deleted: the previous export is archived in `_earlier/`, which readers ignore.
    """
    files = Files(df.sparkSession, path)
    export_id = uuid.uuid4().hex
    df.hint("rebalance", "play_date").write.partitionBy("play_date").parquet(
        f"{path}/_drafts/{export_id}"
    )
    for source, target in (
        (path, f"{path}/_earlier/{export_id}"),
        (f"{path}/_drafts/{export_id}", path),
    ):
        for partition_dir in files.matching(f"{source}/play_date=*"):
            files.move(partition_dir, f"{target}/{partition_dir.rpartition('/')[2]}")
