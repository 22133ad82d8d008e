"""Build the feedback fact table: likes, dislikes and playlist additions, attributed to the song that was playing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemart.functions.events import (
    FEEDBACK_PAGES,
    PLAY_PAGE,
    is_play,
    played_title,
    user_id,
)
from tunemart.operators.timeline import Timeline
from tunemart.plans.fact import DimensionKeyResolver
from tunemart.schemas import BIGINT, TEXT, record

FEEDBACK_SCHEMA = record(
    session_id=BIGINT,
    unix_ts=BIGINT,
    action=TEXT,
    user_id=BIGINT,
    play_ts=BIGINT,
    artist_id=TEXT,
    song_id=TEXT,
)


def build_feedback_fact(events: DataFrame, resolver: DimensionKeyResolver) -> DataFrame:
    """Return one row per session, timestamp and action, with the session's latest play at or before that time.

    Ties between plays are broken by title, then artist, both ascending. An action before any play is kept with a
    null song. The latest play is forward-filled within each session, which avoids joining actions to plays.
    """
    play_struct = F.expr(
        "struct(ts AS play_ts, song IS NULL AS untitled, song, artist IS NULL AS nameless, artist)"
    )
    unique_events = (
        events.filter(F.col("page").isin(PLAY_PAGE, *FEEDBACK_PAGES))
        .dropna(subset=["sessionid", "ts"])
        .groupBy("sessionid", "ts", "page")
        .agg(
            F.min(user_id()).alias("user_id"),
            F.min(F.when(is_play(), play_struct)).alias("play"),
        )
    )
    actions = (
        Timeline("sessionid", "ts")
        .with_running_max(unique_events, "play")
        .filter(~is_play())
    )
    feedback = actions.selectExpr(
        "sessionid AS session_id",
        "ts AS unix_ts",
        "page AS action",
        "user_id",
        "play.*",
    )
    return resolver.link(feedback.select("*", played_title())).select(
        *FEEDBACK_SCHEMA.names
    )
