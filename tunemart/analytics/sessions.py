"""Session analytics. No job here requires all of a session's or user's rows to fit in a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemart.functions.epoch import event_date
from tunemart.functions.events import (
    ADVERT_PAGE,
    OFFER_PAGE,
    UPGRADE_PAGE,
    is_play,
    on_page,
    user_id,
)
from tunemart.operators.joins import lookup_join, with_group_total
from tunemart.operators.timeline import Timeline
from tunemart.session import materialize

SESSION_END = "(end)"
SKIP_THRESHOLD = 0.5


def summarise_sessions(events: DataFrame) -> DataFrame:
    """Deduplicate events and return each session's user, time range, counts, and entry and exit pages."""
    valid_events = events.dropna(subset=["sessionid", "ts"])
    deduped_events = valid_events.groupBy("sessionid", "ts", "page").agg(
        F.min(user_id()).alias("user_id")
    )
    # ~ts reverses the order of ts, and unlike -ts it cannot overflow.
    return deduped_events.groupBy("sessionid").agg(
        F.min("user_id").alias("user_id"),
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.count("*").alias("events"),
        F.count_if(is_play()).alias("plays"),
        F.expr("min(struct(ts, page IS NULL, page)).page AS entry_page"),
        F.expr("min(struct(~ts, page IS NULL, page)).page AS exit_page"),
    )


def compute_upgrade_funnel(events: DataFrame) -> DataFrame:
    """Count sessions reaching each ordered funnel step (advert, offer, confirmation), by date of first advert."""
    valid_events = events.dropna(subset=["sessionid", "ts"]).select(
        "sessionid", "ts", "page"
    )
    funnel_bounds = (
        valid_events.filter(F.col("page").isin(ADVERT_PAGE, UPGRADE_PAGE))
        .groupBy("sessionid")
        .agg(
            F.min(F.when(on_page(ADVERT_PAGE), F.col("ts"))).alias("advert_ts"),
            F.max(F.when(on_page(UPGRADE_PAGE), F.col("ts"))).alias("confirm_ts"),
        )
        .filter("advert_ts IS NOT NULL")
    )
    offers = lookup_join(
        valid_events.filter(on_page(OFFER_PAGE)), funnel_bounds, "sessionid", "inner"
    ).filter("ts > advert_ts")
    first_offers = offers.groupBy("sessionid").agg(F.min("ts").alias("offer_ts"))
    return (
        funnel_bounds.join(first_offers, "sessionid", "left")
        .groupBy(event_date("advert_ts").alias("funnel_date"))
        .agg(
            F.expr("count(*) AS saw_advert"),
            F.expr("count(offer_ts) AS opened_offer"),
            F.expr("count_if(confirm_ts > offer_ts) AS confirmed"),
        )
        .filter("funnel_date IS NOT NULL")
        .withColumn("conversion", F.expr("confirmed / saw_advert"))
    )


def count_page_transitions(events: DataFrame) -> DataFrame:
    """Count page-to-page transitions, including session exits, with their share of each source page's total."""
    page_views = events.select("sessionid", "ts", "page").dropna().distinct()
    transitions = materialize(
        Timeline("sessionid", "ts", ties=["page"])
        .with_next(page_views, "page", "next_page")
        .groupBy(
            F.col("page").alias("from_page"),
            F.coalesce("next_page", F.lit(SESSION_END)).alias("to_page"),
        )
        .agg(F.count("*").alias("moves"))
    )
    with_total = with_group_total(transitions, "from_page", "moves")
    return with_total.selectExpr(
        "from_page", "to_page", "moves", "moves / total AS share"
    )


def count_item_transitions(plays: DataFrame, item_col: str) -> DataFrame:
    """Count transitions between consecutively played songs or artists, as (`source`, `target`, `weight`) edges.

    Repeating an item does not count as a transition. An item that ends a session or follows itself gets a
    zero-weight self-loop, so each played item is the source of at least one edge.
    """
    deduped_plays = (
        plays.select("session_id", "unix_ts", F.col(item_col).alias("source"))
        .dropna()
        .distinct()
    )
    return (
        Timeline("session_id", "unix_ts", ties=["source"])
        .with_next(deduped_plays, "source", "following")
        .groupBy("source", F.coalesce("following", "source").alias("target"))
        .agg(F.expr("count_if(following != source) AS weight"))
    )


def count_undirected_transitions(plays: DataFrame, item_col: str) -> DataFrame:
    """Count transitions between different items regardless of direction, returning a symmetric edge list."""
    transitions = count_item_transitions(plays, item_col).filter("weight > 0")
    symmetric_edges = transitions.selectExpr(
        "stack(2, source, target, target, source) AS (source, target)", "weight"
    )
    return symmetric_edges.groupBy("source", "target").agg(
        F.sum("weight").alias("weight")
    )


def compute_skip_rates(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Compute skip rates per song. A play is a skip if the session's next play starts before the halfway point."""
    deduped_plays = (
        plays.select("session_id", "unix_ts", "song_id")
        .dropna(subset=["session_id", "unix_ts"])
        .distinct()
    )
    play_times = deduped_plays.select("session_id", "unix_ts").distinct()
    with_next_ts = (
        Timeline("session_id", "unix_ts")
        .with_next(play_times, "unix_ts", "next_ts")
        .filter("next_ts IS NOT NULL")
    )
    durations = (
        songs.filter("duration IS NOT NULL")
        .groupBy("song_id")
        .agg(F.max("duration").alias("length"))
    )
    # Join durations first: Spark would not split a skewed join on song_id directly before a groupBy on that key.
    eligible_plays = lookup_join(
        lookup_join(deduped_plays, durations, "song_id", "inner"),
        with_next_ts,
        ["session_id", "unix_ts"],
        "inner",
    )
    is_skipped = F.try_subtract("next_ts", "unix_ts") < F.col("length") * (
        1000 * SKIP_THRESHOLD
    )
    song_counts = eligible_plays.groupBy("song_id").agg(
        F.count("*").alias("judged"), F.count_if(is_skipped).alias("skipped")
    )
    return song_counts.withColumn("skip_rate", F.expr("skipped / judged"))


def compute_peak_concurrency(plays: DataFrame) -> DataFrame:
    """Compute each user's peak number of concurrent sessions and when it was first reached.

    Uses a sweep line over session starts and ends to avoid comparing sessions pairwise.
    """
    session_intervals = (
        plays.select("user_id", "session_id", "unix_ts")
        .dropna()
        .groupBy("user_id", "session_id")
        .agg(F.expr("min(unix_ts) AS opened"), F.expr("max(unix_ts) AS closed"))
    )
    boundary_counts = (
        session_intervals.unpivot("user_id", ["opened", "closed"], "edge", "ts")
        .groupBy("user_id", "ts")
        .agg(
            F.expr("count_if(edge = 'opened') AS opening"),
            F.expr("count_if(edge = 'closed') AS closing"),
        )
    )
    running_counts = Timeline("user_id", "ts").with_running_sum(
        boundary_counts, F.expr("opening - closing"), "open_after"
    )
    return (
        running_counts.withColumn("open", F.expr("open_after + closing"))
        .groupBy("user_id")
        .agg(
            F.sum("opening").alias("sessions"),
            F.max("open").alias("peak"),
            F.expr("min(struct(-open, ts)).ts AS peak_ts"),
        )
    )
