"""Entry points that run each report against a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunemart.analytics import affinity, audience, charts, estimates, sessions
from tunemart.session import new_work_dir
from tunemart.sources.tables import read_table, read_tables
from tunemart.storage.table import Table


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each app session.

    Returns one row per session with its user, start and end times, event and play counts, and entry and exit
    pages. Pre-login events are attributed to the user who later logs in.
    """
    return sessions.summarise_sessions(read_table(spark, data_dir, "stg_log"))


def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily sessions at each step of the funnel from advert to offer to paid plan.

    The steps must occur in order within one session, so `conversion` measures how well adverts drive upgrades.
    """
    return sessions.compute_upgrade_funnel(read_table(spark, data_dir, "stg_log"))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page-to-page transitions within sessions.

    Shares sum to 1 for each source page. Transitions to `(end)` represent session exits.
    """
    return sessions.count_page_transitions(read_table(spark, data_dir, "stg_log"))


def song_skip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how often each song is skipped.

    The app emits no skip events, so a play counts as skipped if the session's next play starts before the song's
    halfway point.
    """
    return sessions.compute_skip_rates(
        *read_tables(spark, data_dir, "song_play_tbl", "song_tbl")
    )


def concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent sessions per user to help detect shared accounts.

    A session is open from its first play to its last. `peak_ts` is when the peak was first reached.
    """
    return sessions.compute_peak_concurrency(
        read_table(spark, data_dir, "song_play_tbl")
    )


def top_songs_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each week's 20 most played songs.

    Each row includes the song's listener count and its overall rank in the previous week, to show trends.
    """
    return charts.build_weekly_song_chart(
        *read_tables(spark, data_dir, "song_play_tbl", "song_tbl")
    )


def top_artists_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three artists with the most listeners in each location.

    Artists are ordered by distinct listeners, then plays, so one account's repeat plays cannot dominate the ranking.
    """
    return charts.rank_artists_by_location(
        *read_tables(spark, data_dir, "song_play_tbl", "artist_tbl")
    )


def artist_listening_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's monthly listening time and share, as a basis for payouts.

    Songs are assumed to be played in full. Plays of songs without a valid duration are counted separately as
    `untimed_plays`.
    """
    return charts.compute_monthly_listening_share(
        *read_tables(spark, data_dir, "song_play_tbl", "song_tbl")
    )


def plays_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays, paid plays and listeners by weekday and hour.

    Useful for scheduling releases, advertising and maintenance.
    """
    return audience.aggregate_by_weekday_hour(
        *read_tables(spark, data_dir, "song_play_tbl", "time_tbl")
    )


def plays_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays, listeners and sessions by month, level and gender, with all subtotals.

    Distinct counts are not additive, so each subtotal is computed exactly. `rolled_up` is a bitmask of the
    dimensions aggregated to `all`.
    """
    return audience.build_audience_cube(
        *read_tables(spark, data_dir, "song_play_tbl", "user_tbl")
    )


def active_users_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact rolling 1-, 7- and 28-day active user counts.

    `stickiness` is the ratio of daily to 28-day active users.
    """
    return audience.count_rolling_active_users(
        read_table(spark, data_dir, "song_play_tbl")
    )


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for weekly cohorts of new listeners.

    A user's cohort is the week of their first play. Every later week has a row, even if no users returned.
    """
    return audience.compute_weekly_retention(
        read_table(spark, data_dir, "song_play_tbl")
    )


def user_listening_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a listening profile for every known user.

    Play volume, active days, longest streak and favourite artist support campaign targeting. Users with no plays
    have zero counts.
    """
    return audience.build_listening_profiles(
        *read_tables(spark, data_dir, "song_play_tbl", "user_tbl")
    )


def approx_artist_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every artist's distinct listeners and sessions.

    Fixed-size sketches avoid shuffling every user and session ID. Counts are exact for artists with small audiences.
    """
    return estimates.estimate_artist_reach(read_table(spark, data_dir, "song_play_tbl"))


def approx_active_users(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Upsert each staged day's user sketch into the table at `path`, then estimate active users per period.

    Daily, weekly and overall estimates all come from the stored sketches, so old events need not be retained or
    rescanned.
    """
    sketch_table = Table(
        spark,
        path or new_work_dir(spark, "daily_user_sketches"),
        estimates.DAILY_USER_SKETCH_SCHEMA,
    )
    sketch_table.merge(
        estimates.daily_user_sketches(read_table(spark, data_dir, "stg_log")), ["day"]
    )
    return estimates.estimate_users_by_period(sketch_table.read())


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 session length for each week.

    Returns one row per week and percentile. A mean would be distorted by a few very long sessions.
    """
    return estimates.estimate_session_length_quantiles(
        read_table(spark, data_dir, "song_play_tbl")
    )


def approx_heavy_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter titles in the staged plays, which skew the song lookup join.

    Reports every title with more than 0.1% of plays, in a single pass that shuffles only sketches.
    """
    return estimates.find_heavy_hitter_titles(read_table(spark, data_dir, "stg_log"))


def approx_similar_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that play nearly the same songs, a sign of duplicate accounts or streaming fraud.

    A pair needs a Jaccard similarity of at least 0.5 and at least ten distinct songs per account. Only accounts
    with rare songs in common are compared, which introduces no false negatives.
    """
    return affinity.find_similar_listeners(read_table(spark, data_dir, "song_play_tbl"))


def similar_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each artist's ten most similar artists by session co-occurrence.

    Uses Jaccard similarity (shared sessions over sessions with either artist), so popular artists do not top
    every list.
    """
    return affinity.find_cooccurring_artists(
        read_table(spark, data_dir, "song_play_tbl")
    )


def frequent_artist_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine the pairs and triples of artists that frequently co-occur within sessions.

    Useful for building playlists. `lift` is the ratio of a set's observed frequency to that expected by chance.
    """
    return affinity.find_frequent_artist_sets(
        read_table(spark, data_dir, "song_play_tbl")
    )


def artists_nearby(
    spark: SparkSession, data_dir: str, within_km: float = 50
) -> DataFrame:
    """Find each artist's five nearest neighbours within a radius of `within_km`.

    Used to recommend local artists. Artists with unknown coordinates are excluded.
    """
    return affinity.find_nearby_artists(
        read_table(spark, data_dir, "artist_tbl"), within_km
    )


def artist_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the artist IDs that are ambiguous in a lookup by name.

    IDs linked transitively by shared names are either duplicates or different artists with the same name, and
    should be reviewed before payouts.
    """
    return affinity.cluster_artists_by_name(read_table(spark, data_dir, "stg_song"))


def song_transition_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank songs by PageRank over the play transition graph.

    Edges connect consecutive plays, so the score favours songs that listeners reach from many other songs,
    directly or indirectly.
    """
    return affinity.compute_song_page_rank(read_table(spark, data_dir, "song_play_tbl"))


def artist_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect artist communities as a proxy for genres, which the catalog lacks.

    A community is a group of artists with far more transitions between them than expected by chance.
    """
    return affinity.detect_artist_communities(
        read_table(spark, data_dir, "song_play_tbl")
    )
