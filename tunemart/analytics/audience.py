"""Audience metrics: listening activity, active users, retention and user profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunemart.functions.epoch import week_start
from tunemart.functions.events import PAID, play_date
from tunemart.operators.joins import lookup_join
from tunemart.operators.ranking import first_per_key
from tunemart.session import materialize_measuring

ACTIVE_WINDOW_DAYS = (1, 7, 28)
CUBE_DIMENSIONS = ("play_month", "level", "gender")


def aggregate_by_weekday_hour(plays: DataFrame, time_dim: DataFrame) -> DataFrame:
    """Count plays, paid plays and distinct listeners by the time dimension's weekday and hour."""
    timestamped_plays = plays.dropna(subset="unix_ts").select(
        "unix_ts", "user_id", (F.col("level") == PAID).alias("paid")
    )
    return (
        lookup_join(
            timestamped_plays,
            time_dim.selectExpr("time_id AS unix_ts", "day_name", "hour_col"),
            "unix_ts",
            "inner",
        )
        .groupBy("day_name", "hour_col")
        .agg(
            F.count("*").alias("plays"),
            F.count_if("paid").alias("paid_plays"),
            F.count_distinct("user_id").alias("listeners"),
        )
    )


def build_audience_cube(plays: DataFrame, users: DataFrame) -> DataFrame:
    """Build a cube of play, listener and session counts by month, level and gender.

    Plays are pre-aggregated per session, so the cube expands session rows rather than individual plays.
    """
    sessions = plays.groupBy(
        F.trunc(play_date(), "month").alias("month"), "level", "user_id", "session_id"
    ).count()
    cube = (
        lookup_join(sessions, users.select("user_id", "gender"), "user_id")
        .withColumn("play_month", F.expr("left(string(month), 7)"))
        .fillna("unknown", CUBE_DIMENSIONS)
        .cube(*CUBE_DIMENSIONS)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("count").alias("plays"),
            F.count_distinct("user_id").alias("listeners"),
            F.count_distinct("session_id").alias("sessions"),
        )
    )
    return cube.fillna("all", CUBE_DIMENSIONS).select(
        "rolled_up", *CUBE_DIMENSIONS, "plays", "listeners", "sessions"
    )


def count_rolling_active_users(plays: DataFrame) -> DataFrame:
    """Compute exact rolling 1-, 7- and 28-day active user counts for each date with a play.

    Only a user's most recent active day matters on any given date. Active days are therefore aggregated
    by the gap to the user's next one, and only those counts are exploded over the following dates.
    """
    max_window_days = max(ACTIVE_WINDOW_DAYS)
    next_active_date = F.lead("play_date").over(
        Window.partitionBy("user_id").orderBy("play_date")
    )
    gap_days = F.least(
        F.datediff(next_active_date, "play_date"), F.lit(max_window_days)
    )
    gap_counts = (
        _get_active_days(plays)
        .withColumn("days", gap_days)
        .groupBy("play_date", "days")
        .count()
    )
    return (
        gap_counts.withColumn("age", F.expr("explode(sequence(0, days - 1))"))
        .groupBy(F.date_add("play_date", "age").alias("play_date"))
        .agg(
            *(
                F.expr(f"sum(if(age < {days}, count, 0)) AS users_{days}d")
                for days in ACTIVE_WINDOW_DAYS
            )
        )
        .filter("users_1d > 0")
        .withColumn("stickiness", F.expr(f"users_1d / users_{max_window_days}d"))
    )


def compute_weekly_retention(plays: DataFrame) -> DataFrame:
    """Compute weekly retention for each cohort of new listeners, through the last week in the data."""
    user_weeks = (
        plays.select("user_id", week_start(play_date()).alias("week"))
        .dropna()
        .distinct()
    )
    with_cohort = user_weeks.withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
    )
    active_counts, metrics = materialize_measuring(
        with_cohort.groupBy("cohort_week", "week").count(), last_week=F.max("week")
    )

    max_week_offset = (F.datediff(F.lit(metrics["last_week"]), "cohort_week") / 7).cast(
        "int"
    )
    return (
        active_counts.filter("week = cohort_week")
        .selectExpr("cohort_week", "count AS cohort_size")
        .withColumn("weeks_since", F.explode(F.sequence(F.lit(0), max_week_offset)))
        .withColumn("week", F.expr("date_add(cohort_week, 7 * weeks_since)"))
        .join(active_counts, ["cohort_week", "week"], "left")
        .selectExpr(
            "cohort_week",
            "weeks_since",
            "cohort_size",
            "coalesce(count, 0) AS active_users",
        )
        .withColumn("retention", F.expr("active_users / cohort_size"))
    )


def build_listening_profiles(plays: DataFrame, users: DataFrame) -> DataFrame:
    """Return play volume, activity stats and favourite artist for every user, including those with no plays."""
    play_stats = plays.groupBy("user_id").agg(
        F.count("*").alias("plays"),
        F.count_distinct("session_id").alias("sessions"),
        F.max("creation_timestamp").alias("last_played"),
    )
    count_cols = ["plays", "sessions", "active_days", "longest_streak"]
    return (
        users.join(play_stats, "user_id", "left")
        .join(_compute_activity_stats(plays), "user_id", "left")
        .join(_get_favourite_artists(plays), "user_id", "left")
        .fillna(0, count_cols)
        .select("user_id", "level", *count_cols, "last_played", "top_artist_id")
    )


def _compute_activity_stats(plays: DataFrame) -> DataFrame:
    # Gaps and islands: date minus row number is constant within a run of consecutive dates.
    streak_key = F.date_sub(
        "play_date",
        F.row_number().over(Window.partitionBy("user_id").orderBy("play_date")),
    )
    streaks = (
        _get_active_days(plays)
        .withColumn("streak", streak_key)
        .groupBy("user_id", "streak")
        .count()
    )
    return streaks.groupBy("user_id").agg(
        F.sum("count").alias("active_days"), F.max("count").alias("longest_streak")
    )


def _get_favourite_artists(plays: DataFrame) -> DataFrame:
    artist_counts = (
        plays.dropna(subset="artist_id")
        .groupBy("user_id", F.col("artist_id").alias("top_artist_id"))
        .count()
    )
    return first_per_key(
        artist_counts, ["user_id"], [F.desc("count"), "top_artist_id"]
    ).drop("count")


def _get_active_days(plays: DataFrame) -> DataFrame:
    """Return distinct (user, date) pairs, limiting each user's window partition to one row per day."""
    return plays.select("user_id", play_date()).dropna().distinct()
