"""Approximate counts and quantiles using mergeable sketches, whose size is bounded regardless of rows per key.

Distinct counts use theta sketches. These retain the smallest hashes of their input, so they are exact
at low cardinality, and their estimates do not depend on row order, duplicates or partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tunemart.functions.epoch import event_date, week_start
from tunemart.functions.events import is_logged_in, is_play, played_title, user_id
from tunemart.schemas import BIGINT, DATE, record

# Log2 of each sketch's nominal entries. The standard error is 1.6% for 12, and 0.8% for 14.
ARTIST_SKETCH_BITS = 12
DAY_SKETCH_BITS = 14
SKETCHES_PER_MERGE = 1000

DAILY_USER_SKETCH_SCHEMA = record(day=DATE, row_count=BIGINT, sketch=BinaryType())


def estimate_artist_reach(
    plays: DataFrame, bits: int = ARTIST_SKETCH_BITS
) -> DataFrame:
    """Return each artist's exact play count and approximate distinct listener and session counts."""
    partial_sketches = _group_by_salted_key(
        plays.dropna(subset="artist_id"), "artist_id"
    ).agg(
        F.count("*").alias("plays"),
        F.theta_sketch_agg("user_id", bits).alias("listeners"),
        F.theta_sketch_agg("session_id", bits).alias("sessions"),
    )
    return partial_sketches.groupBy("artist_id").agg(
        F.sum("plays").alias("plays"),
        F.theta_sketch_estimate(F.theta_union_agg("listeners", bits)).alias(
            "listeners"
        ),
        F.theta_sketch_estimate(F.theta_union_agg("sessions", bits)).alias("sessions"),
    )


def daily_user_sketches(events: DataFrame, bits: int = DAY_SKETCH_BITS) -> DataFrame:
    """Return the logged-in event count and a theta sketch of user IDs for each file date."""
    user_events = (
        events.filter(is_logged_in())
        .select(F.col("file_date").alias("day"), user_id())
        .dropna()
    )
    partial_sketches = _group_by_salted_key(user_events, "day").agg(
        F.count("*").alias("rows"), F.theta_sketch_agg("user_id", bits).alias("sketch")
    )
    return partial_sketches.groupBy("day").agg(
        F.sum("rows").alias("row_count"),
        F.theta_union_agg("sketch", bits).alias("sketch"),
    )


def estimate_users_by_period(
    sketches: DataFrame, bits: int = DAY_SKETCH_BITS
) -> DataFrame:
    """Estimate distinct users per day, per week and overall, using only the daily sketches."""
    periods = sketches.withColumn("week", week_start(F.col("day"))).selectExpr(
        "*", "stack(3, 'day', day, 'week', week, 'all', NULL) AS (grain, period)"
    )
    merged = periods.groupBy("grain", "period").agg(
        F.expr("coalesce(period, min(day)) AS period_start"),
        F.sum("row_count").alias("row_count"),
        F.theta_sketch_estimate(F.theta_union_agg("sketch", bits)).alias("users"),
    )
    return merged.drop("period")


def estimate_session_length_quantiles(
    plays: DataFrame, percentiles: Sequence[int] = (50, 90, 99), accuracy: int = 10_000
) -> DataFrame:
    """Estimate weekly session length percentiles, with a relative rank error of at most 1 / `accuracy`."""
    # Corrupt timestamps can overflow the subtraction. Keep those sessions and clamp their length to the maximum.
    length_ms = F.coalesce(
        F.try_subtract(F.max("unix_ts"), F.min("unix_ts")), F.lit(2**63 - 1)
    )
    sessions = (
        plays.dropna(subset=["session_id", "unix_ts"])
        .groupBy("session_id")
        .agg(F.min("unix_ts").alias("start_ts"), length_ms.alias("length_ms"))
    )
    quantiles = F.percentile_approx(
        "length_ms", [percentile / 100 for percentile in percentiles], accuracy
    )
    weekly_quantiles = (
        sessions.groupBy(week_start(event_date("start_ts")).alias("week_start"))
        .agg(
            F.count("*").alias("sessions"),
            F.lit(list(percentiles)).alias("percent"),
            quantiles.alias("length_ms"),
        )
        .dropna(subset="week_start")
    )
    exploded = weekly_quantiles.selectExpr(
        "week_start", "sessions", "inline(arrays_zip(percent, length_ms))"
    )
    return exploded.select("week_start", "percent", "sessions", "length_ms")


def find_heavy_hitter_titles(
    events: DataFrame, threshold: float = 0.001, error: float = 0.0005
) -> DataFrame:
    """Find titles whose share of plays exceeds `threshold`, overcounting by at most `error` times total plays."""
    if not 0 < 2 * error <= threshold:
        raise ValueError("the error must be positive and at most half the threshold")
    # A frequent-items sketch with m counters overestimates by at most 3.5 / m of the rows, and never underestimates.
    num_counters = math.ceil(3.5 / error)
    top_k = math.ceil(1 / (threshold - error))
    # All plays share the same page. Grouping by it returns no rows, rather than an empty sketch, if there are no plays.
    titles = events.filter(is_play()).select("page", played_title()).dropna()
    return (
        _group_by_salted_key(titles, "page")
        .agg(
            F.expr(f"approx_top_k_accumulate(title, {num_counters}) AS sketch"),
            F.count("*").alias("plays"),
        )
        .groupBy("page")
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
            F.sum("plays").alias("total_plays"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (title, plays)",
            "total_plays",
        )
        .filter(F.col("plays") > F.col("total_plays") * threshold)
    )


def _group_by_salted_key(rows: DataFrame, key: str) -> GroupedData:
    """Group by `key` and a partition-based salt, so no single task merges every partial sketch of a hot key."""
    return rows.withColumn(
        "part", F.floor(F.spark_partition_id() / SKETCHES_PER_MERGE)
    ).groupBy(key, "part")
