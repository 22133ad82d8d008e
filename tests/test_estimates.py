"""Compare sketch-based estimates with exact results."""

from collections import defaultdict
from datetime import date

import pytest

from tests.support import (
    DAY,
    NEXT_DAY,
    event,
    collect_sorted_rows,
    fetch_sql_rows,
    write_tables,
)
from tunemart.analytics import estimates, queries
from tunemart.plans.duckdb_sql import USER_ID, epoch_ms_to_timestamp


def assert_close(actual, expected, num_approx_columns):
    """Assert that the last `num_approx_columns` columns match within 5% and all others match exactly."""
    assert [row[:-num_approx_columns] for row in actual] == [
        row[:-num_approx_columns] for row in expected
    ]
    for row, expected_row in zip(actual, expected, strict=True):
        assert row[-num_approx_columns:] == pytest.approx(
            expected_row[-num_approx_columns:], rel=0.05
        )


def test_artist_reach(spark, tables):
    exact_sql = """
        SELECT artist_id, count(*), count(DISTINCT user_id), count(DISTINCT session_id)
        FROM song_play_tbl WHERE artist_id IS NOT NULL GROUP BY 1"""
    assert_close(
        collect_sorted_rows(queries.approx_artist_reach(spark, tables)),
        fetch_sql_rows(exact_sql, tables),
        2,
    )


def test_reach_above_sketch_capacity_is_invariant_to_duplicates_and_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(estimates, "SKETCHES_PER_MERGE", 2)
    plays_df = spark.range(200_000).selectExpr(
        "'A' AS artist_id", "id AS user_id", "bigint(NULL) AS session_id"
    )
    baseline, with_duplicates = (
        estimates.estimate_artist_reach(df).first()
        for df in (plays_df, plays_df.union(plays_df).repartition(3))
    )
    assert (
        baseline.listeners
        == with_duplicates.listeners
        == pytest.approx(200_000, rel=0.05)
    )
    assert baseline.sessions == 0


def test_active_users(spark, tables):
    exact_sql = f"""
        WITH seen AS (
            SELECT file_date AS day, {USER_ID} AS user_id FROM stg_log WHERE auth = 'Logged In' AND user_id IS NOT NULL)
        SELECT 'day', day, count(*), count(DISTINCT user_id) FROM seen GROUP BY 2
        UNION ALL SELECT 'week', date_trunc('week', day)::DATE, count(*), count(DISTINCT user_id) FROM seen GROUP BY 2
        UNION ALL SELECT 'all', min(day), count(*), count(DISTINCT user_id) FROM seen"""
    assert_close(
        collect_sorted_rows(queries.approx_active_users(spark, tables)),
        fetch_sql_rows(exact_sql, tables),
        1,
    )


def test_persisted_sketches_cover_days_no_longer_in_source(spark, tmp_path):
    for day, user_ids in ((DAY, "12"), (NEXT_DAY, "23")):
        data_dir = write_tables(
            tmp_path / str(day),
            stg_log=[event(userid=user_id, file_date=day) for user_id in user_ids],
        )
        active_users_df = queries.approx_active_users(
            spark, data_dir, str(tmp_path / "sketches")
        )
    assert collect_sorted_rows(active_users_df.filter("grain != 'day'")) == [
        ("all", DAY, 4, 3),
        ("week", date(2018, 10, 29), 4, 3),
    ]


def test_session_quantiles(spark, tables):
    sessions_sql = f"""
        SELECT date_trunc('week', {epoch_ms_to_timestamp("min(unix_ts)")})::DATE AS week, max(unix_ts)::HUGEINT - min(unix_ts)
        FROM song_play_tbl WHERE session_id IS NOT NULL GROUP BY session_id HAVING week IS NOT NULL"""
    durations_by_week = defaultdict(list)
    for week, duration in fetch_sql_rows(sessions_sql, tables):
        durations_by_week[week].append(min(duration, 2**63 - 1))

    actual = collect_sorted_rows(queries.approx_session_quantiles(spark, tables))
    assert [row[:3] for row in actual] == [
        (week, p, len(durations_by_week[week]))
        for week in durations_by_week
        for p in (50, 90, 99)
    ]
    for week, percentile, count, duration in actual:
        assert (
            100 * sum(other <= duration for other in durations_by_week[week])
            >= (percentile - 0.5) * count
        )
        assert (
            100 * durations_by_week[week].index(duration) <= (percentile + 0.5) * count
        )


def test_heavy_hitter_titles(spark, tables):
    exact_sql = "SELECT trim(song, ' '), count(*) FROM stg_log WHERE page = 'NextSong' AND song IS NOT NULL GROUP BY 1"
    assert_heavy_hitters(
        queries.approx_heavy_titles(spark, tables),
        dict(fetch_sql_rows(exact_sql, tables)),
    )


def test_heavy_hitter_titles_when_cardinality_exceeds_sketch_capacity(
    spark, monkeypatch
):
    monkeypatch.setattr(estimates, "SKETCHES_PER_MERGE", 2)
    title_expr = "CASE WHEN id % 3 = 0 THEN '' WHEN id % 3 = 1 THEN string(int(sqrt(id))) ELSE string(-id) END"
    events_df = spark.range(300_000).selectExpr(
        "'NextSong' AS page", f"{title_expr} AS song"
    )
    assert_heavy_hitters(
        estimates.find_heavy_hitter_titles(events_df),
        dict(events_df.groupBy("song").count().collect()),
    )


def assert_heavy_hitters(df, exact_counts):
    expected_total = sum(exact_counts.values())
    actual = df.collect()
    assert {
        title for title, plays in exact_counts.items() if plays > 0.001 * expected_total
    } <= {row.title for row in actual}
    for title, plays, total_plays in actual:
        assert total_plays == expected_total
        assert (
            abs(plays - exact_counts[title])
            <= 0.0005 * expected_total
            <= exact_counts[title]
        )
