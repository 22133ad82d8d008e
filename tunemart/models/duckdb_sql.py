"""What the forecast returns, stated in DuckDB's SQL over views of the tables. The tests compare the two."""

from tunemart.analytics.duckdb_sql import LOCATION_EXPR

LOCATION_PLAYS_FORECAST_SQL = f"""
WITH counts AS (
    SELECT {LOCATION_EXPR} AS location, creation_timestamp::DATE AS day, count(*) AS n
    FROM song_play_tbl WHERE creation_timestamp IS NOT NULL GROUP BY ALL
), span AS (
    SELECT min(day) AS first_day, max(day) - min(day) + 1 AS days FROM counts HAVING days >= 14
), history AS (
    SELECT location, t, coalesce(n, 0) AS y, avg(t) OVER weekday AS mean_t, avg(y) OVER weekday AS mean_y
    FROM (SELECT DISTINCT location FROM counts)
    CROSS JOIN (SELECT t, first_day + t::INT AS day FROM span, unnest(range(days)) steps (t))
    LEFT JOIN counts USING (location, day)
    WINDOW weekday AS (PARTITION BY location, t % 7)
), fits AS (
    SELECT location, sum(y)::BIGINT AS history_plays, regr_slope(y - mean_y, t - mean_t) AS slope
    FROM history GROUP BY 1
)
SELECT location, first_day + (t + 7)::INT AS forecast_date, history_plays,
       greatest(mean_y + slope * (t + 7 - mean_t), 0.01) AS forecast
FROM history JOIN fits USING (location), span WHERE t >= days - 7
"""
