"""What each stream has stored once all files are in, stated in DuckDB's SQL. The tests compare the two."""

from tunemart.plans.duckdb_sql import (
    ARTIST_LOOKUP_SQL,
    DIM_ARTIST_UPSERT_SQL,
    FEED_EVENTS,
    USER_ID,
    fact_after_daily_merges,
    select_linked_plays,
    epoch_ms_to_timestamp,
)

STREAM_LOG_INGEST_SQL = FEED_EVENTS

STREAM_FACT_LOAD_SQL = f"FROM {fact_after_daily_merges(select_linked_plays('stg_log'))}"

STREAM_ARTIST_CATALOG_SQL = f"""
SELECT *, (SELECT count(*) FROM stg_song s WHERE s.artist_id = a.artist_id) AS records FROM ({DIM_ARTIST_UPSERT_SQL}) a
"""

STREAM_USER_STATE_SQL = f"""
SELECT {USER_ID} AS user_id, min(ts) OVER (PARTITION BY user_id) AS first_ts, ts AS last_ts, level, sessionid, location
FROM stg_log WHERE auth = 'Logged In' AND user_id IS NOT NULL AND ts IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, level, sessionid, location)
"""

STREAM_HOURLY_TRAFFIC_SQL = f"""
SELECT date_trunc('hour', {epoch_ms_to_timestamp("ts")}) AS hour_start, count(*) AS events,
       count(*) FILTER (page = 'NextSong') AS plays,
       count(*) FILTER (page = 'NextSong' AND level = 'paid') AS paid_plays,
       count(*) FILTER (page = 'Error') AS errors, errors / count(*) AS error_rate
FROM stg_log WHERE hour_start IS NOT NULL GROUP BY 1
"""

STREAM_PLAY_DEDUP_SQL = """
SELECT ts, sessionid, coalesce(trim(song, ' '), '') AS title, min(file_date) AS file_date
FROM stg_log WHERE page = 'NextSong' AND ts IS NOT NULL AND sessionid IS NOT NULL GROUP BY ALL
"""

STREAM_TRENDING_ARTISTS_SQL = f"""
WITH plays AS (
    SELECT DISTINCT ts, sessionid, artist_id FROM stg_log JOIN ({ARTIST_LOOKUP_SQL}) ON artist = artist_name
    WHERE page = 'NextSong' AND sessionid IS NOT NULL
), counts AS (
    SELECT time_bucket(INTERVAL 6 HOUR, {epoch_ms_to_timestamp("ts")}) - to_hours(6 * range) AS window_start, artist_id, count(*) AS n
    FROM plays, range(4) WHERE window_start IS NOT NULL GROUP BY ALL
)
SELECT window_start, (row_number() OVER (PARTITION BY window_start ORDER BY n DESC, artist_id))::INT AS place,
       artist_id, n AS plays
FROM counts QUALIFY place <= 10
"""

STREAM_LISTENING_SPELLS_SQL = f"""
WITH played AS (
    SELECT DISTINCT {USER_ID} AS user_id, ts FROM stg_log
    WHERE page = 'NextSong' AND user_id IS NOT NULL AND ts IS NOT NULL
), gaps AS (
    SELECT *, coalesce(ts::HUGEINT - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > 1800000, true) AS opens
    FROM played
)
SELECT user_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS plays
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY ts) AS spell FROM gaps) GROUP BY user_id, spell
"""

STREAM_ADVERT_TO_UPGRADE_SQL = f"""
WITH seen AS (SELECT DISTINCT {USER_ID} AS user_id, ts, page FROM stg_log)
SELECT user_id, u.ts AS upgrade_ts, a.ts AS advert_ts, u.ts - a.ts AS wait_ms
FROM seen u JOIN seen a USING (user_id)
WHERE u.page = 'ConfirmUpgrade' AND a.page = 'Advert' AND u.ts::HUGEINT - a.ts BETWEEN 0 AND 3600000
"""
