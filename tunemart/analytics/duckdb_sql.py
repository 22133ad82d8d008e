"""What each exact report returns, stated in DuckDB's SQL over views of the tables. The tests compare the two."""

from tunemart.plans.duckdb_sql import USER_ID, epoch_ms_to_timestamp

LOCATION_EXPR = "CASE WHEN coalesce(trim(user_location, ' '), '') = '' THEN 'Unknown' ELSE user_location END"

_ACTIVE_DAYS_SUBQUERY = """(
    SELECT DISTINCT user_id, creation_timestamp::DATE AS day FROM song_play_tbl
    WHERE user_id IS NOT NULL AND creation_timestamp IS NOT NULL)"""

_SESSION_ARTISTS_CTE = """
heard AS (
    SELECT session_id, artist_id, count(*) OVER (PARTITION BY artist_id) AS support
    FROM (SELECT DISTINCT session_id, artist_id FROM song_play_tbl
          WHERE session_id IS NOT NULL AND artist_id IS NOT NULL)
)"""

SESSION_SUMMARY_SQL = f"""
SELECT sessionid, min({USER_ID}) AS user_id, min(ts) AS start_ts, max(ts) AS end_ts,
       count(DISTINCT (ts, page)) AS events, count(DISTINCT ts) FILTER (page = 'NextSong') AS plays,
       first(page ORDER BY ts, page) AS entry_page, first(page ORDER BY ts DESC, page) AS exit_page
FROM stg_log WHERE sessionid IS NOT NULL AND ts IS NOT NULL GROUP BY sessionid
"""

UPGRADE_FUNNEL_SQL = f"""
WITH one AS (
    SELECT sessionid, min(ts) AS advert FROM stg_log WHERE page = 'Advert' AND sessionid IS NOT NULL GROUP BY 1
), two AS (
    SELECT *, (SELECT min(ts) FROM stg_log e
               WHERE e.sessionid = one.sessionid AND page = 'Upgrade' AND ts > advert) AS offer FROM one
), three AS (
    SELECT *, (SELECT min(ts) FROM stg_log e
               WHERE e.sessionid = two.sessionid AND page = 'ConfirmUpgrade' AND ts > offer) AS bought FROM two
)
SELECT {epoch_ms_to_timestamp("advert")}::DATE AS funnel_date, count(*) AS saw_advert, count(offer) AS opened_offer,
       count(bought) AS confirmed, confirmed / saw_advert AS conversion
FROM three WHERE funnel_date IS NOT NULL GROUP BY 1
"""

PAGE_TRANSITIONS_SQL = """
WITH steps AS (
    SELECT page AS from_page, lead(page, 1, '(end)') OVER (PARTITION BY sessionid ORDER BY ts, page) AS to_page
    FROM (SELECT DISTINCT sessionid, ts, page FROM stg_log) WHERE COLUMNS(*) IS NOT NULL
)
SELECT from_page, to_page, count(*) AS moves, count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share
FROM steps GROUP BY 1, 2
"""

SONG_SKIP_RATES_SQL = """
WITH played AS (
    SELECT DISTINCT session_id, unix_ts, song_id FROM song_play_tbl WHERE session_id IS NOT NULL AND unix_ts IS NOT NULL
)
SELECT p.song_id, count(*) AS judged, count(*) FILTER (later.unix_ts::HUGEINT - p.unix_ts < length * 500) AS skipped,
       skipped / judged AS skip_rate
FROM played p
ASOF JOIN played later ON later.session_id = p.session_id AND p.unix_ts < later.unix_ts
JOIN (SELECT song_id, max(duration) AS length FROM song_tbl GROUP BY 1) s ON s.song_id = p.song_id
WHERE length IS NOT NULL GROUP BY 1
"""

CONCURRENT_SESSIONS_SQL = """
WITH spans AS (
    SELECT user_id, min(unix_ts) AS opened, max(unix_ts) AS closed FROM song_play_tbl
    WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND unix_ts IS NOT NULL GROUP BY user_id, session_id
), openings AS (
    SELECT *, (SELECT count(*) FROM spans o WHERE o.user_id = s.user_id AND s.opened BETWEEN o.opened AND o.closed) AS n
    FROM spans s
)
SELECT user_id, count(*) AS sessions, max(n) AS peak, first(opened ORDER BY n DESC, opened) AS peak_ts
FROM openings GROUP BY 1
"""

TOP_SONGS_WEEKLY_SQL = """
WITH ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, song_id))::INT AS place
    FROM (SELECT date_trunc('week', creation_timestamp)::DATE AS week_start, song_id, count(*) AS plays,
                 count(DISTINCT user_id) AS listeners
          FROM song_play_tbl WHERE song_id IS NOT NULL AND creation_timestamp IS NOT NULL GROUP BY ALL)
)
SELECT r.week_start, r.place, r.song_id,
       (SELECT min(song_title) FROM song_tbl s WHERE s.song_id = r.song_id) AS song_title,
       r.plays, r.listeners, earlier.place AS previous_place
FROM ranked r LEFT JOIN ranked earlier ON earlier.song_id = r.song_id AND earlier.week_start = r.week_start - 7
WHERE r.place <= 20
"""

TOP_ARTISTS_BY_LOCATION_SQL = f"""
SELECT location,
       (row_number() OVER (PARTITION BY location ORDER BY listeners DESC, plays DESC, artist_id))::INT AS place,
       artist_id, artist_name, listeners, plays
FROM (SELECT {LOCATION_EXPR} AS location, artist_id, count(DISTINCT user_id) AS listeners, count(*) AS plays
      FROM song_play_tbl WHERE artist_id IS NOT NULL GROUP BY ALL)
LEFT JOIN artist_tbl USING (artist_id) QUALIFY place <= 3
"""

ARTIST_LISTENING_SHARE_SQL = """
SELECT *, seconds / nullif(sum(seconds) OVER (PARTITION BY month_start), 0) AS share
FROM (SELECT date_trunc('month', creation_timestamp)::DATE AS month_start, artist_id, count(*) AS plays,
             count(*) - count(length) AS untimed_plays, coalesce(sum(length), 0) AS seconds
      FROM song_play_tbl
      LEFT JOIN (SELECT song_id, max(duration) AS length FROM song_tbl
                 WHERE duration > 0 AND isfinite(duration) GROUP BY 1) USING (song_id)
      WHERE artist_id IS NOT NULL AND creation_timestamp IS NOT NULL GROUP BY ALL)
"""

PLAYS_BY_WEEKDAY_HOUR_SQL = """
SELECT day_name, hour_col, count(*) AS plays, count(*) FILTER (level = 'paid') AS paid_plays,
       count(DISTINCT user_id) AS listeners
FROM song_play_tbl JOIN time_tbl ON time_id = unix_ts GROUP BY ALL
"""

PLAYS_CUBE_SQL = """
SELECT grouping(m, l, g)::INT AS rolled_up, coalesce(m, 'all') AS play_month, coalesce(l, 'all') AS level,
       coalesce(g, 'all') AS gender, count(*) AS plays, count(DISTINCT user_id) AS listeners,
       count(DISTINCT session_id) AS sessions
FROM (SELECT coalesce(strftime(creation_timestamp, '%Y-%m'), 'unknown') AS m, coalesce(p.level, 'unknown') AS l,
             coalesce(gender, 'unknown') AS g, user_id, session_id
      FROM song_play_tbl p LEFT JOIN user_tbl USING (user_id))
GROUP BY CUBE (m, l, g) HAVING count(*) > 0
"""

ACTIVE_USERS_ROLLING_SQL = f"""
SELECT play_date, count(DISTINCT user_id) FILTER (day = play_date) AS users_1d,
       count(DISTINCT user_id) FILTER (day > play_date - 7) AS users_7d, count(DISTINCT user_id) AS users_28d,
       users_1d / users_28d AS stickiness
FROM (SELECT DISTINCT day AS play_date FROM {_ACTIVE_DAYS_SUBQUERY})
JOIN {_ACTIVE_DAYS_SUBQUERY} ON day BETWEEN play_date - 27 AND play_date
GROUP BY 1
"""

RETENTION_COHORTS_SQL = f"""
WITH weeks AS (
    SELECT user_id, date_trunc('week', day)::DATE AS week, min(week) OVER (PARTITION BY user_id) AS cohort_week
    FROM {_ACTIVE_DAYS_SUBQUERY}
), grid AS (
    SELECT cohort_week, unnest(range(((SELECT max(week) FROM weeks) - cohort_week) // 7 + 1))::INT AS weeks_since,
           count(DISTINCT user_id) AS cohort_size
    FROM weeks GROUP BY 1
)
SELECT *, active_users / cohort_size AS retention
FROM (SELECT *, (SELECT count(DISTINCT user_id) FROM weeks w
                 WHERE w.cohort_week = g.cohort_week AND week - w.cohort_week = 7 * weeks_since) AS active_users
      FROM grid g)
"""

USER_LISTENING_PROFILE_SQL = f"""
WITH streaks AS (
    SELECT user_id, count(*) AS days
    FROM (SELECT user_id, day - (row_number() OVER (PARTITION BY user_id ORDER BY day))::INT AS run FROM {_ACTIVE_DAYS_SUBQUERY})
    GROUP BY user_id, run
)
SELECT u.user_id, u.level, count(p.user_id) AS plays, count(DISTINCT session_id) AS sessions,
       count(DISTINCT creation_timestamp::DATE) AS active_days,
       (SELECT coalesce(max(days), 0) FROM streaks s WHERE s.user_id = u.user_id) AS longest_streak,
       max(creation_timestamp) AS last_played,
       (SELECT artist_id FROM song_play_tbl f WHERE f.user_id = u.user_id AND artist_id IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS top_artist_id
FROM user_tbl u LEFT JOIN song_play_tbl p ON p.user_id = u.user_id GROUP BY 1, 2
"""

SIMILAR_ARTISTS_SQL = f"""
WITH {_SESSION_ARTISTS_CTE}, pairs AS (
    SELECT a.artist_id, b.artist_id AS other_artist_id, count(*) AS shared_sessions,
           count(*) / (any_value(a.support + b.support) - count(*)) AS similarity
    FROM heard a JOIN heard b USING (session_id) WHERE a.artist_id != b.artist_id GROUP BY 1, 2 HAVING count(*) >= 2
)
SELECT artist_id, (row_number() OVER (PARTITION BY artist_id ORDER BY similarity DESC, other_artist_id))::INT AS place,
       other_artist_id, shared_sessions, similarity
FROM pairs QUALIFY place <= 10
"""

APPROX_SIMILAR_LISTENERS_SQL = """
WITH heard AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS songs
    FROM (SELECT DISTINCT user_id, song_id FROM song_play_tbl) WHERE COLUMNS(*) IS NOT NULL QUALIFY songs >= 10
)
SELECT a.user_id, b.user_id AS other_user_id, count(*) AS shared_songs,
       count(*) / (any_value(a.songs + b.songs) - count(*)) AS similarity
FROM heard a JOIN heard b USING (song_id) WHERE a.user_id < b.user_id GROUP BY 1, 2 HAVING similarity >= 0.5
"""

FREQUENT_ARTIST_SETS_SQL = f"""
WITH {_SESSION_ARTISTS_CTE}, common AS (
    SELECT *, support / (SELECT count(DISTINCT session_id) FROM heard) AS share FROM heard WHERE support >= 5
), pairs AS (
    SELECT session_id, [a.artist_id, b.artist_id] AS ids, a.share * b.share AS chance, a.share / a.support AS unit
    FROM common a JOIN common b USING (session_id) WHERE a.artist_id < b.artist_id
), triples AS (
    SELECT session_id, ids || [artist_id], chance * share, unit
    FROM pairs JOIN common USING (session_id) WHERE ids[2] < artist_id
)
SELECT array_to_string(ids, ',') AS artist_ids, len(ids)::INT AS set_size, count(*) AS sessions,
       count(*) * any_value(unit / chance) AS lift
FROM (FROM pairs UNION ALL FROM triples) GROUP BY ids HAVING count(*) >= 5
"""

ARTISTS_NEARBY_SQL = """
WITH located AS (
    SELECT artist_id, radians(artist_latitude) AS lat, radians(artist_longitude) AS lon FROM artist_tbl
    WHERE artist_latitude BETWEEN -90 AND 90 AND artist_longitude BETWEEN -180 AND 180
), pairs AS (
    SELECT a.artist_id, b.artist_id AS other_artist_id,
           2 * 6371 * asin(sqrt(least(
               1, sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2
           ))) AS distance_km
    FROM located a JOIN located b ON a.artist_id != b.artist_id
)
SELECT artist_id, (row_number() OVER (PARTITION BY artist_id ORDER BY distance_km, other_artist_id))::INT AS place,
       other_artist_id, distance_km
FROM pairs WHERE distance_km <= 50 QUALIFY place <= 5
"""

ARTIST_IDENTITY_CLUSTERS_SQL = """
WITH RECURSIVE named AS (
    SELECT DISTINCT artist_id, nullif(lower(trim(artist_name, ' ')), '') AS name
    FROM stg_song WHERE artist_id IS NOT NULL
), reach (artist_id, other_id) AS (
    SELECT artist_id, artist_id FROM named
    UNION
    SELECT r.artist_id, b.artist_id FROM reach r JOIN named a ON a.artist_id = r.other_id JOIN named b USING (name)
)
SELECT artist_id, min(other_id) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY 1
"""
