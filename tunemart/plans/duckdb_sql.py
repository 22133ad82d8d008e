"""DuckDB reference queries over views of the tables. The tests compare each load's output against them."""

USER_ID = "CASE WHEN regexp_full_match(trim(userid, ' '), '[+-]?[0-9]+') THEN try_cast(userid AS BIGINT) END"
PLAY_COLUMNS = """unix_ts, session_id, artist_id, song_id, user_id, level, user_location, user_agent, user_logged,
    creation_timestamp"""


def epoch_ms_to_timestamp(ts: str) -> str:
    """Return SQL that converts epoch milliseconds to a timestamp, or null outside the years 1 to 9999."""
    seconds = f"({ts} // 1000)"
    return f"(CASE WHEN {seconds} BETWEEN -62135596800 AND 253402300799 THEN make_timestamp({seconds} * 1000000) END)"


def _or_placeholder(column: str, placeholder: str) -> str:
    return f"CASE WHEN coalesce(trim({column}, ' '), '') = '' THEN '{placeholder}' ELSE {column} END"


def _parse_integer(text: str, kind: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN try_cast({text} AS {kind}) END"


def _parse_double(text: str) -> str:
    is_numeric = rf"regexp_full_match({text}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"
    return f"CASE WHEN {is_numeric} AND isfinite(try_cast({text} AS DOUBLE)) THEN try_cast({text} AS DOUBLE) END"


def _extract_json_string(path: str) -> str:
    return f"json_extract_string(object, '$.{path}')"


def _parse_json_objects(table: str, text: str) -> str:
    return rf"""(
        SELECT *, CASE WHEN json_type(try_cast({text} AS JSON)) = 'OBJECT' THEN {text} END AS object
        FROM {table} WHERE regexp_matches({text}, '\S'))"""


def _select_artists(catalog: str, per: str = "NULL") -> str:
    return f"""(
        SELECT {per} AS batch, artist_id, artist_name, place AS artist_location,
               {_parse_double("trim(latitude, ' ')")} AS artist_latitude,
               {_parse_double("trim(longitude, ' ')")} AS artist_longitude
        FROM (SELECT *, {_or_placeholder("artist_location", "Unknown")} AS place,
                     {_or_placeholder("artist_latitude", "-9999")} AS latitude,
                     {_or_placeholder("artist_longitude", "-9999")} AS longitude
              FROM {catalog} WHERE artist_id IS NOT NULL)
        QUALIFY 1 = row_number() OVER (
            PARTITION BY batch, artist_id ORDER BY length(artist_name), artist_name, place, latitude, longitude))"""


def _upsert_artists(catalog: str) -> str:
    return f"""(
        SELECT * FROM artist_tbl ANTI JOIN {catalog} USING (artist_id)
        UNION ALL SELECT * EXCLUDE (batch) FROM {_select_artists(catalog)})"""


def _select_songs(catalog: str) -> str:
    return f"(SELECT DISTINCT song_id, title AS song_title, artist_id, year AS song_year, duration FROM {catalog})"


def _upsert_songs(catalog: str, table: str = "song_tbl") -> str:
    return f"""(
        SELECT * FROM {table} ANTI JOIN {catalog} USING (song_id, artist_id, duration)
        UNION ALL FROM {_select_songs(catalog)})"""


def _select_users(events: str, per: str = "NULL") -> str:
    return f"""(
        SELECT {USER_ID} AS user_id, firstname AS first_name, lastname AS last_name, gender, level, {per} AS batch
        FROM {events} WHERE auth = 'Logged In' AND user_id IS NOT NULL
        QUALIFY 1 = row_number() OVER (
            PARTITION BY batch, user_id ORDER BY ts DESC NULLS FIRST, level, sessionid, firstname, lastname, gender))"""


def _upsert_users(events: str, table: str = "user_tbl") -> str:
    return f"""(
        SELECT * FROM {table} ANTI JOIN (SELECT {USER_ID} AS user_id FROM {events}) USING (user_id)
        UNION ALL SELECT * EXCLUDE (batch) FROM {_select_users(events)})"""


def _select_times(table: str, ts: str) -> str:
    return f"""(
        SELECT DISTINCT {ts} AS time_id, {epoch_ms_to_timestamp(ts)} AS ts_formatted, year(ts_formatted)::INT AS year_col,
               month(ts_formatted)::INT AS month_col, day(ts_formatted)::INT AS day_col,
               hour(ts_formatted)::INT AS hour_col, dayname(ts_formatted) AS day_name
        FROM {table} WHERE {ts} IS NOT NULL)"""


def _build_artist_lookup(artists: str, per: str = "") -> str:
    return f"""(
        SELECT {per} artist_name, artist_id, count(*) OVER (PARTITION BY {per} artist_name) AS candidates
        FROM {artists} WHERE artist_name IS NOT NULL
        QUALIFY 1 = row_number() OVER (PARTITION BY {per} artist_name
            ORDER BY artist_latitude DESC NULLS FIRST, artist_longitude DESC NULLS FIRST,
                     artist_location, artist_id))"""


def _build_song_lookup(songs: str, per: str = "") -> str:
    return f"""(
        SELECT {per} song_title, song_id, count(*) OVER (PARTITION BY {per} song_title) AS candidates
        FROM {songs} WHERE song_title IS NOT NULL
        QUALIFY 1 = row_number() OVER (PARTITION BY {per} song_title ORDER BY song_year DESC NULLS FIRST, song_id))"""


def select_linked_plays(
    events: str,
    artists: str = "artist_tbl",
    songs: str = "song_tbl",
    daily: bool = False,
) -> str:
    """Return SQL that selects all play events with the fact columns, artist and song names, and file date."""
    batch_key = "batch," if daily else ""
    same_day_condition = "AND {}.batch = e.file_date" if daily else ""
    return f"""(
        SELECT ts AS unix_ts, sessionid AS session_id, a.artist_id, s.song_id, {USER_ID} AS user_id, level,
               location AS user_location, useragent AS user_agent, left(auth, 25) AS user_logged,
               {epoch_ms_to_timestamp("ts")} AS creation_timestamp, artist, song, file_date
        FROM {events} e
        LEFT JOIN {_build_artist_lookup(artists, batch_key)} a ON a.artist_name = e.artist {same_day_condition.format("a")}
        LEFT JOIN {_build_song_lookup(songs, batch_key)} s ON s.song_title = trim(e.song, ' ') {same_day_condition.format("s")}
        WHERE page = 'NextSong')"""


def _upsert_fact(plays: str, table: str = "song_play_tbl") -> str:
    return f"""(
        WITH new AS (SELECT DISTINCT {PLAY_COLUMNS} FROM {plays})
        SELECT * FROM {table} ANTI JOIN new USING (unix_ts, session_id) UNION ALL FROM new)"""


def fact_after_daily_merges(plays: str) -> str:
    """Return SQL for the fact table after merging the output of `select_linked_plays` file by file."""
    return f"""(
        WITH new AS (SELECT DISTINCT {PLAY_COLUMNS}, file_date FROM {plays})
        SELECT * FROM song_play_tbl ANTI JOIN new USING (unix_ts, session_id)
        UNION ALL
        SELECT {PLAY_COLUMNS} FROM new WHERE NOT EXISTS (
            FROM new later
            WHERE later.unix_ts = new.unix_ts AND later.session_id = new.session_id
              AND later.file_date > new.file_date))"""


_PARSED_LINES = f"""(
    SELECT *, CASE WHEN {_extract_json_string("ts")} IS NOT NULL AND ts IS NULL THEN 'ts'
                   WHEN {_extract_json_string("sessionId")} IS NOT NULL AND sessionid IS NULL THEN 'sessionId' END AS bad_key
    FROM (SELECT *, {_parse_integer(_extract_json_string("ts"), "BIGINT")} AS ts, {_parse_integer(_extract_json_string("sessionId"), "BIGINT")} AS sessionid
          FROM {_parse_json_objects("log_lines", "line")}))"""

_PARSED_FILES = f"""(
    SELECT *, CASE WHEN {_extract_json_string("year")} IS NOT NULL AND year IS NULL THEN 'year'
                   WHEN {_extract_json_string("duration")} IS NOT NULL AND duration IS NULL THEN 'duration' END AS bad_key
    FROM (SELECT *, {_parse_integer(_extract_json_string("year"), "INTEGER")} AS year, {_parse_double(_extract_json_string("duration"))} AS duration
          FROM {_parse_json_objects("song_files", "body")}))"""

OBJECT_LINES = (
    f"(FROM {_parse_json_objects('log_lines', 'line')} WHERE object IS NOT NULL)"
)

FEED_EVENTS = f"""
SELECT ts, sessionid, {_extract_json_string("page")} AS page, {_extract_json_string("artist")} AS artist, {_extract_json_string("song")} AS song,
       {_extract_json_string("userId")} AS userid, {_extract_json_string("level")} AS level, {_extract_json_string("location")} AS location,
       {_extract_json_string("userAgent")} AS useragent, {_extract_json_string("auth")} AS auth, {_extract_json_string("firstName")} AS firstname,
       {_extract_json_string("lastName")} AS lastname, {_extract_json_string("gender")} AS gender,
       try_cast(file_path[18:27] AS DATE) AS file_date
FROM {_PARSED_LINES}
WHERE object IS NOT NULL AND bad_key IS NULL
  AND file_path = strftime(file_date, 'log_data/%Y/%m/%Y-%m-%d-events.json')
"""

STAGE_LOG_DAY_SQL = f"FROM ({FEED_EVENTS}) WHERE file_date = DATE '2018-11-06'"

STAGE_SONG_PREFIX_SQL = f"""
SELECT {_extract_json_string("song_id")} AS song_id, {_extract_json_string("title")} AS title, {_extract_json_string("artist_id")} AS artist_id, year, duration,
       {_extract_json_string("artist_name")} AS artist_name, {_extract_json_string("artist_location")} AS artist_location,
       {_extract_json_string("artist_latitude")} AS artist_latitude, {_extract_json_string("artist_longitude")} AS artist_longitude
FROM {_PARSED_FILES}
WHERE starts_with(file_path, 'song_data/') AND object IS NOT NULL AND bad_key IS NULL
"""

STAGE_NESTED_PATHS_SQL = f"""
SELECT line_id, {_extract_json_string("page")} AS page, {_extract_json_string("device.kind")} AS device_kind,
       {_extract_json_string("device.app.version")} AS app_version, {_extract_json_string("flags[0]")} AS first_flag,
       {_extract_json_string('"net.type"')} AS net_type
FROM {OBJECT_LINES}
"""

STAGE_LOAD_ERRORS_SQL = f"""
SELECT feed, file_path, line_id, if(object IS NULL, 'not_object', 'bad_value') AS reason, bad_key, raw
FROM (SELECT 'log' AS feed, file_path, line_id, object, bad_key, line AS raw FROM {_PARSED_LINES}
      UNION ALL SELECT 'song', file_path, 0, object, bad_key, body FROM {_PARSED_FILES})
WHERE object IS NULL OR bad_key IS NOT NULL
"""

ARTIST_LOOKUP_SQL = f"FROM {_build_artist_lookup('artist_tbl')}"
SONG_LOOKUP_SQL = f"FROM {_build_song_lookup('song_tbl')}"

CATALOG_CLEANSED_SQL = f"""
SELECT artist_id, artist_name, {_or_placeholder("artist_location", "Unknown")} AS artist_location,
       {_or_placeholder("artist_latitude", "-9999")} AS artist_latitude,
       {_or_placeholder("artist_longitude", "-9999")} AS artist_longitude
FROM stg_song WHERE artist_id IS NOT NULL
"""

DIM_ARTIST_FULL_REFRESH_SQL = (
    f"SELECT * EXCLUDE (batch) FROM {_select_artists('stg_song')}"
)
DIM_SONG_FULL_REFRESH_SQL = f"FROM {_select_songs('stg_song')}"
DIM_USER_FULL_REFRESH_SQL = f"SELECT * EXCLUDE (batch) FROM {_select_users('stg_log')}"
DIM_TIME_FULL_REFRESH_SQL = f"FROM {_select_times('stg_log', 'ts')}"

DIM_ARTIST_UPSERT_SQL = f"FROM {_upsert_artists('stg_song')}"
DIM_SONG_UPSERT_SQL = f"FROM {_upsert_songs('stg_song')}"
DIM_USER_UPSERT_SQL = f"FROM {_upsert_users('stg_log')}"
DIM_TIME_APPEND_NEW_SQL = (
    f"FROM ({DIM_TIME_FULL_REFRESH_SQL}) ANTI JOIN time_tbl USING (time_id)"
)
DIM_TIME_GAP_FILL_SQL = f"FROM {_select_times('song_play_tbl', 'unix_ts')} ANTI JOIN time_tbl USING (time_id)"

DIM_USER_MERGE_CHANGES_SQL = f"""
WITH merged AS ({DIM_USER_UPSERT_SQL})
SELECT m.user_id,
       CASE WHEN n.user_id IS NULL AND o.user_id IS NULL THEN 'ignore' WHEN n.user_id IS NULL THEN 'drop'
            WHEN o.user_id IS NULL THEN 'insert' WHEN o IS NOT DISTINCT FROM n THEN 'same' ELSE 'change' END AS outcome,
       o.level AS old_level, n.level AS new_level
FROM (SELECT DISTINCT {USER_ID} AS user_id FROM stg_log WHERE user_id IS NOT NULL) m
LEFT JOIN user_tbl o ON o.user_id = m.user_id
LEFT JOIN merged n ON n.user_id = m.user_id
"""

DIM_ARTIST_HISTORY_SQL = f"""
WITH delivered AS (FROM (SELECT DISTINCT delivery_date AS day FROM stg_song) JOIN stg_song ON delivery_date <= day),
versions AS (
    SELECT * EXCLUDE (batch), batch AS valid_from FROM {_select_artists("delivered", per="day")}
    QUALIFY (artist_name, artist_location, artist_latitude, artist_longitude) IS DISTINCT FROM
        lag((artist_name, artist_location, artist_latitude, artist_longitude))
        OVER (PARTITION BY artist_id ORDER BY batch)
)
SELECT *, lead(valid_from) OVER (PARTITION BY artist_id ORDER BY valid_from) AS valid_to FROM versions
"""

LOAD_DIMENSIONS_SQL = f"""
SELECT table_name, rows_before, rows_before + rows_inserted - rows_after AS rows_deleted, rows_inserted, rows_after
FROM (VALUES
    ('song_tbl', (SELECT count(*) FROM song_tbl), (SELECT count(*) FROM ({DIM_SONG_FULL_REFRESH_SQL})),
     (SELECT count(*) FROM ({DIM_SONG_UPSERT_SQL}))),
    ('user_tbl', (SELECT count(*) FROM user_tbl), (SELECT count(*) FROM ({DIM_USER_FULL_REFRESH_SQL})),
     (SELECT count(*) FROM ({DIM_USER_UPSERT_SQL}))),
    ('artist_tbl', (SELECT count(*) FROM artist_tbl), (SELECT count(*) FROM ({DIM_ARTIST_FULL_REFRESH_SQL})),
     (SELECT count(*) FROM ({DIM_ARTIST_UPSERT_SQL}))),
    ('time_tbl', (SELECT count(*) FROM time_tbl), (SELECT count(*) FROM ({DIM_TIME_APPEND_NEW_SQL})),
     (SELECT count(*) FROM (FROM time_tbl UNION ALL {DIM_TIME_APPEND_NEW_SQL})))
) loads (table_name, rows_before, rows_inserted, rows_after)
"""

DIM_USER_DAILY_REPLAY_SQL = f"""
WITH last_mention AS (SELECT {USER_ID} AS user_id, max(file_date) AS batch FROM stg_log GROUP BY 1)
SELECT *, NULL::DATE AS loaded_on FROM user_tbl ANTI JOIN last_mention USING (user_id)
UNION ALL FROM {_select_users("stg_log", per="file_date")} SEMI JOIN last_mention USING (user_id, batch)
"""

DIM_USER_LEVEL_HISTORY_SQL = f"""
WITH instants AS (
    SELECT {USER_ID} AS user_id, ts, min(level) AS level
    FROM stg_log WHERE auth = 'Logged In' AND user_id IS NOT NULL AND ts IS NOT NULL AND level IS NOT NULL GROUP BY 1, 2
), changes AS (
    FROM instants QUALIFY level IS DISTINCT FROM lag(level) OVER (PARTITION BY user_id ORDER BY ts)
)
SELECT user_id, (row_number() OVER w)::INT AS version, level, ts AS valid_from, lead(ts) OVER w AS valid_to
FROM changes WINDOW w AS (PARTITION BY user_id ORDER BY ts)
"""

FACT_SONGPLAY_BUILD_SQL = f"""
SELECT DISTINCT {PLAY_COLUMNS} FROM {select_linked_plays("stg_log", _select_artists("stg_song"), _select_songs("stg_song"))}
"""

FACT_SONGPLAY_UPSERT_SQL = f"FROM {_upsert_fact(select_linked_plays('stg_log'))}"

FACT_MERGE_COUNTS_SQL = f"""
WITH batch AS (SELECT DISTINCT {PLAY_COLUMNS} FROM {select_linked_plays("stg_log")})
SELECT 'song_play_tbl' AS table_name, (SELECT count(*) FROM song_play_tbl) AS rows_before,
       (SELECT count(*) FROM song_play_tbl SEMI JOIN batch USING (unix_ts, session_id)) AS rows_deleted,
       (SELECT count(*) FROM batch) AS rows_inserted, (SELECT count(*) FROM ({FACT_SONGPLAY_UPSERT_SQL})) AS rows_after
"""

FACT_MERGE_CHANGES_SQL = f"""
WITH batch AS (SELECT DISTINCT {PLAY_COLUMNS} FROM {select_linked_plays("stg_log")}),
new AS (SELECT unix_ts, session_id, list(batch ORDER BY batch) AS content FROM batch GROUP BY ALL),
old AS (SELECT unix_ts, session_id, list(p ORDER BY p) AS content FROM song_play_tbl p GROUP BY ALL)
SELECT unix_ts, session_id,
       CASE WHEN old.content IS NULL THEN 'insert'
            WHEN old.content IS NOT DISTINCT FROM new.content THEN 'same' ELSE 'replace' END AS outcome,
       coalesce(len(old.content), 0) AS old_rows, len(new.content) AS new_rows
FROM new LEFT JOIN old USING (unix_ts, session_id)
WHERE unix_ts IS NOT NULL AND session_id IS NOT NULL
"""

FACT_RELINK_SQL = f"""
SELECT DISTINCT unix_ts, session_id, p.artist_id AS old_artist_id, p.song_id AS old_song_id,
       coalesce(p.artist_id, a.artist_id) AS artist_id, coalesce(p.song_id, s.song_id) AS song_id
FROM {select_linked_plays("stg_log")} p
LEFT JOIN {_build_artist_lookup(_upsert_artists("stg_song"))} a ON a.artist_name = p.artist
LEFT JOIN {_build_song_lookup(_upsert_songs("stg_song"))} s ON s.song_title = trim(p.song, ' ')
WHERE unix_ts IS NOT NULL AND session_id IS NOT NULL
  AND (p.artist_id IS NULL AND a.artist_id IS NOT NULL OR p.song_id IS NULL AND s.song_id IS NOT NULL)
"""

CLOSED_ACCOUNT_ERASURE_SQL = f"""
WITH closed AS (SELECT {USER_ID} AS user_id FROM stg_log WHERE page = 'CloseAccount')
FROM song_play_tbl ANTI JOIN closed USING (user_id)
UNION ALL
SELECT * REPLACE (NULL AS user_id, NULL AS user_location, NULL AS user_agent)
FROM (FROM song_play_tbl SEMI JOIN closed USING (user_id))
"""

DAILY_SONG_PLAYS_REFRESH_SQL = f"""
SELECT creation_timestamp::DATE AS play_date, song_id, count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM ({FACT_SONGPLAY_UPSERT_SQL}) WHERE creation_timestamp IS NOT NULL AND song_id IS NOT NULL GROUP BY ALL
"""

STAR_WIDE_EXPORT_SQL = """
SELECT unix_ts, session_id, p.user_id, p.level, gender, p.artist_id, artist_name, p.song_id, song_title, duration,
       day_name, hour_col, creation_timestamp::DATE AS play_date
FROM song_play_tbl p
LEFT JOIN user_tbl u ON u.user_id = p.user_id
LEFT JOIN artist_tbl a ON a.artist_id = p.artist_id
LEFT JOIN time_tbl t ON t.time_id = p.unix_ts
LEFT JOIN (FROM song_tbl QUALIFY 1 = row_number() OVER (PARTITION BY song_id ORDER BY duration DESC, song_title)) s
       ON s.song_id = p.song_id
"""

BACKFILL_LATE_CATALOG_SQL = f"""
WITH days AS (SELECT DISTINCT file_date AS day FROM stg_log),
delivered AS (FROM days JOIN stg_song ON delivery_date <= day),
artists AS (
    SELECT day AS batch, a.* FROM days CROSS JOIN artist_tbl a ANTI JOIN delivered USING (day, artist_id)
    UNION ALL FROM {_select_artists("delivered", per="day")}
), songs AS (
    SELECT day AS batch, s.* FROM days CROSS JOIN song_tbl s
    ANTI JOIN delivered USING (day, song_id, artist_id, duration)
    UNION ALL SELECT DISTINCT day, song_id, title, artist_id, year, duration FROM delivered
)
FROM {fact_after_daily_merges(select_linked_plays("stg_log", "artists", "songs", daily=True))}
"""

# Every run stages the same catalog, so all runs resolve artist and song ids the same way as the first.
_FEED_CTES = f"""
feed AS MATERIALIZED (FROM ({FEED_EVENTS}) WHERE file_date >= DATE '2018-11-03'),
first_day AS (FROM feed WHERE file_date = DATE '2018-11-03'),
second_day AS (FROM feed WHERE file_date = DATE '2018-11-04'),
catalog AS MATERIALIZED ({STAGE_SONG_PREFIX_SQL}),
artists AS {_upsert_artists("catalog")},
songs AS {_upsert_songs("catalog")}
"""

RUN_DAY_SQL = f"WITH {_FEED_CTES} FROM {_upsert_fact(select_linked_plays('first_day', 'artists', 'songs'))}"

BACKFILL_RESUME_SQL = f"WITH {_FEED_CTES} FROM {fact_after_daily_merges(select_linked_plays('feed', 'artists', 'songs'))}"

_FILE_DAYS = """(
    SELECT DISTINCT try_cast(file_path[18:27] AS DATE) AS run_date, file_path FROM log_lines
    WHERE file_path = strftime(run_date, 'log_data/%Y/%m/%Y-%m-%d-events.json') AND run_date >= DATE '2018-11-03')"""

BACKFILL_DAYS_SQL = f"""
WITH {_FEED_CTES},
runs AS (SELECT run_date, row_number() OVER (ORDER BY run_date) AS number FROM {_FILE_DAYS}),
plays AS (SELECT DISTINCT {PLAY_COLUMNS}, file_date FROM {select_linked_plays("feed", "artists", "songs")}),
play_lives AS (
    SELECT file_date AS since, (
        SELECT min(later.file_date) FROM plays later
        WHERE later.unix_ts = p.unix_ts AND later.session_id = p.session_id AND later.file_date > p.file_date) AS until
    FROM (FROM plays UNION ALL SELECT *, DATE '0001-01-01' FROM song_play_tbl) p
),
mentions AS (SELECT DISTINCT {USER_ID} AS user_id, file_date FROM feed),
user_lives AS (
    SELECT batch AS since,
           (SELECT min(file_date) FROM mentions m WHERE m.user_id = u.user_id AND file_date > batch) AS until
    FROM (FROM {_select_users("feed", per="file_date")} UNION ALL SELECT *, DATE '0001-01-01' FROM user_tbl) u
),
time_lives AS (
    SELECT min(file_date) AS since, NULL::DATE AS until
    FROM (SELECT ts, file_date FROM feed WHERE ts IS NOT NULL UNION ALL SELECT time_id, DATE '0001-01-01' FROM time_tbl)
    GROUP BY ts
),
lives AS (
    SELECT 'song_play_tbl' AS name, * FROM play_lives
    UNION ALL SELECT 'user_tbl', * FROM user_lives
    UNION ALL SELECT 'time_tbl', * FROM time_lives
)
SELECT run_date, table_name, count(*) FILTER (since = run_date) AS rows_inserted,
       count(*) FILTER (since <= run_date AND (until IS NULL OR until > run_date)) AS rows_after
FROM runs CROSS JOIN (VALUES ('song_play_tbl'), ('user_tbl'), ('time_tbl')) names (table_name)
LEFT JOIN lives ON name = table_name GROUP BY ALL
UNION ALL
SELECT run_date, 'artist_tbl', (SELECT count(DISTINCT artist_id) FROM catalog), (SELECT count(*) FROM artists) FROM runs
UNION ALL
SELECT run_date, 'song_tbl', delivered, (SELECT count(*) FROM songs) + (number - 1) * keyless
FROM runs, (SELECT count(*) AS delivered,
                   count(*) FILTER (song_id IS NULL OR artist_id IS NULL OR duration IS NULL) AS keyless
            FROM {_select_songs("catalog")})
"""

BACKFILL_HALT_ON_ERROR_SQL = f"""
WITH sizes AS (
    SELECT run_date, max(rows_after) FILTER (table_name = 'song_play_tbl') AS fact_rows,
           bool_and(rows_after > 0 OR table_name = 'user_tbl') AS passes
    FROM ({BACKFILL_DAYS_SQL}) GROUP BY 1
), files AS (
    SELECT run_date, count(line) FILTER (object IS NULL OR bad_key IS NOT NULL) AS bad_lines
    FROM {_FILE_DAYS} LEFT JOIN {_PARSED_LINES} USING (file_path) GROUP BY 1
), days AS (
    SELECT *, min(run_date) FILTER (bad_lines IS DISTINCT FROM 0 OR NOT passes) OVER () AS halt
    FROM (SELECT DATE '2018-11-03' + range::INT AS run_date FROM range(7))
    LEFT JOIN files USING (run_date) LEFT JOIN sizes USING (run_date)
)
SELECT run_date,
       CASE WHEN run_date > halt THEN 'waiting' WHEN run_date = halt THEN 'failed' ELSE 'loaded' END AS status,
       if(run_date > halt, NULL, days.bad_lines) AS bad_lines,
       coalesce(last(if(status != 'waiting' AND days.bad_lines = 0, days.fact_rows, NULL) IGNORE NULLS)
                OVER (ORDER BY run_date), (SELECT count(*) FROM song_play_tbl)) AS fact_rows
FROM days
"""


def _build_table_diff(table_name: str, before: str, after: str) -> str:
    return f"""
        SELECT '{table_name}' AS table_name,
               (SELECT count(*) FROM {before}) AS rows_before, (SELECT count(*) FROM {after}) AS rows_after,
               (SELECT count(*) FROM (FROM {after} EXCEPT ALL FROM {before})) AS rows_added,
               (SELECT count(*) FROM (FROM {before} EXCEPT ALL FROM {after})) AS rows_removed"""


RERUN_PAST_DAY_SQL = f"""
WITH {_FEED_CTES},
plays_1 AS {_upsert_fact(select_linked_plays("first_day", "artists", "songs"))},
plays_2 AS {_upsert_fact(select_linked_plays("second_day", "artists", "songs"), "plays_1")},
plays_3 AS {_upsert_fact(select_linked_plays("first_day", "artists", "songs"), "plays_2")},
users_1 AS {_upsert_users("first_day")},
users_2 AS {_upsert_users("second_day", "users_1")},
users_3 AS {_upsert_users("first_day", "users_2")},
songs_2 AS {_upsert_songs("catalog", "songs")},
songs_3 AS {_upsert_songs("catalog", "songs_2")},
times AS (
    SELECT time_id FROM time_tbl UNION SELECT ts FROM (FROM first_day UNION ALL FROM second_day) WHERE ts IS NOT NULL
)
{_build_table_diff("song_play_tbl", "plays_2", "plays_3")}
UNION ALL {_build_table_diff("user_tbl", "users_2", "users_3")}
UNION ALL {_build_table_diff("song_tbl", "songs_2", "songs_3")}
UNION ALL {_build_table_diff("artist_tbl", "artists", "artists")}
UNION ALL {_build_table_diff("time_tbl", "times", "times")}
"""


def _build_scheduled_run_ctes(day: int) -> str:
    """Build CTEs for the table state after the given day in November, based on the previous day's state."""
    catalog = f"catalog_{day}"
    events = f"(FROM feed WHERE file_date = DATE '2018-11-0{day}')"
    plays = select_linked_plays(events, f"artists_{day}", f"songs_{day}")
    return f"""
        {catalog} AS (FROM landed WHERE lands_on IS NULL OR lands_on <= DATE '2018-11-0{day}'),
        artists_{day} AS MATERIALIZED {_upsert_artists(catalog)},
        songs_{day} AS MATERIALIZED {_upsert_songs(catalog, f"songs_{day - 1}")},
        plays_{day} AS MATERIALIZED {_upsert_fact(plays, f"plays_{day - 1}")},
        after_{day} AS (
            SELECT {day} AS day, (SELECT count(*) FROM {catalog}) AS songs_staged, count(*) AS fact_rows,
                   count(song_id) AS linked_rows, {day} IN (SELECT run_date - DATE '2018-10-31' FROM files) AS is_there,
                   fact_rows > 0 AND EXISTS (FROM artists_{day}) AND EXISTS (FROM songs_{day})
                       AND (EXISTS (FROM time_tbl) OR EXISTS (FROM {events} WHERE ts IS NOT NULL)) AS passes
            FROM plays_{day})"""


# `reached` is the latest date that the requests so far can load; `halt` is the first date that fails.
SCHEDULED_RUNS_SQL = f"""
WITH {_FEED_CTES}, files AS {_FILE_DAYS},
landed AS MATERIALIZED (
    FROM catalog LEFT JOIN (SELECT song_id, min(delivery_date) AS lands_on FROM stg_song GROUP BY 1) USING (song_id)),
songs_2 AS (FROM song_tbl), plays_2 AS (FROM song_play_tbl), {", ".join(map(_build_scheduled_run_ctes, range(3, 10)))},
states AS (
    {" UNION ALL ".join(f"FROM after_{day}" for day in range(3, 10))}
    UNION ALL SELECT 2, NULL, count(*), count(song_id), true, true FROM song_play_tbl),
answers AS (
    SELECT *, CASE WHEN asked > least(reached, halt) THEN 'waiting' WHEN asked = halt THEN 'failed'
                   WHEN asked < reached THEN 'skipped' ELSE 'loaded' END AS status
    FROM (VALUES (1, 3, 3), (2, 5, 3), (3, 4, 4), (4, 5, 5), (5, 4, 5), (6, 6, 6), (7, 7, 7), (8, 8, 8), (9, 9, 9))
         requests (request, asked, reached),
         (SELECT coalesce(min(day), 99) AS halt FROM states WHERE NOT (is_there AND passes)))
SELECT request, DATE '2018-10-31' + asked AS run_date, status,
       if(status = 'loaded', songs_staged, NULL) AS songs_staged, fact_rows, linked_rows
FROM answers ASOF JOIN (FROM states WHERE is_there) ON least(reached, halt) >= day
"""

SQL_STATEMENT_LOAD_SQL = f"""
WITH stored AS (
    SELECT user_id, user_agent, count(*) AS plays, max(unix_ts) AS last_ts, 'warehouse' AS source
    FROM song_play_tbl WHERE user_id IS NOT NULL GROUP BY 1, 2
), staged AS (
    SELECT user_id, user_agent, count(*), max(unix_ts), 'staging'
    FROM {select_linked_plays("stg_log")} WHERE user_id IS NOT NULL GROUP BY 1, 2
)
FROM stored ANTI JOIN staged USING (user_id, user_agent) UNION ALL FROM staged
"""

FACT_FEEDBACK_BUILD_SQL = f"""
WITH actions AS (
    SELECT sessionid AS session_id, ts AS unix_ts, page AS action, min({USER_ID}) AS user_id FROM stg_log
    WHERE page IN ('Like', 'Dislike', 'AddToList') AND sessionid IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
)
SELECT a.*, p.unix_ts AS play_ts, artist_id, song_id
FROM actions a LEFT JOIN {select_linked_plays("stg_log")} p ON p.session_id = a.session_id AND p.unix_ts <= a.unix_ts
QUALIFY 1 = row_number() OVER (PARTITION BY a.session_id, a.unix_ts, action ORDER BY p.unix_ts DESC, song, artist)
"""

PAID_USERS_DAILY_SQL = f"""
WITH stated AS (
    SELECT {USER_ID} AS user_id, {epoch_ms_to_timestamp("ts")}::DATE AS day, ts, level FROM stg_log
    WHERE auth = 'Logged In' AND user_id IS NOT NULL AND level IS NOT NULL AND day BETWEEN '2018-11-03' AND '2018-11-30'
), days AS (SELECT DATE '2018-11-02' + range::INT AS snapshot_date FROM range(29)),
levels AS (
    SELECT snapshot_date, user_id, level
    FROM days JOIN (FROM stated UNION ALL SELECT user_id, DATE '2018-11-02', NULL, level FROM user_tbl)
      ON day <= snapshot_date
    QUALIFY 1 = row_number() OVER (PARTITION BY snapshot_date, user_id ORDER BY ts DESC NULLS LAST, level)
), paid AS (FROM levels WHERE level = 'paid'),
compared AS (
    SELECT snapshot_date, today.level AS is_paid, before.level AS was_paid FROM paid today
    FULL JOIN (SELECT * REPLACE (snapshot_date + 1 AS snapshot_date) FROM paid) before USING (snapshot_date, user_id)
)
SELECT snapshot_date, count(is_paid) AS paid_users, count(is_paid) FILTER (was_paid IS NULL) AS gained,
       count(was_paid) FILTER (is_paid IS NULL) AS lost
FROM days LEFT JOIN compared USING (snapshot_date) WHERE snapshot_date >= '2018-11-03' GROUP BY 1
"""
