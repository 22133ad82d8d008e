"""What each quality report returns, stated in DuckDB's SQL over views of the tables. The tests compare the two."""

from tunemart import schemas
from tunemart.plans.duckdb_sql import (
    OBJECT_LINES,
    PLAY_COLUMNS,
    select_linked_plays,
    epoch_ms_to_timestamp,
)

_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS name, count(*) AS result FROM {name}"
    for name in (
        "stg_log",
        "stg_song",
        "song_play_tbl",
        "user_tbl",
        "song_tbl",
        "artist_tbl",
        "time_tbl",
    )
)

DQ_COUNT_RECORDS_SQL = f"""
SELECT name AS table_name, 'COUNT_OF_RECORDS' AS quality_rule, 0::BIGINT AS min_count, result, result > 0 AS passed
FROM ({_COUNTS}) WHERE name IN ('song_tbl', 'artist_tbl', 'time_tbl', 'song_play_tbl')
"""

DQ_RULE_TABLE_SQL = f"""
SELECT rule_id, table_name, min_count, result,
       CASE WHEN quality_rule IS DISTINCT FROM 'COUNT_OF_RECORDS' THEN 'skipped' WHEN result IS NULL THEN 'error'
            WHEN result > min_count THEN 'passed' ELSE 'failed' END AS status
FROM quality_rules LEFT JOIN ({_COUNTS})
  ON name = lower(table_name) AND strlen(name) = strlen(table_name)
 AND quality_rule = 'COUNT_OF_RECORDS' AND min_count IS NOT NULL
"""

DQ_ORPHAN_KEYS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{link}' AS link, count(*) AS checked_rows, count(*) - count(key) AS null_rows,
           count(key) FILTER (NOT known) AS orphan_rows, count(DISTINCT key) FILTER (NOT known) AS orphan_keys
    FROM (SELECT r.{column} AS key, EXISTS (FROM {target} t WHERE t.{target_column} = r.{column}) AS known
          FROM {table} r)
    """
    for link, table, column, target, target_column in (
        ("play_user", "song_play_tbl", "user_id", "user_tbl", "user_id"),
        ("play_song", "song_play_tbl", "song_id", "song_tbl", "song_id"),
        ("play_artist", "song_play_tbl", "artist_id", "artist_tbl", "artist_id"),
        ("play_time", "song_play_tbl", "unix_ts", "time_tbl", "time_id"),
        ("song_artist", "song_tbl", "artist_id", "artist_tbl", "artist_id"),
    )
)

DQ_DUPLICATE_KEYS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, ((SELECT count(*) FROM {table}) - coalesce(sum(n), 0))::BIGINT AS null_key_rows,
           count(*) AS distinct_keys, count(*) FILTER (n > 1) AS repeated_keys,
           count(*) FILTER (variants > 1) AS conflicting_keys, coalesce(max(n), 0) AS max_rows
    FROM (SELECT count(*) AS n, count(DISTINCT r) AS variants FROM (SELECT {columns} FROM {table}) r
          WHERE {" AND ".join(f"{name} IS NOT NULL" for name in key)} GROUP BY {", ".join(key)})
    """
    for table, key, columns in (
        ("stg_log", ("ts", "sessionid"), "* EXCLUDE (file_date)"),
        ("stg_song", ("song_id",), "* EXCLUDE (delivery_date)"),
        ("song_play_tbl", ("unix_ts", "session_id"), "*"),
        ("song_tbl", ("song_id",), "*"),
    )
)

DQ_STAGING_PROFILE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column.name}' AS column_name, count(*) - count(v) AS null_rows,
           count(*) FILTER (trim(v, ' ') = '') AS blank_rows,
           count(*) FILTER (trim(v, ' ') != '' AND (v LIKE ' %' OR v LIKE '% ')) AS padded_rows,
           count(DISTINCT v) AS distinct_values, max(length(v))::INT AS max_length
    FROM (SELECT {column.name} AS v FROM {table})
    """
    for table in ("stg_log", "stg_song")
    for column in schemas.TABLE_SCHEMAS[table]
    if column.dataType == schemas.TEXT
)

DQ_DAILY_VOLUME_SQL = """
WITH days AS (
    SELECT unnest(generate_series(min(file_date), max(file_date), INTERVAL 1 DAY))::DATE AS file_date FROM stg_log
), counts AS (
    SELECT file_date, (SELECT count(*) FROM stg_log e WHERE e.file_date = days.file_date) AS row_count FROM days
)
SELECT *, if(count(*) OVER w = 7, median(row_count) OVER w, NULL)::BIGINT AS usual_count,
       CASE WHEN row_count = 0 THEN 'missing' WHEN 2 * row_count < usual_count THEN 'low'
            WHEN row_count > 2 * usual_count THEN 'high' ELSE 'ok' END AS status
FROM counts WINDOW w AS (ORDER BY file_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
"""

LATE_ARRIVAL_REPORT_SQL = f"""
SELECT file_date, (file_date - {epoch_ms_to_timestamp("ts")}::DATE)::INT AS days_late, count(*) AS row_count,
       count(*) FILTER (resent) AS resent_rows
FROM (SELECT *, EXISTS (
          FROM stg_log o WHERE o.ts = e.ts AND o.sessionid = e.sessionid AND o.file_date < e.file_date) AS resent
      FROM stg_log e)
WHERE days_late IS NOT NULL GROUP BY ALL
"""

LOAD_RECONCILIATION_SQL = f"""
WITH inserted AS (SELECT DISTINCT {PLAY_COLUMNS}, file_date FROM {select_linked_plays("stg_log")}),
fates AS (
    SELECT file_date, count(*) AS inserted_rows, count(*) FILTER (NOT EXISTS (
        FROM stg_log WHERE page = 'NextSong' AND ts = unix_ts AND sessionid = session_id AND file_date > i.file_date
    )) AS kept_rows
    FROM inserted i GROUP BY 1
), files AS (
    SELECT file_date, count(*) AS staged_rows, count(*) FILTER (page = 'NextSong') AS plays FROM stg_log GROUP BY 1
)
SELECT file_date, staged_rows, staged_rows - plays AS other_pages, coalesce(plays - inserted_rows, 0) AS repeats,
       coalesce(inserted_rows - kept_rows, 0) AS replaced, coalesce(kept_rows, 0) AS kept
FROM files LEFT JOIN fates USING (file_date)
"""

FEED_KEY_DRIFT_SQL = f"""
WITH objects AS (SELECT *, count(*) OVER (PARTITION BY file_path) AS total FROM {OBJECT_LINES})
SELECT file_path, e.key AS json_key,
       CASE WHEN e.type = 'VARCHAR' THEN 'string' WHEN e.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(e.type) END AS json_type,
       count(*) AS lines, count(*) / any_value(total) AS share
FROM objects, json_each(object) e GROUP BY 1, 2, 3
"""

FACT_MATCH_RATES_SQL = f"""
SELECT file_date, count(*) AS plays, count(artist_id) AS with_artist, count(song_id) AS with_song,
       count(artist_id || song_id) AS with_both, count(artist_id || song_id) FILTER (NOT credited) AS crossed,
       with_both / plays AS match_rate
FROM (SELECT *, EXISTS (FROM song_tbl s WHERE s.song_id = p.song_id AND s.artist_id = p.artist_id) AS credited
      FROM {select_linked_plays("stg_log")} p)
GROUP BY file_date
"""

CROSSED_LINK_FIXES_SQL = f"""
WITH crossed AS (
    SELECT artist, trim(song, ' ') AS title, count(*) AS plays, artist_id, song_id
    FROM {select_linked_plays("stg_log")} ANTI JOIN song_tbl USING (song_id, artist_id) WHERE song_id IS NOT NULL GROUP BY ALL
)
SELECT c.*, first(s.song_id ORDER BY song_year DESC NULLS FIRST, s.song_id) AS own_song_id
FROM crossed c JOIN song_tbl s ON s.song_title = c.title AND s.artist_id = c.artist_id AND s.song_id IS NOT NULL
GROUP BY ALL
"""

UNMATCHED_SONGS_SQL = """
SELECT title, count(DISTINCT (ts, sessionid)) AS plays, count(DISTINCT artist) AS artists,
       min(file_date) AS first_file_date, max(file_date) AS last_file_date
FROM (SELECT *, trim(song, ' ') AS title FROM stg_log WHERE page = 'NextSong')
ANTI JOIN (SELECT title FROM stg_song UNION SELECT song_title FROM song_tbl) USING (title)
WHERE title != '' GROUP BY title
"""

# DuckDB's levenshtein counts bytes, so the edits are tried position by position.
ARTIST_NAME_SUGGESTIONS_SQL = """
WITH missed AS (
    SELECT artist, count(*) AS row_count, trim(lower(nfc_normalize(artist)), ' ') AS a
    FROM stg_log ANTI JOIN artist_tbl ON artist = artist_name WHERE page = 'NextSong' AND artist IS NOT NULL GROUP BY 1
), near AS (
    SELECT artist, artist_id, (a != b)::INT AS edits
    FROM missed, (SELECT artist_id, trim(lower(nfc_normalize(artist_name)), ' ') AS b FROM artist_tbl)
    WHERE abs(length(a) - length(b)) <= 1 AND (a[1] = b[1] OR a[-1] = b[-1] OR length(a) + length(b) <= 2)
      AND list_bool_or([
          left(a, i) = left(b, i) AND (a[i + 2:] IN (b[i + 1:], b[i + 2:]) OR a[i + 1:] = b[i + 2:])
          FOR i IN range(length(a) + 1)])
)
SELECT artist, row_count, artist_id, edits FROM missed LEFT JOIN near USING (artist)
QUALIFY 1 = row_number() OVER (PARTITION BY artist ORDER BY edits, artist_id)
"""
