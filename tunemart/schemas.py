"""Schema definitions for the feeds, staging tables and star schema. Column order is significant."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
TEXT = StringType()
TIMESTAMP = TimestampNTZType()


def record(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a schema with the given columns appended."""
    return StructType(schema.fields + record(**columns).fields)


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema with only the named fields, in the given order."""
    return StructType([schema[name] for name in names])


def drop_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema without the named fields."""
    return StructType([field for field in schema if field.name not in names])


EVENT_SCHEMA = record(
    ts=BIGINT,
    sessionid=BIGINT,
    page=TEXT,
    artist=TEXT,
    song=TEXT,
    userid=TEXT,
    level=TEXT,
    location=TEXT,
    useragent=TEXT,
    auth=TEXT,
    firstname=TEXT,
    lastname=TEXT,
    gender=TEXT,
)
CATALOG_RECORD_SCHEMA = record(
    song_id=TEXT,
    title=TEXT,
    artist_id=TEXT,
    year=INT,
    duration=DOUBLE,
    artist_name=TEXT,
    artist_location=TEXT,
    artist_latitude=TEXT,
    artist_longitude=TEXT,
)
STAGED_EVENT_SCHEMA = extend_schema(EVENT_SCHEMA, file_date=DATE)
DELIVERED_CATALOG_RECORD_SCHEMA = extend_schema(
    CATALOG_RECORD_SCHEMA, delivery_date=DATE
)
REJECTED_RECORD_SCHEMA = record(
    feed=TEXT, file_path=TEXT, line_id=BIGINT, reason=TEXT, bad_key=TEXT, raw=TEXT
)

PLAY_SCHEMA = record(
    unix_ts=BIGINT,
    session_id=BIGINT,
    artist_id=TEXT,
    song_id=TEXT,
    user_id=BIGINT,
    level=TEXT,
    user_location=TEXT,
    user_agent=TEXT,
    user_logged=TEXT,
    creation_timestamp=TIMESTAMP,
)
USER_SCHEMA = record(
    user_id=BIGINT, first_name=TEXT, last_name=TEXT, gender=TEXT, level=TEXT
)
SONG_SCHEMA = record(
    song_id=TEXT, song_title=TEXT, artist_id=TEXT, song_year=INT, duration=DOUBLE
)
ARTIST_SCHEMA = record(
    artist_id=TEXT,
    artist_name=TEXT,
    artist_location=TEXT,
    artist_latitude=DOUBLE,
    artist_longitude=DOUBLE,
)
TIME_SCHEMA = record(
    time_id=BIGINT,
    ts_formatted=TIMESTAMP,
    year_col=INT,
    month_col=INT,
    day_col=INT,
    hour_col=INT,
    day_name=TEXT,
)

QUALITY_RULE_SCHEMA = record(
    rule_id=BIGINT,
    schema_name=TEXT,
    table_name=TEXT,
    quality_rule=TEXT,
    min_count=BIGINT,
)

TABLE_SCHEMAS = {
    "log_lines": record(line_id=BIGINT, file_path=TEXT, line=TEXT),
    "song_files": record(file_path=TEXT, body=TEXT),
    "stg_log": STAGED_EVENT_SCHEMA,
    "stg_song": DELIVERED_CATALOG_RECORD_SCHEMA,
    "song_play_tbl": PLAY_SCHEMA,
    "user_tbl": USER_SCHEMA,
    "song_tbl": SONG_SCHEMA,
    "artist_tbl": ARTIST_SCHEMA,
    "time_tbl": TIME_SCHEMA,
    "quality_rules": QUALITY_RULE_SCHEMA,
    "sql_rules": extend_schema(QUALITY_RULE_SCHEMA, quality_check_query=TEXT),
}
