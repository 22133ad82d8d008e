"""Build the four dimensions from a staged batch and merge them into the warehouse."""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemart import schemas
from tunemart.functions.epoch import event_time
from tunemart.functions.events import (
    UNKNOWN_COORDINATE,
    UNKNOWN_LOCATION,
    is_logged_in,
    user_id,
)
from tunemart.functions.text import fill_blank, to_finite_number
from tunemart.operators.ranking import first_per_key
from tunemart.operators.spans import TimeRanges
from tunemart.session import run_concurrently
from tunemart.storage.table import Commit, LoadId, Table
from tunemart.storage.warehouse import Warehouse

DIMENSIONS = ("song_tbl", "user_tbl", "time_tbl", "artist_tbl")
SONG_KEY = ("song_id", "artist_id", "duration")
USER_ATTRIBUTES = ("first_name", "last_name", "gender", "level")
# The values of `day_name`, in Spark's `dayofweek` order.
DAY_NAMES = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)


def cleanse_artists(catalog: DataFrame) -> DataFrame:
    """Drop catalog records without an artist id and fill blank locations and coordinates with placeholders."""
    return catalog.filter("artist_id IS NOT NULL").withColumns(
        {
            "artist_location": fill_blank(F.col("artist_location"), UNKNOWN_LOCATION),
            "artist_latitude": fill_blank(F.col("artist_latitude"), UNKNOWN_COORDINATE),
            "artist_longitude": fill_blank(
                F.col("artist_longitude"), UNKNOWN_COORDINATE
            ),
        }
    )


def ranked_artist_record() -> Column:
    """Return a cleansed artist record as a struct that sorts the preferred record first.

    The shortest name is preferred because longer ones include featured artists. The other fields are tie-breakers.
    """
    return F.expr(
        """struct(artist_name IS NULL AS nameless, length(artist_name) AS name_length,
                  artist_name, artist_location, artist_latitude, artist_longitude)"""
    )


def artist_columns(struct_col: str) -> list[Column]:
    """Extract the dimension attributes from a `ranked_artist_record` struct; invalid coordinates become null."""
    return [
        F.col(f"{struct_col}.artist_name"),
        F.col(f"{struct_col}.artist_location"),
        to_finite_number(F.trim(f"{struct_col}.artist_latitude")).alias(
            "artist_latitude"
        ),
        to_finite_number(F.trim(f"{struct_col}.artist_longitude")).alias(
            "artist_longitude"
        ),
    ]


def build_artist_dimension(catalog: DataFrame) -> DataFrame:
    """Return one row per artist id, taking all attributes from the artist's top-ranked record."""
    best_records = (
        cleanse_artists(catalog)
        .groupBy("artist_id")
        .agg(F.min(ranked_artist_record()).alias("best"))
    )
    return best_records.select("artist_id", *artist_columns("best"))


def select_song_columns(catalog: DataFrame, *extra_cols: str) -> DataFrame:
    """Project catalog records onto the song dimension's columns, plus any `extra_cols`."""
    return catalog.selectExpr(
        "song_id",
        "title AS song_title",
        "artist_id",
        "year AS song_year",
        "duration",
        *extra_cols,
    )


def build_song_dimension(catalog: DataFrame) -> DataFrame:
    """Return the distinct songs in the catalog. A song id may appear with several titles, years or durations."""
    return select_song_columns(catalog).distinct()


def extract_user_records(events: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the events that have a user id, with columns renamed to match the user dimension."""
    renamed = events.withColumnsRenamed(
        {"firstname": "first_name", "lastname": "last_name"}
    )
    return renamed.select(
        user_id(), *USER_ATTRIBUTES, "ts", "sessionid", *extra_cols
    ).filter("user_id IS NOT NULL")


def latest_record_first() -> list[Column]:
    """Return the sort order for a user's records: latest first, treating a null timestamp as the most recent."""
    tie_breakers = ("level", "sessionid", "first_name", "last_name", "gender")
    return [
        F.desc_nulls_first("ts"),
        *(F.asc_nulls_last(name) for name in tie_breakers),
    ]


def build_user_dimension(events: DataFrame) -> DataFrame:
    """Return one row per logged-in user, taken from their latest logged-in event."""
    latest_records = first_per_key(
        extract_user_records(events.filter(is_logged_in())),
        ["user_id"],
        latest_record_first(),
    )
    return latest_records.select(*schemas.USER_SCHEMA.names)


def preview_user_merge(users: DataFrame, events: DataFrame) -> DataFrame:
    """Dry-run the merge, returning the outcome and the old and new level for each user in the batch.

    Note the `drop` outcome: an existing user who appears in the batch with no logged-in event is deleted.
    """
    attributes = F.struct(*USER_ATTRIBUTES)
    outcome_expr = """
        CASE WHEN new IS NULL THEN if(old IS NULL, 'ignore', 'drop')
             WHEN old IS NULL THEN 'insert' WHEN old = new THEN 'same' ELSE 'change' END"""
    return (
        events.select(user_id())
        .dropna()
        .distinct()
        .join(users.select("user_id", attributes.alias("old")), "user_id", "left")
        .join(
            build_user_dimension(events).select("user_id", attributes.alias("new")),
            "user_id",
            "left",
        )
        .selectExpr(
            "user_id",
            f"{outcome_expr} AS outcome",
            "old.level AS old_level",
            "new.level AS new_level",
        )
    )


def build_time_dimension(
    events: DataFrame, known: DataFrame | None = None
) -> DataFrame:
    """Return one row of calendar fields for each distinct event timestamp not already in `known`."""
    timestamps = (
        events.selectExpr("ts AS time_id").filter("time_id IS NOT NULL").distinct()
    )
    if known is not None:
        timestamps = timestamps.join(known.select("time_id"), "time_id", "left_anti")
    return timestamps.withColumn("ts_formatted", event_time("time_id")).withColumns(
        {
            "year_col": F.year("ts_formatted"),
            "month_col": F.month("ts_formatted"),
            "day_col": F.dayofmonth("ts_formatted"),
            "hour_col": F.hour("ts_formatted"),
            "day_name": F.elt(F.dayofweek("ts_formatted"), *map(F.lit, DAY_NAMES)),
        }
    )


def load_artists(
    table: Table,
    catalog: DataFrame,
    *,
    truncate: bool = False,
    load: LoadId | None = None,
) -> Commit:
    """Upsert the catalog's artists, or overwrite the whole table if `truncate` is set."""
    artists = build_artist_dimension(catalog)
    if truncate:
        return table.replace(artists, load)
    return table.merge(artists, ["artist_id"], load=load)


def load_songs(
    table: Table,
    catalog: DataFrame,
    *,
    truncate: bool = False,
    load: LoadId | None = None,
) -> Commit:
    """Upsert the catalog's songs. The merge key includes the duration, so a new duration inserts a row."""
    songs = build_song_dimension(catalog)
    if truncate:
        return table.replace(songs, load)
    return table.merge(songs, SONG_KEY, load=load)


def load_users(
    table: Table,
    events: DataFrame,
    *,
    truncate: bool = False,
    load: LoadId | None = None,
) -> Commit:
    """Delete every user who appears in the events, and insert those with a logged-in event."""
    users = build_user_dimension(events)
    if truncate:
        return table.replace(users, load)
    return table.merge(users, ["user_id"], retired=events.select(user_id()), load=load)


def load_times(
    table: Table,
    events: DataFrame,
    *,
    truncate: bool = False,
    load: LoadId | None = None,
) -> Commit:
    """Append the timestamps missing from the table, scanning only the time ranges covered by the events."""
    if truncate:
        return table.replace(build_time_dimension(events), load)
    time_ranges = TimeRanges.of(events, "ts")
    return table.append(
        build_time_dimension(
            events,
            known=table.read_located(time_ranges.days).filter(
                time_ranges.hold("time_id")
            ),
        ),
        load,
    )


def prepare_dimension_loads(
    warehouse: Warehouse,
    events: DataFrame,
    catalog: DataFrame,
    truncate: Collection[str] = (),
    load: LoadId | None = None,
) -> dict[str, Callable[[], Commit]]:
    """Return a batch's four dimension loads as independent callables, keyed by table name."""
    if unknown_tables := set(truncate) - set(DIMENSIONS):
        raise ValueError(
            f"only dimensions can be truncated, not {sorted(unknown_tables)}"
        )
    load_specs = (
        (load_songs, warehouse.songs, catalog),
        (load_users, warehouse.users, events),
        (load_times, warehouse.times, events),
        (load_artists, warehouse.artists, catalog),
    )
    return {
        table.name: partial(
            loader, table, batch, truncate=table.name in truncate, load=load
        )
        for loader, table, batch in load_specs
    }


def load_dimensions(
    warehouse: Warehouse,
    events: DataFrame,
    catalog: DataFrame,
    truncate: Collection[str] = (),
) -> dict[str, Commit]:
    """Load all four dimensions concurrently, overwriting those listed in `truncate`. Fails if any load fails."""
    return run_concurrently(
        warehouse.spark, prepare_dimension_loads(warehouse, events, catalog, truncate)
    )
