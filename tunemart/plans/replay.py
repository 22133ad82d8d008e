"""Backfill multiple staged days in a single pass, with the same result as sequential daily loads.

Looping over the days would rewrite the tables once per day. Treating the day as a column means
each table is written only once.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunemart import schemas
from tunemart.functions.events import is_logged_in
from tunemart.operators.joins import lookup_join, lookup_distinct_keys
from tunemart.operators.ranking import first_per_key
from tunemart.plans import dimensions, fact
from tunemart.plans.history import build_artist_history
from tunemart.session import materialize, run_concurrently
from tunemart.storage.table import Commit, Table, collect_distinct_days
from tunemart.storage.warehouse import Warehouse


def get_latest_user_records(events: DataFrame) -> DataFrame:
    """Return each user's latest record from the last file containing that user, preferring logged-in records.

    `loaded_on` is that file's date. `logged_in` is false if the file has no logged-in event for the user.
    """
    flagged = events.withColumns(
        {"loaded_on": F.col("file_date"), "logged_in": is_logged_in().eqNullSafe(True)}
    )
    order = [
        F.desc("loaded_on"),
        F.desc("logged_in"),
        *dimensions.latest_record_first(),
    ]
    latest_records = first_per_key(
        dimensions.extract_user_records(flagged, "loaded_on", "logged_in"),
        ["user_id"],
        order,
    )
    return latest_records.select(*schemas.USER_SCHEMA.names, "loaded_on", "logged_in")


def replay_users(table: Table, latest_records: DataFrame) -> Commit:
    """Merge the output of `get_latest_user_records` into the user dimension."""
    return table.merge(
        latest_records.filter("logged_in").select(*schemas.USER_SCHEMA.names),
        ["user_id"],
        retired=latest_records,
    )


def replay_with_growing_catalog(
    warehouse: Warehouse, events: DataFrame, catalog: DataFrame
) -> dict[str, Commit]:
    """Load all staged days, resolving each play's artist and song against the catalog as of its file date."""
    run_days = collect_distinct_days(events, F.col("file_date"))
    if not run_days:
        return {}
    catalog = catalog.filter(F.col("delivery_date") <= run_days[-1])
    initial_resolver = fact.DimensionKeyResolver.of(warehouse)
    loads = {
        "song_play_tbl": partial(
            _load_plays_as_of, warehouse.plays, events, initial_resolver, catalog
        ),
        "song_tbl": partial(
            warehouse.songs.merge,
            _songs_after_daily_loads(catalog, run_days),
            dimensions.SONG_KEY,
        ),
        "artist_tbl": partial(dimensions.load_artists, warehouse.artists, catalog),
    }
    return run_concurrently(warehouse.spark, loads)


def _load_plays_as_of(
    table: Table,
    events: DataFrame,
    before: fact.DimensionKeyResolver,
    catalog: DataFrame,
) -> Commit:
    artists = _build_dimension_versions(
        before.artists, build_artist_history(catalog), catalog, ["artist_id"]
    )
    songs = _build_dimension_versions(
        before.songs, _songs_with_first_delivery(catalog), catalog, dimensions.SONG_KEY
    )
    candidates = run_concurrently(
        table.spark,
        {
            "artist": partial(
                _candidates_by_name,
                artists,
                "artist_name",
                "artist_id",
                fact.artist_priority_order(),
            ),
            "title": partial(
                _candidates_by_name,
                songs,
                "song_title",
                "song_id",
                fact.song_priority_order(),
            ),
        },
    )

    def with_candidates(df: DataFrame) -> DataFrame:
        for join_key in fact.PLAYED_NAMES:
            df = lookup_join(
                df,
                candidates[join_key].toDF(join_key, f"{join_key}_candidates"),
                join_key,
            )
        return df

    plays = fact.extract_staged_plays(events, "file_date")
    ids = {
        "artist_id": _get_effective_id("artist_candidates"),
        "song_id": _get_effective_id("title_candidates"),
    }
    return fact.merge_plays(
        table,
        plays,
        lookup_distinct_keys(plays, fact.PLAYED_NAMES, with_candidates).withColumns(
            ids
        ),
    )


def _build_dimension_versions(
    dimension: DataFrame,
    new_versions: DataFrame,
    catalog: DataFrame,
    key: Sequence[str],
) -> DataFrame:
    """Return all row versions of a dimension, each valid over [`valid_from`, `valid_to`); null means unbounded.

    A pre-existing row is valid until the first catalog delivery of its key.
    """
    first_deliveries = catalog.groupBy(*key).agg(
        F.min("delivery_date").alias("valid_to")
    )
    return new_versions.unionByName(
        lookup_join(dimension, first_deliveries, key), allowMissingColumns=True
    )


def _songs_with_first_delivery(catalog: DataFrame) -> DataFrame:
    """Return distinct songs with their first delivery date as `valid_from`.

    Each daily run loads the cumulative catalog, so delivered songs never expire.
    """
    songs = dimensions.select_song_columns(catalog, "delivery_date")
    return songs.groupBy(*schemas.SONG_SCHEMA.names).agg(
        F.min("delivery_date").alias("valid_from")
    )


def _songs_after_daily_loads(catalog: DataFrame, run_days: Sequence[date]) -> DataFrame:
    """Return the delivered songs as sequential daily loads would have stored them.

    A song with a null key column never matches in a merge, so each run inserts another copy.
    """
    run_count = F.size(
        F.filter(F.lit(list(run_days)), lambda day: day >= F.col("valid_from"))
    )
    copy_count = F.when(
        F.expr(" AND ".join(f"{name} IS NOT NULL" for name in dimensions.SONG_KEY)), 1
    ).otherwise(run_count)
    exploded = _songs_with_first_delivery(catalog).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), copy_count))
    )
    return exploded.select(*schemas.SONG_SCHEMA.names)


def _candidates_by_name(
    versions: DataFrame, name: str, id_column: str, order: list[Column]
) -> DataFrame:
    """Return one row per name with an array of candidate IDs and their validity periods, in priority order.

    Candidates are deduplicated by name and period, so the array size is bounded by the number of
    distinct periods, however many rows share the name. Plays can then use an equi-join with no fan-out.
    """
    deduplicated = first_per_key(
        versions.dropna(subset=name), [name, "valid_from", "valid_to"], order
    )
    ranked = deduplicated.withColumn(
        "rank", F.row_number().over(Window.partitionBy(name).orderBy(*order))
    )
    candidate = F.struct("rank", "valid_from", "valid_to", F.col(id_column).alias("id"))
    return materialize(
        ranked.groupBy(name).agg(
            F.sort_array(F.collect_list(candidate)).alias("candidates")
        )
    )


def _get_effective_id(candidates_column: str) -> Column:
    """Return the ID of the highest-priority candidate that is valid on the play's `file_date`."""
    is_effective = "(c.valid_from IS NULL OR c.valid_from <= file_date) AND (c.valid_to IS NULL OR file_date < c.valid_to)"
    return F.expr(f"get(filter({candidates_column}, c -> {is_effective}), 0).id")
