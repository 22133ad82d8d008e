"""Build SCD Type 2 history for users and artists, whose dimensions keep only the current record."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunemart import schemas
from tunemart.functions.events import is_logged_in, user_id
from tunemart.operators.timeline import Timeline
from tunemart.plans import dimensions
from tunemart.schemas import BIGINT, DATE, INT, TEXT, record
from tunemart.session import materialize

LEVEL_HISTORY_SCHEMA = record(
    user_id=BIGINT, version=INT, level=TEXT, valid_from=BIGINT, valid_to=BIGINT
)
ARTIST_HISTORY_SCHEMA = schemas.extend_schema(
    schemas.ARTIST_SCHEMA, valid_from=DATE, valid_to=DATE
)


def build_level_history(events: DataFrame) -> DataFrame:
    """Return one row per user and contiguous period at the same subscription level.

    Versions are numbered from 1. The current version has a null `valid_to`.
    """
    user_levels = (
        events.filter(is_logged_in())
        .select(user_id(), F.col("ts").alias("valid_from"), "level")
        .dropna()
        .groupBy("user_id", "valid_from")
        .agg(F.min("level").alias("level"))
    )
    timeline = Timeline("user_id", "valid_from")
    with_previous_level = timeline.with_previous(user_levels, "level", "level_before")
    changes = materialize(
        with_previous_level.filter("level IS DISTINCT FROM level_before").drop(
            "level_before"
        )
    )
    versions = timeline.with_next(
        timeline.with_running_sum(changes, F.lit(1), "version"),
        "valid_from",
        "valid_to",
    )
    return versions.selectExpr(
        "user_id", "int(version) AS version", "level", "valid_from", "valid_to"
    )


def build_artist_history(catalog: DataFrame) -> DataFrame:
    """Return each artist version that daily loads of the cumulative catalog would produce.

    A version is valid from its delivery date until a higher-priority record arrives. Records are first
    deduplicated to one per artist and date, so each window partition is bounded by the number of dates.
    """
    artist_window = Window.partitionBy("artist_id").orderBy("valid_from")
    attributes = F.struct(
        *schemas.drop_fields(schemas.ARTIST_SCHEMA, "artist_id").names
    )
    return (
        dimensions.cleanse_artists(catalog)
        .groupBy("artist_id", F.col("delivery_date").alias("valid_from"))
        .agg(F.min(dimensions.ranked_artist_record()).alias("best"))
        .withColumn("best_so_far", F.min("best").over(artist_window))
        .select("artist_id", *dimensions.artist_columns("best_so_far"), "valid_from")
        .withColumn(
            "unchanged", attributes.eqNullSafe(F.lag(attributes).over(artist_window))
        )
        .filter("NOT unchanged")
        .select(
            *schemas.ARTIST_SCHEMA.names,
            "valid_from",
            F.lead("valid_from").over(artist_window).alias("valid_to"),
        )
    )
