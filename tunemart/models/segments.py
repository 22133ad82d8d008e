"""Listener segmentation by time-of-day listening patterns."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemart.schemas import BIGINT, DOUBLE, INT, record
from tunemart.session import materialize_measuring
from tunemart.storage.table import Table

HOURS_PER_DAYPART = 4
SHARE_COLUMNS = [f"from_hour_{hour}" for hour in range(0, 24, HOURS_PER_DAYPART)]
CENTROID_SCHEMA = record(
    segment=INT, listeners=BIGINT, **dict.fromkeys(SHARE_COLUMNS, DOUBLE)
)
SEED = 1


def build_daypart_profiles(plays: DataFrame) -> DataFrame:
    """Return each user's play count and share of plays in each daypart."""
    play_dayparts = plays.selectExpr(
        "user_id", f"hour(creation_timestamp) DIV {HOURS_PER_DAYPART} AS part"
    ).dropna()
    shares = (
        F.expr(f"count_if(part = {daypart}) / count(*) AS {name}")
        for daypart, name in enumerate(SHARE_COLUMNS)
    )
    return play_dayparts.groupBy("user_id").agg(F.count("*").alias("plays"), *shares)


def segment_listeners(
    plays: DataFrame, centroid_table: Table, num_segments: int = 6
) -> DataFrame:
    """Cluster users with k-means, overwrite `centroid_table`, and return each user's segment and centroid distance."""
    profiles, metrics = materialize_measuring(
        build_daypart_profiles(plays), users=F.count("*")
    )
    if min(metrics["users"], num_segments) > 1:
        vectors = VectorAssembler(
            inputCols=SHARE_COLUMNS, outputCol="features"
        ).transform(profiles)
        # Spark's block solver fails when there are fewer distinct profiles than segments.
        k_means = KMeans(
            k=num_segments, seed=SEED, solver="row", predictionCol="segment"
        )
        assignments = k_means.fit(vectors).transform(vectors)
    else:
        assignments = profiles.withColumn("segment", F.lit(0))

    means = (F.avg(name).alias(name) for name in SHARE_COLUMNS)
    centroid_table.replace(
        assignments.groupBy("segment").agg(F.count("*").alias("listeners"), *means)
    )
    # Safe to broadcast: one row per segment, regardless of the number of users.
    centroids = F.broadcast(
        centroid_table.read().select(
            "segment", F.struct(*SHARE_COLUMNS).alias("centre")
        )
    )
    squared_distance = " + ".join(
        f"pow({name} - centre.{name}, 2)" for name in SHARE_COLUMNS
    )
    with_centroids = assignments.join(centroids, "segment")
    return with_centroids.selectExpr(
        "user_id", "plays", "segment", f"sqrt({squared_distance}) AS distance"
    )
