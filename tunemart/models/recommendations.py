"""Song recommendations from a mixture model over nested groups: artist, scene, and the whole catalog.

Scenes are the communities of the artist transition graph. A user's affinity for a group is the fraction of their
played songs in that group, and a song's share is its fraction of the group's listener counts. A song's score is
the weighted sum of affinity times share over its three groups. The model has three rows per song regardless of
training data size, and scoring never cross joins users with songs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemart.analytics.sessions import count_item_transitions
from tunemart.operators.communities import detect_communities
from tunemart.operators.joins import lookup_join, disable_broadcast
from tunemart.operators.ranking import (
    first_per_key,
    with_global_row_number,
    top_n_per_key,
)
from tunemart.schemas import BIGINT, DOUBLE, TEXT, record
from tunemart.session import materialize, repartition_across_cores
from tunemart.storage.table import Table

WEIGHTS = {"artist": 0.25, "scene": 0.5, "catalog": 0.25}

# Songs are ranked by group, then by descending listener count. Each group is a rank range identified by first_rank.
MEMBERSHIP_SCHEMA = record(
    song_id=TEXT,
    kind=TEXT,
    first_rank=BIGINT,
    last_rank=BIGINT,
    rank=BIGINT,
    share=DOUBLE,
)

_RANKS_PER_TASK = 10_000


@dataclass(frozen=True)
class HitCounts:
    """Counts of recommendations that were later played, for the model and the popularity baseline."""

    model: int
    popular: int


def get_played_songs(plays: DataFrame) -> DataFrame:
    """Return the distinct non-null (user_id, song_id) pairs in `plays`."""
    return plays.select("user_id", "song_id").dropna().distinct()


class Recommender:
    """Song recommendation model stored under `folder`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.memberships = Table(spark, f"{folder}/memberships", MEMBERSHIP_SCHEMA)

    def train(self, plays: DataFrame, played_songs: DataFrame) -> None:
        """Train on `plays` and their `get_played_songs` output, overwriting the stored model."""
        songs = _with_artist_and_scene(plays).join(
            played_songs.groupBy("song_id").count(), "song_id"
        )
        members = songs.selectExpr(
            "song_id",
            "count",
            "stack(3, 'artist', artist, 'scene', scene, 'catalog', '') AS (kind, name)",
        )
        ranked = with_global_row_number(
            materialize(members), ["kind", "name", F.desc("count"), "song_id"], "rank"
        )
        groups = ranked.groupBy("kind", "name").agg(
            F.min("rank").alias("first_rank"),
            F.max("rank").alias("last_rank"),
            F.sum("count").alias("total"),
        )
        self.memberships.replace(
            lookup_join(ranked, groups, ["kind", "name"]).withColumn(
                "share", F.expr("count / total")
            )
        )

    def recommend(self, played_songs: DataFrame, limit: int = 10) -> DataFrame:
        """Return the top `limit` unplayed songs for each user.

        The ranking is exact over all songs. Within the smallest of a song's groups that the user has played, every
        more popular song scores at least as high, so only each group's most popular unplayed songs need scoring.
        """
        memberships = self.memberships.read()
        user_group_counts = materialize(
            _count_user_group_songs(played_songs, memberships)
        )
        candidates = (
            _get_top_unplayed_songs(user_group_counts, played_songs, memberships, limit)
            .select("user_id", "song_id")
            .distinct()
        )
        candidate_groups = lookup_join(
            lookup_join(candidates, memberships, "song_id"),
            user_group_counts,
            ["user_id", "first_rank"],
            "inner",
        )
        weight = F.create_map(
            *(F.lit(part) for pair in WEIGHTS.items() for part in pair)
        )[F.col("kind")]
        weighted_sums = candidate_groups.groupBy("user_id", "song_id").agg(
            F.sum(weight * F.col("heard") * F.col("share")).alias("sum")
        )
        # Round to 12 decimals so floating-point differences between runs do not change the ranking.
        score = F.expr("rint(sum / count * 1e12) / 1e12")
        scored = lookup_join(
            weighted_sums, played_songs.groupBy("user_id").count(), "user_id"
        ).withColumn("score", score)
        top_songs = top_n_per_key(
            scored, ["user_id"], [F.desc("score"), "song_id"], limit
        )
        return top_songs.select("user_id", "place", "song_id", "score")

    def most_popular(self, played_songs: DataFrame, limit: int = 10) -> DataFrame:
        """Return the popularity baseline: each user's top `limit` unplayed songs by listener count."""
        catalog = self.memberships.read().filter("kind = 'catalog'")
        unplayed_songs = _get_top_unplayed_songs(
            _count_user_group_songs(played_songs, catalog), played_songs, catalog, limit
        )
        return top_n_per_key(unplayed_songs, ["user_id"], ["rank"], limit).select(
            "user_id", "place", "song_id"
        )


def _with_artist_and_scene(plays: DataFrame) -> DataFrame:
    """Return each song's most frequent `artist` and its `scene`. A song with no artist gets a unique placeholder."""
    artist_counts = plays.groupBy("song_id", "artist_id").count()
    primary_artists = first_per_key(
        artist_counts,
        ["song_id"],
        [F.isnull("artist_id"), F.desc("count"), "artist_id"],
    )
    songs = materialize(
        primary_artists.selectExpr(
            "song_id", "coalesce('by ' || artist_id, 'only ' || song_id) AS artist"
        )
    )
    transitions = count_item_transitions(lookup_join(plays, songs, "song_id"), "artist")
    scenes = detect_communities(transitions).selectExpr("node AS artist", "community")
    return lookup_join(songs, scenes, "artist").selectExpr(
        "song_id", "artist", "coalesce(community, artist) AS scene"
    )


def _count_user_group_songs(
    played_songs: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Count played songs per user and group as `heard`, omitting groups the user has not played."""
    played_memberships = lookup_join(played_songs, memberships, "song_id", "inner")
    return played_memberships.groupBy("user_id", "first_rank", "last_rank").agg(
        F.count("*").alias("heard")
    )


def _get_top_unplayed_songs(
    user_group_counts: DataFrame,
    played_songs: DataFrame,
    memberships: DataFrame,
    limit: int,
) -> DataFrame:
    """Return at least the `limit` most popular unplayed songs of each group a user has played.

    Each group contributes `limit` candidates plus one per song the user has played in it, so enough remain after
    the anti join. Rank ranges are expanded in chunks to avoid skew, since one account may have played most songs.
    """
    rank_ranges = user_group_counts.withColumn(
        "last", F.expr(f"least(first_rank + heard + {limit - 1}, last_rank)")
    )
    chunks = rank_ranges.withColumn(
        "first", F.expr(f"explode(sequence(first_rank, last, {_RANKS_PER_TASK}))")
    )
    ranks = repartition_across_cores(chunks, "user_id", "first").selectExpr(
        "user_id",
        f"explode(sequence(first, least(last, first + {_RANKS_PER_TASK - 1}))) AS rank",
    )
    candidates = lookup_join(
        disable_broadcast(ranks), memberships.select("rank", "song_id"), "rank", "inner"
    )
    # Materialize so downstream joins get an accurate size estimate for the exploded candidates.
    return materialize(
        candidates.join(played_songs, ["user_id", "song_id"], "left_anti")
    )


def count_hits(
    recommendations: DataFrame, baseline: DataFrame, holdout_plays: DataFrame
) -> HitCounts:
    """Count the model and baseline recommendations that appear in `holdout_plays`."""
    model_recommendations = recommendations.selectExpr(
        "user_id", "song_id", "true AS by_model"
    )
    all_recommendations = model_recommendations.union(
        baseline.selectExpr("user_id", "song_id", "false")
    )
    hits = all_recommendations.join(
        get_played_songs(holdout_plays), ["user_id", "song_id"], "left_semi"
    )
    return HitCounts(
        *hits.selectExpr("count_if(by_model)", "count_if(NOT by_model)").first()
    )
