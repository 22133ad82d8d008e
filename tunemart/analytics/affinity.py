"""Similarity, co-occurrence and graph analytics for artists, songs and listeners."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemart.analytics.sessions import count_item_transitions
from tunemart.operators import baskets
from tunemart.operators.communities import detect_communities
from tunemart.operators.components import connected_components
from tunemart.operators.joins import lookup_join
from tunemart.operators.nearest import nearest_neighbours
from tunemart.operators.pagerank import page_rank
from tunemart.operators.similar_sets import find_similar_sets
from tunemart.session import materialize


def find_cooccurring_artists(
    plays: DataFrame, min_shared: int = 2, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` most similar artists for each artist, ranked by Jaccard similarity of their sessions."""
    similar_items = baskets.find_similar_items(
        _build_session_baskets(plays), min_shared, top_n
    )
    return similar_items.selectExpr(
        "item AS artist_id",
        "place",
        "other_item AS other_artist_id",
        "shared AS shared_sessions",
        "similarity",
    )


def find_frequent_artist_sets(plays: DataFrame, min_support: int = 5) -> DataFrame:
    """Return artist pairs and triples that co-occur in at least `min_support` sessions, with their lift."""
    session_baskets = _build_session_baskets(plays)
    num_sessions = session_baskets.select("basket").distinct().count()
    return baskets.find_frequent_itemsets(session_baskets, min_support).selectExpr(
        "array_join(items, ',') AS artist_ids",
        "size(items) AS set_size",
        "shared AS sessions",
        f"aggregate(supports, shared / {num_sessions}, (lift, support) -> lift / (support / {num_sessions})) AS lift",
    )


def find_similar_listeners(
    plays: DataFrame, threshold: float = 0.5, min_songs: int = 10
) -> DataFrame:
    """Return pairs of users whose sets of played songs have a Jaccard similarity of at least `threshold`."""
    user_songs = materialize(
        plays.selectExpr("user_id AS owner", "song_id AS element").dropna().distinct()
    )
    return find_similar_sets(user_songs, threshold, min_songs).toDF(
        "user_id", "other_user_id", "shared_songs", "similarity"
    )


def find_nearby_artists(
    artists: DataFrame, within_km: float = 50, top_n: int = 5
) -> DataFrame:
    """Return the `top_n` nearest artists, up to `within_km` away, for each artist with valid coordinates."""
    points = artists.selectExpr(
        "artist_id AS id",
        "artist_latitude AS latitude",
        "artist_longitude AS longitude",
    )
    return nearest_neighbours(points, top_n, within_km).toDF(
        "artist_id", "place", "other_artist_id", "distance_km"
    )


def cluster_artists_by_name(catalog: DataFrame) -> DataFrame:
    """Group artist ids into connected components linked by matching trimmed, lower-cased names."""
    # The UNICODE collation makes lower-casing independent of the system locale.
    name_expr = "nullif(collate(lower(collate(trim(artist_name), 'UNICODE')), 'UTF8_BINARY'), '') AS name"
    names = materialize(
        catalog.filter("artist_id IS NOT NULL")
        .selectExpr("artist_id AS node", name_expr)
        .distinct()
    )
    min_id_by_name = names.groupBy("name").agg(F.min("node").alias("target"))
    edges = lookup_join(names, min_id_by_name, "name", "inner").withColumnRenamed(
        "node", "source"
    )
    members = (
        names.select("node")
        .distinct()
        .join(connected_components(edges), "node", "left")
        .selectExpr("node AS artist_id", "coalesce(component, node) AS cluster_id")
    )
    cluster_sizes = members.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size")
    )
    return lookup_join(members, cluster_sizes, "cluster_id").select(
        "artist_id", "cluster_id", "cluster_size"
    )


def compute_song_page_rank(plays: DataFrame) -> DataFrame:
    """Compute song PageRank on the graph of transitions between consecutive plays."""
    return page_rank(count_item_transitions(plays, "song_id")).toDF(
        "song_id", "moves_in", "moves_out", "score"
    )


def detect_artist_communities(plays: DataFrame) -> DataFrame:
    """Detect artist communities in the graph of transitions between consecutive plays."""
    return detect_communities(count_item_transitions(plays, "artist_id")).toDF(
        "artist_id", "links", "community_id"
    )


def _build_session_baskets(plays: DataFrame) -> DataFrame:
    return materialize(
        plays.selectExpr("session_id AS basket", "artist_id AS item")
        .dropna()
        .distinct()
    )
