"""Cluster near-duplicate documents using an inverted-index join on MinHash signature coordinates.

1. Deduplicate documents with identical shingle sets.
2. Index each document by its signature's (coordinate, value) pairs, or tokens. Two signatures with enough matching
   coordinates share one of their rarest tokens, so only that prefix is indexed. Most documents share no prefix
   token with any other and need no further work.
3. Partition the rest into tiles of bounded size, and join tiles that share a posting list. Each task counts
   collisions, verifies pairs that reach the match threshold against their full shingle sets, and skips pairs that
   are already in the same cluster. It emits only the edges of a spanning forest.
4. Compute the clusters as the connected components of those edges.

A large group of near duplicates would span many tiles that all need joining to each other. While such skew remains,
each document is first compared with a single representative from its posting lists. Posting lists and tiles that
then fall within one cluster are skipped entirely.
"""

from __future__ import annotations

from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemart.llm.minhash import (
    EDGE_SCHEMA,
    SKETCH_SCHEMA,
    SKETCH_WITH_SHINGLES_SCHEMA,
    MinHash,
)
from tunemart.llm.workers import prepare_workers
from tunemart.operators.components import connected_components
from tunemart.operators.joins import broadcast_if_small, lookup_join, disable_broadcast
from tunemart.session import (
    materialize,
    materialize_measuring,
    repartition_across_cores,
)

# Tile size, counted in shingles plus signature coordinates. A task holds two tiles.
MAX_TILE_VALUES = 400_000

# A pool with more than `LARGE_POOL_TILES` tiles is skewed. Documents are compared with representatives until
# `MAX_STALLED_ROUNDS` rounds have failed to reduce the skew.
LARGE_POOL_TILES = 4
MAX_STALLED_ROUNDS = 2

_SET_KEY_COLUMNS = ["set_hash", "set_check"]


def cluster_near_duplicates(
    docs: DataFrame, scheme: MinHash = MinHash(), tile_values: int = MAX_TILE_VALUES
) -> DataFrame:
    """Return one row per document with `doc_id`, `n_shingles`, `component_id` and `kept`.

    `component_id` is the smallest integer id in the connected component of similar pairs, and that document is kept.
    Documents with null text or no words match nothing. Neither do rows with a null id, which are kept with a null
    component. Duplicate rows are preserved, and different texts with the same id may merge their clusters.
    Empty input gives an empty result. Columns other than `doc_id` and `text` are ignored.
    """
    prepare_workers(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = materialize(texts.mapInArrow(scheme.sketch, SKETCH_SCHEMA))
    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    id_ranges = valid_sketches.groupBy(*_SET_KEY_COLUMNS).agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    duplicate_sets = broadcast_if_small(
        id_ranges.filter("first_id < last_id").drop("last_id")
    )
    canonical_id = F.coalesce("first_id", "doc_id")
    deduplicated = lookup_join(valid_sketches, duplicate_sets, _SET_KEY_COLUMNS).filter(
        F.col("doc_id") == canonical_id
    )

    prefixes = materialize(_find_shared_prefixes(deduplicated, scheme))
    candidates = texts.join(
        broadcast_if_small(prefixes.select("doc_id")), "doc_id", "left_semi"
    )
    sets = materialize(
        candidates.mapInArrow(
            partial(scheme.sketch, with_sets=True), SKETCH_WITH_SHINGLES_SCHEMA
        )
    )
    clusters = connected_components(
        _find_duplicate_edges(prefixes, sets, scheme, tile_values)
    )

    nodes = lookup_join(sketches, duplicate_sets, _SET_KEY_COLUMNS).withColumn(
        "node", F.when(F.col("doc_id").isNotNull(), canonical_id)
    )
    component = F.coalesce("component", "node")
    return lookup_join(nodes, clusters, "node").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, scheme: MinHash = MinHash()) -> DataFrame:
    """Return the documents kept by `cluster_near_duplicates`, with all columns and one row per non-null id."""
    clusters = cluster_near_duplicates(docs, scheme).dropna(subset="doc_id")
    status_by_id = clusters.groupBy("doc_id").agg(
        F.max("kept").alias("kept"), F.count("*").alias("rows")
    )
    affected = broadcast_if_small(status_by_id.filter("NOT kept OR rows > 1"))
    unaffected = docs.join(affected, docs["doc_id"] == affected["doc_id"], "left_anti")
    duplicate_id_rows = docs.join(
        affected, (docs["doc_id"] == affected["doc_id"]) & affected["kept"], "left_semi"
    )
    return unaffected.union(duplicate_id_rows.dropDuplicates(["doc_id"]))


def _find_shared_prefixes(sketches: DataFrame, scheme: MinHash) -> DataFrame:
    """Return each document's prefix `tokens` that also occur in another document, and its `weight` for tile sizing.

    The prefix is all but the `min_matches - 1` most frequent tokens of a signature.
    """
    postings = sketches.select(
        "doc_id", "n_shingles", F.explode("signature").alias("token")
    )
    shared_tokens = postings.groupBy("token").count().filter("count > 1")
    sorted_tokens = (
        lookup_join(disable_broadcast(postings), shared_tokens, "token", "inner")
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "token")))["token"].alias(
                "tokens"
            ),
            (F.max("n_shingles") + scheme.coordinates).alias("weight"),
        )
    )
    prefix_length = F.size("tokens") - scheme.min_matches + 1
    return sorted_tokens.filter(prefix_length > 0).withColumn(
        "tokens", F.slice("tokens", 1, prefix_length)
    )


def _find_duplicate_edges(
    prefixes: DataFrame, sets: DataFrame, scheme: MinHash, tile_values: int
) -> DataFrame:
    """Return enough verified edges to connect every similar pair that reaches the match threshold."""
    pending = prefixes.withColumn("component", F.col("doc_id"))
    edges = prefixes.selectExpr("doc_id AS source", "doc_id AS target").limit(0)
    min_skewed_docs, stalled_rounds = float("inf"), 0
    for round_num in count():
        pending = materialize(_filter_unresolved_postings(pending, round_num))
        tiled, metrics = materialize_measuring(
            _assign_tiles(pending, tile_values),
            crowded=F.expr(f"count_if(NOT one_class AND tiles > {LARGE_POOL_TILES})"),
        )
        stalled_rounds += metrics["crowded"] > 0.9 * min_skewed_docs
        if not metrics["crowded"] or stalled_rounds == MAX_STALLED_ROUNDS:
            return edges.union(_join_tiles(tiled, sets, scheme))
        min_skewed_docs = min(min_skewed_docs, metrics["crowded"])
        clusters = connected_components(
            edges.union(_link_to_representatives(pending, sets, scheme))
        )
        edges = clusters.selectExpr("node AS source", "component AS target")
        relabelled = lookup_join(
            pending.drop("component"),
            clusters.withColumnRenamed("node", "doc_id"),
            "doc_id",
        )
        pending = relabelled.withColumn("component", F.coalesce("component", "doc_id"))


def _filter_unresolved_postings(pending: DataFrame, round_num: int) -> DataFrame:
    """Keep only the posting lists that span multiple clusters, and the documents in them.

    A document's `pool` is the smallest cluster id in its longest posting list. Each round samples a new
    representative per list, and a document's `leader` is one of those representatives outside its own cluster.
    """
    postings = pending.select(
        "doc_id", "component", "weight", F.explode("tokens").alias("token")
    )
    sample_key = F.xxhash64(F.lit(round_num), "doc_id")
    token_stats = postings.groupBy("token").agg(
        F.count("*").alias("members"),
        F.min("component").alias("lowest"),
        F.max("component").alias("highest"),
        F.min_by("doc_id", sample_key).alias("leader"),
        F.min_by("component", sample_key).alias("leader_class"),
    )
    cross_cluster_key = F.when(
        F.col("leader_class") != F.col("component"),
        F.xxhash64(F.lit(round_num), "leader"),
    )
    return (
        lookup_join(
            disable_broadcast(postings),
            token_stats.filter("lowest < highest"),
            "token",
            "inner",
        )
        .groupBy("doc_id", "component", "weight")
        .agg(
            F.collect_set("token").alias("tokens"),
            F.min_by("lowest", F.struct(-F.col("members"), "lowest")).alias("pool"),
            F.min_by("leader", cross_cluster_key).alias("leader"),
        )
    )


def _assign_tiles(pending: DataFrame, tile_values: int) -> DataFrame:
    """Hash-partition each pool into `tiles`. A cluster larger than one tile gets its own pool, flagged `one_class`."""
    large_cluster_flags = pending.groupBy("component").agg(
        (F.sum("weight") > tile_values).alias("one_class")
    )
    pooled = lookup_join(pending, large_cluster_flags, "component").withColumn(
        "pool", F.expr("xxhash64(one_class, if(one_class, component, pool))")
    )
    tile_counts = pooled.groupBy("pool").agg(
        F.ceil(F.sum("weight") / tile_values).alias("tiles")
    )
    return lookup_join(pooled, tile_counts, "pool").withColumn(
        "tile", F.expr("xxhash64(pool, pmod(xxhash64(doc_id), tiles))")
    )


def _link_to_representatives(
    pending: DataFrame, sets: DataFrame, scheme: MinHash
) -> DataFrame:
    candidates = pending.select("doc_id", "leader").dropna().join(sets, "doc_id")
    pairs = lookup_join(
        candidates,
        sets.selectExpr("doc_id AS leader", "shingles AS theirs"),
        "leader",
        "inner",
    )
    overlap = F.size(F.array_intersect("shingles", "theirs")).cast("long")
    similar_pairs = pairs.filter(
        scheme.similar(overlap, F.col("n_shingles") + F.size("theirs"))
    )
    return similar_pairs.selectExpr("doc_id AS source", "leader AS target")


def _join_tiles(tiled: DataFrame, sets: DataFrame, scheme: MinHash) -> DataFrame:
    """Join each document to the tiles of every pool it shares a posting list with, using one task per tile pair."""
    postings = tiled.withColumn("token", F.explode("tokens"))
    token_pools = postings.selectExpr(
        "token", "pool AS other_pool", "tiles AS other_tiles"
    ).distinct()
    replicated = (
        lookup_join(disable_broadcast(postings), token_pools, "token", "inner")
        .filter("NOT (one_class AND pool = other_pool)")
        .groupBy("doc_id", "component", "tile", "other_pool", "other_tiles")
        .agg(F.collect_list("token").alias("tokens"))
        .join(sets.select("doc_id", "signature", "shingles"), "doc_id")
        .withColumn(
            "other",
            F.expr(
                "explode(transform(sequence(0, other_tiles - 1), at -> xxhash64(other_pool, at)))"
            ),
        )
        .selectExpr(
            "least(tile, other) AS low_tile",
            "greatest(tile, other) AS high_tile",
            "tile <= other AS probing",
            "tile >= other AS posted",
            "component",
            "tokens",
            "signature",
            "shingles",
        )
    )
    group_keys = ["low_tile", "high_tile"]
    return (
        repartition_across_cores(replicated, *group_keys)
        .groupBy(*group_keys)
        .applyInArrow(lambda rows: scheme.link_tiles(rows), EDGE_SCHEMA)
    )
