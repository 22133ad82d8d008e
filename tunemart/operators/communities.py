"""Modularity-based community detection in an undirected graph.

Implements a parallel Louvain method (Blondel et al., "Fast unfolding of communities in large networks", 2008):
nodes move simultaneously to their best neighbouring community, communities collapse into nodes, and this repeats.
Each sweep is a few joins and aggregations of the edge table, and is materialized to the shared folder.
"""

from __future__ import annotations

import itertools
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemart.operators.joins import lookup_join
from tunemart.session import materialize, materialize_measuring

log = logging.getLogger(__name__)


def detect_communities(input_edges: DataFrame, min_gain: float = 0.005) -> DataFrame:
    """Detect communities in a graph (`source`, `target`, `weight`) until the modularity gain is below `min_gain`.

    Returns each `node`, its `degree`, and its `community`, identified by the smallest member. A zero-weight
    self-loop only declares the node.
    """
    symmetric_edges = input_edges.selectExpr(
        "stack(2, source, target, target, source) AS (node, other)", "weight"
    )
    edges, metrics = materialize_measuring(
        _sum_edge_weights(symmetric_edges), weight=F.sum("weight")
    )
    members = _init_singleton_communities(edges)
    while metrics["weight"]:
        labels, gain = _move_nodes(edges, metrics["weight"], min_gain)
        members = _relabel_nodes(members, "community", labels)
        if gain < min_gain:
            break
        edges = materialize(
            _sum_edge_weights(
                _relabel_nodes(_relabel_nodes(edges, "node", labels), "other", labels)
            )
        )

    members = materialize(members)
    community_ids = members.groupBy("community").agg(F.min("node").alias("smallest"))
    return lookup_join(members, community_ids, "community").selectExpr(
        "node", "degree", "smallest AS community"
    )


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node", "other").agg(F.sum("weight").alias("weight"))


def _init_singleton_communities(edges: DataFrame) -> DataFrame:
    return (
        edges.groupBy("node")
        .agg(F.sum("weight").alias("degree"))
        .withColumn("community", F.col("node"))
    )


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in `column` with their community labels."""
    labelled = lookup_join(
        df, labels.selectExpr(f"node AS {column}", "community AS _label"), column
    )
    return labelled.withColumn(column, F.col("_label")).drop("_label")


def _move_nodes(
    edges: DataFrame, total_weight: int, min_gain: float
) -> tuple[DataFrame, float]:
    """Sweep to convergence. Simultaneous moves can lower modularity, so return the best labels seen and their gain."""
    label_history = [materialize(_init_singleton_communities(edges))]
    modularities = []
    edges = materialize(
        lookup_join(edges, label_history[0].select("node", "degree"), "node")
    )
    for sweep in itertools.count():
        sweep_result = _sweep(edges, label_history[-1], total_weight)
        new_labels, metrics = materialize_measuring(
            sweep_result, modularity=F.sum("contribution")
        )
        modularities.append(metrics["modularity"])
        if sweep > 1 and modularities[-1] - modularities[-2] < min_gain:
            break
        label_history.append(new_labels.drop("contribution"))
    best_modularity = max(modularities)
    log.info("modularity %.4f after %d sweeps", best_modularity, len(modularities))
    return (
        label_history[modularities.index(best_modularity)],
        best_modularity - modularities[0],
    )


def _sweep(edges: DataFrame, labels: DataFrame, total_weight: int) -> DataFrame:
    """Return updated labels and each node's `contribution` to the modularity of the previous labels."""
    # Gain from joining a community: the edge weight into it minus the weight expected in a random graph.
    gain = f"pull - degree * (volume - if(is_own, degree / {total_weight}, 0))"
    # To stop two singletons swapping labels, a node may only join a singleton with a greater (volume, community).
    can_move = "best.nodes > 1 OR struct(best.volume, best.community) > own"
    return (
        _get_candidate_communities(edges, labels, total_weight)
        .groupBy("node", "degree")
        .agg(
            F.expr(f"max(struct({gain}, is_own, community, volume, nodes)) AS best"),
            F.expr("max(struct(volume, community)) FILTER (WHERE is_own) AS own"),
            F.expr(
                f"sum(if(is_own, weight - degree * volume, 0)) / {total_weight} AS contribution"
            ),
        )
        .selectExpr(
            "node",
            "degree",
            f"if({can_move}, best.community, own.community) AS community",
            "contribution",
        )
    )


def _get_candidate_communities(
    edges: DataFrame, labels: DataFrame, total_weight: int
) -> DataFrame:
    """Return one row per node and current or adjacent community.

    `weight` is the node's total edge weight into the community, and `pull` is the same excluding
    self-loops. `volume` is the community's fraction of the total degree, and `nodes` is its node count.
    """
    keys = ["node", "degree", "community"]
    labelled_edges = lookup_join(
        edges, labels.selectExpr("node AS other", "community"), "other"
    )
    candidates = (
        labelled_edges.selectExpr(
            *keys, "if(node = other, 0, weight) AS pull", "weight", "false AS is_own"
        )
        .union(labels.selectExpr(*keys, "0L", "0L", "true"))
        .groupBy(*keys)
        .agg(
            F.sum("pull").alias("pull"),
            F.sum("weight").alias("weight"),
            F.bool_or("is_own").alias("is_own"),
        )
    )
    volumes = labels.groupBy("community").agg(
        (F.sum("degree") / total_weight).alias("volume"), F.count("*").alias("nodes")
    )
    return lookup_join(candidates, volumes, "community")
