"""Connected components, computed by iterative joins and aggregations of an edge table.

Uses the large-star/small-star algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014),
so the iteration count is logarithmic rather than linear in the longest path length. Each iteration is
materialized to the shared folder, and a node's neighbours are never collected into a single row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemart.operators.joins import lookup_join
from tunemart.session import materialize, materialize_measuring


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each non-isolated `node` of a graph (`source`, `target`) with the smallest node of its `component`."""
    # Orient every edge from the larger node to the smaller one.
    edges = input_edges.filter("source != target").select(
        F.greatest("source", "target").alias("node"),
        F.least("source", "target").alias("other"),
    )
    while True:
        edges = materialize(edges.distinct())
        neighbourhoods = edges.union(edges.select("other", "node")).groupBy("node")
        labels, metrics = materialize_measuring(
            neighbourhoods.agg(
                F.least("node", F.min("other")).alias("component"),
                F.count("*").alias("degree"),
            ),
            # A component has converged when it is a star: every node except the smallest has degree 1.
            unsettled=F.expr("count_if(component < node AND degree > 1)"),
        )
        if not metrics["unsettled"]:
            return labels.drop("degree")
        edges = _small_star(_large_star(edges, labels))


def _large_star(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    labelled_edges = lookup_join(
        edges, labels.selectExpr("node AS other", "component"), "other"
    )
    return labelled_edges.selectExpr("node", "component AS other")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    with_min_neighbour = lookup_join(
        edges, edges.groupBy("node").agg(F.min("other").alias("least")), "node"
    )
    return with_min_neighbour.selectExpr(
        "if(other = least, node, other) AS node", "least AS other"
    )
