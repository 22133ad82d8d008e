"""PageRank with a guaranteed per-node error bound.

Dangling nodes (no outgoing weight) distribute their score uniformly, which makes the scores proportional to the
solution of `value = 1 + damping * inflow(value)`. Once an iteration changes no value by more than e, each has
a relative error of at most e. This bound is the stopping criterion, rather than a fixed iteration count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemart.operators.joins import lookup_join
from tunemart.session import materialize, materialize_measuring

# Values are materialized to the shared folder after this many iterations to keep query plans short.
ITERATIONS_PER_PASS = 7


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Return the `score`, `weight_in` and `weight_out` of each `node` in a graph (`source`, `target`, `weight`).

    Edges must connect distinct nodes; a zero-weight row only declares its nodes. The scores sum to 1,
    and each has a relative error of at most `tolerance`.
    """
    edges = materialize(edges)
    nodes, metrics = materialize_measuring(
        _index_nodes(edges),
        nodes=F.count("*"),
        mass=F.sum("value"),
        passed_on=F.expr("sum(if(weight_out > 0, value, 0))"),
    )
    node_columns = ["node", "weight_in", "weight_out"]
    node_count = metrics["nodes"]
    if not node_count:
        return nodes.select(*node_columns, F.col("value").alias("score"))

    transitions = materialize(_compute_transition_weights(edges, nodes, damping))
    values = nodes.select("id", "value")
    while metrics.get("change", 1) > tolerance / (2 + tolerance):
        # Rescale to the fixed point's total mass to remove the slowest-decaying error component.
        scale = node_count / (metrics["mass"] - damping * metrics["passed_on"])
        values = values.withColumn("value", F.col("value") * scale)
        for _ in range(ITERATIONS_PER_PASS):
            values = _run_iteration(transitions, values)
        values, metrics = materialize_measuring(
            values,
            mass=F.sum("value"),
            passed_on=F.expr("sum(if(passes_on, value, 0))"),
            change=F.expr("max(abs(value - before))"),
        )
    scores = values.select("id", (F.col("value") / metrics["mass"]).alias("score"))
    return nodes.join(scores, "id").select(*node_columns, "score")


def _index_nodes(edges: DataFrame) -> DataFrame:
    """Assign each node an initial `value` and a numeric `id`, so iterations sort and shuffle ids instead of names."""
    endpoints = edges.selectExpr(
        "stack(2, source, 0L, weight, target, weight, 0L) AS (node, weight_in, weight_out)"
    )
    nodes = endpoints.groupBy("node").agg(
        F.sum("weight_in").alias("weight_in"), F.sum("weight_out").alias("weight_out")
    )
    return nodes.withColumns(
        {"id": F.monotonically_increasing_id(), "value": F.col("weight_in") + 1.0}
    )


def _compute_transition_weights(
    edges: DataFrame, nodes: DataFrame, damping: float
) -> DataFrame:
    """Compute each edge's damped transition probability as `share`.

    A zero-weight self-loop is added to every node to retain the node and its previous value in each iteration.
    """
    sources = nodes.selectExpr("node AS source", "id AS source_id", "weight_out")
    indexed_edges = lookup_join(edges.filter("weight > 0"), sources, "source")
    indexed_edges = lookup_join(
        indexed_edges, nodes.selectExpr("node AS target", "id"), "target"
    )
    transitions = indexed_edges.selectExpr(
        "source_id",
        "id",
        f"{damping}D * weight / weight_out AS share",
        "false AS passes_on",
    )
    return transitions.union(nodes.selectExpr("id", "id", "0.0D", "weight_out > 0"))


def _run_iteration(transitions: DataFrame, values: DataFrame) -> DataFrame:
    contributions = lookup_join(
        transitions, values.selectExpr("id AS source_id", "value"), "source_id", "inner"
    )
    return contributions.groupBy("id").agg(
        F.expr("1 + sum(value * share) AS value"),
        F.expr("max(if(source_id = id, value, NULL)) AS before"),
        F.expr("any(passes_on) AS passes_on"),
    )
