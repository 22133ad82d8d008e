"""Test the graph algorithms against reference results on synthetic graphs and play transition graphs."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from tests.support import frame, collect_sorted_rows, fetch_sql_rows
from tunemart.analytics import queries
from tunemart.operators.communities import detect_communities
from tunemart.operators.components import connected_components
from tunemart.operators.pagerank import page_rank

EDGE_SCHEMA = "source int, target int, weight bigint"


def load_transition_graph(data_dir, item_column):
    """Return the sorted played items and the counts of within-session transitions between different items."""
    plays = fetch_sql_rows(
        f"FROM (SELECT DISTINCT session_id, unix_ts, {item_column} FROM song_play_tbl) WHERE COLUMNS(*) IS NOT NULL",
        data_dir,
    )
    transitions = Counter(
        (a[2], b[2]) for a, b in pairwise(plays) if a[0] == b[0] and a[2] != b[2]
    )
    return sorted({row[2] for row in plays}), transitions


def assert_page_rank(result_df, nodes, transitions):
    """Assert that the result matches a direct solution of the PageRank linear system."""
    node_index = {node: position for position, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for (source, target), weight in transitions.items():
        weights[node_index[target], node_index[source]] = weight
    out_degrees = weights.sum(axis=0)
    transition_matrix = np.where(
        out_degrees > 0, weights / np.maximum(out_degrees, 1), 1 / len(nodes)
    )
    expected_scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix,
        np.full(len(nodes), 0.15 / len(nodes)),
    )

    actual_nodes, weight_in, weight_out, scores = map(
        list, zip(*collect_sorted_rows(result_df), strict=True)
    )
    assert (actual_nodes, weight_in, weight_out) == (
        nodes,
        list(weights.sum(axis=1)),
        list(out_degrees),
    )
    assert sum(scores) == pytest.approx(1)
    assert scores == pytest.approx(expected_scores, rel=0.01)


def test_connected_components_handles_long_chain_and_star_graphs(spark):
    chain = random.Random(3).sample(range(100, 400), 300)
    edges = [
        *pairwise(chain),
        *((50, leaf) for leaf in range(10, 50)),
        (10, 50),
        (7, 7),
        (None, 1),
    ]
    components_df = connected_components(frame(spark, "source int, target int", edges))
    assert dict(components_df.collect()) == dict.fromkeys(chain, 100) | dict.fromkeys(
        range(10, 51), 10
    )


def test_page_rank_converges_with_cycles_and_dangling_nodes(spark):
    transitions = Counter({(0, 1): 900, (1, 0): 900, (2, 0): 1, (2, 3): 3})
    transitions.update(
        [*pairwise(range(4, 40)), *((leaf, 2) for leaf in range(40, 60))]
    )
    edges_df = frame(
        spark,
        EDGE_SCHEMA,
        [(*edge, weight) for edge, weight in transitions.items()] + [(60, 60, 0)],
    )
    assert_page_rank(page_rank(edges_df), list(range(61)), transitions)


def test_song_transition_rank_matches_reference_page_rank(spark, tables):
    assert_page_rank(
        queries.song_transition_rank(spark, tables),
        *load_transition_graph(tables, "song_id"),
    )


def test_sparsely_connected_cliques_form_separate_communities(spark):
    cliques = [range(start, start + 6) for start in range(0, 30, 6)]
    edges = [(*pair, 2) for clique in cliques for pair in combinations(clique, 2)]
    edges += [(left[-1], right[0], 1) for left, right in pairwise(cliques)] + [
        (99, 99, 0)
    ]
    communities = dict(
        collect_sorted_rows(
            detect_communities(frame(spark, EDGE_SCHEMA, edges)), "node", "community"
        )
    )
    assert communities == {node: clique[0] for clique in cliques for node in clique} | {
        99: 99
    }


@pytest.mark.parametrize(
    ("tables", "modularity"), [("generated", 0.25), ("awkward", 0)], indirect=["tables"]
)
def test_artist_communities_have_high_modularity(spark, tables, modularity):
    artists, transitions = load_transition_graph(tables, "artist_id")
    rows = collect_sorted_rows(queries.artist_communities(spark, tables))
    degrees = Counter(node for edge in transitions.elements() for node in edge)
    assert [row[:2] for row in rows] == [
        (artist, degrees[artist]) for artist in artists
    ]

    communities = {artist: label for artist, _, label in rows}
    assert all(
        communities[label] == label <= artist for artist, label in communities.items()
    )
    internal_weight = sum(
        count
        for (source, target), count in transitions.items()
        if communities[source] == communities[target]
    )
    degree_sums = Counter(communities[artist] for artist in degrees.elements())
    assert (
        internal_weight / transitions.total()
        - sum((count / degree_sums.total()) ** 2 for count in degree_sums.values())
        >= modularity
    )
