import random
import re
from collections import defaultdict

import pytest

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    generate_text,
)
from tests.support import collect_sorted_rows
from tunemart.llm import near_duplicates, queries
from tunemart.llm.minhash import MinHash
from tunemart.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates


def reference_duplicate_clusters(texts, shingle_size):
    shingle_sets = []
    inverted_index = defaultdict(list)
    component_ids = list(range(len(texts)))
    for doc_id, text in enumerate(texts):
        words = re.findall(
            r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        )
        shingles = {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, 1))
        } - {()}
        for other_id in {
            other_id for shingle in shingles for other_id in inverted_index[shingle]
        }:
            if component_ids[other_id] != component_ids[doc_id] and 5 * len(
                shingles & shingle_sets[other_id]
            ) >= 4 * len(shingles | shingle_sets[other_id]):
                min_label, max_label = sorted(
                    [component_ids[other_id], component_ids[doc_id]]
                )
                component_ids = [
                    min_label if label == max_label else label
                    for label in component_ids
                ]
        shingle_sets.append(shingles)
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    return [
        (doc_id, len(shingle_sets[doc_id]), label, label == doc_id)
        for doc_id, label in enumerate(component_ids)
    ]


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def test_threshold_is_exact_and_clustering_is_transitive(spark):
    words = [f"w{i}" for i in range(200)]
    texts = [
        " ".join(words[start:end])
        for start, end in [(0, 51), (0, 41), (0, 33), (100, 151), (100, 140)]
    ]
    texts += ["Short", "sHORT\n", "Ä", "ä", "a b a b a", "b a b", "", "", None]
    cluster_rows = collect_sorted_rows(
        cluster_near_duplicates(
            create_documents_df(spark, texts), MinHash(shingle_words=2)
        )
    )
    assert cluster_rows == reference_duplicate_clusters(texts, 2)
    assert [component_id for _, _, component_id, _ in cluster_rows] == [
        0,
        0,
        0,
        3,
        4,
        5,
        5,
        7,
        8,
        9,
        9,
        11,
        12,
        13,
    ]


@pytest.mark.parametrize("tile_values", [near_duplicates.MAX_TILE_VALUES, 3_000])
def test_large_clusters_borderline_pairs_and_shared_passages_match_brute_force(
    spark, tile_values
):
    rng = random.Random(1)
    cluster_texts = [
        apply_random_edits(generate_text(1, 120), rng.choice([0, 1, 1, 2, 3, 4]), rng)
        for _ in range(250)
    ]
    shared_passage_texts = [
        f"{generate_text(2, 100)} {generate_text(1000 + seed, rng.randint(8, 40))}"
        for seed in range(100)
    ]
    borderline_texts = [
        apply_random_edits(generate_text(10 + seed // 3, 150), rng.randint(0, 4), rng)
        for seed in range(300)
    ]
    texts = rng.sample(cluster_texts + shared_passage_texts + borderline_texts, 650)
    clusters_df = cluster_near_duplicates(
        create_documents_df(spark, texts), tile_values=tile_values
    )
    assert collect_sorted_rows(clusters_df) == reference_duplicate_clusters(texts, 5)


def test_resolves_large_near_duplicate_cluster_without_tile_join(spark, monkeypatch):
    original_join_tiles = near_duplicates._join_tiles
    join_input_counts = []

    def join_tiles_spy(tiled_df, *args):
        join_input_counts.append(tiled_df.count())
        return original_join_tiles(tiled_df, *args)

    monkeypatch.setattr(near_duplicates, "_join_tiles", join_tiles_spy)
    docs = create_documents_df(
        spark, [f"{generate_text(1, 100)} visitor {i}" for i in range(3000)]
    )
    assert collect_sorted_rows(
        cluster_near_duplicates(docs, tile_values=10_000).filter("kept"), "doc_id"
    ) == [(0,)]
    assert join_input_counts == [0]


def test_assigns_clusters_to_edge_case_rows(odd, nothing):
    cluster_rows = collect_sorted_rows(
        cluster_near_duplicates(odd), "doc_id", "component_id", "kept"
    )
    representative_rows = [
        (doc_id, doc_id, True) for doc_id in (None, -(2**63), *range(8), 20, 20)
    ]
    assert cluster_rows == [
        *representative_rows,
        (21, 20, False),
        (22, 22, True),
        (22, 22, True),
    ]
    assert cluster_near_duplicates(nothing).collect() == []


def test_deduplication_keeps_all_columns_and_one_row_per_id(odd):
    deduplicated_df = drop_near_duplicates(odd)
    assert [doc_id for (doc_id,) in collect_sorted_rows(deduplicated_df, "doc_id")] == [
        None,
        -(2**63),
        *range(8),
        20,
        22,
    ]
    assert deduplicated_df.columns == odd.columns
    assert_conflicting_columns_preserved(deduplicated_df)


def test_generated_corpus_matches_brute_force(spark, generated):
    texts = [
        text
        for _, text in collect_sorted_rows(
            queries.read_corpus_table(spark, generated, "documents"), "doc_id", "text"
        )
    ]
    assert collect_sorted_rows(
        queries.near_duplicates(spark, generated)
    ) == reference_duplicate_clusters(texts, 4)
