import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, get_data_dir, frame, collect_sorted_rows
from tunemart.llm import neighbours, queries
from tunemart.llm.cross_polytope import (
    NUM_BUCKETS,
    CrossPolytopeHash,
    HashTables,
    hadamard_transform,
)
from tunemart.llm.neighbours import VectorIndex

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_knn(vectors, query_ids, k):
    similarities = l2_normalize(vectors)[query_ids] @ l2_normalize(vectors).T
    for query_id, scores in zip(query_ids, similarities, strict=True):
        neighbour_ids = [
            vec_id for vec_id in np.argsort(-scores).tolist() if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, float(scores[vec_id]))
            for rank, vec_id in enumerate(neighbour_ids[:k], start=1)
        )


def compute_recall(results, ground_truth):
    return len(
        {(row[0], row[2]) for row in results}
        & {(row[0], row[2]) for row in ground_truth}
    ) / len(ground_truth)


def test_fast_transform_matches_hadamard_matrix():
    matrix = (
        np.array(
            [
                [(-1) ** (row & column).bit_count() for column in range(16)]
                for row in range(16)
            ]
        )
        / 4
    )
    column_vectors = np.random.default_rng(1).normal(size=(16, 3))
    assert hadamard_transform(column_vectors) == pytest.approx(matrix @ column_vectors)


def test_probes_start_at_query_bucket_and_return_few_candidates():
    unit_vectors = l2_normalize(np.random.default_rng(1).normal(size=(2000, 100)))
    lsh = CrossPolytopeHash(tables=4)
    assert (lsh.probes(unit_vectors, 1) == lsh.buckets(unit_vectors)).all()
    few_probes, more_probes, all_probes = (
        set(lsh.probes(unit_vectors[:1], num_probes)[0])
        for num_probes in (10, 50, NUM_BUCKETS)
    )
    assert few_probes < more_probes < all_probes == set(range(4 * NUM_BUCKETS))
    candidates = HashTables(lsh, unit_vectors).rows_in(np.array(list(more_probes)))
    assert 0 in candidates and len(candidates) < 100


def test_hash_count_scales_with_index_and_candidates_match_probed_buckets():
    assert [
        CrossPolytopeHash.for_rows(num_rows).hashes
        for num_rows in (0, 10**7, 10**9, 10**11)
    ] == [2, 2, 3, 4]
    unit_vectors = l2_normalize(np.random.default_rng(1).normal(size=(3000, 6)))
    candidate_counts = []
    for num_hashes in (2, 3, 4):
        lsh = CrossPolytopeHash(tables=3, hashes=num_hashes)
        assert (lsh.probes(unit_vectors, 1) == lsh.buckets(unit_vectors)).all()
        few_probes, more_probes = (
            lsh.probes(unit_vectors[:1], num_probes)[0] for num_probes in (20, 500)
        )
        assert set(few_probes) < set(more_probes) and len(set(more_probes)) == 1500
        candidates = HashTables(lsh, unit_vectors).rows_in(few_probes)
        assert (
            candidates.tolist()
            == np.flatnonzero(
                np.isin(lsh.buckets(unit_vectors), few_probes).any(axis=1)
            ).tolist()
        )
        candidate_counts.append(len(candidates))
    assert candidate_counts[0] > candidate_counts[1] > candidate_counts[2]


def test_tuning_coarsens_hash_tables_to_reach_target_recall(spark):
    vectors = np.random.default_rng(4).normal(size=(20, 64))
    vectors_df = frame(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    index = VectorIndex(vectors_df, CrossPolytopeHash(tables=1, hashes=4))
    num_probes, measured_recall = index.tune(3)
    assert measured_recall >= 0.98
    assert (
        compute_recall(
            index.search(vectors_df, 3, num_probes).collect(),
            list(brute_force_knn(vectors, list(range(20)), 3)),
        )
        >= 0.98
    )


def test_splits_dense_cluster_across_tasks_and_skips_comparing_duplicates(
    spark, monkeypatch
):
    comparison_count = spark.sparkContext.accumulator(0)

    class InstrumentedSearch(neighbours._Search):
        def best_of(self, shard: pa.Table, block: pa.Table) -> pa.Table:
            if max(len(shard), len(block)) > 80:
                raise MemoryError(f"{len(shard)} rows met {len(block)} queries")
            comparison_count.add(len(shard) * len(block))
            return super().best_of(shard, block)

    monkeypatch.setattr(neighbours, "_Search", InstrumentedSearch)
    cluster = 1 + 1e-3 * np.random.default_rng(5).normal(size=(200, 9))
    vectors_df = frame(
        spark, VECTOR_SCHEMA, enumerate([*cluster.tolist(), *[[-1.0] * 9] * 1000])
    )
    index = VectorIndex(
        vectors_df, CrossPolytopeHash(tables=1, hashes=5), task_values=400
    )
    results = collect_sorted_rows(index.search(vectors_df, 2, probes=4, by_bucket=True))
    assert_same_rows(results[:400], brute_force_knn(cluster, list(range(200)), 2))
    assert [row[2] for row in results[400:]] == [201, 202, 200, 202, *[200, 201] * 998]
    assert comparison_count.value <= 200 * 200 + 3 * 1000


def test_clustered_vectors_need_few_probes_across_many_shards_and_blocks(spark):
    rng = np.random.default_rng(2)
    vectors = np.repeat(rng.normal(size=(60, 40)), 10, axis=0) + 0.3 * rng.normal(
        size=(600, 40)
    )
    vectors_df = frame(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    index = VectorIndex(vectors_df, task_values=10_000)
    queries_df = vectors_df.filter("vec_id % 3 = 0")
    ground_truth = list(brute_force_knn(vectors, list(range(0, 600, 3)), 4))

    assert_same_rows(index.exact_search(queries_df, 4).collect(), ground_truth)
    num_probes, measured_recall = index.tune(4)
    assert num_probes < 10 and measured_recall >= 0.98
    assert (
        compute_recall(index.search(queries_df, 4, num_probes).collect(), ground_truth)
        >= 0.95
    )


def test_shard_and_bucket_layouts_match_on_skewed_index(spark):
    rng = np.random.default_rng(3)
    vectors = np.repeat(rng.normal(size=(30, 8)), 10, axis=0) + 0.5 * rng.normal(
        size=(300, 8)
    )
    vectors[::3] = vectors[0]
    vectors_df = frame(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    index = VectorIndex(vectors_df, CrossPolytopeHash(tables=2), task_values=400)
    queries_df = vectors_df.filter("vec_id % 5 = 0")
    shard_results, bucket_results = (
        collect_sorted_rows(index.search(queries_df, 3, probes=4, by_bucket=by_bucket))
        for by_bucket in (False, True)
    )
    assert shard_results == bucket_results and len(bucket_results) == 180
    assert [vec_id for query_id, _, vec_id, _ in bucket_results if query_id == 15] == [
        0,
        3,
        6,
    ]


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [np.nan, 1.0],
        [-np.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (3, [1e300, 0.0]),
        (2, [1e-300, 0.0]),
        (2, [1e-300, 0.0]),
        (1, [-3.0, 4.0]),
    ]
    vectors_df = with_conflicting_columns(
        frame(
            spark,
            VECTOR_SCHEMA,
            [*valid_rows, *enumerate(invalid_vectors, start=10), (None, [1.0, 0.0])],
        )
    )
    results_df = VectorIndex(vectors_df).search(
        vectors_df.filter("vec_id IN (0, 2) OR vec_id >= 10"), 5
    )
    assert collect_sorted_rows(results_df) == [
        *[(0, 1, 2, 1.0), (0, 2, 3, 1.0), (0, 3, 1, -0.6)],
        *[(2, 1, 0, 1.0), (2, 2, 3, 1.0), (2, 3, 1, pytest.approx(-0.6))],
    ]


@pytest.mark.parametrize("listed", [[], [(0, [1.0])]])
def test_empty_or_single_row_index_returns_no_neighbours(spark, listed):
    vectors_df = frame(spark, VECTOR_SCHEMA, listed)
    assert VectorIndex(vectors_df).search(vectors_df, 5).collect() == []


def test_recall_on_generated_embeddings(spark):
    sf_dir = get_data_dir("sf0.1")
    embedding_rows = collect_sorted_rows(
        queries.read_corpus_table(spark, sf_dir, "embeddings"), "vec_id", "embedding"
    )
    vectors = np.array([embedding for _, embedding in embedding_rows])
    results = queries.nearest_embeddings(spark, sf_dir).collect()
    ground_truth = list(brute_force_knn(vectors, list(range(0, len(vectors), 50)), 5))
    assert (
        len(results) == len(ground_truth)
        and compute_recall(results, ground_truth) >= 0.9
    )
    unit_vectors = l2_normalize(vectors)
    assert [row.score for row in results] == pytest.approx(
        [unit_vectors[row[0]] @ unit_vectors[row[2]] for row in results], abs=1e-14
    )
