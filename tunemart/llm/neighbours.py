"""Approximate nearest neighbour search by cosine similarity: multiprobe cross-polytope LSH with exact reranking.

Queries and candidates are cogrouped into tasks of bounded size, each returning only the top k per query. Two
partitioning strategies give the same result, and a search picks the one that shuffles fewer vectors:

- By shard. The index is hash-partitioned by id, and each query block is replicated to every shard to probe its
  hash tables. Vectors are not replicated per table, which is cheaper up to a few million rows.
- By bucket. Each vector is replicated to its bucket in every table, and each query only to the buckets it probes.
  Buckets with many rows or queries are split on both sides, so dense clusters do not cause task skew.

Identical vectors have equal scores, and ties are broken by the smaller id. Keeping only the smallest few ids of each
vector therefore leaves the results unchanged and avoids comparing all its duplicates with each other.

The number of probes needed depends on how clustered the vectors are. It is tuned by computing the ground truth for
a bounded sample by brute force, then choosing the fewest probes that reach the target recall on that sample.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunemart.llm.cross_polytope import (
    NUM_BUCKETS,
    MIN_HASHES,
    CrossPolytopeHash,
    HashTables,
)
from tunemart.llm.words import flatten_lists
from tunemart.operators.joins import lookup_join, disable_broadcast
from tunemart.operators.ranking import top_n_per_key
from tunemart.session import materialize, ship_library, repartition_across_cores

TARGET_RECALL = 0.98
TUNING_QUERIES = 200

# Maximum vector components per shard or block. A small index is still split into a few shards, to use all cores.
VALUES_PER_TASK = 4_000_000
FEW_SHARDS, SMALLEST_SHARD = 12, 2_000

_PROBES_PER_BATCH = 1 << 20

log = logging.getLogger(__name__)


class VectorIndex:
    """A nearest neighbour index over rows of `vec_id` and `embedding`.

    Index and query rows are dropped if their id or vector is null, or if the vector is zero, has a null or
    non-finite component, or does not match the index's most common dimension. Other columns are ignored. By default,
    larger indexes use finer-grained hash tables.
    """

    def __init__(
        self,
        vectors: DataFrame,
        hashing: CrossPolytopeHash | None = None,
        task_values: int = VALUES_PER_TASK,
    ):
        ship_library(vectors.sparkSession)
        dimension_counts = (
            _filter_valid_vectors(vectors)
            .groupBy(F.size("embedding").alias("dimension"))
            .count()
        )
        self._dimension, self._size = dimension_counts.orderBy(
            F.desc("count"), "dimension"
        ).first() or (1, 0)
        self._hashing = hashing or CrossPolytopeHash.for_rows(self._size)
        self._task_rows = max(
            task_values // (self._dimension + self._hashing.tables), 1
        )
        self._shards = max(
            self._tasks_for(self._size), min(FEW_SHARDS, self._size // SMALLEST_SHARD)
        )
        self._vectors = self._taking_part(vectors)

    def search(
        self,
        queries: DataFrame,
        k: int,
        probes: int | None = None,
        by_bucket: bool | None = None,
    ) -> DataFrame:
        """Return the approximate `k` nearest neighbours of each query, excluding rows with the query's own id.

        The columns are `query_id`, `rank` (1-based), `vec_id` and `score` (double-precision cosine similarity). Ties
        are broken by the smaller id. Duplicate id pairs keep only their highest score. A query with fewer than `k`
        candidates falls back to brute force, so it gets fewer than `k` results only if the index is too small.
        `probes` is the number of buckets probed per table and defaults to the result of `tune`. `by_bucket`
        overrides the choice of partitioning strategy.
        """
        probes = min(probes or self.tune(k)[0], NUM_BUCKETS)
        queries = self._taking_part(queries)
        num_queries = queries.count()
        if by_bucket is None:
            shard_shuffle_rows = (
                self._size * self._tasks_for(num_queries) + num_queries * self._shards
            )
            by_bucket = (
                self._hashing.tables * (self._size + num_queries * probes)
                < shard_shuffle_rows
            )
        # Keep k + 1 ids per vector, because one may be the query's own.
        indexed = _limit_duplicate_vectors(self._vectors, k + 1)
        if by_bucket:
            candidates = self._by_bucket(indexed, queries, k, probes)
        else:
            candidates = self._by_shard(indexed, queries, num_queries, k, probes)
        top_k = materialize(_rank_top_k(candidates, k))
        incomplete = materialize(
            queries.join(
                top_k.filter(F.col("rank") == k),
                queries.vec_id == top_k.query_id,
                "anti",
            )
        )
        if incomplete.isEmpty():
            return top_k
        return top_k.join(
            incomplete, top_k.query_id == incomplete.vec_id, "anti"
        ).union(self.exact_search(incomplete, k))

    def exact_search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the exact `k` nearest neighbours by brute force, in the same format as `search`."""
        queries = self._taking_part(queries)
        return _rank_top_k(
            self._by_shard(self._vectors, queries, queries.count(), k, probes=None), k
        )

    def tune(
        self,
        k: int,
        target_recall: float = TARGET_RECALL,
        sample_size: int = TUNING_QUERIES,
    ) -> tuple[int, float]:
        """Return the fewest probes that reach the target recall on `sample_size` index rows, and the measured recall.

        If even `NUM_BUCKETS` probes miss the target, the number of hashes per table is reduced, which also affects
        all later searches. The coarsest tables can be probed exhaustively, so the target is always reached.
        """
        sample = materialize(
            self._vectors.orderBy(F.xxhash64(F.lit("tuning"), "vec_id")).limit(
                sample_size
            )
        )
        ground_truth = (
            self.exact_search(sample, k).select("query_id", "vec_id").collect()
        )
        if not ground_truth:
            return 1, 1.0
        ids, pairs = np.unique(ground_truth, return_inverse=True)
        rows = (
            self._vectors.filter(f"vec_id IN ({', '.join(map(str, ids))})")
            .dropDuplicates(["vec_id"])
            .toArrow()
        )
        unit_vectors = _VectorMatrix(rows.sort_by("vec_id")).units
        while True:
            probes, recall = _tune_probe_count(
                self._hashing, unit_vectors, pairs.reshape(-1, 2), target_recall
            )
            log.info(
                "%d probes in tables of %d hashes have a recall of %.3f",
                probes,
                self._hashing.hashes,
                recall,
            )
            if recall >= target_recall or self._hashing.hashes == MIN_HASHES:
                return probes, recall
            self._hashing = replace(self._hashing, hashes=self._hashing.hashes - 1)

    def _taking_part(self, vectors: DataFrame) -> DataFrame:
        return _filter_valid_vectors(vectors).filter(
            F.size("embedding") == self._dimension
        )

    def _tasks_for(self, rows: int) -> int:
        return max(math.ceil(rows / self._task_rows), 1)

    def _by_shard(
        self,
        indexed: DataFrame,
        queries: DataFrame,
        num_queries: int,
        k: int,
        probes: int | None,
    ) -> DataFrame:
        split_counts = {
            "shards": F.lit(self._shards),
            "blocks": F.lit(self._tasks_for(num_queries)),
        }
        return _search_shards(
            indexed.withColumns(split_counts),
            queries.withColumns(split_counts),
            _Search(k, self._hashing, probes),
        )

    def _by_bucket(
        self, indexed: DataFrame, queries: DataFrame, k: int, probes: int
    ) -> DataFrame:
        def explode_buckets(rows: DataFrame, count: int) -> DataFrame:
            schema = f"{rows.schema.toDDL()}, buckets array<bigint>"
            hashed = materialize(
                rows.mapInArrow(partial(_with_buckets, self._hashing, count), schema)
            )
            return hashed.select(
                "vec_id", "embedding", F.explode("buckets").alias("bucket")
            )

        def count_splits(rows: DataFrame, column_name: str) -> DataFrame:
            return rows.groupBy("bucket").agg(
                F.ceil(F.count("*") / self._task_rows).alias(column_name)
            )

        index_rows, query_rows = explode_buckets(indexed, 1), explode_buckets(
            queries, probes
        )
        split_counts = materialize(
            disable_broadcast(count_splits(index_rows, "shards")).join(
                count_splits(query_rows, "blocks"), "bucket"
            )
        )
        index_rows, query_rows = (
            lookup_join(disable_broadcast(rows), split_counts, "bucket", "inner")
            for rows in (index_rows, query_rows)
        )
        return _search_shards(
            index_rows, query_rows, _Search(k, self._hashing, None), "bucket"
        )


def _limit_duplicate_vectors(vectors: DataFrame, count: int) -> DataFrame:
    """Keep the `count` smallest ids of each distinct vector. Spark applies the limit before the shuffle."""
    rank = F.dense_rank().over(
        Window.partitionBy(F.xxhash64("embedding"), "embedding").orderBy("vec_id")
    )
    return (
        vectors.withColumn("place", rank).filter(F.col("place") <= count).drop("place")
    )


def _tune_probe_count(
    hashing: CrossPolytopeHash,
    unit_vectors: np.ndarray,
    pairs: np.ndarray,
    share: float,
) -> tuple[int, float]:
    """Return the probe count that reaches a recall of `share` on `pairs`, capped at `NUM_BUCKETS`, and its recall."""
    query_rows, neighbour_rows = pairs.T
    unique_queries = np.unique(query_rows)
    index_buckets = hashing.buckets(unit_vectors)
    probes = 4
    while True:
        probed = zip(
            unique_queries,
            _iter_probe_batches(hashing, unit_vectors[unique_queries], probes),
            strict=True,
        )
        hits = sum(
            np.isin(index_buckets[neighbour_rows[query_rows == row]], buckets)
            .any(axis=1)
            .sum()
            for row, buckets in probed
        )
        if hits / len(pairs) >= share or probes == NUM_BUCKETS:
            return probes, float(hits / len(pairs))
        probes = min(probes * 3 // 2, NUM_BUCKETS)


def _hash_partition_id(count: Column) -> Column:
    return F.pmod(F.xxhash64("vec_id"), count).cast("int")


def _explode_partition_ids(count: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), count.cast("int") - 1))


def _search_shards(
    indexed: DataFrame, queries: DataFrame, search: _Search, *extra_keys: str
) -> DataFrame:
    """Hash-partition the index into `shards` and the queries into `blocks`, and search every (shard, block) pair."""
    shards = F.col("shards")
    blocks = F.col("blocks")
    keys = [*extra_keys, "shard", "block"]
    columns = [*extra_keys, "vec_id", "embedding"]
    indexed = indexed.select(
        *columns,
        _hash_partition_id(shards).alias("shard"),
        _explode_partition_ids(blocks).alias("block"),
    )
    queries = queries.select(
        *columns,
        _explode_partition_ids(shards).alias("shard"),
        _hash_partition_id(blocks).alias("block"),
    )
    cogrouped = (
        repartition_across_cores(indexed, *keys)
        .groupBy(*keys)
        .cogroup(repartition_across_cores(queries, *keys).groupBy(*keys))
    )
    return cogrouped.applyInArrow(
        lambda shard, block: search.best_of(shard, block),
        "query_id long, vec_id long, score double",
    )


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    pairs = candidates.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    ranked = top_n_per_key(pairs, ["query_id"], [F.desc("score"), "vec_id"], k)
    return ranked.selectExpr("query_id", "place AS rank", "vec_id", "score")


def _with_buckets(
    hashing: CrossPolytopeHash, probes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    batch_size = max(_PROBES_PER_BATCH // (probes * hashing.tables), 1)
    for rows in (
        batch[start : start + batch_size]
        for batch in batches
        for start in range(0, len(batch), batch_size)
    ):
        unit_vectors = _VectorMatrix(rows).units
        buckets = (
            hashing.buckets(unit_vectors)
            if probes == 1
            else hashing.probes(unit_vectors, probes)
        )
        yield rows.append_column("buckets", pa.array(list(buckets)))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_valid = "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    return vectors.select(F.col("vec_id").cast("long"), "embedding").filter(
        f"vec_id IS NOT NULL AND {is_valid}"
    )


def _iter_probe_batches(
    hashing: CrossPolytopeHash, unit_vectors: np.ndarray, probes: int
) -> Iterator[np.ndarray]:
    batch_size = max(_PROBES_PER_BATCH // (probes * hashing.tables), 1)
    for start in range(0, len(unit_vectors), batch_size):
        yield from hashing.probes(unit_vectors[start : start + batch_size], probes)


class _VectorMatrix:
    """Embeddings as a matrix. Rows are scaled by powers of two, which preserves cosines and avoids overflow in norms."""

    def __init__(self, rows: pa.Table | pa.RecordBatch):
        values = (
            flatten_lists(rows["embedding"])[0]
            .astype(np.float64)
            .reshape(len(rows), -1)
        )
        self.ids = rows["vec_id"].to_numpy()
        self.values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        self.norms = np.linalg.norm(self.values, axis=1)

    @property
    def units(self) -> np.ndarray:
        return (self.values / self.norms[:, None]).astype(np.float32)


@dataclass(frozen=True)
class _Search:
    """Top-k search of one shard for one query block. If `probes` is None, every row in the shard is a candidate."""

    k: int
    hashing: CrossPolytopeHash
    probes: int | None

    def best_of(self, shard: pa.Table, block: pa.Table) -> pa.Table:
        best_scores: dict[tuple[int, int], float] = {}
        if len(shard) and len(block):
            indexed = _VectorMatrix(shard.sort_by("vec_id"))
            queries = _VectorMatrix(block)
            # Over-fetch by the number of duplicate ids, so that k distinct ids remain after deduplication.
            limit = self.k + np.count_nonzero(np.diff(indexed.ids) == 0)
            for query, rows in enumerate(self._candidates(indexed, queries)):
                scores = (indexed.values[rows] * queries.values[query]).sum(axis=1) / (
                    indexed.norms[rows] * queries.norms[query]
                )
                for i in _top_k_indices(scores, limit):
                    pair = (queries.ids[query], indexed.ids[rows[i]])
                    best_scores[pair] = max(scores[i], best_scores.get(pair, -math.inf))
        query_ids, vec_ids = np.array(list(best_scores), np.int64).reshape(-1, 2).T
        return pa.table(
            {
                "query_id": query_ids,
                "vec_id": vec_ids,
                "score": np.array(list(best_scores.values()), float),
            }
        )

    def _candidates(
        self, indexed: _VectorMatrix, queries: _VectorMatrix
    ) -> Iterator[np.ndarray]:
        if self.probes is None:
            yield from (
                np.flatnonzero(indexed.ids != query_id) for query_id in queries.ids
            )
            return
        tables = HashTables(self.hashing, indexed.units)
        for query_id, buckets in zip(
            queries.ids,
            _iter_probe_batches(self.hashing, queries.units, self.probes),
            strict=True,
        ):
            rows = tables.rows_in(buckets)
            yield rows[indexed.ids[rows] != query_id]


def _top_k_indices(scores: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of the `count` highest scores, breaking ties by the lower index."""
    if len(scores) <= count:
        return np.arange(len(scores))
    candidates = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
    return candidates[np.argsort(-scores[candidates], kind="stable")[:count]]
