import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows
from tunemart.llm.columns import (
    MIN_HASH_BUCKETS,
    ROWS_PER_HASH_BUCKET,
    hash_prefix_bucket,
    with_rank,
)


def test_bucket_size_is_bounded_for_any_group_size(spark):
    max_hash = F.lit(2**63 - 1)
    group_sizes = [0, 1_000, 10**8, 10**12]
    bucket_counts = [
        2 * (bucket + 1)
        for bucket in spark.range(1)
        .select([hash_prefix_bucket(max_hash, F.lit(n)) for n in group_sizes])
        .first()
    ]
    assert bucket_counts[:2] == [MIN_HASH_BUCKETS] * 2
    assert all(
        ROWS_PER_HASH_BUCKET / 2 < size / count <= ROWS_PER_HASH_BUCKET
        for size, count in zip(group_sizes[2:], bucket_counts[2:], strict=True)
    )


@pytest.mark.parametrize("group_rows", ["1000", "pow(10, 4 * kind + 4)"])
def test_ranks_follow_hash_order_regardless_of_bucketing(spark, group_rows):
    df = spark.range(3_000).selectExpr("id % 3 AS kind", "xxhash64(id div 6) AS hash")
    ranked_rows = collect_sorted_rows(
        with_rank(df, "rank", "kind", F.col("hash"), F.expr(group_rows)),
        "kind",
        "hash",
        "rank",
    )
    assert [rank for *_, rank in ranked_rows] == list(range(1_000)) * 3
