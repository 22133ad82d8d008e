import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    make_edge_case_documents,
    get_physical_plan,
)
from tests.support import collect_sorted_rows
from tunemart.llm import queries
from tunemart.llm.sharding import assign_shards, write_shards


def assert_slots_are_contiguous(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_balances_shards_under_skew_and_splits_only_hot_key(spark):
    rng = random.Random(1)
    texts = ["hot " * 20] * 3000 + [
        f"{i} " * rng.randint(1, 40) for i in range(2000)
    ] * 3
    rows = assign_shards(create_documents_df(spark, texts), 8).collect()

    shard_sizes = Counter()
    shards_by_text = defaultdict(set)
    for row in rows:
        shard_sizes[row.shard] += len(row.text) + 8
        shards_by_text[row.text].add(row.shard)
    assert sorted(shard_sizes) == list(range(8))
    assert list(shard_sizes.values()) == pytest.approx(
        [shard_sizes.total() / 8] * 8, rel=0.02
    )
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        "hot " * 20
    ]
    assert_slots_are_contiguous(rows)


def test_orders_shards_by_custom_key_regardless_of_input_partitioning(spark):
    def build_sharded_df(num_partitions):
        ids_df = spark.range(0, 3000, 1, num_partitions).toDF("doc_id")
        return assign_shards(ids_df, 5, key=-F.col("doc_id"), size=F.col("doc_id") % 7)

    sorted_rows = collect_sorted_rows(build_sharded_df(1), "shard", "slot", "doc_id")
    assert [doc_id for *_, doc_id in sorted_rows] == list(reversed(range(3000)))
    assert (
        collect_sorted_rows(build_sharded_df(6), "shard", "slot", "doc_id")
        == sorted_rows
    )


def test_assigns_slots_to_all_edge_case_documents(odd, nothing):
    sharded_df = assign_shards(odd.withColumn("slot", F.lit("old")), 24)
    rows = sharded_df.select("shard", "slot").collect()
    assert len(rows) == len(make_edge_case_documents())
    assert_slots_are_contiguous(rows)
    assert_conflicting_columns_preserved(sharded_df)
    assert assign_shards(nothing, 24).collect() == []


def test_assigns_identical_rows_to_same_shard(spark):
    duplicates_df = create_documents_df(spark, [{"doc_id": 1, "text": "a"}] * 50)
    assert collect_sorted_rows(assign_shards(duplicates_df, 4), "shard", "slot") == [
        (2, slot) for slot in range(50)
    ]


def test_written_shards_are_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(create_documents_df(spark, map(str, range(200))), 2),
        str(tmp_path / "out"),
    )
    files = sorted((tmp_path / "out/shard=1").glob("*.parquet"))
    slots = [
        row.slot for file in files for row in spark.read.parquet(str(file)).collect()
    ]
    assert slots == list(range(len(slots))) and 90 < len(slots) < 110


def test_shard_manifest_for_generated_corpus(spark, generated):
    manifest_df = queries.document_shards(spark, generated)
    documents = collect_sorted_rows(
        queries.read_corpus_table(spark, generated, "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text in documents
    ]
    assert collect_sorted_rows(manifest_df, "doc_id", "size", "text_crc32") == expected

    shard_sizes = [
        size
        for _, size in collect_sorted_rows(manifest_df.groupBy("shard").sum("size"))
    ]
    assert shard_sizes == pytest.approx(
        [sum(shard_sizes) / 24] * 24, abs=max(size for _, size, _ in expected)
    )
    assert not re.search("Python|Arrow|SinglePartition", get_physical_plan(manifest_df))
