import math
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    make_edge_case_documents,
)
from tests.support import collect_sorted_rows
from tunemart.llm import queries
from tunemart.llm.mixing import (
    RESOLUTION,
    build_fair_schedule,
    mix_sources,
    compute_temperature_weights,
    to_integer_shares,
)


def create_corpus(spark, **source_sizes):
    return create_documents_df(
        spark,
        [
            {"source": source}
            for source, size in source_sizes.items()
            for _ in range(size)
        ],
    )


def assert_proportional_mix(rows):
    """Assert that slots are contiguous, blocks fall in their windows, and each source deviates from its share by under one block."""
    scheduled_rows = [row for row in rows if row.slot is not None]
    assert len({(row.slot, row.place) for row in scheduled_rows}) == len(scheduled_rows)
    assert all(row.release <= row.slot < row.deadline for row in scheduled_rows)
    weights = {row.source: row.target_weight for row in scheduled_rows}
    block_counts = Counter()
    for elapsed_slots, (slot, source) in enumerate(
        sorted({(row.slot, row.source) for row in scheduled_rows}), start=1
    ):
        block_counts[source] += 1
        assert slot == elapsed_slots - 1
        assert all(
            abs(block_counts[name] - weight * elapsed_slots) < 1
            for name, weight in weights.items()
        )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 60), min_size=1, max_size=12))
def test_schedule_deviates_from_shares_by_less_than_one_block(shares):
    period = sum(shares)
    schedule = build_fair_schedule(shares)
    assert sorted(slot for source_slots in schedule for slot in source_slots) == list(
        range(period)
    )
    for share, source_slots in zip(shares, schedule, strict=True):
        assert all(
            abs(
                sum(slot < elapsed_slots for slot in source_slots) * period
                - share * elapsed_slots
            )
            < period
            for elapsed_slots in range(period)
        )


def test_mix_ends_when_a_source_is_exhausted(spark):
    weights = {"web": 5, "books": 3, "code": 2, "spam": 0, "absent": 9}
    rows = mix_sources(
        create_corpus(spark, web=900, books=120, code=200, spam=5, unlisted=5), weights
    ).collect()
    assert len(rows) == 1230
    assert_proportional_mix(rows)
    scheduled_counts = Counter(row.source for row in rows if row.slot is not None)
    assert scheduled_counts == pytest.approx(
        {"web": 200, "books": 120, "code": 80}, abs=4
    )


def test_proportions_hold_over_many_periods_and_epochs(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "if(id % 10 = 0, 'rare', 'hot') AS source"
    )
    rows = mix_sources(
        docs, {"hot": 0.6283, "rare": 0.3717}, block_size=1, epochs=3
    ).collect()
    assert_proportional_mix(rows)
    assert set(
        Counter(row.doc_id for row in rows if row.source == "rare").values()
    ) == {3}


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(1, 8_000), min_size=1, max_size=12),
    st.sampled_from([1, 3, 1e-4, 1e9]),
)
def test_integer_ratio_weights_are_preserved_exactly(shares, divisor):
    assert to_integer_shares([share / divisor for share in shares]) == [
        share // math.gcd(*shares) for share in shares
    ]


def test_irrational_weights_round_down_by_less_than_one_slot():
    weights = [math.pi, math.e, 1e-9]
    for share, weight in zip(to_integer_shares(weights), weights, strict=True):
        assert 0 <= weight / sum(weights) * RESOLUTION - share < 1


def test_long_mix_does_not_drift_with_repeating_decimal_weights(spark):
    docs = spark.range(140_000).selectExpr(
        "id AS doc_id", "int(log2(id % 7 + 1.5)) AS source"
    )
    rows = mix_sources(docs, {0: 1, 1: 2, 2: 4}, block_size=1).collect()
    assert {row.source: row.target_weight for row in rows} == {
        0: 1 / 7,
        1: 2 / 7,
        2: 4 / 7,
    }
    assert all(row.slot is not None for row in rows)
    assert_proportional_mix(rows)


def test_schedules_every_small_source_at_high_cardinality(spark):
    docs = spark.range(36_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, -1, id div 3) AS source"
    )
    scheduled_df = mix_sources(docs, block_size=1).dropna(subset="slot")
    assert scheduled_df.select("source").distinct().count() == 12_001


def test_order_depends_on_seed_not_partitioning(spark):
    docs = create_corpus(spark, a=40, b=20)
    mixed_dfs = [
        mix_sources(docs),
        mix_sources(docs.repartition(5)),
        mix_sources(docs, seed=1),
    ]
    baseline, repartitioned, reseeded = (
        collect_sorted_rows(mixed_df, "doc_id", "slot", "place")
        for mixed_df in mixed_dfs
    )
    assert baseline == repartitioned != reseeded


def test_tiny_source_does_not_truncate_mix(spark):
    assert compute_temperature_weights({"a": 900, "b": 400}) == pytest.approx(
        {"a": 0.6, "b": 0.4}
    )
    docs = spark.range(40_000).selectExpr(
        "id AS doc_id", "if(id = 0, 'tiny', if(id < 9, 'small', 'hot')) AS source"
    )
    scheduled_counts = dict(
        collect_sorted_rows(
            mix_sources(docs).dropna(subset="slot").groupBy("source").count()
        )
    )
    assert (scheduled_counts["tiny"], scheduled_counts["small"]) == (
        1,
        8,
    ) and scheduled_counts["hot"] >= 29_900


def test_mix_handles_edge_case_rows(odd, nothing):
    mixed_df = mix_sources(odd, block_size=1)
    rows = mixed_df.drop("text").collect()
    assert len(rows) == len(make_edge_case_documents())
    assert None in {row.source for row in rows if row.slot is not None}
    assert_proportional_mix(rows)
    assert_conflicting_columns_preserved(mixed_df)
    assert mix_sources(nothing).collect() == []
    assert mix_sources(odd, {"unknown": 1}).filter("slot IS NOT NULL").isEmpty()


def test_generated_corpus_mix_is_proportional(spark, generated):
    assert_proportional_mix(queries.source_mix(spark, generated).collect())
