import itertools
import math
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.support import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
)
from tests.support import in_order, collect_sorted_rows
from tunemart.llm import queries
from tunemart.llm.configurations import (
    pack_best_fit_decreasing,
    solve_bounded_knapsack,
    iter_fractional_packings,
    plan_packing,
)
from tunemart.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from tunemart.llm.tokens import Encoder


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(get_tokenizer_path(queries.TOKENIZER_FILE))


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return Encoder(tokenizer.to_str(), by_word=True)


def reference_token_chunks(tokenizer, rows, capacity=2048):
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


def count_sequences(rows, capacity=2048):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


FRAGMENTS = st.sampled_from(
    ["a", "'s", " ", "\n", "́", "Σ", " ", "\x1c", "<|endoftext|>", "İ", "7", "!"]
)


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text() | st.lists(FRAGMENTS).map("".join), min_size=1))
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    actual = [ids[start:end].tolist() for start, end in itertools.pairwise(offsets)]
    assert actual == [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@settings(deadline=None, database=None)
@given(
    st.dictionaries(
        st.integers(1, 24),
        st.tuples(st.integers(1, 50), st.integers(1, 3)),
        min_size=1,
        max_size=7,
    )
)
def test_bounded_knapsack_matches_brute_force(items):
    prices, available = np.zeros(25), np.zeros(25)
    prices[list(items)], available[list(items)] = zip(*items.values())
    choices = np.array(
        list(itertools.product(*(range(count + 1) for _, count in items.values())))
    )
    optimal_value = (choices @ prices[list(items)])[choices @ list(items) <= 24].max()

    solution = solve_bounded_knapsack(prices, available)
    assert sum(solution) <= 24 and all(
        copies <= available[length] for length, copies in Counter(solution).items()
    )
    assert prices[list(solution)].sum() == optimal_value


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([0, 0, 1, 2, 7, 1000, 10**11 + 1]), min_size=1, max_size=40
    )
)
def test_packing_plan_meets_demand_exactly(counts):
    packed_counts = Counter()
    for configuration, num_sequences in plan_packing(np.array([0, *counts])).items():
        assert 0 < sum(configuration) <= len(counts)
        for length in configuration:
            packed_counts[length] += num_sequences
    assert [packed_counts[length] for length in range(1, len(counts) + 1)] == counts


def test_packing_plan_is_optimal_on_adversarial_input_for_best_fit():
    demand = np.zeros(2049, np.int64)
    demand[[1034, 532, 522, 492]] = [600, 600, 600, 1200]
    assert (plan_packing(demand).total(), len(pack_best_fit_decreasing(demand))) == (
        900,
        1100,
    )


@pytest.mark.parametrize("count", [3, 3000, 10**11])
def test_packing_plan_pairs_short_and_long_chunks_to_minimize_sequence_count(count):
    demand = np.zeros(2049, np.int64)
    demand[[1100, 680]] = count
    assert plan_packing(demand) == {(1100, 680): count}


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 50), min_size=1, max_size=40))
def test_packing_plan_is_never_worse_than_best_fit(counts):
    demand = np.array([0, *counts])
    assert plan_packing(demand).total() <= len(pack_best_fit_decreasing(demand))


def test_fractional_solution_and_lower_bound_converge_from_poor_initial_plan():
    demand = np.zeros(2049, np.int64)
    demand[[1100, 680]] = [3000, 6000]
    initial_plan = Counter({(1100,): 3000, (680,): 6000})
    for solution, lower_bound in itertools.islice(
        iter_fractional_packings(demand, initial_plan), 15
    ):
        assert lower_bound - 1e-6 <= 4000 <= solution.total() + 1e-6
    assert solution.total() <= 1.002 * lower_bound


def test_packed_sequences_decode_to_original_texts(spark):
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json")
    texts = [f"{generate_text(seed, 3 * seed)}\n  Ünï" for seed in range(40)]
    packed_df = pack_chunks(
        tokenize_and_chunk(
            create_documents_df(spark, texts), tokenizer_path, 64, end_id=50256
        ),
        64,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    ids_by_doc = defaultdict(list)
    for row in packed_df.orderBy("doc_id", "piece").collect():
        ids_by_doc[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
    assert (
        Tokenizer.from_file(tokenizer_path).decode_batch(list(ids_by_doc.values()))
        == texts
    )
    with pytest.raises(ValueError, match="white space"):
        tokenize_and_chunk(
            create_documents_df(spark, texts), tokenizer_path, by_word=True
        )


def test_packs_all_edge_case_documents(tokenizer, odd, nothing):
    packed_df = pack_chunks(
        queries.build_token_chunks(odd).withColumns(
            {"offset": F.lit("old"), "_rank": F.lit("mine")}
        )
    )
    expected = reference_token_chunks(
        tokenizer, [(row["doc_id"], row["text"]) for row in make_edge_case_documents()]
    )
    assert collect_sorted_rows(
        packed_df, "doc_id", "piece", "start", "length", "ids"
    ) == in_order(expected)
    assert count_sequences(packed_df.filter("_rank = 'mine'").collect())
    assert pack_chunks(queries.build_token_chunks(nothing)).collect() == []
    with pytest.raises(ValueError, match="no length from 1 to 16"):
        pack_chunks(packed_df, 16)


def test_packs_generated_corpus_with_minimal_padding(spark, generated, tokenizer):
    rows = queries.packed_sequences(spark, generated).collect()
    documents = collect_sorted_rows(
        queries.read_corpus_table(spark, generated, "documents"), "doc_id", "text"
    )
    expected = [
        (*metadata, zlib.crc32(ids))
        for *metadata, ids in reference_token_chunks(tokenizer, documents)
    ]
    assert in_order(row[:5] for row in rows) == expected
    assert (
        count_sequences(rows) <= math.ceil(sum(row.length for row in rows) / 2048) + 1
    )
