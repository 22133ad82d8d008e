"""Tests for the toxicity classifier. The toxic examples are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_data_dir, frame, collect_sorted_rows
from tunemart.llm import queries
from tunemart.llm.toxicity import DISCOUNT, kneser_ney, train_toxicity_model

LABEL_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    clean_texts = [generate_text(seed, 60, 300) for seed in range(200)]
    toxic_texts = [
        f"{generate_text(seed, 30, 300)} blockhead {generate_text(-seed, 30, 300)} grumbl{seed}"
        for seed in range(200, 240)
    ]
    labels_df = frame(
        spark, LABEL_SCHEMA, [(doc_id, int(doc_id >= 200)) for doc_id in range(240)]
    )
    return train_toxicity_model(
        with_conflicting_columns(create_documents_df(spark, clean_texts + toxic_texts)),
        labels_df,
    )


def score_texts(spark, model, texts):
    return [
        score
        for _, score in collect_sorted_rows(
            model.score(create_documents_df(spark, texts)), "doc_id", "score"
        )
    ]


def test_kneser_ney_matches_reference_formula_and_sums_to_one():
    counts = np.random.default_rng(1).poisson(0.7, (2, 6, 6)).astype(float)
    counts[0, 3] = 0
    probabilities = kneser_ney(counts)
    assert probabilities.sum(axis=2) == pytest.approx(np.ones((2, 6)))

    pooled_counts = [
        1 + sum(counts[:, prev_word, word].any() for prev_word in range(6))
        for word in range(6)
    ]
    for label, prev_word, word in np.ndindex(2, 6, 6):
        continuation_counts = [
            np.count_nonzero(counts[label, :, next_word]) for next_word in range(6)
        ]
        backoff_mass = (
            DISCOUNT
            * np.count_nonzero(continuation_counts)
            * pooled_counts[word]
            / sum(pooled_counts)
        )
        expected = (max(continuation_counts[word] - DISCOUNT, 0) + backoff_mass) / sum(
            continuation_counts
        )
        if (row := counts[label, prev_word]).any():
            expected = (
                max(row[word] - DISCOUNT, 0)
                + DISCOUNT * np.count_nonzero(row) * expected
            ) / row.sum()
        assert probabilities[label, prev_word, word] == pytest.approx(expected)


def test_detects_insults_case_insensitively_and_in_unseen_forms(spark, model):
    clean_text = generate_text(1000, 40, 300)
    assert (
        min(
            score_texts(
                spark, model, [f"{clean_text},BLOCKHEAD!", f"grumblers {clean_text}"]
            )
        )
        > 0.7
    )
    assert (
        max(
            score_texts(
                spark,
                model,
                [clean_text, "words never seen before", "w1 " * 500, "", None, "?!"],
            )
        )
        < 0.3
    )


def test_score_uses_full_text_and_is_length_normalized(spark, model):
    insults = " ".join(f"w{i} blockhead" for i in range(3000))
    toxic_suffix_score, diluted_score = score_texts(
        spark,
        model,
        [
            f"{generate_text(1, 60_000, 300)} {insults}",
            f"blockhead {generate_text(1, 60_000, 300)}",
        ],
    )
    assert toxic_suffix_score > 0.7 and diluted_score < 0.3


def test_repeating_text_does_not_change_prediction(spark, model):
    clean_text = f"{generate_text(1000, 40, 300)} "
    toxic_text = f"{clean_text}blockhead "
    assert (
        min(
            score_texts(
                spark, model, [toxic_text * repeats for repeats in (1, 5, 20, 500)]
            )
        )
        > 0.7
    )
    assert (
        max(
            score_texts(
                spark, model, [clean_text * repeats for repeats in (1, 5, 20, 500)]
            )
        )
        < 0.3
    )
    assert (
        score_texts(
            spark, model, [generate_text(1, 5000, 300) + " w1 blockhead" * 300]
        )[0]
        > 0.7
    )


def test_retains_all_discriminative_words_in_large_vocabulary(spark):
    insults = [f"{i:04}oaf" for i in range(3000)]
    clean_texts = [generate_text(seed, 1000, 50_000) for seed in range(100)]
    toxic_texts = [
        " ".join(np.random.default_rng(seed).permutation(insults)) for seed in range(12)
    ]
    labels_df = frame(
        spark, LABEL_SCHEMA, [(doc_id, int(doc_id >= 100)) for doc_id in range(112)]
    )
    trained_model = train_toxicity_model(
        create_documents_df(spark, clean_texts + toxic_texts), labels_df
    )
    assert set(insults) <= set(trained_model.symbols.to_pylist())
    assert len(trained_model.log_ratios.keys) <= sum(
        len(text.split()) for text in clean_texts + toxic_texts
    )
    toxic_score, clean_score = score_texts(
        spark, trained_model, [" ".join(insults[-20:]), generate_text(1000, 20, 50_000)]
    )
    assert toxic_score > 0.7 and clean_score < 0.3


@pytest.mark.parametrize(
    "labels",
    [
        [],
        [(3, 0)],
        [(0, 1), (1, 0)],
        [(20, 1), (20, 0), (None, 1), (4, None), (5, 0), (6, 1), (99, 1)],
    ],
)
def test_scores_every_row_with_edge_case_documents_and_labels(spark, odd, labels):
    scores = collect_sorted_rows(
        train_toxicity_model(odd, frame(spark, LABEL_SCHEMA, labels)).score(odd),
        "score",
    )
    assert len(scores) == len(make_edge_case_documents()) and all(
        0 <= score <= 1 for (score,) in scores
    )
    assert len(set(scores)) == 1 or len(labels) > 2


def test_empty_corpus_produces_no_scores(spark, nothing):
    assert (
        train_toxicity_model(nothing, frame(spark, LABEL_SCHEMA, [(1, 1)]))
        .score(nothing)
        .collect()
        == []
    )


def test_held_out_precision_and_recall_on_generated_corpus(spark):
    data_dir = get_data_dir("sf0.1")
    scored_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    labeled_df = scored_df.join(
        queries.read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    true_positives, predicted_positives, actual_positives = labeled_df.agg(
        F.expr("sum(predicted * toxic)"), F.sum("predicted"), F.sum("toxic")
    ).first()
    assert (
        true_positives / predicted_positives > 0.95
        and true_positives / actual_positives > 0.85
    )
