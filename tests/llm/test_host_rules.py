import random
import re
from collections import Counter

import pytest

from tests.llm.support import (
    create_documents_df,
    make_edge_case_documents,
    get_physical_plan,
    generate_text,
)
from tests.support import frame, in_order, collect_sorted_rows
from tunemart.llm import queries
from tunemart.llm.host_rules import (
    extract_host,
    evaluate_host_quality,
    evaluate_document_quality,
    compute_text_statistics,
)

STATS_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_text_statistics(doc_id, text):
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_text_statistics_match_reference(spark):
    rng = random.Random(1)
    fragments = ["a", "b", "é𝄞", "#|", " ", " ", " ", "\n", "\r\n", "\v", " ", " "]
    texts = [
        "".join(rng.choices(fragments, k=rng.choice([3, 8, 40, 400])))
        for _ in range(300)
    ]
    expected = [reference_text_statistics(*row) for row in enumerate(texts)]
    assert (
        collect_sorted_rows(
            evaluate_document_quality(create_documents_df(spark, texts)), *STATS_COLUMNS
        )
        == expected
    )


def test_computes_statistics_for_each_edge_case_row(odd, nothing):
    expected = in_order(
        reference_text_statistics(row["doc_id"], row["text"])
        for row in make_edge_case_documents()
    )
    assert (
        collect_sorted_rows(evaluate_document_quality(odd), *STATS_COLUMNS) == expected
    )
    assert evaluate_document_quality(nothing).collect() == []


def test_rejects_low_quality_host_only_with_enough_samples(spark):
    def make_host_rows(host, num_good, num_bad):
        return [
            {"source": host, "text": text}
            for text in [generate_text(1, 60)] * num_good + ["$$$ " + "short"] * num_bad
        ]

    good_host_rows = [
        row for i in range(30) for row in make_host_rows(f"sound{i}", 18, 2)
    ]
    quality_df = evaluate_document_quality(
        create_documents_df(
            spark,
            [
                *good_host_rows,
                *make_host_rows("spam", 4, 26),
                *make_host_rows("new", 1, 2),
                *make_host_rows(None, 1, 30),
            ],
        )
    )
    kept_by_host = dict(
        collect_sorted_rows(quality_df.filter("NOT base_failed"), "host", "kept")
    )
    assert [host for host, kept in kept_by_host.items() if not kept] == ["spam"]
    assert kept_by_host["new"] and kept_by_host[None]
    assert quality_df.filter("base_failed AND kept").isEmpty()


def test_fitted_prior_approximates_true_prior(spark):
    rng = random.Random(2)
    failure_rates = [rng.betavariate(2, 6) for _ in range(1500)]
    rows = [
        (str(host), rng.random() < rate)
        for host, rate in enumerate(failure_rates)
        for _ in range(rng.randint(1, 40))
    ]
    host_quality_df = evaluate_host_quality(
        frame(
            spark, "host string, any_failed boolean", [*rows, *[("probe", True)] * 4]
        ),
        0.5,
    )
    assert host_quality_df.filter(
        "host = 'probe'"
    ).first().host_failure_rate == pytest.approx((4 + 2) / (4 + 8), abs=0.03)


def test_extracts_host_from_url(spark):
    urls_df = frame(
        spark,
        "url string",
        [("https://WWW.Example.org:8080/a?b",), ("not a url",), (None,)],
    )
    assert collect_sorted_rows(urls_df.select(extract_host("url"))) == [
        (None,),
        (None,),
        ("example.org",),
    ]


def test_computes_generated_corpus_statistics_in_one_pass_without_shuffle(
    spark, generated
):
    docs = queries.read_corpus_table(spark, generated, "documents")
    quality_df = queries.host_quality(spark, generated)
    assert collect_sorted_rows(quality_df, *STATS_COLUMNS) == [
        reference_text_statistics(*row)
        for row in collect_sorted_rows(docs, "doc_id", "text")
    ]
    assert quality_df.filter("kept = base_failed").isEmpty()
    assert not re.search(
        "Python|Arrow|Exchange", get_physical_plan(compute_text_statistics(docs))
    )
