"""End-to-end tests for the corpus pipeline. The toxic examples are synthetic."""

import pytest

import corpus_pipeline
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import frame, collect_sorted_rows
from tunemart.session import materialize

FOOTER = "Subscribe to our newsletter"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write a corpus where IDs 100-299 are clean, 300-329 toxic, 330-339 near-duplicates and 340 only a footer."""
    texts = [f"{generate_text(seed, 90)}\n{FOOTER}" for seed in range(100, 300)]
    texts += [f"{generate_text(seed, 40)} blockhead" for seed in range(300, 330)]
    texts += [f"{generate_text(seed, 90)} again" for seed in range(100, 110)] + [FOOTER]
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "source": f"site{max(doc_id % 12, 6)}",
            "n_chars": len(text),
        }
        for doc_id, text in enumerate(texts, start=100)
    ]
    path = tmp_path_factory.mktemp("corpus")
    with_conflicting_columns(
        create_documents_df(spark, rows + make_edge_case_documents())
    ).write.parquet(f"{path}/documents.parquet")
    labels = [(doc_id, int(doc_id >= 300)) for doc_id in range(100, 330)]
    frame(spark, "doc_id bigint, toxic int", labels).write.parquet(
        f"{path}/labels.parquet"
    )
    return str(path)


def test_each_stage_returns_expected_rows_and_preserves_document_columns(spark, folder):
    documents_df = spark.read.parquet(f"{folder}/documents.parquet")
    results, df = {}, documents_df
    for name, stage in corpus_pipeline.STAGES:
        df = results[name] = materialize(stage(spark, df, folder))
    ids_by_stage = {
        name: {
            row[0] for row in collect_sorted_rows(df.filter("doc_id >= 100"), "doc_id")
        }
        for name, df in results.items()
    }

    clean_ids = set(range(100, 300))
    assert ids_by_stage["toxicity"] == clean_ids | set(range(330, 341))
    assert ids_by_stage["line_dedup"] == clean_ids | set(range(330, 340))
    assert (
        results["line_dedup"]
        .filter(f"text LIKE '%{FOOTER}' OR n_chars != length(text)")
        .isEmpty()
    )
    assert ids_by_stage["near_dedup"] == clean_ids
    assert (
        len(ids_by_stage["mixing"]) >= 140
        and sum(doc_id % 12 <= 6 for doc_id in ids_by_stage["mixing"]) < 90
    )
    assert ids_by_stage["packing"] == ids_by_stage["mixing"]
    assert all(
        results[name].dtypes == documents_df.dtypes
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert_conflicting_columns_preserved(results["mixing"])


def test_empty_corpus_produces_no_sequences(spark, nothing, tmp_path):
    nothing.write.parquet(f"{tmp_path}/documents.parquet")
    frame(spark, "doc_id bigint, toxic int", []).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
