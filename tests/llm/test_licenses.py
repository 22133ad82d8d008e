import random
import re

import pytest

from tests.llm.support import (
    create_documents_df,
    make_edge_case_documents,
    get_physical_plan,
    generate_text,
)
from tests.support import in_order, collect_sorted_rows
from tunemart.llm import queries
from tunemart.llm.licenses import PHRASES, match_templates, scan_licenses

BASE_COLUMNS = ("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")


def split_words(text):
    return re.findall(
        r"[0-9a-z\x80-\U0010ffff]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def reference_license_scan(doc_id, text):
    words = split_words(text)
    matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start, word in enumerate(words)
        if phrase.startswith(word)
        and words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_matches_phrases_across_punctuation_and_lines_but_not_inside_words(spark):
    texts = [
        "CC-BY-NC, and UNDER the\nMIT_license; cc by nc",
        "thunder the mit license, under the mit licenses, écc by nc, under the MİT license",
        f"{generate_text(1, 50_000)} Apache License, Version 2.0",
        "under the",
    ]
    assert collect_sorted_rows(
        scan_licenses(create_documents_df(spark, texts)), *BASE_COLUMNS
    ) == [reference_license_scan(*row) for row in enumerate(texts)]


@pytest.mark.parametrize(
    "phrases", [{"ok": "ok"}, {"ok": "ok", "Éa": "upper", "éa": "lower"}]
)
def test_lowercases_only_ascii_letters(spark, phrases):
    scanned_df = scan_licenses(
        create_documents_df(spark, ["OK", "O\N{KELVIN SIGN}", "ÉA"]), phrases
    )
    assert collect_sorted_rows(scanned_df, "doc_id", "labels") == [
        (0, "ok"),
        (1, ""),
        (2, phrases.get("Éa", "")),
    ]


def test_templates_add_labels_for_reworded_and_wrapped_notices(spark):
    texts = [
        "Permission is granted, free of charge, to any\nperson obtaining a copy of this software.",
        "Under the MIT License.\nAll rights reserved.",
        "All of them.\nRights were reserved.",
        "Released under the BSD License. Licensed under CC BY 4.0.",
    ]
    scanned_rows = collect_sorted_rows(
        scan_licenses(create_documents_df(spark, texts)),
        "doc_id",
        "base_labels",
        "labels",
        "score",
    )
    assert scanned_rows[:2] == [
        (0, "", "mit", 14 / 15),
        (1, "mit", "all-rights-reserved,mit", 1),
    ]
    assert scanned_rows[2:] == [(2, "", "", 0), (3, "", "", 0)]


@pytest.mark.parametrize("tenths", [3, 7, 10])
def test_candidate_filters_have_no_false_negatives(spark, tenths):
    rng = random.Random(tenths)
    templates = {
        generate_text(-i, rng.randint(2, 12), 30): "label" for i in range(1, 25)
    }
    doc_blocks = [
        [
            generate_text(100 + 3 * doc_id + block_index, rng.randint(1, 25), 40)
            for block_index in range(3)
        ]
        for doc_id in range(100)
    ]
    expected = [
        (
            doc_id,
            block_index,
            template,
            len(template_words & set(block.split())) / len(template_words),
        )
        for doc_id, blocks in enumerate(doc_blocks)
        for block_index, block in enumerate(blocks)
        for template in templates
        if 10 * len((template_words := set(template.split())) & set(block.split()))
        >= tenths * len(template_words)
    ]
    matches_df = match_templates(
        create_documents_df(spark, map(".\n".join, doc_blocks)), templates, tenths / 10
    )
    assert expected and collect_sorted_rows(
        matches_df, "doc_id", "block", "template", "containment"
    ) == in_order(expected)


def test_scans_each_edge_case_row(spark, odd, nothing):
    expected = in_order(
        reference_license_scan(row["doc_id"], row["text"])
        for row in make_edge_case_documents()
    )
    assert collect_sorted_rows(scan_licenses(odd), *BASE_COLUMNS) == expected
    assert scan_licenses(nothing).collect() == []

    null_id_docs = create_documents_df(
        spark,
        [{"doc_id": None, "text": text} for text in ("CC BY-SA", "CC BY-SA", "other")],
    )
    assert collect_sorted_rows(scan_licenses(null_id_docs), "labels") == [
        ("",),
        ("cc-by-sa",),
        ("cc-by-sa",),
    ]
    assert (
        collect_sorted_rows(
            scan_licenses(null_id_docs, phrases={}, templates={"...": "none"}), "labels"
        )
        == [("",)] * 3
    )


def test_scans_generated_corpus_without_shuffling_text(spark, generated):
    docs = queries.read_corpus_table(spark, generated, "documents")
    scanned_rows = queries.license_scan(spark, generated).collect()
    doc_rows = collect_sorted_rows(docs, "doc_id", "text")
    assert in_order(row[: len(BASE_COLUMNS)] for row in scanned_rows) == [
        reference_license_scan(*row) for row in doc_rows
    ]
    assert {row.doc_id for row in scanned_rows if "gpl" in row.labels} >= {
        doc_id for doc_id, text in doc_rows if "GNU General Public License" in text
    }
    assert not re.search(
        "Python|Arrow|hashpartitioning", get_physical_plan(match_templates(docs))
    )
