from collections import defaultdict

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    make_edge_case_documents,
)
from tests.support import in_order, collect_sorted_rows
from tunemart.llm import queries
from tunemart.llm.boilerplate import (
    WHITESPACE,
    remove_boilerplate,
    was_only_boilerplate,
    find_cross_site_lines,
)


def reference_remove_boilerplate(rows, min_sites):
    sites_by_line = defaultdict(set)
    for _, text, source in rows:
        for line in (text or "").split("\n"):
            sites_by_line[line.strip(WHITESPACE)].add(source)
    boilerplate = {
        line
        for line, sites in sites_by_line.items()
        if line and len(sites) >= min_sites
    }
    return in_order(
        (
            doc_id,
            text
            and "\n".join(
                line
                for line in text.split("\n")
                if line.strip(WHITESPACE) not in boilerplate
            ),
        )
        for doc_id, text, _ in rows
    )


def test_threshold_counts_distinct_sites_not_occurrences(spark):
    rows = [
        {"source": "a", "text": "Menu\nchorus\nchorus\n\nchorus\nMenu"},
        {"source": "a", "text": "chorus\nshared by two"},
        {"source": "b", "text": "  Menu\r\nshared by two\n\n"},
        {"source": None, "text": "Menu\n"},
    ]
    cleaned_df = remove_boilerplate(create_documents_df(spark, rows), min_sites=3)
    assert collect_sorted_rows(
        cleaned_df, "doc_id", "text", "removed_lines", was_only_boilerplate()
    ) == [
        (0, "chorus\nchorus\n\nchorus", [0, 5], False),
        (1, "chorus\nshared by two", [], False),
        (2, "shared by two\n\n", [0], False),
        (3, "", [0], True),
    ]


def test_preserves_mirrored_article_and_removes_menu(spark):
    article = "Headline\nA story that every site carries"
    unique_texts = [f"What only site {site} has to say" for site in range(20)]
    rows = [
        {"source": str(i % 6), "text": f"Menu\n{text}"}
        for i, text in enumerate([article] * 6 + unique_texts)
    ]
    cleaned_df = remove_boilerplate(
        create_documents_df(spark, rows), spare_mirrors=True
    )
    assert collect_sorted_rows(cleaned_df, "doc_id", "text") == list(
        enumerate([article] * 6 + unique_texts)
    )


def test_removes_footer_from_large_duplicate_group(spark):
    # The articles and footer are synthetic test data.
    article = "Headline\nA story that every site carries"
    texts = (
        [article] * 200
        + [f"What only page {page} has to say" for page in range(10)]
        + ["Hi", ""]
    )
    rows = [
        {"source": str(i % 6), "text": f"{text}\nSubscribe"}
        for i, text in enumerate(texts)
    ]
    cleaned_df = remove_boilerplate(
        create_documents_df(spark, rows), spare_mirrors=True
    )
    assert collect_sorted_rows(cleaned_df, "doc_id", "text") == list(enumerate(texts))


def test_preserves_mirrored_line_only_in_mirrors(spark):
    # The articles are synthetic test data.
    article = "Headline\nA story that every site carries"
    unique_text = "What only one page has to say"
    rows = [
        {"source": str(i % 6), "text": text}
        for i, text in enumerate([article] * 20 + [f"Headline\n{unique_text}"])
    ]
    cleaned_df = remove_boilerplate(
        create_documents_df(spark, rows), spare_mirrors=True
    )
    assert collect_sorted_rows(cleaned_df, "doc_id", "text") == list(
        enumerate([article] * 20 + [unique_text])
    )


def test_threshold_is_exact_with_low_precision_sketches(spark):
    # Line n appears on n sites, twice on each.
    lines_df = spark.range(1, 700).selectExpr(
        "id AS line_hash", "0 AS line_check", "explode(sequence(0, 2 * id - 1)) AS site"
    )
    cross_site_df = find_cross_site_lines(
        lines_df.withColumn(
            "site", lines_df.site % lines_df.line_hash + 1000 * lines_df.line_hash
        ),
        300,
        6,
    )
    assert collect_sorted_rows(cross_site_df, "line_hash") == [
        (line_hash,) for line_hash in range(300, 700)
    ]


def test_cleans_each_edge_case_row_independently(odd, nothing):
    cleaned_df = remove_boilerplate(odd, min_sites=2)
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in make_edge_case_documents()
    ]
    assert collect_sorted_rows(
        cleaned_df, "doc_id", "text"
    ) == reference_remove_boilerplate(rows, 2)
    assert cleaned_df.columns == [*odd.columns, "removed_lines"]
    assert_conflicting_columns_preserved(cleaned_df)
    assert remove_boilerplate(nothing).collect() == []


def test_generated_corpus_matches_reference(spark, generated):
    rows = collect_sorted_rows(
        queries.read_corpus_table(spark, generated, "documents"),
        "doc_id",
        "text",
        "source",
    )
    assert collect_sorted_rows(
        queries.boilerplate_removal(spark, generated), "doc_id", "text"
    ) == reference_remove_boilerplate(rows, 5)
