"""Small corpora for testing the corpus operators. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import frame

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names of the operators' intermediate and output columns, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "words",
        "lines",
        "line",
        "count",
        "size",
        "score",
        "kept",
        "toxic",
        "host",
        "site",
        "label",
        "rank",
        "length",
    ),
    *(
        "token",
        "node",
        "component",
        "document",
        "payload",
        "sha1",
        "_range",
        "_slice",
        "__rank",
        "a.b",
        "c d",
    ),
)


def generate_text(seed: int, num_words: int, vocab_size: int = 5_000) -> str:
    """Generate a single line of random synthetic words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def create_documents_df(
    spark: SparkSession, rows: Iterable[Mapping | str | None]
) -> DataFrame:
    """Create a documents DataFrame from texts or column mappings. `doc_id` defaults to the zero-based row index."""
    records = [row if isinstance(row, Mapping) else {"text": row} for row in rows]
    return frame(
        spark,
        DOCUMENT_SCHEMA,
        [
            {"doc_id": doc_id, "source": "site", **row}
            for doc_id, row in enumerate(records)
        ],
    )


def make_edge_case_documents() -> list[dict]:
    """Return documents covering nulls in every column, empty and very long texts, and duplicate texts, rows and ids."""
    texts = [
        None,
        "",
        " \t\r\n",
        "one",
        "Ünï ÇÖDÉ 𝄞 x \x00",
        generate_text(1, 120_000),
        "echo " * 30_000,
        "x" * 300_000,
    ]
    rows = [
        {"doc_id": doc_id, "text": text, "source": f"site{doc_id % 3}"}
        for doc_id, text in enumerate(texts)
    ]
    duplicate_row = {"doc_id": 20, "text": generate_text(2, 80), "source": "site0"}
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        {"doc_id": 21, "text": generate_text(2, 80), "source": None},
        {"doc_id": 22, "text": generate_text(3, 80), "source": "site1"},
        {"doc_id": 22, "text": generate_text(4, 80), "source": "site1"},
        {"doc_id": None, "text": generate_text(5, 80), "source": None},
        {"doc_id": -(2**63), "text": generate_text(6, 80), "source": ""},
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a column for each conflicting name, set to the sentinel value `mine`."""
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("mine")))


def assert_conflicting_columns_preserved(result_df: DataFrame) -> None:
    assert {
        value
        for row in result_df.select(
            *(f"`{name}`" for name in CONFLICTING_COLUMN_NAMES)
        ).collect()
        for value in row
    } == {"mine"}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
