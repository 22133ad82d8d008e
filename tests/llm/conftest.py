import pytest

from tests.llm.support import (
    create_documents_df,
    make_edge_case_documents,
    with_conflicting_columns,
)


@pytest.fixture
def odd(spark):
    """Return the edge-case documents with extra columns whose names conflict with operator columns."""
    return with_conflicting_columns(
        create_documents_df(spark, make_edge_case_documents())
    )


@pytest.fixture
def nothing(spark):
    return create_documents_df(spark, [])
