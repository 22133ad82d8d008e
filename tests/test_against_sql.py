"""Compare every exact query with its reference SQL on generated, edge-case and empty tables.

The reference SQL for `some_query` is `SOME_QUERY_SQL` in the sibling `duckdb_sql` module.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target

from tests.support import assert_matches_sql, write_tables
from tunemart.analytics import duckdb_sql as analytics_sql
from tunemart.cli import get_named_queries
from tunemart.errors import MissingFeedError, QualityGateError
from tunemart.models import duckdb_sql as models_sql
from tunemart.plans import duckdb_sql as plans_sql
from tunemart.quality import duckdb_sql as quality_sql
from tunemart.streaming import duckdb_sql as streaming_sql

QUERIES = get_named_queries()
STATEMENTS = {
    constant.removesuffix("_SQL").lower(): sql
    for module in (plans_sql, quality_sql, analytics_sql, models_sql, streaming_sql)
    for constant, sql in vars(module).items()
    if constant.endswith("_SQL")
}
EMPTY_INPUT_ERRORS = {
    "run_day": MissingFeedError,
    "rerun_past_day": MissingFeedError,
    "stage_log_day": MissingFeedError,
    "fact_songplay_build": QualityGateError,
}
CASES = [
    (name, dataset)
    for dataset in ("generated", "awkward", "empty")
    for name in QUERIES
    if name in STATEMENTS or dataset == "empty"
]
MAX_CONCURRENT_CASES = 6


@pytest.fixture(scope="module")
def checks(request, spark, generated, awkward, tmp_path_factory):
    """Run the selected cases concurrently, since a single query on tables this small leaves most cores idle."""
    data_dirs = {
        "generated": generated,
        "awkward": awkward,
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }
    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.originalname == "test_query"
    ]

    def check_query(name, dataset):
        query = QUERIES[name]
        data_dir = data_dirs[dataset]
        if dataset == "empty" and name in EMPTY_INPUT_ERRORS:
            with pytest.raises(EMPTY_INPUT_ERRORS[name]):
                query(spark, data_dir)
        elif name in STATEMENTS:
            assert_matches_sql(query(spark, data_dir), STATEMENTS[name], data_dir)
        else:
            assert query(spark, data_dir).collect() == []

    pool = ThreadPoolExecutor(MAX_CONCURRENT_CASES)
    yield {
        case: pool.submit(inheritable_thread_target(spark)(check_query), *case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query(checks, case):
    checks[case].result()


def test_every_sql_statement_has_matching_query():
    assert STATEMENTS.keys() <= QUERIES.keys()
