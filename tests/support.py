"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import json
import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tunemart import schemas
from tunemart.session import create_literal_df
from tunemart.sources.tables import get_table_path

DAY = date(2018, 11, 3)
NEXT_DAY = date(2018, 11, 4)
NOON_MS = 1_541_246_400_000
SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def get_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def frame(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    """Create a DataFrame from tuples or mappings. Columns missing from a mapping are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_values = [
        [row.get(name) for name in schema.names] if isinstance(row, Mapping) else row
        for row in rows
    ]
    return create_literal_df(spark, row_values, schema)


def event(**values) -> dict:
    """Build a staged song play event for a logged-in user. `values` overrides the defaults."""
    defaults = {
        "ts": NOON_MS,
        "sessionid": 1,
        "page": "NextSong",
        "userid": "1",
        "level": "free",
        "auth": "Logged In",
    }
    return {**defaults, "file_date": DAY, **values}


def make_raw_event(**values) -> dict:
    """Build an event like `event`, using the raw field names that the app sends."""
    return {
        "ts": NOON_MS,
        "sessionId": 1,
        "page": "NextSong",
        "userId": "1",
        "auth": "Logged In",
        **values,
    }


def play(unix_ts: int | None = NOON_MS, **values) -> dict:
    """Build a fact row with `creation_timestamp` derived from `unix_ts`. `values` overrides the defaults."""
    created_at = (
        None
        if unix_ts is None
        else datetime(1970, 1, 1) + timedelta(seconds=unix_ts // 1000)
    )
    return {
        "unix_ts": unix_ts,
        "session_id": 1,
        "user_id": 1,
        "creation_timestamp": created_at,
        **values,
    }


def write_tables(data_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write every table to `data_dir` as Parquet and return its path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in schemas.TABLE_SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(
            list(tables.get(name, [])), to_arrow_schema(schema)
        )
        pq.write_table(arrow_table, get_table_path(data_dir, name))
    return str(data_dir)


def write_file(path: Path, *records: Mapping | str) -> str:
    """Write one record per line and return the file path. Mappings are serialized as JSON."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "\n".join(
            record if isinstance(record, str) else json.dumps(record)
            for record in records
        )
    )
    return str(path)


def in_order(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows deterministically, nulls first, ignoring small floating-point differences."""

    def sort_key(row: tuple) -> list:
        return [
            (value is not None, f"{value:.6e}" if isinstance(value, float) else value)
            for value in row
        ]

    return sorted((tuple(row) for row in rows), key=sort_key)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return in_order((df.select(*columns) if columns else df).collect())


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run `sql` in DuckDB and return its columns, as (name, Spark type) pairs, and its rows."""
    with duckdb.connect() as connection:
        for name in schemas.TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{get_table_path(data_dir, name)}'"
            )
        connection.execute(sql)
        columns = [
            (name, SPARK_TYPES.get(str(dtype), str(dtype).lower()))
            for name, dtype, *_ in connection.description
        ]
        return columns, connection.fetchall()


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    return in_order(run_sql(sql, data_dir)[1])


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual = in_order(actual)
    expected = in_order(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert all(
            _values_match(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` has the same column names, column types and rows as the DuckDB result of `sql`."""
    expected_dtypes, expected_rows = run_sql(sql, data_dir)
    assert (
        df.dtypes == expected_dtypes
    ), f"found {df.dtypes}, expected {expected_dtypes}"
    assert_same_rows(df.collect(), expected_rows)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
