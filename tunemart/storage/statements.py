"""Run user-supplied SQL queries against named tables, without touching the session catalog."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

_QUOTED_PATTERN = r"""'(?:[^'\\]|\\.)*+'|"(?:[^"\\]|\\.)*+"|`[^`]*+`"""
_COMMENT_PATTERN = r"--[^\n]*+|(?>/\*.*?\*/)"
# Matches quoted text or a comment (both preserved), a name in braces, or a trailing semicolon.
_PREPROCESS_PATTERN = re.compile(
    rf"({_QUOTED_PATTERN}|{_COMMENT_PATTERN})|\{{(\w+)\}}|;(?=(?:[\s;]|{_COMMENT_PATTERN})*+\Z)",
    re.DOTALL,
)


def run_query(
    spark: SparkSession, statement: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Run a single Spark SQL query, with an optional trailing semicolon, and return its result.

    Table names are case-insensitive and may be wrapped in braces. The tables are bound as CTEs in an enclosing
    `WITH` clause, so anything other than a single query fails to parse and is never executed.
    """
    query = _PREPROCESS_PATTERN.sub(lambda match: match[1] or match[2] or "", statement)
    referenced_tables = {
        name: tables[name] for name in find_referenced_tables(query, tables)
    }
    if not referenced_tables:
        return spark.sql(f"({query}\n)")
    ctes = ", ".join(
        f"{name} AS (SELECT * FROM {{{name}}})" for name in referenced_tables
    )
    return spark.sql(
        f"WITH {ctes} ({query.replace('{', '{{').replace('}', '}}')}\n)",
        **referenced_tables,
    )


def find_referenced_tables(statement: str, table_names: Iterable[str]) -> list[str]:
    """Return the table names that appear as words in a statement, ignoring case."""
    words = set(re.findall(r"\w+", statement.lower()))
    return [name for name in table_names if name.lower() in words]


def get_error_message(error: PySparkException) -> str:
    """Return the first line of a Spark error message, omitting the appended query plan."""
    return str(error).strip().partition("\n")[0]
