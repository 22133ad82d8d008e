"""Count-based data quality rules, their report, and the quality gate that fails a run on violations.

Rule lists are configuration and do not grow with the data. The counts themselves run in Spark.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from decimal import Decimal
from functools import partial

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemart.errors import QualityGateError
from tunemart.schemas import BIGINT, TEXT, record
from tunemart.session import create_literal_df, run_concurrently
from tunemart.storage.files import Files
from tunemart.storage.statements import (
    get_error_message,
    run_query,
    find_referenced_tables,
)
from tunemart.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

COUNT_OF_RECORDS = "COUNT_OF_RECORDS"

PASSED = "passed"
FAILED = "failed"
ERROR = "error"
SKIPPED = "skipped"

REPORT_SCHEMA = record(
    rule_id=BIGINT,
    table_name=TEXT,
    quality_rule=TEXT,
    min_count=BIGINT,
    result=BIGINT,
    status=TEXT,
    cause=TEXT,
)

# Optional column in a rules table that holds each rule's custom SQL.
QUERY_COLUMN = "quality_check_query"


@dataclass(frozen=True)
class Rule:
    """A check that a count is greater than `min_count`. By default, it checks that a table is not empty.

    The rule uses the table's row count unless it has a Spark SQL `query`, such as
    `SELECT count(song_id) FROM song_play_tbl`. The count is then the first value of the query's first row,
    and `table_name` is only a label.
    """

    table_name: str | None
    min_count: int | None = 0
    query: str | None = None
    quality_rule: str | None = COUNT_OF_RECORDS
    rule_id: int | None = None

    def tables(self, known_tables: Iterable[str]) -> list[str]:
        """Return the known tables that the rule reads. `table_name` is matched case-insensitively (ASCII only)."""
        if self.query is not None:
            return find_referenced_tables(self.query, known_tables)
        table_name = self.table_name or ""
        return [
            name
            for name in known_tables
            if table_name.isascii() and name == table_name.lower()
        ]


@dataclass(frozen=True)
class RuleResult:
    """The result of evaluating a rule: either its count or a `cause` explaining why there is none."""

    rule: Rule
    result: int | None = None
    cause: str | None = None

    @property
    def status(self) -> str:
        """The rule's status. Unknown rule types are skipped; a missing minimum or count is an error."""
        if self.rule.quality_rule != COUNT_OF_RECORDS:
            return SKIPPED
        if self.result is None:
            return ERROR
        return PASSED if self.result > self.rule.min_count else FAILED

    @property
    def is_breach(self) -> bool:
        return self.status in (FAILED, ERROR)

    def __str__(self) -> str:
        rule = self.rule
        id_prefix = "" if rule.rule_id is None else f"rule {rule.rule_id}, "
        count_details = (
            ""
            if self.result is None
            else f" (counted {self.result}, needs more than {rule.min_count})"
        )
        cause = f" ({self.cause})" if self.cause else ""
        return f"{id_prefix}{rule.quality_rule} on {rule.table_name}: {self.status}{count_details}{cause}"


# The tables that must not be empty after a run.
DEFAULT_RULES = (
    Rule("song_tbl"),
    Rule("artist_tbl"),
    Rule("time_tbl"),
    Rule("song_play_tbl"),
)


def load_rules_from_table(rules_df: DataFrame) -> list[Rule]:
    """Load rules from a table, ordered by id. If the table has a `QUERY_COLUMN`, every rule must provide SQL."""
    query = (
        F.coalesce(QUERY_COLUMN, F.lit(""))
        if QUERY_COLUMN in rules_df.columns
        else F.lit(None)
    )
    rows = rules_df.select(
        "rule_id", "table_name", "quality_rule", "min_count", query.alias("query")
    ).collect()
    return [Rule(**row.asDict()) for row in sorted(rows, key=lambda row: row.rule_id)]


def load_rules_from_json(spark: SparkSession, path: str) -> list[Rule]:
    """Load rules from a JSON file containing an array of objects with the fields of `Rule`."""
    return [Rule(**fields) for fields in json.loads(Files(spark, path).read_text(path))]


def evaluate_rules(
    spark: SparkSession, rules: Sequence[Rule], tables: Mapping[str, DataFrame]
) -> list[RuleResult]:
    """Log and return the result of every rule. An invalid rule gets an error status without blocking the others.

    Row counts are batched into one query. Custom SQL queries are deduplicated and run concurrently.
    """
    valid_rules = [
        rule
        for rule in rules
        if rule.quality_rule == COUNT_OF_RECORDS and rule.min_count is not None
    ]
    tables_to_count = {
        name: tables[name]
        for rule in valid_rules
        if rule.query is None
        for name in rule.tables(tables)
    }
    row_counts = _count_rows(spark, tables_to_count)
    sql_results = run_concurrently(
        spark,
        {
            rule.query: partial(_evaluate_sql_rule, spark, rule, tables)
            for rule in valid_rules
            if rule.query
        },
    )

    def get_result(rule: Rule) -> RuleResult:
        if rule.quality_rule != COUNT_OF_RECORDS:
            return RuleResult(rule, cause="unknown kind of rule")
        if rule.min_count is None:
            return RuleResult(rule, cause="no minimum")
        if rule.query is not None:
            return (
                replace(sql_results[rule.query], rule=rule)
                if rule.query
                else RuleResult(rule, cause="no statement")
            )
        table_names = rule.tables(row_counts)
        return (
            RuleResult(rule, row_counts[table_names[0]])
            if table_names
            else RuleResult(rule, cause="unknown table")
        )

    results = [get_result(rule) for rule in rules]
    for result in results:
        log.log(logging.WARNING if result.is_breach else logging.INFO, "%s", result)
    return results


def enforce_quality_gate(results: Iterable[RuleResult]) -> None:
    """Raise `QualityGateError` if any rule failed or errored, listing each such rule and its table."""
    if breaches := [str(result) for result in results if result.is_breach]:
        raise QualityGateError("; ".join(breaches))


def check_warehouse(
    warehouse: Warehouse, rules: Sequence[Rule] = DEFAULT_RULES
) -> list[RuleResult]:
    """Evaluate rules and enforce the quality gate, reading the stored files rather than trusting load metadata."""
    known_tables = warehouse.table_names()
    required_tables = {name for rule in rules for name in rule.tables(known_tables)}
    results = evaluate_rules(
        warehouse.spark,
        rules,
        {name: warehouse.table(name).read() for name in required_tables},
    )
    enforce_quality_gate(results)
    return results


def build_report(spark: SparkSession, results: Iterable[RuleResult]) -> DataFrame:
    """Build a report with one row per rule result."""
    rows = (
        {**vars(result.rule), **vars(result), "status": result.status}
        for result in results
    )
    return create_literal_df(
        spark,
        ([row[name] for name in REPORT_SCHEMA.names] for row in rows),
        REPORT_SCHEMA,
    )


def _count_rows(spark: SparkSession, tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Count each table's rows in concurrent scalar subqueries. Parquet serves the counts from footer metadata."""
    counts = [
        df.select(F.count("*")).scalar().alias(name) for name, df in tables.items()
    ]
    return spark.sql("SELECT 1").select(*counts).first().asDict() if counts else {}


def _evaluate_sql_rule(
    spark: SparkSession, rule: Rule, tables: Mapping[str, DataFrame]
) -> RuleResult:
    try:
        row = run_query(spark, rule.query, tables).first()
    except PySparkException as error:
        return RuleResult(rule, cause=get_error_message(error))
    if row is None:
        return RuleResult(rule, cause="the statement gives no row")
    if (
        type(row[0]) in (int, float, Decimal)
        and abs(row[0]) < 2**63
        and row[0] == int(row[0])
    ):
        return RuleResult(rule, int(row[0]))
    return RuleResult(
        rule, cause=f"the statement gives {row[0]!r}, which is no whole number"
    )
