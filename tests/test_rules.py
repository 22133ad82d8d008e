import logging

import duckdb
import pytest

from tests.support import frame, run_sql
from tunemart import schemas
from tunemart.errors import QualityGateError
from tunemart.quality.queries import dq_count_records, dq_stored_rules, dq_sql_rules
from tunemart.quality.rules import (
    Rule,
    check_warehouse,
    enforce_quality_gate,
    evaluate_rules,
)


def test_all_rules_are_reported_and_logged_before_quality_gate_raises(spark, caplog):
    expected = {
        Rule("two", min_count=1): "passed",
        Rule("TWO", min_count=2, rule_id=7): "failed",
        Rule("none"): "failed",
        Rule("two", query="SELECT count_if(id > 0) FROM {two}"): "passed",
        Rule("two", query="SELECT max(id) FROM {none}"): "error",
        Rule("two", query="SELECT count(*) FROM {unknown}"): "error",
        Rule("unknown"): "error",
        Rule(None): "error",
        Rule("two", min_count=None): "error",
        Rule("none", quality_rule="FRESHNESS"): "skipped",
    }
    with caplog.at_level(logging.INFO, "tunemart"):
        outcomes = evaluate_rules(
            spark, list(expected), {"two": spark.range(2), "none": spark.range(0)}
        )
    assert {outcome.rule: outcome.status for outcome in outcomes} == expected
    assert [
        entry.message for entry in caplog.records if entry.name.startswith("tunemart")
    ] == list(map(str, outcomes))

    with pytest.raises(
        QualityGateError,
        match="rule 7, COUNT_OF_RECORDS on TWO: failed.*on unknown: error",
    ):
        enforce_quality_gate(outcomes)
    enforce_quality_gate(
        outcome for outcome in outcomes if outcome.status in ("passed", "skipped")
    )


def test_invalid_sql_rule_does_not_affect_other_rules(spark):
    spark.range(1).createOrReplaceTempView("precious")
    cases = {
        "SELECT count(*) FROM TWO WHERE id RLIKE '^[0-9]{1}$' AND '{two};' != ''; -- it's over": 2,
        "WITH sums AS (SELECT id + 5 AS total FROM two) SELECT total, 0 FROM sums ORDER BY total DESC": 6,
        "SELECT count(missing) FROM two": "UNRESOLVED_COLUMN",
        "SELECT sum(1 DIV id) FROM two": "DIVIDE_BY_ZERO",
        "SELECT count(*) FROM two WHERE (id > 0": "PARSE_SYNTAX_ERROR",
        "SELECT 1; SELECT 2": "PARSE_SYNTAX_ERROR",
        "DROP VIEW precious": "PARSE_SYNTAX_ERROR",
        "SELECT id FROM two WHERE id > 5": "no row",
        "SELECT 'many'": "no whole number",
    }
    outcomes = evaluate_rules(
        spark, [Rule("label", query=query) for query in cases], {"two": spark.range(2)}
    )
    for outcome, expected in zip(outcomes, cases.values(), strict=True):
        assert outcome.result == expected or (
            outcome.status == "error" and expected in outcome.cause
        )
    assert spark.catalog.dropTempView("precious")


def test_stored_sql_rule_results_match_duckdb(spark, generated):
    def run_count_query(query):
        try:
            value = run_sql(query, generated)[1][0][0]
        except (duckdb.Error, IndexError):
            return None
        return value if isinstance(value, int) else None

    select = "SELECT rule_id, if(quality_rule = 'COUNT_OF_RECORDS' AND min_count NOT NULL, quality_check_query, NULL)"
    expected = {
        rule_id: sql and run_count_query(sql)
        for rule_id, sql in run_sql(f"{select} FROM sql_rules", generated)[1]
    }
    report = dq_sql_rules(spark, generated).collect()
    assert {row.rule_id: row.result for row in report} == expected
    assert {row.status for row in report} == {"passed", "failed", "error", "skipped"}
    assert all((row.result is None) == bool(row.cause) for row in report)


def test_commit_row_count_matches_quality_check_count(spark, warehouse):
    warehouse.users.replace(
        frame(spark, schemas.USER_SCHEMA, [{"user_id": 1}, {"user_id": 2}])
    )
    commit = warehouse.users.merge(
        frame(spark, schemas.USER_SCHEMA, [{"user_id": 2}, {"user_id": 3}]), ["user_id"]
    )
    rules = [
        Rule("user_tbl", min_count=2),
        Rule("user_tbl", query="SELECT sum(user_id) FROM user_tbl"),
    ]
    assert (
        [outcome.result for outcome in check_warehouse(warehouse, rules)]
        == [commit.rows, 6]
        == [3, 6]
    )


def test_empty_warehouse_fails_checks_on_all_four_tables(warehouse):
    with pytest.raises(
        QualityGateError, match="song_tbl.*artist_tbl.*time_tbl.*song_play_tbl"
    ):
        check_warehouse(warehouse)


def test_reports_enforce_quality_gate_when_enabled(spark, awkward):
    assert all(
        row.passed for row in dq_count_records(spark, awkward, gate=True).collect()
    )
    with pytest.raises(QualityGateError):
        dq_stored_rules(spark, awkward, gate=True)
