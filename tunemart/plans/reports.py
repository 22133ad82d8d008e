"""Build DataFrame reports of load metrics and run statuses."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemart.operators.changes import count_copies
from tunemart.plans.journal import WAITING, JournalEntry, Journal
from tunemart.schemas import BIGINT, DATE, INT, TEXT, record
from tunemart.session import create_literal_df
from tunemart.storage.table import Commit
from tunemart.storage.warehouse import Warehouse

LOAD_REPORT_SCHEMA = record(
    table_name=TEXT,
    rows_before=BIGINT,
    rows_deleted=BIGINT,
    rows_inserted=BIGINT,
    rows_after=BIGINT,
)
BACKFILL_REPORT_SCHEMA = record(
    run_date=DATE, table_name=TEXT, rows_inserted=BIGINT, rows_after=BIGINT
)
STATUS_REPORT_SCHEMA = record(
    run_date=DATE, status=TEXT, bad_lines=BIGINT, fact_rows=BIGINT, cause=TEXT
)
REQUEST_REPORT_SCHEMA = record(
    request=INT,
    run_date=DATE,
    status=TEXT,
    songs_staged=BIGINT,
    fact_rows=BIGINT,
    linked_rows=BIGINT,
)
FOLDER_REPORT_SCHEMA = record(table_name=TEXT, unused_folder=TEXT)


def build_load_report(spark: SparkSession, commits: Mapping[str, Commit]) -> DataFrame:
    """Report the row counts for each table's load."""
    rows = [
        (name, commit.rows_before, commit.deleted, commit.inserted, commit.rows)
        for name, commit in commits.items()
    ]
    return create_literal_df(spark, rows, LOAD_REPORT_SCHEMA)


def build_backfill_report(
    spark: SparkSession, runs: Mapping[date, Mapping[str, Commit]]
) -> DataFrame:
    """Report the rows inserted and the resulting row count for each run date and table."""
    rows = [
        (day, name, commit.inserted, commit.rows)
        for day, commits in runs.items()
        for name, commit in commits.items()
    ]
    return create_literal_df(spark, rows, BACKFILL_REPORT_SCHEMA)


def build_status_report(warehouse: Warehouse, days: Iterable[date]) -> DataFrame:
    """Report each date's latest journal status. Dates that never started are reported as waiting."""
    journal = Journal(warehouse)
    fact_rows = warehouse.plays.head().rows
    entries = {
        day: journal.latest(day) or JournalEntry(0, WAITING, fact_rows=fact_rows)
        for day in days
    }
    rows = [
        (day, entry.status, entry.bad_lines, entry.fact_rows, entry.cause)
        for day, entry in entries.items()
    ]
    return create_literal_df(warehouse.spark, rows, STATUS_REPORT_SCHEMA)


def build_unused_folder_report(warehouse: Warehouse) -> DataFrame:
    """List the folders no longer used by any table, for cleanup by a retention job."""
    rows = [
        (name, folder)
        for name, table in warehouse.tables.items()
        for folder in table.unused_folders()
    ]
    return create_literal_df(warehouse.spark, rows, FOLDER_REPORT_SCHEMA)


def build_change_report(
    warehouse: Warehouse, before: Mapping[str, Commit], after: Mapping[str, Commit]
) -> DataFrame:
    """Report the rows added to and removed from each table between two commits.

    Compares full rows, counting duplicates. Files shared by both commits are skipped.
    """
    reports = []
    for name, old_commit in before.items():
        table = warehouse.tables[name]
        new_commit = after[name]
        row_counts = count_copies(
            table.read_only_in(old_commit, new_commit),
            table.read_only_in(new_commit, old_commit),
        )
        reports.append(
            row_counts.select(
                F.lit(name).alias("table_name"),
                F.expr(f"{old_commit.rows}L AS rows_before"),
                F.expr(f"{new_commit.rows}L AS rows_after"),
                F.expr(
                    "coalesce(sum(greatest(new_copies - old_copies, 0)), 0) AS rows_added"
                ),
                F.expr(
                    "coalesce(sum(greatest(old_copies - new_copies, 0)), 0) AS rows_removed"
                ),
            )
        )
    return reduce(DataFrame.union, reports)
