"""The command line: daily runs, backfills, checks, upkeep and queries, for a person or a scheduler to start."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from tunemart import schemas
from tunemart.analytics import queries as analytics_queries
from tunemart.errors import DataError
from tunemart.models import queries as model_queries
from tunemart.plans import queries as load_queries
from tunemart.plans import reports
from tunemart.plans.daily import (
    FIRST_RUN_DATE,
    DailyLoad,
    RetryPolicy,
    Stopped,
    calendar_days,
)
from tunemart.plans.dimensions import DIMENSIONS
from tunemart.plans.sql_loads import load_from_sql
from tunemart.quality import queries as quality_queries
from tunemart.quality import rules
from tunemart.session import build_session
from tunemart.sources.feeds import EVENT_MAPPING, CatalogFeed, EventFeed
from tunemart.sources.json_paths import JsonMapping
from tunemart.sources.tables import adopt_tables
from tunemart.storage.files import Files
from tunemart.storage.warehouse import STAR_TABLES, Warehouse
from tunemart.streaming import queries as streaming_queries
from tunemart.streaming.loads import EventIngest

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, Namespace], DataFrame]
Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    load_queries,
    quality_queries,
    analytics_queries,
    model_queries,
    streaming_queries,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command, and show or store its result. The exit status is 1 if the data did not let it finish."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tunemart").setLevel(logging.INFO)
    try:
        result = options.command(spark or build_session(options.master), options)
    except (DataError, Stopped) as error:
        log.error("%s", error)
        return 1
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.show, truncate=False)
    return 0


def get_named_queries() -> dict[str, Query]:
    """Every job that runs on a warehouse or a folder of tables, by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _run(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load one date: both feeds to staging, the dimensions, the fact, then the quality gate."""
    return reports.build_load_report(
        spark, _build_daily_load(spark, options).run(options.date, force=options.force)
    )


def _backfill(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load every date of a range that has not been loaded yet, in order."""
    runs = _build_daily_load(spark, options).backfill(
        options.first, options.last, skip_missing=not options.halt_on_missing
    )
    return reports.build_backfill_report(spark, runs)


def _status(spark: SparkSession, options: Namespace) -> DataFrame:
    """Show which dates are loaded, which wait, and why one failed."""
    return reports.build_status_report(
        Warehouse(spark, options.warehouse), calendar_days(options.first, options.last)
    )


def _check(spark: SparkSession, options: Namespace) -> DataFrame:
    """Count the stored tables, and fail if a quality rule does not hold."""
    warehouse = Warehouse(spark, options.warehouse)
    return rules.build_report(
        spark, rules.check_warehouse(warehouse, _load_rules(spark, options))
    )


def _ingest(spark: SparkSession, options: Namespace) -> DataFrame:
    """Append the event files to staging as they land, each line exactly once."""
    warehouse = Warehouse(spark, options.warehouse)
    job = EventIngest(warehouse, _build_event_feed(spark, options))
    job.start(options.every, options.files_per_batch).awaitTermination()
    return reports.build_load_report(
        spark, {warehouse.staged_events.name: warehouse.staged_events.head()}
    )


def _adopt(spark: SparkSession, options: Namespace) -> DataFrame:
    """Start the star schema from existing Parquet tables, which stay as they are."""
    return reports.build_load_report(
        spark,
        adopt_tables(Warehouse(spark, options.warehouse), options.tables, *STAR_TABLES),
    )


def _compact(spark: SparkSession, options: Namespace) -> DataFrame:
    """File adopted rows by day, gather small files, and list the folders that are no longer in use."""
    warehouse = Warehouse(spark, options.warehouse)
    for table in warehouse.tables.values():
        table.compact()
    return reports.build_unused_folder_report(warehouse)


def _sql(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a Spark SQL query on the warehouse."""
    return Warehouse(spark, options.warehouse).sql(options.statement)


def _load(spark: SparkSession, options: Namespace) -> DataFrame:
    """Merge the result of a Spark SQL query into a table of the warehouse, which is created if need be."""
    warehouse = Warehouse(spark, options.warehouse)
    commit = load_from_sql(
        warehouse,
        options.statement,
        options.into,
        options.key,
        truncate=options.truncate,
    )
    return reports.build_load_report(spark, {options.into: commit})


def _query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a named load, report, model or stream on a warehouse or a folder of tables, which is only read."""
    return options.query(spark, options.tables)


def _build_daily_load(spark: SparkSession, options: Namespace) -> DailyLoad:
    def stop_file_exists(_day: date, _phase: str) -> bool:
        return Files(spark, options.stop_file).exists(options.stop_file)

    return DailyLoad(
        Warehouse(spark, options.warehouse),
        _build_event_feed(spark, options),
        CatalogFeed(options.catalog, bundled=options.bundled_catalog),
        strict=options.strict,
        truncate=options.truncate,
        rules=_load_rules(spark, options),
        retry=RetryPolicy(options.retries, options.retry_minutes),
        in_order=not options.out_of_order,
        start=options.schedule_start,
        should_stop=stop_file_exists if options.stop_file else None,
    )


def _build_event_feed(spark: SparkSession, options: Namespace) -> EventFeed:
    document = options.event_paths
    mapping = (
        JsonMapping.from_document(spark, schemas.EVENT_SCHEMA, document)
        if document
        else EVENT_MAPPING
    )
    return EventFeed(options.events, mapping)


def _load_rules(spark: SparkSession, options: Namespace) -> Sequence[rules.Rule]:
    return (
        rules.load_rules_from_json(spark, options.rules)
        if options.rules
        else rules.DEFAULT_RULES
    )


def _minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tunemart", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Command, *option_sets: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        options = commands.add_parser(
            command.__name__.lstrip("_"),
            help=command.__doc__,
            description=command.__doc__,
        )
        options.set_defaults(command=command)
        for add_options in (*option_sets, _common_options):
            add_options(options)
        return options

    run = add(_run, _warehouse_option, _event_options, _load_options, _rules_option)
    run.add_argument(
        "--date",
        required=True,
        type=date.fromisoformat,
        help="the run date, as YYYY-MM-DD",
    )
    run.add_argument(
        "--force",
        action="store_true",
        help="run the date again although it has finished",
    )

    backfill = add(
        _backfill, _warehouse_option, _event_options, _load_options, _rules_option
    )
    backfill.add_argument(
        "--first",
        type=date.fromisoformat,
        default=FIRST_RUN_DATE,
        help="default: %(default)s",
    )
    backfill.add_argument(
        "--last", type=date.fromisoformat, help="default: the newest date delivered"
    )
    backfill.add_argument(
        "--halt-on-missing",
        action="store_true",
        help="fail at a date without an event file",
    )

    status = add(_status, _warehouse_option)
    status.add_argument(
        "--first",
        type=date.fromisoformat,
        default=FIRST_RUN_DATE,
        help="default: %(default)s",
    )
    status.add_argument(
        "--last", required=True, type=date.fromisoformat, help="the last date to show"
    )

    ingest = add(_ingest, _warehouse_option, _event_options)
    ingest.add_argument(
        "--every",
        help="look for files at this interval, such as '1 minute'; default: only once",
    )
    ingest.add_argument(
        "--files-per-batch",
        type=int,
        metavar="N",
        help="work off a backlog in steps of this size",
    )

    load = add(_load, _warehouse_option)
    load.add_argument("statement", help="one SELECT statement")
    load.add_argument("--into", required=True, metavar="TABLE", help="the target")
    load.add_argument(
        "--key",
        action="append",
        default=[],
        metavar="COLUMN",
        help="replace rows by it; repeatable",
    )
    load.add_argument("--truncate", action="store_true", help="replace all rows")

    add(_check, _warehouse_option, _rules_option)
    add(_adopt, _warehouse_option, _tables_option)
    add(_compact, _warehouse_option)
    add(_sql, _warehouse_option).add_argument("statement", help="one SELECT statement")
    _add_query_subparsers(
        commands.add_parser("query", help=_query.__doc__, description=_query.__doc__)
    )
    return parser


def _add_query_subparsers(parser: ArgumentParser) -> None:
    names = parser.add_subparsers(required=True, metavar="NAME")
    for name, query in get_named_queries().items():
        options = names.add_parser(
            name, help=query.__doc__.partition("\n")[0], description=query.__doc__
        )
        options.set_defaults(command=_query, query=query)
        _tables_option(options)
        _common_options(options)


def _common_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="write the whole result to this new folder, as Parquet",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=50,
        metavar="ROWS",
        help="else print this many rows of it",
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit has set it"
    )


def _warehouse_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--warehouse",
        required=True,
        metavar="FOLDER",
        help="where the warehouse is stored",
    )


def _tables_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--tables",
        required=True,
        metavar="FOLDER",
        help="one NAME.parquet per table, or a warehouse",
    )


def _rules_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--rules",
        metavar="FILE",
        help="a JSON list of quality rules; default: tables are not empty",
    )


def _event_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--events",
        required=True,
        metavar="FOLDER",
        help="holds YYYY/MM/YYYY-MM-DD-events.json",
    )
    parser.add_argument(
        "--event-paths",
        metavar="FILE",
        help="a JSON document with one path per event column",
    )


def _load_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--catalog",
        required=True,
        metavar="FOLDER",
        help="holds one JSON file per catalog record",
    )
    parser.add_argument(
        "--bundled-catalog",
        action="store_true",
        help="catalog files hold one record per line",
    )
    parser.add_argument(
        "--strict", action="store_true", help="fail a date on any bad event line"
    )
    parser.add_argument(
        "--truncate",
        nargs="+",
        choices=DIMENSIONS,
        default=(),
        help="rebuild these from the batch",
    )
    parser.add_argument(
        "--retries",
        type=int,
        default=RetryPolicy.retries,
        help="per step; default: %(default)s",
    )
    parser.add_argument(
        "--retry-minutes",
        type=_minutes,
        default=RetryPolicy.delay,
        help="the wait before a retry",
    )
    parser.add_argument(
        "--out-of-order",
        action="store_true",
        help="do not wait for an unfinished earlier date",
    )
    parser.add_argument(
        "--schedule-start",
        type=date.fromisoformat,
        help="wait for every date from this one on",
    )
    parser.add_argument(
        "--stop-file",
        metavar="FILE",
        help="stop before the next phase once this file exists",
    )
