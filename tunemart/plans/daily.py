"""Daily runs and backfills: stage both feeds, load the four dimensions and the fact table, then run the quality gate."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial
from time import sleep
from typing import TypeVar

from pyspark.sql import DataFrame

from tunemart.errors import MalformedRecordsError, DataError, EarlierDateNotLoadedError
from tunemart.plans.dimensions import prepare_dimension_loads, load_dimensions
from tunemart.plans.fact import DimensionKeyResolver, load_plays
from tunemart.plans.journal import (
    FAILED,
    LOADED,
    SKIPPED,
    STARTED,
    STOPPED,
    WAITING,
    JournalEntry,
    Journal,
)
from tunemart.plans.staging import stage_catalog, stage_events
from tunemart.quality.rules import DEFAULT_RULES, Rule, check_warehouse
from tunemart.session import run_concurrently
from tunemart.sources.feeds import CatalogFeed, EventFeed
from tunemart.storage.table import Commit, LoadId
from tunemart.storage.warehouse import STAR_TABLES, Warehouse

log = logging.getLogger(__name__)

# The first date that the feeds were delivered for.
FIRST_RUN_DATE = date(2018, 11, 3)

# The phases of a run, in order.
STAGING = "staging"
DIMENSIONS = "dimensions"
FACT = "fact"
QUALITY_GATE = "gate"

Result = TypeVar("Result")


class Stopped(Exception):
    """Raised when a run is asked to stop. Restarting the run resumes it where it left off."""


@dataclass(frozen=True)
class RetryPolicy:
    """The retry count and delay for failed steps. Data errors are not retried."""

    retries: int = 3
    delay: timedelta = timedelta(minutes=5)

    def run(self, name: str, step: Callable[[], Result]) -> Result:
        """Run `step` with retries and return the result of the first successful attempt."""
        for attempt in range(1, self.retries + 1):
            try:
                return step()
            except DataError:
                raise
            except Exception:
                log.warning(
                    "%s failed; retry %d of %d in %s",
                    name,
                    attempt,
                    self.retries,
                    self.delay,
                    exc_info=True,
                )
                sleep(self.delay.total_seconds())
        return step()


@dataclass(frozen=True)
class DailyLoad:
    """Loads the two feeds into a warehouse, one run date at a time.

    Attributes:
        strict: Fail the run on any malformed event line. Malformed catalog files are always quarantined.
        truncate: The dimensions that each run truncates and reloads from its own batch.
        rules: The data quality rules to check after the fact table is loaded.
        in_order: Require all earlier delivered dates since the warehouse's first run, and the latest earlier
            date started, to be loaded first. Out-of-order loads would overwrite newer records with older ones.
        start: The first date of a daily schedule. If set, each run depends on every earlier date from
            `start` onwards, whether or not it was delivered.
        should_stop: Called with the date and phase before each phase. If it returns true, the run raises `Stopped`.
    """

    warehouse: Warehouse
    events: EventFeed
    catalog: CatalogFeed
    strict: bool = False
    truncate: Collection[str] = ()
    rules: Sequence[Rule] = DEFAULT_RULES
    retry: RetryPolicy = RetryPolicy()
    in_order: bool = True
    start: date | None = None
    should_stop: Callable[[date, str], bool] | None = None

    def run(self, day: date, *, force: bool = False) -> dict[str, Commit]:
        """Run the load for one date and return each table's commit.

        A completed date is skipped unless `force` is set. An interrupted or failed run is resumed:
        each table records a load atomically with its commit, so no load is lost or repeated,
        regardless of where the run ended.
        """
        return _RunAttempt(self, day, force=force).finish()

    def serve(self, day: date) -> str:
        """Handle a scheduler request for a date and return `skipped` (already loaded), `waiting`, `failed` or `loaded`."""
        if Journal(self.warehouse).is_loaded(day):
            return SKIPPED
        try:
            self.run(day)
        except DataError as error:
            log.warning("%s", error)
            return WAITING if isinstance(error, EarlierDateNotLoadedError) else FAILED
        return LOADED

    def backfill(
        self,
        first: date = FIRST_RUN_DATE,
        last: date | None = None,
        *,
        skip_missing: bool = True,
    ) -> dict[date, dict[str, Commit]]:
        """Run each date from `first` to `last` (default: the latest delivered) in order, stopping on failure.

        A date without an event file is skipped, or fails if `skip_missing` is false. Every date restages
        the full catalog, so it picks up any songs that have arrived in the meantime.
        """
        delivered_days = self.events.days(self.warehouse.spark)
        last = last or max(delivered_days, default=first)
        days = (
            [day for day in delivered_days if first <= day <= last]
            if skip_missing
            else calendar_days(first, last)
        )
        return {day: self.run(day) for day in days}

    def awaited_by(self, day: date) -> date | None:
        """Return the earliest prerequisite date for `day` that is not yet loaded, or None."""
        journal = Journal(self.warehouse)
        started_days = [other for other in journal.started() if other < day]
        if self.start:
            required_days = calendar_days(self.start, day)[:-1]
        elif started_days:
            required_days = [
                other
                for other in self.events.days(self.warehouse.spark)
                if started_days[0] <= other < day
            ]
        else:
            required_days = []
        return next(
            (
                other
                for other in sorted({*required_days, *started_days[-1:]})
                if not journal.is_loaded(other)
            ),
            None,
        )


def build_from_staging(
    warehouse: Warehouse,
    events: DataFrame,
    catalog: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
) -> dict[str, Commit]:
    """Load any amount of staged history as one batch: dimensions, then the fact table, then the quality gate."""
    commits = load_dimensions(warehouse, events, catalog)
    commits[warehouse.plays.name] = load_plays(
        warehouse.plays, events, DimensionKeyResolver.of(warehouse)
    )
    check_warehouse(warehouse, rules)
    return commits


def calendar_days(first: date, last: date) -> list[date]:
    """Return every date from `first` to `last`, inclusive."""
    return [first + timedelta(days=offset) for offset in range((last - first).days + 1)]


class _RunAttempt:
    """A single attempt to load one run date."""

    def __init__(self, job: DailyLoad, day: date, *, force: bool = False):
        self.job = job
        self.warehouse = job.warehouse
        self.day = day
        self.journal = Journal(job.warehouse)
        last_entry = self.journal.latest(day)
        self.bad_lines = last_entry.bad_lines if last_entry else None
        self.is_due = force or last_entry is None or last_entry.status != LOADED
        self.number = last_entry.run + int(force) if last_entry else 1
        self.load = LoadId(f"run of {day}", self.number)

    def finish(self) -> dict[str, Commit]:
        if self.is_due:
            if self.job.in_order and (blocking_day := self.job.awaited_by(self.day)):
                raise EarlierDateNotLoadedError(self.day, blocking_day)
            self._run_and_record()
        return {
            name: self.warehouse.tables[name].finished(self.load)
            for name in STAR_TABLES
        }

    def _run_and_record(self) -> None:
        self._record(STARTED)
        try:
            self._load_pending_tables()
            self._phase(
                QUALITY_GATE,
                {
                    "quality rules": partial(
                        check_warehouse, self.warehouse, self.job.rules
                    )
                },
            )
        except Stopped:
            self._record(STOPPED)
            raise
        except Exception as error:
            self.journal.record(
                self.day,
                JournalEntry.failure(
                    self.number, error, self.bad_lines, self._fact_rows()
                ),
            )
            raise
        self._record(LOADED)

    def _record(self, status: str) -> None:
        self.journal.record(
            self.day,
            JournalEntry(
                self.number,
                status,
                bad_lines=self.bad_lines,
                fact_rows=self._fact_rows(),
            ),
        )

    def _load_pending_tables(self) -> None:
        warehouse = self.warehouse
        pending_tables = {
            name
            for name in STAR_TABLES
            if not warehouse.tables[name].finished(self.load)
        }
        if not pending_tables:
            return
        # Always restage: staging holds one batch, and another date may have overwritten it since this run was interrupted.
        catalog_load = partial(stage_catalog, warehouse, self.job.catalog)
        self._phase(STAGING, {"stg_log": self._stage_events, "stg_song": catalog_load})
        events = warehouse.staged_events.read()
        catalog = warehouse.staged_catalog.read()
        dimension_loads = prepare_dimension_loads(
            warehouse, events, catalog, self.job.truncate, self.load
        )
        self._phase(
            DIMENSIONS,
            {
                name: load
                for name, load in dimension_loads.items()
                if name in pending_tables
            },
        )
        fact_load = partial(
            load_plays,
            warehouse.plays,
            events,
            DimensionKeyResolver.of(warehouse),
            self.load,
        )
        self._phase(FACT, {warehouse.plays.name: fact_load})

    def _phase(self, phase: str, steps: dict[str, Callable[[], object]]) -> None:
        if self.job.should_stop and self.job.should_stop(self.day, phase):
            raise Stopped(f"stopped before the {phase} phase of {self.day}")
        steps_with_retry = {
            name: partial(self.job.retry.run, f"{name} of {self.day}", step)
            for name, step in steps.items()
        }
        run_concurrently(self.warehouse.spark, steps_with_retry)

    def _stage_events(self) -> None:
        self.bad_lines = None
        try:
            staging_result = stage_events(
                self.warehouse, self.job.events, self.day, strict=self.job.strict
            )
        except MalformedRecordsError as error:
            self.bad_lines = error.count
            raise
        self.bad_lines = staging_result.rejected

    def _fact_rows(self) -> int:
        return self.warehouse.plays.head().rows
