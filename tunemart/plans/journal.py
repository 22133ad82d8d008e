"""Persistent log of daily run statuses and failure causes."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from datetime import date

from tunemart.errors import MalformedRecordsError, MissingFeedError
from tunemart.storage.files import Files
from tunemart.storage.records import RecordLog
from tunemart.storage.warehouse import Warehouse

STARTED = "started"
STOPPED = "stopped"
LOADED = "loaded"
FAILED = "failed"

# Statuses returned for no-op requests. They change no state, so they are never recorded.
WAITING = "waiting"
SKIPPED = "skipped"


@dataclass(frozen=True)
class JournalEntry:
    """A status event for a run date. `run` is incremented only on a forced rerun."""

    run: int
    status: str
    cause: str | None = None
    path: str | None = None
    bad_lines: int | None = None
    fact_rows: int | None = None

    @classmethod
    def failure(
        cls, run: int, error: Exception, bad_lines: int | None, fact_rows: int
    ) -> JournalEntry:
        """Create a failure entry from an error, including the path of the offending file if there is one."""
        path = (
            error.path
            if isinstance(error, (MissingFeedError, MalformedRecordsError))
            else None
        )
        return cls(
            run, FAILED, f"{type(error).__name__}: {error}", path, bad_lines, fact_rows
        )


class Journal:
    """Stores the entries for each run date under `runs/DATE/` in the warehouse."""

    def __init__(self, warehouse: Warehouse):
        self._spark = warehouse.spark
        self._folder = f"{warehouse.path}/runs"

    def latest(self, day: date) -> JournalEntry | None:
        """Return the latest entry for a date, or None if it was never started."""
        fields = self._entries(day).latest()
        return JournalEntry(**fields) if fields else None

    def is_loaded(self, day: date) -> bool:
        """Return whether the latest run for a date succeeded."""
        entry = self.latest(day)
        return entry is not None and entry.status == LOADED

    def started(self) -> list[date]:
        """Return all dates for which a run was started, in ascending order."""
        run_dirs = Files(self._spark, self._folder).matching(
            f"{self._folder}/????-??-??"
        )
        return [date.fromisoformat(run_dir.rpartition("/")[2]) for run_dir in run_dirs]

    def record(self, day: date, entry: JournalEntry) -> None:
        """Append an entry to the log for a date."""
        self._entries(day).add(asdict(entry))

    def _entries(self, day: date) -> RecordLog:
        return RecordLog(self._spark, f"{self._folder}/{day}")
