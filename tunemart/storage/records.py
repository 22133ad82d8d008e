"""An append-only JSON log for non-tabular metadata: commits, the run journal, and model statistics."""

from __future__ import annotations

import json
from pathlib import PurePosixPath

from pyspark.sql import SparkSession

from tunemart.storage.files import Files


class RecordLog:
    """A directory with one small file per record, numbered from 1. Records are immutable and written atomically."""

    def __init__(self, spark: SparkSession, log_dir: str):
        self._folder = log_dir
        self._files = Files(spark, log_dir)
        self._last_seen = 0

    def get(self, number: int) -> dict:
        """Return the record with the given sequence number."""
        return json.loads(self._files.read_text(self._path(number)))

    def latest(self) -> dict | None:
        """Return the latest record, or None if the log is empty."""
        number = self._last_number()
        return self.get(number) if number else None

    def add(self, record: dict, number: int | None = None) -> None:
        """Write a record, by default with the next sequence number. Raise `FileExistsError` if the number is in use."""
        self._files.publish_text(
            self._path(number or self._last_number() + 1), json.dumps(record, indent=1)
        )

    def _last_number(self) -> int:
        # List the directory only until a sequence number is cached, so that a long history does not slow down streaming.
        number = self._last_seen
        if not number and (
            path := self._files.last_matching(f"{self._folder}/[0-9]*.json")
        ):
            number = int(PurePosixPath(path).stem)
        while self._files.exists(self._path(number + 1)):
            number += 1
        self._last_seen = number
        return number

    def _path(self, number: int) -> str:
        return f"{self._folder}/{number:010d}.json"
