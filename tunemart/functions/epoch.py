"""Convert epoch milliseconds to UTC timestamps and dates, regardless of the session time zone."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Range of epoch milliseconds that fall in years 1 to 9999 after truncating toward zero to whole seconds.
MIN_EPOCH_MS = -62_135_596_800_999
MAX_EPOCH_MS = 253_402_300_799_999

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def event_time(ts_col: str) -> Column:
    """Convert epoch milliseconds to TIMESTAMP_NTZ, truncated toward zero to seconds; null if out of range."""
    return _null_if_out_of_range(
        ts_col, f"{_EPOCH} + INTERVAL '1' SECOND * (`{ts_col}` DIV 1000)"
    )


def event_date(ts_col: str) -> Column:
    """Return the date part of `event_time`."""
    return _null_if_out_of_range(
        ts_col, f"date_from_unix_date(int(floor((`{ts_col}` DIV 1000) / 86400)))"
    )


def period_start(ts_col: str, hours: int) -> Column:
    """Round `event_time` down to a multiple of `hours` since midnight. `hours` must divide 24."""
    seconds = f"`{ts_col}` DIV 1000 - pmod(`{ts_col}` DIV 1000, {hours * 3600})"
    return _null_if_out_of_range(
        ts_col, f"{_EPOCH} + INTERVAL '1' SECOND * ({seconds})"
    )


def week_start(day: Column) -> Column:
    """Return the Monday on or before `day`."""
    return F.date_sub(day, F.weekday(day))


def is_in_dates(day: Column, dates: Collection[date]) -> Column:
    """Return whether `day` is in `dates`."""
    return F.unix_date(day).isin([(d - date(1970, 1, 1)).days for d in dates])


def _null_if_out_of_range(ts_col: str, expression: str) -> Column:
    return F.expr(
        f"CASE WHEN `{ts_col}` >= {MIN_EPOCH_MS} AND `{ts_col}` <= {MAX_EPOCH_MS} THEN {expression} END"
    )
