"""The time ranges covered by a batch, as a predicate that can be pushed down to Parquet statistics."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemart.functions.epoch import event_date

MAX_RANGES = 16


@dataclass(frozen=True)
class TimeRanges:
    """The distinct dates in a batch, and a few epoch-millisecond ranges that cover all of its timestamps."""

    days: list[date]
    ranges: list[tuple[int, int]]

    @classmethod
    def of(cls, batch: DataFrame, ts_col: str) -> TimeRanges:
        """Build one range per day, then merge across all but the widest gaps so that outliers stay isolated.

        The collected result is bounded by the number of calendar days, regardless of the row count.
        """
        by_day = batch.dropna(subset=ts_col).groupBy(
            event_date(ts_col), F.col(ts_col) < 0
        )
        daily_bounds = by_day.agg(F.min(ts_col), F.max(ts_col)).collect()
        ranges = sorted((min_ts, max_ts) for *_, min_ts, max_ts in daily_bounds)
        gap_indices = sorted(
            range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
        )
        split_indices = sorted({0, *gap_indices[: MAX_RANGES - 1], len(ranges)})
        days = sorted({day for day, *_ in daily_bounds if day})
        return cls(
            days,
            [
                (ranges[start][0], ranges[end - 1][1])
                for start, end in pairwise(split_indices)
            ],
        )

    def hold(self, ts_col: str) -> Column:
        """Return a predicate that is true when `ts_col` falls within any of the ranges."""
        predicates = (
            f"`{ts_col}` >= {min_ts}L AND `{ts_col}` <= {max_ts}L"
            for min_ts, max_ts in self.ranges
        )
        return F.expr(" OR ".join(predicates) or "false")
