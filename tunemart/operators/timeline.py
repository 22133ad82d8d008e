"""Skew-resistant window functions over time-ordered rows that never sort a whole key in one task.

A plain window partitioned by user or session would send a hot key, such as a shared account or a client
stuck on one session id, to a single task. Here each key is split into time slices. The window runs within
each slice, and only one or two rows per slice take part in a second pass over the whole key. Callers
deduplicate first, so a slice's length in milliseconds bounds its row count even for a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tunemart.functions.epoch import HOUR_MS


@dataclass(frozen=True)
class Timeline:
    """Window operations over each key's rows, ordered by `time` (epoch milliseconds) with `ties` as tie-breakers.

    Key and time must not be null, and the combination of time and tie-breakers must be unique within a key.
    """

    key: str
    time: str
    ties: Sequence[str] = ()
    slice_ms: int = HOUR_MS

    def with_next(self, df: DataFrame, value_col: str, output_col: str) -> DataFrame:
        """Add `value_col` from the key's next row as `output_col`, or null for the last row."""
        return self._with_neighbour(df, value_col, output_col, step=1)

    def with_previous(
        self, df: DataFrame, value_col: str, output_col: str
    ) -> DataFrame:
        """Add `value_col` from the key's previous row as `output_col`, or null for the first row."""
        return self._with_neighbour(df, value_col, output_col, step=-1)

    def with_running_sum(
        self, df: DataFrame, amount: Column, output_col: str
    ) -> DataFrame:
        """Add the running sum of `amount` per key, including the current row. `amount` must not be null."""
        sliced = self._sliced(df)
        prior_slices_window = (
            Window.partitionBy(self.key)
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prior_totals = (
            sliced.groupBy(self.key, "_slice")
            .agg(F.sum(amount).alias("_total"))
            .select(
                self.key,
                "_slice",
                F.coalesce(F.sum("_total").over(prior_slices_window), F.lit(0)).alias(
                    "_carried"
                ),
            )
        )
        running_window = self._in_order("_slice").rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        running_sum = F.col("_carried") + F.sum(amount).over(running_window)
        return sliced.join(prior_totals, [self.key, "_slice"]).select(
            *df.columns, running_sum.alias(output_col)
        )

    def with_running_max(self, df: DataFrame, value_col: str) -> DataFrame:
        """Replace `value_col` with its running maximum per key, including the current row and ignoring nulls."""
        sliced = self._sliced(df)
        prior_slices_window = (
            Window.partitionBy(self.key)
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prior_maxima = (
            sliced.groupBy(self.key, "_slice")
            .agg(F.max(value_col).alias("_greatest"))
            .select(
                self.key,
                "_slice",
                F.max("_greatest").over(prior_slices_window).alias("_carried"),
            )
        )
        running_max = F.greatest(
            "_carried", F.max(value_col).over(self._in_order("_slice"))
        )
        return (
            sliced.join(prior_maxima, [self.key, "_slice"])
            .withColumn(value_col, running_max)
            .select(*df.columns)
        )

    def _with_neighbour(
        self, df: DataFrame, value_col: str, output_col: str, step: int
    ) -> DataFrame:
        """Compute lead or lag within each slice, then resolve the boundary rows in a second pass across slices."""
        slice_window = self._in_order("_slice")
        windowed = self._sliced(df).select(
            *df.columns,
            F.lead(value_col, step).over(slice_window).alias(output_col),
            F.lead(self.time, step).over(slice_window).isNull().alias("_seeking"),
            F.lead(self.time, -step).over(slice_window).isNull().alias("_sought"),
        )
        boundary_rows = windowed.filter("_seeking OR _sought").withColumn(
            output_col, F.lead(value_col, step).over(self._in_order())
        )
        return (
            windowed.filter("NOT _seeking")
            .union(boundary_rows.filter("_seeking"))
            .drop("_seeking", "_sought")
        )

    def _sliced(self, df: DataFrame) -> DataFrame:
        return df.withColumn("_slice", F.expr(f"{self.time} DIV {self.slice_ms}"))

    def _in_order(self, *partition_cols: str) -> WindowSpec:
        return Window.partitionBy(self.key, *partition_cols).orderBy(
            self.time, *self.ties
        )


def merge_intervals(
    intervals: DataFrame,
    key: str,
    weight_col: str,
    gap_ms: int,
    slice_ms: int = HOUR_MS,
) -> DataFrame:
    """Merge each key's intervals (`start_ts`, `end_ts`) that overlap or are at most `gap_ms` apart, summing weights.

    Intervals are first merged within the slice in which they start. A slice's remaining intervals are
    more than `gap_ms` apart, so the pass over the whole key processes only a few rows per slice.
    """
    sliced = intervals.withColumn("_slice", F.expr(f"start_ts DIV {slice_ms}"))
    return _merge_nearby_intervals(
        _merge_nearby_intervals(sliced, [key, "_slice"], weight_col, gap_ms),
        [key],
        weight_col,
        gap_ms,
    )


def _merge_nearby_intervals(
    intervals: DataFrame, keys: Sequence[str], weight_col: str, gap_ms: int
) -> DataFrame:
    """Merge using gaps and islands: an interval starting over `gap_ms` after all earlier ones end begins a new group."""
    window = Window.partitionBy(*keys).orderBy("start_ts", "end_ts")
    prior_max_end = F.max("end_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    group_start = F.expr(
        f"if(start_ts <= _reach OR try_subtract(start_ts, _reach) <= {gap_ms}, NULL, start_ts)"
    )
    return (
        intervals.withColumn("_reach", prior_max_end)
        .withColumn("start_ts", F.max(group_start).over(window))
        .groupBy(*keys, "start_ts")
        .agg(F.max("end_ts").alias("end_ts"), F.sum(weight_col).alias(weight_col))
    )
