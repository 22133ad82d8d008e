"""Checks on the daily event files: volume anomalies, late-arriving events and load reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunemart.functions.epoch import event_date
from tunemart.functions.events import is_play
from tunemart.plans.fact import (
    SOURCE_COLUMNS,
    DimensionKeyResolver,
    extract_staged_plays,
    with_replaced_flag,
)

BASELINE_DAYS = 7


def check_daily_volume(events: DataFrame, factor: float = 2) -> DataFrame:
    """Flag dates as `missing`, or as `low` or `high` if volume is off the prior week's median by more than `factor`."""
    counts = events.groupBy("file_date").count()
    date_spine = counts.selectExpr(
        "min(file_date) AS first", "max(file_date) AS last"
    ).selectExpr("explode(sequence(first, last)) AS file_date", "0L AS count")
    daily_counts = (
        counts.union(date_spine).groupBy("file_date").agg(F.sum("count").alias("count"))
    )
    # Fan each count out to its own date and the following week to build the rolling baseline.
    exploded_counts = daily_counts.withColumn(
        "age", F.expr(f"explode(sequence(0, {BASELINE_DAYS}))")
    )
    with_baseline = (
        exploded_counts.groupBy(F.date_add("file_date", "age").alias("file_date"))
        .agg(
            F.expr("max(count) FILTER (WHERE age = 0) AS row_count"),
            F.expr(
                f"if(count(*) > {BASELINE_DAYS}, bigint(median(count) FILTER (WHERE age > 0)), NULL) AS usual_count"
            ),
        )
        .filter("row_count IS NOT NULL")
    )
    actual = F.col("row_count")
    baseline = F.col("usual_count")
    status = (
        F.when(actual == 0, "missing")
        .when(actual * factor < baseline, "low")
        .when(actual > baseline * factor, "high")
    )
    return with_baseline.withColumn("status", status.otherwise("ok"))


def count_late_arrivals(events: DataFrame) -> DataFrame:
    """Count total and resent rows by file and days late. A row is resent if an earlier file has its (ts, sessionid)."""
    deliveries = (
        events.filter("ts IS NOT NULL").groupBy("ts", "sessionid", "file_date").count()
    )
    # After aggregation each key has one row per file, so window partitions stay small.
    first_file_date = F.min("file_date").over(Window.partitionBy("ts", "sessionid"))
    with_delay = deliveries.select(
        "file_date",
        F.datediff("file_date", event_date("ts")).alias("days_late"),
        "count",
        (F.col("sessionid").isNotNull() & (first_file_date < F.col("file_date"))).alias(
            "resent"
        ),
    )
    return (
        with_delay.filter("days_late IS NOT NULL")
        .groupBy("file_date", "days_late")
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr("sum(if(resent, count, 0)) AS resent_rows"),
        )
    )


def reconcile(events: DataFrame, resolver: DimensionKeyResolver) -> DataFrame:
    """Break down each file's staged rows by their outcome when files are merged into the fact table in order.

    Four counts sum to `staged_rows`: `other_pages` (non-play events), `repeats` (duplicate fact rows within
    the file), `replaced` (superseded by a later file) and `kept` (retained in the fact table).
    """
    staged_counts = events.groupBy("file_date").agg(
        F.count("*").alias("staged_rows"),
        (F.count("*") - F.count_if(is_play())).alias("other_pages"),
    )
    load_counts = (
        resolver.link(with_replaced_flag(extract_staged_plays(events, "file_date")))
        .groupBy(*SOURCE_COLUMNS, "file_date", "replaced")
        .count()
        .groupBy("file_date")
        .agg(
            F.sum(F.col("count") - 1).alias("repeats"),
            F.count_if("replaced").alias("replaced"),
            F.count_if(~F.col("replaced")).alias("kept"),
        )
    )
    return staged_counts.join(load_counts, "file_date", "left").fillna(0)
