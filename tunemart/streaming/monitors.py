"""Live per-hour and per-user metrics, computed with Spark's stateful streaming aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemart import schemas
from tunemart.functions.epoch import period_start
from tunemart.functions.events import (
    ERROR_PAGE,
    PAID,
    is_logged_in,
    is_play,
    on_page,
    user_id,
)
from tunemart.schemas import BIGINT, DOUBLE, TEXT, TIMESTAMP, record
from tunemart.storage.table import Table
from tunemart.streaming.job import RunningAggregate

HOURLY_TRAFFIC_SCHEMA = record(
    hour_start=TIMESTAMP,
    events=BIGINT,
    plays=BIGINT,
    paid_plays=BIGINT,
    errors=BIGINT,
    error_rate=DOUBLE,
)
USER_STATE_SCHEMA = record(
    user_id=BIGINT,
    first_ts=BIGINT,
    last_ts=BIGINT,
    level=TEXT,
    sessionid=BIGINT,
    location=TEXT,
)


class HourlyTraffic(RunningAggregate):
    """Counts events, plays and errors per event-time hour. Late events count toward the hour they occurred in."""

    schema = schemas.select_fields(schemas.STAGED_EVENT_SCHEMA, "ts", "page", "level")

    def __init__(self, spark: SparkSession, input_path: str, job_path: str):
        super().__init__(
            spark,
            input_path,
            job_path,
            Table(spark, f"{job_path}/hourly_traffic", HOURLY_TRAFFIC_SCHEMA),
            "hour_start",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            stream_df.withColumn("hour_start", period_start("ts", hours=1))
            .filter("hour_start IS NOT NULL")
            .groupBy("hour_start")
            .agg(
                F.count("*").alias("events"),
                F.count_if(is_play()).alias("plays"),
                F.count_if(is_play() & (F.col("level") == PAID)).alias("paid_plays"),
                F.count_if(on_page(ERROR_PAGE)).alias("errors"),
            )
            .withColumn("error_rate", F.expr("errors / events"))
        )


class UserState(RunningAggregate):
    """Tracks each user's first and last activity and latest level, session and location, by event time, not arrival order."""

    schema = schemas.select_fields(
        schemas.STAGED_EVENT_SCHEMA,
        "ts",
        "sessionid",
        "userid",
        "level",
        "location",
        "auth",
    )

    def __init__(self, spark: SparkSession, input_path: str, job_path: str):
        super().__init__(
            spark,
            input_path,
            job_path,
            Table(spark, f"{job_path}/user_state", USER_STATE_SCHEMA),
            "user_id",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        # ~ts sorts by ts descending; the other fields break ties, with nulls last.
        latest_expr = "min(struct(~ts, level IS NULL, level, sessionid IS NULL, sessionid, location IS NULL, location))"
        return (
            stream_df.filter(is_logged_in())
            .withColumn("user_id", user_id())
            .filter("user_id IS NOT NULL AND ts IS NOT NULL")
            .groupBy("user_id")
            .agg(
                F.min("ts").alias("first_ts"),
                F.max("ts").alias("last_ts"),
                F.expr(latest_expr).alias("latest"),
            )
            .select(
                "user_id",
                "first_ts",
                "last_ts",
                "latest.level",
                "latest.sessionid",
                "latest.location",
            )
        )
