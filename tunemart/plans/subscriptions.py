"""Daily snapshots of paid user counts."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunemart.functions.epoch import event_date
from tunemart.functions.events import PAID, is_logged_in, user_id
from tunemart.operators.ranking import first_per_key
from tunemart.schemas import BIGINT, DATE, record

PAID_USERS_SCHEMA = record(
    snapshot_date=DATE, paid_users=BIGINT, gained=BIGINT, lost=BIGINT
)


def build_paid_user_snapshots(
    users: DataFrame, events: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the end-of-day paid user count, and the number gained and lost, for each date in an inclusive range.

    Each user's initial level comes from the dimension and carries forward until a logged-in event changes it.
    The count is a running total of level changes, which avoids generating rows for a user's inactive days.
    """
    level_events = (
        events.filter(is_logged_in())
        .select(user_id(), event_date("ts").alias("snapshot_date"), "level", "ts")
        .dropna()
        .filter(F.col("snapshot_date").between(start_date, end_date))
    )
    end_of_day_levels = first_per_key(
        level_events, ["user_id", "snapshot_date"], [F.desc("ts"), "level"]
    ).drop("ts")
    initial_levels = users.select(
        "user_id", F.lit(start_date - timedelta(days=1)), "level"
    )
    is_paid = F.col("level").eqNullSafe(PAID).cast("int")
    paid_delta = is_paid - F.lag(is_paid, 1, 0).over(
        Window.partitionBy("user_id").orderBy("snapshot_date")
    )
    date_spine = users.sparkSession.range((end_date - start_date).days + 1).select(
        F.date_add(F.lit(start_date), F.expr("int(id)"))
    )
    return (
        end_of_day_levels.union(initial_levels)
        .select("snapshot_date", paid_delta.alias("change"))
        .union(date_spine.withColumn("change", F.lit(0)))
        .groupBy("snapshot_date")
        .agg(
            F.expr("count_if(change > 0) AS gained"),
            F.expr("count_if(change < 0) AS lost"),
        )
        .withColumn(
            "paid_users", F.expr("sum(gained - lost) OVER (ORDER BY snapshot_date)")
        )
        .filter(F.col("snapshot_date") >= start_date)
        .select(*PAID_USERS_SCHEMA.names)
    )
