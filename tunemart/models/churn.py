"""Churn prediction: which recent listeners will have no plays in the next two weeks.

Training uses a cutoff two weeks earlier, so that its labels are fully observed by the scoring cutoff.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemart.functions.events import play_date
from tunemart.models.logistic import LogisticModel

RECENT_DAYS = 28
HORIZON_DAYS = 14

# `age` is the number of days from the activity date to the cutoff (positive before the cutoff).
FEATURES = {
    "log_plays": "ln(sum(plays) FILTER (WHERE age > 0))",
    "log_active_days": "ln(count_if(age > 0))",
    "log_days_in_fortnight": "log1p(count_if(age BETWEEN 1 AND 14))",
    "log_days_in_week": "log1p(count_if(age BETWEEN 1 AND 7))",
    "log_days_since_play": "ln(min(age) FILTER (WHERE age > 0))",
}


def aggregate_daily_activity(plays: DataFrame) -> DataFrame:
    """Count plays per user and date, which is all the model needs from the fact table."""
    play_dates = plays.select("user_id", play_date()).dropna()
    return play_dates.groupBy("user_id", "play_date").agg(F.count("*").alias("plays"))


def build_churn_features(activity: DataFrame, cutoff: date) -> DataFrame:
    """Build features and the `churned` label for users active in the `RECENT_DAYS` days before the cutoff."""
    activity_with_age = activity.withColumn(
        "age", F.datediff(F.lit(cutoff), "play_date")
    )
    return (
        activity_with_age.filter(F.col("age").between(1 - HORIZON_DAYS, RECENT_DAYS))
        .groupBy("user_id")
        .agg(
            F.expr("sum(plays) FILTER (WHERE age > 0) AS recent_plays"),
            F.expr("min(age) > 0 AS churned"),
            *(F.expr(f"{feature} AS {name}") for name, feature in FEATURES.items()),
        )
        .filter("recent_plays > 0")
    )


def train(activity: DataFrame, cutoff: date) -> LogisticModel:
    """Train the churn model using only activity before the cutoff."""
    return LogisticModel.fit(
        build_churn_features(activity, cutoff - timedelta(days=HORIZON_DAYS)),
        list(FEATURES),
        "churned",
    )


def score(activity: DataFrame, cutoff: date, model: LogisticModel) -> DataFrame:
    """Return each recent listener's predicted `risk` at the cutoff and the observed `churned` label."""
    features = build_churn_features(activity, cutoff)
    return features.select(
        "user_id", "recent_plays", "churned", model.probability().alias("risk")
    )
