"""Propensity model for free users upgrading to the paid plan.

Training examples are users who were free at an earlier cutoff, labelled by whether they upgraded before the
scoring cutoff. Upgrades are rare, so examples from several earlier cutoffs are pooled.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemart.functions.events import (
    ADVERT_PAGE,
    FREE,
    OFFER_PAGE,
    PAID,
    UPGRADE_PAGE,
    on_page,
    user_id,
)
from tunemart.models.logistic import LogisticModel

DAYS_BEFORE_CUTOFF = (4, 7, 10)
CURATING_PAGES = ("Like", "AddToList")
# Added to the denominator of rate features, so users with few events do not get extreme rates.
SMOOTHING_ROWS = 20

FEATURES = {
    "log_rows": "ln(known_rows)",
    "log_offers": "log1p(offers)",
    "offer_percent": f"100 * offers / (known_rows + {SMOOTHING_ROWS})",
    "advert_percent": f"100 * adverts / (known_rows + {SMOOTHING_ROWS})",
    "curating_percent": f"100 * curating / (known_rows + {SMOOTHING_ROWS})",
}


def aggregate_daily_visits(events: DataFrame) -> DataFrame:
    """Aggregate events into the model's input: subscription level and page counts per user and file date."""
    return (
        events.groupBy(user_id(), "file_date")
        .agg(
            F.count("*").alias("known_rows"),
            F.count_if(F.col("level") == FREE).alias("free_rows"),
            F.count_if(F.col("level") == PAID).alias("paid_rows"),
            F.count_if(on_page(OFFER_PAGE)).alias("offers"),
            F.count_if(on_page(ADVERT_PAGE)).alias("adverts"),
            F.count_if(F.col("page").isin(*CURATING_PAGES)).alias("curating"),
            F.count_if(on_page(UPGRADE_PAGE)).alias("upgrades"),
        )
        .filter("user_id IS NOT NULL")
    )


def build_upgrade_features(visits: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Build features for users who were only free before each cutoff, labelled `upgraded` from that cutoff onwards."""
    count_columns = (
        "known_rows",
        "free_rows",
        "paid_rows",
        "offers",
        "adverts",
        "curating",
    )
    return (
        visits.withColumn("cutoff", F.explode(F.lit(list(cutoffs))))
        .groupBy("user_id", "cutoff")
        .agg(
            F.expr("any(file_date >= cutoff AND upgrades > 0) AS upgraded"),
            *(
                F.expr(f"sum(if(file_date < cutoff, {name}, 0)) AS {name}")
                for name in count_columns
            ),
        )
        .filter("free_rows > 0 AND paid_rows = 0")
        .withColumns({name: F.expr(feature) for name, feature in FEATURES.items()})
        .select("user_id", "known_rows", "upgraded", *FEATURES)
    )


def train(visits: DataFrame, cutoff: date) -> LogisticModel:
    """Fit the model using only files dated before the cutoff."""
    training_visits = visits.filter(F.col("file_date") < cutoff)
    examples = build_upgrade_features(
        training_visits, [cutoff - timedelta(days=days) for days in DAYS_BEFORE_CUTOFF]
    )
    return LogisticModel.fit(examples, list(FEATURES), "upgraded")


def score(visits: DataFrame, cutoff: date, model: LogisticModel) -> DataFrame:
    """Return each free user's `score` at the cutoff, along with the observed `upgraded` label."""
    users = build_upgrade_features(visits, [cutoff])
    return users.select(
        "user_id", "known_rows", "upgraded", model.probability().alias("score")
    )
