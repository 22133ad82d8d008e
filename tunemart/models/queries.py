"""Entry points that run each model on a directory of Parquet tables.

A call trains the model, saves it with its holdout metrics in `model_dir` (by default a new subdirectory of
the shared directory), and returns its predictions.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tunemart.functions.events import play_date
from tunemart.models import (
    churn,
    embeddings,
    forecast,
    recommendations,
    segments,
    upgrades,
)
from tunemart.models.logistic import evaluate_scores
from tunemart.models.reporting import log_metrics
from tunemart.session import materialize, new_work_dir
from tunemart.sources.tables import read_table
from tunemart.storage.table import Table

PLAYS_CUTOFF = date(2018, 10, 20)
EVENTS_CUTOFF = date(2018, 11, 17)


def churn_prediction(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = PLAYS_CUTOFF,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict each recent listener's risk of having no plays in the two weeks starting at the cutoff.

    The model is trained only on plays before the cutoff. `churned` is the observed label, used for evaluation.
    """
    model_dir = model_dir or new_work_dir(spark, "churn_model")
    activity = materialize(
        churn.aggregate_daily_activity(read_table(spark, data_dir, "song_play_tbl"))
    )
    model = churn.train(activity, cutoff)
    model.save(spark, model_dir)
    predictions = churn.score(activity, cutoff, model)
    log_metrics(spark, model_dir, evaluate_scores(predictions, "risk", "churned"))
    return predictions


def upgrade_propensity(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = EVENTS_CUTOFF,
    model_dir: str | None = None,
) -> DataFrame:
    """Score each free user's propensity to upgrade to the paid plan on or after the cutoff.

    The score ranks users for offer targeting and uses only page visits before the cutoff. `upgraded` is the
    observed label.
    """
    model_dir = model_dir or new_work_dir(spark, "upgrade_model")
    visits = materialize(
        upgrades.aggregate_daily_visits(read_table(spark, data_dir, "stg_log"))
    )
    model = upgrades.train(visits, cutoff)
    model.save(spark, model_dir)
    predictions = upgrades.score(visits, cutoff, model)
    log_metrics(spark, model_dir, evaluate_scores(predictions, "score", "upgraded"))
    return predictions


def song_recommendations(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = PLAYS_CUTOFF,
    model_dir: str | None = None,
) -> DataFrame:
    """Recommend ten unplayed songs to each user with plays before the cutoff. Later plays are the holdout set."""
    model_dir = model_dir or new_work_dir(spark, "recommender")
    plays = read_table(spark, data_dir, "song_play_tbl").dropna(
        subset=["user_id", "song_id"]
    )
    train_df = plays.filter(play_date() < cutoff)
    holdout_df = plays.filter(play_date() >= cutoff)
    played_songs = materialize(recommendations.get_played_songs(train_df))
    model = recommendations.Recommender(spark, model_dir)
    model.train(train_df, played_songs)
    recommended = materialize(model.recommend(played_songs))
    log_metrics(
        spark,
        model_dir,
        recommendations.count_hits(
            recommended, model.most_popular(played_songs), holdout_df
        ),
    )
    return recommended


def listener_segments(
    spark: SparkSession, data_dir: str, count: int = 6, model_dir: str | None = None
) -> DataFrame:
    """Cluster listeners into segments by the time of day at which they listen.

    Segments such as commuters and late-night listeners indicate when to contact a user. `distance` measures how
    far a user is from their segment's centroid.
    """
    centroids = Table(
        spark,
        model_dir or new_work_dir(spark, "segment_centres"),
        segments.CENTROID_SCHEMA,
    )
    return segments.segment_listeners(
        read_table(spark, data_dir, "song_play_tbl"), centroids, count
    )


def song_embeddings(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train a unit-length embedding for every played song, for radio stations and similarity search.

    Songs played in similar contexts get embeddings with a high dot product.
    """
    vectors = Table(
        spark,
        model_dir or new_work_dir(spark, "song_vectors"),
        embeddings.SONG_VECTOR_SCHEMA,
    )
    vectors.replace(
        embeddings.train_song_vectors(read_table(spark, data_dir, "song_play_tbl"))
    )
    return vectors.read()


def location_plays_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each listener location's daily plays for the week after the last play.

    Fits a linear trend with weekday effects per location, for capacity and campaign planning. Requires at least
    two weeks of history.
    """
    return forecast.forecast_plays(read_table(spark, data_dir, "song_play_tbl"))
