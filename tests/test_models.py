"""Evaluate the models on held-out data and check for data leakage."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    DAY,
    NOON_MS,
    assert_matches_sql,
    assert_same_rows,
    get_data_dir,
    event,
    play,
    collect_sorted_rows,
    fetch_sql_rows,
    write_tables,
)
from tunemart.functions.epoch import DAY_MS
from tunemart.functions.events import play_date
from tunemart.models import embeddings, queries, segments
from tunemart.models.logistic import LogisticModel
from tunemart.models.reporting import load_latest_metrics
from tunemart.plans.duckdb_sql import USER_ID
from tunemart.sources.tables import read_table, get_table_path
from tunemart.storage.table import Table

RECENT_LISTENERS_SQL = """
    SELECT user_id, count(*) FILTER (creation_timestamp < '2018-10-20') AS recent_plays,
           max(creation_timestamp) < '2018-10-20' AS churned
    FROM song_play_tbl
    WHERE user_id IS NOT NULL AND creation_timestamp >= '2018-09-22' AND creation_timestamp < '2018-11-03'
    GROUP BY 1 HAVING recent_plays > 0"""
FREE_USERS_SQL = f"""
    SELECT {USER_ID} AS user_id, count(*) FILTER (known) AS known_rows,
           count(*) FILTER (NOT known AND page = 'ConfirmUpgrade') > 0 AS upgraded
    FROM (SELECT *, file_date < '2018-11-17' AS known FROM stg_log) WHERE user_id IS NOT NULL GROUP BY 1
    HAVING count(*) FILTER (known AND level = 'free') > 0 AND count(*) FILTER (known AND level = 'paid') = 0"""


@pytest.fixture(scope="module")
def large():
    return get_data_dir("sf0.1")


@pytest.fixture(scope="module")
def before_cutoff(spark, generated, tmp_path_factory):
    """Return a directory containing only the generated plays and events dated before their cutoffs."""
    data_dir = str(tmp_path_factory.mktemp("before_cutoff"))
    cutoff_filters = {
        "song_play_tbl": play_date() < queries.PLAYS_CUTOFF,
        "stg_log": F.col("file_date") < queries.EVENTS_CUTOFF,
    }
    for table_name, predicate in cutoff_filters.items():
        read_table(spark, generated, table_name).where(predicate).write.parquet(
            get_table_path(data_dir, table_name)
        )
    return data_dir


def compute_roc_auc(positives, negatives):
    return float(
        np.mean(
            np.sign(np.subtract.outer(np.asarray(positives), np.asarray(negatives))) + 1
        )
        / 2
    )


def test_churn_and_upgrade_models_score_eligible_users(spark, tables):
    for query, score_column, expected_sql in (
        (queries.churn_prediction, "risk", RECENT_LISTENERS_SQL),
        (queries.upgrade_propensity, "score", FREE_USERS_SQL),
    ):
        scored_df = query(spark, tables)
        assert_matches_sql(scored_df.drop(score_column), expected_sql, tables)
        assert all(0 <= row[score_column] <= 1 for row in scored_df.collect())


def test_churn_risk_is_high_for_one_time_listeners(spark, tmp_path):
    regular_visits = [
        (user, day) for user in range(10) for day in range(-60, 0, 1 + user % 3)
    ]
    one_time_visits = [(10 - day, day) for day in range(-60, 0)]
    plays = [
        play(NOON_MS + day * DAY_MS, user_id=user)
        for user, day in regular_visits + one_time_visits
    ]
    data_dir = write_tables(
        tmp_path, song_play_tbl=[*plays, *plays[:5], play(None), play(user_id=None)]
    )
    scored_pdf = queries.churn_prediction(spark, data_dir).toPandas()
    assert (
        scored_pdf.risk[scored_pdf.churned].min()
        > 0.5
        > scored_pdf.risk[~scored_pdf.churned].max()
    )


def test_upgrade_propensity_is_higher_for_upgrade_page_visitors(spark, tmp_path):
    events = [
        event(userid=str(user), page=("Home", "Upgrade")[user % 2], ts=None)
        for user in range(40)
    ]
    for user in range(1, 40, 2):
        events.append(
            event(
                userid=f" 0{user}",
                page="ConfirmUpgrade",
                level="paid",
                file_date=DAY + timedelta(user),
            )
        )
    scored_pdf = queries.upgrade_propensity(
        spark, write_tables(tmp_path, stg_log=[*events, event(userid="")])
    ).toPandas()
    assert (
        scored_pdf.score[scored_pdf.upgraded].min()
        > scored_pdf.score[~scored_pdf.upgraded].max()
    )


def test_recommendations_and_embeddings_separate_disjoint_song_groups(spark, tmp_path):
    rng = random.Random(2)
    plays = [
        play(position, session_id=user, user_id=user, song_id=f"{'AB'[user % 2]}{song}")
        for user in range(60)
        for position, song in enumerate(rng.sample(range(20), 6))
    ]
    data_dir = write_tables(
        tmp_path, song_play_tbl=[*plays, *plays[:9], play(0), play(None, song_id="A1")]
    )
    top_recommendations = (
        queries.song_recommendations(spark, data_dir).where("place <= 3").collect()
    )
    assert {(row.user_id % 2, row.song_id[0]) for row in top_recommendations} == {
        (0, "A"),
        (1, "B"),
    }

    vectors = {
        row.song_id: np.array(row.embedding)
        for row in queries.song_embeddings(spark, data_dir).collect()
    }
    for song, vector in vectors.items():
        _, nearest_song = max(
            (vector @ vectors[candidate], candidate)
            for candidate in vectors.keys() - {song}
        )
        assert nearest_song[0] == song[0]


def test_churn_risk_meets_auc_threshold_and_is_calibrated(spark, large, tmp_path):
    scored_pdf = queries.churn_prediction(
        spark, large, model_dir=str(tmp_path)
    ).toPandas()
    auc = compute_roc_auc(
        scored_pdf.risk[scored_pdf.churned], scored_pdf.risk[~scored_pdf.churned]
    )
    assert auc >= 0.63
    assert scored_pdf.risk.mean() == pytest.approx(scored_pdf.churned.mean(), abs=0.1)
    assert load_latest_metrics(spark, str(tmp_path))["auc"] == pytest.approx(
        auc, abs=0.005
    )
    assert LogisticModel.load(spark, str(tmp_path)).weights


def test_upgrade_propensity_meets_auc_threshold(spark, large, tmp_path):
    scored_pdf = queries.upgrade_propensity(
        spark, large, model_dir=str(tmp_path)
    ).toPandas()
    auc = compute_roc_auc(
        scored_pdf.score[scored_pdf.upgraded], scored_pdf.score[~scored_pdf.upgraded]
    )
    assert auc > 0.65
    assert load_latest_metrics(spark, str(tmp_path))["auc"] == pytest.approx(
        auc, abs=0.005
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.churn_prediction,
        queries.upgrade_propensity,
        queries.song_recommendations,
    ],
)
def test_held_out_rows_do_not_leak_into_predictions(
    spark, generated, before_cutoff, query, tmp_path
):
    full_df, pre_cutoff_df = (
        query(spark, data_dir, model_dir=str(tmp_path))
        for data_dir in (generated, before_cutoff)
    )
    assert_same_rows(
        *(
            scored_df.drop("churned", "upgraded").collect()
            for scored_df in (full_df, pre_cutoff_df)
        )
    )


def validate_and_count_hits(spark, data_dir, model_dir):
    """Check that each user gets ten unplayed songs, or all that remain, and return model and baseline hit counts."""
    plays_sql = """
        FROM (SELECT DISTINCT user_id, song_id, creation_timestamp < '2018-10-20' FROM song_play_tbl)
        WHERE COLUMNS(*) IS NOT NULL"""
    train_songs = defaultdict(set)
    held_out_songs = defaultdict(set)
    recommendations = defaultdict(list)
    for user, song, is_before_cutoff in fetch_sql_rows(plays_sql, data_dir):
        (train_songs if is_before_cutoff else held_out_songs)[user].add(song)
    for user, *recommendation in collect_sorted_rows(
        queries.song_recommendations(spark, data_dir, model_dir=str(model_dir))
    ):
        recommendations[user].append(recommendation)
    listener_counts = Counter(song for songs in train_songs.values() for song in songs)
    popularity_ranking = sorted(
        listener_counts, key=lambda song: (-listener_counts[song], song)
    )

    assert recommendations.keys() <= train_songs.keys()
    hits = Counter(model=0, popular=0)
    for user, played_songs in train_songs.items():
        baseline = [
            song
            for song in popularity_ranking[: len(played_songs) + 10]
            if song not in played_songs
        ][:10]
        songs, scores = {song for _, song, _ in recommendations[user]}, [
            score for *_, score in recommendations[user]
        ]
        assert [rank for rank, *_ in recommendations[user]] == list(
            range(1, len(baseline) + 1)
        )
        assert len(songs) == len(baseline) and all(
            song in listener_counts and song not in played_songs for song in songs
        )
        assert scores == sorted(scores, reverse=True)
        hits.update(
            model=len(songs & held_out_songs[user]),
            popular=len(set(baseline) & held_out_songs[user]),
        )
    assert load_latest_metrics(spark, str(model_dir)) == hits
    return hits


def test_recommendations_outperform_popularity_baseline(spark, large, tmp_path):
    hits = validate_and_count_hits(spark, large, tmp_path)
    assert hits["model"] > hits["popular"]


def test_recommends_all_unplayed_songs_when_few_remain(spark, tmp_path):
    plays = [
        play(0, user_id=user, song_id=f"S{song}")
        for user in (1, 12, 14, None)
        for song in range(user or 20)
    ]
    validate_and_count_hits(
        spark,
        write_tables(tmp_path / "tables", song_play_tbl=plays * 2),
        tmp_path / "model",
    )


def test_segments_are_compact_and_centroids_are_saved(spark, generated, tmp_path):
    shares_sql = ", ".join(
        f"avg((hour(creation_timestamp) // 4 = {daypart})::INT)" for daypart in range(6)
    )
    expected = fetch_sql_rows(
        f"""SELECT user_id, count(*), {shares_sql} FROM song_play_tbl
            WHERE user_id IS NOT NULL AND creation_timestamp IS NOT NULL GROUP BY 1""",
        generated,
    )
    actual = collect_sorted_rows(
        queries.listener_segments(spark, generated, model_dir=str(tmp_path))
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]

    profiles = np.array([row[2:] for row in expected])
    labels = np.array([row[2] for row in actual])
    centroids = np.array(
        [profiles[labels == segment].mean(axis=0) for segment in range(6)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(actual)), labels]
    assert [row[3] for row in actual] == pytest.approx(assigned_distances)
    assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.9
    assert (
        np.sum(assigned_distances**2)
        <= np.sum((profiles - profiles.mean(axis=0)) ** 2) / 2
    )
    stored_centroids = collect_sorted_rows(
        Table(spark, str(tmp_path), segments.CENTROID_SCHEMA).read()
    )
    assert np.array(stored_centroids)[:, 2:] == pytest.approx(centroids)


@pytest.mark.parametrize("users", [1, 8])
def test_identical_listener_profiles_form_one_segment(spark, tmp_path, users):
    data_dir = write_tables(
        tmp_path, song_play_tbl=[play(user_id=user) for user in (*range(users), None)]
    )
    assert collect_sorted_rows(queries.listener_segments(spark, data_dir)) == [
        (user, 1, 0, 0.0) for user in range(users)
    ]


def test_every_played_song_has_unit_norm_embedding(spark, awkward):
    embeddings_df = queries.song_embeddings(spark, awkward)
    play_counts_sql = "SELECT song_id, count(*) AS plays FROM song_play_tbl WHERE song_id IS NOT NULL GROUP BY 1"
    assert_matches_sql(embeddings_df.drop("embedding"), play_counts_sql, awkward)
    assert all(
        np.linalg.norm(row.embedding) == pytest.approx(1)
        for row in embeddings_df.collect()
    )


def test_embeddings_rank_held_out_transitions_above_popularity_matched_negatives(
    spark, large
):
    train_df = read_table(spark, large, "song_play_tbl").where(
        play_date() < queries.PLAYS_CUTOFF
    )
    vectors = {
        song: np.array(vector)
        for song, _, vector in embeddings.train_song_vectors(train_df).collect()
    }
    transitions_sql = """
        SELECT DISTINCT song_id, lead(song_id) OVER (PARTITION BY session_id ORDER BY unix_ts, song_id)
        FROM song_play_tbl WHERE creation_timestamp >= '2018-10-20' AND session_id IS NOT NULL"""
    pairs = [
        (source, target)
        for source, target in fetch_sql_rows(transitions_sql, large)
        if len({source, target} & vectors.keys()) == 2
    ]
    sources, targets = (
        np.array([vectors[song] for song in songs])
        for songs in zip(*pairs, strict=True)
    )
    negative_targets = np.random.default_rng(1).permutation(targets)
    assert (
        compute_roc_auc(
            (sources * targets).sum(axis=1), (sources * negative_targets).sum(axis=1)
        )
        > 0.65
    )
