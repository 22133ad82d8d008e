"""Use small datasets to check physical plan properties that only matter at scale."""

import re
from types import SimpleNamespace

import pytest

from tests.support import DAY, NOON_MS, event, frame, settings
from tunemart import schemas
from tunemart.analytics import queries as analytics
from tunemart.analytics import sessions
from tunemart.models import recommendations
from tunemart.plans import dimensions, export, fact, repairs
from tunemart.plans import queries as loads
from tunemart.quality import queries as quality
from tunemart.session import (
    CHECKPOINT_SETTING,
    materialize,
    materialize_measuring,
    get_shared_dir,
)
from tunemart.sources.archive import filter_lines_by_date
from tunemart.sources.feeds import EVENT_MAPPING
from tunemart.sources.json_records import parse_records
from tunemart.sources.tables import read_table, read_tables, working_copy
from tunemart.storage.warehouse import STAR_TABLES

LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.shuffle.partitions": "64",
}


@pytest.fixture
def plan_of(spark, capsys):
    def capture_plan(df):
        capsys.readouterr()
        with settings(
            spark,
            {
                "spark.sql.maxMetadataStringLength": "1000",
                "spark.sql.debug.maxToStringFields": "99",
            },
        ):
            df.explain()
        return capsys.readouterr().out

    return capture_plan


def test_artist_and_title_lookups_use_skew_joins_when_too_large_to_broadcast(
    spark, generated, plan_of
):
    name_expr = "if(id % 3 = 0, 'hot', string(id))"
    plays = spark.range(0, 60_000, 1, 8).selectExpr(
        "md5(string(id))", f"{name_expr} AS artist", f"{name_expr} AS title"
    )
    with settings(spark, LARGE_SCALE_CONF):
        resolved = fact.DimensionKeyResolver.from_folder(spark, generated).link(plays)
        assert len(resolved.collect()) == 60_000
    assert plan_of(resolved).count("skew=true") == 2


def test_skip_rates_use_skew_join_for_hot_song(spark, plan_of):
    song_id_expr = "if(id % 3 = 0, 'hot', string(id)) AS song_id"
    plays = spark.range(0, 60_000, 1, 8).selectExpr(
        "id DIV 5 AS session_id", "id AS unix_ts", song_id_expr
    )
    songs = spark.range(100).selectExpr(song_id_expr, "1.0D AS duration")
    with settings(spark, LARGE_SCALE_CONF):
        rates = sessions.compute_skip_rates(plays, songs)
        rates.collect()
    assert "skew=true" in plan_of(rates)


def test_export_and_erasure_use_skew_join_for_hot_user(spark, generated, plan_of):
    plays, users, *other_dims = read_tables(spark, generated, *STAR_TABLES)
    overrides = {"user_id": "if(id % 3 = 0, 1017, id)", "creation_timestamp": "NULL"}
    columns = (
        f"CAST({overrides.get(name, 'id')} AS {dtype}) AS {name}"
        for name, dtype in plays.dtypes
    )
    plays = spark.range(0, 60_000, 1, 8).selectExpr(*columns)
    # AQE splits a skewed partition by map task, so the upstream join must not be coalesced into a single task.
    with settings(
        spark,
        {
            **LARGE_SCALE_CONF,
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "100k",
        },
    ):
        for df in (
            export.denormalise_plays(plays, users, *other_dims),
            repairs.anonymised(plays, users.select("user_id")),
        ):
            assert len(df.collect()) == 60_000
            assert re.search(r"skew=true\) \[user_id", plan_of(df))


def test_loads_push_batch_time_ranges_down_to_history_scan(
    spark, generated, plan_of, monkeypatch
):
    def capture_plan_and_materialize(df, **metrics):
        plans.append(plan_of(df))
        return materialize_measuring(df, **metrics)

    warehouse = working_copy(spark, generated, *STAR_TABLES)
    plans = []
    monkeypatch.setattr(fact, "materialize_measuring", capture_plan_and_materialize)
    monkeypatch.setattr(
        warehouse.times, "append", lambda df, load: plans.append(plan_of(df))
    )
    batch = frame(
        spark,
        schemas.STAGED_EVENT_SCHEMA,
        [event(ts=ts) for ts in (7, NOON_MS, NOON_MS + 5, None)],
    )
    fact.load_plays(warehouse.plays, batch, fact.DimensionKeyResolver.of(warehouse))
    dimensions.load_times(warehouse.times, batch)
    for plan, column in zip(plans, ("unix_ts", "time_id"), strict=True):
        assert (
            f"LessThanOrEqual({column},7)),And(GreaterThanOrEqual({column},{NOON_MS}),"
            in plan
        )


def test_date_filter_is_pushed_down_to_archive_scan(spark, generated, plan_of):
    lines = filter_lines_by_date(read_table(spark, generated, "log_lines"), [DAY])
    assert "EqualTo(file_path,log_data/2018/11/2018-11-03-events.json)" in plan_of(
        lines
    )


def test_exploded_recommendation_candidates_are_never_broadcast(
    spark, generated, plan_of, tmp_path, monkeypatch
):
    def capture_plan_and_materialize(df):
        plans.append(plan_of(df))
        return materialize(df)

    model = recommendations.Recommender(spark, str(tmp_path))
    plans = []
    songs = spark.range(1, 20_000).selectExpr(
        "md5(string(id))", "'catalog'", "1", "19999", "id", "0.0"
    )
    model.memberships.replace(songs.toDF(*recommendations.MEMBERSHIP_SCHEMA.names))
    played_songs = materialize(
        recommendations.get_played_songs(read_table(spark, generated, "song_play_tbl"))
    )
    monkeypatch.setattr(recommendations, "materialize", capture_plan_and_materialize)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "60k"}):
        assert "Generate" not in plan_of(model.recommend(played_songs))
    assert (
        "Generate" in plans[-1]
        and "SortMergeJoin [rank" in plans[-1]
        and "BuildLeft" not in plans[-1]
    )


def test_user_dimension_deduplicates_before_shuffle(spark, generated, plan_of):
    plan = plan_of(
        dimensions.build_user_dimension(read_table(spark, generated, "stg_log"))
    )
    assert re.search(
        r"Exchange hashpartitioning\(user_id.*\n.*WindowGroupLimit.*Partial", plan
    )
    assert "EqualTo(auth,Logged In)" in plan
    assert "useragent" not in plan


def test_fact_plan_scans_only_plays_and_has_no_python_udfs(spark, generated, plan_of):
    plays = fact.extract_staged_plays(read_table(spark, generated, "stg_log"))
    plan = plan_of(
        fact.fact_rows(
            fact.DimensionKeyResolver.from_folder(spark, generated).link(plays)
        )
    )
    assert "EqualTo(page,NextSong)" in plan
    assert not re.search("firstname|Python|Arrow", plan)


def test_filtering_parsed_records_does_not_reparse_json(spark, generated, plan_of):
    parsed = parse_records(
        read_table(spark, generated, "log_lines").selectExpr("line AS raw"),
        EVENT_MAPPING,
    )
    plan = plan_of(parsed.filter("reason IS NULL AND ts > 0").select("ts", "sessionid"))
    assert plan.count("from_json") == 1
    assert "Exchange" not in plan


@pytest.mark.parametrize(
    "query",
    [
        loads.artist_lookup,
        loads.fact_merge_changes,
        loads.dim_user_merge_changes,
        quality.late_arrival_report,
        quality.load_reconciliation,
        quality.fact_match_rates,
        quality.unmatched_songs,
        quality.artist_name_suggestions,
        analytics.upgrade_funnel,
        analytics.song_skip_rates,
        analytics.concurrent_sessions,
        analytics.top_songs_weekly,
        analytics.plays_cube,
        analytics.active_users_rolling,
        analytics.user_listening_profile,
        analytics.similar_artists,
        analytics.artists_nearby,
        analytics.approx_similar_listeners,
    ],
)
def test_queries_avoid_forced_broadcasts_and_single_partition_stages(
    spark, generated, plan_of, query
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert not re.search(
            "Broadcast|Cartesian|SinglePartition", plan_of(query(spark, generated))
        )


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda _: None
    )
    configured_spark = SimpleNamespace(
        sparkContext=context, conf={CHECKPOINT_SETTING: "hdfs:///scratch/"}
    )
    assert get_shared_dir(configured_spark) == "hdfs:///scratch"
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
