"""Entry points that run each streaming job against a directory of Parquet tables.

The source table is replayed as daily files, delivered in groups. The job is stopped after each group and
resumes from its checkpoint, as it would between scheduled runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunemart.session import new_work_dir
from tunemart.sources.archive import (
    EVENT_FOLDER,
    stage_daily_deliveries,
    stage_event_file_deliveries,
)
from tunemart.sources.feeds import EventFeed
from tunemart.sources.tables import read_table, get_table_path, working_copy
from tunemart.streaming.activity import (
    AdvertAttribution,
    PlayDeduplication,
    ListeningSessions,
    TrendingArtists,
)
from tunemart.streaming.job import StreamJob
from tunemart.streaming.loads import ArtistCatalog, EventIngest, FactLoad
from tunemart.streaming.monitors import HourlyTraffic, UserState


def stream_log_ingest(spark: SparkSession, data_dir: str, starts: int = 2) -> DataFrame:
    """Ingest each line of the daily JSON files exactly once and return the event staging table.

    Files are processed on arrival instead of once a day. Valid lines are appended to staging, and invalid
    lines are quarantined.
    """
    feed_root = new_work_dir(spark, "feeds")
    job = EventIngest(
        working_copy(spark, data_dir), EventFeed(f"{feed_root}/{EVENT_FOLDER}")
    )
    deliveries = stage_event_file_deliveries(
        read_table(spark, data_dir, "log_lines"), feed_root
    )
    # File names are date-prefixed, so sorting by name interleaves misplaced files with the regular ones.
    return job.replay(
        sorted(deliveries, key=lambda delivery: delivery.target.rpartition("/")[2]),
        starts,
    )


def stream_fact_load(spark: SparkSession, data_dir: str, starts: int = 2) -> DataFrame:
    """Merge the daily files into the fact table on arrival and return the updated table.

    For each timestamp and session, rows come from the latest file with a play for that key, regardless of how
    files are grouped into micro-batches.
    """
    warehouse = working_copy(spark, data_dir, "song_play_tbl", "song_tbl", "artist_tbl")
    return _replay_events(
        FactLoad(warehouse, new_work_dir(spark, "inbox")), data_dir, starts
    )


def stream_artist_catalog(
    spark: SparkSession, data_dir: str, starts: int = 3
) -> DataFrame:
    """Incrementally update the artist dimension from daily catalog records and return it.

    The highest-ranked record per artist is kept as state to avoid rescanning the full catalog.
    """
    job = ArtistCatalog(spark, *_new_stream_dirs(spark))
    job.table.adopt(get_table_path(data_dir, "artist_tbl"))
    catalog_df = read_table(spark, data_dir, "stg_song")
    return job.replay(
        stage_daily_deliveries(
            catalog_df, job.schema.names, "delivery_date", job.inbox
        ),
        starts,
    )


def stream_user_state(spark: SparkSession, data_dir: str, starts: int = 2) -> DataFrame:
    """Track each user's current level and last activity.

    Unlike the daily user load, this orders by event time, so a late event never overwrites a newer one.
    """
    return _replay_events(UserState(spark, *_new_stream_dirs(spark)), data_dir, starts)


def stream_hourly_traffic(
    spark: SparkSession, data_dir: str, starts: int = 2
) -> DataFrame:
    """Count events, plays and errors per hour of event time.

    Used for outage monitoring. Late events update their event-time hour, with no limit on lateness.
    """
    return _replay_events(
        HourlyTraffic(spark, *_new_stream_dirs(spark)), data_dir, starts
    )


def stream_play_dedup(spark: SparkSession, data_dir: str, starts: int = 2) -> DataFrame:
    """Deduplicate plays so that each is emitted exactly once.

    The feed contains duplicates and redelivers events for days. Consumers such as billing receive each play
    once, attributed to the first file that contained it.
    """
    return _replay_events(
        PlayDeduplication(spark, *_new_stream_dirs(spark)), data_dir, starts
    )


def stream_trending_artists(
    spark: SparkSession, data_dir: str, starts: int = 2
) -> DataFrame:
    """Rank the top ten artists by play count in each 24-hour sliding window.

    Windows slide every six hours. Redelivered plays count once, and late plays count in their event-time windows.
    """
    job = TrendingArtists(
        spark, *_new_stream_dirs(spark), read_table(spark, data_dir, "artist_tbl")
    )
    return _replay_events(job, data_dir, starts)


def stream_listening_spells(
    spark: SparkSession, data_dir: str, starts: int = 2
) -> DataFrame:
    """Sessionize each user's plays using a 30-minute inactivity gap.

    Listening sessions are independent of app sessions. A late play can merge two stored sessions into one.
    """
    return _replay_events(
        ListeningSessions(spark, *_new_stream_dirs(spark)), data_dir, starts
    )


def stream_advert_to_upgrade(
    spark: SparkSession, data_dir: str, starts: int = 2
) -> DataFrame:
    """Join each confirmed upgrade to the adverts from the preceding hour.

    This attributes sales to adverts across sessions. Either event may arrive first, by any number of days.
    """
    return _replay_events(
        AdvertAttribution(spark, *_new_stream_dirs(spark)), data_dir, starts
    )


def _new_stream_dirs(spark: SparkSession) -> tuple[str, str]:
    return new_work_dir(spark, "inbox"), new_work_dir(spark, "stream")


def _replay_events(job: StreamJob, data_dir: str, starts: int) -> DataFrame:
    events_df = read_table(job.spark, data_dir, "stg_log")
    return job.replay(
        stage_daily_deliveries(events_df, job.schema.names, "file_date", job.inbox),
        starts,
    )
