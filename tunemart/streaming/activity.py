"""Streaming jobs that process each distinct event exactly once, despite duplicate or late delivery.

Each job deduplicates against a day-partitioned table of seen events. A micro-batch first appends its new
events there and derives all other output from exactly those rows, so the job can safely restart at any point.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemart import schemas
from tunemart.functions.epoch import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    event_date,
    period_start,
)
from tunemart.functions.events import (
    ADVERT_PAGE,
    UPGRADE_PAGE,
    is_play,
    on_page,
    played_title,
    user_id,
)
from tunemart.operators.joins import lookup_join
from tunemart.operators.ranking import top_n_per_key
from tunemart.operators.timeline import merge_intervals
from tunemart.plans.fact import build_artist_lookup
from tunemart.schemas import BIGINT, DATE, TEXT, TIMESTAMP, record
from tunemart.storage.table import LoadId, Table
from tunemart.streaming.job import StreamJob

LISTENING_SESSION_GAP_MS = 30 * MINUTE_MS
ADVERT_LOOKBACK_MS = HOUR_MS
TRENDING_WINDOW_HOURS = 24
TRENDING_SLIDE_HOURS = 6
TRENDING_TOP_N = 10
# Each micro-batch appends one folder per day; a day is compacted once it exceeds this many.
MAX_FOLDERS_PER_DAY = 32

DISTINCT_PLAY_SCHEMA = record(ts=BIGINT, sessionid=BIGINT, title=TEXT, file_date=DATE)
WINDOW_COUNT_SCHEMA = record(window_start=TIMESTAMP, artist_id=TEXT, plays=BIGINT)
LISTENING_SESSION_SCHEMA = record(
    user_id=BIGINT, start_ts=BIGINT, end_ts=BIGINT, plays=BIGINT
)
ADVERT_ATTRIBUTION_SCHEMA = record(
    user_id=BIGINT, upgrade_ts=BIGINT, advert_ts=BIGINT, wait_ms=BIGINT
)

_ARTIST_PLAY_SCHEMA = record(ts=BIGINT, sessionid=BIGINT, artist_id=TEXT)


class PlayDeduplication(StreamJob):
    """Deduplicates plays on (ts, sessionid, title), keeping the earliest file date."""

    schema = schemas.select_fields(
        schemas.STAGED_EVENT_SCHEMA, "ts", "sessionid", "page", "song", "file_date"
    )
    needs_whole_days = True

    def __init__(self, spark: SparkSession, input_path: str, job_path: str):
        super().__init__(spark, input_path, job_path)
        self.plays = Table(
            spark, f"{job_path}/distinct_plays", DISTINCT_PLAY_SCHEMA, event_date("ts")
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        plays_df = stream_df.filter(is_play()).filter(
            "ts IS NOT NULL AND sessionid IS NOT NULL"
        )
        return plays_df.select("ts", "sessionid", played_title(), "file_date").fillna(
            "", ["title"]
        )

    def store(self, batch_df: DataFrame, load: LoadId) -> None:
        key_cols = ["ts", "sessionid", "title"]
        _append_new_rows(
            self.plays,
            batch_df.groupBy(*key_cols).agg(F.min("file_date").alias("file_date")),
            key_cols,
            load,
        )

    def result(self) -> DataFrame:
        return self.plays.read()


class TrendingArtists(StreamJob):
    """Counts distinct plays per artist over 24-hour sliding windows and ranks the top artists in each window."""

    schema = schemas.select_fields(
        schemas.STAGED_EVENT_SCHEMA, "ts", "sessionid", "page", "artist"
    )

    def __init__(
        self, spark: SparkSession, input_path: str, job_path: str, artists: DataFrame
    ):
        super().__init__(spark, input_path, job_path)
        self.artists = artists
        self.seen = Table(
            spark, f"{job_path}/seen", _ARTIST_PLAY_SCHEMA, event_date("ts")
        )
        self.counts = Table(
            spark,
            f"{job_path}/window_counts",
            WINDOW_COUNT_SCHEMA,
            F.col("window_start").cast("date"),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(
            is_play() & event_date("ts").isNotNull() & F.col("sessionid").isNotNull()
        )

    def store(self, batch_df: DataFrame, load: LoadId) -> None:
        key_cols = self.seen.schema.names
        enriched_df = lookup_join(
            batch_df,
            build_artist_lookup(self.artists).toDF("artist", "artist_id"),
            "artist",
            "inner",
        )
        new_df, days = _append_new_rows(
            self.seen, enriched_df.select(*key_cols).distinct(), key_cols, load
        )

        slide_counts_df = new_df.groupBy(
            period_start("ts", TRENDING_SLIDE_HOURS).alias("slide"), "artist_id"
        ).count()
        offset_hours = F.explode(
            F.lit(list(range(0, TRENDING_WINDOW_HOURS, TRENDING_SLIDE_HOURS)))
        )
        increments_df = slide_counts_df.withColumn("age", offset_hours).selectExpr(
            "slide - INTERVAL '1' HOUR * age", "artist_id", "count"
        )

        def merge_counts(existing_df: DataFrame) -> DataFrame:
            return (
                existing_df.union(increments_df)
                .groupBy("window_start", "artist_id")
                .agg(F.sum("plays").alias("plays"))
            )

        self.counts.recompute(merge_counts, _expand_days(days, before=1, after=0), load)

    def result(self) -> DataFrame:
        ranked_df = top_n_per_key(
            self.counts.read(),
            ["window_start"],
            [F.desc("plays"), "artist_id"],
            TRENDING_TOP_N,
        )
        return ranked_df.select("window_start", "place", "artist_id", "plays")


class ListeningSessions(StreamJob):
    """Sessionizes each user's plays with a 30-minute inactivity gap. A late play may merge two sessions."""

    schema = schemas.select_fields(schemas.STAGED_EVENT_SCHEMA, "ts", "page", "userid")

    def __init__(self, spark: SparkSession, input_path: str, job_path: str):
        super().__init__(spark, input_path, job_path)
        self.seen = Table(
            spark,
            f"{job_path}/seen",
            record(user_id=BIGINT, ts=BIGINT),
            event_date("ts"),
        )
        # Partition by start date. Sessions too long for a one-day lookback get a null date, so they are never pruned.
        partition_date = F.when(
            F.try_subtract("end_ts", "start_ts") <= DAY_MS - LISTENING_SESSION_GAP_MS,
            event_date("start_ts"),
        )
        self.spells = Table(
            spark, f"{job_path}/spells", LISTENING_SESSION_SCHEMA, partition_date
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(is_play()).select(user_id(), "ts").dropna()

    def store(self, batch_df: DataFrame, load: LoadId) -> None:
        new_df, days = _append_new_rows(
            self.seen, batch_df.distinct(), self.seen.schema.names, load
        )
        intervals_df = new_df.selectExpr(
            "user_id", "ts AS start_ts", "ts AS end_ts", "1L AS plays"
        )

        def merge_sessions(existing_df: DataFrame) -> DataFrame:
            return merge_intervals(
                existing_df.union(intervals_df),
                "user_id",
                "plays",
                LISTENING_SESSION_GAP_MS,
            )

        self.spells.recompute(
            merge_sessions, _expand_days(days, before=1, after=1), load
        )

    def result(self) -> DataFrame:
        return self.spells.read()


class AdvertAttribution(StreamJob):
    """Joins each confirmed upgrade to the user's adverts from the preceding hour, regardless of arrival order."""

    schema = schemas.select_fields(schemas.STAGED_EVENT_SCHEMA, "ts", "page", "userid")

    def __init__(self, spark: SparkSession, input_path: str, job_path: str):
        super().__init__(spark, input_path, job_path)
        self.seen = Table(
            spark,
            f"{job_path}/seen",
            record(user_id=BIGINT, ts=BIGINT, page=TEXT),
            event_date("ts"),
        )
        self.pairs = Table(spark, f"{job_path}/pairs", ADVERT_ATTRIBUTION_SCHEMA)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        events_df = stream_df.filter(F.col("page").isin(ADVERT_PAGE, UPGRADE_PAGE))
        return events_df.select(user_id(), "ts", "page").dropna()

    def store(self, batch_df: DataFrame, load: LoadId) -> None:
        new_df, days = _append_new_rows(
            self.seen, batch_df.distinct(), self.seen.schema.names, load
        )
        candidates_df = self.seen.read(_expand_days(days, before=1, after=1))
        pairs_df = _join_upgrades_to_adverts(
            upgrades=new_df, adverts=candidates_df
        ).union(_join_upgrades_to_adverts(upgrades=candidates_df, adverts=new_df))
        self.pairs.append(pairs_df.distinct(), load)

    def result(self) -> DataFrame:
        return self.pairs.read()


def _append_new_rows(
    table: Table, df: DataFrame, key_cols: Sequence[str], load: LoadId
) -> tuple[DataFrame, list[date]]:
    """Append rows with new keys, and return the written rows and their days. `df` must be unique on `key_cols`."""
    commit = table.finished(load)
    if commit is None:
        table.compact(MAX_FOLDERS_PER_DAY)
        existing_df = table.read_to_match(df, table.day_of)
        commit = table.append(df.join(existing_df, list(key_cols), "left_anti"), load)
    return table.read_written_by(commit), table.days_written_by(commit)


def _expand_days(days: Iterable[date], before: int, after: int) -> set[date]:
    ordinals = {
        day.toordinal() + offset for day in days for offset in range(-before, after + 1)
    }
    return {
        date.fromordinal(ordinal)
        for ordinal in ordinals
        if 1 <= ordinal <= date.max.toordinal()
    }


def _join_upgrades_to_adverts(upgrades: DataFrame, adverts: DataFrame) -> DataFrame:
    """Join on user and time bucket, which avoids skew and a per-user cross join for very active accounts."""
    time_bucket = f"ts DIV {ADVERT_LOOKBACK_MS}"
    bucketed_adverts_df = adverts.filter(on_page(ADVERT_PAGE)).selectExpr(
        "user_id", f"{time_bucket} AS slice", "ts AS advert_ts"
    )
    bucketed_upgrades_df = upgrades.filter(on_page(UPGRADE_PAGE)).selectExpr(
        "user_id",
        f"explode(array({time_bucket} - 1, {time_bucket})) AS slice",
        "ts AS upgrade_ts",
    )
    joined_df = bucketed_adverts_df.join(
        bucketed_upgrades_df, ["user_id", "slice"]
    ).withColumn("wait_ms", F.expr("upgrade_ts - advert_ts"))
    return joined_df.filter(F.col("wait_ms").between(0, ADVERT_LOOKBACK_MS)).drop(
        "slice"
    )
