"""Streaming warehouse loads: raw events to staging, plays to the fact table, and catalog records to artists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemart import schemas
from tunemart.functions.events import is_play
from tunemart.plans import dimensions, staging
from tunemart.plans.fact import DimensionKeyResolver, load_play_files
from tunemart.sources.feeds import EventFeed
from tunemart.storage.table import LoadId, Table
from tunemart.storage.warehouse import Warehouse
from tunemart.streaming.job import RunningAggregate, StreamJob

ARTIST_WITH_COUNT_SCHEMA = schemas.extend_schema(
    schemas.ARTIST_SCHEMA, records=schemas.BIGINT
)


class EventIngest(StreamJob):
    """Appends valid records from the daily JSON files to event staging and quarantines invalid ones."""

    def __init__(self, warehouse: Warehouse, feed: EventFeed):
        super().__init__(
            warehouse.spark, feed.folder, f"{warehouse.path}/streams/event_ingest"
        )
        self.warehouse = warehouse
        self.feed = feed

    def arrivals(self, **options: object) -> DataFrame:
        return self.feed.stream(self.spark, **options)

    def store(self, batch_df: DataFrame, load: LoadId) -> None:
        source = staging.JsonSource(
            staging.EVENT_FEED, self.feed.folder, batch_df, self.feed.mapping
        )
        staging.stage(
            source,
            self.warehouse.staged_events,
            self.warehouse.rejected_events,
            append_as=load,
        )

    def result(self) -> DataFrame:
        return self.warehouse.staged_events.read()


class FactLoad(StreamJob):
    """Merges staged plays into the fact table. Each day must arrive complete, as one folder, and in date order."""

    schema = schemas.drop_fields(
        schemas.STAGED_EVENT_SCHEMA, "firstname", "lastname", "gender"
    )
    needs_whole_days = True

    def __init__(self, warehouse: Warehouse, input_path: str):
        super().__init__(
            warehouse.spark, input_path, f"{warehouse.path}/streams/fact_load"
        )
        self.warehouse = warehouse

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(is_play())

    def store(self, batch_df: DataFrame, load: LoadId) -> None:
        load_play_files(
            self.warehouse.plays,
            batch_df,
            DimensionKeyResolver.of(self.warehouse),
            load,
        )

    def result(self) -> DataFrame:
        return self.warehouse.plays.read()


class ArtistCatalog(RunningAggregate):
    """Maintains the top-ranked streamed record and the record count for each artist.

    `table` can be seeded by adopting an artist dimension; artists absent from the stream are left unchanged.
    """

    schema = schemas.select_fields(
        schemas.CATALOG_RECORD_SCHEMA, *schemas.ARTIST_SCHEMA.names
    )

    def __init__(self, spark: SparkSession, input_path: str, job_path: str):
        super().__init__(
            spark,
            input_path,
            job_path,
            Table(spark, f"{job_path}/artist_tbl", ARTIST_WITH_COUNT_SCHEMA),
            "artist_id",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            dimensions.cleanse_artists(stream_df)
            .groupBy("artist_id")
            .agg(
                F.min(dimensions.ranked_artist_record()).alias("best"),
                F.count("*").alias("records"),
            )
            .select("artist_id", *dimensions.artist_columns("best"), "records")
        )

    def result(self) -> DataFrame:
        return self.table.read().fillna(0, ["records"])
