"""Base classes for streaming jobs: a file source, checkpointing and idempotent micro-batch writes.

No job sets a watermark. Events arrive days late and some clocks are years ahead, so any watermark
would drop rows. Spark's state store is used only where there is one small entry per hour, user or
artist. State that grows with event volume is stored in day-partitioned tables, and each micro-batch
reads only the affected partitions.
"""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tunemart.session import materialize
from tunemart.sources.archive import Delivery, publish_deliveries
from tunemart.sources.feeds import KEEP_OLD_FILES_OPTIONS
from tunemart.storage.files import Files
from tunemart.storage.table import LoadId, Table


class StreamJob(ABC):
    """Streams Parquet files from `input_path`, and stores its checkpoint and tables under `job_path`."""

    schema: StructType
    output_mode = "append"
    # Whether correctness requires each day to arrive in a single micro-batch, in date order.
    needs_whole_days = False

    def __init__(self, spark: SparkSession, input_path: str, job_path: str):
        self.spark = spark
        self.inbox = input_path
        self.folder = job_path

    def arrivals(self, **options: object) -> DataFrame:
        """Return the source stream, read with the job's declared schema."""
        reader = self.spark.readStream.schema(self.schema).options(
            **KEEP_OLD_FILES_OPTIONS, **options
        )
        return reader.parquet(self.inbox, recursiveFileLookup=True)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the source stream before its micro-batches are passed to `store`."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, load: LoadId) -> None:
        """Write a micro-batch to the job's tables. Pass `load` to every write so that retries are idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output so far."""

    def start(
        self, every: str | None = None, files_per_batch: int | None = None
    ) -> StreamingQuery:
        """Resume from the checkpoint. Trigger at the interval `every` (e.g. '1 minute') if set, else stop when caught up.

        A micro-batch reads all available files, unless `files_per_batch` is set to split up a large backlog.
        """
        if files_per_batch and self.needs_whole_days:
            raise ValueError(
                "this job needs whole days; land fewer days at a time instead"
            )
        Files(self.spark, self.inbox).make_folder(self.inbox)
        stream_df = (
            self.arrivals(maxFilesPerTrigger=files_per_batch)
            if files_per_batch
            else self.arrivals()
        )
        writer = self.prepare(stream_df).writeStream.outputMode(self.output_mode)
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        return (
            writer.option("checkpointLocation", f"{self.folder}/progress")
            .foreachBatch(self._store_batch)
            .start()
        )

    def catch_up(self) -> None:
        """Process all available files, then stop."""
        self.start().awaitTermination()

    def replay(self, deliveries: Sequence[Delivery], num_runs: int = 2) -> DataFrame:
        """Publish deliveries in `num_runs` ordered chunks, restarting the job after each, and return the result."""
        for run in range(num_runs):
            publish_deliveries(
                self.spark,
                deliveries[
                    run
                    * len(deliveries)
                    // num_runs : (run + 1)
                    * len(deliveries)
                    // num_runs
                ],
            )
            self.catch_up()
        return self.result()

    def _store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs reset with a new checkpoint, so they are unique only in combination with the query ID.
        query_id = json.loads(
            Files(self.spark, self.folder).read_text(f"{self.folder}/progress/metadata")
        )["id"]
        self.store(batch_df, LoadId(f"stream {query_id}", batch_id))


class RunningAggregate(StreamJob):
    """A streaming aggregation by `key` that upserts the updated groups into `table` after each micro-batch."""

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        input_path: str,
        job_path: str,
        table: Table,
        key: str,
    ):
        super().__init__(spark, input_path, job_path)
        self.table = table
        self.key = key

    def store(self, batch_df: DataFrame, load: LoadId) -> None:
        # Evaluating the batch updates Spark's state store, so materialize it once even if it is already committed.
        self.table.merge(materialize(batch_df), [self.key], load=load)

    def result(self) -> DataFrame:
        return self.table.read()
