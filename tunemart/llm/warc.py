"""Web pages archived as WARC records in seekable Zstandard bundles, with an index for random access.

    PATH/bundles/*.warc.zst   frames of whole records, then a seek table
    PATH/index/*.parquet      record_id, page_id -> bundle, frame, offset in the frame

Each task writes its own bundles and returns their index rows, which Spark commits once per partition. Only bundles
referenced by the index are part of the archive, so failed, retried or speculative tasks cannot corrupt it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tunemart.llm.columns import text_or_empty
from tunemart.llm.seekable import SeekableReader, SeekableWriter
from tunemart.llm.warc_records import (
    RECORD_SCHEMA,
    format_record,
    parse_record,
    record_id,
)
from tunemart.llm.words import iter_chunk_slices
from tunemart.llm.workers import prepare_workers
from tunemart.operators.joins import broadcast_if_small, lookup_join
from tunemart.session import repartition_across_cores
from tunemart.storage.files import Files

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 1 << 30

# Adjacent frames go to the same task, so it opens the bundle and loads its seek table only once.
FRAMES_PER_READ = 8

INDEX_SCHEMA = "record_id string, page_id bigint, bundle string, frame int, offset bigint, length bigint"

_INDEX_BATCH_ROWS = 10_000


class WarcArchive:
    """An indexed WARC archive. Its directory must be accessible to every executor."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._index = f"{path}/index"
        self._bundles = Files(spark, path).task_uri(f"{path}/bundles")
        prepare_workers(spark)

    def write(
        self,
        pages: DataFrame,
        *,
        min_revisit_bytes: int = 0,
        captured_at: datetime | None = None,
        frame_bytes: int = FRAME_BYTES,
        bundle_bytes: int = BUNDLE_BYTES,
    ) -> None:
        """Write one record per (`page_id`, `url`, `html`) row. Fails if the archive already exists.

        Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id gets a response
        record and the others get revisit records. Null html becomes an empty payload. URL characters outside
        printable ASCII are percent-encoded, and a missing URL becomes `about:blank`. Rows with the same id and
        payload share a record id. A page without an id is never the target of a revisit. Empty input produces an
        empty archive. Other columns are ignored.
        """
        payload = text_or_empty("html").cast("binary")
        hashed = pages.select(
            F.col("page_id").cast("long"),
            "url",
            payload.alias("payload"),
            F.unhex(F.sha1(payload)).alias("sha1"),
        )
        by_hash = hashed.where(F.length("payload") >= min_revisit_bytes).groupBy("sha1")
        originals = by_hash.agg(
            F.min("page_id").alias("original_id"), F.count("*").alias("pages")
        ).where("pages > 1")
        joined = lookup_join(
            hashed, broadcast_if_small(originals.drop("pages")), "sha1"
        )

        warc_date = (
            (captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        write = partial(
            _write_bundles,
            self._bundles,
            warc_date,
            frame_bytes,
            bundle_bytes,
            _arrow_schema(INDEX_SCHEMA),
        )
        index = joined.withColumn(
            "original_id", F.nullif("original_id", "page_id")
        ).mapInArrow(write, INDEX_SCHEMA)
        index.write.parquet(self._index)

    def index(self) -> DataFrame:
        """Return the location of each record as a DataFrame with `INDEX_SCHEMA`."""
        return self._spark.read.schema(INDEX_SCHEMA).parquet(self._index)

    def read(self, entries: DataFrame | None = None) -> DataFrame:
        """Read the records for the given index entries (all by default), loading only the frames that contain them.

        The result has `warc_records.RECORD_SCHEMA`. A revisit record has a null `payload`, and its `refers_to`
        is the `record_id` of the response that stores the payload.
        """
        requested = self.index() if entries is None else entries
        frames = requested.groupBy("bundle", "frame").agg(
            F.collect_list("offset").alias("offsets")
        )
        partitioned = repartition_across_cores(
            frames.withColumn("stretch", F.expr(f"frame div {FRAMES_PER_READ}")),
            "bundle",
            "stretch",
        )
        read = partial(_read_frames, self._bundles, _arrow_schema(RECORD_SCHEMA))
        return partitioned.sortWithinPartitions("bundle", "frame").mapInArrow(
            read, RECORD_SCHEMA
        )


def _arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def _write_bundles(
    uri: str,
    stamp: str,
    frame_bytes: int,
    bundle_bytes: int,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    fs, bundle_dir = FileSystem.from_uri(uri)
    pages = (
        page
        for batch in batches
        for chunk in iter_chunk_slices(batch["payload"])
        for page in batch[chunk].to_pylist()
    )
    for first_page in pages:
        fs.create_dir(bundle_dir)
        bundle = f"{uuid.uuid4().hex}.warc.zst"
        entries = []
        with fs.open_output_stream(
            f"{bundle_dir}/{bundle}", compression=None
        ) as stream:
            writer = SeekableWriter(stream, frame_bytes)
            for page in chain([first_page], pages):
                record = format_record(**page, captured_at=stamp)
                entry = (
                    record_id(page["page_id"], page["sha1"]),
                    page["page_id"],
                    bundle,
                    *writer.add(record),
                )
                entries.append(
                    dict(zip(schema.names, (*entry, len(record)), strict=True))
                )
                if len(entries) == _INDEX_BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(entries, schema)
                    entries = []
                if stream.tell() >= bundle_bytes:
                    break
            writer.finish()
        yield pa.RecordBatch.from_pylist(entries, schema)


def _read_frames(
    uri: str, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, bundle_dir = FileSystem.from_uri(uri)
    for bundle, frames in groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("bundle")
    ):
        with fs.open_input_file(f"{bundle_dir}/{bundle}") as file:
            reader = SeekableReader(file)
            for frame in frames:
                content = reader.frame(frame["frame"])
                yield pa.RecordBatch.from_pylist(
                    [parse_record(content, offset) for offset in frame["offsets"]],
                    schema,
                )
