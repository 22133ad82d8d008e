"""Overwrite staging tables with valid records from JSON feeds and quarantine malformed records."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tunemart import schemas
from tunemart.errors import MalformedRecordsError
from tunemart.session import get_observed_metrics
from tunemart.sources.feeds import (
    CATALOG_MAPPING,
    EVENT_MAPPING,
    CatalogFeed,
    EventFeed,
    read_lines,
)
from tunemart.sources.json_paths import JsonMapping
from tunemart.sources.json_records import parse_records
from tunemart.storage.files import Files
from tunemart.storage.table import LoadId, Table
from tunemart.storage.warehouse import Warehouse

EVENT_FEED = "log"
CATALOG_FEED = "song"


@dataclass(frozen=True)
class JsonSource:
    """A feed's raw records (`file_path`, `raw`), with their source path and column mapping."""

    feed: str
    path: str
    records: DataFrame
    mapping: JsonMapping


@dataclass(frozen=True)
class StagingResult:
    """Accepted and rejected record counts for a staging load."""

    accepted: int
    rejected: int


def stage_events(
    warehouse: Warehouse, feed: EventFeed, day: date, *, strict: bool = False
) -> StagingResult:
    """Overwrite the event staging table with one day's file. Raises `MissingFeedError` if the file is missing."""
    lines = feed.read(warehouse.spark, day).withColumn("file_date", F.lit(day))
    source = JsonSource(EVENT_FEED, feed.path(day), lines, feed.mapping)
    return stage(
        source, warehouse.staged_events, warehouse.rejected_events, strict=strict
    )


def stage_catalog(
    warehouse: Warehouse, feed: CatalogFeed, *, strict: bool = False
) -> StagingResult:
    """Overwrite the catalog staging table with all files in the feed."""
    source = JsonSource(
        CATALOG_FEED, feed.folder, feed.read(warehouse.spark), feed.mapping
    )
    return stage(
        source, warehouse.staged_catalog, warehouse.rejected_catalog, strict=strict
    )


def stage_lines(
    path: str,
    staging: Table,
    quarantine: Table,
    mapping: JsonMapping | None = None,
    *,
    strict: bool = False,
) -> StagingResult:
    """Overwrite a table with the JSON Lines data at `path`. By default, JSON keys map to columns by name."""
    lines = read_lines(staging.spark, path)
    source = JsonSource(
        staging.name, path, lines, mapping or JsonMapping.by_name(staging.schema)
    )
    return stage(source, staging, quarantine, strict=strict)


def stage(
    source: JsonSource,
    staging: Table,
    quarantine: Table,
    *,
    strict: bool = False,
    append_as: LoadId | None = None,
) -> StagingResult:
    """Overwrite a staging table with a source's valid records, or append them under the load ID `append_as`.

    The feed is read and parsed once, without a shuffle: valid and rejected records are written to separate
    partitions in the same pass. Quarantine writes are idempotent, so restaging a feed does not add the same set
    of rejected records twice. If any records are rejected, a strict load quarantines them, raises
    `MalformedRecordsError` and leaves the staging table unchanged.
    """
    output_dir = staging.new_folder()
    metrics = _write_valid_and_rejected(source, staging.schema.names, output_dir)
    result = StagingResult(metrics["accepted"], metrics["rejected"])
    if result.rejected:
        quarantine_dir = f"{quarantine.new_folder()}/rejected"
        Files(staging.spark, output_dir).move(
            f"{output_dir}/is_bad=true", quarantine_dir
        )
        quarantine.attach(
            quarantine_dir,
            result.rejected,
            LoadId(f"records with checksum {metrics['checksum']}"),
        )
        if strict:
            raise MalformedRecordsError(source.path, result.rejected)
    if append_as:
        staging.attach(f"{output_dir}/is_bad=false", result.accepted, append_as)
    else:
        staging.adopt(f"{output_dir}/is_bad=false", result.accepted)
    return result


def get_rejected_records(event_lines: DataFrame, catalog_files: DataFrame) -> DataFrame:
    """Return the records staging would reject, with source location and reason. Whole-file records use line 0."""
    catalog_files = catalog_files.withColumn("line_id", F.lit(0).cast("bigint"))
    events = _with_source_metadata(
        parse_records(event_lines, EVENT_MAPPING.typed_columns()), EVENT_FEED
    )
    songs = _with_source_metadata(
        parse_records(catalog_files, CATALOG_MAPPING.typed_columns()), CATALOG_FEED
    )
    columns = schemas.REJECTED_RECORD_SCHEMA.names
    return (
        events.select(*columns)
        .union(songs.select(*columns))
        .filter("reason IS NOT NULL")
    )


def _write_valid_and_rejected(
    source: JsonSource, columns: list[str], output_dir: str
) -> dict:
    """Write records partitioned by validity, and return their counts and a checksum of the rejected records.

    Quarantine-only columns are null for valid records.
    """
    parsed = _with_source_metadata(
        parse_records(source.records, source.mapping), source.feed
    )
    quarantine_exprs = [
        f"if(reason IS NULL, NULL, {name}) AS {name}"
        for name in schemas.REJECTED_RECORD_SCHEMA.names
        if name not in columns
    ]
    observation = Observation()
    observed = parsed.selectExpr(
        *(f"`{name}`" for name in columns),
        *quarantine_exprs,
        "reason IS NOT NULL AS is_bad",
    ).observe(
        observation,
        F.expr("count_if(NOT is_bad) AS accepted"),
        F.expr("count_if(is_bad) AS rejected"),
        F.expr(
            "sum(if(is_bad, CAST(xxhash64(file_path, raw) AS DECIMAL(20)), NULL)) AS checksum"
        ),
    )
    observed.write.partitionBy("is_bad").parquet(output_dir)
    return get_observed_metrics(observation)


def _with_source_metadata(parsed: DataFrame, feed: str) -> DataFrame:
    # Only archived lines have a line ID; records read from files are identified by path and raw text.
    with_line_id = (
        parsed
        if "line_id" in parsed.columns
        else parsed.withColumn("line_id", F.lit(None).cast("bigint"))
    )
    return with_line_id.select("*", F.lit(feed).alias("feed"))
