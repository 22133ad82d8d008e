"""Distributed listing and reading of all files under a directory.

Spark's built-in readers hold the full listing in one process, which does not scale to one small file per record.
They also silently skip names that begin with `_` or `.`.
"""

from __future__ import annotations

import io
import os
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemart.session import repartition_across_cores
from tunemart.storage.files import Files

# Number of directory levels distributed across the cluster. Below this depth, each task lists a whole subtree.
FAN_OUT_DEPTH = 2

# Paths are batched into arrays of this size to avoid shuffling one row per file.
PATHS_PER_ROW = 64

_ROWS_PER_BATCH = 2_000
_READ_BYTES = 65_536


def read_tree(
    spark: SparkSession, directory: str, *, by_line: bool = False
) -> DataFrame:
    """Recursively read every file, regardless of name, as `file_path` and `raw`.

    With `by_line`, return one row per line and decompress files based on their extension.
    Only `.NAME.crc` checksums next to a file `NAME` are skipped, as they are file system metadata, not feed data.
    """
    fs = Files(spark, directory)
    uri = fs.task_uri(directory)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, root = FileSystem.from_uri(uri)

        def read_with_arrow(path: str) -> Iterator[bytes]:
            with arrow_fs.open_input_stream(
                root + path, compression="detect" if by_line else None
            ) as stream:
                yield from (
                    (line.rstrip(b"\n") for line in io.BufferedReader(stream))
                    if by_line
                    else [stream.read()]
                )

        def read_local_file(path: str) -> list[bytes]:
            fd, chunks = os.open(root + path, os.O_RDONLY), []
            try:
                while chunk := os.read(fd, _READ_BYTES):
                    chunks.append(chunk)
            finally:
                os.close(fd)
            return [b"".join(chunks)]

        # Setting up an Arrow stream costs several times as much as reading a small file from a mounted disk.
        read_file = (
            read_local_file
            if isinstance(arrow_fs, LocalFileSystem) and not by_line
            else read_with_arrow
        )
        paths = (
            path
            for batch in batches
            for path_list in batch["paths"]
            for path in path_list.values.to_numpy(False)
        )
        rows = ((path, raw) for path in paths for raw in read_file(path))
        while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
            batch_paths, contents = zip(*batch_rows, strict=True)
            yield pa.record_batch(
                [pa.array(batch_paths, pa.string()), pa.array(contents, pa.binary())],
                ["path", "raw"],
            )

    # A multi-line file is enough work for one task, so its path is not batched with others.
    paths_df = list_tree(spark, directory, 1 if by_line else PATHS_PER_ROW)
    records_df = paths_df.mapInArrow(read_files, "path string, raw binary")
    file_path = F.concat(F.lit(fs.qualified(directory)), "path")
    return records_df.select(file_path.alias("file_path"), F.col("raw").cast("string"))


def list_tree(
    spark: SparkSession, directory: str, paths_per_row: int = PATHS_PER_ROW
) -> DataFrame:
    """List the files for `read_tree` as `paths` arrays. Paths are relative to `directory`, with a leading slash."""
    uri = Files(spark, directory).task_uri(directory)
    entries_df = spark.sql("SELECT array('') AS paths, true AS is_folder")
    for _ in range(FAN_OUT_DEPTH):
        expanded_df = _expand_directories(
            entries_df, uri, paths_per_row, whole_subtrees=False
        )
        # Listing is cheap, so task startup overhead would dominate with more than one task per core.
        entries_df = expanded_df.repartition(
            spark.sparkContext.defaultParallelism, "paths"
        )
    return repartition_across_cores(
        _expand_directories(entries_df, uri, paths_per_row, whole_subtrees=True).select(
            "paths"
        ),
        "paths",
    )


def _expand_directories(
    entries_df: DataFrame, uri: str, paths_per_row: int, whole_subtrees: bool
) -> DataFrame:
    """Replace each directory with its contents: one row per subdirectory and one per `paths_per_row` files."""

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, root = FileSystem.from_uri(uri)

        def list_directory(directory: str) -> Iterator[dict]:
            selector = FileSelector(root + directory, recursive=whole_subtrees)
            files, subdirs = set(), set()
            for info in arrow_fs.get_file_info(selector):
                is_dir = not info.is_file and info.type == FileType.Directory
                (subdirs if is_dir else files).add(info.path.removeprefix(root))

            def is_checksum(path: str) -> bool:
                parent_dir, _, name = path.rpartition("/")
                data_path = f"{parent_dir}/{name[1:-4]}"
                return name.startswith(".") and (
                    data_path in files or data_path in subdirs
                )

            checksums = {
                path
                for path in (*files, *subdirs)
                if path.endswith(".crc") and is_checksum(path)
            }
            if not whole_subtrees:
                yield from (
                    {"paths": [path], "is_folder": True} for path in subdirs - checksums
                )
            # Sorting keeps adjacent files together and makes the arrays deterministic across task retries.
            sorted_paths = sorted(files - checksums)
            for start in range(0, len(sorted_paths), paths_per_row):
                yield {
                    "paths": sorted_paths[start : start + paths_per_row],
                    "is_folder": False,
                }

        entries = (entry for batch in batches for entry in batch.to_pylist())
        expanded = (
            child
            for entry in entries
            for child in (
                list_directory(*entry["paths"]) if entry["is_folder"] else [entry]
            )
        )
        while batch_rows := list(islice(expanded, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows)

    return entries_df.mapInArrow(
        expand_batches, "paths array<string>, is_folder boolean"
    )
