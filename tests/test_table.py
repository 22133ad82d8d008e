from datetime import date
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests.support import DAY, NEXT_DAY, frame, collect_sorted_rows, settings
from tunemart.operators.changes import DELETED, KEPT, with_change_type
from tunemart.schemas import BIGINT, DATE, TEXT, record
from tunemart.session import get_observed_metrics
from tunemart.storage.table import FILE, LoadId, Table

SCHEMA = record(key=BIGINT, on_day=DATE, value=TEXT)


@pytest.fixture
def rows(spark):
    return lambda *records: frame(spark, SCHEMA, records)


@pytest.fixture
def by_day(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), SCHEMA, F.col("on_day"))


@pytest.fixture(params=["whole", "by day"])
def table(request, spark, by_day):
    return by_day if request.param == "by day" else Table(spark, by_day.path, SCHEMA)


def test_merge_deletes_each_matched_row_once_and_null_keys_never_match(table, rows):
    table.replace(
        rows((1, DAY, "a"), (1, DAY, "a"), (2, NEXT_DAY, "b"), (None, None, "c"))
    )
    commit = table.merge(rows((1, DAY, "x"), (1, DAY, "y"), (None, None, "c")), ["key"])

    assert collect_sorted_rows(table.read(), "key", "value") == [
        (None, "c"),
        (None, "c"),
        (1, "x"),
        (1, "y"),
        (2, "b"),
    ]
    assert (commit.rows_before, commit.deleted, commit.inserted, commit.rows) == (
        4,
        2,
        3,
        5,
    )


def test_failed_write_leaves_table_unchanged(table, rows):
    before = table.replace(rows((1, DAY, "a")))
    failing_df = (
        rows((1, DAY, "x"))
        .repartition(2)
        .withColumn("value", F.raise_error("disk full").cast(TEXT))
    )
    with pytest.raises(PySparkException, match="disk full"):
        table.merge(failing_df, ["key"])

    assert table.head() == before
    assert collect_sorted_rows(table.read(), "value") == [("a",)]


def test_retried_task_writes_and_counts_rows_once(spark, table):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    df = (
        spark.range(0, 1000, 1, 2)
        .select(F.col("id").alias("key"), F.lit(DAY), F.lit("a"))
        .toDF(*SCHEMA.names)
    )
    commit = table.append(df.mapInPandas(fail_first_attempt, SCHEMA))
    assert commit.inserted == table.read().count() == 1000


def test_append_with_load_id_is_idempotent(table, rows):
    first_commit = table.append(rows((None, DAY, "a")), LoadId("feed", 1))
    assert table.append(rows((None, DAY, "a")), LoadId("feed", 1)) == first_commit

    table.append(rows((None, DAY, "b")), LoadId("feed", 2))
    table.append(rows((None, DAY, "c")), LoadId("other feed", 1))
    assert collect_sorted_rows(table.read(), "value") == [("a",), ("b",), ("c",)]


def test_concurrent_write_conflict_fails_later_commit(by_day, rows):
    def rewrite_with_concurrent_append(existing):
        by_day.append(rows((1, DAY, "faster")))
        return with_change_type(existing, KEPT)

    with pytest.raises(FileExistsError):
        by_day.rewrite(rewrite_with_concurrent_append)
    assert collect_sorted_rows(by_day.read(), "value") == [("faster",)]


def test_reads_have_snapshot_isolation(by_day, rows):
    by_day.replace(rows((1, DAY, "a")))
    snapshot = by_day.read()
    by_day.replace(rows((1, DAY, "b")))
    assert collect_sorted_rows(snapshot, "value") == [("a",)]


def test_merge_rewrites_only_specified_partitions(by_day, rows):
    before = by_day.replace(
        rows((1, DAY, "a"), (2, NEXT_DAY, "b"), (3, date(1, 1, 1), "c"))
    )
    after = by_day.merge(rows((2, NEXT_DAY, "x")), ["key"], days=[NEXT_DAY])

    assert by_day.days_written_by(after) == [NEXT_DAY]
    assert after.folders([DAY]) == before.folders([DAY])
    assert [Path(folder).name for folder in by_day.unused_folders()] == [
        f"day={NEXT_DAY}"
    ]
    assert collect_sorted_rows(by_day.read([date(1, 1, 1), NEXT_DAY]), "value") == [
        ("c",),
        ("x",),
    ]


def test_partition_is_dropped_when_all_its_rows_are_deleted(by_day, rows):
    by_day.replace(rows((1, DAY, "a"), (2, NEXT_DAY, "b")))
    by_day.delete(rows((1, None, None)), ["key"])
    assert collect_sorted_rows(by_day.read(), "value") == [("b",)]


def test_compaction_merges_fragmented_partitions_and_preserves_rows(by_day, rows):
    by_day.append(rows((1, DAY, "a"), (2, NEXT_DAY, "b"), (3, None, "c")))
    before = by_day.append(rows((1, DAY, "a")), LoadId("feed"))
    assert by_day.compact(max_folders=2) == before

    after = by_day.compact()
    assert sorted(after.folder_days.values()) == [str(DAY), str(NEXT_DAY), "any"]
    assert by_day.days_written_by(after) == [DAY]
    assert (after.rows, collect_sorted_rows(by_day.read(), "value")) == (
        4,
        [("a",), ("a",), ("b",), ("c",)],
    )
    assert by_day.finished(LoadId("feed")) == before


def test_compaction_partitions_adopted_rows_by_day(by_day, rows, tmp_path):
    rows((1, DAY, "a"), (2, NEXT_DAY, "b")).write.parquet(str(tmp_path / "source"))
    by_day.adopt(str(tmp_path / "source"))
    assert sorted(by_day.compact().folder_days.values()) == [str(DAY), str(NEXT_DAY)]


def test_adopted_files_are_never_modified(by_day, rows, tmp_path):
    source = tmp_path / "source"
    rows((1, DAY, "a"), (2, NEXT_DAY, "b")).write.parquet(str(source))
    original_contents = {path: path.read_bytes() for path in source.iterdir()}

    assert by_day.adopt(str(source)).rows == 2
    by_day.merge(rows((1, DAY, "x")), ["key"], days=[DAY])
    assert collect_sorted_rows(by_day.read(), "value") == [("b",), ("x",)]
    assert {path: path.read_bytes() for path in source.iterdir()} == original_contents
    assert by_day.unused_folders() == []


def test_adopt_reads_partition_values_from_folder_names(by_day, rows, tmp_path):
    rows((1, DAY, "a"), (2, DAY, "b")).write.partitionBy("value").parquet(
        str(tmp_path / "source")
    )
    by_day.adopt(str(tmp_path / "source"))
    by_day.append(rows((3, DAY, "c")))
    assert collect_sorted_rows(by_day.read(), "key", "value") == [
        (1, "a"),
        (2, "b"),
        (3, "c"),
    ]


def test_rewriting_one_file_preserves_other_files_in_partition(spark, by_day, rows):
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "1"}):
        before = by_day.replace(
            rows((1, DAY, "a"), (2, DAY, "b"), (3, DAY, "c"), (4, NEXT_DAY, "d"))
        )
    file_path = by_day.read_located().where("key = 2").first()[FILE]
    after = by_day.rewrite_files(
        lambda existing: with_change_type(existing, DELETED), [file_path]
    )

    assert collect_sorted_rows(by_day.read([DAY])) == [(1, DAY, "a"), (3, DAY, "c")]
    assert collect_sorted_rows(by_day.read_only_in(before, after), "value") == [("b",)]
    assert by_day.days_changed_since(before) == ([DAY], False)
    assert [Path(unused).name for unused in by_day.unused_folders()] == [
        Path(file_path).name
    ]
    assert (len(by_day.compact().folders()), by_day.read().count()) == (2, 3)


def test_missing_observed_metrics_time_out_instead_of_hanging(spark):
    observation = Observation()
    df = spark.range(3).observe(observation, F.count("*").alias("rows"))
    with pytest.raises(TimeoutError):
        get_observed_metrics(observation, wait_seconds=0.1)
    df.collect()
    assert get_observed_metrics(observation) == {"rows": 3}
