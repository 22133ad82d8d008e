"""Input tables for the named jobs, read from a warehouse or a directory with one `NAME.parquet` per table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tunemart import schemas
from tunemart.session import run_concurrently, new_work_dir
from tunemart.storage.files import Files
from tunemart.storage.table import Commit, Table
from tunemart.storage.warehouse import Warehouse


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a plain Parquet table, which may be a single file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    if warehouse_table := _find_warehouse_table(spark, data_dir, name):
        return warehouse_table.read()
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(
        get_table_path(data_dir, name)
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def adopt_tables(warehouse: Warehouse, data_dir: str, *names: str) -> dict[str, Commit]:
    """Initialize warehouse tables from the same-named tables in `data_dir`, without copying or modifying them."""

    def adopt(name: str) -> Commit:
        if source_table := _find_warehouse_table(warehouse.spark, data_dir, name):
            return warehouse.tables[name].adopt_table(source_table)
        return warehouse.tables[name].adopt(get_table_path(data_dir, name))

    return run_concurrently(
        warehouse.spark, {name: partial(adopt, name) for name in names}
    )


def working_copy(spark: SparkSession, data_dir: str, *names: str) -> Warehouse:
    """Create a warehouse in the shared directory, populated with only the named tables from `data_dir`."""
    warehouse = Warehouse(spark, new_work_dir(spark, "warehouse"))
    adopt_tables(warehouse, data_dir, *names)
    return warehouse


def _find_warehouse_table(
    spark: SparkSession, data_dir: str, name: str
) -> Table | None:
    parquet_path = get_table_path(data_dir, name)
    if Files(spark, parquet_path).exists(parquet_path):
        return None
    table = Warehouse(spark, str(data_dir)).tables.get(name)
    return table if table and table.head().version else None
