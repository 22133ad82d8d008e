"""Data profiling for text columns and the keys in a raw JSON feed."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemart.operators.joins import lookup_join
from tunemart.schemas import INT, TEXT, record
from tunemart.session import create_literal_df, materialize
from tunemart.sources.json_records import explode_object_keys

_COLUMN_METADATA_SCHEMA = record(position=INT, table_name=TEXT, column_name=TEXT)


def profile_text_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute null, blank, padded and exact distinct counts and max length per text column, in one scan per table."""
    return reduce(
        DataFrame.union, (_profile_table(name, df) for name, df in tables.items())
    )


def profile_json_keys(lines: DataFrame) -> DataFrame:
    """Count each top-level JSON key and type in `raw` per `file_path`, with the share of objects that contain it."""
    grouped_keys = explode_object_keys(lines).groupBy(
        "file_path", "json_key", "json_type"
    )
    counts = materialize(grouped_keys.agg(F.count("*").alias("lines")))
    object_counts = counts.filter("json_type IS NULL").selectExpr(
        "file_path", "lines AS objects"
    )
    return lookup_join(
        counts.filter("json_type IS NOT NULL"), object_counts, "file_path"
    ).selectExpr(
        "file_path", "json_key", "json_type", "lines", "lines / objects AS share"
    )


def _profile_table(table_name: str, df: DataFrame) -> DataFrame:
    """Profile a table's text columns, grouping by value first so each distinct value is checked only once."""
    text_columns = [field.name for field in df.schema if field.dataType == TEXT]
    stats = (
        df.select(F.posexplode(F.array(*text_columns)).alias("position", "value"))
        .groupBy("position", "value")
        .count()
        .groupBy("position")
        .agg(
            F.expr("sum(count) FILTER (WHERE value IS NULL) AS null_rows"),
            F.expr("sum(count) FILTER (WHERE trim(value) = '') AS blank_rows"),
            F.expr(
                "sum(count) FILTER (WHERE trim(value) NOT IN ('', value)) AS padded_rows"
            ),
            F.count("value").alias("distinct_values"),
            F.max(F.length("value")).alias("max_length"),
        )
    )
    metadata = [
        (position, table_name, column) for position, column in enumerate(text_columns)
    ]
    profile = (
        create_literal_df(df.sparkSession, metadata, _COLUMN_METADATA_SCHEMA)
        .join(stats, "position", "left")
        .drop("position")
    )
    return profile.fillna(
        0, ["null_rows", "blank_rows", "padded_rows", "distinct_values"]
    )
