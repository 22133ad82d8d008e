"""Referential integrity and key uniqueness checks, since Parquet enforces neither constraint."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ForeignKey:
    """A column in one table that references a column in another."""

    name: str
    table: str
    column: str
    target: str
    target_column: str


STAR_FOREIGN_KEYS = (
    ForeignKey("play_user", "song_play_tbl", "user_id", "user_tbl", "user_id"),
    ForeignKey("play_song", "song_play_tbl", "song_id", "song_tbl", "song_id"),
    ForeignKey("play_artist", "song_play_tbl", "artist_id", "artist_tbl", "artist_id"),
    ForeignKey("play_time", "song_play_tbl", "unix_ts", "time_tbl", "time_id"),
    ForeignKey("song_artist", "song_tbl", "artist_id", "artist_tbl", "artist_id"),
)

NATURAL_KEYS = {
    "stg_log": ("ts", "sessionid"),
    "stg_song": ("song_id",),
    "song_play_tbl": ("unix_ts", "session_id"),
    "song_tbl": ("song_id",),
}

# Ingestion metadata, excluded when comparing row contents.
ARRIVAL_COLUMNS = ("file_date", "delivery_date")


def check_orphan_keys(
    tables: Mapping[str, DataFrame],
    foreign_keys: Iterable[ForeignKey] = STAR_FOREIGN_KEYS,
) -> DataFrame:
    """For each foreign key, count the null-key rows and the rows and distinct keys with no match in the target."""
    return reduce(
        DataFrame.union,
        (
            _count_orphans(fk, tables[fk.table], tables[fk.target])
            for fk in foreign_keys
        ),
    )


def check_duplicate_keys(
    tables: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]] = NATURAL_KEYS
) -> DataFrame:
    """For each table, count the duplicate keys and how many of them have conflicting rows."""
    return reduce(
        DataFrame.union,
        (
            _count_duplicates(name, tables[name], key_columns)
            for name, key_columns in keys.items()
        ),
    )


def _count_orphans(fk: ForeignKey, source: DataFrame, target: DataFrame) -> DataFrame:
    # Union and group both sides to avoid a join. Skewed keys are partially aggregated before the shuffle.
    source_keys = source.selectExpr(
        f"{fk.column} AS key", "1L AS uses", "false AS known"
    )
    target_keys = target.selectExpr(
        f"{fk.target_column} AS key", "0L AS uses", "true AS known"
    )
    per_key = (
        source_keys.union(target_keys)
        .groupBy("key")
        .agg(F.expr("sum(uses) AS uses"), F.expr("any(known) AS known"))
    )
    is_orphan = "key IS NOT NULL AND NOT known"
    return per_key.select(
        F.lit(fk.name).alias("link"),
        F.expr("coalesce(sum(uses), 0) AS checked_rows"),
        F.expr("coalesce(sum(uses) FILTER (WHERE key IS NULL), 0) AS null_rows"),
        F.expr(f"coalesce(sum(uses) FILTER (WHERE {is_orphan}), 0) AS orphan_rows"),
        F.expr(f"count_if({is_orphan}) AS orphan_keys"),
    )


def _count_duplicates(
    table_name: str, df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    # Compare rows by a 64-bit hash to avoid shuffling text. xxhash64 skips nulls, so hash the null flags too.
    value_columns = df.drop(*key_columns, *ARRIVAL_COLUMNS).columns
    hashed = df.select(
        *key_columns,
        F.xxhash64(*value_columns, *map(F.isnull, value_columns)).alias("content"),
    )
    per_key = hashed.groupBy(*key_columns).agg(
        F.count("*").alias("copies"),
        (F.min("content") != F.max("content")).alias("conflicting"),
    )
    key_not_null = " AND ".join(f"{column} IS NOT NULL" for column in key_columns)
    return per_key.select(
        F.lit(table_name).alias("table_name"),
        F.expr(
            f"coalesce(sum(copies) FILTER (WHERE NOT ({key_not_null})), 0) AS null_key_rows"
        ),
        F.expr(f"count_if({key_not_null}) AS distinct_keys"),
        F.expr(f"count_if({key_not_null} AND copies > 1) AS repeated_keys"),
        F.expr(f"count_if({key_not_null} AND conflicting) AS conflicting_keys"),
        F.expr(f"coalesce(max(copies) FILTER (WHERE {key_not_null}), 0) AS max_rows"),
    )
