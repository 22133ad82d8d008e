"""Column expressions and DataFrame helpers shared by the corpus operators. None run Python on executors."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Groups are ranked in hash-range buckets, each sorted by a single task. Larger groups get more buckets.
MIN_HASH_BUCKETS = 1 << 10
ROWS_PER_HASH_BUCKET = 1 << 14


def text_or_empty(text_col: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(text_col), F.lit(""))


def extract_all_matches(text: Column | str, pattern: str) -> Column:
    """Return all matches of a regular expression, in order."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def evaluate_once(expression: Column) -> Column:
    """Wrap an expensive expression so that downstream references do not re-evaluate it.

    The optimizer inlines a regular column's expression into the filters and lambdas that reference it,
    but does not inline the output of a generator.
    """
    return F.explode(F.array(expression))


def collection_literal(value: list | dict, data_type: str) -> Column:
    """Build a large array or map literal, sending it to the JVM in one call instead of one per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def make_temp_column_names(df: DataFrame, *names: str) -> list[str]:
    """Return temporary column names that do not collide with any column in `df`."""
    prefix = "_"
    while any(column.startswith(prefix) for column in df.columns):
        prefix += "_"
    return [prefix + name for name in names]


def hash_prefix_bucket(sort_hash: Column, group_size: Column) -> Column:
    """Bucket a 64-bit hash by its leading bits, averaging at most `ROWS_PER_HASH_BUCKET` rows per bucket."""
    prefix_bits = F.ceil(
        F.log2(F.greatest(group_size / ROWS_PER_HASH_BUCKET, F.lit(MIN_HASH_BUCKETS)))
    ).cast("int")
    return F.call_function("shiftright", sort_hash, 64 - prefix_bits)


def with_rank(
    df: DataFrame, rank_col: str, group_col: str, sort_hash: Column, group_size: Column
) -> DataFrame:
    """Add a zero-based rank within each non-null group, ordered by a 64-bit hash. Ties get consecutive ranks.

    Each hash-range bucket is ranked independently and offset by the row count of the preceding buckets,
    so even a heavily skewed group is spread across all tasks. `group_size` is the group's row count. It must
    be constant within a group and affects only the bucketing, not the ranks.
    """
    bucket_col, offset_col = make_temp_column_names(df, "slice", "shift")
    bucketed = df.withColumn(bucket_col, hash_prefix_bucket(sort_hash, group_size))
    preceding_count = F.sum(offset_col).over(
        Window.partitionBy(group_col).orderBy(bucket_col)
    ) - F.col(offset_col)
    offsets = (
        bucketed.groupBy(group_col, bucket_col)
        .agg(F.count("*").alias(offset_col))
        .withColumn(offset_col, preceding_count)
    )
    local_rank = (
        F.row_number().over(
            Window.partitionBy(group_col, bucket_col).orderBy(sort_hash)
        )
        - 1
    )
    return (
        bucketed.join(offsets, [group_col, bucket_col])
        .withColumn(rank_col, F.col(offset_col) + local_rank)
        .drop(bucket_col, offset_col)
    )
