"""Top-N selection per key and global row numbering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunemart.session import materialize


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows per key, with their 1-based rank in `place`.

    Spark applies the limit before the shuffle (`WindowGroupLimit`, by default for
    limits up to 1000), so even a hot key sends only `limit` rows from each task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key according to `order_by`."""
    return top_n_per_key(df, keys, order_by, 1).drop("place")


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str
) -> DataFrame:
    """Add a 1-based row number over a total ordering, without moving all rows to a single partition.

    Rows are numbered within each range partition, then offset by the row counts of the preceding partitions.
    The partitions are materialized first, because Spark determines their boundaries by sampling.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    offsets, total = {}, 0
    for partition_id, row_count in sorted(
        partitioned.groupBy("_range").count().collect()
    ):
        offsets[partition_id] = total
        total += row_count
    offsets_sql = ", ".join(
        f"{offsets.get(partition_id, 0)}L"
        for partition_id in range(max(offsets, default=0) + 1)
    )
    local_row_number = F.row_number().over(
        Window.partitionBy("_range").orderBy(*order_by)
    )
    return partitioned.withColumn(
        output_column, F.expr(f"array({offsets_sql})[_range]") + local_row_number
    ).drop("_range")
