"""Assign records to shards of nearly equal size using sample-based range partitioning.

Records are ordered by a key. The quantiles of a size-weighted sample provide splitters that partition
this order into many more ranges than there are shards. The ranges are then measured exactly,
oversized ones are resampled and split again, and consecutive ranges are combined into shards.
The samples and the list of ranges scale with the number of shards, not with the data volume.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tunemart.llm.columns import (
    collection_literal,
    evaluate_once,
    make_temp_column_names,
    text_or_empty,
)
from tunemart.session import materialize_measuring

RECORD_OVERHEAD = 8
SAMPLES_PER_RANGE = 16

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1

# A record's sort position: its key, then the hash of its id as a tiebreaker.
Position = tuple[int, int]


def record_size() -> Column:
    """Return a document's size in a shard, in bytes: its UTF-8 text plus its id."""
    return F.octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD


def assign_shards(
    df: DataFrame,
    num_shards: int,
    *,
    key: Column | None = None,
    size: Column | None = None,
    id_column: str = "doc_id",
    tolerance: float = 0.02,
    ranges_per_shard: int = 128,
) -> DataFrame:
    """Add each row's 0-based `shard` and its `slot` within that shard, contiguous from 0.

    Shards and slots are ordered by `key`, a 64-bit integer. It defaults to a hash of the text, which
    shuffles the corpus and colocates identical texts. Rows with the same key are split only if together
    they exceed the range size limit. That limit is `tolerance` times the mean shard size, or the size of the
    largest record if greater, and no shard deviates from the mean by more than the limit. `size` defaults
    to `record_size`. Each range is sorted by a single task, so raise `ranges_per_shard` for very large shards.

    A null text is treated as empty, null keys sort first, and a size that is null or below 1 is treated as 1.
    Rows with the same key and id stay in one shard and take consecutive slots. With fewer rows
    than shards, some shards are empty. Existing `shard` and `slot` columns are replaced.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    key = (
        F.xxhash64(text_or_empty())
        if key is None
        else F.coalesce(key.cast("long"), F.lit(_LOWEST))
    )
    position = F.struct(key.alias("key"), F.xxhash64(id_column).alias("tie"))
    size = F.greatest(record_size() if size is None else size.cast("long"), F.lit(1))
    records, size_stats = materialize_measuring(
        df.select(position.alias("position"), size.alias("size")),
        total=F.sum("size"),
        largest=F.max("size"),
    )
    mean_shard_size = (size_stats["total"] or 0) / num_shards
    limit = max(tolerance * mean_shard_size, size_stats["largest"] or 0)
    splitters, ranges = _compute_range_partitions(
        records, step=min(mean_shard_size / ranges_per_shard, limit / 2), limit=limit
    )

    position_col, range_col = make_temp_column_names(df, "position", "range")
    with_range = df.withColumn(position_col, position).withColumn(
        range_col, _find_range_index(F.col(position_col), splitters)
    )
    layout = collection_literal(
        _assign_ranges_to_shards(ranges, num_shards),
        "array<struct<shard: int, first_slot: bigint>>",
    )[F.col(range_col)]
    row_offset = (
        F.row_number().over(Window.partitionBy(range_col).orderBy(position_col)) - 1
    )
    return with_range.withColumns(
        {"shard": layout["shard"], "slot": layout["first_slot"] + row_offset}
    ).drop(position_col, range_col)


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write the result of `assign_shards` to a new directory, partitioned by `shard` with files in slot order."""
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _compute_range_partitions(
    records: DataFrame, step: float, limit: float
) -> tuple[list[Position], list[Row]]:
    """Return splitters about `step` bytes apart and stats per non-empty range. No splittable range exceeds `limit`."""
    splitters: list[Position] = []
    while True:
        with_range = records.withColumn(
            "range", _find_range_index(F.col("position"), splitters)
        )
        range_stats = with_range.groupBy("range").agg(
            F.sum("size").alias("size"),
            F.count("*").alias("rows"),
            F.min("position").alias("first"),
            F.max("position").alias("last"),
        )
        ranges = sorted(range_stats.collect())
        oversized = [
            stats
            for stats in ranges
            if stats.size > limit and stats.first != stats.last
        ]
        if not oversized:
            return splitters, ranges
        is_oversized = F.array_contains(
            collection_literal([stats.range for stats in oversized], "array<int>"),
            F.col("range"),
        )
        samples = _sample_by_size(
            with_range.filter(is_oversized), step / SAMPLES_PER_RANGE
        )
        new_splitters = {
            splitter
            for stats in oversized
            for splitter in _choose_splitters(stats, samples[stats.range], step)
        }
        splitters = sorted(new_splitters.union(splitters))


def _sample_by_size(
    records: DataFrame, spacing: float
) -> dict[int, list[tuple[Position, float]]]:
    """Sample about one record per `spacing` bytes, returning sorted (position, weight in bytes) pairs per range."""
    uniform_hash = F.xxhash64("position") / 2.0**64 + 0.5
    sampled = records.filter(uniform_hash * spacing < F.col("size")).groupBy(
        "range", "position"
    )
    samples = defaultdict(list)
    for index, position, weight in sorted(
        sampled.agg(F.sum(F.greatest("size", F.lit(spacing)))).collect()
    ):
        samples[index].append((tuple(position), weight))
    return samples


def _choose_splitters(
    oversized_range: Row, sample: Sequence[tuple[Position, float]], step: float
) -> set[Position]:
    """Choose splitters at the sample's quantiles, plus one before the end of the range to guarantee a split."""
    quantiles, cumulative_weight = [], 0.0
    for position, weight in sample:
        if (cumulative_weight + weight) // step > cumulative_weight // step:
            quantiles.append(position)
        cumulative_weight += weight
    if oversized_range.first.key == oversized_range.last.key:
        return {*quantiles, tuple(oversized_range.last)}
    key_counts = Counter(key for key, _ in quantiles)
    # Isolate each hot key (one spanning several quantiles) in its own range, so its exact size can be measured.
    hot_key_bounds = [
        key + 1 for key, count in key_counts.items() if count > 1 and key < _HIGHEST
    ]
    return {
        (key, _LOWEST)
        for key in [*key_counts, *hot_key_bounds, oversized_range.last.key]
    }


def _find_range_index(position: Column, splitters: Sequence[Position]) -> Column:
    """Return the number of splitters at or before `position`, using binary search."""
    splitter_array = collection_literal(
        [{"key": key, "tie": tie} for key, tie in splitters],
        "array<struct<key: bigint, tie: bigint>>",
    )
    strides = collection_literal(
        [1 << bit for bit in reversed(range(len(splitters).bit_length()))], "array<int>"
    )

    def advance(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(splitter_array, index + stride - 1) <= position, index + stride
        ).otherwise(index)

    return evaluate_once(F.aggregate(strides, F.lit(0), advance))


def _assign_ranges_to_shards(
    ranges: Sequence[Row], num_shards: int
) -> list[dict | None]:
    """Return, by range index, the shard containing each range's byte midpoint and the range's first slot in it."""
    total_size = sum(stats.size for stats in ranges)
    layout = {}
    rows_per_shard = Counter()
    cumulative_size = 0
    for stats in ranges:
        shard = (2 * cumulative_size + stats.size) * num_shards // (2 * total_size)
        layout[stats.range] = {"shard": shard, "first_slot": rows_per_shard[shard]}
        rows_per_shard[shard] += stats.rows
        cumulative_size += stats.size
    return [layout.get(index) for index in range(max(layout, default=-1) + 1)]
