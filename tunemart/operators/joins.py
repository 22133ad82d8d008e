"""Join helpers for data with skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemart.session import materialize_measuring, repartition_across_cores

TILE_ROWS = 256
MAX_BROADCAST_ROWS = 1_000_000


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a large DataFrame, which may have hot or null keys, to a lookup table with few rows per key.

    No broadcast is forced: Spark broadcasts the lookup table only if it is under the session's size
    threshold. Otherwise, adaptive query execution (AQE) splits skewed partitions, but only when both
    sides come directly from a shuffle. A table just grouped by the join key would keep its
    partitioning and silently disable skew handling, so the key is wrapped in an identity
    expression that the optimiser cannot simplify.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    return df.join(
        lookup_df.withColumns({key: F.greatest(key, key) for key in join_keys}),
        join_keys,
        how,
    )


def lookup_distinct_keys(
    df: DataFrame, on: Sequence[str], resolve: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `resolve` to the distinct values of `on` and join the added columns back to `df`.

    Only the distinct keys pass through the joins in `resolve`. The full rows are shuffled once.
    """
    return lookup_join_null_safe(df, resolve(df.select(*on).distinct()), on)


def lookup_join_null_safe(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join like `lookup_join`, but with null-safe key equality."""
    key_aliases = {key: f"_their_{key}" for key in on}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Materialize a join input with narrow, fixed-width rows, and broadcast it if it has at most `max_rows` rows.

    AQE learns an input's size only after both sides have been shuffled. Counting first avoids
    shuffling the other, wider side. Above `max_rows`, no broadcast hint is added.
    """
    materialized, metrics = materialize_measuring(df, rows_stored=F.count("*"))
    return (
        F.broadcast(materialized)
        if metrics["rows_stored"] <= max_rows
        else materialized
    )


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for the output of an `explode`, since Spark's size estimate ignores the added rows."""
    return df.hint("merge")


def with_group_total(df: DataFrame, group_column: str, value_column: str) -> DataFrame:
    """Add `total`, the per-group sum of `value_column`. Unlike a window, this never moves a whole group to one task."""
    return lookup_join(
        df,
        df.groupBy(group_column).agg(F.sum(value_column).alias("total")),
        group_column,
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    salt_column: str,
    tile: int = TILE_ROWS,
) -> DataFrame:
    """Run a many-to-many inner join, salting hot keys to distribute them across tasks.

    Each key's left rows are hashed on `salt_column` into buckets (tiles) of about `tile` rows, and its
    right rows are replicated to every tile. Small keys have one tile and need no replication.
    """
    return _join_tiles(left, right, left.groupBy(*on).count(), salt_column, tile)


def pairs_in_groups(
    members: DataFrame,
    group_columns: Sequence[str],
    member_column: str,
    tile: int = TILE_ROWS,
) -> DataFrame:
    """Generate each unordered pair of members within a group once, distributing large groups across tasks.

    `members` has one row per group and member. Each output row has the smaller member's columns
    under their original names and the larger member's prefixed with `other_`. The cost is quadratic in
    group size, so callers should first filter out groups they can handle without enumerating pairs.
    """
    other_members = members.withColumnsRenamed(
        {name: f"other_{name}" for name in members.columns if name not in group_columns}
    )
    group_sizes = members.groupBy(*group_columns).count().filter("count > 1")
    return _join_tiles(members, other_members, group_sizes, member_column, tile).filter(
        f"{member_column} < other_{member_column}"
    )


def _join_tiles(
    left: DataFrame,
    right: DataFrame,
    key_counts: DataFrame,
    salt_column: str,
    tile: int,
) -> DataFrame:
    on = key_counts.columns[:-1]
    tile_counts = key_counts.selectExpr(*on, f"ceil(count / {tile}) AS _tiles")
    salted = lookup_join(left, tile_counts, on, "inner").withColumn(
        "_tile", F.pmod(F.xxhash64(salt_column), "_tiles")
    )
    replicated = lookup_join(right, tile_counts, on, "inner").withColumn(
        "_tile", F.expr("explode(sequence(0, _tiles - 1))")
    )
    join_keys = [*on, "_tile"]
    return (
        repartition_across_cores(salted.drop("_tiles"), *join_keys)
        .join(
            repartition_across_cores(replicated.drop("_tiles"), *join_keys), join_keys
        )
        .drop("_tile")
    )
