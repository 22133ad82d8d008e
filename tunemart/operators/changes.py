"""Key-based merges and table comparisons, implemented as DataFrame transformations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemart.operators.joins import lookup_join

CHANGE_TYPE_COLUMN = "_change"
KEPT, INSERTED, DELETED, UPDATED = range(4)


def with_change_type(df: DataFrame, change_type: int) -> DataFrame:
    """Tag every row with the given change type."""
    return df.withColumn(CHANGE_TYPE_COLUMN, F.lit(change_type))


def merge_changes(
    existing: DataFrame,
    incoming: DataFrame,
    on: Sequence[str],
    deletes: DataFrame | None = None,
) -> DataFrame:
    """Compute a delete+insert merge, returning all existing and incoming rows tagged with their change type.

    An existing row is deleted if its key occurs in `deletes`, which defaults to the incoming rows.
    Keys containing a null never match. Keys need not be unique on either side.
    """
    delete_keys = (incoming if deletes is None else deletes).select(*on).distinct()
    tagged_existing = lookup_join(
        existing, with_change_type(delete_keys, DELETED), on
    ).fillna(KEPT, [CHANGE_TYPE_COLUMN])
    return tagged_existing.unionByName(with_change_type(incoming, INSERTED))


def count_copies(old: DataFrame, new: DataFrame) -> DataFrame:
    """Count each distinct row's occurrences as `old_copies` and `new_copies`, treating nulls as equal."""
    combined = old.withColumn("_old", F.lit(True)).unionByName(
        new.withColumn("_old", F.lit(False))
    )
    return combined.groupBy(*old.columns).agg(
        F.expr("count_if(_old) AS old_copies"),
        F.expr("count_if(NOT _old) AS new_copies"),
    )
