"""Repairs outside the daily load: late-arriving dimension keys, time dimension gaps and account erasure."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemart.functions.events import CLOSE_ACCOUNT_PAGE, on_page, user_id
from tunemart.operators.changes import (
    CHANGE_TYPE_COLUMN,
    KEPT,
    UPDATED,
    count_copies,
    with_change_type,
)
from tunemart.operators.joins import (
    broadcast_if_small,
    lookup_join,
    lookup_join_null_safe,
)
from tunemart.plans.dimensions import load_times
from tunemart.plans.fact import (
    PLAY_KEY,
    PLAYED_NAMES,
    DimensionKeyResolver,
    merge_plays,
    extract_staged_plays,
)
from tunemart.session import materialize, run_concurrently
from tunemart.storage.table import FILE, Commit, Table
from tunemart.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

PII_COLUMNS = ("user_id", "user_location", "user_agent")


@dataclass(frozen=True)
class ErasureResult:
    """Counts of users deleted and plays anonymised by an erasure."""

    users_deleted: int
    plays_changed: int


def relink_plays(
    table: Table,
    events: DataFrame,
    old_resolver: DimensionKeyResolver,
    new_resolver: DimensionKeyResolver,
) -> DataFrame:
    """Backfill missing artist and song IDs from updated dimensions and return the distinct repairs.

    The fact table does not store names, so they come from the staged `events` it was loaded from. Previously
    resolved IDs are never overwritten. All rows for a repaired key are upserted atomically.

    Each distinct (artist, title) pair is resolved once. Only the few keys with both repaired and unchanged plays
    need a second lookup in the events.
    """
    plays = extract_staged_plays(events).dropna(subset=PLAY_KEY)
    resolved = new_resolver.link(
        old_resolver.link(plays.select(*PLAYED_NAMES).distinct(), "old_"), "new_"
    )
    coalesced_ids = (
        F.coalesce(f"old_{name}", f"new_{name}").alias(name)
        for name in ("artist_id", "song_id")
    )
    id_lookup = materialize(
        resolved.select(*PLAYED_NAMES, "old_artist_id", "old_song_id", *coalesced_ids)
    )
    has_new_id = F.expr(
        "artist_id IS DISTINCT FROM old_artist_id OR song_id IS DISTINCT FROM old_song_id"
    )

    def join_resolved_ids(df: DataFrame, condition: Column) -> DataFrame:
        return lookup_join_null_safe(
            df, id_lookup.filter(condition), PLAYED_NAMES, "inner"
        ).drop(*PLAYED_NAMES)

    repaired = materialize(join_resolved_ids(plays, has_new_id))
    key_counts = count_copies(plays.select(*PLAY_KEY), repaired.select(*PLAY_KEY))
    mixed_keys = broadcast_if_small(
        key_counts.filter("0 < new_copies AND new_copies < old_copies").select(
            *PLAY_KEY
        )
    )
    unchanged = join_resolved_ids(
        plays.join(mixed_keys, list(PLAY_KEY), "left_semi"), ~has_new_id
    )
    merge_plays(table, repaired, repaired.unionByName(unchanged))
    return repaired.select(
        *PLAY_KEY, "old_artist_id", "old_song_id", "artist_id", "song_id"
    ).distinct()


def fill_time_gaps(warehouse: Warehouse) -> Commit:
    """Append fact table timestamps missing from the time dimension so that joins to it do not drop plays."""
    return load_times(
        warehouse.times, warehouse.plays.read().selectExpr("unix_ts AS ts")
    )


def get_closed_accounts(events: DataFrame) -> DataFrame:
    """Return the distinct `user_id` values that have an account closure event."""
    return (
        events.filter(on_page(CLOSE_ACCOUNT_PAGE)).select(user_id()).dropna().distinct()
    )


def erase_users(warehouse: Warehouse, users: DataFrame) -> ErasureResult:
    """Delete users from the user dimension and anonymise their plays.

    Previous versions of both tables remain on disk until the folders in `Table.unused_folders` are removed.
    """
    users = users.select("user_id").distinct()
    commits = run_concurrently(
        warehouse.spark,
        {
            "users": partial(warehouse.users.delete, users, ["user_id"]),
            "plays": partial(_anonymise_plays, warehouse.plays, users),
        },
    )
    result = ErasureResult(
        users_deleted=commits["users"].deleted, plays_changed=commits["plays"].inserted
    )
    log.info(
        "%d users deleted, %d plays made anonymous",
        result.users_deleted,
        result.plays_changed,
    )
    return result


def anonymised(plays: DataFrame, users: DataFrame) -> DataFrame:
    """Return all plays with a change type column, setting PII columns to null for `users`, which must be distinct."""
    changes = lookup_join(plays, with_change_type(users, UPDATED), "user_id").fillna(
        KEPT, [CHANGE_TYPE_COLUMN]
    )
    return changes.withColumns(
        {
            name: F.when(F.col(CHANGE_TYPE_COLUMN) == KEPT, F.col(name))
            for name in PII_COLUMNS
        }
    )


def _anonymise_plays(table: Table, users: DataFrame) -> Commit:
    files = (
        lookup_join(table.read_located(), users, "user_id", "left_semi")
        .select(FILE)
        .distinct()
        .collect()
    )
    return table.rewrite_files(
        partial(anonymised, users=users), [file for (file,) in files]
    )
