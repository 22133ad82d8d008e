"""Load tables from user-defined SQL statements."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import PySparkException

from tunemart.errors import SqlStatementError
from tunemart.session import materialize
from tunemart.storage.statements import get_error_message
from tunemart.storage.table import Commit, LoadId
from tunemart.storage.warehouse import Warehouse

# Play counts by user and client, aggregated from the fact table and from staging.
CLIENT_KEY = ("user_id", "user_agent")
WAREHOUSE_CLIENTS_SQL = """
    SELECT user_id, user_agent, count(*) AS plays, max(unix_ts) AS last_ts, 'warehouse' AS source
    FROM song_play_tbl WHERE user_id IS NOT NULL GROUP BY user_id, user_agent"""
STAGING_CLIENTS_SQL = r"""
    SELECT user_id, useragent AS user_agent, count(*) AS plays, max(ts) AS last_ts, 'staging' AS source
    FROM (SELECT *, try_cast(userid AS BIGINT) AS user_id FROM stg_log WHERE userid RLIKE '^ *[+-]?[0-9]+ *\\z')
    WHERE page = 'NextSong' AND user_id IS NOT NULL GROUP BY user_id, useragent"""


def load_from_sql(
    warehouse: Warehouse,
    statement: str,
    target: str,
    merge_key: Sequence[str] = (),
    *,
    truncate: bool = False,
    load: LoadId | None = None,
) -> Commit:
    """Run a query against the warehouse and atomically load its result into the `target` table.

    With `truncate`, overwrites the table. Otherwise upserts on `merge_key` (null keys never match), or appends
    if no key is given. Columns are matched by name, and a missing target is created with the query's schema.
    Raises `SqlStatementError` with Spark's error message if the statement fails.
    """
    try:
        # Materialize once so the deleted keys match the inserted rows, even if the query is non-deterministic.
        source_df = materialize(warehouse.sql(statement))
        table = warehouse.table(target) or warehouse.declare(target, source_df.schema)
        if unknown_columns := {name.lower() for name in source_df.columns} - {
            name.lower() for name in table.schema.names
        }:
            raise SqlStatementError(
                target, f"it has no columns {sorted(unknown_columns)}"
            )
        if truncate:
            return table.replace(source_df, load)
        return (
            table.merge(source_df, merge_key, load=load)
            if merge_key
            else table.append(source_df, load)
        )
    except PySparkException as error:
        raise SqlStatementError(target, get_error_message(error)) from error
