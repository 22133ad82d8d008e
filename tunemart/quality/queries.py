"""Entry points that run each data quality report on a directory of Parquet tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemart.plans.fact import DimensionKeyResolver
from tunemart.quality import deliveries, keys, matching, profile, rules
from tunemart.sources.archive import read_archived_events
from tunemart.sources.tables import read_table, read_tables
from tunemart.storage.warehouse import STAGING_TABLES, STAR_TABLES


def dq_count_records(
    spark: SparkSession, data_dir: str, gate: bool = False
) -> DataFrame:
    """Report whether the song, artist, time and play tables have rows. With `gate`, raise if any is empty.

    These rules run at the end of every daily run. The report includes every rule, whether or not it passes.
    """
    tables = _read_tables_by_name(
        spark, data_dir, (rule.table_name for rule in rules.DEFAULT_RULES)
    )
    report = _build_rule_report(spark, rules.DEFAULT_RULES, tables, gate)
    passed = F.col("status") == rules.PASSED
    return report.select(
        "table_name", "quality_rule", "min_count", "result", passed.alias("passed")
    )


def dq_stored_rules(
    spark: SparkSession, data_dir: str, gate: bool = False
) -> DataFrame:
    """Report the result of every stored rule. With `gate`, raise if any rule fails or errors.

    Operators configure minimum row counts in the `quality_rules` table. Each rule's status is `passed`,
    `failed`, `error`, or `skipped` if its type is unknown.
    """
    stored_rules = rules.load_rules_from_table(
        read_table(spark, data_dir, "quality_rules")
    )
    tables = _read_tables_by_name(spark, data_dir, STAGING_TABLES + STAR_TABLES)
    return _build_rule_report(spark, stored_rules, tables, gate).drop(
        "quality_rule", "cause"
    )


def dq_sql_rules(spark: SparkSession, data_dir: str, gate: bool = False) -> DataFrame:
    """Report the result of every stored custom SQL rule. With `gate`, raise if any rule fails or errors.

    These rules catch tables that have rows but no usable content. If a statement is invalid, is not a query or
    does not return an integer, its rule gets an `error` status and a `cause`. Other rules are unaffected.
    """
    stored_rules = rules.load_rules_from_table(read_table(spark, data_dir, "sql_rules"))
    tables = _read_tables_by_name(spark, data_dir, STAGING_TABLES + STAR_TABLES)
    return _build_rule_report(spark, stored_rules, tables, gate).drop("quality_rule")


def dq_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the warehouse rows whose foreign keys are null or have no matching dimension row.

    Parquet does not enforce foreign keys, and inner joins silently drop such rows. The report has one row per
    foreign key in the star schema.
    """
    return keys.check_orphan_keys(_read_tables_by_name(spark, data_dir, STAR_TABLES))


def dq_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate and conflicting natural keys in staging, the fact table and the song dimension.

    Duplicates inflate counts and fan out joins. Conflicts, where rows share a key but have different values,
    need manual resolution.
    """
    return keys.check_duplicate_keys(
        _read_tables_by_name(spark, data_dir, keys.NATURAL_KEYS)
    )


def dq_staging_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every text column of both staging tables.

    Nulls, blanks, leading or trailing spaces and overlong values cause exact-match lookups to fail.
    """
    return profile.profile_text_columns(
        _read_tables_by_name(spark, data_dir, STAGING_TABLES)
    )


def dq_daily_volume(spark: SparkSession, data_dir: str, factor: float = 2) -> DataFrame:
    """Flag daily files that are missing or have an unusually low or high row count.

    A truncated or duplicated file passes every count rule. This check catches it by comparing against the
    previous week's median.
    """
    return deliveries.check_daily_volume(read_table(spark, data_dir, "stg_log"), factor)


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's total and resent events by arrival delay.

    This shows how long a day's metrics keep changing and reveals client clock skew.
    """
    return deliveries.count_late_arrivals(read_table(spark, data_dir, "stg_log"))


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's staged rows by outcome: non-play, duplicate, superseded or retained in the fact table.

    The counts sum to the file's total, so any difference between staging and the fact table can be explained.
    """
    return deliveries.reconcile(
        read_table(spark, data_dir, "stg_log"),
        DimensionKeyResolver.from_folder(spark, data_dir),
    )


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each event file's JSON keys and types to detect schema drift, such as renamed or new fields.

    A renamed key silently loads as null. In this report it appears as a new key, while the old key's share
    drops.
    """
    return profile.profile_json_keys(read_archived_events(spark, data_dir))


def fact_match_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many plays in each file match an artist and a song.

    A falling match rate means the catalog lags behind the app. `crossed` plays matched a song that belongs to
    another artist.
    """
    return matching.compute_match_rates(
        read_table(spark, data_dir, "stg_log"),
        DimensionKeyResolver.from_folder(spark, data_dir),
    )


def mismatched_song_link_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List (artist, title) pairs that resolve to another artist's song although the artist has one with that title."""
    return matching.find_artist_song_mismatches(
        read_table(spark, data_dir, "stg_log"),
        DimensionKeyResolver.from_folder(spark, data_dir),
    )


def unmatched_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List played titles missing from both the song dimension and the staged catalog, with their play counts.

    Use this to prioritise which catalog records to request.
    """
    return matching.find_unmatched_titles(
        *read_tables(spark, data_dir, "stg_log", "song_tbl", "stg_song")
    )


def artist_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a fuzzy match for each played artist name that fails the exact lookup.

    Matching ignores case, padding and Unicode form, and allows an edit distance of 1. A name
    without a suggestion is probably a new artist.
    """
    return matching.suggest_artist_matches(
        *read_tables(spark, data_dir, "stg_log", "artist_tbl")
    )


def _build_rule_report(
    spark: SparkSession,
    listed: Sequence[rules.Rule],
    tables: Mapping[str, DataFrame],
    gate: bool,
) -> DataFrame:
    results = rules.evaluate_rules(spark, listed, tables)
    if gate:
        rules.enforce_quality_gate(results)
    return rules.build_report(spark, results)


def _read_tables_by_name(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in names}
