"""Fuzzy matching of text against a dictionary within edit distance 1, using only equi-joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemart.operators.joins import lookup_join, disable_broadcast
from tunemart.session import repartition_across_cores

# How the input text relates to a dictionary entry. A positive value is the position of a substituted character.
_EQUAL, _TEXT_LONGER, _TEXT_SHORTER = 0, -1, -2
_HASH_KEY_COLUMNS = ["_first_half", "_second_half"]


def match_within_one_edit(
    df: DataFrame, dictionary: DataFrame, text_col: str, id_col: str
) -> DataFrame:
    """Add the closest dictionary entry's id and its edit distance (`edits`, 0 or 1), or nulls if none matches.

    Input rows must be distinct. An edit inserts, deletes or substitutes one code point; ties go to the
    smallest id. Two strings are one edit apart if and only if deleting a character from one gives the
    other, or deleting the same position from both makes them equal. Both sides use these deletions as
    join keys. Every entry under a key is a true match, so the dictionary keeps only the smallest id per
    key and no candidate pairs are generated.
    """
    min_id = F.min(id_col).alias(id_col)
    distinct_entries = repartition_across_cores(
        dictionary.groupBy(text_col).agg(min_id), text_col, id_col
    )
    entry_keys = _with_deletion_keys(
        distinct_entries, text_col, whole=_TEXT_LONGER, shortened=_TEXT_SHORTER
    )
    probe_keys = _with_deletion_keys(
        repartition_across_cores(df, *df.columns),
        text_col,
        whole=_TEXT_SHORTER,
        shortened=_TEXT_LONGER,
    )
    matches = (
        lookup_join(
            probe_keys,
            disable_broadcast(entry_keys.groupBy(*_HASH_KEY_COLUMNS).agg(min_id)),
            _HASH_KEY_COLUMNS,
        )
        .groupBy(*df.columns)
        .agg(
            F.expr(f"min({id_col}) FILTER (WHERE _relation = {_EQUAL}) AS _equal"),
            F.min(id_col).alias("_near"),
        )
    )
    edits_expr = (
        "CASE WHEN _equal IS NOT NULL THEN 0 WHEN _near IS NOT NULL THEN 1 END AS edits"
    )
    return matches.selectExpr(
        *df.columns, f"coalesce(_equal, _near) AS {id_col}", edits_expr
    )


def _with_deletion_keys(
    df: DataFrame, text_col: str, whole: int, shortened: int
) -> DataFrame:
    """Explode each row into join keys for the original text (position 0) and each single-character deletion.

    Keys are 128-bit hashes; otherwise the shuffle size would be quadratic in the text length.
    """
    variant_expr = f"if(_position = 0, {text_col}, overlay({text_col} PLACING '' FROM _position FOR 1))"
    relations_expr = f"array(_position, if(_position = 0, {whole}, {shortened}))"
    return (
        df.selectExpr("*", f"explode(sequence(0, length({text_col}))) AS _position")
        .selectExpr(
            *df.columns,
            f"{variant_expr} AS _rest",
            f"explode({relations_expr}) AS _relation",
        )
        .withColumn("_first_half", F.xxhash64("_relation", "_rest"))
        .withColumn("_second_half", F.xxhash64("_rest", "_relation"))
        .drop("_rest")
    )
