"""Remove boilerplate lines that recur across sites, such as menus, cookie notices and footers.

Boilerplate is identified by a line's distinct site count, not its frequency: a line repeated many times on
a single site is still content. Site counts are estimated with HyperLogLog sketches, which merge before the
shuffle and stay small even for very common lines. Exact counts are computed only for lines whose estimate
is too close to the threshold to be conclusive.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemart.llm.columns import evaluate_once, make_temp_column_names
from tunemart.operators.joins import lookup_join
from tunemart.session import materialize

MIN_SITES = 5
MIRROR_THRESHOLD = 0.5
WHITESPACE = " \t\n\v\f\r"

# A sketch has 2 ** SKETCH_BITS registers. Estimates within STD_ERROR_MARGIN standard errors of the threshold
# are verified with an exact count.
SKETCH_BITS = 10
STD_ERROR_MARGIN = 6

# Key each line by two hashes, since a single 64-bit hash would have collisions at a trillion lines.
_LINE_KEY_COLUMNS = ["line_hash", "line_check"]


def remove_boilerplate(
    docs: DataFrame,
    site: Column | str = "source",
    min_sites: int = MIN_SITES,
    *,
    spare_mirrors: bool = False,
) -> DataFrame:
    """Remove lines that appear on at least `min_sites` distinct sites from the `text` column.

    Text is split on `\\n`, and lines are compared after trimming whitespace. Blank lines are always kept.
    All rows and columns are returned, with `removed_lines` added or replaced to hold the zero-based indices
    of the removed lines.

    By default, an article mirrored on many sites loses all its unedited lines. `spare_mirrors` preserves these
    articles so that near-duplicate detection can keep one copy. A document is a mirror if cross-site lines
    make up most of it; other documents lose all their cross-site lines. A mirror keeps a line if the mean
    cross-site fraction of the documents containing it exceeds `MIRROR_THRESHOLD`, unless the line also appears
    in non-mirror documents on at least `min_sites` sites, as a footer would.

    Null text stays null, and text that loses every line becomes empty. All null sites count as one site.
    Duplicate rows are cleaned identically. Rows with a shared or null ID are each cleaned based on their own text.
    """
    lines = materialize(_explode_lines(docs, site))
    boilerplate = lookup_join(
        lines, find_cross_site_lines(lines, min_sites), _LINE_KEY_COLUMNS, "inner"
    )
    if spare_mirrors:
        boilerplate = _exclude_mirrored_lines(boilerplate, min_sites)
    id_col, hash_col, removed_col, lines_col = make_temp_column_names(
        docs, "id", "hash", "removed", "lines"
    )
    removals = boilerplate.groupBy(
        F.col("doc_id").alias(id_col), F.col("row_hash").alias(hash_col)
    ).agg(F.sort_array(F.collect_set("line_number")).alias(removed_col))
    join_condition = F.col("doc_id").eqNullSafe(F.col(id_col)) & (
        F.xxhash64("doc_id", "text") == F.col(hash_col)
    )
    text_to_clean = F.when(F.col(removed_col).isNotNull(), F.col("text"))
    joined = docs.join(removals, join_condition, "left").withColumn(
        lines_col, evaluate_once(F.split(text_to_clean, "\n"))
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.array_size(lines_col) - 1), removed_col
    )
    cleaned_text = F.array_join(
        F.transform(retained_indices, lambda index: F.col(lines_col)[index]), "\n"
    )
    output_columns = {
        "text": F.coalesce(cleaned_text, "text"),
        "removed_lines": F.coalesce(removed_col, F.array()),
    }
    return joined.withColumns(output_columns).drop(
        id_col, hash_col, removed_col, lines_col
    )


def was_only_boilerplate() -> Column:
    """Return whether `remove_boilerplate` removed lines from a document and left it blank."""
    return (F.size("removed_lines") > 0) & (F.btrim("text", F.lit(WHITESPACE)) == "")


def find_cross_site_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Return the hash keys of lines that have at least `min_sites` distinct `site` values."""
    margin = max(1.0, STD_ERROR_MARGIN * 1.04 / math.sqrt(2**sketch_bits) * min_sites)
    estimates = lines.groupBy(*_LINE_KEY_COLUMNS).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits)).alias("sites")
    )
    candidates = materialize(estimates.filter(F.col("sites") >= min_sites - margin))
    is_conclusive = F.col("sites") > min_sites + margin
    verified = (
        lines.join(candidates.filter(~is_conclusive), _LINE_KEY_COLUMNS, "left_semi")
        # Grouping directly by the join keys would prevent Spark from splitting skewed partitions in the join.
        .groupBy(F.struct(*_LINE_KEY_COLUMNS).alias("line"))
        .agg(F.count_distinct("site").alias("sites"))
        .filter(F.col("sites") >= min_sites)
    )
    return materialize(
        candidates.filter(is_conclusive)
        .select(*_LINE_KEY_COLUMNS)
        .union(verified.select("line.*"))
    )


def _exclude_mirrored_lines(cross_site_lines: DataFrame, min_sites: int) -> DataFrame:
    """Return cross-site line occurrences, excluding article content in mirror documents."""
    cross_site_lines = materialize(cross_site_lines.distinct())
    by_document = cross_site_lines.drop("site").distinct().groupBy("row_hash")
    cross_site_fractions = by_document.agg(
        F.expr("sum(line_bytes) / max(text_bytes) AS borrowed")
    )
    scored_lines = materialize(
        lookup_join(cross_site_lines, cross_site_fractions, "row_hash", "inner")
    )
    is_mirror = F.col("borrowed") > MIRROR_THRESHOLD
    mirror_lines = scored_lines.filter(is_mirror)
    non_mirror_lines = scored_lines.filter(~is_mirror)
    mirrored_keys = (
        scored_lines.groupBy(*_LINE_KEY_COLUMNS)
        .agg(F.avg("borrowed").alias("borrowed"))
        .filter(is_mirror)
    )
    article_line_keys = mirrored_keys.join(
        find_cross_site_lines(non_mirror_lines, min_sites),
        _LINE_KEY_COLUMNS,
        "left_anti",
    )
    return non_mirror_lines.unionByName(
        lookup_join(mirror_lines, article_line_keys, _LINE_KEY_COLUMNS, "left_anti")
    )


def _explode_lines(docs: DataFrame, site: Column | str) -> DataFrame:
    hashed_docs = docs.select(
        "doc_id",
        F.xxhash64("doc_id", "text").alias("row_hash"),
        F.xxhash64(site).alias("site"),
        F.octet_length("text").alias("text_bytes"),
        "text",
    )
    lines = hashed_docs.select(
        "*", F.posexplode(F.split("text", "\n")).alias("line_number", "line")
    ).drop("text")
    line = F.btrim("line", F.lit(WHITESPACE))
    line_columns = {
        "line_hash": F.xxhash64(line),
        "line_check": F.hash(line),
        "line_bytes": F.octet_length(line),
    }
    return lines.filter(line != "").withColumns(line_columns).drop("line")
