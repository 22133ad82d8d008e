"""All-pairs set similarity join using prefix filtering.

Two sets that have most of their elements in common also share some of their rarest ones. This is the
prefix filter of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008), with the
longer prefixes of Wang et al., "Can We Beat the Prefix Filtering?" (2012). It has no false negatives and,
unlike MinHash buckets, is not skewed by the few popular elements that appear in nearly every set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunemart.operators.joins import salted_join, lookup_join, pairs_in_groups
from tunemart.session import materialize

# Prefix elements a candidate pair must share. Higher values mean longer prefixes but fewer candidates to verify.
MIN_PREFIX_OVERLAP = 3
# Elements are ranked by log-scale frequency bucket, so that even a large set spans only a few buckets.
FREQUENCY_BUCKETS_PER_DOUBLING = 8

_PAIR_COLUMNS = ["owner", "size", "other_owner", "other_size"]


def find_similar_sets(
    members: DataFrame, threshold: float, min_size: int = 1
) -> DataFrame:
    """Return pairs (`owner` < `other_owner`) with Jaccard `similarity` >= `threshold` and their `shared` element count.

    `members` must contain distinct (`owner`, `element`) rows. No set is ever collected into one row or
    sorted in one task, and identical sets are deduplicated before the search.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    owners = materialize(_with_canonical_owner(members, min_size))
    canonical_members = lookup_join(
        members,
        owners.filter("owner = original").select("owner", "size"),
        "owner",
        "inner",
    )
    ranked = materialize(_with_rarer_element_count(canonical_members))
    similar_pairs = _compute_jaccard_similarity(
        _candidates(ranked, threshold), ranked
    ).filter(F.col("similarity") >= threshold)

    near_duplicates = (
        similar_pairs.join(
            owners.selectExpr("original AS owner", "owner AS one"), "owner"
        )
        .join(
            owners.selectExpr("original AS other_owner", "owner AS other"),
            "other_owner",
        )
        .selectExpr(
            "least(one, other) AS owner",
            "greatest(one, other) AS other_owner",
            "shared",
            "similarity",
        )
    )
    exact_duplicates = pairs_in_groups(
        owners, ["original", "size"], "owner"
    ).selectExpr("owner", "other_owner", "size", "1.0D")
    return near_duplicates.union(exact_duplicates)


def _with_canonical_owner(members: DataFrame, min_size: int) -> DataFrame:
    """Return each owner's set `size` and the smallest owner with an identical set, matched by 128-bit fingerprint."""
    fingerprint_cols = ["size", "first_half", "second_half"]
    owners = (
        members.groupBy("owner")
        .agg(
            F.count("*").alias("size"),
            F.expr("bit_xor(xxhash64(1, element)) AS first_half"),
            F.expr("bit_xor(xxhash64(2, element)) AS second_half"),
        )
        .filter(F.col("size") >= min_size)
    )
    canonical_owners = owners.groupBy(*fingerprint_cols).agg(
        F.min("owner").alias("original")
    )
    return lookup_join(owners, canonical_owners, fingerprint_cols).select(
        "owner", "size", "original"
    )


def _with_rarer_element_count(members: DataFrame) -> DataFrame:
    """Add `rarer`, the number of the owner's elements in lower frequency buckets than the current element."""
    frequency_bucket = F.floor(
        F.log2(F.count("*")) * FREQUENCY_BUCKETS_PER_DOUBLING
    ).alias("class")
    bucketed = lookup_join(
        members, members.groupBy("element").agg(frequency_bucket), "element"
    )
    rarer_buckets_window = (
        Window.partitionBy("owner")
        .orderBy("class")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rarer_count = F.coalesce(F.sum("count").over(rarer_buckets_window), F.lit(0)).alias(
        "rarer"
    )
    bucket_offsets = (
        bucketed.groupBy("owner", "class").count().select("owner", "class", rarer_count)
    )
    return lookup_join(bucketed, bucket_offsets, ["owner", "class"]).drop("class")


def _candidates(ranked: DataFrame, threshold: float) -> DataFrame:
    """Return the candidate pairs that pass the size and prefix filters, with the smaller set first."""

    def min_overlap(size: Column, other_size: Column) -> Column:
        # Subtract an epsilon so that floating-point error cannot raise the required overlap by one.
        return F.ceil((size + other_size) * (threshold / (1 + threshold)) - 1e-6)

    def select_prefix(min_other_size: Column) -> DataFrame:
        return ranked.filter(
            F.col("rarer")
            < size - min_overlap(size, min_other_size) + MIN_PREFIX_OVERLAP
        )

    size = F.col("size")
    other_size = F.col("other_size")
    smaller_set_prefixes = select_prefix(size).select("element", "owner", "size")
    larger_set_prefixes = select_prefix(size * threshold).selectExpr(
        "element", "owner AS other_owner", "size AS other_size"
    )
    return (
        salted_join(smaller_set_prefixes, larger_set_prefixes, ["element"], "owner")
        .filter("size < other_size OR (size = other_size AND owner < other_owner)")
        .filter(size / other_size >= threshold)
        .groupBy(*_PAIR_COLUMNS)
        .count()
        .filter(
            F.col("count")
            >= F.least(F.lit(MIN_PREFIX_OVERLAP), min_overlap(size, other_size))
        )
        .drop("count")
    )


def _compute_jaccard_similarity(pairs: DataFrame, members: DataFrame) -> DataFrame:
    pair_elements = lookup_join(
        pairs, members.select("owner", "element"), "owner", "inner"
    )
    other_members = members.selectExpr("owner AS other_owner", "element")
    return (
        lookup_join(
            pair_elements, other_members, ["other_owner", "element"], "left_semi"
        )
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.count("*").alias("shared"))
        .selectExpr(
            "owner",
            "other_owner",
            "shared",
            "shared / (size + other_size - shared) AS similarity",
        )
    )
