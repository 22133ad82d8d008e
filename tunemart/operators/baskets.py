"""Exact co-occurrence counts for items in baskets, such as artists in sessions.

Enumerating pairs is quadratic in basket size, so wide baskets are not fully enumerated. Each item instead
has a bitmask with one bit per wide basket containing it, and shared wide baskets are counted by
intersecting the masks. Masks are stored sparsely, one row per non-zero 64-bit word, so the number
of wide baskets is unlimited. No basket is dropped or truncated.

Internally, an item is a struct of its `id`, its `support` (number of baskets containing it) and a 128-bit hash
identifying its `mask`. The `wide` column numbers wide baskets from 1, largest first, and is 0 for regular baskets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemart.operators.joins import salted_join, lookup_join, pairs_in_groups
from tunemart.operators.ranking import with_global_row_number, top_n_per_key
from tunemart.session import materialize, materialize_measuring

WIDE_BASKET_THRESHOLD = 256

_BASKET_COLUMNS = ["basket", "wide"]
_PAIR_COLUMNS = ["item", "other_item"]


def find_similar_items(
    members: DataFrame,
    min_shared: int,
    limit: int,
    wide_above: int = WIDE_BASKET_THRESHOLD,
) -> DataFrame:
    """Return each item's top `limit` neighbours by basket Jaccard similarity, breaking ties by smallest `other_item`.

    `members` must contain distinct (`basket`, `item`) rows. Neighbours share at least `min_shared` baskets.
    """
    enriched_members, mask_words = _prepare_members_and_bitmasks(
        members, min_shared, wide_above
    )
    regular_members = enriched_members.filter("wide = 0").drop("is_listed")
    pairs = _filter_by_support(
        pairs_in_groups(regular_members, _BASKET_COLUMNS, "item"),
        _PAIR_COLUMNS,
        mask_words,
        min_shared,
    )
    neighbours = pairs.selectExpr(
        "stack(2, item, other_item, other_item, item) AS (item, other_item)", "shared"
    )
    if mask_words is not None:
        candidates = neighbours.unionByName(
            _find_wide_basket_candidates(
                enriched_members, mask_words, min_shared, limit
            )
        )
        neighbours = candidates.groupBy(*_PAIR_COLUMNS).agg(
            F.max("shared").alias("shared")
        )
    scored = neighbours.selectExpr(
        "item.id AS item",
        "other_item.id AS other_item",
        "shared",
        "shared / (item.support + other_item.support - shared) AS similarity",
    )
    return top_n_per_key(scored, ["item"], [F.desc("similarity"), "other_item"], limit)


def find_frequent_itemsets(
    members: DataFrame, min_support: int, wide_above: int = WIDE_BASKET_THRESHOLD
) -> DataFrame:
    """Return sorted pairs and triples (`items`) found in at least `min_support` baskets, with per-item `supports`.

    Candidate triples are built only from two frequent pairs sharing their rarest item, which limits the fan-out.
    """
    enriched_members, mask_words = _prepare_members_and_bitmasks(
        members, min_support, wide_above
    )
    listed_members = materialize(enriched_members.filter("is_listed").drop("is_listed"))
    occurrences = pairs_in_groups(listed_members, _BASKET_COLUMNS, "item")
    pairs = materialize(
        _filter_by_support(occurrences, _PAIR_COLUMNS, mask_words, min_support)
    )
    oriented_pairs = materialize(
        lookup_join(
            occurrences, pairs.select(*_PAIR_COLUMNS), _PAIR_COLUMNS, "left_semi"
        ).selectExpr(
            *_BASKET_COLUMNS,
            "if(item.support <= other_item.support, item, other_item) AS rarest",
            "if(item.support <= other_item.support, other_item, item) AS item",
        )
    )
    triples = _filter_by_support(
        pairs_in_groups(oriented_pairs, [*_BASKET_COLUMNS, "rarest"], "item"),
        ["rarest", *_PAIR_COLUMNS],
        mask_words,
        min_support,
    )
    itemsets = pairs.selectExpr("array(item, other_item) AS members", "shared").union(
        triples.selectExpr("sort_array(array(rarest, item, other_item))", "shared")
    )
    return itemsets.selectExpr(
        "members.id AS items", "members.support AS supports", "shared"
    )


def _prepare_members_and_bitmasks(
    members: DataFrame, min_support: int, wide_above: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the members that meet `min_support`, and the bitmask words (None if no basket is wide).

    A wide basket member is flagged for enumeration (`is_listed`) only if `min_support - 1` wider baskets also
    contain it. Items sharing enough wide baskets are all flagged in the smallest of them, so flagged members
    suffice to find itemsets that occur in no regular basket, and the widest baskets need no enumeration.
    """
    wide_sizes = members.groupBy("basket").count().filter(F.col("count") > wide_above)
    wide_sizes, metrics = materialize_measuring(wide_sizes, baskets=F.count("*"))
    members = members.withColumnRenamed("item", "id")
    items = (
        members.groupBy("id")
        .agg(F.count("*").alias("support"))
        .filter(F.col("support") >= min_support)
    )
    if not metrics["baskets"]:
        regular_columns = [
            "basket",
            "0 AS wide",
            "true AS is_listed",
            "struct(id, support) AS item",
        ]
        return (
            lookup_join(members, items, "id", "inner").selectExpr(*regular_columns),
            None,
        )

    wide_ranks = with_global_row_number(
        wide_sizes, [F.desc("count"), "basket"], "wide"
    ).drop("count")
    members = materialize(
        lookup_join(members, wide_ranks, "basket").fillna(0, ["wide"])
    )
    wide_members = members.filter("wide > 0")
    masks = wide_members.groupBy("id").agg(
        F.expr("array(bit_xor(xxhash64(wide)), bit_xor(xxhash64(-wide))) AS mask")
    )
    thresholds = top_n_per_key(wide_members, ["id"], ["wide"], min_support).filter(
        F.col("place") == min_support
    )
    items = items.join(masks, "id", "left").join(
        thresholds.selectExpr("id", "wide AS listed_from"), "id", "left"
    )
    enriched_members = materialize(
        lookup_join(members, items, "id", "inner").selectExpr(
            *_BASKET_COLUMNS,
            "wide = 0 OR wide >= listed_from AS is_listed",
            "struct(id, support, mask) AS item",
        )
    )
    word_groups = enriched_members.filter("wide > 0").groupBy(
        "item.mask", F.expr("wide DIV 64 AS word")
    )
    return enriched_members, materialize(
        word_groups.agg(F.expr("bit_or(shiftleft(1L, int(wide % 64))) AS bits"))
    )


def _filter_by_support(
    occurrences: DataFrame,
    item_columns: list[str],
    mask_words: DataFrame | None,
    min_support: int,
) -> DataFrame:
    """Return itemsets whose combined support across regular and wide baskets is at least `min_support`."""
    itemsets = occurrences.groupBy(*item_columns).agg(
        F.expr("count_if(wide = 0) AS shared")
    )
    if mask_words is not None:
        itemsets = _with_common_bits(
            itemsets, [f"{column}.mask" for column in item_columns], mask_words
        )
        itemsets = itemsets.selectExpr(*item_columns, "shared + common_bits AS shared")
    return itemsets.filter(F.col("shared") >= min_support)


def _with_common_bits(
    rows: DataFrame, mask_columns: list[str], mask_words: DataFrame
) -> DataFrame:
    """Add `common_bits`, the number of bits set in all referenced masks, computed once per distinct combination."""
    rows = materialize(rows.withColumn("masks", F.array(*mask_columns)))
    intersection = lookup_join(
        rows.selectExpr("masks", "masks[0] AS mask").distinct(),
        mask_words,
        "mask",
        "inner",
    )
    for index in range(1, len(mask_columns)):
        accumulated = intersection.selectExpr(
            "masks", f"masks[{index}] AS mask", "word", "bits AS so_far"
        )
        intersection = lookup_join(
            accumulated, mask_words, ["mask", "word"], "inner"
        ).withColumn("bits", F.expr("bits & so_far"))
    bit_counts = intersection.groupBy("masks").agg(
        F.expr("sum(bit_count(bits)) AS common_bits")
    )
    return (
        lookup_join(rows, bit_counts, "masks").fillna(0, ["common_bits"]).drop("masks")
    )


def _find_wide_basket_candidates(
    enriched_members: DataFrame, mask_words: DataFrame, min_shared: int, limit: int
) -> DataFrame:
    """Return enough candidate neighbours from wide baskets to make each item's top `limit` exact.

    Among neighbours sharing the same number of baskets with an item, lower support means higher similarity.
    Only the lowest-support items of each mask can therefore qualify, so masks are compared instead of items.
    """
    members = enriched_members.filter("wide > 0 AND is_listed").select(
        "wide", "item", "item.mask"
    )
    support_order = ["other_item.support", "other_item.id"]
    other_members = members.toDF("wide", "other_item", "other_mask")
    representatives = top_n_per_key(
        other_members, ["wide", "other_mask"], support_order, limit + 1
    )
    candidates = salted_join(
        members.select("wide", "mask").distinct(), representatives, ["wide"], "mask"
    )
    frequent_candidates = (
        _with_common_bits(
            candidates.select("mask", "other_item").distinct(),
            ["mask", "other_item.mask"],
            mask_words,
        )
        .withColumnRenamed("common_bits", "shared")
        .filter(F.col("shared") >= min_shared)
    )
    top_candidates = top_n_per_key(
        frequent_candidates, ["mask", "shared"], support_order, limit + 1
    ).drop("place")
    items = members.select("item", "mask").distinct()
    return (
        lookup_join(items, top_candidates, "mask", "inner")
        .filter("item != other_item")
        .drop("mask")
    )
