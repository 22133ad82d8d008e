"""Test each generic operator against a brute-force reference implementation on random, skewed data."""

import math
import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations, groupby, permutations

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, frame, collect_sorted_rows, settings
from tunemart.operators import baskets as basket_operators
from tunemart.operators.baskets import find_similar_items, find_frequent_itemsets
from tunemart.operators.joins import salted_join, pairs_in_groups
from tunemart.operators.nearest import EARTH_RADIUS_KM, nearest_neighbours
from tunemart.operators.ranking import with_global_row_number
from tunemart.operators.similar_sets import find_similar_sets
from tunemart.operators.spelling import match_within_one_edit
from tunemart.operators.timeline import Timeline, merge_intervals


@pytest.fixture
def draw():
    return random.Random(7)


def group_by_key(pairs):
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return groups


@pytest.mark.parametrize("slice_ms", [1, 7, 10**6])
def test_time_sliced_windows_match_unsliced_windows(spark, draw, slice_ms):
    sort_keys = {
        (draw.choice([1, 1, 1, 2]), draw.randint(-60, 60), draw.choice("ab"))
        for _ in range(150)
    }
    sort_keys |= {(1, -(2**63), "a"), (1, 2**63 - 1, "a"), (3, 0, "a")}
    rows = [
        (*sort_key, draw.choice([None, "x", "y"]), draw.randint(-3, 3))
        for sort_key in sorted(sort_keys)
    ]
    expected = []
    for _, group in groupby(rows, key=lambda row: row[0]):
        group = list(group)
        values = [None, *(row[3] for row in group), None]
        sums = accumulate(row[4] for row in group)
        expected += [
            (*row, *derived)
            for row, *derived in zip(group, values[2:], values, sums, strict=False)
        ]

    timeline = Timeline("key", "ts", ties=["tie"], slice_ms=slice_ms)
    df = frame(spark, "key int, ts bigint, tie string, value string, amount int", rows)
    df = timeline.with_previous(
        timeline.with_next(df, "value", "next"), "value", "previous"
    )
    assert_same_rows(
        timeline.with_running_sum(df, F.col("amount"), "sum").collect(), expected
    )


def test_merges_intervals_across_time_slices(spark, draw):
    starts = [(draw.choice([1, 1, 2]), draw.randint(-500, 500)) for _ in range(120)] + [
        (1, -(2**63))
    ]
    rows = [
        (key, start, start + draw.choice([0, 0, 0, 3, 60]), 1) for key, start in starts
    ] * 2
    expected = []
    for key, start, end, weight in sorted(rows):
        if expected and expected[-1][0] == key and start - expected[-1][2] <= 5:
            expected[-1][2:] = max(end, expected[-1][2]), expected[-1][3] + weight
        else:
            expected.append([key, start, end, weight])

    intervals = frame(
        spark, "key int, start_ts bigint, end_ts bigint, weight bigint", rows
    )
    assert_same_rows(
        merge_intervals(intervals, "key", "weight", gap_ms=5, slice_ms=20).collect(),
        expected,
    )


def test_salting_produces_each_pair_exactly_once(spark):
    rows = [("hot", member) for member in range(40)] + [
        ("two", 1),
        ("two", 2),
        ("one", 1),
        (None, 1),
        (None, 2),
    ]
    members = frame(spark, "key string, member int", rows)
    joined = [
        (key, left, right)
        for key, left in rows
        for right_key, right in rows
        if key and key == right_key
    ]

    assert_same_rows(
        salted_join(
            members, members.toDF("key", "other"), ["key"], "member", tile=3
        ).collect(),
        joined,
    )
    expected_pairs = [row for row in joined if row[1] < row[2]]
    assert_same_rows(
        pairs_in_groups(members, ["key"], "member", tile=3).collect(), expected_pairs
    )


def test_global_row_number_is_contiguous_across_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = collect_sorted_rows(
            with_global_row_number(spark.range(500), [F.desc("id")], "number")
        )
    assert actual == [(value, 500 - value) for value in range(500)]


@pytest.fixture
def baskets(draw):
    sizes = [30, 25, 20, 20, 15, 12] + [draw.randint(1, 5) for _ in range(40)]
    return [
        (basket, item)
        for basket, size in enumerate(sizes)
        for item in draw.sample(range(32), size)
    ]


def assert_similar_items(spark, baskets, wide_above, min_shared):
    baskets_by_item = group_by_key((item, basket) for basket, item in baskets)
    expected = []
    for item, a in baskets_by_item.items():
        scored = [
            (-len(a & b) / len(a | b), other, len(a & b))
            for other, b in baskets_by_item.items()
        ]
        top_k = sorted(
            entry for entry in scored if entry[1] != item and entry[2] >= min_shared
        )[:3]
        expected += [
            (item, other, shared, -score, rank)
            for rank, (score, other, shared) in enumerate(top_k, 1)
        ]

    members = frame(spark, "basket bigint, item int", baskets)
    assert_same_rows(
        find_similar_items(
            members, min_shared, limit=3, wide_above=wide_above
        ).collect(),
        expected,
    )


def assert_frequent_itemsets(spark, baskets, wide_above):
    transactions = [sorted(items) for items in group_by_key(baskets).values()]
    counts = Counter(
        itemset
        for items in transactions
        for size in (1, 2, 3)
        for itemset in combinations(items, size)
    )
    expected = [
        (list(itemset), [counts[(item,)] for item in itemset], support)
        for itemset, support in counts.items()
        if len(itemset) > 1 and support >= 4
    ]
    actual = find_frequent_itemsets(
        frame(spark, "basket bigint, item int", baskets),
        min_support=4,
        wide_above=wide_above,
    )
    assert_same_rows(actual.collect(), expected)


@pytest.mark.parametrize(
    ("wide_above", "min_shared"), [(1000, 2), (27, 2), (10, 1), (10, 2), (3, 3)]
)
def test_similar_items_are_independent_of_wide_basket_threshold(
    spark, baskets, wide_above, min_shared
):
    assert_similar_items(spark, baskets, wide_above, min_shared)


@pytest.mark.parametrize("wide_above", [1000, 10, 3])
def test_frequent_itemsets_are_independent_of_wide_basket_threshold(
    spark, baskets, wide_above
):
    assert_frequent_itemsets(spark, baskets, wide_above)


def test_many_wide_baskets_are_counted_but_skip_similar_item_pair_generation(
    spark, draw, monkeypatch
):
    baskets = [
        (basket, item) for basket in range(200) for item in draw.sample(range(40), 8)
    ]
    assert_frequent_itemsets(spark, baskets, wide_above=7)

    def assert_empty_and_generate_pairs(members, *args):
        assert members.isEmpty()
        return pairs_in_groups(members, *args)

    # The patch target must match the name under which the baskets module imports pairs_in_groups.
    monkeypatch.setattr(
        basket_operators, "pairs_in_groups", assert_empty_and_generate_pairs
    )
    assert_similar_items(spark, baskets, wide_above=7, min_shared=2)


@pytest.mark.parametrize(("threshold", "min_size"), [(0.5, 10), (0.2, 1), (1, 1)])
def test_finds_all_set_pairs_meeting_jaccard_threshold(
    spark, draw, threshold, min_size
):
    pools = [draw.sample(range(400), 24) for _ in range(12)]
    sets = {
        owner: {0, *draw.sample(draw.choice(pools), draw.randint(0, 22))}
        for owner in range(120)
    }
    sets |= dict.fromkeys([200, 201, 202], set(pools[0])) | {300: set(range(400))}
    expected = [
        (owner_a, owner_b, len(a & b), len(a & b) / len(a | b))
        for (owner_a, a), (owner_b, b) in combinations(sets.items(), 2)
        if min(len(a), len(b)) >= min_size and len(a & b) / len(a | b) >= threshold
    ]
    members = frame(
        spark,
        "owner int, element int",
        [(owner, element) for owner in sets for element in sets[owner]],
    )
    assert_same_rows(
        find_similar_sets(members, threshold, min_size).collect(), expected
    )


def test_nearest_neighbours_handles_dense_clusters_pole_and_antimeridian(spark, draw):
    coords = [(48.0, 11.0)] * 20 + [
        (draw.gauss(48, 1e-4), draw.gauss(11, 1e-4)) for _ in range(40)
    ]
    coords += [(draw.uniform(47, 49), draw.uniform(10, 12)) for _ in range(30)]
    coords += [(draw.uniform(89.6, 90), draw.uniform(-180, 180)) for _ in range(15)]
    coords += [
        (draw.uniform(-0.2, 0.2), draw.choice([-1, 1]) * draw.uniform(179.7, 180))
        for _ in range(15)
    ]
    invalid_coords = [
        (-9999.0, -9999.0),
        (-9999.0, -9999.0),
        (None, 11.0),
        (48.0, 371.0),
        (math.nan, 11.0),
    ]

    def haversine_km(point, other):
        (lat, lon), (other_lat, other_lon) = map(math.radians, point), map(
            math.radians, other
        )
        lon_term = (
            math.cos(lat) * math.cos(other_lat) * math.sin((other_lon - lon) / 2) ** 2
        )
        return (
            2
            * EARTH_RADIUS_KM
            * math.asin(math.sqrt(math.sin((other_lat - lat) / 2) ** 2 + lon_term))
        )

    distances = group_by_key(
        (a, (haversine_km(coords[a], coords[b]), b))
        for a, b in permutations(range(len(coords)), 2)
    )
    expected = [
        (point_id, rank, neighbour_id, distance)
        for point_id, candidates in distances.items()
        for rank, (distance, neighbour_id) in enumerate(sorted(candidates)[:5], 1)
        if distance <= 50
    ]
    rows = [
        (point_id, *coord) for point_id, coord in enumerate(coords + invalid_coords)
    ]
    points = frame(spark, "id int, latitude double, longitude double", rows)
    assert_same_rows(
        nearest_neighbours(points, limit=5, within_km=50).collect(), expected
    )


def test_finds_best_match_within_edit_distance_one(spark, draw):
    def random_word():
        return "".join(draw.choices("ab𝄞", k=draw.randint(0, 6)))

    def generate_edits(text):
        splits = [(text[:index], text[index:]) for index in range(len(text) + 1)]
        return {
            head + char + tail[skip:]
            for head, tail in splits
            for char in ("", *"ab𝄞")
            for skip in (0, 1)
        }

    entries = [(random_word(), entry_id) for entry_id in range(25)] + [
        ("a" * 3000 + "b", 99)
    ]
    texts = {random_word() for _ in range(150)} | {"a" * 3000}
    expected = []
    for text in texts:
        variants = generate_edits(text)
        matches = [
            (int(entry != text), entry_id)
            for entry, entry_id in entries
            if entry in variants
        ]
        expected.append((text, *reversed(min(matches, default=(None, None)))))

    df = frame(spark, "text string", [(text,) for text in texts])
    actual = match_within_one_edit(
        df, frame(spark, "text string, id int", entries), "text", "id"
    )
    assert_same_rows(actual.collect(), expected)
