"""Test the DataFrame operators against brute-force results on data with skew, ties and nulls."""

import random
import statistics
import tracemalloc
from collections import defaultdict
from datetime import timedelta
from itertools import combinations
from math import inf

import numpy as np
import pytest
from pyspark.sql.functions import desc

from tallyhouse.operators.columns import normalize_column_names, rename_columns
from tallyhouse.operators.joins import filter_by_keys
from tallyhouse.operators.medians import exact_medians
from tallyhouse.operators.overlaps import count_group_peers
from tallyhouse.operators.ranking import top_n, top_with_ties, with_rank
from tallyhouse.operators.sequences import keep_max_per_group, merge_spans
from tallyhouse.operators.similarity import find_candidate_pairs, similar_sets
from tests.awkward import at
from tests.compare import assert_rows


@pytest.fixture
def chance():
    return random.Random(7)


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def random_skewed_key(rng):
    return rng.choice(["hot", "hot", None, f"key {rng.randrange(30)}"])


def test_top_n_with_and_without_ties(frame):
    rows = [("a", 1, 5), ("a", 2, 4), ("a", 3, 4), ("a", 4, 3), (None, 5, 0)]
    df = frame(rows, "g string, id int, v int")
    top_two = top_n(df, ["g"], [desc("v"), "id"], 2)
    assert_rows(top_two.select("id", "rank"), [(1, 1), (2, 2), (5, 1)])
    with_ties = top_with_ties(df, ["g"], "v", 2)
    assert_rows(with_ties.select("id", "rank"), [(1, 1), (2, 2), (3, 2), (5, 1)])


def test_rank_distinguishes_bigints_beyond_double_precision(frame):
    values = [2**63 - 1 - offset for offset in range(50)] + [-(2**63)]
    ranked = with_rank(frame([(value,) for value in values], "v bigint"), "v")
    assert_rows(ranked, [(value, rank) for rank, value in enumerate(values, 1)])


@pytest.mark.parametrize("limits", [{}, {"large_group": 40, "accuracy": 20}])
def test_medians_are_exact_for_small_and_large_groups(frame, chance, limits):
    rows = [
        (random_skewed_key(chance), chance.choice([None, 1.0, *[chance.random()] * 6]))
        for _ in range(6001)
    ]
    rows += [("unknown", None)] + [("two camps", float(i % 2)) for i in range(200)]
    expected = []
    for key, values in group_by_key(rows).items():
        non_null = [value for value in values if value is not None]
        expected.append(
            (
                key,
                len(values),
                len(non_null),
                statistics.median(non_null) if non_null else None,
            )
        )
    df = frame(rows, "key string, v double").repartition(7)
    assert_rows(exact_medians(df, ["key"], "v", **limits), expected, tolerance=0)


def test_keep_max_per_group_returns_full_row_and_ranks_nulls_lowest(frame):
    df = frame(
        [(1, None, "x"), (1, -5, "y"), (None, None, "z")], "key int, v int, note string"
    )
    assert_rows(
        keep_max_per_group(df, ["key"], ["v"]), [(1, -5, "y"), (None, None, "z")]
    )


def test_merges_nested_spans_and_spans_within_max_gap(frame):
    hours = [(0, 0), (1, 5), (2, 2), (5.5, 5.5), (6.51, 7), (7, 7)]
    rows = [("a", at(start), at(end), 1) for start, end in hours]
    spans = frame(
        rows, "key string, start timestamp_ntz, end timestamp_ntz, count bigint"
    )
    merged = merge_spans(spans, ["key"], timedelta(hours=1))
    assert_rows(merged, [("a", at(0), at(5.5), 4), ("a", at(6.51), at(7), 2)])


@pytest.mark.parametrize("main_groups", [1, 2, 6])
def test_counts_distinct_group_peers(frame, chance, main_groups):
    rows = [
        (chance.randrange(150), chance.choice([0, 1, chance.randrange(90)]))
        for _ in range(400)
    ]
    rows += [(999, group) for group in range(0, 90, 3)]
    peers = group_by_key(
        (a, b)
        for a, group_a in rows
        for b, group_b in rows
        if group_a == group_b and a != b
    )
    expected = [
        (member, len(set(peer_ids)), min(peer_ids))
        for member, peer_ids in peers.items()
    ]
    assert_rows(
        count_group_peers(frame(rows, "member int, group int"), main_groups), expected
    )


@pytest.mark.parametrize("threshold", [0.3, 0.5, 1.0])
def test_similar_sets_finds_all_pairs_meeting_jaccard_threshold(
    frame, chance, threshold
):
    sets = []
    for _ in range(40):
        base_members = chance.sample(range(1, 200), chance.randrange(2, 25))
        for _ in range(5):
            sets.append(
                {
                    0,
                    *chance.sample(
                        base_members,
                        chance.randint(len(base_members) // 2, len(base_members)),
                    ),
                }
            )
    expected = [
        (id_a, id_b, len(a & b), len(a & b) / len(a | b))
        for (id_a, a), (id_b, b) in combinations(enumerate(sets), 2)
        if min(len(a), len(b)) >= 3 and len(a & b) / len(a | b) >= threshold
    ]
    rows = [
        (set_id, member) for set_id, members in enumerate(sets) for member in members
    ]
    assert expected
    members = frame(rows * 2, "set_id int, member int")
    assert_rows(similar_sets(members, threshold, 3, miss_chance=1e-6), expected)


def test_small_sets_with_low_cardinality_members_yield_few_candidates(frame, chance):
    rows = [
        (n, 6, member) for n in range(3000) for member in chance.sample(range(300), 6)
    ]
    candidates = find_candidate_pairs(
        frame(rows, "set_id int, size int, member int"), 0.5, 0.01
    )
    # About half a million of the pairs share a member.
    assert candidates.count() < 10_000


def test_member_shared_by_all_sets_yields_few_candidates_and_full_recall(frame):
    # Sets 2n and 2n + 1 are exactly at the Jaccard threshold. All other pairs share only member -1.
    sets = [[-1, 10 * (n // 2), 10 * (n // 2) + 1 + n % 2] for n in range(3000)]
    # Add a cluster of sets in which every pair exceeds the threshold.
    sets += [[-1, -2, -3, -4, -5, -6, -10 - n] for n in range(60)]
    expected = [(n, n + 1, 2, 0.5) for n in range(0, 3000, 2)]
    expected += [(a, b, 6, 0.75) for a, b in combinations(range(3000, 3060), 2)]
    rows = [
        (n, len(members), member)
        for n, members in enumerate(sets)
        for member in members
    ]
    members = frame(rows, "set_id int, size int, member int")
    assert find_candidate_pairs(members, 0.5, 1e-6).count() < 3 * len(expected)
    assert_rows(similar_sets(members, 0.5, miss_chance=1e-6), expected)


def test_sets_too_large_for_one_task_match_smaller_sets(frame):
    rows = [(size, member) for size in (9000, 12_000, 15_000) for member in range(size)]
    expected = [(a, b, a, a / b) for a, b in combinations((9000, 12_000, 15_000), 2)]
    assert_rows(similar_sets(frame(rows, "set_id int, member int"), 0.5), expected)


def test_column_names_are_normalized_and_renamed(frame):
    df = frame([(1, 2, 3)], "` Country Name ` int, `Unit / Sub-Scale` int, `x.y` int")
    normalized = normalize_column_names(df)
    assert normalized.columns == ["country_name", "unit___sub_scale", "x.y"]
    renamed = rename_columns(
        normalized, {"x.y": "country_name", "country_name": "c", "gone": "d"}
    )
    assert renamed.first().asDict() == {
        "c": 1,
        "unit___sub_scale": 2,
        "country_name": 3,
    }
    with pytest.raises(ValueError, match="a_b"):
        normalize_column_names(df.toDF("A b", "a-B", "c"))


@pytest.mark.parametrize("max_broadcast", [0, 10])
def test_filter_by_keys_with_and_without_broadcast(frame, max_broadcast):
    df = frame([(1,), (2,), (None,)], "key int")
    keys = frame([(1,), (1,), (None,)], "key int")
    assert_rows(filter_by_keys(df, keys, "semi", max_broadcast), [(1,)])
    assert_rows(filter_by_keys(df, keys, "anti", max_broadcast), [(2,), (None,)])
