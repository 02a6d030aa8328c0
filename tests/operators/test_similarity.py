"""Test top-k set similarity search against a brute-force all-pairs comparison."""

import random
from collections import defaultdict

import pytest

from tests import brute_force
from tests.support import create_df, to_sorted_rows
from waymark.operators.similarity import find_most_similar_sets


def make_item_sets():
    rng = random.Random(6)
    items = [f"item {i}" for i in range(22)]
    rows = [
        ("hot", [item for item in items if rng.random() < 0.35]) for _ in range(600)
    ]
    rows += [("hot", items[:4])] * 20 + [
        ("hot", items[:5]),
        ("hot", []),
        ("alone", items[:4]),
    ]
    rows += [
        (group, rng.sample(items[:6], 3))
        for group in ("small", None)
        for _ in range(12)
    ]
    return [(row_id, *row) for row_id, row in enumerate(rows)]


def collect_similarities(spark, rows, **options):
    schema = {"id": "bigint", "group": "string", "items": "array<string>"}
    pairs = to_sorted_rows(
        find_most_similar_sets(create_df(spark, schema, rows), 5, 0.5, **options)
    )
    assert len({pair[:2] for pair in pairs}) == len(pairs)
    similarities_by_id = defaultdict(list)
    for row_id, match_id, similarity in pairs:
        assert row_id != match_id and rows[row_id][1] == rows[match_id][1]
        assert (
            similarity == brute_force.jaccard(rows[row_id][2], rows[match_id][2]) >= 0.5
        )
        similarities_by_id[row_id].append(similarity)
    return similarities_by_id


def test_results_are_exact_when_group_fits_in_one_block(spark):
    rows = make_item_sets()
    actual = collect_similarities(spark, rows, block_size=1000, orderings=1)
    expected = brute_force.top_similarities(rows, 5, 0.5)
    assert {
        row_id: sorted(actual[row_id], reverse=True) for row_id in expected
    } == expected


def test_large_groups_approximate_exact_top_matches(spark):
    rows = make_item_sets()
    actual = collect_similarities(spark, rows)
    expected = brute_force.top_similarities(rows, 5, 0.5)
    assert sum(map(sum, actual.values())) == pytest.approx(
        sum(map(sum, expected.values())), rel=0.01
    )


def make_varied_item_sets():
    """Return sets of 1 to 14 items, many with fewer than five matches, plus copies of some with a unique item added."""
    rng = random.Random(7)
    items = [f"item {i}" for i in range(30)]
    rows = [
        (rng.choice(["hot"] * 5 + [None]), rng.sample(items, rng.randint(1, 14)))
        for _ in range(900)
    ]
    rows += [
        (group, [*row_items, f"rare {i}"])
        for i, (group, row_items) in enumerate(rows[:100])
    ]
    return [(row_id, *row) for row_id, row in enumerate(rows)]


@pytest.mark.parametrize(
    ("rows", "block_size"),
    [(make_item_sets(), 8), (make_varied_item_sets(), 8), (make_varied_item_sets(), 1)],
)
def test_finds_all_top_matches_when_blocking_misses_candidates(spark, rows, block_size):
    actual = collect_similarities(spark, rows, block_size=block_size, orderings=4)
    expected = brute_force.top_similarities(rows, 5, 0.5)
    assert {
        row_id: sorted(actual[row_id], reverse=True) for row_id in expected
    } == expected
