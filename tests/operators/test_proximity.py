"""Test radius searches against all-pairs distances, using small leaf sizes so dense cells are split repeatedly."""

import random
import re
from collections import Counter

import pytest

from tests import brute_force
from tests.support import assert_same_rows, create_df
from waymark.operators.proximity import count_within_radius, find_nearest_within_radius

RADIUS_M = 1000


def generate_points(seed):
    """Generate points covering a dense cluster, duplicate positions, the antimeridian, the pole and invalid coordinates."""
    rng = random.Random(seed)
    positions = [(rng.gauss(30, 0.004), rng.gauss(31, 0.004)) for _ in range(250)]
    positions += [(rng.gauss(30, 0.03), rng.gauss(31, 0.03)) for _ in range(100)]
    positions += [(0.0, 0.0)] * 40 + [(-0.0, 0.001)]
    positions += [
        (rng.gauss(-17, 0.005), rng.choice([-1, 1]) * rng.uniform(179.99, 180))
        for _ in range(40)
    ]
    positions += [(rng.uniform(89.99, 90), rng.uniform(-180, 180)) for _ in range(40)]
    positions += [(None, 31.0), (30.0, None), (390.0, 31.0), (30.0, 391.0)]
    rng.shuffle(positions)
    return [
        (point_id, *position, rng.choice(["a", "b", None]))
        for point_id, position in enumerate(positions)
    ]


PROBES = generate_points(1)
TARGETS = generate_points(2)


def create_probe_and_target_dfs(spark, target_label):
    position_schema = {"latitude": "double", "longitude": "double"}
    return (
        create_df(
            spark, {"probe": "bigint", **position_schema, "kind": "string"}, PROBES
        ),
        create_df(
            spark,
            {"target": "bigint", **position_schema, target_label: "string"},
            TARGETS,
        ),
    )


def expected_matches_in_radius():
    """Yield each probe that has valid coordinates with its (distance, target) pairs within the radius, nearest first."""
    probes, targets = (
        [row for row in rows if brute_force.is_valid_position(*row[1:3])]
        for rows in (PROBES, TARGETS)
    )
    matrix = brute_force.distance_matrix(
        [row[1:3] for row in probes], [row[1:3] for row in targets]
    )
    for probe, distances_m in zip(probes, matrix.tolist()):
        yield probe, sorted(
            pair for pair in zip(distances_m, targets) if pair[0] <= RADIUS_M
        )


@pytest.mark.parametrize(("count", "leaf_size"), [(1, 8), (3, 8), (3, 1000)])
def test_nearest_neighbours_match_brute_force(spark, count, leaf_size):
    nearest_df = find_nearest_within_radius(
        *create_probe_and_target_dfs(spark, "label"),
        RADIUS_M,
        "probe",
        "target",
        count,
        leaf_size=leaf_size,
    )
    expected = [
        (probe[0], target[0], distance_m, rank)
        for probe, neighbours in expected_matches_in_radius()
        for rank, (distance_m, target) in enumerate(neighbours[:count], 1)
    ]
    assert_same_rows(
        nearest_df.select("probe", "target", "distance_m", "nearness_rank"), expected
    )


def test_nearest_neighbour_respects_join_key(spark, many_partitions):
    nearest_df = find_nearest_within_radius(
        *create_probe_and_target_dfs(spark, "kind"),
        RADIUS_M,
        "probe",
        "target",
        on=["kind"],
        leaf_size=16,
    )
    matches = [
        (probe, [target for _, target in neighbours if target[3] == probe[3]])
        for probe, neighbours in expected_matches_in_radius()
    ]
    assert_same_rows(
        nearest_df.select("probe", "target"),
        [(probe[0], targets[0][0]) for probe, targets in matches if targets],
    )


@pytest.mark.parametrize("leaf_size", [2, 1000])
def test_count_within_radius_groups_by_label(spark, leaf_size):
    counts_df = count_within_radius(
        *create_probe_and_target_dfs(spark, "label"),
        RADIUS_M,
        by=["label"],
        leaf_size=leaf_size,
    )
    expected = Counter(
        (probe[0], target[3])
        for probe, neighbours in expected_matches_in_radius()
        for _, target in neighbours
    )
    assert_same_rows(
        counts_df.select("probe", "label", "found"),
        [(*key, count) for key, count in expected.items()],
    )


@pytest.mark.parametrize(
    ("size", "join"),
    [(1_000, "BroadcastHashJoin .*BuildRight"), (120_000, "SortMergeJoin")],
)
def test_broadcasts_only_small_targets_and_never_probes(spark, capsys, size, join):
    position_exprs = [
        "double(id % 400) / 10 AS latitude",
        "double(id DIV 400) / 10 AS longitude",
    ]
    probes_df = spark.range(10).selectExpr("id AS probe", *position_exprs)
    targets_df = spark.range(size).selectExpr(*position_exprs)
    counts_df = count_within_radius(probes_df, targets_df, RADIUS_M)
    counts_df.explain()
    (join_plan_line,) = [
        line for line in capsys.readouterr().out.splitlines() if "Join" in line
    ]
    assert re.search(join, join_plan_line)
    assert_same_rows(counts_df, [(probe, 1) for probe in range(10)])
