"""Test connected components and the clustering operators built on them against an all-pairs breadth-first search."""

import random
import string
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import assert_same_rows, create_df
from waymark.operators.components import connected_components
from waymark.operators.linkage import cluster_by_density, name_clusters

POINTS_SCHEMA = {"id": "bigint", "latitude": "double", "longitude": "double"}
DEGREES_PER_METRE = 1 / 111_194.93


@pytest.mark.parametrize("kind", ["bigint", "string"])
def test_connected_components_on_chain_star_and_random_edges(spark, kind):
    rng = random.Random(3)
    chain = rng.sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((150, leaf) for leaf in range(100, 200)),
        (999, 999),
    ]
    edges += [
        (rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(100)
    ] * 2
    edges = [(str(a), str(b)) for a, b in edges] if kind == "string" else edges
    adjacency = defaultdict(set)
    for a, b in edges:
        if a != b:
            adjacency[a].add(b)
            adjacency[b].add(a)
    components_df = connected_components(
        create_df(spark, {"from": kind, "to": kind}, edges)
    )
    assert_same_rows(components_df, brute_force.components(adjacency).items())


@pytest.mark.parametrize("witnesses", [4, 1000])
def test_density_clusters_match_brute_force_dbscan(spark, witnesses):
    rng = random.Random(4)
    positions = [(rng.uniform(30, 30.03), rng.uniform(31, 31.03)) for _ in range(300)]
    positions += [(rng.gauss(10, 0.001), rng.gauss(10, 0.001)) for _ in range(300)]
    positions += [(-17.0, side * 179.9995) for side in (1, 1, 1, -1, -1)] + [
        (None, 1.0),
        (95.0, 1.0),
    ]
    # Two dense groups more than one radius apart, connected only by one point in each that is rarely chosen as a witness.
    for latitude in range(40, 48):
        positions += [
            (latitude + offset_m * DEGREES_PER_METRE, 5.0)
            for offset_m in [0] * 30 + [4, 202] + [206] * 30
        ]
    rng.shuffle(positions)
    points = [(point_id, *position) for point_id, position in enumerate(positions)]
    expected = brute_force.dbscan(points, 200, 4)
    assert {role for _, role, _ in expected} == {"core", "border", "noise"}
    assert_same_rows(
        cluster_by_density(create_df(spark, POINTS_SCHEMA, points), 200, 4, witnesses),
        expected,
    )


@pytest.mark.parametrize("witnesses", [1, 1000])
def test_name_clusters_match_brute_force(spark, witnesses):
    rng = random.Random(5)

    def generate_name():
        return "".join(rng.choices("abcdeنé🏨", k=rng.randint(1, 7)))

    named_points = [
        (rng.uniform(30, 30.008), rng.uniform(31, 31.008), generate_name())
        for _ in range(250)
    ]
    named_points += [
        (0.0, 0.0, f"{generate_name()} grand hotel") for _ in range(60)
    ] + [(None, 0.0, "nowhere")]
    for length in [*range(36, 46), 150] * 3:
        letters = rng.choices("abcdefghنé", k=length)
        named_points.append((0.0, 0.0, "".join(letters)))
        for _ in range(rng.randint(1, 3)):
            edit_index = rng.randrange(len(letters))
            letters[edit_index : edit_index + rng.randint(0, 1)] = rng.choice(["", "x"])
        named_points.append((0.0, 0.0, "".join(letters)))
    for latitude in range(40, 48):
        named_points += [
            (latitude + offset_m * DEGREES_PER_METRE, 5.0, "nile view")
            for offset_m in [0] * 8 + [4]
        ]
        named_points += [
            (latitude + offset_m * DEGREES_PER_METRE, 5.0, "nil veew")
            for offset_m in [152] + [156] * 8
        ]
    rng.shuffle(named_points)
    points = [(point_id, *point) for point_id, point in enumerate(named_points)]
    clusters_df = name_clusters(
        create_df(spark, {**POINTS_SCHEMA, "name": "string"}, points), 150, 2, witnesses
    )
    assert_same_rows(clusters_df, brute_force.cluster_by_name(points, 150, 2).items())


def make_similar_names(count):
    """Return co-located points whose names share a long prefix. Every tenth name is a typo of the previous one."""
    rng, names = random.Random(count), []
    for i in range(count):
        name = "grand international resort and residences, " + "".join(
            rng.choices(string.ascii_lowercase, k=9)
        )
        names.append(f"{names[-1][:-2]}é" if i % 10 == 9 else name)
    return [(i, 30.0, 31.0, name) for i, name in enumerate(names)]


@pytest.mark.parametrize("count", [513, 5000])
def test_name_signatures_handle_long_shared_prefix(spark, count):
    points_df = create_df(
        spark, {**POINTS_SCHEMA, "name": "string"}, make_similar_names(count)
    )
    pairs_df = points_df.alias("a").join(
        points_df.alias("b"), F.expr("levenshtein(a.name, b.name, 2) >= 0")
    )
    adjacency = defaultdict(set)
    for a, b in pairs_df.filter("a.id < 513").select("a.id", "b.id").collect():
        adjacency[a].add(b)
        adjacency[b].add(a)
    cluster_by_id = dict(name_clusters(points_df, 150, 2).collect())
    assert (
        len(cluster_by_id) == count
        and brute_force.components(adjacency).items() <= cluster_by_id.items()
    )
