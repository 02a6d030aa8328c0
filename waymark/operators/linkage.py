"""Exact clustering of points that are transitively connected through nearby neighbours.

Linking every nearby pair would be quadratic in dense areas. Instead, points are grouped into micro-clusters (the
`patch` column) small enough that all their points are neighbours, and only micro-clusters are linked. A few
representatives from each one find nearly all the edges. The remaining points then search only for nearby clusters
that are not yet connected, so no edge is missed and the cost in dense areas is roughly linear in the number of points.

Points must have `id`, `latitude` and `longitude` columns. Rows without a valid position are dropped.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.functions.geo import chord_length_m, haversine_m, squared_length_sql
from waymark.operators.components import add_connected_component
from waymark.operators.dedup import top_n_per_key
from waymark.operators.joins import skew_join, union_all
from waymark.operators.proximity import (
    TOLERANCE_M,
    count_within_radius,
    cell_id_sql,
    explode_neighbour_cells,
    with_cartesian_coordinates,
    find_nearest_within_radius,
)
from waymark.runtime import checkpoint, ensure_parallelism, stored

NUM_REPRESENTATIVES = 16


def _assign_micro_clusters(
    points: DataFrame, radius_m: float, on: Sequence[str]
) -> DataFrame:
    """Group points by grid cell and `on`, adding the micro-cluster's minimum id as `patch` and its `patch_size`."""
    cell_size = (chord_length_m(radius_m) - TOLERANCE_M) / math.sqrt(3)
    cell_indexes = {
        f"_{axis}_index": F.expr(f"floor({axis} / {cell_size}D)") for axis in "xyz"
    }
    indexed_points = (
        with_cartesian_coordinates(points).withColumns(cell_indexes).drop("x", "y", "z")
    )
    micro_clusters = indexed_points.groupBy(*on, *cell_indexes).agg(
        F.min("id").alias("patch"), F.count("*").alias("patch_size")
    )
    return checkpoint(
        skew_join(indexed_points, micro_clusters, [*on, *cell_indexes]).drop(
            *cell_indexes
        )
    )


@dataclass(frozen=True)
class _PointLinker:
    """Finds edges between the micro-clusters in `members`.

    `witnesses` is the number of representatives per micro-cluster. `seek` expands a point into one probe for each
    value of `on` that it may link to.
    """

    members: DataFrame
    radius_m: float
    witnesses: int
    on: Sequence[str] = ()
    seek: Callable[[DataFrame], DataFrame] = lambda points: points

    def contacts(self) -> DataFrame:
        """Count the points within the radius (`found`) per representative (`id`, `patch`) and `other_patch`."""
        representatives = top_n_per_key(
            self.members, ["patch"], [F.xxhash64("id"), "id"], self.witnesses, "_place"
        )
        probes = self.seek(representatives).select(
            "id", "patch", "latitude", "longitude", *self.on
        )
        targets = self.members.withColumnRenamed("patch", "other_patch")
        return count_within_radius(
            probes, targets, self.radius_m, by=["other_patch"], on=self.on
        )

    def clusters(self, members: DataFrame, edges: DataFrame) -> DataFrame:
        """Add a `cluster` column to `members`, using the representatives' `edges` plus any edges they missed."""
        clustered = checkpoint(
            add_connected_component(members, "patch", edges, "cluster")
        )
        # Every point in a small micro-cluster was a representative, so a missed edge must join two large ones.
        unverified = clustered.filter(F.col("patch_size") > self.witnesses)
        if unverified.isEmpty():
            return clustered
        search_radius = chord_length_m(self.radius_m) + TOLERANCE_M
        targets = unverified.selectExpr(
            "id AS other_id",
            "cluster AS other_cluster",
            "latitude",
            "longitude",
            *self.on,
        )
        cell_clusters = (
            with_cartesian_coordinates(targets)
            .selectExpr(
                f"{cell_id_sql(2 * search_radius, self.on)} AS cube", "other_cluster"
            )
            .distinct()
        )
        probe_cells = with_cartesian_coordinates(self.seek(unverified)).withColumn(
            "cube", explode_neighbour_cells(search_radius, self.on)
        )
        probes = checkpoint(
            skew_join(
                probe_cells,
                cell_clusters,
                ["cube"],
                "inner",
                F.expr("other_cluster < cluster"),
            )
            .select("id", "cluster", "other_cluster", "latitude", "longitude", *self.on)
            .distinct()
        )
        if probes.isEmpty():
            return clustered
        missed_edges = find_nearest_within_radius(
            probes,
            targets,
            self.radius_m,
            "id",
            "other_id",
            on=[*self.on, "other_cluster"],
        )
        return checkpoint(
            add_connected_component(
                clustered,
                "cluster",
                missed_edges.select("cluster", "other_cluster"),
                "cluster",
            )
        )


def cluster_by_density(
    points: DataFrame,
    radius_m: float,
    min_neighbours: int,
    num_representatives: int = NUM_REPRESENTATIVES,
) -> DataFrame:
    """Run DBSCAN and return each point's `id`, `role` and `cluster`.

    A 'core' point has at least `min_neighbours` other points within the radius. A cluster is a connected component
    of core points, identified by its minimum id. A 'border' point joins the lowest cluster id among its core
    neighbours, and all other points are 'noise' with a null cluster.
    """
    # With this many representatives, any other point is in a micro-cluster large enough to make it a core point.
    linker = _PointLinker(
        _assign_micro_clusters(points, radius_m, ()),
        radius_m,
        max(num_representatives, min_neighbours),
    )
    is_dense = F.col("patch_size") > min_neighbours
    # A sparse micro-cluster may mix core and non-core points, so split it into singletons.
    members = linker.members.withColumn(
        "patch", F.when(is_dense, F.col("patch")).otherwise(F.col("id"))
    )
    linker = _PointLinker(members, radius_m, linker.witnesses)

    neighbour_counts = checkpoint(linker.contacts())
    neighbour_totals = neighbour_counts.groupBy("patch", "id").agg(
        F.sum("found").alias("found")
    )
    core_micro_clusters = checkpoint(
        neighbour_totals.filter(F.col("found") > min_neighbours)
        .select("patch")
        .distinct()
    )
    edges_to_core = neighbour_counts.join(
        core_micro_clusters.toDF("other_patch"), "other_patch", "left_semi"
    )
    core_edges = edges_to_core.join(core_micro_clusters, "patch", "left_semi").select(
        "patch", "other_patch"
    )
    core_points = linker.clusters(
        skew_join(members, core_micro_clusters, ["patch"], "left_semi"), core_edges
    )

    cluster_lookup = core_points.filter("id = patch").selectExpr(
        "patch AS other_patch", "cluster"
    )
    border_assignments = (
        neighbour_counts.join(cluster_lookup, "other_patch")
        .groupBy("id")
        .agg(F.min("cluster").alias("cluster"))
    )
    non_core_points = skew_join(
        members.filter(~is_dense), core_micro_clusters, ["patch"], "left_anti"
    ).join(border_assignments, "id", "left")
    return union_all(
        [
            core_points.selectExpr("id", "'core' AS role", "cluster"),
            non_core_points.selectExpr(
                "id", "IF(cluster IS NULL, 'noise', 'border') AS role", "cluster"
            ),
        ]
    )


def _with_deletion_signatures(micro_clusters: DataFrame, max_edits: int) -> DataFrame:
    """Explode each name into one row per distinct multiset of up to `max_edits` deleted characters (`dropped`).

    `signature` is an order-independent hash of the remaining characters. Two names within `max_edits` share exactly
    one signature for which their deleted characters are disjoint. Common characters cancel out, so a shared prefix
    produces no extra candidates, and the number of signatures depends on the alphabet size, not the name length.
    """
    char_hashes = "sort_array(transform(split(name, ''), letter -> shiftright(xxhash64(letter), 24)))"
    df = micro_clusters.selectExpr(
        "*", f"{char_hashes} AS spare", "CAST(array() AS array<bigint>) AS dropped"
    )
    df = df.withColumn(
        "signature", F.expr("aggregate(spare, 0L, (total, letter) -> total + letter)")
    )
    for _ in range(max_edits):
        df = df.withColumn(
            "letter", F.expr("explode(array_append(array_distinct(spare), NULL))")
        ).selectExpr(
            *micro_clusters.columns,
            "coalesce(slice(spare, int(array_position(spare, letter)) + 1, size(spare)), array()) AS spare",
            "IF(letter IS NULL, dropped, array_append(dropped, letter)) AS dropped",
            "signature - coalesce(letter, 0) AS signature",
        )
    return df.drop("spare")


def _find_nearby_name_matches(
    members: DataFrame, radius_m: float, max_edits: int
) -> DataFrame:
    """Return the distinct pairs of similarly named micro-clusters that may have points within the radius.

    A pair is `proven` if its two anchor points (where `id = patch`) are within the radius of each other.
    """
    # A micro-cluster's other points may lie up to one radius from its anchor point.
    extent_expr = f"IF(patch_size > 1, {radius_m}, 0) AS extent"
    search_radius = 3 * radius_m + TOLERANCE_M
    anchors = with_cartesian_coordinates(
        members.filter("id = patch").selectExpr(
            "patch", "name", "latitude", "longitude", extent_expr
        )
    )
    signatures = _with_deletion_signatures(
        ensure_parallelism(anchors, "patch"), max_edits
    )
    corner_cells = [
        cell_id_sql(4 * search_radius, shift=corner)
        for corner in product((-search_radius, search_radius), repeat=3)
    ]
    probes = signatures.selectExpr(
        "*", f"explode(array_distinct(array({', '.join(corner_cells)}))) AS cube"
    )
    target_cols = [
        f"{column} AS other_{column}" for column in (*anchors.columns, "dropped")
    ]
    targets = signatures.selectExpr(
        "signature", f"{cell_id_sql(4 * search_radius)} AS cube", *target_cols
    )
    min_distance = (
        f"sqrt({squared_length_sql('{axis} - other_{axis}')}) - extent - other_extent"
    )
    condition = f"""patch < other_patch AND NOT arrays_overlap(dropped, other_dropped)
        AND {min_distance} <= {radius_m + TOLERANCE_M} AND levenshtein(name, other_name, {max_edits}) >= 0"""
    is_within_radius = (
        haversine_m("latitude", "longitude", "other_latitude", "other_longitude")
        <= radius_m
    )
    pairs = skew_join(
        probes, targets.hint("merge"), ["signature", "cube"], "inner", F.expr(condition)
    )
    return pairs.select(
        "patch", "name", "other_patch", "other_name", is_within_radius.alias("proven")
    )


def name_clusters(
    points: DataFrame,
    radius_m: float,
    max_edits: int,
    num_representatives: int = NUM_REPRESENTATIVES,
) -> DataFrame:
    """Return each point's `id` and `cluster`, linking points within the radius and within `max_edits` on `name`."""
    members = _assign_micro_clusters(points, radius_m, ["name"])
    pairs = stored(_find_nearby_name_matches(members, radius_m, max_edits))
    unverified_pairs = pairs.filter("NOT proven")
    candidate_names = (
        unverified_pairs.select("patch", "other_name")
        .union(unverified_pairs.select("other_patch", "name"))
        .distinct()
    )

    def expand_probes(probes: DataFrame) -> DataFrame:
        return skew_join(
            probes.drop("name"), candidate_names, ["patch"], "inner"
        ).withColumnRenamed("other_name", "name")

    linker = _PointLinker(
        members, radius_m, num_representatives, ["name"], expand_probes
    )
    edge_cols = ["patch", "other_patch"]
    edges = (
        pairs.filter("proven")
        .select(edge_cols)
        .union(linker.contacts().select(edge_cols))
    )
    return linker.clusters(members, edges).select("id", "cluster")
