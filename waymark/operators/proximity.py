"""Exact radius searches: the k nearest targets of each probe, and the number of targets in range.

Space is divided into cubic grid cells as wide as the search diameter, so a probe finds its targets through an
equi-join on at most eight cells. On its own that is quadratic in dense areas, so targets at the same position are
collapsed and cells that still hold too many are subdivided recursively. A probe descends only into child cells whose
bounding box can affect its result, and is compared with individual targets only in leaf cells of bounded size.

Probes and targets must have `latitude` and `longitude` columns, and may share no other column names except the
equality join keys in `on`. Rows without a valid position are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waymark.functions.geo import (
    to_cartesian,
    chord_length_m,
    is_valid_position,
    haversine_m,
    squared_length_sql,
)
from waymark.operators.dedup import top_n_per_key
from waymark.operators.joins import skew_join, union_all
from waymark.runtime import checkpoint

# Euclidean bounds are padded by this much, so that borderline cases are decided only by the exact distance.
TOLERANCE_M = 0.001

# The maximum number of targets in a leaf cell. Counting a target is much cheaper than ranking it.
RANKING_LEAF_SIZE = 512
COUNTING_LEAF_SIZE = 2048

# The maximum number of targets to broadcast, which avoids shuffling the probes.
MAX_BROADCAST_TARGETS = 100_000

_SPLIT_FACTOR = 4
_MAX_DEPTH = 16
_POSITION_COLUMNS = ("latitude", "longitude")
_TARGET_COLUMN_ALIASES = {
    "latitude": "_latitude",
    "longitude": "_longitude",
    "x": "_x",
    "y": "_y",
    "z": "_z",
}

# Squared Euclidean distances from a probe.
_SQ_DIST_TO_TARGET = squared_length_sql("{axis} - _{axis}")
_MIN_SQ_DIST_TO_BOX = squared_length_sql(
    "greatest(_low_{axis} - {axis}, {axis} - _high_{axis}, 0)"
)
_MAX_SQ_DIST_TO_BOX = squared_length_sql(
    "greatest({axis} - _low_{axis}, _high_{axis} - {axis})"
)


def cell_id_sql(
    cell_size: float, seed_cols: Sequence[str] = (), shift: Sequence[float] = (0, 0, 0)
) -> str:
    """Return SQL for the id of the grid cell containing a row's `x`, `y` and `z`, hashed together with `seed_cols`."""
    cell_indexes = [
        f"floor(({axis} + {offset}D) / {cell_size}D)"
        for axis, offset in zip("xyz", shift)
    ]
    return f"xxhash64({', '.join([*seed_cols, *cell_indexes])})"


def explode_neighbour_cells(
    search_radius: float, seed_cols: Sequence[str] = ()
) -> Column:
    """Explode a row into the cells of size `2 * search_radius` that overlap its search sphere's bounding box.

    `search_radius` must already include `TOLERANCE_M`.
    """
    # After rounding, corners a full cell apart could fall on opposite sides of the row's own cell and skip it.
    offset = search_radius - TOLERANCE_M / 2
    corner_cells = [
        cell_id_sql(2 * search_radius, seed_cols, shift)
        for shift in product((-offset, offset), repeat=3)
    ]
    return F.expr(f"explode(array_distinct(array({', '.join(corner_cells)})))")


def with_cartesian_coordinates(df: DataFrame) -> DataFrame:
    """Filter to rows with a valid position and add `x`, `y` and `z` columns."""
    return df.filter(is_valid_position()).withColumns(to_cartesian())


def _bounding_boxes(targets: DataFrame, *keys: str) -> DataFrame:
    """Return the row count (`_spots`), total `_weight` and bounding box of the targets for each key."""
    bounds = [F.expr(f"min({axis}) AS _low_{axis}") for axis in "xyz"]
    bounds += [F.expr(f"max({axis}) AS _high_{axis}") for axis in "xyz"]
    return targets.groupBy(*keys).agg(
        F.expr("count(*) AS _spots"), F.expr("sum(_weight) AS _weight"), *bounds
    )


def _force_shuffle_join(targets: DataFrame) -> DataFrame:
    """Force a sort-merge join, since broadcasting the probes would put all of a dense cell's pairs in one task.

    Spark also greatly underestimates the size of the probes: it uses their compressed source size and does not
    account for each one exploding into up to eight rows.
    """
    return targets.hint("merge")


def _distance_to_target_m() -> Column:
    return haversine_m("latitude", "longitude", "_latitude", "_longitude")


class _AdaptiveGrid:
    """Spatial index of targets, each with a `_weight`, in grid cells of at most `leaf_size` rows.

    `leaves` holds every target keyed by its leaf cell. `splits` holds, for each depth, the targets of the cells that
    were still oversized, keyed by both parent cell (`_cube`) and child cell (`_part`). Typical data needs no splits.
    """

    def __init__(
        self, targets: DataFrame, radius_m: float, on: Sequence[str], leaf_size: int
    ):
        self.radius_m, self.on = radius_m, on
        self.reach = chord_length_m(radius_m) + TOLERANCE_M
        self.surely_within = max(chord_length_m(radius_m) - TOLERANCE_M, 0)
        self.splits: list[DataFrame] = []
        cell_size, leaf_dfs = 2 * self.reach, []
        pending = checkpoint(
            with_cartesian_coordinates(targets).withColumn(
                "_cube", F.expr(cell_id_sql(cell_size, on))
            )
        )
        can_split = "_low_x < _high_x OR _low_y < _high_y OR _low_z < _high_z"
        while len(self.splits) < _MAX_DEPTH:
            oversized_cells = (
                _bounding_boxes(pending, "_cube")
                .filter(f"_spots > {leaf_size} AND ({can_split})")
                .select("_cube")
            )
            if oversized_cells.isEmpty():
                break
            cell_size /= _SPLIT_FACTOR
            leaf_dfs.append(skew_join(pending, oversized_cells, ["_cube"], "left_anti"))
            subdivided = pending.withColumn(
                "_part", F.expr(cell_id_sql(cell_size, ["_cube"]))
            )
            self.splits.append(
                checkpoint(
                    skew_join(subdivided, oversized_cells, ["_cube"], "left_semi")
                )
            )
            pending = self.splits[-1].drop("_cube").withColumnRenamed("_part", "_cube")
        leaves = union_all([*leaf_dfs, pending]).withColumnsRenamed(
            _TARGET_COLUMN_ALIASES
        )
        can_broadcast = not self.splits and pending.count() <= MAX_BROADCAST_TARGETS
        self.leaves = (
            F.broadcast(leaves) if can_broadcast else _force_shuffle_join(leaves)
        )

    def descend(
        self, probes: DataFrame, prune_fn: Callable[[DataFrame], DataFrame]
    ) -> tuple[DataFrame, list[DataFrame]]:
        """Traverse the grid, returning each probe's visited cells (`_cube`) and, per depth, its in-range child cells.

        `prune_fn` filters the child cell rows (`_part`) to those worth visiting. These rows have the child's
        `_weight` and its minimum and maximum Euclidean distance from the probe, `_near` and `_far`.
        """
        probes = (
            checkpoint(with_cartesian_coordinates(probes))
            if self.splits
            else with_cartesian_coordinates(probes)
        )
        visited_cells = [
            probes.withColumn("_cube", explode_neighbour_cells(self.reach, self.on))
        ]
        cells_in_range = []
        for split in self.splits:
            boxes = _force_shuffle_join(_bounding_boxes(split, "_cube", "_part"))
            child_cells = skew_join(
                visited_cells[-1], boxes, ["_cube"], "inner"
            ).selectExpr(
                *probes.columns,
                "_part",
                "_weight",
                f"sqrt({_MIN_SQ_DIST_TO_BOX}) AS _near",
                f"sqrt({_MAX_SQ_DIST_TO_BOX}) AS _far",
            )
            cells_in_range.append(
                checkpoint(child_cells.filter(F.col("_near") <= self.reach))
            )
            visited_cells.append(
                prune_fn(cells_in_range[-1]).selectExpr(
                    *probes.columns, "_part AS _cube"
                )
            )
        return union_all(visited_cells), cells_in_range

    def pairs(self, visited_cells: DataFrame) -> DataFrame:
        """Join each probe to every target within the radius in the leaf cells it visited."""
        is_within_radius = F.expr(f"{_SQ_DIST_TO_TARGET} <= {self.reach**2}D") & (
            F.expr(f"{_SQ_DIST_TO_TARGET} < {self.surely_within**2}D")
            | (_distance_to_target_m() <= self.radius_m)
        )
        return skew_join(
            visited_cells, self.leaves, ["_cube", *self.on], "inner", is_within_radius
        )


def find_nearest_within_radius(
    probes: DataFrame,
    targets: DataFrame,
    radius_m: float,
    probe_id: str,
    target_id: str,
    count: int = 1,
    on: Sequence[str] = (),
    leaf_size: int = RANKING_LEAF_SIZE,
) -> DataFrame:
    """Find each probe's `count` nearest targets within the radius (inclusive), breaking ties by lowest `target_id`.

    Returns the non-position columns of both sides, plus `distance_m` and a 1-based `nearness_rank`. Probes with
    no target in range are omitted.
    """
    probe_key = [probe_id, *on]

    def prune_distant_cells(child_cells: DataFrame) -> DataFrame:
        kth_distance_bound = F.min(F.expr(f"IF(_weight >= {count}, _far, NULL)")).over(
            Window.partitionBy(*probe_key)
        )
        return child_cells.withColumn("_enough", kth_distance_bound).filter(
            f"_enough IS NULL OR _near <= _enough + {TOLERANCE_M}"
        )

    candidates = top_n_per_key(
        targets, [*on, *_POSITION_COLUMNS], [target_id], count, "_place"
    ).drop("_place")
    grid = _AdaptiveGrid(
        candidates.withColumn("_weight", F.lit(1)), radius_m, on, leaf_size
    )
    visited_cells, _ = grid.descend(probes, prune_distant_cells)
    pairs = grid.pairs(visited_cells)
    if grid.splits:
        # Ranking sorts the pairs, so prune them first with a cheap aggregate: hash the targets into `count` buckets,
        # and the largest per-bucket minimum distance is an upper bound for the `count` nearest targets.
        bucket_minimums = [
            f"min(IF(pmod(hash({target_id}), {count}) = {bucket}, {_SQ_DIST_TO_TARGET}, double('Infinity')))"
            for bucket in range(count)
        ]
        distance_bounds = pairs.groupBy(*probe_key).agg(
            F.expr(f"sqrt(greatest(0, {', '.join(bucket_minimums)})) AS _horizon")
        )
        pairs = grid.pairs(
            skew_join(visited_cells, distance_bounds, probe_key, "inner")
        )
        pairs = pairs.filter(f"sqrt({_SQ_DIST_TO_TARGET}) <= _horizon + {TOLERANCE_M}")
    output_cols = [
        name
        for name in dict.fromkeys([*probes.columns, *targets.columns])
        if name not in _POSITION_COLUMNS
    ]
    distances = pairs.select(*output_cols, _distance_to_target_m().alias("distance_m"))
    return top_n_per_key(
        distances, probe_key, ["distance_m", target_id], count, "nearness_rank"
    )


def count_within_radius(
    probes: DataFrame,
    targets: DataFrame,
    radius_m: float,
    by: Sequence[str] = (),
    on: Sequence[str] = (),
    leaf_size: int = COUNTING_LEAF_SIZE,
) -> DataFrame:
    """Count the targets within the radius (inclusive) of each probe, grouped by the targets' `by` columns.

    Returns the probe's non-position columns, which must uniquely identify it, then `by` and the count, `found`.
    Probes with no target in range are omitted. A child cell fully within the radius is counted without visiting it.
    """
    weighted_positions = targets.groupBy(*on, *by, *_POSITION_COLUMNS).agg(
        F.count("*").alias("_weight")
    )
    grid = _AdaptiveGrid(weighted_positions, radius_m, on, leaf_size)
    is_fully_within = F.col("_far") < grid.surely_within
    visited_cells, cells_in_range = grid.descend(
        probes, lambda child_cells: child_cells.filter(~is_fully_within)
    )
    match_dfs = [grid.pairs(visited_cells)]
    if cells_in_range:
        cell_weights = (
            union_all(grid.splits)
            .groupBy("_part", *by)
            .agg(F.sum("_weight").alias("_weight"))
        )
        match_dfs.append(
            skew_join(
                union_all(cells_in_range).filter(is_fully_within).drop("_weight"),
                cell_weights,
                ["_part"],
                "inner",
            )
        )
    keys = [*(name for name in probes.columns if name not in _POSITION_COLUMNS), *by]
    # Aggregating each source before the union keeps the pairs inside the join's whole-stage codegen.
    subtotals = [
        df.groupBy(*keys).agg(F.sum("_weight").alias("found")) for df in match_dfs
    ]
    return union_all(subtotals).groupBy(*keys).agg(F.sum("found").alias("found"))
