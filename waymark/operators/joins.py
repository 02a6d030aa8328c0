"""Skew-aware joins and unions by key."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TILE_ROWS = 512

# The maximum row count of a broadcast lookup table, and the number of salt buckets per key for larger tables.
BROADCAST_ROWS = 100_000
SALT_BUCKETS = 16


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with few rows per key, using null-safe equality.

    Adaptive query execution (AQE) splits a skewed partition only if both sides are shuffled for the join itself.
    A plain join to an aggregate reuses the aggregate's partitioning and leaves the hot key in one task. Null-safe
    keys hash differently, so this join always produces a plan that AQE can split.
    """
    key_aliases = {key: f"_summary_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    if condition is not None:
        join_condition &= condition
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def balanced_skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
    *,
    row_id: str,
    summary_rows: int,
) -> DataFrame:
    """Run a `skew_join` that concentrates neither a hot key nor many input splits in one task.

    If Spark only learns after the shuffle that the lookup table is small, each task reads back a contiguous range
    of input splits, and a filtered scan may have most of its rows in one range. The join strategy is therefore
    chosen up front from `summary_rows`, an upper bound on the lookup table's row count: a small table is broadcast,
    and a large one is sort-merge joined with the keys salted by `row_id`.
    """
    if summary_rows <= BROADCAST_ROWS:
        return skew_join(df, F.broadcast(lookup_df), keys, how, condition)
    salted_df = df.withColumn("_share", F.pmod(F.hash(row_id), SALT_BUCKETS))
    replicated_df = lookup_df.withColumn(
        "_share", F.expr(f"explode(sequence(0, {SALT_BUCKETS - 1}))")
    )
    return skew_join(
        salted_df, replicated_df.hint("merge"), [*keys, "_share"], how, condition
    ).drop("_share")


def with_join_hint(df: DataFrame, row_count: int) -> DataFrame:
    """Hint one side of a join on ids: broadcast if `row_count` is small, and sort-merge otherwise.

    As in `balanced_skew_join`, choosing up front stops one task from reading back a contiguous range of the other
    side's input splits. Ids are not skewed, so a large side needs no salting.
    """
    return df.hint("broadcast" if row_count <= BROADCAST_ROWS else "merge")


def tiled_join(
    probes: DataFrame,
    targets: DataFrame,
    keys: Sequence[str],
    target_id: str,
    condition: Column,
    how: str = "inner",
) -> DataFrame:
    """Join on `keys` when both sides may be skewed and `condition` is highly selective.

    Each key's targets are hashed into tiles of about `TILE_ROWS` rows, and its probes are replicated to every tile.
    AQE cannot handle this case, because it measures skew in bytes rather than comparisons.
    """
    tile_counts = targets.groupBy(*keys).agg(
        F.expr(f"int(ceil(count(*) / {TILE_ROWS})) AS _tiles")
    )
    tiled_targets = skew_join(targets, tile_counts, keys, "inner").withColumn(
        "_tile", F.pmod(F.hash(target_id), "_tiles")
    )
    replicated_probes = skew_join(probes, tile_counts, keys, "inner").withColumn(
        "_tile", F.expr("explode(sequence(0, _tiles - 1))")
    )
    return skew_join(
        replicated_probes.drop("_tiles"),
        tiled_targets.drop("_tiles"),
        [*keys, "_tile"],
        how,
        condition,
    ).drop("_tile")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def align_on_key(
    key: str, base_dfs: Sequence[DataFrame], optional_dfs: Sequence[DataFrame] = ()
) -> DataFrame:
    """Combine the columns of DataFrames with one row per key, for every key present in any of `base_dfs`.

    Equivalent to a distinct union of the keys followed by one left join per DataFrame, but in a single aggregation.
    """
    unioned = union_all(
        [*(df.withColumn("_defined", F.lit(True)) for df in base_dfs), *optional_dfs]
    )
    agg_exprs = [
        F.expr(f"max(`{name}`) AS `{name}`") for name in unioned.columns if name != key
    ]
    return unioned.groupBy(key).agg(*agg_exprs).filter("_defined").drop("_defined")
