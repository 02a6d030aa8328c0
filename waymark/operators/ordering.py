"""Row numbers, running aggregates and exact quantiles for groups too large for one task.

A window function sorts each group in a single task. These operators instead range-partition the rows evenly by
sort order, compute within each partition, and carry one subtotal per partition over to the following partitions.
Range boundaries come from sampling, so the rows are checkpointed to keep retried tasks consistent with the subtotals.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waymark.operators.joins import skew_join
from waymark.runtime import checkpoint

# `monotonically_increasing_id` stores the row's index within its partition in the lower 33 bits.
_ROW_INDEX_IN_PARTITION = f"(monotonically_increasing_id() & {2**33 - 1})"


def zip_with_index(
    df: DataFrame, output_col: str, start: int = 1
) -> tuple[DataFrame, int]:
    """Index checkpointed rows consecutively in their current order, without shuffling them. Also return the count."""
    partition_sizes = dict(df.groupBy(F.spark_partition_id()).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(partition_id, 0)
            for partition_id in range(max(partition_sizes, default=0))
        ),
        initial=start,
    )
    offset_expr = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[spark_partition_id()]"
    )
    return df.withColumn(
        output_col, F.expr(f"{offset_expr} + {_ROW_INDEX_IN_PARTITION}")
    ), sum(partition_sizes.values())


def add_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add a bigint `row_number`, either globally or partitioned by `keys`. `order_by` must have no ties."""
    if keys:
        return add_exclusive_running_sum(
            df, F.lit(1), order_by, output_col, keys
        ).withColumn(output_col, F.col(output_col) + 1)
    numbered, _ = zip_with_index(checkpoint(df.orderBy(*order_by)), output_col)
    return numbered


def add_exclusive_running_sum(
    df: DataFrame,
    value_col: Column | str,
    order_by: Sequence[Column | str],
    output_col: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add the sum of `value_col` over the preceding rows with the same key. The first row gets 0."""
    return _add_exclusive_running_aggregate(
        df,
        value_col,
        order_by,
        output_col,
        keys,
        F.sum,
        lambda local_sum, carry_over: F.zeroifnull(local_sum)
        + F.zeroifnull(carry_over),
    )


def add_exclusive_running_max(
    df: DataFrame,
    value_col: Column | str,
    order_by: Sequence[Column | str],
    output_col: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add the maximum of `value_col` over the preceding rows with the same key. The first row gets null."""
    return _add_exclusive_running_aggregate(
        df, value_col, order_by, output_col, keys, F.max, F.greatest
    )


def _add_exclusive_running_aggregate(
    df: DataFrame,
    value_col: Column | str,
    order_by: Sequence[Column | str],
    output_col: str,
    keys: Sequence[str],
    agg_fn: Callable[[Column | str], Column],
    combine_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    partitioned = checkpoint(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    preceding_partitions = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_overs = (
        partitioned.groupBy(*keys, "_range")
        .agg(agg_fn(value_col).alias("_subtotal"))
        .select(
            *keys,
            "_range",
            agg_fn("_subtotal").over(preceding_partitions).alias("_carried"),
        )
        .filter("_carried IS NOT NULL")
    )
    preceding_rows = (
        Window.partitionBy("_range", *keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_aggregates = partitioned.withColumn(
        output_col, agg_fn(value_col).over(preceding_rows)
    )
    # Only a partition's first key can continue from an earlier one, so at most one row per partition is broadcast.
    return (
        skew_join(local_aggregates, F.broadcast(carry_overs), [*keys, "_range"])
        .withColumn(output_col, combine_fn(F.col(output_col), F.col("_carried")))
        .drop("_range", "_carried")
    )


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return one row per key with the named quantiles of `value_col`, using linear interpolation.

    Spark's `percentile` gives the same results but holds all of a key's distinct values in one task's memory.
    """
    value_counts = (
        df.filter(f"{value_col} IS NOT NULL")
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("_copies"))
    )
    ranked = add_exclusive_running_sum(
        value_counts, "_copies", [value_col], "_first_place", keys
    )
    max_ranks = ranked.groupBy(*keys).agg(F.expr("sum(_copies) - 1 AS _last_place"))

    def interpolate(quantile: float) -> Column:
        rank = f"{quantile}D * _last_place"
        lower = f"max(IF(_first_place <= floor({rank}), {value_col}, NULL))"
        upper = f"max(IF(_first_place <= ceil({rank}), {value_col}, NULL))"
        return F.expr(f"{lower} + max({rank} - floor({rank})) * ({upper} - {lower})")

    return (
        skew_join(ranked, max_ranks, keys, "inner")
        .groupBy(*keys)
        .agg(
            *[interpolate(quantile).alias(name) for name, quantile in quantiles.items()]
        )
    )
