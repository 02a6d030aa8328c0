"""Deduplication and top-N selection per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows per key, numbered from 1 in `rank_col`. Null keys form their own group.

    Spark plans this as a window group limit on both sides of the shuffle: each map task emits at most `n` rows
    per key, so a hot key cannot overload one task. Unlike `max_by` over a struct, this allows column pruning.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {n}")


def first_per_key(
    df: DataFrame, keys: Sequence[Column | str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the first row according to `order_by`."""
    return top_n_per_key(df, keys, order_by, 1, "_place").drop("_place")


def latest_per_key(
    df: DataFrame, keys: Sequence[Column | str], recency_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, comparing `recency_cols` left to right in descending order with nulls last."""
    return first_per_key(
        df, keys, [F.desc_nulls_last(column) for column in recency_cols]
    )
