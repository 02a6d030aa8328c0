"""Join and grouping helpers for DataFrames with one row per line, band or shingle of a corpus."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waymark.operators.joins import skew_join
from waymark.runtime import stored

MAX_SIEVE_WORDS = 2**22


def bloom_filter_join(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join `rows` to a materialized `lookup` containing few of their keys, shuffling only the rows that may match.

    The other rows are identified by a broadcast Bloom filter of the lookup keys, capped at `MAX_SIEVE_WORDS`
    64-bit words. If `lookup` is too large for the filter, this falls back to an unfiltered join with the same result.
    """
    lookup_count = lookup.count()
    if lookup_count > 32 * MAX_SIEVE_WORDS:
        return skew_join(rows, lookup, [key], how)
    key_hash = f"xxhash64(CAST(`{key}` AS {rows.schema[key].dataType.simpleString()}))"
    word_index = F.expr(
        f"shiftrightunsigned({key_hash}, 12) % {min(lookup_count // 4 + 1, MAX_SIEVE_WORDS)}"
    )
    bit_mask = F.expr(
        f"shiftleft(1L, int({key_hash} & 63)) | shiftleft(1L, int(shiftright({key_hash}, 6) & 63))"
    )
    bloom_filter = lookup.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    probed = rows.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    might_match = F.col("_bits").bitwiseAND(bit_mask).eqNullSafe(bit_mask)
    joined = skew_join(
        probed.filter(might_match).drop("_word", "_bits"), lookup, [key], how
    )
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(
        probed.filter(~might_match).drop("_word", "_bits"), allowMissingColumns=True
    )


def assign_island_ids(
    rows: DataFrame,
    keys: Sequence[str],
    position: str,
    max_gap: Column | int,
    name: str,
) -> DataFrame:
    """Number the islands in each `keys` partition, starting a new one when `position` jumps by more than `max_gap`."""
    window = Window.partitionBy(*keys).orderBy(position)
    is_island_start = F.coalesce(
        F.col(position) - F.lag(position).over(window) > max_gap, F.lit(True)
    )
    return rows.withColumn(name, is_island_start).withColumn(
        name, F.count_if(name).over(window)
    )


def filter_duplicate_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the materialized rows whose `key` occurs more than once, with the key's row count as `size`.

    When most keys are unique, only the keys themselves are shuffled.
    """
    key_counts = rows.groupBy(key).agg(F.count("*").alias("size")).filter("size > 1")
    return stored(bloom_filter_join(rows, stored(key_counts), key))


def get_non_leader_rows(rows: DataFrame, key: str, place: str) -> DataFrame:
    """Return the rows whose `place` value is not the minimum for their `key`, with that minimum as `leader`."""
    leaders = (
        rows.groupBy(key)
        .agg(F.min(place).alias("leader"), F.count("*").alias("_rows"))
        .filter("_rows > 1")
    )
    return skew_join(rows, leaders.drop("_rows"), [key], "inner").filter(
        F.col(place) != F.col("leader")
    )
