"""Approximate aggregates from mergeable sketches, for queries whose exact result would shuffle every distinct value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waymark.analytics.weather import filter_valid_hourly
from waymark.functions.text import empty_to_null, has_text
from waymark.operators.joins import union_all
from waymark.plans import staging
from waymark.plans.publish import PUBLISHED_NAMES
from waymark.runtime import checkpoint
from waymark.sources.inputs import read_input

# 2^14 registers give distinct counts a standard error of 0.8%.
HLL_PRECISION_BITS = 14
# The rank error of a quantile is at most 1 / QUANTILE_ACCURACY of the row count.
QUANTILE_ACCURACY = 1_000
# Minimum share of named restaurants that must use a name for it to count as a chain.
MIN_CHAIN_SHARE = 0.0015


def _hll_sketch_sql(*columns: str) -> str:
    """Build SQL for a HyperLogLog sketch over columns of any type, skipping rows where any of them is null."""
    all_not_null = " AND ".join(f"`{name}` IS NOT NULL" for name in columns)
    hash_sql = f"xxhash64({', '.join(f'`{name}`' for name in columns)})"
    return f"hll_sketch_agg(IF({all_not_null}, {hash_sql}, NULL), {HLL_PRECISION_BITS})"


def profile_columns(rows: DataFrame) -> DataFrame:
    """Compute exact row and null counts and an approximate distinct count for each column in a single pass."""
    profile_exprs = [
        f"""struct('{name}' AS column_name, count(*) AS row_count, count_if(`{name}` IS NULL) AS null_count,
            hll_sketch_estimate({_hll_sketch_sql(name)}) AS approx_distinct)"""
        for name in rows.columns
    ]
    return rows.selectExpr(f"array({', '.join(profile_exprs)}) AS profiles").selectExpr(
        "inline(profiles)"
    )


def estimate_distinct_landmarks(sightings: DataFrame) -> DataFrame:
    """Estimate daily, trailing 7-day and cumulative distinct landmark counts for each ingestion day."""
    landmark_key = ["landmark_name", "latitude", "longitude"]
    daily_sketches = (
        sightings.dropna(subset=["ingested_at", *landmark_key])
        .withColumn("landmark_name", F.trim("landmark_name"))
        .groupBy(F.to_date("ingested_at").alias("day"))
        .agg(
            F.count("*").alias("sightings"),
            F.expr(f"{_hll_sketch_sql(*landmark_key)} AS places"),
        )
        .withColumn("day_number", F.unix_date("day"))
    )

    def estimate_rolling_distinct(start_offset: int) -> Column:
        # An unpartitioned window is safe here because there is only one sketch per calendar day.
        window = Window.orderBy("day_number").rangeBetween(start_offset, 0)
        return F.hll_sketch_estimate(F.hll_union_agg("places").over(window))

    return daily_sketches.select(
        "day",
        "sightings",
        F.hll_sketch_estimate("places").alias("places_day"),
        estimate_rolling_distinct(-6).alias("places_7_days"),
        estimate_rolling_distinct(Window.unboundedPreceding).alias("places_to_date"),
    )


def estimate_temperature_quantiles(hourly: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of hourly temperature per city and overall (null city)."""
    return (
        filter_valid_hourly(hourly)
        .filter("temp IS NOT NULL")
        .rollup("city")
        .agg(
            F.count("*").alias("hours"),
            F.percentile_approx("temp", [0.05, 0.5, 0.95], QUANTILE_ACCURACY).alias(
                "p"
            ),
        )
        .selectExpr("city", "hours", "p[0] AS p05", "p[1] AS p50", "p[2] AS p95")
    )


def find_restaurant_chains(restaurants: DataFrame) -> DataFrame:
    """Find names shared by at least 0.15% of named restaurants, with branch counts and approximate city counts."""
    named_restaurants = checkpoint(
        restaurants.filter(has_text("restaurant_name")).select(
            F.lower("restaurant_name").alias("chain_name"),
            empty_to_null("city").alias("city"),
        )
    )
    # At most 1 / MIN_CHAIN_SHARE names can qualify, which bounds the broadcast size and the number of sketches.
    chains = (
        named_restaurants.groupBy("chain_name")
        .count()
        .filter(F.col("count") >= MIN_CHAIN_SHARE * named_restaurants.count())
    )
    return (
        named_restaurants.join(F.broadcast(chains), "chain_name", "left_semi")
        .groupBy("chain_name")
        .agg(
            F.count("*").alias("approx_branches"),
            F.expr(f"hll_sketch_estimate({_hll_sketch_sql('city')}) AS approx_cities"),
        )
    )


def approx_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Report null counts and approximate distinct counts for every column of the six operational tables."""
    return union_all(
        profile_columns(read_input(spark, folder, table)).selectExpr(
            f"'{table}' AS table_name", "*"
        )
        for table in PUBLISHED_NAMES
    )


def approx_landmark_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct landmarks found per day, per trailing week and to date."""
    return estimate_distinct_landmarks(read_input(spark, folder, "silver_landmarks"))


def approx_temperature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate hourly temperature percentiles per city and overall."""
    return estimate_temperature_quantiles(staging.HOURLY.latest(spark, folder))


def approx_restaurant_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Identify large restaurant chains by name frequency."""
    return find_restaurant_chains(staging.RESTAURANTS.latest(spark, folder))
