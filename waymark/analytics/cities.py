"""Reports with one row per city."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waymark.functions.geo import is_valid_position
from waymark.functions.text import fold, has_text
from waymark.operators.components import add_connected_component
from waymark.operators.dedup import first_per_key, latest_per_key
from waymark.operators.joins import align_on_key, skew_join, union_all
from waymark.operators.ordering import add_exclusive_running_sum
from waymark.operators.proximity import find_nearest_within_radius
from waymark.plans import mart, staging
from waymark.runtime import checkpoint
from waymark.sources.http import SEARCH_RADIUS_M
from waymark.sources.inputs import DEFAULT_RUN_TIME, read_input

MILD_HIGH_C = (18, 30)
RANKED_MEASURES = ("landmark_count", "restaurant_count", "mild_days")


def is_in_coming_week(today: date) -> Column:
    """Return a predicate matching staged daily forecasts for today and the next six days."""
    return F.col("daily_date").between(today, today + timedelta(days=6))


def assign_nearest_city(
    places: DataFrame, place_id: str, locations: DataFrame
) -> DataFrame:
    """Add the nearest listed `city` and its `distance_m`, dropping places with no city within the search radius."""
    cities = locations.selectExpr("city", "lat AS latitude", "lon AS longitude")
    return find_nearest_within_radius(
        places, cities, SEARCH_RADIUS_M, place_id, "city"
    ).drop("nearness_rank")


def with_city_key(rows: DataFrame, aliases: DataFrame) -> DataFrame:
    """Replace `city` with the canonical key shared by all its spellings.

    Each name is normalised, then looked up in the alias table once (not transitively). An alias with several
    targets resolves to the lexicographically smallest.
    """
    alias_lookup = (
        aliases.select(fold("alias").alias("city"), fold("city").alias("target"))
        .filter(has_text("city") & has_text("target"))
        .groupBy("city")
        .agg(F.min("target").alias("target"))
    )
    normalised = rows.withColumn("city", fold("city"))
    return (
        skew_join(normalised, alias_lookup, ["city"])
        .withColumn("city", F.coalesce("target", "city"))
        .drop("target")
    )


def build_unified_profiles(
    daily: DataFrame,
    current: DataFrame,
    landmarks: DataFrame,
    restaurants: DataFrame,
    aliases: DataFrame,
) -> DataFrame:
    """Build the city mart with one row per canonical city key, deduplicating places across city spellings."""
    canonicalise = partial(with_city_key, aliases=aliases)
    profiles = mart.build_destination_profiles(
        canonicalise(daily),
        latest_per_key(
            canonicalise(current), ["city"], ["ingested_at", "current_weather_id"]
        ),
        canonicalise(landmarks).select("city", "landmark_name").distinct(),
        canonicalise(restaurants).select("city", "restaurant_source_id").distinct(),
    )
    return profiles.withColumnRenamed("city", "city_key").drop(
        "max_wind_speed", "current_humidity_pct"
    )


def build_alias_suggestions(
    restaurants: DataFrame, locations: DataFrame, aliases: DataFrame
) -> DataFrame:
    """For each spelling that is neither a listed city nor an alias, suggest its restaurants' most common nearest city."""
    known_names = union_all(
        [
            locations.select(fold("city").alias("folded")),
            aliases.select(fold("alias").alias("folded")),
        ]
    )
    spellings = restaurants.filter(has_text("city")).select(
        "restaurant_row_id",
        "latitude",
        "longitude",
        F.col("city").alias("spelling"),
        fold("city").alias("folded"),
    )
    unmatched = skew_join(
        spellings, known_names.distinct(), ["folded"], "left_anti"
    ).drop("folded")
    votes = (
        assign_nearest_city(unmatched, "restaurant_row_id", locations)
        .groupBy("spelling", F.col("city").alias("suggested_city"))
        .agg(F.count("*").alias("votes"))
    )
    suggestions = first_per_key(
        votes, ["spelling"], [F.desc("votes"), "suggested_city"]
    )
    restaurant_counts = unmatched.groupBy("spelling").agg(
        F.count("*").alias("restaurants")
    )
    return restaurant_counts.join(suggestions, "spelling", "left").fillna({"votes": 0})


def rank_destinations(profiles: DataFrame, daily: DataFrame, today: date) -> DataFrame:
    """Rank cities by landmarks, restaurants and mild days in the coming week.

    For each measure, a city scores one point per city with a lower value. Cities with equal points share a rank.
    """
    mild_days = mart.count_by_city(
        daily.filter(
            is_in_coming_week(today) & F.col("max_temp").between(*MILD_HIGH_C)
        ),
        "mild_days",
    )
    cities = checkpoint(
        profiles.join(mild_days, "city", "left")
        .select("city", *RANKED_MEASURES)
        .fillna(0)
    )
    unpivoted = cities.unpivot(
        cities.columns, list(RANKED_MEASURES), "measure", "value"
    )
    # Counts that sum to n have at most sqrt(2n) distinct values, so the window partitions stay small.
    measure_window = Window.partitionBy("measure").orderBy("value")
    points_by_value = (
        unpivoted.groupBy("measure", "value")
        .count()
        .select(
            "measure",
            "value",
            (F.sum("count").over(measure_window) - F.col("count")).alias("beaten"),
        )
    )
    scored = checkpoint(
        skew_join(unpivoted, points_by_value, ["measure", "value"])
        .groupBy(*cities.columns)
        .agg(F.sum("beaten").alias("points"))
    )
    rank_offsets = add_exclusive_running_sum(
        scored.groupBy("points").count(), "count", [F.desc("points")], "ahead"
    )
    return skew_join(
        scored,
        rank_offsets.selectExpr("points", "ahead + 1 AS destination_rank"),
        ["points"],
    )


def group_cities_by_shared_landmarks(landmarks: DataFrame) -> DataFrame:
    """Group cities into connected components, linking those that list a landmark with the same name and position."""
    landmark_key = ["landmark_name", "latitude", "longitude"]
    city_landmarks = checkpoint(
        landmarks.filter(has_text("city")).select(
            "city",
            *landmark_key,
            (has_text("landmark_name") & is_valid_position()).alias("is_sight"),
        )
    )
    # A landmark's owner is the first city by name that lists it. Linking only to the owner avoids all-pairs edges.
    owners = (
        city_landmarks.filter("is_sight")
        .groupBy(*landmark_key)
        .agg(F.min("city").alias("owner"))
    )
    edges = skew_join(city_landmarks.filter("is_sight"), owners, landmark_key).select(
        "city", "owner"
    )
    cities = align_on_key(
        "city",
        [
            city_landmarks.groupBy("city").agg(
                F.count_if("is_sight").alias("city_sights")
            )
        ],
        [mart.count_by_city(owners.selectExpr("owner AS city"), "owned_sights")],
    )
    city_regions = checkpoint(add_connected_component(cities, "city", edges, "region"))
    region_totals = city_regions.groupBy("region").agg(
        F.count("*").alias("region_cities"),
        F.expr("coalesce(sum(owned_sights), 0) AS region_sights"),
    )
    return skew_join(city_regions, region_totals, ["region"]).select(
        "city", "region", "region_cities", "city_sights", "region_sights"
    )


def city_profile_unified(spark: SparkSession, folder: str) -> DataFrame:
    """Build the city mart with Arabic, Latin and upper-case spellings merged using the alias table."""
    return build_unified_profiles(
        *mart.read_staged_inputs(spark, folder),
        read_input(spark, folder, "city_aliases"),
    )


def suggest_city_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest aliases for unknown city spellings based on their restaurants' coordinates."""
    locations = read_input(spark, folder, "city_locations")
    aliases = read_input(spark, folder, "city_aliases")
    return build_alias_suggestions(
        staging.RESTAURANTS.latest(spark, folder), locations, aliases
    )


def destination_ranking(
    spark: SparkSession, folder: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Rank all destinations by a combined score for landmarks, restaurants and the coming week's weather."""
    profiles = mart.build_destination_profiles(*mart.read_staged_inputs(spark, folder))
    return rank_destinations(
        profiles, staging.DAILY.latest(spark, folder), run_time.date()
    )


def travel_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Group cities whose search areas share landmarks into regions, counting each landmark once per region."""
    return group_cities_by_shared_landmarks(staging.LANDMARKS.latest(spark, folder))
