"""The city mart: one profile per destination."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.functions.text import has_text
from waymark.functions.times import timestamp_ntz_lit
from waymark.operators.dedup import latest_per_key
from waymark.operators.joins import align_on_key
from waymark.plans import staging

NAME = "city_destination_profile"
INPUT_MODELS = (staging.DAILY, staging.CURRENT, staging.LANDMARKS, staging.RESTAURANTS)


def read_staged_inputs(spark: SparkSession, folder: str) -> list[DataFrame]:
    """As much of the four staging models as `destination_profiles` needs, straight from an input folder.

    The furthest forecast is the same with or without repeats, and counts need only the distinct keys, so this
    spares most of the models' sorting and shuffling.
    """
    daily, current, landmarks, restaurants = (
        model.clean(model.read(spark, folder)) for model in INPUT_MODELS
    )
    return [
        daily,
        staging.CURRENT.deduplicate(current),
        landmarks.select(*staging.LANDMARKS.grain).distinct(),
        restaurants.select(*staging.RESTAURANTS.grain).distinct(),
    ]


def get_furthest_forecasts(daily: DataFrame) -> DataFrame:
    """Return each city's forecast for its latest forecast date, which is usually not today."""
    return latest_per_key(
        daily, ["city"], ["daily_date", "ingested_at", "daily_id"]
    ).selectExpr(
        "city",
        "daily_date",
        "max_temp AS daily_max_temp_c",
        "min_temp AS daily_min_temp_c",
        "max_wind_speed",
    )


def count_by_city(df: DataFrame, count_col: str) -> DataFrame:
    """Return the row count per city in a column named `count_col`."""
    return df.groupBy("city").agg(F.count("*").alias(count_col))


def build_destination_profiles(
    daily: DataFrame, current: DataFrame, landmarks: DataFrame, restaurants: DataFrame
) -> DataFrame:
    """Build one row per city with its furthest forecast, current conditions, and landmark and restaurant counts.

    A city is included only if it has a forecast, a landmark or a restaurant. Staged city names are joined on
    exact match, so each spelling gets its own row; `analytics.cities.build_unified_profiles` merges them.
    """
    base_dfs = [
        get_furthest_forecasts(daily),
        count_by_city(landmarks, "landmark_count"),
        count_by_city(restaurants, "restaurant_count"),
    ]
    conditions = current.selectExpr(
        "city", "temperature AS current_temp_c", "humidity AS current_humidity_pct"
    )
    return (
        align_on_key("city", base_dfs, [conditions])
        .filter(has_text("city"))
        .selectExpr(
            "city",
            "daily_date",
            "daily_max_temp_c",
            "daily_min_temp_c",
            "max_wind_speed",
            "current_temp_c",
            "current_humidity_pct",
            "coalesce(landmark_count, 0) AS landmark_count",
            "coalesce(restaurant_count, 0) AS restaurant_count",
        )
    )


def build_mart(inputs: list[DataFrame], run_time: datetime) -> DataFrame:
    """Build the mart table from the staged `inputs`, with the run time as `profile_built_at`."""
    return build_destination_profiles(*inputs).withColumn(
        "profile_built_at", timestamp_ntz_lit(run_time)
    )
