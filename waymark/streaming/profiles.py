"""Incremental maintenance of the city mart directly from the payload streams.

All profile state is monotonic: the forecast and conditions only advance to later arrivals, and the set of landmark
names only grows. Stored and incoming rows are therefore merged by taking the maximum of each column and the distinct
names, which is idempotent on replay and independent of batch order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waymark.functions.text import has_text
from waymark.operators.joins import align_on_key
from waymark.plans import mart, staging
from waymark.runtime import ensure_parallelism
from waymark.sources import payloads
from waymark.sources.merging import SummaryTable
from waymark.sources.tables import Lake, TableSpec
from waymark.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    LAYER,
    StreamOptions,
    read_combined_payload_stream,
    decode_batch,
    of_feed,
    run_stream,
)

LANDMARK_NAMES_SCHEMA = {"city": "string", "landmark_name": "string"}
CITY_PROFILES_SCHEMA = {
    "city": "string",
    "forecast": (
        "struct<date:date,ingested_at:timestamp_ntz,payload_id:bigint,position:int,"
        "temp_max:double,temp_min:double,wind_speed_max:double>"
    ),
    "conditions": "struct<ingested_at:timestamp_ntz,payload_id:bigint,temperature:double,humidity:double>",
    "restaurant_count": "bigint",
}
SEEN_LANDMARK_NAMES = SummaryTable(
    TableSpec(LAYER, "landmark_names", LANDMARK_NAMES_SCHEMA),
    lambda df: df.select(*LANDMARK_NAMES_SCHEMA).distinct(),
)
CITY_PROFILES = SummaryTable(
    TableSpec(LAYER, "city_profiles", CITY_PROFILES_SCHEMA),
    lambda df: align_on_key("city", [df]),
)


def update_profiles(lake: Lake, batch: DataFrame) -> None:
    """Merge a batch from both feeds into the city profile and landmark name tables."""
    places_df = payloads.flatten(
        decode_batch(of_feed(batch, "landmarks"), payloads.RESULTS)
    )
    SEEN_LANDMARK_NAMES.add(
        lake, staging.normalize_landmark_key(places_df).filter(has_text("city"))
    )

    forecast_sql = "struct(day.date, ingested_at, payload_id, position, day.temp_max, day.temp_min, day.wind_speed_max)"
    conditions_sql = "struct(ingested_at, payload_id, now.temperature, now.humidity)"
    decoded_df = payloads.decode_blocks(
        ensure_parallelism(of_feed(batch, "weather"), "id"),
        [payloads.DAILY, payloads.CURRENT],
    )
    weather_df = decoded_df.selectExpr(
        "trim(city) AS city",
        f"CAST(array_max(transform(daily, (day, position) -> {forecast_sql})) AS {CITY_PROFILES_SCHEMA['forecast']}) AS forecast",
        f"CAST(array_max(transform(current, now -> {conditions_sql})) AS {CITY_PROFILES_SCHEMA['conditions']}) AS conditions",
    )
    CITY_PROFILES.add(lake, weather_df.filter(has_text("city")))


def read_profiles(lake: Lake) -> DataFrame:
    """Read the stored profiles in the mart schema, excluding cities that only have current conditions."""
    return (
        align_on_key(
            "city",
            [
                CITY_PROFILES.read(lake),
                mart.count_by_city(SEEN_LANDMARK_NAMES.read(lake), "landmark_count"),
            ],
        )
        .dropna("all", subset=["forecast", "landmark_count", "restaurant_count"])
        .selectExpr(
            "city",
            "forecast.date AS daily_date",
            "forecast.temp_max AS daily_max_temp_c",
            "forecast.temp_min AS daily_min_temp_c",
            "forecast.wind_speed_max AS max_wind_speed",
            "conditions.temperature AS current_temp_c",
            "conditions.humidity AS current_humidity_pct",
            "coalesce(landmark_count, 0) AS landmark_count",
            "coalesce(restaurant_count, 0) AS restaurant_count",
        )
    )


def stream_city_profile(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Maintain the city mart from both payload streams and the staged restaurants."""
    lake = Lake(spark, output)
    if not CITY_PROFILES.table(lake).properties.get("seeded"):
        restaurants_df = staging.RESTAURANTS.latest(spark, folder).filter(
            has_text("city")
        )
        CITY_PROFILES.add(
            lake, mart.count_by_city(restaurants_df, "restaurant_count"), seeded=True
        )
    stream = read_combined_payload_stream(spark, folder, options)
    run_stream(
        lake,
        CITY_PROFILES.spec.name,
        stream,
        lambda batch, _: update_profiles(lake, batch),
        options,
    )
    return read_profiles(lake)
