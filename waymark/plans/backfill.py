"""Backfill tables from the full payload log, ignoring the incremental refresh's one-day lookback."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waymark import schemas
from waymark.operators.columns import conform_to_schema
from waymark.operators.dedup import latest_per_key
from waymark.plans.quarantine import decode_input, run_with_quarantine
from waymark.sources import payloads
from waymark.sources.tables import Lake

LAYER = "backfill"


def _without_id(schema: schemas.Schema) -> schemas.Schema:
    return {name: dtype for name, dtype in schema.items() if name != "id"}


DAILY_SCHEMA = {
    **_without_id(schemas.DAILY),
    "rain_sum": "double",
    "showers_sum": "double",
    "snowfall_sum": "double",
    "daylight_duration": "double",
    "sunset": "timestamp_ntz",
}
HOURLY_SCHEMA = {**_without_id(schemas.HOURLY), "payload_id": "bigint"}
CURRENT_SCHEMA = {**_without_id(schemas.CURRENT), "payload_id": "bigint"}
LANDMARKS_SCHEMA = {**_without_id(schemas.LANDMARKS), "days_seen": "bigint"}


def newest_daily_forecasts(decoded: DataFrame) -> DataFrame:
    """Return the latest ingested forecast per city and date, including fields that the incremental refresh skips."""
    return conform_to_schema(
        latest_per_key(
            payloads.flatten(decoded), ["city", "date"], payloads.ARRIVAL_ORDER_COLUMNS
        ),
        DAILY_SCHEMA,
    )


def newest_hourly_forecasts(decoded: DataFrame) -> DataFrame:
    """Return the latest ingested forecast per city and hour."""
    forecasts = conform_to_schema(
        payloads.flatten(decoded), {**HOURLY_SCHEMA, "position": "int"}
    )
    return latest_per_key(
        forecasts, ["city", "date"], payloads.ARRIVAL_ORDER_COLUMNS
    ).drop("position")


def daily_observations(decoded: DataFrame) -> DataFrame:
    """Return the latest observation per city and ingestion date."""
    latest = latest_per_key(
        payloads.flatten(decoded),
        ["city", F.to_date("ingested_at")],
        payloads.ARRIVAL_ORDER_COLUMNS,
    )
    return conform_to_schema(latest, CURRENT_SCHEMA)


def landmark_catalogue(decoded: DataFrame) -> DataFrame:
    """Return the latest record per city and landmark, with the number of days it appeared."""
    keys = ["city", "landmark_name"]
    # Deduplicate to one row per landmark and day to bound the size of the window partitions below.
    daily_latest = latest_per_key(
        payloads.flatten(decoded),
        [*keys, F.to_date("ingested_at")],
        payloads.ARRIVAL_ORDER_COLUMNS,
    )
    with_days_seen = daily_latest.withColumn(
        "days_seen", F.count("*").over(Window.partitionBy(*keys))
    )
    return conform_to_schema(
        latest_per_key(with_days_seen, keys, ["ingested_at"]), LANDMARKS_SCHEMA
    )


def _rebuild_table(
    lake: Lake,
    folder: str,
    name: str,
    block: payloads.PayloadBlock,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    table = lake.table(LAYER, name)
    decoded = decode_input(lake.spark, folder, block)
    return run_with_quarantine(
        lake, block, decoded, lambda df: table.overwrite(transform(df))
    ).read()


def backfill_daily_weather(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Rebuild the daily forecast table from the full log, adding rain, snow, daylight and sunset columns."""
    return _rebuild_table(
        Lake(spark, output),
        folder,
        "daily_weather",
        payloads.DAILY_EXTENDED,
        newest_daily_forecasts,
    )


def backfill_hourly_weather(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Rebuild the hourly forecast table from the full log."""
    return _rebuild_table(
        Lake(spark, output),
        folder,
        "hourly_weather",
        payloads.HOURLY,
        newest_hourly_forecasts,
    )


def backfill_current_weather(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Rebuild the weather observation history table from the full log."""
    return _rebuild_table(
        Lake(spark, output),
        folder,
        "current_weather",
        payloads.CURRENT,
        daily_observations,
    )


def backfill_landmarks(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Rebuild the landmark catalogue table from the full log."""
    return _rebuild_table(
        Lake(spark, output), folder, "landmarks", payloads.RESULTS, landmark_catalogue
    )
