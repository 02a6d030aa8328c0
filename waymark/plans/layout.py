"""Table definitions for the lake, and helpers to seed a new lake from an input folder."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from waymark import schemas
from waymark.sources.inputs import input_path
from waymark.sources.tables import Lake, Table, TableSpec

QUARANTINE_LAYER = "quarantine"
WAREHOUSE_LAYER = "warehouse"

# Each table is partitioned by the date that its refresh uses to filter or overwrite rows.
BY_INGEST_DAY = "to_date(ingested_at)"
BY_FORECAST_DAY = "to_date(date)"

BRONZE_WEATHER = TableSpec("bronze", "bronze_weather", schemas.PAYLOADS, BY_INGEST_DAY)
BRONZE_LANDMARKS = TableSpec(
    "bronze", "bronze_landmarks", schemas.PAYLOADS, BY_INGEST_DAY
)
BRONZE_HOTELS = TableSpec("bronze", "bronze_hotels", schemas.HOTELS)
BRONZE_RESTAURANTS = TableSpec("bronze", "bronze_restaurants", schemas.RESTAURANTS)

SILVER_DAILY = TableSpec("silver", "silver_daily", schemas.DAILY, BY_FORECAST_DAY)
SILVER_HOURLY = TableSpec("silver", "silver_hourly", schemas.HOURLY, BY_FORECAST_DAY)
SILVER_CURRENT = TableSpec("silver", "silver_current", schemas.CURRENT, BY_INGEST_DAY)
SILVER_LANDMARKS = TableSpec(
    "silver", "silver_landmarks", schemas.LANDMARKS, BY_INGEST_DAY
)

PAYLOAD_TABLES = {"weather": BRONZE_WEATHER, "landmarks": BRONZE_LANDMARKS}
SNAPSHOT_TABLES = {"restaurants": BRONZE_RESTAURANTS, "hotels": BRONZE_HOTELS}
BRONZE_TABLES = (*PAYLOAD_TABLES.values(), *SNAPSHOT_TABLES.values())
SILVER_TABLES = (SILVER_DAILY, SILVER_HOURLY, SILVER_CURRENT, SILVER_LANDMARKS)


def open_lake(
    spark: SparkSession, folder: str, output: str | None, specs: Iterable[TableSpec]
) -> Lake:
    """Open the lake at `output`, seeding each missing table in `specs` with a copy of its input table."""
    lake = Lake(spark, output)
    for spec in specs:
        lake.table(spec.layer, spec.name).create(
            spec, input_path(folder, spec.name), schemas.INPUTS[spec.name]
        )
    return lake


def last_id(table: Table, column: str = "id") -> int:
    """Return the table's id high-water mark. Jobs commit it with their rows, so the table is scanned only once."""
    if "last_id" in table.properties:
        return table.properties["last_id"]
    return table.read().agg(F.max(column)).first()[0] or 0
