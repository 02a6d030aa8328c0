"""Streaming jobs that incrementally update the landmark register and the restaurant table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.functions.text import has_text
from waymark.operators.columns import conform_to_schema
from waymark.operators.dedup import first_per_key, latest_per_key
from waymark.plans import staging
from waymark.plans.quarantine import quarantine_records
from waymark.runtime import cached
from waymark.sources import listings, payloads
from waymark.sources.inputs import stream_input
from waymark.sources.merging import SummaryTable
from waymark.sources.tables import Lake, TableSpec
from waymark.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    LAYER,
    StreamOptions,
    decode_batch,
    run_stream,
)

LANDMARK_REGISTER_SCHEMA = {
    "city": "string",
    "landmark_name": "string",
    "first_seen": "timestamp_ntz",
    "last_seen": "timestamp_ntz",
    "sightings": "bigint",
    "first_category": "string",
    "first_payload_id": "bigint",
}
RESTAURANTS_SCHEMA = {
    "restaurant_source_id": "bigint",
    "city": "string",
    "restaurant_name": "string",
    "category": "string",
    "area": "string",
    "longitude": "double",
    "latitude": "double",
    "file_name": "string",
    "record_number": "int",
}


def _aggregate_sightings(rows: DataFrame) -> DataFrame:
    aggregated_df = rows.groupBy("city", "landmark_name").agg(
        F.expr("min(struct(first_seen, first_payload_id, first_category)) AS first"),
        F.expr("max(last_seen) AS last_seen"),
        F.expr("sum(sightings) AS sightings"),
    )
    return aggregated_df.select(
        "city", "landmark_name", "first.*", "last_seen", "sightings"
    )


LANDMARK_REGISTER = SummaryTable(
    TableSpec(LAYER, "landmark_register", LANDMARK_REGISTER_SCHEMA),
    _aggregate_sightings,
)
LIVE_RESTAURANTS = SummaryTable(
    TableSpec(LAYER, "restaurants", RESTAURANTS_SCHEMA),
    lambda rows: latest_per_key(
        rows, list(staging.RESTAURANTS.grain), ["file_name", "record_number"]
    ),
)


def register_sightings(lake: Lake, batch: DataFrame, batch_number: int) -> None:
    """Merge a batch's landmark sightings into the register.

    Replaying a batch would double-count sightings, so the batch number is committed atomically with its rows.
    """
    if batch_number == LANDMARK_REGISTER.table(lake).properties.get("last_batch"):
        return
    keys = ["city", "landmark_name"]
    landmarks_df = staging.normalize_landmark_key(
        payloads.flatten(decode_batch(batch, payloads.RESULTS))
    )
    valid_df = landmarks_df.filter(has_text("city") & has_text("landmark_name"))
    sightings_df = first_per_key(
        valid_df, [*keys, "payload_id"], ["position"]
    ).selectExpr(
        *keys,
        "ingested_at AS first_seen",
        "ingested_at AS last_seen",
        "1L AS sightings",
        "category AS first_category",
        "payload_id AS first_payload_id",
    )
    LANDMARK_REGISTER.add(lake, sightings_df, last_batch=batch_number)


def merge_restaurant_files(lake: Lake, batch: DataFrame) -> None:
    """Upsert a batch of CSV files by key, keeping the last record of the greatest file name regardless of arrival order."""
    with cached(listings.parse_exports(batch, listings.RESTAURANTS)) as parsed_df:
        quarantine_records(lake, listings.RESTAURANTS, parsed_df)
        valid_df = conform_to_schema(
            staging.normalize_restaurants(parsed_df.filter("reason IS NULL")),
            RESTAURANTS_SCHEMA,
        )
        LIVE_RESTAURANTS.add(lake, valid_df)


def stream_new_landmarks(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Maintain the first-seen time, last-seen time and sighting count of each landmark per city."""
    lake = Lake(spark, output)
    stream = stream_input(spark, folder, "bronze_landmarks", options.files_per_batch)
    run_stream(
        lake,
        LANDMARK_REGISTER.spec.name,
        stream,
        partial(register_sightings, lake),
        options,
    )
    return LANDMARK_REGISTER.read(lake).drop("first_payload_id")


def stream_restaurant_upsert(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Seed the table from the staged restaurants and upsert CSV files as they arrive, avoiding a full reload."""
    lake = Lake(spark, output)
    if not LIVE_RESTAURANTS.table(lake).properties.get("seeded"):
        LIVE_RESTAURANTS.add(
            lake, staging.RESTAURANTS.latest(spark, folder), seeded=True
        )
    stream = stream_input(spark, folder, "listing_files", options.files_per_batch)
    run_stream(
        lake,
        LIVE_RESTAURANTS.spec.name,
        stream,
        lambda batch, _: merge_restaurant_files(lake, batch),
        options,
    )
    return LIVE_RESTAURANTS.read(lake).drop("record_number")
