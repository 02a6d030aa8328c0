"""Land the two API feeds in bronze, storing at most one payload per configured city and calendar day."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark import schemas
from waymark.functions.times import timestamp_ntz_lit
from waymark.operators.dedup import first_per_key
from waymark.operators.joins import skew_join, union_all
from waymark.operators.ordering import zip_with_index
from waymark.plans.layout import (
    BRONZE_LANDMARKS,
    BRONZE_WEATHER,
    PAYLOAD_TABLES,
    QUARANTINE_LAYER,
    last_id,
    open_lake,
)
from waymark.runtime import checkpoint, run_concurrently
from waymark.sources import http
from waymark.sources.inputs import DEFAULT_RUN_TIME, read_input
from waymark.sources.merging import upsert
from waymark.sources.tables import Lake, TableSpec, days

SOURCE_LABELS = {"weather": "forecast-api", "landmarks": "places-api"}

REPLAY_ACCESS_KEY = "recorded-answers"
"""Placeholder access key for the places API, used when replaying recorded responses."""

RESPONSE_LOG = TableSpec(
    "bronze", "api_responses", schemas.RESPONSES, "to_date(answered_at)"
)

FAILURES_SCHEMA = {
    "feed": "string",
    "city": "string",
    "day": "date",
    "failed_tries": "bigint",
    "transport_errors": "bigint",
    "last_status": "int",
    "first_failed_at": "timestamp_ntz",
    "recovered": "boolean",
}


def failures_table_spec(feed: str) -> TableSpec:
    """Return the spec of the quarantine table for a feed's failed requests."""
    return TableSpec(QUARANTINE_LAYER, f"{feed}_requests", FAILURES_SCHEMA, "day")


@dataclass(frozen=True)
class LoadResult:
    """Result of one ingestion task: its bronze table before and after the load, the rows written, and counts."""

    before: DataFrame
    after: DataFrame
    written: DataFrame
    rows_written: int
    rows_failed: int
    files_rejected: int = 0


def _filter_pending(
    city_days: DataFrame, locations: DataFrame, stored: DataFrame
) -> DataFrame:
    """Filter one-per-city-and-day rows to configured cities with no payload that day, adding `lat` and `lon`."""
    stored_days = stored.selectExpr("city", "to_date(ingested_at) AS day").distinct()
    return city_days.join(stored_days, ["city", "day"], "left_anti").join(
        locations, "city"
    )


def get_first_successful_responses(
    answers: DataFrame, locations: DataFrame, stored: DataFrame
) -> DataFrame:
    """Return the earliest HTTP 200 response for each configured city and day that has no stored payload."""
    successes = answers.filter("status = 200").withColumn(
        "day", F.to_date("answered_at")
    )
    earliest = first_per_key(successes, ["city", "day"], ["answered_at", "response_id"])
    return _filter_pending(earliest, locations, stored)


def failed_tries(
    answers: DataFrame, locations: DataFrame, stored: DataFrame
) -> DataFrame:
    """Summarize a feed's failed attempts before any success, per configured city and day with no stored payload."""
    keys = ["feed", "city", "day"]
    attempts = answers.selectExpr(
        "feed",
        "city",
        "to_date(answered_at) AS day",
        "struct(answered_at, response_id, status) AS attempt",
    )
    first_successes = (
        attempts.filter("attempt.status = 200")
        .groupBy(*keys)
        .agg(F.min("attempt").alias("success"))
    )
    summary = (
        skew_join(
            attempts.filter("NOT attempt.status <=> 200").distinct(),
            first_successes,
            keys,
        )
        .filter("success IS NULL OR attempt < success")
        .groupBy(*keys)
        .agg(
            F.expr("count(*) AS failed_tries"),
            F.expr("count_if(attempt.status IS NULL) AS transport_errors"),
            F.expr("max(attempt).status AS last_status"),
            F.expr("min(attempt.answered_at) AS first_failed_at"),
            F.expr("bool_or(success IS NOT NULL) AS recovered"),
        )
    )
    return _filter_pending(summary, locations, stored).selectExpr(*FAILURES_SCHEMA)


def land_responses(
    lake: Lake, feed: str, locations: DataFrame, responses: DataFrame
) -> LoadResult:
    """Append a feed's pending payloads to its bronze table unmodified, and quarantine its failed requests.

    Failures are written first: once a day has landed it is no longer pending, so a rerun could not report them.
    """
    table = lake.ensure(PAYLOAD_TABLES[feed])
    before = table.read()
    feed_responses = responses.filter(F.col("feed") == feed).withColumn(
        "ingested_at", F.col("answered_at")
    )
    affected_partitions = table.partitions_of(feed_responses)
    stored = table.read(affected_partitions)

    def quarantine_failures() -> int:
        failures = checkpoint(failed_tries(feed_responses, locations, stored))
        upsert(lake.ensure(failures_table_spec(feed)), failures, ["city", "day"])
        return failures.agg(F.sum("failed_tries")).first()[0] or 0

    def select_new_payloads() -> DataFrame:
        pending = get_first_successful_responses(
            feed_responses, locations, stored
        ).withColumn("source", F.lit(SOURCE_LABELS[feed]))
        columns = [
            "city",
            "lat AS latitude",
            "lon AS longitude",
            "ingested_at",
            "source",
            "body AS raw_data",
        ]
        return checkpoint(pending.selectExpr(*columns))

    tasks = {
        "failures": quarantine_failures,
        "payloads": select_new_payloads,
        "ids": lambda: last_id(table),
    }
    rows_failed, new_payloads, previous_last_id = run_concurrently(
        lake.spark, tasks
    ).values()
    new_rows, rows_written = zip_with_index(
        new_payloads, "id", start=previous_last_id + 1
    )
    if rows_written:
        table.append(new_rows, last_id=previous_last_id + rows_written)
    appended = table.read(affected_partitions).filter(F.col("id") > previous_last_id)
    return LoadResult(before, table.read(), appended, rows_written, rows_failed)


def fetch_and_land(
    lake: Lake, service: http.ApiService, locations: DataFrame, run_time: datetime
) -> LoadResult:
    """Call the API for each configured city with no payload on the run date, then log and land the responses.

    A city whose request fails stays pending, so the next run retries it. The retry gets a higher response id, so it
    sorts after the failed attempt even if the run time is the same.
    """
    run_date_range = days(run_time.date(), run_time.date())
    landed_cities = (
        lake.ensure(PAYLOAD_TABLES[service.feed])
        .read(run_date_range)
        .select("city")
        .distinct()
    )
    response_log = lake.ensure(RESPONSE_LOG)
    last_response_id = last_id(response_log, "response_id")
    fetched = checkpoint(
        http.fetch_responses(
            locations.join(landed_cities, "city", "left_anti"), service, run_time
        )
    )
    responses, response_count = zip_with_index(
        fetched, "response_id", start=last_response_id + 1
    )
    response_log.append(responses, last_id=last_response_id + response_count)
    return land_responses(
        lake, service.feed, locations, response_log.read(run_date_range)
    )


def find_pending_cities(
    locations: DataFrame, stored: DataFrame, run_date: date
) -> DataFrame:
    """Return configured cities with no payload on `run_date`, with their last prior ingestion time and lag in days."""
    history = stored.groupBy("city").agg(
        F.bool_or(F.to_date("ingested_at") == F.lit(run_date)).alias("stored_today"),
        F.max(
            F.when(
                F.col("ingested_at") < timestamp_ntz_lit(run_date), F.col("ingested_at")
            )
        ).alias("last_ingested_at"),
    )
    days_behind = F.datediff(F.lit(run_date), F.to_date("last_ingested_at"))
    return (
        locations.join(history, "city", "left")
        .filter("stored_today IS NOT TRUE")
        .select(
            "city", "lat", "lon", "last_ingested_at", days_behind.alias("days_behind")
        )
    )


def land_recorded_responses(lake: Lake, folder: str, feed: str) -> LoadResult:
    """Land a feed from the API responses recorded in an input folder."""
    locations = read_input(lake.spark, folder, "city_locations")
    return land_responses(
        lake, feed, locations, read_input(lake.spark, folder, "api_responses")
    )


def ingest_weather(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Land pending forecasts from the recorded responses, and return the appended bronze rows."""
    return land_recorded_responses(
        open_lake(spark, folder, output, [BRONZE_WEATHER]), folder, "weather"
    ).written


def ingest_landmarks(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    access_key: str = REPLAY_ACCESS_KEY,
) -> DataFrame:
    """Land pending place searches from the recorded responses, and return the appended bronze rows."""
    http.require_access_key(access_key)
    return land_recorded_responses(
        open_lake(spark, folder, output, [BRONZE_LANDMARKS]), folder, "landmarks"
    ).written


def fetch_live_feeds(
    spark: SparkSession,
    folder: str,
    services: Sequence[http.ApiService],
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Fetch and land all pending cities from each API sequentially, and report the outcome of each request."""
    lake = open_lake(
        spark, folder, output, [PAYLOAD_TABLES[service.feed] for service in services]
    )
    for service in services:
        fetch_and_land(
            lake, service, read_input(spark, folder, "city_locations"), run_time
        )
    responses = (
        lake.ensure(RESPONSE_LOG)
        .read()
        .filter(F.col("answered_at") == timestamp_ntz_lit(run_time))
    )
    return responses.selectExpr(
        "feed",
        "city",
        "answered_at",
        "status",
        "status <=> 200 AS landed",
        "IF(status <=> 200, NULL, body) AS error",
    )


def pending_locations(
    spark: SparkSession, folder: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the cities that each feed still needs to fetch on the run date."""
    locations = read_input(spark, folder, "city_locations")
    return union_all(
        find_pending_cities(
            locations, read_input(spark, folder, spec.name), run_time.date()
        ).selectExpr(f"'{feed}' AS feed", "*")
        for feed, spec in PAYLOAD_TABLES.items()
    )


def fetch_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Report failed requests for each pending feed, city and day, and whether a retry succeeded."""
    locations = read_input(spark, folder, "city_locations")
    responses = read_input(spark, folder, "api_responses")
    return union_all(
        failed_tries(
            responses.filter(F.col("feed") == feed),
            locations,
            read_input(spark, folder, spec.name),
        )
        for feed, spec in PAYLOAD_TABLES.items()
    )
