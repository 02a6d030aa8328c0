"""Test payload ingestion and snapshot reloads. Access keys and API responses are synthetic."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import (
    april_datetime,
    create_arrow_table,
    assert_same_rows,
    run_sql_definition,
    create_df,
    create_input_folder,
    to_sorted_rows,
    read_sample_rows,
)
from waymark import schemas
from waymark.plans import landing, layout, snapshots
from waymark.plans.ingestion import RecordedFeeds, ingest_all, ingestion_run
from waymark.plans.quarantine import record_quarantine_table
from waymark.runtime import ConcurrentStepsError
from waymark.sources import http, listings
from waymark.sources.inputs import DEFAULT_RUN_TIME

LOCATIONS = [("stored", 1.0, 1.0), ("retried", 2.0, 2.0), ("down", 3.0, 3.0)]
STORED_ROWS = [{"id": 2**40, "city": "stored", "ingested_at": april_datetime(22, 1)}]
FILES = [
    ("a.csv", "restaurants", "City\nGiza\nx,y\nLuxor"),
    ("b.csv", "hotels", "Name\nNile"),
]


def test_ingests_first_success_per_new_city_day_idempotently(spark, tmp_path, lake):
    responses = [
        (1, "weather", "stored", april_datetime(22, 2), 200, "again"),
        (2, "weather", "stored", april_datetime(21, 23), 200, None),
        (3, "weather", "retried", april_datetime(22, 1), 500, "oops"),
        (3, "weather", "retried", april_datetime(22, 1), 500, "oops"),
        (4, "weather", "retried", april_datetime(22, 2), None, None),
        (6, "weather", "retried", april_datetime(22, 2), 200, "second"),
        (5, "weather", "retried", april_datetime(22, 2), 200, "{cut off"),
        (7, "weather", "retried", april_datetime(22, 3), 503, "too late to matter"),
        (8, "weather", "down", april_datetime(22, 1), 429, "wait"),
        (9, "weather", "Down", april_datetime(22, 2), 200, "unlisted"),
        (10, "landmarks", "down", april_datetime(22, 2), 200, "other feed"),
    ]
    input_dir = create_input_folder(
        tmp_path,
        city_locations=LOCATIONS,
        api_responses=responses,
        bronze_weather=STORED_ROWS,
    )
    ingested_df = landing.ingest_weather(spark, input_dir, lake.root)
    assert_same_rows(
        ingested_df.drop("id"),
        [
            ("stored", 1.0, 1.0, april_datetime(21, 23), "forecast-api", None),
            ("retried", 2.0, 2.0, april_datetime(22, 2), "forecast-api", "{cut off"),
        ],
    )
    assert_same_rows(ingested_df.select("id"), [(2**40 + 1,), (2**40 + 2,)])
    assert landing.ingest_weather(spark, input_dir, lake.root).isEmpty()
    assert lake.ensure(layout.BRONZE_WEATHER).read().count() == 3
    assert_same_rows(
        lake.ensure(landing.failures_table_spec("weather")).read().drop("feed", "day"),
        [
            ("retried", 2, 1, None, april_datetime(22, 1), True),
            ("down", 1, 0, 429, april_datetime(22, 1), False),
        ],
    )


def test_blank_access_key_fails_before_any_write(spark, lake):
    with pytest.raises(ValueError, match="access key"):
        landing.ingest_landmarks(spark, "no such folder", lake.root, access_key=" ")
    assert not Path(lake.root).exists()


def test_live_fetch_requests_only_pending_cities(spark, lake):
    def fake_transport(url, timeout):
        if "lat=3.0" in url:
            raise TimeoutError(url)
        return 200, f"waited up to {timeout}"

    service = http.place_service(
        "https://places.invalid", "made-up-key", transport=fake_transport, tasks=2
    )
    locations_df = create_df(spark, schemas.LOCATIONS, LOCATIONS)
    lake.ensure(layout.BRONZE_LANDMARKS).append(
        create_df(spark, schemas.PAYLOADS, STORED_ROWS)
    )
    first_run = landing.fetch_and_land(
        lake, service, locations_df, april_datetime(22, 6)
    )
    second_run = landing.fetch_and_land(
        lake, service, locations_df, april_datetime(22, 6, 20)
    )
    assert_same_rows(
        first_run.written.select("city", "raw_data"), [("retried", "waited up to 60")]
    )
    assert (first_run.rows_failed, second_run.rows_failed, second_run.rows_written) == (
        1,
        2,
        0,
    )
    assert_same_rows(
        lake.ensure(landing.RESPONSE_LOG).read().select("city", "status", "body"),
        [
            ("retried", 200, "waited up to 60"),
            ("down", None, "TimeoutError"),
            ("down", None, "TimeoutError"),
        ],
    )


def test_retry_with_same_run_time_recovers_failed_fetch(spark, lake):
    locations_df = create_df(spark, schemas.LOCATIONS, LOCATIONS[:1])
    for response in [(429, "slow down"), (200, "{}")]:
        service = http.forecast_service(
            "https://forecast.invalid",
            transport=lambda *_, stub_response=response: stub_response,
            tasks=1,
        )
        landing.fetch_and_land(lake, service, locations_df, april_datetime(22, 6))
    assert_same_rows(
        lake.ensure(landing.RESPONSE_LOG).read().select("response_id", "status"),
        [(1, 429), (2, 200)],
    )
    failures_df = lake.ensure(landing.failures_table_spec("weather")).read()
    assert_same_rows(failures_df.select("failed_tries", "recovered"), [(1, True)])


def test_failed_reload_preserves_previous_snapshot(spark, lake):
    files_df = create_df(spark, schemas.LISTING_FILES, FILES)
    for _ in range(2):
        snapshots.reload_snapshot(
            lake, listings.RESTAURANTS, files_df, april_datetime(22)
        )
    unreadable_df = files_df.withColumn(
        "content", F.raise_error("unreadable").cast("string")
    )
    with pytest.raises(PySparkException, match="unreadable"):
        snapshots.reload_snapshot(
            lake, listings.RESTAURANTS, unreadable_df, april_datetime(23)
        )
    stored_df = (
        lake.ensure(layout.BRONZE_RESTAURANTS)
        .read()
        .select("id", "city", "ingested_at")
    )
    assert_same_rows(
        stored_df, [(1, "Giza", april_datetime(22)), (2, "Luxor", april_datetime(22))]
    )
    assert_same_rows(
        record_quarantine_table(lake, listings.RESTAURANTS).read(),
        [("a.csv", 2, "surplus_fields", "x,y")],
    )


def test_api_ingestion_failure_does_not_block_export_loads(tmp_path, lake):
    with pytest.raises(
        ConcurrentStepsError, match="failed: services; finished: exports"
    ):
        ingest_all(
            lake,
            RecordedFeeds(
                create_input_folder(tmp_path, listing_files=FILES), access_key=""
            ),
            april_datetime(22),
        )
    assert lake.ensure(layout.BRONZE_HOTELS).read().count() == 1


def test_full_ingestion_run_on_sample_data(spark, sample, duck, lake):
    report_df = ingestion_run(spark, sample, lake.root)
    expected = []
    for feed, spec in layout.PAYLOAD_TABLES.items():
        existing_ids = [row["id"] for row in read_sample_rows(sample, spec.name)]
        expected_payloads = run_sql_definition(
            duck, "landed_payloads", where=f"source = '{landing.SOURCE_LABELS[feed]}'"
        )
        stored_df = lake.ensure(spec).read()
        assert_same_rows(
            stored_df.filter(F.col("id") > max(existing_ids)).drop("id"),
            expected_payloads,
        )
        assert stored_df.select("id").distinct().count() == len(existing_ids) + len(
            expected_payloads
        )
        failed_attempts = sum(
            attempts
            for (attempts,) in to_sorted_rows(
                run_sql_definition(
                    duck, "fetch_failures", "failed_tries", f"feed = '{feed}'"
                )
            )
        )
        expected.append(
            (
                f"ingest_{feed}",
                len(existing_ids),
                len(expected_payloads),
                failed_attempts,
                0,
                len(existing_ids) + len(expected_payloads),
            )
        )
    files = read_sample_rows(sample, "listing_files")
    for export in (listings.RESTAURANTS, listings.HOTELS):
        spec, rows = layout.SNAPSHOT_TABLES[export.feed], brute_force.build_snapshot(
            files, export, DEFAULT_RUN_TIME
        )
        assert_same_rows(
            lake.ensure(spec).read(), create_arrow_table(spec.schema, rows)
        )
        _, *rejected_counts = brute_force.read_exports(files, export)
        rows_before = len(read_sample_rows(sample, spec.name))
        expected.append(
            (
                f"load_{export.feed}_csv",
                rows_before,
                len(rows),
                *rejected_counts,
                len(rows),
            )
        )
    assert_same_rows(report_df, expected)
