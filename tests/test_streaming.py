"""Test that streaming jobs match their reference definitions regardless of batching, restarts and batch replay."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import brute_force
from tests.support import (
    add_input_file,
    april_datetime,
    assert_same_rows,
    make_current_block,
    make_daily_block,
    run_sql_definition,
    make_hourly_block,
    create_input_folder,
    make_payload_row,
    place,
    to_sorted_rows,
    read_sample_rows,
)
from waymark import schemas
from waymark.jobs import JOBS
from waymark.sources import listings
from waymark.streaming import feeds, places, runner, silver

STREAMED_TABLES = (
    "bronze_weather",
    "bronze_landmarks",
    "api_responses",
    "listing_files",
)


@pytest.fixture
def interrupted(spark, sample, tmp_path, lake, monkeypatch):
    """Run a job on a random half of the rows and crash it after its writes, before Spark commits the batch.

    Then add the remaining rows and restart the job, which replays the first batch.
    """

    def crash_after_writing(lake, name, stream, process_batch, options):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise RuntimeError("power cut")

        runner.run_stream(lake, name, stream, process_then_fail, options)

    def run(name):
        job = JOBS[name]
        folder = str(tmp_path / "inputs")
        remaining_rows = {}
        for table in schemas.INPUTS:
            rows = read_sample_rows(sample, table)
            if table in STREAMED_TABLES:
                random.Random(8).shuffle(rows)
                rows, remaining_rows[table] = rows[::2], rows[1::2]
            add_input_file(folder, table, rows)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(f"{job.__module__}.run_stream", crash_after_writing)
            job(spark, folder, lake.root)
        for table, rows in remaining_rows.items():
            add_input_file(folder, table, rows)
        result = job(spark, folder, lake.root)
        assert sorted(
            path.name for path in Path(lake.root).glob("progress/*/commits/[0-9]")
        ) == ["0", "1"]
        return result

    return run


@pytest.mark.parametrize(
    "name",
    [
        "stream_latest_conditions",
        "stream_city_profile",
        "stream_new_landmarks",
        "stream_feed_health",
        "stream_feed_pairing",
        "stream_weather_alerts",
    ],
)
def test_final_table_matches_sql_definition(interrupted, duck, name):
    assert_same_rows(interrupted(name), run_sql_definition(duck, name))


def test_admits_one_intact_payload_per_feed_city_and_day(interrupted, duck, lake):
    admitted = interrupted("stream_once_per_day")
    expected_keys = run_sql_definition(
        duck, "stored_payloads", "DISTINCT feed, city, day AS ingest_day"
    ).drop_null()
    assert_same_rows(admitted.select("feed", "city", "ingest_day"), expected_keys)
    columns = ["feed", "id", "city", "ingested_at", "raw_data"]
    stored = lake.ensure(feeds.ADMITTED_PAYLOADS).read().select(columns)
    assert set(to_sorted_rows(stored)) <= set(
        to_sorted_rows(run_sql_definition(duck, "stored_payloads", ", ".join(columns)))
    )


def test_upsert_keeps_last_record_by_file_name_and_position(interrupted, duck, sample):
    columns = list(places.RESTAURANTS_SCHEMA)[:-2]
    expected = {
        row[:2]: (*row, None)
        for row in to_sorted_rows(
            run_sql_definition(duck, "stg_restaurants", ", ".join(columns))
        )
    }
    records, _, _ = brute_force.read_exports(
        read_sample_rows(sample, "listing_files"), listings.RESTAURANTS
    )
    for record in records:
        values = [record[name] for name in ["resturantid", *columns[1:]]]
        row = tuple(
            value.strip(" ") if isinstance(value, str) else value for value in values
        )
        expected[row[:2]] = (*row, record["file_name"])
    assert_same_rows(interrupted("stream_restaurant_upsert"), expected.values())


def test_bounded_state_survives_restart_and_drops_only_very_late_payloads(
    spark, tmp_path, lake
):
    initial_rows = [
        make_payload_row(1, "A", april_datetime(24, 0, 30)),
        make_payload_row(2, None, april_datetime(24)),
        make_payload_row(3, "A", datetime(2062, 4, 24)),
    ]
    folder = create_input_folder(tmp_path, bronze_weather=initial_rows)
    feeds.stream_timely_payloads(spark, folder, lake.root)
    late_rows = [
        make_payload_row(
            hours, f"{hours} late", april_datetime(24, 0, 30) - timedelta(hours=hours)
        )
        for hours in (25, 47, 48)
    ]
    add_input_file(
        folder,
        "bronze_weather",
        late_rows
        + [make_payload_row(day, "A", april_datetime(day, 23)) for day in (10, 23, 24)],
    )
    add_input_file(
        folder, "bronze_landmarks", [make_payload_row(4, "A", april_datetime(25))]
    )
    admitted = feeds.stream_timely_payloads(spark, folder, lake.root)
    assert_same_rows(
        admitted.select("payload_id"), [(1,), (4,), (23,), (25,), (47,), (48,)]
    )
    assert_same_rows(lake.ensure(feeds.POSTDATED_PAYLOADS).read().select("id"), [(3,)])


@pytest.mark.parametrize(
    "name",
    [
        "stream_silver_refresh",
        "stream_latest_conditions",
        "stream_city_profile",
        "stream_new_landmarks",
        "stream_restaurant_upsert",
    ],
)
def test_small_batch_writes_few_rows_to_large_tables(spark, tmp_path, lake, name):
    blocks = {
        "daily": make_daily_block({22: 20.0, 23: 21.0}),
        "hourly": make_hourly_block(["2026-04-22T07:00"]),
        "current": make_current_block(),
        "results": [place("Gate")],
    }

    def run_and_count_written_rows(cities, hour):
        for table in ("bronze_weather", "bronze_landmarks"):
            add_input_file(
                folder,
                table,
                [
                    make_payload_row(
                        hour * 10_000 + n, str(n), april_datetime(22, hour), **blocks
                    )
                    for n in cities
                ],
            )
        add_input_file(
            folder,
            "listing_files",
            [(f"{hour}.csv", "restaurants", "\n".join(["City", *map(str, cities)]))],
        )
        files_before = set(Path(lake.root).rglob("part-*.parquet"))
        assert (
            JOBS[name](spark, folder, lake.root).select("city").distinct().count()
            == 500
        )
        return sum(
            pq.read_metadata(path).num_rows
            for path in set(Path(lake.root).rglob("part-*.parquet")) - files_before
        )

    folder = create_input_folder(tmp_path)
    assert run_and_count_written_rows(range(500), hour=1) >= 500
    assert 0 < run_and_count_written_rows(range(2), hour=2) <= 30


def test_refresh_deletes_other_cities_rows_only_for_dates_added_to_range(
    spark, tmp_path, lake, monkeypatch
):
    monkeypatch.setattr(silver, "AMENDMENTS_PER_REWRITE", 2)
    keys = [(city, april_datetime(day).date()) for city in "AB" for day in (22, 23, 24)]
    existing_rows = [(row_id, *key) for row_id, key in enumerate(keys)]
    folder = create_input_folder(tmp_path, silver_daily=existing_rows)
    for row_id, (city, highs) in enumerate([("A", {22: 1.0}), ("B", {23: 2.0})]):
        add_input_file(
            folder,
            "bronze_weather",
            [
                make_payload_row(
                    row_id, city, april_datetime(22), daily=make_daily_block(highs)
                )
            ],
        )
        result = silver.stream_silver_refresh(spark, folder, lake.root)
    expected = [("A", 22, 1.0), ("A", 24, None), ("B", 23, 2.0), ("B", 24, None)]
    assert_same_rows(result.selectExpr("city", "day(date)", "temp_max"), expected)
    assert not lake.table("silver", "silver_daily").version.withdrawn
