"""Tests for strict runs, compaction, freshness and partition pruning on refresh. Invalid input is synthetic."""

from datetime import timedelta

import pytest

from tests.support import (
    april_datetime,
    assert_same_rows,
    make_current_block,
    make_daily_block,
    create_df,
    make_hourly_block,
    create_input_folder,
    make_payload_row,
    to_sorted_rows,
)
from waymark import schemas
from waymark.plans import compaction, freshness, layout, quality, silver, strictness
from waymark.sources.tables import Table


def test_invalid_rows_fail_only_their_task_and_leave_its_table_unchanged(
    spark, tmp_path, lake
):
    valid_blocks = {
        "daily": make_daily_block({22: 20.0, 23: 21.0}),
        "hourly": make_hourly_block([]),
        "current": make_current_block(),
    }
    input_dir = create_input_folder(
        tmp_path,
        bronze_weather=[
            make_payload_row(1, "A", april_datetime(22), **valid_blocks),
            make_payload_row(2, "B", april_datetime(22), **valid_blocks | {"daily": 5}),
        ],
        bronze_hotels=[
            {"id": 1, "reviews": "many", "rate_per_night_lowest": "free"},
            {"id": 2, "name": "Nile"},
        ],
        bronze_restaurants=[
            {
                "id": 1,
                "resturantid": 1,
                "city": "A",
                "restaurant_name": "Koshari",
                "ingested_at": 0,
            }
        ],
        listing_files=[
            ("a", "restaurants", "City\nx\ny\nz,z"),
            ("b", "restaurants", "?"),
            ("c", "hotels", "Name\nx"),
        ],
    )
    assert_same_rows(
        strictness.strict_run(spark, input_dir, lake.root),
        [
            ("load_restaurants_csv", 1, 2, True, 1),
            ("load_hotels_csv", 1, 0, False, 1),
            ("refresh_silver_daily", 1, 1, True, 0),
            ("refresh_silver_daily", 2, 0, False, 2),
            *(("refresh_silver_hourly", attempt, 0, False, 0) for attempt in (1, 2)),
            *(("refresh_silver_current", attempt, 0, False, 2) for attempt in (1, 2)),
            *(("refresh_silver_landmarks", attempt, 0, False, 0) for attempt in (1, 2)),
            ("stg_hotels", 1, 1, True, None),
            ("stg_hotels", 2, 0, False, 1),
            ("quality_report", 1, 4, True, None),
        ],
    )
    assert lake.table(*quality.QUALITY_REPORT).read().count() == 29


@pytest.fixture
def polled(spark, lake):
    """Write three bronze weather files each to a closed, an open and the null partition, and return the rows."""
    bronze_table = lake.ensure(layout.BRONZE_WEATHER)
    for batch in range(3):
        timestamps = [april_datetime(21), april_datetime(22), None] * 20
        bronze_table.append(
            create_df(
                spark,
                schemas.PAYLOADS,
                [
                    make_payload_row(100 * batch + i, "A", ts)
                    for i, ts in enumerate(timestamps)
                ],
            )
        )
    return to_sorted_rows(bronze_table.read())


def test_compaction_of_closed_partitions_is_idempotent_and_preserves_rows(lake, polled):
    report_df = compaction.build_compaction_report(
        lake, compaction.compact_logs(lake, april_datetime(22, 6))
    )
    assert_same_rows(
        report_df.selectExpr(
            "day(ingest_day)",
            "closed",
            "payloads",
            "raw_bytes",
            "files_before",
            "files_after",
        ),
        [
            (21, True, 60, 120, 3, 1),
            (22, False, 60, 120, 3, 3),
            (None, True, 60, 120, 3, 1),
        ],
    )
    compacted_table = lake.ensure(layout.BRONZE_WEATHER)
    compaction.compact_logs(lake, april_datetime(22, 6))
    assert (
        lake.ensure(layout.BRONZE_WEATHER).version == compacted_table.version
        and to_sorted_rows(compacted_table.read()) == polled
    )


def test_target_file_size_determines_files_per_partition(lake, polled):
    partition_bytes = sum(
        compaction.file_sizes_by_partition(lake.ensure(layout.BRONZE_WEATHER))[
            "2026-04-21"
        ]
    )
    file_counts_df = compaction.compact_logs(
        lake, april_datetime(22, 6), file_bytes=partition_bytes * 2 // 3
    )
    assert file_counts_df.filter("day(ingest_day) = 21").first().files_after == 2


def test_compaction_is_not_committed_when_rows_differ(lake, polled, monkeypatch):
    monkeypatch.setattr(
        compaction._PartitionCompactor,
        "_deal_into_files",
        lambda self, df, label: df.filter("id > 0"),
    )
    with pytest.raises(RuntimeError, match="differ from the originals"):
        compaction.compact_logs(lake, april_datetime(22, 6))
    assert to_sorted_rows(lake.ensure(layout.BRONZE_WEATHER).read()) == polled


def test_freshness_at_lookback_boundary(spark, tmp_path):
    one_microsecond = timedelta(microseconds=1)
    cutoff = april_datetime(21, 6)
    ingested_at_by_city = {
        "on time ": cutoff,
        "late": cutoff - one_microsecond,
        "ahead": april_datetime(24, 0, 30) + one_microsecond,
        "never": None,
        " ": None,
    }
    input_dir = create_input_folder(
        tmp_path,
        silver_daily=[
            {"id": 1, "city": city, "ingested_at": ts}
            for city, ts in ingested_at_by_city.items()
        ],
        silver_current=[{"id": 1, "ingested_at": cutoff.date()}],
    )
    report_df = freshness.source_freshness(spark, input_dir)
    assert report_df.filter("row_count = 0 AND stale AND scope = 'table'").count() == 4
    assert_same_rows(
        report_df.filter("row_count > 0").select(
            "city", "row_count", "age_seconds", "stale"
        ),
        [
            ("on time", 1, 86_400, False),
            ("late", 1, 86_400, True),
            ("ahead", 1, -153_001, False),
            ("never", 1, None, True),
            (None, 5, -153_001, False),
            (None, 1, 108_000, False),
        ],
    )


def test_second_hourly_refresh_reads_only_affected_partitions(
    spark, tmp_path, lake, monkeypatch
):
    history = [
        {"id": day, "city": "A", "date": f"2026-04-{day} 10:00"}
        for day in range(10, 25)
    ]
    forecast = make_payload_row(
        1,
        "A",
        april_datetime(22),
        hourly=make_hourly_block(["2026-04-22T10:00", "2026-04-23T10:00"]),
    )
    input_dir = create_input_folder(
        tmp_path, silver_hourly=history, bronze_weather=[forecast]
    )
    silver.refresh_silver_hourly(spark, input_dir, lake.root)
    scanned_files = []

    def spy_replace_partitions(
        self, partitions, df, original=Table.replace_partitions, **properties
    ):
        scanned_files.extend(
            path for path in df.inputFiles() if "silver_hourly" in path
        )
        return original(self, partitions, df, **properties)

    monkeypatch.setattr(Table, "replace_partitions", spy_replace_partitions)
    assert silver.refresh_silver_hourly(spark, input_dir, lake.root).count() == len(
        history
    )
    assert {path.split("/")[-2] for path in scanned_files} == {
        "part=2026-04-22",
        "part=2026-04-23",
    }
