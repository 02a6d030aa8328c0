"""Test the delete, append and recovery behaviour of silver table refreshes."""

from itertools import groupby

import pytest

from tests.support import (
    april_datetime,
    assert_same_rows,
    make_current_block,
    make_daily_block,
    run_sql_definition,
    create_df,
    make_hourly_block,
    make_payload_row,
    place,
    to_sorted_rows,
)
from waymark import schemas
from waymark.plans import layout, recovery, silver
from waymark.plans.quarantine import payload_quarantine_table
from waymark.runtime import ConcurrentStepsError
from waymark.sources import payloads


def seed_tables(lake, table, bronze_rows, silver_rows=()):
    lake.ensure(layout.PAYLOAD_TABLES[table.block.feed]).append(
        create_df(lake.spark, schemas.PAYLOADS, bronze_rows)
    )
    if silver_rows:
        lake.ensure(table.spec).append(
            create_df(lake.spark, table.spec.schema, silver_rows)
        )


def sort_and_mask_new_ids(rows, previous_max_id):
    """Sort rows by ID and mask newly assigned IDs, since only their relative order is guaranteed."""
    return [
        (min(row[0], previous_max_id + 1), *row[1:])
        for row in sorted(to_sorted_rows(rows), key=lambda row: row[0])
    ]


def test_refresh_deletes_date_range_of_entire_batch(lake):
    city_dates = [
        (city, april_datetime(day).date()) for city in "ABC" for day in range(1, 6)
    ] + [("A", None)]
    silver_rows = [
        {"id": row_id, "city": city, "date": day}
        for row_id, (city, day) in enumerate(city_dates)
    ]
    bronze_rows = [
        make_payload_row(
            9, "A", april_datetime(21, 6), daily=make_daily_block({2: 24.0})
        ),
        make_payload_row(
            1, "A", april_datetime(22, 7), daily=make_daily_block({2: 26.0})
        ),
        make_payload_row(2, "B", april_datetime(22), daily=make_daily_block({4: 30.0})),
        make_payload_row(
            3, "C", april_datetime(21, 5, 59), daily=make_daily_block({3: 1.0})
        ),
        make_payload_row(4, "C", april_datetime(22), daily=make_daily_block({})),
    ]
    seed_tables(lake, silver.DAILY, bronze_rows, silver_rows)
    expected = [("A", 2, 26.0), ("B", 4, 30.0), ("A", None, None)]
    expected += [(city, day, None) for city in "AB" for day in (1, 5)] + [
        ("C", day, None) for day in range(1, 6)
    ]
    for _ in range(2):
        refreshed_df = silver.refresh_table(
            lake, silver.DAILY, april_datetime(22, 6)
        ).after
        assert_same_rows(
            refreshed_df.selectExpr("city", "day(date)", "temp_max"), expected
        )


def test_hourly_deduplication_keeps_dst_gap_hours_distinct_and_last_occurrence(lake):
    times = ["2026-04-24T00:00", "2026-04-24T01:00", "2026-04-24T00:00"]
    block = make_hourly_block(times, rain=[0, None, 0.2], visibility=[1, 2, 9000.7])
    seed_tables(
        lake,
        silver.HOURLY,
        [make_payload_row(1, "A", april_datetime(22), hourly=block)],
    )
    refreshed_df = silver.refresh_table(
        lake, silver.HOURLY, april_datetime(22, 6)
    ).after.select("id", "date", "rain", "visibility")
    assert sort_and_mask_new_ids(refreshed_df, 0) == [
        (1, april_datetime(24, 1), None, 2),
        (1, april_datetime(24, 0), True, 9000),
    ]


def test_previous_day_conditions_are_not_duplicated_after_midnight(lake):
    seed_tables(
        lake,
        silver.CURRENT,
        [
            make_payload_row(
                1,
                "A",
                april_datetime(4, 23),
                current=make_current_block(temperature_2m=10),
            )
        ],
    )
    for run_time in (april_datetime(4, 23, 20), april_datetime(5, 0, 20)):
        assert silver.refresh_table(lake, silver.CURRENT, run_time).after.count() == 1
    seed_tables(
        lake,
        silver.CURRENT,
        [
            make_payload_row(
                2,
                "A",
                april_datetime(5, 0, 30),
                current=make_current_block(temperature_2m=20),
            )
        ],
    )
    refreshed_df = silver.refresh_table(
        lake, silver.CURRENT, april_datetime(5, 0, 40)
    ).after
    assert_same_rows(
        refreshed_df.selectExpr("day(ingested_at)", "temperature"),
        [(4, 10.0), (5, 20.0)],
    )


def test_old_landmarks_are_retained_and_empty_results_delete_nothing(lake):
    silver_rows = [
        {
            "id": 1,
            "city": "A",
            "landmark_name": "old",
            "ingested_at": april_datetime(21, 5),
        },
        {
            "id": 2,
            "city": "A",
            "landmark_name": "recent",
            "ingested_at": april_datetime(21, 6),
        },
        {
            "id": 3,
            "city": "B",
            "landmark_name": "kept",
            "ingested_at": april_datetime(22),
        },
    ]
    bronze_rows = [
        make_payload_row(
            1, "A", april_datetime(22), results=[place(None), place(None)]
        ),
        make_payload_row(2, "B", april_datetime(22), results=[]),
    ]
    seed_tables(lake, silver.LANDMARKS, bronze_rows, silver_rows)
    refreshed_df = silver.refresh_table(
        lake, silver.LANDMARKS, april_datetime(22, 6)
    ).after
    assert_same_rows(
        refreshed_df.select("city", "landmark_name"),
        [("A", "old"), ("A", None), ("B", "kept")],
    )


def test_invalid_payloads_are_quarantined_once_and_fail_only_in_strict_mode(lake):
    seed_tables(
        lake,
        silver.DAILY,
        [make_payload_row(1, "A", april_datetime(22))],
        [{"id": 1, "city": "A", "date": april_datetime(22).date()}],
    )
    with pytest.raises(
        ConcurrentStepsError,
        match="BadData: refresh_silver_daily: 1 payloads have an unusable 'daily' block",
    ):
        silver.refresh_tables(lake, [silver.DAILY], april_datetime(22, 6), strict=True)
    result = silver.refresh_table(lake, silver.DAILY, april_datetime(22, 6))
    assert_same_rows(result.after, result.before)
    assert_same_rows(
        payload_quarantine_table(lake, payloads.DAILY).read(),
        [(1, "A", april_datetime(22), "missing_key", "{}")],
    )


def test_failure_in_one_table_does_not_block_other_tables(lake):
    blocks = {
        "daily": make_daily_block({22: 20.0}),
        "hourly": "not an object",
        "current": make_current_block(),
    }
    seed_tables(
        lake, silver.DAILY, [make_payload_row(1, "A", april_datetime(22), **blocks)]
    )
    with pytest.raises(ConcurrentStepsError) as exc_info:
        silver.refresh_all(
            recovery.FaultInjectingLake(lake, "silver_daily"), april_datetime(22, 6)
        )
    assert list(exc_info.value.errors) == ["weather/silver_daily"]
    assert [lake.ensure(spec).read().count() for spec in layout.SILVER_TABLES] == [
        0,
        0,
        1,
        0,
    ]


def test_replay_matches_sequential_daily_refreshes(spark, sample, duck, lake):
    columns = ", ".join(list(schemas.DAILY)[1:])
    expected = duck.sql(f"SELECT {columns} FROM silver_daily").fetchall()
    incoming_rows = sorted(
        to_sorted_rows(
            run_sql_definition(
                duck,
                "daily_elements",
                f"ingested_at AS at_time, payload_id, place, {columns}",
            )
        )
    )
    for _, day_rows in groupby(incoming_rows, key=lambda row: row[0].date()):
        batch = {row[3:5]: row[3:] for row in day_rows}
        cities, dates = map(set, zip(*batch))
        expected = [
            row
            for row in expected
            if not (row[0] in cities and row[1] and min(dates) <= row[1] <= max(dates))
        ]
        expected += batch.values()
    for _ in range(2):
        assert_same_rows(
            recovery.replay_daily_refreshes(spark, sample, lake.root), expected
        )
