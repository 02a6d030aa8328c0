"""A refresh must not shuffle retained rows into a single task, even when they are all skewed to one city."""

import pytest
from pyspark.sql import functions as F

from tests.support import (
    add_input_file,
    april_datetime,
    make_hourly_block,
    create_input_folder,
    make_payload_row,
    to_sorted_rows,
)
from waymark.jobs import JOBS
from waymark.sources.tables import Table

FILES, FILE_ROWS = 8, 500


@pytest.fixture
def crowded_city(tmp_path, configure):
    """Create an input folder whose hourly table has one city's rows across several splits, plus one row to replace.

    A synthetic payload with no blocks fails the first attempt of a strict run, so every job refreshes exactly once.
    """
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "4m",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    hour = "2026-04-22T07:00"
    input_dir = create_input_folder(
        tmp_path,
        bronze_weather=[
            make_payload_row(
                1, "B", april_datetime(22), hourly=make_hourly_block([hour])
            ),
            make_payload_row(2, "C", april_datetime(22)),
        ],
        silver_hourly=[{"id": 0, "city": "B", "date": hour}],
    )
    for start_id in range(1, FILES * FILE_ROWS, FILE_ROWS):
        add_input_file(
            input_dir,
            "silver_hourly",
            [{"id": start_id + i, "city": "A", "date": hour} for i in range(FILE_ROWS)],
        )
    return input_dir


@pytest.fixture
def task_sizes(monkeypatch):
    """Record the row count of each Spark partition that a job writes to the hourly table."""
    row_counts = []
    replace_partitions = Table.replace_partitions

    def spy_replace_partitions(table, partitions, df, **properties):
        if table.path.endswith("/silver/silver_hourly"):
            row_counts.extend(
                count
                for _, count in df.groupBy(F.spark_partition_id()).count().collect()
            )
        return replace_partitions(table, partitions, df, **properties)

    monkeypatch.setattr(Table, "replace_partitions", spy_replace_partitions)
    return row_counts


@pytest.mark.parametrize(
    "name",
    [
        "refresh_silver_hourly",
        "rebuild_catalog_models",
        "transformation_run",
        "strict_run",
    ],
)
def test_retained_rows_stay_distributed_across_tasks(
    spark, crowded_city, task_sizes, lake, name
):
    JOBS[name](spark, crowded_city, lake.root)
    city_stats_df = (
        lake.table("silver", "silver_hourly")
        .read()
        .groupBy("city")
        .agg(F.count("*"), F.min("id"))
    )
    assert to_sorted_rows(city_stats_df) == [
        ("A", FILES * FILE_ROWS, 1),
        ("B", 1, FILES * FILE_ROWS + 1),
    ]
    assert max(task_sizes) <= FILE_ROWS
