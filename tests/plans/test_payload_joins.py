"""Test that joins on payload IDs preserve the input partitioning of payloads during a refresh."""

import pytest
from pyspark.sql import functions as F

from tests.support import (
    add_input_file,
    april_datetime,
    create_input_folder,
    make_payload_row,
    place,
    to_sorted_rows,
)
from waymark.jobs import JOBS
from waymark.plans import layout, silver
from waymark.sources import payloads
from waymark.sources.inputs import DEFAULT_RUN_TIME

FILE_PAYLOADS = 20


@pytest.fixture
def searches(spark):
    """Return enough synthetic place search payloads to fill one file per core."""
    count = spark.sparkContext.defaultParallelism * FILE_PAYLOADS
    return [
        make_payload_row(i, str(i), april_datetime(22), results=[place("Tower")])
        for i in range(count)
    ]


@pytest.fixture
def small_files(tmp_path, configure, searches):
    """Create an input folder with the searches in small splits, and disable automatic broadcast joins."""
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "4m",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    input_dir = create_input_folder(tmp_path)
    for start in range(0, len(searches), FILE_PAYLOADS):
        add_input_file(
            input_dir, "bronze_landmarks", searches[start : start + FILE_PAYLOADS]
        )
    return input_dir


def record_partition_sizes(monkeypatch, function_name):
    """Patch the named `payloads` function and return a list that collects the row count of each input partition."""
    partition_sizes = []
    original_function = getattr(payloads, function_name)

    def spy(df, *args):
        partition_sizes.extend(
            size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
        )
        return original_function(df, *args)

    monkeypatch.setattr(payloads, function_name, spy)
    return partition_sizes


def assert_stored_in_order(lake, searches):
    stored_df = lake.table("silver", "silver_landmarks").read().select("id", "city")
    assert to_sorted_rows(stored_df) == to_sorted_rows(
        (row_id, search["city"]) for row_id, search in enumerate(searches, start=1)
    )


def test_rebuild_preserves_partitioning_between_decode_and_flatten(
    spark, small_files, searches, lake, monkeypatch
):
    partition_sizes = record_partition_sizes(monkeypatch, "flatten")
    JOBS["rebuild_catalog_models"](spark, small_files, lake.root)
    assert_stored_in_order(lake, searches)
    assert (
        sum(partition_sizes) == len(searches) and max(partition_sizes) <= FILE_PAYLOADS
    )


def test_batch_above_broadcast_threshold_gets_same_ids(
    spark, small_files, searches, lake, monkeypatch
):
    monkeypatch.setattr("waymark.operators.joins.BROADCAST_ROWS", 0)
    layout.open_lake(spark, small_files, lake.root, [layout.BRONZE_LANDMARKS])
    silver.refresh_table(lake, silver.LANDMARKS, DEFAULT_RUN_TIME)
    assert_stored_in_order(lake, searches)


def test_strict_retry_drops_invalid_payloads_and_preserves_partitioning(
    spark, small_files, searches, lake, monkeypatch
):
    add_input_file(
        small_files,
        "bronze_landmarks",
        [make_payload_row(-1, "without results", april_datetime(22))],
    )
    partition_sizes = record_partition_sizes(monkeypatch, "in_portions")
    outcomes_df = JOBS["strict_run"](spark, small_files, lake.root).filter(
        "task = 'refresh_silver_landmarks'"
    )
    assert to_sorted_rows(outcomes_df.drop("task")) == [
        (1, 1, True, 0),
        (2, 0, False, len(searches)),
    ]
    assert_stored_in_order(lake, searches)
    assert max(partition_sizes) <= FILE_PAYLOADS
