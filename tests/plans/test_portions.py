"""Test that cached partitions of decoded payloads stay bounded in size, however many payloads one file holds."""

from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from tests.support import (
    add_input_file,
    april_datetime,
    make_hourly_block,
    create_input_folder,
    make_payload_row,
    place,
)
from waymark.jobs import JOBS
from waymark.runtime import cached

CROWD, PORTION = 9_000, 4_000
LONG_PAYLOADS, PORTION_BYTES = 1_500, 32 * 2**20


@pytest.fixture
def crowded_log(spark, tmp_path, configure):
    """Create a skewed input folder with a split for every core and all payloads in a single split."""
    configure({"spark.sql.files.maxPartitionBytes": "4m"})
    hourly = make_hourly_block(["2026-04-22T07:00"])
    input_dir = create_input_folder(
        tmp_path,
        bronze_weather=[
            make_payload_row(i, str(i), april_datetime(22), hourly=hourly)
            for i in range(CROWD)
        ],
    )
    for _ in range(spark.sparkContext.defaultParallelism):
        add_input_file(input_dir, "bronze_weather", [])
    return input_dir


@pytest.fixture
def portions(monkeypatch):
    """Record the number of decoded payloads in each partition that a job caches."""
    partition_sizes = []

    @contextmanager
    def cached_spy(df, eager=False):
        with cached(df, eager):
            partition_sizes.extend(
                size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
            )
            yield df

    for module in ("quarantine", "silver"):
        monkeypatch.setattr(f"waymark.plans.{module}.cached", cached_spy)
    return partition_sizes


def test_backfill_limits_decoded_rows_per_partition(spark, crowded_log, portions):
    assert JOBS["backfill_hourly_weather"](spark, crowded_log).count() == CROWD
    assert sum(portions) == CROWD and max(portions) <= PORTION


@pytest.mark.parametrize(
    "name",
    [
        "full_refresh",
        "rebuild_catalog_models",
        "resume_stopped_refresh",
        "transformation_run",
        "refresh_silver_hourly",
        "strict_run",
    ],
)
def test_refresh_limits_decoded_rows_per_partition(
    spark, crowded_log, portions, lake, name
):
    JOBS[name](spark, crowded_log, lake.root)
    assert lake.table("silver", "silver_hourly").read().count() == CROWD
    assert max(portions) <= PORTION


@pytest.mark.parametrize(
    ("log", "table", "blocks"),
    [
        (
            "bronze_weather",
            "silver_hourly",
            {"hourly": make_hourly_block(["2026-04-22T07:00"] * 400)},
        ),
        (
            "bronze_landmarks",
            "silver_landmarks",
            {"results": [place("x" * 2_400)] * 10},
        ),
    ],
    ids=["weather", "landmarks"],
)
def test_large_payloads_respect_partition_byte_limit(
    spark, tmp_path, configure, portions, lake, log, table, blocks
):
    """The synthetic payloads are too few to reach the per-partition row limit, but are about 25 KB each."""
    configure({"spark.sql.files.maxPartitionBytes": "4m"})
    rows = [
        make_payload_row(i, str(i), april_datetime(22), **blocks)
        for i in range(LONG_PAYLOADS)
    ]
    input_dir = create_input_folder(tmp_path, **{log: rows})
    for _ in range(spark.sparkContext.defaultParallelism):
        add_input_file(input_dir, log, [])
    JOBS["transformation_run"](spark, input_dir, lake.root)
    assert lake.table("silver", table).read().count() == sum(portions) == LONG_PAYLOADS
    assert max(portions) * len(rows[0]["raw_data"]) <= PORTION_BYTES
