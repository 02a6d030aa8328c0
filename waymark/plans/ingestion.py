"""Ingest all four feeds into the bronze layer."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from waymark.operators.joins import align_on_key
from waymark.plans.landing import (
    REPLAY_ACCESS_KEY,
    LoadResult,
    fetch_and_land,
    land_recorded_responses,
)
from waymark.plans.layout import BRONZE_TABLES, open_lake
from waymark.plans.snapshots import reload_snapshot
from waymark.runtime import create_report_df, run_concurrently
from waymark.sources import http, listings
from waymark.sources.inputs import DEFAULT_RUN_TIME, read_input
from waymark.sources.tables import Lake

_COUNT_COLUMNS = ("rows_written", "rows_failed", "files_rejected")


@dataclass(frozen=True)
class RecordedFeeds:
    """Feeds replayed from the API responses and CSV exports recorded in an input folder."""

    folder: str
    access_key: str = field(default=REPLAY_ACCESS_KEY, repr=False)

    def land(self, lake: Lake, feed: str, run_time: datetime) -> LoadResult:
        """Land the pending payloads of one API feed."""
        if feed == "landmarks":
            http.require_access_key(self.access_key)
        return land_recorded_responses(lake, self.folder, feed)

    def files(self, spark: SparkSession, export: listings.ExportSpec) -> DataFrame:
        """Read all recorded listing files, without filtering by `export`."""
        return read_input(spark, self.folder, "listing_files")


@dataclass(frozen=True)
class LiveFeeds:
    """Live feed configuration: the cities to query, plus the two API services and two CSV paths keyed by feed."""

    locations: DataFrame
    services: Mapping[str, http.ApiService]
    export_paths: Mapping[str, str]

    def land(self, lake: Lake, feed: str, run_time: datetime) -> LoadResult:
        """Fetch and land the pending payloads of one API feed."""
        return fetch_and_land(lake, self.services[feed], self.locations, run_time)

    def files(self, spark: SparkSession, export: listings.ExportSpec) -> DataFrame:
        """Read the export's files from its configured path."""
        return listings.read_export_files(spark, self.export_paths[export.feed], export)


def ingest_all(
    lake: Lake,
    feeds: RecordedFeeds | LiveFeeds,
    run_time: datetime,
    strict: bool = False,
) -> dict[str, LoadResult]:
    """Run two task chains concurrently: weather then landmarks, and restaurants then hotels.

    A failure stops only its own chain, and is raised once the other has finished. Every task is safe to rerun.
    """

    def ingest_api_feeds() -> dict[str, LoadResult]:
        return {
            f"ingest_{feed}": feeds.land(lake, feed, run_time)
            for feed in ("weather", "landmarks")
        }

    def load_csv_exports() -> dict[str, LoadResult]:
        return {
            f"load_{export.feed}_csv": reload_snapshot(
                lake, export, feeds.files(lake.spark, export), run_time, strict
            )
            for export in (listings.RESTAURANTS, listings.HOTELS)
        }

    results = run_concurrently(
        lake.spark, {"services": ingest_api_feeds, "exports": load_csv_exports}
    )
    return {**results["services"], **results["exports"]}


def build_ingestion_report(
    spark: SparkSession, loads: Mapping[str, LoadResult]
) -> DataFrame:
    """Report each task's table row counts before and after the load, and its written, failed and rejected counts."""
    report_rows = [
        {"task": task, **{name: getattr(load, name) for name in _COUNT_COLUMNS}}
        for task, load in loads.items()
    ]
    load_counts = create_report_df(
        spark,
        report_rows,
        {"task": "string", **dict.fromkeys(_COUNT_COLUMNS, "bigint")},
    )
    table_counts = [
        df.selectExpr(f"'{task}' AS task", f"count(*) AS {name}")
        for task, load in loads.items()
        for name, df in (("rows_before", load.before), ("rows_after", load.after))
    ]
    return align_on_key("task", [load_counts], table_counts).select(
        "task", "rows_before", *_COUNT_COLUMNS, "rows_after"
    )


def ingestion_run(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    access_key: str = REPLAY_ACCESS_KEY,
    strict: bool = False,
) -> DataFrame:
    """Land both API feeds, reload both snapshots, and report row counts per task."""
    lake = open_lake(spark, folder, output, BRONZE_TABLES)
    return build_ingestion_report(
        spark, ingest_all(lake, RecordedFeeds(folder, access_key), run_time, strict)
    )
