"""Reload the hotel and restaurant snapshots from CSV exports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.functions.times import timestamp_ntz_lit
from waymark.operators.checks import require_no_violations
from waymark.operators.columns import conform_to_schema
from waymark.operators.ordering import zip_with_index
from waymark.plans.landing import LoadResult
from waymark.plans.layout import (
    BRONZE_HOTELS,
    BRONZE_RESTAURANTS,
    SNAPSHOT_TABLES,
    open_lake,
)
from waymark.plans.quarantine import quarantine_records
from waymark.runtime import checkpoint, run_concurrently
from waymark.sources import listings
from waymark.sources.inputs import DEFAULT_RUN_TIME, read_input
from waymark.sources.tables import Lake


def _build_snapshot(
    parsed: DataFrame, export: listings.ExportSpec, run_time: datetime
) -> tuple[DataFrame, int]:
    indexed, count = zip_with_index(parsed.filter("reason IS NULL"), "id")
    return (
        conform_to_schema(
            indexed.withColumn("ingested_at", timestamp_ntz_lit(run_time)),
            export.schema,
        ),
        count,
    )


def preview_snapshot(
    files: DataFrame, export: listings.ExportSpec, run_time: datetime
) -> DataFrame:
    """Return the rows that `reload_snapshot` would write."""
    rows, _ = _build_snapshot(
        checkpoint(listings.parse_exports(files, export)), export, run_time
    )
    return rows


def reload_snapshot(
    lake: Lake,
    export: listings.ExportSpec,
    files: DataFrame,
    run_time: datetime,
    strict: bool = False,
) -> LoadResult:
    """Overwrite a bronze snapshot with the valid records of its export, and quarantine the rest.

    Ids are sequential from 1, ordered by file name and position in the file. All input is read and validated
    before the overwrite, so a failed load leaves the previous snapshot intact. With `strict`, any rejected record
    or file fails the load.
    """
    table = lake.ensure(SNAPSHOT_TABLES[export.feed])
    before = table.read()
    parsed = checkpoint(listings.parse_exports(files, export))

    def quarantine_and_count() -> tuple[int, int]:
        quarantine_records(lake, export, parsed)
        rejected = parsed.filter("reason IS NOT NULL")
        rejected_file_count = F.expr(
            "count(DISTINCT IF(record_number IS NULL, file_name, NULL))"
        )
        return tuple(
            rejected.agg(F.count("record_number"), rejected_file_count).first()
        )

    steps = {
        "rejects": quarantine_and_count,
        "snapshot": lambda: _build_snapshot(parsed, export, run_time),
    }
    (records_rejected, files_rejected), (rows, count) = run_concurrently(
        lake.spark, steps
    ).values()
    if strict:
        require_no_violations(
            f"load_{export.feed}_csv",
            records_rejected + files_rejected,
            "records or files are rejected",
        )
    after = table.overwrite(rows).read()
    return LoadResult(before, after, after, count, records_rejected, files_rejected)


def load_restaurants_csv(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    strict: bool = False,
) -> DataFrame:
    """Reload the restaurant snapshot from the CSV exports and return the new table."""
    lake = open_lake(spark, folder, output, [BRONZE_RESTAURANTS])
    files = read_input(spark, folder, "listing_files")
    return reload_snapshot(lake, listings.RESTAURANTS, files, run_time, strict).after


def load_hotels_csv(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    strict: bool = False,
) -> DataFrame:
    """Reload the hotel snapshot from the CSV exports and return the new table. Prices and reviews remain strings."""
    lake = open_lake(spark, folder, output, [BRONZE_HOTELS])
    files = read_input(spark, folder, "listing_files")
    return reload_snapshot(lake, listings.HOTELS, files, run_time, strict).after
