"""Bronze to silver: flatten the last day's payloads and replace the stored rows that they supersede.

A refresh is a delete-and-insert, not an upsert. It deletes all in-scope rows for the batch's cities, even those
with no replacement, and appends the batch. Both happen in one commit that rewrites only the partitions in scope.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.functions.times import timestamp_ntz_lit
from waymark.operators.checks import require_no_violations
from waymark.operators.columns import conform_to_schema
from waymark.operators.dedup import latest_per_key
from waymark.operators.joins import (
    align_on_key,
    balanced_skew_join,
    skew_join,
    union_all,
    with_join_hint,
)
from waymark.operators.ordering import zip_with_index
from waymark.plans import layout
from waymark.plans.quarantine import quarantine_payloads
from waymark.runtime import (
    cached,
    checkpoint,
    create_report_df,
    run_concurrently,
    ensure_parallelism,
)
from waymark.sources import payloads
from waymark.sources.inputs import DEFAULT_RUN_TIME, read_input
from waymark.sources.tables import Lake, PartitionRanges, Table, TableSpec, days

T = TypeVar("T")

LOOKBACK = timedelta(days=1)

TIME_RANGE_EXPRS = tuple(
    f"CAST({agg}(array_{agg}(elements.date)) AS timestamp_ntz)"
    for agg in ("min", "max")
)
"""Aggregate expressions for the minimum and maximum event time in decoded payloads."""


@dataclass(frozen=True)
class Batch:
    """The valid payloads of one refresh and their flattened rows.

    Row ids are in the range (`old_last_id`, `last_id`] and increase in ingestion order. `times` holds the
    minimum and maximum event time, if the rows have one.
    """

    payloads: DataFrame
    rows: DataFrame
    payloads_read: int
    payloads_rejected: int
    old_last_id: int
    last_id: int
    times: Sequence[datetime]

    @property
    def is_empty(self) -> bool:
        """Whether the batch has no rows, e.g. because all its blocks are empty. An empty batch deletes nothing."""
        return self.last_id == self.old_last_id


@dataclass(frozen=True)
class DeleteScope:
    """The delete predicate for stored rows of the batch's cities, and the partitions that can contain matches.

    `covers` may reference `newest_payload`, the ingestion time of the city's latest payload in the batch.
    """

    covers: Column
    partitions: PartitionRanges


def forecast_range(batch: Batch, run_time: datetime) -> DeleteScope:
    """Return the delete scope for forecasts within the batch's overall time range, which applies to every city."""
    start, end = batch.times
    predicate = (
        F.col("date")
        .cast("timestamp_ntz")
        .between(timestamp_ntz_lit(start), timestamp_ntz_lit(end))
    )
    return DeleteScope(predicate, days(start.date(), end.date()))


def recently_ingested(batch: Batch, run_time: datetime) -> DeleteScope:
    """Return the delete scope for rows ingested within the lookback window. Older rows are retained as history."""
    return DeleteScope(
        F.col("ingested_at").cast("timestamp_ntz")
        >= timestamp_ntz_lit(run_time - LOOKBACK),
        lookback_partitions(run_time),
    )


def recent_or_same_day(batch: Batch, run_time: datetime) -> DeleteScope:
    """Return the delete scope for rows ingested within the lookback window or on the date being appended.

    Used for tables that store `ingested_at` as a date. Yesterday's midnight falls before the lookback window, so
    without the same-day condition every run that still reads yesterday's payload would append a duplicate.
    """
    recent = recently_ingested(batch, run_time)
    return DeleteScope(
        recent.covers | F.expr("ingested_at = to_date(newest_payload)"),
        recent.partitions,
    )


@dataclass(frozen=True)
class SilverTable:
    """A silver table's spec, source payload block, deduplication keys and delete scope."""

    spec: TableSpec
    block: payloads.PayloadBlock
    keys: Sequence[str]
    scope: Callable[[Batch, datetime], DeleteScope]


DAILY = SilverTable(
    layout.SILVER_DAILY, payloads.DAILY, ("city", "date"), forecast_range
)
HOURLY = SilverTable(
    layout.SILVER_HOURLY, payloads.HOURLY, ("city", "date"), forecast_range
)
CURRENT = SilverTable(
    layout.SILVER_CURRENT, payloads.CURRENT, ("city",), recent_or_same_day
)
LANDMARKS = SilverTable(
    layout.SILVER_LANDMARKS,
    payloads.RESULTS,
    ("city", "landmark_name"),
    recently_ingested,
)
TABLES = (HOURLY, DAILY, CURRENT, LANDMARKS)


@dataclass(frozen=True)
class RefreshResult:
    """Payload counts for one refresh, and the table before and after. Appended rows have ids above `old_last_id`."""

    payloads_read: int
    payloads_rejected: int
    old_last_id: int
    before: DataFrame
    after: DataFrame


def lookback_partitions(run_time: datetime) -> PartitionRanges:
    """Return the ingestion-date partitions that overlap the lookback window."""
    return days((run_time - LOOKBACK).date())


def filter_to_lookback(bronze: DataFrame, run_time: datetime) -> DataFrame:
    """Return the payloads ingested at or after `run_time - LOOKBACK`. There is no upper bound."""
    return bronze.filter(F.col("ingested_at") >= timestamp_ntz_lit(run_time - LOOKBACK))


def prepare_batch(table: Table, decoded: DataFrame) -> Batch:
    """Flatten decoded payloads into rows with new ids for `table`.

    Only the payloads are sorted. Each reserves an id range the size of the largest block, so the flattened rows
    (up to hundreds per payload) get ids without a second sort.
    """
    valid_payloads = payloads.filter_non_empty(decoded)
    agg_exprs = [
        "count(*)",
        "count_if(elements IS NULL)",
        "coalesce(max(array_size(elements)), 0)",
    ]
    if "date" in table.version.schema:
        agg_exprs += TIME_RANGE_EXPRS

    def index_payloads() -> tuple[DataFrame, int]:
        sorted_ids = valid_payloads.orderBy("ingested_at", "payload_id").select(
            "payload_id"
        )
        return zip_with_index(checkpoint(sorted_ids), "arrival", start=0)

    steps = {
        "extent": decoded.selectExpr(*agg_exprs).first,
        "order": index_payloads,
        "ids": partial(layout.last_id, table),
    }
    (
        (num_read, num_rejected, max_block_size, *times),
        (payload_index, num_valid),
        old_last_id,
    ) = run_concurrently(table.spark, steps).values()
    id_expr = F.expr(f"{old_last_id + 1}L + arrival * {max_block_size} + position")
    indexed = valid_payloads.join(
        with_join_hint(payload_index, num_valid), "payload_id"
    )
    rows = conform_to_schema(
        payloads.flatten(indexed).withColumn("id", id_expr), table.version.schema
    )
    return Batch(
        valid_payloads,
        rows,
        num_read,
        num_rejected,
        old_last_id,
        old_last_id + num_valid * max_block_size,
        times,
    )


def apply_batch(
    table: Table, silver: SilverTable, batch: Batch, run_time: datetime
) -> None:
    """Replace the stored rows in the batch's delete scope with the batch's latest row per key."""
    if batch.is_empty:
        return
    scope = silver.scope(batch, run_time)
    cities = batch.payloads.groupBy("city").agg(
        F.max("ingested_at").alias("newest_payload")
    )
    stored = table.read(scope.partitions)
    max_cities = batch.payloads_read - batch.payloads_rejected
    retained = balanced_skew_join(
        stored,
        cities,
        ["city"],
        "left_anti",
        scope.covers,
        row_id="id",
        summary_rows=max_cities,
    )
    rows = union_all([retained, latest_per_key(batch.rows, silver.keys, ["id"])])
    table.replace_partitions(
        scope.partitions,
        rows,
        last_id=batch.last_id,
        refreshed_for=run_time.isoformat(),
    )


def for_each_table(
    spark: SparkSession,
    tables: Sequence[SilverTable],
    bronze_of: Callable[[str], DataFrame],
    work: Callable[[SilverTable, DataFrame], T],
) -> dict[str, T]:
    """Run `work` concurrently on each table and its decoded block, reading and parsing each feed only once.

    Partitions are sized for all of a feed's blocks, since a task reads the full payload text regardless of which
    blocks it selects. A failure is raised after the other tables have finished.
    """

    def process_feed(feed: str) -> dict[str, T]:
        feed_tables = [silver for silver in tables if silver.block.feed == feed]
        blocks = [silver.block for silver in feed_tables]
        bronze = payloads.in_portions(bronze_of(feed), payloads.BLOCKS_BY_FEED[feed])
        with cached(payloads.decode_blocks(bronze, blocks), eager=True) as decoded:
            steps = {
                table.spec.name: partial(
                    work, table, payloads.select_block(decoded, table.block)
                )
                for table in feed_tables
            }
            return run_concurrently(spark, steps)

    results_by_feed = run_concurrently(
        spark,
        {
            silver.block.feed: partial(process_feed, silver.block.feed)
            for silver in tables
        },
    )
    return {
        name: result
        for results in results_by_feed.values()
        for name, result in results.items()
    }


def refresh_tables(
    lake: Lake,
    tables: Sequence[SilverTable],
    run_time: datetime,
    strict: bool = False,
    skip: DataFrame | None = None,
) -> dict[str, RefreshResult]:
    """Refresh silver tables from the lake's bronze payloads. Idempotent except for the generated ids.

    Invalid payloads are quarantined. With `strict`, they also fail their table's refresh before it is modified.
    Payloads whose `id` is in `skip` are excluded.
    """

    def read_recent_payloads(feed: str) -> DataFrame:
        bronze = filter_to_lookback(
            lake.ensure(layout.PAYLOAD_TABLES[feed]).read(
                lookback_partitions(run_time)
            ),
            run_time,
        )
        # Hint by row count: Spark would estimate `skip` from file sizes, and quarantine files also hold the raw text.
        return (
            bronze
            if skip is None
            else bronze.join(with_join_hint(skip, skip.count()), "id", "left_anti")
        )

    def refresh(silver: SilverTable, decoded: DataFrame) -> RefreshResult:
        table = lake.ensure(silver.spec)
        steps = {
            "batch": lambda: prepare_batch(table, decoded),
            "quarantine": lambda: quarantine_payloads(lake, silver.block, decoded),
            "before": table.read,
        }
        batch, _, before = run_concurrently(lake.spark, steps).values()
        if strict:
            reason = f"payloads have an unusable '{silver.block.name}' block"
            require_no_violations(
                f"refresh_{silver.spec.name}", batch.payloads_rejected, reason
            )
        apply_batch(table, silver, batch, run_time)
        return RefreshResult(
            batch.payloads_read,
            batch.payloads_rejected,
            batch.old_last_id,
            before,
            table.read(),
        )

    return for_each_table(lake.spark, tables, read_recent_payloads, refresh)


def refresh_table(
    lake: Lake, silver: SilverTable, run_time: datetime, strict: bool = False
) -> RefreshResult:
    """Refresh a single silver table."""
    return refresh_tables(lake, [silver], run_time, strict)[silver.spec.name]


def refresh_all(
    lake: Lake, run_time: datetime, resume: bool = False, strict: bool = False
) -> dict[str, RefreshResult]:
    """Refresh the four silver tables. With `resume`, skip those already refreshed for this run time."""

    def is_refreshed(silver: SilverTable) -> bool:
        return (
            lake.ensure(silver.spec).properties.get("refreshed_for")
            == run_time.isoformat()
        )

    return refresh_tables(
        lake,
        [silver for silver in TABLES if not (resume and is_refreshed(silver))],
        run_time,
        strict,
    )


def build_refresh_report(
    spark: SparkSession, refreshes: Mapping[str, RefreshResult]
) -> DataFrame:
    """Return one row per table with counts of payloads read and rejected, and rows before, deleted, appended and after."""
    payload_counts, row_counts = [], []
    for name, result in refreshes.items():
        payload_counts.append(
            {
                "table_name": name,
                "read": result.payloads_read,
                "rejected": result.payloads_rejected,
            }
        )
        name_expr = f"'{name}' AS table_name"
        appended_expr = f"count_if(id > {result.old_last_id}) AS rows_appended"
        row_counts.append(
            result.before.selectExpr(name_expr, "count(*) AS rows_before")
        )
        row_counts.append(
            result.after.selectExpr(name_expr, "count(*) AS rows_after", appended_expr)
        )
    payload_counts_df = create_report_df(
        spark,
        payload_counts,
        {"table_name": "string", "read": "bigint", "rejected": "bigint"},
    )
    return align_on_key("table_name", [payload_counts_df], row_counts).selectExpr(
        "table_name",
        "read AS payloads_read",
        "rejected AS payloads_rejected",
        "rows_before",
        "rows_before + rows_appended - rows_after AS rows_deleted",
        "rows_appended",
        "rows_after",
    )


def preview_daily_deletes(
    stored: DataFrame, bronze: DataFrame, run_time: datetime
) -> DataFrame:
    """Return the stored daily rows that a refresh would delete, with the delete range and a `replaced` flag."""
    decoded = payloads.decode(
        ensure_parallelism(filter_to_lookback(bronze, run_time), "id"), payloads.DAILY
    )
    batch_keys = checkpoint(payloads.flatten(decoded).select("city", "date").distinct())
    start, end = (
        F.lit(day).cast("date")
        for day in batch_keys.selectExpr("min(date)", "max(date)").first()
    )
    dates_by_city = batch_keys.groupBy("city").agg(
        F.collect_list("date").alias("dates")
    )
    return skew_join(
        stored.filter(F.col("date").between(start, end)),
        dates_by_city,
        ["city"],
        "inner",
    ).select(
        "id",
        "city",
        "date",
        start.alias("scope_start"),
        end.alias("scope_end"),
        F.expr("array_contains(dates, date) AS replaced"),
    )


def _refresh_and_read(
    spark: SparkSession,
    folder: str,
    output: str | None,
    silver: SilverTable,
    at: datetime,
    strict: bool,
) -> DataFrame:
    lake = layout.open_lake(
        spark, folder, output, [layout.PAYLOAD_TABLES[silver.block.feed], silver.spec]
    )
    return refresh_table(lake, silver, at, strict).after


def refresh_silver_daily(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    strict: bool = False,
) -> DataFrame:
    """Replace the date range that the last day's forecasts cover in the daily table, and return the table."""
    return _refresh_and_read(spark, folder, output, DAILY, run_time, strict)


def refresh_silver_hourly(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    strict: bool = False,
) -> DataFrame:
    """Replace the time range that the last day's forecasts cover in the hourly table, and return the table."""
    return _refresh_and_read(spark, folder, output, HOURLY, run_time, strict)


def refresh_silver_current(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    strict: bool = False,
) -> DataFrame:
    """Write each city's latest observation as that day's row in the conditions history, and return the table."""
    return _refresh_and_read(spark, folder, output, CURRENT, run_time, strict)


def refresh_silver_landmarks(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    strict: bool = False,
) -> DataFrame:
    """Replace the recently ingested landmarks of the cities searched in the last day, and return the table."""
    return _refresh_and_read(spark, folder, output, LANDMARKS, run_time, strict)


def transformation_run(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    strict: bool = False,
) -> DataFrame:
    """Refresh all four silver tables and return a report of payload and row counts."""
    lake = layout.open_lake(
        spark, folder, output, [*layout.PAYLOAD_TABLES.values(), *layout.SILVER_TABLES]
    )
    return build_refresh_report(spark, refresh_all(lake, run_time, strict=strict))


def refresh_delete_preview(
    spark: SparkSession, folder: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Dry-run the daily refresh and return the rows it would delete, flagging whether each would be replaced."""
    stored = read_input(spark, folder, "silver_daily")
    bronze = read_input(spark, folder, "bronze_weather")
    return preview_daily_deletes(stored, bronze, run_time)
