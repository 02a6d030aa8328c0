"""Recover the silver tables after an interrupted run or an outage."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.operators.dedup import latest_per_key
from waymark.operators.joins import skew_join, union_all
from waymark.plans import layout, silver
from waymark.plans.quarantine import decode_input, run_with_quarantine
from waymark.runtime import ConcurrentStepsError
from waymark.sources import payloads
from waymark.sources.inputs import DEFAULT_RUN_TIME
from waymark.sources.tables import Lake, Table, TableVersion, days


def replay_daily(table: Table, decoded: DataFrame) -> None:
    """Backfill the daily table as if it had been refreshed once per ingestion date, oldest first.

    A row is retained if and only if no later day's batch includes its city and covers its date. One anti join
    and one commit therefore replace all the individual refreshes, regardless of the length of the outage.
    """
    batch = silver.prepare_batch(table, decoded)
    if batch.is_empty:
        return
    dated_payloads = batch.payloads.withColumn("batch_day", F.to_date("ingested_at"))
    date_ranges = dated_payloads.groupBy("batch_day").agg(
        F.expr("min(array_min(elements.date)) AS first_date"),
        F.expr("max(array_max(elements.date)) AS last_date"),
    )
    scopes = skew_join(
        dated_payloads.select("city", "batch_day").distinct(),
        date_ranges,
        ["batch_day"],
        "inner",
    )
    partitions = days(*(time.date() for time in batch.times))
    # Deduplicating first is safe: a later batch with the same city and date always deletes the earlier row.
    latest = latest_per_key(batch.rows, silver.DAILY.keys, ["id"]).withColumn(
        "appended_on", F.to_date("ingested_at")
    )
    is_superseded = F.expr(
        "date BETWEEN first_date AND last_date AND (appended_on IS NULL OR appended_on < batch_day)"
    )
    retained = skew_join(
        union_all([table.read(partitions), latest]),
        scopes,
        ["city"],
        "left_anti",
        is_superseded,
    )
    table.replace_partitions(partitions, retained, last_id=batch.last_id)


def replay_daily_refreshes(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Backfill the daily table from the full payload log and return it without the `id` column."""
    lake = layout.open_lake(spark, folder, output, [layout.SILVER_DAILY])
    table = lake.ensure(layout.SILVER_DAILY)
    run_with_quarantine(
        lake,
        payloads.DAILY,
        decode_input(spark, folder, payloads.DAILY),
        partial(replay_daily, table),
    )
    return table.read().drop("id")


class InjectedFailure(RuntimeError):
    """Raised deliberately to simulate a crash during a recovery drill."""


class _FailingCommitTable(Table):
    def commit(self, version: TableVersion) -> None:
        raise InjectedFailure(f"Stopped before committing to {self.path}")


class FaultInjectingLake(Lake):
    """A lake in which writes to the `stop_in` table fail after the data files are written but before the commit."""

    def __init__(self, lake: Lake, stop_in: str):
        super().__init__(lake.spark, lake.root)
        self.stop_in = stop_in

    def table(self, layer: str, name: str) -> Table:
        table = super().table(layer, name)
        return (
            _FailingCommitTable(self.spark, table.path)
            if name == self.stop_in
            else table
        )


def resume_stopped_refresh(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    stop_in: str = layout.SILVER_DAILY.name,
) -> DataFrame:
    """Run a recovery drill: interrupt a silver refresh, resume it, and summarize each table's rows per city.

    The resumed run receives only the lake path and the run time.
    """
    lake = layout.open_lake(
        spark, folder, output, [*layout.PAYLOAD_TABLES.values(), *layout.SILVER_TABLES]
    )
    old_last_ids = {
        spec.name: layout.last_id(lake.ensure(spec)) for spec in layout.SILVER_TABLES
    }
    try:
        silver.refresh_all(FaultInjectingLake(lake, stop_in), run_time)
    except ConcurrentStepsError as exc:
        if not all(isinstance(error, InjectedFailure) for error in exc.errors.values()):
            raise
    silver.refresh_all(Lake(spark, lake.root), run_time, resume=True)
    return union_all(
        lake.ensure(spec)
        .read()
        .groupBy(F.lit(spec.name).alias("table_name"), "city")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr(f"count_if(id > {old_last_ids[spec.name]}) AS new_rows"),
            F.expr("CAST(max(ingested_at) AS timestamp_ntz) AS last_ingested_at"),
        )
        for spec in layout.SILVER_TABLES
    )
