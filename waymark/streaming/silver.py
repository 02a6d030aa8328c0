"""Incremental refresh of the silver tables from a payload stream."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.functions.times import timestamp_ntz_lit
from waymark.operators.dedup import latest_per_key
from waymark.operators.joins import align_on_key, skew_join
from waymark.plans import layout, silver
from waymark.plans.quarantine import quarantine_payloads
from waymark.runtime import cached, run_concurrently
from waymark.sources import payloads
from waymark.sources.inputs import DEFAULT_RUN_TIME
from waymark.sources.merging import insert_missing
from waymark.sources.tables import Lake, Table, TableSpec
from waymark.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    LAYER,
    StreamOptions,
    read_combined_payload_stream,
    of_feed,
    run_stream,
)

AMENDMENTS_PER_REWRITE = 24


def _refresh_incrementally(
    table: Table,
    model: silver.SilverTable,
    lookback_payloads: DataFrame,
    cities: DataFrame,
    run_time: datetime,
) -> None:
    """Recompute only the `cities` flagged `redone`, with the same result as a full refresh from `lookback_payloads`.

    For all other cities, only stored rows in the newly added part of the forecast range are deleted.
    """
    batch = silver.prepare_batch(
        table,
        skew_join(lookback_payloads, cities.filter("redone"), ["city"], "left_semi"),
    )
    is_outside_previous_range = F.lit(False)
    properties = {"last_id": batch.last_id}
    if model.scope is silver.forecast_range:
        batch = replace(
            batch, times=lookback_payloads.selectExpr(*silver.TIME_RANGE_EXPRS).first()
        )
        properties["streamed_range"] = [time.isoformat() for time in batch.times]
        previous_range = [
            timestamp_ntz_lit(datetime.fromisoformat(time))
            for time in table.properties.get("streamed_range", ())
        ]
        is_outside_previous_range = (
            ~F.col("date").cast("timestamp_ntz").between(*previous_range)
            if previous_range
            else F.lit(True)
        )
    scope = model.scope(batch, run_time)
    is_stale = scope.covers & (F.col("redone") | is_outside_previous_range)
    stale_rows = table.read(
        scope.partitions,
        lambda rows: skew_join(rows, cities, ["city"], "left_semi", is_stale),
    )
    table.amend(
        stale_rows, latest_per_key(batch.rows, model.keys, ["id"]), **properties
    )


def fold_into_table(
    lake: Lake, run_time: datetime, model: silver.SilverTable, decoded: DataFrame
) -> None:
    """Append a batch's new decoded payloads to the accepted payloads table and refresh the affected cities.

    Each city is recomputed from all its payloads in the lookback window, so a late-arriving older payload never
    overwrites newer data. The batch writes only the recomputed rows and the IDs of the rows they replace. Amended
    partitions are compacted once any of them reaches `AMENDMENTS_PER_REWRITE` amendments.
    """
    valid_payloads = payloads.filter_non_empty(decoded)
    spec = TableSpec(
        LAYER,
        f"accepted_{model.block.name}",
        dict(valid_payloads.dtypes),
        layout.BY_INGEST_DAY,
    )
    accepted_table = lake.ensure(spec)
    table = lake.ensure(model.spec)
    tasks = {
        "accept": lambda: insert_missing(
            accepted_table, valid_payloads, ["payload_id"]
        ),
        "quarantine": lambda: quarantine_payloads(lake, model.block, decoded),
    }
    if run_concurrently(lake.spark, tasks)["accept"]:
        lookback_payloads = silver.filter_to_lookback(
            accepted_table.read(silver.lookback_partitions(run_time)), run_time
        )
        latest_ingest_times = lookback_payloads.groupBy("city").agg(
            F.max("ingested_at").alias("newest_payload")
        )
        batch_cities = (
            valid_payloads.select("city").distinct().withColumn("redone", F.lit(True))
        )
        # Caching gives Spark the size of the city list, so it can broadcast a small one instead of shuffling the table.
        with cached(
            align_on_key("city", [latest_ingest_times], [batch_cities]), eager=True
        ) as cities:
            _refresh_incrementally(table, model, lookback_payloads, cities, run_time)
    if any(
        len(folders) >= AMENDMENTS_PER_REWRITE
        for folders in table.version.withdrawn.values()
    ):
        amended_partitions = [(day, day) for day in table.version.withdrawn]
        table.replace_partitions(amended_partitions, table.read(amended_partitions))


def refresh_from_stream(
    lake: Lake,
    stream: DataFrame,
    clock: Callable[[], datetime],
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> None:
    """Refresh the four silver tables from the combined payload stream. `clock` returns each micro-batch's run time."""

    def process_batch(batch: DataFrame, _: int) -> None:
        run_time = clock()
        get_recent_payloads = partial(
            of_feed, silver.filter_to_lookback(batch, run_time)
        )
        silver.for_each_table(
            lake.spark,
            silver.TABLES,
            get_recent_payloads,
            partial(fold_into_table, lake, run_time),
        )

    run_stream(lake, "silver_refresh", stream, process_batch, options)


def stream_silver_refresh(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    payload_folder: str | None = None,
) -> DataFrame:
    """Merge incoming payloads into the four silver tables and return the daily table without its `id` column.

    Payload files are read from `payload_folder`, which defaults to `folder`. When a trigger interval is set, the
    run time advances by the elapsed wall-clock time.
    """
    lake = layout.open_lake(spark, folder, output, layout.SILVER_TABLES)
    started_at = datetime.now()

    def get_run_time() -> datetime:
        return (
            run_time + (datetime.now() - started_at) if options.interval else run_time
        )

    refresh_from_stream(
        lake,
        read_combined_payload_stream(spark, payload_folder or folder, options),
        get_run_time,
        options,
    )
    return lake.ensure(layout.SILVER_DAILY).read().drop("id")
