"""Streaming jobs that derive the latest conditions and alerts from weather payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.functions.text import has_text
from waymark.operators.columns import conform_to_schema
from waymark.operators.dedup import latest_per_key
from waymark.plans.quarantine import run_with_quarantine
from waymark.sources import payloads
from waymark.sources.inputs import stream_input
from waymark.sources.merging import SummaryTable, merge_aggregates
from waymark.sources.tables import Lake, TableSpec
from waymark.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    LAYER,
    StreamOptions,
    decode_batch,
    run_stream,
)

CONDITIONS_SCHEMA = {
    "city": "string",
    "payload_id": "bigint",
    "ingested_at": "timestamp_ntz",
    "observed_at": "timestamp_ntz",
    "temperature": "double",
    "humidity": "double",
    "wind_speed": "double",
    "weather_code": "int",
    "is_day": "boolean",
    "precipitation": "boolean",
}
LATEST_CONDITIONS = SummaryTable(
    TableSpec(LAYER, "latest_conditions", CONDITIONS_SCHEMA),
    lambda rows: latest_per_key(rows, ["city"], ["ingested_at", "payload_id"]),
)

# SQL predicate on a daily forecast that triggers each alert type.
ALERT_RULES = {
    "heat": "temp_max >= 38",
    "frost": "temp_min <= 0",
    "storm": "weather_code >= 95",
}

# Track all forecast dates, even without alerts: a late, older forecast may raise an alert that a newer one has cleared.
FORECAST_STATE = TableSpec(
    LAYER,
    "forecast_state",
    {
        "city": "string",
        "date": "date",
        "newest": "struct<ingested_at:timestamp_ntz,payload_id:bigint,position:int,raises:array<boolean>>",
        **{f"first_{alert}": "timestamp_ntz" for alert in ALERT_RULES},
    },
    "trunc(date, 'week')",
)
WEATHER_ALERTS = TableSpec(
    LAYER,
    "weather_alerts",
    {
        "city": "string",
        "date": "date",
        "alert": "string",
        "first_raised_at": "timestamp_ntz",
        "last_forecast_at": "timestamp_ntz",
        "active": "boolean",
    },
    FORECAST_STATE.partition_by,
)


def _flatten_and_trim_city(decoded: DataFrame) -> DataFrame:
    return payloads.flatten(decoded).withColumn("city", F.trim("city"))


def update_latest_conditions(lake: Lake, batch: DataFrame) -> None:
    """Upsert a batch's observations, keeping one row per city. An older payload never overwrites a newer one."""

    def upsert_observations(decoded: DataFrame) -> None:
        observations = conform_to_schema(
            _flatten_and_trim_city(decoded).withColumnRenamed("date", "observed_at"),
            CONDITIONS_SCHEMA,
        )
        LATEST_CONDITIONS.add(lake, observations)

    run_with_quarantine(
        lake,
        payloads.CURRENT,
        decode_batch(batch, payloads.CURRENT),
        upsert_observations,
    )


def update_alerts(lake: Lake, batch: DataFrame) -> None:
    """Merge a batch's daily forecasts into the forecast state and recompute alerts for the affected weekly partitions."""
    first_raised_columns = [f"first_{alert}" for alert in ALERT_RULES]
    alert_flags_sql = ", ".join(
        f"coalesce({rule}, false)" for rule in ALERT_RULES.values()
    )
    forecasts = (
        _flatten_and_trim_city(decode_batch(batch, payloads.DAILY))
        .filter(has_text("city"))
        .selectExpr(
            "city",
            "date",
            f"struct({', '.join(payloads.ARRIVAL_ORDER_COLUMNS)}, array({alert_flags_sql}) AS raises) AS newest",
            *[
                f"IF({rule}, ingested_at, NULL) AS first_{alert}"
                for alert, rule in ALERT_RULES.items()
            ],
        )
    )

    def aggregate_state(rows: DataFrame) -> DataFrame:
        first_raised_aggs = [
            F.min(column).alias(column) for column in first_raised_columns
        ]
        return rows.groupBy("city", "date").agg(
            F.max("newest").alias("newest"), *first_raised_aggs
        )

    state_table = lake.ensure(FORECAST_STATE)
    affected_weeks = merge_aggregates(state_table, forecasts, aggregate_state)
    alert_structs = [
        f"struct('{alert}' AS alert, first_{alert} AS first_raised_at, newest.raises[{index}] AS active)"
        for index, alert in enumerate(ALERT_RULES)
    ]
    alerts = state_table.read(affected_weeks).selectExpr(
        "city",
        "date",
        "newest.ingested_at AS last_forecast_at",
        f"inline(array({', '.join(alert_structs)}))",
    )
    lake.ensure(WEATHER_ALERTS).replace_partitions(
        affected_weeks, alerts.filter("first_raised_at IS NOT NULL")
    )


def stream_latest_conditions(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Maintain the latest observed conditions for each city from the weather stream."""
    lake = Lake(spark, output)
    stream = stream_input(spark, folder, "bronze_weather", options.files_per_batch)
    run_stream(
        lake,
        LATEST_CONDITIONS.spec.name,
        stream,
        lambda batch, _: update_latest_conditions(lake, batch),
        options,
    )
    return LATEST_CONDITIONS.read(lake)


def stream_weather_alerts(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Raise heat, frost and storm alerts from incoming forecasts. Each stays active until a newer forecast clears it."""
    lake = Lake(spark, output)
    stream = stream_input(spark, folder, "bronze_weather", options.files_per_batch)
    run_stream(
        lake,
        WEATHER_ALERTS.name,
        stream,
        lambda batch, _: update_alerts(lake, batch),
        options,
    )
    return lake.ensure(WEATHER_ALERTS).read()
