"""Streaming jobs that monitor arrivals on the two feeds without parsing the payloads."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark import schemas
from waymark.functions.times import timestamp_ntz_lit
from waymark.operators.dedup import first_per_key
from waymark.plans.layout import BY_INGEST_DAY, QUARANTINE_LAYER
from waymark.runtime import cached
from waymark.sources.inputs import DEFAULT_RUN_TIME, stream_input
from waymark.sources.merging import insert_missing, merge_aggregates
from waymark.sources.tables import Lake, TableSpec
from waymark.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    LAYER,
    StreamOptions,
    read_combined_payload_stream,
    run_stream,
)

POLLING_WINDOW = "20 minutes"
ALLOWED_LATENESS = timedelta(days=2)
ALLOWED_FUTURE_SKEW = timedelta(days=3)
DAILY_KEY = ["feed", "city", "ingest_day"]

ADMITTED_PAYLOADS = TableSpec(
    LAYER,
    "admitted_payloads",
    {"feed": "string", "ingest_day": "date", **schemas.PAYLOADS},
    BY_INGEST_DAY,
)
TIMELY_PAYLOADS = replace(ADMITTED_PAYLOADS, name="timely_payloads")
POSTDATED_PAYLOADS = TableSpec(
    QUARANTINE_LAYER, "postdated_payloads", ADMITTED_PAYLOADS.schema, "feed"
)
FEED_PAIRING = TableSpec(
    LAYER,
    "feed_pairing",
    {
        "city": "string",
        "ingest_day": "date",
        "weather_at": "timestamp_ntz",
        "landmarks_at": "timestamp_ntz",
        "state": "string",
        "ready_at": "timestamp_ntz",
    },
    "ingest_day",
)
COUNTED_RESPONSES = TableSpec(
    LAYER,
    "counted_answers",
    {
        "response_id": "bigint",
        "feed": "string",
        "answered_at": "timestamp_ntz",
        "status": "int",
    },
    "to_date(answered_at)",
)
FEED_HEALTH = TableSpec(
    LAYER,
    "feed_health",
    {
        "feed": "string",
        "window_start": "timestamp_ntz",
        "answers": "bigint",
        "succeeded": "bigint",
        "throttled": "bigint",
        "transport_errors": "bigint",
        "other_failures": "bigint",
        "failure_rate": "double",
    },
    "to_date(window_start)",
)


def with_ingest_day(payloads: DataFrame) -> DataFrame:
    """Drop payloads without a city or ingest time, and add the ingest date as `ingest_day`."""
    return payloads.dropna(subset=["city", "ingested_at"]).withColumn(
        "ingest_day", F.to_date("ingested_at")
    )


def append_first_daily_payloads(lake: Lake, batch: DataFrame) -> None:
    """Append the batch's earliest payload for each feed, city and day not already in the table."""
    earliest_df = first_per_key(
        with_ingest_day(batch), DAILY_KEY, ["ingested_at", "id"]
    )
    insert_missing(lake.ensure(ADMITTED_PAYLOADS), earliest_df, DAILY_KEY)


def deduplicate_with_watermark(stream: DataFrame, now: Column) -> DataFrame:
    """Keep the first payload per feed, city and day, plus all that are `postdated` by over `ALLOWED_FUTURE_SKEW`.

    The watermark lets Spark evict old keys, bounding the state to a few days. Postdated payloads bypass it;
    otherwise one wrong year would make all other payloads late. The watermark delay is the allowed future skew
    plus the allowed lateness, plus one day because event times are truncated to midnight and rows equal to the
    watermark are also dropped.
    """
    flagged_df = with_ingest_day(stream).withColumn(
        "postdated", F.col("ingested_at") > now + F.lit(ALLOWED_FUTURE_SKEW)
    )
    # Watermarks need a zoned timestamp. Deriving it from the epoch day makes it independent of the session time zone.
    timely_df = flagged_df.filter("NOT postdated").withColumn(
        "day", F.expr("timestamp_seconds(unix_date(ingest_day) * 86400L)")
    )
    watermarked_df = timely_df.withWatermark(
        "day", f"{(ALLOWED_FUTURE_SKEW + ALLOWED_LATENESS).days + 1} days"
    )
    return (
        watermarked_df.dropDuplicates(["feed", "city", "day"])
        .drop("day")
        .union(flagged_df.filter("postdated"))
    )


def write_timely_payloads(lake: Lake, batch: DataFrame, batch_number: int) -> None:
    """Append a batch from `deduplicate_with_watermark`, quarantining postdated payloads. Idempotent on replay."""
    with cached(batch, eager=True):
        for spec, df in (
            (TIMELY_PAYLOADS, batch.filter("NOT postdated")),
            (POSTDATED_PAYLOADS, batch.filter("postdated")),
        ):
            table = lake.ensure(spec)
            if table.properties.get("last_batch") != batch_number and not df.isEmpty():
                table.append(df, last_batch=batch_number)


def update_feed_pairing(lake: Lake, batch: DataFrame) -> None:
    """Upsert each feed's first arrival time per city and day in the batch, and whether both feeds have arrived."""

    def aggregate_first_arrivals(arrivals_df: DataFrame) -> DataFrame:
        state_sql = """CASE WHEN landmarks_at IS NULL THEN 'weather_only'
            WHEN weather_at IS NULL THEN 'landmarks_only' ELSE 'ready' END"""
        return (
            arrivals_df.groupBy("city", "ingest_day")
            .agg(
                F.min("weather_at").alias("weather_at"),
                F.min("landmarks_at").alias("landmarks_at"),
            )
            .withColumn("state", F.expr(state_sql))
            .withColumn(
                "ready_at",
                F.expr("IF(state = 'ready', greatest(weather_at, landmarks_at), NULL)"),
            )
        )

    time_exprs = [
        f"IF(feed = '{feed}', ingested_at, NULL) AS {feed}_at"
        for feed in ("weather", "landmarks")
    ]
    merge_aggregates(
        lake.ensure(FEED_PAIRING),
        with_ingest_day(batch).selectExpr("city", "ingest_day", *time_exprs),
        aggregate_first_arrivals,
    )


def aggregate_health_by_window(answers: DataFrame) -> DataFrame:
    """Count already deduplicated API responses by feed, polling window and outcome."""
    return answers.groupBy(
        "feed", F.window("answered_at", POLLING_WINDOW)["start"].alias("window_start")
    ).agg(
        F.expr("count(*) AS answers"),
        F.expr("count_if(status = 200) AS succeeded"),
        F.expr("count_if(status = 429) AS throttled"),
        F.expr("count_if(status IS NULL) AS transport_errors"),
        F.expr("count_if(status NOT IN (200, 429)) AS other_failures"),
        F.expr("count_if(NOT status <=> 200) / count(*) AS failure_rate"),
    )


def update_feed_health(lake: Lake, batch: DataFrame) -> None:
    """Insert new API responses and recompute the window aggregates for the affected days.

    Duplicates of a response share its timestamp, so deduplication only needs to scan that day's partition.
    """
    responses_table = lake.ensure(COUNTED_RESPONSES)
    partitions = insert_missing(
        responses_table,
        batch.selectExpr(*COUNTED_RESPONSES.schema).distinct(),
        ["response_id"],
    )
    lake.ensure(FEED_HEALTH).replace_partitions(
        partitions, aggregate_health_by_window(responses_table.read(partitions))
    )


def stream_once_per_day(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Store the first payload to arrive for each feed, city and day, and list the stored payloads."""
    lake = Lake(spark, output)
    stream = read_combined_payload_stream(spark, folder, options)
    run_stream(
        lake,
        ADMITTED_PAYLOADS.name,
        stream,
        lambda batch, _: append_first_daily_payloads(lake, batch),
        options,
    )
    return (
        lake.ensure(ADMITTED_PAYLOADS)
        .read()
        .selectExpr(*DAILY_KEY, "id AS payload_id", "ingested_at")
    )


def stream_timely_payloads(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Deduplicate payloads per feed, city and day with bounded state. Payloads over two days late may be dropped.

    Payloads dated over three days after the run time are quarantined. When the job runs at an interval, the run
    time advances with the wall clock.
    """
    lake = Lake(spark, output)
    now = timestamp_ntz_lit(run_time)
    if options.interval:
        now += F.current_timestamp() - F.timestamp_seconds(
            F.lit(datetime.now().timestamp())
        )
    stream = deduplicate_with_watermark(
        read_combined_payload_stream(spark, folder, options), now
    )
    run_stream(
        lake,
        TIMELY_PAYLOADS.name,
        stream,
        lambda batch, batch_number: write_timely_payloads(lake, batch, batch_number),
        options,
    )
    return (
        lake.ensure(TIMELY_PAYLOADS)
        .read()
        .selectExpr(*DAILY_KEY, "id AS payload_id", "ingested_at")
    )


def stream_feed_pairing(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Track, for each city and day, whether both feeds' payloads have arrived or one is still pending."""
    lake = Lake(spark, output)
    stream = read_combined_payload_stream(spark, folder, options).select(
        "feed", "city", "ingested_at"
    )
    run_stream(
        lake,
        FEED_PAIRING.name,
        stream,
        lambda batch, _: update_feed_pairing(lake, batch),
        options,
    )
    return lake.ensure(FEED_PAIRING).read()


def stream_feed_health(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Count each service's successful, throttled and failed requests per 20-minute polling window."""
    lake = Lake(spark, output)
    stream = stream_input(spark, folder, "api_responses", options.files_per_batch).drop(
        "city", "body"
    )
    run_stream(
        lake,
        FEED_HEALTH.name,
        stream,
        lambda batch, _: update_feed_health(lake, batch),
        options,
    )
    return lake.ensure(FEED_HEALTH).read()
