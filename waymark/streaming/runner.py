"""Helpers for running streaming queries that write to lake tables.

Payloads are accepted no matter how late they arrive, so a watermark could never expire these jobs' state and Spark's
state store would grow without bound. The jobs keep state in their own tables instead: each micro-batch is either
appended or merged into only the daily partitions it affects. These writes are idempotent, so together with Spark's
checkpointed offsets they let a job restart without losing or duplicating data.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.operators.joins import union_all
from waymark.plans.layout import PAYLOAD_TABLES
from waymark.sources import payloads
from waymark.sources.inputs import stream_input
from waymark.sources.tables import Lake

LAYER = "live"


@dataclass(frozen=True)
class StreamOptions:
    """Trigger and batch size settings for a streaming job.

    Without a trigger `interval` such as '20 minutes', the job processes all available files and then stops.
    """

    interval: str | None = None
    files_per_batch: int | None = None


DEFAULT_STREAM_OPTIONS = StreamOptions()


def run_stream(
    lake: Lake,
    name: str,
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    options: StreamOptions,
) -> None:
    """Call `process_batch` with each micro-batch and its batch ID, resuming from the lake's checkpoint for `name`."""
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{lake.root}/progress/{name}"
    )
    query = writer.trigger(**trigger).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def read_combined_payload_stream(
    spark: SparkSession, folder: str, options: StreamOptions
) -> DataFrame:
    """Read the weather and landmark payloads in `folder` as one stream, with a `feed` column identifying the source."""
    return union_all(
        stream_input(spark, folder, table.name, options.files_per_batch).withColumn(
            "feed", F.lit(feed)
        )
        for feed, table in PAYLOAD_TABLES.items()
    )


def of_feed(batch: DataFrame, feed: str) -> DataFrame:
    """Filter a combined micro-batch to the payloads of a single feed."""
    return batch.filter(F.col("feed") == feed)


def decode_batch(batch: DataFrame, block: payloads.PayloadBlock) -> DataFrame:
    """Decode the given block of each payload in a micro-batch."""
    return payloads.decode(payloads.in_portions(batch, [block]), block)
