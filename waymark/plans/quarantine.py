"""Quarantine invalid input with its raw text and a rejection reason instead of failing the job."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from waymark.operators.joins import union_all
from waymark.plans.layout import PAYLOAD_TABLES, QUARANTINE_LAYER
from waymark.runtime import cached, run_concurrently, ensure_parallelism
from waymark.sources import listings, payloads
from waymark.sources.inputs import read_input
from waymark.sources.merging import insert_missing
from waymark.sources.tables import Lake, Table, TableSpec

T = TypeVar("T")

REJECTED_PAYLOADS_SCHEMA = {
    "payload_id": "bigint",
    "city": "string",
    "ingested_at": "timestamp_ntz",
    "reason": "string",
    "raw_data": "string",
}
REJECTED_RECORDS_SCHEMA = {
    "file_name": "string",
    "record_number": "int",
    "reason": "string",
    "raw_text": "string",
}


def payload_quarantine_table(lake: Lake, block: payloads.PayloadBlock) -> Table:
    """Get or create the quarantine table for payloads with an invalid `block`."""
    partition_expr = "trunc(to_date(ingested_at), 'week')"
    return lake.ensure(
        TableSpec(
            QUARANTINE_LAYER,
            f"{block.name}_blocks",
            REJECTED_PAYLOADS_SCHEMA,
            partition_expr,
        )
    )


def record_quarantine_table(lake: Lake, export: listings.ExportSpec) -> Table:
    """Get or create the quarantine table for an export's rejected files and records."""
    return lake.ensure(
        TableSpec(
            QUARANTINE_LAYER,
            f"{export.feed}_records",
            REJECTED_RECORDS_SCHEMA,
            "reason",
        )
    )


def quarantine_payloads(
    lake: Lake, block: payloads.PayloadBlock, decoded: DataFrame
) -> None:
    """Insert rejected payloads into the quarantine table, skipping any that are already there."""
    insert_missing(
        payload_quarantine_table(lake, block),
        payloads.rejected(decoded),
        ["payload_id"],
    )


def run_with_quarantine(
    lake: Lake,
    block: payloads.PayloadBlock,
    decoded: DataFrame,
    work: Callable[[DataFrame], T],
) -> T:
    """Run `work` on decoded payloads while quarantining the rejected ones. Caching avoids parsing them twice."""
    with cached(decoded, eager=True):
        steps = {
            "work": lambda: work(decoded),
            "quarantine": lambda: quarantine_payloads(lake, block, decoded),
        }
        return run_concurrently(lake.spark, steps)["work"]


def quarantine_records(
    lake: Lake, export: listings.ExportSpec, parsed: DataFrame
) -> None:
    """Insert an export's rejected files and records into the quarantine table, skipping any already there."""
    rejected = parsed.filter("reason IS NOT NULL").selectExpr(*REJECTED_RECORDS_SCHEMA)
    insert_missing(
        record_quarantine_table(lake, export),
        rejected,
        ["file_name", "record_number", "raw_text"],
    )


def _read_payloads(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    return read_input(spark, folder, PAYLOAD_TABLES[feed].name)


def decode_input(
    spark: SparkSession, folder: str, block: payloads.PayloadBlock
) -> DataFrame:
    """Read the payloads in an input folder and decode `block` from each."""
    return payloads.decode(
        payloads.in_portions(_read_payloads(spark, folder, block.feed), [block]), block
    )


def rejected_payloads(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Validate every block of every stored payload, quarantine the invalid ones and return them with the reason."""
    lake = Lake(spark, output)

    def quarantine_block(decoded: DataFrame, block: payloads.PayloadBlock) -> DataFrame:
        quarantine_payloads(lake, block, payloads.select_block(decoded, block))
        quarantined = payload_quarantine_table(lake, block).read()
        return quarantined.selectExpr(
            f"'{block.name}' AS block", "payload_id", "city", "reason"
        )

    def validate_feed(feed: str) -> DataFrame:
        blocks = payloads.BLOCKS_BY_FEED[feed]
        decoded = payloads.decode_blocks(
            ensure_parallelism(_read_payloads(spark, folder, feed), "id"), blocks
        )
        has_invalid_block = " OR ".join(f"{block.name} IS NULL" for block in blocks)
        with cached(decoded.filter(has_invalid_block), eager=True) as invalid_payloads:
            steps = {
                block.name: partial(quarantine_block, invalid_payloads, block)
                for block in blocks
            }
            return union_all(run_concurrently(spark, steps).values())

    return union_all(
        run_concurrently(
            spark, {feed: partial(validate_feed, feed) for feed in PAYLOAD_TABLES}
        ).values()
    )
