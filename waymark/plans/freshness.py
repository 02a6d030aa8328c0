"""Data freshness reporting for the published tables."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.functions.times import timestamp_ntz_lit
from waymark.operators.joins import union_all
from waymark.plans.publish import PUBLISHED_NAMES, for_warehouse, operational_inputs
from waymark.plans.silver import LOOKBACK
from waymark.runtime import create_report_df
from waymark.sources.inputs import DEFAULT_RUN_TIME

# This table stores only the ingestion date, so its freshness cutoff is truncated to midnight.
_DATE_GRAIN_TABLE = PUBLISHED_NAMES["silver_current"]


def build_freshness_report(
    spark: SparkSession, sources: Mapping[str, DataFrame], run_time: datetime
) -> DataFrame:
    """Report the row count and latest ingestion time per table (including empty ones) and per non-blank city.

    A table or city is `stale` if it has no rows within the lookback window.
    """
    df = union_all(
        for_warehouse(sources[source]).selectExpr(
            f"'{name}' AS target_table",
            (
                "nullif(trim(CITY), '') AS city"
                if "city" in sources[source].columns
                else "string(NULL) AS city"
            ),
            "INGESTED_AT AS ingested_at",
            "true AS stored",
        )
        for source, name in PUBLISHED_NAMES.items()
    )
    placeholder_rows = [{"target_table": name} for name in PUBLISHED_NAMES.values()]
    df = union_all(
        [df, create_report_df(spark, placeholder_rows, {"target_table": "string"})]
    )
    summary = df.groupingSets(
        [["target_table"], ["target_table", "city"]], "target_table", "city"
    ).agg(
        F.expr("IF(grouping(city) = 1, 'table', 'city') AS scope"),
        F.expr("count(stored) AS row_count"),
        F.expr("max(ingested_at) AS last_ingested_at"),
    )
    last_ingested_at = F.col("last_ingested_at")
    cutoff = run_time - LOOKBACK
    date_grain_cutoff = F.when(
        F.col("target_table") == _DATE_GRAIN_TABLE, timestamp_ntz_lit(cutoff.date())
    )
    return summary.filter("scope = 'table' OR city IS NOT NULL").select(
        "target_table",
        "scope",
        "city",
        "row_count",
        last_ingested_at,
        F.floor((timestamp_ntz_lit(run_time) - last_ingested_at).cast("decimal(20, 6)"))
        .cast("bigint")
        .alias("age_seconds"),
        (
            last_ingested_at.isNull()
            | (
                last_ingested_at
                < date_grain_cutoff.otherwise(timestamp_ntz_lit(cutoff))
            )
        ).alias("stale"),
    )


def source_freshness(
    spark: SparkSession, folder: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Report the age of each published table's latest row as of `run_time`, and flag stale cities."""
    return build_freshness_report(spark, operational_inputs(spark, folder), run_time)
