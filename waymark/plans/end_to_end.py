"""End-to-end pipeline: bronze ingestion, silver refresh, warehouse publishing, models and quality checks."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from waymark.operators.joins import union_all
from waymark.plans import layout, mart
from waymark.plans.ingestion import LiveFeeds, RecordedFeeds, ingest_all
from waymark.plans.landing import REPLAY_ACCESS_KEY
from waymark.plans.layers import build_layers, build_model_layers, build_catalog_report
from waymark.plans.publish import operational_tables, publish_all
from waymark.plans.quality import write_quality_report
from waymark.plans.silver import refresh_all
from waymark.runtime import checkpoint
from waymark.sources.inputs import DEFAULT_RUN_TIME
from waymark.sources.tables import Lake


def run_pipeline(
    lake: Lake,
    feeds: RecordedFeeds | LiveFeeds,
    run_time: datetime,
    strict: bool = False,
) -> DataFrame:
    """Run every stage from ingestion to the mart, write the quality report, and return the stored mart.

    Each stage reads the previous stage's committed output. Invalid input and failed checks are recorded, and fail
    the run only in `strict` mode.
    """
    ingest_all(lake, feeds, run_time, strict)
    refresh_all(lake, run_time, strict=strict)
    models = build_layers(
        lake, publish_all(lake, operational_tables(lake)), run_time, strict=strict
    )
    write_quality_report(lake, models, strict)
    return models[mart.NAME]


def full_refresh(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    access_key: str = REPLAY_ACCESS_KEY,
    strict: bool = False,
) -> DataFrame:
    """Run the full pipeline and its checks on recorded API responses and CSV exports, and return the city mart."""
    lake = layout.open_lake(
        spark, folder, output, [*layout.BRONZE_TABLES, *layout.SILVER_TABLES]
    )
    return run_pipeline(lake, RecordedFeeds(folder, access_key), run_time, strict)


def rebuild_catalog_models(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Build the models from the stored tables, then with a full refresh, and report the catalog state after each."""
    root, reports = Lake(spark, output).root, []
    for build_number, build_fn in enumerate(
        (build_model_layers, full_refresh), start=1
    ):
        build_fn(spark, folder, root, run_time)
        reports.append(
            checkpoint(
                build_catalog_report(spark).selectExpr(f"{build_number} AS build", "*")
            )
        )
    return union_all(reports)
