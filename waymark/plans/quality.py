"""Data quality checks for the staging models and the mart."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.operators.checks import (
    count_violations,
    find_null_values,
    find_duplicate_keys,
    require_no_violations,
)
from waymark.operators.columns import conform_to_schema
from waymark.operators.joins import union_all
from waymark.plans import mart, staging
from waymark.plans.layers import DEFAULT_LAYERS, LayerConfig
from waymark.sources.tables import Lake

QUALITY_REPORT = ("reports", "quality_report")

# Model name -> (not-null columns, unique key).
MODEL_CONSTRAINTS = {
    **{model.name: (model.required, model.grain) for model in staging.MODELS},
    mart.NAME: (("city",), {"city": "city"}),
}

VIOLATIONS_SCHEMA = {
    "model": "string",
    "city": "string",
    "key_time": "timestamp_ntz",
    "name": "string",
    "latitude": "double",
    "longitude": "double",
    "restaurant_source_id": "bigint",
    "row_count": "bigint",
}
_VIOLATION_COLUMNS = {
    "daily_date": "key_time",
    "date": "key_time",
    "landmark_name": "name",
    "hotel_key": "name",
}


def run_model_checks(models: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per check. Includes the model's row count, since an empty table passes every check."""
    return union_all(
        count_violations(models[name], required, key).selectExpr(
            f"'{name}' AS model", "*"
        )
        for name, (required, key) in MODEL_CONSTRAINTS.items()
    )


def write_quality_report(
    lake: Lake, models: Mapping[str, DataFrame], strict: bool = False
) -> DataFrame:
    """Run all checks and write the report. With `strict`, raise after writing if any check failed."""
    report = lake.table(*QUALITY_REPORT).overwrite(run_model_checks(models)).read()
    if strict:
        failed = sorted(
            f"{check.model}.{check.check_name}"
            for check in report.filter("NOT passed").collect()
        )
        require_no_violations(
            "quality_report", len(failed), f"checks failed ({', '.join(failed)})"
        )
    return report


def read_stored_models(
    lake: Lake, layers: LayerConfig = DEFAULT_LAYERS
) -> dict[str, DataFrame]:
    """Read the current version of all seven models from the lake."""
    return {name: layers.table(lake, name).read() for name in MODEL_CONSTRAINTS}


def find_key_violations(models: Mapping[str, DataFrame]) -> DataFrame:
    """Return the duplicate keys of every model. Key columns that do not apply to a model are null."""
    duplicates = {
        name: find_duplicate_keys(models[name], key)
        for name, (_, key) in MODEL_CONSTRAINTS.items()
    }
    return union_all(
        conform_to_schema(
            keys.withColumnsRenamed(_VIOLATION_COLUMNS).withColumn(
                "model", F.lit(name)
            ),
            VIOLATIONS_SCHEMA,
        )
        for name, keys in duplicates.items()
    )


def find_duplicate_source_keys(
    model: staging.StagingModel, source: DataFrame
) -> DataFrame:
    """Return one row per duplicate source key, with the id of the row that deduplication keeps.

    `tied_rows` counts the rows that share the latest ingestion time; above 1, the id was the tiebreaker.
    """
    keys = [
        F.expr(f"{expression} AS {name}") for name, expression in model.grain.items()
    ]
    stats_by_ingest_time = (
        model.clean(source)
        .groupBy(*keys, "ingested_at")
        .agg(
            F.min(model.row_id).alias("low_id"),
            F.max(model.row_id).alias("high_id"),
            F.count("*").alias("size"),
        )
    )
    return (
        stats_by_ingest_time.groupBy(*model.grain)
        .agg(
            F.expr("max(struct(ingested_at, high_id, size)) AS newest"),
            F.expr("min(low_id) AS first_id"),
            F.expr("sum(size) AS row_count"),
        )
        .filter("row_count > 1")
        .selectExpr(
            "newest.high_id AS kept_id",
            "first_id",
            "row_count",
            "newest.size AS tied_rows",
        )
    )


def quality_report(
    spark: SparkSession, folder: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Write and return the results of all 29 checks on the seven models.

    With `strict`, raise after writing if any check failed. Ranks and averages are not computed, since no check
    uses them.
    """
    models = {model.name: model.latest(spark, folder) for model in staging.MODELS}
    profiles = mart.build_destination_profiles(*mart.read_staged_inputs(spark, folder))
    return write_quality_report(
        Lake(spark, output), {**models, mart.NAME: profiles}, strict
    )


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Return the staged rows with a null in a required column, identified by source row id."""
    return union_all(
        find_null_values(
            model.latest(spark, folder), model.required, model.row_id
        ).selectExpr(f"'{model.name}' AS model", "*")
        for model in staging.MODELS
    )


def check_source_grain(spark: SparkSession, folder: str) -> DataFrame:
    """Check each source for duplicate keys before deduplication, and report which row is kept for each."""
    return union_all(
        find_duplicate_source_keys(model, model.read(spark, folder)).selectExpr(
            f"'{model.name}' AS model", "*"
        )
        for model in staging.MODELS
    )


def _find_grain_duplicates(
    spark: SparkSession, folder: str, model: staging.StagingModel
) -> DataFrame:
    return find_duplicate_keys(model.clean(model.read(spark, folder)), model.grain)


def check_current_grain(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate (city, ingestion date) keys in the stored observations."""
    history = staging.CURRENT.clean(staging.CURRENT.read(spark, folder))
    return find_duplicate_keys(
        history, {"city": "city", "ingest_day": "to_date(ingested_at)"}
    )


def check_daily_grain(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate (city, date) keys in the stored daily forecasts."""
    return _find_grain_duplicates(spark, folder, staging.DAILY)


def check_hourly_grain(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate (city, hour) keys in the stored hourly forecasts."""
    return _find_grain_duplicates(spark, folder, staging.HOURLY)


def check_hotel_grain(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate (lowercase name, latitude, longitude) keys in the hotel listings."""
    return _find_grain_duplicates(spark, folder, staging.HOTELS)


def check_landmark_grain(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate (city, landmark name) keys in the stored landmarks."""
    return _find_grain_duplicates(spark, folder, staging.LANDMARKS)


def check_restaurant_grain(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate (restaurant id, city) keys in the restaurant listings."""
    return _find_grain_duplicates(spark, folder, staging.RESTAURANTS)
