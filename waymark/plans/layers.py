"""Materialize the staging models and the mart as tables, registered in the catalog as `<layer>.<model>`."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from waymark.operators.checks import require_no_violations
from waymark.operators.joins import union_all
from waymark.plans import mart, staging
from waymark.runtime import run_concurrently
from waymark.sources.files import HadoopFolder
from waymark.sources.inputs import DEFAULT_RUN_TIME
from waymark.sources.tables import Lake, Table

MODEL_NAMES = (*(model.name for model in staging.MODELS), mart.NAME)


@dataclass(frozen=True)
class LayerConfig:
    """Target layers for models. Names are trimmed and never prefixed; None or blank falls back to `default`."""

    staging: str | None = "silver_layer"
    marts: str | None = "gold_layer"
    default: str = "default"

    def of(self, model: str) -> str:
        """Return the layer name for the given model."""
        configured_layer = self.marts if model == mart.NAME else self.staging
        return (configured_layer or "").strip() or self.default

    def table(self, lake: Lake, model: str) -> Table:
        """Return the table for the given model."""
        return lake.table(self.of(model), model)

    def store(self, lake: Lake, model: str, rows: DataFrame) -> DataFrame:
        """Overwrite a model's table, register it as the view `<layer>.<model>`, and return the stored rows."""
        layer = self.of(model)
        table = self.table(lake, model).overwrite(rows)
        (folder,) = table.data_folders()
        data_path = HadoopFolder(lake.spark, folder).full_path()
        lake.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`")
        lake.spark.sql(
            f"CREATE OR REPLACE VIEW `{layer}`.`{model}` AS SELECT * FROM parquet.`{data_path}`"
        )
        return table.read()


DEFAULT_LAYERS = LayerConfig()


def store_model(
    lake: Lake,
    model: staging.StagingModel,
    source: DataFrame,
    layers: LayerConfig = DEFAULT_LAYERS,
    strict: bool = False,
) -> DataFrame:
    """Build and materialize a staging model. In `strict` mode, fail if any source row violates its validation rule."""
    if strict and model.offends:
        require_no_violations(
            model.name,
            source.filter(model.offends()).count(),
            "source rows have unreadable values",
        )
    return layers.store(lake, model.name, model.build(source))


def build_layers(
    lake: Lake,
    sources: Mapping[str, DataFrame],
    run_time: datetime,
    layers: LayerConfig = DEFAULT_LAYERS,
    strict: bool = False,
) -> dict[str, DataFrame]:
    """Materialize the six staging models concurrently, then the mart. Return the stored DataFrames by model name."""
    materialize = partial(store_model, lake, layers=layers, strict=strict)
    tasks = {
        model.name: partial(materialize, model, sources[model.source])
        for model in staging.MODELS
    }
    staging_dfs = run_concurrently(lake.spark, tasks)
    profiles = mart.build_mart(
        [staging_dfs[model.name] for model in mart.INPUT_MODELS], run_time
    )
    return {**staging_dfs, mart.NAME: layers.store(lake, mart.NAME, profiles)}


def build_catalog_report(
    spark: SparkSession, layers: LayerConfig = DEFAULT_LAYERS
) -> DataFrame:
    """Report each catalog model's row count, columns, and latest ingestion time (staging) or place count (mart)."""

    def describe_model(model: str) -> DataFrame:
        df = spark.table(f"`{layers.of(model)}`.`{model}`")
        is_mart = model == mart.NAME
        return df.selectExpr(
            f"'{layers.of(model)}.{model}' AS sql_name",
            "count(*) AS row_count",
            f"'{','.join(df.columns)}' AS column_names",
            f"{'CAST(NULL AS timestamp_ntz)' if is_mart else 'max(ingested_at)'} AS last_ingested_at",
            f"{'coalesce(sum(landmark_count + restaurant_count), 0)' if is_mart else 'bigint(NULL)'} AS place_count",
        )

    return union_all(map(describe_model, MODEL_NAMES))


def build_layers_report(
    models: Mapping[str, DataFrame], layers: LayerConfig = DEFAULT_LAYERS
) -> DataFrame:
    """Report each materialized model's layer and its row, column and distinct city counts."""
    return union_all(
        df.selectExpr(
            f"'{layers.of(name)}' AS layer",
            f"'{name}' AS model",
            "count(*) AS row_count",
            f"{len(df.columns)} AS column_count",
            f"{'count(DISTINCT city)' if 'city' in df.columns else 'bigint(NULL)'} AS city_count",
        )
        for name, df in models.items()
    )


def _materialize_model(
    spark: SparkSession, folder: str, output: str | None, model: staging.StagingModel
) -> DataFrame:
    return store_model(Lake(spark, output), model, model.read(spark, folder))


def stg_current_weather(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Materialize each city's latest observed conditions, with its mean temperature and wind speed."""
    return _materialize_model(spark, folder, output, staging.CURRENT)


def stg_daily_weather(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Materialize the latest forecast for each city and date."""
    return _materialize_model(spark, folder, output, staging.DAILY)


def stg_hourly_weather(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Materialize the latest forecast for each city and hour, regardless of the source timestamp format."""
    return _materialize_model(spark, folder, output, staging.HOURLY)


def stg_landmarks(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Materialize one row per city and landmark name, numbered within its category."""
    return _materialize_model(spark, folder, output, staging.LANDMARKS)


def stg_hotels(
    spark: SparkSession, folder: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Materialize one row per hotel name and location, with its price, score and rank."""
    return store_model(
        Lake(spark, output),
        staging.HOTELS,
        staging.HOTELS.read(spark, folder),
        strict=strict,
    )


def stg_restaurants(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Materialize the latest listing for each restaurant id and city."""
    return _materialize_model(spark, folder, output, staging.RESTAURANTS)


def city_destination_profile(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Materialize the city mart: forecast, current conditions, and landmark and restaurant counts per city."""
    profiles = mart.build_mart(mart.read_staged_inputs(spark, folder), run_time)
    return DEFAULT_LAYERS.store(Lake(spark, output), mart.NAME, profiles)


def build_model_layers(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    strict: bool = False,
) -> DataFrame:
    """Materialize all staging models and the mart in dependency order, and return a summary of the tables."""
    sources = {model.source: model.read(spark, folder) for model in staging.MODELS}
    return build_layers_report(
        build_layers(Lake(spark, output), sources, run_time, strict=strict)
    )
