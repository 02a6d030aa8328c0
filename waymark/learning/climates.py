"""K-means clustering of cities into climate types by their mean daily weather."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.analytics.weather import filter_valid_daily
from waymark.plans import staging
from waymark.runtime import checkpoint, run_concurrently

NUM_CLIMATE_CLUSTERS = 5
MIN_FORECAST_DAYS = 7
KMEANS_RESTARTS = 4
MEAN_FEATURES = {
    "avg_high": "max_temp",
    "avg_low": "min_temp",
    "avg_wind": "max_wind_speed",
}


def cluster_climates(
    daily: DataFrame, num_clusters: int = NUM_CLIMATE_CLUSTERS
) -> DataFrame:
    """Return the three mean features and a zero-based `cluster` for cities with at least a week of complete forecasts.

    Features are standardised so that they have equal weight. K-means can converge to a poor local optimum, so it
    is run with several seeds and the model with the lowest training cost is kept.
    """
    city_means = checkpoint(
        filter_valid_daily(daily)
        .dropna(subset=list(MEAN_FEATURES.values()))
        .groupBy("city")
        .agg(
            *[
                F.avg(source_col).alias(name)
                for name, source_col in MEAN_FEATURES.items()
            ],
            F.count("*").alias("days"),
        )
        .filter(F.col("days") >= MIN_FORECAST_DAYS)
        .drop("days")
    )
    # Round so that floating-point summation error does not separate cities with equal means.
    feature_cols = [F.round(name, 9) for name in MEAN_FEATURES]
    feature_stats = city_means.agg(
        *[F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in feature_cols]
    ).first()
    z_scores = [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(feature_cols, feature_stats)
        if stddev
    ]
    if not z_scores:
        return city_means.withColumn("cluster", F.lit(0))
    features_df = city_means.withColumn("features", array_to_vector(F.array(*z_scores)))
    fit_tasks = {
        f"start {seed}": partial(
            KMeans(k=num_clusters, seed=seed, predictionCol="cluster").fit, features_df
        )
        for seed in range(KMEANS_RESTARTS)
    }
    models = run_concurrently(daily.sparkSession, fit_tasks).values()
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )


def city_climate_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster destinations into five climate types."""
    return cluster_climates(staging.DAILY.latest(spark, folder))
