"""Next-day precipitation probability model, trained on each city's observed conditions."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waymark.functions.text import has_text
from waymark.learning.evaluation import LAYER, compute_holdout_errors, save_evaluation
from waymark.operators.dedup import latest_per_key
from waymark.plans import staging
from waymark.runtime import checkpoint
from waymark.sources.inputs import DEFAULT_RUN_TIME
from waymark.sources.tables import Lake

NAME = "rain_next_day_model"

# Time-based split: hold out the days just before the run, so the model is evaluated on data after its training period.
HOLDOUT_PERIOD = timedelta(days=17)
L2_REG_PARAM = 0.001
CONVERGENCE_TOLERANCE = 0.001


def _build_daily_features(conditions: DataFrame, test_start_date: date) -> DataFrame:
    """Build one row per city and day with the next-day label and features (`signals`) free of look-ahead leakage."""
    observations = staging.clean_current(conditions).withColumn(
        "day", F.to_date("ingested_at")
    )
    daily_observations = latest_per_key(
        observations.filter(has_text("city") & F.col("day").isNotNull()),
        ["city", "day"],
        ["current_weather_id"],
    )
    city_window = Window.partitionBy("city").orderBy("day")
    has_next_day = F.lead("day").over(city_window) == F.date_add("day", 1)
    history = daily_observations.withColumns(
        {
            "wet_next_day": F.when(
                has_next_day, F.lead("precipitation").over(city_window)
            ),
            "wet_days": F.count_if("precipitation").over(city_window),
            "known_days": F.count("precipitation").over(city_window),
        }
    )
    split = (
        F.when(F.isnull("wet_next_day"), "unlabelled")
        .when(F.col("day") < test_start_date, "train")
        .otherwise("test")
    )
    smoothed_wet_rate = "(wet_days + 1) / (known_days + 4)"
    features_sql = f"""array(
        coalesce(double(precipitation), {smoothed_wet_rate}),
        ln({smoothed_wet_rate} / (1 - {smoothed_wet_rate})),
        IF(humidity BETWEEN 0 AND 100, humidity, 50) / 100,
        IF(temperature BETWEEN -60 AND 60, temperature, 15) / 30,
        IF(wind_speed BETWEEN 0 AND 200, wind_speed, 10) / 30)"""
    return history.select(
        "city",
        "day",
        split.alias("split"),
        "wet_next_day",
        F.expr(features_sql).alias("signals"),
    )


def predict_rain(conditions: DataFrame, test_start_date: date) -> DataFrame:
    """Predict the next day's `wet_probability` for each city and day in the silver conditions table.

    The model is a logistic regression on the day's weather and the city's cumulative wet-day rate. It is trained
    only on days before `test_start_date`.
    """
    features_df = checkpoint(
        _build_daily_features(conditions, test_start_date)
    ).withColumn("features", array_to_vector("signals"))
    output_cols = ["city", "day", "split", "wet_next_day"]
    train_df = features_df.filter("split = 'train'").withColumn(
        "label", F.col("wet_next_day").cast("double")
    )
    if train_df.isEmpty():
        return features_df.selectExpr(*output_cols, "double(NULL) AS wet_probability")
    model = LogisticRegression(
        family="binomial", regParam=L2_REG_PARAM, tol=CONVERGENCE_TOLERANCE
    ).fit(train_df)
    terms = [
        F.col("signals")[index] * weight
        for index, weight in enumerate(model.coefficients.toArray().tolist())
    ]
    log_odds = sum(terms, F.lit(model.intercept))
    return features_df.select(
        *output_cols, (1 / (1 + F.exp(-log_odds))).alias("wet_probability")
    )


def evaluate_rain_predictions(predictions: DataFrame) -> DataFrame:
    """Compute the holdout Brier score of the model and of a baseline that predicts the training wet-day rate."""
    label = F.col("wet_next_day").cast("double")
    base_rate = predictions.filter("split = 'train'").agg(F.avg(label)).scalar()
    return compute_holdout_errors(
        predictions,
        "brier_score",
        model=(F.col("wet_probability") - label) ** 2,
        baseline=(base_rate - label) ** 2,
    )


def rain_next_day_model(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Predict the probability of next-day precipitation for every city and observed day."""
    lake = Lake(spark, output)
    predictions = predict_rain(
        staging.CURRENT.read(spark, folder), run_time.date() - HOLDOUT_PERIOD
    )
    saved_predictions = lake.table(LAYER, NAME).overwrite(predictions).read()
    save_evaluation(lake, NAME, evaluate_rain_predictions(saved_predictions))
    return saved_predictions
