"""Regression of nightly hotel prices on listing attributes and location."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.functions.geo import is_valid_position
from waymark.functions.text import item_set
from waymark.learning.evaluation import (
    LAYER,
    compute_holdout_errors,
    save_evaluation,
    split_by_id,
)
from waymark.operators.joins import skew_join
from waymark.plans import staging
from waymark.runtime import checkpoint
from waymark.sources.tables import Lake

NAME = "hotel_price_model"

NUM_HASHED_FEATURES = 512
L2_REG_PARAM = 0.005
# Training prices outside these quantiles are mostly parsing errors, such as a price range read as one number.
CLIP_QUANTILES = (0.01, 0.99)
# Shrinkage prior: an area's mean residual gets half weight when it has this many training hotels.
AREA_PRIOR_HOTELS = 3
MAX_EXPONENT = 700


def _clip_sql(value: str, low: float, high: float) -> str:
    return f"least(greatest({value}, {low}D), {high}D)"


def _with_features(hotels: DataFrame) -> DataFrame:
    rating_exprs = {
        name: f"IF({name} BETWEEN 1 AND 5, {name}, NULL)"
        for name in ("overall_rating", "location_rating")
    }
    indicator_exprs = ["concat('type=', lower(type))"]
    indicator_exprs += [
        f"IF({value} IS NULL, 'no {name}', NULL)"
        for name, value in rating_exprs.items()
    ]
    raw_features = hotels.select(
        "hotel_id",
        F.when(F.expr(staging.IS_PRICED), split_by_id("hotel_id"))
        .otherwise("unpriced")
        .alias("split"),
        "final_price",
        F.when(
            is_valid_position(), F.expr("floor(latitude) * 1000 + floor(longitude)")
        ).alias("area"),
        F.concat(
            item_set("listed_amenities"),
            F.expr(f"array_compact(array({', '.join(indicator_exprs)}))"),
        ).alias("traits"),
        *[
            F.expr(f"coalesce({value} - 4, 0) AS {name}")
            for name, value in rating_exprs.items()
        ],
    )
    hashed_features = HashingTF(
        inputCol="traits", outputCol="slots", numFeatures=NUM_HASHED_FEATURES
    ).transform(checkpoint(raw_features))
    return VectorAssembler(
        inputCols=["slots", *rating_exprs], outputCol="features"
    ).transform(hashed_features)


def predict_prices(hotels: DataFrame) -> DataFrame:
    """Return each staged hotel's `split` and `predicted_price`, which is null only if the training set is empty.

    A ridge regression of log price on type, ratings and amenities is solved in a single pass. Its residuals are
    averaged per one-degree grid cell to give each area's price offset.
    """
    features_df = _with_features(hotels)
    output_cols = ["hotel_id", "split", "final_price"]
    is_training = F.col("split") == "train"
    clip_bounds = (
        features_df.filter(is_training)
        .agg(F.percentile_approx(F.log("final_price"), CLIP_QUANTILES))
        .first()[0]
    )
    if clip_bounds is None:
        return features_df.selectExpr(*output_cols, "double(NULL) AS predicted_price")

    train_df = features_df.filter(is_training).withColumn(
        "label", F.expr(_clip_sql("ln(final_price)", *clip_bounds))
    )
    model = LinearRegression(solver="normal", regParam=L2_REG_PARAM).fit(train_df)
    area_offsets = (
        model.transform(train_df)
        .groupBy("area")
        .agg(
            F.expr(
                f"sum(label - prediction) / (count(*) + {AREA_PRIOR_HOTELS}) AS level"
            )
        )
    )
    log_price = _clip_sql(
        "prediction + coalesce(level, 0)", -MAX_EXPONENT, MAX_EXPONENT
    )
    return skew_join(
        model.transform(features_df).select(*output_cols, "area", "prediction"),
        area_offsets,
        ["area"],
    ).selectExpr(*output_cols, f"exp({log_price}) AS predicted_price")


def evaluate_price_predictions(predictions: DataFrame) -> DataFrame:
    """Compute the holdout mean absolute log error of the model and of a median-training-price baseline."""
    median_price = (
        predictions.filter("split = 'train'")
        .agg(F.percentile_approx("final_price", 0.5))
        .scalar()
    )
    return compute_holdout_errors(
        predictions,
        "mean_absolute_log_error",
        model=F.expr("abs(ln(predicted_price / final_price))"),
        baseline=F.abs(F.log(median_price / F.col("final_price"))),
    )


def hotel_price_model(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Predict every hotel's nightly price, to impute missing prices and identify over- and underpriced hotels."""
    lake = Lake(spark, output)
    predictions = (
        lake.table(LAYER, NAME)
        .overwrite(predict_prices(staging.HOTELS.latest(spark, folder)))
        .read()
    )
    save_evaluation(lake, NAME, evaluate_price_predictions(predictions))
    return predictions
