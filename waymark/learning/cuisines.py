"""Restaurant category classification from the words in Arabic- and Latin-script names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.functions.text import empty_to_null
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

NAME = "restaurant_category_model"

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Smoothing term added to each word's total count, so that a word seen only once does not get full confidence.
CONFIDENCE_SMOOTHING = 3


def _most_frequent_category(rows: DataFrame) -> DataFrame:
    counts = rows.filter("split = 'train'").groupBy("category").count()
    return counts.agg(F.expr("min(struct(-count, category)).category"))


def predict_categories(restaurants: DataFrame) -> DataFrame:
    """Return the `split`, lowercased `category` and `predicted_category` of each staged restaurant.

    The model is a decision list: each word maps to its most frequent training category, and a name is classified
    by its highest-confidence word. Names with no known word fall back to the majority class. The rules are held in
    a DataFrame, so neither the vocabulary nor the set of categories has to fit on a single machine.
    """
    tokenised = checkpoint(
        restaurants.withColumn("category", empty_to_null(F.lower("category"))).select(
            "restaurant_row_id",
            F.when(F.isnull("category"), "unlabelled")
            .otherwise(split_by_id("restaurant_row_id"))
            .alias("split"),
            "category",
            F.array_distinct(
                F.regexp_extract_all(F.lower("restaurant_name"), F.lit(WORD_PATTERN), 0)
            ).alias("words"),
        )
    )
    key_cols = ["restaurant_row_id", "split", "category"]
    words = tokenised.selectExpr(*key_cols, "explode_outer(words) AS word")
    rules = (
        words.filter("split = 'train' AND word IS NOT NULL")
        .groupBy("word", "category")
        .count()
        .groupBy("word")
        .agg(
            F.expr(
                f"struct(max(count) / (sum(count) + {CONFIDENCE_SMOOTHING}), max(struct(count, category)).category) AS rule"
            )
        )
    )
    prediction = F.coalesce(
        F.col("rule.category"), _most_frequent_category(tokenised).scalar()
    )
    return (
        skew_join(words, rules, ["word"])
        .groupBy(*key_cols)
        .agg(F.max("rule").alias("rule"))
        .select(*key_cols, prediction.alias("predicted_category"))
    )


def evaluate_category_predictions(predictions: DataFrame) -> DataFrame:
    """Compute the holdout error rate of the model and of a majority-class baseline."""
    return compute_holdout_errors(
        predictions,
        "error_rate",
        model=F.expr("int(predicted_category != category)"),
        baseline=(
            _most_frequent_category(predictions).scalar() != F.col("category")
        ).cast("int"),
    )


def restaurant_category_model(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Predict every restaurant's category from its name, to impute missing categories."""
    lake = Lake(spark, output)
    predictions = predict_categories(staging.RESTAURANTS.latest(spark, folder))
    saved_predictions = lake.table(LAYER, NAME).overwrite(predictions).read()
    save_evaluation(lake, NAME, evaluate_category_predictions(saved_predictions))
    return saved_predictions
