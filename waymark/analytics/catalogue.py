"""Reports on the restaurant and landmark catalogues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waymark.functions.text import empty_to_null, has_text, or_unknown
from waymark.operators.dedup import top_n_per_key
from waymark.operators.joins import skew_join
from waymark.plans import staging
from waymark.runtime import checkpoint

TOP_LANDMARKS = 3


def compute_category_shares(restaurants: DataFrame) -> DataFrame:
    """Compute each category's restaurant count, share and rank per area, per city and overall."""
    group_keys = ["level", "city", "area"]
    dimensions = {
        "city": F.col("city"),
        "area": F.col("area"),
        "category": F.lower("category"),
    }
    counts = checkpoint(
        restaurants.select(
            *[
                or_unknown(empty_to_null(column)).alias(name)
                for name, column in dimensions.items()
            ]
        )
        .rollup("category", "city", "area")
        .agg(F.count("*").alias("restaurants"))
        .filter("category IS NOT NULL")
        .withColumn(
            "level",
            F.expr(
                "CASE WHEN city IS NULL THEN 'all' WHEN area IS NULL THEN 'city' ELSE 'area' END"
            ),
        )
    )
    # A group may have any number of categories, but at most sqrt(2n) distinct counts, so window over those instead.
    histogram = counts.groupBy(*group_keys, "restaurants").agg(
        F.count("*").alias("categories")
    )
    group_window = Window.partitionBy(*group_keys)
    higher_counts_window = group_window.orderBy(F.desc("restaurants")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    shares_and_ranks = histogram.select(
        *group_keys,
        "restaurants",
        (
            F.col("restaurants")
            / F.sum(F.expr("restaurants * categories")).over(group_window)
        ).alias("share"),
        (F.zeroifnull(F.sum("categories").over(higher_counts_window)) + 1)
        .cast("int")
        .alias("category_rank"),
    )
    return skew_join(counts, shares_and_ranks, [*group_keys, "restaurants"]).selectExpr(
        *group_keys, "category", "restaurants", "share", "category_rank"
    )


def get_top_scored_landmarks(
    landmarks: DataFrame, count: int = TOP_LANDMARKS
) -> DataFrame:
    """Return the top `count` named landmarks by score per city and category, breaking ties by shortest distance."""
    named_landmarks = landmarks.filter(
        has_text("city") & has_text("landmark_name")
    ).fillna({"category": ""})
    order_by = [F.desc_nulls_last("score"), F.asc_nulls_last("distance"), "landmark_id"]
    return top_n_per_key(
        named_landmarks, ["city", "category"], order_by, count, "score_rank"
    ).selectExpr(
        "city",
        "category",
        "score_rank",
        "landmark_id",
        "landmark_name",
        "score",
        "distance",
    )


def find_stale_landmarks(landmarks: DataFrame) -> DataFrame:
    """Return landmarks last seen before the date of their city's latest fetch."""
    last_seen = landmarks.filter(
        has_text("city") & F.col("ingested_at").isNotNull()
    ).selectExpr(
        "landmark_id", "city", "landmark_name", "to_date(ingested_at) AS last_seen"
    )
    latest_fetches = last_seen.groupBy("city").agg(
        F.max("last_seen").alias("city_last_fetch")
    )
    stale = skew_join(
        last_seen,
        latest_fetches,
        ["city"],
        "inner",
        F.expr("last_seen < city_last_fetch"),
    )
    return stale.withColumn("days_stale", F.datediff("city_last_fetch", "last_seen"))


def restaurant_category_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Report the distribution of cuisines per area, per city and overall."""
    return compute_category_shares(staging.RESTAURANTS.latest(spark, folder))


def top_landmarks_by_score(spark: SparkSession, folder: str) -> DataFrame:
    """Report the top three landmarks per city and category by place search score."""
    return get_top_scored_landmarks(staging.LANDMARKS.latest(spark, folder))


def stale_landmarks(spark: SparkSession, folder: str) -> DataFrame:
    """Report landmarks that the mart still counts but the latest search did not return."""
    return find_stale_landmarks(staging.LANDMARKS.latest(spark, folder))
