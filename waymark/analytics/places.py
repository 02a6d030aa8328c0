"""Geospatial reports on the proximity and density of hotels, restaurants and landmarks, regardless of city."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.functions.geo import is_valid_position
from waymark.functions.text import empty_to_null, has_text
from waymark.operators.joins import align_on_key, skew_join, union_all
from waymark.operators.linkage import cluster_by_density
from waymark.operators.proximity import count_within_radius, find_nearest_within_radius
from waymark.plans import staging
from waymark.runtime import checkpoint, run_concurrently
from waymark.sources.http import SEARCH_RADIUS_M

DINING_RADIUS_M = 500
SIGHTSEEING_RADIUS_M = 1_000
NEAREST_RESTAURANTS = 3
CELLS_PER_DEGREE = (1, 10, 100)
DISTRICT_RADIUS_M = 200
DISTRICT_MIN_NEIGHBOURS = 4

_POSITION_COLUMNS = ("latitude", "longitude")


def deduplicate_landmarks(landmarks: DataFrame) -> DataFrame:
    """Deduplicate landmarks across cities by name and position, keeping the lowest ID and dropping invalid positions."""
    valid_landmarks = landmarks.filter(is_valid_position())
    return valid_landmarks.groupBy("landmark_name", *_POSITION_COLUMNS).agg(
        F.min("landmark_id").alias("landmark_id")
    )


def count_nearby_places(
    hotels: DataFrame, restaurants: DataFrame, landmarks: DataFrame
) -> DataFrame:
    """Count restaurants and cuisines within 500 m, and landmarks within 1 km, of each hotel with a valid position."""
    spark = hotels.sparkSession
    checkpoint_steps = {
        "hotels": lambda: checkpoint(
            hotels.filter(is_valid_position()).select("hotel_id", *_POSITION_COLUMNS)
        ),
        "sights": lambda: checkpoint(
            deduplicate_landmarks(landmarks).drop("landmark_name")
        ),
    }
    hotel_points, landmark_points = run_concurrently(spark, checkpoint_steps).values()
    restaurants_with_cuisine = restaurants.withColumn(
        "cuisine", empty_to_null(F.lower("category"))
    )
    search_steps = {
        "dining": lambda: count_within_radius(
            hotel_points, restaurants_with_cuisine, DINING_RADIUS_M, by=["cuisine"]
        ),
        "sights": lambda: count_within_radius(
            hotel_points, landmark_points, SIGHTSEEING_RADIUS_M
        ),
        "nearest": lambda: find_nearest_within_radius(
            hotel_points,
            landmark_points,
            SIGHTSEEING_RADIUS_M,
            "hotel_id",
            "landmark_id",
        ),
    }
    cuisine_counts, landmark_counts, nearest_landmarks = run_concurrently(
        spark, search_steps
    ).values()
    restaurant_counts = cuisine_counts.groupBy("hotel_id").agg(
        F.sum("found").alias("eateries"), F.count("cuisine").alias("cuisines")
    )
    return align_on_key(
        "hotel_id",
        [hotel_points.select("hotel_id")],
        [restaurant_counts, landmark_counts, nearest_landmarks],
    ).selectExpr(
        "hotel_id",
        "coalesce(eateries, 0) AS restaurants_500m",
        "coalesce(cuisines, 0) AS cuisines_500m",
        "coalesce(found, 0) AS sights_1km",
        "landmark_id AS nearest_landmark_id",
        "distance_m AS nearest_landmark_m",
    )


def find_nearest_restaurants(landmarks: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Find the three nearest restaurants within 1 km of each landmark."""
    landmark_points = landmarks.select("landmark_id", *_POSITION_COLUMNS)
    restaurant_points = restaurants.select(
        "restaurant_row_id", "restaurant_name", *_POSITION_COLUMNS
    )
    return find_nearest_within_radius(
        landmark_points,
        restaurant_points,
        SIGHTSEEING_RADIUS_M,
        "landmark_id",
        "restaurant_row_id",
        count=NEAREST_RESTAURANTS,
    ).select(
        "landmark_id",
        "nearness_rank",
        "restaurant_row_id",
        "restaurant_name",
        "distance_m",
    )


def match_advertised_landmarks(hotels: DataFrame, landmarks: DataFrame) -> DataFrame:
    """Match each hotel's advertised nearby place to the nearest landmark of that name within 40 km, if any."""
    advertised_places = hotels.filter(has_text("nearby_places")).withColumnRenamed(
        "nearby_places", "nearby_place"
    )
    hotel_points = advertised_places.selectExpr(
        "hotel_id", "lower(nearby_place) AS name", *_POSITION_COLUMNS
    )
    landmark_points = landmarks.filter(has_text("landmark_name")).selectExpr(
        "landmark_id", "lower(landmark_name) AS name", *_POSITION_COLUMNS
    )
    matches = find_nearest_within_radius(
        hotel_points,
        landmark_points,
        SEARCH_RADIUS_M,
        "hotel_id",
        "landmark_id",
        on=["name"],
    )
    return advertised_places.join(matches, "hotel_id", "left").select(
        "hotel_id", "nearby_place", "landmark_id", "distance_m"
    )


def build_density_grid(
    hotels: DataFrame, restaurants: DataFrame, landmarks: DataFrame
) -> DataFrame:
    """Count hotels, restaurants and distinct landmarks per grid cell, at 1, 10 and 100 cells per degree."""
    places_by_kind = {
        "hotels": hotels,
        "restaurants": restaurants,
        "landmarks": deduplicate_landmarks(landmarks),
    }
    places = union_all(
        df.selectExpr(f"'{kind}' AS kind", *_POSITION_COLUMNS)
        for kind, df in places_by_kind.items()
    )
    return (
        places.filter(is_valid_position())
        .withColumn("cells_per_degree", F.explode(F.lit(list(CELLS_PER_DEGREE))))
        .groupBy(
            "cells_per_degree",
            F.expr("int(floor(latitude * cells_per_degree)) AS cell_y"),
            F.expr("int(floor(longitude * cells_per_degree)) AS cell_x"),
        )
        .agg(
            *[F.expr(f"count_if(kind = '{kind}') AS {kind}") for kind in places_by_kind]
        )
    )


def cluster_restaurants(restaurants: DataFrame) -> DataFrame:
    """Assign each restaurant a role and district by density clustering. Core points need four neighbours within 200 m."""
    points = restaurants.selectExpr("restaurant_row_id AS id", *_POSITION_COLUMNS)
    clustered = checkpoint(
        cluster_by_density(points, DISTRICT_RADIUS_M, DISTRICT_MIN_NEIGHBOURS)
    )
    cluster_sizes = clustered.filter("cluster IS NOT NULL").groupBy("cluster").count()
    return skew_join(clustered, cluster_sizes, ["cluster"]).toDF(
        "restaurant_row_id", "role", "district_id", "district_size"
    )


def _read_places(spark: SparkSession, folder: str) -> list[DataFrame]:
    return [
        model.latest(spark, folder)
        for model in (staging.HOTELS, staging.RESTAURANTS, staging.LANDMARKS)
    ]


def hotel_surroundings(spark: SparkSession, folder: str) -> DataFrame:
    """Count the restaurants and landmarks within walking distance of each hotel."""
    return count_nearby_places(*_read_places(spark, folder))


def landmark_nearest_restaurants(spark: SparkSession, folder: str) -> DataFrame:
    """Report the nearest restaurants to each landmark."""
    return find_nearest_restaurants(
        staging.LANDMARKS.latest(spark, folder),
        staging.RESTAURANTS.latest(spark, folder),
    )


def hotel_landmark_links(spark: SparkSession, folder: str) -> DataFrame:
    """Report the actual distance from each hotel to the place it advertises as nearby."""
    return match_advertised_landmarks(
        staging.HOTELS.latest(spark, folder), staging.LANDMARKS.latest(spark, folder)
    )


def place_density_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Count hotels, restaurants and landmarks per map tile at three zoom levels."""
    return build_density_grid(*_read_places(spark, folder))


def dining_districts(spark: SparkSession, folder: str) -> DataFrame:
    """Find dense clusters of restaurants, regardless of the area names in their listings."""
    return cluster_restaurants(staging.RESTAURANTS.latest(spark, folder))
