"""Data quality checks for coordinates that would cause maps and distance reports to drop or misplace a place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.analytics.cities import with_city_key
from waymark.functions.geo import is_valid_position, haversine_m
from waymark.functions.text import has_text
from waymark.operators.joins import skew_join, union_all
from waymark.plans import staging
from waymark.sources.http import SEARCH_RADIUS_M
from waymark.sources.inputs import read_input

MODELS_BY_KIND = {
    "hotel": staging.HOTELS,
    "restaurant": staging.RESTAURANTS,
    "landmark": staging.LANDMARKS,
}


def _distance_to_nearest_city(latitude: str, longitude: str) -> Column:
    """Aggregate the minimum distance to the joined city locations. Null if the position is invalid or no city matched."""
    both_valid = is_valid_position(latitude, longitude) & is_valid_position(
        "lat", "lon"
    )
    return F.min(F.when(both_valid, haversine_m(latitude, longitude, "lat", "lon")))


def find_position_issues(
    places: DataFrame, locations: DataFrame, aliases: DataFrame
) -> DataFrame:
    """The places (kind, place_id, city, latitude, longitude) with an `issue`, the first that applies.

    A position may be 'missing', 'out_of_range' or 'zero'. It is astray if the city is listed, under any spelling,
    but lies beyond the search radius: 'swapped' if exchanging the coordinates would mend that, and else 'far'.
    Those two come with the `distance_m` to the city.
    """
    city_locations = with_city_key(locations, aliases).filter(has_text("city"))
    original_coords = ("latitude", "longitude")
    swapped_coords = ("longitude", "latitude")
    distances = (
        skew_join(with_city_key(places, aliases), city_locations, ["city"])
        .groupBy("kind", "place_id", *original_coords)
        .agg(
            _distance_to_nearest_city(*original_coords).alias("distance_m"),
            _distance_to_nearest_city(*swapped_coords).alias("exchanged_m"),
        )
    )
    is_outside_radius = F.col("distance_m") > SEARCH_RADIUS_M
    issue = (
        F.when(F.expr("latitude IS NULL OR longitude IS NULL"), "missing")
        .when(~is_valid_position(), "out_of_range")
        .when(F.expr("latitude = 0 AND longitude = 0"), "zero")
        .when(is_outside_radius & (F.col("exchanged_m") <= SEARCH_RADIUS_M), "swapped")
        .when(is_outside_radius, "far")
    )
    distance_sql = "IF(issue IN ('swapped', 'far'), distance_m, NULL) AS distance_m"
    flagged = distances.withColumn("issue", issue).filter("issue IS NOT NULL")
    return flagged.selectExpr(
        "kind", "place_id", "issue", *original_coords, distance_sql
    )


def place_position_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report hotels, restaurants and landmarks whose coordinates are missing, invalid, swapped or far from their city."""
    places = union_all(
        model.latest(spark, folder).selectExpr(
            f"'{kind}' AS kind",
            f"{model.row_id} AS place_id",
            "latitude",
            "longitude",
            *{"city"} & set(model.columns),
        )
        for kind, model in MODELS_BY_KIND.items()
    )
    locations, aliases = (
        read_input(spark, folder, name) for name in ("city_locations", "city_aliases")
    )
    return find_position_issues(places, locations, aliases)
