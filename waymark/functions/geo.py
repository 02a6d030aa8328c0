"""Geospatial expressions on a spherical Earth, with coordinates in degrees and distances in metres."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000


def is_valid_position(
    latitude: str = "latitude", longitude: str = "longitude"
) -> Column:
    """Check that both coordinates are non-null and in range."""
    return F.expr(f"{latitude} BETWEEN -90 AND 90 AND {longitude} BETWEEN -180 AND 180")


def haversine_m(from_lat: str, from_lon: str, to_lat: str, to_lon: str) -> Column:
    """Compute the great-circle distance between two valid positions, given as four column names."""
    lat_term = f"pow(sin(radians({to_lat} - {from_lat}) / 2), 2)"
    lon_term = f"pow(sin(radians({to_lon} - {from_lon}) / 2), 2)"
    haversine = (
        f"{lat_term} + cos(radians({from_lat})) * cos(radians({to_lat})) * {lon_term}"
    )
    return F.expr(f"2 * {EARTH_RADIUS_M} * asin(sqrt(least({haversine}, 1)))")


def to_cartesian(
    latitude: str = "latitude", longitude: str = "longitude"
) -> dict[str, Column]:
    """Convert to Earth-centred `x`, `y` and `z` in metres, avoiding edge cases at the poles and the antimeridian."""
    return {
        "x": F.expr(
            f"{EARTH_RADIUS_M} * cos(radians({latitude})) * cos(radians({longitude}))"
        ),
        "y": F.expr(
            f"{EARTH_RADIUS_M} * cos(radians({latitude})) * sin(radians({longitude}))"
        ),
        "z": F.expr(f"{EARTH_RADIUS_M} * sin(radians({latitude}))"),
    }


def squared_length_sql(component_template: str) -> str:
    """Build SQL for a vector's squared length from a component SQL template with an `{axis}` placeholder."""
    return " + ".join(
        f"({component_template}) * ({component_template})".format(axis=axis)
        for axis in "xyz"
    )


def chord_length_m(distance_m: float) -> float:
    """Convert a great-circle distance to the straight-line (chord) distance between the same two points."""
    return (
        2
        * EARTH_RADIUS_M
        * math.sin(min(distance_m / (2 * EARTH_RADIUS_M), math.pi / 2))
    )
