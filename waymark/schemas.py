"""Explicit schemas for the input, bronze and silver tables. No job uses schema inference."""

from __future__ import annotations

from collections.abc import Mapping

Schema = Mapping[str, str]
"""Column names and their Spark SQL types, in column order."""


def to_ddl(schema: Schema) -> str:
    """Convert a schema to the DDL string accepted by Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


LOCATIONS = {"city": "string", "lat": "double", "lon": "double"}

ALIASES = {"alias": "string", "city": "string"}

RESPONSES = {
    "response_id": "bigint",
    "feed": "string",
    "city": "string",
    "answered_at": "timestamp_ntz",
    "status": "int",
    "body": "string",
}

LISTING_FILES = {"file_name": "string", "feed": "string", "content": "string"}

PAYLOADS = {
    "id": "bigint",
    "city": "string",
    "latitude": "double",
    "longitude": "double",
    "ingested_at": "timestamp_ntz",
    "source": "string",
    "raw_data": "string",
}

HOTELS = {
    "id": "bigint",
    "type": "string",
    "name": "string",
    "link": "string",
    "latitude": "double",
    "longitude": "double",
    "check_in_time": "string",
    "check_out_time": "string",
    "overall_rating": "double",
    "reviews": "string",
    "location_rating": "double",
    "amenities": "string",
    "excluded_amenities": "string",
    "essential_info": "string",
    "nearby_places": "string",
    "ratings_breakdown": "string",
    "reviews_breakdown": "string",
    "rate_per_night_lowest": "string",
    "rate_per_night_before_taxes_and_fees": "string",
    "total_rate_lowest": "string",
    "total_rate_before_taxes_and_fees": "string",
    "ingested_at": "timestamp_ntz",
}

RESTAURANTS = {
    "id": "bigint",
    "resturantid": "bigint",
    "restaurant_name": "string",
    "category": "string",
    "city": "string",
    "area": "string",
    "longitude": "double",
    "latitude": "double",
    "ingested_at": "timestamp_ntz",
}

DAILY = {
    "id": "bigint",
    "city": "string",
    "date": "date",
    "temp_max": "double",
    "temp_min": "double",
    "wind_speed_max": "double",
    "weather_code": "int",
    "ingested_at": "timestamp_ntz",
}

HOURLY = {
    "id": "bigint",
    "city": "string",
    "date": "timestamp_ntz",
    "temp": "double",
    "humidity": "int",
    "rain": "boolean",
    "showers": "boolean",
    "snowfall": "boolean",
    "visibility": "int",
    "wind_speed": "double",
    "weather_code": "int",
    "ingested_at": "timestamp_ntz",
}

CURRENT = {
    "id": "bigint",
    "city": "string",
    "date": "timestamp_ntz",
    "temperature": "double",
    "is_day": "boolean",
    "rain": "boolean",
    "snowfall": "boolean",
    "showers": "boolean",
    "weather_code": "int",
    "wind_speed": "double",
    "humidity": "double",
    "precipitation": "boolean",
    "ingested_at": "date",
}

LANDMARKS = {
    "id": "bigint",
    "city": "string",
    "score": "double",
    "distance": "double",
    "latitude": "double",
    "longitude": "double",
    "address": "string",
    "category": "string",
    "landmark_name": "string",
    "ingested_at": "timestamp_ntz",
}

# Input table schemas by name. Bulk exports store some timestamps as epoch nanoseconds or as strings.
INPUTS = {
    "city_locations": LOCATIONS,
    "city_aliases": ALIASES,
    "api_responses": RESPONSES,
    "listing_files": LISTING_FILES,
    "bronze_weather": PAYLOADS,
    "bronze_landmarks": PAYLOADS,
    "bronze_hotels": {**HOTELS, "ingested_at": "bigint"},
    "bronze_restaurants": {**RESTAURANTS, "ingested_at": "bigint"},
    "silver_daily": DAILY,
    "silver_hourly": {**HOURLY, "date": "string", "ingested_at": "string"},
    "silver_current": CURRENT,
    "silver_landmarks": LANDMARKS,
}
