"""The six staging models, each of which cleans a source table and deduplicates it to the latest row per key.

Sources may be operational tables or their published copies, so column names are matched case-insensitively and
times may be timestamps, epoch nanoseconds or strings. All rows of a bulk load share one ingestion time, so the
highest id breaks ties.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark import schemas
from waymark.functions.numbers import parse_number, parse_price
from waymark.functions.text import first_segment, hyphenate_list, or_unknown
from waymark.operators.columns import conform_to_schema, with_columns_no_pushdown
from waymark.operators.dedup import latest_per_key
from waymark.operators.joins import skew_join
from waymark.operators.ordering import add_row_number
from waymark.runtime import ensure_parallelism
from waymark.sources.inputs import read_input

IS_PRICED = "final_price >= 1"
"""Predicate for staged hotels with a valid price. Smaller values come from unparseable price strings."""


@dataclass(frozen=True)
class StagingModel:
    """A staging model's transformations and constraints.

    `clean` retains source columns that the stored model omits, because some reports need them; Spark prunes the
    unused ones. `grain` maps key names to SQL expressions, and `required` lists the not-null columns.
    `offends` returns a predicate for the source rows that fail a strict build.
    """

    name: str
    source: str
    clean: Callable[[DataFrame], DataFrame]
    grain: Mapping[str, str]
    columns: Sequence[str]
    required: Sequence[str]
    enrich: Callable[[DataFrame, DataFrame], DataFrame] | None = None
    parses_text: bool = False
    offends: Callable[[], Column] | None = None

    @property
    def row_id(self) -> str:
        """The name of the source row id column."""
        return self.columns[0]

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the model's source table from an input folder."""
        source = read_input(spark, folder, self.source)
        return ensure_parallelism(source, "id") if self.parses_text else source

    def deduplicate(self, cleaned: DataFrame) -> DataFrame:
        """Return the most recently ingested row for each key."""
        return latest_per_key(
            cleaned,
            [F.expr(key) for key in self.grain.values()],
            ["ingested_at", self.row_id],
        )

    def latest(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read, clean and deduplicate the source, retaining all cleaned columns but skipping ranks and averages."""
        return self.deduplicate(self.clean(self.read(spark, folder)))

    def build(self, source: DataFrame) -> DataFrame:
        """Clean, deduplicate and enrich `source`, then select the model's output columns."""
        cleaned = self.clean(source)
        latest = self.deduplicate(cleaned)
        return (self.enrich(latest, cleaned) if self.enrich else latest).selectExpr(
            *self.columns
        )


def clean_current(source: DataFrame) -> DataFrame:
    """Cast and rename the weather observation columns, and trim the city."""
    return (
        conform_to_schema(source, {**schemas.CURRENT, "ingested_at": "timestamp_ntz"})
        .withColumnsRenamed({"id": "current_weather_id", "date": "observed_at"})
        .withColumn("city", F.trim("city"))
    )


def add_city_averages(latest: DataFrame, history: DataFrame) -> DataFrame:
    """Add each city's mean temperature and wind speed over its full history, including duplicates."""
    averages = history.groupBy("city").agg(
        F.avg("temperature").alias("avg_temperature"),
        F.avg("wind_speed").alias("avg_wind_speed"),
    )
    return skew_join(latest, averages, ["city"])


def clean_daily(source: DataFrame) -> DataFrame:
    """Cast and rename the daily forecast columns, and trim the city."""
    renames = {
        "id": "daily_id",
        "date": "daily_date",
        "temp_max": "max_temp",
        "temp_min": "min_temp",
        "wind_speed_max": "max_wind_speed",
    }
    return (
        conform_to_schema(source, schemas.DAILY)
        .withColumnsRenamed(renames)
        .withColumn("city", F.trim("city"))
    )


def clean_hourly(source: DataFrame) -> DataFrame:
    """Trim the city and parse both timestamps of the hourly forecasts. Unparseable timestamps become null."""
    typed = conform_to_schema(
        source, {**schemas.HOURLY, "humidity": "double"}
    ).withColumnRenamed("id", "hourly_weather_id")
    return with_columns_no_pushdown(typed, date=F.col("date")).withColumn(
        "city", F.trim("city")
    )


def normalize_landmark_key(landmarks: DataFrame) -> DataFrame:
    """Trim the landmark name, and trim and uppercase the city."""
    return landmarks.withColumns(
        {"city": F.upper(F.trim("city")), "landmark_name": F.trim("landmark_name")}
    )


def clean_landmarks(source: DataFrame) -> DataFrame:
    """Conform landmarks to their schema and normalize the key columns."""
    return normalize_landmark_key(
        conform_to_schema(source, schemas.LANDMARKS)
    ).withColumnRenamed("id", "landmark_id")


def add_rank_in_category(latest: DataFrame, history: DataFrame) -> DataFrame:
    """Rank the deduplicated landmarks by id within city and category. Null and empty categories share a group."""
    grouped = latest.withColumn("category_group", F.coalesce("category", F.lit("")))
    return add_row_number(
        grouped, ["landmark_id"], "rank_in_category", keys=["city", "category_group"]
    )


def clean_hotels(source: DataFrame) -> DataFrame:
    """Normalize hotel text columns, parse nightly prices, and score each listing as review count times rating.

    Missing or unparseable numbers default to 0, so `total_taxes` can be negative. `listed_amenities` preserves
    the original comma-separated amenity list.
    """
    reviews = F.col("reviews")
    final_rate = F.col("rate_per_night_lowest")
    base_rate = F.col("rate_per_night_before_taxes_and_fees")
    cleaned_columns = {
        "type": F.trim("type"),
        "hotel_name": F.trim("name"),
        "link_for_the_hotel": or_unknown("link"),
        "check_in_time": or_unknown("check_in_time"),
        "check_out_time": or_unknown("check_out_time"),
        "weighted_score": F.zeroifnull(parse_number(reviews))
        * F.zeroifnull("overall_rating"),
        "amenities": hyphenate_list("listed_amenities"),
        "excluded_amenities": hyphenate_list("excluded_amenities"),
        "nearby_places": first_segment("nearby_places"),
        "final_price": F.zeroifnull(parse_price(final_rate)),
        "base_price": F.zeroifnull(parse_price(base_rate)),
    }
    return (
        conform_to_schema(source, schemas.HOTELS)
        .withColumnsRenamed({"id": "hotel_id", "amenities": "listed_amenities"})
        .withColumns(cleaned_columns)
        .withColumn("total_taxes", F.expr("final_price - base_price"))
    )


def has_unreadable_number() -> Column:
    """Return a predicate for bronze hotel listings with a non-null but unparseable price or review count."""
    parsers = {
        "reviews": parse_number,
        "rate_per_night_lowest": parse_price,
        "rate_per_night_before_taxes_and_fees": parse_price,
    }
    return F.greatest(
        *[
            F.isnotnull(name) & parse(F.col(name)).isNull()
            for name, parse in parsers.items()
        ]
    )


def recommendation_order() -> list[Column]:
    """Return the sort order for hotel recommendations: highest score first, with `hotel_id` as the tiebreaker."""
    return [F.desc("weighted_score"), F.asc("hotel_id")]


def compute_recommended_ranks(listings: DataFrame) -> DataFrame:
    """Compute the `recommended_rank` of each `hotel_id` across all cleaned listings."""
    scores = listings.select("hotel_id", "weighted_score")
    return add_row_number(scores, recommendation_order(), "recommended_rank").drop(
        "weighted_score"
    )


def add_recommended_rank(latest: DataFrame, listings: DataFrame) -> DataFrame:
    """Add each hotel's rank across all listings. Ranks are computed before deduplication, so they can have gaps."""
    return latest.join(compute_recommended_ranks(listings), "hotel_id")


def normalize_restaurants(listings: DataFrame) -> DataFrame:
    """Trim the restaurant text columns and rename the export's id column to `restaurant_source_id`."""
    trimmed = {
        name: F.trim(name) for name in ("restaurant_name", "category", "city", "area")
    }
    return listings.withColumnRenamed(
        "resturantid", "restaurant_source_id"
    ).withColumns(trimmed)


def clean_restaurants(source: DataFrame) -> DataFrame:
    """Conform stored restaurant listings to their schema and normalize them."""
    return normalize_restaurants(
        conform_to_schema(source, schemas.RESTAURANTS)
    ).withColumnRenamed("id", "restaurant_row_id")


CURRENT = StagingModel(
    name="stg_current_weather",
    source="silver_current",
    clean=clean_current,
    enrich=add_city_averages,
    grain={"city": "city"},
    columns=(
        "current_weather_id",
        "city",
        "observed_at",
        "temperature",
        "is_day",
        "rain",
        "snowfall",
        "showers",
        "wind_speed",
        "humidity",
        "ingested_at",
        "avg_temperature",
        "avg_wind_speed",
    ),
    required=("city", "ingested_at"),
)
DAILY = StagingModel(
    name="stg_daily_weather",
    source="silver_daily",
    clean=clean_daily,
    grain={"city": "city", "daily_date": "daily_date"},
    columns=(
        "daily_id",
        "city",
        "daily_date",
        "max_temp",
        "min_temp",
        "max_wind_speed",
        "ingested_at",
    ),
    required=("city", "daily_date", "ingested_at"),
)
HOURLY = StagingModel(
    name="stg_hourly_weather",
    source="silver_hourly",
    clean=clean_hourly,
    grain={"city": "city", "date": "date"},
    columns=(
        "hourly_weather_id",
        "city",
        "date",
        "temp",
        "humidity",
        "rain",
        "showers",
        "snowfall",
        "ingested_at",
    ),
    required=("city", "date", "ingested_at"),
    parses_text=True,
)
LANDMARKS = StagingModel(
    name="stg_landmarks",
    source="silver_landmarks",
    clean=clean_landmarks,
    enrich=add_rank_in_category,
    grain={"city": "city", "landmark_name": "landmark_name"},
    columns=(
        "landmark_id",
        "landmark_name",
        "city",
        "category",
        "address",
        "latitude",
        "longitude",
        "ingested_at",
        "rank_in_category",
    ),
    required=("landmark_id", "city", "landmark_name", "ingested_at"),
)
HOTELS = StagingModel(
    name="stg_hotels",
    source="bronze_hotels",
    clean=clean_hotels,
    enrich=add_recommended_rank,
    offends=has_unreadable_number,
    grain={
        "hotel_key": "lower(hotel_name)",
        "latitude": "latitude",
        "longitude": "longitude",
    },
    columns=(
        "hotel_id",
        "type",
        "hotel_name",
        "link_for_the_hotel",
        "latitude",
        "longitude",
        "check_in_time",
        "check_out_time",
        "weighted_score",
        "amenities",
        "excluded_amenities",
        "nearby_places",
        "final_price",
        "base_price",
        "ingested_at",
        "total_taxes",
        "recommended_rank",
    ),
    required=("hotel_id", "hotel_name", "latitude", "longitude", "ingested_at"),
)
RESTAURANTS = StagingModel(
    name="stg_restaurants",
    source="bronze_restaurants",
    clean=clean_restaurants,
    grain={"restaurant_source_id": "restaurant_source_id", "city": "city"},
    columns=(
        "restaurant_row_id",
        "restaurant_source_id",
        "restaurant_name",
        "category",
        "city",
        "area",
        "longitude",
        "latitude",
        "ingested_at",
    ),
    required=("restaurant_source_id", "city", "restaurant_name", "ingested_at"),
)
MODELS = (CURRENT, DAILY, HOURLY, LANDMARKS, HOTELS, RESTAURANTS)
