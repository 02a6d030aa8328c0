"""Reports on hotels. The export has no city column, so each hotel is first assigned to the nearest listed city."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.analytics.cities import is_in_coming_week, assign_nearest_city
from waymark.functions.text import empty_to_null, has_text, item_set, or_unknown
from waymark.operators.dedup import top_n_per_key
from waymark.operators.joins import align_on_key, skew_join
from waymark.operators.linkage import name_clusters
from waymark.operators.ordering import exact_quantiles, add_exclusive_running_max
from waymark.operators.similarity import find_most_similar_sets
from waymark.plans import staging
from waymark.runtime import checkpoint, run_concurrently
from waymark.sources.inputs import DEFAULT_RUN_TIME, read_input

TOP_HOTELS = 10
DUPLICATE_RADIUS_M = 150
DUPLICATE_MAX_EDITS = 2
MAX_ALTERNATIVES = 5
MIN_SIMILARITY = 0.5

_VALID_PRICE_SQL = f"IF({staging.IS_PRICED}, final_price, NULL)"


def hotels_in_cities(
    hotels: DataFrame, locations: DataFrame, *columns: str
) -> DataFrame:
    """Return `hotel_id`, the given columns, `city` and `distance_m` for hotels near a listed city."""
    return assign_nearest_city(
        hotels.selectExpr("hotel_id", "latitude", "longitude", *columns),
        "hotel_id",
        locations,
    )


def assign_cities(hotels: DataFrame, locations: DataFrame) -> DataFrame:
    """Add `city` and `distance_m` to every hotel. Both are null if no listed city is within the search radius."""
    return hotels.join(hotels_in_cities(hotels, locations), "hotel_id", "left")


def summarise_market_by_city(hotels: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute hotel counts, exact nightly price quantiles and the mean tax share per city and hotel type."""
    keys = ["city", "hotel_type"]
    tax_share_sql = "IF(base_price >= 1 AND final_price >= base_price, total_taxes / final_price, NULL)"
    hotels_with_type = hotels.withColumn(
        "hotel_type", or_unknown(empty_to_null(F.lower("type")))
    )
    offers = checkpoint(
        hotels_in_cities(
            hotels_with_type,
            locations,
            "hotel_type",
            f"{_VALID_PRICE_SQL} AS price",
            f"{tax_share_sql} AS tax_share",
        )
    )
    summary = offers.groupBy(*keys).agg(
        F.expr("count(*) AS hotels"),
        F.expr("count(price) AS priced_hotels"),
        F.expr("min(price) AS min_price"),
        F.expr("avg(tax_share) AS avg_tax_share"),
    )
    quantiles = exact_quantiles(
        offers, keys, "price", {"median_price": 0.5, "p90_price": 0.9}
    )
    return summary.join(quantiles, keys, "left").selectExpr(
        *keys,
        "hotels",
        "priced_hotels",
        "min_price",
        "median_price",
        "p90_price",
        "avg_tax_share",
    )


def get_top_recommended(
    source: DataFrame, locations: DataFrame, count: int = TOP_HOTELS
) -> DataFrame:
    """Return the top `count` recommended hotels per city. The overall rank requires the bronze snapshot as `source`."""
    listings = staging.clean_hotels(source)
    columns = ["hotel_name", "weighted_score", "final_price"]
    steps = {
        "cities": lambda: hotels_in_cities(
            staging.HOTELS.deduplicate(listings), locations, *columns
        ),
        "ranks": lambda: staging.compute_recommended_ranks(listings),
    }
    city_hotels, ranks = run_concurrently(source.sparkSession, steps).values()
    top_hotels = top_n_per_key(
        city_hotels, ["city"], staging.recommendation_order(), count, "city_rank"
    )
    return top_hotels.join(ranks, "hotel_id").selectExpr(
        "city", "city_rank", "hotel_id", *columns, "recommended_rank"
    )


def compute_pareto_frontier(hotels: DataFrame, locations: DataFrame) -> DataFrame:
    """Return each city's Pareto frontier on price and score, among hotels that have both.

    A hotel is on the frontier if it has the best score at its price and every cheaper hotel has a lower score.
    """
    measures = ["final_price", "weighted_score"]
    eligible_hotels = hotels.filter(f"{staging.IS_PRICED} AND weighted_score > 0")
    candidates = checkpoint(
        hotels_in_cities(eligible_hotels, locations, "hotel_name", *measures)
    )
    best_at_price = candidates.groupBy("city", "final_price").agg(
        F.max("weighted_score").alias("weighted_score")
    )
    with_running_max = add_exclusive_running_max(
        best_at_price, "weighted_score", ["final_price"], "cheaper_score", keys=["city"]
    )
    frontier = with_running_max.filter(
        "cheaper_score IS NULL OR cheaper_score < weighted_score"
    )
    return skew_join(candidates, frontier, ["city", *measures], "left_semi").select(
        "city", "hotel_id", "hotel_name", *measures
    )


def compute_amenity_prices(hotels: DataFrame) -> DataFrame:
    """Compute the hotel count per amenity and the mean nightly price of hotels with and without it.

    The price total without an amenity is the overall total minus the total with it. The subtraction is bucketed by
    order of magnitude (about 300 buckets at most for a double), so one huge price cannot cause precision loss in
    the others.
    """
    offers = hotels.select(
        item_set("listed_amenities").alias("items"),
        F.expr(f"{_VALID_PRICE_SQL} AS price"),
    )
    offers = offers.withColumn("magnitude", F.expr("coalesce(int(log10(price)), 0)"))
    aggregates = [
        F.expr("count(*) AS hotels"),
        F.expr("count(price) AS priced"),
        F.expr("coalesce(sum(price), 0) AS total"),
    ]
    bucket_totals = offers.groupBy("magnitude").agg(*aggregates).collect()
    total_without = F.lit(0.0)
    for bucket in bucket_totals:
        amenity_bucket = F.try_element_at("bands", F.lit(bucket.magnitude))
        has_priced_without = F.zeroifnull(amenity_bucket["priced"]) < bucket.priced
        total_without += F.when(
            has_priced_without, bucket.total - F.zeroifnull(amenity_bucket["total"])
        ).otherwise(0)
    priced_without = sum(bucket.priced for bucket in bucket_totals) - F.col("priced")
    return (
        offers.selectExpr("explode(items) AS amenity", "magnitude", "price")
        .groupBy("amenity", "magnitude")
        .agg(*aggregates)
        .groupBy("amenity")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(magnitude, struct(priced, total)))) AS bands"
            ),
            *[F.sum(name).alias(name) for name in ("hotels", "priced", "total")],
        )
        .select(
            "amenity",
            "hotels",
            F.try_divide(
                "hotels", F.lit(sum(bucket.hotels for bucket in bucket_totals))
            ).alias("share"),
            F.try_divide("total", "priced").alias("avg_price_with"),
            F.try_divide(total_without, priced_without).alias("avg_price_without"),
        )
    )


def add_weather_outlook(
    hotels: DataFrame,
    locations: DataFrame,
    daily: DataFrame,
    current: DataFrame,
    today: date,
) -> DataFrame:
    """Enrich every hotel with its city's current temperature and forecast extremes for the coming week."""
    weekly_forecast = (
        daily.filter(is_in_coming_week(today))
        .groupBy("city")
        .agg(
            F.expr("count(*) AS forecast_days"),
            F.expr("max(max_temp) AS week_high"),
            F.expr("min(min_temp) AS week_low"),
            F.expr("max(max_wind_speed) AS week_max_wind"),
        )
    )
    weather = align_on_key(
        "city",
        [weekly_forecast, current.selectExpr("city", "temperature AS current_temp_c")],
    )
    city_hotels = assign_cities(hotels, locations).selectExpr(
        "hotel_id", "city", "final_price", "trim(city) AS staged_city"
    )
    return (
        skew_join(
            city_hotels,
            weather.filter("city IS NOT NULL").withColumnRenamed("city", "staged_city"),
            ["staged_city"],
        )
        .drop("staged_city")
        .fillna({"forecast_days": 0})
    )


def cluster_duplicate_listings(hotels: DataFrame) -> DataFrame:
    """Cluster listings within 150 m and a name edit distance of two, flagging the top-scored in each as primary."""
    named_hotels = hotels.filter(has_text("hotel_name")).selectExpr(
        "hotel_id AS id", "lower(hotel_name) AS name", "latitude", "longitude"
    )
    clusters = name_clusters(
        named_hotels, DUPLICATE_RADIUS_M, DUPLICATE_MAX_EDITS
    ).withColumnRenamed("id", "hotel_id")
    members = checkpoint(
        hotels.join(clusters, "hotel_id", "left").selectExpr(
            "hotel_id", "coalesce(cluster, hotel_id) AS cluster_id", "weighted_score"
        )
    )
    summary = members.groupBy("cluster_id").agg(
        F.expr("count(*) AS cluster_size"),
        F.expr("min(struct(-weighted_score, hotel_id)).hotel_id AS primary_id"),
    )
    return skew_join(members, summary, ["cluster_id"]).selectExpr(
        "hotel_id", "cluster_id", "cluster_size", "hotel_id = primary_id AS is_primary"
    )


def find_similar_hotels(hotels: DataFrame, locations: DataFrame) -> DataFrame:
    """For each hotel, find up to five others in the same city whose amenities have a Jaccard similarity of at least 0.5."""
    city_hotels = hotels_in_cities(hotels, locations).join(
        hotels.select("hotel_id", "listed_amenities"), "hotel_id"
    )
    amenity_sets = city_hotels.select(
        "hotel_id", "city", item_set("listed_amenities")
    ).toDF("id", "group", "items")
    return find_most_similar_sets(amenity_sets, MAX_ALTERNATIVES, MIN_SIMILARITY).toDF(
        "hotel_id", "similar_hotel_id", "similarity"
    )


def _read_hotels_and_locations(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return staging.HOTELS.latest(spark, folder), read_input(
        spark, folder, "city_locations"
    )


def hotel_city_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each hotel to the nearest listed city within 40 km."""
    return assign_cities(*_read_hotels_and_locations(spark, folder)).select(
        "hotel_id", "hotel_name", "city", "distance_m"
    )


def city_hotel_market(spark: SparkSession, folder: str) -> DataFrame:
    """Report hotel supply and nightly prices per city and hotel type."""
    return summarise_market_by_city(*_read_hotels_and_locations(spark, folder))


def top_hotels_per_city(spark: SparkSession, folder: str) -> DataFrame:
    """Report the top ten recommended hotels per city."""
    return get_top_recommended(
        staging.HOTELS.read(spark, folder), read_input(spark, folder, "city_locations")
    )


def hotel_value_frontier(spark: SparkSession, folder: str) -> DataFrame:
    """Report each city's best-value hotels: those on the Pareto frontier of price and score."""
    return compute_pareto_frontier(*_read_hotels_and_locations(spark, folder))


def hotel_amenity_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Report each amenity's frequency and the mean nightly price with and without it."""
    return compute_amenity_prices(staging.HOTELS.latest(spark, folder))


def hotel_weather_outlook(
    spark: SparkSession, folder: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Report the coming week's weather for every hotel listing."""
    daily = staging.DAILY.latest(spark, folder)
    current = staging.CURRENT.latest(spark, folder)
    return add_weather_outlook(
        *_read_hotels_and_locations(spark, folder), daily, current, run_time.date()
    )


def hotel_duplicate_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate listings that exact deduplication misses due to typos or slightly different coordinates."""
    return cluster_duplicate_listings(staging.HOTELS.latest(spark, folder))


def similar_hotels(spark: SparkSession, folder: str) -> DataFrame:
    """Report alternatives to each hotel in the same city, based on amenity similarity."""
    return find_similar_hotels(*_read_hotels_and_locations(spark, folder))
