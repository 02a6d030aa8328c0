"""Data quality audits of the raw feeds: ingestion coverage, schema drift, parse errors and snapshot diffs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waymark.functions.numbers import parse_number, extract_price_digits
from waymark.operators.columns import with_columns_no_pushdown
from waymark.operators.joins import skew_join, union_all
from waymark.plans import staging
from waymark.plans.layout import PAYLOAD_TABLES
from waymark.plans.snapshots import preview_snapshot
from waymark.runtime import checkpoint, run_concurrently, ensure_parallelism
from waymark.sources import listings, payloads
from waymark.sources.inputs import DEFAULT_RUN_TIME, read_input

RESTAURANT_DIFF_COLUMNS = (
    "restaurant_name",
    "category",
    "area",
    "longitude",
    "latitude",
)


def compute_daily_coverage(locations: DataFrame, stored: DataFrame) -> DataFrame:
    """Compute a feed's missed days and surplus payloads per configured city, expecting one payload per day."""
    daily_counts = (
        stored.filter("ingested_at IS NOT NULL")
        .groupBy("city", F.to_date("ingested_at").alias("day"))
        .count()
    )
    gap_days = (
        F.datediff("day", F.lag("day").over(Window.partitionBy("city").orderBy("day")))
        - 1
    )
    coverage = (
        daily_counts.withColumn("skipped", gap_days.cast("bigint"))
        .groupBy("city")
        .agg(
            F.expr("min(day) AS first_day"),
            F.expr("max(day) AS last_day"),
            F.expr("count(*) AS days_stored"),
            F.expr("sum(skipped) AS days_missed"),
            F.expr("max(skipped) AS longest_gap_days"),
            F.expr("sum(count - 1) AS surplus_payloads"),
        )
    )
    return locations.select("city").join(coverage, "city", "left").fillna(0)


def profile_json_keys(stored: DataFrame) -> DataFrame:
    """Count complete payloads per `feed` and JSON key path (up to two levels), with first and last seen times."""
    complete_payloads = with_columns_no_pushdown(
        stored, paths=payloads.extract_key_paths("raw_data")
    ).filter("paths IS NOT NULL")
    # Append a null path to every payload so the same aggregation yields the feed's total without a second pass.
    key_paths = complete_payloads.selectExpr(
        "feed", "ingested_at", "explode(array_append(paths, NULL)) AS key_path"
    )
    counts = checkpoint(
        key_paths.groupBy("feed", "key_path").agg(
            F.expr("count(*) AS payloads"),
            F.expr("min(ingested_at) AS first_seen"),
            F.expr("max(ingested_at) AS last_seen"),
        )
    )
    totals = counts.filter("key_path IS NULL").selectExpr("feed", "payloads AS total")
    return skew_join(
        counts.filter("key_path IS NOT NULL"), totals, ["feed"]
    ).selectExpr(
        "feed",
        "key_path",
        "payloads",
        "payloads / total AS share",
        "first_seen",
        "last_seen",
    )


def find_hotel_parse_errors(source: DataFrame) -> DataFrame:
    """Return one row per hotel listing and field that staging defaults to zero or parses incorrectly."""

    def build_finding(
        field: str, issue: Column, raw_text: Column, value_used: Column
    ) -> Column:
        return F.struct(
            F.lit(field).alias("field"),
            issue.alias("issue"),
            raw_text.cast("string").alias("raw_text"),
            value_used.alias("value_used"),
        )

    def build_price_finding(field: str, raw_text: Column) -> Column:
        digits = extract_price_digits(raw_text)
        issue = F.when(
            raw_text.isNotNull() & parse_number(digits).isNull(), "unreadable"
        )
        return build_finding(
            field,
            issue.when(digits.startswith("."), "leading_dot"),
            raw_text,
            F.col(field),
        )

    reviews = F.col("reviews")
    review_issue = F.when(
        reviews.isNotNull() & parse_number(reviews).isNull(), "unreadable"
    )
    tax_issue = F.when(F.expr("final_price < base_price"), "negative").when(
        F.expr("base_price = 0 AND final_price > 0"), "whole_price"
    )
    findings = F.array(
        build_price_finding("final_price", F.col("rate_per_night_lowest")),
        build_price_finding(
            "base_price", F.col("rate_per_night_before_taxes_and_fees")
        ),
        build_finding("reviews", review_issue, reviews, F.lit(0.0)),
        build_finding("total_taxes", tax_issue, F.lit(None), F.col("total_taxes")),
    )
    return (
        staging.clean_hotels(source)
        .select("hotel_id", F.inline(findings))
        .filter("issue IS NOT NULL")
    )


def diff_restaurant_snapshots(
    old_snapshot: DataFrame, new_snapshot: DataFrame
) -> DataFrame:
    """Return the restaurants added, removed or changed between two bronze snapshots, after applying staging rules."""
    model = staging.RESTAURANTS
    keys = list(staging.RESTAURANTS.grain)
    version_expr = (
        f"struct(ingested_at, {model.row_id}, {', '.join(RESTAURANT_DIFF_COLUMNS)})"
    )
    versions = union_all(
        model.clean(snapshot).selectExpr(*keys, f"{version_expr} AS {side}")
        for side, snapshot in (("old", old_snapshot), ("new", new_snapshot))
    )
    # The max version struct is the row that staging keeps, so one shuffle deduplicates and matches both sides.
    matched = versions.groupBy(*keys).agg(
        F.max("old").alias("old"), F.max("new").alias("new")
    )
    diff_exprs = ", ".join(
        f"IF(old.{name} <=> new.{name}, NULL, '{name}')"
        for name in RESTAURANT_DIFF_COLUMNS
    )
    return matched.selectExpr(
        *keys,
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change",
        f"IF(old IS NULL OR new IS NULL, NULL, concat_ws(',', {diff_exprs})) AS changed_columns",
        "old.restaurant_name AS old_name",
        "new.restaurant_name AS new_name",
    ).filter("NOT changed_columns <=> ''")


def diff_hotel_prices(old_hotels: DataFrame, new_hotels: DataFrame) -> DataFrame:
    """Return hotels whose nightly price differs between two builds of the model, with old and new prices and ranks."""
    key_exprs = [
        f"{expression} AS {name}" for name, expression in staging.HOTELS.grain.items()
    ]
    old_prices = old_hotels.filter(staging.IS_PRICED).selectExpr(
        *key_exprs,
        "hotel_id",
        "hotel_name",
        "final_price AS old_price",
        "recommended_rank AS old_rank",
    )
    new_prices = new_hotels.filter(staging.IS_PRICED).selectExpr(
        *key_exprs, "final_price AS new_price", "recommended_rank AS new_rank"
    )
    return (
        old_prices.join(new_prices, list(staging.HOTELS.grain))
        .filter("old_price != new_price")
        .withColumn("price_ratio", F.expr("new_price / old_price"))
        .selectExpr(
            "hotel_id",
            "hotel_name",
            "old_price",
            "new_price",
            "price_ratio",
            "old_rank",
            "new_rank",
        )
    )


def ingest_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report missed days, the longest outage and surplus payloads per feed and configured city."""
    locations = read_input(spark, folder, "city_locations")
    return union_all(
        compute_daily_coverage(
            locations, read_input(spark, folder, spec.name)
        ).selectExpr(f"'{feed}' AS feed", "*")
        for feed, spec in PAYLOAD_TABLES.items()
    )


def payload_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the JSON keys returned by each API to detect added and removed fields."""
    stored = union_all(
        ensure_parallelism(read_input(spark, folder, spec.name), "id").withColumn(
            "feed", F.lit(feed)
        )
        for feed, spec in PAYLOAD_TABLES.items()
    )
    return profile_json_keys(stored)


def hotel_parse_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report stored hotel listings whose price or review text silently parses to the wrong value."""
    return find_hotel_parse_errors(staging.HOTELS.read(spark, folder))


def restaurant_snapshot_diff(
    spark: SparkSession, folder: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Report the restaurants that reloading the export would add, remove or change."""
    new_snapshot = preview_snapshot(
        read_input(spark, folder, "listing_files"), listings.RESTAURANTS, run_time
    )
    return diff_restaurant_snapshots(
        staging.RESTAURANTS.read(spark, folder), new_snapshot
    )


def hotel_price_changes(
    spark: SparkSession, folder: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Report price and rank changes between the stored hotel snapshot and the new export."""
    files = read_input(spark, folder, "listing_files")
    build_tasks = {
        "stored": lambda: staging.HOTELS.build(staging.HOTELS.read(spark, folder)),
        "exported": lambda: staging.HOTELS.build(
            preview_snapshot(files, listings.HOTELS, run_time)
        ),
    }
    return diff_hotel_prices(*run_concurrently(spark, build_tasks).values())
