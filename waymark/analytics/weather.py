"""Reports on each city's weather time series.

Window functions here run over one row per city and day or hour, so partition size is bounded by the date range,
regardless of how many duplicate forecasts the source contains.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waymark.functions.text import has_text
from waymark.functions.times import to_epoch_hour, from_epoch_hour, timestamp_ntz_lit
from waymark.operators.dedup import first_per_key
from waymark.plans import staging
from waymark.sources.inputs import DEFAULT_RUN_TIME

IS_WET = "coalesce(rain OR showers OR snowfall, false)"
IS_PLEASANT = f"NOT {IS_WET} AND hour(date) BETWEEN 8 AND 19 AND temp BETWEEN 18 AND 28"
MIN_WET_WEATHER_CODE = 51

RECONCILIATION_TOLERANCE_C = 2
MAX_FILLED_GAP_HOURS = 6
BASELINE_DAYS = 14
MIN_BASELINE_DAYS = 7
ANOMALY_Z_SCORE = 3
VISIT_DAYS = 3


def filter_valid_daily(daily: DataFrame) -> DataFrame:
    """Return the staged daily rows that have a city and a date."""
    return daily.filter(has_text("city") & F.col("daily_date").isNotNull())


def filter_valid_hourly(hourly: DataFrame) -> DataFrame:
    """Return the staged hourly rows that have a city and a timestamp."""
    return hourly.filter(has_text("city") & F.col("date").isNotNull())


def _filter_whole_hours(hourly: DataFrame) -> DataFrame:
    whole_hours = filter_valid_hourly(hourly).filter(
        "minute(date) = 0 AND extract(SECOND FROM date) = 0"
    )
    return whole_hours.withColumn("hour", to_epoch_hour("date"))


def reconcile_hourly_with_daily(hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """Compare hourly min and max temperatures with the daily forecast and assign a `verdict` per city and day."""
    hourly_extremes = (
        filter_valid_hourly(hourly)
        .groupBy("city", F.to_date("date").alias("day"))
        .agg(
            F.expr("count(temp) AS hours"),
            F.expr("max(temp) AS hourly_max"),
            F.expr("min(temp) AS hourly_min"),
        )
    )
    daily_extremes = filter_valid_daily(daily).selectExpr(
        "city", "daily_date AS day", "max_temp AS daily_max", "min_temp AS daily_min"
    )
    max_abs_diff = (
        "round(greatest(abs(hourly_max - daily_max), abs(hourly_min - daily_min)), 6)"
    )
    verdict_sql = f"""CASE
        WHEN hours = 0 THEN 'no_hourly'
        WHEN daily_max IS NULL OR daily_min IS NULL THEN 'no_daily'
        WHEN hours < 24 THEN 'partial'
        WHEN {max_abs_diff} > {RECONCILIATION_TOLERANCE_C} THEN 'mismatch'
        ELSE 'ok' END"""
    return (
        hourly_extremes.join(daily_extremes, ["city", "day"], "full")
        .fillna({"hours": 0})
        .withColumn("verdict", F.expr(verdict_sql))
    )


def fill_short_gaps(
    hourly: DataFrame, max_gap_hours: int = MAX_FILLED_GAP_HOURS
) -> DataFrame:
    """Return each city's hourly temperatures with short gaps linearly interpolated and flagged as `filled`."""
    city_window = Window.partitionBy("city").orderBy("hour")
    known_temps = _filter_whole_hours(hourly).filter("temp IS NOT NULL")
    intervals = known_temps.withColumns(
        {
            "span": F.lead("hour").over(city_window) - F.col("hour"),
            "next_temp": F.lead("temp").over(city_window),
        }
    )
    exploded = intervals.withColumn(
        "step",
        F.expr(f"explode(sequence(0, IF(span - 1 <= {max_gap_hours}, span - 1, 0)))"),
    )
    return exploded.select(
        "city",
        from_epoch_hour(F.expr("hour + step")).alias("date"),
        F.expr("IF(step = 0, temp, temp + (next_temp - temp) * step / span) AS temp"),
        F.expr("step > 0 AS filled"),
    )


def find_wet_spells(hourly: DataFrame) -> DataFrame:
    """Find runs of consecutive wet hours per city. A dry or missing hour ends a spell; midnight does not."""
    city_window = Window.partitionBy("city")
    # Gaps and islands: the hour minus its row number is constant within a spell and increases between spells.
    island_id = F.col("hour") - F.row_number().over(city_window.orderBy("hour"))
    spells = (
        _filter_whole_hours(hourly)
        .filter(IS_WET)
        .withColumn("other_hours", island_id)
        .groupBy("city", "other_hours")
        .agg(
            F.expr("min(date) AS spell_start"),
            F.expr("max(date) AS spell_end"),
            F.expr("count(*) AS hours"),
            F.expr("count_if(snowfall) AS snow_hours"),
            F.expr("min(temp) AS min_temp"),
        )
    )
    gap_hours = F.col("other_hours") - F.lag("other_hours").over(
        city_window.orderBy("other_hours")
    )
    return spells.withColumn("hours_since_previous", gap_hours).drop("other_hours")


def detect_temperature_anomalies(daily: DataFrame) -> DataFrame:
    """Compute each daily high's z-score against the city's previous two weeks and flag those with |z| > 3."""
    baseline_window = (
        Window.partitionBy("city")
        .orderBy(F.unix_date("daily_date"))
        .rangeBetween(-BASELINE_DAYS, -1)
    )
    aggregations = {
        "baseline_days": F.count,
        "baseline_mean": F.avg,
        "spread": F.stddev,
        "low": F.min,
        "high": F.max,
    }
    has_baseline = f"baseline_days >= {MIN_BASELINE_DAYS} AND low < high"
    z_score = f"IF({has_baseline}, try_divide(max_temp - baseline_mean, spread), NULL)"
    return (
        filter_valid_daily(daily)
        .filter("max_temp IS NOT NULL")
        .withColumns(
            {
                name: agg_func("max_temp").over(baseline_window)
                for name, agg_func in aggregations.items()
            }
        )
        .selectExpr(
            "city",
            "daily_date",
            "max_temp",
            "baseline_days",
            "baseline_mean",
            f"{z_score} AS z_score",
        )
        .withColumn(
            "is_anomaly",
            F.expr(f"coalesce(round(abs(z_score), 6) > {ANOMALY_Z_SCORE}, false)"),
        )
    )


def summarise_monthly_climate(daily: DataFrame) -> DataFrame:
    """Aggregate mean and record temperatures, wet days and the most frequent weather code per city and month."""
    return (
        filter_valid_daily(daily)
        .groupBy("city", F.trunc("daily_date", "month").alias("month"))
        .agg(
            F.expr("count(*) AS days"),
            F.expr("avg(max_temp) AS avg_high"),
            F.expr("avg(min_temp) AS avg_low"),
            F.expr("max(max_temp) AS record_high"),
            F.expr("min(min_temp) AS record_low"),
            F.expr(f"count_if(weather_code >= {MIN_WET_WEATHER_CODE}) AS wet_days"),
            F.mode("weather_code", deterministic=True).alias("usual_code"),
        )
    )


def find_best_visit_windows(
    hourly: DataFrame, today: date, length: int = VISIT_DAYS
) -> DataFrame:
    """Return each city's best `length` consecutive forecast days, starting on or after `today`.

    Candidates are ranked by most pleasant hours, then fewest wet hours, then earliest start.
    """
    daily_counts = (
        filter_valid_hourly(hourly)
        .filter(F.col("date") >= timestamp_ntz_lit(today))
        .groupBy("city", F.to_date("date").alias("start_day"))
        .agg(
            F.expr(f"count_if({IS_PLEASANT}) AS pleasant_hours"),
            F.expr(f"count_if({IS_WET}) AS wet_hours"),
            F.expr("count(*) AS known_hours"),
        )
        .withColumn("day_number", F.unix_date("start_day"))
    )
    visit_window = (
        Window.partitionBy("city").orderBy("day_number").rangeBetween(0, length - 1)
    )
    candidates = daily_counts.select(
        "city",
        "start_day",
        F.date_add("start_day", length - 1).alias("end_day"),
        *[
            F.sum(name).over(visit_window).alias(name)
            for name in ("pleasant_hours", "wet_hours", "known_hours")
        ],
        F.count("*").over(visit_window).alias("days"),
    )
    complete_candidates = candidates.filter(F.col("days") == length).drop("days")
    return first_per_key(
        complete_candidates,
        ["city"],
        [F.desc("pleasant_hours"), "wet_hours", "start_day"],
    )


def hourly_daily_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether the hourly and daily forecasts agree for each city and day."""
    return reconcile_hourly_with_daily(
        staging.HOURLY.latest(spark, folder), staging.DAILY.latest(spark, folder)
    )


def hourly_gap_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Interpolate gaps of up to six hours in the hourly temperature series."""
    return fill_short_gaps(staging.HOURLY.latest(spark, folder))


def rain_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Report wet spells with their duration and the time since the previous spell."""
    return find_wet_spells(staging.HOURLY.latest(spark, folder))


def temperature_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Flag daily highs that are anomalous relative to each city's previous two weeks."""
    return detect_temperature_anomalies(staging.DAILY.latest(spark, folder))


def monthly_climate_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the climate per city and month."""
    return summarise_monthly_climate(staging.DAILY.latest(spark, folder))


def best_visit_window(
    spark: SparkSession, folder: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Find the best three consecutive days to visit each city within its forecast horizon."""
    return find_best_visit_windows(
        staging.HOURLY.latest(spark, folder), run_time.date()
    )
