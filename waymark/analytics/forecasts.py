"""Reports on forecast accuracy and day-to-day forecast revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waymark.functions.text import has_text
from waymark.functions.times import to_epoch_hour, from_epoch_hour
from waymark.operators.dedup import latest_per_key
from waymark.plans import staging
from waymark.plans.quarantine import decode_input
from waymark.sources import payloads

MIN_REGRESSION_PAIRS = 5


def get_hourly_observations(conditions: DataFrame) -> DataFrame:
    """Return the last stored `observed` temperature per city and clock hour (`date`) from the silver conditions."""
    observations = (
        staging.clean_current(conditions)
        .filter(
            has_text("city")
            & F.expr("observed_at IS NOT NULL AND temperature IS NOT NULL")
        )
        .withColumn("date", from_epoch_hour(to_epoch_hour("observed_at")))
    )
    return latest_per_key(
        observations, ["city", "date"], ["current_weather_id"]
    ).selectExpr("city", "date", "observed_at", "temperature AS observed")


def _with_issue_date(decoded_payloads: DataFrame) -> DataFrame:
    """Filter to valid payloads with a non-blank city, trim the city and add the ingestion date as `issue_day`."""
    valid_payloads = (
        payloads.filter_valid(decoded_payloads)
        .withColumn("city", F.trim("city"))
        .filter(has_text("city"))
    )
    return valid_payloads.withColumn("issue_day", F.to_date("ingested_at"))


def compute_errors_by_lead(
    hourly_payloads: DataFrame, conditions: DataFrame
) -> DataFrame:
    """Compute bias, MAE and RMSE of each day's last hourly forecast against later observations, by city and lead days."""
    temperatures = _with_issue_date(hourly_payloads).withColumn(
        "elements",
        F.arrays_zip(
            F.col("elements.date").alias("date"), F.col("elements.temp").alias("temp")
        ),
    )
    latest_forecasts = latest_per_key(
        temperatures, ["city", "issue_day"], ["ingested_at", "payload_id"]
    )
    # There are far fewer observations than forecast hours, so deduplicate repeated hours after the join.
    joined = payloads.flatten(latest_forecasts).join(
        get_hourly_observations(conditions), ["city", "date"]
    )
    return (
        latest_per_key(joined, ["city", "date", "issue_day"], ["position"])
        .filter("temp IS NOT NULL AND ingested_at < observed_at")
        .withColumn("error", F.expr("temp - observed"))
        .groupBy("city", F.datediff(F.to_date("date"), "issue_day").alias("lead_days"))
        .agg(
            F.expr("count(*) AS pairs"),
            F.expr("avg(error) AS bias"),
            F.expr("avg(abs(error)) AS mae"),
            F.expr("sqrt(avg(error * error)) AS rmse"),
        )
    )


def compute_high_revisions(daily_payloads: DataFrame) -> DataFrame:
    """Return the latest forecast high per city, date and issue day, with its change from the previous revision."""
    forecasts = payloads.flatten(_with_issue_date(daily_payloads))
    revision_window = Window.partitionBy("city", "date").orderBy("issue_day")
    return (
        latest_per_key(
            forecasts, ["city", "date", "issue_day"], payloads.ARRIVAL_ORDER_COLUMNS
        )
        .select(
            "city",
            "date",
            "issue_day",
            F.datediff("date", "issue_day").alias("lead_days"),
            F.row_number().over(revision_window).alias("revision"),
            "temp_max",
            F.lag("temp_max").over(revision_window).alias("previous_temp_max"),
        )
        .withColumn("temp_change", F.expr("temp_max - previous_temp_max"))
    )


def fit_bias_corrections(hourly: DataFrame, conditions: DataFrame) -> DataFrame:
    """Fit a linear regression of observed on forecast temperature per city, with RMSE before and after correction."""
    pairs = hourly.filter("temp IS NOT NULL").join(
        get_hourly_observations(conditions), ["city", "date"]
    )
    # A city has at most one pair per hour, which bounds the window partition size. RMSE is computed from the
    # residuals because the closed form is prone to catastrophic cancellation.
    city_window = Window.partitionBy("city")
    fitted = pairs.withColumns(
        {
            "slope": F.regr_slope("observed", "temp").over(city_window),
            "intercept": F.regr_intercept("observed", "temp").over(city_window),
        }
    )
    return (
        fitted.groupBy("city", "slope", "intercept")
        .agg(
            F.expr("count(*) AS pairs"),
            F.expr("min(temp) < max(temp) AS varied"),
            F.expr("sqrt(avg(pow(temp - observed, 2))) AS rmse_before"),
            F.expr(
                "sqrt(avg(pow(intercept + slope * temp - observed, 2))) AS residual"
            ),
        )
        .filter(f"pairs >= {MIN_REGRESSION_PAIRS} AND varied")
        .selectExpr(
            "city",
            "pairs",
            "slope",
            "intercept",
            "rmse_before",
            "least(residual, rmse_before) AS rmse_after",
        )
    )


def forecast_error_by_lead(spark: SparkSession, folder: str) -> DataFrame:
    """Report the bias and error of hourly temperature forecasts per city and lead time in days."""
    return compute_errors_by_lead(
        decode_input(spark, folder, payloads.HOURLY),
        staging.CURRENT.read(spark, folder),
    )


def forecast_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Report the revision history of each forecast high, which the silver table overwrites."""
    return compute_high_revisions(decode_input(spark, folder, payloads.DAILY))


def forecast_bias_correction(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a linear correction per city that maps forecast temperatures to observed temperatures."""
    return fit_bias_corrections(
        staging.HOURLY.latest(spark, folder), staging.CURRENT.read(spark, folder)
    )
