"""Tests that each model beats its baseline on held-out sample rows, without target leakage."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    april_datetime,
    assert_same_rows,
    run_sql_definition,
    create_input_folder,
)
from waymark.learning import climates, cuisines, evaluation, hotel_prices, rain
from waymark.plans import staging

pytestmark = pytest.mark.samples("sf0.01", "awkward")


def splits(predictions_df):
    predictions_pdf = predictions_df.toArrow().to_pandas()
    return (
        predictions_pdf,
        predictions_pdf[predictions_pdf.split == "train"],
        predictions_pdf[predictions_pdf.split == "test"],
    )


def assert_reported_errors(lake, model, model_error, baseline_error):
    report = lake.table(evaluation.LAYER, f"{model.NAME}_evaluation").read().first()
    assert (report.model_error, report.baseline_error) == (
        pytest.approx(model_error),
        pytest.approx(baseline_error, rel=0.05),
    )


def test_hotel_price_model(spark, sample, duck, lake):
    predictions_df = hotel_prices.hotel_price_model(spark, sample, lake.root)
    split_expr = "if(final_price < 1, 'unpriced', if(hotel_id % 5 = 0, 'test', 'train')) AS split"
    expected_labels = run_sql_definition(
        duck, "stg_hotels", f"hotel_id, {split_expr}, final_price"
    )
    assert_same_rows(predictions_df.drop("predicted_price"), expected_labels)
    predictions_pdf, train, test = splits(predictions_df)
    model_error = np.abs(np.log(test.predicted_price / test.final_price)).mean()
    baseline_error = np.abs(
        np.log(train.final_price.median() / test.final_price)
    ).mean()
    assert np.isfinite(np.log(predictions_pdf.predicted_price)).all()
    assert len(train) < 300 or model_error <= 0.75 * baseline_error
    assert_reported_errors(lake, hotel_prices, model_error, baseline_error)

    masked_price = F.expr("IF(hotel_id % 5 = 0, 77, final_price)")
    masked_predictions_df = hotel_prices.predict_prices(
        staging.HOTELS.latest(spark, sample).withColumn("final_price", masked_price)
    )
    assert_same_rows(
        masked_predictions_df.select("hotel_id", "predicted_price"),
        predictions_df.select("hotel_id", "predicted_price"),
    )


def test_restaurant_category_model(spark, sample, duck, lake):
    predictions_df = cuisines.restaurant_category_model(spark, sample, lake.root)
    split_expr = "if(coalesce(category, '') = '', 'unlabelled', if(restaurant_row_id % 5 = 0, 'test', 'train')) AS split"
    expected_labels = run_sql_definition(
        duck,
        "stg_restaurants",
        f"restaurant_row_id, {split_expr}, nullif(lower(category), '') AS category",
    )
    assert_same_rows(predictions_df.drop("predicted_category"), expected_labels)
    predictions_pdf, train, test = splits(predictions_df)
    model_error = (test.predicted_category != test.category).mean()
    baseline_error = (train.category.mode()[0] != test.category).mean()
    assert set(predictions_pdf.predicted_category) <= set(train.category)
    assert len(train) < 1000 or model_error <= baseline_error - 0.35
    assert_reported_errors(lake, cuisines, model_error, baseline_error)

    masked_category = F.expr("IF(restaurant_row_id % 5 = 0, 'secret', category)")
    masked_predictions_df = cuisines.predict_categories(
        staging.RESTAURANTS.latest(spark, sample).withColumn(
            "category", masked_category
        )
    )
    assert_same_rows(
        masked_predictions_df.drop("split", "category"),
        predictions_df.drop("split", "category"),
    )


def test_rain_next_day_model(spark, sample, duck, lake):
    predictions_df = rain.rain_next_day_model(spark, sample, lake.root)
    labels_sql = """WITH days AS (
            SELECT trim(city, ' ') AS city, ingested_at AS day, last(precipitation ORDER BY id) AS wet
            FROM silver_current WHERE trim(city, ' ') <> '' AND ingested_at IS NOT NULL GROUP BY ALL)
        SELECT a.city, a.day, if(b.wet IS NULL, 'unlabelled', if(a.day < DATE '2026-04-05', 'train', 'test')) AS split,
            b.wet AS wet_next_day
        FROM days a LEFT JOIN days b ON b.city = a.city AND b.day = a.day + 1"""
    assert_same_rows(
        predictions_df.drop("wet_probability"), duck.sql(labels_sql).to_arrow_table()
    )
    predictions_pdf, train, test = splits(predictions_df)
    test_labels = test.wet_next_day.astype(float)
    model_error = ((test.wet_probability - test_labels) ** 2).mean()
    baseline_error = ((train.wet_next_day.mean() - test_labels) ** 2).mean()
    assert predictions_pdf.wet_probability.between(0, 1).all()
    assert len(train) < 2000 or model_error <= 0.92 * baseline_error
    assert_reported_errors(lake, rain, model_error, baseline_error)

    truncated_history_df = rain.predict_rain(
        staging.CURRENT.read(spark, sample).where("ingested_at <= '2026-04-10'"),
        april_datetime(5).date(),
    )
    full_history_df = predictions_df.where("day <= '2026-04-10'")
    assert_same_rows(
        truncated_history_df.drop("split", "wet_next_day"),
        full_history_df.drop("split", "wet_next_day"),
    )


def test_city_climate_clusters(spark, sample, duck):
    clusters_df = climates.city_climate_clusters(spark, sample)
    duck.register(
        "days",
        run_sql_definition(
            duck, "stg_daily_weather", "* EXCLUDE (ingested_at)"
        ).drop_null(),
    )
    means_sql = """SELECT city, avg(max_temp) AS avg_high, avg(min_temp) AS avg_low, avg(max_wind_speed) AS avg_wind
        FROM days WHERE city <> '' GROUP BY city HAVING count(*) >= 7"""
    assert_same_rows(clusters_df.drop("cluster"), duck.sql(means_sql).to_arrow_table())
    cities_pdf = clusters_df.toArrow().to_pandas()
    z_scores = cities_pdf[list(climates.MEAN_FEATURES)].apply(
        lambda feature: (feature - feature.mean()) / feature.std(ddof=0)
    )
    within_cluster_variance = (
        ((z_scores - z_scores.groupby(cities_pdf.cluster).transform("mean")) ** 2)
        .to_numpy()
        .mean()
    )
    assert len(cities_pdf) < 50 or (
        set(cities_pdf.cluster) == set(range(5)) and within_cluster_variance <= 0.2
    )


def test_empty_training_set_keeps_rows_with_null_predictions(spark, tmp_path):
    input_dir = create_input_folder(
        tmp_path,
        bronze_hotels=[{"id": 5, "rate_per_night_lowest": "900"}],
        bronze_restaurants=[{"id": 5, "category": "Grill"}],
        silver_current=[
            {"id": 1, "city": "Giza", "ingested_at": april_datetime(1).date()}
        ],
    )
    assert_same_rows(
        hotel_prices.hotel_price_model(spark, input_dir), [(5, "test", 900.0, None)]
    )
    assert_same_rows(
        cuisines.restaurant_category_model(spark, input_dir),
        [(5, "test", "grill", None)],
    )
    assert_same_rows(
        rain.rain_next_day_model(spark, input_dir),
        [("Giza", april_datetime(1).date(), "unlabelled", None, None)],
    )
    assert climates.city_climate_clusters(spark, input_dir).isEmpty()


def test_zero_variance_training_data_gives_constant_predictions(spark, tmp_path):
    days = [april_datetime(day).date() for day in range(1, 8)]
    measures = {"temp_max": 0.1, "temp_min": 0.1, "wind_speed_max": 0.1}
    input_dir = create_input_folder(
        tmp_path,
        bronze_hotels=[
            {"id": 1, "name": "a", "rate_per_night_lowest": "900"},
            {"id": 2, "name": "b"},
        ],
        silver_current=[
            {"id": day.day, "city": "Giza", "ingested_at": day, "precipitation": False}
            for day in days
        ],
        silver_daily=[
            {"id": n + day.day, "city": str(n), "date": day, **measures}
            for n in (10, 20)
            for day in days
        ],
    )
    assert_same_rows(
        hotel_prices.hotel_price_model(spark, input_dir).select("predicted_price"),
        [(900.0,)] * 2,
    )
    assert_same_rows(
        rain.rain_next_day_model(spark, input_dir).select("wet_probability"),
        [(0.0,)] * 7,
    )
    assert_same_rows(
        climates.city_climate_clusters(spark, input_dir).select("cluster"), [(0,)] * 2
    )
