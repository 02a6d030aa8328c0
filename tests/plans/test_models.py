"""Test the staging models, the mart and the job that builds them, using hand-written rows and the sample data."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import (
    april_datetime,
    create_arrow_table,
    assert_same_rows,
    run_sql_definition,
    create_df,
    create_input_folder,
    to_sorted_rows,
    read_sample_rows,
)
from waymark import schemas
from waymark.definitions import definition
from waymark.plans import audits, end_to_end, layers, mart, quality, staging
from waymark.sources import listings
from waymark.sources.inputs import DEFAULT_RUN_TIME


def build(spark, model, rows):
    rows_with_ids = [{"id": row_id, **row} for row_id, row in enumerate(rows, 1)]
    return model.build(create_df(spark, schemas.INPUTS[model.source], rows_with_ids))


def test_hotels_are_ranked_before_deduplication(spark):
    rows = [
        {"name": "Nile", "reviews": "200.0", "overall_rating": 4.5},
        {
            "name": " nile ",
            "reviews": "100",
            "overall_rating": 5.0,
            "rate_per_night_before_taxes_and_fees": "$80",
        },
        {
            "name": "Oasis",
            "reviews": "175",
            "overall_rating": 4.0,
            "rate_per_night_lowest": "EGP 1,250.50",
        },
        {
            "name": "Dune",
            "reviews": "1,200",
            "overall_rating": 4.0,
            "rate_per_night_lowest": "Sold out",
        },
    ]
    staged_df = build(spark, staging.HOTELS, rows).select(
        "hotel_id", "weighted_score", "total_taxes", "recommended_rank"
    )
    assert_same_rows(
        staged_df, [(3, 700.0, 1250.5, 2), (2, 500.0, -80.0, 3), (4, 0.0, 0.0, 4)]
    )


def test_averages_include_rows_dropped_by_deduplication(spark):
    rows = [
        {
            "city": "A" + " " * day,
            "temperature": 10.0 * day,
            "ingested_at": april_datetime(day).date(),
        }
        for day in (3, 1, 2)
    ]
    staged_df = build(spark, staging.CURRENT, [*rows, {"temperature": 5.0}])
    assert_same_rows(
        staged_df.select("city", "temperature", "avg_temperature"),
        [("A", 30.0, 20.0), (None, 5.0, 5.0)],
    )


def test_landmarks_are_ranked_after_deduplication(spark):
    rows = [
        {"city": "Gießen", "landmark_name": "Gate", "category": None},
        {"city": "giessen ", "landmark_name": "gate", "category": ""},
        {"city": "GIESSEN", "landmark_name": " Gate", "category": None},
    ]
    staged_df = build(spark, staging.LANDMARKS, rows).select(
        "landmark_id", "city", "category", "rank_in_category"
    )
    assert_same_rows(staged_df, [(2, "GIESSEN", "", 1), (3, "GIESSEN", None, 2)])


def test_mart_joins_on_exact_city_and_uses_latest_forecast_date(spark):
    profiles_df = mart.build_destination_profiles(
        build(
            spark,
            staging.DAILY,
            [
                {"city": "Cairo", "date": day}
                for day in (april_datetime(10), april_datetime(4), None)
            ],
        ),
        build(
            spark,
            staging.CURRENT,
            [
                {"city": city, "temperature": 21.3}
                for city in ("Cairo", "only observed")
            ],
        ),
        build(spark, staging.LANDMARKS, [{"city": "Cairo"}]),
        build(
            spark,
            staging.RESTAURANTS,
            [{"city": city} for city in ("R", "R ", " ", None)],
        ),
    )
    assert_same_rows(
        profiles_df.selectExpr(
            "city",
            "day(daily_date)",
            "current_temp_c",
            "landmark_count",
            "restaurant_count",
        ),
        [
            ("Cairo", 10, 21.3, 0, 0),
            ("CAIRO", None, None, 1, 0),
            ("R", None, None, 0, 1),
        ],
    )


def test_models_are_readable_by_layer_and_name(spark, tmp_path, lake):
    input_dir = create_input_folder(
        tmp_path, bronze_restaurants=[{"id": 1, "city": "Giza"}]
    )
    layer_config = layers.LayerConfig(
        staging=" cleaned ", marts=None, default="fallback"
    )
    layers.build_layers(
        lake,
        {model.source: model.read(spark, input_dir) for model in staging.MODELS},
        april_datetime(22),
        layer_config,
    )
    assert lake.table("cleaned", "stg_restaurants").read().count() == 1
    assert spark.table("cleaned.stg_hotels").isEmpty()
    assert (
        spark.sql("SELECT city FROM fallback.city_destination_profile").first().city
        == "Giza"
    )


def test_catalog_name_resolves_to_latest_successful_build(spark, lake):
    def create_listings_df(*cities):
        return create_df(
            spark,
            schemas.INPUTS["bronze_restaurants"],
            [{"id": 1, "city": city} for city in cities],
        )

    for cities in (["Giza"], ["Giza", "Luxor"]):
        layers.store_model(lake, staging.RESTAURANTS, create_listings_df(*cities))
        assert spark.table("silver_layer.stg_restaurants").count() == len(cities)
    with pytest.raises(PySparkException, match="unreadable"):
        unreadable_df = create_listings_df("Aswan").withColumn(
            "area", F.raise_error("unreadable").cast("string")
        )
        layers.store_model(lake, staging.RESTAURANTS, unreadable_df)
    assert to_sorted_rows(
        spark.sql("SELECT city FROM silver_layer.stg_restaurants")
    ) == [("Giza",), ("Luxor",)]


def test_catalog_stats_are_reported_after_each_build(spark, tmp_path):
    export = {
        "file_name": "a.csv",
        "feed": "restaurants",
        "content": "City\nGiza\nLuxor",
    }
    input_dir = create_input_folder(
        tmp_path, bronze_restaurants=[{"id": 1, "city": "Giza"}], listing_files=[export]
    )
    report_df = end_to_end.rebuild_catalog_models(spark, input_dir)
    assert report_df.count() == 14
    assert report_df.filter("sql_name LIKE '%hotels'").first().column_names == ",".join(
        staging.HOTELS.columns
    )
    assert_same_rows(
        report_df.filter("row_count > 0").drop("column_names"),
        [
            (1, "silver_layer.stg_restaurants", 1, None, None),
            (1, "gold_layer.city_destination_profile", 1, None, 1),
            (2, "silver_layer.stg_restaurants", 2, DEFAULT_RUN_TIME, None),
            (2, "gold_layer.city_destination_profile", 2, None, 2),
        ],
    )


def test_reports_duplicate_keys_in_stored_models(spark, tmp_path, lake):
    hotel_rows = [{"id": 1, "name": "Nile", "latitude": 1.5}]
    daily_rows = [{"id": 1, "city": "", "date": april_datetime(2).date()}]
    input_dir = create_input_folder(
        tmp_path,
        bronze_hotels=hotel_rows,
        silver_daily=daily_rows,
        silver_current=[{"id": 1}],
    )
    layers.build_model_layers(spark, input_dir, lake.root)
    assert quality.find_key_violations(quality.read_stored_models(lake)).isEmpty()
    for table in lake.tables():
        table.append(table.read())
    assert_same_rows(
        quality.find_key_violations(quality.read_stored_models(lake)),
        [
            ("stg_hotels", None, None, "nile", 1.5, None, None, 2),
            ("stg_daily_weather", "", april_datetime(2), *[None] * 4, 2),
        ],
    )


def test_current_weather_grain_is_one_row_per_city_and_day(spark, tmp_path):
    observations = [("A", 1), ("A ", 1), ("A", 2), ("B", 1), ("B", 2)]
    rows = [
        {"id": row_id, "city": city, "ingested_at": april_datetime(day).date()}
        for row_id, (city, day) in enumerate(observations)
    ]
    duplicates_df = quality.check_current_grain(
        spark, create_input_folder(tmp_path, silver_current=rows)
    )
    assert_same_rows(duplicates_df, [("A", april_datetime(1).date(), 2)])


def replace_view(duck, name, query):
    duck.execute(f"CREATE TABLE next_{name} AS {query}")
    duck.execute(f"CREATE OR REPLACE VIEW {name} AS FROM next_{name}")


def reload_snapshots(duck, sample):
    for export in (listings.HOTELS, listings.RESTAURANTS):
        rows = brute_force.build_snapshot(
            read_sample_rows(sample, "listing_files"), export, DEFAULT_RUN_TIME
        )
        duck.register("loaded", create_arrow_table(export.schema, rows))
        epoch_ns_query = (
            "SELECT * REPLACE (epoch_ns(ingested_at) AS ingested_at) FROM loaded"
        )
        replace_view(duck, f"bronze_{export.feed}", epoch_ns_query)


def test_audits_diff_stored_snapshots_against_new_exports(spark, sample, duck):
    for version in ("old", "new"):
        for model in ("hotels", "restaurants"):
            duck.register(
                f"{version}_{model}", run_sql_definition(duck, f"stg_{model}")
            )
        if version == "old":
            reload_snapshots(duck, sample)
    price_changes_query = """SELECT o.hotel_id, o.hotel_name, o.final_price AS old_price, n.final_price AS new_price,
            new_price / old_price AS price_ratio, o.recommended_rank AS old_rank, n.recommended_rank AS new_rank
        FROM old_hotels o JOIN new_hotels n USING (latitude, longitude)
        WHERE lower(o.hotel_name) = lower(n.hotel_name)
            AND least(old_price, new_price) >= 1 AND old_price <> new_price"""
    assert_same_rows(
        audits.hotel_price_changes(spark, sample),
        duck.sql(price_changes_query).to_arrow_table(),
    )
    compared_columns = ("restaurant_name", "category", "area", "longitude", "latitude")
    changed_column_exprs = ", ".join(
        f"if(o.{name} IS DISTINCT FROM n.{name}, '{name}', NULL)"
        for name in compared_columns
    )
    snapshot_diff_query = f"""SELECT coalesce(o.restaurant_source_id, n.restaurant_source_id) AS restaurant_source_id,
            coalesce(o.city, n.city) AS city,
            if(o.restaurant_row_id IS NULL, 'added', if(n.restaurant_row_id IS NULL, 'removed', 'changed')) AS change,
            if(change = 'changed', concat_ws(',', {changed_column_exprs}), NULL) AS changed_columns,
            o.restaurant_name AS old_name, n.restaurant_name AS new_name
        FROM old_restaurants o FULL JOIN new_restaurants n
            ON o.restaurant_source_id IS NOT DISTINCT FROM n.restaurant_source_id AND o.city IS NOT DISTINCT FROM n.city
        WHERE changed_columns IS DISTINCT FROM ''"""
    assert_same_rows(
        audits.restaurant_snapshot_diff(spark, sample),
        duck.sql(snapshot_diff_query).to_arrow_table(),
    )


@pytest.mark.parametrize(
    ("check", "model"),
    [
        (quality.check_daily_grain, staging.DAILY),
        (quality.check_hourly_grain, staging.HOURLY),
        (quality.check_hotel_grain, staging.HOTELS),
        (quality.check_landmark_grain, staging.LANDMARKS),
        (quality.check_restaurant_grain, staging.RESTAURANTS),
    ],
    ids=lambda value: getattr(value, "name", None),
)
def test_grain_checks_report_duplicate_keys(spark, sample, duck, check, model):
    key_exprs = ", ".join(
        f"{expression} AS {name}" for name, expression in model.grain.items()
    )
    expected_query = f"""SELECT {key_exprs}, row_count
        FROM ({definition("check_source_grain")}) JOIN ({definition(model.name)}) ON kept_id = {model.row_id}
        WHERE model = '{model.name}'"""
    assert_same_rows(check(spark, sample), duck.sql(expected_query).to_arrow_table())
