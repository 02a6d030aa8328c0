"""Check that sketch estimates are within their documented error bounds on the sample data."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from tests.support import run_sql_definition, to_sorted_rows
from waymark.analytics import sketches


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_profiles_high_cardinality_null_and_blank_columns(spark):
    df = spark.range(500_000).selectExpr(
        "id / 7 AS many", "string(NULL) AS none", "'' AS blank"
    )
    assert to_sorted_rows(sketches.profile_columns(df)) == [
        ("blank", 500_000, 0, 1),
        ("many", 500_000, 0, approx_count(500_000)),
        ("none", 500_000, 500_000, 0),
    ]


def test_landmark_reach(spark, sample, duck):
    places_by_day = defaultdict(list)
    columns = "ingested_at::DATE, trim(landmark_name, ' '), latitude, longitude"
    for row in duck.sql(f"SELECT {columns} FROM silver_landmarks").fetchall():
        if None not in row:
            places_by_day[row[0]].append(row[1:])

    def count_distinct(end_day, window_days):
        return approx_count(
            len(
                {
                    place
                    for day in places_by_day
                    if 0 <= (end_day - day).days < window_days
                    for place in places_by_day[day]
                }
            )
        )

    expected = [
        (
            day,
            len(places_by_day[day]),
            *(count_distinct(day, days) for days in (1, 7, 10**6)),
        )
        for day in sorted(places_by_day)
    ]
    assert to_sorted_rows(sketches.approx_landmark_reach(spark, sample)) == expected


def test_temperature_quantiles(spark, sample, duck):
    temperatures = defaultdict(list)
    predicate = "city <> '' AND date IS NOT NULL AND temp IS NOT NULL"
    for city, temperature in to_sorted_rows(
        run_sql_definition(duck, "stg_hourly_weather", "city, temp", predicate)
    ):
        temperatures[city].append(temperature)
        temperatures[None].append(temperature)
    for city, hours, *estimates in to_sorted_rows(
        sketches.approx_temperature_quantiles(spark, sample)
    ):
        values = sorted(temperatures.pop(city))
        assert (
            hours == len(values)
            and estimates == sorted(estimates)
            and set(estimates) <= set(values)
        )
        for quantile, estimate in zip((0.05, 0.5, 0.95), estimates):
            assert bisect_left(values, estimate) <= (quantile + 0.01) * hours + 1
            assert bisect_right(values, estimate) >= (quantile - 0.01) * hours - 1
    assert not temperatures


def test_restaurant_chains(spark, sample, duck):
    restaurants = to_sorted_rows(
        run_sql_definition(
            duck,
            "stg_restaurants",
            "lower(restaurant_name), city",
            "restaurant_name <> ''",
        )
    )
    cities_by_name = defaultdict(list)
    for name, city in restaurants:
        cities_by_name[name].append(city)
    expected = [
        (name, len(cities), approx_count(len(set(filter(None, cities)))))
        for name, cities in sorted(cities_by_name.items())
        if len(cities) >= 0.0015 * len(restaurants)
    ]
    assert to_sorted_rows(sketches.approx_restaurant_chains(spark, sample)) == expected
