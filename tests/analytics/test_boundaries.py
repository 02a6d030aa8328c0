"""Boundary-value tests for the analytics reports, with hand-computed expected results."""

from tests.support import (
    april_datetime,
    assert_same_rows,
    create_input_folder,
    make_payload_row,
)
from waymark.analytics import catalogue, hotels, places, positions
from waymark.plans import audits

DEGREES_PER_METRE = 1 / 111_194.926645
CAIRO = ("Cairo", 30.0, 31.0)


def make_hotel_rows(*rows):
    """Build hotel rows with unique ids and names, located at the city centre unless overridden."""
    return [
        {"id": n, "name": f"{n}" * 9, "latitude": 30.0, "longitude": 31.0, **row}
        for n, row in enumerate(rows, 1)
    ]


def make_restaurant_rows(*rows):
    """Build restaurant rows with unique ids."""
    return [{"id": n, "resturantid": n, **row} for n, row in enumerate(rows, 1)]


def position_north_of_centre(metres):
    return {"latitude": 30 + metres * DEGREES_PER_METRE, "longitude": 31.0}


def test_outlier_price_does_not_cause_precision_loss_for_other_prices(spark, tmp_path):
    # The phone number in this price is synthetic.
    amenities_by_price = {
        "EGP 1,250 - 1,400, call 01001234567": "Spa",
        "100": "Pool, pool ,",
        "120": None,
        "0.5": "Pool",
    }
    rows = make_hotel_rows(
        *(
            {"rate_per_night_lowest": price, "amenities": amenities}
            for price, amenities in amenities_by_price.items()
        )
    )
    outlier_price = 1250140001001234567.0
    assert_same_rows(
        hotels.hotel_amenity_prices(
            spark, create_input_folder(tmp_path, bronze_hotels=rows)
        ),
        [
            ("spa", 1, 0.25, outlier_price, 110.0),
            ("pool", 2, 0.5, 100.0, outlier_price / 2),
        ],
    )


def test_assigns_hotel_to_nearest_city_within_40_km(spark, tmp_path):
    rows = make_hotel_rows(
        {"latitude": 30 + 39_999 * DEGREES_PER_METRE},
        {"latitude": 30 + 40_001 * DEGREES_PER_METRE},
        {"latitude": None},
    )
    input_dir = create_input_folder(
        tmp_path, bronze_hotels=rows, city_locations=[CAIRO, ("Twin", *CAIRO[1:])]
    )
    result_df = hotels.hotel_city_assignment(spark, input_dir).selectExpr(
        "hotel_id", "city", "round(distance_m)"
    )
    assert_same_rows(
        result_df, [(1, "Cairo", 39_999.0), (2, None, None), (3, None, None)]
    )


def test_value_frontier_keeps_tied_offers(spark, tmp_path):
    offers = [
        ("100", "10"),
        ("100", "10"),
        ("100", "9"),
        ("200", "10"),
        ("200.5", "11"),
        ("0.5", "99"),
        ("1", "0"),
    ]
    rows = make_hotel_rows(
        *(
            {"rate_per_night_lowest": price, "reviews": n, "overall_rating": 1.0}
            for price, n in offers
        )
    )
    frontier_df = hotels.hotel_value_frontier(
        spark, create_input_folder(tmp_path, bronze_hotels=rows, city_locations=[CAIRO])
    )
    assert_same_rows(frontier_df.select("hotel_id"), [(1,), (2,), (5,)])


def test_position_audit_reports_first_matching_issue(spark, tmp_path):
    locations = [
        ("Cairo", None, 999.0),
        ("Cairo", 91.0, 0.0),
        ("Cairo", 0.0, 0.0),
        (" KAIRO", 31.0, 30.0),
        ("cairo", 30 + 40_001 * DEGREES_PER_METRE, 31.0),
        ("Cairo", 30 + 39_999 * DEGREES_PER_METRE, 31.0),
        ("Unlisted", 5.0, 5.0),
    ]
    columns = ("id", "resturantid", "city", "latitude", "longitude")
    input_dir = create_input_folder(
        tmp_path,
        bronze_restaurants=[
            dict(zip(columns, (n, n, *location)))
            for n, location in enumerate(locations)
        ],
        bronze_hotels=make_hotel_rows({"latitude": -45.0}),
        city_locations=[CAIRO],
        city_aliases=[("Kairo", "Cairo"), ("Kairo", "Cairo"), ("kairo", "Zagazig")],
    )
    issues_df = positions.place_position_audit(spark, input_dir).selectExpr(
        "place_id", "issue", "round(distance_m / 1000)"
    )
    invalid_rows = [(0, "missing", None), (1, "out_of_range", None), (2, "zero", None)]
    assert_same_rows(
        issues_df, [*invalid_rows, (3, "swapped", 147.0), (4, "far", 40.0)]
    )


def test_surroundings_apply_radius_limits_and_deduplicate_landmarks(spark, tmp_path):
    restaurants = [(499, "Grill"), (-499, "GRILL"), (0, ""), (501, "Fish")]
    landmarks = [
        (7, "Cairo", "Tower", 999),
        (3, "Giza", "Tower", 999),
        (5, "Cairo", None, 999),
        (1, "Cairo", "Far", 1001),
    ]
    input_dir = create_input_folder(
        tmp_path,
        bronze_hotels=make_hotel_rows(
            {}, position_north_of_centre(9000), {"latitude": None}
        ),
        bronze_restaurants=make_restaurant_rows(
            *(
                {**position_north_of_centre(metres), "category": category}
                for metres, category in restaurants
            )
        ),
        silver_landmarks=[
            {
                "id": n,
                "city": city,
                "landmark_name": name,
                **position_north_of_centre(m),
            }
            for n, city, name, m in landmarks
        ],
    )
    result_df = places.hotel_surroundings(spark, input_dir).drop("nearest_landmark_m")
    assert_same_rows(result_df, [(1, 3, 1, 2, 3), (2, 0, 0, 0, None)])


def test_density_grid_floors_coordinates(spark, tmp_path):
    input_dir = create_input_folder(
        tmp_path,
        bronze_hotels=make_hotel_rows({"latitude": -0.015, "longitude": 180.0}),
    )
    cells_df = places.place_density_grid(spark, input_dir).drop(
        "restaurants", "landmarks"
    )
    assert_same_rows(
        cells_df, [(1, -1, 180, 1), (10, -1, 1800, 1), (100, -2, 18_000, 1)]
    )


def test_tied_categories_share_rank_and_skip_next_rank(spark, tmp_path):
    rows = make_restaurant_rows(
        *({"category": category} for category in ("Grill", "grill ", None, "", "Fish"))
    )
    rollup_df = catalogue.restaurant_category_rollup(
        spark, create_input_folder(tmp_path, bronze_restaurants=rows)
    )
    overall_df = rollup_df.filter("level = 'all'").drop("level", "city", "area")
    assert_same_rows(
        overall_df, [("grill", 2, 0.4, 1), ("unknown", 2, 0.4, 1), ("fish", 1, 0.2, 3)]
    )


def test_landmark_staleness_uses_calendar_days(spark, tmp_path):
    ingest_times = {
        "Late": april_datetime(20, 23, 59),
        "Early": april_datetime(21),
        "Last": april_datetime(21, 23),
        "Undated": None,
    }
    rows = [
        {
            "id": n,
            "city": "Cairo",
            "landmark_name": name,
            "ingested_at": ingest_times[name],
        }
        for n, name in enumerate(ingest_times)
    ]
    stale_df = catalogue.stale_landmarks(
        spark, create_input_folder(tmp_path, silver_landmarks=rows)
    )
    assert_same_rows(stale_df.select("landmark_name", "days_stale"), [("Late", 1)])


def test_coverage_counts_missing_days_between_first_and_last_payload(spark, tmp_path):
    ingestions = [("Cairo", day) for day in (10, 10, 12, 16)] + [("cairo", 14)]
    rows = [
        make_payload_row(n, city, april_datetime(day))
        for n, (city, day) in enumerate(ingestions)
    ]
    coverage_df = audits.ingest_coverage(
        spark,
        create_input_folder(tmp_path, bronze_weather=rows, city_locations=[CAIRO]),
    )
    counts_df = coverage_df.drop("city", "first_day", "last_day")
    assert_same_rows(counts_df, [("weather", 3, 4, 3, 1), ("landmarks", 0, 0, 0, 0)])
