"""Boundary-value tests for the weather reports, with hand-computed expected results."""

from datetime import date, timedelta

from tests.support import (
    april_datetime,
    assert_same_rows,
    make_daily_block,
    create_input_folder,
    make_payload_row,
)
from waymark.analytics import forecasts, weather


def hour(offset):
    """Return the time `offset` hours after the start of 23 April. Hour 24 falls in the session time zone's DST gap."""
    return april_datetime(23) + timedelta(hours=offset)


def day(day_of_month):
    return date(2026, 4, day_of_month)


def make_hourly_rows(*rows):
    """Build `silver_hourly` rows from (hour offset, measures) tuples."""
    return [
        {"id": n, "city": "Cairo", "date": str(hour(offset)), **measures}
        for n, (offset, measures) in enumerate(rows)
    ]


def make_daily_rows(*rows):
    """Build `silver_daily` rows from (city, date, high[, low, wind, code]) tuples."""
    return [(n, *row) for n, row in enumerate(rows)]


def test_rain_spell_spans_midnight_and_ends_at_dry_or_missing_hour(spark, tmp_path):
    rain = {"rain": True}
    rows = make_hourly_rows(
        (23, {**rain, "temp": 3.0}),
        (24, {"snowfall": True, "temp": -1.0}),
        (24.5, {"rain": False}),
        (25, {"showers": True}),
        (26, {}),
        (27, rain),
        (30, rain),
    )
    assert_same_rows(
        weather.rain_spells(
            spark, create_input_folder(tmp_path, silver_hourly=rows)
        ).drop("city"),
        [
            (hour(23), hour(25), 3, 1, -1.0, None),
            (hour(27), hour(27), 1, 0, None, 1),
            (hour(30), hour(30), 1, 0, None, 2),
        ],
    )


def test_gap_fill_interpolates_at_most_six_missing_hours(spark, tmp_path):
    rows = make_hourly_rows(
        (19, {}),
        (20, {"temp": 0.0}),
        (22, {}),
        (27, {"temp": 14.0}),
        (35, {"temp": 5.0}),
    )
    interpolated_rows = [(hour(20 + step), 2.0 * step, True) for step in range(1, 7)]
    assert_same_rows(
        weather.hourly_gap_fill(
            spark, create_input_folder(tmp_path, silver_hourly=rows)
        ).drop("city"),
        [
            (hour(20), 0.0, False),
            *interpolated_rows,
            (hour(27), 14.0, False),
            (hour(35), 5.0, False),
        ],
    )


def test_anomaly_requires_seven_day_nonconstant_baseline_and_abs_z_score_above_three(
    spark, tmp_path
):
    baseline_highs = [19.0, 19.0, 19.0, 20.0, 21.0, 21.0, 21.0]
    cases = {
        "at three": (baseline_highs, 15, 23.0),
        "beyond": (baseline_highs, 15, 16.9),
        "six days": (baseline_highs, 16, 99.0),
        "flat": ([20.1] * 7, 15, 99.0),
    }
    rows = [
        (city, day(n), high)
        for city, (highs, _, _) in cases.items()
        for n, high in enumerate(highs, start=1)
    ]
    rows += [
        (city, day(target_day), high) for city, (_, target_day, high) in cases.items()
    ]
    result_df = weather.temperature_anomalies(
        spark, create_input_folder(tmp_path, silver_daily=make_daily_rows(*rows))
    )
    assert_same_rows(
        result_df.filter("day(daily_date) > 7").select(
            "city", "baseline_days", "z_score", "is_anomaly"
        ),
        [
            ("at three", 7, 3.0, False),
            ("beyond", 7, -3.1, True),
            ("six days", 6, None, False),
            ("flat", 7, None, False),
        ],
    )


def test_best_visit_window_ranks_by_pleasant_hours_then_rain_then_start_date(
    spark, tmp_path
):
    first_day = [
        (7, {"temp": 20.0}),
        (8, {"temp": 18.0}),
        (9, {"temp": 20.0, "rain": True}),
        (20, {"temp": 20.0}),
    ]
    later_days = [
        (24 + 12, {"temp": 28.1}),
        (48 + 12, {}),
        (72 + 19, {"temp": 28.0}),
        (96, {}),
    ]
    days_after_gap = [(144 + n, {"temp": 20.0}) for n in range(48)]
    input_dir = create_input_folder(
        tmp_path,
        silver_hourly=make_hourly_rows(*first_day, *later_days, *days_after_gap),
    )
    assert_same_rows(
        weather.best_visit_window(spark, input_dir),
        [("Cairo", day(24), day(26), 1, 0, 3)],
    )


def test_reconciliation_tolerates_exactly_two_degrees(spark, tmp_path):
    high_low_by_day = {
        23: (4.4, 0.4),
        24: (2.4, 0.3),
        25: (9.0, None),
        26: (9.0, 0.0),
        27: (9.0, 0.0),
    }
    input_dir = create_input_folder(
        tmp_path,
        silver_hourly=make_hourly_rows(
            *((n, {"temp": 2.4}) for n in range(4 * 24 - 1))
        ),
        silver_daily=make_daily_rows(
            *(("Cairo", day(n), *high_low) for n, high_low in high_low_by_day.items())
        ),
    )
    assert_same_rows(
        weather.hourly_daily_reconciliation(spark, input_dir).selectExpr(
            "day(day)", "hours", "verdict"
        ),
        [
            (23, 24, "ok"),
            (24, 24, "mismatch"),
            (25, 24, "no_daily"),
            (26, 23, "partial"),
            (27, 0, "no_hourly"),
        ],
    )


def test_weather_code_mode_breaks_ties_by_lowest_code(spark, tmp_path):
    codes = [51, 51, 45, 45, None, None, None]
    rows = [
        ("Cairo", day(n), float(n), None, None, code)
        for n, code in enumerate(codes, start=1)
    ]
    input_dir = create_input_folder(
        tmp_path,
        silver_daily=make_daily_rows(*rows, ("Cairo", date(2026, 3, 31), None, -2.0)),
    )
    assert_same_rows(
        weather.monthly_climate_summary(spark, input_dir).drop("city"),
        [
            (date(2026, 3, 1), 1, None, -2.0, None, -2.0, 0, None),
            (day(1), 7, 4.0, None, 7.0, None, 2, 45),
        ],
    )


def test_revision_compares_with_latest_payload_of_previous_issue_date(spark, tmp_path):
    issued_highs = [
        (april_datetime(18, 1), 9.0),
        (april_datetime(18, 23), 20.0),
        (april_datetime(21), 23.5),
        (april_datetime(22), None),
    ]
    rows = [
        make_payload_row(n, "Cairo", issued_at, daily=make_daily_block({22: high}))
        for n, (issued_at, high) in enumerate(issued_highs)
    ]
    assert_same_rows(
        forecasts.forecast_revisions(
            spark, create_input_folder(tmp_path, bronze_weather=rows)
        ).drop("city", "date"),
        [
            (day(18), 4, 1, 20.0, None, None),
            (day(21), 1, 2, 23.5, 20.0, 3.5),
            (day(22), 0, 3, None, 23.5, None),
        ],
    )
