"""Tests for column expressions against hand-computed expected values."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.support import april_datetime, create_df
from waymark.functions import geo, numbers, text, times

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"

CASES = {
    "fold": (
        text.fold,
        {
            " Cairo ": "cairo",
            "\tÉ": "\té",
            f"A{NO_BREAK_SPACE}": f"a{NO_BREAK_SPACE}",
            None: None,
        },
    ),
    "or_unknown": (text.or_unknown, {None: "unknown", "": ""}),
    "hyphenate_list": (
        text.hyphenate_list,
        {" Pool, Spa ": "Pool- Spa", None: "unknown", "": ""},
    ),
    "first_segment": (
        text.first_segment,
        {"Museum : 5 min: taxi": "Museum", " Gate": "Gate", ":x": "", None: None},
    ),
    "item_set": (text.item_set, {"Spa, wi-fi,,SPA , ": ["spa", "wi-fi"], None: []}),
    "parse_number": (
        numbers.parse_number,
        {" 1200.0 ": 1200.0, "-1e3": -1000.0, "+.5": 0.5, "7.": 7.0}
        | dict.fromkeys(
            [
                "1,200",
                "12 reviews",
                "NaN",
                "Infinity",
                "1e999",
                "1d",
                "0x1p3",
                "\t1",
                "1\n",
                "١٢",
                "",
            ]
        ),
    ),
    "parse_integer": (
        numbers.parse_integer,
        {
            " -7 ": -7,
            "9223372036854775807": 2**63 - 1,
            "9223372036854775808": None,
            "1.5": None,
            "R-1": None,
        },
    ),
    "parse_price": (
        numbers.parse_price,
        {
            "EGP 1,250.50": 1250.5,
            "ج.م 1200": 0.12,
            "free": None,
            "1.2.3": None,
            "٧٤٦": None,
            "9" * 400: None,
        },
    ),
    "parse_time_text": (
        times.parse_time_text,
        {
            "1772620200123456999": datetime(2026, 3, 4, 10, 30, 0, 123456),
            "2026": datetime(1970, 1, 1, 0, 0, 0, 2),
            "2026-04-24T00:30": april_datetime(24, 0, 30),
            "2026-04-24 00:30:01.000002": datetime(2026, 4, 24, 0, 30, 1, 2),
        }
        | dict.fromkeys(
            ["2026-02-30 10:00", "2026-04-24", "2026-04-24T24:00", "2026-04-24T00:30Z"]
        )
        | dict.fromkeys(["NaT", "", "-5", "+5", " 5", "9" * 20]),
    ),
    "parse_iso_times": (
        lambda column: times.parse_iso_times(F.split(column, ","), "date"),
        {
            "2026-04-24,2026-13-01": [april_datetime(24).date(), None],
            "2026-04-24,2026-4-24": None,
            "2026-04-24 ": None,
        },
    ),
}


def evaluate_column_function(spark, function, values, dtype="string"):
    df = create_df(spark, {"value": dtype}, [(value,) for value in values])
    return dict(df.select("value", function(F.col("value"))).collect())


@pytest.mark.parametrize("name", CASES)
def test_string_expression(spark, name):
    function, expected = CASES[name]
    assert evaluate_column_function(spark, function, expected) == expected


def test_from_epoch_nanos_floors_before_and_after_epoch(spark):
    expected = {
        1999: datetime(1970, 1, 1, 0, 0, 0, 1),
        -1: datetime(1969, 12, 31, 23, 59, 59, 999999),
        -(2**63): datetime(1677, 9, 21, 0, 12, 43, 145224),
    }
    assert (
        evaluate_column_function(spark, times.from_epoch_nanos, expected, "bigint")
        == expected
    )


def test_epoch_hours_ignore_dst_gap(spark):
    expected = {
        april_datetime(23, 23, 59): april_datetime(24, 0),
        april_datetime(24, 0, 15): april_datetime(24, 1),
    }
    next_hours = evaluate_column_function(
        spark,
        lambda ts: times.from_epoch_hour(times.to_epoch_hour(ts) + 1),
        expected,
        "timestamp_ntz",
    )
    assert next_hours == expected


def test_haversine_distance_across_antimeridian(spark):
    distance_m = (
        spark.range(1)
        .select(geo.haversine_m("0D", "179.5D", "0D", "-179.5D"))
        .first()[0]
    )
    assert distance_m == pytest.approx(111_194.93, abs=0.01)
