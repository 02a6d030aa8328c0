"""Tests for validating and flattening JSON payloads. All payloads, including the malformed ones, are synthetic."""

import json

import pytest

from tests.support import (
    april_datetime,
    assert_same_rows,
    make_current_block,
    make_daily_block,
    create_df,
    make_hourly_block,
    make_payload_row,
    place,
)
from waymark import schemas
from waymark.sources import payloads


def without_key(block, key):
    return {name: value for name, value in block.items() if name != key}


def decode_payloads(spark, block, rows):
    return payloads.decode(create_df(spark, schemas.PAYLOADS, rows), block)


def assert_rejection_reasons(spark, block, cases):
    """Check `cases`, which maps each expected rejection reason (None if valid) to raw payloads or block values."""
    expected = [
        (case if isinstance(case, str) else json.dumps({block.name: case}), reason)
        for reason, examples in cases.items()
        for case in examples
    ]
    rows = [
        make_payload_row(payload_id, "a", april_datetime(22)) | {"raw_data": text}
        for payload_id, (text, _) in enumerate(expected)
    ]
    actual = (
        decode_payloads(spark, block, rows).select("payload_id", "reason").collect()
    )
    assert {expected[payload_id][0]: reason for payload_id, reason in actual} == dict(
        expected
    )


def test_payload_must_be_single_complete_json_object(spark):
    valid_json = '{"results": []}'
    cases = {
        None: [
            valid_json,
            f"\n {valid_json}\r\n",
            '{"res\\u0075lts": [], "x": {"y": 1, "y": 2}}',
        ],
        "not_json": [
            "",
            "null",
            "7",
            "<html></html>",
            valid_json[:-1],
            f"[{valid_json}]",
            f"{valid_json} x",
            valid_json * 2,
            f"{valid_json},{valid_json}",
            f"{valid_json}]",
            f'{valid_json}],"x":[1',
            "{'results': []}",
            '{"results": [],}',
            '{"results": [], "x": NaN}',
            '{"results": [], "x": [1,,2]}',
            '{"results": [], "x": 01}',
            valid_json + ',{"waymark_end_of_payload":true}]} junk',
        ],
        "missing_key": [
            "{}",
            '{"Results": []}',
            '{"x": 1, "x": 2}',
            '{"results": [5, {"x": 1, "x": 2}]}',
        ],
    }
    assert_rejection_reasons(spark, payloads.RESULTS, cases)


def test_validates_daily_blocks(spark):
    valid_block = make_daily_block({22: 20, 23: None})
    cases = {
        None: [
            valid_block,
            make_daily_block({}),
            valid_block | {"weather_code": [1, 2e9, 3]},
            valid_block | {"new": "x", "rain_sum": "x"},
        ],
        "missing_key": [
            without_key(valid_block, "time"),
            without_key(valid_block, "weather_code") | {"temperature_2m_min": []},
        ],
        "short_array": [
            valid_block | {"weather_code": [1]},
            valid_block | {"weather_code": ["x"], "time": ["a", "b"]},
        ],
        "bad_value": [None, [], 5]
        + [
            valid_block | {"weather_code": codes}
            for codes in ([1, "2"], [1, True], [1, [2]], [1, -3e9], None, 1, {})
        ]
        + [
            valid_block | {"time": times}
            for times in (
                ["2026-02-30"],
                ["2026-04-22T00:00"],
                [None],
                [20260422],
                None,
            )
        ],
    }
    assert_rejection_reasons(spark, payloads.DAILY, cases)
    assert_rejection_reasons(spark, payloads.DAILY_EXTENDED, cases)


def test_duplicate_extra_keys_do_not_affect_rejection_reason(spark):
    def with_duplicate_keys(block):
        return (
            '{"u": {"a": 1, "a": 2}, "daily": {"v": 1, "v": 2, '
            + json.dumps(block)[1:]
            + "}"
        )

    valid_block = make_daily_block({22: 20, 23: 21})
    cases = {
        None: [with_duplicate_keys(valid_block)],
        "missing_key": [with_duplicate_keys(without_key(valid_block, "time"))],
        "short_array": [
            with_duplicate_keys(
                valid_block | {"temperature_2m_max": {"a": [1]}, "weather_code": [1]}
            )
        ],
        "bad_value": [
            with_duplicate_keys(valid_block | {"weather_code": "[1]"}),
            '{"daily": "{}"}',
        ],
    }
    assert_rejection_reasons(spark, payloads.DAILY, cases)


def test_validates_hourly_blocks(spark):
    cases = {
        None: [make_hourly_block(["2026-04-24T00:00"])],
        "bad_value": [
            make_hourly_block([time])
            for time in ("2026-04-24 00:00", "2026-04-24T00:00:00", "2026-04-24T24:00")
        ],
    }
    assert_rejection_reasons(spark, payloads.HOURLY, cases)


def test_validates_current_blocks(spark):
    cases = {
        None: [make_current_block(), make_current_block(rain=None, extra="x")],
        "missing_key": [
            without_key(make_current_block(), "rain"),
            without_key(make_current_block(rain="x"), "time"),
        ],
        "bad_value": [
            make_current_block(rain=value) for value in ("1", True, [1], {}, 3e9)
        ]
        + [make_current_block(time=time) for time in (None, "unknown", 5)],
    }
    assert_rejection_reasons(spark, payloads.CURRENT, cases)


def test_one_invalid_place_rejects_entire_block(spark):
    invalid_places = [
        place(5),
        place("a", address=None),
        place("a", address="Main St"),
        place("a", address={"freeformAddress": 1}),
        place("a", position={"lat": "1", "lon": 2}),
        place("a", poi={"name": "a", "categories": "park"}),
        place("a", poi={"name": "a", "categories": ["park", 1]}),
        place("a", score="high"),
        None,
    ]
    incomplete_places = [
        without_key(place("a"), "address"),
        place("a", poi={}),
        place(5, position={"lat": 1}),
    ]
    cases = {
        None: [
            [
                place(
                    None,
                    position={"lat": None, "lon": 1},
                    dist=None,
                    address={"freeformAddress": None},
                )
            ]
        ],
        "missing_key": [
            [place("sound"), incomplete_place] for incomplete_place in incomplete_places
        ],
        "bad_value": [
            [place("sound"), invalid_place] for invalid_place in invalid_places
        ]
        + [{}, None],
    }
    assert_rejection_reasons(spark, payloads.RESULTS, cases)


def test_payload_without_city_or_timestamp_is_rejected_with_raw_data(spark):
    rows = [
        make_payload_row(1, None, april_datetime(22), results=[]),
        {"id": 2, "city": "a"},
        make_payload_row(3, "", april_datetime(22), results=[]),
    ]
    rejected_df = payloads.rejected(
        decode_payloads(spark, payloads.RESULTS, rows)
    ).select("payload_id", "reason", "raw_data")
    assert_same_rows(
        rejected_df, [(1, "no_origin", '{"results": []}'), (2, "no_origin", None)]
    )


def test_flatten_truncates_arrays_to_time_length_and_nulls_invalid_optional_values(
    spark,
):
    block = make_daily_block(
        {22: 20.5, 23: None},
        weather_code=[1, 2, 3],
        rain_sum=["1", 0.1, 9],
        showers_sum=[2],
        snowfall_sum=7,
        sunset=["2026-04-22T18:20", "dusk"],
    )
    flattened_df = payloads.flatten(
        decode_payloads(
            spark,
            payloads.DAILY_EXTENDED,
            [make_payload_row(1, "a", april_datetime(22), daily=block)],
        )
    )
    assert_same_rows(
        flattened_df.select(
            "position", "date", "temp_max", *payloads.DAILY_EXTENDED.optional
        ),
        [
            (
                0,
                april_datetime(22).date(),
                20.5,
                None,
                2.0,
                None,
                None,
                april_datetime(22, 18, 20),
            ),
            (1, april_datetime(23).date(), None, 0.1, None, None, None, None),
        ],
    )


def test_missing_optional_place_fields_are_null(spark):
    detailed_place = place(
        "",
        poi={"name": "Gate", "categories": ["fort", "park"]},
        address={"freeformAddress": "1 Rd"},
        dist=8,
    )
    minimal_place = place("", poi={"name": "برج", "categories": []})
    flattened_df = payloads.flatten(
        decode_payloads(
            spark,
            payloads.RESULTS,
            [
                make_payload_row(
                    1, "a", april_datetime(22), results=[detailed_place, minimal_place]
                )
            ],
        )
    )
    assert_same_rows(
        flattened_df.select(
            "landmark_name", "category", "address", "distance", "score", "latitude"
        ),
        [
            ("Gate", "fort", "1 Rd", 8.0, None, 30.0),
            ("برج", None, None, None, None, 30.0),
        ],
    )


@pytest.mark.parametrize(
    ("text", "paths"),
    [
        (
            '{"a": {"b": {"c": 1}, "n": null}, "l": [{"x": 1}], "s": "{\\"y\\": 1}"}',
            ["a", "a.b", "a.n", "l", "s"],
        ),
        ('{"a.b": 1, "a": {"\\u0062": 2}, "": {"": 1}}', ["", ".", "a", "a.b"]),
        ('{"a": 1, "a": {"b": 1, "b": 2}}', ["a", "a.b"]),
        ("{}", []),
        ('{"a": 1} x', None),
    ],
)
def test_extract_key_paths(spark, text, paths):
    actual = (
        create_df(spark, {"text": "string"}, [(text,)])
        .select(payloads.extract_key_paths("text"))
        .first()[0]
    )
    assert (actual and sorted(actual)) == paths
