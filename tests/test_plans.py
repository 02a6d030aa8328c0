"""Tests that physical plans have the properties needed to scale to large datasets."""

import re

import pytest

from tests.support import april_datetime
from waymark.jobs import JOBS
from waymark.plans import mart, silver, staging
from waymark.sources import payloads
from waymark.sources.inputs import read_input


@pytest.fixture
def plan_of(capsys, configure):
    configure(
        {
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )

    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


def test_lookback_filter_is_pushed_down_to_scan(spark, sample, plan_of):
    recent_df = silver.filter_to_lookback(
        read_input(spark, sample, "bronze_weather"), april_datetime(22, 6)
    )
    assert "GreaterThanOrEqual(ingested_at,2026-04-21T06:00)" in plan_of(
        payloads.decode(recent_df, payloads.DAILY)
    )


@pytest.mark.parametrize(
    "block",
    [payloads.HOURLY, payloads.CURRENT, payloads.RESULTS],
    ids=lambda block: block.name,
)
def test_valid_payload_is_parsed_once(spark, sample, plan_of, block):
    decoded_df = payloads.decode(read_input(spark, sample, "bronze_weather"), block)
    assert (
        plan_of(payloads.flatten(payloads.filter_non_empty(decoded_df))).count(
            "from_json"
        )
        == 1
    )


def test_filters_do_not_reparse_hourly_timestamp(spark, sample, plan_of):
    hourly_df = staging.HOURLY.latest(spark, sample)
    assert plan_of(hourly_df.filter("minute(date) = 0 AND year(date) > 0")).count(
        "RLIKE"
    ) == plan_of(hourly_df).count("RLIKE")


@pytest.mark.parametrize("model", staging.MODELS, ids=lambda model: model.name)
def test_partial_deduplication_runs_before_shuffle(spark, sample, plan_of, model):
    plan = plan_of(model.latest(spark, sample))
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit .*Partial", plan)


def test_mart_prunes_unused_columns_and_avoids_joins(spark, sample, plan_of):
    plan = plan_of(
        mart.build_destination_profiles(*mart.read_staged_inputs(spark, sample))
    )
    assert not re.search("address|latitude|restaurant_name|weather_code|Join", plan)


@pytest.mark.parametrize(
    "model", [staging.HOTELS, staging.LANDMARKS], ids=lambda model: model.name
)
def test_ranking_avoids_single_partition_and_per_city_windows(
    spark, sample, plan_of, model
):
    plan = plan_of(model.build(model.read(spark, sample)))
    assert "SinglePartition" not in plan
    assert not re.search(
        r"windowspecdefinition\(city#\d+, category_group#\d+, landmark_id", plan
    )


@pytest.mark.parametrize(
    "name",
    ["hotel_city_assignment", "hotel_surroundings", "landmark_nearest_restaurants"],
)
def test_radius_searches_use_equi_joins_without_python_udfs(
    spark, sample, plan_of, name
):
    assert not re.search(
        "Cartesian|NestedLoop|Python|Arrow|SinglePartition",
        plan_of(JOBS[name](spark, sample)),
    )
