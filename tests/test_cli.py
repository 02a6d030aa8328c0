"""Tests for the CLI. Endpoints, the API key and service responses are fake."""

import json

import pytest

from tests.support import assert_same_rows, create_input_folder
from waymark import cli
from waymark.jobs import JOBS


def test_list_prints_all_jobs(capsys):
    cli.main(["list"])
    assert [
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    ] == list(JOBS)


def test_run_forwards_run_time_and_saves_result(spark, tmp_path):
    input_dir = create_input_folder(
        tmp_path, bronze_restaurants=[{"id": 1, "city": "Giza"}]
    )
    output_dir = str(tmp_path / "saved")
    cli.main(
        [
            "run",
            "city_destination_profile",
            "--inputs",
            input_dir,
            "--run-time",
            "2030-01-02T03:04",
            "--save",
            output_dir,
        ]
    )
    result_df = spark.read.parquet(output_dir).selectExpr(
        "city", "string(profile_built_at)"
    )
    assert_same_rows(result_df, [("Giza", "2030-01-02 03:04:00")])


def test_invalid_data_fails_only_in_strict_mode(spark, tmp_path):
    command = [
        "run",
        "stg_hotels",
        "--inputs",
        create_input_folder(tmp_path, bronze_hotels=[{"id": 1, "reviews": "many"}]),
    ]
    cli.main(command)
    with pytest.raises(
        SystemExit, match="stg_hotels: 1 source rows have unreadable values"
    ):
        cli.main([*command, "--strict"])
