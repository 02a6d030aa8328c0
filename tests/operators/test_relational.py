"""Test the column, deduplication, join and data quality operators."""

from pyspark.sql import functions as F

from tests.support import april_datetime, assert_same_rows, create_df
from waymark.operators.checks import (
    count_violations,
    find_null_values,
    find_duplicate_keys,
)
from waymark.operators.columns import conform_to_schema, upper_case_columns
from waymark.operators.dedup import latest_per_key
from waymark.operators.joins import align_on_key, skew_join

KEYED_SCHEMA = {"id": "bigint", "city": "string", "time": "int"}


def test_conform_to_schema_casts_columns_by_case_insensitive_name(spark):
    source_schema = {
        "rain": "double",
        "visibility": "double",
        "at": "string",
        "extra": "int",
    }
    df = create_df(
        spark,
        source_schema,
        [
            (0.0, 9000.7, "2026-04-24T00:00", 1),
            (0.2, -1.9, "NaT", 2),
            (None, None, None, 3),
        ],
    )
    target_schema = {
        "id": "bigint",
        "visibility": "int",
        "rain": "boolean",
        "at": "timestamp_ntz",
    }
    conformed_df = conform_to_schema(upper_case_columns(df), target_schema)
    assert conformed_df.dtypes == list(target_schema.items())
    assert_same_rows(
        conformed_df,
        [
            (None, 9000, False, april_datetime(24)),
            (None, -1, True, None),
            (None, None, None, None),
        ],
    )


def test_latest_per_key_keeps_latest_row_and_ranks_null_times_last(spark):
    df = create_df(
        spark,
        KEYED_SCHEMA,
        [
            (1, "a", 5),
            (2, "a", 5),
            (3, "a", None),
            (4, None, 1),
            (5, None, 0),
            (6, "b", None),
        ],
    )
    assert_same_rows(
        latest_per_key(df, ["city"], ["time", "id"]),
        [(2, "a", 5), (4, None, 1), (6, "b", None)],
    )


def test_latest_per_key_treats_positive_and_negative_zero_as_equal(spark):
    df = create_df(
        spark, {"id": "bigint", "latitude": "double"}, [(1, 0.0), (2, -0.0), (3, 0.0)]
    )
    assert_same_rows(latest_per_key(df, ["latitude"], ["id"]), [(3, 0.0)])


def test_skew_join_matches_null_keys(spark):
    df = create_df(spark, KEYED_SCHEMA, [(1, "a", 5), (2, None, 6), (3, "b", 7)])
    summary_df = create_df(
        spark, {"city": "string", "limit": "int"}, [("a", 9), (None, 0)]
    )
    assert_same_rows(
        skew_join(df, summary_df, ["city"]),
        [(1, "a", 5, 9), (2, None, 6, 0), (3, "b", 7, None)],
    )
    assert_same_rows(
        skew_join(df, summary_df, ["city"], "left_anti", F.expr("time < limit")),
        [(2, None, 6), (3, "b", 7)],
    )


def test_skew_join_splits_hot_key_when_joined_to_own_aggregate(
    spark, configure, capsys
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10kb",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10kb",
        }
    )
    df = spark.range(0, 100_000, 1, 8).selectExpr(
        "IF(id % 10 > 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    joined_df = skew_join(df, df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 100_000
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_align_on_key_takes_keys_only_from_driving_dataframes(spark):
    def create_counts_df(column_name, rows):
        return create_df(spark, {"city": "string", column_name: "int"}, rows)

    aligned_df = align_on_key(
        "city",
        [create_counts_df("x", [("a", None)]), create_counts_df("y", [("b", 2)])],
        [create_counts_df("z", [("a", 3), ("c", 4)])],
    )
    assert_same_rows(aligned_df, [("a", None, None, 3), ("b", None, 2, None)])


def test_checks_detect_nulls_and_duplicate_keys(spark):
    df = create_df(
        spark,
        KEYED_SCHEMA,
        [(1, "a", 1), (2, "A", 1), (3, None, None), (4, None, None), (5, "", 2)],
    )
    single_key = {"name": "lower(city)"}
    composite_key = {"city": "city", "time": "time"}
    assert_same_rows(
        find_null_values(df, ["city", "time"], "id"),
        [("city", 3), ("city", 4), ("time", 3), ("time", 4)],
    )
    assert_same_rows(find_duplicate_keys(df, single_key), [("a", 2)])
    assert_same_rows(find_duplicate_keys(df, composite_key), [(None, None, 2)])
    assert_same_rows(
        count_violations(df, ["id", "city"], single_key),
        [
            ("not_null_id", 0, 5, True),
            ("not_null_city", 2, 5, False),
            ("unique", 1, 5, False),
        ],
    )
    assert_same_rows(
        count_violations(df.limit(0), [], composite_key), [("unique", 0, 0, True)]
    )
