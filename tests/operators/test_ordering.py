"""Test that range-partitioned operators match window functions, including when a key spans many partitions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_same_rows
from waymark.operators.ordering import (
    exact_quantiles,
    add_exclusive_running_max,
    add_row_number,
    add_exclusive_running_sum,
)


@pytest.fixture
def rows(spark, many_partitions):
    """Return a skewed DataFrame in which half the rows share one key and some keys and values are null."""
    return spark.range(3000).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 3 > 0 THEN string(id % 41) END AS key",
        "IF(id % 7 = 0, NULL, pmod(hash(id), 500) / 4) AS value",
    )


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_row_numbers_match_window_function(rows, keys):
    order_by = [F.desc("value"), "id"]
    expected_df = rows.withColumn(
        "number", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    assert_same_rows(add_row_number(rows, order_by, "number", keys), expected_df)


def test_row_numbers_are_stable_after_filter_and_union(rows):
    numbered_df = add_row_number(rows, ["id"], "number")
    assert (
        numbered_df.union(numbered_df).filter("id % 5 = 0 AND number = id + 1").count()
        == 1200
    )


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_running_aggregates_match_window_functions(rows, keys):
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_sum = F.zeroifnull(F.sum("value").over(preceding_window))
    running_max = F.max("value").over(preceding_window)
    assert_same_rows(
        add_exclusive_running_sum(rows, "value", ["id"], "running", keys),
        rows.withColumn("running", running_sum),
    )
    assert_same_rows(
        add_exclusive_running_max(rows, "value", ["id"], "running", keys),
        rows.withColumn("running", running_max),
    )


def test_exact_quantiles_match_percentile(rows):
    probabilities = {"low": 0.0, "median": 0.5, "high": 0.9, "top": 1.0}
    expected_df = rows.groupBy("key").agg(
        *[F.percentile("value", probability) for probability in probabilities.values()]
    )
    assert_same_rows(
        exact_quantiles(rows, ["key"], "value", probabilities), expected_df
    )


def test_add_row_number_handles_empty_input(rows):
    assert add_row_number(rows.filter("id < 0"), ["id"], "number").isEmpty()
