"""Test that balanced skew joins match regular joins and distribute a hot key regardless of the summary's size."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, create_df
from waymark.operators.joins import BROADCAST_ROWS, balanced_skew_join


@pytest.mark.parametrize("summary_rows", [3, BROADCAST_ROWS + 1])
def test_balanced_skew_join_matches_null_keys_and_preserves_duplicates(
    spark, summary_rows
):
    input_rows = [
        (row_id, city)
        for city in ("A", "B", "", None)
        for row_id in (None, -5, 7, *range(40))
    ]
    limits = {"A": 10, "": 20, None: 30}
    df = create_df(spark, {"id": "bigint", "city": "string"}, input_rows)
    summary_df = create_df(spark, {"city": "string", "below": "int"}, limits.items())

    def run_join(how):
        return balanced_skew_join(
            df,
            summary_df,
            ["city"],
            how,
            F.expr("id < below"),
            row_id="id",
            summary_rows=summary_rows,
        )

    def has_match(row_id, city):
        return row_id is not None and city in limits and row_id < limits[city]

    assert_same_rows(
        run_join("left_anti"), [row for row in input_rows if not has_match(*row)]
    )
    assert_same_rows(
        run_join("left"),
        [(*row, limits[row[1]] if has_match(*row) else None) for row in input_rows],
    )


def test_large_summary_is_not_broadcast_and_hot_key_is_split_across_partitions(
    spark, many_partitions, capsys
):
    df = spark.range(0, 8_000, 1, 1).selectExpr("id", "id DIV 8000 AS city")
    summary_df = spark.range(1, BROADCAST_ROWS + 2).selectExpr("id AS city")
    unmatched_df = balanced_skew_join(
        df,
        summary_df,
        ["city"],
        "left_anti",
        row_id="id",
        summary_rows=BROADCAST_ROWS + 1,
    )
    unmatched_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
    partition_sizes = [
        size
        for _, size in unmatched_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 8_000 and max(partition_sizes) < 4_000
