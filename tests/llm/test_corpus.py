"""Tests for the helpers shared by all corpus operators."""

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    get_texts_by_id,
    create_documents_df,
    edge_case_rows,
)
from tests.support import create_df, to_sorted_rows
from waymark.llm import joins
from waymark.llm.corpus import drop_documents, get_valid_texts
from waymark.operators.joins import tiled_join


def test_get_valid_texts_returns_one_text_per_id(spark):
    assert dict(
        to_sorted_rows(get_valid_texts(create_documents_df(spark, edge_case_rows())))
    ) == get_texts_by_id(edge_case_rows())


def test_drop_documents_preserves_columns_and_null_id_rows(spark):
    docs = create_documents_df(
        spark, [(1, "a"), (1, "b"), (2, "c"), (None, "d"), (None, "d")]
    )
    remaining_df = drop_documents(
        docs, create_df(spark, {"doc_id": "bigint"}, [(2,), (2,), (None,), (9,)])
    )
    extra_values = [None, *(f"my {name}" for name in CONFLICTING_COLUMNS)]
    assert remaining_df.columns == docs.columns
    assert to_sorted_rows(remaining_df) == to_sorted_rows(
        [
            (1, "b", *extra_values),
            (None, "d", *extra_values),
            (None, "d", *extra_values),
        ]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("sieve_words", [1, 8, 2**22])
def test_bloom_filter_join_matches_plain_join_for_any_filter_size(
    spark, monkeypatch, how, sieve_words
):
    monkeypatch.setattr(joins, "MAX_SIEVE_WORDS", sieve_words)
    left_df = spark.range(3000).selectExpr("nullif(id % 1000, 5) AS key", "id")
    right_df = spark.range(0, 1400, 7).selectExpr("int(id) AS key", "-id AS value")
    assert to_sorted_rows(
        joins.bloom_filter_join(left_df, right_df, "key", how)
    ) == to_sorted_rows(left_df.join(right_df, "key", how))


def test_tiled_join_spreads_hot_key_across_partitions_without_losing_pairs(
    spark, many_partitions
):
    left_df = spark.range(4000).selectExpr("'hot' AS key", "id AS a")
    right_df = spark.range(4000).selectExpr("'hot' AS key", "id AS b")
    pairs_df = tiled_join(
        left_df, right_df, ["key"], "b", F.expr("a - b BETWEEN 1 AND 2")
    )
    partition_counts = [
        count for _, count in pairs_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_counts) == 3999 + 3998 and len(partition_counts) > 2
