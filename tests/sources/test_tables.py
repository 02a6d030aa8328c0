"""Tests for lake tables: atomic commits, partition overwrites and merges by key."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import april_datetime, assert_same_rows, create_df
from waymark.sources.merging import (
    SummaryTable,
    insert_missing,
    merge_aggregates,
    upsert,
)
from waymark.sources.tables import TableSpec, days

SPEC = TableSpec(
    "layer", "readings", {"day": "date", "city": "string", "value": "bigint"}, "day"
)
FIRST, SECOND, THIRD = (april_datetime(day).date() for day in (1, 2, 3))
ROWS = [(FIRST, "a", 1), (SECOND, "a", 2), (None, None, 3)]


@pytest.fixture
def table(spark, lake):
    return lake.ensure(SPEC).append(create_df(spark, SPEC.schema, ROWS))


def test_ensure_creates_empty_table_with_schema(lake):
    with pytest.raises(FileNotFoundError):
        lake.table(SPEC.layer, SPEC.name).read()
    df = lake.ensure(SPEC).read()
    assert df.dtypes == list(SPEC.schema.items()) and df.isEmpty()


def test_ensure_does_not_alter_existing_table(lake, table):
    assert_same_rows(
        lake.ensure(TableSpec(SPEC.layer, SPEC.name, {"other": "int"})).read(), ROWS
    )


def test_replace_partitions_drops_empty_partitions_and_preserves_other_files(
    spark, lake, table
):
    snapshot_df = table.read()
    untouched_folders = table.data_folders(days(FIRST, FIRST))
    table.replace_partitions(
        days(SECOND), create_df(spark, SPEC.schema, [(THIRD, "b", 4)])
    )
    assert_same_rows(lake.ensure(SPEC).read(), [ROWS[0], ROWS[2], (THIRD, "b", 4)])
    assert table.data_folders(days(FIRST, FIRST)) == untouched_folders
    assert_same_rows(snapshot_df, ROWS)


def test_failed_write_preserves_previous_version(lake, table):
    with pytest.raises(PySparkException, match="disk on fire"):
        table.overwrite(
            table.read().withColumn(
                "value", F.expr("IF(value = 2, raise_error('disk on fire'), 0L)")
            )
        )
    assert_same_rows(lake.ensure(SPEC).read(), ROWS)


def test_only_superseded_folders_are_unused(lake, table):
    (initial_folder,) = {str(Path(folder).parent) for folder in table.data_folders()}
    table.replace_partitions(days(SECOND), table.read(days(SECOND)))
    assert table.unused_folders() == []
    table.overwrite(table.read())
    (listed_table,) = lake.tables()
    assert (
        initial_folder in listed_table.unused_folders()
        and len(listed_table.unused_folders()) == 2
    )
    assert len(listed_table.unused_versions()) == listed_table.version.number - 1


def test_concurrent_write_fails_instead_of_losing_committed_rows(lake, table):
    concurrent_writer = lake.ensure(SPEC)
    table.append(table.read())
    with pytest.raises(FileExistsError):
        concurrent_writer.overwrite(concurrent_writer.read())
    assert_same_rows(lake.ensure(SPEC).read(), ROWS * 2)


def test_writes_to_shallow_clone_do_not_modify_source(spark, lake, tmp_path):
    source_path = str(tmp_path / "original")
    create_df(spark, SPEC.schema, ROWS).write.parquet(source_path)
    clone = lake.table(SPEC.layer, SPEC.name).create(SPEC, source_path)
    assert not list(Path(clone.path).rglob("*.parquet"))
    clone.replace_partitions(
        days(SECOND, SECOND), create_df(spark, SPEC.schema, [(FIRST, "b", 4)])
    )
    assert_same_rows(lake.ensure(SPEC).read(), [ROWS[0], ROWS[2], (FIRST, "b", 4)])
    assert_same_rows(clone.read(days(FIRST, FIRST)), [ROWS[0], (FIRST, "b", 4)])
    assert_same_rows(spark.read.parquet(source_path), ROWS)


def test_insert_missing_upsert_and_merge_aggregates(spark, table):
    keys = ["day", "city"]
    updates = [(SECOND, "a", 20), (SECOND, "b", 40), (None, None, 30)]
    insert_missing(table, create_df(spark, SPEC.schema, updates), keys)
    assert_same_rows(table.read(), [*ROWS, updates[1]])
    upsert(table, create_df(spark, SPEC.schema, updates), keys)
    assert_same_rows(table.read(), [ROWS[0], *updates])
    affected_partitions = merge_aggregates(
        table,
        create_df(spark, SPEC.schema, updates[:1]),
        lambda df: df.groupBy(keys).agg(F.sum("value").alias("value")),
    )
    assert affected_partitions == days(SECOND, SECOND)
    assert_same_rows(table.read(), [ROWS[0], (SECOND, "a", 40), *updates[1:]])


def test_amend_keeps_tombstones_until_partition_is_rewritten(spark, lake):
    spec = TableSpec("layer", "numbered", {"id": "bigint", "day": "date"}, "day")
    table = lake.ensure(spec).append(
        create_df(spark, spec.schema, [(1, FIRST), (2, FIRST), (3, SECOND)])
    )
    table.amend(
        table.read().filter("id > 1"), create_df(spark, spec.schema, [(4, FIRST)])
    )
    assert_same_rows(lake.ensure(spec).read(), [(1, FIRST), (4, FIRST)])
    assert table.unused_folders() == []
    table.replace_partitions(days(FIRST, FIRST), table.read(days(FIRST, FIRST)))
    assert_same_rows(table.read(), [(1, FIRST), (4, FIRST)])
    assert list(table.version.withdrawn) == [SECOND.isoformat()]


def test_tombstones_store_only_ids_and_are_joined_after_filtering(spark, lake, capsys):
    spec = TableSpec(
        "layer", "numbered", {"id": "bigint", "day": "date", "city": "string"}, "day"
    )
    table = lake.ensure(spec).append(
        create_df(
            spark, spec.schema, [(1, FIRST, "a"), (2, FIRST, "a"), (3, FIRST, "b")]
        )
    )
    table.amend(table.read().filter("id = 1"), create_df(spark, spec.schema, []))
    (tombstone_folder,) = table.version.withdrawn[FIRST.isoformat()]
    assert_same_rows(spark.read.parquet(f"{table.path}/{tombstone_folder}"), [(1,)])
    cities_df = F.broadcast(create_df(spark, {"city": "string"}, [("a",)]))
    filtered_df = table.read(choose=lambda df: df.join(cities_df, "city", "left_semi"))
    filtered_df.explain()
    plan = capsys.readouterr().out
    assert (
        plan.index("SortMergeJoin")
        < plan.index("Exchange hashpartitioning")
        < plan.index("LeftSemi")
    )
    assert_same_rows(filtered_df.select("id"), [(2,)])


def test_summary_table_compacts_small_segments_and_skips_large_segment(spark, lake):
    spec = TableSpec("layer", "totals", {"key": "bigint", "total": "bigint"})
    summary_table = SummaryTable(
        spec, lambda df: df.groupBy("key").agg(F.sum("total").alias("total"))
    )
    summary_table.add(lake, spark.range(100).selectExpr("id AS key", "1L AS total"))
    large_segment_folders = summary_table.table(lake).data_folders()
    for _ in range(8):
        summary_table.add(lake, create_df(spark, spec.schema, [(0, 1), (1, 2)]))
    folders = summary_table.table(lake).data_folders()
    assert len(folders) <= 4 and set(large_segment_folders) <= set(folders)
    assert_same_rows(
        summary_table.read(lake),
        [(0, 9), (1, 17), *((key, 1) for key in range(2, 100))],
    )
