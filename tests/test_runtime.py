"""Tests for scratch storage and concurrent step execution."""

from types import SimpleNamespace

import pytest

from waymark.runtime import (
    SHUFFLE_CLEANUP_SETTING,
    ConcurrentStepsError,
    run_concurrently,
    new_scratch_path,
    get_checkpoint_dir,
    ensure_parallelism,
    stored,
    stores_only_result,
)
from waymark.sources.files import HadoopFolder


def make_fake_session(master, settings):
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=lambda folder: None,
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    session = make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert new_scratch_path(session).startswith("hdfs:///shared/waymark-")
    assert new_scratch_path(session) != new_scratch_path(session)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_fake_session(master, {}))


def test_operator_cleans_up_intermediate_data_on_success_and_failure(spark):
    @stores_only_result
    def divide_ids(df, *divisors):
        assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "true"
        quotients = stored(df.selectExpr(f"id DIV {divisors[0]} AS id"))
        return divide_ids(quotients, *divisors[1:]) if divisors[1:] else quotients

    input_df = stored(spark.range(60, 61))
    checkpoint_dir = HadoopFolder(spark, get_checkpoint_dir(spark))
    entries_before = set(checkpoint_dir.names("*"))
    result = divide_ids(input_df, 2, 3)
    with pytest.raises(IndexError):
        stores_only_result(lambda df: divide_ids(stored(df)))(df=input_df)
    assert len(set(checkpoint_dir.names("*")) - entries_before) == 1
    assert (input_df.first().id, result.first().id) == (60, 10)
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "false"


def test_failed_step_does_not_cancel_other_steps(spark):
    with pytest.raises(ConcurrentStepsError) as exc_info:
        run_concurrently(
            spark, {"broken": lambda: 1 / 0, "sound": spark.range(3).count}
        )
    assert exc_info.value.finished == ["sound"]
    assert isinstance(exc_info.value.errors["broken"], ZeroDivisionError)


def test_ensure_parallelism_skips_shuffle_with_enough_partitions(spark):
    df = spark.range(0, 100, 1, spark.sparkContext.defaultParallelism)
    assert ensure_parallelism(df, "id") is df
