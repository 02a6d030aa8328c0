"""Spark session setup and shared job utilities: scratch storage, checkpointing and concurrent execution."""

from __future__ import annotations

import json
import math
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.schemas import Schema, to_ddl
from waymark.sources.files import HadoopFolder

T = TypeVar("T")

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# These settings only affect performance and cleanup. Every job returns the same rows without them.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_checkpoint_dir_lock = threading.Lock()
_workspace: ContextVar[str | None] = ContextVar("workspace", default=None)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Omit `master` when using spark-submit."""
    builder = SparkSession.builder.appName("waymark").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="waymark-")
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path under the active workspace, or else under the checkpoint directory."""
    return f"{_workspace.get() or get_checkpoint_dir(spark)}/waymark-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage, so the data survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize `rows` as Parquet in a new directory (a scratch path by default) and read them back.

    Unlike a checkpoint, the result is compressed, supports column pruning, and gives the optimizer accurate sizes.
    """
    path = path or new_scratch_path(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stores_only_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame operator to materialize its result and delete its intermediate tables.

    No step reuses another's shuffle output, so shuffle file cleanup is also enabled while the operator runs.
    """

    @wraps(operator)
    def wrapper(*args: Any, **kwargs: Any) -> DataFrame:
        spark = next(
            arg for arg in (*args, *kwargs.values()) if isinstance(arg, DataFrame)
        ).sparkSession
        result_path = new_scratch_path(spark)
        with HadoopFolder(
            spark, get_checkpoint_dir(spark)
        ).temporary_child() as workspace:
            token = _workspace.set(workspace)
            previous_cleanup = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
            try:
                return stored(operator(*args, **kwargs), result_path)
            finally:
                spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_cleanup)
                _workspace.reset(token)

    return wrapper


@contextmanager
def cached(rows: DataFrame, eager: bool = False) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of a `with` block and unpersist them on exit.

    Use `eager` for concurrent actions, which could otherwise compute the same partition on different executors.
    """
    rows.persist()
    try:
        if eager:
            rows.select().write.format("noop").mode("append").save()
        yield rows
    finally:
        rows.unpersist()


def ensure_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan by `key` across all cores if it has too few input splits to use them.

    Text compresses so well that a single-split file can take minutes to decode. Large scans are not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, key)
        if 2 * df.rdd.getNumPartitions() <= num_cores
        else df
    )


def repartition_by_weight(df: DataFrame, key: str, weight: Column) -> DataFrame:
    """Repartition a scan so that the total row `weight` of each partition does not greatly exceed 1.

    Spark splits files by compressed size, which is a poor estimate of how much their rows expand. If no split is
    overweight, this falls back to `ensure_parallelism`. `key` must uniquely identify the rows.
    """
    partition_weights_df = df.groupBy(F.spark_partition_id()).agg(
        F.sum(weight).alias("portions")
    )
    max_weight, total_weight = partition_weights_df.agg(
        F.max("portions"), F.sum("portions")
    ).first()
    if not total_weight or max_weight <= 1:
        return ensure_parallelism(df, key)
    return df.repartition(
        max(math.ceil(total_weight), df.sparkSession.sparkContext.defaultParallelism),
        key,
    )


def create_report_df(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: Schema
) -> DataFrame:
    """Create a small report DataFrame from `records` without starting a Python worker."""
    parsed = F.from_json(
        F.lit(json.dumps(list(records))), f"array<struct<{to_ddl(schema)}>>"
    )
    return spark.range(0, 1, 1, 1).select(F.inline(parsed))


class ConcurrentStepsError(RuntimeError):
    """Raised when one or more concurrent steps fail. The remaining steps have run to completion.

    `errors` maps step names to the original exceptions; errors from nested steps are keyed as 'outer/inner'.
    """

    def __init__(self, errors: Mapping[str, BaseException], finished: Sequence[str]):
        self.finished = list(finished)
        self.errors: dict[str, BaseException] = {}
        for name, error in errors.items():
            if isinstance(error, ConcurrentStepsError):
                self.errors.update(
                    {
                        f"{name}/{inner_name}": cause
                        for inner_name, cause in error.errors.items()
                    }
                )
            else:
                self.errors[name] = error
        details = "".join(
            f"\n{name}: {type(error).__name__}: {error}"
            for name, error in self.errors.items()
        )
        super().__init__(
            f"failed: {', '.join(errors)}; finished: {', '.join(finished) or 'none'}{details}"
        )


def run_concurrently(
    spark: SparkSession,
    steps: Mapping[str, Callable[[], T]],
    max_workers: int | None = None,
) -> dict[str, T]:
    """Run independent Spark jobs concurrently, up to `max_workers` if set, and wait for all even if one fails."""
    with ThreadPoolExecutor(max_workers=max_workers or max(len(steps), 1)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(step))
            for name, step in steps.items()
        }
    errors = {
        name: error
        for name, future in futures.items()
        if (error := future.exception()) is not None
    }
    if errors:
        combined_error = ConcurrentStepsError(
            errors, [name for name in steps if name not in errors]
        )
        raise combined_error from next(iter(combined_error.errors.values()))
    return {name: future.result() for name, future in futures.items()}
