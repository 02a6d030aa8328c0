"""Readers for an input folder, which has a `<name>.parquet` file or directory per table in `schemas.INPUTS`."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from waymark.schemas import INPUTS, to_ddl

DEFAULT_RUN_TIME = datetime(2026, 4, 22, 6, 0)
"""Default run time for jobs on an input folder. Jobs never read the system clock, so reruns are deterministic."""


def input_path(folder: str, name: str) -> str:
    """Return the path of table `name` in an input folder."""
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read input table `name` with its declared schema."""
    return spark.read.schema(to_ddl(INPUTS[name])).parquet(input_path(folder, name))


def stream_input(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read input table `name` as a stream of existing and newly arriving files."""
    reader = spark.readStream.schema(to_ddl(INPUTS[name]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # File streams require a directory or a glob. Wrapping the name in a brace glob also matches single-file tables.
    return reader.parquet(input_path(folder, f"{{{name}}}"))
