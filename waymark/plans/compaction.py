"""Compact the small files that polling creates in the append-only payload logs."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.operators.joins import skew_join, union_all
from waymark.plans.layout import BY_INGEST_DAY, PAYLOAD_TABLES
from waymark.runtime import create_report_df, run_concurrently
from waymark.sources.files import HadoopFolder
from waymark.sources.tables import DEFAULT_PARTITION, Lake, Table, TableVersion

TARGET_FILE_BYTES = 128 * 2**20

_FILE_COUNTS_SCHEMA = {
    "feed": "string",
    "ingest_day": "date",
    "closed": "boolean",
    "files_before": "bigint",
    "files_after": "bigint",
}


def _content_checksum(df: DataFrame) -> tuple:
    """Compute an order-independent checksum. Null flags are hashed too, because `xxhash64` skips nulls."""
    hash_inputs = [
        column for name in df.columns for column in (F.col(name), F.isnull(name))
    ]
    return tuple(
        df.agg(
            F.count("*"), F.sum(F.xxhash64(*hash_inputs).cast("decimal(38, 0)"))
        ).first()
    )


class _PartitionCompactor(Table):
    """Rewrites daily partitions to their target file counts, and commits only if the data is unchanged."""

    def __init__(self, table: Table, target_file_counts: Mapping[str, int]):
        super().__init__(table.spark, table.path)
        self._files = target_file_counts
        self._days = [(day, day) for day in target_file_counts]
        self._rows = self.read(self._days)

    def run(self) -> None:
        self.replace_partitions(self._days, self._rows)

    def _deal_into_files(self, df: DataFrame, partition_col: str) -> DataFrame:
        day_index = F.array_position(F.lit(list(self._files)), F.col(partition_col)) - 1
        file_counts = list(self._files.values())
        file_index = F.lit([0, *accumulate(file_counts)])[day_index] + F.pmod(
            F.hash("id"), F.lit(file_counts)[day_index]
        )
        return df.repartitionById(sum(file_counts), file_index)

    def commit(self, version: TableVersion) -> None:
        staged_table = Table(self.spark, self.path)
        staged_table.version = version
        if _content_checksum(staged_table.read(self._days)) != _content_checksum(
            self._rows
        ):
            raise RuntimeError(
                f"The merged files of {self.path} differ from the originals, which stay in use"
            )
        compaction_markers = {
            f"merged {day}": version.folders[day] for day in self._files
        }
        super().commit(
            replace(version, properties={**version.properties, **compaction_markers})
        )


def file_sizes_by_partition(table: Table) -> dict[str, list[int]]:
    """Return the sizes in bytes of each partition's active data files."""
    root = HadoopFolder(table.spark, table.path)
    return {
        day: [size for folder in folders for size in root.sizes(f"{folder}/*.parquet")]
        for day, folders in table.version.folders.items()
    }


def compact_logs(
    lake: Lake, run_time: datetime, file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact the closed partitions of both logs into files of about `file_bytes`, and return their file counts.

    Partitions before the run date are closed, as is the default partition for payloads with a null timestamp.
    A partition is rewritten only if that reduces its file count, and is then skipped until it receives new files.
    The original files stay active until the compacted ones are verified. Open partitions are also reported.
    """

    def is_closed(day: str) -> bool:
        return day == DEFAULT_PARTITION or day < run_time.date().isoformat()

    def compact_feed(feed: str) -> list[dict]:
        table = lake.ensure(PAYLOAD_TABLES[feed])
        sizes_before = file_sizes_by_partition(table)
        target_file_counts = {
            day: math.ceil(sum(sizes) / file_bytes)
            for day, sizes in sizes_before.items()
            if is_closed(day)
        }
        to_compact = {
            day: num_files
            for day, num_files in target_file_counts.items()
            if num_files < len(sizes_before[day])
            and table.properties.get(f"merged {day}") != table.version.folders[day]
        }
        if to_compact:
            _PartitionCompactor(table, to_compact).run()
        sizes_after = file_sizes_by_partition(lake.ensure(PAYLOAD_TABLES[feed]))
        partition_dates = {
            day: None if day == DEFAULT_PARTITION else day for day in sizes_before
        }
        return [
            dict(
                zip(
                    _FILE_COUNTS_SCHEMA,
                    (
                        feed,
                        date,
                        is_closed(day),
                        len(sizes_before[day]),
                        len(sizes_after[day]),
                    ),
                )
            )
            for day, date in partition_dates.items()
        ]

    rows_by_feed = run_concurrently(
        lake.spark, {feed: partial(compact_feed, feed) for feed in PAYLOAD_TABLES}
    )
    return create_report_df(
        lake.spark,
        [row for rows in rows_by_feed.values() for row in rows],
        _FILE_COUNTS_SCHEMA,
    )


def build_compaction_report(lake: Lake, file_counts: DataFrame) -> DataFrame:
    """Join per-partition statistics of the payload logs with the file counts returned by `compact_logs`."""
    logs = union_all(
        lake.ensure(spec).read().withColumn("feed", F.lit(feed))
        for feed, spec in PAYLOAD_TABLES.items()
    )
    partition_stats = logs.groupBy(
        "feed", F.expr(f"{BY_INGEST_DAY} AS ingest_day")
    ).agg(
        F.expr("count(*) AS payloads"),
        F.expr("count(DISTINCT city) AS cities"),
        F.expr("min(id) AS first_id"),
        F.expr("max(id) AS last_id"),
        F.expr("coalesce(sum(octet_length(raw_data)), 0) AS raw_bytes"),
    )
    join_keys = ["feed", "ingest_day"]
    metric_cols = [name for name in partition_stats.columns if name not in join_keys]
    return skew_join(partition_stats, file_counts, join_keys).select(
        *join_keys, "closed", *metric_cols, "files_before", "files_after"
    )
