"""Parquet tables with atomic commits.

Spark's overwrite modes delete old files before the new ones are in place, so a failure in between loses rows. Here
Spark writes every change to a new folder, and a small numbered JSON manifest then lists the folders that make up
the table. Until that manifest exists, readers see the previous version and no uncommitted data. Files are never
deleted. A table supports one writer at a time; a concurrent writer fails on commit.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.operators.columns import conform_to_schema, with_columns_no_pushdown
from waymark.operators.joins import skew_join, union_all
from waymark.runtime import new_scratch_path
from waymark.schemas import Schema, to_ddl
from waymark.sources.files import HadoopFolder

DEFAULT_PARTITION = "none"
_PARTITION_COLUMN = "part"

PartitionRanges = Sequence[Sequence[str]]
"""A selection of partitions, as inclusive ranges of partition values."""


def days(start: date, end: date = date.max) -> PartitionRanges:
    """Return the partition range from `start` to `end`, inclusive, for a table partitioned by day."""
    return [(start.isoformat(), end.isoformat())]


@dataclass(frozen=True)
class TableSpec:
    """A table's location in a lake, its schema, and its SQL partition expression."""

    layer: str
    name: str
    schema: Schema
    partition_by: str | None = None


@dataclass(frozen=True)
class TableVersion:
    """A snapshot of a table after one commit.

    It consists of each partition's data `folders` and the rows at `base_path` outside `base_replaced`, excluding
    deleted rows, whose ids are stored as tombstones in the partition's `withdrawn` folders.
    """

    number: int
    schema: Schema
    partition_by: str | None = None
    folders: Mapping[str, list[str]] = field(default_factory=dict)
    properties: Mapping[str, Any] = field(default_factory=dict)
    base_path: str | None = None
    base_schema: Schema | None = None
    base_replaced: PartitionRanges = ()
    withdrawn: Mapping[str, list[str]] = field(default_factory=dict)


class Table:
    """Reads the latest version of the table at `path` and commits new versions."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._folder = HadoopFolder(spark, path)
        latest = self._folder.last_name("versions/*.json")
        self.version = (
            TableVersion(**json.loads(self._folder.read_text(f"versions/{latest}")))
            if latest
            else TableVersion(0, {})
        )

    @property
    def exists(self) -> bool:
        """Whether anything has been committed."""
        return self.version.number > 0

    @property
    def properties(self) -> Mapping[str, Any]:
        """Metadata that writers committed atomically with their rows."""
        return self.version.properties

    @property
    def is_new(self) -> bool:
        """Whether the table has neither written rows nor a base dataset."""
        return not (self.version.folders or self.version.base_path)

    def written_partitions(self) -> PartitionRanges:
        """Return the partitions that contain rows written to this table."""
        return [(partition, partition) for partition in self.version.folders]

    def partitions_of(self, rows: DataFrame) -> PartitionRanges:
        """Return the partitions that `rows` belong to."""
        values = (
            rows.selectExpr(self._label).distinct().collect()
            if self.version.partition_by
            else [[DEFAULT_PARTITION]]
        )
        return sorted((partition, partition) for (partition,) in values)

    def create(
        self,
        spec: TableSpec,
        base_path: str | None = None,
        base_schema: Schema | None = None,
    ) -> Table:
        """Create the table if it does not exist, either empty or as a clone of the Parquet data at `base_path`.

        The clone is copy-on-write. A partition is read from `base_path` until it is first replaced, so starting
        from a long history moves no data. Only data that needs schema conversion is copied in full, on the first
        write, since filters cannot be pushed down to its scan. The source data is never modified and must not change.
        """
        if not self.exists:
            base_path = base_path and HadoopFolder(self.spark, base_path).full_path()
            self.commit(
                TableVersion(
                    0,
                    spec.schema,
                    spec.partition_by,
                    base_path=base_path,
                    base_schema=base_schema,
                )
            )
        return self

    def data_folders(self, partitions: PartitionRanges | None = None) -> list[str]:
        """Return the data folders written for the given partitions (all by default)."""
        return self._paths(self.version.folders, partitions)

    def unused_folders(self) -> list[str]:
        """Return folders orphaned by old versions and aborted writes. They can be deleted while no job uses the table."""
        folder_lists = [
            *self.version.folders.values(),
            *self.version.withdrawn.values(),
        ]
        in_use = {
            folder.split("/")[1] for folders in folder_lists for folder in folders
        }
        return [
            f"{self.path}/data/{name}"
            for name in self._folder.names("data/*")
            if name not in in_use
        ]

    def unused_versions(self) -> list[str]:
        """Return the manifests of old versions. Opening a table lists them, so deleting them keeps it fast."""
        return [
            f"{self.path}/versions/{name}"
            for name in sorted(self._folder.names("versions/*.json"))[:-1]
        ]

    def read(
        self,
        partitions: PartitionRanges | None = None,
        choose: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Read a snapshot of the given partitions (all by default). Later commits do not affect the result.

        `choose` filters the rows before the anti-join that removes deleted ids, so only matching rows are shuffled.
        """
        if not self.exists:
            raise FileNotFoundError(f"No table at {self.path}")
        version, dfs = self.version, []
        if folders := self.data_folders(partitions):
            dfs.append(self.spark.read.schema(to_ddl(version.schema)).parquet(*folders))
        if version.base_path:
            dfs.append(self._read_base(version, partitions))
        rows = choose(
            union_all(dfs)
            if dfs
            else conform_to_schema(self.spark.range(1).limit(0), version.schema)
        )
        if tombstone_paths := self._paths(version.withdrawn, partitions):
            # Force a sort-merge join: ids compress so well that Spark would otherwise broadcast millions of them.
            deleted_ids_df = (
                self.spark.read.schema("id bigint")
                .parquet(*tombstone_paths)
                .hint("merge")
            )
            return skew_join(rows, deleted_ids_df, ["id"], "left_anti")
        return rows

    def append(self, rows: DataFrame, **properties: Any) -> Table:
        """Append rows, matching them to the table's columns by name."""
        return self.replace_partitions([], rows, **properties)

    def overwrite(self, rows: DataFrame, **properties: Any) -> Table:
        """Create or replace the whole table with `rows` and their schema."""
        empty_version = TableVersion(
            self.version.number, dict(rows.dtypes), self.version.partition_by
        )
        return self._write(empty_version, rows, properties)

    def replace_partitions(
        self, partitions: PartitionRanges, rows: DataFrame, **properties: Any
    ) -> Table:
        """Drop the given partitions and append `rows` in a single commit."""
        return self._write(
            _drop_partitions(self.version, partitions),
            conform_to_schema(rows, self.version.schema),
            properties,
        )

    def amend(
        self, outdated_df: DataFrame, rows: DataFrame, **properties: Any
    ) -> Table:
        """Tombstone the stored rows in `outdated_df` by unique `id` and append `rows`, without rewriting partitions."""
        version = replace(
            self.version,
            withdrawn=self._add_folders(self.version.withdrawn, outdated_df, "id"),
        )
        return self._write(version, conform_to_schema(rows, version.schema), properties)

    def commit(self, version: TableVersion) -> None:
        """Commit `version` as the table's next version."""
        version = replace(version, number=self.version.number + 1)
        self._folder.publish_text(
            f"versions/{version.number:012d}.json", json.dumps(asdict(version))
        )
        self.version = version

    def _write(
        self, version: TableVersion, rows: DataFrame, properties: Mapping[str, Any]
    ) -> Table:
        if version.base_path and version.base_schema not in (None, version.schema):
            rows = union_all([rows, self._read_base(version, None)])
            version = replace(
                version, base_path=None, base_schema=None, base_replaced=()
            )
        folders = self._add_folders(version.folders, rows)
        self.commit(
            replace(
                version,
                folders=folders,
                properties={**version.properties, **properties},
            )
        )
        return self

    def _add_folders(
        self, folders: Mapping[str, list[str]], rows: DataFrame, column: str = "*"
    ) -> dict[str, list[str]]:
        """Write `rows`, or a single `column`, and return `folders` plus the new folder of each partition written."""
        folder = f"data/{uuid.uuid4().hex}"
        if self.version.partition_by:
            df = self._deal_into_files(
                rows.selectExpr(column, f"{self._label} AS {_PARTITION_COLUMN}"),
                _PARTITION_COLUMN,
            )
            df.write.partitionBy(_PARTITION_COLUMN).parquet(f"{self.path}/{folder}")
            names = self._folder.names(f"{folder}/{_PARTITION_COLUMN}=*")
            written = {
                unquote(name.partition("=")[2]): f"{folder}/{name}" for name in names
            }
        else:
            rows.select(column).write.parquet(f"{self.path}/{folder}")
            written = {DEFAULT_PARTITION: folder}
        return {
            **folders,
            **{
                partition: [*folders.get(partition, []), path]
                for partition, path in written.items()
            },
        }

    def _deal_into_files(self, rows: DataFrame, partition_column: str) -> DataFrame:
        """Rebalance for evenly sized files, splitting large partitions across tasks and coalescing small ones."""
        return rows.hint("rebalance", partition_column)

    def _paths(
        self, folders: Mapping[str, list[str]], partitions: PartitionRanges | None
    ) -> list[str]:
        selected = [
            partition
            for partition in folders
            if partitions is None or _contains_partition(partitions, partition)
        ]
        return [
            f"{self.path}/{folder}"
            for partition in selected
            for folder in folders[partition]
        ]

    @property
    def _label(self) -> str:
        return f"coalesce(CAST({self.version.partition_by or 'NULL'} AS string), '{DEFAULT_PARTITION}')"

    def _read_base(
        self, version: TableVersion, partitions: PartitionRanges | None
    ) -> DataFrame:
        base_df = self.spark.read.schema(
            to_ddl(version.base_schema or version.schema)
        ).parquet(version.base_path)
        rows = conform_to_schema(base_df, version.schema)
        if partitions is None and not version.base_replaced:
            return rows
        partition_exprs = {_PARTITION_COLUMN: F.expr(version.partition_by or "NULL")}
        # Filters on stored columns push down to the scan; pushing down on converted columns would repeat the conversion.
        df = (
            rows.withColumns(partition_exprs)
            if rows is base_df
            else with_columns_no_pushdown(rows, **partition_exprs)
        )
        predicate = "true" if partitions is None else _partition_filter_sql(partitions)
        return df.filter(
            f"{predicate} AND {_partition_filter_sql(version.base_replaced)} IS NOT TRUE"
        ).drop(_PARTITION_COLUMN)


def _drop_partitions(
    version: TableVersion, partitions: PartitionRanges
) -> TableVersion:
    def exclude_dropped(folders: Mapping[str, list[str]]) -> dict[str, list[str]]:
        return {
            partition: paths
            for partition, paths in folders.items()
            if not _contains_partition(partitions, partition)
        }

    dropped = (
        _merge_partition_ranges([*version.base_replaced, *partitions])
        if version.base_path
        else []
    )
    return replace(
        version,
        folders=exclude_dropped(version.folders),
        withdrawn=exclude_dropped(version.withdrawn),
        base_replaced=dropped,
    )


def _partition_filter_sql(partitions: PartitionRanges) -> str:
    conditions = [
        "IS NULL" if start == DEFAULT_PARTITION else f"BETWEEN '{start}' AND '{end}'"
        for start, end in partitions
    ]
    return f"({' OR '.join(f'{_PARTITION_COLUMN} {condition}' for condition in conditions) or 'false'})"


def _merge_partition_ranges(partitions: PartitionRanges) -> PartitionRanges:
    ranges: list[list[str]] = []
    for start, end in sorted(map(tuple, partitions)):
        if ranges and start <= ranges[-1][1]:
            ranges[-1][1] = max(ranges[-1][1], end)
        else:
            ranges.append([start, end])
    return ranges


def _contains_partition(partitions: PartitionRanges, partition: str) -> bool:
    return any(start <= partition <= end for start, end in partitions)


class Lake:
    """The tables under one root folder, identified by layer and table name."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        """If `root` is omitted, use a new scratch path in the session's shared folder."""
        self.spark = spark
        self.root = str(root or new_scratch_path(spark)).rstrip("/")

    def table(self, layer: str, name: str) -> Table:
        """Return the table with the given layer and name, which may not exist yet."""
        return Table(self.spark, f"{self.root}/{layer}/{name}")

    def tables(self) -> list[Table]:
        """List all tables in the lake."""
        root = HadoopFolder(self.spark, self.root)
        candidates = [
            self.table(layer, name)
            for layer in root.names("*")
            for name in root.names(f"{layer}/*")
        ]
        return [table for table in candidates if table.exists]

    def ensure(self, spec: TableSpec) -> Table:
        """Return the table for `spec`, creating an empty one if needed. An existing table is never altered."""
        return self.table(spec.layer, spec.name).create(spec)
