"""Key-based merges into lake tables. Each reads and writes only the partitions affected by the new rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.operators.columns import conform_to_schema
from waymark.operators.joins import skew_join, union_all
from waymark.runtime import cached
from waymark.sources.tables import Lake, PartitionRanges, Table, TableSpec


def insert_missing(
    table: Table, source_df: DataFrame, keys: Sequence[str]
) -> PartitionRanges:
    """Idempotently append the rows whose key is not yet in the table. Returns the source rows' partitions."""
    if table.is_new:
        return table.append(source_df).written_partitions()
    with cached(source_df):
        affected_partitions = table.partitions_of(source_df)
        if affected_partitions:
            table.append(
                skew_join(
                    source_df,
                    table.read(affected_partitions).select(*keys),
                    keys,
                    "left_anti",
                )
            )
    return affected_partitions


def upsert(table: Table, source_df: DataFrame, keys: Sequence[str]) -> PartitionRanges:
    """Replace existing rows that match on `keys` and insert the rest. Returns the source rows' partitions."""
    if table.is_new:
        return table.append(source_df).written_partitions()
    with cached(source_df):
        affected_partitions = table.partitions_of(source_df)
        if affected_partitions:
            unchanged_df = skew_join(
                table.read(affected_partitions),
                source_df.select(*keys),
                keys,
                "left_anti",
            )
            table.replace_partitions(
                affected_partitions, union_all([unchanged_df, source_df])
            )
    return affected_partitions


def merge_aggregates(
    table: Table,
    source_df: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
    **properties: Any,
) -> PartitionRanges:
    """Merge new rows into an aggregate table. Returns the source rows' partitions.

    `combine` must aggregate any mix of existing and new rows to one row per key.
    """
    if table.is_new:
        return table.append(combine(source_df), **properties).written_partitions()
    with cached(source_df):
        affected_partitions = table.partitions_of(source_df)
        if affected_partitions:
            table.replace_partitions(
                affected_partitions,
                combine(union_all([table.read(affected_partitions), source_df])),
                **properties,
            )
    return affected_partitions


@dataclass(frozen=True)
class SummaryTable:
    """A merge-on-read aggregate table for keys with no date component, where any batch would touch all partitions.

    Each batch is aggregated and appended as a new segment, and segments are merged on read. A segment is compacted
    with the newer ones once their total row count reaches its own, so the number of segments stays small and large
    ones are rarely rewritten. `combine` must aggregate any mix of existing and new rows to one row per key.
    """

    spec: TableSpec
    combine: Callable[[DataFrame], DataFrame]

    def table(self, lake: Lake) -> Table:
        """Return the underlying table, partitioned by segment."""
        return lake.ensure(
            replace(
                self.spec,
                schema={**self.spec.schema, "segment": "int"},
                partition_by="segment",
            )
        )

    def read(self, lake: Lake) -> DataFrame:
        """Merge all segments and return the current row for each key."""
        return conform_to_schema(
            self.combine(self.table(lake).read()), self.spec.schema
        )

    def add(self, lake: Lake, source_df: DataFrame, **properties: Any) -> None:
        """Merge new rows into the table in a single commit, compacting segments as needed."""
        table = self.table(lake)
        known_row_counts = table.properties.get("segment_rows", {})
        segment_ids = sorted(table.version.folders, key=int)
        row_counts = [
            known_row_counts.get(segment_id)
            or table.read([(segment_id, segment_id)]).count()
            for segment_id in segment_ids
        ]
        num_retained = next(
            (
                i
                for i, row_count in enumerate(row_counts)
                if row_count <= sum(row_counts[i + 1 :])
            ),
            len(row_counts),
        )
        ranges_to_compact = [
            (segment_id, segment_id) for segment_id in segment_ids[num_retained:]
        ]
        segment_df = self.combine(
            union_all([table.read(ranges_to_compact), source_df])
        ).withColumn("segment", F.lit(table.version.number))
        table.replace_partitions(
            ranges_to_compact,
            segment_df,
            segment_rows=dict(zip(segment_ids[:num_retained], row_counts)),
            **properties,
        )
