"""Strict-mode runs, where a data quality violation fails the task and leaves its target table unchanged."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from waymark.operators.checks import BadData
from waymark.plans import layers, layout, quality, silver, snapshots, staging
from waymark.plans.quarantine import payload_quarantine_table
from waymark.runtime import ConcurrentStepsError, create_report_df, run_concurrently
from waymark.sources import listings
from waymark.sources.inputs import DEFAULT_RUN_TIME, read_input
from waymark.sources.tables import Lake

OUTCOMES_SCHEMA = {
    "task": "string",
    "attempt": "int",
    "offenders": "bigint",
    "failed": "boolean",
    "rows_after": "bigint",
}


def extract_bad_data_errors(error: Exception) -> list[BadData]:
    """Return the `BadData` errors that caused `error`, or an empty list if any cause is of another type."""
    causes = (
        list(error.errors.values())
        if isinstance(error, ConcurrentStepsError)
        else [error]
    )
    return causes if all(isinstance(cause, BadData) for cause in causes) else []


@dataclass(frozen=True)
class StrictTask:
    """A strict-mode task with its `attempts` and an optional `target` table, given as (layer, name)."""

    name: str
    target: tuple[str, str] | None
    attempts: tuple[Callable[[], object], ...]

    def outcomes(self, lake: Lake) -> list[dict]:
        """Run every attempt in order, recording its outcome and the target table's row count afterwards."""
        results = []
        for attempt_number, attempt in enumerate(self.attempts, start=1):
            causes = []
            try:
                attempt()
            except (BadData, ConcurrentStepsError) as error:
                if not (causes := extract_bad_data_errors(error)):
                    raise
            table = self.target and lake.table(*self.target)
            rows_after = table.read().count() if table and table.exists else None
            violation_count = sum(cause.offenders for cause in causes)
            results.append(
                dict(
                    zip(
                        OUTCOMES_SCHEMA,
                        (
                            self.name,
                            attempt_number,
                            violation_count,
                            bool(causes),
                            rows_after,
                        ),
                    )
                )
            )
        return results


def _make_load_task(
    lake: Lake, export: listings.ExportSpec, files_df: DataFrame, run_time: datetime
) -> StrictTask:
    spec = layout.SNAPSHOT_TABLES[export.feed]
    load = partial(
        snapshots.reload_snapshot, lake, export, files_df, run_time, strict=True
    )
    return StrictTask(f"load_{export.feed}_csv", (spec.layer, spec.name), (load,))


def _make_refresh_task(
    lake: Lake, table: silver.SilverTable, run_time: datetime
) -> StrictTask:
    refresh = partial(silver.refresh_tables, lake, [table], run_time, strict=True)

    def refresh_without_quarantined() -> None:
        refresh(
            skip=payload_quarantine_table(lake, table.block)
            .read()
            .selectExpr("payload_id AS id")
        )

    return StrictTask(
        f"refresh_{table.spec.name}",
        (table.spec.layer, table.spec.name),
        (refresh, refresh_without_quarantined),
    )


def _make_model_task(
    lake: Lake, model: staging.StagingModel, source: DataFrame
) -> StrictTask:
    build = partial(layers.store_model, lake, model, strict=True)
    attempts = partial(build, source), partial(build, source.filter(~model.offends()))
    return StrictTask(
        model.name, (layers.DEFAULT_LAYERS.of(model.name), model.name), attempts
    )


def strict_run(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Run the loads, refreshes, hotel model and quality checks in strict mode, and report each outcome.

    The refreshes and the hotel model are then rerun, still in strict mode, with the invalid input rows excluded.
    The tasks are independent, so one failure does not stop the others.
    """
    lake = layout.open_lake(
        spark, folder, output, [*layout.BRONZE_TABLES, *layout.SILVER_TABLES]
    )
    files_df = read_input(spark, folder, "listing_files")
    tasks = [
        *(
            _make_load_task(lake, export, files_df, run_time)
            for export in (listings.RESTAURANTS, listings.HOTELS)
        ),
        *(_make_refresh_task(lake, table, run_time) for table in silver.TABLES),
        _make_model_task(lake, staging.HOTELS, staging.HOTELS.read(spark, folder)),
        StrictTask(
            "quality_report",
            None,
            (partial(quality.quality_report, spark, folder, lake.root, strict=True),),
        ),
    ]
    outcomes = run_concurrently(
        spark, {task.name: partial(task.outcomes, lake) for task in tasks}
    )
    return create_report_df(
        spark,
        [result for results in outcomes.values() for result in results],
        OUTCOMES_SCHEMA,
    )
