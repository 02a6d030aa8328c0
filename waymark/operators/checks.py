"""Data quality checks. Each check returns its violations, so an empty result means it passed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class BadData(ValueError):
    """Raised when a strict task's input fails validation. The task's table is left unchanged."""

    def __init__(self, task: str, offenders: int, reason: str):
        super().__init__(f"{task}: {offenders} {reason}")
        self.offenders = offenders


def require_no_violations(task: str, offenders: int, reason: str) -> None:
    """Raise `BadData` if a strict task's violation count, `offenders`, is non-zero."""
    if offenders:
        raise BadData(task, offenders, reason)


def find_null_values(df: DataFrame, columns: Sequence[str], row_id: str) -> DataFrame:
    """Return one (`column_name`, `row_id`) row for every null in the given columns."""
    null_columns = ", ".join(
        f"IF(`{name}` IS NULL, '{name}', NULL)" for name in columns
    )
    return df.selectExpr(
        f"explode(array_compact(array({null_columns}))) AS column_name",
        f"{row_id} AS row_id",
    )


def _key_columns(key_exprs: Mapping[str, str]) -> list[Column]:
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in key_exprs.items()
    ]


def _duplicate_key_condition(key_exprs: Mapping[str, str]) -> str:
    return (
        "row_count > 1"
        if len(key_exprs) > 1
        else f"row_count > 1 AND `{next(iter(key_exprs))}` IS NOT NULL"
    )


def find_duplicate_keys(df: DataFrame, key_exprs: Mapping[str, str]) -> DataFrame:
    """Return each duplicated key with its `row_count`. `key_exprs` maps key column names to SQL expressions.

    A single-column key ignores nulls, which the not-null check covers. In a composite key, nulls compare equal.
    """
    return (
        df.groupBy(*_key_columns(key_exprs))
        .agg(F.count("*").alias("row_count"))
        .filter(_duplicate_key_condition(key_exprs))
    )


def count_violations(
    df: DataFrame, required_cols: Sequence[str], key_exprs: Mapping[str, str]
) -> DataFrame:
    """Run a table's not-null and uniqueness checks in a single pass and return one result row per check."""
    null_counts = [
        F.expr(f"count_if(`{name}` IS NULL) AS `not_null_{name}`")
        for name in required_cols
    ]
    check_names = [f"not_null_{name}" for name in required_cols]
    totals = (
        df.groupBy(*_key_columns(key_exprs))
        .agg(F.count("*").alias("row_count"), *null_counts)
        .selectExpr(
            "coalesce(sum(row_count), 0) AS model_rows",
            f"count_if({_duplicate_key_condition(key_exprs)}) AS `unique`",
            *[f"coalesce(sum(`{check}`), 0) AS `{check}`" for check in check_names],
        )
    )
    return totals.unpivot(
        "model_rows", [*check_names, "unique"], "check_name", "violations"
    ).selectExpr("check_name", "violations", "model_rows", "violations = 0 AS passed")
