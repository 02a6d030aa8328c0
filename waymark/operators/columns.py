"""Operators that select, cast, rename and add DataFrame columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.functions.times import from_epoch_nanos, parse_time_text
from waymark.schemas import Schema


def _cast_column(column: Column, source_type: str, target_type: str) -> Column:
    if target_type == "timestamp_ntz" and source_type == "bigint":
        return from_epoch_nanos(column)
    if target_type == "timestamp_ntz" and source_type == "string":
        return parse_time_text(column)
    return column.cast(target_type)


def conform_to_schema(rows: DataFrame, schema: Schema) -> DataFrame:
    """Select and cast exactly the columns of `schema`, matching names case-insensitively.

    Missing columns are filled with null. Non-zero numbers cast to true, fractional values are truncated when cast
    to integers, and epoch nanoseconds and time strings are converted to timestamps.
    """
    if rows.dtypes == list(schema.items()):
        return rows
    source_columns = {name.lower(): (f"`{name}`", dtype) for name, dtype in rows.dtypes}
    select_exprs, casts = [], {}
    for name, target_type in schema.items():
        source_expr, source_type = source_columns.get(
            name.lower(), (f"CAST(NULL AS {target_type})", target_type)
        )
        select_exprs.append(f"{source_expr} AS `{name}`")
        if source_type != target_type:
            casts[name] = _cast_column(F.col(name), source_type, target_type)
    rows = rows.selectExpr(*select_exprs)
    return rows.withColumns(casts) if casts else rows


def upper_case_columns(rows: DataFrame) -> DataFrame:
    """Convert all column names to upper case."""
    return rows.toDF(*[name.upper() for name in rows.columns])


def lower_case_columns(rows: DataFrame) -> DataFrame:
    """Convert all column names to lower case."""
    return rows.toDF(*[name.lower() for name in rows.columns])


def with_columns_no_pushdown(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like `withColumns`, but evaluate each once per row however many downstream filters use it.

    Catalyst inlines a projected expression into every filter it pushes down, which would re-parse the same string
    for each predicate. Passing the values through a single-row generator blocks that predicate pushdown.
    """
    projected = rows.withColumns(columns)
    passthrough_cols = [
        f"`{name}`" for name in projected.columns if name not in columns
    ]
    return projected.selectExpr(
        *passthrough_cols, f"inline(array(struct({', '.join(columns)})))"
    )
