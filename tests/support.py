"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import json
import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from waymark import schemas
from waymark.definitions import definition
from waymark.sources import payloads

ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def april_datetime(day, hour=0, minute=0):
    return datetime(2026, 4, day, hour, minute)


def create_arrow_table(schema, rows):
    """Build an Arrow table from tuples in column order, or from dicts in which omitted columns are null."""
    records = [row if isinstance(row, dict) else dict(zip(schema, row)) for row in rows]
    return pa.Table.from_pylist(
        records, pa.schema({name: ARROW_TYPES[dtype] for name, dtype in schema.items()})
    )


def create_df(spark, schema, rows):
    return spark.createDataFrame(
        create_arrow_table(schema, rows), schemas.to_ddl(schema)
    )


def add_input_file(input_dir, table_name, rows):
    """Append a Parquet file to an input table."""
    table_dir = Path(input_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(schemas.INPUTS[table_name], rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def create_input_folder(tmp_path, **tables):
    """Create an input folder with the given rows per table, leaving all other input tables empty."""
    input_dir = tmp_path / "inputs"
    for table_name in schemas.INPUTS:
        add_input_file(input_dir, table_name, tables.get(table_name, []))
    return str(input_dir)


def read_sample_rows(input_dir, table_name):
    return pq.read_table(f"{input_dir}/{table_name}.parquet").to_pylist()


def connect_duckdb(input_dir):
    connection = duckdb.connect()
    for table_name in schemas.INPUTS:
        path = Path(input_dir) / f"{table_name}.parquet"
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def run_sql_definition(connection, name, select="*", where="true"):
    """Run a SQL definition in DuckDB and return the result as an Arrow table."""
    return connection.sql(
        f"SELECT {select} FROM ({definition(name)}) WHERE {where}"
    ).to_arrow_table()


def _sort_key(row):
    non_float_key = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    return (
        non_float_key,
        [float(f"{value:.7g}") for value in row if isinstance(value, float)],
        [v is None for v in row],
    )


def to_sorted_rows(result):
    """Convert a DataFrame, Arrow table or iterable of rows to a deterministically sorted list of tuples."""
    if hasattr(result, "toArrow"):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*[column.to_pylist() for column in result.columns])
    return sorted(map(tuple, result), key=_sort_key)


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual, expected):
    """Assert that rows match, ignoring order and floating-point rounding.

    If `expected` is an Arrow table, column names and types must also match.
    """
    if isinstance(expected, pa.Table):
        actual_schema = [(name, ARROW_TYPES[dtype]) for name, dtype in actual.dtypes]
        assert actual_schema == [
            (column.name, column.type) for column in expected.schema
        ], (actual_schema, expected.schema)
    actual, expected = to_sorted_rows(actual), to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def make_daily_block(max_temp_by_day, **overrides):
    """Build a valid daily block from a mapping of day in April to forecast maximum temperature."""
    block = {key: [1.0] * len(max_temp_by_day) for key in payloads.DAILY.measures}
    times = [f"2026-04-{day:02d}" for day in max_temp_by_day]
    return {
        **block,
        "time": times,
        "temperature_2m_max": list(max_temp_by_day.values()),
        **overrides,
    }


def make_hourly_block(times, **overrides):
    return {
        "time": times,
        **{key: [0.0] * len(times) for key in payloads.HOURLY.measures},
        **overrides,
    }


def make_current_block(**overrides):
    return {
        "time": "2026-04-22T05:00",
        **dict.fromkeys(payloads.CURRENT.measures, 0),
        **overrides,
    }


def place(name, **overrides):
    return {
        "poi": {"name": name},
        "address": {},
        "position": {"lat": 30.0, "lon": 31.0},
        **overrides,
    }


def make_payload_row(payload_id, city, ingested_at, **blocks):
    """Build a bronze row with the given blocks serialized as JSON in `raw_data`."""
    return {
        "id": payload_id,
        "city": city,
        "ingested_at": ingested_at,
        "raw_data": json.dumps(blocks),
    }
