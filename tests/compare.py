"""Helpers for comparing DataFrames against expected rows and DuckDB query results."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from wardflow.schemas import INPUT_SCHEMAS

SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
}


def run_sql(data_dir: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run ``sql`` in DuckDB on the tables in ``data_dir`` and return the schema (with Spark type names) and rows."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        result = connection.execute(sql)
        columns = [
            (name, SPARK_TYPES.get(str(dtype), str(dtype)))
            for name, dtype, *_ in result.description
        ]
        return columns, result.fetchall()


def _sort_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    normalized_rows = [
        tuple(
            value.timestamp() if isinstance(value, datetime) else value for value in row
        )
        for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    ]
    return sorted(
        normalized_rows,
        key=lambda row: [
            (v is None, round(v, 6) if isinstance(v, float) else v) for v in row
        ],
    )


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-8)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, ignoring order."""
    actual_rows = _sort_rows(actual)
    expected_rows = _sort_rows(expected)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"got {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    columns, rows = run_sql(data_dir, sql)
    assert actual.dtypes == columns
    assert_same_rows(actual, rows)
