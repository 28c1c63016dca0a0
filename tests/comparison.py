"""Helpers for comparing Spark results with DuckDB queries over the same Parquet files."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tillbook.sql_definitions import with_layer_ctes

_SPARK_TYPE = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet file in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def _sort_key(row: tuple) -> list:
    exact = [
        (value is not None, value)
        for value in row
        if not isinstance(value, float | None)
    ]
    null_mask = [value is None for value in row]
    return [null_mask, exact, [value for value in row if isinstance(value, float)]]


def _values_match(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-11)
    return ours == theirs


def assert_same_rows(actual: DataFrame | list, expected: DataFrame | list) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        matches = len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        )
        assert matches, f"got {row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the result of a DuckDB query."""
    expected = connect_duckdb(data_dir).sql(sql)
    types = [
        _SPARK_TYPE.get(name, name) for name in (str(t).lower() for t in expected.types)
    ]
    assert actual.dtypes == list(
        zip(expected.columns, types)
    ), f"{actual.dtypes} is not {types}"
    assert_same_rows(actual, expected.fetchall())


def fetch_sql_rows(query: str, data_dir: str) -> list[tuple]:
    """Return the rows of a DuckDB query, which may reference the silver and gold tables."""
    return connect_duckdb(data_dir).sql(with_layer_ctes(query)).fetchall()
