"""Helpers for comparing Spark results with DuckDB results or explicit expected rows."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tests.tables import SOURCE_TABLES

_SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int"}


def connect_duckdb(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each source table in ``source_dir``."""
    connection = duckdb.connect()
    for table in SOURCE_TABLES:
        path = Path(source_dir, f"{table.name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table.name)
    return connection


def fetch_sql_rows(sql: str, source_dir: str) -> list[tuple]:
    """Run ``sql`` in DuckDB and return all rows."""
    with connect_duckdb(source_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_matches_sql(actual_df: DataFrame, sql: str, source_dir: str) -> None:
    """Assert that column names, types and rows match the DuckDB result, ignoring row order."""
    with connect_duckdb(source_dir) as connection:
        expected = connection.sql(sql)
        types = [str(column_type).lower() for column_type in expected.types]
        types = [_SPARK_TYPE_NAMES.get(name, name) for name in types]
        assert actual_df.dtypes == list(zip(expected.columns, types, strict=True))
        assert_rows_equal(actual_df, expected.fetchall())


def assert_rows_equal(actual_df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, tolerating floating-point error from summation order."""
    actual_rows = sorted(
        (tuple(row) for row in actual_df.collect()), key=_nulls_first_sort_key
    )
    expected_rows = sorted((tuple(row) for row in expected), key=_nulls_first_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert actual_row == expected_row or _rows_approx_equal(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def _nulls_first_sort_key(row: tuple) -> list[tuple]:
    return [(value is not None, value) for value in row]


def _rows_approx_equal(actual_row: tuple, expected_row: tuple) -> bool:
    return all(
        (
            math.isclose(a, b, rel_tol=1e-13)
            if isinstance(a, float) and b is not None
            else a == b
        )
        for a, b in zip(actual_row, expected_row, strict=True)
    )
