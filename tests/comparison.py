"""Helpers for comparing Spark results with expected rows and reference SQL queries."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from matchlytics.schemas import TABLES

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLES:
        location = Path(data_dir, f"{name}.parquet")
        if location.exists():
            pattern = location / "**" / "*.parquet" if location.is_dir() else location
            connection.read_parquet(str(pattern)).create_view(name)
    return connection


def assert_matches_sql(actual_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the result of ``query`` on ``data_dir``."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(query)
        assert actual_df.dtypes == list(
            zip(expected.columns, map(_to_spark_type, expected.types))
        )
        assert_same_rows(actual_df, expected.fetchall())


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows are equal as multisets, within a floating-point tolerance."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def get_executed_plan(df: DataFrame) -> str:
    """Return the physical plan as a string. After ``df`` is collected, this is the final plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def _to_spark_type(duckdb_type: object) -> str:
    type_name = str(duckdb_type)
    if type_name.endswith("[]"):
        return f"array<{_to_spark_type(type_name[:-2])}>"
    return _SPARK_TYPES.get(type_name, type_name.lower())


def _sorted_rows(rows: DataFrame | Iterable) -> list[tuple]:
    def sort_key(row: tuple) -> list[tuple]:
        return [
            (v is not None, round(v, 6) if isinstance(v, float) else v) for v in row
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
