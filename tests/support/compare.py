"""Helpers for running SQL in DuckDB and comparing results regardless of row order."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

Result = DataFrame | pa.Table | Iterable[tuple]


def run_sql(sql: str, data_dir: str | Path, **tables: pa.Table) -> pa.Table:
    """Run a SQL query against the Parquet tables in a directory and any additional named Arrow tables."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def _row_sort_key(row: tuple) -> tuple:
    """Return a sort key with non-float values first, so floating-point error cannot change which rows are paired."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [value for value in row if isinstance(value, float)]


def collect_sorted_rows(result: Result) -> list[tuple]:
    """Collect rows as tuples in a deterministic order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted(map(tuple, result), key=_row_sort_key)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual: Result, expected: Result) -> None:
    """Assert that rows match in any order, including duplicate counts.

    Column names and types are also compared if `expected` is a DataFrame or Arrow table.
    """
    if isinstance(expected, DataFrame):
        expected = expected.toArrow()
    if isinstance(expected, pa.Table):
        actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
        schemas = [
            [(field.name, field.type) for field in table.schema]
            for table in (actual, expected)
        ]
        assert (
            schemas[0] == schemas[1]
        ), f"got columns {schemas[0]}, expected {schemas[1]}"

    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"got {actual_row}, expected {expected_row} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"
