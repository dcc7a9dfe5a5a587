"""Assertion helpers for comparing Spark results with expected rows and DuckDB queries."""

import math
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.sources.tables import SCHEMAS


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return _sort_rows(zip(*[column.to_pylist() for column in table.columns]))


def assert_rows(
    result: DataFrame | pa.Table, expected: Iterable[tuple], tolerance: float = 1e-9
):
    """Assert that the rows match, ignoring order and comparing floats within `tolerance`."""
    actual = collect_sorted_rows(result)
    expected = _sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row), f"{row} != {expected_row}"
        assert all(
            _values_match(a, b, tolerance) for a, b in zip(row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str):
    """Assert that the result has the same column names, types and rows as the DuckDB query."""
    actual = result.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_rows(actual, collect_sorted_rows(expected))


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort by non-float values first so that floating-point error does not reorder rows."""

    def sort_key(row: tuple) -> tuple:
        exact_key = tuple(
            "" if isinstance(value, float) else repr(value) for value in row
        )
        floats = [value for value in row if isinstance(value, float)]
        return exact_key, [
            (1, 0.0) if math.isnan(value) else (0, value) for value in floats
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b
