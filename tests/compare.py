"""Helpers for comparing Spark results with DuckDB reference results and hand-computed rows."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tapemill import plain_sql


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the dataset's tables registered as views."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run the named ``plain_sql`` reference query in DuckDB and return its result."""
    with connect(data_dir) as connection:
        return connection.sql(plain_sql.statement(name)).to_arrow_table()


def to_sorted_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Return the rows in deterministic order, with instants as timezone-aware datetimes."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*[column.to_pylist() for column in result.columns])
    rows = [tuple(row) for row in result]
    return _sort_for_comparison(rows, rows)


def _sort_for_comparison(rows: list[tuple], sample_rows: list[tuple]) -> list[tuple]:
    """Sort rows by non-float columns, then by the float columns inferred from ``sample_rows``."""
    float_indices = {
        i
        for row in sample_rows
        for i, value in enumerate(row)
        if isinstance(value, float)
    }

    def sort_key(row: tuple) -> list:
        column_order = sorted(range(len(row)), key=lambda i: i in float_indices)
        return [(row[i] is None, row[i]) for i in column_order]

    return sorted(rows, key=sort_key)


def assert_rows_equal(actual, expected) -> None:
    """Assert that the rows match, ignoring order and comparing doubles to nine digits."""
    row_lists = to_sorted_rows(actual), to_sorted_rows(expected)
    actual, expected = (
        _sort_for_comparison(rows, row_lists[0] + row_lists[1]) for rows in row_lists
    )
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert rows_match, f"{actual_row!r:.500} != {expected_row!r:.500}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_reference(result_df: DataFrame, name: str, data_dir: str) -> None:
    """Assert that the column names, types and rows match those of the named reference query."""
    actual = result_df.toArrow()
    expected = run_reference_sql(name, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_rows_equal(actual, expected)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, int | float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
