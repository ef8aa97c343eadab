"""Helpers for comparing Spark and DuckDB results row by row, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

# These are rounded to four decimals from doubles, so the last digit may differ.
LOOSE_TOLERANCE_COLUMNS = ("mvl_util_impact", "waterfall_check", "waterfall_residual")


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in the directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def _normalize_table(table: pa.Table) -> pa.Table:
    """Cast timestamps to naive UTC and make all columns nullable."""
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(data_type) else data_type
        for data_type in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types)))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return (
            non_floats,
            [value is None for value in row],
            [round(value, 5) for value in row if isinstance(value, float)],
        )

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_match(column_name: str, actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(
            actual,
            expected,
            rel_tol=1e-9,
            abs_tol=1.1e-4 if column_name in LOOSE_TOLERANCE_COLUMNS else 1e-8,
        )
    return actual == expected


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, including duplicates. Floats are compared with a tolerance."""
    actual, expected = (
        _normalize_table(data.toArrow() if isinstance(data, DataFrame) else data)
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        cells = zip(actual.column_names, actual_row, expected_row)
        differences = {
            name: (left, right)
            for name, left, right in cells
            if not _values_match(name, left, right)
        }
        assert not differences, f"{differences} in the row {actual_row}"


def assert_matches_sql(actual: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    with connect_duckdb(data_dir) as connection:
        assert_same_rows(actual, connection.sql(sql).to_arrow_table())
