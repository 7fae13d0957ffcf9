"""Helpers for collecting and comparing Spark and DuckDB results."""

import math
from datetime import datetime, timezone
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from placetally.cross_checks import prepend_decoded_tables
from placetally.sources.tables import SCHEMAS, table_path


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as sorted tuples, with timestamps normalized to naive UTC."""
    return sort_rows([tuple(map(_normalize_value, row)) for row in df.collect()])


def _normalize_value(value: object) -> object:
    return (
        value.astimezone(timezone.utc).replace(tzinfo=None)
        if isinstance(value, datetime)
        else value
    )


def sort_rows(rows: list[tuple]) -> list[tuple]:
    """Sort rows with nulls first, comparing floats to nine decimal places."""
    return sorted(
        rows,
        key=lambda row: [
            (v is not None, round(v, 9) if isinstance(v, float) else v) for v in row
        ],
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(table_path(data_dir, name))
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def query_duckdb(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the decoded tables in ``data_dir`` and return the sorted rows."""
    with connect_duckdb(data_dir) as connection:
        return sort_rows(connection.execute(prepend_decoded_tables(sql)).fetchall())


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows match in any order. Floats are compared with a tolerance, other values exactly."""
    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert len(actual_row) == len(expected_row)
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected and type(actual) is type(expected)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that columns and rows match those of a self-contained DuckDB query, and return the row count."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.execute(sql).fetchall()
        assert df.columns == [column[0] for column in connection.description]
    assert_same_rows(collect_sorted_rows(df), expected)
    return len(expected)
