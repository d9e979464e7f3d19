"""Helpers for comparing a job's output with its reference SQL query."""

import math
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from screenline.sources.schemas import TABLES


def run_sql(sql: str, source_dir: str | Path) -> pa.Table:
    """Run a query in DuckDB against the Parquet source tables in a directory."""
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{source_dir}/{table}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame, sql: str, source_dir: str | Path) -> None:
    """Assert that columns and rows match the query, ignoring row order and float rounding."""
    actual = result.toArrow()
    expected = run_sql(sql, source_dir)
    assert actual.column_names == expected.column_names
    actual_rows = sorted_rows(actual)
    expected_rows = sorted_rows(expected)
    for got, wanted in zip(actual_rows, expected_rows):
        assert all(map(_values_match, got, wanted)), f"got {got}, wanted {wanted}"
    assert len(actual_rows) == len(expected_rows)


def sorted_rows(data: DataFrame | pa.Table) -> list[tuple]:
    """Return all rows as tuples in a deterministic order."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    columns = (
        [_strip_timezone(value) for value in column.to_pylist()]
        for column in table.columns
    )
    return sorted(zip(*columns), key=_sort_key)


def _strip_timezone(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(row: Iterable) -> list:
    return [(0,) if value is None else (1, value) for value in row]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
