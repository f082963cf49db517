"""Helpers for comparing results, ignoring row order and allowing for floating-point error."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from oleometer import schemas
from oleometer.jobs import sql


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, optionally selecting only the given columns."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows with nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def assert_rows_equal(df: DataFrame, expected: Iterable[Sequence]) -> None:
    actual = collect_sorted_rows(df)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row)
        diffs = {
            name: (a, b)
            for name, a, b in zip(df.columns, actual_row, expected_row)
            if not _values_equal(a, b)
        }
        assert not diffs, f"(actual, expected) {diffs} in {actual_row}"
    assert len(actual) == len(expected)


def _values_equal(actual: object, wanted: object) -> bool:
    if isinstance(actual, float) and isinstance(wanted, float):
        return math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return actual == wanted


def run_statement(name: str, data_dir: Path) -> tuple[list[str], list[tuple]]:
    """Run one of the library's SQL statements in DuckDB and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in schemas.TABLE_SCHEMAS:
            path = data_dir / f"{table}.parquet"
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        result = connection.sql(sql.load_statement(name))
        return result.columns, result.fetchall()


def assert_matches_statement(df: DataFrame, name: str, data_dir: Path) -> None:
    columns, rows = run_statement(name, data_dir)
    assert df.columns == columns
    assert_rows_equal(df, rows)
