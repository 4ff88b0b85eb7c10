"""Helpers for comparing query results with expected rows, ignoring row order."""

import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from datetime import UTC, datetime
from io import StringIO
from pathlib import Path
from threading import Lock

import duckdb
from pyspark.sql import DataFrame

from flowlens.definitions import build_sql_definition
from flowlens.sources.tables import SCHEMAS, get_table_path

# Redirecting stdout needs a lock because all threads share it.
_STDOUT_LOCK = Lock()


def _normalize_value(value: object) -> object:
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with timestamps in UTC."""
    return _sort_rows((df.select(*columns) if columns else df).collect())


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort by non-float columns first, so that floating-point error can't change which rows are compared."""
    rows = [tuple(map(_normalize_value, row)) for row in rows]
    float_indices = {
        i for row in rows for i, value in enumerate(row) if isinstance(value, float)
    }
    sort_indices = (
        sorted(range(len(rows[0])), key=float_indices.__contains__) if rows else []
    )
    return sorted(
        rows, key=lambda row: [(row[i] is None, row[i]) for i in sort_indices]
    )


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-10)
    return actual == expected


def assert_rows_equal(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the DataFrame has exactly the expected rows, comparing floats with a relative tolerance of 1e-9."""
    actual = collect_rows(df)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{df.columns}\n{actual_row}\n!=\n{expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_sql(statement: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a statement in DuckDB against the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            if Path(get_table_path(data_dir, table)).exists():
                connection.execute(
                    f"CREATE VIEW {table} AS SELECT * FROM '{get_table_path(data_dir, table)}'"
                )
        result = connection.sql(statement)
        return list(result.columns), result.fetchall()


def assert_matches_sql(df: DataFrame, name: str, data_dir: str) -> None:
    """Assert that the DataFrame's columns and rows match the named SQL definition run on the same tables."""
    columns, expected = run_sql(build_sql_definition(name), data_dir)
    assert expected, "an empty result would prove nothing"
    assert df.columns == columns
    assert_rows_equal(df, expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    with _STDOUT_LOCK, redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()
