"""Helpers for comparing results as multisets of rows, with a floating-point tolerance."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from pinglake.queries.catalog import load_duckdb_sql
from pinglake.sources.tables import SCHEMAS

Rows = DataFrame | pa.Table | Iterable[tuple]


def collect_rows(result: Rows) -> list[tuple]:
    """Collect rows as tuples, with timestamps in UTC regardless of the system time zone."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so that floating-point rounding errors cannot misalign rows."""
    exact = [
        (0,) if value is None or isinstance(value, float) else (1, value)
        for value in row
    ]
    floats = [
        (
            (math.isnan(v), 0 if math.isnan(v) else round(v, 6))
            if isinstance(v, float)
            else ()
        )
        for v in row
    ]
    return exact, floats


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    actual, expected = (
        sorted(collect_rows(result), key=_sort_key) for result in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        matches = row == expected_row or (
            len(row) == len(expected_row) and all(map(_values_match, row, expected_row))
        )
        assert (
            matches
        ), f"{len(actual)} rows against {len(expected)}; got {row}, expected {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows against {len(expected)}"


def run_sql(sql: str, data_dir: str, **overrides: pa.Table) -> pa.Table:
    """Run SQL in DuckDB over views of the tables in ``data_dir``, replacing any named in ``overrides``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if table in overrides:
                connection.register(table, overrides[table])
            elif path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(
    result: DataFrame | pa.Table, query_name: str, data_dir: str
) -> None:
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(load_duckdb_sql(query_name), data_dir)
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)
