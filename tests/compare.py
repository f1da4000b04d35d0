"""Helpers for comparing results with DuckDB, ignoring row order."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from snapflow.queries.expected import with_shared_views
from snapflow.sources.schemas import INPUT_TABLES


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a self-contained DuckDB statement against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        return connection.sql(statement).to_arrow_table()


def run_sql_with_views(data_dir: str, statement: str) -> pa.Table:
    """Like :func:`run_sql`, for a statement that may read the shared views."""
    return run_sql(data_dir, with_shared_views(statement))


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names and equal multisets of rows. Floats are compared to ten significant digits."""
    assert actual.column_names == expected.column_names
    actual_rows = _to_multiset(actual)
    expected_rows = _to_multiset(expected)
    assert (
        actual_rows == expected_rows
    ), f"unexpected: {list(actual_rows - expected_rows)[:3]}, missing: {list(expected_rows - actual_rows)[:3]}"


def rows(df: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, with timestamps in UTC."""
    table = df if isinstance(df, pa.Table) else df.toArrow()
    return sorted(
        (
            tuple(row.values())
            for row in table.select(columns or table.column_names).to_pylist()
        ),
        key=_row_sort_key,
    )


def run_concurrently(
    jobs: Mapping[object, Callable[[], object]],
) -> dict[object, Future]:
    """Run independent jobs concurrently, since planning dominates small ones, and return their completed futures."""
    with ThreadPoolExecutor(6) as pool:
        return {key: pool.submit(job) for key, job in jobs.items()}


def _row_sort_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]


def _to_multiset(table: pa.Table) -> Counter:
    def normalize_value(value):
        if isinstance(value, float):
            return float(f"{value:.10g}")
        return tuple(value) if isinstance(value, list) else value

    return Counter(
        tuple(map(normalize_value, row.values())) for row in table.to_pylist()
    )
