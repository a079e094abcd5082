"""Helpers for comparing Spark results with DuckDB results and plain Python values."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from milepost.plans.catalog import prepend_shared_ctes
from milepost.sources.tables import SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a self-contained query in DuckDB over the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.read_parquet(
                str(Path(data_dir) / f"{name}.parquet")
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(cte_dependencies: str, query: str, data_dir: str) -> list[dict]:
    """Run a query that depends on shared CTEs and return its rows as dictionaries."""
    return run_sql(
        prepend_shared_ctes(f"-- uses: {cte_dependencies}\n{query}"), data_dir
    ).to_pylist()


def collect_records(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, with timestamps in UTC regardless of the system time zone."""
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) as deterministically sorted tuples, nulls first."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names and rows match, ignoring row order and floating-point rounding."""
    assert actual.column_names == expected.column_names
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    mismatches = [
        (left, right)
        for left, right in zip(actual_rows, expected_rows)
        if not _close(left, right)
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[0]}"
    assert len(actual_rows) == len(expected_rows)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    # Sort by floating-point columns last, so that rounding cannot reorder rows with different keys.
    sort_indices = sorted(
        range(table.num_columns), key=lambda i: pa.types.is_floating(table[i].type)
    )
    rows = zip(*[column.to_pylist() for column in table.columns])
    return sorted(
        rows, key=lambda row: [_sort_key(row[index]) for index in sort_indices]
    )


def _sort_key(value: object) -> tuple:
    if value is None:
        return (0,)
    return (
        1,
        [_sort_key(item) for item in value] if isinstance(value, list) else value,
    )


def _close(one: object, other: object) -> bool:
    if isinstance(one, tuple):
        return one == other or all(map(_close, one, other))
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-7)
    return one == other
