"""Helpers for comparing Spark results with DuckDB results and with each other."""

from __future__ import annotations

import importlib
import inspect
import math
from collections.abc import Callable, Mapping
from functools import partial
from pathlib import Path
from types import ModuleType

import duckdb
from pyspark.sql import DataFrame, SparkSession

from wardlight.session import run_concurrently
from wardlight.sources.schemas import TABLES


def run_sql(sql: str, data_dir: str) -> duckdb.DuckDBPyConnection:
    """Execute SQL in DuckDB against views of the raw tables in `data_dir`."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir, f"{name}.parquet")
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection.execute(sql)


def _order(value) -> tuple:
    if isinstance(value, (list, tuple)):
        return (1, [_order(element) for element in value])
    return (0,) if value is None else (1, value)


def _sort_rows(rows) -> list[tuple]:
    """Sort rows by their exactly comparable columns first, so floating-point error cannot reorder them."""
    rows = [tuple(row) for row in rows]
    num_columns = len(rows[0]) if rows else 0
    is_inexact = [
        any(isinstance(row[index], (float, list)) for row in rows)
        for index in range(num_columns)
    ]
    sort_indices = sorted(range(num_columns), key=is_inexact.__getitem__)
    return sorted(rows, key=lambda row: [_order(row[index]) for index in sort_indices])


def _same(actual, expected) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(map(_same, actual, expected))
    if isinstance(actual, float) and expected is not None:
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(actual, expected) -> None:
    """Assert that two DataFrames or lists contain the same rows in any order, within floating-point tolerance."""
    actual, expected = (
        _sort_rows(rows.collect() if isinstance(rows, DataFrame) else rows)
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert actual_row == expected_row or _same(
            actual_row, expected_row
        ), f"{actual_row}\ninstead of\n{expected_row}"


def _to_spark_type(duckdb_type: str) -> str:
    if duckdb_type.endswith("[]"):
        return f"array<{_to_spark_type(duckdb_type[:-2])}>"
    return {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}.get(
        duckdb_type, duckdb_type.lower()
    )


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    result = run_sql(sql, data_dir)
    assert df.dtypes == [
        (name, _to_spark_type(str(dtype))) for name, dtype, *_ in result.description
    ]
    assert_same_rows(df, result.fetchall())


def compare_queries_with_sql(
    spark: SparkSession, cases: Mapping[str, tuple[Callable, str]], data_dir: str
) -> dict:
    """Compare (query, SQL) pairs concurrently and map each case name to its exception, or None if it passed."""

    def run_case(query: Callable, sql: str) -> Exception | None:
        try:
            assert_matches_sql(query(spark, data_dir), sql, data_dir)
        except Exception as error:
            return error
        return None

    results = run_concurrently(
        spark, [partial(run_case, *case) for case in cases.values()], limit=6
    )
    return dict(zip(cases, results, strict=True))


def collect_query_cases(*modules: ModuleType) -> dict[str, tuple[Callable, str]]:
    """Pair each module's query functions with the matching upper-case constants in its `_sql` sibling module."""
    cases = {}
    for module in modules:
        statements = vars(importlib.import_module(f"{module.__name__}_sql"))
        for name, query in inspect.getmembers(module, inspect.isfunction):
            if query.__module__ == module.__name__ and name.upper() in statements:
                cases[name] = (query, statements[name.upper()])
    return cases
