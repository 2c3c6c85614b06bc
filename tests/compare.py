"""Helpers for comparing a job's result with DuckDB's output or with expected rows."""

from collections.abc import Iterable, Sequence
from math import isclose
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def run_sql(query: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    """Run a query in DuckDB with each Parquet table in ``data_dir`` registered as a view."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        files = f"{table_path}/**/*.parquet" if table_path.is_dir() else table_path
        connection.sql(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection.sql(query)


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return found == expected and type(found) is type(expected)


def assert_rows_equal(
    found: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both inputs have the same rows, counting duplicates and ignoring order. Floats use a tolerance."""
    found, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (found, expected)
    )
    for left, right in zip(found, expected):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"found {left}, expected {right}"
    assert len(found) == len(
        expected
    ), f"found {len(found)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the DuckDB query result."""
    expected = run_sql(query, data_dir)
    assert df.columns == expected.columns
    assert_rows_equal(df, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action on this same DataFrame, it is the final executed plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def assert_scalable_plan(df: DataFrame, python_steps: int = 0) -> None:
    """Assert that the plan has no Cartesian products, nested loop joins or row-at-a-time Python UDFs.

    It must also have exactly ``python_steps`` Arrow UDF operators.
    """
    plan = get_physical_plan(df)
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan
    assert plan.count("ArrowEvalPython") == python_steps
