"""Helpers for building small test inputs and comparing results."""

import math
from collections.abc import Iterable
from pathlib import Path
from typing import Any

import duckdb
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from leadmill.definitions import build_sql_query
from leadmill.runtime import create_metadata_df


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return _sort_rows(map(tuple, df.select(*columns or "*").collect()))


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(
    result_df: DataFrame, query_name: str, data_dir: str | Path
) -> None:
    """Assert that `result_df` has the same columns and rows as the named SQL query in DuckDB."""
    expected = connect_duckdb(data_dir).execute(build_sql_query(query_name))
    assert result_df.columns == [column[0] for column in expected.description]
    assert_same_rows(collect_sorted_rows(result_df), expected.fetchall())


def apply_column_function(
    spark: SparkSession, column_fn, values: Iterable, data_type: str = "string"
) -> list:
    """Apply a column function to `values` and return the results in input order."""
    df = create_metadata_df(spark, [(value,) for value in values], f"value {data_type}")
    result_col: Column = column_fn(col("value"))
    return [row[0] for row in df.select(result_col).collect()]


def brute_force_components(edges: Iterable[tuple]) -> dict[Any, frozenset]:
    """Map each node to its connected component, computed by brute force."""
    components = {}
    for edge in edges:
        merged = frozenset().union(*(components.get(node, {node}) for node in edge))
        components |= dict.fromkeys(merged, merged)
    return components


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float | int):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-6)
    return one == other


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(value):
        return (
            value is not None,
            round(value, 3) if isinstance(value, float) else value,
        )

    return sorted(rows, key=lambda row: tuple(map(sort_key, row)))
