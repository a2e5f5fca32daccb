"""Helpers for comparing Spark results against equivalent DuckDB SQL queries."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from functools import partial
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from clicktrail.session import run_concurrently
from clicktrail.sources.tables import SCHEMAS, table_path

Query = Callable[[SparkSession, str], DataFrame]


def run_sql(sql: str, data_dir: str | Path) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{table_path(data_dir, name)}'"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def rows_of(table: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as sorted tuples, optionally selecting only `columns`."""
    arrow_columns = (table.select(*columns) if columns else table).toArrow().columns
    return sort_rows(zip(*(column.to_pylist() for column in arrow_columns)))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_key = [
            (False, 0) if value is None or isinstance(value, float) else (True, value)
            for value in row
        ]
        return non_float_key, [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def _alike(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance for doubles."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_alike, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str | Path) -> None:
    expected_columns, expected_rows = run_sql(sql, data_dir)
    assert result_df.columns == expected_columns
    assert_same_rows(rows_of(result_df), expected_rows)


def assert_query_matches_sql(
    spark: SparkSession, query: Query, sql: str, *data_dirs: str
) -> None:
    """Assert that a query matches its reference SQL, checking all data directories concurrently."""

    def compare(data_dir: str) -> None:
        try:
            assert_matches_sql(query(spark, data_dir), sql, data_dir)
        except Exception as error:
            error.add_note(f"{query.__name__} on the tables in {data_dir}")
            raise

    run_concurrently(spark, *(partial(compare, data_dir) for data_dir in data_dirs))
