"""Helpers for comparing a job's output with a reference SQL query."""

import math
from collections.abc import Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from walletlens.sources.schemas import SCHEMAS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def connect_duckdb(folder: str, **path_overrides: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view per input table, read from ``folder`` unless overridden."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.read_parquet(
            path_overrides.get(table, str(Path(folder) / f"{table}.parquet"))
        ).create_view(table)
    return connection


def assert_same_rows(actual: Sequence[Sequence], expected: Sequence[Sequence]) -> None:
    """Assert that both inputs contain the same rows, ignoring order and floating-point rounding error."""
    assert len(actual) == len(expected)
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{tuple(got)} != {tuple(wanted)}"


def assert_matches_sql(
    actual_df: DataFrame, folder: str, query: str, **path_overrides: str
) -> None:
    """Assert that the DataFrame has the same schema and rows as the query run against the tables in ``folder``."""
    with connect_duckdb(folder, **path_overrides) as connection:
        expected = connection.sql(query)
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert actual_df.dtypes == list(zip(expected.columns, expected_types))
        assert_same_rows(actual_df.collect(), expected.fetchall())


def _sort_key(row: Sequence) -> tuple:
    non_float_key = tuple(
        "" if isinstance(value, float) else repr(value) for value in row
    )
    return non_float_key, tuple(value for value in row if isinstance(value, float))


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-8, abs_tol=1e-9)
    return got == wanted
