"""Helpers for comparing Spark results with expected rows from DuckDB or plain Python."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from trackside.schemas import INPUT_TABLES


def database(data_dir, **overrides: pa.Table) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB with a view per input table, taken from ``overrides`` if given, else ``data_dir``."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        if name in overrides:
            connection.register(name, overrides[name])
        elif (path := Path(data_dir) / f"{name}.parquet").exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def records(result) -> list[dict]:
    """Collect a DataFrame, DuckDB relation or Arrow table into a list of dictionaries."""
    if isinstance(result, list):
        return result
    return (
        result.toArrow() if isinstance(result, DataFrame) else pa.table(result)
    ).to_pylist()


def _normalize_value(value):
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime) and value.tzinfo
        else value
    )


def _sort_key(row: tuple) -> tuple:
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), [value for value in row if isinstance(value, float)]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def assert_same_rows(actual, expected, *, ordered: bool = False) -> None:
    """Assert that columns and rows match, including duplicate counts. Floats are compared with a tolerance."""
    actual, expected = records(actual), records(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if actual:
        assert list(actual[0]) == list(
            expected[0]
        ), f"columns {list(actual[0])} instead of {list(expected[0])}"
    sides = [
        [tuple(map(_normalize_value, row.values())) for row in rows]
        for rows in (actual, expected)
    ]
    for actual_row, expected_row in zip(
        *(side if ordered else sorted(side, key=_sort_key) for side in sides),
        strict=True,
    ):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
