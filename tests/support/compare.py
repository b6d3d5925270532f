"""Helpers for comparing a DataFrame with expected rows or a DuckDB reference query."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a DataFrame or Arrow table as tuples, preserving row order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows(
    result: DataFrame, expected: Iterable[tuple], ordered: bool = False
) -> None:
    """Assert that the result has exactly the expected rows, comparing floats with a tolerance."""
    actual, expected = collect_rows(result), [tuple(row) for row in expected]
    if not ordered:
        actual.sort(key=_sort_key)
        expected.sort(key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


def _sort_key(row: tuple) -> list[tuple]:
    return [
        (value is None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]
