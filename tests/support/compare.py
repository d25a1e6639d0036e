"""Helpers for comparing Spark results with expected rows."""

import math
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from scanward import schemas


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect the rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def fetch_sql_rows(query: str, data_dir: str) -> list[dict]:
    with duckdb.connect() as connection:
        for name in schemas.TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "**" / "*.parquet" if path.is_dir() else path
            connection.sql(
                f"CREATE VIEW {name} AS FROM read_parquet('{files}', hive_partitioning = false)"
            )
        return connection.sql(query).to_arrow_table().to_pylist()


def assert_same_rows(
    actual: DataFrame | Iterable[dict],
    expected: DataFrame | Iterable[dict],
    tolerance=1e-9,
):
    """Assert that rows and columns match, ignoring order but not duplicates; floats may differ by `tolerance`."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _sort_key(row: dict) -> tuple[str, list[float]]:
    values = [row[name] for name in sorted(row)]
    normalized = [
        value.astimezone(UTC) if isinstance(value, datetime) else value
        for value in values
    ]
    floats = [
        value for value in values if isinstance(value, float) and not math.isnan(value)
    ]
    return repr([value for value in normalized if not isinstance(value, float)]), floats


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, dict) and isinstance(expected, dict):
        return actual.keys() == expected.keys() and all(
            _values_match(actual[key], expected[key], tolerance) for key in actual
        )
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _values_match(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
