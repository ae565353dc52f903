"""Order-insensitive assertions for comparing Spark results with DuckDB results."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def create_duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Create a DuckDB connection with a view named after each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def assert_matches_sql(
    result: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that `result` has the same schema and rows as the SQL query, ignoring row order."""
    expected = connection.sql(sql)
    types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert result.dtypes == list(zip(expected.columns, types, strict=True))
    assert_same_rows(result, expected.fetchall())


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both inputs hold the same multiset of rows, within floating-point tolerance."""
    left = _sorted_rows(actual)
    right = _sorted_rows(expected)
    assert len(left) == len(right), f"{len(left)} rows instead of {len(right)}"
    mismatches = [
        pair for pair in zip(left, right, strict=True) if not _rows_match(*pair)
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, such as {mismatches[:3]}"


def _sorted_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    collected = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(
        map(tuple, collected), key=lambda row: [_sort_key(value) for value in row]
    )


def _sort_key(value: object) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, float):
        return (1,) if math.isnan(value) else (2, float(f"{value:.9g}"))
    return (2, value)


def _rows_match(left: tuple, right: tuple) -> bool:
    return len(left) == len(right) and (
        left == right or all(map(_values_match, left, right))
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
