"""Helpers for comparing Spark results with DuckDB results computed from the same files."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

_DUCKDB_TYPES = {"string": "VARCHAR", "int": "INTEGER", "timestamp_ntz": "TIMESTAMP"}


def run_sql(
    data_dir: str | Path, sql: str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query on the tables in ``data_dir`` and return its ``(name, type)`` columns and its rows."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        result = conn.sql(sql)
        return list(zip(result.columns, map(str, result.types))), result.fetchall()


def assert_matches_sql(actual_df: DataFrame, data_dir: str | Path, sql: str) -> None:
    """Assert that column names, types and rows match the DuckDB result, ignoring row order."""
    expected_schema, expected_rows = run_sql(data_dir, sql)
    assert actual_df.columns == [name for name, _ in expected_schema]
    for (name, spark_type), (_, duckdb_type) in zip(actual_df.dtypes, expected_schema):
        assert duckdb_type.startswith(
            _DUCKDB_TYPES.get(spark_type, spark_type.partition("<")[0].upper())
        ), (name, spark_type, duckdb_type)
    assert_same_rows(actual_df.collect(), expected_rows)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, tolerating floating-point error from summation order."""
    actual, expected = (
        sorted(map(_flatten_row, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_equal, got, wanted)
        ), f"{got} is not {wanted}"


def max_partition_size(df: DataFrame) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def _flatten_row(row: Iterable) -> tuple:
    values = []
    for value in row.values() if isinstance(row, dict) else row:
        values.extend(
            _flatten_row(value) if isinstance(value, (tuple, dict)) else [value]
        )
    return tuple(values)


def _sort_key(row: tuple) -> list:
    non_float_keys = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    return [
        non_float_keys,
        [round(value, 7) for value in row if isinstance(value, float)],
    ]


def _values_equal(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-11)
    return got == wanted
