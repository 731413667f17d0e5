"""Helpers for comparing Spark results with reference SQL queries run in DuckDB."""

from __future__ import annotations

import io
import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

GENERATED_IDS = ("songplay_id", "version_id")
_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect(folder: str | Path):
    """Open a DuckDB connection with a view for each table in an export."""
    connection = duckdb.connect()
    for file in Path(folder).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {file.stem} AS SELECT * FROM '{file}'")
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
):
    """Assert that the rows match, including duplicates, ignoring order and float rounding."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, folder: str | Path) -> None:
    """Assert that ``df`` has the same columns, types and rows as the result of ``sql``.

    A surrogate key that the query cannot reproduce only has to be unique and non-negative.
    """
    connection = connect(folder)
    expected_columns = [row[:2] for row in connection.sql(f"DESCRIBE {sql}").fetchall()]
    dtypes, rows = df.dtypes, collect_rows(df)
    if df.columns[0] in GENERATED_IDS and df.columns[0] != expected_columns[0][0]:
        ids = [row[0] for row in rows]
        assert len(set(ids)) == len(ids) and min(ids, default=0) >= 0
        dtypes, rows = dtypes[1:], [row[1:] for row in rows]
    assert dtypes == [
        (name, _SPARK_TYPES.get(sql_type, sql_type.lower()))
        for name, sql_type in expected_columns
    ]
    assert_same_rows(rows, connection.sql(sql).fetchall())


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0:.6e}" if isinstance(value, float) else "" for value in row
    ]


def _is_close(actual: tuple, expected: tuple) -> bool:
    def values_match(a, b) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-9) or (math.isnan(a) and math.isnan(b))
        return a == b

    return len(actual) == len(expected) and all(map(values_match, actual, expected))
