"""Compare Spark and DuckDB results on the same archive."""

import math
from collections.abc import Callable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from roadsieve.crosscheck import get_expected_sql, inline_shared_sql
from roadsieve.sources.archive import SCHEMAS

_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def connect(archive_path: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(archive_path, f"{table}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table)
    return connection


def run_query(archive_path: str, query: str) -> list[tuple]:
    """Run a DuckDB query that may reference the shared cross-check tables and expressions."""
    return connect(archive_path).sql(inline_shared_sql(query)).fetchall()


def sort_rows(rows: list[tuple]) -> list[tuple]:
    """Sort rows deterministically, using a null-safe key that rounds floats to ignore precision differences."""
    return sorted(
        rows,
        key=lambda row: repr(
            [f"{value:.6f}" if isinstance(value, float) else value for value in row]
        ),
    )


def rows_of(df: DataFrame) -> list[tuple]:
    return sort_rows([tuple(row) for row in df.collect()])


def assert_rows(df: DataFrame, expected: list[tuple]) -> None:
    """Assert that the DataFrame contains exactly the expected rows, including duplicates, in any order."""
    actual_rows = rows_of(df)
    expected_rows = sort_rows(expected)
    for row, other in zip(actual_rows, expected_rows):
        assert row == other or (
            len(row) == len(other) and all(map(_values_match, row, other))
        ), f"{row} instead of {other}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(
    spark: SparkSession,
    job: Callable[..., DataFrame],
    archive_path: str,
    **options: str,
) -> int:
    """Assert that the job's schema and rows match its reference SQL, and return the row count."""
    result = job(spark, archive_path, **options)
    expected = connect(archive_path).sql(get_expected_sql(job))
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert result.dtypes == list(zip(expected.columns, expected_types))
    expected_rows = expected.fetchall()
    assert_rows(result, expected_rows)
    return len(expected_rows)


def _values_match(value: object, other: object) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        return math.isclose(value, other, rel_tol=1e-12, abs_tol=1e-12)
    return value == other
