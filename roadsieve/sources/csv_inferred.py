"""Read a CSV export with an unknown schema and infer each column's type from all of its values."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from roadsieve.functions.numbers import NUMBER_PATTERN
from roadsieve.functions.quoting import identifier, literal
from roadsieve.sources.csv_text import read_csv_text

# Maps inferred types to SQL types, ordered from narrowest to widest.
_SQL_TYPES = {
    "empty": "string",
    "integer": "bigint",
    "float": "double",
    "text": "string",
}

_NUMBER_PATTERN_SQL = literal(NUMBER_PATTERN)
_SIGNED_DIGITS_PATTERN_SQL = literal(r"\A[+-]?[0-9]+\z")


@dataclass(frozen=True)
class InferredTable:
    """Typed ``rows`` and the inferred type of each column: ``empty``, ``integer``, ``float`` or ``text``."""

    rows: DataFrame
    types: Mapping[str, str]

    def describe(self) -> DataFrame:
        """Return one row per column with its lowercase name, inferred type and non-null count."""
        structs_sql = ", ".join(
            f"struct({literal(name.lower())} AS column_name, '{dtype}' AS inferred_type,"
            f" count({identifier(name)}) AS value_count)"
            for name, dtype in self.types.items()
        )
        return self.rows.selectExpr(f"inline(array({structs_sql}))")


def infer_types(df: DataFrame) -> InferredTable:
    """Cast each column of an all-string DataFrame to the narrowest type that fits its values, inferred in one pass.

    Spaces around numbers are ignored, nulls do not widen integers to floats, and any non-numeric value makes the
    column text. Spark's ``inferSchema`` supports only one null marker and would also infer dates and booleans.
    """
    columns = df.columns
    max_ranks = df.selectExpr(
        *(f"coalesce(max({_type_rank_sql(name)}), 0)" for name in columns)
    ).first()
    types = {
        name: list(_SQL_TYPES)[rank] for name, rank in zip(columns, max_ranks or ())
    }
    casts = (
        f"cast({identifier(name)} AS {_SQL_TYPES[dtype]}) AS {identifier(name)}"
        for name, dtype in types.items()
    )
    return InferredTable(df.selectExpr(*casts), types)


def read_csv_inferred(spark: SparkSession, path: str) -> InferredTable:
    """Read a CSV with a header row and infer its schema."""
    return infer_types(read_csv_text(spark, path))


def _type_rank_sql(column: str) -> str:
    """Build a SQL expression for the index in ``_SQL_TYPES`` of the narrowest type that fits each value."""
    trimmed = f"trim({identifier(column)})"
    return f"""CASE
        WHEN {trimmed} IS NULL THEN 0
        WHEN {trimmed} RLIKE {_SIGNED_DIGITS_PATTERN_SQL} AND try_cast({trimmed} AS bigint) IS NOT NULL THEN 1
        WHEN {trimmed} RLIKE {_NUMBER_PATTERN_SQL} THEN 2
        ELSE 3
    END"""
