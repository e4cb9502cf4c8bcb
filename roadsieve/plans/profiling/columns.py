"""Exact profiles of the raw vehicle columns.

Each profile unpivots the columns and counts by column and value, so all columns share one scan and one shuffle.
Partial aggregation reduces a skewed value to a single row per task before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, count, desc, explode, expr, length, lit

from roadsieve.functions.numbers import integer, integer_failure
from roadsieve.functions.text import is_missing_marker, shape, tidy, trim
from roadsieve.operators.grouping import melt, top_per_group
from roadsieve.sources.archive import VEHICLE_FIELDS, Archive


def normalized_values(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot the non-null normalized values of ``columns`` into ``column_name`` and ``field_value``."""
    return (
        melt(raw_df, columns)
        .filter(~is_missing_marker("field_value"))
        .withColumn("field_value", trim("field_value"))
    )


def column_profile(spark: SparkSession, archive_path: str) -> DataFrame:
    """Profile each raw column: counts of missing (by kind), padded and distinct normalized values, and max length."""
    count_predicates = {
        "row_count": "true",
        "null_count": "field_value IS NULL",
        "marker_count": "field_value IS NOT NULL AND tidy IS NULL",
        "blank_count": "tidy = ''",
        "padded_count": "tidy != '' AND tidy != field_value",
    }
    value_stats = (
        melt(Archive(spark, archive_path).table("bronze_vehicles"), VEHICLE_FIELDS)
        .withColumn("tidy", tidy("field_value"))
        .groupBy("column_name", "tidy")
        .agg(
            *(
                expr(f"count_if({predicate}) AS {name}")
                for name, predicate in count_predicates.items()
            ),
            F.max(length("field_value")).alias("max_length"),
        )
    )
    # Add a placeholder row per column so every column is reported even when the table is empty.
    placeholder_rows = spark.range(1, numPartitions=1).select(
        explode(lit(list(VEHICLE_FIELDS))).alias("column_name")
    )
    return (
        value_stats.unionByName(placeholder_rows, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            *(expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_predicates),
            count("tidy").alias("distinct_count"),
            F.max("max_length").alias("max_length"),
        )
    )


def top_values(
    spark: SparkSession, archive_path: str, per_column: int = 10
) -> DataFrame:
    """Return the most frequent normalized values of each raw column, with their share of its non-null values."""
    values = normalized_values(
        Archive(spark, archive_path).table("bronze_vehicles"), VEHICLE_FIELDS
    )
    counts = values.groupBy("column_name", "field_value").agg(
        count("*").alias("row_count")
    )
    totals = counts.groupBy("column_name").agg(F.sum("row_count").alias("total"))
    top_counts = top_per_group(
        counts,
        ["column_name"],
        [desc("row_count"), asc("field_value")],
        per_column,
        "value_rank",
    )
    return top_counts.join(totals, "column_name").selectExpr(
        "column_name",
        "value_rank",
        "field_value",
        "row_count",
        "row_count / total AS share",
    )


def value_shapes(
    spark: SparkSession,
    archive_path: str,
    columns: Sequence[str] = (
        "unique_id",
        "collision_id",
        "crash_date",
        "crash_time",
        "vehicle_year",
    ),
) -> DataFrame:
    """Return each column's value formats, such as ``99/99/9999``, with counts and an example per format."""
    return (
        normalized_values(
            Archive(spark, archive_path).table("bronze_vehicles"), columns
        )
        .groupBy("column_name", "field_value")
        .count()
        .groupBy("column_name", shape("field_value").alias("shape"))
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("distinct_count"),
            F.min("field_value").alias("example"),
        )
    )


def integer_failures(
    spark: SparkSession,
    archive_path: str,
    columns: Sequence[str] = ("unique_id", "vehicle_year", "vehicle_occupants"),
) -> DataFrame:
    """Return the values that silently become null when parsed as integers, with the cause and first row ID of each."""
    raw_values = melt(
        Archive(spark, archive_path).table("bronze_vehicles"), columns, keep=["row_id"]
    )
    return (
        raw_values.filter(integer("field_value").isNull())
        .withColumn("field_value", tidy("field_value"))
        .filter("field_value IS NOT NULL")
        .groupBy("column_name", "field_value")
        .agg(
            integer_failure("field_value").alias("cause"),
            count("*").alias("row_count"),
            F.min("row_id").alias("first_row_id"),
        )
    )
