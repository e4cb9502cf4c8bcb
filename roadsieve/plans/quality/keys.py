"""Uniqueness and completeness checks for record IDs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, expr

from roadsieve.datasets import UNIQUE_ID, VEHICLE_ATTRIBUTES
from roadsieve.operators.conform import conform
from roadsieve.operators.ordered import with_range_slices, with_running_aggregate
from roadsieve.session import materialize
from roadsieve.sources.archive import Archive


def duplicate_keys(spark: SparkSession, archive_path: str) -> DataFrame:
    """Find every ``unique_id`` that occurs more than once in a file.

    ``variants`` counts the distinct records among its ``copies``: one means exact duplicates, more means a conflict.
    """
    variants = (
        Archive(spark, archive_path)
        .records()
        .filter("unique_id IS NOT NULL")
        .groupBy("file_id", "unique_id", *VEHICLE_ATTRIBUTES)
        .agg(
            count("*").alias("copies"),
            F.min("row_id").alias("first_row_id"),
            F.max("row_id").alias("last_row_id"),
        )
    )
    return (
        variants.groupBy("file_id", "unique_id")
        .agg(
            F.sum("copies").alias("copies"),
            count("*").alias("variants"),
            F.min("first_row_id").alias("first_row_id"),
            F.max("last_row_id").alias("last_row_id"),
        )
        .filter("copies > 1")
    )


def id_gaps(spark: SparkSession, archive_path: str) -> DataFrame:
    """Find gaps in the latest full snapshot's ID sequence, and count the missing IDs that appear in other files.

    Known IDs are grouped by the nearest lower ID in the snapshot. Each group holds the IDs within one gap plus the
    snapshot ID that follows it, which avoids both a range join and a global sort.
    """
    archive = Archive(spark, archive_path)
    typed_df = conform(
        archive.table("bronze_vehicles"), [UNIQUE_ID], keep=["file_id"]
    ).filter("unique_id IS NOT NULL")
    ids = materialize(
        typed_df.groupBy("unique_id").agg(bool_or(archive.is_current).alias("present"))
    )
    present_id = expr("CASE WHEN present THEN unique_id END")
    return (
        with_running_aggregate(
            with_range_slices(ids, "unique_id"),
            "below",
            present_id,
            ["unique_id"],
            include_current=False,
        )
        .groupBy("below")
        .agg(
            F.min(present_id).alias("above"),
            expr("count_if(NOT present) AS known_elsewhere"),
        )
        .selectExpr(
            "try_add(below, 1) AS gap_start",
            "try_subtract(above, 1) AS gap_end",
            "known_elsewhere",
        )
        .filter("gap_start <= gap_end")
    )
