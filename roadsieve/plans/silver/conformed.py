"""Apply a run's trimming and casting steps to whole archive tables so that their output can be inspected."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roadsieve.datasets import VEHICLES
from roadsieve.functions.temporal import time_of_day
from roadsieve.operators.conform import conform, trim_text_columns
from roadsieve.sources.archive import Archive


def conform_vehicles(spark: SparkSession, archive_path: str) -> DataFrame:
    """Trim and cast the five required columns of every Bronze vehicle record, without applying quality rules."""
    return conform(
        Archive(spark, archive_path).table("bronze_vehicles"),
        VEHICLES.fields,
        keep=["row_id", "file_id"],
    )


def trim_crashes(spark: SparkSession, archive_path: str) -> DataFrame:
    """Trim every text column of the collisions export. Missing-value markers are not converted to null."""
    return trim_text_columns(Archive(spark, archive_path).table("bronze_crashes"))


def normalize_crash_times(spark: SparkSession, archive_path: str) -> DataFrame:
    """Return each vehicle record's manually entered crash time and its zero-padded form (null if invalid)."""
    raw_df = Archive(spark, archive_path).table("bronze_vehicles")
    return raw_df.select(
        "row_id",
        col("crash_time").alias("raw_time"),
        time_of_day("crash_time").alias("time_of_day"),
    )
