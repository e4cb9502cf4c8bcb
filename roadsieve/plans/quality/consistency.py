"""Consistency checks that compare cleaned records with each other and with their collisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from roadsieve.datasets import CRASH_DAY, CRASH_TIME
from roadsieve.functions.temporal import to_wall_clock_minutes
from roadsieve.functions.text import UNKNOWN, tidy
from roadsieve.operators.conform import labels
from roadsieve.operators.grouping import most_frequent, quantile, ranked_histogram
from roadsieve.operators.skew import materialize_for_size_estimate, skew_join
from roadsieve.sources.archive import Archive


def model_make_conflicts(spark: SparkSession, archive_path: str) -> DataFrame:
    """Return each model that has multiple makes in Silver, with its most frequent make and conflicting row count."""
    return (
        Archive(spark, archive_path)
        .silver(*labels("vehicle_model", "vehicle_make"))
        .groupBy("vehicle_model", "vehicle_make")
        .count()
        .filter(f"'{UNKNOWN}' NOT IN (vehicle_model, vehicle_make)")
        .groupBy("vehicle_model")
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("make_count"),
            most_frequent("vehicle_make", "count").alias("usual_make"),
            expr("sum(count) - max(count) AS conflicting_rows"),
        )
        .filter("make_count > 1")
    )


def year_outliers(
    spark: SparkSession, archive_path: str, spreads: int = 3
) -> DataFrame:
    """Return Silver records whose year is more than ``spreads`` interquartile ranges outside their make's quartiles."""
    silver = Archive(spark, archive_path).silver(*labels("vehicle_make"))
    quartiles = (
        ranked_histogram(silver, ["vehicle_make"], "vehicle_year")
        .groupBy("vehicle_make")
        .agg(
            quantile("vehicle_year", 1, 4).alias("lower_quartile"),
            quantile("vehicle_year", 3, 4).alias("upper_quartile"),
        )
    )
    margin = f"{spreads:d} * (upper_quartile - lower_quartile)"
    return (
        skew_join(silver, materialize_for_size_estimate(quartiles), ["vehicle_make"])
        .filter(
            f"vehicle_year < lower_quartile - {margin} OR vehicle_year > upper_quartile + {margin}"
        )
        .select(
            "row_id",
            "unique_id",
            "vehicle_make",
            "vehicle_year",
            "lower_quartile",
            "upper_quartile",
        )
    )


def crash_link_problems(spark: SparkSession, archive_path: str) -> DataFrame:
    """Find collision IDs that are unmatched or duplicate join keys: ``no_crash``, ``no_vehicles``, ``repeated_crash``.

    Both sides are counted in one aggregation, so a placeholder ID with millions of vehicles does not cause skew.
    """
    archive = Archive(spark, archive_path)
    vehicles = archive.silver().select("collision_id", lit(True).alias("is_vehicle"))
    crashes = archive.table("bronze_crashes").select(tidy("collision_id"), lit(False))
    problem_sql = """CASE
        WHEN crash_rows = 0 THEN 'no_crash'
        WHEN vehicle_rows = 0 THEN 'no_vehicles'
        WHEN crash_rows > 1 THEN 'repeated_crash'
    END"""
    return (
        vehicles.union(crashes)
        .filter("collision_id != ''")
        .groupBy("collision_id")
        .agg(
            expr("count_if(is_vehicle) AS vehicle_rows"),
            expr("count_if(NOT is_vehicle) AS crash_rows"),
        )
        .withColumn("problem", expr(problem_sql))
        .filter("problem IS NOT NULL")
    )


def crash_time_mismatches(spark: SparkSession, archive_path: str) -> DataFrame:
    """Return Silver records whose date or time differs from their collision's, with the signed offset in minutes."""
    archive = Archive(spark, archive_path)
    crash_minutes = to_wall_clock_minutes("crash_day", "crash_time")
    vehicles = archive.silver(CRASH_DAY, CRASH_TIME).withColumn("moment", crash_minutes)
    crashes = archive.crashes(CRASH_DAY, CRASH_TIME).select(
        "collision_id", "crash_row_id", crash_minutes.alias("filed")
    )
    return (
        skew_join(vehicles, crashes, ["collision_id"])
        .filter("moment != filed")
        .selectExpr(
            "row_id",
            "unique_id",
            "collision_id",
            "crash_row_id",
            "moment - filed AS minutes_apart",
        )
    )
