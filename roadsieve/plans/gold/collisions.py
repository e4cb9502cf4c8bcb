"""Gold tables and aggregates over vehicles and their collisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, expr, sort_array

from roadsieve.datasets import (
    CRASH_DAY,
    OCCUPANTS,
    PERSONS_INJURED,
    PLAUSIBLE_OCCUPANTS_SQL,
    UNLINKED_COLLISION_IDS,
    VEHICLE_AGE_SQL,
)
from roadsieve.operators.conform import Field, labels
from roadsieve.operators.grouping import latest_per_key
from roadsieve.operators.skew import materialize_for_size_estimate, skew_join
from roadsieve.session import materialize
from roadsieve.sources import parquet
from roadsieve.sources.archive import Archive
from roadsieve.sources.lake import Lake

# Skew threshold: the self-join for a collision with this many distinct vehicle types is split across tasks.
_MANY_TYPES = 100


def vehicle_crash_table(
    spark: SparkSession, archive_path: str, root: str | None = None
) -> DataFrame:
    """Write one row per Silver record, enriched with its collision's details and vehicle count."""
    archive = Archive(spark, archive_path)
    vehicles = materialize(
        archive.silver(*labels("vehicle_type", "vehicle_make"), CRASH_DAY)
    )
    # Aggregate and join back, because a window would put all vehicles of a collision id into one task.
    vehicle_counts = vehicles.groupBy("collision_id").agg(
        count("*").alias("collision_vehicles")
    )
    collisions = vehicle_counts.join(
        archive.crashes(Field("district"), PERSONS_INJURED), "collision_id", "left"
    )
    enriched = skew_join(
        vehicles,
        materialize_for_size_estimate(collisions),
        ["collision_id"],
        counted_in="collision_vehicles",
    ).selectExpr(
        "row_id",
        "unique_id",
        "collision_id",
        "vehicle_type",
        "vehicle_make",
        "vehicle_year",
        "crash_day",
        f"{VEHICLE_AGE_SQL} AS vehicle_age",
        "crash_row_id",
        "district",
        "persons_injured",
        "collision_vehicles",
    )
    return parquet.store(
        enriched, Lake.at(spark, root).table("gold", "vehicle_crashes")
    )


def collision_summary(spark: SparkSession, archive_path: str) -> DataFrame:
    """Aggregate vehicle counts, years, occupants and types per collision id, using the latest record per key."""
    silver = Archive(spark, archive_path).silver(
        *labels("vehicle_type"), CRASH_DAY, OCCUPANTS
    )
    return (
        latest_per_key(silver.drop("file_id", "vehicle_make"), ["unique_id"])
        .groupBy("collision_id")
        .agg(
            count("*").alias("vehicles"),
            F.min("crash_day").alias("first_crash_day"),
            F.min("vehicle_year").alias("oldest_year"),
            F.max("vehicle_year").alias("newest_year"),
            F.sum(expr(PLAUSIBLE_OCCUPANTS_SQL)).alias("occupants"),
            sort_array(collect_set("vehicle_type")).alias("vehicle_types"),
        )
    )


def vehicle_type_pairs(spark: SparkSession, archive_path: str) -> DataFrame:
    """Count collisions and vehicle pairs for each unordered pair of vehicle types.

    Vehicle pairs are never enumerated. Their number is derived from each collision's count per type: m * n for two
    different types, and n choose 2 for the same type.
    """
    silver = Archive(spark, archive_path).silver(*labels("vehicle_type"))
    vehicles = latest_per_key(
        silver.select("unique_id", "row_id", "collision_id", "vehicle_type"),
        ["unique_id"],
    )
    linked_vehicles = vehicles.filter(
        ~col("collision_id").isin(*UNLINKED_COLLISION_IDS)
    )
    type_counts = materialize_for_size_estimate(
        linked_vehicles.groupBy("collision_id", "vehicle_type").count()
    )
    left = type_counts.toDF("collision_id", "type_a", "m")
    right = type_counts.toDF("collision_id", "type_b", "n")
    return (
        skew_join(
            left, right, ["collision_id"], hot_rows=_MANY_TYPES, spread_by="type_a"
        )
        .filter("type_a < type_b OR (type_a = type_b AND n > 1)")
        .groupBy("type_a", "type_b")
        .agg(
            count("*").alias("collisions"),
            expr("sum(if(type_a = type_b, n * (n - 1) DIV 2, m * n)) AS vehicle_pairs"),
        )
    )


def injury_rates(spark: SparkSession, archive_path: str) -> DataFrame:
    """Compute the share of vehicles involved in a collision with injuries, by vehicle type and age band.

    Vehicles with no matching collision, or whose collision has no valid injury count, are excluded.
    """
    archive = Archive(spark, archive_path)
    age_band_sql = """CASE
        WHEN age IS NULL THEN 'unknown'
        WHEN age < 5 THEN 'under_5'
        WHEN age < 10 THEN '5_to_9'
        WHEN age < 20 THEN '10_to_19'
        ELSE '20_plus'
    END"""
    vehicles = archive.silver(*labels("vehicle_type"), CRASH_DAY).withColumn(
        "age", expr(VEHICLE_AGE_SQL)
    )
    crashes = archive.crashes(PERSONS_INJURED).filter("persons_injured >= 0")
    return (
        skew_join(vehicles, crashes, ["collision_id"])
        .groupBy("vehicle_type", expr(age_band_sql).alias("age_band"))
        .agg(
            count("*").alias("vehicles"),
            expr("count_if(persons_injured > 0) AS injury_vehicles"),
        )
        .withColumn("injury_rate", expr("injury_vehicles / vehicles"))
    )
