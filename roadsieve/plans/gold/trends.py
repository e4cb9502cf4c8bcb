"""Aggregate Silver by year, month, weekday and hour. Records are not deduplicated."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    expr,
    lit,
    trunc,
    weekday,
    when,
    year,
)

from roadsieve.datasets import CRASH_DAY, CRASH_TIME, VEHICLE_AGE_SQL
from roadsieve.functions.temporal import extract_hour
from roadsieve.functions.text import UNKNOWN
from roadsieve.operators.conform import Field, labels
from roadsieve.operators.grouping import (
    median,
    most_frequent,
    ranked_histogram,
    top_per_group,
)
from roadsieve.operators.skew import materialize_for_size_estimate
from roadsieve.session import materialize
from roadsieve.session import materialize
from roadsieve.sources.archive import Archive


def _silver_with_crash_year(archive: Archive, *fields: Field) -> DataFrame:
    return archive.silver(CRASH_DAY, *fields).withColumn(
        "crash_year", year("crash_day")
    )


def _silver_with_known_crash_year(archive: Archive, *fields: Field) -> DataFrame:
    return _silver_with_crash_year(archive, *fields).filter("crash_year IS NOT NULL")


def _with_total(counts: DataFrame, period_column: str) -> DataFrame:
    """Add ``total``, the sum of ``vehicles`` per period. Uses a join, as a window would put each period in one task."""
    totals = counts.groupBy(period_column).agg(F.sum("vehicles").alias("total"))
    # Safe to broadcast: crash dates range from 1900 to 2099, so there are at most 2,400 totals.
    return counts.join(broadcast(totals), period_column)


def yearly_metrics(spark: SparkSession, archive_path: str) -> DataFrame:
    """Compute vehicle and collision counts, exact mean and median age, and year-over-year change per crash year.

    Records without a crash day are grouped under a null year.
    """
    parsed = _silver_with_crash_year(Archive(spark, archive_path))
    silver = materialize(
        parsed.selectExpr("crash_year", "collision_id", f"{VEHICLE_AGE_SQL} AS age")
    )
    counts = silver.groupBy("crash_year").agg(
        count("*").alias("vehicles"), count_distinct("collision_id").alias("collisions")
    )
    age_stats = (
        ranked_histogram(silver, ["crash_year"], "age")
        .groupBy("crash_year")
        .agg(
            expr("sum(age * frequency) / sum(frequency) AS mean_age"),
            median("age").alias("median_age"),
        )
    )
    # An unpartitioned window is safe here: there is one row per year, for at most 200 years.
    previous_year_window = Window.orderBy("crash_year").rangeBetween(-1, -1)
    yoy_change = when(
        col("crash_year").isNotNull(),
        col("vehicles") - F.max("vehicles").over(previous_year_window),
    )
    return counts.join(age_stats, "crash_year", "left").withColumn(
        "vehicles_change", yoy_change
    )


def driver_profile(spark: SparkSession, archive_path: str) -> DataFrame:
    """Count vehicles per crash year, driver sex and licence status, with the most frequent contributing factor."""
    group_columns = ["crash_year", "driver_sex", "driver_license_status"]
    factor_columns = ["contributing_factor_1", "contributing_factor_2"]
    silver = _silver_with_known_crash_year(
        Archive(spark, archive_path), *labels(*group_columns[1:], *factor_columns)
    )
    # Explode each record into one row per distinct known factor, plus a null-factor row used to count the group size.
    exploded_factor = expr(
        f"explode(array_except(array(NULL, {', '.join(factor_columns)}), array('{UNKNOWN}'))) AS factor"
    )
    profiles = (
        silver.select(*group_columns, exploded_factor)
        .groupBy(*group_columns, "factor")
        .agg(count("*").alias("records"), count("factor").alias("citations"))
        .groupBy(*group_columns)
        .agg(
            F.max("records").alias("vehicles"),
            most_frequent("factor", "citations").alias("top_factor"),
            F.max("citations").alias("top_factor_vehicles"),
        )
    )
    return _with_total(
        materialize_for_size_estimate(profiles), "crash_year"
    ).selectExpr(
        *group_columns,
        "vehicles",
        "vehicles / total AS year_share",
        "top_factor",
        "top_factor_vehicles",
    )


def vehicle_type_trends(spark: SparkSession, archive_path: str) -> DataFrame:
    """Compute each vehicle type's monthly count and share, trailing 12-month total and count a year earlier."""
    counts = (
        _silver_with_known_crash_year(
            Archive(spark, archive_path), *labels("vehicle_type")
        )
        .groupBy("vehicle_type", trunc("crash_day", "month").alias("crash_month"))
        .agg(count("*").alias("vehicles"))
    )
    month_window = Window.partitionBy("vehicle_type").orderBy("month_number")
    return (
        _with_total(counts, "crash_month")
        .withColumn("month_number", expr("year(crash_month) * 12 + month(crash_month)"))
        .select(
            "vehicle_type",
            "crash_month",
            "vehicles",
            expr("vehicles / total AS month_share"),
            F.sum("vehicles")
            .over(month_window.rangeBetween(-11, 0))
            .alias("trailing_year"),
            coalesce(
                F.sum("vehicles").over(month_window.rangeBetween(-12, -12)), lit(0)
            ).alias("year_earlier"),
        )
    )


def top_makes_by_year(
    spark: SparkSession, archive_path: str, per_year: int = 10
) -> DataFrame:
    """Return each year's top makes by vehicle count, with their rank among all makes in the previous year.

    The previous rank is computed by counting the makes ranked at or above each one, to avoid sorting the long tail.
    """
    counts = materialize(
        _silver_with_known_crash_year(
            Archive(spark, archive_path), *labels("vehicle_make")
        )
        .filter(col("vehicle_make") != UNKNOWN)
        .groupBy("crash_year", "vehicle_make")
        .agg(count("*").alias("vehicles"))
    )
    top_makes = top_per_group(
        counts,
        ["crash_year"],
        [desc("vehicles"), asc("vehicle_make")],
        per_year,
        "make_rank",
    )
    join_keys = ["crash_year", "vehicle_make"]
    previous_year = counts.selectExpr(
        "crash_year + 1 AS crash_year",
        "vehicle_make",
        "struct(-vehicles, vehicle_make) AS standing",
    )
    # Safe to broadcast: at most per_year makes for each of at most 200 years.
    top_make_sort_keys = previous_year.join(
        broadcast(top_makes), join_keys, "left_semi"
    )
    previous_ranks = (
        previous_year.selectExpr("crash_year", "standing AS rival")
        .join(broadcast(top_make_sort_keys), "crash_year")
        .filter("rival <= standing")
        .groupBy(*join_keys)
        .agg(count("*").cast("int").alias("previous_rank"))
    )
    return top_makes.join(previous_ranks, join_keys, "left").select(
        "crash_year", "make_rank", "vehicle_make", "vehicles", "previous_rank"
    )


def hour_weekday_profile(spark: SparkSession, archive_path: str) -> DataFrame:
    """Count vehicles and collisions for all 168 hours of the week, in local time. Weekday 1 is Monday."""
    silver = _silver_with_known_crash_year(
        Archive(spark, archive_path), CRASH_TIME
    ).filter("crash_time IS NOT NULL")
    counts = silver.groupBy(
        (weekday("crash_day") * 24 + extract_hour("crash_time")).alias("id")
    ).agg(
        count("*").alias("vehicles"), count_distinct("collision_id").alias("collisions")
    )
    all_hours = (
        spark.range(7 * 24, numPartitions=1).join(counts, "id", "left").fillna(0)
    )
    return all_hours.selectExpr(
        "int(id DIV 24) + 1 AS crash_weekday",
        "int(id % 24) AS crash_hour",
        "vehicles",
        "collisions",
    )
