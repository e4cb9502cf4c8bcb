"""Delivery-level quality checks: distribution drift, reporting lag, duplicate files and type mismatches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, first, min_by

from roadsieve.datasets import CRASH_DAY, UNIQUE_ID
from roadsieve.functions.text import is_missing_marker, label
from roadsieve.operators.conform import conform, infer_value_type
from roadsieve.operators.grouping import melt, most_frequent, quantile, ranked_histogram
from roadsieve.operators.skew import materialize_for_size_estimate, skew_join
from roadsieve.session import materialize
from roadsieve.sources.archive import INCREMENTAL, VEHICLE_FIELDS, Archive

_DRIFT_COLUMNS = ("vehicle_type", "vehicle_make", "vehicle_year")


def distribution_drift(spark: SparkSession, archive_path: str) -> DataFrame:
    """Measure each delivery's drift in vehicle type, make and year against the latest full snapshot.

    ``distance`` is the total variation distance between the two label distributions, from 0 (identical) to 1
    (disjoint). It equals the sum of the positive differences in label share between delivery and baseline, so labels
    absent from a delivery need not be joined. ``unseen_rows`` counts records whose label is not in the baseline.
    """
    archive = Archive(spark, archive_path)
    raw_df = archive.rows_of(
        archive.snapshots().filter((col("folder") == INCREMENTAL) | archive.is_current)
    )
    melted = melt(raw_df, _DRIFT_COLUMNS, keep=["file_id"]).withColumn(
        "label", label("field_value")
    )
    counts = materialize(melted.groupBy("file_id", "column_name", "label").count())
    sizes = (
        counts.filter(col("column_name") == _DRIFT_COLUMNS[0])
        .groupBy("file_id")
        .agg(F.sum("count").alias("size"))
    )
    distributions = skew_join(counts, materialize_for_size_estimate(sizes), ["file_id"])

    baseline = distributions.filter(archive.is_current).selectExpr(
        "column_name", "label", "count AS usual"
    )
    baseline_size = sizes.filter(archive.is_current).select(F.max("size")).scalar()
    excess_filter = "FILTER (WHERE count / size > coalesce(usual, 0) / usual_size)"
    return (
        distributions.filter(~archive.is_current)
        .join(baseline, ["column_name", "label"], "left")
        .withColumn("usual_size", baseline_size)
        .filter("usual_size IS NOT NULL")
        .groupBy("file_id", "column_name", "size", "usual_size")
        .agg(
            expr(
                f"nvl(sum(count) {excess_filter}, 0) / size - nvl(sum(usual) {excess_filter}, 0) / usual_size AS distance"
            ),
            expr("sum(if(usual IS NULL, count, 0)) AS unseen_rows"),
        )
        .drop("size", "usual_size")
    )


def reporting_lag(
    spark: SparkSession, archive_path: str, late_after_days: int = 30
) -> DataFrame:
    """Summarize the lag in days from crash to arrival for the keys first seen in each delivery."""
    archive = Archive(spark, archive_path)
    first_arrivals = (
        conform(
            archive.table("bronze_vehicles"),
            [UNIQUE_ID, CRASH_DAY],
            keep=["row_id", "file_id"],
        )
        .filter("unique_id IS NOT NULL")
        .groupBy("unique_id")
        .agg(
            min_by("file_id", "row_id").alias("file_id"),
            min_by("crash_day", "row_id").alias("crash_day"),
        )
    )
    lags = (
        first_arrivals.groupBy("file_id", "crash_day")
        .count()
        .join(archive.snapshots(INCREMENTAL), "file_id")
        .withColumn("lag", expr("datediff(date(modified_at), crash_day)"))
    )
    return (
        ranked_histogram(lags, ["file_id"], "lag", weight="count")
        .groupBy("file_id")
        .agg(
            F.sum("frequency").alias("new_records"),
            quantile("lag", 1, 2).alias("median_lag"),
            quantile("lag", 9, 10).alias("p90_lag"),
            F.max("lag").alias("max_lag"),
            expr(f"sum(if(lag > {late_after_days:d}, frequency, 0)) AS late_records"),
        )
    )


def resent_files(spark: SparkSession, archive_path: str) -> DataFrame:
    """Find cataloged files that exactly duplicate an earlier file, ignoring record order and file name.

    Files are compared by row count and the sum of their 64-bit record hashes, which avoids shuffling the records.
    """
    archive = Archive(spark, archive_path)
    # xxhash64 skips nulls, so include a null flag for each column.
    record_hash = (
        f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in VEHICLE_FIELDS)})"
    )
    fingerprints = (
        archive.table("bronze_vehicles")
        .groupBy("file_id")
        .agg(
            count("*").alias("rows_read"),
            expr(f"sum(cast({record_hash} AS decimal(28, 0))) AS fingerprint"),
        )
    )
    window = Window.partitionBy("rows_read", "fingerprint").orderBy(
        "modified_at", "file_id"
    )
    return (
        fingerprints.join(archive.table("bronze_files"), "file_id")
        .select(
            "file_id",
            "file_name",
            first("file_id").over(window).alias("original_file_id"),
            "rows_read",
        )
        .filter("file_id != original_file_id")
    )


def misfilled_columns(
    spark: SparkSession,
    archive_path: str,
    columns: Sequence[str] = (
        "unique_id",
        "crash_date",
        "crash_time",
        "vehicle_make",
        "vehicle_model",
        "vehicle_year",
    ),
    min_share: float = 0.2,
) -> DataFrame:
    """Find columns in each file with a high share of type mismatches, e.g. because two columns are swapped.

    Each value's type is inferred as ``integer``, ``day``, ``time`` or ``text``. ``usual_kind`` is the column's most
    frequent type across the archive. Any other type making up at least ``min_share`` of a file's values is reported.
    """
    melted = melt(
        Archive(spark, archive_path).table("bronze_vehicles"), columns, keep=["file_id"]
    )
    inferred = melted.filter(~is_missing_marker("field_value")).withColumn(
        "kind", infer_value_type("field_value")
    )
    counts = materialize(inferred.groupBy("file_id", "column_name", "kind").count())
    total_counts = counts.groupBy("column_name", "kind").agg(
        F.sum("count").alias("count")
    )
    expected_types = total_counts.groupBy("column_name").agg(
        most_frequent("kind", "count").alias("usual_kind")
    )
    return (
        counts.withColumn(
            "share",
            col("count")
            / F.sum("count").over(Window.partitionBy("file_id", "column_name")),
        )
        .filter(col("share") >= min_share)
        .join(expected_types, "column_name")
        .filter("kind != usual_kind")
        .selectExpr(
            "file_id",
            "column_name",
            "usual_kind",
            "kind AS found_kind",
            "share AS found_share",
        )
    )
