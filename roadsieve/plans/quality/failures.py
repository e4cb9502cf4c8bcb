"""Break down and sample the records that fail data quality rules."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, when, xxhash64

from roadsieve.datasets import INVALID_YEAR, MISSING_ID
from roadsieve.functions.text import is_missing_marker, trim
from roadsieve.operators.conform import RAW, Field, labels
from roadsieve.operators.grouping import top_per_group
from roadsieve.operators.quality import has_reason, has_route, route_counts
from roadsieve.operators.rules import CLEAN, DISCARD, QUARANTINE, ROUTES
from roadsieve.session import materialize
from roadsieve.sources.archive import Archive


def scorecard_by_file(spark: SparkSession, archive_path: str) -> DataFrame:
    """Return route totals, reason counts and the share of clean records for each non-empty file."""
    archive = Archive(spark, archive_path)
    counts = (
        archive.records()
        .groupBy("file_id")
        .agg(
            count("*").alias("rows_read"),
            *route_counts(*ROUTES),
            count_if(has_reason(INVALID_YEAR)).alias("invalid_year_rows"),
            count_if(has_reason(INVALID_YEAR) & has_reason(MISSING_ID)).alias(
                "both_reasons_rows"
            ),
        )
    )
    files = archive.table("bronze_files").select("file_id", "folder", "file_name")
    return files.join(counts, "file_id", "right").withColumn(
        "clean_share", expr("clean_rows / rows_read")
    )


def quality_by_segment(spark: SparkSession, archive_path: str) -> DataFrame:
    """Compute failure rates by vehicle type and registration state, with subtotals marked by a null label.

    The cube runs on pre-aggregated segment counts to avoid expanding every record into four grouping sets.
    """
    segment_columns = ["vehicle_type", "state_registration"]
    counts = (
        Archive(spark, archive_path)
        .records(*labels(*segment_columns))
        .groupBy(*segment_columns)
        .agg(count("*").alias("rows_read"), *route_counts(QUARANTINE, DISCARD))
    )
    return (
        counts.cube(*segment_columns)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("rows_read", "quarantine_rows", "discard_rows")
            )
        )
        .withColumn(
            "failure_rate", expr("(quarantine_rows + discard_rows) / rows_read")
        )
    )


def discarded_records(spark: SparkSession, archive_path: str) -> DataFrame:
    """List discarded records, which a run only counts, with their raw IDs and failure causes for the supplier."""

    def classify_missing(column: str) -> Column:
        return when(col(column).isNull(), "absent").when(
            is_missing_marker(column), "marker"
        )

    raw_id_fields = [
        Field("raw_unique_id", RAW, "unique_id"),
        Field("raw_collision_id", RAW, "collision_id"),
    ]
    unique_id_cause = (
        classify_missing("raw_unique_id")
        .when(trim("raw_unique_id") == "", "blank")
        .when(col("unique_id").isNull(), "not_integer")
    )
    discarded = (
        Archive(spark, archive_path).records(*raw_id_fields).filter(has_route(DISCARD))
    )
    return discarded.select(
        "row_id",
        "file_id",
        "raw_unique_id",
        "raw_collision_id",
        "dq_reasons",
        unique_id_cause.otherwise("ok").alias("unique_id_cause"),
        classify_missing("raw_collision_id")
        .otherwise("ok")
        .alias("collision_id_cause"),
    )


def review_sample(
    spark: SparkSession, archive_path: str, per_stratum: int = 20, seed: int = 0
) -> DataFrame:
    """Uniformly sample failed records for manual review, stratified by file and combination of reasons.

    Records are ranked by a hash of their ``row_id``, so the sample is deterministic for a given seed and dataset.
    """
    group_keys = ["file_id", "dq_reasons"]
    failed = materialize(
        Archive(spark, archive_path)
        .records()
        .filter(~has_route(CLEAN))
        .select("row_id", *group_keys)
    )
    sample = top_per_group(
        failed,
        group_keys,
        [xxhash64("row_id", lit(seed)), col("row_id")],
        per_stratum,
        "draw",
    )
    stratum_sizes = failed.groupBy(*group_keys).agg(count("*").alias("stratum_rows"))
    return sample.join(stratum_sizes, group_keys).select(
        "row_id", *group_keys, "stratum_rows"
    )
