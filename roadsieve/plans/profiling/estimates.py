"""Approximate profiles from mergeable sketches. Only bounded-size summaries are shuffled, never the raw values."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
    struct,
)

from roadsieve.datasets import CRASH_DAY, UNIQUE_ID, VEHICLE_AGE_SQL
from roadsieve.functions.text import tidy
from roadsieve.operators import bloom
from roadsieve.operators.conform import conform, labels, with_computed_columns
from roadsieve.operators.grouping import quantile, ranked_histogram
from roadsieve.operators.ordered import SLICE_COLUMN, with_running_aggregate
from roadsieve.plans.profiling.columns import normalized_values
from roadsieve.session import shuffle_partitions
from roadsieve.sources.archive import INCREMENTAL, VEHICLE_FIELDS, Archive
from roadsieve.sources.commits import CommitLog
from roadsieve.sources.lake import Lake

# 2^14 registers give HyperLogLog a standard error of 0.8%, in at most 16 KB.
_REGISTER_BITS = 14


def _group_for_partial_merge(df: DataFrame, key: str) -> GroupedData:
    """Group by ``key`` and a salt derived from the partition ID, as the first stage of a two-stage sketch merge.

    With a single stage, one task would have to merge a sketch from every input partition that contains the key.
    """
    salt = spark_partition_id() % shuffle_partitions(df.sparkSession)
    return df.withColumn("_share", salt).groupBy(key, "_share")


def distinct_estimates(spark: SparkSession, archive_path: str) -> DataFrame:
    """Return the exact count and approximate distinct count of non-null normalized values per file and raw column."""
    # Append a character so that empty strings are counted; the sketch would otherwise skip them.
    sketch_inputs = {
        f"_{name}": concat(tidy(name), lit(".")).cast("binary")
        for name in VEHICLE_FIELDS
    }
    values = with_computed_columns(
        Archive(spark, archive_path).table("bronze_vehicles"), sketch_inputs
    )
    sketch_structs = ", ".join(
        f"struct('{name}' AS column_name, count(_{name}) AS count, hll_sketch_agg(_{name}, {_REGISTER_BITS}) AS sketch)"
        for name in VEHICLE_FIELDS
    )
    return (
        _group_for_partial_merge(values, "file_id")
        .agg(expr(f"inline(array({sketch_structs}))"))
        .groupBy("file_id", "column_name")
        .agg(
            F.sum("count").alias("value_count"),
            expr("hll_sketch_estimate(hll_union_agg(sketch))"),
        )
        .toDF("file_id", "column_name", "value_count", "distinct_estimate")
    )


def age_quantiles(
    spark: SparkSession,
    archive_path: str,
    percents: Sequence[int] = (5, 25, 50, 75, 95),
) -> DataFrame:
    """Compute percentiles of vehicle age at the time of the crash per vehicle type, without interpolation.

    There are at most a few hundred distinct ages, so a histogram is both exact and smaller than a quantile sketch.
    """
    silver = Archive(spark, archive_path).silver(*labels("vehicle_type"), CRASH_DAY)
    percentile_structs = (
        struct(lit(percent), F.sum("frequency"), quantile("age", percent, 100))
        for percent in percents
    )
    return (
        ranked_histogram(
            silver.withColumn("age", expr(VEHICLE_AGE_SQL)), ["vehicle_type"], "age"
        )
        .groupBy("vehicle_type")
        .agg(inline(array(*percentile_structs)))
        .toDF("vehicle_type", "pct", "vehicles", "age_estimate")
    )


def frequent_values(
    spark: SparkSession,
    archive_path: str,
    columns: Sequence[str] = (
        "collision_id",
        "vehicle_id",
        "vehicle_make",
        "vehicle_model",
    ),
    min_share: float = 0.01,
) -> DataFrame:
    """Find the heavy hitters among each column's normalized values, such as placeholders, with estimated counts.

    Every value that makes up at least ``min_share`` of a column is reported, and none below half that share.
    """
    top_k = ceil(2 / min_share)
    # Tracking this many items keeps the count error below a tenth of min_share.
    max_items_tracked = 16 * top_k
    values = normalized_values(
        Archive(spark, archive_path).table("bronze_vehicles"), columns
    )
    return (
        _group_for_partial_merge(values, "column_name")
        .agg(
            expr(
                f"approx_top_k_accumulate(field_value, {max_items_tracked}) AS sketch"
            ),
            count("*").alias("count"),
        )
        .groupBy("column_name")
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            F.sum("count").alias("value_count"),
        )
        .selectExpr(
            "column_name",
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (field_value, count_estimate)",
            "value_count",
        )
        .filter(col("count_estimate") >= col("value_count") * (0.75 * min_share))
    )


def cumulative_keys(
    spark: SparkSession, archive_path: str, root: str | None = None
) -> DataFrame:
    """Estimate the per-file and cumulative distinct key counts for each non-empty file in ``bronze_files``.

    One sketch is persisted per file. Later runs scan only new files, and the cumulative estimates are computed
    from the stored sketches alone.
    """
    archive = Archive(spark, archive_path)
    path = Lake.at(spark, root).table("metrics/bronze", "key_sketches")
    sketch_log = CommitLog(
        spark, path, "file_id bigint, rows_read bigint, sketch binary"
    )
    files = archive.table("bronze_files").select("file_id", "modified_at")

    new_rows = archive.rows_of(files.join(sketch_log.read(), "file_id", "left_anti"))
    if not new_rows.isEmpty():
        sketch_log.append(
            _group_for_partial_merge(
                conform(new_rows, [UNIQUE_ID], keep=["file_id"]), "file_id"
            )
            .agg(
                count("*").alias("count"),
                hll_sketch_agg("unique_id", _REGISTER_BITS).alias("sketch"),
            )
            .groupBy("file_id")
            .agg(
                F.sum("count").alias("rows_read"),
                hll_union_agg("sketch").alias("sketch"),
            )
        )

    sketches_by_month = (
        sketch_log.read()
        .join(files, "file_id")
        .withColumn(SLICE_COLUMN, expr("trunc(date(modified_at), 'month')"))
    )
    cumulative_sketches = with_running_aggregate(
        sketches_by_month,
        "so_far",
        col("sketch"),
        ["modified_at", "file_id"],
        aggregate=hll_union_agg,
        combine=hll_union,
    )
    return cumulative_sketches.select(
        "file_id",
        "rows_read",
        hll_sketch_estimate("sketch").alias("file_keys"),
        hll_sketch_estimate("so_far").alias("cumulative_keys"),
    )


def screen_known_keys(
    spark: SparkSession, archive_path: str, root: str | None = None
) -> DataFrame:
    """Classify incremental records as definite inserts or possible updates, without joining to Silver.

    Silver's keys are stored as a Bloom filter, once per full snapshot. ``maybe_known`` is true for every existing key,
    with a false positive rate of about 0.1%.
    """
    archive = Archive(spark, archive_path)
    path = f"{Lake.at(spark, root).table('metrics/silver', 'known_keys')}/{archive.current_folder}"
    bloom_log = CommitLog(spark, path, bloom.SCHEMA)
    if not bloom_log.numbers():
        # The snapshot's raw row count is an upper bound on its key count and requires no parsing.
        bloom_log.append(
            bloom.build_bloom_filter(
                archive.silver(), "unique_id", archive.current_rows().count()
            )
        )

    incremental_rows = conform(
        archive.rows_of(archive.snapshots(INCREMENTAL)),
        [UNIQUE_ID],
        keep=["row_id", "file_id"],
    )
    return bloom.probe_bloom_filter(
        incremental_rows.filter("unique_id IS NOT NULL"),
        "unique_id",
        bloom_log.read(),
        "maybe_known",
    )
