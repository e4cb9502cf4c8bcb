"""Header checks that run on the file catalog without parsing any records."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import expr, lead

from roadsieve.datasets import VEHICLES
from roadsieve.functions.quoting import literal
from roadsieve.operators.grouping import top_per_group
from roadsieve.sources.archive import Archive, newest_first

# Catalog headers are never quoted, so splitting on commas is safe. A null header yields an empty array.
HEADER_NAMES_SQL = "coalesce(split(header_line, ','), array())"
MISSING_NAMES_SQL = f"array_except(array({', '.join(map(literal, VEHICLES.header_names))}), {HEADER_NAMES_SQL})"


def preflight_check(spark: SparkSession, archive_path: str) -> DataFrame:
    """Report the snapshot a run would load from each landing folder, its record count and missing required columns.

    ``status`` is ``ready``, ``missing_columns`` or, for a folder without a snapshot, ``no_csv``.
    """
    archive = Archive(spark, archive_path)
    latest_snapshots = top_per_group(
        archive.snapshots(), ["folder"], newest_first(), 1, "age"
    )
    file_ids = (
        archive.table("bronze_vehicles")
        .select("file_id")
        .union(archive.table("bronze_lines").select("file_id"))
    )
    check_results = latest_snapshots.join(
        file_ids.groupBy("file_id").count(), "file_id", "left"
    ).selectExpr(
        "folder",
        f"if(size({MISSING_NAMES_SQL}) = 0, 'ready', 'missing_columns') AS status",
        "file_id",
        "file_name",
        f"array_join({MISSING_NAMES_SQL}, ',') AS missing_columns",
        "coalesce(count, 0) AS record_count",
    )
    folders = archive.table("bronze_files").select("folder").distinct()
    return folders.join(check_results, "folder", "left").fillna({"status": "no_csv"})


def header_drift(spark: SparkSession, archive_path: str) -> DataFrame:
    """Return snapshots whose header differs from the previous one in the folder, with the added and removed columns.

    Both lists are empty if columns were only reordered or duplicated.
    """
    recency_window = Window.partitionBy("folder").orderBy(*newest_first())
    return (
        Archive(spark, archive_path)
        .snapshots()
        .withColumn("names", expr(HEADER_NAMES_SQL))
        .withColumns(
            {
                f"previous_{column}": lead(column).over(recency_window)
                for column in ("file_id", "names")
            }
        )
        .filter("names != previous_names")
        .selectExpr(
            "file_id",
            "folder",
            "previous_file_id",
            "sort_array(array_except(names, previous_names)) AS added_columns",
            "sort_array(array_except(previous_names, names)) AS removed_columns",
        )
    )
