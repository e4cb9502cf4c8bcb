"""Silver Parquet tables, partitioned by run date for browsing and by crash year for selective reloads."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, expr, lit

from roadsieve.datasets import CRASH_DAY, VEHICLES
from roadsieve.functions.temporal import is_iso_day
from roadsieve.sources import parquet
from roadsieve.sources.archive import FULL, Archive
from roadsieve.sources.lake import Lake

log = logging.getLogger(__name__)


def preview(lake: Lake, num_rows: int = 10) -> DataFrame:
    """Return the first rows of the Silver table, sorted by all columns for a deterministic result."""
    return (
        lake.read_silver()
        .orderBy(*map(asc_nulls_last, lake.dataset.columns))
        .limit(num_rows)
    )


def preview_silver(
    spark: SparkSession, archive_path: str, root: str | None = None, num_rows: int = 10
) -> DataFrame:
    """Preview the lake's Silver table, first creating it from the archive if it does not exist."""
    archive = Archive(spark, archive_path)
    lake = Lake.at(spark, root)
    if not parquet.is_written(spark, lake.table("silver")):
        run_date = lit(archive.as_of.isoformat()).alias("run_date")
        lake.write_silver(archive.silver().select(*VEHICLES.columns, run_date))
    return preview(lake, num_rows)


def store_feed_by_run_date(
    spark: SparkSession, archive_path: str, root: str | None = None
) -> DataFrame:
    """Write the typed feed partitioned by the supplier's batch date, and read the whole table back.

    The date becomes a partition directory name, so rows without a valid ``YYYY-MM-DD`` date are dropped.
    """
    valid_df = (
        Archive(spark, archive_path)
        .table("typed_vehicles")
        .filter(is_iso_day("run_date"))
    )
    path = Lake.at(spark, root).table("silver", "vehicle_feed")
    return parquet.store(valid_df.hint("rebalance", "run_date"), path, ["run_date"])


class SilverByYear:
    """Table of clean records partitioned by crash year. Records without a crash date are excluded."""

    COLUMNS = ("row_id", "file_id", *VEHICLES.columns)
    SCHEMA = f"row_id bigint, file_id bigint, {VEHICLES.schema}, crash_year int"

    def __init__(self, lake: Lake):
        self.spark = lake.spark
        self.path = lake.table("silver", "vehicles_by_crash_year")

    def load(self, records: DataFrame, year: int | None = None) -> int:
        """Overwrite the whole table, or only the partition for ``year``, even if no records match it.

        Returns the number of records without a crash date, counted during the write.
        """
        observation = Observation()
        df = records.select(*self.COLUMNS, F.year("crash_day").alias("crash_year"))
        undated_metric = expr("count_if(crash_year IS NULL) AS undated")
        if year is None:
            rebalanced_df = df.hint("rebalance", "crash_year").observe(
                observation, undated_metric
            )
            parquet.overwrite_table(
                rebalanced_df.filter("crash_year IS NOT NULL"),
                self.path,
                ["crash_year"],
            )
        else:
            partition_df = df.observe(observation, undated_metric).filter(
                col("crash_year") == year
            )
            parquet.overwrite_partition(
                partition_df, self.path, "crash_year", int(year)
            )
        undated_count = observation.get["undated"]
        log.info(
            "%d clean records have no crash day and were not stored", undated_count
        )
        return undated_count

    def read(self) -> DataFrame:
        return parquet.read_table(self.spark, self.path, self.SCHEMA)


def reload_crash_year(
    spark: SparkSession, archive_path: str, root: str | None = None, year: int = 2024
) -> DataFrame:
    """Reload one crash year from the latest full snapshot and return the table.

    If the table does not exist, it is first built from the oldest full snapshot.
    """
    archive = Archive(spark, archive_path)
    table = SilverByYear(Lake.at(spark, root))
    if not parquet.is_written(spark, table.path):
        oldest = (
            archive.snapshots(FULL)
            .orderBy("modified_at", desc("file_name"), desc("file_id"))
            .limit(1)
        )
        table.load(archive.clean_records(CRASH_DAY, rows=archive.rows_of(oldest)))
    table.load(archive.silver(CRASH_DAY), year)
    return table.read()
