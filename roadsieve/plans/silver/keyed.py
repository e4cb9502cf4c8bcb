"""Deduplicate Silver on its documented primary key and upsert incremental deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from roadsieve.datasets import CRASH_DAY, VEHICLES
from roadsieve.operators.grouping import latest_per_key
from roadsieve.operators.quality import has_route
from roadsieve.operators.rules import CLEAN, QUARANTINE
from roadsieve.session import cached, temporary_tables
from roadsieve.sources import parquet
from roadsieve.sources.archive import INCREMENTAL, Archive
from roadsieve.sources.commits import CommitLog, KeyedTable
from roadsieve.sources.lake import Lake

_RECORD_COLUMNS = (*VEHICLES.columns, "row_id", "file_id", "crash_day")
_REPLACED_TYPE = "struct<crash_day: date, vehicle_type: string>"
_SCHEMA = f"{VEHICLES.schema}, row_id bigint, file_id bigint, crash_day date, outcome string, replaced {_REPLACED_TYPE}"


def dedupe_by_key(
    spark: SparkSession, archive_path: str, root: str | None = None
) -> DataFrame:
    """Write the entire latest Silver record for each ``unique_id``, with the key's row count in ``copies``."""
    silver_df = (
        Archive(spark, archive_path).silver().select(*VEHICLES.columns, "row_id")
    )
    deduped_df = latest_per_key(silver_df, ["unique_id"], count("*").alias("copies"))
    return parquet.store(
        deduped_df, Lake.at(spark, root).table("silver", "vehicles_unique")
    )


class CurrentVehicles:
    """Table with one record per ``unique_id``, built from the latest full snapshot and later incremental deliveries.

    A merge writes only inserts and updates. ``replaced`` holds the previous values that aggregates need, so the
    table's commits also serve as a change feed. A new full snapshot starts a new table.
    """

    def __init__(self, archive: Archive, lake: Lake):
        self.archive = archive
        path = f"{lake.table('silver', 'vehicles_current')}/{archive.current_folder}"
        self.table = KeyedTable(lake.spark, path, _SCHEMA, "unique_id")
        self.merged_files = CommitLog(
            lake.spark, f"{path}/merged_files", "file_id bigint"
        )
        self.quarantine_path = lake.table("silver_quarantine", "vehicles_current")

    def store_base(self) -> None:
        """Write the latest Silver record for each key as version 0, unless that version already exists."""
        base_df = latest_per_key(
            self.archive.silver(CRASH_DAY).select(*_RECORD_COLUMNS), ["unique_id"]
        )
        self.table.create(
            base_df.selectExpr(
                "*", "'kept' AS outcome", f"NULL::{_REPLACED_TYPE} AS replaced"
            )
        )

    def pending_deliveries(self) -> DataFrame:
        """Return the incremental snapshots that are newer than the base snapshot and not yet merged."""
        deliveries = self.archive.snapshots(INCREMENTAL).filter(
            col("modified_at") > self.archive.current_time
        )
        return deliveries.join(self.merged_files.read(), "file_id", "left_anti")

    def merge(self, deliveries: DataFrame) -> None:
        """Upsert the clean records of the given catalog entries, and write quarantined records partitioned by file.

        The highest ``row_id`` takes precedence, so merges are idempotent and order-independent. Files are marked as
        merged last, so an interrupted merge restarts with the same files. Does nothing if ``deliveries`` is empty.
        """
        if deliveries.isEmpty():
            return
        with cached(
            self.archive.records(CRASH_DAY, rows=self.archive.rows_of(deliveries))
        ) as records:
            quarantine_df = records.filter(has_route(QUARANTINE)).drop("route")
            parquet.overwrite_dynamic_partitions(
                quarantine_df, self.quarantine_path, "file_id"
            )
            self.table.upsert(
                self.table.version() + 1, self.winners(records.filter(has_route(CLEAN)))
            )
        self.merged_files.append(deliveries.select("file_id"))

    def withdraw_all_but(self, records: DataFrame) -> None:
        """Delete every key that is absent from ``records``. Nothing is written if there are no keys to delete."""
        source_keys = self.table.aligned(
            records.select("unique_id").dropna().distinct()
        )
        with temporary_tables(records.sparkSession) as materialize_temp:
            deletes_df = materialize_temp(
                self.table.read().join(source_keys, "unique_id", "left_anti")
            )
            if not deletes_df.isEmpty():
                self.table.upsert(self.table.version() + 1, deletes_df, removed=True)

    def read(self) -> DataFrame:
        """Read the current records. ``outcome`` is ``kept``, ``updated`` or ``inserted``, relative to the base."""
        return self.table.read().drop("crash_day", "replaced")

    def winners(self, clean_df: DataFrame) -> DataFrame:
        """Return the latest incoming record for each key, if the key is new or the stored record is older."""
        existing_df = self.table.read(keys=clean_df).selectExpr(
            "unique_id",
            "row_id AS old_row_id",
            "outcome AS old_outcome",
            "struct(crash_day, vehicle_type) AS replaced",
        )
        return (
            self.table.aligned(
                latest_per_key(clean_df.select(*_RECORD_COLUMNS), ["unique_id"])
            )
            .join(existing_df, "unique_id", "left")
            .filter("old_row_id IS NULL OR row_id > old_row_id")
            .withColumn(
                "outcome",
                expr("if(old_outcome IN ('kept', 'updated'), 'updated', 'inserted')"),
            )
            .select(*_RECORD_COLUMNS, "outcome", "replaced")
        )


def upsert_increments(
    spark: SparkSession, archive_path: str, root: str | None = None
) -> DataFrame:
    """Upsert all pending deliveries into the keyed Silver table and return it."""
    vehicles = CurrentVehicles(Archive(spark, archive_path), Lake.at(spark, root))
    vehicles.store_base()
    vehicles.merge(vehicles.pending_deliveries())
    return vehicles.read()
