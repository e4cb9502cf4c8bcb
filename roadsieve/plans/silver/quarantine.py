"""Track and repair quarantined records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lit, max_by, when

from roadsieve.datasets import VEHICLES
from roadsieve.operators.grouping import latest_per_key
from roadsieve.operators.quality import has_route
from roadsieve.operators.rules import CLEAN, DISCARD, QUARANTINE
from roadsieve.operators.skew import (
    materialize_for_size_estimate,
    prefilter_by_keys,
    skew_join,
)
from roadsieve.sources.archive import FULL, Archive
from roadsieve.sources.commits import CommitLog
from roadsieve.sources.lake import Lake

_RECORD_COLUMNS = ("row_id", *VEHICLES.columns)
_SCHEMA = f"row_id bigint, {VEHICLES.schema}"


def quarantine_resolution(spark: SparkSession, archive_path: str) -> DataFrame:
    """Return each key whose latest record in any full snapshot was quarantined, with its status in the latest one.

    The status is ``fixed``, ``open``, ``discarded`` or, if the key was deleted at the source, ``gone``.
    """
    archive = Archive(spark, archive_path)
    files = archive.snapshots(FULL).selectExpr(
        "file_id", "date(modified_at) AS delivered_on"
    )
    records = archive.records(rows=archive.rows_of(files)).filter(
        "unique_id IS NOT NULL"
    )
    # Aggregate boolean flags instead of the route string so that Spark can use a hash aggregation.
    route_flags = records.groupBy("unique_id", "file_id").agg(
        max_by(has_route(QUARANTINE), "row_id").alias("quarantined"),
        max_by(has_route(DISCARD), "row_id").alias("discarded"),
    )
    status = expr(
        "CASE WHEN quarantined THEN 'open' WHEN discarded THEN 'discarded' ELSE 'fixed' END"
    )
    return (
        skew_join(
            route_flags.filter(col("quarantined") | archive.is_current),
            files,
            ["file_id"],
        )
        .groupBy("unique_id")
        .agg(
            count_if("quarantined").alias("snapshots_quarantined"),
            expr("min(delivered_on) FILTER (WHERE quarantined) AS first_quarantined"),
            expr("max(delivered_on) FILTER (WHERE quarantined) AS last_quarantined"),
            coalesce(F.max(when(archive.is_current, status)), lit("gone")).alias(
                "status"
            ),
        )
        .filter("snapshots_quarantined > 0")
    )


class RepairableSilver:
    """Silver and quarantine tables for the latest full snapshot, with support for moving repaired records to Silver.

    Each repair makes three commits in order: its decisions, the repaired records and the remaining quarantine.
    An interrupted repair reruns with the same commit number and decisions, so no record is duplicated or lost.
    After the first repair, nothing is written unless at least one record can be repaired.
    """

    def __init__(self, archive: Archive, lake: Lake):
        def open_commit_log(layer: str, name: str, schema: str) -> CommitLog:
            return CommitLog(
                lake.spark,
                f"{lake.table(layer, name)}/{archive.current_folder}",
                schema,
            )

        self.archive = archive
        self.silver = open_commit_log("silver", "vehicles_repaired", _SCHEMA)
        self.quarantine = open_commit_log(
            "silver_quarantine", "vehicles_repaired", f"{_SCHEMA}, dq_reasons string"
        )
        self.decisions = open_commit_log(
            "metrics/silver",
            "vehicle_repairs",
            f"{self.quarantine.schema}, new_year bigint, donor_row_id bigint",
        )

    def store_snapshot(self) -> None:
        """Write the snapshot's clean and quarantined records, unless they are already committed."""
        records = self.archive.records(rows=self.archive.current_rows())
        self.silver.commit(0, records.filter(has_route(CLEAN)).select(*_RECORD_COLUMNS))
        self.quarantine.commit(
            0,
            records.filter(has_route(QUARANTINE)).select(
                *_RECORD_COLUMNS, "dq_reasons"
            ),
        )

    def repair(self) -> None:
        """Set each quarantined record's year from its key's latest clean record in any delivery, if one exists."""
        version = self.quarantine.numbers()[-1] + 1
        quarantine_df = self.quarantine.read_latest()
        year_lookup = (
            prefilter_by_keys(self.archive.clean_records(), quarantine_df, "unique_id")
            .groupBy("unique_id")
            .agg(
                max_by("vehicle_year", "row_id").alias("new_year"),
                F.max("row_id").alias("donor_row_id"),
            )
        )
        decisions = skew_join(
            quarantine_df,
            materialize_for_size_estimate(year_lookup),
            ["unique_id"],
            "left",
        )
        if (
            version > 1
            and not self.decisions.has(version)
            and decisions.filter("donor_row_id IS NOT NULL").isEmpty()
        ):
            return
        self.decisions.commit(version, decisions)

        committed = self.decisions.read([version])
        repaired = committed.filter("donor_row_id IS NOT NULL").withColumn(
            "vehicle_year", col("new_year")
        )
        self.silver.commit(version, repaired.select(*_RECORD_COLUMNS))
        self.quarantine.commit(
            version,
            committed.filter("donor_row_id IS NULL").select(
                *_RECORD_COLUMNS, "dq_reasons"
            ),
        )

    def outcomes(self) -> DataFrame:
        """Return the latest repair decision for each record quarantined in the snapshot."""
        decisions = latest_per_key(
            self.decisions.read_numbered(self.decisions.numbers()),
            ["row_id"],
            order="commit",
        )
        return decisions.selectExpr(
            "row_id",
            "unique_id",
            "collision_id",
            "vehicle_year AS old_year",
            "new_year",
            "donor_row_id",
            f"if(donor_row_id IS NULL, '{QUARANTINE}', '{CLEAN}') AS route",
        )


def repair_from_history(
    spark: SparkSession, archive_path: str, root: str | None = None
) -> DataFrame:
    """Move quarantined records to Silver if another delivery has a valid year, and return each record's outcome."""
    tables = RepairableSilver(Archive(spark, archive_path), Lake.at(spark, root))
    tables.store_snapshot()
    tables.repair()
    return tables.outcomes()
