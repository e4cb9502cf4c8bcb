"""Gold counts maintained incrementally from the keyed Silver table's change log."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, year

from roadsieve.datasets import UNIQUE_ID, VEHICLES
from roadsieve.functions.text import label
from roadsieve.operators.conform import conform
from roadsieve.operators.skew import skew_join
from roadsieve.plans.silver.keyed import CurrentVehicles
from roadsieve.sources.archive import Archive
from roadsieve.sources.commits import CommitLog
from roadsieve.sources.lake import Lake

_GROUP_COLUMNS = ("crash_year", "vehicle_type")


class TypeCounts:
    """Vehicle counts per crash year and type. Commit n holds the counts for version n of the Silver table."""

    def __init__(self, vehicles: CurrentVehicles, lake: Lake):
        path = f"{lake.table('gold', 'vehicle_type_counts')}/{vehicles.archive.current_folder}"
        self.silver = vehicles.table
        self.counts = CommitLog(
            lake.spark, path, "crash_year int, vehicle_type string, vehicles bigint"
        )

    def store_base(self) -> None:
        """Commit the base table's counts unless they already exist. This is the only full aggregation."""
        self.counts.commit(
            0, _sum_deltas(_count_deltas(self.silver.snapshots.read([0]), 1))
        )

    def refresh(self) -> None:
        """Apply pending Silver commits: add new records to the counts and subtract replaced and deleted ones."""
        applied_version = self.counts.numbers()[-1]
        if pending_versions := range(applied_version + 1, self.silver.version() + 1):
            changes = self.silver.changes.read(pending_versions)
            replaced = changes.filter("replaced IS NOT NULL AND NOT removed").select(
                "replaced.*"
            )
            deltas = _count_deltas(changes, expr("if(removed, -1, 1)")).unionByName(
                _count_deltas(replaced, -1)
            )
            self.counts.commit(
                pending_versions[-1],
                _sum_deltas(self.counts.read([applied_version]).unionByName(deltas)),
            )

    def before_and_after(self) -> DataFrame:
        """Return the base and current counts for each group."""
        before = self.counts.read([0]).withColumnRenamed("vehicles", "vehicles_before")
        after = self.counts.read_latest().withColumnRenamed(
            "vehicles", "vehicles_after"
        )
        sum_exprs = (
            expr(f"coalesce(sum({name}), 0) AS {name}")
            for name in ("vehicles_before", "vehicles_after")
        )
        return (
            before.unionByName(after, allowMissingColumns=True)
            .groupBy(*_GROUP_COLUMNS)
            .agg(*sum_exprs)
        )


def _group_key_columns() -> list[Column]:
    return [
        year("crash_day").alias("crash_year"),
        label("vehicle_type", is_tidy=True).alias("vehicle_type"),
    ]


def _count_deltas(records: DataFrame, sign: Column | int) -> DataFrame:
    return records.select(*_group_key_columns(), lit(sign).alias("vehicles"))


def _sum_deltas(deltas: DataFrame) -> DataFrame:
    return (
        deltas.groupBy(*_GROUP_COLUMNS)
        .agg(F.sum("vehicles").alias("vehicles"))
        .filter("vehicles != 0")
    )


def _merge_deliveries(
    archive: Archive, lake: Lake, cutoff: Column | None = None
) -> tuple[CurrentVehicles, TypeCounts]:
    """Merge pending deliveries, limited to those modified by ``cutoff`` if given, and return Silver and its counts."""
    vehicles = CurrentVehicles(archive, lake)
    type_counts = TypeCounts(vehicles, lake)
    vehicles.store_base()
    type_counts.store_base()
    pending = vehicles.pending_deliveries()
    vehicles.merge(
        pending if cutoff is None else pending.filter(col("modified_at") <= cutoff)
    )
    type_counts.refresh()
    return vehicles, type_counts


def refresh_type_counts(
    spark: SparkSession, archive_path: str, root: str | None = None
) -> DataFrame:
    """Merge the pending deliveries into Silver and incrementally update the stored counts."""
    _, type_counts = _merge_deliveries(
        Archive(spark, archive_path), Lake.at(spark, root)
    )
    return type_counts.before_and_after()


def apply_withdrawals(
    spark: SparkSession, archive_path: str, root: str | None = None
) -> DataFrame:
    """Delete keys missing from the latest full snapshot from keyed Silver, and decrement the stored counts.

    The target table is built from the previous snapshot plus the deliveries between the two. A key is retained if it
    appears in the latest snapshot, even on a record that fails quality checks. No records from that snapshot are
    upserted. Returns every previously stored key, marked ``kept`` or ``withdrawn``, with its group's updated count.
    """
    latest_archive = Archive(spark, archive_path)
    vehicles, type_counts = _merge_deliveries(
        Archive(spark, archive_path, snapshots_back=1),
        Lake.at(spark, root),
        latest_archive.current_time,
    )
    vehicles.withdraw_all_but(conform(latest_archive.current_rows(), [UNIQUE_ID]))
    type_counts.refresh()

    def tag_with_outcome(records: DataFrame, outcome: str) -> DataFrame:
        group_key = struct(*_group_key_columns()).alias("group")
        return records.select(
            *VEHICLES.columns, "row_id", lit(outcome).alias("outcome"), group_key
        )

    deleted = vehicles.table.changes.read().filter("removed")
    outcomes = tag_with_outcome(vehicles.table.read(), "kept").union(
        tag_with_outcome(deleted, "withdrawn")
    )
    group_counts = type_counts.counts.read_latest().select(
        struct(*_GROUP_COLUMNS).alias("group"), "vehicles"
    )
    return skew_join(outcomes, group_counts, ["group"], "left").selectExpr(
        *VEHICLES.columns,
        "row_id",
        "group.crash_year",
        "outcome",
        "zeroifnull(vehicles) AS gold_vehicles",
    )
