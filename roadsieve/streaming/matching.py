"""Incrementally join vehicle records to collision records, regardless of arrival order."""

from collections.abc import Collection, Iterable, Iterator
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from roadsieve.datasets import CRASH_DAY, PERSONS_INJURED
from roadsieve.functions.quoting import is_in_integers
from roadsieve.operators.conform import Field, conform
from roadsieve.operators.quality import has_route
from roadsieve.operators.rules import CLEAN
from roadsieve.operators.skew import fits_broadcast, skew_join
from roadsieve.session import temporary_tables
from roadsieve.sources.archive import evaluate_vehicle_records
from roadsieve.sources.commits import CommitLog
from roadsieve.streaming.job import StreamJob

_VEHICLE_COLUMNS = ("vehicle_row_id", "unique_id", "collision_id", "crash_day")
_CRASH_COLUMNS = ("crash_row_id", "collision_id", "crash_day", "persons_injured")
_COLUMN_TYPES = {
    "vehicle_row_id": "bigint",
    "crash_row_id": "bigint",
    "unique_id": "bigint",
    "collision_id": "string",
    "crash_day": "date",
    "persons_injured": "bigint",
}


def _schema(columns: Iterable[str]) -> str:
    return ", ".join(f"{name} {_COLUMN_TYPES[name]}" for name in columns)


class History:
    """Records from all processed batches, partitioned by crash month and sorted by day.

    Uses tiered compaction: every ``fan_in``-th commit merges the preceding commits of its tier into the next tier. This
    keeps the number of commits to read small, and their IDs can be derived from the batch ID without listing files.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, fan_in: int = 8):
        self.log = CommitLog(
            spark, path, f"{schema}, crash_month int", partition_by=("crash_month",)
        )
        self.fan_in = fan_in

    def add(self, batch_id: int, batch_df: DataFrame) -> None:
        """Commit a batch's records, compacting earlier commits when due."""
        ids_to_compact = [
            i
            for i in self._commits_before(batch_id)
            if i > batch_id - self._batches_in(batch_id)
        ]
        df = batch_df.withColumn(
            "crash_month", expr("year(crash_day) * 100 + month(crash_day)")
        )
        rebalanced_df = df.unionByName(self.log.read(ids_to_compact)).hint(
            "rebalance", "crash_month"
        )
        self.log.commit(
            batch_id, rebalanced_df.sortWithinPartitions("crash_month", "crash_day")
        )

    def before(self, batch_id: int, days: Collection[date]) -> DataFrame:
        """Read records for the given days from earlier batches. Both filters are pushed down to the scan."""
        date_literals = ", ".join(["NULL", *(f"DATE'{day}'" for day in days)])
        month_filter = is_in_integers(
            "crash_month", {day.year * 100 + day.month for day in days}
        )
        history_df = self.log.read(list(self._commits_before(batch_id)))
        return (
            history_df.filter(month_filter)
            .filter(f"crash_day IN ({date_literals})")
            .drop("crash_month")
        )

    def _batches_in(self, batch_id: int) -> int:
        batch_count = 1
        while (batch_id + 1) % (batch_count * self.fan_in) == 0:
            batch_count *= self.fan_in
        return batch_count

    def _commits_before(self, batch_id: int) -> Iterator[int]:
        while batch_id > 0:
            yield batch_id - 1
            batch_id -= self._batches_in(batch_id - 1)


class CrashMatches(StreamJob):
    """Append each pair of clean vehicle and collision records with the same ``collision_id``, at most one day apart.

    Records must never expire, so both sides are stored as Parquet and each batch is joined to the history for its
    dates. A stream-stream join would hold the same rows in executor state, where a hot key cannot be split.
    """

    inputs = ("bronze_vehicles", "bronze_crashes")

    def __init__(self, spark: SparkSession, path: str, current_year: int | None = None):
        super().__init__(spark, path, current_year)
        self.vehicles = History(spark, f"{path}/vehicles", _schema(_VEHICLE_COLUMNS))
        self.crashes = History(spark, f"{path}/crashes", _schema(_CRASH_COLUMNS))
        self.matches = self._commit_log("matches", _schema(_COLUMN_TYPES))

    def plan(self, vehicles: DataFrame, crashes: DataFrame) -> DataFrame:
        clean_vehicles = evaluate_vehicle_records(
            vehicles, self.rules, CRASH_DAY
        ).filter(has_route(CLEAN))
        typed_crashes = conform(
            crashes,
            [Field("collision_id"), CRASH_DAY, PERSONS_INJURED],
            keep=["row_id"],
        )
        return (
            clean_vehicles.selectExpr(
                "row_id AS vehicle_row_id", "unique_id", "collision_id", "crash_day"
            )
            .unionByName(
                typed_crashes.withColumnRenamed("row_id", "crash_row_id"),
                allowMissingColumns=True,
            )
            .filter("collision_id != '' AND crash_day IS NOT NULL")
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit new matches and update both histories. A match is written when its second record arrives."""
        with temporary_tables(self.spark) as materialize:
            incoming_df = materialize(batch_df)
            vehicles = incoming_df.filter("vehicle_row_id IS NOT NULL").select(
                *_VEHICLE_COLUMNS
            )
            crashes = incoming_df.filter("crash_row_id IS NOT NULL").select(
                *_CRASH_COLUMNS
            )
            # Safe to collect: crash days range from 1900 to 2099, so there are at most 73,049 distinct values.
            batch_days = incoming_df.select("crash_day").distinct().collect()
            days = {
                row.crash_day + timedelta(offset)
                for row in batch_days
                for offset in (-1, 0, 1)
            }

            new_vehicle_matches = _join_vehicles_to_crashes(
                vehicles, crashes.unionByName(self.crashes.before(batch_id, days))
            )
            old_vehicle_matches = _join_vehicles_to_crashes(
                self.vehicles.before(batch_id, days), crashes
            )
            self.matches.commit(
                batch_id, new_vehicle_matches.unionByName(old_vehicle_matches)
            )
            self.vehicles.add(batch_id, vehicles)
            self.crashes.add(batch_id, crashes)

    def read(self) -> DataFrame:
        return self.matches.read()


def _join_vehicles_to_crashes(vehicles: DataFrame, crashes: DataFrame) -> DataFrame:
    """Explode crashes to adjacent days and join on ID and day, so a hot key never pairs rows from distant days."""
    crashes = crashes.withColumn(
        "crash_day", expr("explode(array(crash_day - 1, crash_day, crash_day + 1))")
    )
    # Broadcasting a small batch lets the history be scanned without a shuffle.
    sides = (
        (crashes, vehicles)
        if not fits_broadcast(crashes) and fits_broadcast(vehicles)
        else (vehicles, crashes)
    )
    return skew_join(*sides, ["collision_id", "crash_day"])
