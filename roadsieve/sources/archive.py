"""Ingestion archive: the full history of raw records, stored as Parquet tables with a catalog of source files."""

import os
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc

from roadsieve.datasets import VEHICLES, vehicle_rules
from roadsieve.functions.quoting import is_in_integers
from roadsieve.operators.conform import Field, conform
from roadsieve.operators.grouping import latest_per_key
from roadsieve.operators.quality import annotate, has_route
from roadsieve.operators.rules import CLEAN, Rule
from roadsieve.operators.skew import materialize_for_size_estimate, skew_join
from roadsieve.sources.commits import CommitLog
from roadsieve.sources.filesystem import escape_glob, exists
from roadsieve.sources.snapshots import SNAPSHOT_SUFFIX

# Overrides for the as-of date used in validation (default: today). Set either to reproduce an earlier report.
AS_OF_SETTING = "spark.roadsieve.asOf"
AS_OF_VARIABLE = "ROADSIEVE_AS_OF"

FULL = "full"
INCREMENTAL = "incremental"

# Maximum number of file ids to select with a literal filter, which lets the scan skip all other files.
MAX_LISTED_FILES = 10_000

VEHICLE_FIELDS = (
    "unique_id",
    "collision_id",
    "crash_date",
    "crash_time",
    "vehicle_id",
    "state_registration",
    "vehicle_type",
    "vehicle_make",
    "vehicle_model",
    "vehicle_year",
    "vehicle_occupants",
    "driver_sex",
    "driver_license_status",
    "pre_crash",
    "contributing_factor_1",
    "contributing_factor_2",
    "damage_notes",
)
CRASH_FIELDS = (
    "collision_id",
    "crash_date",
    "crash_time",
    "district",
    "zip_code",
    "latitude",
    "longitude",
    "street_name",
    "persons_injured",
    "persons_killed",
)

# row_id and line_id increase in ingestion order; "latest" always means the highest row_id.
SCHEMAS = {
    "bronze_files": "file_id bigint, folder string, file_name string, modified_at timestamp_ntz, header_line string",
    "bronze_vehicles": "row_id bigint, file_id bigint, "
    + ", ".join(f"{name} string" for name in VEHICLE_FIELDS),
    "bronze_lines": "line_id bigint, file_id bigint, raw_text string",
    "bronze_crashes": "row_id bigint, "
    + ", ".join(f"{name} string" for name in CRASH_FIELDS),
    "typed_vehicles": (
        "unique_id bigint, collision_id bigint, vehicle_type string, vehicle_make string, vehicle_year bigint,"
        " state_registration string, run_date string, reported_at timestamp_ntz"
    ),
    "run_totals": "run_date date, metric string, metric_value bigint",
    "run_reasons": "run_date date, reason string, reason_count bigint",
}

# Maps each incrementally loaded table to its file catalog. A load is visible once its catalog is committed.
CATALOGS = {
    "bronze_files": "bronze_files",
    "bronze_vehicles": "bronze_files",
    "bronze_crashes": "crash_files",
}


def newest_first() -> list[Column]:
    """Return the sort order for a landing folder's snapshots in the catalog, newest first."""
    return [desc("modified_at"), asc("file_name"), asc("file_id")]


def evaluate_vehicle_records(
    raw_df: DataFrame, rules: list[Rule], *fields: Field
) -> DataFrame:
    """Cast archived vehicle rows and apply data quality rules. Supports batch and streaming DataFrames.

    The result has ``row_id``, ``file_id``, the dataset's columns, any additional ``fields``, ``dq_reasons`` and
    ``route``. A field with the same name as a dataset column overrides that column.
    """
    fields_by_name = {field.name: field for field in (*VEHICLES.fields, *fields)}
    return annotate(
        conform(raw_df, list(fields_by_name.values()), keep=["row_id", "file_id"]),
        rules,
    )


@dataclass(frozen=True)
class Archive:
    """Reader for a directory containing one ``NAME.parquet`` table per entry in ``SCHEMAS``.

    Set ``snapshots_back`` to treat an earlier full snapshot as the current one instead of the newest.
    """

    spark: SparkSession
    path: str
    snapshots_back: int = 0

    @cached_property
    def as_of(self) -> date:
        configured_date = self.spark.conf.get(
            AS_OF_SETTING, os.environ.get(AS_OF_VARIABLE)
        )
        return date.fromisoformat(configured_date) if configured_date else date.today()

    @property
    def rules(self) -> list[Rule]:
        return vehicle_rules(self.as_of.year)

    def table(self, name: str) -> DataFrame:
        commit_log = self.loads(name, SCHEMAS[name])
        if name in CATALOGS and exists(self.spark, commit_log.folder(0)):
            return commit_log.read(
                self.loads(CATALOGS[name], SCHEMAS["bronze_files"]).numbers()
            )
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            escape_glob(commit_log.path)
        )

    def loads(self, name: str, schema: str) -> CommitLog:
        """Return a table's commit log, which has one commit per load."""
        return CommitLog(self.spark, f"{self.path}/{name}.parquet", schema)

    def snapshots(self, *folders: str) -> DataFrame:
        """Return the catalog entries of snapshots eligible for a run, optionally filtered by landing folder."""
        files_df = self.table("bronze_files")
        snapshots_df = files_df.filter(
            f"endswith(file_name, '{SNAPSHOT_SUFFIX}') AND NOT contains(file_name, '/')"
        )
        return (
            snapshots_df.filter(col("folder").isin(*folders))
            if folders
            else snapshots_df
        )

    def newest_full_ids(self, count: int) -> list[int]:
        """Return the file ids of the ``count`` newest full snapshots, newest first."""
        return [
            row.file_id
            for row in self.snapshots(FULL)
            .orderBy(*newest_first())
            .select("file_id")
            .take(count)
        ]

    @cached_property
    def _current_ids(self) -> list[int]:
        return self.newest_full_ids(self.snapshots_back + 1)[self.snapshots_back :]

    @property
    def is_current(self) -> Column:
        """Predicate matching the current full snapshot's ``file_id``. The id is a literal to allow pushdown."""
        return is_in_integers("file_id", self._current_ids)

    @property
    def current_time(self) -> Column:
        """Modification time of the current full snapshot, or null if there is none."""
        return (
            self.snapshots(FULL)
            .filter(self.is_current)
            .select(F.max("modified_at"))
            .scalar()
        )

    @property
    def current_folder(self) -> str:
        """Directory name for tables derived from the current full snapshot and rebuilt for each new one."""
        return f"snapshot-{self._current_ids[0] if self._current_ids else 'none'}"

    def current_rows(self) -> DataFrame:
        """Return the raw vehicle rows of the current full snapshot."""
        return self.table("bronze_vehicles").filter(self.is_current)

    def rows_of(self, files_df: DataFrame) -> DataFrame:
        """Return the raw vehicle rows for the given catalog entries."""
        ids_df = files_df.select("file_id")
        file_ids = [row.file_id for row in ids_df.take(MAX_LISTED_FILES + 1)]
        if len(file_ids) > MAX_LISTED_FILES:
            return skew_join(
                self.table("bronze_vehicles"),
                materialize_for_size_estimate(ids_df),
                ["file_id"],
                "left_semi",
            )
        return self.table("bronze_vehicles").filter(is_in_integers("file_id", file_ids))

    def records(self, *fields: Field, rows: DataFrame | None = None) -> DataFrame:
        """Apply ``evaluate_vehicle_records`` to ``rows``, defaulting to all raw vehicle rows."""
        return evaluate_vehicle_records(
            self.table("bronze_vehicles") if rows is None else rows, self.rules, *fields
        )

    def clean_records(self, *fields: Field, rows: DataFrame | None = None) -> DataFrame:
        """Return the records that pass every data quality rule."""
        return (
            self.records(*fields, rows=rows)
            .filter(has_route(CLEAN))
            .drop("dq_reasons", "route")
        )

    def silver(self, *fields: Field) -> DataFrame:
        """Return the Silver records: the clean records of the current full snapshot, including duplicates."""
        return self.clean_records(*fields, rows=self.current_rows())

    def crashes(self, *fields: Field) -> DataFrame:
        """Return the latest record per non-empty collision id, as ``crash_row_id``, ``collision_id`` and ``fields``."""
        typed_df = conform(
            self.table("bronze_crashes"),
            [Field("collision_id"), *fields],
            keep=["row_id"],
        )
        latest_df = latest_per_key(
            typed_df.filter("collision_id != ''"), ["collision_id"]
        )
        return latest_df.withColumnRenamed("row_id", "crash_row_id")
