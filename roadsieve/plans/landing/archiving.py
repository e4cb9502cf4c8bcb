"""Load landed CSV into the archive that the history, profiling and Gold jobs read."""

import logging
import re
from collections import defaultdict
from dataclasses import dataclass, field
from datetime import datetime
from functools import reduce
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count

from roadsieve.datasets import find_dataset
from roadsieve.session import local_table, temporary_tables
from roadsieve.sources import filesystem, parquet
from roadsieve.sources.archive import (
    CATALOGS,
    CRASH_FIELDS,
    SCHEMAS,
    VEHICLE_FIELDS,
    Archive,
)
from roadsieve.sources.csv_lines import CsvLayout, detect_layout, scan_records
from roadsieve.sources.lake import Lake
from roadsieve.sources.snapshots import list_snapshots, readable_path

log = logging.getLogger(__name__)

# Maps each dataset to its archive table and fields.
_TABLES = {
    "vehicles": ("bronze_vehicles", VEHICLE_FIELDS),
    "crashes": ("bronze_crashes", CRASH_FIELDS),
}
_CATALOG_SCHEMA = f"{SCHEMAS['bronze_files']}, rows_before bigint, records bigint"
_SNAPSHOT_KEY = ["folder", "file_name", "modified_at"]


class RejectedFilesError(ValueError):
    """Raised when some files were rejected and all others were loaded. ``causes`` maps each path to its reason."""

    def __init__(self, causes: dict[str, str]):
        super().__init__(
            "; ".join(f"refused {path}: {cause}" for path, cause in causes.items())
        )
        self.causes = causes


@dataclass
class _Delivery:
    """A snapshot pending archival. Each of its ``runs`` is a contiguous range of records read in order by one task."""

    folder: str
    file_name: str
    modified_at: datetime
    path: str
    layout: CsvLayout = CsvLayout()
    runs: list[Row] = field(default_factory=list)
    problem: str | None = None


def load_landed(
    spark: SparkSession,
    root: str,
    archive: str,
    dataset: str = "vehicles",
    version: str = "v1",
) -> int:
    """Archive the new snapshots in every landing folder and return the number loaded.

    A snapshot is identified by its folder, name and modification time. Fields are matched by upper-case name and
    stored as delivered, except that empty strings become null. ``row_id`` increases by load, then by modification
    time, then by position in the file.

    Loads commit atomically, so an interrupted load can be rerun, and a load with no new files writes nothing.
    A malformed file is skipped entirely, and ``RejectedFilesError`` is raised after the others are committed.
    """
    lake, (table, fields) = (
        Lake(spark, root, find_dataset(dataset, version)),
        _TABLES[dataset],
    )
    catalog = Archive(spark, archive).loads(CATALOGS[table], _CATALOG_SCHEMA)
    if parquet.is_written(spark, catalog.path) and not filesystem.exists(
        spark, catalog.folder(0)
    ):
        raise ValueError(
            f"{catalog.path} was not written by this job, which therefore cannot add to it"
        )

    deliveries = _find_unarchived_deliveries(lake, catalog.read())
    with temporary_tables(spark) as store_temp:
        scanned, deliveries_by_source = _scan(spark, deliveries, fields)
        records = store_temp(scanned) if deliveries else scanned
        agg_exprs = (
            F.min("position").alias("first"),
            count("*").alias("records"),
            F.min("problem").alias("problem"),
        )
        for run in sorted(
            records.groupBy("scan", "run", "file").agg(*agg_exprs).collect()
        ):
            delivery = _find_delivery(run.file, deliveries_by_source)
            delivery.runs.append(run)
            delivery.problem = delivery.problem or run.problem

        if valid_deliveries := [
            delivery for delivery in deliveries if not delivery.problem
        ]:
            commit_number = len(catalog.numbers())
            entries, offsets = _assign_ids(spark, valid_deliveries, catalog.read())
            rows = records.join(broadcast(offsets), ["scan", "run"])
            target_path = (
                Archive(spark, archive)
                .loads(table, SCHEMAS[table])
                .folder(commit_number)
            )
            parquet.overwrite_table(
                rows.selectExpr("position + shift AS row_id", "file_id", *fields),
                target_path,
            )
            catalog.commit(commit_number, entries.coalesce(1))
    log.info("archived %d snapshots", len(valid_deliveries))
    if rejected_files := {
        delivery.path: delivery.problem for delivery in deliveries if delivery.problem
    }:
        raise RejectedFilesError(rejected_files)
    return len(valid_deliveries)


def loaded_records(archive: Archive) -> DataFrame:
    """Return each loaded vehicle record with its file and ``record_no``. An empty file yields one row numbered 0."""
    files = archive.loads("bronze_files", _CATALOG_SCHEMA).read()
    records = archive.table("bronze_vehicles").join(files, "file_id")
    return records.unionByName(
        files.filter("records = 0"), allowMissingColumns=True
    ).selectExpr(
        "folder",
        "file_name",
        "modified_at - make_dt_interval(0, 0, 0, extract(SECOND FROM modified_at) % 1) AS modified_at",
        "zeroifnull(row_id - rows_before) AS record_no",
        *VEHICLE_FIELDS,
    )


def _find_unarchived_deliveries(lake: Lake, catalog: DataFrame) -> list[_Delivery]:
    """List the landed snapshots missing from the catalog, oldest first, without opening them."""
    landed = [
        (
            folder.name,
            snapshot.name,
            snapshot.modified_at.replace(tzinfo=None),
            snapshot.path,
            recency_rank,
        )
        for folder in filesystem.list_entries(
            lake.spark, lake.landing_folder(""), hidden=True
        )
        for recency_rank, snapshot in enumerate(list_snapshots(lake.spark, folder.path))
    ]
    schema = "folder string, file_name string, modified_at timestamp_ntz, path string, age int"
    unarchived = (
        local_table(lake.spark, landed, schema)
        .join(catalog, _SNAPSHOT_KEY, "left_anti")
        .collect()
    )
    return [
        _Delivery(*row[:-1])
        for row in sorted(
            unarchived, key=lambda row: (row.modified_at, row.folder, -row.age)
        )
    ]


def _scan(
    spark: SparkSession, deliveries: list[_Delivery], fields: tuple[str, ...]
) -> tuple[DataFrame, dict[str, _Delivery]]:
    """Read all deliveries with one scan per CSV layout. Return the records and the deliveries keyed by source path."""
    deliveries_by_source = {}
    sources_by_layout = defaultdict(list)
    for delivery in deliveries:
        try:
            source = readable_path(spark, delivery.path)
        except ValueError as error:
            delivery.problem = str(error)
            continue
        delivery.layout, deliveries_by_source[_without_scheme(source)] = (
            detect_layout(spark, source),
            delivery,
        )
        sources_by_layout[delivery.layout].append(source)
    sources_by_layout.pop(CsvLayout(), None)

    metadata_schema = "scan int, run int, file string, position long, problem string"
    scans = [
        local_table(
            spark,
            [],
            ", ".join([metadata_schema, *(f"{name} string" for name in fields)]),
        )
    ]
    for scan_id, (layout, sources) in enumerate(sources_by_layout.items()):
        scan = scan_records(spark, sources, layout)
        for file_path, error in scan.refused.items():
            _find_delivery(file_path, deliveries_by_source).problem = error
        field_indexes = (
            layout.header.index(name) if name in layout.header else -1
            for name in map(str.upper, fields)
        )
        value_exprs = (f"nullif(get(fields, {index}), '')" for index in field_indexes)
        metadata_exprs = str(scan_id), "run", "file", "monotonically_increasing_id()"
        scans.append(scan.records.selectExpr(*metadata_exprs, "problem", *value_exprs))
    return reduce(DataFrame.union, scans), deliveries_by_source


def _without_scheme(path: str) -> str:
    return re.sub(r"\A[\w+.-]+:(?://[^/]*)?", "", path)


def _find_delivery(
    file_path: str, deliveries_by_source: dict[str, _Delivery]
) -> _Delivery:
    """Return the delivery whose source is the file itself or one of its parent directories."""
    path = PurePosixPath(_without_scheme(file_path))
    return next(
        deliveries_by_source[source]
        for source in map(str, (path, *path.parents))
        if source in deliveries_by_source
    )


def _assign_ids(
    spark: SparkSession, deliveries: list[_Delivery], catalog: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the new catalog entries and the per-run offsets that convert a record's position to its ``row_id``."""
    last_file_id, total_rows = catalog.selectExpr(
        "zeroifnull(max(file_id))", "zeroifnull(max(rows_before + records))"
    ).first()
    entries, offsets = [], []
    for file_id, delivery in enumerate(deliveries, last_file_id + 1):
        rows_before = total_rows
        for run in delivery.runs:
            offsets.append((run.scan, run.run, file_id, total_rows + 1 - run.first))
            total_rows += run.records
        header = ",".join(delivery.layout.header) or None
        entries.append(
            (
                file_id,
                delivery.folder,
                delivery.file_name,
                delivery.modified_at,
                header,
                rows_before,
                total_rows - rows_before,
            )
        )
    offsets_df = local_table(
        spark, offsets, "scan int, run int, file_id long, shift long"
    )
    return local_table(spark, entries, _CATALOG_SCHEMA), offsets_df
