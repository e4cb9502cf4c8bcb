"""Tests for stateful jobs: idempotent reruns, incremental loads and recovery from failures between commits."""

import itertools
import os
from collections import defaultdict
from collections.abc import Callable
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Row

from roadsieve.datasets import CRASH_DAY, CRASHES, VEHICLES
from roadsieve.operators.conform import conform
from roadsieve.operators.quality import annotate
from roadsieve.operators.rules import ROUTES
from roadsieve.plans.gold.refresh import apply_withdrawals, refresh_type_counts
from roadsieve.plans.profiling.estimates import cumulative_keys, screen_known_keys
from roadsieve.plans.silver.gate import publish_gate
from roadsieve.plans.silver.keyed import CurrentVehicles, upsert_increments
from roadsieve.plans.silver.partitions import SilverByYear, reload_crash_year
from roadsieve.plans.silver.quarantine import RepairableSilver, repair_from_history
from roadsieve.sources import archive as archive_module
from roadsieve.sources import filesystem
from roadsieve.sources.archive import SCHEMAS, Archive
from roadsieve.sources.lake import Lake
from roadsieve.streaming.job import read_file_stream
from roadsieve.streaming.matching import CrashMatches, History
from roadsieve.streaming.redeliveries import FirstDeliveries, LatestRecords
from roadsieve.streaming.routing import DailyQuality, SilverStream
from tests.archives import (
    arrow_table,
    generate_edge_case_tables,
    file,
    vehicle,
    write_archive,
)
from tests.comparing import run_query, assert_matches_sql, assert_rows, rows_of


@pytest.fixture
def despite_stops(monkeypatch) -> Callable[[Callable[[], object]], None]:
    """Retry a job until it completes, injecting failures alternately just before and after a commit becomes visible."""
    original_touch = filesystem.touch

    def run_with_failures(job: Callable[[], object]) -> None:
        failure_points = iter(["before", "after"] * 8)

        def touch_with_failure(spark, path):
            failure_point = next(failure_points, None)
            if failure_point != "before":
                original_touch(spark, path)
            if failure_point:
                raise InterruptedError("killed by the test")

        with monkeypatch.context() as patch:
            patch.setattr(filesystem, "touch", touch_with_failure)
            for attempt in itertools.count():
                try:
                    job()
                    break
                except (InterruptedError, StreamingQueryException) as error:
                    assert "killed by the test" in str(error)
        assert attempt >= 2

    return run_with_failures


@pytest.mark.parametrize(
    "job", [publish_gate, reload_crash_year, upsert_increments, refresh_type_counts]
)
def test_rerun_is_idempotent(spark, awkward_archive, tmp_path, job):
    job(spark, awkward_archive, str(tmp_path))
    assert_matches_sql(spark, job, awkward_archive, root=str(tmp_path))


@pytest.mark.parametrize(
    "job",
    [
        upsert_increments,
        refresh_type_counts,
        apply_withdrawals,
        repair_from_history,
        cumulative_keys,
    ],
)
def test_rerun_without_new_data_writes_no_files(spark, awkward_archive, tmp_path, job):
    expected = rows_of(job(spark, awkward_archive, str(tmp_path)))
    mtimes_before = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")}
    assert_rows(job(spark, awkward_archive, str(tmp_path)), expected)
    assert {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")
    } == mtimes_before


def test_withdrawals_apply_exactly_once_across_failures(
    spark, awkward_archive, tmp_path, despite_stops
):
    despite_stops(lambda: apply_withdrawals(spark, awkward_archive, str(tmp_path)))
    assert_matches_sql(spark, apply_withdrawals, awkward_archive, root=str(tmp_path))


def test_merges_and_refreshes_resume_after_failures(
    spark, awkward_archive, tmp_path, despite_stops
):
    despite_stops(lambda: refresh_type_counts(spark, awkward_archive, str(tmp_path)))
    vehicles = CurrentVehicles(
        Archive(spark, awkward_archive), Lake(spark, str(tmp_path))
    )
    assert_rows(vehicles.read(), rows_of(upsert_increments(spark, awkward_archive)))
    assert_matches_sql(spark, refresh_type_counts, awkward_archive, root=str(tmp_path))
    quarantine_sql = "SELECT row_id, dq_reasons FROM records WHERE file_id IN (22, 23) AND route = 'quarantine'"
    quarantine_df = spark.read.parquet(vehicles.quarantine_path)
    assert_rows(
        quarantine_df.select("row_id", "dq_reasons"),
        run_query(awkward_archive, quarantine_sql),
    )


@pytest.mark.parametrize("order", [(22, 23), (23, 22, 23)])
def test_merge_is_order_independent(spark, awkward_archive, tmp_path, order):
    archive = Archive(spark, awkward_archive)
    vehicles = CurrentVehicles(archive, Lake(spark, str(tmp_path)))
    vehicles.store_base()
    for file_id in order:
        vehicles.merge(archive.snapshots().filter(f"file_id = {file_id}"))
    assert_rows(vehicles.read(), rows_of(upsert_increments(spark, awkward_archive)))


def test_file_filter_falls_back_to_join_above_max_listed_files(
    spark, awkward_archive, monkeypatch
):
    monkeypatch.setattr(archive_module, "MAX_LISTED_FILES", 1)
    assert_matches_sql(spark, upsert_increments, awkward_archive)


def test_repairs_apply_exactly_once_across_failures_and_reruns(
    spark, awkward_archive, tmp_path, despite_stops
):
    despite_stops(lambda: repair_from_history(spark, awkward_archive, str(tmp_path)))
    assert_matches_sql(spark, repair_from_history, awkward_archive, root=str(tmp_path))

    tables = RepairableSilver(
        Archive(spark, awkward_archive), Lake(spark, str(tmp_path))
    )
    repaired_rows = rows_of(
        tables.outcomes().filter("route = 'clean'").select("row_id", "new_year")
    )
    quarantined_rows = rows_of(
        tables.outcomes().filter("route = 'quarantine'").select("row_id")
    )
    assert repaired_rows and quarantined_rows
    original_clean_rows = run_query(
        awkward_archive, "SELECT row_id, vehicle_year FROM silver"
    )
    assert_rows(
        tables.silver.read().select("row_id", "vehicle_year"),
        original_clean_rows + repaired_rows,
    )
    assert_rows(tables.quarantine.read_latest().select("row_id"), quarantined_rows)


def test_quality_gate_threshold_is_inclusive_and_stricter_threshold_unpublishes(
    spark, tmp_path
):
    years = {1: [2010] * 4 + [1], 2: [2010] * 3 + [1]}
    records = [
        vehicle(10 * k + n, k, n, vehicle_year=year)
        for k in years
        for n, year in enumerate(years[k])
    ]
    files = [file(file_id, "incremental", "2025-01-01") for file_id in years]
    archive = write_archive(tmp_path, bronze_files=files, bronze_vehicles=records)
    root = str(tmp_path / "lake")
    assert_rows(
        publish_gate(spark, archive, root, 75).drop("file_name"),
        [(1, 5, 4, True, 4), (2, 4, 3, True, 3)],
    )
    assert_rows(
        publish_gate(spark, archive, root).drop("file_name"),
        [(1, 5, 4, True, 4), (2, 4, 3, False, 0)],
    )


def test_reload_can_empty_year_partition_and_counts_undated_records(spark, tmp_path):
    days = {1: ["01/01/2023", "01/01/2024"], 2: ["02/02/2023", "never", None]}
    records = [
        vehicle(10 * k + n, k, n, crash_date=day)
        for k in days
        for n, day in enumerate(days[k])
    ]
    files = [file(1, "full", "2025-01-01"), file(2, "full", "2025-02-01")]
    archive = write_archive(
        tmp_path / "archive", bronze_files=files, bronze_vehicles=records
    )
    assert_rows(
        reload_crash_year(spark, archive, str(tmp_path)).select("row_id", "crash_year"),
        [(10, 2023)],
    )

    silver_by_year = SilverByYear(Lake(spark, str(tmp_path)))
    assert silver_by_year.load(Archive(spark, archive).silver(CRASH_DAY), 2023) == 2
    assert_rows(
        reload_crash_year(spark, archive, str(tmp_path)).select("row_id", "crash_year"),
        [(20, 2023)],
    )


def test_persisted_sketches_are_reused_without_source_records(spark, tmp_path):
    files = [file(1, "full", "2025-01-01"), file(2, "incremental", "2025-02-01")]
    root = str(tmp_path / "lake")
    old_archive = write_archive(
        tmp_path / "early",
        bronze_files=files,
        bronze_vehicles=[vehicle(n, 1, n) for n in range(9)],
    )
    cumulative_keys(spark, old_archive, root)
    screen_known_keys(spark, old_archive, root)

    new_archive = write_archive(
        tmp_path / "late",
        bronze_files=files,
        bronze_vehicles=[vehicle(20, 2, 8), vehicle(21, 2, 9)],
    )
    assert_rows(
        cumulative_keys(spark, new_archive, root), [(1, 9, 9, 9), (2, 2, 2, 10)]
    )
    assert_rows(
        screen_known_keys(spark, new_archive, root),
        [(20, 2, 8, True), (21, 2, 9, False)],
    )


def five_columns(record: Row) -> tuple:
    return tuple(record[name] for name in VEHICLES.columns)


def stored_layers(archive: Archive) -> list[tuple]:
    layers = {"clean": "silver", "quarantine": "quarantine"}
    today = date.today().isoformat()
    return [
        (
            record.row_id,
            record.file_id,
            layers[record.route],
            *five_columns(record),
            record.dq_reasons or None,
            today,
        )
        for record in archive.records().collect()
        if record.route in layers
    ]


def daily_totals(archive: Archive) -> list[tuple]:
    routes_by_day = defaultdict(list)
    for row in annotate(archive.table("typed_vehicles"), archive.rules).collect():
        routes_by_day[row.reported_at and row.reported_at.date()].append(row.route)
    return [
        (day, len(routes), *map(routes.count, ROUTES))
        for day, routes in routes_by_day.items()
    ]


def distinct_clean_records(archive: Archive) -> list[tuple]:
    return list(set(map(five_columns, archive.clean_records().collect())))


def latest_records(archive: Archive) -> list[tuple]:
    records_by_key = defaultdict(list)
    for record in sorted(archive.records().filter("unique_id IS NOT NULL").collect()):
        records_by_key[record.unique_id].append(record)
    return [
        (
            *five_columns(rows[-1]),
            rows[-1].row_id,
            rows[-1].route,
            len(rows),
            sum(row.route != "clean" for row in rows),
        )
        for rows in records_by_key.values()
    ]


def matching_pairs(archive: Archive) -> list[tuple]:
    vehicles = (
        archive.clean_records(CRASH_DAY)
        .filter("crash_day IS NOT NULL AND collision_id != ''")
        .collect()
    )
    crashes = (
        conform(archive.table("bronze_crashes"), CRASHES.fields, ["row_id"])
        .dropna(subset="crash_date")
        .collect()
    )
    return [
        (
            record.row_id,
            crash.row_id,
            record.unique_id,
            record.collision_id,
            record.crash_day,
            crash.persons_injured,
        )
        for record, crash in itertools.product(vehicles, crashes)
        if record.collision_id == crash.collision_id
        and abs((record.crash_day - crash.crash_date).days) <= 1
    ]


# Batch reference implementations that compute each streaming job's expected result.
STREAMS = {
    SilverStream: stored_layers,
    DailyQuality: daily_totals,
    FirstDeliveries: distinct_clean_records,
    LatestRecords: latest_records,
    CrashMatches: matching_pairs,
}


@pytest.mark.parametrize("job_class", STREAMS)
def test_streams_match_batch_after_each_load_despite_failures(
    spark, tmp_path, as_if_large, despite_stops, job_class
):
    inputs = job_class.inputs
    compute_expected = STREAMS[job_class]
    tables = generate_edge_case_tables(seed=2)
    delivered_rows = {name: [] for name in inputs}

    def create_job():
        return job_class(spark, str(tmp_path / "job"), current_year=2026)

    for delivery in range(2):
        for name in inputs:
            rows = tables[name][delivery::2]
            delivered_rows[name] += rows
            Path(tmp_path, name).mkdir(exist_ok=True)
            pq.write_table(
                arrow_table(SCHEMAS[name], rows),
                tmp_path / name / f"{delivery}.parquet",
            )
        despite_stops(
            lambda: create_job().catch_up(
                *(
                    read_file_stream(spark, str(tmp_path / name), name)
                    for name in inputs
                )
            )
        )
        cumulative_archive = write_archive(
            tmp_path / f"so-far-{delivery}", **delivered_rows
        )
        assert_rows(
            create_job().read(), compute_expected(Archive(spark, cumulative_archive))
        )


def test_silver_stream_counts_discards_and_ingests_files_arriving_years_late(
    spark, tmp_path
):
    records = [
        vehicle(1, 1, 1),
        vehicle(2, 1, None, vehicle_year=1),
        vehicle(3, 1, 3, vehicle_year=1),
    ]
    input_dir = tmp_path / "inbox"
    job = SilverStream(spark, str(tmp_path / "job"))
    input_dir.mkdir()
    for batch, mtime in ((records[:2], 1_700_000_000), (records[2:], 1_600_000_000)):
        for record in batch:
            path = input_dir / f"{record['row_id']}.parquet"
            pq.write_table(arrow_table(SCHEMAS["bronze_vehicles"], [record]), path)
            os.utime(path, (mtime, mtime))
        job.catch_up(
            read_file_stream(
                spark, str(input_dir), "bronze_vehicles", files_per_batch=1
            )
        )
    assert job.outcomes.numbers() == [0, 1, 2]
    assert [row.value for row in job.metrics().report.collect()] == [3, 1, 1, 1, 2, 1]


def test_history_read_prunes_partitions_and_uses_compacted_commits(
    spark, table, tmp_path
):
    schema = "n int, crash_day date"
    days = [date(2024, 1, 31), date(2024, 2, 1), date(2024, 2, 9)]
    history = History(spark, str(tmp_path), schema, fan_in=2)
    for batch_id in range(7):
        history.add(
            batch_id, table(schema, *((batch_id, day) for day in days if batch_id != 2))
        )
    for path in tmp_path.rglob("*.parquet"):
        if not path.match("commit=[356]/crash_month=202402/*"):
            path.write_text("corrupted on purpose, so that reading it would fail")
    assert_rows(
        history.before(7, {days[1]}),
        [(batch_id, days[1]) for batch_id in range(7) if batch_id != 2],
    )
    assert_rows(history.before(7, set()), [])
