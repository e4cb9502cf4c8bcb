"""Test Bronze-to-Silver runs on a lake of synthetic CSV files, through both the library API and the CLI."""

import os
from datetime import UTC, date, datetime
from functools import partial
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from roadsieve import cli
from roadsieve.datasets import CRASHES
from roadsieve.plans.landing.explore import distinct_values
from roadsieve.plans.silver.partitions import preview
from roadsieve.plans.silver.run import backfill_silver, run_silver
from roadsieve.sources.archive import SCHEMAS
from roadsieve.sources.lake import Lake
from roadsieve.streaming.redeliveries import FirstDeliveries
from tests.archives import HEADER, arrow_table, vehicle
from tests.comparing import assert_rows, rows_of

FIRST, SECOND = "2026-02-26", "2026-02-27"
INVALID_YEAR_REASON = "invalid_vehicle_year_range"
MIXED_RECORDS = [
    "1, 500 ,Van,NULL,2010.0",
    "2,  ,Bus, N/A ,2027",
    "3,500,Van,RUMO,2028",
    "x,500,Van,RUMO,1899",
]
CLEAN_RECORDS = ["9,600,Taxi,DUVUN,2020"]


def write_landing_snapshot(
    root: Path,
    name: str,
    records: list[str],
    modified: str = "2026-01-01",
    header: str = HEADER,
) -> None:
    path = root / "bronze" / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join([header, *records, ""]))
    mtime = datetime.fromisoformat(modified).replace(tzinfo=UTC).timestamp()
    os.utime(path, (mtime, mtime))


def read_files_recursively(root: Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in root.rglob("*") if path.is_file()}


def read_lake_contents(lake: Lake) -> list[list[tuple]]:
    return [rows_of(lake.read_layers()), rows_of(lake.read_metrics())]


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    write_landing_snapshot(tmp_path, "vehicles/full/a.csv", MIXED_RECORDS, "2026-01-02")
    write_landing_snapshot(tmp_path, "vehicles/full/b.csv", CLEAN_RECORDS, "2026-01-01")
    write_landing_snapshot(tmp_path, "vehicles/trial/a.csv", CLEAN_RECORDS)
    return Lake(spark, str(tmp_path))


@pytest.fixture
def run(lake):
    return partial(run_silver, lake.spark, lake.root, run_date=FIRST, current_year=2026)


def test_run_routes_records_from_latest_snapshot(lake, run, tmp_path):
    result = run()
    assert result.snapshot.endswith("/full/a.csv")
    assert_rows(
        lake.read_silver(),
        [(1, "500", "Van", None, 2010, FIRST), (2, "", "Bus", "N/A", 2027, FIRST)],
    )
    assert_rows(
        lake.read_quarantine(),
        [(3, "500", "Van", "RUMO", 2028, INVALID_YEAR_REASON, FIRST)],
    )
    assert [row.value for row in result.metrics.report.collect()] == [4, 2, 1, 1, 2, 1]
    assert_rows(lake.read_metrics(), rows_of(result.metrics.report))
    for layer in ("silver", "silver_quarantine", "metrics/silver"):
        assert (tmp_path / layer / "vehicles" / "v1" / f"run_date={FIRST}").is_dir()


def test_silver_is_overwritten_while_quarantine_and_metrics_keep_history(lake, run):
    run()
    run(variant="trial", run_date=SECOND)
    assert_rows(lake.read_silver().select("unique_id", "run_date"), [(9, SECOND)])
    assert_rows(lake.read_quarantine().select("unique_id", "run_date"), [(3, FIRST)])
    assert_rows(
        lake.read_metrics().select("run_date").distinct(), [(FIRST,), (SECOND,)]
    )


def test_rerun_with_empty_snapshot_clears_silver_and_quarantine_partition(
    lake, run, tmp_path
):
    run()
    write_landing_snapshot(tmp_path, "vehicles/full/c.csv", [], "2026-01-03")
    run()
    assert_rows(lake.read_layers(), [])
    assert_rows(lake.read_metrics().select("value"), [(0,)] * 4)


def test_dry_run_reports_same_metrics_without_writing(run, tmp_path):
    expected_report = rows_of(run().metrics.report)
    files_before = read_files_recursively(tmp_path)
    assert_rows(run(dry_run=True).metrics.report, expected_report)
    assert read_files_recursively(tmp_path) == files_before


def test_run_date_defaults_to_today(run):
    assert run(run_date=None, dry_run=True).metrics.run_date == date.today().isoformat()


def test_invalid_input_raises_and_leaves_lake_unchanged(run, tmp_path):
    run()
    write_landing_snapshot(
        tmp_path,
        "vehicles/renamed/a.csv",
        CLEAN_RECORDS,
        header=HEADER.replace("VEHICLE_", "Vehicle_", 2),
    )
    write_landing_snapshot(
        tmp_path, "vehicles/broken/a.csv", [*CLEAN_RECORDS, "1,2,3,4,5,6"]
    )
    write_landing_snapshot(tmp_path, "vehicles/torn/a.csv/part-0.csv", CLEAN_RECORDS)
    write_landing_snapshot(
        tmp_path,
        "vehicles/torn/a.csv/part-1.csv",
        ['1,500,Van,RUMO,"2010', *CLEAN_RECORDS * 999],
    )
    files_before = read_files_recursively(tmp_path)
    error_cases = [
        ({"variant": "torn"}, ValueError, "part-1.csv: unclosed quote"),
        ({"dataset": "persons"}, ValueError, "persons"),
        ({"version": "v2"}, ValueError, "v2"),
        ({"run_date": "../.."}, ValueError, "YYYY-MM-DD"),
        ({"run_date": "20260226"}, ValueError, "YYYY-MM-DD"),
        ({"run_date": "2026-02-30"}, ValueError, "day"),
        ({"variant": "absent"}, FileNotFoundError, "absent"),
        ({"variant": "renamed"}, KeyError, "VEHICLE_TYPE, VEHICLE_MAKE$"),
        ({"variant": "broken"}, PySparkException, "broken CSV record"),
    ]
    for options, error_type, message in error_cases:
        with pytest.raises(error_type, match=message):
            run(**options)
    assert read_files_recursively(tmp_path) == files_before


@pytest.mark.parametrize("last_output", ["silver", "quarantine"])
def test_rerun_recovers_from_interrupted_run(lake, run, last_output):
    def inject_failure(output):
        if output == last_output:
            raise InterruptedError

    run()
    run(run_date=SECOND)
    expected = read_lake_contents(lake)
    run(run_date=SECOND, variant="trial")
    with pytest.raises(InterruptedError):
        run(run_date=SECOND, on_written=inject_failure)
    assert read_lake_contents(lake) != expected
    run(run_date=SECOND)
    assert read_lake_contents(lake) == expected


def test_run_tolerates_cache_eviction(spark, lake, run):
    evicted_after = []

    def evict_cached_blocks(output):
        jvm_context = spark.sparkContext._jsc.sc()
        for rdd_info in jvm_context.getRDDStorageInfo():
            jvm_context.env().blockManager().master().removeRdd(rdd_info.id(), True)
            evicted_after.append(output)

    run()
    expected = read_lake_contents(lake)
    run(on_written=evict_cached_blocks)
    assert "silver" in evicted_after and read_lake_contents(lake) == expected


def test_backfill_derives_run_date_from_mtime_and_keeps_latest_snapshot_per_day(
    lake, tmp_path
):
    write_landing_snapshot(
        tmp_path, "vehicles/full/c.csv", ["5,500,Van,RUMO,1"], "2026-01-01T23:59:59"
    )
    results = backfill_silver(lake.spark, lake.root, current_year=2026)
    assert [Path(result.snapshot).name for result in results] == [
        "b.csv",
        "c.csv",
        "a.csv",
    ]
    assert_rows(
        lake.read_silver().select("unique_id", "run_date"),
        [(1, "2026-01-02"), (2, "2026-01-02")],
    )
    assert_rows(
        lake.read_quarantine().select("unique_id", "run_date"),
        [(5, "2026-01-01"), (3, "2026-01-02")],
    )
    assert_rows(
        lake.read_metrics().filter("metric = 'total_rows_read'").select("value"),
        [(1,), (4,)],
    )


@pytest.mark.parametrize(
    ("modified", "silver_ids"), [("2026-01-01T01:00", [9]), ("2026-01-03", [1, 2])]
)
def test_malformed_snapshot_stops_backfill_at_last_successful_run(
    lake, tmp_path, modified, silver_ids
):
    write_landing_snapshot(
        tmp_path, "vehicles/full/broken.csv", ["1,2,3,4,5,6"], modified
    )
    write_landing_snapshot(
        tmp_path,
        "vehicles/full/later that day.csv",
        ["7,600,Taxi,DUVUN,2020"],
        "2026-01-01T02:00",
    )
    with pytest.raises(PySparkException, match="broken.csv"):
        backfill_silver(lake.spark, lake.root, current_year=2026)
    assert sorted(row.unique_id for row in lake.read_silver().collect()) == silver_ids


def test_backfill_validates_all_headers_before_writing(lake, tmp_path):
    write_landing_snapshot(
        tmp_path, "vehicles/full/c.csv", [], "2026-01-09", header="UNIQUE_ID"
    )
    with pytest.raises(KeyError):
        backfill_silver(lake.spark, lake.root)
    assert [path.name for path in tmp_path.iterdir()] == ["bronze"]


def test_each_dataset_has_its_own_schema_rules_and_paths(spark, lake, run, tmp_path):
    records = [
        "5,01/02/2024,7:5, North ,1.0,x",
        "6,2024-02-30,25:00,,0,0",
        "NA,01/02/2024,7:05,,0,0",
    ]
    write_landing_snapshot(
        tmp_path, "crashes/full/a.csv", records, header=",".join(CRASHES.header_names)
    )
    run()
    run(dataset="crashes")
    assert lake.read_silver().count() == 2
    assert_rows(
        Lake(spark, lake.root, CRASHES).read_layers(),
        [
            ("silver", "5", date(2024, 1, 2), "07:05", "North", 1, None, None, FIRST),
            (
                "quarantine",
                "6",
                None,
                None,
                None,
                0,
                0,
                "invalid_crash_date;invalid_crash_time",
                FIRST,
            ),
        ],
    )


def test_bronze_distinct_values_and_silver_preview(lake, run):
    assert_rows(distinct_values(lake, "VEHICLE_MAKE"), [(None,), (" N/A ",), ("RUMO",)])
    run()
    assert [row.unique_id for row in preview(lake, 1).collect()] == [1]


def test_outputs_are_readable_without_spark(run, tmp_path):
    run()
    silver = duckdb.sql(
        f"SELECT unique_id, run_date::TEXT FROM '{tmp_path}/silver/vehicles/v1/*/*.parquet' ORDER BY 1"
    )
    assert silver.fetchall() == [(1, FIRST), (2, FIRST)]
    report_path = tmp_path / f"metrics/silver/vehicles/v1/run_date={FIRST}/metrics.csv"
    assert report_path.read_text().splitlines()[:2] == [
        "run_date,metric,value,reason,count",
        f"{FIRST},total_rows_read,4,,",
    ]


def test_cli_runs_pipeline_and_prints_report(lake, capsys):
    assert (
        cli.main(
            ["run", "--root", lake.root, "--variant", "trial", "--run-date", SECOND]
        )
        == 0
    )
    stdout = capsys.readouterr().out
    assert "trial/a.csv" in stdout and "total_clean" in stdout
    assert_rows(lake.read_silver().select("unique_id", "run_date"), [(9, SECOND)])


@pytest.mark.parametrize(
    "arguments, message",
    [
        ("run --root nowhere -d persons", "unknown dataset"),
        ("run --root nowhere", "no CSV snapshot"),
        ("job gold.nothing --archive nowhere", "unknown job"),
        (
            "job gold.yearly_metrics --archive nowhere --set colour=red",
            "no parameter colour",
        ),
        ("job gold.yearly_metrics --archive nowhere", "no archive"),
        (
            "stream CrashMatches --path nowhere --inbox nowhere",
            "bronze_vehicles, bronze_crashes",
        ),
    ],
)
def test_cli_reports_invalid_input(spark, capsys, arguments, message):
    assert cli.main(arguments.split()) == 2
    assert message in capsys.readouterr().err


def test_cli_lists_and_runs_archive_jobs(spark, awkward_archive, tmp_path, capsys):
    assert cli.main(["jobs"]) == 0
    assert "profiling.top_values [per_column=10]" in capsys.readouterr().out
    output_path = str(tmp_path / "out")
    args = [
        "job",
        "profiling.top_values",
        "--archive",
        awkward_archive,
        "--set",
        "per_column=1",
        "--output",
        output_path,
    ]
    assert cli.main(args) == 0
    assert spark.read.parquet(output_path).count() == 17


def test_cli_stream_processes_available_files(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    job_path = str(tmp_path / "job")
    input_dir.mkdir()
    pq.write_table(
        arrow_table(
            SCHEMAS["bronze_vehicles"], [vehicle(1, 1, 7), vehicle(2, 1, "007")]
        ),
        input_dir / "a",
    )
    assert (
        cli.main(
            ["stream", "FirstDeliveries", "--path", job_path, "--inbox", str(input_dir)]
        )
        == 0
    )
    assert_rows(
        FirstDeliveries(spark, job_path).read(), [(7, "500", "Van", None, 2010)]
    )
