"""End-to-end tests from landed CSVs to the archive and Gold. Records are synthetic, some deliberately malformed."""

import csv
import os
from datetime import date, datetime
from pathlib import Path

import pytest

from roadsieve import cli
from roadsieve.datasets import CRASHES
from roadsieve.plans.gold.districts import run_gold
from roadsieve.plans.gold.trends import yearly_metrics
from roadsieve.plans.landing.archiving import (
    RejectedFilesError,
    load_landed,
    loaded_records,
)
from roadsieve.plans.quality.consistency import crash_link_problems
from roadsieve.sources import filesystem
from roadsieve.sources.archive import AS_OF_SETTING, AS_OF_VARIABLE, Archive
from tests.comparing import assert_rows, rows_of
from tests.test_silver_run import read_files_recursively, write_landing_snapshot

HEADER_WITH_DATE = (
    "CRASH_DATE,UNIQUE_ID,COLLISION_ID,VEHICLE_TYPE,VEHICLE_MAKE,VEHICLE_YEAR"
)
CRASH_HEADER = ",".join(CRASHES.header_names)


@pytest.fixture
def archive(spark, tmp_path) -> Archive:
    return Archive(spark, str(tmp_path / "archive [1]"))


@pytest.fixture
def load(spark, tmp_path, archive):
    return lambda: load_landed(spark, str(tmp_path), archive.path)


def ids_in_order(archive: Archive) -> list[str]:
    rows = archive.table("bronze_vehicles").orderBy("row_id").collect()
    assert [row.row_id for row in rows] == list(range(1, len(rows) + 1))
    return [row.unique_id for row in rows]


def test_gold_jobs_read_ingested_files(spark, tmp_path, archive):
    records = [
        "01/02/2023,1,500,Van,RUMO,2020",
        "01/02/2023,2,500,Bus,RUMO,2013",
        "2024-05-06,3,501,Van,NA,2024.0",
    ]
    write_landing_snapshot(
        tmp_path,
        "vehicles/full/new.csv",
        [*records, "2024-05-06,4,501,Van,RUMO,1"],
        "2025-02-01",
        HEADER_WITH_DATE,
    )
    write_landing_snapshot(
        tmp_path, "vehicles/full/old.csv", ["9,600,Taxi,DUVUN,2020"], "2025-01-01"
    )
    write_landing_snapshot(
        tmp_path,
        "crashes/full/all.csv",
        ["500,01/02/2023,7:05,North,1,0"],
        header=CRASH_HEADER,
    )
    for dataset in ("vehicles", "crashes"):
        assert (
            cli.main(
                [
                    "load",
                    "--root",
                    str(tmp_path),
                    "--archive",
                    archive.path,
                    "--dataset",
                    dataset,
                ]
            )
            == 0
        )
    assert_rows(
        yearly_metrics(spark, archive.path),
        [(2023, 2, 1, 6.5, 6.5, None), (2024, 1, 1, 0.0, 0.0, -1)],
    )
    assert [
        row.collision_id for row in crash_link_problems(spark, archive.path).collect()
    ] == ["501"]


def test_load_numbers_and_preserves_records_across_line_endings_and_splits(
    tmp_path, archive, load, configure
):
    configure({"spark.sql.files.maxPartitionBytes": 400})
    notes = ["", " N/A", "NULL", 'a "b", c', "x\ny\r\nz\r", "line\n" * 200] * 10
    expected = []
    for name, line_end in {
        "lf [a].csv": "\n",
        "_crlf.csv": "\r\n",
        "cr 10:00.csv": "\r",
    }.items():
        path = Path(tmp_path, "bronze/vehicles/manual", name)
        path.parent.mkdir(parents=True, exist_ok=True)
        with path.open("w", newline="") as file:
            csv.writer(file, lineterminator=line_end).writerows(
                [("UNIQUE_ID", "DAMAGE_NOTES"), *enumerate(notes, 1)]
            )
        os.utime(path, (0, 86_400.75))
        expected += [
            (name, datetime(1970, 1, 2), n, str(n), note or None, None)
            for n, note in enumerate(notes, 1)
        ]
    write_landing_snapshot(tmp_path, "vehicles/manual/empty.csv", [])
    assert load() == 4
    columns = (
        "file_name",
        "modified_at",
        "record_no",
        "unique_id",
        "damage_notes",
        "vehicle_make",
    )
    empty_file_row = "empty.csv", datetime(2026, 1, 1), 0, None, None, None
    assert_rows(loaded_records(archive).select(*columns), [*expected, empty_file_row])


def test_row_ids_increase_by_load_then_mtime_and_reload_is_noop(
    tmp_path, archive, load
):
    write_landing_snapshot(tmp_path, "vehicles/full/a.csv", ["3", "4"], "2025-03-01")
    write_landing_snapshot(
        tmp_path, "vehicles/incremental/z.csv", ["1", "2"], "2025-02-01"
    )
    assert load() == 2
    write_landing_snapshot(
        tmp_path,
        "vehicles/full/a.csv",
        ['"spoilt, but archived already and never opened again'],
        "2025-03-01",
    )
    write_landing_snapshot(tmp_path, "vehicles/full/late.csv", ["5"], "2025-01-01")
    write_landing_snapshot(tmp_path, "vehicles/incremental/z.csv", ["6"], "2025-04-01")
    assert load() == 2 and ids_in_order(archive) == list("123456")
    files_before = read_files_recursively(tmp_path)
    assert load() == 0 and read_files_recursively(tmp_path) == files_before


def test_interrupted_load_commits_nothing_and_resumes_on_retry(
    tmp_path, archive, load, monkeypatch
):
    def failing_touch(spark, path):
        raise InterruptedError

    write_landing_snapshot(tmp_path, "vehicles/full/a.csv", ["2"], "2025-02-01")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filesystem, "touch", failing_touch)
        load()
    assert ids_in_order(archive) == []
    write_landing_snapshot(tmp_path, "vehicles/full/b.csv", ["1"], "2025-01-01")
    assert load() == 2 and ids_in_order(archive) == ["1", "2"]


def test_rejects_malformed_files_entirely_and_loads_valid_files(
    tmp_path, archive, load
):
    write_landing_snapshot(tmp_path, "vehicles/full/good.csv", ["1"])
    write_landing_snapshot(tmp_path, "vehicles/full/torn.csv", ["2", '"3', "4"])
    write_landing_snapshot(tmp_path, "vehicles/full/wide.csv/part-0.csv", ["5"])
    write_landing_snapshot(
        tmp_path, "vehicles/full/wide.csv/more/part-1.csv", ["6,,,,,"]
    )
    with pytest.raises(
        RejectedFilesError,
        match=r"torn.csv: unclosed quote.*wide.csv: .*too many fields",
    ):
        load()
    assert ids_in_order(archive) == ["1"] and archive.table("bronze_files").count() == 1


def test_rejects_append_to_externally_written_archive(spark, tmp_path, empty_archive):
    with pytest.raises(ValueError, match="not written by this job"):
        load_landed(spark, str(tmp_path), empty_archive)


def test_gold_merges_duplicate_collisions_and_preserves_output_on_failure(
    spark, tmp_path
):
    vehicles = [
        *["1,5,Van,RUMO,2020"] * 2,
        "2,6,Van,RUMO,2014",
        "3,0,Van,RUMO,2020",
        "4,05,Van,RUMO,2020",
    ]
    crashes = [
        "5,01/01/2024,1:00,south,1,-1",
        "5,12/31/2023,1:00,north,2,",
        "6,01/01/2023,1:00,North,,1",
    ]
    crashes += [
        "7,01/01/2023,1:00, ,3,0",
        "0,01/01/2023,1:00,North,9,9",
        "8,never,1:00,North,9,9",
    ]
    write_landing_snapshot(tmp_path, "vehicles/full/a.csv", vehicles)
    write_landing_snapshot(tmp_path, "crashes/full/a.csv", crashes, header=CRASH_HEADER)
    expected = [
        (2023, "NORTH", 2, 3, 2, 1, 5.0),
        (2023, "UNKNOWN", 1, 0, 3, 0, None),
        (None, None, 0, 2, 0, 0, None),
    ]
    assert rows_of(run_gold(spark, str(tmp_path))) == expected

    write_landing_snapshot(tmp_path, "vehicles/full/b.csv", [], "2026-01-02")
    write_landing_snapshot(
        tmp_path, "crashes/full/b.csv", ['"'], "2026-01-02", CRASH_HEADER
    )
    assert cli.main(["gold", "--root", str(tmp_path)]) == 2
    assert_rows(spark.read.parquet(str(tmp_path / "gold/district_totals/v1")), expected)


def test_as_of_date_defaults_to_today_unless_overridden(spark, monkeypatch):
    session = spark.newSession()
    session.conf.unset(AS_OF_SETTING)
    monkeypatch.delenv(AS_OF_VARIABLE, raising=False)
    assert Archive(session, "anywhere").as_of == date.today()
    monkeypatch.setenv(AS_OF_VARIABLE, "2020-01-02")
    assert Archive(session, "anywhere").as_of == date(2020, 1, 2)
