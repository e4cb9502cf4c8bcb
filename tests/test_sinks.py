"""Tests for Parquet tables, metrics reports, commit logs and the shared checkpoint directory."""

import itertools
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from roadsieve.session import (
    CHECKPOINT_SETTING,
    materialize,
    shared_folder,
    temporary_tables,
)
from roadsieve.sources import filesystem, parquet
from roadsieve.sources.commits import CommitLog, KeyedTable
from roadsieve.sources.metrics_csv import read_reports, write_reports
from tests.comparing import assert_rows

PARTITIONED_SCHEMA = "run_date string, n bigint"
SUMMARY_SCHEMA = "run_date string, metric string, value bigint"
REASONS_SCHEMA = "run_date string, reason string, count bigint"
MONDAY, TUESDAY = "2026-02-23", "2026-02-24"


def read_report_text(root: Path, run_date: str) -> str:
    (report_file,) = (root / f"run_date={run_date}").glob("[!.]*")
    assert report_file.name == "metrics.csv"
    return report_file.read_text()


def test_partition_column_keeps_string_type_and_position(table, tmp_path):
    rows = [(MONDAY, 1), (MONDAY, 1), (TUESDAY, None)]
    table_path = tmp_path / "odd [name] {1}"
    assert_rows(
        parquet.store(table(PARTITIONED_SCHEMA, *rows), str(table_path), ["run_date"]),
        rows,
    )
    assert sorted(path.name for path in table_path.glob("run_date=*")) == [
        f"run_date={MONDAY}",
        f"run_date={TUESDAY}",
    ]


def test_table_overwrite_removes_existing_files_even_in_dynamic_mode(
    table, tmp_path, configure
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    parquet.overwrite_table(
        table(PARTITIONED_SCHEMA, (MONDAY, 1)), str(tmp_path), ["run_date"]
    )
    (tmp_path / "stale.txt").write_text("left over")
    assert_rows(
        parquet.store(table(PARTITIONED_SCHEMA), str(tmp_path), ["run_date"]), []
    )
    assert not (tmp_path / "stale.txt").exists()


def test_store_overwrites_regular_file_at_table_path(table, tmp_path):
    (tmp_path / "target").write_text("left over")
    assert_rows(
        parquet.store(table(PARTITIONED_SCHEMA, (MONDAY, 1)), str(tmp_path / "target")),
        [(MONDAY, 1)],
    )


def test_empty_partition_overwrite_clears_only_target_partition(spark, table, tmp_path):
    parquet.overwrite_table(
        table(PARTITIONED_SCHEMA, (MONDAY, 1), (TUESDAY, 2)),
        str(tmp_path),
        ["run_date"],
    )
    parquet.overwrite_partition(
        table(PARTITIONED_SCHEMA), str(tmp_path), "run_date", MONDAY
    )
    assert_rows(
        parquet.read_table(spark, str(tmp_path), PARTITIONED_SCHEMA), [(TUESDAY, 2)]
    )


def test_report_is_single_csv_with_header_and_summary_first(table, tmp_path):
    summary_df = table(
        f"{SUMMARY_SCHEMA}, extra int",
        (MONDAY, "rows_seen", 9, 0),
        (MONDAY, "total_clean", 6, 0),
    )
    write_reports(
        str(tmp_path),
        summary_df,
        table(REASONS_SCHEMA, (MONDAY, "rare", 1), (MONDAY, ' "usual", ', 2)),
    )
    assert read_report_text(tmp_path, MONDAY).splitlines() == [
        "run_date,metric,value,reason,count",
        f"{MONDAY},total_clean,6,,",
        f"{MONDAY},rows_seen,9,,",
        f'{MONDAY},dq_reason_count,2," ""usual"", ",2',
        f"{MONDAY},dq_reason_count,1,rare,1",
    ]


@pytest.mark.parametrize("with_empty_reasons", [False, True])
def test_report_overwrites_only_its_own_partition(
    spark, table, tmp_path, with_empty_reasons
):
    write_reports(
        str(tmp_path),
        table(SUMMARY_SCHEMA, (MONDAY, "a", 1), (TUESDAY, "a", 2)),
        table(REASONS_SCHEMA, (MONDAY, "r", 1)),
    )
    (tmp_path / f"run_date={MONDAY}" / "stale.txt").write_text("left over")
    write_reports(
        str(tmp_path),
        table(SUMMARY_SCHEMA, (MONDAY, "b", 3)),
        table(REASONS_SCHEMA) if with_empty_reasons else None,
    )
    assert_rows(
        read_reports(spark, str(tmp_path)),
        [(MONDAY, "b", 3, None, None), (TUESDAY, "a", 2, None, None)],
    )
    assert "left over" not in read_report_text(tmp_path, MONDAY)


def test_report_round_trip_preserves_special_characters(spark, table, tmp_path):
    metric_names = [
        "".join(chars)
        for chars in itertools.product(["", *'a"\\,#\n\r \x00'], repeat=3)
    ]
    write_reports(
        str(tmp_path),
        table(SUMMARY_SCHEMA, *[(MONDAY, name, 1) for name in metric_names]),
    )
    assert_rows(
        read_reports(spark, str(tmp_path)).select("metric"),
        [(name or None,) for name in metric_names],
    )


@pytest.mark.parametrize("column", ["run_date", "metric", "value"])
def test_missing_summary_column_raises_and_preserves_existing_report(
    table, tmp_path, column
):
    summary_df = table(SUMMARY_SCHEMA, (MONDAY, "a", 1))
    write_reports(str(tmp_path), summary_df)
    original_report = read_report_text(tmp_path, MONDAY)
    with pytest.raises(ValueError, match=column):
        write_reports(str(tmp_path), summary_df.drop(column))
    assert read_report_text(tmp_path, MONDAY) == original_report


def test_commits_are_idempotent_and_atomic(spark, table, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path / "log [1]"), "n bigint")
    assert_rows(commit_log.read(), [])
    commit_log.commit(0, table("n bigint", (1,)))
    commit_log.commit(0, table("n bigint", (2,)))
    parquet.overwrite_partition(table("n bigint", (3,)), commit_log.path, "commit", 1)
    assert_rows(commit_log.read(), [(1,)])

    with pytest.raises(PySparkException):
        commit_log.commit(
            1, spark.range(1).selectExpr("bigint(raise_error('stopped')) AS n")
        )
    commit_log.append(table("n bigint", (4,)))
    assert commit_log.numbers() == [0, 1]
    assert_rows(commit_log.read(), [(1,), (4,)])
    assert_rows(commit_log.read_latest(), [(4,)])


@pytest.mark.parametrize(("fold_share", "snapshots"), [(0.25, [2, 5]), (100, [2])])
def test_keyed_table_upserts_match_dict_across_compactions(
    spark, table, tmp_path, fold_share, snapshots
):
    schema, expected = "id bigint, note string", {}
    batches = [
        {1: "a", 2: "a", None: "a"},
        {2: None},
        {},
        {None: "b", 3: "b"},
        {1: "gone", 3: "gone"},
        {3: "c"},
        {4: ""},
    ]
    for version, changes in enumerate(batches):
        keyed_table = KeyedTable(
            spark,
            str(tmp_path / "keyed [1]"),
            schema,
            "id",
            max_pending=3,
            fold_share=fold_share,
        )
        keyed_table.upsert(
            version, table(schema, *changes.items()), removed="gone" in changes.values()
        )
        keyed_table.upsert(version, table(schema, (1, "repeated")))
        expected |= changes
        assert_rows(
            keyed_table.read(), [row for row in expected.items() if row[1] != "gone"]
        )
    assert (keyed_table.snapshots.numbers(), keyed_table.version()) == (snapshots, 6)
    assert_rows(
        keyed_table.read(keys=table("id bigint", (1,), (3,), (3,), (9,))), [(3, "c")]
    )
    with pytest.raises(ValueError):
        keyed_table.upsert(8, table(schema))
    assert spark.catalog.listTables() == []


def test_cleanup_deletes_temporary_tables_but_not_other_directories(
    spark, table, tmp_path
):
    with temporary_tables(spark) as materialize_temp:
        data_file = materialize_temp(table("n bigint", (1,))).inputFiles()[0]
        assert filesystem.exists(spark, data_file)
    assert not filesystem.exists(spark, data_file)
    filesystem.remove_temporary_folder(spark, str(tmp_path))
    assert tmp_path.exists()


def test_materialize_writes_to_configured_checkpoint_directory(
    table, tmp_path, configure
):
    configure({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    configure({CHECKPOINT_SETTING: tmp_path})
    materialized_df = materialize(table("n bigint", (1,)))
    assert all(
        path.startswith(tmp_path.as_uri()) for path in materialized_df.inputFiles()
    )
    assert_rows(materialized_df, [(1,)])


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_directory(master):
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_folder(mock_spark)


def test_make_temporary_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        filesystem.make_temporary_folder(spark, str(tmp_path))
