"""Tests for physical plan properties that determine job performance at scale."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import DataFrame

from roadsieve.datasets import CRASH_DAY
from roadsieve.plans.gold.collisions import injury_rates
from roadsieve.plans.gold.trends import driver_profile
from roadsieve.plans.profiling.columns import top_values
from roadsieve.plans.profiling.estimates import distinct_estimates
from roadsieve.plans.quality.consistency import crash_time_mismatches
from roadsieve.plans.quality.evaluation import evaluate_configured_rules, evaluate_feed
from roadsieve.plans.quality.failures import discarded_records, review_sample
from roadsieve.plans.silver.conformed import (
    conform_vehicles,
    normalize_crash_times,
    trim_crashes,
)
from roadsieve.plans.silver.keyed import CurrentVehicles
from roadsieve.sources.archive import Archive
from roadsieve.sources.csv_text import read_csv_text
from roadsieve.sources.lake import Lake

# HotSpot does not JIT-compile methods above this bytecode size; interpreting them is about 10x slower.
HUGE_METHOD_LIMIT = 8_000


def explain_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def shuffle_subplans(df: DataFrame) -> list[str]:
    """Return the subplan under each shuffle exchange in the physical plan."""
    subplan_pattern = r"(?m)^([ :]*)[+:]- Exchange (?=((?:.*\n\1[ :] )*.*))"
    return [
        subplan
        for _, subplan in re.findall(subplan_pattern, explain_plan(df, "simple"))
    ]


@pytest.fixture(autouse=True)
def fixed_plans(configure):
    configure({"spark.sql.adaptive.enabled": "false"})


@pytest.mark.parametrize(
    "job",
    [
        conform_vehicles,
        trim_crashes,
        normalize_crash_times,
        evaluate_feed,
        evaluate_configured_rules,
        discarded_records,
    ],
)
def test_row_level_jobs_have_no_shuffles_or_python_udfs(spark, awkward_archive, job):
    assert not re.search(
        "Exchange|Python|Arrow", explain_plan(job(spark, awkward_archive))
    )


def test_scan_pushes_down_latest_snapshot_filter_and_prunes_columns(
    spark, awkward_archive
):
    plan = explain_plan(Archive(spark, awkward_archive).silver().select("collision_id"))
    assert "EqualTo(file_id,7)" in re.search("PushedFilters: .*", plan)[0]
    scanned_columns = re.findall(
        r"(\w+):", re.search("ReadSchema: struct<(.*)>", plan)[1]
    )
    assert scanned_columns == ["file_id", "unique_id", "collision_id", "vehicle_year"]


def test_route_filter_does_not_repeat_numeric_parsing(spark, awkward_archive):
    assert (
        explain_plan(Archive(spark, awkward_archive).silver()).count("decimal(19,0)")
        == 2
    )


@pytest.mark.parametrize(
    "job",
    [
        evaluate_configured_rules,
        driver_profile,
        distinct_estimates,
        crash_time_mismatches,
    ],
)
def test_codegen_for_widest_jobs_stays_below_jit_method_limit(
    spark, awkward_archive, job
):
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", explain_plan(job(spark, awkward_archive), "codegen")
    )
    assert max(map(int, method_sizes)) < HUGE_METHOD_LIMIT


@pytest.mark.parametrize("job", [top_values, review_sample])
def test_window_group_limit_is_applied_before_shuffle(spark, awkward_archive, job):
    assert re.search(
        r"row_number\(\), \d+, Partial", explain_plan(job(spark, awkward_archive))
    )


@pytest.mark.parametrize("job", [injury_rates, crash_time_mismatches])
def test_uses_salted_join_when_collisions_are_too_large_to_broadcast(
    spark, awkward_archive, as_if_large, job
):
    plan = explain_plan(job(spark, awkward_archive))
    assert "Broadcast" not in plan and "_salt" in plan


def test_large_csv_is_read_in_place_and_shuffles_only_cross_split_records(
    spark, tmp_path, as_if_large, configure
):
    configure({"spark.sql.files.maxPartitionBytes": 500})
    path = tmp_path / "export.csv"
    path.write_text("A,B\n" + '1,"two\nlines"\n' * 500)
    df = read_csv_text(spark, str(path))
    assert df.inputFiles() == [path.as_uri()] and df.count() == 500
    (subplan,) = shuffle_subplans(df)
    assert re.search(r"Filter \(*resumes#\d+ OR stays_open#\d+", subplan)


def test_merge_does_not_shuffle_target_table(
    spark, awkward_archive, tmp_path, as_if_large, configure
):
    archive = Archive(spark, awkward_archive)
    vehicles = CurrentVehicles(archive, Lake(spark, str(tmp_path)))
    vehicles.store_base()
    vehicles.merge(archive.snapshots().filter("file_id = 22"))
    configure({"spark.sql.shuffle.partitions": 50})
    upserts_df = vehicles.winners(archive.clean_records(CRASH_DAY))
    assert (
        "Bucketed: true" in explain_plan(upserts_df, "simple")
        and shuffle_subplans(vehicles.read()) == []
    )
    assert shuffle_subplans(upserts_df) and not any(
        "removed" in subplan for subplan in shuffle_subplans(upserts_df)
    )
