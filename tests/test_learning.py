"""Test models for holdout accuracy, data leakage and reproducibility. Injected records are synthetic."""

import json
import os
import random
import statistics
from collections import Counter
from dataclasses import astuple

import pytest

from roadsieve.operators.conform import Field, conform
from roadsieve.operators.quality import annotate, evaluate
from roadsieve.operators.rules import rules_from_config
from roadsieve.plans.learning import rule_discovery
from roadsieve.plans.learning.anomalies import record_anomalies
from roadsieve.plans.learning.imputation import (
    impute_vehicle_types,
    impute_vehicle_years,
    learn_vehicle_types,
    learn_vehicle_years,
)
from roadsieve.plans.learning.injury_risk import injury_risk, learn_injury_risk
from roadsieve.plans.learning.rule_discovery import discover_rules
from roadsieve.plans.learning.scorecard import holdout_scores
from roadsieve.sources.archive import VEHICLE_FIELDS, Archive
from tests.archives import generate_edge_case_tables, file, vehicle, write_archive
from tests.comparing import run_query, assert_rows, rows_of

SNAPSHOT = [file(1, "full", "2025-01-01")]
IS_DEPENDENCY = "rule_kind = 'depends_on'"


def split(predictions_df, split_name):
    return predictions_df.filter(predictions_df.data_split == split_name).collect()


def test_year_model_outperforms_median_baseline(spark, sample_archive):
    result = learn_vehicle_years(Archive(spark, sample_archive))
    median_year = statistics.median_low(
        row.vehicle_year for row in split(result.predictions, "train")
    )
    holdout = split(result.predictions, "holdout")
    mae = statistics.mean(abs(row.predicted_year - row.vehicle_year) for row in holdout)
    baseline = statistics.mean(abs(median_year - row.vehicle_year) for row in holdout)
    assert mae <= 0.8 * baseline
    assert astuple(result.holdout)[2:] == pytest.approx([len(holdout), mae, baseline])


def test_type_model_outperforms_majority_class_baseline(spark, sample_archive):
    result = learn_vehicle_types(Archive(spark, sample_archive))
    majority_class = statistics.mode(
        row.vehicle_type for row in split(result.predictions, "train")
    )
    holdout = split(result.predictions, "holdout")
    accuracy = statistics.mean(
        row.predicted_type == row.vehicle_type for row in holdout
    )
    baseline = statistics.mean(majority_class == row.vehicle_type for row in holdout)
    assert accuracy >= baseline + 0.1
    assert astuple(result.holdout)[2:] == pytest.approx(
        [len(holdout), accuracy, baseline]
    )


def test_injury_risk_auc_and_calibration_on_temporal_holdout(spark, sample_archive):
    result = learn_injury_risk(Archive(spark, sample_archive))
    holdout = split(result.predictions, "holdout")
    positives, negatives = (
        [row.risk for row in holdout if row.injured == injured]
        for injured in (True, False)
    )
    auc = statistics.mean(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    assert auc >= 0.65
    assert result.holdout.score == pytest.approx(auc, abs=1e-12)
    assert statistics.mean(row.risk for row in holdout) == pytest.approx(
        len(positives) / len(holdout), abs=0.05
    )


def test_edge_case_records_get_expected_split_and_valid_year(
    spark, awkward_archive, as_if_large
):
    predictions_df = impute_vehicle_years(spark, awkward_archive)
    expected_sql = """
        SELECT unique_id, if(bad_year, 'impute', if(unique_id % 5 = 0, 'holdout', 'train')), vehicle_year, true
        FROM current_records WHERE NOT no_id QUALIFY row_id = max(row_id) OVER (PARTITION BY unique_id)"""
    actual_df = predictions_df.withColumn(
        "predicted_year", predictions_df.predicted_year.between(1900, 2027)
    )
    assert_rows(actual_df, run_query(awkward_archive, expected_sql))


def test_edge_case_records_get_expected_split_and_known_type(
    spark, awkward_archive, as_if_large
):
    predictions_df = impute_vehicle_types(spark, awkward_archive)
    expected_sql = """
        SELECT unique_id, if(type_label = 'UNKNOWN', 'impute', if(unique_id % 5 = 0, 'holdout', 'train')), type_label
        FROM silver_by_key"""
    assert_rows(
        predictions_df.drop("predicted_type"), run_query(awkward_archive, expected_sql)
    )
    train_labels = {row.vehicle_type for row in split(predictions_df, "train")}
    assert {row.predicted_type for row in predictions_df.collect()} <= train_labels


def test_edge_case_collisions_get_expected_split_and_valid_probability(
    spark, awkward_archive, as_if_large
):
    risk_df = injury_risk(spark, awkward_archive)
    expected_sql = """
        SELECT collision_id, if(year(crash_day) < 2025, 'train', 'holdout'), persons_injured > 0, true
        FROM crashes SEMI JOIN silver USING (collision_id) WHERE crash_day NOTNULL AND persons_injured >= 0"""
    assert_rows(
        risk_df.withColumn("risk", risk_df.risk.between(0, 1)),
        run_query(awkward_archive, expected_sql),
    )


def test_holdout_records_do_not_leak_into_training(spark, tmp_path):
    holdout = [
        vehicle(n, 1, 5 * n, vehicle_year=1950, vehicle_type="Bus", vehicle_model="Old")
        for n in range(9)
    ]
    crashes = [
        {
            "row_id": 1,
            "collision_id": "500",
            "crash_date": "2025-01-01",
            "persons_injured": "1",
        }
    ]
    tables = {"bronze_files": SNAPSHOT, "bronze_crashes": crashes}
    holdout_only_archive = write_archive(
        tmp_path / "untrained", bronze_vehicles=holdout, **tables
    )
    for job in (impute_vehicle_years, impute_vehicle_types, injury_risk):
        assert {row[-1] for row in job(spark, holdout_only_archive).collect()} == {None}

    mixed_archive = write_archive(
        tmp_path / "trained", bronze_vehicles=[*holdout, vehicle(99, 1, 1)], **tables
    )
    assert {
        row.predicted_year
        for row in impute_vehicle_years(spark, mixed_archive).collect()
    } == {2010}
    assert {
        row.predicted_type
        for row in impute_vehicle_types(spark, mixed_archive).collect()
    } == {"VAN"}
    assert_rows(
        holdout_scores(spark, mixed_archive),
        [
            ("vehicle_year", "mean_absolute_error", 9, 60.0, 60.0),
            ("vehicle_type", "accuracy", 9, 0.0, 0.0),
        ],
    )


@pytest.mark.parametrize(
    "job",
    [
        impute_vehicle_years,
        impute_vehicle_types,
        injury_risk,
        record_anomalies,
        discover_rules,
    ],
)
def test_results_do_not_depend_on_row_order_or_partitioning(
    spark, awkward_archive, tmp_path, configure, job
):
    expected = rows_of(job(spark, awkward_archive))
    reversed_archive = write_archive(
        tmp_path,
        **{
            name: rows[::-1] for name, rows in generate_edge_case_tables(seed=1).items()
        },
    )
    configure(
        {
            "spark.sql.shuffle.partitions": 3,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert expected and rows_of(job(spark, reversed_archive)) == expected


def generate_correlated_vehicles(file_id, num_records):
    """Yield records whose vehicle model determines the make, type, year range and approximate occupant count."""
    rng = random.Random(file_id)
    profiles = [
        ("Lu", "RUMO", "Bus", 2000, 20),
        ("Do", "DUVUN", "Bicycle", 2020, 1),
        ("Ka", "BAEDOR", "Van", 2010, 3),
    ]
    for i in range(num_records):
        model, make, vehicle_type, year, occupants = rng.choice(profiles)
        fields = {
            "vehicle_model": model,
            "vehicle_make": make,
            "vehicle_type": vehicle_type,
            "driver_sex": rng.choice("MF"),
        }
        fields |= {
            "vehicle_year": year + rng.randrange(5),
            "vehicle_occupants": occupants + rng.randrange(2),
        }
        yield vehicle(file_id * 10_000 + i, file_id, i, **fields)


def test_injected_anomalies_rank_highest(spark, tmp_path, as_if_large):
    base_fields = {
        "vehicle_make": "DUVUN",
        "vehicle_type": "Bicycle",
        "vehicle_year": 2021,
        "vehicle_occupants": 1,
    }
    injected = [
        vehicle(1, 1, 1, **base_fields | {"vehicle_occupants": 20}),
        vehicle(2, 1, 2, **base_fields | {"vehicle_year": 2001}),
        vehicle(3, 1, 3, **base_fields | {"vehicle_make": "RUMO"}),
        vehicle(
            4, 1, 4, **base_fields | {"vehicle_make": None, "vehicle_occupants": None}
        ),
        vehicle(5, 1, 5, vehicle_type=None),
    ]
    archive = write_archive(
        tmp_path,
        bronze_files=SNAPSHOT,
        bronze_vehicles=[*generate_correlated_vehicles(1, 600), *injected],
    )
    ranked = sorted(record_anomalies(spark, archive).collect())
    scores = sorted((row.anomaly_score for row in ranked), reverse=True)
    assert len(ranked) == 605 and all(
        row.anomaly_rank == 1 + scores.index(row.anomaly_score) for row in ranked
    )
    assert (ranked[-1].row_id, ranked[-1].anomaly_score, ranked[-1].oddest) == (
        5,
        0,
        None,
    )
    causes = {row.row_id: row.oddest for row in ranked[:3]}
    assert (
        causes[1] == "occupants_for_type"
        and causes[2].startswith("year_for")
        and causes[3].endswith("for_make")
    )
    assert ranked[3].anomaly_score < ranked[2].anomaly_score / 5


def test_discovers_injected_patterns_and_drifted_column_fails_validation(
    spark, tmp_path
):
    drifted = [
        record | {"driver_sex": "Male"}
        for record in generate_correlated_vehicles(2, 300)
    ]
    files = [*SNAPSHOT, file(2, "full", "2025-02-01")]
    archive = write_archive(
        tmp_path,
        bronze_files=files,
        bronze_vehicles=[*generate_correlated_vehicles(1, 600), *drifted],
    )
    proposals = discover_rules(spark, archive).collect()
    rules = {
        (row.column_name, row.rule_kind): json.loads(row.rule) for row in proposals
    }

    assert rules["driver_sex", "allowed_values"]["values"] == ["F", "M"]
    assert [
        rules["vehicle_year", "in_range"][bound] for bound in ("minimum", "maximum")
    ] == [2000, 2024]
    assert rules["crash_date", "readable"]["read_as"] == "day"
    assert ("unique_id", "required") in rules and ("unique_id", "matches") in rules
    assert ("unique_id", "allowed_values") not in rules and (
        "damage_notes",
        "required",
    ) not in rules

    dependencies = {
        (json.loads(row.rule).get("determinant"), row.column_name) for row in proposals
    }
    assert ("vehicle_model", "vehicle_make") in dependencies and (
        "vehicle_model",
        "driver_sex",
    ) not in dependencies
    failed_rules = {
        (row.column_name, row.rule_kind) for row in proposals if not row.holds
    }
    assert failed_rules == {("driver_sex", "allowed_values")}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_finds_vehicle_model_dependencies_and_no_id_determinants_at_every_scale(
    spark, scale
):
    proposals = discover_rules(
        spark, os.path.join(os.environ["TEST_DATA_DIR"], scale)
    ).collect()
    dependencies = {
        (json.loads(row.rule).get("determinant"), row.column_name) for row in proposals
    }
    assert {
        ("vehicle_model", "vehicle_make"),
        ("vehicle_model", "vehicle_type"),
    } <= dependencies
    assert not {determinant for determinant, _ in dependencies} & {
        "unique_id",
        "vehicle_id",
        "damage_notes",
    }


def test_free_text_is_detected_by_cardinality_not_length(spark, tmp_path):
    note = "dent, " * 50_000
    records = [
        vehicle(n, 1 + n // 9, n, damage_notes=note, pre_crash=note if n % 2 else n)
        for n in range(12)
    ]
    archive = write_archive(
        tmp_path,
        bronze_files=[*SNAPSHOT, file(2, "full", "2025-02-01")],
        bronze_vehicles=records,
    )
    proposals_df = discover_rules(spark, archive).filter(
        "column_name IN ('damage_notes', 'pre_crash') AND holds"
    )
    common_rules = [
        (name, kind)
        for name in ("damage_notes", "pre_crash")
        for kind in ("required", "matches")
    ]
    assert_rows(
        proposals_df.select("column_name", "rule_kind"),
        [*common_rules, ("damage_notes", "allowed_values")],
    )


def test_format_rule_validates_long_values_in_full(spark, tmp_path):
    noisy_text = "".join(
        f"w{char}" for char in random.Random(1).choices(" ,;:/-+*()[]#\\🚗", k=20_000)
    )

    def build_record(n, file_id, suffix):
        fields = {
            "pre_crash": "k=1;" * 40,
            "vehicle_id": "1," * (20 + n),
            "damage_notes": noisy_text if n % 4 else None,
        }
        return vehicle(
            n,
            file_id,
            n,
            **{name: text and text + suffix for name, text in fields.items()},
        )

    # Synthetic data: the last 20 records have values with a corrupted final character.
    records = [
        build_record(n, 1 + n // 120, "7" if n < 140 else "?") for n in range(160)
    ]
    archive = write_archive(
        tmp_path,
        bronze_files=[*SNAPSHOT, file(2, "full", "2025-02-01")],
        bronze_vehicles=records,
    )
    rules = {
        row.column_name: row
        for row in discover_rules(spark, archive)
        .filter("rule_kind = 'matches'")
        .collect()
    }
    for name, violations in {
        "pre_crash": 20,
        "vehicle_id": 20,
        "damage_notes": 15,
    }.items():
        assert (
            rules[name].train_violations,
            rules[name].trial_violations,
            rules[name].holds,
        ) == (0, violations, False)
    assert len(rules["pre_crash"].rule) < 250 and len(rules["vehicle_id"].rule) < 250


def test_applying_proposed_rules_reproduces_violation_counts(spark, sample_archive):
    proposals = discover_rules(spark, sample_archive).collect()
    rules = rules_from_config(json.loads(row.rule) for row in proposals)
    conformed_df = conform(
        Archive(spark, sample_archive).current_rows(), list(map(Field, VEHICLE_FIELDS))
    )
    violation_counts = Counter(
        dict(evaluate(conformed_df, rules).metrics.by_reason.drop("run_date").collect())
    )
    assert violation_counts["vehicle_make_depends_on_vehicle_model"] > 0
    for rule, row in zip(rules, proposals):
        assert violation_counts[rule.code] == row.trial_violations


def test_dependency_rule_covers_rare_determinant_values(spark, tmp_path, as_if_large):
    train = [
        (1, f"m{model}", f"make{model % 7}") for model in range(600) for _ in range(3)
    ]
    train += [(1, "tied", "make0"), (1, "tied", "make1")]
    invalid = [(2, f"m{model}", "other") for model in range(600)] + [
        (2, "tied", "make0")
    ]
    valid = (
        [(2, "m0", "make0")] * 300
        + [(2, "tied", "make1")] * 2
        + [(2, "new", "other"), (2, "m1", None)]
    )
    records = [
        vehicle(n, file_id, n, vehicle_model=model, vehicle_make=make)
        for n, (file_id, model, make) in enumerate(invalid + valid + train)
    ]
    archive = write_archive(
        tmp_path,
        bronze_files=[*SNAPSHOT, file(2, "full", "2025-02-01")],
        bronze_vehicles=records,
    )
    lookup_dir = str(tmp_path / "rule tables [1]")
    (proposal,), rerun = (
        discover_rules(spark, archive, lookup_dir).filter(IS_DEPENDENCY).collect()
        for _ in range(2)
    )
    rule_config = json.loads(proposal.rule)
    assert rerun == [proposal] and lookup_dir in rule_config["usual"]

    conformed_df = conform(
        Archive(spark, archive).current_rows(),
        list(map(Field, VEHICLE_FIELDS)),
        keep=["row_id"],
    )
    df = annotate(conformed_df, rules_from_config([rule_config]))
    assert df.columns == [
        *conformed_df.columns,
        "dq_reasons",
        "route",
    ] and proposal.trial_violations == len(invalid)
    assert_rows(
        df.select("row_id", "route"),
        list(enumerate(["quarantine"] * len(invalid) + ["clean"] * len(valid))),
    )


def test_prunes_unrelated_column_pairs_and_finds_dependency_at_threshold(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(1)
    original_label_pairs = rule_discovery._label_pairs
    seen_pairs = set()

    def build_record(n):
        model, occurrence = divmod(n, 20)
        fields = {name: f"v{rng.randrange(30)}" for name in VEHICLE_FIELDS[1:]} | {
            "vehicle_model": f"m{model}"
        }
        # The model determines the make in exactly 85% of the records, and the type in one record fewer.
        fields |= {"vehicle_make": f"make{model % 10}"} if occurrence < 17 else {}
        fields |= (
            {"vehicle_type": f"type{model // 10}"} if occurrence < 17 and n else {}
        )
        return vehicle(n, 1, n, **fields)

    def spy_label_pairs(*args):
        counts_df = original_label_pairs(*args)
        seen_pairs.update(
            row.pair for row in counts_df.select("pair").distinct().collect()
        )
        return counts_df

    monkeypatch.setattr(rule_discovery, "_label_pairs", spy_label_pairs)
    files = [*SNAPSHOT, file(2, "full", "2025-02-01")]
    archive = write_archive(
        tmp_path,
        bronze_files=files,
        bronze_vehicles=list(map(build_record, range(1000))),
    )
    (actual,) = discover_rules(spark, archive).filter(IS_DEPENDENCY).collect()
    assert (json.loads(actual.rule)["code"], actual.train_violations) == (
        "vehicle_make_depends_on_vehicle_model",
        150,
    )
    assert 1 <= len(seen_pairs) <= 2
