from datetime import date

import pytest

from roadsieve.datasets import vehicle_rules
from roadsieve.operators.quality import annotate, evaluate
from roadsieve.operators.rules import rules_from_config
from roadsieve.plans.quality.evaluation import evaluate_configured_rules
from roadsieve.sources.archive import AS_OF_SETTING
from tests.archives import vehicle, write_archive
from tests.comparing import assert_rows

SCHEMA = "unique_id bigint, collision_id bigint, vehicle_year bigint"
RUN_DATE = "2026-02-27"
RULES = vehicle_rules(2026)
BAD_YEAR = "invalid_vehicle_year_range"
NO_ID = "discard_missing_id"


def test_year_bounds_are_inclusive_and_null_year_is_invalid(table):
    result = evaluate(
        table(SCHEMA, *[(1, 5, year) for year in (1899, 1900, 2027, 2028, None)]),
        RULES,
        RUN_DATE,
    )
    assert result.clean.columns == [
        "unique_id",
        "collision_id",
        "vehicle_year",
        "run_date",
    ]
    assert_rows(result.clean, [(1, 5, 1900, RUN_DATE), (1, 5, 2027, RUN_DATE)])
    assert_rows(
        result.quarantine,
        [(1, 5, year, BAD_YEAR, RUN_DATE) for year in (1899, 2028, None)],
    )
    assert_rows(result.discard, [])


def test_missing_id_takes_precedence_over_invalid_year_and_both_reasons_are_recorded(
    table,
):
    result = evaluate(
        table(SCHEMA, (None, 5, 2000), (1, None, 2000), (None, 5, 3)), RULES, RUN_DATE
    )
    assert_rows(result.quarantine, [])
    assert_rows(
        result.discard,
        [
            (None, 5, 2000, NO_ID, RUN_DATE),
            (1, None, 2000, NO_ID, RUN_DATE),
            (None, 5, 3, f"{BAD_YEAR};{NO_ID}", RUN_DATE),
        ],
    )


@pytest.mark.parametrize("run_date", [None, ""])
def test_run_date_and_year_bound_default_to_today(table, run_date):
    today = date.today()
    result = evaluate(
        table(SCHEMA, (1, 5, today.year + 1), (2, 5, today.year + 2)),
        vehicle_rules(),
        run_date,
    )
    assert result.run_date == today.isoformat()
    assert_rows(result.clean, [(1, 5, today.year + 1, today.isoformat())])


def test_missing_year_column_fails_all_rows(table):
    annotated_df = annotate(
        table("unique_id bigint, collision_id bigint", (1, 5), (None, 5)), RULES
    )
    assert_rows(
        annotated_df,
        [
            (1, 5, "No_vehicle_year", "quarantine"),
            (None, 5, f"No_vehicle_year;{NO_ID}", "discard"),
        ],
    )


def test_missing_id_column_skips_key_rule(table):
    annotated_df = annotate(
        table("unique_id bigint, vehicle_year bigint", (None, 2000)), RULES
    )
    assert_rows(annotated_df, [(None, 2000, "", "clean")])


def test_empty_string_collision_id_is_valid(table):
    df = table(
        "unique_id bigint, collision_id string, vehicle_year bigint",
        (1, "", 2000),
        (2, None, 2000),
    )
    assert_rows(evaluate(df, RULES, RUN_DATE).clean, [(1, "", 2000, RUN_DATE)])


def test_preserves_extra_columns_and_overwrites_existing_dq_columns(table):
    df = table(
        f"route string, dq_reasons string, run_date string, {SCHEMA}",
        ("A9", "old", "x", 1, 5, 3),
    )
    assert_rows(
        evaluate(df, RULES, RUN_DATE).quarantine, [("A9", BAD_YEAR, RUN_DATE, 1, 5, 3)]
    )


def test_report_lists_totals_then_reasons_by_descending_count(table):
    df = table(
        SCHEMA, (1, 5, 2000), (1, 5, 2000), (2, 5, 3), (3, 5, None), (None, 5, 3)
    )
    assert [
        tuple(row) for row in evaluate(df, RULES, RUN_DATE).metrics.report.collect()
    ] == [
        (RUN_DATE, "total_rows_read", 5, None, None),
        (RUN_DATE, "total_clean", 2, None, None),
        (RUN_DATE, "total_quarantine", 2, None, None),
        (RUN_DATE, "total_discard", 1, None, None),
        (RUN_DATE, "dq_reason_count", 3, BAD_YEAR, 3),
        (RUN_DATE, "dq_reason_count", 1, NO_ID, 1),
    ]


def test_empty_input_yields_zero_totals_and_no_reasons(table):
    metrics = evaluate(table(SCHEMA), RULES, RUN_DATE).metrics
    assert [row.value for row in metrics.summary.collect()] == [0, 0, 0, 0]
    assert metrics.by_reason.columns == ["run_date", "reason", "count"]
    assert_rows(metrics.by_reason, [])


def test_rule_order_and_severity_come_from_config(table):
    rules = rules_from_config(
        [
            {
                "code": "plate",
                "check": "matches",
                "column": "plate",
                "pattern": "[A-Z]+|[0-9]+",
                "severity": "discard",
            },
            {
                "code": "crowded",
                "check": "at_most",
                "column": "aboard",
                "limit_column": "seats",
            },
        ]
    )
    df = table(
        "plate string, aboard int, seats int",
        ("AB", 2, None),
        ("12", 3, 2),
        ("A1", 3, 2),
        (None, 1, 1),
    )
    assert_rows(
        annotate(df, rules).select("dq_reasons", "route"),
        [
            ("", "clean"),
            ("crowded", "quarantine"),
            ("plate;crowded", "discard"),
            ("plate", "discard"),
        ],
    )


def test_depends_on_lookup_table_matches_inline_mapping_in_batch_and_streaming(
    spark, table, tmp_path
):
    lookup_path = str(tmp_path / "pairs")
    input_path = str(tmp_path / "feed")
    table("given string, usual string", ("LU", "RUMO"), ("LU", "RUMO")).write.parquet(
        lookup_path
    )
    config = {
        "code": "make",
        "check": "depends_on",
        "column": "make",
        "determinant": "model",
    }
    inline_rules, table_rules = (
        rules_from_config([config | {"usual": lookup}])
        for lookup in ({"LU": "RUMO"}, lookup_path)
    )
    valid_rows = [("Lu", "rumo"), ("Lu", None), ("Do", "DUVUN"), (None, "DUVUN")]
    df = table("model string, make string", ("Lu", "DUVUN"), *valid_rows)
    expected = [
        ("Lu", "DUVUN", "make", "quarantine"),
        *((*row, "", "clean") for row in valid_rows),
    ]
    assert_rows(annotate(df, inline_rules), expected)
    assert_rows(annotate(df, table_rules), expected)

    df.write.parquet(input_path)
    writer = annotate(
        spark.readStream.schema(df.schema).parquet(input_path), table_rules
    ).writeStream
    writer.trigger(availableNow=True).start(
        format="memory", queryName="judged_makes"
    ).awaitTermination()
    try:
        assert_rows(spark.table("judged_makes"), expected)
    finally:
        spark.catalog.dropTempView("judged_makes")


@pytest.mark.parametrize(
    "change",
    [
        {"check": "guess"},
        {"severity": "warn"},
        {"code": "a;b"},
        {"code": ""},
        {"typo": 1},
        {"read_as": "colour"},
    ],
)
def test_rejects_invalid_rule_config(change):
    with pytest.raises(ValueError):
        rules_from_config(
            [
                {
                    "code": "c",
                    "check": "in_range",
                    "column": "n",
                    "minimum": 0,
                    "maximum": 1,
                }
                | change
            ]
        )


def test_archive_jobs_use_configured_as_of_date(spark, tmp_path, configure):
    archive = write_archive(
        tmp_path,
        bronze_vehicles=[vehicle(1, 1, 1, vehicle_year=2022, crash_time="1:1")],
    )
    assert_rows(evaluate_configured_rules(spark, archive), [(1, "", "clean")])
    configure({AS_OF_SETTING: "2020-06-01"})
    assert_rows(
        evaluate_configured_rules(spark, archive), [(1, BAD_YEAR, "quarantine")]
    )
