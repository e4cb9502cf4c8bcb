"""Test report tie-breaking, quantile positions and threshold boundaries on synthetic data with hand-computed results."""

from datetime import date, timedelta
from itertools import count

import pytest

from roadsieve.functions.numbers import parse_thousandths
from roadsieve.operators.metrics import TOTALS
from roadsieve.plans.gold import collisions, trends
from roadsieve.plans.gold.hotspots import crash_hotspots
from roadsieve.plans.gold.refresh import apply_withdrawals, refresh_type_counts
from roadsieve.plans.quality.consistency import year_outliers
from roadsieve.plans.quality.deliveries import reporting_lag
from roadsieve.plans.quality.keys import id_gaps
from roadsieve.plans.quality.past_runs import reconcile_metrics, trend_alerts
from roadsieve.plans.silver.history import snapshot_diff
from tests.archives import file, vehicle, write_archive
from tests.comparing import assert_rows

OLD, BETWEEN, NEW, AFTER = 1, 2, 3, 4
FILES = [
    file(OLD, "full", "2025-01-01"),
    file(BETWEEN, "incremental", "2025-03-01"),
    file(NEW, "full", "2025-03-01"),
    file(AFTER, "incremental", "2025-03-31T23:59:59"),
]


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on records that default to the latest snapshot, with row_id and unique_id numbered from 1."""

    def run_job(job, *records, **tables):
        row_defaults = ({"row_id": n, "file_id": NEW, "unique_id": n} for n in count(1))
        vehicles = [
            vehicle(**defaults | record)
            for defaults, record in zip(row_defaults, records)
        ]
        return job(
            spark,
            write_archive(
                tmp_path, bronze_files=FILES, bronze_vehicles=vehicles, **tables
            ),
        )

    return run_job


def crashes(*records: dict) -> list[dict]:
    return [
        {"row_id": n, "collision_id": str(n)} | record
        for n, record in enumerate(records, 1)
    ]


def test_yearly_metrics_interpolate_median_age_and_compare_only_consecutive_years(run):
    records_2021 = [
        {
            "crash_date": "12/31/2021",
            "vehicle_year": 2021 - age,
            "collision_id": age % 2,
        }
        for age in (-1, 2, 5, 30)
    ]
    other_records = [
        {"crash_date": day} for day in ("01/01/2022", "01/01/2024", "02/30/2024")
    ]
    assert_rows(
        run(trends.yearly_metrics, *records_2021, *other_records),
        [
            (2021, 4, 2, 9.0, 3.5, None),
            (2022, 1, 1, 12.0, 12.0, -3),
            (2024, 1, 1, 14.0, 14.0, None),
        ]
        + [(None, 1, 1, None, None, None)],
    )


def test_driver_profile_counts_a_factor_once_per_record_and_breaks_ties_by_name(run):
    records = [
        {
            "driver_sex": "m",
            "contributing_factor_1": "Speed",
            "contributing_factor_2": "SPEED ",
        },
        {"driver_sex": "M", "contributing_factor_2": "Glare"},
        {"driver_sex": "M"},
        {"contributing_factor_1": "unknown"},
    ]
    expected = [
        (2024, "M", "UNKNOWN", 3, 0.75, "GLARE", 1),
        (2024, "UNKNOWN", "UNKNOWN", 1, 0.25, None, 0),
    ]
    assert_rows(run(trends.driver_profile, *records), expected)


def test_rolling_window_spans_twelve_calendar_months(run):
    vans = [
        {"crash_date": day}
        for day in ("2023-01-31", "2023-01-01", "2023-12-31", "2024-01-01")
    ]
    assert_rows(
        run(
            trends.vehicle_type_trends,
            *vans,
            {"crash_date": "2024-01-15", "vehicle_type": None},
        ),
        [
            ("VAN", date(2023, 1, 1), 2, 1.0, 2, 0),
            ("VAN", date(2023, 12, 1), 1, 1.0, 3, 0),
            ("VAN", date(2024, 1, 1), 1, 0.5, 2, 2),
            ("UNKNOWN", date(2024, 1, 1), 1, 0.5, 1, 0),
        ],
    )


def test_top_makes_break_ties_by_name_and_keep_previous_rank_outside_top_ten(run):
    makes = {2021: "LKJIHGFEDCBA", 2022: "LLZ", 2024: "L"}
    records = [
        {"crash_date": f"01/01/{year}", "vehicle_make": make}
        for year in makes
        for make in makes[year]
    ]
    expected_2021 = [
        (2021, rank, make, 1, None) for rank, make in enumerate("ABCDEFGHIJ", 1)
    ]
    expected_later = [
        (2022, 1, "L", 2, 12),
        (2022, 2, "Z", 1, None),
        (2024, 1, "L", 1, None),
    ]
    assert_rows(
        run(trends.top_makes_by_year, *records, {}), expected_2021 + expected_later
    )


def test_hour_weekday_profile_covers_every_hour_from_monday_to_sunday(run):
    crash_times = [
        ("03/04/2024", "0:0"),
        ("03/04/2024", "0:59:59"),
        ("03/10/2024", "23:59"),
        ("03/10/2024", "24:00"),
    ]
    profile = run(
        trends.hour_weekday_profile,
        *({"crash_date": day, "crash_time": time} for day, time in crash_times),
    )
    assert profile.count() == 168
    assert_rows(
        profile.filter("vehicles + collisions > 0"), [(1, 0, 2, 1), (7, 23, 1, 1)]
    )


def test_vehicle_crash_table_joins_latest_crash_record_without_fan_out(run):
    crash_versions = crashes(
        {"district": "Old", "persons_injured": "4"},
        {"collision_id": " 1", "district": " New "},
    )
    records = [
        {"collision_id": "1"},
        {"collision_id": "1", "crash_date": None},
        {"collision_id": "01"},
    ]
    day = date(2024, 3, 4)
    assert_rows(
        run(collisions.vehicle_crash_table, *records, bronze_crashes=crash_versions),
        [
            (1, 1, "1", "VAN", "UNKNOWN", 2010, day, 14, 2, "New", None, 2),
            (2, 2, "1", "VAN", "UNKNOWN", 2010, None, None, 2, "New", None, 2),
            (3, 3, "01", "VAN", "UNKNOWN", 2010, day, 14, None, None, None, 1),
        ],
    )


def test_collision_summary_sums_valid_occupant_counts_from_latest_records(run):
    records = [
        {"vehicle_occupants": 50, "vehicle_year": 1950, "vehicle_type": "Replaced"},
        {"unique_id": 1, "vehicle_occupants": 99},
        {
            "vehicle_occupants": 100,
            "vehicle_year": 2020,
            "vehicle_type": None,
            "crash_date": "2024-03-03",
        },
        {"collision_id": " ", "vehicle_occupants": -1, "crash_date": None},
    ]
    expected = [("500", 2, date(2024, 3, 3), 2010, 2020, 99, ["UNKNOWN", "VAN"])]
    expected += [("", 1, None, 2010, 2010, None, ["VAN"])]
    assert_rows(run(collisions.collision_summary, *records), expected)


def test_type_pairs_count_distinct_collisions_and_all_record_pairs(run):
    types = {"1": "AAABB", "2": "AB", "3": "C", "0": "CC"}
    records = [
        {"collision_id": key, "vehicle_type": vehicle_type}
        for key in types
        for vehicle_type in types[key]
    ]
    assert_rows(
        run(collisions.vehicle_type_pairs, *records),
        [("A", "A", 1, 3), ("A", "B", 2, 7), ("B", "B", 1, 1)],
    )


def test_age_band_boundaries_are_five_ten_and_twenty(run):
    crash_records = crashes(
        {"persons_injured": "0"}, {"persons_injured": "1"}, {"persons_injured": "-1"}
    )
    cases = [
        (-1, 1),
        (4, 2),
        (5, 1),
        (9, 1),
        (10, 2),
        (19, 2),
        (20, 2),
        (20, 3),
        (20, 4),
    ]
    records = [
        {"vehicle_year": 2024 - age, "collision_id": collision_id}
        for age, collision_id in cases
    ]
    assert_rows(
        run(
            collisions.injury_rates,
            *records,
            {"collision_id": 1, "crash_date": ""},
            bronze_crashes=crash_records,
        ),
        [
            ("VAN", "under_5", 2, 1, 0.5),
            ("VAN", "5_to_9", 2, 0, 0.0),
            ("VAN", "10_to_19", 2, 2, 1.0),
            ("VAN", "20_plus", 1, 1, 1.0),
            ("VAN", "unknown", 1, 0, 0.0),
        ],
    )


def test_refresh_regroups_updated_records_and_ignores_stale_records(run):
    stale = {"file_id": AFTER, "unique_id": 3, "vehicle_type": "Taxi"}
    updated = {
        "file_id": AFTER,
        "unique_id": 2,
        "vehicle_type": "Bus",
        "crash_date": None,
    }
    assert_rows(
        run(refresh_type_counts, stale, {}, {}, updated),
        [(2024, "VAN", 2, 1), (None, "BUS", 0, 1)],
    )


def test_key_in_new_snapshot_is_not_withdrawn_even_if_record_is_invalid(run):
    existing = [
        {"file_id": OLD},
        {"file_id": OLD},
        {"file_id": BETWEEN, "crash_date": None},
        {"file_id": AFTER},
    ]
    result = run(
        apply_withdrawals,
        *existing,
        {"unique_id": "1.0", "collision_id": None, "vehicle_year": 1},
        {},
    )
    assert_rows(
        result.select(
            "unique_id",
            "vehicle_year",
            "row_id",
            "crash_year",
            "outcome",
            "gold_vehicles",
        ),
        [
            (1, 2010, 1, 2024, "kept", 1),
            (2, 2010, 2, 2024, "withdrawn", 1),
            (3, 2010, 3, None, "withdrawn", 0),
        ],
    )


def test_parse_thousandths_returns_exact_floor_and_ceiling(table):
    cases = {
        "1.001": (1001, 1001),
        "-1.0005": (-1001, -1000),
        "90." + "0" * 50 + "1": (90_000, 90_001),
    }
    cases |= {
        "+.5": (500, 500),
        "-1e-400": (-1, 0),
        "-0.0e999": (0, 0),
        "12e1": (120_000, 120_000),
    }
    cases |= {
        "00120.E-4": (12, 12),
        "1e6": None,
        "1e99999999999": None,
        "1d": None,
        "": None,
        None: None,
    }
    parsed_df = table("text string", *((text,) for text in cases)).select(
        "text", parse_thousandths("text")
    )
    assert {
        text: bounds and tuple(bounds) for text, bounds in parsed_df.collect()
    } == cases


def test_hotspots_merge_diagonal_cells_and_require_more_than_twice_mean_density(
    run, caplog
):
    def make_crashes(
        latitude: str, longitude: str, num_records: int = 1, **fields: str
    ) -> list[dict]:
        return [{"latitude": latitude, "longitude": longitude, **fields}] * num_records

    # 12 occupied cells hold 24 collisions, so a cell needs 5 to be dense.
    records = make_crashes(
        "-0.0001", "1.001", 5, street_name="b", persons_injured="1"
    ) + make_crashes("90", "180", 4)
    records += make_crashes(
        "0", "1.0009", 5, street_name="a", persons_injured="-1", persons_killed="1"
    ) + make_crashes("5", "5", 2)
    records += [
        record for degrees in range(8) for record in make_crashes("1", str(degrees))
    ]
    invalid = (
        make_crashes("0", "-0.0", 9)
        + make_crashes("90.0000001", "1", 9)
        + make_crashes("1", None)
        + make_crashes("1", "1", 9, collision_id="0")
    )
    with caplog.at_level("INFO", "roadsieve"):
        assert_rows(
            run(crash_hotspots, bronze_crashes=crashes(*records, *invalid)),
            [(-1, 1001, 2, 10, 5, 5, "A")],
        )
    assert "19 collisions have no usable position" in caplog.text


def test_reconciliation_returns_first_matching_status(run):
    days = [date(2025, 1, day) for day in range(1, 8)]
    totals = [
        (day, metric, value)
        for day in days
        for metric, value in zip(TOTALS, (10, 5, 3, 2))
    ]
    totals = [*totals[:-1], totals[0], (days[6], TOTALS[1], 4)]
    totals.remove((days[5], TOTALS[3], 2))
    reasons = [
        (day, "invalid_vehicle_year_range", reason_count)
        for day, reason_count in zip(days, (3, 5, 2, 6, 3))
    ]
    reasons += [(day, "discard_missing_id", 2) for day in days[:4]]
    assert_rows(
        run(reconcile_metrics, run_totals=totals, run_reasons=reasons),
        [
            (days[0], 10, 5, 3, 2, 3, 2, "ok"),
            (days[1], 10, 5, 3, 2, 5, 2, "ok"),
            (days[2], 10, 5, 3, 2, 2, 2, "unbalanced"),
            (days[3], 10, 5, 3, 2, 6, 2, "unbalanced"),
            (days[4], 10, 5, 3, 2, 3, 0, "unbalanced"),
            (days[5], 10, 5, 3, None, 0, 0, "incomplete"),
            (days[6], 10, 5, 3, None, 0, 0, "conflicting"),
        ],
    )


def test_alerts_trigger_above_twice_the_rate_or_below_half_the_volume_of_seven_run_baseline(
    run,
):
    run_counts = [(200, 20), (100, 20), (0, 0), (74, 20), *[(100, 0)] * 5, (100, 12)]
    days = [date(2025, 1, 1) + timedelta(3 * n) for n in range(len(run_counts))]
    totals = [
        (day, metric, value)
        for day, counts in zip(days, run_counts)
        for metric, value in zip(TOTALS[::2], counts)
    ]
    alerts = run(trend_alerts, run_totals=totals)
    assert_rows(
        alerts.filter(alerts.run_date.isin(*days[:4], days[-1])),
        [
            (days[0], 200, 20, 0.1, None, False, False),
            (days[1], 100, 20, 0.2, 0.1, False, False),
            (days[3], 74, 20, 20 / 74, 40 / 300, True, True),
            (days[9], 100, 12, 0.12, 40 / 674, True, False),
        ],
    )


def test_lag_quantiles_use_nearest_rank_and_count_only_first_arrivals(run):
    lags = [-1, 0, 1, 2, 3, 4, 5, 6, 30, 31, 400]
    records = [
        {"file_id": AFTER, "crash_date": date(2025, 3, 31) - timedelta(lag)}
        for lag in lags
    ]
    redelivered = {"file_id": AFTER, "unique_id": 1, "crash_date": "01/01/1900"}
    assert_rows(
        run(reporting_lag, {}, *records, redelivered), [(AFTER, 11, 4, 31, 400, 2)]
    )


def test_year_is_outlier_beyond_three_interquartile_ranges(run):
    years = {
        "A": [1993, 1994, 2000, 2001, 2001, 2001, 2002, 2008, 2009],
        None: [2010, 2010, 2010, 2011],
    }
    records = [
        {"vehicle_make": make, "vehicle_year": year}
        for make in years
        for year in years[make]
    ]
    expected = [
        (1, 1, "A", 1993, 2000, 2002),
        (9, 9, "A", 2009, 2000, 2002),
        (13, 13, "UNKNOWN", 2011, 2010, 2010),
    ]
    assert_rows(run(year_outliers, *records), expected)


def test_finds_gaps_between_existing_ids_including_bigint_bounds(run):
    min_id, max_id = -(2**63), 2**63 - 1
    new_records = [
        {"unique_id": key, "vehicle_year": 1}
        for key in (min_id, 1, 2, 2, 4, 9, max_id, None)
    ]
    old_records = [{"unique_id": key, "file_id": OLD} for key in (4, 5, "5.0", 8)]
    assert_rows(
        run(id_gaps, *new_records, *old_records),
        [(min_id + 1, 0, 0), (3, 3, 0), (5, 8, 2), (10, max_id - 1, 0)],
    )


def test_snapshot_diff_compares_latest_typed_values(run):
    old_records = [{"file_id": OLD}] * 4
    new_records = [
        {"unique_id": 1, "vehicle_year": 1999},
        {
            "unique_id": 1,
            "vehicle_year": "2.01e3",
            "vehicle_type": " Van",
            "vehicle_make": "NULL",
        },
        {"unique_id": 2, "vehicle_type": "VAN", "vehicle_make": " "},
        {"unique_id": 3, "collision_id": None, "vehicle_year": None},
        {"unique_id": 5},
    ]
    assert_rows(
        run(snapshot_diff, *old_records, *new_records),
        [
            (2, "changed", "vehicle_type;vehicle_make", 2, 7),
            (3, "changed", "collision_id;vehicle_year", 3, 8),
            (4, "removed", None, 4, None),
            (5, "added", None, None, 9),
        ],
    )
