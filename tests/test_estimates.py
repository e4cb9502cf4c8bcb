"""Validate approximate aggregates and samples against exact results from DuckDB."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from roadsieve.plans.profiling import estimates
from roadsieve.plans.quality.failures import review_sample
from tests.archives import generate_edge_case_tables, write_archive
from tests.comparing import run_query, assert_rows, rows_of


@pytest.fixture(params=["sample_archive", "awkward_archive"])
def archive(request) -> str:
    return request.getfixturevalue(request.param)


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def test_distinct_estimates(spark, archive):
    exact = run_query(
        archive,
        "SELECT file_id, column_name, count(v), count(DISTINCT v) FROM (SELECT *, tidy(raw_value) AS v FROM raw_values)"
        " GROUP BY ALL",
    )
    for row, expected in zip(
        sorted(estimates.distinct_estimates(spark, archive).collect()),
        sorted(exact),
        strict=True,
    ):
        assert row[:3] == expected[:3] and is_close(row.distinct_estimate, expected[3])
        assert (row.distinct_estimate == 0) == (row.value_count == 0)


def test_age_quantiles(spark, archive):
    query = "SELECT type_label, list_sort(list(vehicle_age)) FROM silver WHERE vehicle_age NOTNULL GROUP BY ALL"
    ages_by_type = dict(run_query(archive, query))
    actual = sorted(estimates.age_quantiles(spark, archive).collect())
    assert [row[:2] for row in actual] == [
        (name, pct) for name in sorted(ages_by_type) for pct in (5, 25, 50, 75, 95)
    ]
    for row in actual:
        ages = ages_by_type[row.vehicle_type]
        assert row.vehicles == len(ages) and row.age_estimate in ages
        assert (
            bisect_left(ages, row.age_estimate) <= (row.pct + 1) * len(ages) / 100 + 1
        )
        assert (
            bisect_right(ages, row.age_estimate) >= (row.pct - 1) * len(ages) / 100 - 1
        )


def test_frequent_values(spark, archive):
    exact = run_query(
        archive,
        "SELECT column_name, v, count(*), sum(count(*)) OVER (PARTITION BY column_name)"
        " FROM (SELECT *, tidy(raw_value) AS v FROM raw_values)"
        " WHERE v NOTNULL AND column_name IN ('collision_id', 'vehicle_id', 'vehicle_make', 'vehicle_model')"
        " GROUP BY column_name, v",
    )
    actual = {
        row[:2]: row for row in estimates.frequent_values(spark, archive).collect()
    }
    for column, value, count, total in exact:
        if row := actual.pop((column, value), None):
            assert (
                count >= total / 200
                and abs(row.count_estimate - count) <= total / 200
                and row.value_count == total
            )
        else:
            assert count < total / 100
    assert not actual


def test_cumulative_keys(spark, archive):
    files = run_query(
        archive,
        "SELECT file_id, list(unique_id) FROM records JOIN bronze_files USING (file_id)"
        " GROUP BY file_id, modified_at ORDER BY modified_at, file_id",
    )
    actual = {
        row.file_id: row for row in estimates.cumulative_keys(spark, archive).collect()
    }
    assert len(actual) == len(files)
    seen_keys = set()
    for file_id, ids in files:
        keys, row = set(ids) - {None}, actual[file_id]
        seen_keys |= keys
        assert row.rows_read == len(ids) and is_close(row.file_keys, len(keys))
        assert is_close(row.cumulative_keys, len(seen_keys))


def test_screen_known_keys(spark, archive, as_if_large):
    screened_df = estimates.screen_known_keys(spark, archive)
    from_clause = "FROM records JOIN snapshots USING (file_id) WHERE folder = 'incremental' AND unique_id NOTNULL"
    assert_rows(
        screened_df.drop("maybe_known"),
        run_query(archive, f"SELECT row_id, file_id, unique_id {from_clause}"),
    )

    known_keys = {key for (key,) in run_query(archive, "SELECT unique_id FROM silver")}
    results = screened_df.select("unique_id", "maybe_known").distinct().collect()
    assert len(results) == len(dict(results))
    assert all(maybe_known for key, maybe_known in results if key in known_keys)
    false_positive_flags = [
        maybe_known for key, maybe_known in results if key not in known_keys
    ]
    assert sum(false_positive_flags) <= 0.02 * len(false_positive_flags) + 3


def test_review_sample_covers_every_stratum_without_bias(spark, archive):
    query = "SELECT (file_id, dq_reasons), list_sort(list(row_id)) FROM records WHERE route <> 'clean' GROUP BY ALL"
    strata = dict(run_query(archive, query))
    sample = review_sample(spark, archive).collect()
    assert len({row.row_id for row in sample}) == len(sample)
    assert Counter(row[1:3] for row in sample) == {
        stratum: min(20, len(ids)) for stratum, ids in strata.items()
    }
    assert all(row.stratum_rows == len(strata[row[1:3]]) for row in sample)

    ranks = [
        (strata[row[1:3]].index(row.row_id) + 0.5) / row.stratum_rows
        for row in sample
        if row.stratum_rows > 20
    ]
    assert abs(sum(ranks) / len(ranks) - 0.5) <= 1.5 / math.sqrt(len(ranks))


def test_review_sample_depends_on_seed_but_not_row_order(
    spark, awkward_archive, tmp_path
):
    reversed_archive = write_archive(
        tmp_path,
        bronze_vehicles=generate_edge_case_tables(seed=1)["bronze_vehicles"][::-1],
    )
    sample = rows_of(review_sample(spark, awkward_archive))
    assert_rows(review_sample(spark, reversed_archive), sample)
    assert rows_of(review_sample(spark, reversed_archive, seed=1)) != sample
