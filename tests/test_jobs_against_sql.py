"""Compare each exact-result job with its reference SQL on sample, edge-case and empty archives."""

import pytest

from roadsieve.cli import get_archive_jobs
from roadsieve.crosscheck import get_expected_sql
from tests.comparing import assert_matches_sql

JOBS_WITH_SQL = {
    name: job for name, job in get_archive_jobs().items() if get_expected_sql(job)
}
JOBS_WITHOUT_SQL = {
    name: job for name, job in get_archive_jobs().items() if name not in JOBS_WITH_SQL
}


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_sample_archive(spark, sample_archive, name):
    assert assert_matches_sql(spark, JOBS_WITH_SQL[name], sample_archive) > 0


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_edge_case_archive_with_hot_keys(
    spark, awkward_archive, as_if_large, name
):
    assert assert_matches_sql(spark, JOBS_WITH_SQL[name], awkward_archive) > 0


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_empty_archive(spark, empty_archive, name):
    assert_matches_sql(spark, JOBS_WITH_SQL[name], empty_archive)


@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
def test_estimates_and_models_return_no_rows_on_empty_archive(
    spark, empty_archive, name
):
    assert JOBS_WITHOUT_SQL[name](spark, empty_archive).collect() == []
