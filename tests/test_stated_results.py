"""Compare each job that can be expressed in SQL against its reference query in DuckDB."""

import pytest

from armazem.registry import JOBS
from tests.stated_results import EXPECTED_SQL_BY_JOB
from tests.support import assert_matches_sql, run_sql, get_sample_dir

parametrize_jobs = pytest.mark.parametrize("name", EXPECTED_SQL_BY_JOB)

# Jobs that do arithmetic on timestamps or large numbers, or derive directory names from column values.
RANGE_SENSITIVE_JOBS = [
    "back_up_tables",
    "build_sales_mart",
    "consolidate_sources",
    "customer_address_history",
    "expire_old_partitions",
    "job_usage_by_day",
    "reconcile_run_metadata",
    "refresh_monthly_revenue",
    "run_volume_anomalies",
    "stream_api_failure_alerts",
    "stream_hourly_uploads",
    "stream_match_fresh_lookups",
]


def assert_job_matches_sql(spark, job_name, data_dir):
    assert_matches_sql(
        JOBS[job_name](spark, data_dir), EXPECTED_SQL_BY_JOB[job_name], data_dir
    )


@parametrize_jobs
def test_matches_sql_on_sample_data(spark, name):
    assert_job_matches_sql(spark, name, get_sample_dir("sf0.001"))


@parametrize_jobs
def test_matches_sql_on_edge_cases_using_large_data_code_paths(
    spark, name, awkward, as_if_large
):
    assert run_sql(EXPECTED_SQL_BY_JOB[name], awkward).num_rows > 0
    assert_job_matches_sql(spark, name, awkward)


@parametrize_jobs
def test_matches_sql_on_empty_tables(spark, name, no_rows):
    assert_job_matches_sql(spark, name, no_rows)


@pytest.mark.parametrize("name", RANGE_SENSITIVE_JOBS)
def test_matches_sql_on_boundary_values(spark, name, extreme, as_if_large):
    assert_job_matches_sql(spark, name, extreme)
