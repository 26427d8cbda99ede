"""Compare each job with its DuckDB reference query, the upper-case constant of the same name in `expected`."""

from importlib import import_module

import pytest

from tallymill.cli import AREAS, jobs
from tests.support import (
    NO_BROADCAST_OR_COALESCE_CONF,
    assert_matches_sql,
    assert_plan_scales,
    sample_dir,
    settings,
)

# Approximate and model-based jobs are tested against brute-force results or holdout data instead.
JOBS_WITHOUT_SQL = {
    "sales.customers_approx",
    "sales.customer_clusters",
    "sales.product_recommendations",
    "titles.recommendations",
    "layoffs.company_resolution",
    "layoffs.company_aliases",
    "salaries.quartiles_approx",
    "salaries.salary_model",
    "cafe.demand_forecast",
}
JOBS = {f"{area}.{name}": job for area in AREAS for name, job in jobs(area).items()}
JOBS_WITH_SQL = [name for name in JOBS if name not in JOBS_WITHOUT_SQL]


def assert_job_matches_sql(spark, job_name, data_dir):
    job = JOBS[job_name]
    expected_module = import_module(job.__module__.rpartition(".")[0] + ".expected")
    result_df = job(spark, data_dir)
    assert_plan_scales(result_df)
    assert_matches_sql(
        result_df, data_dir, getattr(expected_module, job.__name__.upper())
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_sample_tables(spark, name):
    assert_job_matches_sql(spark, name, sample_dir("sf0.01"))


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_edge_cases_without_broadcast_or_coalesce(
    spark, awkward_dir, name
):
    with settings(spark, NO_BROADCAST_OR_COALESCE_CONF):
        assert_job_matches_sql(spark, name, awkward_dir)


@pytest.mark.parametrize(
    "name",
    [name for name in JOBS_WITH_SQL if JOBS[name].__module__.endswith("queries")],
)
def test_job_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_job_matches_sql(spark, name, empty_dir)


@pytest.mark.parametrize("name", sorted(JOBS_WITHOUT_SQL))
def test_models_return_no_rows_for_empty_tables(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).collect() == []
