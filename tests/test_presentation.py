"""Tests for report sort order and dashboard filters."""

import pytest
from pyspark.sql.functions import col

from tallymill.plans.cafe import queries as cafe
from tallymill.plans.cafe.dashboard import Selection
from tallymill.plans.inventory import queries as inventory
from tallymill.plans.layoffs import explore as layoffs_explore
from tallymill.plans.layoffs import queries as layoffs
from tallymill.plans.retail import queries as retail
from tallymill.plans.salaries import queries as salaries
from tallymill.plans.sales import queries as sales
from tallymill.plans.titles import queries as titles
from tests.support import (
    NO_BROADCAST_OR_COALESCE_CONF,
    collect_multiset,
    sample_dir,
    settings,
)

DESCENDING_CASES = [
    (sales.cost_bands, "total_products"),
    (sales.customer_segments, "total_customers"),
    (titles.by_genre, "total_content"),
    (titles.top_countries, "total"),
    (titles.keyword_labels, "total"),
    (layoffs.shutdowns, "funds_raised_millions"),
    (layoffs.by_company, "total_laid_off"),
    (layoffs.by_company_year, "total_laid_off"),
    (layoffs_explore.largest_first, "total_laid_off"),
    (inventory.out_of_stock, "mrp"),
    (inventory.premium_low_discount, "mrp"),
    (inventory.repeated_names, "number_of_repetitions"),
    (inventory.revenue, "estimated_revenue"),
    (inventory.stock_weight, "weight_per_category"),
]
ASCENDING_CASES = [
    (sales.by_month, "order_month"),
    (inventory.price_per_gram, "price_per_gram"),
    (cafe.by_hour, "hour"),
]


@pytest.mark.parametrize(("job", "column"), DESCENDING_CASES + ASCENDING_CASES)
def test_reports_are_sorted_with_null_as_lowest_value(spark, job, column):
    with settings(spark, NO_BROADCAST_OR_COALESCE_CONF):
        values = [row[column] for row in job(spark, sample_dir("sf0.01")).collect()]
    assert len(set(values)) > 1
    assert values == sorted(
        values,
        key=lambda value: (value is not None, value),
        reverse=(job, column) in DESCENDING_CASES,
    )


def test_product_yoy_is_sorted_by_name_and_year(spark):
    with settings(spark, NO_BROADCAST_OR_COALESCE_CONF):
        rows = sales.product_yoy(spark, sample_dir("sf0.01")).collect()
    assert rows == sorted(
        rows,
        key=lambda row: (
            row.product_name is None,
            row.product_name or "",
            row.order_year,
        ),
    )


@pytest.mark.parametrize("job", [salaries.salary_dashboard, salaries.skills_dashboard])
def test_job_title_filter_selects_rows_without_changing_values(spark, store, job):
    job_titles = ["Data Analyst", "Statistician"]
    unfiltered_df = job(spark, sample_dir("sf0.01"), store.root)
    filtered_rows = collect_multiset(
        job(spark, sample_dir("sf0.01"), store.root, titles=job_titles)
    )
    assert (
        filtered_rows
        == collect_multiset(unfiltered_df.filter(col("job_title").isin(job_titles)))
        != {}
    )
    assert filtered_rows == collect_multiset(store.read(job.__name__))


@pytest.mark.parametrize(
    ("job", "choice", "standard"),
    [
        (
            cafe.dashboard,
            {"months": [5, 4, 3], "weekdays": ["Sunday", "Saturday"]},
            "spring_weekends",
        ),
        (
            retail.dashboard,
            {"categories": ["Technology", "Furniture"]},
            "furniture_technology",
        ),
    ],
)
def test_slicer_parameters_match_equivalent_preset(
    spark, awkward_dir, job, choice, standard
):
    custom_df = job(spark, awkward_dir, **choice).replace(
        "chosen", standard, "selection"
    )
    assert collect_multiset(custom_df) == collect_multiset(job(spark, awkward_dir))


def test_invalid_slicer_value_raises():
    with pytest.raises(ValueError, match="Sundy"):
        Selection(weekdays=["Sundy"])
