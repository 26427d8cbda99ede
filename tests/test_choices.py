"""Test slicer filters and other job parameters against hand-computed results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tallymill.plans.cafe import queries as cafe
from tallymill.plans.retail import queries as retail
from tallymill.plans.salaries import queries as salaries
from tallymill.plans.titles import explore as titles
from tests.support import collect_multiset, collect_tuples, write_tables

MARCH_FRIDAY = datetime(2024, 3, 1)
MARCH_SATURDAY = datetime(2024, 3, 2)
APRIL_SATURDAY = datetime(2024, 4, 6)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    def make_rows(columns, *values):
        return [dict(zip(columns.split(), row, strict=True)) for row in values]

    tables = {
        "cafe_sales": make_rows(
            "transaction_id sold_at product quantity unit_price",
            (1, MARCH_FRIDAY, "Cake", 9, Decimal(5)),
            (2, MARCH_SATURDAY, "Tea", 2, Decimal(3)),
            (2, MARCH_SATURDAY, "Cake", 1, Decimal(5)),
            (3, APRIL_SATURDAY, "Tea", 1, Decimal(3)),
        ),
        "retail_orders": make_rows(
            "order_line_id order_date customer category profit",
            (1, date(2016, 1, 1), "Ann", "Technology", Decimal(50)),
            (2, date(2016, 5, 1), "Ann", "Furniture", Decimal(-5)),
            (3, None, "Ben", "Furniture", Decimal(8)),
        ),
        "job_postings": make_rows(
            "job_id skills salary_year",
            (1, "Go", 1),
            (2, "go, c", 10),
            (3, "C, ada", 30),
            (4, "b", 5),
            (5, "x, y", 9),
        ),
        "titles": make_rows(
            "director duration",
            (", ,Ida,", " 87 min"),
            (None, "90 MIN"),
            (None, "1 Season"),
            ("", "3 Seasons"),
        ),
    }
    return write_tables(tmp_path_factory.mktemp("choices"), tables)


def test_cafe_queries_apply_month_and_weekday_filters(spark, data_dir):
    filters = {"months": [3, 4], "weekdays": ["Saturday"]}
    assert collect_tuples(cafe.top_products(spark, data_dir, k=1)) == [("Cake", 50, 1)]
    assert collect_tuples(cafe.top_products(spark, data_dir, k=1, **filters)) == [
        ("Tea", 9, 1)
    ]
    assert collect_tuples(cafe.kpis(spark, data_dir, **filters)) == [(14, 2, 7, 2)]
    assert ("all", "all", 1, "Tea", 9, 14, 2, 7, 2) in collect_multiset(
        cafe.slicer_rankings(spark, data_dir, **filters)
    )


def test_top_customers_applies_category_filter(spark, data_dir):
    assert [
        row.customer for row in retail.top_customers(spark, data_dir).collect()
    ] == ["Ann", "Ben"]
    furniture_df = retail.top_customers(spark, data_dir, categories=["Furniture"])
    assert collect_tuples(furniture_df.select("customer", "total_profit")) == [
        ("Ben", 8),
        ("Ann", -5),
    ]


def test_quarter_pivot_values_sum_to_row_total(spark, data_dir):
    assert (True, None, 50, -5, None, None, 8, 53) in collect_multiset(
        retail.category_quarter_pivot(spark, data_dir)
    )


def test_learning_path_is_cumulative_and_stops_when_no_single_skill_adds_postings(
    spark, data_dir
):
    expected = [(1, "b", 1, 2, 5), (2, "c", 1, 3, 10), (3, "ada", 1, 4, 30)]
    assert (
        sorted(
            collect_tuples(
                salaries.learning_path(spark, data_dir, known_skills=[" GO"])
            )
        )
        == expected
    )
    assert (
        sorted(
            collect_tuples(
                salaries.learning_path(spark, data_dir, known_skills=["go"], steps=2)
            )
        )
        == expected[:2]
    )


def test_duration_units_are_normalized_and_blank_directors_are_ignored(spark, data_dir):
    assert collect_multiset(titles.duration_ranges(spark, data_dir)) == {
        ("min", 87, 90): 1,
        ("season", 1, 3): 1,
    }
    assert collect_tuples(titles.top_directors(spark, data_dir)) == [("Ida", 1)]
