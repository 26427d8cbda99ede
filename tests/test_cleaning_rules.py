"""Test the layoffs, inventory and titles cleaning and analysis rules against hand-computed results."""

from datetime import date
from decimal import Decimal

from tallymill.plans.inventory import analysis as stock
from tallymill.plans.inventory import cleaning as inventory
from tallymill.plans.layoffs import analysis, cleaning, inspection
from tallymill.plans.titles import counts, search
from tests.support import collect_multiset, make_df, collect_tuples


def reports(spark, *rows):
    return make_df(spark, "layoffs", [{"total_laid_off": 1, **row} for row in rows])


def listings(spark, *rows):
    return make_df(
        spark,
        "inventory_raw",
        [{"source_row": 10 * i, "name": "x", **row} for i, row in enumerate(rows)],
    )


def titles(spark, *rows):
    return make_df(
        spark, "titles", [{"show_id": "s1", "type": "Movie", **row} for row in rows]
    )


def test_deduplication_runs_before_standardization(spark):
    raw_df = reports(
        spark, {"company": "A"}, {"company": "A"}, {"company": " A"}, {"company": "A\t"}
    )
    assert collect_multiset(cleaning.clean(raw_df).select("company")) == {
        ("A",): 2,
        ("A\t",): 1,
    }
    assert collect_tuples(
        inspection.find_duplicates(raw_df).select("company", "row_num")
    ) == [("A", 2)]


def test_standardizes_industry_country_and_date(spark):
    raw_df = reports(
        spark,
        {
            "industry": "cryptocurrency",
            "country": "united states..",
            "date": " 3/6/2023",
        },
        {"industry": "Post-Crypto", "country": "U.A.E.", "date": "2/30/2023"},
        {"industry": ""},
        {"industry": " "},
    )
    assert collect_tuples(
        cleaning.standardize(raw_df).select("industry", "country", "date")
    ) == [
        ("Crypto", "united states", date(2023, 3, 6)),
        ("Post-Crypto", "U.A.E.", None),
        (None, None, None),
        (" ", None, None),
    ]


def test_industry_is_imputed_before_rows_without_layoff_metrics_are_dropped(spark):
    raw_df = reports(
        spark,
        {"company": "A"},
        {"company": "A ", "industry": "Food", "total_laid_off": None},
    )
    assert collect_tuples(cleaning.clean(raw_df).select("company", "industry")) == [
        ("A", "Food")
    ]


def test_layoff_percentages_are_compared_numerically(spark):
    percentages = ["1", " 1.0", "0.5", "0." + "9" * 30, "100%", "10", "9"]
    raw_df = reports(
        spark, *({"percentage_laid_off": percentage} for percentage in percentages)
    )
    assert collect_multiset(
        analysis.shutdowns(raw_df).select("percentage_laid_off")
    ) == {("1",): 1, (" 1.0",): 1}
    assert collect_tuples(analysis.maxima(raw_df)) == [(1, 10.0)]


def test_dropped_listings_leave_gaps_in_sku_ids(spark):
    raw_df = listings(
        spark,
        {"mrp": 2500},
        {"mrp": 0},
        {"name": None},
        {"mrp": -(2**31)},
        {"name": ""},
    )
    clean_df = inventory.clean(inventory.with_sku_id(raw_df))
    assert collect_multiset(clean_df.select("sku_id", "mrp")) == {
        (1, Decimal("25.00")): 1,
        (5, None): 1,
    }


def test_drop_invalid_removes_given_sku_ids_instead_of_zero_price_rows(spark):
    staged_df, _ = inventory.stage(
        inventory.with_sku_id(listings(spark, {"mrp": 0}, {"mrp": 1}))
    )
    assert collect_tuples(
        inventory.drop_invalid(staged_df, sku_ids=[2]).select("sku_id")
    ) == [(1,)]


def test_revenue_ignores_quantity_and_stock_weight_does_not_overflow_int32(spark):
    row = {
        "discounted_selling_price": 1000,
        "available_quantity": 5,
        "weight_in_gms": 2 * 10**9,
    }
    clean_df = inventory.clean(listings(spark, row))
    assert collect_tuples(stock.revenue(clean_df)) == [
        (None, Decimal("10.00"), Decimal("50.00"))
    ]
    assert collect_tuples(stock.stock_weight(clean_df)) == [(None, 10**10)]


def test_out_of_stock_min_mrp_is_inclusive(spark):
    clean_df = inventory.clean(
        listings(
            spark, *({"mrp": mrp, "out_of_stock": "true"} for mrp in (999, 1000, None))
        )
    )
    assert collect_tuples(stock.out_of_stock(clean_df, min_mrp=10)) == [
        ("x", Decimal("10.00"), "TRUE")
    ]


def test_finds_longest_movie_by_lexicographic_and_numeric_duration(spark):
    movies = [{"duration": "99 min"}, {"duration": "312 min"}]
    longest_df = search.find_longest_movies(titles(spark, *movies)).select(
        "basis", "duration"
    )
    assert collect_multiset(longest_df) == {
        ("text", "99 min"): 1,
        ("minutes", "312 min"): 1,
    }
    with_tv_show_df = search.find_longest_movies(
        titles(spark, *movies, {"type": "TV Show", "duration": "999 Seasons"})
    )
    assert collect_tuples(with_tv_show_df.select("basis")) == [("minutes",)]


def test_top_countries_counts_empty_entries_but_skips_empty_lists(spark):
    titles_df = titles(
        spark, {"country": "A, B,"}, {"country": "A"}, {"country": ""}, {}
    )
    assert collect_tuples(counts.top_countries(titles_df, k=5)) == [
        ("A", 2),
        ("", 1),
        ("B", 1),
    ]


def test_multi_country_titles_count_in_top_actors_but_not_year_share(spark):
    titles_df = titles(
        spark,
        {"country": "India", "casts": "A"},
        {"country": "india, Japan", "casts": "A"},
    )
    assert collect_tuples(counts.top_actors(titles_df, "India", k=1)) == [("A", 2)]
    assert collect_tuples(counts.country_year_share(titles_df, "India", k=1)) == [
        (None, 1, Decimal("100.00"))
    ]


def test_genre_trend_treats_missing_year_as_zero(spark):
    titles_df = titles(
        spark,
        *(
            {"listed_in": "A, A", "date_added": f"May 1, {year}"}
            for year in (2019, 2020, 2022)
        ),
    )
    trend_df = counts.compute_genre_trend(titles_df).select(
        "added_year", "yearly_change", "running_total"
    )
    assert sorted(collect_tuples(trend_df)) == [
        (2019, 1, 1),
        (2020, 0, 2),
        (2022, 1, 3),
    ]
