"""Tests for sales business rules against hand-computed results, and for loads, merges and views."""

import random
from collections import Counter
from datetime import date
from decimal import Decimal
from itertools import combinations

import pytest

from tallymill.operators.skew import build_preaggregation_predicate
from tallymill.plans.sales import (
    backlog,
    baskets,
    customers,
    expected,
    explore,
    loading,
    products,
    queries,
    reports,
    summaries,
    trends,
)
from tallymill.sources.store import TableStore
from tallymill.sources.tables import read_table, read_tables, table_path
from tests.support import (
    NO_BROADCAST_OR_COALESCE_CONF,
    SPARK_ERRORS,
    assert_matches_sql,
    collect_multiset,
    make_df,
    sample_dir,
    settings,
    collect_tuples,
    write_tables,
)

TODAY = date(2025, 1, 15)
START = date(2020, 1, 31)
YEAR_LATER = date(2021, 1, 31)


def sales(spark, *lines):
    """Lines given as day and amount, followed by any other columns."""
    defaults = {"order_number": "SO1", "product_key": 1, "customer_key": 1}
    rows = [
        {**defaults, "order_date": day, "sales_amount": amount, **dict(*overrides)}
        for day, amount, *overrides in lines
    ]
    return make_df(spark, "fact_sales", rows)


def make_customer_df(spark, copies=1):
    return make_df(
        spark,
        "dim_customers",
        [{"customer_key": 1, "birthdate": date(1990, 1, 1)}] * copies,
    )


def make_export_df(spark, table, *csv_lines):
    metadata = {"target_table": table, "file_name": "part.csv"}
    lines = enumerate(["header", *csv_lines], start=1)
    return make_df(
        spark,
        "export_lines",
        [{**metadata, "line_id": n, "line_no": n, "line_text": t} for n, t in lines],
    )


@pytest.fixture(
    scope="module",
    params=[(300, [], 0), (9000, [1, None], 2), (90_000, [], 31)],
    ids=["no customer busy", "some customers busy", "all customers busy"],
)
def odd_star_dir(spark, request, tmp_path_factory):
    """Write a synthetic star schema with nulls in every fact column, duplicate rows, and orphan and duplicate keys."""
    num_rows, hot_keys, expected_preaggregated_keys = request.param
    rng = random.Random(num_rows)
    keys = [None, *range(30), *hot_keys * 30]
    choices = {
        "order_number": ["", *(f"SO{number}" for number in range(200))],
        "product_key": keys,
        "customer_key": keys,
        "order_date": [START, YEAR_LATER, TODAY],
        "sales_amount": range(-100, 900),
        "quantity": range(4),
    }
    fact_rows = [
        {
            name: rng.choice(values)
            for name, values in choices.items()
            if rng.random() > 0.1
        }
        for _ in range(num_rows)
    ]
    dimension_rows = [
        (key, ["a", "b", "", None][key % 4]) for key in [*range(1, 28), 99]
    ]
    dimension_rows += [(1, "b"), (1, "a"), (1, None), (2, ""), (3, "a"), (3, "a")]
    tables = {
        "fact_sales": fact_rows + fact_rows[:50],
        "dim_customers": [
            {"customer_key": key, "country": text, "last_name": text}
            for key, text in dimension_rows
        ],
        "dim_products": [
            {"product_key": key, "category": text} for key, text in dimension_rows
        ],
    }
    data_dir = write_tables(tmp_path_factory.mktemp("star"), tables)
    fact, dimension = read_tables(spark, data_dir, "fact_sales", "dim_customers")
    preaggregation_df = fact.filter(
        build_preaggregation_predicate(fact, dimension, "customer_key", 8)
    )
    assert (
        preaggregation_df.select("customer_key").distinct().count()
        == expected_preaggregated_keys
    )
    return data_dir


def test_running_totals_by_amount_and_by_time(spark):
    january_lines = [(date(2020, 1, 1), 10, {"price": 10})] * 3
    later_lines = [
        (date(2020, 2, 1), 10, {"price": 20}),
        (date(2020, 3, 1), 10),
        (date(2020, 4, 1), None),
    ]
    fact = sales(spark, *january_lines, *later_lines)
    assert [row[1:] for row in collect_tuples(trends.running_total(fact))] == [
        (1, 30, 50, 30, Decimal("10.00")),
        (2, 10, 20, 40, Decimal("15.00")),
        (3, 10, 20, 50, Decimal("15.00")),
        (4, None, 50, 50, Decimal("15.00")),
    ]


def test_product_yoy_compares_against_last_year_with_sales(spark):
    fact = sales(spark, (date(2011, 5, 1), 100), (date(2013, 5, 1), 150))
    yoy_df = trends.compute_product_yoy(
        fact, make_df(spark, "dim_products", [{"product_key": 1}])
    )
    assert collect_tuples(
        yoy_df.select("avg_change", "py_sales", "change_in_sales")
    ) == [
        ("Below Avg", None, "No Change"),
        ("Above Avg", 100, "Increased"),
    ]


def test_category_share_excludes_unknown_products(spark):
    amounts = {1: 1, 2: 7, 3: None, 4: 1000}
    fact = sales(
        spark,
        *((None, amount, {"product_key": key}) for key, amount in amounts.items()),
    )
    products_df = make_df(
        spark,
        "dim_products",
        [{"product_key": key, "category": str(key)} for key in (1, 2, 3)],
    )
    assert sorted(
        collect_tuples(products.compute_category_share(fact, products_df))
    ) == [
        ("1", 1, 8, "12.50 %"),
        ("2", 7, 8, "87.50 %"),
        ("3", None, 8, " %"),
    ]


@pytest.mark.parametrize(
    ("spend", "established", "corrected"),
    [(4999, "Regular", "Regular"), (5000, "New", "Regular"), (5001, "VIP", "VIP")],
)
def test_segments_at_spend_threshold(spark, spend, established, corrected):
    fact = sales(spark, (START, 0), (YEAR_LATER, 0), (None, spend))
    assert collect_tuples(
        customers.count_by_segment(fact, make_customer_df(spark))
    ) == [(established, 1)]
    assert collect_tuples(
        customers.count_by_segment(fact, make_customer_df(spark), corrected=True)
    ) == [(corrected, 1)]


@pytest.mark.parametrize(
    ("corrected", "copies", "figures"),
    [
        (False, 1, ("50 and Above", 2, 3, 7)),
        (False, 2, ("50 and Above", 4, 3, 14)),
        (True, 1, ("30-39", 1, 7, 7)),
    ],
)
def test_customer_report_for_single_order_with_two_lines(
    spark, corrected, copies, figures
):
    fact = sales(spark, (START, 3), (START, 4))
    report = reports.build_customer_report(
        fact, make_customer_df(spark, copies), TODAY, corrected
    )
    assert collect_tuples(
        report.select(
            "age_group", "total_orders", "avg_order_value", "avg_monthly_spend"
        )
    ) == [figures]


def test_summary_monthly_spend_is_null_for_zero_lifespan(spark):
    summary = summaries.customer_summary(
        sales(spark, (START, 70)), make_customer_df(spark), TODAY
    )
    assert collect_tuples(summary.select("lifespan", "avg_monthly_spend")) == [
        (0, None)
    ]


@pytest.mark.parametrize(
    "planning", [{}, NO_BROADCAST_OR_COALESCE_CONF], ids=["small", "large"]
)
def test_cube_matches_sql_regardless_of_preaggregation(spark, odd_star_dir, planning):
    with settings(spark, planning):
        assert_matches_sql(
            queries.bi_extract(spark, odd_star_dir), odd_star_dir, expected.BI_EXTRACT
        )


@pytest.mark.parametrize(
    "planning", [{}, NO_BROADCAST_OR_COALESCE_CONF], ids=["small", "large"]
)
def test_summaries_match_sql_regardless_of_preaggregation(
    spark, odd_star_dir, planning
):
    with settings(spark, planning):
        assert_matches_sql(
            queries.customer_summary(spark, odd_star_dir),
            odd_star_dir,
            expected.CUSTOMER_SUMMARY,
        )
        assert_matches_sql(
            queries.product_summary(spark, odd_star_dir),
            odd_star_dir,
            expected.PRODUCT_SUMMARY,
        )


def test_vip_status_is_evaluated_at_end_of_day_and_retained_after_returns(spark):
    vip_date = date(2021, 6, 1)
    fact = sales(
        spark,
        (START, 6000),
        (YEAR_LATER, 9000),
        (YEAR_LATER, -10000),
        (vip_date, 1),
        (TODAY, -5000),
    )
    assert collect_tuples(customers.vip_attainment(fact)) == [
        (1, START, vip_date, 5001, 1)
    ]


def test_report_view_reflects_appended_files(spark, tmp_path):
    make_customer_df(spark).write.parquet(table_path(tmp_path, "dim_customers"))
    sales(spark, (START, 3)).write.parquet(table_path(tmp_path, "fact_sales"))
    assert (
        queries.customer_report(spark, tmp_path, view="followed").first().total_sales
        == 3
    )
    sales(spark, (START, 4)).write.mode("append").parquet(
        table_path(tmp_path, "fact_sales")
    )
    assert spark.table("followed").first().total_sales == 7


def test_warehouse_views_reflect_subsequent_load(spark, awkward_dir, store):
    queries.warehouse_run(spark, awkward_dir, store.root, namespace="following")
    assert spark.table("following.sales_customer_report").count() > 0
    loading.load_export(make_export_df(spark, "fact_sales"), store, "following")
    assert spark.table("following.sales_customer_report").count() == 0


def test_malformed_line_is_quarantined_or_aborts_strict_load_without_changing_table(
    spark, store
):
    loading.load_export(
        make_export_df(spark, "fact_sales", "SO1,,,,,,,,", "SO2,x,,,,,,,"),
        store,
        "strictness",
    )
    assert collect_tuples(store.read("rejected_lines")) == [
        (3, "part.csv", 3, "integer", "product_key", "SO2,x,,,,,,,")
    ]
    with pytest.raises(
        loading.MalformedLineError, match="part.csv, line 3: field_count"
    ):
        loading.load_export(
            make_export_df(spark, "fact_sales", "SO3,,,,,,,,", ""),
            store,
            "strictness",
            strict=True,
        )
    assert collect_tuples(
        spark.table("strictness.fact_sales").select("order_number")
    ) == [("SO1",)]


def test_full_reload_from_csv_restores_all_rows(spark, awkward_dir, store):
    queries.full_reload(spark, awkward_dir, store.root)
    for table in loading.STAR_TABLES:
        assert collect_multiset(store.read(table)) == collect_multiset(
            read_table(spark, awkward_dir, table)
        )


def test_customer_upsert_is_idempotent(spark, awkward_dir, store):
    first_df, second_df = (
        queries.customer_upsert(spark, awkward_dir, store.root) for _ in range(2)
    )
    assert collect_multiset(first_df) == collect_multiset(second_df)
    assert {row.merge_action for row in first_df.collect()} == {
        "inserted",
        "updated",
        "kept",
    }
    assert (
        not store.read("rejected_customer_lines")
        .filter("reason = 'missing_key'")
        .isEmpty()
    )


def test_order_merge_keeps_fact_table_and_totals_consistent(
    spark, awkward_dir, tmp_path
):
    totals_df = queries.order_merge(spark, awkward_dir, str(tmp_path))
    store = TableStore(spark, str(tmp_path))
    assert store.read("fact_sales").count() == sum(
        row.line_count for row in totals_df.collect()
    )
    assert (
        not store.read("rejected_order_lines")
        .filter("reason = 'missing_key'")
        .isEmpty()
    )


def test_duplicate_dimension_rows_do_not_fan_out_in_corrected_reports(spark):
    fact = sales(
        spark,
        (START, 1000),
        (START, 1000, {"order_number": "SO2"}),
        (START, 21, {"order_number": "SO3"}),
    )
    by_customer = reports.build_customer_report(
        fact, make_df(spark, "dim_customers", [{"customer_key": 1}] * 2), TODAY, True
    )
    by_product = reports.build_product_report(
        fact, make_df(spark, "dim_products", [{"product_key": 1}] * 2), TODAY, True
    )
    assert collect_tuples(by_customer.select("total_sales", "avg_order_value")) == [
        (2021, Decimal("673.67"))
    ]
    assert collect_tuples(by_product.select("total_sales", "avg_order_revenue")) == [
        (2021, Decimal("673.67"))
    ]


def test_reload_fully_replaces_previous_load(spark, awkward_dir, store):
    initial_rows = collect_multiset(
        explore.loaded_customers(spark, sample_dir("sf0.001"), store.root)
    )
    reloaded_rows = collect_multiset(
        explore.loaded_customers(spark, awkward_dir, store.root)
    )
    assert (
        initial_rows
        != reloaded_rows
        == collect_multiset(explore.loaded_customers(spark, awkward_dir))
    )


def test_warehouse_loads_from_csv_directory(spark, tmp_path, store):
    input_dir = tmp_path / "in [a+b]"
    lines = [f"SO{number},1,1,2024-01-01,,,5,1,5" for number in range(300)]
    (input_dir / "fact_sales").mkdir(parents=True)
    lines[250] = "x" * 51 + lines[250]
    (input_dir / "fact_sales" / "june 1.csv").write_bytes(
        "\r\n".join(["header", *lines, "", ""]).encode()
    )
    (input_dir / "gold.dim_products.csv").write_text(
        'header\n1,,,"Bell, brass",,,,,,,\n'
    )
    (input_dir / "notes.csv").write_text("header\nfor no table\n")

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        totals_df = queries.warehouse_run(
            spark, str(input_dir), store.root, namespace="from_files", csv=True
        )
    assert {
        ("fact_sales", 299, 1495),
        ("dim_customers", 0, None),
        ("sales_product_report", 1, 1495),
    } < set(collect_multiset(totals_df))
    assert sorted(
        collect_tuples(
            store.read("rejected_lines").select("file_name", "line_no", "reason")
        )
    ) == [
        ("fact_sales/june 1.csv", 252, "length"),
        ("fact_sales/june 1.csv", 302, "field_count"),
        ("notes.csv", 2, "table"),
    ]
    assert (
        "fact_sales",
        299,
        299,
        2,
        "fact_sales/june 1.csv",
        252,
    ) in collect_multiset(loading.summarize_load(store))


def test_one_malformed_file_leaves_all_tables_unchanged(spark, tmp_path, store):
    store.write_together(
        {table: make_df(spark, table, [{}]) for table in loading.STAR_TABLES}
    )
    for table in loading.STAR_TABLES:
        (tmp_path / "csv" / table).mkdir(parents=True)
        (tmp_path / "csv" / table / "all.csv").write_text(
            "header\n" + "SO1,x\n" * (table == "fact_sales")
        )
    with pytest.raises(SPARK_ERRORS):
        loading.load_files(str(tmp_path / "csv"), store)
    assert [store.read(table).count() for table in loading.STAR_TABLES] == [1, 1, 1]


def test_backlog_counts_order_once_while_any_line_is_unshipped(spark):
    def jan(day):
        return date(2025, 1, day)

    fact = sales(
        spark,
        (jan(9), 1000, {"shipping_date": jan(9)}),
        (jan(10), 5, {"shipping_date": jan(12), "due_date": jan(10)}),
        (jan(11), None, {"shipping_date": jan(13), "due_date": jan(1)}),
        (jan(14), -2),
        (jan(15), 7, {"order_number": None, "due_date": jan(15)}),
    )
    assert sorted(collect_tuples(backlog.shipping_backlog(fact, TODAY))) == [
        (jan(9), 0, 0, 0, 0, 0),
        (jan(10), 1, 1, 5, 0, 0),
        (jan(11), 1, 2, 5, 2, 5),
        (jan(12), 1, 1, 0, 1, 0),
        (jan(13), 0, 0, 0, 0, 0),
        (jan(14), 1, 1, -2, 0, 0),
        (jan(15), 1, 2, 5, 0, 0),
    ]


def test_frequent_pair_counts_are_exact_for_large_baskets(spark, monkeypatch):
    monkeypatch.setattr(baskets, "BASKET_SIZE", 4)
    rng = random.Random(6)
    orders = [
        sorted(rng.sample(range(30), size))
        for size in (1, 2, 2, 3, 4, 4, 5, 9, 9, 14, 22)
    ]
    lines = [
        {"order_number": f"SO{number}", "product_key": key}
        for number, keys in enumerate(orders)
        for key in keys
    ]
    pair_counts = Counter(pair for keys in orders for pair in combinations(keys, 2))
    pairs = baskets.find_frequent_pairs(
        make_df(spark, "fact_sales", lines * 2)
    ).collect()
    assert sorted(row[:3] for row in pairs) == sorted(
        (*pair, count) for pair, count in pair_counts.items() if count > 1
    )
