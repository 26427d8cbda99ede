"""Tests for multi-table jobs: output tables, recovery from failure and reruns."""

from pathlib import Path

import pytest

from tallymill.plans.inventory import expected as inventory_sql
from tallymill.plans.inventory import queries as inventory
from tallymill.plans.layoffs import expected as layoffs_sql
from tallymill.plans.layoffs import queries as layoffs
from tallymill.plans.sales import expected as sales_sql
from tallymill.plans.sales import queries as sales
from tallymill.plans.titles import expected as titles_sql
from tallymill.plans.titles import queries as titles
from tallymill.sources.store import TableStore
from tallymill.sources.tables import read_table
from tests.support import assert_matches_sql, collect_multiset, sample_dir, write_tables

RUN_CASES = [
    (sales.warehouse_run, sales_sql.WAREHOUSE_RUN, "dim_products", 10),
    (sales.warehouse_run, sales_sql.WAREHOUSE_RUN, "sales_cost_bands", 10),
    (sales.order_merge, sales_sql.ORDER_MERGE, "monthly_totals", 3),
    (titles.catalog_run, titles_sql.CATALOG_RUN, "titles_by_genre", 17),
    (layoffs.report_run, layoffs_sql.REPORT_RUN, "layoffs_by_year", 10),
    (inventory.report_run, inventory_sql.REPORT_RUN, "inventory_rejected", 14),
]


@pytest.mark.parametrize(
    ("job", "sql", "failing_table", "table_count"),
    RUN_CASES,
    ids=[run[2] for run in RUN_CASES],
)
def test_failed_run_resumes_and_new_run_writes_next_version(
    spark, awkward_dir, store, monkeypatch, job, sql, failing_table, table_count
):
    write_version = TableStore.write_version

    def write_version_or_fail(self, table, *args):
        if table == failing_table:
            raise OSError("stopped on purpose")
        return write_version(self, table, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="on purpose"):
        patch.setattr(TableStore, "write_version", write_version_or_fail)
        job(spark, awkward_dir, store.root, run="first")

    assert_matches_sql(
        job(spark, awkward_dir, store.root, run="first"), awkward_dir, sql
    )
    assert len(list(Path(store.root).glob("*/v00000001-*"))) == table_count
    assert_matches_sql(job(spark, awkward_dir, store.root), awkward_dir, sql)
    assert len(list(Path(store.root).glob("*/v00000002-*"))) == table_count


def test_layoffs_run_writes_all_reports(spark, awkward_dir, store):
    layoffs.report_run(spark, awkward_dir, store.root)
    for table_dir in Path(store.root).iterdir():
        sql = getattr(layoffs_sql, table_dir.name.removeprefix("layoffs_").upper())
        assert_matches_sql(store.read(table_dir.name), awkward_dir, sql)


def test_inventory_run_writes_all_reports_and_accounts_for_every_row(
    spark, awkward_dir, store
):
    inventory.report_run(spark, awkward_dir, store.root)
    for table in {path.name for path in Path(store.root).iterdir()} - {
        "inventory_rejected"
    }:
        sql_name = (
            "STOCK_WEIGHT"
            if table == "inventory_weight"
            else table.removeprefix("inventory_").upper()
        )
        assert_matches_sql(
            store.read(table), awkward_dir, getattr(inventory_sql, sql_name)
        )

    output_tables = ["inventory_clean", "inventory_rejected", "inventory_zero_prices"]
    sku_ids = sorted(
        row.sku_id for table in output_tables for row in store.read(table).collect()
    )
    assert sku_ids == list(
        range(1, read_table(spark, awkward_dir, "inventory_raw").count() + 1)
    )
    assert all(row.broken_rules for row in store.read("inventory_rejected").collect())


def test_reusing_run_id_with_different_input_or_parameters_raises(
    spark, awkward_dir, tmp_path
):
    output_dir = str(tmp_path / "out[2025]")
    layoffs.report_run(spark, awkward_dir, output_dir, run="june")
    for data_dir, collated in (sample_dir("sf0.001"), False), (awkward_dir, True):
        with pytest.raises(ValueError, match="other input or parameters"):
            layoffs.report_run(
                spark, data_dir, output_dir, run="june", collated=collated
            )


def test_collated_layoffs_run_applies_collation_in_every_step(spark, tmp_path, store):
    base_row = {"total_laid_off": 10, "date": "1/2/2023"}
    rows = [
        {**base_row, "company": name, "industry": "Food"} for name in ("café", "CAFE")
    ]
    rows += [
        {**base_row, "company": "Cafe ", "total_laid_off": 5},
        {**base_row, "company": "Ca fe", "total_laid_off": 12},
    ]
    ranked_df = layoffs.collated_run(
        spark, write_tables(tmp_path / "input", {"layoffs": rows}), store.root
    )
    expected = {
        ("CAFE", "Food", 15, 1): 1,
        ("Cafe", "Food", 15, 1): 1,
        ("Ca fe", None, 12, 2): 1,
    }
    assert (
        collect_multiset(
            ranked_df.select("company", "industry", "year_total", "ranking")
        )
        == expected
    )
    assert collect_multiset(
        store.read("layoffs_top_per_year").select("company", "ranking")
    ) == {("CAFE", 1): 1, ("Ca fe", 2): 1}


def test_collated_inventory_run_applies_collation_in_every_report(
    spark, tmp_path, store
):
    base_row = {
        "mrp": 300,
        "discounted_selling_price": 200,
        "discount_percent": 33,
        "out_of_stock": "true",
    }
    variants = [("Purée", "tins"), ("PUREE", "Tins"), ("puree ", "Tins")]
    rows = [
        {**base_row, "source_row": i, "name": name, "category": category}
        for i, (name, category) in enumerate(variants)
    ]
    groups_df = inventory.run_collated_report(
        spark, write_tables(tmp_path / "input", {"inventory_raw": rows}), store.root
    )
    assert collect_multiset(groups_df) == {
        ("category", "Tins", 2, 3, 6, None): 1,
        ("name", "PUREE", 2, 2, 4, None): 1,
    }
    assert collect_multiset(store.read("inventory_repeated_names")) == {("PUREE", 2): 1}
    assert collect_multiset(store.read("inventory_value_counts")) == {
        ("category", "Tins", 3): 1,
        ("out_of_stock", "TRUE", 3): 1,
    }
    assert collect_multiset(store.read("inventory_out_of_stock").select("name")) == {
        ("PUREE",): 1,
        ("puree ",): 1,
    }
    assert collect_multiset(
        store.read("inventory_clean").select("name", "category")
    ) == dict.fromkeys(variants, 1)


def test_catalog_tables_support_paths_with_brackets(spark, awkward_dir, tmp_path):
    result_df = sales.csv_load(
        spark, awkward_dir, str(tmp_path / "out[2025]"), namespace="bracketed"
    )
    assert_matches_sql(result_df, awkward_dir, sales_sql.CSV_LOAD)
