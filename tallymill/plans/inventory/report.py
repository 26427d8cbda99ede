"""End-to-end grocery inventory pipeline: raw data quality checks, a cleaned table and eight analyses."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tallymill.functions.text import fold_case_and_accents
from tallymill.operators.collation import build_canonical_mapping, canonicalize_values
from tallymill.operators.skew import equi_join
from tallymill.plans.inventory import analysis, inspection
from tallymill.plans.inventory.cleaning import write_clean
from tallymill.sources.store import TableStore

RAW_CHECKS = {
    "inventory_audit": inspection.audit,
    "inventory_value_counts": inspection.category_and_stock_counts,
    "inventory_repeated_names": inspection.repeated_names,
}
ANALYSES = {
    "inventory_top_discounts": analysis.top_discounts,
    "inventory_out_of_stock": analysis.out_of_stock,
    "inventory_revenue": analysis.revenue,
    "inventory_premium_low_discount": analysis.premium_low_discount,
    "inventory_top_discount_categories": analysis.top_discount_categories,
    "inventory_price_per_gram": analysis.price_per_gram,
    "inventory_weight_bands": analysis.weight_bands,
    "inventory_weight": analysis.stock_weight,
}


def run_report(
    raw_df: DataFrame, store: TableStore, collated: bool = False
) -> DataFrame:
    """Run the checks, cleaning and analyses, and return revenue and weight per category from the written tables.

    If ``collated``, grouping and deduplication ignore case and accents, and output the raw spelling that sorts first.
    Row-level outputs (the cleaned table, audit and weight bands) keep their original spellings.
    """
    listings_df = write_clean(raw_df, store)
    canonical_mappings = [
        build_canonical_mapping(raw_df, column)
        for column in ("category", "name")
        if collated
    ]

    def run_query(query: Callable[[DataFrame], DataFrame], df: DataFrame) -> DataFrame:
        if collated and query not in (inspection.audit, analysis.weight_bands):
            df = canonicalize_values(df, *canonical_mappings).withColumn(
                "out_of_stock", fold_case_and_accents("out_of_stock")
            )
        return query(df)

    check_results = {
        name: run_query(query, raw_df) for name, query in RAW_CHECKS.items()
    }
    analysis_results = {
        name: run_query(query, listings_df) for name, query in ANALYSES.items()
    }
    written_tables = store.write_all({**check_results, **analysis_results})
    return equi_join(
        written_tables["inventory_revenue"],
        written_tables["inventory_weight"],
        ["category"],
        match_nulls=True,
    )
