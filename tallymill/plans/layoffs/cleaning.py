"""Cleaning pipeline for raw layoff reports.

Step order affects the result. Deduplication runs first, so reports that become identical only after cleaning
are all kept. Reports without layoff metrics are dropped last, so they can still supply a company's industry.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, isnotnull, isnull, trim, when

from tallymill.functions.dates import parse_us_date
from tallymill.functions.text import (
    empty_to_null,
    fold_case_and_accents,
    starts_with_ignore_case,
    strip_trailing,
)
from tallymill.operators.cleaning import delete_where, fill_nulls_by_key
from tallymill.operators.collation import distinct_collated
from tallymill.sources.scratch import materialize
from tallymill.sources.store import TableStore

# Prefixes of the industry that has several longer variants, and of the country that has stray trailing dots.
INDUSTRY_PREFIX = "Crypto"
COUNTRY_PREFIX = "United States"


def merge_industry_variants(
    industry_col: str = "industry", family: str = INDUSTRY_PREFIX
) -> Column:
    """Replace any industry that starts with ``family`` (case-insensitive) with ``family``."""
    return when(starts_with_ignore_case(industry_col, family), family).otherwise(
        col(industry_col)
    )


def standardize_industry(industry_col: str = "industry") -> Column:
    """Merge industry variants and convert empty strings to null."""
    return empty_to_null(merge_industry_variants(industry_col))


def standardize_country(
    country_col: str = "country", dotless: str = COUNTRY_PREFIX
) -> Column:
    """Strip trailing dots from countries that start with ``dotless``. Others, like ``U.A.E.``, are unchanged."""
    return when(
        starts_with_ignore_case(country_col, dotless), strip_trailing(country_col, ".")
    ).otherwise(col(country_col))


def standardize(reports: DataFrame) -> DataFrame:
    """Trim the company, standardize the industry and country, and parse the date (null if unparseable)."""
    return reports.withColumns(
        {
            "company": trim("company"),
            "industry": standardize_industry(),
            "country": standardize_country(),
            "date": parse_us_date("date"),
        }
    )


def drop_missing_layoff_metrics(reports: DataFrame) -> DataFrame:
    """Drop reports where both the layoff count and the layoff percentage are null."""
    return delete_where(
        reports, isnull("total_laid_off") & isnull("percentage_laid_off")
    )


def fill_industries(raw_df: DataFrame, collated: bool = False) -> DataFrame:
    """Deduplicate and standardize reports, then fill missing industries from the company's other reports.

    If ``collated``, deduplication and company matching ignore case and accents.
    """
    if collated:
        reports = standardize(distinct_collated(raw_df)).withColumn(
            "folded", fold_case_and_accents("company")
        )
        return fill_nulls_by_key(materialize(reports), "folded", "industry").drop(
            "folded"
        )
    # Duplicates do not affect min(industry) per company, so compute it directly from the two raw columns.
    return fill_nulls_by_key(
        standardize(raw_df.distinct()), "company", "industry", peers=standardize(raw_df)
    )


def clean(raw_df: DataFrame, collated: bool = False) -> DataFrame:
    """Apply all cleaning steps to the raw reports."""
    return drop_missing_layoff_metrics(fill_industries(raw_df, collated))


def clean_without_industry(raw_df: DataFrame) -> DataFrame:
    """Clean the reports and drop ``industry``, avoiding the join that fills it for analyses that do not need it."""
    return drop_missing_layoff_metrics(standardize(raw_df.distinct())).drop("industry")


def find_unparseable_dates(raw_df: DataFrame) -> DataFrame:
    """Return each non-null date string that fails to parse, with its raw report count."""
    date_counts_df = raw_df.groupBy(col("date").alias("date_text")).agg(
        count("*").alias("reports")
    )
    return date_counts_df.filter(
        isnotnull("date_text") & isnull(parse_us_date("date_text"))
    )


def write_clean(
    raw_df: DataFrame, store: TableStore, collated: bool = False
) -> DataFrame:
    """Overwrite the cleaned table and the unparseable dates table, and return the cleaned table."""
    tables = {
        "layoffs_clean": clean(raw_df, collated),
        "layoffs_unreadable_dates": find_unparseable_dates(raw_df),
    }
    return store.write_all(tables)["layoffs_clean"]
