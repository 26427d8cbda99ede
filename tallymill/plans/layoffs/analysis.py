"""Analyses of the cleaned reports. Sums ignore nulls, and a null company, date or year forms its own group."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, isnotnull, trim, when, year

from tallymill.functions.dates import month_key
from tallymill.functions.numbers import parse_unsigned_number
from tallymill.functions.text import fold_case_and_accents, is_full_match
from tallymill.operators.ranking import sort_evenly, top_ranks_per_group
from tallymill.operators.skew import skew_safe_join
from tallymill.sources.scratch import materialize


def maxima(reports: DataFrame) -> DataFrame:
    """Return the maximum layoff count and, independently, the maximum percentage, ignoring non-numeric values."""
    return reports.agg(
        F.max("total_laid_off").alias("max_total"),
        F.max(parse_unsigned_number("percentage_laid_off")).alias("max_percentage"),
    )


def shutdowns(reports: DataFrame) -> DataFrame:
    """Return reports where ``percentage_laid_off`` is exactly 1 (e.g. 1, 01, 1.0), sorted by funding descending."""
    is_shutdown = is_full_match(trim("percentage_laid_off"), r"0*1(?:\.0+)?")
    return sort_evenly(
        reports.filter(is_shutdown), desc_nulls_last("funds_raised_millions")
    )


def _sum_layoffs_by(reports: DataFrame, *group_cols: Column | str) -> DataFrame:
    return reports.groupBy(*group_cols).agg(
        F.sum("total_laid_off").alias("total_laid_off")
    )


def _sorted_totals(reports: DataFrame, *group_cols: Column | str) -> DataFrame:
    return sort_evenly(
        _sum_layoffs_by(reports, *group_cols), desc_nulls_last("total_laid_off")
    )


def by_company(reports: DataFrame) -> DataFrame:
    """Return total layoffs per company, sorted descending."""
    return _sorted_totals(reports, "company")


def by_date(reports: DataFrame) -> DataFrame:
    """Return total layoffs per date, sorted descending."""
    return _sorted_totals(reports, col("date").alias("layoff_date"))


def by_year(reports: DataFrame) -> DataFrame:
    """Return total layoffs per year, sorted descending."""
    return _sorted_totals(reports, year("date").alias("layoff_year"))


def by_company_year(reports: DataFrame) -> DataFrame:
    """Return total layoffs per company and year, sorted descending."""
    return _sorted_totals(reports, "company", year("date").alias("layoff_year"))


def rolling_total(reports: DataFrame) -> DataFrame:
    """Return monthly layoffs with a running total. The unpartitioned window has only one row per calendar month."""
    # Mask counts with a null date here and drop that group last. Filtering earlier would parse every date twice.
    dated_layoffs = when(isnotnull("date"), col("total_laid_off"))
    return (
        reports.groupBy(month_key("date").alias("month"))
        .agg(F.sum(dated_layoffs).alias("total_off"))
        .withColumn("rolling_total", F.sum("total_off").over(Window.orderBy("month")))
        .filter(isnotnull("month"))
    )


def top_per_year(reports: DataFrame, k: int = 5) -> DataFrame:
    """Return each year's top ``k`` companies by dense rank of total layoffs. Ties can yield more than ``k`` rows."""
    totals_df = _sum_layoffs_by(reports, "company", year("date").alias("years")).filter(
        isnotnull("years")
    )
    return top_ranks_per_group(
        totals_df, ["years"], "total_laid_off", k, "ranking", dense=True
    )


def with_yearly_rank(reports: DataFrame, collated: bool = False) -> DataFrame:
    """Add the company's ``year_total`` and yearly dense ``ranking`` to each report. Both are null for null dates."""
    join_keys = {
        "matched": fold_case_and_accents("company") if collated else col("company"),
        "year": year("date"),
    }
    keyed_df = reports.withColumns(join_keys)
    totals_df = (
        keyed_df.filter(isnotnull("year"))
        .groupBy(*join_keys)
        .agg(F.sum("total_laid_off").alias("year_total"))
    )
    ranked_df = top_ranks_per_group(
        materialize(totals_df), ["year"], "year_total", 2**31 - 1, "ranking", dense=True
    )
    return skew_safe_join(
        keyed_df, ranked_df, list(join_keys), "left", match_nulls=True
    ).drop(*join_keys)
