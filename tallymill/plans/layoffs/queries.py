"""Layoffs jobs. Each reads the raw ``layoffs`` table from a data directory without modifying it."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans.layoffs import analysis, cleaning, companies, inspection
from tallymill.plans.layoffs.report import run_report, write_report
from tallymill.sources.store import TableStore
from tallymill.sources.tables import read_checked_table, read_table


def _read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "layoffs")


def _load_clean_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_without_industry(_read_raw(spark, data_dir))


def report_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run: str | None = None,
    collated: bool = False,
) -> DataFrame:
    """Write the cleaned table and eight analyses, and return the totals by company, date and year.

    If ``collated``, deduplication and company matching ignore case and accents.
    """
    raw_df = read_checked_table(spark, data_dir, "layoffs")
    return run_report(
        raw_df, TableStore(spark, output_dir, run, [raw_df, collated]), collated
    )


def collated_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run: str | None = None,
    collated: bool = True,
) -> DataFrame:
    """Write the output tables ignoring case and accents, and return each report with its company's yearly rank."""
    raw_df = read_checked_table(spark, data_dir, "layoffs")
    written_tables = write_report(
        raw_df, TableStore(spark, output_dir, run, [raw_df, collated]), collated
    )
    return analysis.with_yearly_rank(written_tables["layoffs_clean"], collated)


def clean(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    collated: bool = False,
) -> DataFrame:
    """Deduplicate, standardize, fill industries and drop reports without metrics, then write and return the result."""
    return cleaning.write_clean(
        _read_raw(spark, data_dir), TableStore(spark, output_dir), collated
    )


def duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate rows that cleaning removes."""
    return inspection.find_duplicates(_read_raw(spark, data_dir))


def company_rows(
    spark: SparkSession, data_dir: str, company: str = "Vantrolix"
) -> DataFrame:
    """Return the raw reports for ``company``."""
    return inspection.filter_by_company(_read_raw(spark, data_dir), company)


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct industries, locations and countries before and after cleaning."""
    return inspection.distinct_values(_read_raw(spark, data_dir))


def industry_fill_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate fill values for each company that has a report with a missing industry."""
    return inspection.find_industry_fill_candidates(_read_raw(spark, data_dir))


def unparseable_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date strings that fail to parse."""
    return cleaning.find_unparseable_dates(_read_raw(spark, data_dir))


def maxima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum layoff count and percentage. Cleaning affects neither, so it is skipped."""
    return analysis.maxima(_read_raw(spark, data_dir))


def shutdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reports of companies that laid off all staff, sorted by funding descending."""
    return analysis.shutdowns(cleaning.clean(_read_raw(spark, data_dir)))


def by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total layoffs per company."""
    return analysis.by_company(_load_clean_reports(spark, data_dir))


def by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total layoffs per date."""
    return analysis.by_date(_load_clean_reports(spark, data_dir))


def by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total layoffs per year."""
    return analysis.by_year(_load_clean_reports(spark, data_dir))


def by_company_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total layoffs per company and year."""
    return analysis.by_company_year(_load_clean_reports(spark, data_dir))


def rolling_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly layoffs with a running total."""
    return analysis.rolling_total(_load_clean_reports(spark, data_dir))


def top_per_year(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return each year's top ``k`` companies by dense rank of total layoffs."""
    return analysis.top_per_year(_load_clean_reports(spark, data_dir), k)


def by_company_collated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total layoffs per company, ignoring case and accents in company names."""
    return companies.collated_totals(_load_clean_reports(spark, data_dir))


def company_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total layoffs per company after merging names that differ by typos or legal suffixes."""
    return companies.resolved_totals(cleaning.clean(_read_raw(spark, data_dir)))


def company_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each spelling to its canonical company name."""
    return companies.build_alias_map(cleaning.clean(_read_raw(spark, data_dir)))
