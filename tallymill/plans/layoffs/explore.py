"""Individual cleaning steps and exploratory queries on the raw reports, for validating each cleaning rule."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    dense_rank,
    desc_nulls_last,
    isnull,
    trim,
    year,
)

from tallymill.functions.dates import parse_us_date
from tallymill.functions.text import (
    empty_to_null,
    starts_with_ignore_case,
    strip_trailing,
)
from tallymill.operators.cleaning import (
    add_null_column,
    delete_where,
    fill_nulls_by_key,
    number_duplicates,
)
from tallymill.operators.ranking import sort_evenly
from tallymill.operators.skew import skew_safe_join
from tallymill.plans.layoffs import cleaning
from tallymill.sources.catalog import create_empty_clone
from tallymill.sources.tables import read_table


def _read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "layoffs")


def create_staging_table(
    spark: SparkSession, data_dir: str, namespace: str = "staging"
) -> DataFrame:
    """Create an empty staging table in the catalog with the schema of the raw reports."""
    return create_empty_clone(_read_raw(spark, data_dir), namespace, "layoffs")


def deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw reports with exact duplicates removed."""
    return _read_raw(spark, data_dir).distinct()


def with_duplicate_row_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw reports with a row number within each group of duplicates."""
    return number_duplicates(_read_raw(spark, data_dir))


def with_trimmed_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw reports with company names trimmed."""
    return _read_raw(spark, data_dir).withColumn("company", trim("company"))


def with_merged_industry_variants(
    spark: SparkSession, data_dir: str, family: str = cleaning.INDUSTRY_PREFIX
) -> DataFrame:
    """Return the raw reports with industries that start with ``family`` merged into one value."""
    return _read_raw(spark, data_dir).withColumn(
        "industry", cleaning.merge_industry_variants(family=family)
    )


def with_null_for_blank_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw reports with empty industries converted to null."""
    return _read_raw(spark, data_dir).withColumn("industry", empty_to_null("industry"))


def with_standardized_country(
    spark: SparkSession, data_dir: str, dotless: str = cleaning.COUNTRY_PREFIX
) -> DataFrame:
    """Return the raw reports with trailing dots stripped from countries that start with ``dotless``."""
    return _read_raw(spark, data_dir).withColumn(
        "country", cleaning.standardize_country(dotless=dotless)
    )


def with_parsed_date(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the raw reports with dates parsed. Unparseable dates become null, or raise an error if ``strict``."""
    return _read_raw(spark, data_dir).withColumn("date", parse_us_date("date", strict))


def with_filled_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every cleaning step except the last, keeping reports that have no layoff metrics."""
    return cleaning.fill_industries(_read_raw(spark, data_dir))


def with_filled_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw reports with null funding filled with the company's minimum reported funding."""
    return fill_nulls_by_key(
        _read_raw(spark, data_dir), "company", "funds_raised_millions"
    )


def measured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw reports that have a layoff count or percentage."""
    return cleaning.drop_missing_layoff_metrics(_read_raw(spark, data_dir))


def without_small_layoffs(
    spark: SparkSession, data_dir: str, people: int = 50
) -> DataFrame:
    """Filter out raw reports with a layoff count below ``people``, keeping null counts."""
    return delete_where(_read_raw(spark, data_dir), col("total_laid_off") < people)


def severe_layoffs(
    spark: SparkSession, data_dir: str, people: int = 500, funds: int = 100
) -> DataFrame:
    """Return the raw reports with a layoff count of at least ``people`` and funding below ``funds`` million."""
    is_severe = (col("total_laid_off") >= people) & (
        col("funds_raised_millions") < funds
    )
    return _read_raw(spark, data_dir).filter(is_severe)


def largest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated reports sorted by layoff count descending (nulls last), then by company."""
    return sort_evenly(
        deduplicated(spark, data_dir), desc_nulls_last("total_laid_off"), "company"
    )


def anonymized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated reports without the company and location columns."""
    return deduplicated(spark, data_dir).drop("company", "location")


def date_corrections_template(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unparseable date strings with a null ``corrected_date`` column for manual correction."""
    return add_null_column(
        cleaning.find_unparseable_dates(_read_raw(spark, data_dir)),
        "corrected_date",
        "date",
    )


def parsed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct date string with its parsed date."""
    return (
        _read_raw(spark, data_dir)
        .select("date")
        .distinct()
        .withColumn("read_as", parse_us_date("date"))
    )


def distinct_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (location, country) pairs."""
    return _read_raw(spark, data_dir).select("location", "country").distinct()


def untrimmed_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct company names that have leading or trailing spaces, with their trimmed values."""
    companies_df = _read_raw(spark, data_dir).select(
        "company", trim("company").alias("trimmed")
    )
    return companies_df.filter(col("company") != col("trimmed")).distinct()


def countries_with_trailing_dot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct countries that end in a dot, with their stripped values."""
    countries_df = (
        _read_raw(spark, data_dir)
        .filter(col("country").endswith("."))
        .select("country")
        .distinct()
    )
    return countries_df.withColumn("stripped", strip_trailing("country", "."))


def industry_variants(
    spark: SparkSession, data_dir: str, family: str = cleaning.INDUSTRY_PREFIX
) -> DataFrame:
    """Count reports for each industry that starts with ``family`` (case-insensitive)."""
    variants_df = _read_raw(spark, data_dir).filter(
        starts_with_ignore_case("industry", family)
    )
    return variants_df.groupBy("industry").agg(count("*").alias("reports"))


def fill_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each report with a missing industry to the candidate industries from its company's other reports."""
    reports = cleaning.standardize(deduplicated(spark, data_dir))
    candidate_groups = reports.dropna(subset="industry").groupBy(
        "company", col("industry").alias("donor_industry")
    )
    missing_df = reports.filter(isnull("industry")).select(
        "company", "location", "date"
    )
    return skew_safe_join(
        missing_df, candidate_groups.agg(count("*").alias("donor_rows")), ["company"]
    )


def industry_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense-rank all industries by total layoffs within each year."""
    grouped = cleaning.clean(_read_raw(spark, data_dir)).groupBy(
        year("date").alias("layoff_year"), "industry"
    )
    year_window = Window.partitionBy("layoff_year").orderBy(
        desc_nulls_last("total_laid_off")
    )
    return grouped.agg(F.sum("total_laid_off").alias("total_laid_off")).withColumn(
        "place", dense_rank().over(year_window)
    )
