"""Profiling queries that preview the effect of cleaning on the raw reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull, isnull, when

from tallymill.functions.text import equals_ignore_case
from tallymill.operators.cleaning import number_duplicates
from tallymill.operators.profiling import value_counts
from tallymill.plans.layoffs.cleaning import (
    standardize_country,
    standardize_industry,
    standardize,
)


def find_duplicates(raw_df: DataFrame) -> DataFrame:
    """Return duplicate reports, excluding the first occurrence, numbered in ``row_num``."""
    return number_duplicates(raw_df, "row_num", start=2)


def filter_by_company(raw_df: DataFrame, company: str) -> DataFrame:
    """Return the reports for ``company``. Matching ignores case but not whitespace or accents."""
    return raw_df.filter(equals_ignore_case("company", company))


def distinct_values(raw_df: DataFrame) -> DataFrame:
    """Return each distinct raw industry, location and country with its cleaned value and row count."""
    field = col("field")
    clean_value = (
        when(field == "industry", standardize_industry("value"))
        .when(field == "country", standardize_country("value"))
        .otherwise(col("value"))
    )
    return value_counts(raw_df, ["industry", "location", "country"]).select(
        field,
        col("value").alias("raw_value"),
        clean_value.alias("clean_value"),
        col("total").alias("row_count"),
    )


def find_industry_fill_candidates(raw_df: DataFrame) -> DataFrame:
    """For each company with a missing industry, return the candidate industries from its other reports.

    ``pairs`` counts the pairings of a report missing its industry with a report that has the candidate value.
    It is computed as the product of the two counts, without materializing the row-level join.
    """
    counts_df = (
        standardize(raw_df.distinct())
        .filter(isnotnull("company"))
        .groupBy("company", "industry")
        .agg(count("*").alias("reports"))
    )
    missing_df = counts_df.filter(isnull("industry")).select(
        "company", col("reports").alias("missing_rows")
    )
    candidates_df = counts_df.filter(isnotnull("industry")).toDF(
        "company", "donor_industry", "donor_rows"
    )
    return (
        missing_df.join(candidates_df, "company", "left")
        .fillna({"donor_rows": 0})
        .select("company", "donor_industry", "missing_rows", "donor_rows")
        .withColumn("pairs", col("missing_rows") * col("donor_rows"))
    )
