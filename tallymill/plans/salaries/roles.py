"""Role-level metrics. Titles are matched exactly, and postings with a null title form their own group."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_overlap,
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    lit,
)

from tallymill.functions.numbers import ratio
from tallymill.operators.panels import build_slicer_filter
from tallymill.operators.quantiles import describe_integers
from tallymill.operators.ranking import rank_by_score, with_row_number

QUARTILES = {"q1_salary": 0.25, "median_salary": 0.5, "q3_salary": 0.75}


def mean_salaries(postings: DataFrame) -> DataFrame:
    """Return the mean annual salary per role."""
    return postings.groupBy("job_title").agg(avg("salary_year").alias("avg_salary"))


def salary_ranges(postings: DataFrame) -> DataFrame:
    """Return each role's posting counts and the mean, min, max and exact quartiles of its non-null salaries."""
    return describe_integers(postings, "job_title", "salary_year", QUARTILES).select(
        "job_title",
        col("row_count").alias("postings"),
        col("value_count").alias("salaried"),
        col("mean").alias("avg_salary"),
        col("minimum").alias("min_salary"),
        *QUARTILES,
        col("maximum").alias("max_salary"),
    )


def rank_by_salary(
    role_metrics: DataFrame, roles: Collection[str] | None = None
) -> DataFrame:
    """Add ``salary_rank`` across all roles, then filter to ``roles`` if any are given."""
    ranked = rank_by_score(role_metrics, "avg_salary").select(
        *role_metrics.columns, col("rank").alias("salary_rank")
    )
    return ranked.filter(build_slicer_filter([(col("job_title"), roles)]))


def job_match(postings: DataFrame, skills: Collection[str]) -> DataFrame:
    """Rank all roles by the share of their postings that list any of ``skills``, then by mean salary."""
    known_skills = lit([skill.strip(" ").lower() for skill in skills]).cast(
        "array<string>"
    )
    match_count = count_if(arrays_overlap("skills", known_skills))
    role_metrics = postings.groupBy("job_title").agg(
        count("*").alias("postings"),
        match_count.alias("matches"),
        ratio(match_count, count("*")).alias("match_share"),
        avg("salary_year").alias("avg_salary"),
    )
    order_by = [
        desc("match_share"),
        desc_nulls_last("avg_salary"),
        asc_nulls_last("job_title"),
    ]
    return with_row_number(role_metrics, order_by, "match_rank")
