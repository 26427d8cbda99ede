"""Skill-level metrics. A posting counts once for each of its skills, and means ignore null salaries."""

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    col,
    count,
    desc,
    desc_nulls_last,
    explode,
    explode_outer,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    row_number,
)

from tallymill.functions.numbers import ratio
from tallymill.operators.panels import build_slicer_filter
from tallymill.operators.ranking import top_k, top_ranks_per_group
from tallymill.operators.skew import skew_safe_join
from tallymill.plans.salaries.roles import QUARTILES
from tallymill.sources.scratch import materialize

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def _explode_skills(postings: DataFrame) -> DataFrame:
    # With a plain explode, Spark infers a non-empty filter that re-evaluates the split for every row.
    return postings.withColumn("skill", explode_outer("skills")).filter(
        isnotnull("skill")
    )


def skill_salaries(postings: DataFrame) -> DataFrame:
    """Return the posting count, non-null salary count and mean salary per skill."""
    return (
        _explode_skills(postings)
        .groupBy("skill")
        .agg(
            count("*").alias("postings"),
            count("salary_year").alias("salaried"),
            avg("salary_year").alias("avg_salary"),
        )
    )


def high_value(postings: DataFrame, k: int = 10) -> DataFrame:
    """Select the ``k`` most requested skills, then rank them by mean salary."""
    top_skills = top_k(
        skill_salaries(postings).drop("salaried"), [desc("postings"), "skill"], k
    )
    salary_window = Window.orderBy(desc_nulls_last("avg_salary"), "skill")
    return top_skills.withColumn("pay_rank", row_number().over(salary_window))


def approximate_salary_ranges(postings: DataFrame) -> DataFrame:
    """Return each skill's exact min and max salary, with approximate quartiles from mergeable sketches."""
    quartiles = percentile_approx(
        "salary_year", list(QUARTILES.values()), QUANTILE_ACCURACY
    )
    return (
        _explode_skills(postings.filter(isnotnull("salary_year")))
        .groupBy("skill")
        .agg(
            count("*").alias("salaried"),
            F.min("salary_year").alias("min_salary"),
            *(quartiles[index].alias(name) for index, name in enumerate(QUARTILES)),
            F.max("salary_year").alias("max_salary"),
        )
    )


def top_skills_by_role(postings: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most requested skills per role, including ties."""
    demand = (
        _explode_skills(postings)
        .groupBy("job_title", "skill")
        .agg(count("*").alias("postings"))
    )
    return _top_skills(demand, k)


def _top_skills(demand: DataFrame, k: int) -> DataFrame:
    return top_ranks_per_group(demand, ["job_title"], "postings", k, "skill_rank")


def role_skill_salaries(postings: DataFrame) -> DataFrame:
    """Return the mean salary per role and skill, alongside the role's overall mean."""
    aggregates = _aggregate_role_skills(postings)
    return _with_role_metrics(_filter_skill_rows(aggregates), aggregates).select(
        "job_title", "skill", "postings", "avg_salary", "role_avg_salary"
    )


def dashboard(
    postings: DataFrame, roles: Collection[str] | None = None, k: int = 10
) -> DataFrame:
    """Return each role's ``k`` most requested skills, with mean salaries by role, by skill and by both.

    ``roles`` filters the output rows only; each skill's overall mean still covers all roles.
    """
    aggregates = _aggregate_role_skills(postings)
    skill_metrics = (
        _filter_skill_rows(aggregates)
        .groupBy("skill")
        .agg(ratio(F.sum("payroll"), F.sum("salaried")).alias("skill_avg_salary"))
    )
    top_skills = _top_skills(
        _filter_skill_rows(aggregates).filter(
            build_slicer_filter([(col("job_title"), roles)])
        ),
        k,
    )
    return skew_safe_join(
        _with_role_metrics(top_skills, aggregates),
        skill_metrics,
        ["skill"],
        probe=aggregates,
    ).select(
        "job_title",
        "skill",
        "postings",
        "skill_rank",
        ratio("postings", "role_postings").alias("demand_share"),
        "avg_salary",
        "role_avg_salary",
        "skill_avg_salary",
    )


def _aggregate_role_skills(postings: DataFrame) -> DataFrame:
    """Aggregate by role and skill in a single pass. Rows with a null skill hold the role-level totals."""
    totals = (
        postings.withColumn(
            "skill", explode(array_append("skills", lit(None).cast("string")))
        )
        .groupBy("job_title", "skill")
        .agg(
            count("*").alias("postings"),
            count("salary_year").alias("salaried"),
            F.sum("salary_year").alias("payroll"),
        )
    )
    return materialize(totals.withColumn("avg_salary", ratio("payroll", "salaried")))


def _filter_skill_rows(aggregates: DataFrame) -> DataFrame:
    return aggregates.filter(isnotnull("skill"))


def _with_role_metrics(df: DataFrame, aggregates: DataFrame) -> DataFrame:
    role_metrics = aggregates.filter(isnull("skill")).select(
        "job_title",
        col("postings").alias("role_postings"),
        col("avg_salary").alias("role_avg_salary"),
    )
    return skew_safe_join(
        df, role_metrics, ["job_title"], match_nulls=True, probe=aggregates
    )
