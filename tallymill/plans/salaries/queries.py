"""Salary and skills jobs over the ``job_postings`` table in a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallymill.operators.panels import build_slicer_filter
from tallymill.plans.salaries import learning, model, roles, skills
from tallymill.plans.salaries.postings import postings
from tallymill.sources.store import TableStore
from tallymill.sources.tables import read_table

STARTING_SKILLS = ("sql", "r", "dashboards")


def _load_postings(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return postings(read_table(spark, data_dir, "job_postings"), *columns)


def salary_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    titles: Sequence[str] | None = None,
) -> DataFrame:
    """Write and return each role's mean salary, exact range and rank, optionally filtered by title."""
    dashboard = roles.rank_by_salary(range_by_role(spark, data_dir), titles)
    return TableStore(spark, output_dir).write("salary_dashboard", dashboard)


def skills_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    titles: Sequence[str] | None = None,
) -> DataFrame:
    """Write and return each role's most requested skills and their mean salaries, optionally filtered by title."""
    dashboard = skills.dashboard(_load_postings(spark, data_dir), titles)
    return TableStore(spark, output_dir).write("skills_dashboard", dashboard)


def by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean salary per role."""
    return roles.mean_salaries(
        _load_postings(spark, data_dir, "job_title", "salary_year")
    )


def range_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact salary range and quartiles per role."""
    return roles.salary_ranges(
        _load_postings(spark, data_dir, "job_title", "salary_year")
    )


def role_comparison(
    spark: SparkSession, data_dir: str, titles: Sequence[str] | None = None
) -> DataFrame:
    """Rank all roles by mean salary, then optionally filter by title."""
    return roles.rank_by_salary(by_role(spark, data_dir), titles)


def job_match(
    spark: SparkSession, data_dir: str, known_skills: Sequence[str] = STARTING_SKILLS
) -> DataFrame:
    """Rank roles by how well they match a job seeker's skills, then by mean salary."""
    return roles.job_match(_load_postings(spark, data_dir), known_skills)


def learning_path(
    spark: SparkSession,
    data_dir: str,
    known_skills: Sequence[str] = STARTING_SKILLS,
    steps: int = 10,
) -> DataFrame:
    """Recommend skills to learn next, each qualifying the job seeker for the most additional postings."""
    return learning.build_learning_path(
        _load_postings(spark, data_dir, "skills", "salary_year"), known_skills, steps
    )


def by_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posting counts and the mean salary per skill."""
    return skills.skill_salaries(
        _load_postings(spark, data_dir, "skills", "salary_year")
    )


def high_value_skills(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the ``k`` most requested skills, ranked by mean salary."""
    return skills.high_value(
        _load_postings(spark, data_dir, "skills", "salary_year"), k
    )


def skills_for_role(
    spark: SparkSession, data_dir: str, titles: Sequence[str] | None = None, k: int = 10
) -> DataFrame:
    """Return the most requested skills per role, optionally filtered by title."""
    return skills.top_skills_by_role(
        _load_postings(spark, data_dir).filter(
            build_slicer_filter([(col("job_title"), titles)])
        ),
        k,
    )


def role_vs_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean salary per role and skill, alongside the role's overall mean."""
    return skills.role_skill_salaries(_load_postings(spark, data_dir))


def quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate salary quartiles per skill."""
    return skills.approximate_salary_ranges(
        _load_postings(spark, data_dir, "skills", "salary_year")
    )


def salary_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a salary for every posting, including those that do not list one."""
    return model.estimate_salaries(_load_postings(spark, data_dir))
