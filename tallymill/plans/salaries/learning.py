"""Recommend skills to learn next. A job seeker qualifies for a posting if they have all of its skills."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_max,
    array_position,
    col,
    count,
    desc,
    get,
    lit,
    lower,
    size,
    sort_array,
    transform,
    trim,
    zeroifnull,
)

from tallymill.functions.numbers import ratio
from tallymill.sources.scratch import materialize


def build_learning_path(
    postings: DataFrame, known_skills: Sequence[str], max_steps: int = 10
) -> DataFrame:
    """Greedily pick the ``skill`` adding the most qualifying postings per ``step``, with their count and mean salary.

    Ties are broken by skill name, and the path ends early if no single skill adds a posting. Postings without
    skills are excluded. Each iteration reads only one row per set of missing skills that the path could cover.
    """
    known = transform(
        _skill_array_literal(known_skills), lambda skill: lower(trim(skill))
    )
    skill_gaps = materialize(
        postings.filter(size("skills") > 0)
        .withColumn("missing", sort_array(array_except("skills", known)))
        .filter(size("missing") <= max_steps)
        .groupBy("missing")
        .agg(
            count("*").alias("postings"),
            F.sum("salary_year").alias("pay"),
            count("salary_year").alias("paid"),
        )
    )
    path = []
    while len(path) < max_steps and (next_skill := _best_next_skill(skill_gaps, path)):
        path.append(next_skill)

    learned = _skill_array_literal(path)
    qualifying_step = zeroifnull(
        array_max(transform("missing", lambda skill: array_position(learned, skill)))
    )
    return (
        skill_gaps.filter(size(array_except("missing", learned)) == 0)
        .groupBy(qualifying_step.cast("int").alias("step"))
        .agg(
            F.sum("postings").alias("new_postings"),
            ratio(F.sum("pay"), F.sum("paid")).alias("avg_salary"),
        )
        .withColumn("open_postings", F.sum("new_postings").over(Window.orderBy("step")))
        .filter(col("step") > 0)
        .select(
            "step",
            get(learned, col("step") - 1).alias("skill"),
            "new_postings",
            "open_postings",
            "avg_salary",
        )
    )


def _best_next_skill(skill_gaps: DataFrame, path: Sequence[str]) -> str | None:
    missing = array_except("missing", _skill_array_literal(path))
    gains = (
        skill_gaps.filter(size(missing) == 1)
        .groupBy(missing[0].alias("skill"))
        .agg(F.sum("postings").alias("gain"))
    )
    top_row = gains.orderBy(desc("gain"), "skill").first()
    return top_row and top_row["skill"]


def _skill_array_literal(skills: Sequence[str]) -> Column:
    return lit(list(skills)).cast("array<string>")
