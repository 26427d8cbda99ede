"""Aggregations over the titles catalog. Duplicate rows are counted unless a function states otherwise."""

import operator
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    posexplode,
    trim,
    when,
    year,
    zeroifnull,
)

from tallymill.functions.lists import distinct_entries, split_list
from tallymill.functions.numbers import percentage, ratio
from tallymill.functions.text import contains_ignore_case
from tallymill.operators.profiling import entry_counts
from tallymill.operators.ranking import sort_evenly, top_k, top_ranks_per_group
from tallymill.plans.titles.fields import added_on, is_movie, released_within

LIST_COLUMNS = ["director", "casts", "country", "listed_in"]


def by_type(titles: DataFrame) -> DataFrame:
    """Count titles by type."""
    return titles.groupBy("type").agg(count("*").alias("total"))


def top_rating(titles: DataFrame) -> DataFrame:
    """Return the most common rating for each type, including ties. Null counts as a rating."""
    rating_counts = titles.groupBy("type", "rating").agg(
        count("*").alias("total_count")
    )
    return top_ranks_per_group(rating_counts, ["type"], "total_count", 1, "place").drop(
        "place"
    )


def top_countries(titles: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` most frequently listed countries. A co-production counts for each of its countries."""
    return _get_top_entries(titles, "country", k).withColumnRenamed(
        "entry", "new_country"
    )


def top_actors(titles: DataFrame, country: str, k: int) -> DataFrame:
    """Return the ``k`` most credited actors in titles produced or co-produced by ``country``."""
    country_titles = titles.filter(contains_ignore_case("country", country))
    return _get_top_entries(country_titles, "casts", k).withColumnRenamed(
        "entry", "actors"
    )


def _get_top_entries(titles: DataFrame, column: str, k: int) -> DataFrame:
    return top_k(entry_counts(titles, column), [desc("total"), "entry"], k)


def by_genre(titles: DataFrame) -> DataFrame:
    """Count the occurrences of each genre, sorted by count in descending order."""
    return sort_evenly(
        entry_counts(titles, "listed_in").toDF("genre", "total_content"),
        desc("total_content"),
    )


def country_year_share(titles: DataFrame, country: str, k: int) -> DataFrame:
    """Return the top ``k`` years by percentage of the country's titles added, excluding co-productions."""
    yearly_counts = (
        titles.filter(col("country") == country)
        .groupBy(year(added_on()).alias("year"))
        .agg(count("*").alias("yearly_content"))
    )
    # An unpartitioned window is safe here: there is only one row per four-digit year.
    share = percentage(
        "yearly_content", F.sum("yearly_content").over(Window.partitionBy())
    )
    yearly_shares = yearly_counts.withColumn(
        "avg_content_per_year", share.cast("decimal(5,2)")
    )
    return top_k(
        yearly_shares, [desc("avg_content_per_year"), asc_nulls_last("year")], k
    )


def keyword_labels(titles: DataFrame, words: Sequence[str]) -> DataFrame:
    """Count descriptions with and without any of ``words``, using a case-insensitive substring match."""
    is_flagged = reduce(
        operator.or_,
        (contains_ignore_case("description", word) for word in words),
        lit(False),
    )
    return (
        titles.groupBy(
            when(is_flagged, "Bad_Content").otherwise("Good_Content").alias("category")
        )
        .agg(count("*").alias("total"))
        .orderBy(desc("total"))
    )


def count_actor_movies(
    titles: DataFrame, country: str, years: int, as_of: date | None = None
) -> DataFrame:
    """Count distinct movies per actor: overall, released in the last ``years`` years, and from ``country``."""
    movies = titles.filter(is_movie()).select(
        "show_id",
        "casts",
        released_within(years, as_of).alias("is_recent"),
        contains_ignore_case("country", country).alias("is_local"),
    )
    return (
        movies.withColumn("actor", explode(distinct_entries("casts")))
        .groupBy("actor", "show_id")
        .agg(
            bool_or("is_recent").alias("is_recent"),
            bool_or("is_local").alias("is_local"),
        )
        .groupBy("actor")
        .agg(
            count("*").alias("movies"),
            count_if("is_recent").alias("recent_movies"),
            count_if("is_local").alias("country_movies"),
        )
    )


def compute_genre_trend(titles: DataFrame) -> DataFrame:
    """Count titles added per genre and year, with share of the year, year-over-year change and running total."""
    titles_with_year = titles.select("listed_in", year(added_on()).alias("added_year"))
    # One row per four-digit year, so it can be broadcast. The inner join also drops titles with a null year.
    yearly_totals = titles_with_year.groupBy("added_year").agg(
        count("*").alias("year_total")
    )
    genre_counts = (
        titles_with_year.withColumn("genre", explode(distinct_entries("listed_in")))
        .groupBy("genre", "added_year")
        .agg(count("*").alias("added"))
        .join(broadcast(yearly_totals), "added_year")
    )
    genre_window = Window.partitionBy("genre").orderBy("added_year")
    prev_year_count = zeroifnull(F.sum("added").over(genre_window.rangeBetween(-1, -1)))
    return genre_counts.select(
        "genre",
        "added_year",
        "added",
        ratio("added", "year_total").alias("year_share"),
        (col("added") - prev_year_count).alias("yearly_change"),
        F.sum("added").over(genre_window).alias("running_total"),
    )


def explode_list_columns(titles: DataFrame) -> DataFrame:
    """Explode the list columns into one row per entry, with its source ``field`` and 1-based ``position``."""
    return (
        titles.unpivot("show_id", LIST_COLUMNS, "field", "entries")
        .select(
            "show_id",
            "field",
            posexplode(split_list("entries")).alias("index", "entry"),
        )
        .select(
            "show_id",
            "field",
            (col("index") + 1).alias("position"),
            trim("entry").alias("entry"),
        )
    )
