"""Entry points for the catalog jobs. Each reads the ``titles`` table from a data directory."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct

from tallymill.plans import REPORT_DATE
from tallymill.plans.titles import counts, network, related, search
from tallymill.plans.titles.catalog import QueryParams, run_catalog
from tallymill.plans.titles.fields import is_movie
from tallymill.sources.store import TableStore
from tallymill.sources.tables import read_checked_table, read_table


def _read_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "titles")


def catalog_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date | None = REPORT_DATE,
    run: str | None = None,
) -> DataFrame:
    """Load the titles with length validation, write the fifteen query results, and return all row counts."""
    titles = read_checked_table(spark, data_dir, "titles")
    return run_catalog(
        titles, TableStore(spark, output_dir, run, [titles, as_of]), as_of
    )


def by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count titles by type (movies vs. series)."""
    return counts.by_type(_read_titles(spark, data_dir))


def top_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most common rating for each type."""
    return counts.top_rating(_read_titles(spark, data_dir))


def top_countries(
    spark: SparkSession, data_dir: str, k: int = QueryParams.top_countries
) -> DataFrame:
    """Return the ``k`` countries with the most titles."""
    return counts.top_countries(_read_titles(spark, data_dir), k)


def by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count titles by genre."""
    return counts.by_genre(_read_titles(spark, data_dir))


def country_year_share(
    spark: SparkSession,
    data_dir: str,
    country: str = QueryParams.country,
    k: int = QueryParams.top_years,
) -> DataFrame:
    """Return the top ``k`` years by percentage of the country's titles added."""
    return counts.country_year_share(_read_titles(spark, data_dir), country, k)


def top_actors(
    spark: SparkSession,
    data_dir: str,
    country: str = QueryParams.country,
    k: int = QueryParams.top_actors,
) -> DataFrame:
    """Return the ``k`` most credited actors in movies and series from ``country``."""
    return counts.top_actors(_read_titles(spark, data_dir), country, k)


def top_movie_actors(
    spark: SparkSession,
    data_dir: str,
    country: str = QueryParams.country,
    k: int = QueryParams.top_actors,
) -> DataFrame:
    """Return the ``k`` most credited actors in movies from ``country``."""
    return counts.top_actors(
        _read_titles(spark, data_dir).filter(is_movie()), country, k
    )


def actor_movie_counts(
    spark: SparkSession,
    data_dir: str,
    country: str = QueryParams.country,
    years: int = QueryParams.released_years,
    as_of: date | None = REPORT_DATE,
) -> DataFrame:
    """Count distinct movies per actor: overall, released in the last ``years`` years, and from ``country``."""
    return counts.count_actor_movies(
        _read_titles(spark, data_dir), country, years, as_of
    )


def keyword_labels(
    spark: SparkSession, data_dir: str, words: Sequence[str] = QueryParams.flagged_words
) -> DataFrame:
    """Count titles with and without a flagged word in their description."""
    return counts.keyword_labels(_read_titles(spark, data_dir), words)


def genre_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly growth of each genre."""
    return counts.compute_genre_trend(_read_titles(spark, data_dir))


def list_entries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all directors, actors, countries and genres to one long-format table for joins, and return it."""
    entries = counts.explode_list_columns(_read_titles(spark, data_dir))
    return TableStore(spark, output_dir).write("titles_list_entries", entries)


def movies_of_year(
    spark: SparkSession, data_dir: str, year: int = QueryParams.release_year
) -> DataFrame:
    """Return movies released in ``year``."""
    return search.movies_of_year(_read_titles(spark, data_dir), year)


def longest_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the longest movies, both by parsed minutes and by lexicographic order of the duration string."""
    return search.find_longest_movies(_read_titles(spark, data_dir))


def added_recently(
    spark: SparkSession,
    data_dir: str,
    years: int = QueryParams.added_years,
    as_of: date | None = REPORT_DATE,
) -> DataFrame:
    """Return titles added in the last ``years`` years."""
    return search.added_recently(_read_titles(spark, data_dir), years, as_of)


def by_director(
    spark: SparkSession, data_dir: str, name: str = QueryParams.director
) -> DataFrame:
    """Return all titles by the given director."""
    return search.by_director(_read_titles(spark, data_dir), name)


def long_series(
    spark: SparkSession, data_dir: str, seasons: int = QueryParams.seasons
) -> DataFrame:
    """Return series with more than the given number of seasons."""
    return search.long_series(_read_titles(spark, data_dir), seasons)


def in_genre(
    spark: SparkSession, data_dir: str, genre: str = QueryParams.genre
) -> DataFrame:
    """Return movies in ``genre``."""
    return search.filter_movies_by_genre(_read_titles(spark, data_dir), genre)


def without_director(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return titles with no director."""
    return search.without_director(_read_titles(spark, data_dir))


def actor_recent(
    spark: SparkSession,
    data_dir: str,
    actor: str = QueryParams.actor,
    years: int = QueryParams.released_years,
    as_of: date | None = REPORT_DATE,
) -> DataFrame:
    """Return titles featuring ``actor`` released in the last ``years`` years."""
    return search.filter_recent_by_actor(
        _read_titles(spark, data_dir), actor, years, as_of
    )


def actor_recent_movie_count(
    spark: SparkSession,
    data_dir: str,
    actor: str = QueryParams.actor,
    years: int = QueryParams.released_years,
    as_of: date | None = REPORT_DATE,
) -> DataFrame:
    """Count distinct movies featuring ``actor`` released in the last ``years`` years."""
    movies = actor_recent(spark, data_dir, actor, years, as_of).filter(is_movie())
    return movies.agg(count_distinct("show_id").alias("movies"))


def similar_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find title pairs with at least three shared actors and a cast Jaccard similarity of at least 0.5."""
    return network.find_similar_casts(_read_titles(spark, data_dir))


def cast_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the co-star network."""
    return network.find_cast_components(_read_titles(spark, data_dir))


def actor_distance(
    spark: SparkSession, data_dir: str, actor: str = QueryParams.actor
) -> DataFrame:
    """Compute each actor's shortest distance from ``actor`` in co-star hops."""
    return network.compute_actor_distances(_read_titles(spark, data_dir), actor)


def recommendations(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the top ``k`` related titles for each title, with the reasons for each match."""
    return related.find_related_titles(_read_titles(spark, data_dir), k)
