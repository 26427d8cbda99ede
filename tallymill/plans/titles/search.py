"""Title search queries. Names and keywords match as case-insensitive substrings, and duplicate rows are kept."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnull,
    length,
    lit,
    ltrim,
    split_part,
    struct,
    when,
)

from tallymill.functions.dates import years_before
from tallymill.functions.text import contains_ignore_case, is_full_match
from tallymill.plans.titles.fields import added_on, is_movie, is_series, released_within


def movies_of_year(titles: DataFrame, year: int) -> DataFrame:
    """Return movies released in ``year``."""
    return titles.filter(is_movie() & (col("release_year") == year)).select(
        "title", "release_year"
    )


def added_recently(
    titles: DataFrame, years: int, as_of: date | None = None
) -> DataFrame:
    """Return titles added at most ``years`` years before ``as_of``, including any added after it."""
    return titles.filter(added_on() >= years_before(as_of, years)).select(
        "type", "title", "date_added"
    )


def by_director(titles: DataFrame, name: str) -> DataFrame:
    """Return titles whose ``director`` contains ``name``."""
    return titles.filter(contains_ignore_case("director", name)).select(
        "type", "title", "director"
    )


def without_director(titles: DataFrame) -> DataFrame:
    """Return titles whose director is null. Empty strings are not treated as null."""
    return titles.filter(isnull("director"))


def filter_movies_by_genre(titles: DataFrame, genre: str) -> DataFrame:
    """Return movies whose genres include ``genre``."""
    return titles.filter(is_movie() & contains_ignore_case("listed_in", genre)).select(
        "type", "title", "listed_in"
    )


def filter_recent_by_actor(
    titles: DataFrame, actor: str, years: int, as_of: date | None = None
) -> DataFrame:
    """Return movies and series released in the last ``years`` years whose cast includes ``actor``."""
    return titles.filter(
        released_within(years, as_of) & contains_ignore_case("casts", actor)
    )


def long_series(titles: DataFrame, seasons: int) -> DataFrame:
    """Return series whose duration starts with an integer greater than ``seasons``."""
    season_count = split_part("duration", lit(" "), lit(1))
    is_long = is_full_match(season_count, "[0-9]+") & (
        season_count.try_cast("double") > seasons
    )
    return titles.filter(is_series() & is_long).select("type", "title", "duration")


def find_longest_movies(titles: DataFrame) -> DataFrame:
    """Return the longest movies, including ties, for each comparison ``basis``.

    ``minutes`` compares running times numerically. ``text`` uses the lexicographic maximum over all titles,
    so ``99 min`` sorts above ``312 min`` and there may be no match if the maximum belongs to a series.
    """
    # Strip leading zeros and compare by length first, which orders numbers of any size without overflow.
    digits = ltrim("duration", lit("0"))
    minutes = struct(length(digits).alias("length"), digits.alias("digits"))
    measures = {
        "text": col("duration"),
        "minutes": when(is_movie() & is_full_match("duration", "[0-9]+ min"), minutes),
    }
    max_flags = {
        basis: measure == titles.agg(F.max(measure)).scalar()
        for basis, measure in measures.items()
    }
    id_cols = ["type", "title", "duration"]
    flagged = (
        titles.filter(is_movie())
        .withColumns(max_flags)
        .unpivot(id_cols, list(measures), "basis", "is_longest")
    )
    return flagged.filter("is_longest").select("basis", *id_cols)
