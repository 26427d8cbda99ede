"""Exploratory queries for profiling the catalog and checking how its string columns are parsed."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    desc,
    explode,
    isnotnull,
    lit,
    lower,
    rank,
    regexp_replace,
    split_part,
    trim,
    zeroifnull,
)

from tallymill.functions.dates import as_of_date, years_before
from tallymill.functions.lists import split_list
from tallymill.functions.numbers import percentage, parse_unsigned_number
from tallymill.functions.text import contains_ignore_case
from tallymill.operators.panels import grand_total
from tallymill.operators.profiling import entry_counts
from tallymill.operators.ranking import top_k, top_ranks_per_group
from tallymill.plans import REPORT_DATE
from tallymill.plans.titles.catalog import QueryParams, load_titles
from tallymill.plans.titles.fields import added_on
from tallymill.sources.catalog import create_namespace, publish_table
from tallymill.sources.store import TableStore
from tallymill.sources.tables import read_table


def _read_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "titles")


def published_titles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str = "media",
) -> DataFrame:
    """Register the titles that pass length validation as a table in the SQL catalog, and return it."""
    store = TableStore(spark, output_dir)
    loaded, _ = load_titles(_read_titles(spark, data_dir), store)
    create_namespace(spark, namespace, store.root)
    return publish_table(
        spark, f"{namespace}.titles", loaded.schema, store.location("titles")
    )


def mentioning(spark: SparkSession, data_dir: str, word: str = "violence") -> DataFrame:
    """Return titles whose description contains ``word``, ignoring case."""
    return (
        _read_titles(spark, data_dir)
        .filter(contains_ignore_case("description", word))
        .select("show_id", "description")
    )


def newest_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return titles from the latest release year."""
    titles = _read_titles(spark, data_dir).select("show_id", "title", "release_year")
    return titles.filter(
        col("release_year") == titles.agg(F.max("release_year")).scalar()
    )


def country_rating_shares(
    spark: SparkSession, data_dir: str, country: str = QueryParams.country
) -> DataFrame:
    """Compute each rating's percentage of the titles from ``country``, excluding co-productions."""
    country_titles = _read_titles(spark, data_dir).filter(col("country") == country)
    rating_counts = country_titles.groupBy("rating").agg(count("*").alias("total"))
    return rating_counts.withColumn(
        "percentage", percentage("total", grand_total(rating_counts, "total"))
    )


def rating_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank ratings by frequency within each type."""
    rating_counts = (
        _read_titles(spark, data_dir)
        .groupBy("type", "rating")
        .agg(count("*").alias("total"))
    )
    return rating_counts.withColumn(
        "place", rank().over(Window.partitionBy("type").orderBy(desc("total")))
    )


def top_directors(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the ``k`` most credited directors, ignoring empty list entries."""
    director_counts = entry_counts(
        _read_titles(spark, data_dir), "director"
    ).withColumnRenamed("entry", "director")
    return top_k(
        director_counts.filter(col("director") != ""), [desc("total"), "director"], k
    )


def top_genres_per_type(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return the ``k`` most frequently listed genres for each type, including ties."""
    exploded = _read_titles(spark, data_dir).select(
        "type", explode(split_list("listed_in")).alias("genre")
    )
    genre_counts = exploded.groupBy("type", trim("genre").alias("genre")).agg(
        count("*").alias("total")
    )
    return top_ranks_per_group(genre_counts, ["type"], "total", k, "place")


def title_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each title's country list into one row per entry."""
    exploded = _read_titles(spark, data_dir).select(
        "show_id", explode(split_list("country")).alias("country")
    )
    return exploded.withColumn("country", trim("country"))


def cast_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count titles by cast list length."""
    cast_size = zeroifnull(array_size(split_list("casts")))
    return (
        _read_titles(spark, data_dir)
        .groupBy(cast_size.alias("entries"))
        .agg(count("*").alias("total"))
    )


def _split_duration(duration: Column) -> list[Column]:
    return [
        split_part(duration, lit(" "), lit(part)).alias(name)
        for part, name in ((1, "amount"), (2, "unit"))
    ]


def duration_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each duration into ``amount`` and ``unit`` string columns."""
    return _read_titles(spark, data_dir).select(
        "show_id", *_split_duration(col("duration"))
    )


def duration_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum numeric duration for each unit.

    Spacing, case and plurals are normalized. Values that do not parse as a number and a unit are dropped.
    """
    normalized = trim(regexp_replace(lower("duration"), " +", " "))
    amount = parse_unsigned_number("amount", "decimal(20,2)")
    unit = regexp_replace("unit", r"(?<=.)s\z", "")
    valid = (
        _read_titles(spark, data_dir)
        .select(*_split_duration(normalized))
        .filter(isnotnull(amount) & (unit != ""))
    )
    by_unit = valid.groupBy(unit.alias("unit"))
    return by_unit.agg(F.min(amount).alias("shortest"), F.max(amount).alias("longest"))


def added_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's raw ``date_added`` string and its parsed date."""
    return _read_titles(spark, data_dir).select(
        "show_id", "date_added", added_on().alias("added_on")
    )


def added_last_year(
    spark: SparkSession, data_dir: str, as_of: date | None = REPORT_DATE
) -> DataFrame:
    """Count the titles of each type added in the year ending on the as-of date."""
    recent = _read_titles(spark, data_dir).filter(
        added_on().between(years_before(as_of, 1), as_of_date(as_of))
    )
    return recent.groupBy("type").agg(count("*").alias("total"))
