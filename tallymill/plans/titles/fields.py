"""Column expressions for parsing and filtering catalog fields."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, year

from tallymill.functions.dates import as_of_date, parse_long_date


def is_movie() -> Column:
    """Check whether ``type`` is exactly ``Movie``."""
    return col("type") == "Movie"


def is_series() -> Column:
    """Check whether ``type`` is exactly ``TV Show``."""
    return col("type") == "TV Show"


def added_on() -> Column:
    """Parse ``date_added`` as a date, returning null if it cannot be parsed."""
    return parse_long_date("date_added")


def released_within(years: int, as_of: date | None) -> Column:
    """Check whether the release year is within the last ``years`` calendar years, or later."""
    return col("release_year") > year(as_of_date(as_of)) - years
