"""Date parsing and arithmetic, independent of the session time zone.

Functions ending in ``_sql`` return Spark SQL strings so that catalog views can reuse them.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    concat,
    dayofweek,
    elt,
    expr,
    hour,
    lit,
    lpad,
    raise_error,
    timestamp_add,
    to_date,
    trim,
    try_to_date,
    when,
)

from tallymill.functions.text import is_full_match

# Ordered to match Spark's 1-based ``dayofweek``.
WEEKDAYS = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)
WEEKEND = ("Saturday", "Sunday")

_MONTH_NAME = "(?i:January|February|March|April|May|June|July|August|September|October|November|December)"
_YEAR = "(?!0000)[0-9]{4}"


def parse_long_date(text: Column | str, strict: bool = False) -> Column:
    """Parse dates like ``March 7, 2021``. Other formats and invalid dates return null, or raise if ``strict``."""
    return _parse_date(
        text, _MONTH_NAME + " [0-9]{1,2}, " + _YEAR, "MMMM d, yyyy", strict
    )


def parse_us_date(text: Column | str, strict: bool = False) -> Column:
    """Parse month-first dates like ``3/7/2021``. Malformed or invalid dates return null, or raise if ``strict``."""
    return _parse_date(text, "[0-9]{1,2}/[0-9]{1,2}/" + _YEAR, "M/d/yyyy", strict)


def _parse_date(
    text: Column | str, pattern: str, date_format: str, strict: bool
) -> Column:
    trimmed = trim(text)
    parsed = when(is_full_match(trimmed, pattern), try_to_date(trimmed, date_format))
    if not strict:
        return parsed
    parse_error = raise_error(
        concat(lit(f"not a date of the form {date_format}: "), trimmed)
    )
    return when(trimmed.isNotNull(), coalesce(parsed, parse_error))


def as_of_sql(as_of: date | None) -> str:
    """Return SQL for the reference date used for ages and look-back periods, defaulting to today."""
    return "current_date()" if as_of is None else f"DATE'{as_of.isoformat()}'"


def as_of_date(as_of: date | None) -> Column:
    """Return :func:`as_of_sql` as a Column."""
    return expr(as_of_sql(as_of))


def years_before(as_of: date | None, years: int) -> Column:
    """Subtract ``years`` from the as-of date, clamping to the end of the month if needed."""
    return add_months(as_of_date(as_of), -12 * years)


def completed_months_sql(start: str, end: str) -> str:
    """Return SQL for the whole months between two dates, negative if reversed. 31 January to 28 February is 0."""

    def ordinal_sql(date_expr: str) -> str:
        # Treat every month as 32 days so that integer division truncates a partial month in either direction.
        return (
            f"((year({date_expr}) * 12 + month({date_expr})) * 32 + day({date_expr}))"
        )

    return f"CAST(({ordinal_sql(end)} - {ordinal_sql(start)}) DIV 32 AS INT)"


def completed_months(start: str, end: str) -> Column:
    """Return :func:`completed_months_sql` as a Column."""
    return expr(completed_months_sql(start, end))


def age_sql(birth_date: str, as_of: date | None) -> str:
    """Return SQL for the whole years from ``birth_date`` to the as-of date."""
    return f"CAST({completed_months_sql(birth_date, as_of_sql(as_of))} DIV 12 AS INT)"


def age(birth_date: str, as_of: date | None) -> Column:
    """Return :func:`age_sql` as a Column."""
    return expr(age_sql(birth_date, as_of))


def month_key(date_col: Column | str) -> Column:
    """Format a date or timestamp as ``yyyy-MM``."""
    return F.date_format(to_date(date_col), "yyyy-MM")


def hour_key(timestamp_col: Column | str) -> Column:
    """Format the hour of the day as ``00`` to ``23``."""
    return lpad(hour(timestamp_col).cast("string"), 2, "0")


def weekday_name(date_col: Column | str) -> Column:
    """Return the weekday name, ``Sunday`` to ``Saturday``, or null for a null date."""
    return elt(dayofweek(date_col), *map(lit, WEEKDAYS))


def hour_start(local_time: Column | str) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour. ``date_trunc`` would convert it through the session time zone."""
    return timestamp_add(
        "HOUR", hour(local_time), to_date(local_time).cast("timestamp_ntz")
    )
