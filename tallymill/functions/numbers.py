"""Division, rounding, binning and numeric parsing. Division by zero always returns null instead of raising."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    nullif,
    trim,
    try_divide,
    when,
)

from tallymill.functions.text import is_full_match


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def ratio(numerator: Column | str, divisor: Column | str) -> Column:
    """Return the unrounded quotient as a double."""
    return try_divide(
        _to_column(numerator).cast("double"), _to_column(divisor).cast("double")
    )


def decimal_ratio(numerator: Column | str, divisor: Column | str) -> Column:
    """Divide an amount with up to two decimal places by an integer, returning a decimal with scale 18.

    The operands are cast first because Spark reduces the scale to 6 when it divides wider decimals.
    """
    return try_divide(
        _to_column(numerator).cast("decimal(22,2)"),
        _to_column(divisor).cast("decimal(20,0)"),
    )


def rounded_ratio(numerator: Column | str, divisor: Column | str) -> Column:
    """Return the quotient to two decimal places, rounding half away from zero."""
    return decimal_ratio(numerator, divisor).cast("decimal(20,2)")


def integer_divide(numerator: Column | str, divisor: Column | str) -> Column:
    """Divide two integers, truncating towards zero."""
    return call_function("div", _to_column(numerator), nullif(divisor, lit(0)))


def percentage(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total`` to two decimal places, rounding half away from zero."""
    return rounded_ratio(_to_column(part).cast("decimal(19,0)") * 100, total)


def band(value: Column | str, bands: Mapping[str, int | None]) -> Column:
    """Return the label of the first band with ``value`` <= its upper bound. Other values and nulls get the last."""
    *bounded, default = bands
    return coalesce(
        *(when(_to_column(value) <= bands[label], label) for label in bounded),
        lit(default)
    )


def parse_unsigned_number(text: Column | str, data_type: str = "double") -> Column:
    """Parse text like ``12`` or `` 0.25``. Text with a sign, exponent or unit returns null."""
    trimmed = trim(text)
    return when(
        is_full_match(trimmed, r"[0-9]+(?:\.[0-9]+)?"), trimmed.try_cast(data_type)
    )
