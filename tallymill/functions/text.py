"""String matching and normalisation."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    reflect,
    regexp_like,
    regexp_replace,
    rtrim,
    when,
)


def contains_ignore_case(text: Column | str, term: str) -> Column:
    """Check whether the text contains ``term``, ignoring case. ``%`` and ``_`` are matched literally."""
    return lower(text).contains(lower(lit(term)))


def starts_with_ignore_case(text: Column | str, prefix: str) -> Column:
    """Check whether the text starts with ``prefix``, ignoring case."""
    return lower(text).startswith(lower(lit(prefix)))


def equals_ignore_case(text: Column | str, other: str) -> Column:
    """Check whether the text equals ``other``, ignoring case. Accents and spaces are significant."""
    return lower(text) == lower(lit(other))


def is_full_match(text: Column | str, pattern: str) -> Column:
    """Check whether the entire text matches ``pattern``. Unlike ``$``, this does not ignore a trailing newline."""
    return regexp_like(text, lit(rf"\A(?:{pattern})\z"))


def empty_to_null(text: Column | str) -> Column:
    """Convert empty strings to null. Whitespace-only strings are unchanged."""
    return nullif(text, lit(""))


def concat_text(*parts: Column | str) -> Column:
    """Concatenate ``parts``, treating nulls as empty strings."""
    return concat_ws("", *parts)


def strip_trailing(text: Column | str, characters: str) -> Column:
    """Strip any trailing ``characters`` from the text."""
    return rtrim(text, lit(characters))


def fold_case_and_accents(text: Column | str) -> Column:
    """Apply canonical decomposition (NFD), remove combining marks and lowercase the text.

    Spark's accent-insensitive collations go further and also equate ``ß`` with ``ss`` or ``ø`` with
    ``o``, so the decomposition uses the ICU library bundled with Spark.
    """
    decomposed = reflect(
        lit("com.ibm.icu.text.Normalizer"),
        lit("decompose"),
        coalesce(text, lit("")),
        lit(False),
    )
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).when(
        ~is_ascii, lower(regexp_replace(decomposed, r"\p{M}", ""))
    )
