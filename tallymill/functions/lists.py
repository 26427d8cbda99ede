"""Parsing of delimited string columns, such as ``"Dramas, Thrillers"``."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    lit,
    regexp_extract_all,
    split,
)

from tallymill.functions.text import empty_to_null

# Regex extraction preserves whole-stage codegen, which trimming with a higher-order function would disable.
_TRIMMED_ENTRY = "[^, ](?:[^,]*[^, ])?"


def split_list(text: Column | str, separator: str = ",") -> Column:
    """Split text into an array of untrimmed entries, including empty ones. Null or empty text returns null."""
    return split(empty_to_null(text), re.escape(separator))


def distinct_entries(text: Column | str) -> Column:
    """Return the distinct, space-trimmed, non-empty entries of a comma-separated list. Never returns null."""
    return array_distinct(
        regexp_extract_all(coalesce(text, lit("")), lit(_TRIMMED_ENTRY), 0)
    )
