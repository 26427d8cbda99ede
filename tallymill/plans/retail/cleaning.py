"""Cleaning of exported retail order lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import trim

from tallymill.functions.text import empty_to_null


def clean_orders(raw_df: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate order lines, trim string columns and convert empty strings to null.

    Rows with the same ``order_line_id`` are exact duplicates, so callers can pass only the ``columns`` they need
    to avoid reading and shuffling the rest.
    """
    deduplicated_df = (
        raw_df.select("order_line_id", *columns) if columns else raw_df
    ).distinct()
    return deduplicated_df.withColumns(
        {
            name: empty_to_null(trim(name))
            for name, data_type in deduplicated_df.dtypes
            if data_type == "string"
        }
    )
