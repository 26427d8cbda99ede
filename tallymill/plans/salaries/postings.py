"""Job posting preprocessing shared by all salary queries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lower

from tallymill.functions.lists import distinct_entries


def postings(raw: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate postings and parse ``skills`` into an array of distinct lowercase values.

    Rows that share a ``job_id`` are exact duplicates, so passing only the required ``columns`` avoids
    reading and shuffling the rest.
    """
    deduped = (raw.select("job_id", *columns) if columns else raw).distinct()
    return (
        deduped.withColumn("skills", distinct_entries(lower("skills")))
        if "skills" in deduped.columns
        else deduped
    )
