"""Incremental cleaning of raw layoff reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from tallymill.operators.cleaning import fill_nulls_by_key
from tallymill.plans.layoffs.cleaning import drop_missing_layoff_metrics, standardize
from tallymill.sources.store import TableStore
from tallymill.streaming.job import StreamingJob
from tallymill.streaming.sinks import CompactingTable


class CleanLayoffs(StreamingJob):
    """Produce the same rows as the batch cleaning job for all reports received so far.

    Spark's state store tracks every report, so duplicates are detected however late they arrive. Each batch
    standardizes and appends its new reports without reading earlier ones. A later report may change the
    value used to fill a missing industry, so nulls are stored as is and filled at read time.
    """

    name = "layoffs_clean"
    SCHEMA = (
        "company string, location string, industry string, total_laid_off int, "
        "percentage_laid_off string, date date, stage string, country string, funds_raised_millions int"
    )

    def __init__(self, store: TableStore):
        super().__init__(store)
        self.reports = CompactingTable(store, f"{self.name}/reports", self.SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        # ``dropDuplicates`` would shuffle all duplicates of a report to one task; partial aggregation combines
        # them first. In a stream, ``current_timestamp`` is the batch timestamp, which is stable across replays.
        grouped = stream.withColumn("batch_time", current_timestamp()).groupBy(
            *stream.columns
        )
        new_reports = grouped.agg(
            (F.min("batch_time") == F.max("batch_time")).alias("is_new")
        ).filter("is_new")
        return standardize(new_reports.select(*stream.columns))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.reports.append(batch_id, batch_df)

    def result(self) -> DataFrame:
        reports = self.reports.read()
        return fill_nulls_by_key(
            drop_missing_layoff_metrics(reports), "company", "industry", peers=reports
        )

    def superseded(self) -> list[str]:
        return self.reports.superseded()
