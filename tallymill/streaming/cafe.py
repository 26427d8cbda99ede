"""Hourly metrics per store, updated incrementally from the point-of-sale stream."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, timestamp_add, to_date

from tallymill.functions.dates import hour_start
from tallymill.operators.constraints import split_by_rules
from tallymill.operators.skew import skew_safe_join
from tallymill.plans.cafe.lines import footfall, additive_measures, clean_sales_lines
from tallymill.sources.schemas import SCHEMAS
from tallymill.sources.scratch import resolve_hadoop_path, literal_path
from tallymill.sources.store import TableStore
from tallymill.streaming.job import StreamingJob
from tallymill.streaming.sinks import AppendTable, UpsertTable


class CafeHourly(StreamingJob):
    """Aggregate orders, footfall, units and sales per store and hour.

    Late and undated rows are quarantined in ``set_aside``.

    Deduplication and distinct bill counts are not additive across batches, so every hour that a batch
    affects is recomputed from its stored lines. Lines are partitioned by sale date, and a batch reads
    only the partitions for its own dates. Writing a line twice is safe because it is counted only once.
    """

    name = "cafe_hourly"
    KEY = ("store_location", "hour_start")
    SCHEMA = (
        "store_location string, hour_start timestamp_ntz, orders bigint, footfall bigint, units bigint, "
        "total_sales decimal(20,2)"
    )

    def __init__(self, store: TableStore, max_delay_hours: int = 24):
        super().__init__(store)
        source_ddl = SCHEMAS["cafe_sales"].toDDL()
        self.max_delay_hours = max_delay_hours
        self.lines_folder = f"{store.root}/{self.name}/lines"
        self.set_aside = AppendTable(
            store, f"{self.name}/set_aside", f"{source_ddl}, broken_rules array<string>"
        )
        self.hours = UpsertTable(store, f"{self.name}/hours", self.SCHEMA, self.KEY)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        deadline = timestamp_add("HOUR", lit(self.max_delay_hours), "sold_at")
        rules = {"undated": isnull("sold_at"), "late": col("received_at") > deadline}
        valid_df, rejected_df = split_by_rules(batch_df, rules)
        self.set_aside.append(batch_id, rejected_df)
        lines = valid_df.withColumn("hour_start", hour_start("sold_at"))
        lines_with_day = lines.withColumn("day", to_date("sold_at").cast("string"))

        if partition_paths := self._stored_days(lines_with_day):
            stored = batch_df.sparkSession.read.schema(lines.schema).parquet(
                *map(literal_path, partition_paths)
            )
            batch_keys = lines.select(*self.KEY).distinct()
            lines = lines.unionByName(
                skew_safe_join(
                    stored, batch_keys, self.KEY, "left_semi", match_nulls=True
                )
            )
        lines_with_day.hint("rebalance", "day").write.partitionBy("day").mode(
            "append"
        ).parquet(self.lines_folder)
        self.hours.upsert(
            batch_id,
            clean_sales_lines(lines)
            .groupBy(*self.KEY)
            .agg(*additive_measures(), footfall()),
        )

    def _stored_days(self, lines: DataFrame) -> list[str]:
        """Return the paths of existing partitions for the sale dates in ``lines``."""
        filesystem, root = resolve_hadoop_path(self.store.spark, self.lines_folder)
        if not filesystem.exists(root):
            return []
        suffixes = (
            f"/day={row['day']}" for row in lines.select("day").distinct().collect()
        )
        return [
            self.lines_folder + suffix
            for suffix in suffixes
            if filesystem.exists(root.suffix(suffix))
        ]

    def result(self) -> DataFrame:
        return self.hours.read()

    def superseded(self) -> list[str]:
        return self.hours.superseded()
