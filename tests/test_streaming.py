"""Streaming results match batch results regardless of arrival order, micro-batch boundaries and restarts."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from tallymill.session import SETTINGS
from tallymill.sources.store import TableStore
from tallymill.sources.tables import stream_table
from tallymill.streaming import expected, queries, sinks
from tallymill.streaming.cafe import CafeHourly
from tallymill.streaming.sales import CustomerProfiles
from tests.awkward import generate_edge_case_tables
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    collect_multiset,
    make_df,
    settings,
    write_tables,
)

STREAM_CASES = [
    pytest.param(
        queries.sales_by_category,
        "fact_sales",
        expected.SALES_BY_CATEGORY,
        id="sales_by_category",
    ),
    pytest.param(
        queries.customer_profiles,
        "fact_sales",
        expected.CUSTOMER_PROFILES,
        id="customer_profiles",
    ),
    pytest.param(
        queries.layoffs_clean, "layoffs", expected.LAYOFFS_CLEAN, id="layoffs_clean"
    ),
    pytest.param(
        queries.cafe_hourly, "cafe_sales", expected.CAFE_HOURLY, id="cafe_hourly"
    ),
]


class FileStreamSource:
    """An input directory that receives one table's data a file at a time."""

    def __init__(self, base_dir, table):
        self.table = table
        self.files = base_dir / "input" / f"{table}.parquet"
        self.data_dir = str(base_dir / "input")
        self.output_dir = str(base_dir / "output")
        self.products = generate_edge_case_tables()["dim_products"]
        self.delivered = []
        self.files.mkdir(parents=True)
        pq.write_table(
            make_arrow_table("dim_products", self.products),
            self.files.parent / "dim_products.parquet",
        )

    def deliver(self, rows):
        """Add a Parquet file atomically so a running stream never reads a partial file."""
        temp_file = self.files / ".unfinished"
        pq.write_table(make_arrow_table(self.table, rows), temp_file)
        temp_file.rename(self.files / f"{len(self.delivered)}.parquet")
        self.delivered += rows

    def as_batch_input(self):
        snapshot_dir = self.files.parent.parent / f"first-{len(self.delivered)}"
        return write_tables(
            snapshot_dir, {self.table: self.delivered, "dim_products": self.products}
        )


@pytest.fixture(autouse=True)
def frequent_compaction(monkeypatch):
    monkeypatch.setattr(sinks, "COMPACT_EVERY", 3)


@pytest.mark.parametrize(("job", "table", "sql"), STREAM_CASES)
def test_output_matches_batch_result_after_each_restart(
    spark, tmp_path, job, table, sql
):
    source = FileStreamSource(tmp_path, table)
    rows = generate_edge_case_tables()[table]
    state_store_conf = {
        key: value
        for key, value in SETTINGS.items()
        if "stateStore.providerClass" in key
    }
    with settings(spark, state_store_conf):
        for parts in ([], [0], [1, 2, 3], [], [4]):
            for part in parts:
                source.deliver(rows[part::5])
            result_df = job(
                spark, source.data_dir, source.output_dir, files_per_batch=1
            )
            assert_matches_sql(result_df, source.as_batch_input(), sql)


@pytest.mark.parametrize(("job", "table", "sql"), STREAM_CASES)
def test_failure_after_any_write_preserves_exactly_once_results(
    spark, tmp_path, monkeypatch, job, table, sql
):
    source = FileStreamSource(tmp_path, table)
    rows = generate_edge_case_tables()[table]
    random.Random(8).shuffle(rows)
    for part in range(4):
        source.deliver(rows[part::4])
    original_write_version = TableStore.write_version
    failed_tables = set()

    def write_then_fail_once(store, name, version, df):
        write_result = original_write_version(store, name, version, df)
        if version == 2 and name not in failed_tables:
            failed_tables.add(name)
            raise OSError("stopped on purpose")
        return write_result

    monkeypatch.setattr(TableStore, "write_version", write_then_fail_once)
    result_df = None
    while result_df is None:
        try:
            result_df = job(
                spark, source.data_dir, source.output_dir, files_per_batch=1
            )
        except StreamingQueryException as exc:
            assert "stopped on purpose" in str(exc)
    assert failed_tables
    assert_matches_sql(result_df, source.as_batch_input(), sql)


def test_running_stream_output_is_readable_between_batches(spark, tmp_path):
    source = FileStreamSource(tmp_path, "fact_sales")
    job = CustomerProfiles(TableStore(spark, source.output_dir))
    query = job.start(
        stream_table(spark, source.data_dir, "fact_sales", files_per_batch=1),
        every="100 milliseconds",
    )
    try:
        for line_count in (1, 2):
            source.deliver([{"customer_key": 1, "sales_amount": 5}])
            # The first call may return after a directory listing that started before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert collect_multiset(job.result()) == {
                (1, line_count, 5 * line_count, None, None, None, "New"): 1
            }
    finally:
        query.stop()


def test_upsert_table_never_reads_superseded_versions(spark, store):
    table = sinks.UpsertTable(store, "numbers", "id bigint, batch int", ["id"])
    for batch_id in range(9):
        table.upsert(
            batch_id,
            spark.range(batch_id, batch_id + 2).withColumn("batch", lit(batch_id)),
        )
        input_files = table.read().inputFiles() + table.read(batch_id - 1).inputFiles()
        assert not any(
            directory in file
            for directory in table.superseded()
            for file in input_files
        )
    assert len(table.superseded()) == 7
    assert collect_multiset(table.read()) == {
        (row_id, min(row_id, 8)): 1 for row_id in range(10)
    }


def test_compaction_reduces_files_read(spark, store):
    table = sinks.CompactingTable(store, "numbers", "id bigint")
    for batch_id in range(14):
        table.append(batch_id, spark.range(batch_id, batch_id + 1, numPartitions=1))
        assert not any(
            directory in file
            for directory in table.superseded()
            for file in table.read().inputFiles()
        )
    assert collect_multiset(table.read()) == {(row_id,): 1 for row_id in range(14)}
    assert (len(table.read().inputFiles()), len(table.superseded())) == (4, 15)


def test_cafe_sales_batch_reads_only_affected_dates(spark, store, monkeypatch):
    job = CafeHourly(store)
    file_counts = []
    start_time = datetime(2024, 1, 1, 8)
    monkeypatch.setattr(
        job.hours,
        "upsert",
        lambda batch_id, df: file_counts.append(len(df.inputFiles())),
    )
    monkeypatch.setattr(job.set_aside, "append", lambda batch_id, df: None)
    for i in range(40):
        # The first batch also has a row that was received 39 days before it was sold.
        days, received = [i] if i else [0, 39], start_time + timedelta(i)
        rows = [
            {
                "transaction_id": i,
                "sold_at": start_time + timedelta(day),
                "received_at": received,
            }
            for day in days
        ]
        job.apply(make_df(spark, "cafe_sales", rows), i)
    assert file_counts == [0] * 39 + [1]


def test_later_record_updates_imputed_industry_but_not_reported_industry(
    spark, tmp_path
):
    source = FileStreamSource(tmp_path, "layoffs")
    missing_industry_row = {"company": "A ", "total_laid_off": 1}
    batches = [
        ([missing_industry_row], {(1, None): 1}),
        (
            [{"company": "A", "industry": "Retail", "total_laid_off": 2}],
            {(1, "Retail"): 1, (2, "Retail"): 1},
        ),
        (
            [missing_industry_row, {"company": " A", "industry": "Food"}],
            {(1, "Food"): 1, (2, "Retail"): 1},
        ),
        ([{"company": "A", "industry": "Media"}], {(1, "Food"): 1, (2, "Retail"): 1}),
    ]
    for rows, expected_industries in batches:
        source.deliver(rows)
        cleaned_df = queries.layoffs_clean(spark, source.data_dir, source.output_dir)
        assert (
            collect_multiset(cleaned_df.select("total_laid_off", "industry"))
            == expected_industries
        )


def test_late_and_undated_cafe_sales_are_quarantined(spark, tmp_path):
    source = FileStreamSource(tmp_path, "cafe_sales")
    sold_at = datetime(2024, 9, 7, 12)
    delays = [timedelta(days=-9), timedelta(hours=24), timedelta(hours=24, seconds=1)]
    line_item = {"transaction_id": 1, "line_no": 1, "quantity": 2}
    source.deliver(
        [
            {**line_item, "sold_at": sold_at, "received_at": sold_at + delay}
            for delay in delays
        ]
    )
    source.deliver([{**line_item, "received_at": sold_at}])
    job = CafeHourly(TableStore(spark, source.output_dir))
    hourly_df = job.catch_up(
        stream_table(spark, source.data_dir, "cafe_sales", files_per_batch=1)
    )
    assert collect_multiset(hourly_df) == {(None, sold_at, 1, 1, 2, None): 1}
    assert Counter(row.broken_rules[0] for row in job.set_aside.read().collect()) == {
        "late": 1,
        "undated": 1,
    }
