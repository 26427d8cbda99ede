import os
import random
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col
from pyspark.sql.types import StructType

from tallymill.sources import catalog, csv_files, scratch, tables
from tallymill.sources.csv_lines import parse_lines
from tallymill.sources.store import TableStore
from tests.support import SPARK_ERRORS, collect_multiset, collect_tuples


def test_write_replaces_table_and_retains_previous_version(spark, store):
    initial_df = store.write("numbers", spark.range(3))
    store.write("numbers", initial_df.filter("id > 0"))
    assert collect_multiset(store.read("numbers")) == {(1,): 1, (2,): 1}
    assert spark.read.parquet(*store.superseded("numbers")).count() == 3


def test_failed_write_preserves_existing_data(spark, store):
    store.write("numbers", spark.range(3))
    with pytest.raises(SPARK_ERRORS):
        store.write(
            "numbers", spark.range(100).filter(assert_true(col("id") < 99).isNull())
        )
    assert store.read("numbers").count() == 3
    assert (
        store.write("numbers", spark.range(5)).count()
        == store.read("numbers").count()
        == 5
    )


def test_rerun_writes_only_missing_tables(spark, store):
    TableStore(spark, store.root, run="01-15").write("done", spark.range(1))
    outputs = TableStore(spark, store.root, run="01-15").write_all(
        {"done": spark.range(9), "open": spark.range(2)}
    )
    assert {name: df.count() for name, df in outputs.items()} == {"done": 1, "open": 2}


def test_unrelated_writes_are_not_treated_as_completed_run(spark, store):
    for num_rows, run_id in enumerate(["01-15", "15", None, "15"], start=1):
        assert (
            TableStore(spark, store.root, run_id)
            .write("numbers", spark.range(num_rows))
            .count()
            == num_rows
        )
    run_store = TableStore(spark, store.root, run="15")
    assert (
        run_store.write(
            "seeded", run_store.seed("seeded", spark.range(3)).filter("id > 0")
        ).count()
        == 2
    )
    with pytest.raises(ValueError, match="run id"):
        TableStore(spark, store.root, run="../15")


def test_reading_missing_table_raises(store):
    with pytest.raises(FileNotFoundError):
        store.read("numbers")


def session_stub(master, checkpoint_dir):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_checkpoint_dir_uses_configured_path():
    assert (
        scratch.get_checkpoint_dir(session_stub("yarn", "hdfs:///shared/"))
        == "hdfs:///shared"
    )


def test_unconfigured_local_session_creates_checkpoint_dir_once():
    spark = session_stub("local[8]", None)
    checkpoint_dirs = []
    spark.sparkContext.setCheckpointDir = checkpoint_dirs.append
    spark.sparkContext.getCheckpointDir = lambda: (
        checkpoint_dirs[-1] if checkpoint_dirs else None
    )
    assert (
        [scratch.get_checkpoint_dir(spark)]
        == [scratch.get_checkpoint_dir(spark)]
        == checkpoint_dirs
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(session_stub(master, None))


def test_schema_validation_reports_missing_columns_and_type_mismatches(spark, tmp_path):
    spark.sql(
        "SELECT 1L AS job_id, 'x' AS job_title, 'x' AS salary_year"
    ).write.parquet(tables.table_path(tmp_path, "job_postings"))
    with pytest.raises(
        tables.SchemaMismatchError,
        match="salary_year should be int but is string; skills .* missing",
    ):
        tables.read_checked_table(spark, tmp_path, "job_postings")


def test_csv_round_trip_preserves_values(spark, tmp_path):
    rng = random.Random(6)

    def make_text():
        chars = rng.choices(
            [
                '"',
                ",",
                "\\",
                "\n",
                "\r",
                " ",
                "\t",
                "#",
                "a",
                "é",
                "😀",
                "\ufeff",
                "\0",
            ],
            k=4,
        )
        return rng.choice(
            [
                None,
                "",
                "null",
                "\\N",
                *("".join(chars[:length]) for length in range(1, 5)),
            ]
        )

    numbers = [None, 0, -(2**63)]
    dates = [None, date(1, 1, 1), date(1582, 10, 10), date(9999, 12, 31)]
    rows = [
        (make_text(), rng.choice(numbers), rng.choice(dates), make_text())
        for _ in range(5000)
    ]
    df = spark.createDataFrame(
        [*rows, (None, None, None, None)], "a string, n long, d date, z string"
    )
    csv_files.write_csv(df, str(tmp_path / "csv"))
    assert collect_multiset(
        csv_files.read_csv(spark, str(tmp_path / "csv"), df.schema, line_end="\n")
    ) == collect_multiset(df)


def test_csv_columns_are_resolved_by_position(spark, tmp_path):
    (tmp_path / "in.csv").write_bytes(b'z,n,a\r\n1,,""\r\n')
    schema = StructType.fromDDL("n int, a string, z string")
    assert collect_tuples(
        csv_files.read_csv(spark, str(tmp_path / "in.csv"), schema)
    ) == [(1, None, "")]


# Synthetic, intentionally malformed lines.
@pytest.mark.parametrize(
    "line",
    [
        "x,a,2020-01-01",
        "1,a",
        "1,a,2020-01-01,b",
        "1,a,2020-02-30",
        '1,"a"b",2020-01-01',
    ],
)
@pytest.mark.parametrize("line_end", [None, "\n"])
def test_read_csv_fails_on_malformed_line(spark, tmp_path, line, line_end):
    (tmp_path / "in.csv").write_text(f"n,a,d\n{line}\n")
    schema = StructType.fromDDL("n int, a string, d date")
    with pytest.raises(SPARK_ERRORS):
        csv_files.read_csv(
            spark, str(tmp_path / "in.csv"), schema, line_end=line_end
        ).collect()


def test_parse_lines_returns_typed_values_or_first_error(spark):
    valid_cases = {
        ",,": (None, None, None),
        '"+07","","2020-02-29"': (7, "", date(2020, 2, 29)),
        '-32768,"a,""b""",': (-32768, 'a,"b"', None),
        "1, \\😀 ,": (1, " \\😀 ", None),
    }
    # Synthetic, intentionally malformed lines.
    invalid_cases = {
        "": ("field_count", None),
        "1;a;": ("field_count", None),
        'x,"a': ("quoting", None),
        '1,a"b,': ("quoting", None),
        '"",toolong,x': ("integer", "n"),
        "32768,a,": ("integer", "n"),
        "1,toolong,x": ("length", "a"),
        '1,"' + '""x' * 100_000 + '",': ("length", "a"),
        "1,a,2021-02-29": ("date", "d"),
    }
    lines_df = spark.createDataFrame(
        [(line,) for line in valid_cases | invalid_cases], "line string"
    )
    parsed = parse_lines(
        lines_df,
        "line",
        StructType.fromDDL("n smallint, a string, d date"),
        max_length=5,
    ).collect()
    assert {
        row.line: (row.n, row.a, row.d) for row in parsed if not row.reason
    } == valid_cases
    assert {
        row.line: (row.reason, row.column_name) for row in parsed if row.reason
    } == invalid_cases


def test_published_table_switches_to_new_version_under_relative_path(spark, tmp_path):
    store = TableStore(spark, os.path.relpath(tmp_path / "it's here"))
    catalog.create_namespace(spark, "switching", store.root)
    for num_rows in (2, 5):
        df = store.write("numbers", spark.range(num_rows))
        catalog.publish_table(
            spark, "switching.numbers", df.schema, store.location("numbers")
        )
        assert spark.table("switching.numbers").count() == num_rows
    with pytest.raises(ValueError, match="other columns"):
        catalog.publish_table(
            spark,
            "switching.numbers",
            StructType.fromDDL("a int"),
            store.location("numbers"),
        )


def test_insert_resolves_columns_by_position(spark, tmp_path):
    catalog.create_namespace(spark, "inserting", str(tmp_path))
    assert catalog.create_like(
        spark.sql("SELECT 1 AS a, 2 AS b"), "inserting.pairs", str(tmp_path / "pairs")
    ).isEmpty()
    assert (
        catalog.insert_rows(spark.sql("SELECT 3 AS b, 4 AS a"), "inserting.pairs")
        .first()
        .a
        == 3
    )


def test_quote_identifier_rejects_sql_injection():
    with pytest.raises(ValueError, match="not a valid"):
        catalog.quote_identifier("a` b")


def test_lease_removes_only_scratch_dirs_created_within_it(spark):
    dir_before = scratch.create_scratch_dir(spark)
    with scratch.scratch_lease() as release:
        leased_dir = scratch.create_scratch_dir(spark)
    dir_after = scratch.create_scratch_dir(spark)
    release()
    resolved_paths = (
        scratch.resolve_hadoop_path(spark, directory)
        for directory in (dir_before, leased_dir, dir_after)
    )
    assert [filesystem.exists(path) for filesystem, path in resolved_paths] == [
        True,
        False,
        True,
    ]
