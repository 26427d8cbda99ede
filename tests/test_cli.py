from datetime import date

import pytest
from pyspark.errors import AnalysisException

from tallymill import cli
from tallymill.sources.tables import read_checked_table
from tests.support import SPARK_ERRORS, collect_multiset, sample_dir, settings


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_job_parameters_are_parsed_as_typed_options():
    parser = cli.build_parser()
    ns = parser.parse_args(
        [
            "sales",
            "warehouse-run",
            "in",
            "--as-of",
            "2024-05-01",
            "--strict",
            "--run",
            "3",
        ]
    )
    assert (ns.data_dir, ns.as_of, ns.strict, ns.run, ns.output_dir) == (
        "in",
        date(2024, 5, 1),
        True,
        "3",
        None,
    )
    assert parser.parse_args(
        ["cafe", "dashboard", "in", "--months", "1", "2"]
    ).months == [1, 2]


@pytest.mark.parametrize("area", cli.AREAS)
def test_help_lists_every_job(area, capsys):
    with pytest.raises(SystemExit):
        cli.main([area, "--help"])
    help_text = capsys.readouterr().out
    assert all(name.replace("_", "-") in help_text for name in cli.jobs(area))


def test_result_is_printed_or_saved(spark, tmp_path, capsys):
    cli.main(["titles", "by-type", sample_dir("sf0.001")])
    assert "TV Show" in capsys.readouterr().out
    cli.main(
        [
            "titles",
            "top-countries",
            sample_dir("sf0.001"),
            "--k",
            "2",
            "--save",
            str(tmp_path / "top"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "top")).count() == 2


def test_import_csv_numbers_rows_consecutively_across_files(spark, tmp_path):
    (tmp_path / "csv").mkdir()
    for name, row_numbers in [("a", range(1, 40)), ("b", range(40, 400))]:
        lines = [
            "header",
            *(f"Tea,Item {i},100,0,1,100,50,FALSE,1" for i in row_numbers),
        ]
        (tmp_path / "csv" / f"{name}.csv").write_text("\n".join(lines))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        cli.main(["import-csv", str(tmp_path), "inventory_raw", str(tmp_path / "csv")])
    imported_df = read_checked_table(spark, tmp_path, "inventory_raw").select(
        "source_row", "name"
    )
    assert collect_multiset(imported_df) == {(i, f"Item {i}"): 1 for i in range(1, 400)}


def test_import_csv_preserves_line_breaks_and_never_overwrites_a_table(spark, tmp_path):
    (tmp_path / "jobs.csv").write_bytes(
        b'id;title;pay;skills\r\n1;"two\r\nlines";;sql, r\r\n2;"a\nb";5;\r\n'
    )
    command = [
        "import-csv",
        str(tmp_path),
        "job_postings",
        str(tmp_path / "jobs.csv"),
        "--separator",
        ";",
    ]
    cli.main([*command, "--multi-line", "crlf"])
    with pytest.raises(AnalysisException, match="already exists"):
        cli.main(command)
    imported_df = read_checked_table(spark, tmp_path, "job_postings")
    assert collect_multiset(imported_df) == {
        (1, "two\r\nlines", None, "sql, r"): 1,
        (2, "a\nb", 5, None): 1,
    }


def test_import_csv_can_be_retried_after_a_malformed_record(spark, tmp_path):
    command = ["import-csv", str(tmp_path), "job_postings", str(tmp_path / "jobs.csv")]
    # Synthetic record with a deliberately unparseable salary.
    (tmp_path / "jobs.csv").write_text("header\n1,Analyst,plenty,sql\n")
    with pytest.raises(SPARK_ERRORS):
        cli.main(command)
    (tmp_path / "jobs.csv").write_text("header\n1,Analyst,5,sql\n")
    cli.main(command)
    assert read_checked_table(spark, tmp_path, "job_postings").count() == 1
