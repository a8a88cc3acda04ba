"""Tests for the CLI, run in the shared test SparkSession. All files created here are synthetic."""

import pytest

from marketsquare.catalog import QUERIES
from marketsquare.cli import main
from marketsquare.storage.publication import Publication
from tests.support import (
    assert_same_rows,
    write_inbox_file,
    make_download_row,
    write_text_files,
)

pytestmark = pytest.mark.usefixtures("spark")


def test_list_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(QUERIES) and all(
        line.endswith(".") for line in lines
    )


def test_report_combines_fetched_and_user_supplied_prices(spark, tmp_path, capsys):
    quotes_dir = write_text_files(
        tmp_path / "vendor",
        {"aaa.csv": "Date,Open,Close\n2024-01-31,1,10\n2024-02-01,1,15\n"},
    )
    user_csv = (
        "Date,Ticker,Close\n2024/01/02,OWN,4\n2024-01-03,OWN,5\n2024-01-03,AAA,1\n"
    )
    price_args = [
        "--prices",
        write_text_files(tmp_path / "own", {"own.csv": user_csv}),
        "--date-format",
        "yyyy/MM/dd",
    ]
    store_dir = str(tmp_path / "store")
    output_dir = str(tmp_path / "report")
    assert (
        main(
            [
                "fetch",
                quotes_dir,
                store_dir,
                output_dir,
                "--tickers=aaa",
                "--quotes-format=csv",
                *price_args,
            ]
        )
        == 0
    )
    assert Publication(spark, output_dir).location("Summary") in capsys.readouterr().out
    assert main(["show", output_dir, "Summary"]) == 0
    stdout = capsys.readouterr().out
    assert "|AAA   |0.5 " in stdout and "|OWN   |0.25 " in stdout


def test_invalid_input_prints_error_and_exits_nonzero(tmp_path, capsys):
    assert (
        main(
            [
                "load-prices",
                write_text_files(tmp_path / "in", {"a.csv": "x\n"}),
                str(tmp_path / "out"),
            ]
        )
        == 1
    )
    assert "No CSV file" in capsys.readouterr().err
    assert (
        main(["complaint-report", str(tmp_path / "nowhere"), str(tmp_path / "out")])
        == 1
    )
    assert "does not exist" in capsys.readouterr().err


def test_query_publishes_result(spark, sample_data, tmp_path):
    assert (
        main(["query", "top_categories", sample_data, "--output", str(tmp_path)]) == 0
    )
    assert Publication(spark, tmp_path).read("top_categories").count() == 5


def test_scheduled_refresh_processes_backlog_and_publishes_full_report(
    spark, tmp_path, capsys
):
    write_inbox_file(
        tmp_path / "inbox",
        "downloads",
        [make_download_row(1, "aaa", [4, 5]), make_download_row(2, "bbb", [1, 2])],
    )
    inbox_dir, output_dir, report_dir = (
        str(tmp_path / name) for name in ("inbox", "out", "report")
    )
    assert (
        main(["stream", "snapshots", inbox_dir, output_dir, "--report", report_dir])
        == 0
    )
    publication = Publication(spark, report_dir)
    assert_same_rows(
        publication.read("ReturnRanking"), [("BBB", 1.0, 1), ("AAA", 0.25, 2)]
    )
    assert (
        publication.read("PriceTrend").count() == 3
        and publication.read("Manifest").first().generated_at
    )
    assert main(["show", output_dir, "summary"]) == 0
    assert "|AAA   |1          |0.25 " in capsys.readouterr().out
    assert (
        main(["stream", "open-requests", inbox_dir, output_dir, "--report", report_dir])
        == 1
    )
