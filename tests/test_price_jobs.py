"""End-to-end tests of the price batch jobs, from folders on disk to published tables. All files are synthetic."""

import csv
from datetime import date, datetime
from pathlib import Path

import pandas as pd
import pytest

from marketsquare.definitions import build_sql
from marketsquare.errors import InputError
from marketsquare.plans import queries
from marketsquare.plans.ingest import fetch_and_report, publish_normalized_downloads
from marketsquare.plans.price_exports import export_sorted, export_wide
from marketsquare.plans.price_folder import explore_price_folder, load_price_folder
from marketsquare.plans.price_report import build_price_report, publish_price_report
from marketsquare.plans.price_stores import CloseStore, TickerStore
from marketsquare.prices.files import audit_files
from marketsquare.quotes.vendor import fetch_prices, parse_ticker_input
from marketsquare.quotes.vendor_files import bars_to_quotes, read_quotes
from marketsquare.sources.csv_folder import read_folder
from marketsquare.storage.publication import Publication
from tests.support import (
    PRICES_SCHEMA,
    assert_same_rows,
    parse_timestamp,
    connect_duckdb,
    make_download_row,
    make_df,
    count_spark_jobs,
    count_rewritten_rows,
    make_price_rows,
    write_text_files,
)

MARCH_1 = date(2024, 3, 1)
MARCH_4 = date(2024, 3, 4)
MIXED_FILES = {
    "a.csv": "Date,Ticker,Close\n2024-03-04,AAA,12\n2024-03-01,AAA,10\nN/A,AAA,1\n2024-03-01,ONE,5\n",
    "b.CSV": " close ,TICKER,date,Volume\r\n4,007,3/1/2024,9\r\n3,007,3/4/2024,9\r\n$3,007,3/5/2024,9\r\n",
    "c.csv": "Date,Close\n2024-03-01,1\n",
    "d.csv": "Date,Ticker,Close\n",
    "e.csv": "",
    "f.csv": "Date,Ticker,Close\n2024-03-01,TWICE,1\n2024-03-01,TWICE,1\nsoon,TWICE,2\n",
    "_g.csv": "Date,Ticker,Close\nnever,G,1\n",
    "notes.txt": "Date,Ticker,Close\n2024-03-01,NOTE,1\n",
}


def read_csv_rows(folder: str, pattern: str) -> list[list[list[str]]]:
    return [
        list(csv.reader(file.read_text().splitlines()))
        for file in sorted(Path(folder).glob(pattern))
    ]


@pytest.fixture
def mixed_folder(tmp_path):
    return write_text_files(tmp_path / "in", MIXED_FILES)


def test_builds_report_from_mixed_folder(spark, mixed_folder, tmp_path):
    report = build_price_report(spark, mixed_folder, tmp_path / "out")
    assert report.read("Metrics").columns == [
        "Date",
        "Ticker",
        "Close",
        "Pct_Change",
        "MA_10",
        "MA_30",
        "Vol_10",
    ]
    assert report.read("RawData").count() == 5
    assert_same_rows(report.read("Withheld"), [("TWICE", 1)])
    assert_same_rows(
        report.read("ReturnRanking"),
        [("AAA", 0.2, 1), ("007", -0.25, 2), ("ONE", None, 3)],
    )
    assert_same_rows(
        report.read("SummaryDisplay").drop("Return_5D", "Vol_10"),
        [
            ("AAA", "20.00%", "12.00", "63BE7B"),
            ("007", "-25.00%", "3.00", "F8696B"),
            ("ONE", None, "5.00", None),
        ],
    )
    assert report.read("PriceTrend").count() == 3
    assert read_csv_rows(report.location("PriceTrend"), "*/part-*") == [
        [
            ["Date", "007", "AAA", "ONE"],
            ["2024-03-01", "4.0", "10.0", "5.0"],
            ["2024-03-04", "3.0", "12.0", ""],
        ]
    ]

    with pytest.raises(InputError, match="TWICE"):
        build_price_report(spark, mixed_folder, tmp_path / "out", strict=True)
    assert report.current().number == 1 and report.read("Summary").count() == 3


def test_report_spark_job_count_is_bounded(spark, sample_data):
    assert (
        0
        < count_spark_jobs(
            spark, lambda: queries.price_report_build(spark, sample_data)
        )
        <= 38
    )


def test_audit_reports_status_of_every_file(spark, mixed_folder):
    expected = [
        ("a.csv", "loaded", None, 4, 3),
        ("b.CSV", "loaded", None, 3, 2),
        ("c.csv", "missing_columns", "Ticker", None, None),
        ("d.csv", "loaded", None, 0, 0),
        ("e.csv", "empty", None, None, None),
        ("f.csv", "loaded", None, 3, 2),
        ("_g.csv", "loaded", None, 1, 0),
        ("notes.txt", "ignored", None, None, None),
    ]
    assert_same_rows(audit_files(read_folder(spark, mixed_folder)), expected)


@pytest.mark.parametrize("job", [load_price_folder, build_price_report])
def test_folder_without_valid_price_file_raises(spark, tmp_path, job):
    folder = write_text_files(
        tmp_path / "in",
        {name: MIXED_FILES[name] for name in ("c.csv", "e.csv", "notes.txt")},
    )
    with pytest.raises(InputError, match="Date, Ticker, Close"):
        job(spark, folder, tmp_path / "out")
    assert Publication(spark, tmp_path / "out").table_names() == []


def test_header_only_file_loads_as_empty_table(spark, tmp_path):
    folder = write_text_files(tmp_path / "in", {"d.csv": MIXED_FILES["d.csv"]})
    prices_df = load_price_folder(spark, folder, tmp_path / "out").read("Prices")
    assert (prices_df.columns, prices_df.count()) == (
        ["trade_date", "ticker", "close_price"],
        0,
    )


def test_exploration_rejects_invalid_files_entirely(spark, mixed_folder, tmp_path):
    publication = explore_price_folder(spark, mixed_folder, tmp_path / "out")
    missing_column_files = [
        ("c.csv", "missing_columns", None),
        ("e.csv", "missing_columns", None),
    ]
    bad_date_files = [("f.csv", "bad_date", 3), ("_g.csv", "bad_date", 1)]
    assert_same_rows(
        publication.read("RefusedFiles").drop("absent_columns"),
        missing_column_files + bad_date_files,
    )
    assert publication.read("Preview").collect() == [
        (MARCH_1, "AAA", 10.0),
        (MARCH_4, "AAA", 12.0),
        (MARCH_1, "ONE", 5.0),
    ]
    assert_same_rows(publication.read("ReturnRanking"), [("AAA", 2, 0.2, 1)])
    with pytest.raises(InputError, match="is refused"):
        explore_price_folder(spark, mixed_folder, tmp_path / "out", strict=True)


def test_empty_report_has_all_tables_and_columns(spark, tmp_path):
    empty_df = make_df(spark, PRICES_SCHEMA, [])
    report = publish_price_report(
        empty_df,
        tmp_path,
        file_format="csv",
        generated_at=parse_timestamp("2024-05-06 07:08"),
    )
    columns_by_table = {
        "RawData": "Date,Ticker,Close",
        "Metrics": "Date,Ticker,Close,Pct_Change,MA_10,MA_30,Vol_10",
        "Summary": "Ticker,Total_Return,Return_5D,Vol_10,Last_Close",
    }
    expected = [
        (name, columns, 0, 0, "2024-05-06 07:08", "Price report")
        for name, columns in columns_by_table.items()
    ]
    assert_same_rows(report.read("Manifest"), expected)
    assert all(
        report.read(name).collect() == []
        for name in report.table_names()
        if name != "Manifest"
    )


def test_manifest_counts_published_rows_and_tickers(spark, awkward_data):
    counts_sql = f"""
        SELECT sum(n), count(*) FROM (
            SELECT count(*) AS n FROM ({build_sql("valid_prices")}) GROUP BY ticker HAVING n = count(DISTINCT trade_date)
        )"""
    [(n_rows, n_tickers)] = connect_duckdb(awkward_data).sql(counts_sql).fetchall()
    manifest_df = queries.report_publish(spark, awkward_data)
    expected = [
        ("RawData", n_rows, n_tickers),
        ("Metrics", n_rows, n_tickers),
        ("Summary", n_tickers, n_tickers),
    ]
    assert_same_rows(manifest_df.select("table_name", "n_rows", "n_tickers"), expected)
    (generated_at,) = {row.generated_at for row in manifest_df.collect()}
    assert datetime.strptime(generated_at, "%Y-%m-%d %H:%M") <= datetime.now()


def test_export_is_globally_sorted_across_part_files(spark, tmp_path, tiny_tasks):
    rows = (
        make_price_rows("b", range(90))
        + make_price_rows("B", range(60)) * 2
        + make_price_rows(None, [1])
        + make_price_rows("Ø", [2])
    )
    export_sorted(make_df(spark, PRICES_SCHEMA, make_price_rows("OLD", [1])), tmp_path)
    export_sorted(make_df(spark, PRICES_SCHEMA, rows), tmp_path)
    files = read_csv_rows(Publication(spark, tmp_path).location("Prices"), "*/part-*")
    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, row))
    assert len(files) > 1 and all(
        file[0] == ["Date", "Ticker", "Close"] for file in files
    )
    assert [line for file in files for line in file[1:]] == [
        [str(d), t or "", str(c)] for t, d, c in sorted_rows
    ]


def test_wide_export_splits_tickers_across_sheets(spark, tmp_path):
    rows = (
        make_price_rows("A", [1, 2])
        + make_price_rows("A", [1])
        + make_price_rows("B,1", [3])
        + make_price_rows("C", [4])
    )
    wide_table = export_wide(
        make_df(spark, PRICES_SCHEMA, rows), tmp_path, tickers_per_sheet=2
    )
    assert read_csv_rows(
        Publication(spark, tmp_path).location("PriceTrend"), "*/part-*"
    ) == [
        [["Date", "A", "B,1"], ["2024-01-01", "", "3.0"], ["2024-01-02", "2.0", ""]],
        [["Date", "C"], ["2024-01-01", "4.0"], ["2024-01-02", ""]],
    ]
    assert wide_table.rows.where("n_refused = 1").collect() == [
        (0, "A", "B,1", date(2024, 1, 1), [None, 3.0], 1)
    ]
    assert wide_table.sheet(1).columns == ["trade_date", "C", "n_refused"]
    assert_same_rows(
        wide_table.sheet(1), [(date(2024, 1, 1), 4.0, 0), (date(2024, 1, 2), None, 0)]
    )
    with pytest.raises(InputError, match="'A' has 2 closes"):
        export_wide(make_df(spark, PRICES_SCHEMA, rows), tmp_path, strict=True)


@pytest.mark.parametrize(
    "tickers, widths", [(3, [3]), (2_000, [2_000]), (2_001, [2_000, 1])]
)
def test_wide_table_schema_is_independent_of_ticker_count(
    spark, tmp_path, tickers, widths
):
    date_expr = "DATE '2024-03-01' + int(id % 2) * 3 AS trade_date"
    wide_df = export_wide(
        spark.range(tickers).selectExpr(
            "string(id) AS ticker", date_expr, "1D AS close_price"
        ),
        tmp_path,
    ).rows
    assert wide_df.columns == [
        "sheet_no",
        "first_ticker",
        "last_ticker",
        "trade_date",
        "closes",
        "n_refused",
    ]
    expected = [
        (sheet_no, trade_date, width)
        for sheet_no, width in enumerate(widths)
        for trade_date in (MARCH_1, MARCH_4)
    ]
    assert_same_rows(
        wide_df.selectExpr("sheet_no", "trade_date", "size(closes)"), expected
    )


def test_wide_table_contains_every_close_with_unique_key(spark, awkward_data):
    closes_by_date = {}
    for trade_date, ticker, close in (
        connect_duckdb(awkward_data).sql(build_sql("valid_prices")).fetchall()
    ):
        closes_by_date.setdefault(trade_date, {}).setdefault(ticker, []).append(close)
    tickers = sorted(
        {ticker for row in closes_by_date.values() for ticker in row},
        key=lambda name: (name is None, name),
    )
    expected = []
    for trade_date, row in closes_by_date.items():
        unique_closes = {
            ticker: closes[0] for ticker, closes in row.items() if len(closes) == 1
        }
        expected.append(
            (
                0,
                tickers[0],
                tickers[-1],
                trade_date,
                [*map(unique_closes.get, tickers)],
                len(row) - len(unique_closes),
            )
        )
    assert_same_rows(queries.price_pivot_all_tickers(spark, awkward_data), expected)


def test_downloads_overwrite_only_matching_tickers(spark, tmp_path):
    store = TickerStore(spark, tmp_path)
    unaffected_rows = (
        make_price_rows("aaa", [1])
        + make_price_rows("NA", [2])
        + make_price_rows("007", [3])
        + make_price_rows("B/W ", [4])
    )
    store.reset(
        make_df(
            spark, PRICES_SCHEMA, make_price_rows("AAA", [1, 2, 3]) + unaffected_rows
        )
    )
    downloads_df = make_df(
        spark,
        "downloads",
        [
            make_download_row(2, " aaa", [9]),
            make_download_row(1, "AAA", [7, 8]),
            make_download_row(3, "na", []),
        ],
    )
    for _ in range(2):
        store.apply_downloads(downloads_df)
        assert_same_rows(
            store.read().select("ticker", "trade_date", "close_price"),
            make_price_rows("AAA", [9]) + unaffected_rows,
        )
    assert {tuple(file[0]) for file in read_csv_rows(tmp_path, "data/*/*/*.csv")} == {
        ("Date", "Ticker", "Close")
    }


def test_replacing_three_tickers_has_bounded_write_amplification(spark, tmp_path):
    date_expr = "DATE '2024-01-01' + int(id DIV 1000) AS trade_date"
    prices_df = spark.range(200_000).selectExpr(
        "string(id % 1000) AS ticker", date_expr, "1D AS close_price"
    )
    store = TickerStore(spark, tmp_path)
    updates_df = prices_df.where("ticker IN ('1', '2', '3')")
    store.reset(prices_df)
    n_rewritten = count_rewritten_rows(
        store.table,
        lambda: store.replace_histories(updates_df[["ticker"]].distinct(), updates_df),
    )
    assert 600 <= n_rewritten < 25_000 and store.read().count() == 200_000


def test_close_upsert_is_idempotent(spark, tmp_path):
    store = CloseStore(spark, tmp_path)
    store.upsert(
        make_df(
            spark,
            PRICES_SCHEMA,
            [*make_price_rows("A", [1, 2]), ("A", date(2020, 1, 1), 0.5)],
        )
    )
    updates_df = make_df(spark, PRICES_SCHEMA, make_price_rows("A", [1, 5, 6]))
    store.upsert(updates_df)
    expected = [
        (0.5, "unchanged", None),
        (1.0, "unchanged", None),
        (5.0, "updated", 2.0),
        (6.0, "inserted", None),
    ]
    assert_same_rows(store.read().drop("ticker", "trade_date"), expected)
    store.upsert(updates_df)
    assert_same_rows(
        store.read().drop("ticker", "trade_date"),
        [(close, "unchanged", None) for close, *_ in expected],
    )


def test_fetch_warns_on_missing_symbols_and_is_idempotent(spark, tmp_path, caplog):
    times = (
        "2024-02-29 16:00",
        "2024-03-01 10:00",
        "2024-05-31 10:00",
        "2024-05-31 15:00",
    )
    ticks = [
        (n, "AAA", parse_timestamp(time), 10.0 * n, 1, parse_timestamp(time))
        for n, time in enumerate(times, 1)
    ]
    quotes_df = make_df(
        spark,
        "quote_ticks",
        [
            *ticks,
            (
                9,
                "UNASKED",
                parse_timestamp(times[2]),
                1.0,
                1,
                parse_timestamp(times[2]),
            ),
        ],
    )
    store = TickerStore(spark, tmp_path / "store")
    store.reset(
        make_df(
            spark,
            PRICES_SCHEMA,
            make_price_rows("AAA", [1, 2, 3]) + make_price_rows("ZZZ", [4, 5]),
        )
    )
    for _ in range(2):
        result = fetch_and_report(
            quotes_df, " aaa, ,Aaa,zzz", store, tmp_path / "report"
        )
        summary_df = result.report.read("Summary").select(
            "Ticker", "Total_Return", "Last_Close"
        )
        assert_same_rows(summary_df, [("AAA", 1.0, 40.0), ("ZZZ", 0.25, 5.0)])
    assert_same_rows(result.without_data, [("ZZZ",)])
    assert "1 requested symbol(s), such as ZZZ" in caplog.text


def test_vendor_files_fall_back_to_datetime_and_adj_close(spark, tmp_path):
    bars_csv = "Datetime,Adj Close\n2024-01-05 10:00:00-05:00,1\n2024-01-07 23:30:00-05:00,2\n2024-01-08 10:00:00-05:00,3\n"
    quotes_df = read_quotes(
        spark,
        write_text_files(tmp_path, {"brk.b.csv": bars_csv, "^x y.csv": bars_csv}),
        "csv",
    )
    weekly_df = fetch_prices(
        quotes_df,
        parse_ticker_input(spark, ["brk.b", "^X Y"]),
        "1mo",
        "1wk",
        as_of=date(2024, 1, 7),
    )
    assert_same_rows(
        weekly_df, [(date(2024, 1, 1), "BRK.B", 2.0), (date(2024, 1, 1), "^X Y", 2.0)]
    )
    with pytest.raises(InputError, match="Unknown period '3m'"):
        fetch_prices(quotes_df, parse_ticker_input(spark, "a"), "3m")


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_vendor_columns_are_resolved_per_file(spark, tmp_path, file_format):
    def write_vendor_file(symbol: str, bar: dict) -> None:
        getattr(pd.DataFrame([bar]), f"to_{file_format}")(
            tmp_path / f"{symbol}.{file_format}", index=False
        )

    write_vendor_file("AAA", {"Date": MARCH_1, "Close": 0.1 + 0.2})
    write_vendor_file("BBB", {"Adj Close": 2, "Date": parse_timestamp("2024-03-01")})
    write_vendor_file(
        "CCC",
        {
            "Datetime": pd.Timestamp("2024-03-01 23:30", tz="America/Chicago"),
            "Close": 3.0,
        },
    )
    write_vendor_file(
        ".DJI", {"Date": MARCH_1, "Close": float("nan"), "Adj Close": 4.0}
    )
    midnight = parse_timestamp("2024-03-01")
    late_evening = parse_timestamp("2024-03-01 23:30")
    expected = [
        ("AAA", midnight, 0.1 + 0.2),
        ("BBB", midnight, 2.0),
        ("CCC", late_evening, 3.0),
        (".DJI", midnight, None),
    ]
    assert_same_rows(
        read_quotes(spark, tmp_path, file_format).drop("tick_id"), expected, tolerance=0
    )

    write_vendor_file("DDD", {"Date": MARCH_1, "Open": 5.0})
    with pytest.raises(
        InputError, match=rf"DDD\.{file_format} lacks .* Close or Adj Close"
    ):
        read_quotes(spark, tmp_path, file_format)


def test_null_close_does_not_fall_back_to_adj_close(spark):
    schema = "Date date, Datetime timestamp_ntz, Close double, `Adj Close` double"
    bars_df = make_df(
        spark, schema, [(MARCH_1, parse_timestamp("2024-03-02 01:00"), None, 5.0)]
    )
    assert_same_rows(
        bars_to_quotes(bars_df, " aaa"),
        [(None, "AAA", parse_timestamp("2024-03-01"), None)],
    )
    with pytest.raises(InputError, match="Close or Adj Close"):
        bars_to_quotes(bars_df.select("Date"), "aaa")


def test_strict_mode_reports_empty_downloads_and_raises_on_malformed(
    spark, tmp_path, caplog
):
    rows = [
        make_download_row(1, "a", [1]),
        make_download_row(2, "b", []),
        make_download_row(3, "c", [1], columns=["Date"]),
    ]
    result = publish_normalized_downloads(
        make_df(spark, "downloads", rows[:2]), tmp_path, strict=True
    )
    assert_same_rows(result.read("Unusable"), [(2, "B", "empty")])
    assert "1 download(s) have no bars" in caplog.text
    with pytest.raises(InputError, match="lack a time or close column"):
        publish_normalized_downloads(
            make_df(spark, "downloads", rows), tmp_path, strict=True
        )
