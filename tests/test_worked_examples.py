"""Test catalog queries on small synthetic datasets against results calculated by hand from each query's rules."""

import math
from datetime import date

import pyarrow.parquet as pq
import pytest

from marketsquare.catalog import QUERIES
from marketsquare.sources.tables import SCHEMAS
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    parse_timestamp,
    make_download_row,
    make_service_request_row,
    make_price_rows,
    weekdays,
)

parse_date = date.fromisoformat
DAYS = weekdays(12)
LOADED_AT = parse_timestamp("2024-06-01")


@pytest.fixture
def query(spark, tmp_path):
    """Return a function that writes the given tables to Parquet and runs a named query on them."""

    def run_query(name: str, **tables: list[tuple]):
        for table_name, rows in tables.items():
            pq.write_table(
                make_arrow_table(SCHEMAS[table_name], rows),
                tmp_path / f"{table_name}.parquet",
            )
        return QUERIES[name](spark, str(tmp_path))

    return run_query


def with_load_timestamp(*rows: tuple) -> list[tuple]:
    return [(*row, LOADED_AT) for row in rows]


def make_quote_row(
    tick_id: int,
    symbol: str,
    quoted_at: str,
    price: float | None,
    volume: int | None = 1,
    sent: str = "",
) -> tuple:
    return (
        tick_id,
        symbol,
        parse_timestamp(quoted_at),
        price,
        volume,
        parse_timestamp(sent or quoted_at),
    )


def run(
    run_id: int,
    started_at: str,
    tickers: str,
    lookback: str | None = None,
    interval: str | None = None,
) -> tuple:
    return run_id, parse_timestamp(started_at), tickers, lookback, interval


def test_resample_close(query):
    sunday_tick = make_quote_row(3, "A", "2024-03-03 10:00", -3.0)
    ticks = [
        make_quote_row(2, "A", "2024-02-29 10:00", 1.0),
        make_quote_row(1, "A", "2024-02-29 10:00", 2.0),
        sunday_tick,
        sunday_tick,
    ]
    ticks += [
        make_quote_row(4, "A", "2024-03-04 10:00", 4.0),
        make_quote_row(5, "A", "2024-03-04 11:00", math.nan),
    ]
    expected = [
        ("1d", "02-29", 1.0, 2),
        ("1d", "03-03", -3.0, 1),
        ("1d", "03-04", 4.0, 1),
        ("1wk", "02-26", -3.0, 3),
    ]
    expected += [
        ("1wk", "03-04", 4.0, 1),
        ("1mo", "02-01", 1.0, 2),
        ("1mo", "03-01", 4.0, 2),
    ]
    expected_bars = [
        ("A", interval, parse_date(f"2024-{day}"), close, count)
        for interval, day, close, count in expected
    ]
    assert_same_rows(query("resample_close", quote_ticks=ticks), expected_bars)


def test_daily_ohlc_bars(query):
    price_volume_pairs = [(4.0, 1), (9.0, None), (0.0, 5), (2.0, 3)]
    ticks = [
        make_quote_row(tick_id, "A", "2024-03-01 10:00", *row)
        for tick_id, row in enumerate(price_volume_pairs)
    ]
    ticks += [ticks[0], make_quote_row(9, "B", "2024-03-01 10:00", 1.0, 0)]
    expected = [
        ("A", 4.0, 9.0, 2.0, 2.0, 3, 4, 2.5),
        ("B", 1.0, 1.0, 1.0, 1.0, 1, 0, None),
    ]
    assert_same_rows(
        query("daily_ohlc_bars", quote_ticks=ticks).drop("bar_date"), expected
    )


def test_watchlist_symbols(query):
    runs = [run(1, "2024-03-01", " øb,,007\t,ØB, a b"), run(2, "2024-03-01", " , ")]
    assert_same_rows(
        query("watchlist_symbols", fetch_runs=runs),
        [(1, "ØB", 1, 2), (1, "007", 2, 1), (1, "A B", 3, 1)],
    )


def test_watchlist_bars(query):
    timestamps = (
        "02-05 15:00",
        "02-06 10:00",
        "03-04 10:00",
        "03-05 12:00",
        "03-05 12:01",
    )
    ticks = [
        make_quote_row(tick_id, "A", f"2024-{timestamp}", float(tick_id))
        for tick_id, timestamp in enumerate(timestamps, 1)
    ]
    run_options = [
        ("1mo", "1wk"),
        ("1mo", None),
        ("max", "1mo"),
        ("3m", "1d"),
        (None, "1h"),
    ]
    runs = [
        run(run_id, "2024-03-05 12:00", "a, A,b", *options)
        for run_id, options in enumerate(run_options, 1)
    ]
    expected = [
        (1, "02-05", 2.0),
        (1, "03-04", 4.0),
        (2, "02-06", 2.0),
        (2, "03-04", 3.0),
        (2, "03-05", 4.0),
    ]
    expected += [(3, "02-01", 2.0), (3, "03-01", 4.0)]
    expected_bars = [
        (run_id, "A", parse_date(f"2024-{day}"), close)
        for run_id, day, close in expected
    ]
    assert_same_rows(
        query("watchlist_bars", fetch_runs=runs, quote_ticks=ticks), expected_bars
    )


def test_missing_symbols(query):
    ticks = [
        make_quote_row(1, "OLD", "2024-02-05 15:00", 1.0),
        make_quote_row(2, "LATER", "2024-03-05 12:01", 1.0),
    ]
    ticks += [
        make_quote_row(3, "JUST", "2024-03-05 12:00", 1.0),
        make_quote_row(4, "NAN", "2024-03-01 10:00", math.nan),
    ]
    runs = [
        run(1, "2024-03-05 12:00", "old,later,just,nan", "1mo"),
        run(2, "2024-03-05 12:00", "nowhere", "3m"),
    ]
    expected = [
        (1, "OLD", "no_data_in_period"),
        (1, "LATER", "no_data_in_period"),
        (1, "NAN", "unknown_symbol"),
    ]
    expected += [(2, "NOWHERE", "bad_lookback")]
    assert_same_rows(
        query("missing_symbols", fetch_runs=runs, quote_ticks=ticks), expected
    )


def test_quote_at_run_start(query):
    ticks = [
        make_quote_row(1, "A", "2024-03-01 11:00", 1.0),
        make_quote_row(2, "A", "2024-03-01 10:00", 2.0, sent="2024-03-01 11:30"),
    ]
    ticks += [make_quote_row(3, "A", "2024-03-01 11:59", 3.0, sent="2024-03-01 12:01")]
    result_df = query(
        "quote_at_run_start",
        fetch_runs=[run(1, "2024-03-01 12:00", "a,b")],
        quote_ticks=ticks,
    )
    assert_same_rows(result_df, [(1, "A", 1, 1.0, 3600.0), (1, "B", None, None, None)])


def test_watchlist_return_ranking(query):
    prices = with_load_timestamp(
        *make_price_rows("A", [1, 2, 4, 5]),
        *make_price_rows("B", [9, 3, 2, 3]),
        *make_price_rows("C", [1, 2, 3]),
    )
    runs = [
        run(1, "2024-02-02", "a,b,c,d", "1mo"),
        run(2, "2024-01-02", "a,c", "max"),
        run(3, "2024-02-02", "a", "x"),
    ]
    expected = [
        (1, "B", 2, 0.5, 1),
        (1, "A", 2, 0.25, 2),
        (2, "A", 2, 1.0, 1),
        (2, "C", 2, 1.0, 2),
    ]
    assert_same_rows(
        query("watchlist_return_ranking", fetch_runs=runs, daily_prices=prices),
        expected,
    )


def test_duplicate_price_keys(query):
    closes = [
        ("A", 1.0),
        ("A", 1.0),
        ("A", 3.0),
        ("a", 1.0),
        ("A ", 1.0),
        (None, 2.0),
        (None, 2.0),
    ]
    prices = with_load_timestamp(
        *(
            (ticker, DAYS[0], close)
            for ticker, close in [*closes, ("B", 1.0), ("B", math.inf)]
        )
    )
    expected = [("A", DAYS[0], 3, 2, 1.0, 3.0), (None, DAYS[0], 2, 1, 2.0, 2.0)]
    assert_same_rows(query("duplicate_price_keys", daily_prices=prices), expected)


def test_lookback_returns(query):
    first_date = parse_date("2023-03-31")
    boundary_date = parse_date("2024-02-29")
    last_date = parse_date("2024-03-31")
    prices = with_load_timestamp(
        ("A", first_date, 2.0),
        ("A", boundary_date, 4.0),
        ("A", last_date, 6.0),
        ("A", parse_date("2025-01-01"), None),
    )
    prices += with_load_timestamp(("ZERO", first_date, 5.0), ("ZERO", first_date, 0.0))
    expected = [
        ("A", "1mo", 1, last_date, last_date, None),
        *(
            ("A", lookback, 2, boundary_date, last_date, 0.5)
            for lookback in ("3mo", "6mo", "1y")
        ),
    ]
    for lookback in ("2y", "max"):
        expected += [
            ("A", lookback, 3, first_date, last_date, 2.0),
            ("ZERO", lookback, 2, first_date, first_date, None),
        ]
    assert_same_rows(query("lookback_returns", daily_prices=prices), expected)


def test_max_drawdown(query):
    prices = with_load_timestamp(
        *make_price_rows("A", [8, 8, 4, 6, 4, 8, 9]),
        *make_price_rows("UP", [1, -1, 2]),
        *make_price_rows("DOWN", [4, 5]),
    )
    prices.append(("DOWN", DAYS[1], 3.0, parse_timestamp("2024-07-01")))
    expected = [
        ("A", -0.5, DAYS[1], DAYS[2], DAYS[5]),
        ("UP", 0.0, None, None, None),
        ("DOWN", -0.25, *DAYS[:2], None),
    ]
    assert_same_rows(query("max_drawdown", daily_prices=prices), expected)


def test_stale_price_runs(query):
    prices = with_load_timestamp(
        *make_price_rows("A", [1] * 5 + [2, 2, 0, 2, 2, 2]),
        *make_price_rows("B", [1] * 4),
    )
    expected = [
        ("A", DAYS[0], DAYS[4], 5, 1.0, False),
        ("A", DAYS[5], DAYS[10], 5, 2.0, True),
    ]
    assert_same_rows(query("stale_price_runs", daily_prices=prices), expected)


def test_price_gap_fill(query):
    result_df = query(
        "price_gap_fill",
        daily_prices=with_load_timestamp(
            *make_price_rows("A", [1, 0, 0, 4]), *make_price_rows("B", [0, 2, 0, 0, 5])
        ),
    )
    expected = [
        ("A", 0, 1.0, 0),
        ("A", 1, 1.0, 0),
        ("A", 3, 4.0, 3),
        ("B", 1, 2.0, 1),
        ("B", 3, 2.0, 1),
        ("B", 4, 5.0, 4),
    ]
    assert_same_rows(
        result_df,
        [
            (ticker, DAYS[day], close, DAYS[source_day], day > source_day)
            for ticker, day, close, source_day in expected
        ],
    )


def test_market_breadth(query):
    prices = with_load_timestamp(
        *make_price_rows("A", [2, 4, 2]),
        *make_price_rows("B", [2, 1, 1]),
        *make_price_rows("C", [1, 0, 3]),
    )
    expected = [
        (3, 0, 0, 0, None, 100.0),
        (2, 1, 1, 0, 0.25, 125.0),
        (3, 1, 1, 0, 0.0, 125.0),
    ]
    assert_same_rows(
        query("market_breadth", daily_prices=prices),
        [(day, *row) for day, row in zip(DAYS, expected)],
    )


def test_monthly_returns(query):
    closes = {"01-31": 4.0, "02-01": 2.0, "02-29": 3.0, "04-01": 6.0}
    prices = with_load_timestamp(
        *(("A", parse_date(f"2024-{day}"), close) for day, close in closes.items())
    )
    expected = [
        (1, None, None, None),
        (2, -0.25, math.sqrt(0.5 * 252), 1),
        (4, None, None, None),
    ]
    expected_rows = [
        ("A", date(2024, month, 1), *metrics) for month, *metrics in expected
    ]
    assert_same_rows(query("monthly_returns", daily_prices=prices), expected_rows)


def test_store_feed_reconcile(query):
    feed_prices = {
        "01 10:00": 7.0,
        "01 11:00": 1.00005,
        "02 10:00": 2.5,
        "03 10:00": 0.0,
        "04 10:00": 4.0,
    }
    ticks = [
        make_quote_row(tick_id, "A", f"2024-01-{timestamp}", price)
        for tick_id, (timestamp, price) in enumerate(feed_prices.items())
    ]
    result_df = query(
        "store_feed_reconcile",
        daily_prices=with_load_timestamp(*make_price_rows("A", [1, 2, 3])),
        quote_ticks=ticks,
    )
    assert_same_rows(result_df, [("A", 1, 1, 1, 1, 0.5)])


def test_download_audit(query):
    valid_downloads = [
        make_download_row(1, " a", [1, 2]),
        make_download_row(2, "A", [1]),
    ]
    invalid_downloads = [
        make_download_row(3, " ", []),
        make_download_row(4, "a", []),
        make_download_row(5, "a", [1], ["date"]),
    ]
    expected = [
        (
            1,
            "A",
            2,
            "replaced",
            parse_timestamp("2024-06-02"),
            parse_timestamp("2024-06-03"),
        ),
        (3, "", 0, "blank_symbol", None, None),
    ]
    expected += [
        (2, "A", 1, "current", parse_timestamp("2024-06-03"), None),
        (4, "A", 0, "empty", None, None),
    ]
    expected += [(5, "A", 1, "no_time_column", None, None)]
    assert_same_rows(
        query("download_audit", downloads=valid_downloads * 2 + invalid_downloads),
        expected,
    )


def test_price_record_rejects(query):
    csv_text = 'Ticker, close ,DATE\n"A\nB",x,N/A\n\nA,1,2024-03-01\nA,,2/30/2024\n,NaN,3/1/2024\nA,"1,000", 3/1/2024\n'
    result_df = query(
        "price_record_rejects",
        price_files=[
            ("a.csv", LOADED_AT, csv_text),
            ("old/a.csv", LOADED_AT, csv_text),
        ],
    )
    expected = [
        (1, "missing_date", "N/A", "A\nB", "x"),
        (3, "bad_date", "2/30/2024", "A", None),
    ]
    expected += [
        (4, "missing_close", "3/1/2024", None, "NaN"),
        (5, "bad_close", " 3/1/2024", "A", "1,000"),
    ]
    assert_same_rows(result_df, [("a.csv", *row) for row in expected])


def test_request_rejects(query):
    requests = [
        make_service_request_row(1, 1, created_date="", borough=None),
        make_service_request_row(2, 1, created_date="soon", status="NULL"),
    ]
    requests += [
        make_service_request_row(3, 1, created_date="02/30/2024 01:00:00 PM")
    ] * 2
    requests += [
        make_service_request_row(4, 1, complaint_type=None, borough="NA"),
        make_service_request_row(5, 1, borough=" ", status="none"),
    ]
    expected = [
        (1, "missing_created_date", ""),
        (2, "missing_status", "NULL"),
        (4, "missing_complaint_type", None),
    ]
    expected += [(3, "bad_created_date", "02/30/2024 01:00:00 PM")] * 2
    assert_same_rows(
        query("request_rejects", service_requests=requests).drop("exported_at"),
        expected,
    )


def test_monthly_request_trend(query):
    counts = {"2023-02": 4, "2024-01": 2, "2024-02": 3, "2024-04": 1}
    requests = [
        make_service_request_row(1, 1, created_date=f"{month}-28 23:59:59")
        for month, count in counts.items()
        for _ in range(count)
    ]
    result_df = query(
        "monthly_request_trend",
        service_requests=[*requests, make_service_request_row(2, 1, status=None)],
    )
    expected = [
        ("2023-02", None, None),
        ("2024-01", None, None),
        ("2024-02", 0.5, -0.25),
        ("2024-04", None, None),
    ]
    assert_same_rows(
        result_df,
        [
            (parse_date(f"{month}-01"), month, counts[month], *changes)
            for month, *changes in expected
        ],
    )


def test_daily_backlog(query):
    requests = [
        make_service_request_row(1, 1),
        make_service_request_row(1, 2, closed_date="2024-01-02 09:00:00"),
        make_service_request_row(2, 1, status="CLOSED"),
    ]
    requests += [make_service_request_row(3, 1, closed_date="1900-01-01 00:00:00")]
    requests += [
        make_service_request_row(
            4,
            1,
            borough="WEST",
            created_date="2024-01-03 10:00:00",
            closed_date="2024-01-09 10:00:00",
        )
    ]
    expected = [("EAST", 0, 2, 0, 2), ("EAST", 1, 0, 1, 1), ("EAST", 2, 0, 0, 1)]
    expected += [("WEST", 0, 0, 0, 0), ("WEST", 1, 0, 0, 0), ("WEST", 2, 1, 0, 1)]
    expected_rows = [
        (borough, DAYS[day], *counts) for borough, day, *counts in expected
    ]
    assert_same_rows(query("daily_backlog", service_requests=requests), expected_rows)


def test_response_times(query):
    requests = [
        make_service_request_row(hour, 1, closed_date=f"2024-01-01 {hour:02d}:00:00")
        for hour in (9, 10, 11, 21)
    ]
    result_df = query(
        "response_times",
        service_requests=[*requests, make_service_request_row(1, 1, borough="WEST")],
    )
    assert_same_rows(
        result_df,
        [
            ("EAST", "Noise", 4, 3, 4.0, 1.0, 9.0),
            ("WEST", "Noise", 1, 0, None, None, None),
        ],
    )


def test_repeat_complaint_episodes(query):
    timestamps = (
        "2024-01-01 10:00:00",
        "2024-01-02 10:00:00",
        "2024-01-03 09:00:00",
        "2024-01-04 09:00:01",
    )
    addresses = ("1 Elm St", " 1 ELM ST", "1 elm st", "1 Elm St")
    requests = [
        make_service_request_row(
            request_id, 1, created_date=timestamp, address=addresses[request_id]
        )
        for request_id, timestamp in enumerate(timestamps)
    ]
    requests += [
        make_service_request_row(request_id, 1, address="N/A") for request_id in (8, 9)
    ]
    expected = [
        (
            0,
            "EAST",
            "1 ELM ST",
            "Noise",
            parse_timestamp(timestamps[0]),
            parse_timestamp(timestamps[2]),
            3,
        )
    ]
    assert_same_rows(
        query("repeat_complaint_episodes", service_requests=requests), expected
    )


def test_complaint_hotspots(query):
    # Three grid cells have four rows each and six have one, so the mean is two. The first two dense cells are diagonally adjacent.
    coordinates = (
        [(-1, 499), (0, 500), (1000, 500)] * 4
        + [(500, 500 * i) for i in range(6)]
        + [(None, 0)]
    )
    result_df = query(
        "complaint_hotspots",
        service_requests=[
            make_service_request_row(1, 1, x_coord=x, y_coord=y) for x, y in coordinates
        ],
    )
    assert_same_rows(result_df, [("Noise", -1, 0, 2, 8), ("Noise", 2, 1, 1, 4)])
