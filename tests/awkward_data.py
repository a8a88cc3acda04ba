"""Test data that extends the smallest sample tables with edge-case rows.

Every row added here, including the corrupted files and the addresses, is synthetic.
"""

import math
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from marketsquare.sources.tables import SCHEMAS
from tests.support import parse_timestamp, weekdays

NON_FINITE_VALUES = (None, math.nan, math.inf, -math.inf)
EDGE_CASE_TICKERS = (
    None,
    "",
    " ",
    "NA",
    "007",
    "a/b",
    "A/B",
    'Q"T,1',
    "LINE\r\nBREAK",
    "ＷIDE",
    "😀",
    "trade_date",
)


def _daily_prices() -> list[tuple]:
    loaded_at = parse_timestamp("2024-06-01 18:00")
    sine_closes = [100 + 10 * math.sin(step / 5) for step in range(70)]
    histories = {
        "FLAT": [7.1] * 45,
        "ZERO": [0, 1, 2, 3, 4, 5],
        "STALE": [*range(100, 110), 0, 5],
        "NEGATIVE": [-4, -2, 3, -0.001],
        "ONE": [1234567.125],
        "TWIN1": sine_closes,
        "TWIN2": sine_closes,
        "PEAKS": [5, 9, 9, 3, 9, 3, 12],
        **{
            ticker: [10 + index, 11, 12]
            for index, ticker in enumerate(EDGE_CASE_TICKERS)
        },
    }
    rows = [
        (ticker, day, float(close), loaded_at)
        for ticker, closes in histories.items()
        for day, close in zip(weekdays(len(closes)), closes)
    ]
    year_boundary_closes = [
        (date(2022, 3, 1) + timedelta(days), close)
        for days, close in ((0, 9), (363, 5), (364, 6), (728, 1))
    ]
    return [
        *rows,
        *(
            ("YEARLY", day, float(close), loaded_at)
            for day, close in year_boundary_closes
        ),
        *(
            ("BROKEN", date(2024, 1, 2), close, loaded_at)
            for close in NON_FINITE_VALUES
        ),
        ("BROKEN", None, 1.0, loaded_at),
        *[("COPIES", date(2024, 1, 2), 5.0, loaded_at)] * 150,
        *(
            (
                "COPIES",
                date(2024, 1, 3),
                5.0 + step % 7,
                loaded_at + timedelta(step % 3),
            )
            for step in range(100)
        ),
        ("ZQTEC", date(2024, 1, 6), 1.0, loaded_at),
        ("ZQTEC", date(2024, 1, 6), 1.0, loaded_at),
    ]


def _quote_ticks() -> list[tuple]:
    ids = count(10**9)

    def make_quote(
        symbol: str,
        time: str,
        price: float | None,
        delay: float = 1,
        volume: int | None = 10,
    ) -> tuple:
        return (
            next(ids),
            symbol,
            parse_timestamp(time),
            price,
            volume,
            parse_timestamp(time) + timedelta(seconds=delay),
        )

    duplicate_quote = make_quote("EDGE", "2024-05-31 12:00:00", 50.0)
    return [
        *[duplicate_quote] * 60,
        make_quote("EDGE", "2024-05-31 12:00:00", 49.0, delay=0, volume=None),
        make_quote("EDGE", "2024-05-31 12:00:00.000001", 60.0, volume=-5),
        make_quote("EDGE", "2024-05-31 11:00:00", 40.0, delay=600),
        make_quote("EDGE", "2024-05-31 11:04:59.999999", 41.0, delay=600.000001),
        make_quote("EDGE", "2024-05-31 11:59:00", 42.0, delay=86_400),
        make_quote("EDGE", "2024-02-29 23:59:59", 30.0),
        make_quote("EDGE", "2024-03-01 00:00:00", 31.5),
        make_quote("EDGE", "2024-03-10 02:30:00", 32.0),
        make_quote("EDGE", "2024-11-03 01:30:00", 0.0),
        make_quote("EARLY", "2024-12-30 10:00:00", 5.0, delay=-600 * 86_400),
        make_quote("GONE", "2024-02-29 10:00:00", -4.0),
        make_quote("edge", "2024-12-30 10:00:00", 5.0),
        make_quote("FLAT", "2024-01-02 15:00:00", 7.10005),
        make_quote("COPIES", "2024-12-02 15:00:00", 8.0),
        *(
            make_quote("BROKEN", "2024-12-02 10:00:00", price)
            for price in NON_FINITE_VALUES
        ),
    ]


def _fetch_runs() -> list[tuple]:
    noon = parse_timestamp("2024-05-31 12:00")
    return [
        (9001, noon, " edge ,\tEDGE\r\n,,gone,broken,nobody,øre", None, None),
        (9002, noon, "edge,gone,zqidx", "max", "1wk"),
        (9003, noon, "edge,zqidx", "1mo", "1mo"),
        (9004, noon, "edge,nobody", "3m", "1d"),
        (9005, noon, "edge", "1y", "1h"),
        (9006, noon, " , ", "1y", "1d"),
        (9007, noon, "", "", ""),
        (
            9008,
            parse_timestamp("2024-03-10 02:45"),
            "twin1,twin2,flat,edge,007,a/b,😀,ＷIDE",
            "6mo",
            "1d",
        ),
        *(
            (9100 + day, noon + timedelta(day), "zqidx,twin2", "1mo", None)
            for day in range(45)
        ),
    ]


def _downloads() -> list[tuple]:
    def make_bar(day: int | None, close: float | None, hour: int = 0) -> dict:
        time = day and datetime(2024, 3, day + 1, hour, 30)
        return {
            "bar_date": day and date(2024, 3, day),
            "bar_time": time,
            "close_price": close,
            "adj_close": 1.5,
        }

    fetched_at = parse_timestamp("2024-04-01 18:00")
    default_header = ["Date", "Close", "Adj Close"]
    duplicate_download = (
        9003,
        9001,
        " flat\t",
        fetched_at,
        default_header,
        [
            make_bar(1, 3.0),
            make_bar(2, None),
            make_bar(None, 4.0),
            make_bar(3, math.inf),
        ],
    )
    return [
        (
            9001,
            9001,
            "FLAT",
            fetched_at,
            default_header,
            [make_bar(1, 2.0), make_bar(1, 2.5), make_bar(2, 2.0)],
        ),
        (9002, 9001, "flat", fetched_at + timedelta(1), default_header, []),
        duplicate_download,
        duplicate_download,
        (
            9004,
            9001,
            "flat",
            fetched_at - timedelta(1),
            ["Datetime", "Adj Close"],
            [make_bar(1, 9.0), None, make_bar(9, 9.0, 2)],
        ),
        (9005, 9001, " ", fetched_at, default_header, [make_bar(1, 1.0)]),
        (9006, 1234567, "one", fetched_at, default_header, [make_bar(1, math.nan)]),
        (
            9007,
            9005,
            "hourly",
            fetched_at,
            ["Datetime", "Close", None],
            [make_bar(1, 1.0, 9), make_bar(1, 2.0, 10)],
        ),
        (9008, 9001, "zero", fetched_at, ["date", "Close", None], [make_bar(1, 1.0)]),
        (9009, 9001, "zero", fetched_at, ["Date"], [make_bar(1, 1.0)]),
        *(
            (
                9100 + n,
                9001,
                "busy",
                fetched_at + timedelta(n // 2),
                default_header,
                [make_bar(1, float(n // 3))],
            )
            for n in range(90)
        ),
    ]


def _service_requests() -> list[tuple]:
    def make_request(
        request_id: int,
        created: str | None,
        closed: str | None = None,
        export_day: int = 0,
        **overrides,
    ) -> tuple:
        defaults = {
            "agency": "QHO",
            "complaint_type": "Edge: case",
            "details": "edge case",
            "address": "1 Test Row",
            "borough": "MOSSGAVE",
            "x_coord": -1,
            "y_coord": 499,
            "status": "Open",
        }
        return (
            request_id,
            created,
            closed,
            *(defaults | overrides).values(),
            parse_timestamp("2024-06-01 02:00") + timedelta(export_day),
        )

    ids = count(10**9)
    raw_times = (
        "03/10/2024 02:30:00 AM",
        " 2024-03-11T02:30:00\t",
        "2024-03-12 02:30:01",
        "01/01/2024 12:00:00 AM",
        "01/01/2024 12:00:00 PM",
        "02/30/2024 01:00:00 AM",
        "01/01/2024 13:00:00 PM",
        "01/01/2024 00:10:00 AM",
        "1/1/2024 01:00:00 AM",
        "2024-01-01",
        "2024-01-01 24:00:00",
        "2024-01-01 10:00:00Z",
        " ",
        "none",
        None,
    )
    valid_time = "2024-03-09 12:00:00"
    return [
        *(make_request(next(ids), time) for time in raw_times),
        *(
            make_request(next(ids), valid_time, closed, status="CLOSED")
            for closed in (valid_time, *raw_times[:7], None)
        ),
        *(
            make_request(next(ids), valid_time, address=address)
            for address in (" ", "\t", " 1 test row ", "N/A", None)
        ),
        *(
            make_request(next(ids), valid_time, borough=borough, details="?")
            for borough in (" ", "none", "all", "n/a")
        ),
        *(
            make_request(next(ids), valid_time, x_coord=500 * step, y_coord=-500)
            for step in (0,) * 40 + (2, 4, 6, 8, 10, 12)
        ),
        *(
            make_request(-1, valid_time, export_day=-step, borough=f"B{step % 3}")
            for step in range(0, 700, 10)
        ),
        make_request(-2, valid_time, export_day=-600),
        make_request(-2, valid_time, status="N/A"),
        make_request(-3, "unknown", export_day=-600),
        *[make_request(-3, valid_time)] * 50,
    ]


def _price_files() -> list[tuple]:
    header = "Date,Ticker,Close\n"
    long_body = "".join(
        f"{day},LONG,{100 + index % 17}\n"
        for index, day in enumerate(weekdays(4100, date(2005, 1, 3)))
    )
    file_contents = {
        "_lead.csv": f"\ufeff\r\n\n{header}\n3/1/2024,LEAD, 1e3 \r\n\r\n2024-03-04T23:30:00-05:00,LEAD,.5,surplus",
        "twice.csv": "Close,Date,Ticker,Close,date\n1,2024-03-01,TWICE,2,x\n3,2024-03-04,TWICE\n4\n \n",
        "quoted.csv": '"No\nte",Date,"Ticker",Close\n"a\n\n""b"",c",2024-03-01,"Q""T,\r\n1","2"\n,2024-03-04,"",3\n',
        "values.csv": header
        + "".join(
            f"2024-04-01,VALUES,{text}\n"
            for text in ("1e999", "+5.", "0x10", " NA", "-0")
        ),
        "dates.csv": header
        + "".join(
            f"{text},DATES,1\n"
            for text in ("2/30/2024", "2024-3-1", "2024-03-01 25:00:00")
        ),
        "long.csv": header + long_body + "N/A,LONG,1\n",
        "blank.csv": "\n\r\n",
        "bare.CSV": "Date,Ticker,Close",
        "nothing.csv": "x\n1\n",
        ".csv": f"{header}2024-03-01,DOT,0\n2024-03-04,DOT,1\n",
        "deep/er.csv": f"{header}2024-03-01,DEEP,1\n",
    }
    return [
        (path, parse_timestamp("2024-06-01 00:00") + timedelta(40 * n), text)
        for n, (path, text) in enumerate(file_contents.items())
    ]


def _request_files() -> list[tuple]:
    header = "Status,Note,Borough,Complaint Type,Created Date\n"
    file_contents = {
        "old/log.txt": f'{header}Open,"x\nOpen,,B,C,2024-01-01 00:00:00",all,"Say ""hi"", twice",2024-03-10 02:30:00\n',
        "faults.csv": f"{header}Open,,B,C,soon\nNA,,B,C,soon\nOpen,,B\n Open ,, b , c , 12/31/2021 11:59:59 PM \n",
        "padded.csv": "Status, Borough,Complaint Type,Created Date\nOpen,B,C,2024-01-01 00:00:00\n",
        "empty.csv": "",
    }
    return [
        (path, parse_timestamp("2024-06-01 00:00") + timedelta(90 * n), text)
        for n, (path, text) in enumerate(file_contents.items())
    ]


def write_edge_case_tables(sample_dir: Path, output_dir: Path) -> str:
    """Copy the sample tables to ``output_dir`` with the edge-case rows added."""
    edge_case_rows = {
        "daily_prices": _daily_prices(),
        "quote_ticks": _quote_ticks(),
        "fetch_runs": _fetch_runs(),
        "downloads": _downloads(),
        "service_requests": _service_requests(),
        "price_files": _price_files(),
        "request_files": _request_files(),
    }
    for name, rows in edge_case_rows.items():
        table = pq.read_table(sample_dir / f"{name}.parquet")
        columns = [column for column in table.column_names if column != "resolution"]
        edge_case_table = pa.Table.from_pylist(
            [dict(zip(columns, row, strict=True)) for row in rows], table.schema
        )
        pq.write_table(
            pa.concat_tables([edge_case_table, table]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def write_empty_tables(sample_dir: Path, output_dir: Path) -> str:
    """Write an empty copy of every table, preserving its schema."""
    for name in SCHEMAS:
        pq.write_table(
            pq.read_schema(sample_dir / f"{name}.parquet").empty_table(),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
