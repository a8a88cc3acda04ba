"""Test streaming jobs against late data, restarts and crashes. All input data is synthetic."""

import os
import time
from contextlib import contextmanager
from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from marketsquare.operators.frequency import sum_counts_by
from marketsquare.prices.cleaning import ticker_window, get_daily_closes
from marketsquare.prices.metrics import add_metrics
from marketsquare.storage.layouts import partition_by_hash
from marketsquare.storage.scratch import materialize
from marketsquare.streaming import job as job_module
from marketsquare.streaming import quotes as quotes_module
from marketsquare.streaming.alerts import MoveAlerts
from marketsquare.streaming.backfill import backfill
from marketsquare.streaming.complaints import (
    OpenRequests,
    RequestCounts,
    TrendingCategories,
)
from marketsquare.streaming.prices import (
    MetricsRefresh,
    PriceFileLoader,
    SnapshotRefresh,
)
from marketsquare.streaming.quotes import IntradayBars, QuoteArchive
from tests.support import (
    assert_same_rows,
    parse_timestamp,
    write_inbox_file,
    make_download_row,
    make_service_request_row,
    make_df,
    count_rewritten_rows,
    make_price_rows,
    write_text_files,
)


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "in [box]"


@contextmanager
def crash_before_commit(table):
    """Fail the job just before it commits the given table, without rolling back its other tables."""

    def crash(*_):
        raise OSError("machine lost")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="machine lost"
    ):
        patch.setattr(table, "commit", crash)
        yield


def make_quote_row(
    tick_id: int,
    time_of_day: str,
    price: float | None,
    delay_minutes: int = 0,
    symbol: str = "AAA",
) -> tuple:
    quoted_at = parse_timestamp(f"2024-03-01 {time_of_day}")
    return (
        tick_id,
        symbol,
        quoted_at,
        price,
        1,
        quoted_at + timedelta(minutes=delay_minutes),
    )


class RowCounter:
    """Count the rows Spark reads from instrumented DataFrames using an accumulator."""

    def __init__(self, spark):
        self.rows = spark.sparkContext.accumulator(0)

    def watch(self, table):
        accumulator = self.rows

        def count_rows(batches):
            for batch in batches:
                accumulator.add(batch.num_rows)
                yield batch

        return table.mapInArrow(count_rows, table.schema)


def count_batch_scans(job, quotes: list[tuple], batch_id: int) -> float:
    """Apply a batch of quotes and return the number of scans of the batch or its materialized new rows."""
    counter = RowCounter(job.spark)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            quotes_module, "materialize", lambda df: counter.watch(materialize(df))
        )
        job.apply(counter.watch(make_df(job.spark, "quote_ticks", quotes)), batch_id)
    return counter.rows.value / len(quotes)


class CountingJob(job_module.StreamJob):
    """Minimal streaming job that rewrites a table on every micro-batch."""

    input_schema = IntradayBars.input_schema

    def __init__(self, spark, output):
        super().__init__(spark, output)
        self.tallies = self.table(
            "tallies", "symbol string, n bigint", partition_by_hash("symbol")
        )

    def apply(self, batch, batch_id):
        self.tallies.merge(
            batch.selectExpr("symbol", "1L AS n"),
            lambda df: sum_counts_by(df, "symbol"),
            batch_id,
        )

    def result(self):
        return self.tallies.read()


def test_only_newer_snapshot_replaces_price_history(spark, inbox, tmp_path):
    job = SnapshotRefresh(spark, tmp_path / "out")
    *metadata, bars = make_download_row(7, "ccc", [1])
    duplicate_bar_download = (*metadata, bars * 2)
    first_batch = [
        make_download_row(2, "aaa", [1, 2, 3]),
        make_download_row(3, "bbb", [4, 5]),
        make_download_row(4, "ccc", [6]),
        make_download_row(5, "x", []),
    ]
    write_inbox_file(inbox, "downloads", first_batch)
    job.run(inbox)
    write_inbox_file(
        inbox,
        "downloads",
        [
            make_download_row(6, "AAA", [8, 4]),
            make_download_row(1, "bbb", [9]),
            duplicate_bar_download,
            first_batch[3],
        ],
    )
    with crash_before_commit(job.summary):
        job.run(inbox)
    SnapshotRefresh(spark, tmp_path / "out").run(inbox)

    assert_same_rows(
        job.result(),
        [("AAA", 6, -0.5, None, None, 4.0), ("BBB", 3, 0.25, None, None, 5.0)],
    )
    closes_df = job.metrics.read().select("ticker", "trade_date", "close_price")
    assert_same_rows(
        closes_df, make_price_rows("AAA", [8, 4]) + make_price_rows("BBB", [4, 5])
    )
    assert_same_rows(job.withheld_tickers(), [("CCC", 7)])
    assert_same_rows(job.unusable.read(), [("X", 5, "empty")])


def test_price_csvs_are_loaded_exactly_once_with_per_file_headers(
    spark, inbox, tmp_path
):
    job = PriceFileLoader(spark, tmp_path / "out")
    job.run(
        write_text_files(
            inbox,
            {"a (1).csv": "Date,Ticker,Close\n2024-03-04,AAA,12\n", "empty.csv": ""},
        )
    )
    write_text_files(inbox, {"b%20[2].CSV": "close,date,ticker\n10,3/1/2024,AAA\n"})
    write_text_files(inbox, {"old/c.csv": "Date,Ticker,Close\n3/9/2024,AAA,1"})
    os.utime(inbox / "b%20[2].CSV", (0, parse_timestamp("2020-01-01").timestamp()))
    with crash_before_commit(job.coverage):
        job.run(inbox)
    job.run(inbox)
    assert_same_rows(
        job.result(), [("AAA", 2, 2, date(2024, 3, 1), date(2024, 3, 4), 12.0, 0.2)]
    )
    assert job.prices.read().count() == 2


def test_hidden_files_are_loaded_exactly_once_including_while_job_is_running(
    spark, inbox, tmp_path, monkeypatch
):
    monkeypatch.setattr(job_module, "HIDDEN_FILE_POLL_SECONDS", 0.2)
    job = PriceFileLoader(spark, tmp_path / "out")
    job.run(write_text_files(inbox, {"_b.csv": "Date,Ticker,Close\n2024-03-04,B,1\n"}))
    streaming_query = job.start(inbox, every="1 second")
    write_text_files(inbox, {".landing": "Date,Ticker,Close\n2024-03-04,.DJI,2\n"})
    (inbox / ".landing").rename(inbox / ".DJI.csv")
    deadline = time.monotonic() + 60
    while job.coverage.current().number < 2 and time.monotonic() < deadline:
        time.sleep(0.2)
    streaming_query.processAllAvailable()
    streaming_query.stop()
    assert_same_rows(job.result().select("ticker", "n_rows"), [("B", 1), (".DJI", 1)])


def test_late_and_corrected_closes_update_window_metrics_across_gaps(
    spark, inbox, tmp_path
):
    job = MetricsRefresh(spark, tmp_path / "out", partition_days=30)
    daily_rows, sparse_rows = (
        make_price_rows(ticker, (100 + day % 7 for day in range(300)))
        for ticker in "AB"
    )
    history = [
        (*row, parse_timestamp("2024-06-01"))
        for row in daily_rows
        + sparse_rows[:28]
        + sparse_rows[100:102]
        + sparse_rows[250:280]
    ]
    revisions = [
        history.pop(160),
        (*history[170][:2], 50.0, parse_timestamp("2024-07-01")),
        (*daily_rows[5][:2], 1.0, parse_timestamp("2024-05-01")),
    ]
    revisions += [
        (*row, parse_timestamp("2024-07-01"))
        for row in (sparse_rows[180], *make_price_rows("NEW", [1, 2]))
    ]
    write_inbox_file(inbox, "daily_prices", history)
    job.run(inbox)
    write_inbox_file(inbox, "daily_prices", revisions)
    with crash_before_commit(job.extents):
        job.run(inbox)
    job.run(inbox)
    full_recompute_df = add_metrics(
        get_daily_closes(make_df(spark, "daily_prices", history + revisions)),
        ticker_window(),
    )
    assert_same_rows(job.result(), full_recompute_df)


def test_single_historical_correction_rewrites_few_metric_rows(spark, inbox, tmp_path):
    job = MetricsRefresh(spark, tmp_path / "out")
    history = [
        (*row, parse_timestamp("2024-06-01"))
        for i in range(100)
        for row in make_price_rows(f"T{i}", range(1, 501))
    ]
    write_inbox_file(inbox, "daily_prices", history)
    job.run(inbox)
    write_inbox_file(
        inbox, "daily_prices", [(*history[10][:2], 7.0, parse_timestamp("2024-07-01"))]
    )
    assert (
        30
        <= count_rewritten_rows(job.metrics, lambda: job.run(inbox))
        < len(history) / 10
    )


def test_disk_usage_is_stable_across_identical_batches(spark, inbox, tmp_path):
    job = CountingJob(spark, tmp_path / "out")
    sizes = []
    for _ in range(2):
        for _ in range(10):
            write_inbox_file(inbox, "quote_ticks", [make_quote_row(1, "10:00", 1.0)])
        job.run(inbox, max_files=1)
        sizes.append(
            sum(
                path.stat().st_size
                for path in (tmp_path / "out" / "tallies").rglob("*")
            )
        )
    assert_same_rows(job.result(), [("AAA", 20)])
    assert sizes[1] <= 1.02 * sizes[0]


def test_out_of_order_files_do_not_drop_quotes(spark, inbox, tmp_path):
    job = IntradayBars(spark, tmp_path / "out")
    first_quote = make_quote_row(1, "10:30", 1.0)
    for quote in (
        first_quote,
        make_quote_row(2, "10:31", 2.0),
        make_quote_row(3, "10:00", 3.0, symbol="BBB"),
        first_quote,
    ):
        write_inbox_file(inbox, "quote_ticks", [quote])
        job.run(inbox)
    assert_same_rows(
        job.result().select("symbol", "close_price", "n_quotes"),
        [("AAA", 2.0, 2), ("BBB", 3.0, 1)],
    )


def test_bars_span_batches_and_ignore_redeliveries(spark, inbox, tmp_path):
    job = IntradayBars(spark, tmp_path / "out")
    old_quote = make_quote_row(1, "09:30", 5.0)
    recent_quote = make_quote_row(2, "15:01", 10.0)
    write_inbox_file(inbox, "quote_ticks", [old_quote, recent_quote])
    job.run(inbox)
    write_inbox_file(
        inbox,
        "quote_ticks",
        [
            old_quote,
            recent_quote,
            make_quote_row(3, "15:00", 12.0, 10),
            make_quote_row(4, "15:02", 99.0, 11),
        ],
    )
    for table in (job.bars, job.taken):
        with crash_before_commit(table):
            job.run(inbox)
    job.run(inbox)
    expected = [
        (parse_timestamp("2024-03-01 09:30"), 5.0, 5.0, 5.0, 5.0, 1),
        (parse_timestamp("2024-03-01 15:00"), 12.0, 12.0, 10.0, 10.0, 2),
    ]
    assert_same_rows(job.result().drop("symbol"), expected)


def test_bars_collect_dates_and_ids_in_at_most_one_scan(spark, tmp_path):
    job = IntradayBars(spark, tmp_path / "out")
    assert (
        count_batch_scans(
            job, [make_quote_row(1, "10:00", 1.0), make_quote_row(3, "10:01", 2.0)], 0
        )
        <= 3
    )
    assert (
        count_batch_scans(
            job, [make_quote_row(2, "10:02", 4.0), make_quote_row(4, "10:03", 3.0)], 1
        )
        <= 4
    )
    assert_same_rows(
        job.result(),
        [("AAA", parse_timestamp("2024-03-01 10:00"), 1.0, 4.0, 1.0, 3.0, 4)],
    )


def test_redelivered_quote_does_not_rewrite_its_date_partition(spark, inbox, tmp_path):
    job = IntradayBars(spark, tmp_path / "out")
    old_quote = make_quote_row(1, "23:59", 1.0)
    later_timestamp = parse_timestamp("2024-03-04 00:00")
    write_inbox_file(inbox, "quote_ticks", [old_quote])
    job.run(inbox)
    write_inbox_file(
        inbox,
        "quote_ticks",
        [old_quote, (2, "AAA", later_timestamp, 2.0, 1, later_timestamp)],
    )
    assert count_rewritten_rows(job.bars, lambda: job.run(inbox)) == 1
    assert_same_rows(
        job.result().select("close_price", "n_quotes"), [(1.0, 1), (2.0, 1)]
    )


def test_bars_handle_nulls_duplicate_ids_and_empty_batches(spark, inbox, tmp_path):
    job = IntradayBars(spark, tmp_path / "out")
    null_id_quote = make_quote_row(None, "10:02", 3.0)
    null_symbol_quote = make_quote_row(2, "10:00", 7.0, symbol=None)
    first_batch = [
        make_quote_row(1, "10:00", 1.0),
        make_quote_row(1, "10:01", 2.0),
        null_id_quote,
        null_id_quote,
        null_symbol_quote,
    ]
    last_batch = [
        make_quote_row(1, "10:03", 9.0),
        null_symbol_quote,
        make_quote_row(3, "10:01", 8.0, symbol=None),
        (4, "AAA", None, 9.0, None, None),
    ]
    for quotes in (
        [],
        first_batch,
        [],
        [null_id_quote],
        [null_symbol_quote],
        last_batch,
    ):
        write_inbox_file(inbox, "quote_ticks", quotes)
        job.run(inbox)
    expected = [("AAA", 1.0, 3.0, 1.0, 3.0, 4), (None, 7.0, 8.0, 7.0, 8.0, 2)]
    assert_same_rows(job.result().drop("window_start"), expected)


def test_archive_writes_each_quote_exactly_once_after_crash(spark, inbox, tmp_path):
    job = QuoteArchive(spark, tmp_path / "out")
    first_batch = [make_quote_row(5, "15:00", 10.0), make_quote_row(6, "15:30", None)]
    write_inbox_file(inbox, "quote_ticks", first_batch)
    job.run(inbox)
    write_inbox_file(
        inbox,
        "quote_ticks",
        [
            *first_batch,
            make_quote_row(1, "10:00", 7.0, 600),
            make_quote_row(7, "15:40", float("nan")),
        ],
    )
    with crash_before_commit(job.quarantine):
        job.run(inbox)
    job.run(inbox)
    assert_same_rows(
        job.result(), [("AAA", 2, 2, 1, parse_timestamp("2024-03-01 15:00"), 10.0)]
    )
    assert_same_rows(job.archive.read().select("tick_id"), [(1,), (5,)])
    assert_same_rows(job.quarantine.read().select("tick_id"), [(6,), (7,)])


def test_quote_summary_uses_one_scan_and_is_sized_by_symbol_count(spark, tmp_path):
    job = QuoteArchive(spark, tmp_path / "out")
    quotes = [
        make_quote_row(tick_id, "10:00", float(tick_id) if tick_id % 100 else None)
        for tick_id in range(3_000)
    ]
    assert round(count_batch_scans(job, quotes[:1_000], 0)) <= 4
    assert round(count_batch_scans(job, quotes[1_000:], 1)) <= 5
    assert_same_rows(
        job.result(),
        [("AAA", 2_970, 30, 0, parse_timestamp("2024-03-01 10:00"), 2_999.0)],
    )
    job.apply(
        make_df(
            spark,
            "quote_ticks",
            [
                make_quote_row(3_000 + n, "10:00", 1.0, symbol=f"S{n}")
                for n in range(20)
            ],
        ),
        2,
    )
    assert len(job.board.current().folders) == 1


def test_archive_handles_nulls_duplicate_ids_and_empty_batches(spark, inbox, tmp_path):
    job = QuoteArchive(spark, tmp_path / "out")
    null_price_quote = make_quote_row(1, "10:00", None, symbol=None)
    null_timestamp_quote = (3, "BBB", None, 5.0, None, None)
    second_batch = [
        make_quote_row(1, "10:00", 9.0),
        make_quote_row(2, "10:01", 1.0),
        make_quote_row(2, "10:02", 2.0, 11),
        null_timestamp_quote,
        null_timestamp_quote,
    ]
    last_batch = [
        null_price_quote,
        make_quote_row(2, "10:03", None),
        make_quote_row(None, "09:00", 3.0),
        make_quote_row(4, "10:04", float("inf")),
    ]
    for quotes in ([], [null_price_quote], second_batch, [], last_batch):
        write_inbox_file(inbox, "quote_ticks", quotes)
        job.run(inbox)
    expected_summary = [
        ("AAA", 3, 1, 1, parse_timestamp("2024-03-01 10:02"), 2.0),
        ("BBB", 1, 0, None, None, 5.0),
        (None, 0, 1, 0, None, None),
    ]
    assert_same_rows(job.result(), expected_summary)
    assert_same_rows(job.archive.read().select("tick_id"), [(2,), (2,), (3,), (None,)])
    assert_same_rows(job.quarantine.read().select("tick_id"), [(1,), (4,)])


def test_anchor_prices_persist_across_restarts_without_duplicate_alerts(
    spark, inbox, tmp_path
):
    first_batch = [
        make_quote_row(1, "10:00", 100.0),
        make_quote_row(2, "10:01", 105.0),
        make_quote_row(3, "10:05", 120.0),
        make_quote_row(4, "10:05", 110.0),
    ]
    write_inbox_file(inbox, "quote_ticks", first_batch)
    MoveAlerts(spark, tmp_path / "out").run(inbox)
    job = MoveAlerts(spark, tmp_path / "out")
    write_inbox_file(
        inbox,
        "quote_ticks",
        [
            first_batch[2],
            make_quote_row(5, "10:03", 1.0, 4),
            make_quote_row(6, "10:08", 115.0),
            make_quote_row(7, "10:09", 99.0),
        ],
    )
    with crash_before_commit(job.anchors):
        job.run(inbox)
    job.run(inbox)
    alerts_df = job.result().select("tick_id", "price", "anchor_price")
    assert_same_rows(
        alerts_df, [(3, 120.0, 100.0), (4, 110.0, 120.0), (7, 99.0, 110.0)]
    )


@pytest.mark.parametrize(
    ("n_quotes", "passes"), [(10, 2), (100, 4)], ids=["ordinary", "hot"]
)
def test_alerts_split_batch_once_and_compute_anchors_in_same_pass(
    spark, tmp_path, tiny_tasks, n_quotes, passes
):
    job = MoveAlerts(spark, tmp_path / "out")
    below_threshold_quotes = [
        make_quote_row(tick_id, "10:02", 111.0) for tick_id in range(3, n_quotes)
    ]
    quotes = [
        make_quote_row(1, "10:00", 100.0),
        make_quote_row(2, "10:01", 110.0),
        *below_threshold_quotes,
        make_quote_row(n_quotes, "10:30", 112.0),
    ]
    assert (
        count_batch_scans(
            job, [*quotes, make_quote_row(0, "10:00", 5.0, symbol="BBB")], 0
        )
        <= passes
    )
    assert_same_rows(job.result().select("tick_id", "anchor_price"), [(2, 100.0)])
    anchors_df = job.anchors.read().drop("published_at")
    assert_same_rows(
        anchors_df,
        [
            (n_quotes, "AAA", parse_timestamp("2024-03-01 10:30"), 110.0),
            (0, "BBB", quotes[0][2], 5.0),
        ],
    )


def test_alerts_handle_nulls_duplicates_and_empty_batches(spark, inbox, tmp_path):
    job = MoveAlerts(spark, tmp_path / "out")
    below_threshold_quote = make_quote_row(2, "10:30", 101.0)
    null_timestamp_quote = (3, "BBB", None, 50.0, None, None)
    first_batch = [
        make_quote_row(1, "10:00", 100.0),
        below_threshold_quote,
        below_threshold_quote,
        null_timestamp_quote,
        make_quote_row(4, "11:00", None),
    ]
    first_batch += [
        make_quote_row(5, "10:00", 10.0, symbol=None),
        make_quote_row(6, "10:01", 20.0, symbol=None),
    ]
    second_batch = [
        below_threshold_quote,
        make_quote_row(7, "10:20", 300.0, 20),
        make_quote_row(8, "10:45", 106.0),
        make_quote_row(9, "10:00", 60.0, symbol="BBB"),
    ]
    second_batch += [make_quote_row(10, "10:50", 40.0, symbol=None)]
    for quotes in ([], first_batch, [], second_batch):
        write_inbox_file(inbox, "quote_ticks", quotes)
        job.run(inbox)
    assert_same_rows(
        job.result().select("tick_id", "anchor_price"),
        [(6, 10.0), (8, 100.0), (9, 50.0)],
    )
    assert_same_rows(
        job.anchors.read().select("symbol", "price"), [("AAA", 106.0), ("BBB", 60.0)]
    )


def test_request_csvs_are_counted_exactly_once_and_invalid_input_is_quarantined(
    spark, inbox, tmp_path
):
    job = RequestCounts(spark, tmp_path / "out")
    csv_text = "Status,Borough,Complaint Type,Created Date\nOpen,EAST,Noise,2024-01-31 10:00:00\n"
    job.run(write_text_files(inbox, {"1.csv": csv_text, "2.csv": "Borough\nEAST\n"}))
    write_text_files(inbox, {"3.csv": csv_text + "Open,EAST,Noise,soon\n"})
    with crash_before_commit(job.unreadable_times):
        job.run(inbox)
    job.run(inbox)
    assert_same_rows(job.result(), [(date(2024, 1, 1), "EAST", "Noise", 2)])
    assert_same_rows(
        job.skipped_files.read(), [("2.csv", "Created Date,Complaint Type,Status")]
    )
    assert_same_rows(
        job.unreadable_times.read().select("file_path", "record_no"), [("3.csv", 2)]
    )


def test_newer_exports_retract_open_requests(spark, inbox, tmp_path):
    job = OpenRequests(spark, tmp_path / "out")
    write_inbox_file(
        inbox,
        "service_requests",
        [
            make_service_request_row(1, 2),
            make_service_request_row(2, 2),
            make_service_request_row(3, 2),
            make_service_request_row(4, 2, status="closed"),
        ],
    )
    job.run(inbox)
    assert_same_rows(job.result().select("borough", "n_open"), [("EAST", 3)])
    updates = [
        make_service_request_row(1, 3, status="CLOSED"),
        make_service_request_row(2, 3, borough="WEST"),
        make_service_request_row(3, 3, status=None),
        make_service_request_row(4, 1),
    ]
    write_inbox_file(inbox, "service_requests", updates)
    with crash_before_commit(job.open_counts):
        job.run(inbox)
    job.run(inbox)
    assert_same_rows(job.result().select("borough", "n_open"), [("WEST", 1)])


def test_job_resumes_streaming_after_backfill(spark, inbox, tmp_path):
    history_df = make_df(
        spark,
        "service_requests",
        [
            make_service_request_row(1, 1),
            make_service_request_row(2, 2),
            make_service_request_row(3, 3),
        ],
    )
    job = OpenRequests(spark, tmp_path / "out")
    backfill(job, history_df, "exported_at")
    write_inbox_file(
        inbox, "service_requests", [make_service_request_row(1, 4, status="Closed")]
    )
    streaming_query = job.start(inbox, every="1 second")
    streaming_query.processAllAvailable()
    streaming_query.stop()
    assert_same_rows(job.result().select("n_open"), [(2,)])


def test_late_rows_update_past_weekly_windows(spark, inbox, tmp_path):
    job = TrendingCategories(spark, tmp_path / "out")
    write_inbox_file(
        inbox,
        "service_requests",
        [
            make_service_request_row(request_id, 1, complaint_type=category)
            for request_id, category in enumerate("ABC")
        ],
    )
    job.run(inbox)
    for request_id in (8, 9):
        write_inbox_file(
            inbox,
            "service_requests",
            [make_service_request_row(request_id, 28, complaint_type="D")],
        )
    with crash_before_commit(job.leaders):
        job.run(inbox)
    job.run(inbox)
    top_categories = [(1, "D", 2), (2, "A", 1), (3, "B", 1)]
    assert_same_rows(
        job.result(),
        [
            (date(2024, 1, day), "EAST", *row)
            for day in range(1, 8)
            for row in top_categories
        ],
    )
