"""Analyses of the ``quote_ticks``, ``downloads`` and ``fetch_runs`` tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from marketsquare.prices.cleaning import get_latest_closes
from marketsquare.prices.inputs import BENCHMARK, read_closes
from marketsquare.quotes import downloads, ticks, vendor, watchlists
from marketsquare.sources.tables import read_table


def _read_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quote_ticks")


def _read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fetch_runs")


def resample_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample quotes to daily, weekly and monthly closes per symbol."""
    return ticks.resample(_read_ticks(spark, data_dir))


def daily_ohlc_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate intraday quotes into daily OHLC bars."""
    return ticks.build_ohlc_bars(_read_ticks(spark, data_dir))


def tick_series_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price change, moving averages and volatility for every intraday quote."""
    return ticks.compute_tick_metrics(_read_ticks(spark, data_dir))


def trend_chart_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample quotes for a 1,600-pixel-wide trend chart, preserving highs and lows."""
    return ticks.downsample_for_chart(_read_ticks(spark, data_dir))


def feed_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily latency and redelivery statistics for the quote feed."""
    return ticks.compute_feed_latency(_read_ticks(spark, data_dir))


def scan_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch price histories with default options for every symbol requested by any run."""
    return vendor.fetch_prices(
        _read_ticks(spark, data_dir),
        vendor.explode_ticker_lists(_read_runs(spark, data_dir)),
    )


def store_feed_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored daily closes against the vendor's quotes for each ticker."""
    return ticks.reconcile_closes(
        get_latest_closes(read_table(spark, data_dir, "daily_prices")),
        _read_ticks(spark, data_dir),
    )


def download_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each vendor response was usable and how long it remained the stored history."""
    return downloads.audit_downloads(read_table(spark, data_dir, "downloads"))


def download_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find historical daily closes that the vendor restated between consecutive snapshots."""
    return downloads.find_restated_closes(
        read_table(spark, data_dir, "downloads"), _read_runs(spark, data_dir)
    )


def watchlist_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each run's user-entered ticker list into normalized symbols."""
    return watchlists.explode_run_symbols(_read_runs(spark, data_dir))


def watchlist_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each run's bars from the stored quotes."""
    return watchlists.get_bars_for_runs(
        _read_runs(spark, data_dir), _read_ticks(spark, data_dir)
    )


def missing_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each run's requested symbols that have no data."""
    return watchlists.find_symbols_without_data(
        _read_runs(spark, data_dir), _read_ticks(spark, data_dir)
    )


def quote_at_run_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest price available for each symbol at the start of each run, with its age."""
    return watchlists.get_quotes_as_of_run(
        _read_runs(spark, data_dir), _read_ticks(spark, data_dir)
    )


def watchlist_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the price trend chart data for each run."""
    return watchlists.build_price_trends(
        _read_runs(spark, data_dir), read_closes(spark, data_dir)
    )


def watchlist_return_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each run's symbols by total return over that run's period."""
    return watchlists.rank_within_runs(
        _read_runs(spark, data_dir), read_closes(spark, data_dir)
    )


def watchlist_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's watchlist, as an equal-weighted basket, with the benchmark."""
    return watchlists.compute_basket_performance(
        _read_runs(spark, data_dir), read_closes(spark, data_dir), BENCHMARK
    )
