"""Queries that run a streaming job on a data directory and return its main table after all input is processed."""

from pyspark.sql import DataFrame, SparkSession

from marketsquare.sources.tables import read_table, table_path
from marketsquare.storage.scratch import new_scratch_path
from marketsquare.streaming.alerts import MoveAlerts
from marketsquare.streaming.backfill import backfill
from marketsquare.streaming.complaints import (
    OpenRequests,
    RequestCounts,
    TrendingCategories,
)
from marketsquare.streaming.job import StreamJob
from marketsquare.streaming.prices import (
    MetricsRefresh,
    PriceFileLoader,
    SnapshotRefresh,
)
from marketsquare.streaming.quotes import IntradayBars, QuoteArchive

# A historical batch spans far more time than a live one, so its tables use wider date partitions.
HISTORY_PARTITION_DAYS = 91


def scheduled_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary of each ticker's latest vendor snapshot."""
    return _run_on_source_table(
        SnapshotRefresh(spark, _new_output_path(spark)), data_dir, "downloads"
    )


def stream_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's coverage and total return, updated incrementally from price files."""
    return _run_on_source_table(
        PriceFileLoader(spark, _new_output_path(spark)), data_dir, "price_files"
    )


def stream_price_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics table, updated incrementally from closes, late-arriving rows and corrections."""
    return _run_backfill(
        MetricsRefresh(spark, _new_output_path(spark)),
        data_dir,
        "daily_prices",
        "loaded_at",
    )


def stream_intraday_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five-minute bars built from quotes published within ten minutes of their event time."""
    job = IntradayBars(
        spark, _new_output_path(spark), partition_days=HISTORY_PARTITION_DAYS
    )
    return _run_backfill(job, data_dir, "quote_ticks", "published_at")


def stream_quote_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's archived, quarantined and late quote counts, along with its latest quote."""
    return _run_on_source_table(
        QuoteArchive(spark, _new_output_path(spark), HISTORY_PARTITION_DAYS),
        data_dir,
        "quote_ticks",
    )


def stream_move_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for every price move of more than five percent since a symbol's last alert."""
    return _run_backfill(
        MoveAlerts(spark, _new_output_path(spark)),
        data_dir,
        "quote_ticks",
        "published_at",
    )


def stream_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return request counts by month, borough and complaint type, updated incrementally from CSV downloads."""
    return _run_on_source_table(
        RequestCounts(spark, _new_output_path(spark)), data_dir, "request_files"
    )


def stream_open_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open requests by borough and complaint type, updated incrementally from the nightly exports."""
    return _run_on_source_table(
        OpenRequests(spark, _new_output_path(spark)), data_dir, "service_requests"
    )


def stream_trending_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each borough's top three complaint types for every one-week sliding window."""
    return _run_on_source_table(
        TrendingCategories(spark, _new_output_path(spark)), data_dir, "service_requests"
    )


def _new_output_path(spark: SparkSession) -> str:
    return new_scratch_path(spark, "stream")


def _run_on_source_table(job: StreamJob, data_dir: str, table: str) -> DataFrame:
    job.run(table_path(data_dir, table))
    return job.result()


def _run_backfill(
    job: StreamJob, data_dir: str, table: str, arrival_time_column: str
) -> DataFrame:
    backfill(job, read_table(job.spark, data_dir, table), arrival_time_column)
    return job.result()
