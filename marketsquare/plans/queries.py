"""Run the batch jobs against a data directory. Each writes to a new scratch path and returns its main result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketsquare.functions.calendar import clock_micros
from marketsquare.plans import (
    ingest,
    price_exports,
    price_folder,
    price_report,
    request_log,
)
from marketsquare.plans.price_stores import CloseStore, TickerStore
from marketsquare.prices.headings import from_display_names
from marketsquare.prices.inputs import read_closes, read_prices
from marketsquare.prices.summary import SUMMARY_COLUMNS
from marketsquare.quotes.ticks import get_closing_quotes, filter_positive_quotes
from marketsquare.quotes.vendor import explode_ticker_lists
from marketsquare.sources.tables import read_table, table_path
from marketsquare.storage.scratch import new_scratch_path


def price_folder_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the folder of raw price files into one typed price table."""
    folder = table_path(data_dir, "price_files")
    output = new_scratch_path(spark, "prices")
    return price_folder.load_price_folder(spark, folder, output).read("Prices")


def price_record_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the price records dropped during loading, with their source location and rejection reason."""
    folder = table_path(data_dir, "price_files")
    output = new_scratch_path(spark, "price-rejects")
    return price_folder.quarantine_price_records(spark, folder, output).read("Rejects")


def strict_return_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the well-formed price files and rank their tickers by total return."""
    folder = table_path(data_dir, "price_files")
    output = new_scratch_path(spark, "exploration")
    return price_folder.explore_price_folder(spark, folder, output).read(
        "ReturnRanking"
    )


def price_report_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the full report from the price files and return its summary."""
    folder = table_path(data_dir, "price_files")
    output = new_scratch_path(spark, "price-report")
    return from_display_names(
        price_report.build_price_report(spark, folder, output).read("Summary")
    )


def report_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three report tables from the price store and return their manifest."""
    prices_df = read_prices(spark, data_dir)
    output = new_scratch_path(spark, "price-report")
    return (
        price_report.publish_price_report(prices_df, output, charts=False)
        .read("Manifest")
        .drop("title")
    )


def sorted_price_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all valid prices as CSV, globally sorted by ticker and date, and return the numbered rows."""
    return price_exports.export_sorted(
        read_prices(spark, data_dir), new_scratch_path(spark, "sorted-prices")
    )


def price_pivot_all_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the closes pivoted to a row per date and a column per stored ticker, and return the sheets' rows."""
    return price_exports.export_wide(
        read_prices(spark, data_dir), new_scratch_path(spark, "wide-prices")
    ).rows


def normalize_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise vendor responses with differing schemas into date, ticker and close rows."""
    downloads_df = read_table(spark, data_dir, "downloads")
    output = new_scratch_path(spark, "bars")
    return ingest.publish_normalized_downloads(downloads_df, output).read("Bars")


def ticker_store_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the prices into a CSV store, replace the downloaded tickers' histories, and return the store's contents."""
    store = TickerStore(spark, new_scratch_path(spark, "ticker-store"))
    store.reset(read_prices(spark, data_dir).filter("ticker != ''"))
    store.apply_downloads(read_table(spark, data_dir, "downloads"))
    return store.read()


def ingest_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh every ticker requested by any fetch run, then summarise all stored tickers."""
    store = TickerStore(spark, new_scratch_path(spark, "ticker-store"), "parquet")
    store.reset(read_prices(spark, data_dir))
    quotes_df = read_table(spark, data_dir, "quote_ticks")
    tickers_df = explode_ticker_lists(read_table(spark, data_dir, "fetch_runs"))
    result = ingest.fetch_and_report(
        quotes_df, tickers_df, store, new_scratch_path(spark, "price-report")
    )
    return (
        from_display_names(result.report.read("Summary"))
        .join(result.refreshed.withColumn("fetched", F.lit(True)), "ticker", "left")
        .select("ticker", F.isnotnull("fetched").alias("refreshed"), *SUMMARY_COLUMNS)
    )


def daily_close_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's daily closes into a store of the daily prices, and return each row with its outcome."""
    store = CloseStore(spark, new_scratch_path(spark, "close-store"))
    store.upsert(read_closes(spark, data_dir))
    store.upsert(
        get_closing_quotes(
            filter_positive_quotes(read_table(spark, data_dir, "quote_ticks"))
        )
    )
    return store.read()


def request_log_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV complaint log into a typed table of its four relevant columns and the month."""
    folder = table_path(data_dir, "request_files")
    output = new_scratch_path(spark, "requests")
    return request_log.load_request_log(spark, folder, output).read("Requests")


def request_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the complaint report from the CSV log and return the union of its four tables."""
    folder = table_path(data_dir, "request_files")
    output = new_scratch_path(spark, "complaint-report")
    return request_log.union_report_sections(
        request_log.build_request_report(spark, folder, output)
    )


def request_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the log rows dropped during cleaning, with their rejection reason."""
    log_df = read_table(spark, data_dir, "service_requests")
    output = new_scratch_path(spark, "request-rejects")
    return request_log.quarantine_requests(log_df, output).read("Rejects")


def request_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the earlier half of the nightly exports, upsert the later half, and return the current state."""
    log_df = read_table(spark, data_dir, "service_requests")
    exported_micros = clock_micros(F.col("exported_at"))
    (median_micros,) = log_df.agg(
        F.percentile_approx(exported_micros, 0.5, 100)
    ).first()
    store = request_log.RequestStore(spark, new_scratch_path(spark, "request-store"))
    store.merge(log_df.filter(exported_micros <= median_micros))
    store.merge(log_df.filter(exported_micros > median_micros))
    return store.read()
