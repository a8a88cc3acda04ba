"""Price queries over the ``daily_prices`` table and the ``price_files`` folder of a data directory."""

from pyspark.sql import DataFrame, SparkSession

from marketsquare.prices import (
    cleaning,
    files,
    market,
    metrics,
    pivot,
    signals,
    summary,
)
from marketsquare.prices.inputs import (
    BENCHMARK,
    DEFAULT_WATCHLIST,
    read_closes,
    read_prices,
)
from marketsquare.sources.csv_folder import read_folder
from marketsquare.sources.tables import read_table, table_path


def price_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which price files are loaded, why the others are skipped, and how many records are valid."""
    return files.audit_files(read_folder(spark, table_path(data_dir, "price_files")))


def scan_prices_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load prices only from files that have exact header names and no unparseable dates."""
    return files.load_prices_strict(
        read_folder(spark, table_path(data_dir, "price_files"))
    ).prices


def preview_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five stored prices, ordered by ticker and date."""
    return cleaning.preview(read_prices(spark, data_dir))


def duplicate_price_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the duplicate (ticker, date) keys that exclude tickers from the report."""
    return cleaning.find_duplicate_keys(read_prices(spark, data_dir))


def price_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentage change, 10- and 30-row moving averages and annualized volatility for every price row."""
    return metrics.compute_price_metrics(read_prices(spark, data_dir))


def interval_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the report's metrics on weekly and monthly closes."""
    return metrics.compute_interval_metrics(read_closes(spark, data_dir))


def ticker_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's total return, five-row return, latest volatility and last close."""
    return summary.summarize_prices(read_prices(spark, data_dir))


def summary_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the ticker summary as the text shown in the report."""
    return summary.format_summary(ticker_summary(spark, data_dir))


def return_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all tickers by total return, as in the report's bar chart."""
    return summary.rank_returns(
        summary.compute_total_returns(read_prices(spark, data_dir)).drop("n_rows")
    )


def return_color_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each ticker's total return to the red-yellow-green color scale."""
    return summary.add_return_colors(return_ranking(spark, data_dir)).drop("place")


def lookback_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's total return over every lookback period that a fetch supports."""
    return summary.compute_lookback_returns(read_prices(spark, data_dir))


def price_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the default watchlist's closes to one row per date and one column per ticker."""
    pivoted = pivot.pivot_closes(read_prices(spark, data_dir), DEFAULT_WATCHLIST)
    return pivoted.toDF(*(name.lower() for name in pivoted.columns))


def stale_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of five or more consecutive rows with an unchanged close."""
    return signals.detect_stale_prices(read_closes(spark, data_dir))


def moving_average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find crossovers of the 10- and 30-row moving averages, with the forward return after each."""
    return signals.detect_ma_crossovers(read_closes(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's largest peak-to-trough decline."""
    return signals.compute_max_drawdowns(read_closes(spark, data_dir))


def return_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily returns that are outliers relative to the ticker's recent volatility."""
    return signals.detect_return_spikes(read_closes(spark, data_dir))


def split_adjusted_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust every close for subsequent stock splits."""
    return signals.adjust_for_splits(read_closes(spark, data_dir))


def price_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align all series to a shared trading calendar, forward-filling missing closes."""
    raw_prices = read_table(spark, data_dir, "daily_prices")
    return signals.forward_fill_closes(
        cleaning.get_daily_closes(raw_prices),
        trading_days=cleaning.filter_positive_prices(raw_prices),
    )


def trailing_year_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every close with its 52-week high and low."""
    return signals.compute_rolling_high_low(read_closes(spark, data_dir))


def monthly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's monthly return, volatility and rank."""
    return market.compute_monthly_returns(read_closes(spark, data_dir))


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five gainers and top five losers for each day."""
    return market.find_top_movers(read_closes(spark, data_dir))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily market breadth statistics across all tickers."""
    return market.compute_market_breadth(read_closes(spark, data_dir))


def benchmark_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's beta, correlation and tracking error against the benchmark."""
    return market.compute_betas(read_closes(spark, data_dir), BENCHMARK)


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of daily returns per month, including the loss tail."""
    return market.compute_return_quantiles(read_closes(spark, data_dir))
