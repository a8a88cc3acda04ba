"""Query entry points that run the models on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from marketsquare.complaints.inputs import read_counts, read_current_requests
from marketsquare.models import (
    complaint_forecasts,
    correlation,
    peers,
    price_forecasts,
    profiles,
    trends,
    volatility,
    volumes,
)
from marketsquare.prices.inputs import read_closes
from marketsquare.sources.tables import read_table


def exponential_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 10- and 30-row exponential moving averages of each ticker's close."""
    return trends.add_exponential_averages(read_closes(spark, data_dir))


def price_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each ticker's growth trend and compare its latest close with the trend."""
    return trends.fit_growth_trends(read_closes(spark, data_dir))


def clipped_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's volatility, excluding outliers such as bad ticks and stock splits."""
    return volatility.compute_clipped_volatility(read_closes(spark, data_dir))


def volatility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each ticker's trading days as calm or turbulent."""
    return volatility.label_regimes(read_closes(spark, data_dir))


def watchlist_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of each pair of tickers that share a watchlist."""
    return correlation.compute_pairwise_correlations(
        read_table(spark, data_dir, "fetch_runs"), read_closes(spark, data_dir)
    )


def correlation_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group watchlist tickers that are linked by correlation, directly or transitively."""
    return correlation.cluster_correlated_symbols(
        read_table(spark, data_dir, "fetch_runs"), read_closes(spark, data_dir)
    )


def market_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's loading on the first principal component of all tickers' returns."""
    return profiles.compute_factor_loadings(read_closes(spark, data_dir))


def approx_correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ticker's five approximate nearest neighbors by return similarity."""
    return peers.find_similar_tickers(read_closes(spark, data_dir))


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast volatility over the next ten rows for each recent close."""
    return price_forecasts.forecast_volatility(read_closes(spark, data_dir))


def next_move_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each recent close is followed by a higher one, using report metrics as features."""
    return price_forecasts.score_next_moves(read_closes(spark, data_dir))


def ticker_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all tickers into five groups by return and risk."""
    return price_forecasts.cluster_tickers(read_closes(spark, data_dir))


def request_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast monthly complaint counts by borough and type, three months ahead."""
    counts = read_counts(spark, data_dir, "borough", "complaint_type", "month_start")
    return volumes.forecast_volumes(counts)


def slow_request_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each recent request takes over a week, using features known at intake."""
    return complaint_forecasts.score_slow_requests(
        read_current_requests(spark, data_dir, "closed_date", "agency")
    )


def complaint_type_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict complaint types from callers' free text, so that requests with a missing type can be counted."""
    return complaint_forecasts.predict_complaint_types(
        read_table(spark, data_dir, "service_requests")
    )
