"""Cross-sectional analytics over all tickers. Every function takes the output of ``get_daily_closes``.

Each day or month has rows for every ticker, so these groups are never processed entirely in a single task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketsquare.functions.calendar import month_start
from marketsquare.functions.numeric import annualize, simple_return
from marketsquare.operators.frequency import top_per_group
from marketsquare.operators.ordering import exact_quantiles, add_group_row_number
from marketsquare.operators.sketches import approximate_quantiles
from marketsquare.prices.cleaning import (
    ticker_window,
    compute_daily_returns,
    with_returns,
)
from marketsquare.prices.metrics import add_metrics
from marketsquare.prices.signals import EPSILON

RETURN_QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def compute_monthly_returns(closes: DataFrame) -> DataFrame:
    """Compute each ticker's return and volatility per calendar month, and its rank by return in that month."""
    window = Window.partitionBy("ticker").orderBy("month_start")
    is_consecutive = F.lag("month_start").over(window) == F.add_months(
        "month_start", -1
    )
    month_return = F.when(
        is_consecutive,
        simple_return(F.col("last_close"), F.lag("last_close").over(window)),
    )
    monthly = (
        with_returns(closes)
        .groupBy("ticker", month_start(F.col("trade_date")).alias("month_start"))
        .agg(
            F.max_by("close_price", "trade_date").alias("last_close"),
            annualize(F.stddev_samp("pct_change")).alias("volatility"),
        )
        .select(
            "ticker", "month_start", month_return.alias("month_return"), "volatility"
        )
    )
    ranked = add_group_row_number(
        monthly, ["month_start"], [F.desc_nulls_last("month_return"), "ticker"], "place"
    )
    return ranked.withColumn(
        "place", F.when(F.isnotnull("month_return"), F.col("place"))
    )


def find_top_movers(closes: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` gainers and top ``k`` losers for each day."""
    returns = (
        with_returns(closes)
        .filter("pct_change != 0")
        .withColumn("side", F.when(F.col("pct_change") > 0, "gain").otherwise("loss"))
    )
    top_movers = top_per_group(
        returns, ["trade_date", "side"], [F.abs("pct_change").desc(), "ticker"], k
    )
    return top_movers.select(
        "trade_date", "side", "place", "ticker", "close_price", "pct_change"
    )


def compute_market_breadth(closes: DataFrame) -> DataFrame:
    """Count daily advancers, decliners and tickers above ``ma_30``, and compound the median return into an index."""
    is_above_ma = F.col("close_price") > F.col("ma_30") * (1 + EPSILON)
    returns = add_metrics(closes, ticker_window()).select(
        "trade_date", "pct_change", is_above_ma.alias("is_above")
    )
    count_aggs = [
        F.count("*").alias("n_tickers"),
        F.count_if(F.col("pct_change") > 0).alias("n_up"),
        F.count_if(F.col("pct_change") < 0).alias("n_down"),
        F.count_if("is_above").alias("n_above_ma_30"),
    ]
    daily_stats = exact_quantiles(
        returns, ["trade_date"], "pct_change", {"median_return": 0.5}, also=count_aggs
    )
    # An unpartitioned window is safe here because the data is already aggregated to one row per day.
    cumulative_window = Window.orderBy("trade_date").rowsBetween(
        Window.unboundedPreceding, 0
    )
    growth_factor = F.product(1 + F.coalesce("median_return", F.lit(0.0))).over(
        cumulative_window
    )
    return daily_stats.withColumn("index_level", 100 * growth_factor)


def compute_betas(closes: DataFrame, benchmark: str, min_days: int = 30) -> DataFrame:
    """Compute beta, correlation and tracking error against the benchmark, broadcasting its one row per day."""
    market_returns = compute_daily_returns(
        closes.filter(F.col("ticker") == benchmark)
    ).select("trade_date", F.col("pct_change").alias("market_change"))
    asset_return = F.col("pct_change")
    market_return = F.col("market_change")
    covariance = F.covar_samp(asset_return, market_return)
    market_varies = F.min(market_return) < F.max(market_return)
    asset_varies = F.min(asset_return) < F.max(asset_return)
    correlation = F.try_divide(
        covariance, F.stddev_samp(asset_return) * F.stddev_samp(market_return)
    )
    return (
        compute_daily_returns(closes)
        .join(F.broadcast(market_returns), "trade_date")
        .groupBy("ticker")
        .agg(
            F.count("*").alias("n_days"),
            F.when(
                market_varies, F.try_divide(covariance, F.var_samp(market_return))
            ).alias("beta"),
            F.when(market_varies & asset_varies, correlation).alias("correlation"),
            annualize(F.stddev_samp(asset_return - market_return)).alias(
                "tracking_error"
            ),
        )
        .filter(F.col("n_days") >= min_days)
    )


def compute_return_quantiles(closes: DataFrame) -> DataFrame:
    """Compute approximate quantiles of daily returns per month, across all tickers."""
    returns = compute_daily_returns(closes).withColumn(
        "month_start", month_start(F.col("trade_date"))
    )
    return approximate_quantiles(
        returns, ["month_start"], "pct_change", RETURN_QUANTILES
    )
