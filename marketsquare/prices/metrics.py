"""Per-row metrics for the report: percentage change, two moving averages and rolling volatility."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from marketsquare.functions.calendar import bar_start
from marketsquare.functions.numeric import (
    TRADING_DAYS_PER_YEAR,
    annualize,
    moving_average,
    moving_stddev,
    pct_change,
)
from marketsquare.operators.series import apply_series_window
from marketsquare.prices.cleaning import SERIES_SORT_COLUMNS

# Window sizes are in rows, so calendar gaps do not shorten them.
SHORT_MA_WINDOW = 10
LONG_MA_WINDOW = 30
VOLATILITY_WINDOW = 10

METRIC_COLUMNS = ("pct_change", "ma_10", "ma_30", "vol_10")
METRICS_LOOKBACK_ROWS = max(LONG_MA_WINDOW - 1, VOLATILITY_WINDOW)


def add_metrics(
    rows: DataFrame,
    series: WindowSpec,
    value: str = "close_price",
    periods_per_year: float = TRADING_DAYS_PER_YEAR,
) -> DataFrame:
    """Add ``METRIC_COLUMNS`` for ``value`` over the ``series`` window. Each is null until its window is full."""
    close = F.col(value)
    base_metrics = {
        "pct_change": pct_change(close, series),
        "ma_10": moving_average(close, series, SHORT_MA_WINDOW),
    }

    # Spark re-aggregates a sliding frame for every row, so derive the long moving average from three short ones.
    offsets = range(SHORT_MA_WINDOW, LONG_MA_WINDOW, SHORT_MA_WINDOW)
    long_ma = sum(
        (F.lag("ma_10", offset).over(series) for offset in offsets), F.col("ma_10")
    ) / (len(offsets) + 1)
    volatility = annualize(
        moving_stddev(F.col("pct_change"), series, VOLATILITY_WINDOW), periods_per_year
    )
    return rows.withColumns(base_metrics).withColumns(
        {"ma_30": long_ma, "vol_10": volatility}
    )


def compute_price_metrics(prices: DataFrame) -> DataFrame:
    """Compute each price row's metrics and position in its ticker's series. Duplicate dates are allowed."""
    metrics = apply_series_window(
        prices, ["ticker"], SERIES_SORT_COLUMNS, add_metrics, METRICS_LOOKBACK_ROWS
    )
    return metrics.select(
        "ticker", "series_pos", "trade_date", "close_price", *METRIC_COLUMNS
    )


def compute_interval_metrics(
    closes: DataFrame,
    intervals: tuple[str, ...] = ("1wk", "1mo"),
    periods_per_year: float = TRADING_DAYS_PER_YEAR,
) -> DataFrame:
    """Resample to the last daily close of each week or month and compute the metrics.

    The report annualizes with 252 periods regardless of interval; pass 52 or 12 for a true annual figure.
    """
    bars = (
        closes.withColumn("bar_interval", F.explode(F.lit(list(intervals))))
        .groupBy(
            "ticker",
            "bar_interval",
            bar_start(F.col("trade_date"), F.col("bar_interval")).alias("bar_date"),
        )
        .agg(F.max_by("close_price", "trade_date").alias("close_price"))
    )
    window = Window.partitionBy("ticker", "bar_interval").orderBy("bar_date")
    return add_metrics(bars, window, periods_per_year=periods_per_year)
