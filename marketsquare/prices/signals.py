"""Per-ticker time series signals. Every function takes the output of ``get_daily_closes`` and reuses its shuffle."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketsquare.functions.numeric import moving_stddev, simple_return
from marketsquare.prices.cleaning import ticker_window, with_returns
from marketsquare.prices.metrics import VOLATILITY_WINDOW, add_metrics
from marketsquare.prices.summary import RECENT_RETURN_ROWS

# Differences this small are treated as floating-point noise rather than price changes.
EPSILON = 1e-9

# Common stock split and reverse split ratios, as new shares per old share.
SPLIT_RATIOS = (
    1 / 20,
    1 / 10,
    1 / 5,
    1 / 4,
    1 / 3,
    1 / 2,
    3 / 2,
    2.0,
    3.0,
    4.0,
    5.0,
    10.0,
    20.0,
)
# On a log scale: the smallest move considered large, and the (min, max) tolerance around a split ratio.
LARGE_MOVE_THRESHOLD = 0.3
SPLIT_TOLERANCE = (0.02, 0.1)


def detect_stale_prices(closes: DataFrame, min_rows: int = 5) -> DataFrame:
    """Find runs of at least ``min_rows`` equal closes, which suggest a stale feed and understate volatility."""
    window = ticker_window()
    flagged = closes.withColumns(
        {
            "moved": F.col("close_price") != F.lag("close_price").over(window),
            "is_last": F.lead("trade_date").over(window).isNull(),
        }
    )
    return (
        flagged.withColumn("stretch", F.count_if("moved").over(window))
        .groupBy("ticker", "stretch")
        .agg(
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
            F.count("*").alias("n_rows"),
            F.max("close_price").alias("close_price"),
            F.bool_or("is_last").alias("ongoing"),
        )
        .filter(F.col("n_rows") >= min_rows)
        .drop("stretch")
    )


def detect_ma_crossovers(closes: DataFrame) -> DataFrame:
    """Find rows where the short moving average crosses the long one, with the five-row forward return."""
    window = ticker_window()
    ma_spread = F.col("ma_10") - F.col("ma_30")
    tolerance = EPSILON * F.col("ma_30")
    future_close = F.lead("close_price", RECENT_RETURN_ROWS).over(window)
    return (
        add_metrics(
            closes.withColumn(
                "next_return_5d", simple_return(future_close, F.col("close_price"))
            ),
            window,
        )
        .withColumn(
            "side",
            F.when(ma_spread > tolerance, "up").when(ma_spread < -tolerance, "down"),
        )
        .filter(F.isnotnull("side"))
        .withColumn("side_before", F.lag("side").over(window))
        .filter("side != side_before")
        .select("ticker", "trade_date", "side", "ma_10", "ma_30", "next_return_5d")
    )


def compute_max_drawdowns(closes: DataFrame) -> DataFrame:
    """Compute each ticker's maximum drawdown, with its peak, trough and recovery dates."""
    cumulative_window = ticker_window().rowsBetween(Window.unboundedPreceding, 0)
    close, date, high, max_drawdown = (
        F.col(name) for name in ("close_price", "trade_date", "high", "worst")
    )
    drawdown = F.struct(
        simple_return(close, high).alias("depth"), date.alias("trough"), high
    )
    return (
        closes.withColumn("high", F.max(close).over(cumulative_window))
        .withColumn(
            "worst",
            F.min(F.when(close < high, drawdown)).over(Window.partitionBy("ticker")),
        )
        .groupBy("ticker")
        .agg(
            F.coalesce(F.min(max_drawdown["depth"]), F.lit(0.0)).alias("max_drawdown"),
            F.max(
                F.when(
                    (date < max_drawdown["trough"]) & (close == max_drawdown["high"]),
                    date,
                )
            ).alias("peak_date"),
            F.min(max_drawdown["trough"]).alias("trough_date"),
            F.min(
                F.when(
                    (date > max_drawdown["trough"]) & (close >= max_drawdown["high"]),
                    date,
                )
            ).alias("recovery_date"),
        )
    )


def detect_return_spikes(closes: DataFrame, n_stddevs: float = 4.0) -> DataFrame:
    """Find returns whose magnitude exceeds ``n_stddevs`` times the standard deviation of the previous ten returns."""
    daily_return = F.col("pct_change")
    prior_stddev = F.col("prior_sd")
    return (
        with_returns(closes)
        .withColumn(
            "prior_sd",
            moving_stddev(daily_return, ticker_window(), VOLATILITY_WINDOW, shift=-1),
        )
        .filter(
            (prior_stddev > EPSILON) & (F.abs(daily_return) > n_stddevs * prior_stddev)
        )
        .select(
            "ticker",
            "trade_date",
            daily_return,
            prior_stddev,
            (daily_return / prior_stddev).alias("score"),
        )
    )


def adjust_for_splits(closes: DataFrame, n_stddevs: float = 4.0) -> DataFrame:
    """Detect stock splits and back-adjust earlier closes, so that returns do not count splits as losses.

    A split is a jump matching one of the ``SPLIT_RATIOS`` within ``n_stddevs`` times the ticker's typical daily move.
    The closes one row further out on each side must show the same ratio within twice that tolerance, which rules out
    bad ticks. ``split_ratio`` is null on other rows. A large jump that is neither a split nor a bad tick, such as a
    crash or a jump on the last row of a series, is flagged as ``doubtful`` and left unadjusted.
    """
    window = ticker_window()
    close = F.col("close_price")
    log_ratio = F.col("step")
    wide_log_ratio = F.col("wider_step")
    log_ratio_cols = {
        "step": F.ln(F.lag(close).over(window) / close),
        "wider_step": F.ln(F.lag(close, 2).over(window) / F.lead(close).over(window)),
    }
    is_large_move = F.abs(log_ratio) >= LARGE_MOVE_THRESHOLD
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rms_move = F.sqrt(
        F.avg(F.when(~is_large_move, log_ratio * log_ratio)).over(full_window)
    )
    tolerance = F.least(
        F.greatest(n_stddevs * rms_move, F.lit(SPLIT_TOLERANCE[0])),
        F.lit(SPLIT_TOLERANCE[1]),
    )

    def match_split_ratio(ratio: float) -> Column:
        residual = F.greatest(
            F.abs(log_ratio - math.log(ratio)),
            F.abs(wide_log_ratio - math.log(ratio)) / 2,
        )
        return F.when(
            wide_log_ratio.isNotNull() & (residual <= F.col("tolerance")), ratio
        )

    is_transient = F.abs(wide_log_ratio) < F.abs(log_ratio) / 2
    is_suspect = (
        F.when(is_transient | F.isnotnull("split_ratio"), False)
        .when(is_large_move, True)
        .otherwise(False)
    )
    future_window = (
        Window.partitionBy("ticker")
        .orderBy(F.desc("trade_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        closes.withColumns(log_ratio_cols)
        .withColumn("tolerance", tolerance)
        .withColumn("split_ratio", F.coalesce(*map(match_split_ratio, SPLIT_RATIOS)))
        .withColumn(
            "adjusted_close",
            close
            / F.coalesce(F.product("split_ratio").over(future_window), F.lit(1.0)),
        )
        .withColumn("doubtful", is_suspect)
        .drop(*log_ratio_cols, "tolerance")
    )


def forward_fill_closes(closes: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Forward-fill each ticker's close over its missing ``trading_days``, up to the last date of its series."""
    calendar = F.broadcast(trading_days.select("trade_date").distinct())
    fill_end_date = F.coalesce(
        F.lead("trade_date").over(ticker_window()) - 1, "trade_date"
    )
    return (
        closes.select(
            "ticker",
            "close_price",
            F.col("trade_date").alias("source_date"),
            fill_end_date.alias("until"),
        )
        .withColumn(
            "trade_date",
            F.explode(F.sequence(F.unix_date("source_date"), F.unix_date("until"))),
        )
        .withColumn("trade_date", F.date_from_unix_date("trade_date"))
        .join(calendar, "trade_date", "left_semi")
        .selectExpr(
            "ticker",
            "trade_date",
            "close_price",
            "source_date",
            "trade_date != source_date AS is_filled",
        )
    )


def compute_rolling_high_low(closes: DataFrame, days: int = 364) -> DataFrame:
    """Compute the highest and lowest close over the trailing ``days`` calendar days, and flag new highs and lows.

    Spark rescans a sliding frame for every row, so dates are bucketed into blocks of ``days`` days instead. A row's
    window is then a prefix of its own block plus a suffix of the previous one, each needing only a running min and max.
    """
    close = F.col("close_price")
    epoch_day = F.unix_date("trade_date")
    prefix_window = (
        Window.partitionBy("ticker", "block")
        .orderBy("offset")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    suffix_window = (
        Window.partitionBy("ticker", F.col("block") + F.col("lent"))
        .orderBy(F.desc("offset"), "lent")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prev_block_close = F.when(F.col("lent") == 1, close)
    prior_extremes = (
        closes.withColumns(
            {
                "block": F.floor(epoch_day / days),
                "offset": F.pmod(epoch_day, F.lit(days)),
            }
        )
        .withColumns(
            {
                "high": F.max(close).over(prefix_window),
                "low": F.min(close).over(prefix_window),
            }
        )
        .withColumn("lent", F.explode(F.lit([0, 1])))
        .withColumns(
            {
                "high": F.greatest("high", F.max(prev_block_close).over(suffix_window)),
                "low": F.least("low", F.min(prev_block_close).over(suffix_window)),
            }
        )
        .filter("lent = 0")
    )
    return prior_extremes.select(
        "ticker",
        "trade_date",
        close,
        F.greatest("high", close).alias("high_52w"),
        F.least("low", close).alias("low_52w"),
        F.coalesce(close > F.col("high"), F.lit(False)).alias("new_high"),
        F.coalesce(close < F.col("low"), F.lit(False)).alias("new_low"),
    )
