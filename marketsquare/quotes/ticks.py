"""Transformations of intraday quotes, including aggregation into bars.

Quotes are ordered by ``quote_time``, then ``tick_id``. A redelivered quote is an exact duplicate, so it cannot
change a first, last, minimum or maximum price; only counts and sums incur the cost of deduplication.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketsquare.functions.calendar import (
    INTERVALS,
    bar_start,
    clock_micros,
    day_of,
    seconds_between,
)
from marketsquare.functions.numeric import is_finite, is_positive
from marketsquare.operators.frequency import count_by
from marketsquare.operators.series import apply_series_window
from marketsquare.operators.skew import aggregate_with_shared_shuffle
from marketsquare.prices.metrics import METRICS_LOOKBACK_ROWS, add_metrics

QUOTE_COLUMNS = ("tick_id", "symbol", "quote_time", "price")
LATE_THRESHOLD_MINUTES = 10


def quote_struct() -> Column:
    """Return the quote as a struct that sorts by ``quote_time``, then ``tick_id``."""
    return F.struct("quote_time", "tick_id", "price")


def is_late(minutes: int = LATE_THRESHOLD_MINUTES) -> Column:
    """Return whether a quote was published more than ``minutes`` after its ``quote_time``."""
    return F.col("published_at") - F.col("quote_time") > F.expr(
        f"INTERVAL {minutes} MINUTES"
    )


def filter_finite_quotes(ticks: DataFrame) -> DataFrame:
    """Keep quotes with a finite price."""
    return ticks.filter(is_finite(F.col("price")))


def filter_positive_quotes(ticks: DataFrame) -> DataFrame:
    """Keep quotes with a finite, positive price."""
    return ticks.filter(is_positive(F.col("price")))


def get_closing_quotes(quotes: DataFrame) -> DataFrame:
    """Return a price table with the last price per symbol and day, and the day's row count as ``n_quotes``."""
    return quotes.groupBy(
        F.col("symbol").alias("ticker"), day_of(F.col("quote_time")).alias("trade_date")
    ).agg(
        F.max(quote_struct())["price"].alias("close_price"),
        F.count("*").alias("n_quotes"),
    )


def build_closing_bars(
    quotes: DataFrame, intervals: Sequence[str] = INTERVALS
) -> DataFrame:
    """Return each symbol's last price per day, week or month. ``close_date`` is the date of that quote."""
    return (
        get_closing_quotes(quotes)
        .withColumn("bar_interval", F.explode(F.lit(list(intervals))))
        .groupBy(
            F.col("ticker").alias("symbol"),
            "bar_interval",
            bar_start(F.col("trade_date"), F.col("bar_interval")).alias("bar_date"),
        )
        .agg(
            F.max_by("close_price", "trade_date").alias("close_price"),
            F.sum("n_quotes").alias("n_quotes"),
            F.max("trade_date").alias("close_date"),
        )
    )


def resample(ticks: DataFrame, intervals: Sequence[str] = INTERVALS) -> DataFrame:
    """Resample quotes to one close per symbol, interval and bar, with the bar's distinct quote count."""
    quotes = filter_finite_quotes(ticks).select(*QUOTE_COLUMNS)
    return aggregate_with_shared_shuffle(
        quotes, ["symbol"], lambda df: build_closing_bars(df.distinct(), intervals)
    ).drop("close_date")


def build_ohlc_bars(ticks: DataFrame) -> DataFrame:
    """Build daily OHLC bars with volume and volume-weighted average price (VWAP)."""
    positive_volume = F.when(F.col("volume") > 0, F.col("volume"))

    def aggregate_daily_bars(quotes: DataFrame) -> DataFrame:
        daily_groups = quotes.distinct().groupBy(
            "symbol", day_of(F.col("quote_time")).alias("bar_date")
        )
        return daily_groups.agg(
            F.min(quote_struct())["price"].alias("open_price"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            F.max(quote_struct())["price"].alias("close_price"),
            F.count("*").alias("n_quotes"),
            F.coalesce(F.sum(positive_volume), F.lit(0)).alias("volume"),
            (F.sum(positive_volume * F.col("price")) / F.sum(positive_volume)).alias(
                "vwap"
            ),
        )

    return aggregate_with_shared_shuffle(
        filter_positive_quotes(ticks).select(*QUOTE_COLUMNS, "volume"),
        ["symbol"],
        aggregate_daily_bars,
    )


def compute_tick_metrics(ticks: DataFrame) -> DataFrame:
    """Compute the report metrics for every quote, treating each symbol's quotes as one series across all days."""
    quotes = filter_finite_quotes(ticks).select(*QUOTE_COLUMNS)
    order_columns = ["quote_time", "tick_id"]
    add_price_metrics = partial(add_metrics, value="price")
    return apply_series_window(
        quotes,
        ["symbol"],
        order_columns,
        add_price_metrics,
        METRICS_LOOKBACK_ROWS,
        DataFrame.distinct,
    ).drop("series_pos")


def downsample_for_chart(ticks: DataFrame, width: int = 1_600) -> DataFrame:
    """Downsample to the first, last, lowest and highest quote per symbol and pixel column of a chart.

    A line through these points renders the same as one through all quotes (Jugel et al., "M4", 2014).
    """
    quotes = filter_finite_quotes(ticks)
    start_micros, end_micros = quotes.agg(
        clock_micros(F.min("quote_time")), clock_micros(F.max("quote_time"))
    ).first()
    span_micros = 1 if start_micros is None else end_micros - start_micros + 1
    overflow_safe_type = "bigint" if span_micros * width < 2**63 else "decimal(38,0)"
    elapsed_micros = (clock_micros(F.col("quote_time")) - (start_micros or 0)).cast(
        overflow_safe_type
    )
    pixel = F.call_function("div", elapsed_micros * width, F.lit(span_micros))

    def min_quote_by(value: Column) -> Column:
        return F.min(F.struct(value.alias("value"), quote_struct().alias("point")))[
            "point"
        ]

    price = F.col("price")
    m4_points = F.array(
        F.min(quote_struct()),
        F.max(quote_struct()),
        min_quote_by(price),
        min_quote_by(-price),
    )
    return (
        quotes.groupBy("symbol", pixel.alias("pixel"))
        .agg(m4_points.alias("chosen"))
        .select("symbol", "pixel", F.inline(F.array_distinct("chosen")))
        .select("tick_id", "symbol", "pixel", "quote_time", "price")
    )


def compute_feed_latency(ticks: DataFrame) -> DataFrame:
    """Compute late and redelivered quote counts, and the mean and maximum delay, per trading day."""
    delay_seconds = seconds_between(F.col("quote_time"), F.col("published_at")).cast(
        "double"
    )
    return (
        count_by(ticks, "tick_id", "quote_time", "published_at")
        .groupBy(day_of(F.col("quote_time")).alias("trade_date"))
        .agg(
            F.count("*").alias("n_quotes"),
            F.count_if(F.col("n") > 1).alias("n_redelivered"),
            F.count_if(is_late()).alias("n_late"),
            F.avg(delay_seconds).alias("mean_delay_seconds"),
            F.max(delay_seconds).alias("max_delay_seconds"),
        )
    )


def reconcile_closes(
    closes: DataFrame, ticks: DataFrame, tolerance: float = 0.0001
) -> DataFrame:
    """Count, per ticker, the days on which the stored and feed closes match, differ or exist in only one source."""
    feed_closes = get_closing_quotes(filter_positive_quotes(ticks)).withColumnRenamed(
        "close_price", "feed_close"
    )
    abs_diff = F.abs(F.col("close_price") - F.col("feed_close"))
    return (
        closes.join(feed_closes, ["ticker", "trade_date"], "full")
        .groupBy("ticker")
        .agg(
            F.count_if(abs_diff <= tolerance).alias("n_agree"),
            F.count_if(abs_diff > tolerance).alias("n_differ"),
            F.count_if(F.isnull("feed_close")).alias("n_store_only"),
            F.count_if(F.isnull("close_price")).alias("n_feed_only"),
            F.max(F.when(abs_diff > tolerance, abs_diff)).alias("max_gap"),
        )
    )
