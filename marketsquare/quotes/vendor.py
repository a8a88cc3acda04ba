"""Fetch price histories from quotes that the vendor has already delivered."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketsquare.errors import InputError
from marketsquare.functions.calendar import (
    DEFAULT_INTERVAL,
    DEFAULT_LOOKBACK,
    INTERVALS,
    LOOKBACKS,
    day_of,
    period_start,
)
from marketsquare.functions.text import split_symbols
from marketsquare.quotes.ticks import build_closing_bars, filter_finite_quotes


def explode_ticker_lists(ticker_lists: DataFrame) -> DataFrame:
    """Explode the comma-separated ``tickers`` column into one ``ticker`` row per distinct symbol."""
    return ticker_lists.select(
        F.explode(split_symbols(F.col("tickers"))).alias("ticker")
    ).distinct()


def parse_ticker_input(spark: SparkSession, tickers: str | Iterable[str]) -> DataFrame:
    """Apply ``explode_ticker_lists`` to user input, given as a comma-separated string or an iterable of symbols."""
    ticker_text = tickers if isinstance(tickers, str) else ",".join(tickers)
    return explode_ticker_lists(
        spark.range(1).select(F.lit(ticker_text).alias("tickers"))
    )


def fetch_prices(
    quotes: DataFrame,
    tickers: DataFrame,
    period: str = DEFAULT_LOOKBACK,
    interval: str = DEFAULT_INTERVAL,
    as_of: date | None = None,
) -> DataFrame:
    """Return a price table of the requested tickers' closing bars, each dated on its first calendar day.

    The period ends on ``as_of``, which defaults to the date of the latest quote so that reruns are reproducible.
    """
    if period not in LOOKBACKS:
        raise InputError(
            f"Unknown period {period!r}; choose one of {', '.join(LOOKBACKS)}"
        )
    if interval not in INTERVALS:
        raise InputError(
            f"Unknown interval {interval!r}; choose one of {', '.join(INTERVALS)}"
        )
    last_day = F.lit(as_of or quotes.agg(day_of(F.max("quote_time"))).first()[0]).cast(
        "date"
    )
    start, end = (
        day.cast("timestamp_ntz")
        for day in (period_start(last_day, F.lit(period)), last_day + 1)
    )
    period_quotes = filter_finite_quotes(quotes).filter(
        (F.col("quote_time") >= start) & (F.col("quote_time") < end)
    )
    bars = build_closing_bars(period_quotes, [interval]).selectExpr(
        "bar_date AS trade_date", "symbol AS ticker", "close_price"
    )
    return bars.join(tickers, "ticker", "left_semi").select(bars.columns)
