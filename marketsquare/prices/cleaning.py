"""The two cleaned views of the price store that the analyses build on.

``valid_prices`` keeps every row usable in calculations, including duplicates, so the row count per ticker
is unbounded. ``get_daily_closes`` deduplicates to one close per ticker and day. Each series is then bounded by the
number of calendar days, so downstream code can safely use a plain window partitioned by ticker.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from marketsquare.functions.numeric import is_finite, is_positive, pct_change
from marketsquare.operators.skew import aggregate_with_shared_shuffle, split_hot_keys

PRICE_COLUMNS = ("trade_date", "ticker", "close_price")
PREVIEW_ROWS = 5

# The close breaks ties between duplicate dates, so that results do not depend on input order.
SERIES_SORT_COLUMNS = ("trade_date", "close_price")


def price_sort_order() -> list[Column | str]:
    """Return the global sort order of a price table: ticker (nulls last), then date and close."""
    return [F.asc_nulls_last("ticker"), *SERIES_SORT_COLUMNS]


def ticker_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by date, for tables with one row per ticker and day."""
    return Window.partitionBy("ticker").orderBy("trade_date")


def valid_prices(raw_df: DataFrame) -> DataFrame:
    """Keep rows with a date and a finite close, including duplicates, null tickers and non-positive closes."""
    return raw_df.filter(
        F.isnotnull("trade_date") & is_finite(F.col("close_price"))
    ).select(*PRICE_COLUMNS)


def filter_positive_prices(raw_df: DataFrame) -> DataFrame:
    """Keep rows with a ticker, a date and a finite, positive close."""
    return raw_df.filter(
        F.isnotnull("ticker")
        & F.isnotnull("trade_date")
        & is_positive(F.col("close_price"))
    )


def get_latest_closes(raw_df: DataFrame) -> DataFrame:
    """Return the last-loaded positive close and its ``loaded_at`` per ticker and day; ties keep the highest close."""
    return (
        filter_positive_prices(raw_df)
        .groupBy("ticker", "trade_date")
        .agg(F.max(F.struct("loaded_at", "close_price")).alias("latest"))
        .select("ticker", "trade_date", "latest.close_price", "latest.loaded_at")
    )


def get_daily_closes(raw_df: DataFrame) -> DataFrame:
    """Return the closes of ``get_latest_closes``, partitioned by ticker and sorted by date in a single shuffle.

    Downstream windows and aggregations by ticker need no further shuffle or sort. Only hot tickers, which have too
    many rows for one task, are pre-aggregated.
    """
    prices_df, hot_df = split_hot_keys(
        filter_positive_prices(raw_df), ["ticker"], raw_df.select("ticker")
    )
    if hot_df is not None:
        prices_df = prices_df.unionByName(
            get_latest_closes(hot_df), allowMissingColumns=True
        )
    dedup_window = Window.partitionBy("ticker").orderBy(
        "trade_date", "loaded_at", "close_price"
    )
    return (
        prices_df.withColumn("next_date", F.lead("trade_date").over(dedup_window))
        .filter("trade_date IS DISTINCT FROM next_date")
        .select("ticker", "trade_date", "close_price")
    )


def with_returns(closes: DataFrame) -> DataFrame:
    """Add ``pct_change``, the return since the ticker's previous close, to a table of daily closes."""
    return closes.withColumn(
        "pct_change", pct_change(F.col("close_price"), ticker_window())
    )


def compute_daily_returns(closes: DataFrame) -> DataFrame:
    """Like ``with_returns``, but drop each ticker's first row, which has no return."""
    return with_returns(closes).filter(F.isnotnull("pct_change"))


def price_cells(prices: DataFrame) -> DataFrame:
    """Aggregate to one row per ticker and day, with its ``n_rows``. The close is null for duplicate keys."""
    return prices.groupBy("ticker", "trade_date").agg(
        F.when(F.count("*") == 1, F.max("close_price")).alias("close_price"),
        F.count("*").alias("n_rows"),
    )


def find_duplicate_keys(prices: DataFrame) -> DataFrame:
    """Return the ticker and date pairs that occur more than once, with the range of their closes."""

    def aggregate_closes(df: DataFrame) -> DataFrame:
        return df.groupBy("ticker", "trade_date").agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("close_price").alias("n_closes"),
            F.min("close_price").alias("low_close"),
            F.max("close_price").alias("high_close"),
        )

    return aggregate_with_shared_shuffle(prices, ["ticker"], aggregate_closes).filter(
        "n_rows > 1"
    )


def preview(prices: DataFrame, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``num_rows`` prices by ticker and date, without a full sort of the table."""
    return prices.orderBy(*price_sort_order()).limit(num_rows)
