"""Per-ticker summaries: returns, latest volatility, ranking, colors and display formatting."""

from statistics import fmean

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from marketsquare.functions.calendar import LOOKBACKS, period_start
from marketsquare.functions.display import (
    format_percent,
    format_price,
    scale_color,
    scale_position,
)
from marketsquare.functions.numeric import pct_change, simple_return
from marketsquare.operators.ordering import add_global_row_number
from marketsquare.operators.series import apply_series_window
from marketsquare.prices.cleaning import SERIES_SORT_COLUMNS
from marketsquare.prices.metrics import METRICS_LOOKBACK_ROWS, add_metrics

RECENT_RETURN_ROWS = 5
SUMMARY_COLUMNS = ("total_return", "return_5d", "vol_10", "last_close")


def add_summary_inputs(rows: DataFrame, series: WindowSpec) -> DataFrame:
    """Add the metrics and the five-row return, which ``aggregate_summary`` takes from a ticker's latest rows."""
    recent_return = pct_change(F.col("close_price"), series, RECENT_RETURN_ROWS)
    return add_metrics(rows.withColumn("return_5d", recent_return), series)


def aggregate_summary(metrics: DataFrame, order_col: str, *keys: str) -> DataFrame:
    """Aggregate the output of ``add_summary_inputs`` to one row per key.

    ``order_col`` must order each series without ties. The volatility is the latest non-null value, which may come
    from an earlier row than the last after a close of zero.
    """
    last_close = F.max_by("close_price", order_col)
    total_return = F.when(
        F.count("*") >= 2, simple_return(last_close, F.min_by("close_price", order_col))
    )
    return metrics.groupBy(*keys).agg(
        total_return.alias("total_return"),
        F.max_by("return_5d", order_col).alias("return_5d"),
        F.max_by("vol_10", F.when(F.isnotnull("vol_10"), F.col(order_col))).alias(
            "vol_10"
        ),
        last_close.alias("last_close"),
    )


def summarize_prices(prices: DataFrame) -> DataFrame:
    """Compute each ticker's total and five-row returns, latest volatility and last close. Allows duplicate dates."""
    metrics = apply_series_window(
        prices,
        ["ticker"],
        SERIES_SORT_COLUMNS,
        add_summary_inputs,
        METRICS_LOOKBACK_ROWS,
    )
    return aggregate_summary(metrics, "series_pos", "ticker")


def format_summary(summary: DataFrame) -> DataFrame:
    """Format the summary for display, using percentages and prices with thousands separators."""
    percent_cols = {
        name: format_percent(F.col(name))
        for name in ("total_return", "return_5d", "vol_10")
    }
    return summary.withColumns(
        {**percent_cols, "last_close": format_price(F.col("last_close"))}
    )


def get_series_endpoints(prices: DataFrame, *keys: Column | str) -> DataFrame:
    """Return ``n_rows`` and the ``first`` and ``last`` date and close per key, shuffling only partial aggregates."""
    observation = F.struct(*SERIES_SORT_COLUMNS)
    return prices.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        F.min(observation).alias("first"),
        F.max(observation).alias("last"),
    )


def merge_endpoint_aggs() -> list[Column]:
    """Return aggregate expressions that merge ``get_series_endpoints`` results across segments of a series."""
    return [
        F.sum("n_rows").alias("n_rows"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    ]


def total_return_from_endpoints() -> Column:
    """Compute ``total_return`` from ``get_series_endpoints`` output; null for a single row or a first close of zero."""
    total_return = simple_return(F.col("last.close_price"), F.col("first.close_price"))
    return F.when(F.col("n_rows") >= 2, total_return).alias("total_return")


def compute_total_returns(prices: DataFrame, min_rows: int = 1) -> DataFrame:
    """Compute ``n_rows`` and ``total_return`` for each ticker with at least ``min_rows`` rows."""
    endpoints = get_series_endpoints(prices, "ticker").filter(
        F.col("n_rows") >= min_rows
    )
    return endpoints.select("ticker", "n_rows", total_return_from_endpoints())


def rank_returns(returns: DataFrame) -> DataFrame:
    """Add each ticker's rank as ``place``, ordered by total return descending with nulls last."""
    return add_global_row_number(
        returns,
        [F.desc_nulls_last("total_return"), F.asc_nulls_last("ticker")],
        "place",
    )


def add_return_colors(ranked: DataFrame) -> DataFrame:
    """Add ``scale_pos`` and ``color`` to ``rank_returns`` output, on a scale anchored at the min, median and max.

    The exact median is taken from the middle ranks to avoid sorting the returns again.
    """
    total_return = F.col("total_return")
    count, low, high = ranked.agg(
        F.count(total_return), F.min(total_return), F.max(total_return)
    ).first()
    is_median_rank = F.col("place").between((count + 1) // 2, (count + 2) // 2)
    median = (
        fmean(row.total_return for row in ranked.filter(is_median_rank).collect())
        if count
        else None
    )

    position = scale_position(
        total_return, *(F.lit(anchor).cast("double") for anchor in (low, median, high))
    )
    return ranked.withColumn("scale_pos", position).withColumn(
        "color", scale_color(F.col("scale_pos"))
    )


def compute_lookback_returns(prices: DataFrame) -> DataFrame:
    """Compute each ticker's total return over every lookback period, all ending on the table's latest date.

    The periods are nested, so each row is aggregated once, into the shortest period that contains it, and the
    longer periods are rolled up from those partial aggregates.
    """
    start_dates = prices.agg(
        *(period_start(F.max("trade_date"), F.lit(name)) for name in LOOKBACKS[:-1])
    ).first()
    shortest_index = sum(
        (F.col("trade_date") < start_date).cast("int") for start_date in start_dates
    )
    enclosing_periods = F.slice(
        F.lit(list(LOOKBACKS)), F.col("shortest") + 1, len(LOOKBACKS)
    )
    return (
        get_series_endpoints(prices, "ticker", shortest_index.alias("shortest"))
        .withColumn("lookback", F.explode(enclosing_periods))
        .groupBy("ticker", "lookback")
        .agg(*merge_endpoint_aggs())
        .select(
            "ticker",
            "lookback",
            "n_rows",
            F.col("first.trade_date").alias("first_date"),
            F.col("last.trade_date").alias("last_date"),
            total_return_from_endpoints(),
        )
    )
