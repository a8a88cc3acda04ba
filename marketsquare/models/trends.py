"""Exponential moving averages and growth trends per ticker, computed from the output of ``get_daily_closes``."""

from collections.abc import Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketsquare.models.packed import (
    flatten_values,
    map_slices,
    pack_series,
    unflatten_values,
    unpack_series,
)
from marketsquare.prices.metrics import LONG_MA_WINDOW, SHORT_MA_WINDOW

DAYS_PER_YEAR = 365.25


def add_exponential_averages(
    closes: DataFrame, spans: Sequence[int] = (SHORT_MA_WINDOW, LONG_MA_WINDOW)
) -> DataFrame:
    """Add an exponential moving average column ``ema_<span>`` for each span.

    Each average is initialized to the first close and uses a smoothing factor of 2 / (span + 1).
    The recurrence depends on every preceding row, so it cannot be expressed as a window frame.
    """
    ema_spans = {f"ema_{span}": span for span in spans}

    def compute_emas(batch: pa.RecordBatch) -> dict:
        values, ticker_idx = flatten_values(batch)
        grouped = pd.Series(values).groupby(ticker_idx)
        emas = {
            name: grouped.ewm(span=span, adjust=False).mean().to_numpy()
            for name, span in ema_spans.items()
        }
        return dict(zip(batch.column_names, batch.columns)) | {
            name: unflatten_values(batch, emas[name]) for name in ema_spans
        }

    schema = "ticker string, dates array<date>, " + ", ".join(
        f"{name} array<double>" for name in ("values", *ema_spans)
    )
    ema_df = map_slices(pack_series(closes, "close_price"), compute_emas, schema)
    return unpack_series(
        ema_df, close_price="values", **{name: name for name in ema_spans}
    )


def fit_growth_trends(closes: DataFrame, min_rows: int = 30) -> DataFrame:
    """Regress log close on time in years per ticker, and compute the ratio of the latest close to the trend."""
    years = F.unix_date("trade_date") / DAYS_PER_YEAR
    log_close = F.log("close_price")
    slope = F.try_divide(F.covar_pop(years, log_close), F.var_pop(years))
    trend_close = F.exp(F.avg(log_close) + slope * (F.max(years) - F.avg(years)))
    has_variance = F.min("close_price") < F.max("close_price")
    return (
        closes.groupBy("ticker")
        .agg(
            F.count("*").alias("n_rows"),
            F.when(has_variance, slope).otherwise(0.0).alias("growth_rate"),
            F.when(has_variance, trend_close)
            .otherwise(F.max("close_price"))
            .alias("trend_close"),
            F.max_by("close_price", "trade_date").alias("close_to_trend"),
            F.when(
                has_variance,
                F.try_divide(
                    slope * F.covar_pop(years, log_close), F.var_pop(log_close)
                ),
            ).alias("r_squared"),
        )
        .where(F.col("n_rows") >= min_rows)
        .withColumn("close_to_trend", F.col("close_to_trend") / F.col("trend_close"))
    )
