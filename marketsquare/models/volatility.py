"""Sigma-clipped volatility and volatility regime detection, computed from the output of ``get_daily_closes``."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketsquare.functions.numeric import annualize
from marketsquare.models.packed import (
    flatten_values,
    map_slices,
    pack_series,
    unflatten_values,
    unpack_series,
)
from marketsquare.prices.cleaning import compute_daily_returns, with_returns

# Prior mean regime duration in rows. The prior carries the weight of two observed regimes.
EXPECTED_REGIME_ROWS = 20
# Cap returns at this multiple of the median non-zero absolute return, so one bad tick cannot form its own regime.
MAX_STANDARDIZED_RETURN = 8.0


def compute_clipped_volatility(
    closes: DataFrame, num_stddevs: float = 3.0
) -> DataFrame:
    """Compute each ticker's volatility before and after sigma clipping, repeated until no outliers remain."""

    def sigma_clip(batch: pa.RecordBatch) -> dict:
        values, ticker_idx = flatten_values(batch)
        num_removed = np.zeros(len(batch), int)
        num_rounds = np.zeros(len(batch), int)
        stddev = np.zeros(len(batch))
        while len(values):
            count = np.bincount(ticker_idx)[ticker_idx]
            abs_deviation = np.abs(
                values - np.bincount(ticker_idx, values)[ticker_idx] / count
            )
            stddev[ticker_idx] = np.sqrt(
                np.bincount(ticker_idx, abs_deviation**2)[ticker_idx] / (count - 1)
            )
            is_outlier = abs_deviation > num_stddevs * stddev[ticker_idx] + 1e-12
            outlier_counts = np.bincount(ticker_idx[is_outlier], minlength=len(batch))
            num_removed += outlier_counts
            num_rounds += outlier_counts > 0
            is_active = (outlier_counts[ticker_idx] > 0) & ~is_outlier
            values = values[is_active]
            ticker_idx = ticker_idx[is_active]
        passthrough_cols = {
            name: batch[name] for name in ("ticker", "n_returns", "raw")
        }
        return passthrough_cols | {
            "n_removed": num_removed,
            "n_rounds": num_rounds,
            "clipped": stddev,
        }

    agg_exprs = F.count("*").alias("n_returns"), F.stddev_samp("pct_change").alias(
        "raw"
    )
    packed_df = (
        pack_series(compute_daily_returns(closes), "pct_change", *agg_exprs)
        .filter("n_returns >= 2")
        .drop("dates")
    )
    schema = "ticker string, n_returns bigint, raw double, n_removed bigint, n_rounds bigint, clipped double"
    volatility_cols = (
        annualize(F.col(name)).alias(f"{name}_volatility")
        for name in ("raw", "clipped")
    )
    return map_slices(packed_df, sigma_clip, schema).select(
        "ticker", "n_returns", "n_removed", "n_rounds", *volatility_cols
    )


def label_regimes(
    closes: DataFrame, min_returns: int = 30, iterations: int = 20
) -> DataFrame:
    """Label every close ``calm`` or ``turbulent`` with a two-state hidden Markov model fitted per ticker.

    The states differ in the variance of the daily return. ``p_turbulent`` is a smoothed probability, so it also
    uses future data. ``regime_volatility`` is the annualized standard deviation of the day's regime. A ticker
    with too few returns or a constant price is labeled calm throughout and has no fitted volatility.
    """

    def label_batch(batch: pa.RecordBatch) -> dict:
        values, ticker_idx = flatten_values(batch)
        time_idx = np.arange(len(values)) - np.searchsorted(ticker_idx, ticker_idx)
        returns = np.full((time_idx.max() + 1, len(batch)), np.nan)
        returns[time_idx, ticker_idx] = values
        can_fit = (np.isfinite(returns).sum(axis=0) >= min_returns) & (
            np.abs(returns) > 0
        ).any(axis=0)

        posteriors = np.zeros(returns.shape)
        stddevs = np.full((2, len(batch)), np.nan)
        posteriors[:, can_fit], stddevs[:, can_fit] = _fit_regime_hmm(
            returns[:, can_fit], iterations
        )
        p_turbulent = posteriors[time_idx, ticker_idx]
        fitted = {
            "chances": p_turbulent,
            "deviations": stddevs[(p_turbulent > 0.5).astype(int), ticker_idx],
        }
        return dict(zip(batch.column_names, batch.columns)) | {
            name: unflatten_values(batch, fitted[name]) for name in fitted
        }

    schema = "ticker string, dates array<date>, values array<double>, chances array<double>, deviations array<double>"
    labeled_df = map_slices(
        pack_series(with_returns(closes), "pct_change"), label_batch, schema
    )
    return unpack_series(
        labeled_df, pct_change="values", p_turbulent="chances", deviation="deviations"
    ).select(
        "ticker",
        "trade_date",
        "pct_change",
        F.when(F.col("p_turbulent") > 0.5, "turbulent")
        .otherwise("calm")
        .alias("regime"),
        "p_turbulent",
        annualize(F.col("deviation")).alias("regime_volatility"),
    )


def _fit_regime_hmm(
    returns: np.ndarray, iterations: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the model with Baum-Welch. ``returns`` has one column per ticker, with NaN for missing values.

    Return the high-volatility state's probability at each step, and both states' standard deviations, lower first.
    """
    is_observed = ~np.isnan(returns)
    scale = np.nanmedian(np.where(returns == 0, np.nan, np.abs(returns)), axis=0)
    # Ignore zero returns: a stale price says nothing about volatility and would dominate the calm state.
    is_informative = is_observed & (returns != 0)
    squared_returns = np.where(
        is_informative,
        np.minimum(np.abs(returns) / scale, MAX_STANDARDIZED_RETURN) ** 2,
        0.0,
    )
    variance = (
        squared_returns.sum(axis=0)
        / is_informative.sum(axis=0)
        * np.array([[0.5], [2.0]])
    )
    prior_variance = variance.copy()
    p_enter = p_exit = np.full(returns.shape[1], 1 / EXPECTED_REGIME_ROWS)

    for _ in range(iterations):
        log_ratio = 0.5 * (
            squared_returns * (1 / variance[0] - 1 / variance[1])
            + np.log(variance[0] / variance[1])
        )
        p_turbulent, entries, exits = _forward_backward(
            np.exp(np.clip(log_ratio * is_informative, -30, 30)), p_enter, p_exit
        )
        weights = np.stack([1 - p_turbulent, p_turbulent])
        variance = ((weights * squared_returns).sum(axis=1) + prior_variance) / (
            (weights * is_informative).sum(axis=1) + 1
        )
        state_occupancy = (weights[:, :-1] * is_observed[1:]).sum(
            axis=1
        ) + 2 * EXPECTED_REGIME_ROWS
        p_enter, p_exit = (
            (np.stack([entries, exits]) * is_observed[1:]).sum(axis=1) + 2
        ) / state_occupancy

    p_turbulent = np.where(variance[1] >= variance[0], p_turbulent, 1 - p_turbulent)
    return p_turbulent.clip(0, 1), np.sqrt(np.sort(variance, axis=0)) * scale


def _forward_backward(
    likelihood_ratios: np.ndarray, p_enter: np.ndarray, p_exit: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the posterior probabilities of being in state 1 at each step, and of entering and exiting it between steps.

    ``likelihood_ratios`` holds the likelihood of each step's return in state 1 divided by that in state 0.
    """
    predicted = np.empty_like(likelihood_ratios)
    filtered = np.empty_like(likelihood_ratios)
    prior = p_enter / (p_enter + p_exit)
    persistence = 1 - p_exit - p_enter
    for step, likelihood_ratio in enumerate(likelihood_ratios):
        predicted[step] = prior
        weight = prior * likelihood_ratio
        filtered[step] = weight / (weight + 1 - prior)
        prior = p_enter + persistence * filtered[step]

    p_given_next_1 = filtered[:-1] * (1 - p_exit) / predicted[1:]
    p_given_next_0 = filtered[:-1] * p_exit / (1 - predicted[1:])
    smoothed = filtered
    gain = p_given_next_1 - p_given_next_0
    for step in range(len(likelihood_ratios) - 2, -1, -1):
        smoothed[step] = p_given_next_0[step] + gain[step] * smoothed[step + 1]
    return (
        smoothed,
        smoothed[1:] * (1 - p_given_next_1),
        (1 - smoothed[1:]) * p_given_next_0,
    )
