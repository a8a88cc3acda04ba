"""Pairwise correlations between tickers that share a watchlist, and clusters of correlated tickers.

Price rows are never shuffled per pair; pairs only appear in the results. Watchlists are deduplicated across runs
and split into blocks. Each task receives the packed returns of two blocks and correlates them with a few matrix
multiplications, so a long watchlist is distributed over many tasks.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketsquare.models.packed import flatten_dates, align_to_calendar, pack_series
from marketsquare.operators.components import connected_components
from marketsquare.operators.joins import salted_join
from marketsquare.prices.cleaning import compute_daily_returns
from marketsquare.quotes.vendor import explode_ticker_lists
from marketsquare.quotes.watchlists import sorted_symbols
from marketsquare.storage.scratch import checkpoint

SYMBOLS_PER_BLOCK = 128


def compute_pairwise_correlations(
    runs: DataFrame,
    closes: DataFrame,
    min_days: int = 30,
    block_size: int = SYMBOLS_PER_BLOCK,
    min_correlation: float | None = None,
) -> DataFrame:
    """Compute the Pearson correlation of daily returns, over common dates, for each symbol pair sharing a watchlist.

    If ``min_correlation`` is set, pairs below it are filtered out within each task, before the shuffle.
    """
    members = (
        runs.groupBy(sorted_symbols().alias("symbols"))
        .agg(F.min("run_id").alias("list_id"), F.count("*").alias("n_runs"))
        .selectExpr(
            "list_id",
            "n_runs",
            "size(symbols) AS length",
            "posexplode(symbols) AS (index, ticker)",
        )
        .where("length >= 2")
    )
    series = pack_series(compute_daily_returns(closes), "pct_change").where(
        F.size("values") >= min_days
    )
    tiles = (
        salted_join(members, series, ["ticker"], "list_id", fan_out=block_size)
        .withColumn("block", F.expr(f"index DIV {block_size}"))
        .withColumn(
            "other", F.explode(F.expr(f"sequence(0, (length - 1) DIV {block_size})"))
        )
        .withColumns(
            {
                "block_a": F.least("block", "other"),
                "block_b": F.greatest("block", "other"),
            }
        )
        .drop("length", "other")
    )

    def correlate_tile(tile: pa.Table) -> pa.Table:
        returns = align_to_calendar(tile, np.unique(flatten_dates(tile)), np.nan)
        block = tile["block"].to_numpy()
        index = tile["index"].to_numpy()
        rows_a, rows_b = (
            np.flatnonzero(block == tile[side][0].as_py())
            for side in ("block_a", "block_b")
        )
        n_days, correlation = _pairwise_pearson(
            returns[rows_a], returns[rows_b], min_days
        )
        meets_threshold = min_correlation is None or correlation >= min_correlation
        i, j = np.nonzero(
            (index[rows_a, None] < index[None, rows_b])
            & (n_days >= min_days)
            & meets_threshold
        )
        return pa.table(
            {
                "ticker_a": tile["ticker"].take(rows_a[i]),
                "ticker_b": tile["ticker"].take(rows_b[j]),
                "n_runs": tile["n_runs"].take(rows_a[i]),
                "n_days": n_days[i, j].astype(np.int64),
                "correlation": pa.array(correlation[i, j], from_pandas=True),
            }
        )

    schema = "ticker_a string, ticker_b string, n_runs bigint, n_days bigint, correlation double"
    return (
        tiles.groupBy("list_id", "block_a", "block_b")
        .applyInArrow(correlate_tile, schema)
        .groupBy("ticker_a", "ticker_b")
        .agg(
            F.sum("n_runs").alias("n_runs"),
            *(F.max(name).alias(name) for name in ("n_days", "correlation")),
        )
    )


def _pairwise_pearson(
    left: np.ndarray, right: np.ndarray, min_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the count of common non-NaN days, and the correlation over them, for each left/right pair of rows."""
    mask_x = (~np.isnan(left)).astype(float)
    mask_y = (~np.isnan(right)).astype(float)
    x, y = np.nan_to_num(left), np.nan_to_num(right)
    n_days = mask_x @ mask_y.T
    with np.errstate(divide="ignore", invalid="ignore"):
        sum_x, sum_y = x @ mask_y.T, mask_x @ y.T
        sum_sq_x = (x * x) @ mask_y.T
        sum_sq_y = mask_x @ (y * y).T
        centered_ss_x = sum_sq_x - sum_x**2 / n_days
        centered_ss_y = sum_sq_y - sum_y**2 / n_days
        correlation = (x @ y.T - sum_x * sum_y / n_days) / np.sqrt(
            centered_ss_x * centered_ss_y
        )

    # Near-constant series cause catastrophic cancellation in the sums, so recompute those few pairs directly.
    is_unstable = (centered_ss_x <= 1e-4 * sum_sq_x) | (
        centered_ss_y <= 1e-4 * sum_sq_y
    )
    for i, j in zip(*np.nonzero(is_unstable & (n_days >= min_days))):
        pair = np.stack([left[i], right[j]])
        pair = pair[:, ~np.isnan(pair).any(axis=0)]
        correlation[i, j] = (
            np.corrcoef(pair)[0, 1] if np.ptp(pair, axis=1).all() else np.nan
        )
    return n_days, correlation.clip(-1, 1)


def cluster_correlated_symbols(
    runs: DataFrame, closes: DataFrame, min_correlation: float = 0.7
) -> DataFrame:
    """Group watchlist symbols into connected components of highly correlated pairs, labelled by the minimum symbol."""
    correlated_pairs = compute_pairwise_correlations(
        runs, closes, min_correlation=min_correlation
    )
    self_loops = explode_ticker_lists(runs).select("ticker", "ticker")
    edges = (
        correlated_pairs.select("ticker_a", "ticker_b")
        .union(self_loops)
        .toDF("source", "target")
    )
    members = checkpoint(connected_components(edges))
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_ticker"), F.count("*").alias("group_size")
    )
    labelled_df = salted_join(members, groups, ["component"], "node")
    return labelled_df.select(
        F.col("node").alias("ticker"), "group_ticker", "group_size"
    )
