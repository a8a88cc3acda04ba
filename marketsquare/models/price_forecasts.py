"""Models trained across all tickers on the output of ``get_daily_closes``.

The forecasts hold out the last three months: they train only on closes up to that cutoff and score the
rows after it.
"""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketsquare.functions.numeric import (
    annualize,
    moving_average,
    moving_stddev,
    simple_return,
)
from marketsquare.models.linear import (
    HELD_OUT_MONTHS,
    feature_vector,
    fit_logistic,
    linear_score,
    logistic,
)
from marketsquare.operators.ordering import add_percent_rank
from marketsquare.prices.cleaning import ticker_window, with_returns
from marketsquare.prices.metrics import LONG_MA_WINDOW, VOLATILITY_WINDOW, add_metrics
from marketsquare.session import run_concurrently
from marketsquare.storage.scratch import checkpoint, materialize

# Added to volatility before the log transform to avoid log(0) for a constant series.
VOLATILITY_FLOOR = 0.01
KMEANS_RESTARTS = 20


def _get_holdout_cutoff(df: DataFrame) -> date | None:
    return df.agg(F.add_months(F.max("trade_date"), -HELD_OUT_MONTHS)).first()[0]


def forecast_volatility(closes: DataFrame) -> DataFrame:
    """Forecast the volatility of each holdout row's next ten returns, alongside the ``actual`` value.

    The model is a linear regression on log volatility over short, medium and long horizons (based on
    Corsi, 2009). If the training set is empty, the forecast falls back to the current ``vol_10``.
    """
    window = ticker_window()
    daily_return = F.col("pct_change")

    def to_log_vol(volatility: Column) -> Column:
        return F.log(volatility + VOLATILITY_FLOOR)

    daily_log_vol = to_log_vol(annualize(F.abs(daily_return)))
    features = {
        "recent": to_log_vol(F.col("vol_10")),
        "short_run": moving_average(daily_log_vol, window, VOLATILITY_WINDOW),
        "medium_run": moving_average(daily_log_vol, window, LONG_MA_WINDOW),
        "long_run": F.avg(daily_log_vol).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
    }
    df = materialize(
        add_metrics(closes, window).select(
            "ticker",
            "trade_date",
            "vol_10",
            annualize(
                moving_stddev(
                    daily_return, window, VOLATILITY_WINDOW, shift=VOLATILITY_WINDOW
                )
            ).alias("actual"),
            F.lead("trade_date", VOLATILITY_WINDOW).over(window).alias("known_on"),
            *(column.alias(name) for name, column in features.items()),
        )
    )
    cutoff = _get_holdout_cutoff(df)
    df = df.filter(F.isnotnull("medium_run"))

    train_df = df.filter(F.col("known_on") <= cutoff)
    forecast = F.col("vol_10")
    if not train_df.isEmpty():
        lr = LinearRegression(solver="normal", regParam=1e-3)
        model = lr.fit(
            train_df.select(
                feature_vector(features), to_log_vol(F.col("actual")).alias("label")
            )
        )
        predicted_log_vol = linear_score(
            features, model.coefficients.toArray(), model.intercept
        )
        forecast = F.greatest(F.exp(predicted_log_vol) - VOLATILITY_FLOOR, F.lit(0.0))
    holdout_df = df.filter(F.col("trade_date") > cutoff)
    return holdout_df.select(
        "ticker", "trade_date", "vol_10", "actual", forecast.alias("forecast")
    )


def score_next_moves(closes: DataFrame) -> DataFrame:
    """Predict ``p_up``, the probability that each holdout row's next close is higher, from the report's metrics.

    A single regularized logistic regression is fitted across all tickers. Features are clipped to limit the
    influence of erroneous prices.
    """
    window = ticker_window()
    close = F.col("close_price")

    def scale_and_clip(change: Column) -> Column:
        return F.greatest(F.lit(-1.0), F.least(F.lit(1.0), change * 10))

    features = {
        "constant": F.lit(1.0),
        "day_move": scale_and_clip(F.col("pct_change")),
        "above_short": scale_and_clip(simple_return(close, F.col("ma_10"))),
        "short_above_long": scale_and_clip(
            simple_return(F.col("ma_10"), F.col("ma_30"))
        ),
    }
    label_cols = {
        "went_up": F.lead(close).over(window) > close,
        "known_on": F.lead("trade_date").over(window),
    }
    df = materialize(
        add_metrics(closes.withColumns(label_cols), window)
        .withColumns({**features, "has_features": F.isnotnull("ma_30")})
        .select("ticker", "trade_date", *label_cols, *features, "has_features")
    )
    cutoff = _get_holdout_cutoff(df)
    df = df.filter("has_features")

    weights = fit_logistic(
        df.filter(F.col("known_on") <= cutoff), list(features), "went_up"
    )
    p_up = logistic(linear_score(features, weights))
    return df.filter(F.col("trade_date") > cutoff).select(
        "ticker", "trade_date", "went_up", p_up.alias("p_up")
    )


def cluster_tickers(
    closes: DataFrame,
    n_clusters: int = 5,
    min_returns: int = 30,
    max_scatter: float = 0.25,
) -> DataFrame:
    """Cluster tickers with k-means on their percentile ranks of return and risk.

    Ranking prevents a few outliers, such as tenfold price errors, from taking up whole clusters. A single k-means run
    can converge to a poor local optimum, so it is restarted until the within-cluster sum of squares is at most
    ``max_scatter`` of the total. If no run meets that threshold, the best one is used.
    """
    growth = F.max_by("close_price", "trade_date") / F.min_by(
        "close_price", "trade_date"
    )
    ticker_stats = checkpoint(
        with_returns(closes)
        .groupBy("ticker")
        .agg(
            growth.alias("return"),
            F.stddev_samp("pct_change").alias("risk"),
            F.count("pct_change").alias("n"),
        )
        .filter(F.col("n") >= min_returns)
    )
    return_ranks, risk_ranks = run_concurrently(
        closes.sparkSession,
        lambda: add_percent_rank(
            ticker_stats.select("ticker", "return"), "return", "return_rank"
        ),
        lambda: add_percent_rank(
            ticker_stats.select("ticker", "risk"), "risk", "risk_rank"
        ),
    )
    rank_cols = ["return_rank", "risk_rank"]
    points = checkpoint(
        return_ranks.join(risk_ranks, "ticker").select("ticker", *rank_cols)
    )
    if points.isEmpty():
        return points.withColumn("cluster_no", F.lit(0))

    clusterings = []
    for seed in range(1, KMEANS_RESTARTS + 1):
        clusterings.append(_fit_kmeans(points, rank_cols, n_clusters, seed))
        scatter_ratio, centroids = min(clusterings)
        if scatter_ratio <= max_scatter:
            break
    return points.withColumn("cluster_no", _nearest_centroid(centroids)["cluster_no"])


def _fit_kmeans(
    points: DataFrame, rank_cols: list[str], k: int, seed: int
) -> tuple[float, list[tuple[float, float]]]:
    """Run k-means once and return the ratio of within-cluster to total sum of squares, and the centroids."""
    model = KMeans(k=k, seed=seed, tol=0.01).fit(
        points.select(feature_vector(rank_cols))
    )
    centroids = sorted(tuple(centroid.tolist()) for centroid in model.clusterCenters())
    sum_sq = (F.count("*") * sum(map(F.var_pop, rank_cols))).alias("squares")

    # With few distinct points, MLlib may leave clusters empty; seed a new cluster from the farthest point.
    while True:
        assigned_df = points.withColumn("nearest", _nearest_centroid(centroids)).select(
            "nearest.*", *rank_cols
        )
        farthest = F.max(F.struct("distance", *rank_cols)).alias("outermost")
        stats = {
            row.cluster_no: row
            for row in assigned_df.rollup("cluster_no").agg(sum_sq, farthest).collect()
        }
        grand_total = stats.pop(None)
        max_distance, *farthest_point = grand_total.outermost
        if max_distance < 1e-12:
            return 0.0, centroids
        if len(stats) == k:
            return (
                sum(cluster.squares for cluster in stats.values())
                / grand_total.squares,
                centroids,
            )
        centroids = [
            *(centroids[cluster_no] for cluster_no in sorted(stats)),
            tuple(farthest_point),
        ]


def _nearest_centroid(centroids: list[tuple[float, float]]) -> Column:
    """Return a struct of the ``distance`` to a ticker's nearest centroid and that centroid's ``cluster_no``."""
    distances = (
        F.hypot(F.col("return_rank") - x, F.col("risk_rank") - y) for x, y in centroids
    )
    candidates = (
        F.struct(dist.alias("distance"), F.lit(i).alias("cluster_no"))
        for i, dist in enumerate(distances)
    )
    return F.array_min(F.array(*candidates))
