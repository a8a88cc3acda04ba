"""Test price models against NumPy references, synthetic data with known structure and holdout accuracy."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from marketsquare.definitions import build_sql
from marketsquare.models import queries
from marketsquare.models.correlation import compute_pairwise_correlations
from marketsquare.models.linear import fit_logistic
from marketsquare.models.peers import PeerSearch, find_similar_tickers
from marketsquare.models.price_forecasts import cluster_tickers, forecast_volatility
from marketsquare.models.profiles import Profiles, compute_factor_loadings
from marketsquare.models.volatility import label_regimes
from marketsquare.prices.inputs import read_closes
from marketsquare.sources.tables import read_table
from tests.support import (
    PRICES_SCHEMA,
    assert_same_rows,
    connect_duckdb,
    make_df,
    make_price_rows,
    weekdays,
)


@pytest.fixture(params=["awkward_data", "sample_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def daily_metrics(data_dir: str) -> pd.DataFrame:
    return (
        connect_duckdb(data_dir)
        .sql(build_sql("daily_metrics"))
        .df()
        .sort_values(["ticker", "trade_date"])
    )


def get_cutoff_date(metrics_pdf: pd.DataFrame) -> pd.Timestamp:
    return metrics_pdf.trade_date.max() - pd.DateOffset(months=3)


def build_profile_matrix(data_dir: str) -> pd.DataFrame:
    returns = daily_metrics(data_dir).pivot(
        index="ticker", columns="trade_date", values="pct_change"
    )
    returns = returns[(returns.count(axis=1) >= 30) & (returns.nunique(axis=1) > 1)]
    centred = returns.sub(returns.mean(axis=1), axis=0).fillna(0)
    return centred.div(np.linalg.norm(centred, axis=1), axis=0)


def generate_random_walk(seed: int, std_devs: np.ndarray) -> np.ndarray:
    return 100 * np.exp(np.random.default_rng(seed).normal(0, std_devs).cumsum())


def compute_exact_loadings(data_dir: str) -> list[tuple]:
    profiles = build_profile_matrix(data_dir)
    loadings = profiles @ np.linalg.svd(profiles, full_matrices=False).Vh[0]
    loadings *= np.sign(loadings.sum())
    return [
        (ticker, loading, (loadings**2).mean()) for ticker, loading in loadings.items()
    ]


def assert_peers_near_optimal(peers_pdf: pd.DataFrame, data_dir: str) -> None:
    profiles = build_profile_matrix(data_dir)
    exact_similarity = profiles @ profiles.T
    k = min(5, len(profiles) - 1)
    assert sorted(peers_pdf.ticker.unique()) == sorted(profiles.index)
    for ticker, peers in peers_pdf.sort_values("place").groupby("ticker"):
        assert (
            list(peers.place) == list(range(1, k + 1))
            and len(set(peers.peer) - {ticker}) == k
        )
        assert list(peers.peer) == list(
            peers.sort_values(["similarity", "peer"], ascending=[False, True]).peer
        )
        assert peers.similarity.to_numpy() == pytest.approx(
            exact_similarity.loc[ticker, peers.peer].to_numpy(), abs=1e-9
        )
    assert (
        peers_pdf.similarity.mean()
        >= np.sort(exact_similarity - 3 * np.eye(len(exact_similarity)))[:, -k:].mean()
        - 0.03
    )


def test_market_factor_matches_first_singular_vector(spark, data_dir):
    assert_same_rows(
        queries.market_factor(spark, data_dir),
        compute_exact_loadings(data_dir),
        tolerance=1e-8,
    )


def test_iterative_factor_loadings_match_exact_svd(spark, sample_data):
    loadings_df = compute_factor_loadings(
        read_closes(spark, sample_data), max_cells=30_000
    )
    assert_same_rows(loadings_df, compute_exact_loadings(sample_data), tolerance=1e-8)


def test_approximate_peers_are_near_optimal(spark, data_dir):
    assert_peers_near_optimal(
        queries.approx_correlated_peers(spark, data_dir).toPandas(), data_dir
    )


def test_sharding_large_cells_preserves_peer_quality(spark, sample_data):
    assert_peers_near_optimal(
        find_similar_tickers(read_closes(spark, sample_data), shard_size=4).toPandas(),
        sample_data,
    )


@pytest.mark.parametrize(
    "seeds", [[0], [0, 1, 2], [0] * 60 + [1, 2]], ids=["alone", "three", "copies"]
)
def test_every_ticker_gets_five_peers_or_all_others(spark, seeds):
    rows = [
        row
        for n, seed in enumerate(seeds)
        for row in make_price_rows(
            f"T{n}", generate_random_walk(seed, np.full(35, 0.02))
        )
    ]
    peers_pdf = find_similar_tickers(make_df(spark, PRICES_SCHEMA, rows)).toPandas()
    assert len(
        peers_pdf.query("ticker != peer").drop_duplicates(["ticker", "peer"])
    ) == len(seeds) * min(5, len(seeds) - 1)
    assert np.isclose(peers_pdf.similarity, 1).sum() == (300 if len(seeds) > 60 else 0)


def test_peer_search_prunes_most_candidate_pairs_at_scale(spark):
    num_tickers = 4_000
    num_days = 100
    rng = np.random.default_rng(0)
    sector_returns = rng.normal(0, 0.01, (80, num_days))[
        rng.integers(80, size=num_tickers)
    ]
    closes = np.exp(
        (
            rng.normal(0, 0.005, num_days)
            + sector_returns
            + rng.normal(0, 0.01, (num_tickers, num_days))
        ).cumsum(axis=1)
    )
    columns = {
        "ticker": np.arange(num_tickers).astype(str).repeat(num_days),
        "trade_date": weekdays(num_days) * num_tickers,
    }
    search = PeerSearch(
        Profiles.of(
            spark.createDataFrame(pa.table(columns | {"close_price": closes.ravel()}))
        )
    )
    assert (
        search.cell_sizes().selectExpr("sum(askers * members)").first()[0]
        <= 0.05 * num_tickers**2
    )

    exact_top_similarities = np.sort(np.corrcoef(closes[:, 1:] / closes[:, :-1]))[
        :, -6:-1
    ]
    candidates_pdf = (
        search.candidates(shard_size=2_048)
        .toPandas()
        .drop_duplicates(["ticker", "peer"])
    )
    assert (
        candidates_pdf.sort_values("similarity")
        .groupby("ticker")
        .tail(5)
        .similarity.mean()
        >= exact_top_similarities.mean() - 0.03
    )


def test_blockwise_correlations_match_sql_reference(spark, sample_data):
    runs_df = read_table(spark, sample_data, "fetch_runs")
    closes_df = read_closes(spark, sample_data)
    expected = (
        connect_duckdb(sample_data)
        .sql(build_sql(queries.watchlist_correlations))
        .to_arrow_table()
    )
    assert_same_rows(
        compute_pairwise_correlations(runs_df, closes_df, block_size=3), expected
    )


def test_detects_synthetic_regimes_despite_price_outlier(spark):
    is_turbulent = np.repeat([False, True, False, True, False], [100, 50, 120, 40, 90])
    closes = generate_random_walk(0, np.where(is_turbulent, 0.04, 0.01))
    closes[30] *= 10
    rows = (
        make_price_rows("MIXED", closes)
        + make_price_rows("FLAT", [5] * 60)
        + make_price_rows("SHORT", [1, 9, 1])
        + make_price_rows("ONE", [1])
    )
    regimes_pdf = (
        label_regimes(make_df(spark, PRICES_SCHEMA, rows))
        .toPandas()
        .sort_values("trade_date")
    )
    mixed_pdf = regimes_pdf[regimes_pdf.ticker == "MIXED"]
    others_pdf = regimes_pdf[regimes_pdf.ticker != "MIXED"]
    assert len(regimes_pdf) == len(rows) and regimes_pdf.p_turbulent.between(0, 1).all()
    assert ((mixed_pdf.regime == "turbulent") == is_turbulent).mean() > 0.95
    daily_volatility = mixed_pdf.groupby("regime").regime_volatility.first() / np.sqrt(
        252
    )
    assert daily_volatility.to_dict() == pytest.approx(
        {"calm": 0.01, "turbulent": 0.04}, rel=0.2
    )
    assert (
        others_pdf.regime == "calm"
    ).all() and others_pdf.regime_volatility.isna().all()


def test_volatility_forecast_beats_naive_baseline(spark, sample_data):
    metrics_pdf = daily_metrics(sample_data)
    metrics_pdf["actual"] = metrics_pdf.groupby("ticker").vol_10.shift(-10)
    holdout_pdf = metrics_pdf[
        (metrics_pdf.trade_date > get_cutoff_date(metrics_pdf))
        & (metrics_pdf.row_no > 30)
    ]
    forecast_pdf = (
        queries.volatility_forecast(spark, sample_data)
        .toPandas()
        .sort_values(["ticker", "trade_date"])
    )
    np.testing.assert_allclose(
        forecast_pdf[["vol_10", "actual"]], holdout_pdf[["vol_10", "actual"]], atol=1e-9
    )
    assert (
        np.isfinite(forecast_pdf.forecast).all() and (forecast_pdf.forecast >= 0).all()
    )
    log_mse = (
        np.log(forecast_pdf[["forecast", "vol_10"]] + 0.01)
        .sub(np.log(forecast_pdf.actual + 0.01), axis=0)
        .pow(2)
        .mean()
    )
    assert log_mse.forecast < log_mse.vol_10


@pytest.mark.parametrize(
    "closes",
    [
        generate_random_walk(1, np.full(200, 0.02)),
        np.full(200, 5.0),
        np.arange(1.0, 60),
    ],
)
def test_volatility_forecast_has_no_lookahead_bias(spark, closes):
    def compute_forecasts(last_close: float) -> pd.Series:
        prices_df = make_df(
            spark, PRICES_SCHEMA, make_price_rows("A", [*closes, last_close])
        )
        return forecast_volatility(prices_df).orderBy("trade_date").toPandas().forecast

    baseline = compute_forecasts(closes[-1])
    perturbed = compute_forecasts(closes[-1] * 3)
    assert len(baseline) > 20 and np.isfinite(perturbed).all()
    np.testing.assert_allclose(baseline[:-1], perturbed[:-1], atol=1e-9)


def test_next_move_probabilities_match_l2_logistic_regression(spark, data_dir):
    metrics_pdf = daily_metrics(data_dir)
    cutoff = get_cutoff_date(metrics_pdf)
    next_day_pdf = metrics_pdf.groupby("ticker")[["trade_date", "close_price"]].shift(
        -1
    )
    metrics_pdf = metrics_pdf.assign(
        known_on=next_day_pdf.trade_date,
        went_up=next_day_pdf.close_price > metrics_pdf.close_price,
    )
    metrics_pdf = metrics_pdf[metrics_pdf.row_no >= 30]
    ratios = [
        metrics_pdf["pct_change"],
        metrics_pdf.close_price / metrics_pdf.ma_10 - 1,
        metrics_pdf.ma_10 / metrics_pdf.ma_30 - 1,
    ]
    features = np.column_stack(
        [np.ones(len(metrics_pdf)), *(np.clip(ratio * 10, -1, 1) for ratio in ratios)]
    )

    # Newton steps with a fixed upper bound on the Hessian are slow but guaranteed to converge.
    x = features[metrics_pdf.known_on <= cutoff]
    y = metrics_pdf.went_up[metrics_pdf.known_on <= cutoff].to_numpy()
    weights = np.zeros(4)
    for _ in range(500):
        weights -= np.linalg.solve(
            x.T @ x / 4 + np.eye(4),
            x.T @ (1 / (1 + np.exp(-x @ weights)) - y) + weights,
        )
    holdout_pdf = metrics_pdf.assign(p_up=1 / (1 + np.exp(-features @ weights)))[
        metrics_pdf.trade_date > cutoff
    ]
    expected = [
        (
            row.ticker,
            row.trade_date.date(),
            None if pd.isna(row.known_on) else row.went_up,
            row.p_up,
        )
        for row in holdout_pdf.itertuples()
    ]
    assert_same_rows(queries.next_move_classifier(spark, data_dir), expected)


def test_fit_logistic_handles_separable_and_empty_input(spark):
    train_df = make_df(spark, "x double, y boolean", [(50.0, True), (-50.0, False)])
    (weight,) = fit_logistic(train_df, ["x"], "y")
    assert weight == pytest.approx(100 / (1 + np.exp(50 * weight)))
    assert fit_logistic(train_df.limit(0), ["x"], "y") == [0]


def compute_unexplained_variance_ratio(clusters_pdf: pd.DataFrame) -> float:
    points = clusters_pdf[["return_rank", "risk_rank"]]
    within_cluster_sse = (
        ((points - points.groupby(clusters_pdf.cluster_no).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    return within_cluster_sse / ((points - points.mean()) ** 2).to_numpy().sum()


def test_clustering_returns_five_low_variance_clusters(spark, data_dir):
    by_ticker = daily_metrics(data_dir).groupby("ticker")
    growth = by_ticker.close_price.last() / by_ticker.close_price.first()
    features = pd.concat([growth, by_ticker["pct_change"].std()], axis=1)[
        by_ticker.size() > 30
    ]
    clusters_pdf = (
        queries.ticker_clusters(spark, data_dir)
        .toPandas()
        .set_index("ticker")
        .sort_index()
    )
    points = clusters_pdf[["return_rank", "risk_rank"]]
    np.testing.assert_allclose(
        points, (features.rank(method="min") - 1) / len(features)
    )
    assert set(clusters_pdf.cluster_no) == set(range(5))
    assert compute_unexplained_variance_ratio(clusters_pdf) <= 0.25


def test_clustering_restarts_after_poor_initialisation(spark):
    rng = np.random.default_rng(13)
    walks = (
        rng.normal(rng.normal(0, 0.02), rng.uniform(0.005, 0.03), 35).cumsum()
        for _ in range(30)
    )
    rows = [
        row
        for n, walk in enumerate(walks)
        for row in make_price_rows(f"T{n}", 100 * np.exp(walk))
    ]
    assert (
        compute_unexplained_variance_ratio(
            cluster_tickers(
                make_df(spark, PRICES_SCHEMA, rows), max_scatter=0.18
            ).toPandas()
        )
        <= 0.18
    )


@pytest.mark.parametrize("distinct", [1, 3, 5])
def test_up_to_five_distinct_points_get_separate_clusters(spark, distinct):
    seeds = [0] * 40 + list(range(distinct))
    rows = [
        row
        for n, seed in enumerate(seeds)
        for row in make_price_rows(
            f"T{n}", generate_random_walk(seed, np.full(35, 0.02))
        )
    ]
    cluster_rows = (
        cluster_tickers(make_df(spark, PRICES_SCHEMA, rows))
        .drop("ticker")
        .distinct()
        .collect()
    )
    assert sorted(row.cluster_no for row in cluster_rows) == list(range(distinct))
