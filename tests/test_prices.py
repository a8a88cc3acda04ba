"""Test price metrics, summaries and pivots against hand-computed results."""

import math
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketsquare.errors import InputError
from marketsquare.prices.metrics import compute_interval_metrics, compute_price_metrics
from marketsquare.prices.pivot import column_names, pivot_closes
from marketsquare.prices.signals import adjust_for_splits
from marketsquare.prices.summary import (
    rank_returns,
    summarize_prices,
    compute_total_returns,
)
from tests.support import PRICES_SCHEMA, assert_same_rows, make_df, make_price_rows

PRICE_HISTORIES = {
    "RAMP": range(100, 131),
    "ONE": [50],
    "FIVE": range(10, 15),
    "SIX": range(10, 16),
    "FLAT": [7] * 11,
    "ZERO": range(6),
    "STALE": [*range(100, 110), 0, 5],
}


@pytest.fixture
def prices(spark):
    return make_df(
        spark,
        PRICES_SCHEMA,
        reversed(
            [
                row
                for ticker, closes in PRICE_HISTORIES.items()
                for row in make_price_rows(ticker, closes)
            ]
        ),
    )


def test_rolling_metrics_are_null_until_window_is_full(prices):
    ramp_df = compute_price_metrics(prices).filter(
        "ticker = 'RAMP' AND series_pos IN (0, 8, 9, 10, 28, 29, 30)"
    )
    expected = [
        (0, 100.0, None, None, None, None),
        (8, 108.0, 0.009346, None, None, None),
        (9, 109.0, 0.009259, 104.5, None, None),
        (10, 110.0, 0.009174, 105.5, None, 0.004408),
        (28, 128.0, 0.007874, 123.5, None, 0.003207),
        (29, 129.0, 0.007813, 124.5, 114.5, 0.003155),
        (30, 130.0, 0.007752, 125.5, 115.5, 0.003104),
    ]
    assert_same_rows(ramp_df.drop("ticker", "trade_date"), expected, tolerance=1e-6)


def test_summary_metrics_are_null_for_short_history_or_zero_divisor(prices):
    expected = [
        ("RAMP", 0.3, 0.04, 0.003104, 130.0),
        ("ONE", None, None, None, 50.0),
        ("FIVE", 0.4, None, None, 14.0),
        ("SIX", 0.5, 0.5, None, 15.0),
        ("FLAT", 0.0, 0.0, 0.0, 7.0),
        ("ZERO", None, None, None, 5.0),
        ("STALE", -0.95, -0.952830, 5.068260, 5.0),
    ]
    assert_same_rows(summarize_prices(prices), expected, tolerance=1e-6)


def test_null_returns_rank_last_and_min_rows_filters_short_histories(prices):
    ranked_tickers = [
        row.ticker for row in rank_returns(compute_total_returns(prices)).collect()
    ]
    assert ranked_tickers == ["SIX", "FIVE", "RAMP", "FLAT", "STALE", "ONE", "ZERO"]
    assert {
        row.ticker for row in compute_total_returns(prices, min_rows=2).collect()
    } == set(PRICE_HISTORIES) - {"ONE"}


def test_empty_input_keeps_all_columns(spark):
    empty_df = make_df(spark, PRICES_SCHEMA, [])
    metrics_df = compute_price_metrics(empty_df)
    summary_df = summarize_prices(empty_df)
    assert (
        metrics_df.count(),
        len(metrics_df.columns),
        summary_df.count(),
        len(summary_df.columns),
    ) == (0, 8, 0, 5)


@settings(max_examples=3, deadline=None, database=None, derandomize=True)
@given(st.lists(st.floats(1, 1000), min_size=12, max_size=40), st.floats(0.5, 50))
def test_returns_compound_and_are_scale_invariant(spark, closes, factor):
    prices_df = make_df(
        spark,
        PRICES_SCHEMA,
        make_price_rows("A", closes)
        + make_price_rows("B", (close * factor for close in closes)),
    )
    unscaled, scaled = sorted(summarize_prices(prices_df).collect())
    assert scaled[1:] == pytest.approx(
        (*unscaled[1:4], unscaled.last_close * factor), abs=1e-9
    )
    changes = [
        row.pct_change
        for row in compute_price_metrics(prices_df)
        .filter("ticker = 'A' AND series_pos > 0")
        .collect()
    ]
    assert math.prod(1 + change for change in changes) == pytest.approx(
        1 + unscaled.total_return
    )


def test_weekly_volatility_is_annualised_by_periods_per_year(spark):
    closes_df = make_df(
        spark,
        PRICES_SCHEMA,
        make_price_rows("A", (100 + step % 11 for step in range(55))),
    )
    vol_252_periods, vol_52_periods = (
        compute_interval_metrics(closes_df, ("1wk",), periods)
        .filter("vol_10 IS NOT NULL")
        .first()
        .vol_10
        for periods in (252, 52)
    )
    assert vol_52_periods == pytest.approx(vol_252_periods * math.sqrt(52 / 252))


def test_adjusts_for_splits_but_not_price_outliers(spark):
    closes = [100, 102, 52, 50, 500, 50, 51, 34, 36, 108, 110]
    adjusted_rows = (
        adjust_for_splits(make_df(spark, PRICES_SCHEMA, make_price_rows("A", closes)))
        .orderBy("trade_date")
        .collect()
    )
    assert {
        row.close_price: row.split_ratio for row in adjusted_rows if row.split_ratio
    } == {52: 2, 34: 3 / 2, 108: 1 / 3}
    expected = [100, 102, 104, 100, 1000, 100, 102, 102, 108, 108, 110]
    assert [row.adjusted_close for row in adjusted_rows] == pytest.approx(expected)
    assert not any(row.doubtful for row in adjusted_rows)


def test_crashes_and_unconfirmed_splits_are_flagged_but_not_adjusted(spark):
    rows = [
        row
        for low in (2.7, 13, 69)
        for row in make_price_rows(f"TO {low}", [100, 100, low, low, low])
    ]
    adjusted_rows = adjust_for_splits(
        make_df(spark, PRICES_SCHEMA, rows + make_price_rows("LAST", [100, 100, 50]))
    ).collect()
    assert all(
        row.adjusted_close == row.close_price and row.split_ratio is None
        for row in adjusted_rows
    )
    assert sorted(row.close_price for row in adjusted_rows if row.doubtful) == [
        2.7,
        13,
        50,
        69,
    ]


def test_split_tolerance_scales_with_ticker_volatility(spark):
    rows = make_price_rows("CALM", [100, 100, 100, 47, 47, 47]) + make_price_rows(
        "LIVELY", [97, 99, 100, 47, 48, 49]
    )
    adjusted_df = adjust_for_splits(make_df(spark, PRICES_SCHEMA, rows)).filter(
        "trade_date = '2024-01-04'"
    )
    assert_same_rows(
        adjusted_df["ticker", "split_ratio", "doubtful"],
        [("CALM", None, True), ("LIVELY", 2.0, False)],
    )


def test_pivot_preserves_gaps_and_rejects_duplicate_keys(spark):
    prices_df = make_df(
        spark,
        PRICES_SCHEMA,
        make_price_rows("BRK.B", [1, 2])
        + make_price_rows("A", [3]) * 2
        + make_price_rows("OTHER", [7, 8, 9]),
    )
    pivoted_df = pivot_closes(prices_df, ["BRK.B", "A"])
    assert pivoted_df.columns == ["trade_date", "A", "BRK.B", "n_refused"]
    dates = [date(2024, 1, day) for day in (1, 2, 3)]
    assert_same_rows(
        pivoted_df,
        [(dates[0], None, 1.0, 1), (dates[1], None, 2.0, 0), (dates[2], None, None, 0)],
    )
    with pytest.raises(InputError, match="'A' has 2 closes on 2024-01-01"):
        pivot_closes(prices_df, ["BRK.B", "A"], strict=True)
    assert pivot_closes(prices_df, ["BRK.B"], strict=True).count() == 3


def test_colliding_tickers_get_unique_column_names():
    assert column_names(["AB", "Ab", "ab", "trade_date", None]) == [
        "AB",
        "Ab~2",
        "ab~3",
        "trade_date~2",
        "(no ticker)",
    ]
