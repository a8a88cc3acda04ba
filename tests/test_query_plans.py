"""Test the physical plans of queries that are performance-critical at scale."""

import pytest

from marketsquare.catalog import QUERIES

SINGLE_SHUFFLE_QUERIES = (
    "price_metrics",
    "ticker_summary",
    "interval_metrics",
    "stale_price_runs",
    "moving_average_crossovers",
    "max_drawdown",
    "return_spikes",
    "trailing_year_range",
    "price_trend_fit",
    "price_pivot",
    "duplicate_price_keys",
    "resample_close",
    "daily_ohlc_bars",
    "tick_series_metrics",
    "trend_chart_points",
    "download_audit",
    "watchlist_symbols",
    "top_categories",
    "approx_frequent_addresses",
)


@pytest.fixture
def plan_of(spark, sample_data, capsys):
    def explain(name: str) -> str:
        QUERIES[name](spark, sample_data).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", SINGLE_SHUFFLE_QUERIES)
def test_plan_has_single_shuffle_and_no_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert plan.count(") Exchange") == 1 and "SinglePartition" not in plan
    assert "Python" not in plan and "Arrow" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "watchlist_bars",
        "watchlist_price_trend",
        "watchlist_correlations",
        "price_gap_fill",
    ],
)
def test_range_joins_are_planned_as_equi_joins(plan_of, name):
    plan = plan_of(name)
    assert "Join" in plan and "NestedLoop" not in plan and "Cartesian" not in plan


def test_top_categories_uses_column_pruning_and_predicate_pushdown(plan_of):
    plan = plan_of("top_categories")
    assert (
        "ReadSchema: struct<created_date:string,complaint_type:string,borough:string,status:string>"
        in plan
    )
    assert "Not(In(borough" in plan
