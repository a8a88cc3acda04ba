"""Test that sketch-based queries stay within their documented error bounds."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marketsquare.catalog import QUERIES
from marketsquare.complaints.places import (
    estimate_distinct_addresses,
    find_frequent_addresses,
)
from marketsquare.definitions import build_sql
from tests.support import connect_duckdb

ADDRESSES_SQL = f"""
    SELECT borough, created_at, upper(trim(address, E' \\t\\r\\n')) FROM ({build_sql("clean_rows")})
    WHERE address NOT IN ({build_sql("missing_markers")})"""
RETURNS_SQL = f"""
    SELECT date_trunc('month', trade_date)::DATE, list(pct_change ORDER BY pct_change)
    FROM ({build_sql("daily_metrics")}) WHERE row_no > 1 GROUP BY ALL"""
DURATIONS_SQL = f"""
    SELECT complaint_type, date_trunc('month', created_at)::DATE, list(duration ORDER BY duration)
    FROM ({build_sql("current_requests")}) WHERE duration IS NOT NULL GROUP BY ALL"""


@pytest.fixture(params=["awkward_data", "sample_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def many_addresses(spark):
    """Generate synthetic addresses far exceeding sketch capacity, with a few on either side of the frequency threshold."""
    address_expr = "CASE WHEN id % 200 = 0 THEN 'half' WHEN id % 256 = 1 THEN 'less' ELSE string(id % 70001) END"
    created_at_expr = "TIMESTAMP_NTZ '2023-12-01' + make_dt_interval(int(id % 62))"
    return spark.range(200_000).select(
        F.lit("EAST").alias("borough"),
        F.expr(created_at_expr).alias("created_at"),
        F.expr(address_expr).alias("address"),
    )


def assert_distinct_counts(result_df, rows: list[tuple]) -> None:
    addresses_by_group = {}
    for borough, created_at, address in rows:
        for period in (
            f"{created_at.year}-{created_at.month:02}",
            str(created_at.year),
            "all",
        ):
            addresses_by_group.setdefault((borough, period), []).append(address)
    actual = result_df.collect()
    assert sorted(row[:3] for row in actual) == sorted(
        (*key, len(addresses)) for key, addresses in addresses_by_group.items()
    )
    for borough, period, n, estimate in actual:
        exact_count = len(set(addresses_by_group[borough, period]))
        assert 1 <= estimate <= n and abs(estimate - exact_count) <= max(
            2, 0.05 * exact_count
        )


def assert_frequent_addresses(result_df, rows: list[tuple]) -> None:
    counts = Counter((row[0], row[2].upper()) for row in rows)
    totals = Counter(row[0] for row in rows)
    actual = result_df.collect()
    assert {row[:2] for row in actual} >= {
        key for key, n in counts.items() if n >= 0.005 * totals[key[0]]
    }
    for borough, address, estimate, borough_rows in actual:
        assert (
            borough_rows == totals[borough]
            and counts[borough, address] >= 0.004 * borough_rows
        )
        assert abs(estimate - counts[borough, address]) <= 0.001 * borough_rows


@pytest.mark.parametrize(
    "name, exact, levels",
    [
        ("approx_return_quantiles", RETURNS_SQL, (0.01, 0.05, 0.5, 0.95, 0.99)),
        ("approx_response_percentiles", DURATIONS_SQL, (0.5, 0.9, 0.99)),
    ],
    ids=["returns", "durations"],
)
def test_quantile_rank_error_is_within_half_a_percent(
    spark, data_dir, name, exact, levels
):
    values_by_group = {
        row[:-1]: row[-1] for row in connect_duckdb(data_dir).sql(exact).fetchall()
    }
    actual = QUERIES[name](spark, data_dir).collect()
    assert len(actual) == len(values_by_group)
    for row in actual:
        values = values_by_group[row[: -len(levels) - 1]]
        estimates = list(row[-len(levels) :])
        assert row.n == len(values) and estimates == sorted(estimates)
        for q, estimate in zip(levels, estimates):
            min_rank = max(1, math.floor((q - 0.005) * row.n))
            max_rank = min(row.n, math.ceil((q + 0.005) * row.n + 1))
            assert (
                values[min_rank - 1] - 1e-12 <= estimate <= values[max_rank - 1] + 1e-12
            )


def test_address_estimates_on_complaint_log(spark, data_dir):
    rows = connect_duckdb(data_dir).sql(ADDRESSES_SQL).fetchall()
    assert_distinct_counts(QUERIES["approx_distinct_addresses"](spark, data_dir), rows)
    assert_frequent_addresses(
        QUERIES["approx_frequent_addresses"](spark, data_dir), rows
    )


def test_address_estimates_beyond_sketch_capacity(many_addresses):
    rows = list(
        zip(*(column.to_pylist() for column in many_addresses.toArrow().columns))
    )
    assert_distinct_counts(estimate_distinct_addresses(many_addresses), rows)
    assert_frequent_addresses(find_frequent_addresses(many_addresses), rows)
