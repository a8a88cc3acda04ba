"""Test the generic operators against naive reference implementations on skewed data."""

import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketsquare.operators import joins, skew
from marketsquare.operators.anchors import detect_anchor_resets
from marketsquare.operators.as_of import as_of_join, compact_facts
from marketsquare.operators.components import connected_components
from marketsquare.operators.ordering import (
    exact_quantiles,
    add_percent_rank,
    add_global_row_number,
    add_group_row_number,
    sort_into_partitions,
)
from marketsquare.operators.series import apply_series_window, running_max
from marketsquare.session import changed_settings
from tests.support import assert_same_rows, parse_timestamp, make_df

pytestmark = pytest.mark.usefixtures("tiny_tasks")


@pytest.fixture
def skewed(spark):
    rng = random.Random(0)
    keys = ["hot"] * 400 + [None] * 90 + ["small"] * 12 + ["single"]
    rows = [
        (key, step, float(rng.randrange(50)))
        for step, key in enumerate(rng.sample(keys, len(keys)))
    ]
    return make_df(
        spark, "key string, step int, value double", rng.sample(rows, len(rows))
    )


def get_max_partition_size(df) -> int:
    return max(size for _, size in df.groupBy(F.spark_partition_id()).count().collect())


def test_hot_keys_include_null(skewed):
    regular_df, hot_df = skew.split_hot_keys(skewed, ["key"])
    assert {row.key for row in hot_df.collect()} == {"hot", None}
    assert regular_df.count() == 13


def test_hot_keys_beyond_limit_are_treated_as_regular(skewed, monkeypatch):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 1)
    regular_df, hot_df = skew.split_hot_keys(skewed, ["key"])
    assert (regular_df.count(), hot_df.count()) == (103, 400)


def test_global_row_numbers_are_consecutive_and_sorted(skewed):
    rows = add_global_row_number(
        skewed, [F.desc("value"), "step"], "place", size="total"
    ).collect()
    assert [(row.place, row.total) for row in rows] == [
        (row_number, 503) for row_number in range(1, 504)
    ]
    assert rows == sorted(rows, key=lambda row: (-row.value, row.step))


def test_group_row_numbers_match_native_window(skewed):
    window = Window.partitionBy("key")
    expected_columns = {
        "place": F.row_number().over(window.orderBy("value")).cast("long"),
        "total": F.count("*").over(window),
    }
    duplicates_df = skewed.drop("step")
    assert_same_rows(
        add_group_row_number(duplicates_df, ["key"], ["value"], "place", "total"),
        duplicates_df.withColumns(expected_columns),
    )


def test_duplicate_rows_are_spread_across_partitions(spark):
    partitioned_df = sort_into_partitions(
        spark.range(800, numPartitions=8).select(F.lit("same").alias("value")),
        ["value"],
    )
    assert (
        max(size for _, size in partitioned_df.groupBy("_part").count().collect())
        <= 200
    )


def test_quantiles_are_exact_and_skip_nulls(skewed):
    with_nulls_df = skewed.withColumn(
        "value", F.expr("IF(step % 5 = 0 OR key = 'small', NULL, value)")
    )
    levels = {"low": 0.0, "middle": 0.5, "high": 0.9}
    expected_df = with_nulls_df.groupBy("key").agg(
        *(F.percentile("value", q).alias(name) for name, q in levels.items())
    )
    assert_same_rows(
        exact_quantiles(with_nulls_df, ["key"], "value", levels), expected_df
    )


def test_percent_rank_is_fraction_of_strictly_smaller_values(skewed):
    rows = skewed.collect()
    expected = [
        (*row, sum(other.value < row.value for other in rows) / len(rows))
        for row in rows
    ]
    assert_same_rows(add_percent_rank(skewed, "value", "below"), expected)


@pytest.mark.parametrize("reach", [1, 55])
def test_chunked_series_window_matches_native_window(skewed, reach):
    def add_rolling_sum(df, window):
        return df.withColumn(
            "recent", F.sum("value").over(window.rowsBetween(-reach, 0))
        )

    window = Window.partitionBy("key").orderBy("step")
    expected_df = add_rolling_sum(
        skewed.withColumn("series_pos", F.row_number().over(window).cast("long") - 1),
        window,
    )
    chunked_df = apply_series_window(skewed, ["key"], ["step"], add_rolling_sum, reach)
    assert_same_rows(chunked_df, expected_df)
    assert get_max_partition_size(chunked_df.filter("recent >= 0")) < 300


def test_running_max_on_hot_keys_matches_native_window(skewed):
    trending_df = skewed.withColumn(
        "value", F.when(F.col("value") < 3, F.col("step") * F.col("value"))
    )
    expected_df = trending_df.withColumn(
        "high", F.max("value").over(Window.partitionBy("key").orderBy("step"))
    )
    assert_same_rows(
        running_max(trending_df, ["key"], ["step"], "value", "high"), expected_df
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_native_join_and_distributes_hot_key(spark, skewed, how):
    labels_df = make_df(
        spark,
        "key string, label int",
        [("hot", 1), ("hot", 2), ("small", 3), (None, 4), ("unused", 5)],
    )
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        salted_df = joins.salted_join(skewed, labels_df, ["key"], "step", how)
        assert_same_rows(salted_df, skewed.join(labels_df, "key", how))
        assert get_max_partition_size(salted_df) < 500


def test_broadcast_hint_is_added_only_within_size_limit(skewed, monkeypatch, capsys):
    for max_bytes, expect_hint in ((10**6, True), (100, False)):
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_bytes)
        joins.broadcast_if_small(skewed).explain(extended=True)
        assert ("strategy=broadcast" in capsys.readouterr().out) == expect_hint


def test_as_of_join_on_compacted_facts_matches_brute_force(spark):
    rng = random.Random(1)

    def random_timestamp():
        return parse_timestamp("2024-03-01") + timedelta(
            hours=rng.randrange(0, 2000, 6)
        )

    facts = [
        (rng.choice("aaab"), random_timestamp(), rng.randrange(10**6))
        for _ in range(400)
    ]
    probes = [(rng.choice("aabc"), random_timestamp()) for _ in range(80)] + [
        facts[0][:2]
    ] * 2
    probes_df = make_df(spark, "key string, asked timestamp_ntz", probes)
    compacted_df = compact_facts(
        probes_df,
        make_df(spark, "key string, known_at timestamp_ntz, value int", facts),
        "key",
        "asked",
    )
    joined_df = as_of_join(probes_df, compacted_df, "key", "asked")
    expected = [
        (
            key,
            as_of,
            max(
                (
                    value
                    for fact_key, known_at, value in facts
                    if fact_key == key and known_at <= as_of
                ),
                default=None,
            ),
        )
        for key, as_of in probes
    ]
    assert_same_rows(joined_df, expected)
    assert compacted_df.count() < len(facts) * 0.7


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = [f"c{node_id}" for node_id in random.Random(2).sample(range(150), 150)]
    spokes = [f"s{node_id}" for node_id in range(100)]
    edges = [
        *zip(chain, chain[1:]),
        *(("hub", spoke) for spoke in spokes),
        ("x", "y"),
        ("y", "x"),
        ("lone", "lone"),
    ]
    components_df = connected_components(
        make_df(spark, "source string, target string", edges)
    )
    nodes_by_component = dict(
        components_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
        .collect()
    )
    assert sorted(nodes_by_component.values()) == sorted(
        map(sorted, [chain, ["hub", *spokes], ["x", "y"], ["lone"]])
    )
    assert all(label in nodes for label, nodes in nodes_by_component.items())


def test_chunked_anchor_resets_match_sequential_scan(spark):
    rng = np.random.default_rng(3)
    prices_by_symbol = {
        "lively": np.exp(rng.normal(0, 0.03, 500).cumsum()),
        "sleepy": np.exp(rng.normal(0, 0.004, 600).cumsum()).round(2),
        "rising": 1.001 ** np.arange(300),
        "short": np.array([1.0, 1.04, 1.06, 1.06, 10.0]),
    }
    rows, expected = [], []
    for symbol, prices in prices_by_symbol.items():
        anchor = None
        for step, price in enumerate(prices.tolist()):
            rows.append((symbol, step, price))
            if anchor is None or abs(price / anchor - 1) > 0.05:
                expected.append((symbol, step, price, anchor))
                anchor = price
    quotes_df = make_df(spark, "symbol string, step int, price double", reversed(rows))
    assert_same_rows(detect_anchor_resets(quotes_df, ["step"], 0.05), expected)
