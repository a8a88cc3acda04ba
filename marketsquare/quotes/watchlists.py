"""Watchlist analyses computed for all fetch runs at once.

Most runs request the benchmark, which also has the most quotes, so a plain join on the symbol would be heavily
skewed toward one task. Quotes are aggregated to bars before they are joined to runs, and hot symbols are salted.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketsquare.functions.arrays import collect_sparse_entries, to_dense_array
from marketsquare.functions.calendar import (
    DEFAULT_INTERVAL,
    DEFAULT_LOOKBACK,
    bar_start,
    day_of,
    period_start,
    seconds_between,
)
from marketsquare.functions.numeric import TRADING_DAYS_PER_YEAR, simple_return
from marketsquare.functions.text import split_symbols
from marketsquare.operators.as_of import as_of_join, compact_facts
from marketsquare.operators.joins import salted_join
from marketsquare.prices.cleaning import ticker_window
from marketsquare.quotes.ticks import (
    build_closing_bars,
    filter_finite_quotes,
    quote_struct,
)
from marketsquare.storage.scratch import materialize


def sorted_symbols() -> Column:
    """Return a run's distinct symbols in ascending order."""
    return F.sort_array(F.array_distinct(split_symbols(F.col("tickers"))))


def explode_run_symbols(runs: DataFrame) -> DataFrame:
    """Return one row per run and symbol, numbered in order of first occurrence, with its occurrence count."""
    run_window = Window.partitionBy("run_id").orderBy("first_entry")
    return (
        runs.repartition("run_id")
        .select(
            "run_id",
            F.posexplode(split_symbols(F.col("tickers"))).alias("entry", "symbol"),
        )
        .groupBy("run_id", "symbol")
        .agg(F.min("entry").alias("first_entry"), F.count("*").alias("mentions"))
        .select(
            "run_id",
            "symbol",
            F.row_number().over(run_window).cast("long").alias("list_pos"),
            "mentions",
        )
    )


def build_run_requests(runs: DataFrame) -> DataFrame:
    """Return one row per run and symbol, with defaults applied. ``first_day`` is null for an invalid lookback."""
    last_day = day_of(F.col("started_at"))
    return runs.select(
        "run_id",
        "started_at",
        period_start(last_day, F.coalesce("lookback", F.lit(DEFAULT_LOOKBACK))).alias(
            "first_day"
        ),
        last_day.alias("last_day"),
        F.coalesce("bar_interval", F.lit(DEFAULT_INTERVAL)).alias("bar_interval"),
        F.posexplode(sorted_symbols()).alias("position", "symbol"),
    )


def _build_quote_facts(
    requests: DataFrame, ticks: DataFrame, known_at: Column
) -> DataFrame:
    """Build as-of join facts for the requested symbols: each day's last quote, plus all quotes on request days."""
    facts = filter_finite_quotes(ticks).select(
        "symbol", known_at.alias("known_at"), quote_struct().alias("value")
    )
    compacted_facts = compact_facts(requests, facts, "symbol", "started_at")
    return materialize(
        compacted_facts.join(
            requests.select("symbol").distinct(), "symbol", "left_semi"
        )
    )


def get_bars_for_runs(runs: DataFrame, ticks: DataFrame) -> DataFrame:
    """Return the bars for each run's symbols, period and interval.

    Bars that ended before a run started are the same for every run. Only the bar still open at the run's start
    depends on the time of day; its close is the latest quote as of that time.
    """
    requests = (
        build_run_requests(runs)
        .withColumn("open_bar", bar_start(F.col("last_day"), F.col("bar_interval")))
        .filter("first_day IS NOT NULL AND open_bar IS NOT NULL")
    )
    quotes = _build_quote_facts(requests, ticks, F.col("quote_time"))
    bars = build_closing_bars(quotes.select("symbol", "value.*"))
    completed_bars = (
        salted_join(
            requests,
            bars,
            ["symbol", "bar_interval"],
            "run_id",
            fan_out=TRADING_DAYS_PER_YEAR,
        )
        .filter("bar_date < open_bar AND close_date >= first_day")
        .select("run_id", "symbol", "bar_date", "close_price")
    )
    open_bars = (
        as_of_join(requests, quotes, "symbol", "started_at")
        .filter(
            day_of(F.col("value.quote_time")) >= F.greatest("open_bar", "first_day")
        )
        .selectExpr(
            "run_id", "symbol", "open_bar AS bar_date", "value.price AS close_price"
        )
    )
    return completed_bars.unionByName(open_bars)


def find_symbols_without_data(runs: DataFrame, ticks: DataFrame) -> DataFrame:
    """Find each run's symbols that have no data, with the reason.

    Only the first quote of each day is needed. A sentinel row with a null day and the minimum timestamp marks
    every symbol that has any quotes, which distinguishes it from an unknown symbol.
    """
    first_quote_times = materialize(
        filter_finite_quotes(ticks)
        .groupBy("symbol", day_of(F.col("quote_time")).alias("day"))
        .agg(F.min("quote_time").alias("known_at"))
    )
    sentinels = first_quote_times.selectExpr(
        "symbol", "TIMESTAMP_NTZ '0001-01-01' AS known_at"
    ).distinct()
    facts = first_quote_times.unionByName(
        sentinels, allowMissingColumns=True
    ).withColumn("value", F.struct("day"))
    reason = (
        F.when(F.isnull("first_day"), "bad_lookback")
        .when(F.isnull("value"), "unknown_symbol")
        .when(
            F.isnull("value.day") | (F.col("value.day") < F.col("first_day")),
            "no_data_in_period",
        )
    )
    joined = as_of_join(build_run_requests(runs), facts, "symbol", "started_at")
    return joined.select("run_id", "symbol", reason.alias("reason")).filter(
        F.isnotnull("reason")
    )


def get_quotes_as_of_run(runs: DataFrame, ticks: DataFrame) -> DataFrame:
    """Return, per run and symbol, the latest quote published as of the run's start, with its age."""
    requests = build_run_requests(runs).select("run_id", "symbol", "started_at")
    quotes = _build_quote_facts(
        requests, ticks, F.greatest("quote_time", "published_at")
    )
    age_seconds = seconds_between(F.col("value.quote_time"), F.col("started_at")).cast(
        "double"
    )
    joined = as_of_join(requests, quotes, "symbol", "started_at")
    return joined.select(
        "run_id",
        "symbol",
        "value.tick_id",
        "value.price",
        age_seconds.alias("age_seconds"),
    )


def build_price_trends(runs: DataFrame, closes: DataFrame) -> DataFrame:
    """Return, per run and date, an array of closes aligned with the run's symbols, with null for a missing close.

    Rows are shuffled once, by run and day of month, which also spreads a very long watchlist across many tasks.
    """
    partition_keys = ["run_id", "day_of_month"]
    # Spark's size estimate ignores the rows added by explode, so hint a sort-merge join to prevent a broadcast.
    symbol_lists = runs.select("run_id", sorted_symbols().alias("symbols"))
    symbol_lists = symbol_lists.withColumn(
        "day_of_month", F.expr("explode(sequence(1, 31))")
    ).hint("merge")
    requests = build_run_requests(runs).filter(F.isnotnull("first_day"))
    history = closes.withColumnRenamed("ticker", "symbol")
    return (
        salted_join(
            requests, history, ["symbol"], "run_id", fan_out=TRADING_DAYS_PER_YEAR
        )
        .filter("trade_date BETWEEN first_day AND last_day")
        .withColumn("day_of_month", F.dayofmonth("trade_date"))
        .repartition(*partition_keys)
        .groupBy(*partition_keys, "trade_date")
        .agg(
            collect_sparse_entries(F.col("position"), F.col("close_price")).alias(
                "cells"
            )
        )
        .join(symbol_lists, partition_keys)
        .select(
            "run_id",
            "trade_date",
            "symbols",
            to_dense_array(F.col("cells"), F.size("symbols")).alias("closes"),
        )
    )


def _compute_period_returns(runs: DataFrame, closes: DataFrame) -> DataFrame:
    """Compute the total return of each run's symbols that have at least two closes in its period.

    To avoid joining runs to full price histories, an as-of join looks up just two row-numbered closes: the last
    before the period and the last within it.
    """
    window = ticker_window()
    numbered_close = F.struct(
        F.row_number().over(window).cast("long").alias("number"),
        "close_price",
        F.lead("close_price").over(window).alias("next_close"),
        F.first("close_price").over(window).alias("first_close"),
    )
    facts = closes.select("ticker", "trade_date", numbered_close).toDF(
        "symbol", "known_at", "value"
    )
    period_bounds_expr = (
        "stack(2, false, first_day - 1, true, last_day) AS (is_end, day)"
    )
    probes = (
        build_run_requests(runs)
        .filter(F.isnotnull("first_day"))
        .selectExpr("run_id", "symbol", period_bounds_expr)
    )
    prior_close, last_close = (
        F.max(F.when(F.col("is_end") == is_end, F.col("value")))
        for is_end in (False, True)
    )
    total_return = simple_return(
        last_close["close_price"],
        F.coalesce(prior_close["next_close"], last_close["first_close"]),
    )
    return (
        as_of_join(probes, facts, "symbol", "day", key_rows=probes.select("symbol"))
        .groupBy("run_id", "symbol")
        .agg(
            (last_close["number"] - F.zeroifnull(prior_close["number"])).alias(
                "n_rows"
            ),
            total_return.alias("total_return"),
        )
        .filter("n_rows >= 2")
    )


def rank_within_runs(runs: DataFrame, closes: DataFrame) -> DataFrame:
    """Rank each run's symbols by total return over its period. A window partition holds at most one watchlist."""
    run_window = Window.partitionBy("run_id").orderBy(F.desc("total_return"), "symbol")
    return _compute_period_returns(runs, closes).withColumn(
        "place", F.row_number().over(run_window).cast("long")
    )


def compute_basket_performance(
    runs: DataFrame, closes: DataFrame, benchmark: str
) -> DataFrame:
    """Compute each run's equal-weighted basket return over its period, and its excess return over the benchmark.

    The benchmark return is computed for every run, but is included in the basket only if the run lists it.
    """
    benchmark_flags = runs.select(
        "run_id", F.array_contains(sorted_symbols(), benchmark).alias("lists_benchmark")
    )
    runs_with_benchmark = runs.withColumn(
        "tickers", F.concat_ws(",", "tickers", F.lit(benchmark))
    )
    is_benchmark = F.col("symbol") == benchmark
    total_return = F.col("total_return")
    constituent_return = F.when(~is_benchmark | F.col("lists_benchmark"), total_return)
    return (
        _compute_period_returns(runs_with_benchmark, closes)
        .join(benchmark_flags, "run_id")
        .groupBy("run_id")
        .agg(
            F.count(constituent_return).alias("n_symbols"),
            F.count_if(constituent_return > 0).alias("n_gained"),
            F.avg(constituent_return).alias("basket_return"),
            F.max(F.when(is_benchmark, total_return)).alias("benchmark_return"),
        )
        .filter("n_symbols > 0")
        .withColumn("excess_return", F.col("basket_return") - F.col("benchmark_return"))
    )
