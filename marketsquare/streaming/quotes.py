"""Streaming jobs that consume the live quote feed."""

from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketsquare.functions.calendar import day_of, window_start
from marketsquare.functions.numeric import is_finite
from marketsquare.quotes.ticks import (
    LATE_THRESHOLD_MINUTES,
    QUOTE_COLUMNS,
    is_late,
    filter_positive_quotes,
    quote_struct,
)
from marketsquare.session import run_concurrently
from marketsquare.sources.tables import SCHEMAS
from marketsquare.storage.layouts import (
    SINGLE_PARTITION,
    partition_by_days,
    partition_by_hash,
)
from marketsquare.storage.scratch import materialize
from marketsquare.storage.table import PartitionedTable
from marketsquare.streaming.job import StreamJob

_QUOTE_STRUCT_TYPE = "struct<quote_time: timestamp_ntz, tick_id: bigint, price: double>"


def _quote_day() -> Column:
    return F.unix_date(day_of(F.col("quote_time")))


def _build_dates_df(
    spark: SparkSession, column: str, days: list[int | None]
) -> DataFrame:
    """Convert ``_quote_day`` values to a DataFrame of dates that map to the same date partitions as their quotes."""
    return spark.createDataFrame(
        pa.table({column: pa.array(days, pa.date32())})
    ).coalesce(1)


def _deduplicate_quotes(
    quotes: DataFrame, *state_tables: PartitionedTable
) -> DataFrame:
    """Return the distinct quotes whose ``tick_id`` is not already in any of ``state_tables``.

    Duplicates can arrive at any time and files in any order, so no watermark could bound a state store of ids.
    The tables hold the deduplication state instead. Reads are pruned to the quotes' date partitions, and Parquet
    statistics skip ids outside their range.
    """
    # Collect the dates and id ranges in one pass for all tables. Skip it while the tables are all empty.
    id_ranges_df = quotes.groupBy(_quote_day()).agg(F.min("tick_id"), F.max("tick_id"))
    id_ranges = (
        id_ranges_df.collect()
        if any(table.current().folders for table in state_tables)
        else []
    )
    dates = _build_dates_df(
        quotes.sparkSession, "quote_time", [day for day, _, _ in id_ranges]
    )
    min_tick_id = min((low for _, low, _ in id_ranges if low is not None), default=None)
    max_tick_id = max(
        (high for _, _, high in id_ranges if high is not None), default=None
    )

    seen_ids = reduce(
        DataFrame.union,
        (table.read_around(dates).select("tick_id") for table in state_tables),
    )
    seen_ids = seen_ids.filter(F.col("tick_id").between(min_tick_id, max_tick_id))
    return quotes.distinct().join(seen_ids, "tick_id", "left_anti")


class IntradayBars(StreamJob):
    """Aggregate the quote feed into OHLC ``bars`` of ``bar_minutes`` each, regardless of file arrival order.

    Quotes published more than ``late_minutes`` after their event time are dropped. The rest are counted once and
    recorded in ``taken``. Bars are upserted with every batch, so the latest ones are visible before they close.
    """

    input_schema = SCHEMAS["quote_ticks"]

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        bar_minutes: int = 5,
        late_minutes: int = LATE_THRESHOLD_MINUTES,
        partition_days: int = 1,
    ):
        super().__init__(spark, output)
        self.bar_minutes = bar_minutes
        self.late_minutes = late_minutes
        bars_schema = (
            f"symbol string, window_start timestamp_ntz, first {_QUOTE_STRUCT_TYPE}, last {_QUOTE_STRUCT_TYPE},"
            " high_price double, low_price double, n_quotes bigint"
        )
        self.bars = self.table(
            "bars", bars_schema, partition_by_days("window_start", partition_days)
        )
        processed_ids_schema = "tick_id bigint, quote_time timestamp_ntz"
        self.taken = self.table(
            "taken",
            processed_ids_schema,
            partition_by_days("quote_time", partition_days),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        on_time_quotes = filter_positive_quotes(batch).filter(
            ~is_late(self.late_minutes)
        )
        deduplicated_quotes = _deduplicate_quotes(
            on_time_quotes.select(*QUOTE_COLUMNS), self.taken
        )
        # Observe the affected days while materializing the quotes to avoid an extra scan.
        days_observation = Observation()
        new_quotes = materialize(
            deduplicated_quotes.observe(
                days_observation, F.collect_set(_quote_day()).alias("days")
            )
        )
        dates = _build_dates_df(
            self.spark, "window_start", days_observation.get["days"]
        )
        single_quote_bars = new_quotes.select(
            "symbol",
            window_start(F.col("quote_time"), self.bar_minutes).alias("window_start"),
            quote_struct().alias("first"),
            quote_struct().alias("last"),
            F.col("price").alias("high_price"),
            F.col("price").alias("low_price"),
            F.lit(1).alias("n_quotes"),
        )
        # Write the bars first: once a quote is in ``taken``, a replayed batch drops it as a duplicate.
        self.bars.merge(single_quote_bars, self._combine, batch_id, around=dates)
        self.taken.append(new_quotes, batch_id)

    @staticmethod
    def _combine(partial_bars: DataFrame) -> DataFrame:
        return partial_bars.groupBy("symbol", "window_start").agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            F.sum("n_quotes").alias("n_quotes"),
        )

    def result(self) -> DataFrame:
        return self.bars.read().selectExpr(
            "symbol",
            "window_start",
            "first.price AS open_price",
            "high_price",
            "low_price",
            "last.price AS close_price",
            "n_quotes",
        )


class QuoteArchive(StreamJob):
    """Store every quote exactly once, in ``archive`` or ``quarantine``, and track the latest quotes in ``board``."""

    input_schema = SCHEMAS["quote_ticks"]
    _COUNTS = ("n_archived", "n_quarantined", "n_late")

    def __init__(self, spark: SparkSession, output: str, partition_days: int = 1):
        super().__init__(spark, output)
        counts_schema = ", ".join(f"{name} bigint" for name in self._COUNTS)
        self.archive = self.table(
            "archive",
            self.input_schema,
            partition_by_days("quote_time", partition_days),
        )
        self.quarantine = self.table("quarantine", self.input_schema, SINGLE_PARTITION)
        self.board = self.table(
            "board",
            f"symbol string, {counts_schema}, last {_QUOTE_STRUCT_TYPE}",
            partition_by_hash("symbol"),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        new_quotes = materialize(
            _deduplicate_quotes(batch, self.archive, self.quarantine)
        )
        is_valid = is_finite(F.col("price"))
        quote_stats = new_quotes.select(
            "symbol",
            is_valid.cast("long").alias("n_archived"),
            (~is_valid).cast("long").alias("n_quarantined"),
            (is_valid & is_late()).cast("long").alias("n_late"),
            F.when(is_valid, quote_struct()).alias("last"),
        )
        # Pre-aggregate to one row per symbol, because a merge rescans its input to find and size its partitions.
        symbol_stats = materialize(self._combine(quote_stats))
        # Write ``board`` first: once a quote is stored, a replayed batch drops it as a duplicate.
        self.board.merge(symbol_stats, self._combine, batch_id)
        run_concurrently(
            self.spark,
            partial(self.archive.append, new_quotes.filter(is_valid), batch_id),
            partial(self.quarantine.append, new_quotes.filter(~is_valid), batch_id),
        )

    def _combine(self, partial_stats: DataFrame) -> DataFrame:
        totals = (F.sum(name).alias(name) for name in self._COUNTS)
        return partial_stats.groupBy("symbol").agg(*totals, F.max("last").alias("last"))

    def result(self) -> DataFrame:
        latest_quote_exprs = (
            "last.quote_time AS last_time",
            "last.price AS last_price",
        )
        return self.board.read().selectExpr(
            "symbol", *self._COUNTS, *latest_quote_exprs
        )
