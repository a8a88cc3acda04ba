"""Alerts on large price moves in the live quote feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketsquare.functions.numeric import simple_return
from marketsquare.operators.anchors import detect_anchor_resets
from marketsquare.operators.series import running_max
from marketsquare.operators.skew import split_hot_keys
from marketsquare.quotes.ticks import QUOTE_COLUMNS, filter_positive_quotes
from marketsquare.sources.tables import SCHEMAS
from marketsquare.storage.layouts import SINGLE_PARTITION
from marketsquare.storage.scratch import materialize
from marketsquare.streaming.job import StreamJob

# 5% plus an epsilon, so that floating-point error on a move of exactly 5% does not trigger an alert.
MOVE_THRESHOLD = 0.050000001

_RECENCY_SORT_COLUMNS = ("quote_time", "published_at", "tick_id", "carried")


class MoveAlerts(StreamJob):
    """Appends to ``alerts`` whenever a price has moved beyond the threshold since the symbol's last alert.

    Quotes are processed in publication order, and any quote older than one already accepted is dropped. The
    ``anchors`` table stores each symbol's latest quote with its anchor price in the price column. Prepending
    that row to the batch carries the state for both rules across batches. Keyed streaming state would also
    work, but would send all quotes for a hot symbol through a single task.
    """

    input_schema = SCHEMAS["quote_ticks"]

    def __init__(
        self, spark: SparkSession, output: str, threshold: float = MOVE_THRESHOLD
    ):
        super().__init__(spark, output)
        self.threshold = threshold
        quote_schema = (
            "tick_id bigint, symbol string, quote_time timestamp_ntz, price double"
        )
        self.alerts = self.table(
            "alerts",
            f"{quote_schema}, anchor_price double, price_move double",
            "year(quote_time)",
        )
        self.anchors = self.table(
            "anchors", f"{quote_schema}, published_at timestamp_ntz", SINGLE_PARTITION
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_quotes_df = filter_positive_quotes(batch_df).select(
            *QUOTE_COLUMNS, "published_at", F.lit(False).alias("carried")
        )
        quotes_df = new_quotes_df.unionByName(
            self.anchors.read().withColumn("carried", F.lit(True))
        )
        # Split hot keys once for both rules. A second split would recount the batch and recompute the first rule per side.
        regular_df, hot_df = split_hot_keys(quotes_df, ["symbol"])
        jumps_and_latest_df = self._jumps_and_ends(regular_df, is_hot=False)
        if hot_df is not None:
            jumps_and_latest_df = jumps_and_latest_df.unionByName(
                self._jumps_and_ends(hot_df, is_hot=True)
            )
        jumps_and_latest_df = materialize(jumps_and_latest_df)

        moves_df = jumps_and_latest_df.filter("is_jump AND anchor_price IS NOT NULL")
        price_move = simple_return(F.col("price"), F.col("anchor_price"))
        self.alerts.append(moves_df.withColumn("price_move", price_move), batch_id)

        # Write the anchors last, so that a replayed batch whose alerts were not committed starts from the old anchors.
        jump_order = F.when(
            F.col("is_jump"), F.struct(~F.col("carried"), "published_at", "tick_id")
        )
        by_symbol = jumps_and_latest_df.filter(F.isnotnull("symbol")).groupBy("symbol")
        anchors_df = by_symbol.agg(
            F.max(F.struct(*_RECENCY_SORT_COLUMNS)).alias("newest"),
            F.max_by("price", jump_order).alias("price"),
        )
        self.anchors.overwrite(anchors_df.select("symbol", "newest.*", "price"))

    def _jumps_and_ends(self, quotes_df: DataFrame, is_hot: bool) -> DataFrame:
        """Drop out-of-order quotes, then return the price jumps and each symbol's last (and thus latest) quote."""
        order_by = [F.desc("carried"), "published_at", "tick_id"]
        with_recency_df = quotes_df.withColumn(
            "recency", F.struct(*_RECENCY_SORT_COLUMNS)
        )
        in_order_df = running_max(
            with_recency_df, ["symbol"], order_by, "recency", "newest", is_hot=is_hot
        ).filter("recency = newest")
        return detect_anchor_resets(
            in_order_df.select(quotes_df.columns),
            order_by,
            self.threshold,
            is_hot=is_hot,
            with_ends=True,
        )

    def result(self) -> DataFrame:
        return self.alerts.read()
