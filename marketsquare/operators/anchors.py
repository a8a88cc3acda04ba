"""Track an anchor price that resets to the current price whenever the two differ by more than a threshold.

Each reset depends on the previous one, but a long series can still be split into segments. For any initial
anchor, a segment's first reset occurs at one of its running highs or lows and determines all later resets. Each
segment is therefore summarized by the final anchor that follows from each such extreme. A sequential pass over
these small summaries gives every segment its initial anchor, and the segments are then scanned in parallel.
"""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketsquare.operators.ordering import SortOrder, add_large_group_row_number
from marketsquare.operators.skew import split_known_hot_keys, split_hot_keys
from marketsquare.session import get_rows_per_task


def detect_anchor_resets(
    quotes: DataFrame,
    order: SortOrder,
    threshold: float,
    key_rows: DataFrame | None = None,
    is_hot: bool | None = None,
    with_ends: bool = False,
) -> DataFrame:
    """Return the rows where a ``symbol``'s anchor resets to ``price``, with the previous anchor in ``anchor_price``.

    Prices must be positive. The anchor resets when the relative price change exceeds ``threshold``. A symbol's
    first row initializes the anchor and has a null ``anchor_price``. See ``split_hot_keys`` for ``key_rows``, and
    ``running_max`` for ``is_hot``.

    ``with_ends`` also returns the last row of every segment, and so of every symbol; ``is_jump`` then flags resets.
    """
    regular_df, hot_df = (
        split_hot_keys(quotes, ["symbol"], key_rows)
        if is_hot is None
        else split_known_hot_keys(quotes, is_hot)
    )
    row_number = F.row_number().over(Window.partitionBy("symbol").orderBy(*order))
    numbered_df = regular_df.withColumns(
        {"_position": row_number, "anchor_price": F.lit(None).cast("double")}
    )
    resets_df = _scan_segments(numbered_df, ["symbol"], threshold)
    if hot_df is not None:
        segment_id = F.expr(f"_position DIV {get_rows_per_task(quotes.sparkSession)}")
        segments_df = add_large_group_row_number(
            hot_df, ["symbol"], order, "_position"
        ).withColumn("_piece", segment_id)
        initialized_df = segments_df.join(
            _compute_initial_anchors(segments_df, threshold), ["symbol", "_piece"]
        )
        hot_resets_df = _scan_segments(
            initialized_df, ["symbol", "_piece"], threshold
        ).drop("_piece")
        resets_df = hot_resets_df if is_hot else resets_df.unionByName(hot_resets_df)
    resets_df = resets_df.select(*quotes.columns, "anchor_price", "is_jump")
    return resets_df if with_ends else resets_df.where("is_jump").drop("is_jump")


def _scan_segments(
    segments_df: DataFrame, keys: list[str], threshold: float
) -> DataFrame:
    """Return each segment's resets and last row. Input rows hold the initial anchor, or null, in ``anchor_price``."""

    def update_anchor(anchor: float | None, price: float) -> float:
        return (
            price if anchor is None or abs(price / anchor - 1) > threshold else anchor
        )

    def scan_segment(segment: pa.Table) -> pa.Table:
        segment = segment.sort_by("_position")
        initial_anchor = segment["anchor_price"][0].as_py()
        anchors = np.array(
            list(
                accumulate(
                    [initial_anchor, *segment["price"].to_numpy().tolist()],
                    update_anchor,
                )
            ),
            dtype=float,
        )
        previous_anchors = pa.array(anchors[:-1], from_pandas=True)
        with_anchors = segment.set_column(
            segment.column_names.index("anchor_price"), "anchor_price", previous_anchors
        )
        is_reset = anchors[1:] != anchors[:-1]
        return with_anchors.append_column("is_jump", pa.array(is_reset)).filter(
            np.append(is_reset[:-1], True)
        )

    return segments_df.groupBy(*keys).applyInArrow(
        scan_segment, segments_df.withColumn("is_jump", F.lit(True)).schema
    )


def _compute_initial_anchors(segments_df: DataFrame, threshold: float) -> DataFrame:
    """Compute each segment's initial ``anchor_price``, which is null for a symbol's first segment."""

    def summarize_segment(segment: pa.Table) -> pa.Table:
        segment = segment.sort_by("_position")
        prices = segment["price"].to_numpy()
        highs = np.maximum.accumulate(prices)
        lows = np.minimum.accumulate(prices)
        is_extreme = (np.diff(highs, prepend=0) > 0) | (
            np.diff(lows, prepend=np.inf) < 0
        )
        summary = segment.select(["symbol", "_piece"]).slice(0, 1)
        summary = summary.append_column("extremes", pa.array([prices[is_extreme]]))
        return summary.append_column(
            "endings", pa.array([_compute_final_anchors(prices, threshold)[is_extreme]])
        )

    def propagate_anchors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_symbol, anchor = None, None
        for batch in batches:
            initial_anchors = []
            for symbol, extremes, final_anchors in zip(
                batch["symbol"].to_pylist(), batch["extremes"], batch["endings"]
            ):
                if symbol != current_symbol:
                    current_symbol, anchor = symbol, None
                initial_anchors.append(anchor)
                if anchor is None:
                    anchor = final_anchors[0].as_py()
                elif (
                    triggers_reset := _exceeds_threshold(
                        extremes.values.to_numpy(), anchor, threshold
                    )
                ).any():
                    anchor = final_anchors[int(triggers_reset.argmax())].as_py()
            yield batch.select(["symbol", "_piece"]).append_column(
                "anchor_price", pa.array(initial_anchors, pa.float64())
            )

    key_schema = "symbol string, _piece bigint"
    return (
        segments_df.select("symbol", "_piece", "_position", "price")
        .groupBy("symbol", "_piece")
        .applyInArrow(
            summarize_segment,
            f"{key_schema}, extremes array<double>, endings array<double>",
        )
        .repartition("symbol")
        .sortWithinPartitions("symbol", "_piece")
        .mapInArrow(propagate_anchors, f"{key_schema}, anchor_price double")
    )


def _exceeds_threshold(
    prices: np.ndarray, anchors: np.ndarray | float, threshold: float
) -> np.ndarray:
    return np.abs(prices / anchors - 1) > threshold


def _compute_final_anchors(prices: np.ndarray, threshold: float) -> np.ndarray:
    """For each position, compute the segment's final anchor assuming a reset at that position."""
    num_prices = len(prices)
    highs, lows = [prices], [prices]
    while (window_size := 2 ** len(highs)) <= num_prices:
        half_size = window_size // 2
        highs.append(np.maximum(highs[-1][:-half_size], highs[-1][half_size:]))
        lows.append(np.minimum(lows[-1][:-half_size], lows[-1][half_size:]))

    # Find each position's next reset by binary lifting, skipping ranges that stay within the threshold.
    next_reset = np.arange(1, num_prices + 1)
    for level in reversed(range(len(highs))):
        start = np.minimum(next_reset, len(highs[level]) - 1)
        has_reset = _exceeds_threshold(
            highs[level][start], prices, threshold
        ) | _exceeds_threshold(lows[level][start], prices, threshold)
        next_reset += ((start == next_reset) & ~has_reset) * 2**level

    last_reset = np.where(next_reset < num_prices, next_reset, np.arange(num_prices))
    while (last_reset[last_reset] != last_reset).any():
        last_reset = last_reset[last_reset]
    return prices[last_reset]
