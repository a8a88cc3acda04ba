"""Window functions over series of any length.

A plain window sends an entire series to one task. These operators use a plain window for regular keys and split
only hot keys into ordered chunks, so the only overhead for a table without hot keys is a count of its keys.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from marketsquare.operators.joins import null_safe_join
from marketsquare.operators.ordering import (
    SortOrder,
    add_large_group_row_number,
    sort_into_partitions,
)
from marketsquare.operators.skew import split_known_hot_keys, split_hot_keys
from marketsquare.session import get_rows_per_task


def apply_series_window(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    window_fn: Callable[[DataFrame, WindowSpec], DataFrame],
    lookback_rows: int,
    preprocess: Callable[[DataFrame], DataFrame] = lambda df: df,
    key_rows: DataFrame | None = None,
) -> DataFrame:
    """Add a zero-based ``series_pos`` and the columns that ``window_fn`` computes over the window passed to it.

    ``window_fn`` may look back at most ``lookback_rows`` rows. A hot key's series is split into fixed-size chunks,
    each overlapping the previous one by ``lookback_rows`` rows that are dropped afterwards. ``preprocess`` can
    first deduplicate within each key, reusing the same shuffle. See ``split_hot_keys`` for ``key_rows``.
    """
    regular_df, hot_df = split_hot_keys(df, keys, key_rows)
    window = Window.partitionBy(*keys).orderBy(*order)
    position = F.row_number().over(window).cast("long") - 1
    result = window_fn(
        preprocess(regular_df.repartition(*keys)).withColumn("series_pos", position),
        window,
    )
    if hot_df is None:
        return result

    chunk_size = max(get_rows_per_task(df.sparkSession), lookback_rows)
    primary_chunk = F.expr(f"series_pos DIV {chunk_size}")
    last_chunk = F.expr(f"(series_pos + {lookback_rows}) DIV {chunk_size}")
    chunked_df = (
        add_large_group_row_number(preprocess(hot_df), keys, order, "series_pos")
        .withColumn("series_pos", F.col("series_pos") - 1)
        .withColumn("_chunk", F.explode(F.sequence(primary_chunk, last_chunk)))
    )
    hot_result = window_fn(
        chunked_df, Window.partitionBy(*keys, "_chunk").orderBy("series_pos")
    )
    return result.unionByName(
        hot_result.filter(F.col("_chunk") == primary_chunk).drop("_chunk")
    )


def running_max(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    value: str,
    output_col: str,
    key_rows: DataFrame | None = None,
    is_hot: bool | None = None,
) -> DataFrame:
    """Add ``output_col``, the maximum ``value`` in the series up to and including the current row.

    A hot key's series is range-partitioned, and each partition is joined to the maximum of the preceding ones.
    If ``df`` is one side of an earlier ``split_hot_keys``, set ``is_hot`` accordingly to skip recounting its keys.
    """
    regular_df, hot_df = (
        split_hot_keys(df, keys, key_rows)
        if is_hot is None
        else split_known_hot_keys(df, is_hot)
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    result = regular_df.withColumn(output_col, F.max(value).over(running_window))
    if hot_df is None:
        return result

    partitioned_df = sort_into_partitions(hot_df, [*keys, *order])
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_max_df = (
        partitioned_df.groupBy(*keys, "_part")
        .agg(F.max(value).alias("_carried"))
        .withColumn("_carried", F.max("_carried").over(preceding_window))
    )
    partition_window = (
        Window.partitionBy(*keys, "_part")
        .orderBy("_index")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    hot_result = null_safe_join(
        partitioned_df, preceding_max_df, [*keys, "_part"]
    ).withColumn(
        output_col, F.greatest("_carried", F.max(value).over(partition_window))
    )
    return result.unionByName(hot_result.select(result.columns))
