"""Row numbers and exact quantiles without shuffling a whole table or large group into a single partition."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketsquare.operators.joins import null_safe_join, salted_join
from marketsquare.operators.skew import split_hot_keys
from marketsquare.storage.scratch import checkpoint, materialize

SortOrder = Sequence[Column | str]

# monotonically_increasing_id() stores the row index in this many low bits, and the partition ID above them.
_INDEX_BITS = 33


def repartition_by_range(
    df: DataFrame, order: SortOrder, num_partitions: int | None = None
) -> DataFrame:
    """Range-partition rows by ``order``.

    Ties are broken by source partition ID, so even a large run of exact duplicates is split across partitions.
    Unlike a random salt, this is deterministic across task retries.
    """
    partition_args = [num_partitions] if num_partitions else []
    tagged_df = df.withColumn("_origin", F.spark_partition_id())
    return tagged_df.repartitionByRange(*partition_args, *order, "_origin").drop(
        "_origin"
    )


def sort_into_partitions(
    df: DataFrame,
    order: SortOrder,
    keep: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Sort rows into range partitions, adding the partition ID ``_part`` and the row's ``_index`` within it.

    The result is persisted with ``keep``, because Spark resamples the range boundaries each time it runs a sort.
    """
    sorted_df = repartition_by_range(df, order).sortWithinPartitions(*order)
    persisted_df = keep(sorted_df.withColumn("_id", F.monotonically_increasing_id()))
    position_exprs = (
        f"int(shiftright(_id, {_INDEX_BITS})) AS _part",
        f"_id & {2**_INDEX_BITS - 1} AS _index",
    )
    return persisted_df.selectExpr("* EXCEPT (_id)", *position_exprs)


def add_global_row_number(
    df: DataFrame,
    order: SortOrder,
    output_col: str,
    size: str | None = None,
    part: str | None = None,
    keep: Callable[[DataFrame], DataFrame] = partial(checkpoint, eager=False),
) -> DataFrame:
    """Add a 1-based global row number in ``order``. Only one count per partition is collected to the driver.

    ``size`` and ``part`` name optional output columns for the total row count and the row's range partition ID.
    ``keep`` persists the sorted partitions: a checkpoint preserves their order, and ``materialize`` suits large tables.
    """
    sorted_df = sort_into_partitions(df, order, keep)
    partition_sizes = dict(sorted_df.groupBy("_part").count().collect())
    offsets = list(
        accumulate(
            (
                partition_sizes.get(i, 0)
                for i in range(max(partition_sizes, default=0) + 1)
            ),
            initial=0,
        )
    )
    row_number = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_part] + _index + 1"
    )
    numbered_df = _with_row_number_columns(
        sorted_df, output_col, row_number, size, F.lit(offsets[-1])
    ).drop("_index")
    return (
        numbered_df.withColumnRenamed("_part", part)
        if part
        else numbered_df.drop("_part")
    )


def add_group_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    output_col: str,
    size: str | None = None,
) -> DataFrame:
    """Add a 1-based row number in ``order`` within groups of any size. ``size`` names an optional group size column."""
    regular_df, hot_df = split_hot_keys(materialize(df), keys)
    window = Window.partitionBy(*keys).orderBy(*order)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered_df = _with_row_number_columns(
        regular_df,
        output_col,
        F.row_number().over(window),
        size,
        F.count("*").over(full_window),
    )
    return (
        numbered_df
        if hot_df is None
        else numbered_df.unionByName(
            add_large_group_row_number(hot_df, keys, order, output_col, size)
        )
    )


def add_large_group_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    output_col: str,
    size: str | None = None,
) -> DataFrame:
    """Like ``add_group_row_number``, but using a range sort. The window processes one row per group and partition."""
    sorted_df = sort_into_partitions(df, [*keys, *order])
    window = Window.partitionBy(*keys).orderBy("_part")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        sorted_df.groupBy(*keys, "_part")
        .agg(F.count("*").alias("_rows"), F.max("_index").alias("_last"))
        .select(
            *keys,
            "_part",
            (F.sum("_rows").over(window) - F.col("_last")).alias("_offset"),
            F.sum("_rows").over(full_window).alias("_group_size"),
        )
    )
    joined_df = null_safe_join(sorted_df, offsets_df, [*keys, "_part"])
    numbered_df = _with_row_number_columns(
        joined_df,
        output_col,
        F.col("_index") + F.col("_offset"),
        size,
        F.col("_group_size"),
    )
    return numbered_df.drop("_part", "_index", "_offset", "_group_size")


def _with_row_number_columns(
    df: DataFrame,
    output_col: str,
    row_number: Column,
    size: str | None,
    row_count: Column,
) -> DataFrame:
    return df.withColumns(
        {output_col: row_number.cast("long")}
        | ({size: row_count.cast("long")} if size else {})
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    also: Sequence[Column] = (),
) -> DataFrame:
    """Return one row per group with the extra aggregates in ``also`` and the named quantiles of ``value``.

    Quantile q is linearly interpolated at position q * (n - 1) of the n sorted non-null values. Spark's built-in
    ``percentile`` gives the same results but holds all of a group's values in one task's memory.
    """
    flagged_df = df.withColumn("_absent", F.col(value).isNull())
    numbered_df = add_group_row_number(
        flagged_df, [*keys, "_absent"], [value], "_number", size="_count"
    )

    def interpolate_quantile(q: float) -> Column:
        position = F.when(~F.col("_absent"), (F.col("_count") - 1) * q)
        lower = F.max(F.when(F.col("_number") - 1 == F.floor(position), F.col(value)))
        upper = F.max(F.when(F.col("_number") - 1 == F.ceil(position), F.col(value)))
        return lower + (upper - lower) * F.max(position % 1)

    return numbered_df.groupBy(*keys).agg(
        *also, *(interpolate_quantile(q).alias(name) for name, q in quantiles.items())
    )


def add_percent_rank(df: DataFrame, value: str, output_col: str) -> DataFrame:
    """Add ``output_col`` with the fraction of all rows whose ``value`` is strictly lower."""
    numbered_df = add_global_row_number(df, [value], "_number", size="_count")
    ranks_df = numbered_df.groupBy(value).agg(
        ((F.min("_number") - 1) / F.max("_count")).alias(output_col)
    )
    return salted_join(numbered_df, ranks_df, [value], "_number", "left").select(
        *df.columns, output_col
    )
