"""Count aggregations and top-k rankings. Counts are always in a column named ``n``, and ranks in ``place``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketsquare.operators.ordering import SortOrder, add_global_row_number


def count_by(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Count the rows for each distinct combination of keys."""
    return df.groupBy(*keys).agg(F.count("*").alias("n"))


def sum_counts_by(counts: DataFrame, *keys: Column | str) -> DataFrame:
    """Roll up finer-grained counts to the given keys."""
    return counts.groupBy(*keys).agg(F.sum("n").alias("n"))


def top_k_by_count(counts: DataFrame, label_col: str, k: int) -> DataFrame:
    """Return the ``k`` labels with the highest counts, breaking ties by label. Each task emits only its top ``k``."""
    order = [F.desc("n"), label_col]
    rank = F.row_number().over(Window.orderBy(*order)).cast("long")
    return counts.orderBy(*order).limit(k).select(rank.alias("place"), label_col, "n")


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: SortOrder, k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group. Spark applies the limit both before and after the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    top_df = df.withColumn("place", rank).filter(F.col("place") <= k)
    return top_df.withColumn("place", F.col("place").cast("long"))


def rank_with_share(counts: DataFrame, label_col: str) -> DataFrame:
    """Return every label with its count, share of the total and rank."""
    ranked_df = add_global_row_number(counts, [F.desc("n"), label_col], "place")
    return ranked_df.select(
        label_col,
        "n",
        (F.col("n") / ranked_df.agg(F.sum("n")).scalar()).alias("share"),
        "place",
    )
