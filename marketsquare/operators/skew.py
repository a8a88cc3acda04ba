"""Handle data skew by detecting hot keys, which have too many rows for one task.

Keys are tracked by their 64-bit hash. This bounds the size of the hot key list regardless of key type and treats
null like any other key. At worst, a hash collision causes a small key to be split unnecessarily.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketsquare.session import get_rows_per_task

# Only the largest keys are split. Any other key holds less than 1 / MAX_HOT_KEYS of all rows and takes
# the regular path, which gives the same result.
MAX_HOT_KEYS = 50_000
SMALL_SPLIT_BYTES = 4 * 2**20


def find_hot_keys(key_rows: DataFrame, limit: int) -> dict[int, int]:
    """Map the hash of each key in ``key_rows`` with more than ``limit`` rows to ``ceil(row count / limit)``."""
    hot_keys_df = (
        key_rows.groupBy(F.xxhash64(*key_rows.columns).alias("key_hash"))
        .agg(F.expr(f"ceil(count(*) / {limit}) AS shares"))
        .filter("shares > 1")
        .orderBy(F.desc("shares"), "key_hash")
        .limit(MAX_HOT_KEYS)
    )
    return dict(hot_keys_df.collect())


def split_hot_keys(
    df: DataFrame, keys: Sequence[str], key_rows: DataFrame | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into regular-key rows and hot-key rows. The latter is None if there are no hot keys.

    This triggers a Spark job to count keys. If ``df`` is expensive to compute, pass a cheaper DataFrame to count
    as ``key_rows``. It must contain only the key columns, with at least as many rows per key as ``df``.
    """
    keys_df = df.select(*keys) if key_rows is None else key_rows
    hot_keys = find_hot_keys(keys_df, get_rows_per_task(df.sparkSession))
    if not hot_keys:
        return df, None
    hashed_df = df.withColumn("_key_hash", F.xxhash64(*keys_df.columns))
    is_hot = F.expr(
        f"_key_hash IN ({', '.join(f'{key_hash}L' for key_hash in hot_keys)})"
    )
    return hashed_df.filter(~is_hot).drop("_key_hash"), hashed_df.filter(is_hot).drop(
        "_key_hash"
    )


def split_known_hot_keys(
    df: DataFrame, is_hot: bool
) -> tuple[DataFrame, DataFrame | None]:
    """Like ``split_hot_keys``, but for one side of an earlier split, so that chained operators count keys only once."""
    return (df.limit(0), df) if is_hot else (df, None)


def aggregate_with_shared_shuffle(
    df: DataFrame, keys: Sequence[str], agg_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a chain of aggregations whose grouping columns all include ``keys``.

    Regular keys are repartitioned once and need no further shuffle. Hot keys are shuffled once per aggregation,
    each time with partial aggregation, which keeps them distributed across many tasks.
    """
    regular_df, hot_df = split_hot_keys(df, keys)
    result = agg_fn(regular_df.repartition(*keys))
    return result if hot_df is None else result.unionByName(agg_fn(hot_df))


def repartition_if_small(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition ``df`` across all cores if it is too small for Spark's input splits to use them all."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, *columns)
        if estimate_size_bytes(df) < num_cores * SMALL_SPLIT_BYTES
        else df
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate without running a job. For a plain scan, this is the size on disk."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
