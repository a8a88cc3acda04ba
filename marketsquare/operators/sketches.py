"""Approximate aggregations using mergeable sketches: tasks shuffle a fixed-size summary per group instead of rows."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A frequent-items sketch that tracks m items over n rows has a count error of at most this factor times n / m.
_FREQUENT_ITEMS_ERROR = 3.5


def approximate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    rank_error: float = 0.001,
) -> DataFrame:
    """Return each group's exact non-null count ``n`` and the named quantiles, accurate to within ``rank_error``."""
    estimates = F.percentile_approx(
        value, list(quantiles.values()), math.ceil(1 / rank_error)
    )
    grouped_df = df.groupBy(*keys).agg(
        F.count(value).alias("n"), estimates.alias("estimates")
    )
    return grouped_df.select(
        *keys,
        "n",
        *(F.col("estimates")[i].alias(name) for i, name in enumerate(quantiles))
    )


def frequent_items(
    df: DataFrame,
    keys: Sequence[str],
    item_col: str,
    min_share: float,
    max_error: float,
) -> DataFrame:
    """Return the items that make up at least ``min_share`` of their group's ``n_rows``, with their ``n_estimate``.

    There are no false negatives. Estimates are off by at most ``max_error`` times the group's row count, and no
    item with a share below ``min_share - max_error`` is returned.
    """
    margin = max_error / 2
    max_items = math.ceil(1 / (min_share - max_error))
    sketch_size = max(max_items, math.ceil(_FREQUENT_ITEMS_ERROR / margin))
    top_items = F.call_function(
        "approx_top_k", F.col(item_col), F.lit(max_items), F.lit(sketch_size)
    )
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias("n_rows"), top_items.alias("leaders"))
        .select(*keys, F.inline("leaders").alias(item_col, "n_estimate"), "n_rows")
        .filter(F.col("n_estimate") >= (min_share - margin) * F.col("n_rows"))
    )
