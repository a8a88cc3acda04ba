"""Partitioning strategies for mutable tables.

An update rewrites whole partitions, and every commit lists all partitions. The data-dependent strategies therefore
scale both partition count and partition size with the square root of the table size: 32 partitions for 8 MB, 1,024
for 8 GB and 32,768 for 8 TB.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ESTIMATED_ROW_BYTES = 32
_SINGLE_PARTITION_BYTES = 8 * 2**10
# IDs far outside the observed range wrap around, which bounds the partition count for any future IDs.
_SPARE_RANGES = 16


class Partitioning(NamedTuple):
    """A SQL partition expression and the number of additional rows it can accommodate (None means unlimited)."""

    expression: str
    headroom: int | None = None


# A fixed SQL expression, or a function that derives the partitioning from the table's data.
PartitionStrategy = str | Callable[[DataFrame], Partitioning]

# For tables that are only appended to or fully overwritten. Each task writes its rows without a shuffle.
SINGLE_PARTITION = "0"


def partition_by_days(column: str, days: int) -> str:
    """Partition into ranges of ``days`` days, for tables whose updates affect recent dates."""
    return f"floor(unix_date(CAST({column} AS DATE)) / {days})"


def partition_by_hash(
    *columns: str, within: str = SINGLE_PARTITION, row_bytes: int = ESTIMATED_ROW_BYTES
) -> PartitionStrategy:
    """Split each partition of the fixed expression ``within`` into hash buckets, for tables updated by key."""

    def choose_partitioning(df: DataFrame) -> Partitioning:
        row_counts = [
            count
            for _, count in df.selectExpr(f"{within} AS part")
            .groupBy("part")
            .count()
            .collect()
        ]
        num_buckets = math.ceil(
            _choose_partition_count(sum(row_counts) * row_bytes)
            / max(len(row_counts), 1)
        )
        return Partitioning(
            f"({within}) * {num_buckets} + pmod(xxhash64({', '.join(columns)}), {num_buckets})",
            sum(row_counts),
        )

    return choose_partitioning


def partition_by_id_range(column: str) -> PartitionStrategy:
    """Range-partition on an increasing ID, so that updates to recent IDs do not rewrite older partitions."""

    def choose_partitioning(df: DataFrame) -> Partitioning:
        row_count, min_id, max_id = df.agg(
            F.count(column), F.min(column), F.max(column)
        ).first()
        num_ranges = _choose_partition_count(row_count * ESTIMATED_ROW_BYTES)
        range_width = (
            2 ** ((max_id - min_id) // num_ranges).bit_length() if row_count else 1
        )
        return Partitioning(
            f"pmod({column} DIV {range_width}, {num_ranges * _SPARE_RANGES})", row_count
        )

    return choose_partitioning


def _choose_partition_count(size_bytes: int) -> int:
    return 2 ** round(math.log2(max(size_bytes / _SINGLE_PARTITION_BYTES, 1)) / 2)
