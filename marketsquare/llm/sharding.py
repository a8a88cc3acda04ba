"""A two-pass external shuffle into shards, using only DataFrame operations.

The first pass partitions rows by a seeded hash into buckets that fit in memory. The second loads each bucket,
applies a Fisher-Yates shuffle and writes it. Concatenated, the buckets form a uniformly random permutation of all rows
(Sanders, "Random permutations on distributed, external and hierarchical memory", 1998), which is split into shards.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketsquare.llm.frames import add_surrogate_key, unwrap_with_results
from marketsquare.operators.joins import broadcast_if_small
from marketsquare.storage.formats import read_files, write_files

# Memory used per row, excluding its text.
ROW_OVERHEAD_BYTES = 256


def write_shards(
    docs_df: DataFrame,
    output_dir: str,
    num_shards: int,
    seed: int = 0,
    bucket_bytes: int = 16 << 20,
) -> DataFrame:
    """Write the rows in random order to ``output_dir``/shard=N as Parquet, and return the written data.

    Adds a zero-based ``shard`` and ``slot``, the row's contiguous zero-based index within its shard. Shard row counts
    differ by at most one; with fewer rows than shards, empty shards have no directory. The order depends on the ids,
    the seed and the number of buckets, not on the input partitioning. Null texts and duplicate rows are preserved.
    Each task needs about eight times ``bucket_bytes`` of memory. ``output_dir`` must not already exist.
    """
    if num_shards < 1:
        raise ValueError("shards must be positive")
    records_df = add_surrogate_key(docs_df)
    num_rows, text_bytes = records_df.agg(
        F.count("*"), F.sum(F.octet_length("record.text"))
    ).first()
    num_buckets = max(
        1, math.ceil(((text_bytes or 0) + num_rows * ROW_OVERHEAD_BYTES) / bucket_bytes)
    )
    bucketed_df = records_df.withColumn(
        "bucket", F.pmod(F.xxhash64(F.lit(seed), "key"), F.lit(num_buckets)).cast("int")
    )

    # The unpartitioned window is safe because it only processes one row per bucket.
    bucket_offset = F.sum("count").over(Window.orderBy("bucket")) - F.col("count")
    offsets_df = broadcast_if_small(
        bucketed_df.groupBy("bucket")
        .count()
        .select("bucket", bucket_offset.alias("offset"))
    )
    sorted_by_key = F.array_sort(
        F.collect_list(F.struct("key", "record")),
        lambda left, right: (left["key"] > right["key"]).cast("int")
        - (left["key"] < right["key"]).cast("int"),
    )
    partitioned_df = bucketed_df.join(offsets_df, "bucket").repartitionById(
        num_buckets, "bucket"
    )
    grouped_df = partitioned_df.groupBy("bucket", "offset").agg(
        sorted_by_key["record"].alias("record"), F.count("*").alias("rows")
    )

    steps = F.sequence(F.lit(0).cast("long"), F.col("rows") - 1)
    swaps = F.transform(
        steps, lambda step: F.pmod(F.xxhash64(F.lit(seed), "bucket", step), step + 1)
    )
    shuffled_df = grouped_df.select(
        "offset",
        F.inline(F.arrays_zip("record", fisher_yates_positions(swaps).alias("place"))),
    )

    ranked_df = shuffled_df.selectExpr(
        "record",
        "offset + place AS rank",
        f"rank * {num_shards} div {max(num_rows, 1)} AS shard",
    )
    slot = F.expr(f"rank - (shard * {num_rows} + {num_shards - 1}) div {num_shards}")
    output_df = unwrap_with_results(
        ranked_df, slot=slot, shard=F.col("shard").cast("int")
    )
    write_files(
        output_df.sortWithinPartitions("shard", "slot"),
        output_dir,
        "parquet",
        ["shard"],
    )
    return read_files(docs_df.sparkSession, [output_dir], "parquet", output_df.schema)


def fisher_yates_positions(swaps: Column) -> Column:
    """Return each item's final position, where zero-based step i swaps positions i and ``swaps[i]`` <= i.

    SQL arrays are immutable, so the swaps are traced rather than applied. Step i puts item i at position
    ``swaps[i]``. The next step j that draws this position evicts the item to position j, where the first step that
    draws j evicts it again, and so on. Pointer doubling resolves all of these chains in O(n log n) time.
    """

    def trace_swaps(swaps: Column) -> Column:
        draws = F.transform(swaps, lambda position, step: _swap_event(position, step))
        visits = F.sort_array(
            F.concat(
                draws,
                F.transform(
                    swaps, lambda _, step: _swap_event(step, step, drawn=False)
                ),
            )
        )
        return _let(_let(visits, _with_evictions), _resolve_eviction_chains)

    return _let(swaps, trace_swaps)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` to a lambda variable so that it is evaluated once, however often ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _swap_event(position: Column, step: Column, drawn: bool = True) -> Column:
    """Build the struct for one write of a swap: item ``step`` to the drawn position, or the evicted item to ``step``."""
    return F.struct(
        position.cast("int").alias("place"),
        step.alias("step"),
        F.lit(drawn).alias("drawn"),
    )


def _with_evictions(visits: Column) -> Column:
    """Add ``evicted_by``, the next step to write the same position, to ``visits`` sorted by position and step."""

    def add_evicted_by(visit: Column, index: Column) -> Column:
        next_visit = F.get(visits, index + 1)
        evicted_by = F.when(next_visit["place"] == visit["place"], next_visit["step"])
        return F.struct(
            *(visit[name].alias(name) for name in ("step", "drawn", "place")),
            evicted_by.alias("evicted_by"),
        )

    return F.transform(visits, add_evicted_by)


def _resolve_eviction_chains(visits: Column) -> Column:
    # A step that draws its own position visits it twice. Keep only the second visit, which overwrites the first.
    self_visits = F.filter(
        visits,
        lambda v: (v["step"] == v["place"]) & ~v["evicted_by"].eqNullSafe(v["step"]),
    )
    next_positions = F.transform(
        self_visits, lambda visit: F.coalesce(visit["evicted_by"], visit["place"])
    )
    doubling_rounds = F.sequence(F.lit(1), F.ceil(F.log2(F.size(visits))))
    chain_ends = F.aggregate(
        doubling_rounds,
        next_positions,
        lambda pointers, _: F.transform(pointers, lambda position: pointers[position]),
    )
    draws = F.sort_array(F.filter(visits, lambda visit: visit["drawn"]))
    return _let(
        chain_ends,
        lambda ends: F.transform(
            draws, lambda v: F.coalesce(F.get(ends, v["evicted_by"]), v["place"])
        ),
    )
