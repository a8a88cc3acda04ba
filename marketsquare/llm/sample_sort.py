"""A distributed sample sort for billions of small integer records.

Records come from *blocks*, table rows that each hold a few hundred thousand positions. They are shuffled as packed
bytes, one Spark row per block and bucket, because one row per record would cost several times as much as the sort.
Each bucket computes *replies* for its records, which are then joined back to the source blocks.

Records with equal keys are combined within each block before the shuffle: one representative is shuffled, and its
*duplicates* reuse its reply.
"""

import math
import zlib
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketsquare.llm.frames import repartition_by_bucket, store
from marketsquare.llm.packed import (
    to_binary_array,
    flat_bytes,
    is_run_start,
    lengths_to_offsets,
)
from marketsquare.storage.scratch import delete_materialized

Columns = list[np.ndarray]
Block = dict[str, bytes | int]
# Samples from an array of offsets, given the number of records that each offset represents.
Sampler = Callable[[np.ndarray, int], np.ndarray]

OFFSET_DTYPE = np.int32
SAMPLES_PER_BUCKET = 16
BUCKETS_PER_TASK = 4
_KEY_BITS = 42
# Sentinel slot for the rows that list a block's duplicates. They pass through the sort unchanged.
_DUPLICATES_SLOT = -1


class RecordSet(NamedTuple):
    """Records from one block: their offsets, their sort key, and a function returning the fields at given offsets."""

    offsets: np.ndarray
    key: Columns
    fields: Callable[[np.ndarray], Columns]


class SortSpec(NamedTuple):
    """Configuration for a sample sort.

    ``records`` may return several kinds of record per block, each with its own key format. ``splitters`` returns
    sampled records that have a key in every format, one key per kind. ``types`` lists the dtypes of the fields.
    """

    records: Callable[[Block], list[RecordSet]]
    splitters: Callable[[Block, Sampler], list[Columns]]
    types: list[DTypeLike]
    bucket_records: int


class Bucket(NamedTuple):
    """The records between two splitters, or one salted share of those equal to one. Ordered by slot, then share."""

    share: int
    blocks: np.ndarray
    offsets: np.ndarray
    fields: Columns


class DuplicateMap(NamedTuple):
    """Maps the ``offsets`` of a block's duplicates, which skip the shuffle, to their representatives (``sources``)."""

    offsets: np.ndarray
    sources: np.ndarray


def pack_rows(columns: Columns, dtypes: Sequence[DTypeLike]) -> np.ndarray:
    """Pack integer columns into a single record array."""
    return np.rec.fromarrays(columns, np.dtype([("", dtype) for dtype in dtypes]))


def unpack_rows(
    payloads: pa.ChunkedArray, dtypes: Sequence[DTypeLike]
) -> tuple[np.ndarray, Columns]:
    """Unpack binary payloads, returning the row count of each payload and the concatenated columns."""
    data, byte_offsets = flat_bytes(payloads.combine_chunks())
    rows = data.view([("", dtype) for dtype in dtypes])
    return np.diff(byte_offsets) // rows.itemsize, [
        rows[name].astype(np.int64) for name in rows.dtype.names
    ]


def to_payloads(rows: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split packed rows into binary payloads that begin at the row indices in ``starts``."""
    return to_binary_array(
        rows.view(np.uint8, np.ndarray), np.append(starts, len(rows)) * rows.itemsize
    )


def stable_argsort(columns: Columns) -> np.ndarray:
    """Return the stable sort order. Sorting keys and row indices packed into words is far faster than ``argsort``."""
    num_rows = len(columns[0])
    index_bits = num_rows.bit_length()
    row_indices = np.arange(num_rows)
    if (
        num_rows == 0
        or index_bits + max(int(np.ptp(column)).bit_length() for column in columns) > 63
    ):
        return np.lexsort(columns[::-1])
    words, used_bits = [], 63
    for column in reversed(columns):
        column = column - column.min()
        bits = int(column.max()).bit_length()
        if used_bits + bits > 63 or not words:
            words.append(np.zeros(num_rows, np.int64))
            used_bits = index_bits
        words[-1] |= column << used_bits
        used_bits += bits
    order = np.sort(words[0] | row_indices) & (2**index_bits - 1)
    for word in words[1:]:
        order = order[np.sort(word[order] | row_indices) & (2**index_bits - 1)]
    return order


def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    """Yield the rows of Arrow batches as dicts, one at a time."""
    for batch in batches:
        for index in range(len(batch)):
            yield batch.slice(index, 1).to_pylist()[0]


def sort_buckets(
    blocks_df: DataFrame,
    spec: SortSpec,
    bucket_fn: Callable[[Bucket], pa.Table],
    extra_schema: str,
) -> DataFrame:
    """Range-partition records into buckets, apply ``bucket_fn`` to each, and materialize the output with its ``slot``.

    ``bucket_fn`` must return the columns of ``pack_replies_by_block`` plus those in ``extra_schema``.
    """
    spark = blocks_df.sparkSession
    splitters = spark.sparkContext.broadcast(_choose_splitters(blocks_df, spec))
    dtypes = [OFFSET_DTYPE, *spec.types]
    schema = StructType.fromDDL(f"block long, reply binary, {extra_schema}, slot long")
    empty_table = to_arrow_schema(schema).empty_table()

    def partition_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            for kind, records in enumerate(spec.records(block)):
                bounds = (
                    splitters.value[kind]
                    if splitters.value
                    else [np.empty(0, np.int64)]
                )
                yield _partition_records(block["block"], kind, records, bounds, dtypes)

    def process_bucket(payloads: pa.Table) -> pa.Table:
        slot = payloads["slot"][0]
        share = payloads["share"][0]
        if slot.as_py() == _DUPLICATES_SLOT:
            replies = pa.table(
                {"block": payloads["block"], "reply": payloads["records"]}
            )
        else:
            payloads = payloads.sort_by([("block", "ascending"), ("kind", "ascending")])
            sizes, (offsets, *fields) = unpack_rows(payloads["records"], dtypes)
            replies = bucket_fn(
                Bucket(
                    share.as_py(),
                    np.repeat(payloads["block"].to_numpy(), sizes),
                    offsets,
                    fields,
                )
            )
        replies = replies.append_column("slot", pa.repeat(slot, len(replies)))
        return pa.concat_tables([empty_table, replies], promote_options="default")

    payloads_df = blocks_df.mapInArrow(
        partition_blocks, "slot long, share long, block long, kind long, records binary"
    )
    payloads_df = payloads_df.withColumn(
        "bucket",
        F.expr(f"if(slot = {_DUPLICATES_SLOT}, hash(share), int(slot div 2 + share))"),
    )
    num_buckets = len(splitters.value[0][0]) + 1 if splitters.value else 1
    partitioned_df = repartition_by_bucket(payloads_df, num_buckets, BUCKETS_PER_TASK)
    return store(
        partitioned_df.groupBy("bucket", "slot", "share").applyInArrow(
            process_bucket, schema
        )
    )


def _choose_splitters(blocks_df: DataFrame, spec: SortSpec) -> list[Columns]:
    """Pick evenly spaced keys from a seeded sample, sorted per key format. Only a few keys per bucket are collected."""

    def sample_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            keys_by_kind = spec.splitters(
                block,
                partial(
                    _sample_offsets,
                    block["block"],
                    SAMPLES_PER_BUCKET / spec.bucket_records,
                ),
            )
            keys = list(
                zip(
                    *(
                        np.stack(key_columns, axis=1).tolist()
                        for key_columns in keys_by_kind
                    )
                )
            )
            yield pa.record_batch(
                {"forms": pa.array(keys, pa.list_(pa.list_(pa.int64())))}
            )

    keys = sorted(
        blocks_df.mapInArrow(sample_keys, "forms array<array<long>>")
        .toArrow()["forms"]
        .to_pylist()
    )
    return [
        list(np.array(sorted(kind_keys)).T)
        for kind_keys in zip(*keys[SAMPLES_PER_BUCKET::SAMPLES_PER_BUCKET])
    ]


def _sample_offsets(
    seed: int, rate: float, offsets: np.ndarray, weight: int
) -> np.ndarray:
    return np.random.default_rng(seed).choice(
        offsets, math.ceil(len(offsets) * weight * rate)
    )


def _encode_row_keys(columns: Columns) -> pa.Array:
    """Encode each row as one equality key. Rows of up to 8 bytes become integers, which hash faster than bytes."""
    if sum(column.itemsize for column in columns) > 8:
        return to_payloads(
            pack_rows(columns, [column.dtype for column in columns]),
            np.arange(len(columns[0])),
        )
    packed_keys = columns[0]
    for column in columns[1:]:
        packed_keys = packed_keys.astype(np.uint64) << 8 * column.itemsize | column
    return pa.array(packed_keys)


def _combine(records: RecordSet) -> tuple[np.ndarray, pa.Array]:
    """Deduplicate records by key, returning the index of each key's first record and a payload of the duplicates.

    Duplicates occur in long runs, so the payload is delta- and run-length encoded.
    """
    key_ids = _encode_row_keys(records.key).dictionary_encode().indices.to_numpy()
    is_first = is_run_start(np.maximum.accumulate(key_ids))
    first_idx = np.flatnonzero(is_first)
    duplicate_idx = np.flatnonzero(~is_first)
    deltas = [
        np.diff(records.offsets[idx], prepend=0)
        for idx in (duplicate_idx, first_idx[key_ids[duplicate_idx]])
    ]
    run_starts = np.flatnonzero(is_run_start(*deltas))
    rows = pack_rows(
        [
            *(delta[run_starts] for delta in deltas),
            np.diff(run_starts, append=len(duplicate_idx)),
        ],
        [OFFSET_DTYPE] * 3,
    )
    return first_idx, to_payloads(rows, np.zeros(1, int))


def _unpack_duplicates(payloads: pa.ChunkedArray) -> DuplicateMap:
    pairs = [np.empty((2, 0), np.int64)]
    for index in range(len(payloads)):
        _, (*deltas, run_lengths) = unpack_rows(
            payloads[index : index + 1], [OFFSET_DTYPE] * 3
        )
        pairs.append(
            np.stack([np.repeat(delta, run_lengths).cumsum() for delta in deltas])
        )
    return DuplicateMap(*np.concatenate(pairs, axis=1))


def _search_splitters(
    key: Columns, splitters: Columns
) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right insertion points of each key among the sorted splitters."""
    left, right = np.zeros((2, len(key[0])), np.int64)
    tied = np.arange(len(key[0]))
    groups = np.zeros(len(splitters[0]), np.int64)
    for column, values in zip(key, splitters):
        bounds = groups << _KEY_BITS | values
        search_keys = left[tied] << _KEY_BITS | column[tied].astype(np.int64)
        left[tied] = right[tied] = positions = np.searchsorted(bounds, search_keys)
        tied = tied[np.append(bounds, -1)[positions] == search_keys]
        groups = np.searchsorted(bounds, bounds)
    right[tied] = np.searchsorted(groups, left[tied], "right")
    return left, right


def _partition_records(
    block_id: int,
    kind: int,
    records: RecordSet,
    splitters: Columns,
    dtypes: Sequence[DTypeLike],
) -> pa.RecordBatch:
    """Return one row per bucket and one for the duplicates. A hot key matching n splitters is salted into n shares."""
    distinct_idx, duplicates_payload = _combine(records)
    left, right = _search_splitters(
        [column[distinct_idx] for column in records.key], splitters
    )
    slots = left + right
    order = np.argsort(
        slots.astype(np.min_scalar_type(2 * len(splitters[0]))), kind="stable"
    )
    offsets = records.offsets[distinct_idx[order]]
    slot_starts = np.flatnonzero(is_run_start(slots[order]))
    first_idx = order[slot_starts]
    shares = zlib.crc32(str(block_id).encode()) % np.maximum(
        right[first_idx] - left[first_idx], 1
    )
    return pa.record_batch(
        {
            "slot": np.append(slots[first_idx], _DUPLICATES_SLOT),
            "share": np.append(shares, block_id),
            "block": np.full(len(first_idx) + 1, block_id),
            "kind": np.full(len(first_idx) + 1, kind),
            "records": pa.concat_arrays(
                [
                    to_payloads(
                        pack_rows([offsets, *records.fields(offsets)], dtypes),
                        slot_starts,
                    ),
                    duplicates_payload,
                ]
            ),
        }
    )


class PendingRanks(NamedTuple):
    """Ranks from 1 to ``limit``, not yet joined back to their blocks. A slot's ranks begin after ``starts[slot]``."""

    replies: DataFrame
    starts: np.ndarray
    limit: int


def rank_records(
    blocks_df: DataFrame, spec: SortSpec, rank_fn: Callable[[Bucket], np.ndarray]
) -> PendingRanks:
    """Rank all records globally, given a ``rank_fn`` that returns zero-based ranks within a bucket."""

    def rank_bucket(bucket: Bucket) -> pa.Table:
        ranks = rank_fn(bucket)
        replies = pack_replies_by_block(bucket.blocks, [bucket.offsets, ranks])
        return pa.table(
            replies | {"used": np.full(len(replies["block"]), ranks.max() + 1)}
        )

    replies_df = sort_buckets(blocks_df, spec, rank_bucket, "used long")
    slots, counts = map(
        np.asarray,
        replies_df.where(f"slot != {_DUPLICATES_SLOT}")
        .groupBy("slot")
        .max("used")
        .toArrow(),
    )
    ranks_per_slot = np.bincount(slots, counts).astype(np.int64)
    return PendingRanks(
        replies_df, lengths_to_offsets(ranks_per_slot), int(ranks_per_slot.sum())
    )


def pack_replies_by_block(
    block_ids: np.ndarray, columns: Columns
) -> dict[str, np.ndarray | pa.Array]:
    """Pack columns of small integers, already sorted by block, into one ``reply`` per ``block``."""
    block_starts = np.flatnonzero(is_run_start(block_ids))
    return {
        "block": block_ids[block_starts],
        "reply": to_payloads(
            pack_rows(columns, [OFFSET_DTYPE] * len(columns)), block_starts
        ),
    }


def join_replies_to_blocks(
    blocks_df: DataFrame,
    replies_df: DataFrame,
    merge_fn: Callable[[Block, pa.Table, DuplicateMap], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``merge_fn`` to each block with its replies and duplicate map, and materialize the result."""

    def merge_block(block: pa.Table, rows: pa.Table) -> pa.Table:
        is_duplicates_row = rows["slot"].to_numpy() == _DUPLICATES_SLOT
        return merge_fn(
            block.to_pylist()[0],
            rows.filter(~is_duplicates_row),
            _unpack_duplicates(rows["reply"].filter(is_duplicates_row)),
        )

    grouped_replies = replies_df.select("block", "slot", "reply").groupBy("block")
    return store(
        blocks_df.groupBy("block")
        .cogroup(grouped_replies)
        .applyInArrow(merge_block, schema)
    )


def join_ranks_to_blocks(
    blocks_df: DataFrame,
    ranks: PendingRanks,
    merge_fn: Callable[[Block, np.ndarray], Block],
    schema: str,
) -> DataFrame:
    """Apply ``merge_fn`` to each block and its ranks, and materialize the resulting blocks.

    The ranks are indexed by offset, up to the block's last record. An offset with no record has rank 0.
    """
    starts = ranks.starts
    rank_dtype = np.min_scalar_type(ranks.limit)

    def unpack_ranks(
        block: Block, replies: pa.Table, duplicates: DuplicateMap
    ) -> pa.Table:
        sizes, (offsets, local_ranks) = unpack_rows(
            replies["reply"], [OFFSET_DTYPE] * 2
        )
        global_ranks = np.zeros(
            max(offsets.max(initial=-1), duplicates.offsets.max(initial=-1)) + 1,
            rank_dtype,
        )
        global_ranks[offsets] = (
            np.repeat(starts[replies["slot"].to_numpy()] + 1, sizes) + local_ranks
        )
        global_ranks[duplicates.offsets] = global_ranks[duplicates.sources]
        return pa.Table.from_pylist([merge_fn(block, global_ranks)])

    ranked_df = join_replies_to_blocks(blocks_df, ranks.replies, unpack_ranks, schema)
    delete_materialized(ranks.replies)
    return ranked_df
