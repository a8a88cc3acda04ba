"""Distributed DC3 suffix sorting: difference cover {1, 2} modulo 3 (Kärkkäinen, Sanders and Burkhardt, 2006).

The text is a table of blocks, each an independent string. The suffixes of all blocks are sorted together:

1. The triples at the *sample* offsets, those not divisible by three, are sorted and replaced by their ranks.
2. A block's ranks at offsets 1, 4, 7, ... and then 2, 5, 8, ... form a reduced string, which is sorted recursively.
3. The non-sample suffixes are merged in. Any two suffixes can be compared by their leading symbols and the known
   ranks of the samples that follow.

Suffixes are sorted to a given depth and tie beyond it. Each level divides the depth by three, so the recursion stays
shallow regardless of repeat length. Only suffixes in the ``wanted`` mask, and the samples they depend on, are merged.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketsquare.llm.hashing import hash_ranges
from marketsquare.llm.packed import is_run_start
from marketsquare.llm.sample_sort import (
    OFFSET_DTYPE,
    Block,
    Bucket,
    Columns,
    DuplicateMap,
    Sampler,
    PendingRanks,
    RecordSet,
    SortSpec,
    pack_replies_by_block,
    join_replies_to_blocks,
    join_ranks_to_blocks,
    rank_records,
    sort_buckets,
    stable_argsort,
    unpack_rows,
)
from marketsquare.storage.scratch import delete_materialized

# ``symbols`` start at 1 because 0 is the end sentinel. ``wanted`` is a bitmask of the suffixes to sort.
BLOCK_SCHEMA = "block long, wanted binary, symbols binary"
# Base case of the recursion: prefixes up to this length are sorted directly.
DIRECT_DEPTH = 15
_BOUNDARY_TYPE = "struct<block: long, reply: binary, fingerprint: long>"


class BlockedText(NamedTuple):
    """A table of blocks, a decoder that returns a block's symbols and suffix mask, and the maximum symbol value."""

    blocks: DataFrame
    decode: Callable[[Block], tuple[np.ndarray, np.ndarray]]
    limit: int
    bucket_records: int


def make_block(
    block_id: int, symbols: np.ndarray, suffix_mask: np.ndarray, max_symbol: int
) -> Block:
    """Build a row that conforms to ``BLOCK_SCHEMA``."""
    packed = symbols.astype(np.min_scalar_type(max_symbol), copy=False).tobytes()
    return {
        "block": block_id,
        "wanted": np.packbits(suffix_mask).tobytes(),
        "symbols": packed,
    }


def build_blocked_text(
    blocks: DataFrame, max_symbol: int, bucket_records: int
) -> BlockedText:
    """Wrap ``make_block`` rows in a ``BlockedText``. Each task sorts about ``bucket_records`` suffixes at a time."""

    def decode(block: Block) -> tuple[np.ndarray, np.ndarray]:
        symbols = np.frombuffer(block["symbols"], np.min_scalar_type(max_symbol))
        return symbols, np.unpackbits(
            np.frombuffer(block["wanted"], np.uint8), count=len(symbols)
        ).view(bool)

    return BlockedText(blocks, decode, max_symbol, bucket_records)


def sampling_period(depth: int) -> int:
    """Return the period at which equal strings in one block are sampled identically, and so shuffled only once."""
    return 1 if depth <= DIRECT_DEPTH else 3 * sampling_period(math.ceil(depth / 3))


def find_repeated_suffixes(
    text: BlockedText,
    depth: int,
    target_blocks: DataFrame,
    build_result: Callable[[Block, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Find the selected suffixes that share their first ``depth`` symbols with another; each must be at least that long.

    Calls ``build_result`` with each row of ``target_blocks`` and the offsets of the repeated suffixes in its ``block``,
    and returns the combined output. Repeated suffixes are adjacent in the suffix array, where their prefixes are
    compared by 64-bit fingerprints. Because only adjacent suffixes are compared, the probability of a false match
    grows linearly rather than quadratically with the number of suffixes.
    """

    def compare_adjacent(bucket: Bucket) -> pa.Table:
        order = _compute_merge_order(bucket)
        fingerprints = bucket.fields[-1]
        is_first = is_run_start(fingerprints[order])
        is_repeated = np.ones(len(order), bool)
        is_repeated[order[is_first & np.roll(is_first, -1)]] = False

        def pack_boundary(row: np.ndarray) -> pa.Array:
            reply = pack_replies_by_block(bucket.blocks[row], [bucket.offsets[row]])
            return pa.record_batch(
                reply | {"fingerprint": fingerprints[row]}
            ).to_struct_array()

        boundary_row = {
            "share": [bucket.share],
            "head": pack_boundary(order[:1]),
            "tail": pack_boundary(order[-1:]),
        }
        replies = pack_replies_by_block(
            bucket.blocks[is_repeated], [bucket.offsets[is_repeated]]
        )
        return pa.concat_tables(
            [pa.table(replies), pa.table(boundary_row)], promote_options="default"
        )

    def collect_offsets(
        block: Block, replies: pa.Table, duplicates: DuplicateMap
    ) -> pa.Table:
        _, offsets = unpack_rows(replies["reply"], [OFFSET_DTYPE])
        return build_result(
            block, np.flatnonzero(np.bincount(np.concatenate([*offsets, *duplicates])))
        )

    ranked_blocks, merge_spec = _prepare_merge(text, depth, fingerprints=True)
    bucket_results = sort_buckets(
        ranked_blocks,
        merge_spec,
        compare_adjacent,
        f"share long, head {_BOUNDARY_TYPE}, tail {_BOUNDARY_TYPE}",
    )
    delete_materialized(ranked_blocks)
    # An unpartitioned window is safe here because it processes only one row per bucket.
    boundaries = bucket_results.filter("block IS NULL").withColumn(
        "tail", F.lag("tail").over(Window.orderBy("slot", "share"))
    )
    boundary_matches = boundaries.filter("head.fingerprint = tail.fingerprint").select(
        "slot", F.inline(F.array("head", "tail"))
    )
    replies = (
        bucket_results.filter("block IS NOT NULL")
        .select("slot", "block", "reply")
        .union(boundary_matches.drop("fingerprint"))
    )
    result = join_replies_to_blocks(target_blocks, replies, collect_offsets, schema)
    delete_materialized(bucket_results)
    return result


def rank_suffixes(text: BlockedText, depth: int) -> PendingRanks:
    """Compute the inverse suffix array: a selected suffix ranks below all whose first ``depth`` symbols are greater."""

    def extract_prefixes(
        symbols: np.ndarray, suffix_mask: np.ndarray
    ) -> tuple[np.ndarray, Columns]:
        padded = np.pad(symbols, (0, depth))
        return np.flatnonzero(suffix_mask), [padded[shift:] for shift in range(depth)]

    if depth <= DIRECT_DEPTH:
        return _rank_substrings(text, extract_prefixes, depth)
    ranked_blocks, merge_spec = _prepare_merge(text, depth, fingerprints=False)
    ranks = rank_records(
        ranked_blocks,
        merge_spec,
        lambda bucket: _inverse_permute(_compute_merge_order(bucket)),
    )
    delete_materialized(ranked_blocks)
    return ranks


def _gather_at_samples(values: np.ndarray, *shifts: int) -> Columns:
    """Return the values at each shift from the sample offsets, in reduced-string order, with 0 outside the block.

    The last triple in each half of the reduced string reaches the end of the block.
    """
    padded = np.pad(values, (2, 6))
    half_length = len(values) // 3 + 1
    return [
        np.concatenate(
            [padded[2 + residue + shift :: 3][:half_length] for residue in (1, 2)]
        )
        for shift in shifts
    ]


def _required_sample_mask(suffix_mask: np.ndarray) -> np.ndarray:
    return np.logical_or.reduce(_gather_at_samples(suffix_mask, -2, -1, 0))


def _inverse_permute(order: np.ndarray, values: np.ndarray | None = None) -> np.ndarray:
    result = np.empty(len(order), np.int64)
    result[order] = np.arange(len(order)) if values is None else values
    return result


def _rank_substrings(
    text: BlockedText,
    extract_substrings: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, Columns]],
    length: int,
) -> PendingRanks:
    """Rank substrings, extracted from each block as offsets and one column per symbol. Equal substrings share a rank."""
    decode = text.decode

    def build_records(block: Block) -> list[RecordSet]:
        offsets, columns = extract_substrings(*decode(block))

        def get_fields(positions: np.ndarray) -> Columns:
            return [column[positions] for column in columns]

        return [RecordSet(offsets, get_fields(offsets), get_fields)]

    def sample_splitters(block: Block, sampler: Sampler) -> list[Columns]:
        offsets, columns = extract_substrings(*decode(block))
        positions = sampler(offsets, math.ceil(length / 5))
        return [[column[positions] for column in columns]]

    def compute_dense_ranks(bucket: Bucket) -> np.ndarray:
        order = stable_argsort(bucket.fields)
        return _inverse_permute(
            order,
            np.cumsum(is_run_start(*(field[order] for field in bucket.fields))) - 1,
        )

    sort_spec = SortSpec(
        build_records,
        sample_splitters,
        [np.min_scalar_type(text.limit)] * length,
        text.bucket_records,
    )
    return rank_records(text.blocks, sort_spec, compute_dense_ranks)


def _rank_samples(text: BlockedText, depth: int) -> PendingRanks:
    """Rank the required sample suffixes, indexed by their position in the reduced string (steps 1 and 2)."""
    decode, base = text.decode, text.limit + 1

    def pack_triples(block: Block) -> tuple[np.ndarray, np.ndarray]:
        symbols, suffix_mask = decode(block)
        first, second, third = _gather_at_samples(symbols, 0, 1, 2)
        return (
            first.astype(np.uint32) * base + second
        ) * base + third + 1, _required_sample_mask(suffix_mask)

    if base**3 < 2**32:
        # Packing a triple of bytes into an integer preserves its sort order, so the triples need no ranking.
        return rank_suffixes(
            text._replace(decode=pack_triples, limit=base**3), math.ceil(depth / 3)
        )

    def extract_triples(
        symbols: np.ndarray, _: np.ndarray
    ) -> tuple[np.ndarray, Columns]:
        columns = _gather_at_samples(symbols, 0, 1, 2)
        return np.arange(len(columns[0])), columns

    triple_ranks = _rank_substrings(text, extract_triples, 3)
    max_symbol = triple_ranks.limit

    def build_reduced_block(block: Block, block_ranks: np.ndarray) -> Block:
        return make_block(
            block["block"],
            block_ranks,
            _required_sample_mask(decode(block)[1]),
            max_symbol,
        )

    reduced_blocks = join_ranks_to_blocks(
        text.blocks, triple_ranks, build_reduced_block, BLOCK_SCHEMA
    )
    ranks = rank_suffixes(
        build_blocked_text(reduced_blocks, max_symbol, text.bucket_records),
        math.ceil(depth / 3),
    )
    delete_materialized(reduced_blocks)
    return ranks


def _prepare_merge(
    text: BlockedText, depth: int, fingerprints: bool
) -> tuple[DataFrame, SortSpec]:
    """Return the blocks with the ``ranks`` of their samples, and the sort specification for step 3.

    Each suffix is shuffled as its first two symbols and the ranks of its first two samples.
    """
    sample_ranks = _rank_samples(text, depth)
    decode = text.decode
    symbol_type = np.min_scalar_type(text.limit)
    rank_type = np.min_scalar_type(sample_ranks.limit)
    ranked_blocks = join_ranks_to_blocks(
        text.blocks,
        sample_ranks,
        lambda block, ranks: block | {"ranks": ranks.tobytes()},
        f"{BLOCK_SCHEMA}, ranks binary",
    )

    def unpack_block(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        symbols, suffix_mask = decode(block)
        half_length = len(symbols) // 3 + 1
        stored_ranks = np.frombuffer(block["ranks"], rank_type)
        ranks = np.zeros(3 * half_length + 3, rank_type)
        ranks[1:-3:3], ranks[2:-3:3] = np.pad(
            stored_ranks, (0, 2 * half_length - len(stored_ranks))
        ).reshape(2, half_length)
        return np.pad(symbols, (0, 1)), ranks, suffix_mask

    def build_records(block: Block) -> list[RecordSet]:
        symbols, ranks, suffix_mask = unpack_block(block)
        non_samples, *samples = (
            np.flatnonzero(suffix_mask[residue::3]) * 3 + residue
            for residue in range(3)
        )
        samples = np.concatenate(samples)

        def get_fields(offsets: np.ndarray) -> Columns:
            residue = offsets % 3
            fields = [
                symbols[offsets],
                symbols[offsets + 1],
                ranks[offsets + (residue == 0)],
                ranks[offsets + 2 - (residue == 1)],
            ]
            return (
                [*fields, hash_ranges(symbols, offsets, offsets + depth).view(np.int64)]
                if fingerprints
                else fields
            )

        non_sample_key = [symbols[non_samples], ranks[non_samples + 1]]
        return [
            RecordSet(samples, [ranks[samples]], get_fields),
            RecordSet(non_samples, non_sample_key, get_fields),
        ]

    def sample_splitters(block: Block, sampler: Sampler) -> list[Columns]:
        symbols, ranks, suffix_mask = unpack_block(block)
        offsets = sampler(np.flatnonzero(suffix_mask[1::3]), 3) * 3 + 1
        return [[ranks[offsets]], [symbols[offsets], ranks[offsets + 1]]]

    field_types = [symbol_type] * 2 + [rank_type] * 2 + [np.int64] * fingerprints
    return ranked_blocks, SortSpec(
        build_records, sample_splitters, field_types, text.bucket_records
    )


def _compute_merge_order(bucket: Bucket) -> np.ndarray:
    """Sort the samples by rank and insert each non-sample suffix after all samples that are smaller than it."""
    first_symbol, second_symbol, first_rank, second_rank = bucket.fields[:4]
    residue = bucket.offsets % 3
    mod0, mod1, mod2 = (np.flatnonzero(residue == remainder) for remainder in range(3))

    def rank_against_samples(
        samples: np.ndarray, key: Columns, sample_key: Columns
    ) -> tuple[np.ndarray, np.ndarray]:
        order = stable_argsort(
            [
                np.concatenate([col[mod0], sample_col[samples]])
                for col, sample_col in zip(key, sample_key)
            ]
        )
        positions = np.flatnonzero(order < len(mod0))
        return order[positions], _inverse_permute(
            order[positions], positions - np.arange(len(mod0))
        )

    mod0_order, n_smaller_mod1 = rank_against_samples(
        mod1, [first_symbol, first_rank], [first_symbol, second_rank]
    )
    _, n_smaller_mod2 = rank_against_samples(
        mod2,
        [first_symbol, second_symbol, second_rank],
        [first_symbol, second_symbol, second_rank],
    )
    insert_positions = (n_smaller_mod1 + n_smaller_mod2)[mod0_order]
    samples = np.concatenate([mod1, mod2])
    return np.insert(
        samples[stable_argsort([first_rank[samples]])],
        insert_positions,
        mod0[mod0_order],
    )
