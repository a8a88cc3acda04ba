"""Weighted word-shingle sets and exact weighted Jaccard similarity.

A shingle that occurs c times has weight 1 + ln c. This sublinear scaling accounts for repetition, but prevents
one line pasted a hundred times from making two otherwise different texts look similar.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from marketsquare.llm.hashing import splitmix64, hash_ranges, hash_words
from marketsquare.llm.packed import (
    is_run_start,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    split_words,
    rebatch_by_text_size,
)

_HASH_BITS = np.uint64(48)
_CHUNK_COLUMNS = 4096
# Prevents floating-point rounding from dropping pairs that are exactly at the threshold.
SIMILARITY_TOLERANCE = 1e-9


class ShingleBags(NamedTuple):
    """The distinct shingles of up to 65,536 texts, sorted by ``rows``, then ``hashes``. Each text has at least one."""

    rows: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray

    @property
    def weights(self) -> np.ndarray:
        """The weight of each shingle."""
        return 1 + np.log(self.counts)

    @property
    def totals(self) -> np.ndarray:
        """The total shingle weight of each text."""
        return np.bincount(self.rows, self.weights)


def build_shingle_bags(texts: pa.Array, shingle_size: int) -> ShingleBags:
    """Hash and count the shingles of ``shingle_size`` words. A shorter or empty text yields a single shingle."""
    key_chunks, row_offset = [], 0
    for batch in rebatch_by_text_size([pa.record_batch({"text": texts})]):
        words = split_words(batch["text"])
        shingle_counts = np.maximum(np.diff(words.offsets) - shingle_size + 1, 1)
        rows = offsets_to_parent_indices(lengths_to_offsets(shingle_counts))
        starts = concat_ranges(words.offsets[:-1], shingle_counts)
        hashes = hash_ranges(
            hash_words(words),
            starts,
            np.minimum(starts + shingle_size, words.offsets[rows + 1]),
        )
        key_chunks.append(
            np.sort(
                _pack_row_hashes(
                    rows + row_offset, hashes >> np.uint64(64) - _HASH_BITS
                )
            )
        )
        row_offset += len(batch)
    keys = np.concatenate(key_chunks)
    run_starts = np.flatnonzero(is_run_start(keys))
    distinct_keys = keys[run_starts]
    counts = np.diff(run_starts, append=len(keys))
    return ShingleBags(
        (distinct_keys >> _HASH_BITS).view(np.int64),
        distinct_keys & (np.uint64(1) << _HASH_BITS) - np.uint64(1),
        counts,
    )


def paired_similarity(left: ShingleBags, right: ShingleBags) -> np.ndarray:
    """Return the weighted Jaccard similarity between each left text and the right text in the same row."""
    left_keys = _pack_row_hashes(left.rows, left.hashes)
    right_keys = _pack_row_hashes(right.rows, right.hashes)
    match_idx = np.minimum(np.searchsorted(right_keys, left_keys), len(right_keys) - 1)
    intersection = np.bincount(
        left.rows,
        np.minimum(left.weights, right.weights[match_idx])
        * (right_keys[match_idx] == left_keys),
    )
    return intersection / (left.totals + right.totals - intersection)


def similarity_matrix(bags: ShingleBags) -> np.ndarray:
    """Return pairwise similarities for a small group of texts, using a matrix product over their shared shingles."""
    # Treat the n-th occurrence of a shingle as a separate element, weighted by its marginal contribution.
    occurrence = concat_ranges(1, bags.counts)
    elements = splitmix64(np.repeat(bags.hashes, bags.counts), occurrence)
    order = np.argsort(elements)
    is_first = is_run_start(elements[order])
    is_shared = ~(is_first & np.roll(is_first, -1))
    order = order[is_shared]
    is_first = is_first[is_shared]
    rows = np.repeat(bags.rows, bags.counts)[order]
    columns = np.cumsum(is_first) - 1
    nth = occurrence[order]
    marginal_weights = np.where(nth == 1, 1, np.log(nth / np.maximum(nth - 1, 1)))

    totals = bags.totals
    intersection = np.zeros((len(totals), len(totals)))
    for start in range(0, is_first.sum(), _CHUNK_COLUMNS):
        entries = slice(*np.searchsorted(columns, [start, start + _CHUNK_COLUMNS]))
        dense_chunk = np.zeros((len(totals), columns[entries][-1] - start + 1))
        dense_chunk[rows[entries], columns[entries] - start] = np.sqrt(
            marginal_weights[entries]
        )
        intersection += dense_chunk @ dense_chunk.T
    np.fill_diagonal(intersection, totals)
    return intersection / (totals[:, None] + totals - intersection)


def _pack_row_hashes(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return rows.view(np.uint64) << _HASH_BITS | hashes
