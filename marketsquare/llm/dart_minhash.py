"""DartMinHash signatures of weighted sets (Christiani, "DartMinHash: fast sketching for weighted sets", 2020).

Each element's hash seeds a Poisson process of points ("darts") on a weight-rank plane. A dart hits a set if it
lies below the weight of its element. Each dart is assigned to one signature coordinate, and the signature stores
the minimum rank of the hits per coordinate. The probability that two sets match in a coordinate equals their
weighted Jaccard similarity. Only about k ln k darts are generated for k coordinates, instead of k hashes per element.
"""

import itertools
import math
from collections.abc import Iterator

import numpy as np

from marketsquare.llm.hashing import splitmix64
from marketsquare.llm.packed import concat_ranges

# Inverse CDF lookup table that maps 16 random bits to a Poisson sample with mean 1.
_POISSON_DART_COUNTS = np.searchsorted(
    np.cumsum([1 / math.e / math.factorial(count) for count in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)


def compute_dart_signatures(
    set_ids: np.ndarray, elements: np.ndarray, weights: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Compute ``num_hashes`` minimum ranks per set. Element i belongs to set ``set_ids[i]``; sets must be non-empty."""
    rank_limits = (
        num_hashes * (math.log(num_hashes) + 2) / np.bincount(set_ids, weights)
    )
    min_ranks = np.full(len(rank_limits) * num_hashes, np.inf)
    while len(set_ids):
        for element_idx, coordinate_bits, rank in _generate_dart_hits(
            elements, weights, rank_limits[set_ids]
        ):
            np.minimum.at(
                min_ranks,
                set_ids[element_idx] * num_hashes
                + (coordinate_bits * num_hashes >> 16),
                rank,
            )
        pending = np.isinf(min_ranks).reshape(-1, num_hashes).any(axis=1)[set_ids]
        set_ids = set_ids[pending]
        elements = elements[pending]
        weights = weights[pending]
        rank_limits = rank_limits * 2
    return min_ranks.reshape(-1, num_hashes)


def compute_band_hashes(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into equal-sized LSH bands and hash each band, seeded with its index."""
    bands = signatures.view(np.uint64).reshape(len(signatures), num_bands, -1)
    hashes = splitmix64(np.arange(num_bands))
    for coordinate in range(bands.shape[2]):
        hashes = splitmix64(hashes ^ bands[:, :, coordinate])
    return hashes.view(np.int64)


def _generate_dart_hits(
    elements: np.ndarray, weights: np.ndarray, rank_limits: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (element index, 16 random bits, rank) arrays for the darts within each element's weight and rank limit.

    Both axes are split into regions at 0, 1, 3, 7, ..., and each region into areas with one expected dart. Areas
    are shorter at large weights and narrower at large ranks, so that few generated darts are rejected.
    """
    for weight_level in itertools.takewhile(
        lambda level: weights.max() > 2**level - 1, itertools.count()
    ):
        active = np.flatnonzero(weights > 2**weight_level - 1)
        for rank_level in itertools.count():
            active = active[rank_limits[active] > 2**rank_level - 1]
            if not len(active):
                break
            area_height = 2.0 ** (rank_level - weight_level)
            x_limit = np.minimum(
                (weights[active] - 2**weight_level + 1) * area_height, 2**rank_level
            )
            y_limit = np.minimum(
                (rank_limits[active] - 2**rank_level + 1) / area_height, 2**weight_level
            )
            column_counts = np.ceil(x_limit).astype(np.int64)
            area_counts = column_counts * np.ceil(y_limit).astype(np.int64)
            active_idx = np.repeat(np.arange(len(active)), area_counts)
            row, column = np.divmod(
                concat_ranges(0, area_counts), column_counts[active_idx]
            )
            area_hashes = splitmix64(
                splitmix64(elements[active], weight_level << 8 | rank_level)[
                    active_idx
                ],
                row << rank_level | column,
            )

            dart_counts = _POISSON_DART_COUNTS[
                (area_hashes >> np.uint64(48)).view(np.int64)
            ]
            area_idx = np.repeat(np.arange(len(dart_counts)), dart_counts)
            bits = splitmix64(
                area_hashes[area_idx], concat_ranges(0, dart_counts)
            ).view(np.int64)
            active_idx = active_idx[area_idx]
            x = column[area_idx] + (bits >> 32 & 0xFFFF) / 2**16
            y = row[area_idx] + (bits & 0xFFFFFFFF) / 2**32
            hits = np.flatnonzero((x < x_limit[active_idx]) & (y < y_limit[active_idx]))
            yield active[active_idx[hits]], bits[
                hits
            ] >> 48 & 0xFFFF, 2**rank_level - 1 + y[hits] * area_height
