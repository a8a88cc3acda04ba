"""Exact near-duplicate detection for embeddings, using tiled int8 matrix products with error bounds.

A unit vector u is quantized as s*q + r, with int8 codes q, a scale s and a residual r of known norm e. By the
Cauchy-Schwarz inequality, the cosine similarity of two vectors is at most s*s'*dot(q, q') + e + e' + e*e'. Each
pair of quantized blocks forms a tile, which selects as candidates the vectors in any pair whose upper bound reaches
the threshold. Only candidates are shuffled to the tile at full precision, and only those pairs are verified in
double precision. A tile returns neighbour counts and a spanning forest instead of all matching pairs, so a dense
cluster produces no more rows than a sparse one.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketsquare.llm.frames import (
    group_exact_duplicates,
    salted_group_join,
    add_surrogate_key,
    merge_linked_groups,
    store,
    unwrap_with_results,
)
from marketsquare.llm.packed import slice_bounds
from marketsquare.operators.components import union_find

# Covers float32 rounding error in the scales, residual norms and prefilter, which is below 1e-6.
_ROUNDING_TOLERANCE = 1e-5
# Up to this many dimensions, int8 dot products are exact in float32, for which BLAS is fast.
_MAX_EXACT_FLOAT32_DIMS = 2**24 // 127**2
_CHUNK_ROWS = 128
_ARRAY_DTYPES = {"keys": "i8", "codes": "i1", "scales": "f4", "errors": "f4"}
_BLOCK_SCHEMA = "dimensions int, blocks long, block long, " + ", ".join(
    f"{name} binary" for name in _ARRAY_DTYPES
)
_TILE_KEYS = ("dimensions", "low", "high")
_CANDIDATE_SCHEMA = "low long, high long, key long"
_EDGE_SCHEMA = "source long, target long, links long"


def cluster_embeddings(
    embeddings: DataFrame, threshold: float = 0.9, block_values: int = 1 << 18
) -> DataFrame:
    """Cluster rows (``vec_id``, ``embedding``) whose double-precision cosine similarity is at least ``threshold``.

    Adds ``n_links``, the number of directly matching rows; ``component_id``, the smallest id in the connected
    component; and ``kept``, true only for the row with the smallest id in each component. Vectors that are null,
    empty or zero, or contain a null or non-finite value, never match, nor do vectors of different dimensions.
    Identical vectors match each other and are deduplicated before comparison. The cost is quadratic in the number
    of distinct vectors. ``block_values``, the number of values per block, affects only speed and memory usage.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    records = add_surrogate_key(embeddings, "vec_id")
    vectors = records.selectExpr(
        "key",
        "record.vec_id AS id",
        "CAST(record.embedding AS array<double>) AS vector",
    )
    is_valid = F.forall("vector", lambda value: F.abs(value) < math.inf) & F.exists(
        "vector", lambda value: value != 0
    )
    dimensions = F.when(is_valid, F.size("vector")).alias("dimensions")
    digest = F.when(is_valid, F.sha2(F.to_json("vector"), 256)).otherwise(
        F.col("key").cast("string")
    )
    members = group_exact_duplicates(
        vectors.select("key", "id", dimensions, digest.alias("digest"))
    )

    canonical_rows = members.filter("key = original AND dimensions IS NOT NULL").select(
        "key", "copies", "dimensions"
    )
    num_blocks = F.ceil(F.count("*") * F.col("dimensions") / block_values).alias(
        "blocks"
    )
    blocked_rows = salted_group_join(
        canonical_rows,
        canonical_rows.groupBy("dimensions").agg(num_blocks),
        "dimensions",
    )
    blocked_rows = store(
        blocked_rows.join(vectors.drop("id"), "key").withColumn(
            "block", F.pmod(F.xxhash64("key"), "blocks")
        )
    )
    packed_blocks = store(
        blocked_rows.groupBy("dimensions", "block").applyInArrow(
            _pack_block, _BLOCK_SCHEMA
        )
    )

    block_pairs = packed_blocks.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    tiles = block_pairs.withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    )
    candidates = store(
        tiles.groupBy(*_TILE_KEYS).applyInArrow(
            lambda tile: _find_tile_candidates(tile, threshold), _CANDIDATE_SCHEMA
        )
    )
    candidates_by_tile = candidates.join(blocked_rows, "key").groupBy(*_TILE_KEYS)
    edges = store(
        candidates_by_tile.applyInArrow(
            lambda rows: _verify_candidates(rows, threshold), _EDGE_SCHEMA
        )
    )

    link_counts = edges.groupBy(F.col("source").alias("original")).agg(
        F.sum("links").alias("links")
    )
    members_with_counts = store(
        salted_group_join(members, link_counts, "original", "left")
    )
    clusters = merge_linked_groups(
        members_with_counts, edges.filter("source != target").select("source", "target")
    )
    return unwrap_with_results(
        records.join(clusters, "key"),
        n_links=F.coalesce("links", F.lit(0)) + F.col("copies") - 1,
        component_id=F.col("group_id"),
        kept=F.col("kept"),
    )


def quantize(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """L2-normalise and quantize each vector, returning the int8 codes, scales and residual norms."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scales = np.abs(unit_vectors).max(axis=1, keepdims=True) / 127
    codes = np.rint(unit_vectors / scales).astype(np.int8)
    return codes, scales[:, 0], np.linalg.norm(unit_vectors - scales * codes, axis=1)


def _to_scaled_matrix(rows: pa.Table) -> np.ndarray:
    vectors = (
        rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    )
    # Scaling by a power of two is exact, and prevents overflow and underflow when squaring extreme values.
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _pack_block(rows: pa.Table) -> pa.Table:
    arrays = zip(
        _ARRAY_DTYPES.items(),
        (rows["key"].to_numpy(), *quantize(_to_scaled_matrix(rows))),
    )
    block_columns = {name: rows[name][:1] for name in ("dimensions", "blocks", "block")}
    return pa.table(
        block_columns
        | {name: [array.astype(dtype).tobytes()] for (name, dtype), array in arrays}
    )


def _find_tile_candidates(tile: pa.Table, threshold: float) -> pa.Table:
    """Return the keys of vectors that may have a match in a tile (two blocks, or one block paired with itself)."""
    keys, codes, *scales_and_errors = (
        np.frombuffer(b"".join(tile[name].to_pylist()), dtype)
        for name, dtype in _ARRAY_DTYPES.items()
    )
    num_left = len(tile["keys"][0].as_py()) // keys.itemsize
    is_candidate = np.zeros(len(keys), bool)
    for left, right in _generate_candidate_pairs(
        codes.reshape(len(keys), -1), *scales_and_errors, num_left, threshold
    ):
        is_candidate[left] = is_candidate[right] = True
    tile_columns = {
        name: pa.repeat(tile[name][0], is_candidate.sum()) for name in ("low", "high")
    }
    return pa.table(tile_columns | {"key": keys[is_candidate]})


def _verify_candidates(rows: pa.Table, threshold: float) -> pa.Table:
    """Verify a tile's candidates and return each matched vector's neighbour count and union-find root."""
    rows = rows.sort_by([("block", "ascending"), ("key", "ascending")])
    (keys, copies, blocks), vectors = (
        rows[name].to_numpy() for name in ("key", "copies", "block")
    ), _to_scaled_matrix(rows)
    norms = np.linalg.norm(vectors, axis=1)
    link_counts = np.zeros(len(keys), np.int64)
    roots = np.arange(len(keys))
    for left, right in _generate_candidate_pairs(
        *quantize(vectors), np.count_nonzero(blocks == blocks[0]), threshold
    ):
        for start, end in slice_bounds(np.full(len(left), vectors.shape[1]), 1 << 20):
            src, dst = left[start:end], right[start:end]
            matched = (
                np.einsum("ij,ij->i", vectors[src], vectors[dst])
                / (norms[src] * norms[dst])
                >= threshold
            )
            src, dst = src[matched], dst[matched]
            np.add.at(
                link_counts,
                np.concatenate([src, dst]),
                copies[np.concatenate([dst, src])],
            )
            roots = union_find(roots, src, dst)
    matched = np.flatnonzero(link_counts)
    return pa.table(
        {
            "source": keys[matched],
            "target": keys[roots[matched]],
            "links": link_counts[matched],
        }
    )


def _generate_candidate_pairs(
    codes: np.ndarray,
    scales: np.ndarray,
    errors: np.ndarray,
    num_left: int,
    threshold: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the index pairs whose cosine upper bound reaches the threshold.

    The first ``num_left`` rows are compared with the remaining rows, or with each other if none remain.
    """
    dtype = np.float32 if codes.shape[1] <= _MAX_EXACT_FLOAT32_DIMS else np.float64
    codes = codes.astype(dtype)
    for start in range(0, num_left, _CHUNK_ROWS):
        left_slice = slice(start, min(start + _CHUNK_ROWS, num_left))
        right_slice = slice(num_left if num_left < len(codes) else start, None)
        products = codes[left_slice] @ codes[right_slice].T
        products *= scales[right_slice].astype(dtype)
        # Prefilter with the right side's maximum error, so that each pair needs only one comparison.
        cutoffs = (
            threshold
            - _cosine_error_bound(errors[left_slice], errors[right_slice].max())
        ) / scales[left_slice]
        flat_idx = np.flatnonzero(products >= cutoffs.astype(dtype)[:, None])
        left = flat_idx // products.shape[1] + start
        right = flat_idx % products.shape[1] + right_slice.start
        upper_bound = products.ravel()[flat_idx] * scales[left] + _cosine_error_bound(
            errors[left], errors[right]
        )
        is_candidate = (upper_bound >= threshold) & (left < right)
        yield left[is_candidate], right[is_candidate]


def _cosine_error_bound(left_error: np.ndarray, right_error: np.ndarray) -> np.ndarray:
    return left_error + right_error + left_error * right_error + _ROUNDING_TOLERANCE
