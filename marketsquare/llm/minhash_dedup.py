"""Near-duplicate detection using DartMinHash LSH banding and exact similarity verification.

Texts with the same band hash share a bucket. Buckets are neither capped nor expanded into all candidate pairs:

1. Compare each member with the bucket's representative (smallest key). This resolves most buckets of any size.
2. In buckets that still contain multiple groups, prune members with too little shingle overlap with other groups.
3. Compare the remaining members exactly in tiles, skipping pairs within the bucket's largest group.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketsquare.llm.dart_minhash import compute_band_hashes, compute_dart_signatures
from marketsquare.llm.frames import (
    group_exact_duplicates,
    salted_group_join,
    add_surrogate_key,
    merge_linked_groups,
    store,
    unwrap_with_results,
)
from marketsquare.llm.packed import rebatch_by_text_size
from marketsquare.llm.shingles import (
    SIMILARITY_TOLERANCE,
    paired_similarity,
    build_shingle_bags,
    similarity_matrix,
)
from marketsquare.operators.components import connected_components, union_find
from marketsquare.operators.joins import broadcast_if_small, salted_join
from marketsquare.storage.scratch import delete_materialized

# Texts longer than this count as multiple texts when sizing tiles, so long texts are compared in smaller blocks.
_TYPICAL_TEXT_BYTES = 8_192


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the default bands, the false negative probability is (1 - 0.8^5)^25, or 1 in 20,000, at the threshold, and
    below one in a billion at a similarity of 0.9. ``tile_texts`` affects only speed and memory.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_rows: int = 5
    tile_texts: int = 256


def group_near_copies(
    docs: DataFrame, likeness: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Cluster texts linked, directly or transitively, by a weighted Jaccard similarity at or above the threshold.

    Adds ``group_id`` (the smallest id in the group), ``group_size`` and ``kept`` (true for one row per group, the
    one with the smallest id). Words are not normalised. A text shorter than a shingle matches only texts with the
    same words, so all null and blank texts form one group. Identical rows count as duplicates of each other.
    """
    records = add_surrogate_key(docs)
    result_columns = {name: F.col(name) for name in ("group_id", "group_size", "kept")}
    return unwrap_with_results(
        records.join(_cluster_near_duplicates(records, likeness), "key"),
        **result_columns,
    )


def drop_near_copies(
    docs: DataFrame, likeness: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Remove near-duplicates, returning only the rows that ``group_near_copies`` marks as ``kept``."""
    records = add_surrogate_key(docs)
    duplicate_keys = broadcast_if_small(
        _cluster_near_duplicates(records, likeness).filter("NOT kept").select("key")
    )
    return unwrap_with_results(records.join(duplicate_keys, "key", "left_anti"))


def _cluster_near_duplicates(records: DataFrame, likeness: MinHashConfig) -> DataFrame:
    def hash_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            bags = build_shingle_bags(batch["text"], likeness.shingle_words)
            signatures = compute_dart_signatures(
                bags.rows,
                bags.hashes,
                bags.weights,
                likeness.bands * likeness.band_rows,
            )
            keys = np.repeat(batch["key"].to_numpy(), likeness.bands)
            yield pa.record_batch(
                {
                    "key": keys,
                    "bucket": compute_band_hashes(signatures, likeness.bands).ravel(),
                }
            )

    digest = F.sha2(F.coalesce("record.text", F.lit("")), 256).alias("digest")
    exact_groups = group_exact_duplicates(
        records.select("key", F.col("record.doc_id").alias("id"), digest)
    )
    texts = records.select("key", "record.text")
    distinct_texts = texts.join(
        broadcast_if_small(exact_groups.filter("key != original").select("key")),
        "key",
        "left_anti",
    )
    bands = store(distinct_texts.mapInArrow(hash_bands, "key long, bucket long"))
    buckets = (
        bands.groupBy("bucket")
        .agg(F.min("key").alias("first"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    collisions = store(salted_group_join(bands, buckets, "bucket"))
    candidates = store(
        texts.join(
            broadcast_if_small(collisions.select("key").distinct()), "key", "left_semi"
        )
    )

    edges = _link_to_bucket_representatives(collisions, candidates, likeness)
    other_members = collisions.filter("size > 2 AND key != first").select(
        "bucket", "key"
    )
    other_members = other_members.join(
        connected_components(edges).toDF("key", "group"), "key", "left"
    )
    unresolved = _filter_multi_group_buckets(
        store(other_members.withColumn("group", F.coalesce("group", "key")))
    )
    if not unresolved.isEmpty():
        unresolved = _filter_multi_group_buckets(
            unresolved.join(
                _prune_candidates(unresolved, candidates, likeness), "key", "left_semi"
            )
        )
    if not unresolved.isEmpty():
        edges = edges.union(_link_within_tiles(unresolved, candidates, likeness))
    delete_materialized(bands, collisions, candidates)
    return merge_linked_groups(exact_groups, edges)


def _link_to_bucket_representatives(
    collisions: DataFrame, texts: DataFrame, likeness: MinHashConfig
) -> DataFrame:
    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, ("text", "first_text")):
            bags = (
                build_shingle_bags(batch[name], likeness.shingle_words)
                for name in ("text", "first_text")
            )
            is_match = (
                paired_similarity(*bags) >= likeness.threshold - SIMILARITY_TOLERANCE
            )
            yield batch.select(["key", "first"]).filter(is_match).rename_columns(
                ["source", "target"]
            )

    pairs = store(collisions.filter("key != first").select("key", "first").distinct())
    pairs = salted_join(
        pairs, texts.toDF("first", "first_text"), ["first"], "key"
    ).join(texts, "key")
    return store(pairs.mapInArrow(verify_pairs, "source long, target long"))


def _filter_multi_group_buckets(members: DataFrame) -> DataFrame:
    """Return members (``bucket``, ``key``, ``group``) of multi-group buckets, deduplicating identical buckets."""
    buckets = members.groupBy("bucket").agg(
        (F.min("group") != F.max("group")).alias("mixed"),
        F.bit_xor(F.xxhash64("key")).alias("membership"),
    )
    distinct_buckets = (
        buckets.filter("mixed")
        .groupBy("membership")
        .agg(F.min("bucket").alias("bucket"))
        .select("bucket")
    )
    return store(salted_group_join(members, distinct_buckets, "bucket"))


def _prune_candidates(
    members: DataFrame, texts: DataFrame, likeness: MinHashConfig
) -> DataFrame:
    """Return keys with enough cross-group shingle weight to match. This prunes texts that only share boilerplate."""

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            bags = build_shingle_bags(batch["text"], likeness.shingle_words)
            id_columns = {
                name: batch[name].take(bags.rows) for name in ("key", "group")
            }
            weight_fractions = bags.weights / bags.totals[bags.rows]
            yield pa.record_batch(
                id_columns
                | {"shingle": bags.hashes.view(np.int64), "share": weight_fractions}
            )

    member_texts = texts.join(members.select("key", "group").distinct(), "key")
    shingles = store(
        member_texts.mapInArrow(
            explode_shingles, "key long, group long, shingle long, share double"
        )
    )
    shared_shingles = (
        shingles.groupBy("shingle")
        .agg((F.min("group") != F.max("group")).alias("mixed"))
        .filter("mixed")
    )
    overlaps = (
        salted_group_join(shingles, shared_shingles, "shingle")
        .groupBy("key")
        .agg(F.sum("share").alias("share"))
    )
    candidate_keys = store(
        overlaps.filter(
            F.col("share") >= likeness.threshold - 2 * SIMILARITY_TOLERANCE
        ).select("key")
    )
    delete_materialized(shingles)
    return candidate_keys


def _link_within_tiles(
    members: DataFrame, texts: DataFrame, likeness: MinHashConfig
) -> DataFrame:
    """Compare blocks outside a bucket's largest group with all its blocks, returning a spanning forest per tile."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        similarity = similarity_matrix(
            build_shingle_bags(tile["text"].combine_chunks(), likeness.shingle_words)
        )
        groups, group_indices = np.unique(tile["group"].to_numpy(), return_inverse=True)
        left, right = np.nonzero(
            similarity >= likeness.threshold - SIMILARITY_TOLERANCE
        )
        roots = groups[
            union_find(
                np.arange(len(groups)), group_indices[left], group_indices[right]
            )
        ]
        return pa.table(
            {"source": groups[groups != roots], "target": roots[groups != roots]}
        )

    def count_blocks(total_weight):
        return F.ceil(total_weight / likeness.tile_texts)

    weight_expr = f"least(greatest(octet_length(text) / {_TYPICAL_TEXT_BYTES}, 1), {likeness.tile_texts}) AS weight"
    weighted_members = members.join(texts.selectExpr("key", weight_expr), "key")
    largest_group = F.max(F.struct("count", "group"))
    layout = (
        weighted_members.groupBy("bucket", "group")
        .agg(F.sum("weight").alias("count"))
        .groupBy("bucket")
        .agg(
            largest_group["group"].alias("largest"),
            count_blocks(F.sum("count") - largest_group["count"]).alias("outer"),
            count_blocks(largest_group["count"]).alias("inner"),
        )
    )
    block_assignments = salted_group_join(members, layout, "bucket").selectExpr(
        "bucket",
        "key",
        "group",
        "if(group = largest, outer + pmod(xxhash64(key), inner), pmod(xxhash64(key), outer)) AS block",
        "sequence(0, if(group = largest, outer, outer + inner) - 1) AS others",
    )
    replicated = block_assignments.join(texts, "key").select(
        "bucket", "group", "text", "block", F.explode("others").alias("other")
    )
    tiles = replicated.withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    )
    return store(
        tiles.groupBy("bucket", "low", "high").applyInArrow(
            compare_tile, "source long, target long"
        )
    )
