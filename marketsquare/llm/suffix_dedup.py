"""Byte-level deduplication of long substrings using a distributed suffix array.

Two exact optimisations reduce the input first. Duplicate texts are sorted only once, and segments that cannot contain
a repeat, because their winnowed anchors are unique, are excluded from the suffix array.
"""

import itertools
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketsquare.llm.frames import (
    group_exact_duplicates,
    add_surrogate_key,
    store,
    unwrap_with_results,
)
from marketsquare.llm.hashing import hash_ranges
from marketsquare.llm.packed import (
    coverage_mask,
    flat_bytes,
    is_run_start,
    lengths_to_offsets,
    concat_ranges,
    rebatch_by_text_size,
)
from marketsquare.llm.repeats import (
    merge_spans,
    find_shared_anchors,
    total_span_length,
    with_spans,
)
from marketsquare.llm.sample_sort import Block
from marketsquare.llm.suffix_array import (
    BLOCK_SCHEMA,
    make_block,
    sampling_period,
    find_repeated_suffixes,
    build_blocked_text,
)
from marketsquare.operators.joins import broadcast_if_small
from marketsquare.storage.scratch import delete_materialized

# UTF-8 has no byte above 244, and symbols start at 1.
_MAX_SYMBOL = 245
_FINGERPRINT_BYTES = 64
_SPAN_SCHEMA = "key long, start int, end int"


def remove_repeated_bytes(
    docs: DataFrame, length: int = 400, block_bytes: int = 1 << 19
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` UTF-8 bytes that also occurs elsewhere in the corpus.

    All occurrences are removed, including the first. They may overlap or be in the same document, but never span
    documents. ``block_bytes`` is the number of suffixes a task sorts at a time and affects only speed and memory use.

    Adds ``n_bytes``, ``n_removed``, ``removed_spans`` (maximal ranges of byte offsets, end exclusive) and
    ``kept_bytes``, which is binary because a span may split a multi-byte character. A null text is treated as empty,
    and nothing is removed from a text shorter than ``length``. Duplicate rows count as separate occurrences.
    """
    if length < 1 or not 1 <= block_bytes <= 1 << 22:
        raise ValueError("length must be positive and block_bytes between 1 and 4 MiB")
    records = add_surrogate_key(docs).withColumn(
        "text", F.coalesce(F.make_valid_utf8("record.text"), F.lit("")).cast("binary")
    )
    texts = records.select("key", "text").filter(F.length("text") >= length)
    groups = group_exact_duplicates(
        texts.select(
            "key", F.sha2("text", 256).alias("digest"), F.length("text").alias("end")
        )
    )
    distinct_texts = texts.join(
        broadcast_if_small(groups.filter("key != original").select("key")),
        "key",
        "left_anti",
    )

    spans = groups.filter("copies > 1").select("key", F.lit(0).alias("start"), "end")
    segments = store(
        _find_candidate_segments(distinct_texts, length, max(length, block_bytes // 16))
    )
    if not segments.isEmpty():
        blocks = store(_pack_blocks(segments, length, block_bytes))
        blocked_text = build_blocked_text(
            blocks.drop("stretches"), _MAX_SYMBOL, block_bytes
        )
        block_metadata = blocks.select("block", "stretches")
        spans = spans.union(
            find_repeated_suffixes(
                blocked_text,
                length,
                block_metadata,
                partial(_offsets_to_spans, length),
                _SPAN_SCHEMA,
            )
        )
        delete_materialized(blocks)
    delete_materialized(segments)

    return unwrap_with_results(
        with_spans(records, spans).withColumn(
            "kept", _remove_byte_spans(F.col("text"), F.col("spans"))
        ),
        n_bytes=F.length("text").cast("long"),
        n_removed=total_span_length("spans"),
        removed_spans=F.col("spans"),
        kept_bytes=F.col("kept"),
    )


def _find_candidate_segments(
    texts: DataFrame, length: int, max_suffixes: int
) -> DataFrame:
    """Return the segments (``key``, ``start``, ``text``) that may contain a repeat. Each candidate is in exactly one.

    The ``mark`` column holds a segment's minimum n-gram hash and its position. Similar segments tend to share it.
    """

    def compute_fingerprints(segment_texts: pa.Array) -> pa.Array:
        return _compute_min_hashes(segment_texts, min(length, _FINGERPRINT_BYTES))

    anchors = find_shared_anchors(texts, flat_bytes, math.ceil(length * 3 / 4), length)
    segment_starts = F.sequence("start", F.col("end") - length, F.lit(max_suffixes))
    ranges = merge_spans(anchors, overlap=length - 1).select(
        "key", "end", F.explode(segment_starts).alias("start")
    )
    size = F.least(F.col("end") - F.col("start"), F.lit(max_suffixes + length - 1))
    ranges_by_doc = store(
        ranges.groupBy("key").agg(
            F.collect_list(F.struct("start", size.alias("size"))).alias("pieces")
        )
    )
    segments = texts.join(broadcast_if_small(ranges_by_doc), "key").select(
        "key", "text", F.inline("pieces")
    )
    segments = segments.select(
        "key",
        "start",
        F.substring("text", F.col("start") + 1, F.col("size")).alias("text"),
    )
    return segments.withColumn(
        "mark", F.arrow_udf(compute_fingerprints, "hash long, position long")("text")
    )


def _compute_min_hashes(texts: pa.Array, ngram_size: int) -> pa.Array:
    hashes = np.empty(len(texts), np.uint64)
    positions = np.empty(len(texts), np.int64)
    row = 0
    for batch in rebatch_by_text_size([pa.record_batch({"text": texts})]):
        data, offsets = flat_bytes(batch["text"])
        ngram_hashes = hash_ranges(
            data, slice(len(data) - ngram_size + 1), slice(ngram_size, None)
        )
        for start, end in itertools.pairwise(offsets):
            positions[row] = ngram_hashes[start : end - ngram_size + 1].argmin()
            hashes[row] = ngram_hashes[start + positions[row]]
            row += 1
    return pa.StructArray.from_arrays(
        [hashes.view(np.int64), positions], ["hash", "position"]
    )


def _pack_blocks(segments: DataFrame, length: int, block_bytes: int) -> DataFrame:
    """Pack segments into blocks, recording each segment's source location in the ``stretches`` column.

    Segments with the same minimum hash are adjacent and aligned to the sampling period, so that the sort can
    combine their duplicate records.
    """
    period = sampling_period(length)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, limit=block_bytes):
            data, offsets = flat_bytes(batch["text"])
            sizes = np.diff(offsets)
            left_padding = -batch["position"].to_numpy() % period
            padded_offsets = lengths_to_offsets(
                -(-(left_padding + sizes) // period) * period
            )
            segment_offsets = padded_offsets[:-1] + left_padding
            symbols = np.ones(padded_offsets[-1], np.uint8)
            symbols[concat_ranges(segment_offsets, sizes)] = data + 1
            suffix_mask = coverage_mask(
                len(symbols), segment_offsets, segment_offsets + sizes - length + 1
            )
            block = make_block(
                batch["number"][0].as_py(), symbols, suffix_mask, _MAX_SYMBOL
            )
            source_locations = np.stack(
                [segment_offsets, batch["key"].to_numpy(), batch["start"].to_numpy()]
            )
            yield pa.RecordBatch.from_pylist(
                [block | {"stretches": source_locations.tobytes()}]
            )

    sort_columns = ("hash", "key", "start")
    return (
        segments.select("mark.*", "key", "start", "text")
        .repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
        .withColumn("number", F.monotonically_increasing_id())
        .mapInArrow(pack_partition, f"{BLOCK_SCHEMA}, stretches binary")
    )


def _offsets_to_spans(length: int, block: Block, repeated: np.ndarray) -> pa.Table:
    """Convert the ascending offsets of a block's repeated suffixes into document spans."""
    segment_offsets, keys, starts = np.frombuffer(block["stretches"], np.int64).reshape(
        3, -1
    )
    segment_ids = np.searchsorted(segment_offsets, repeated, "right") - 1
    is_span_start = is_run_start(repeated - np.arange(len(repeated)), segment_ids)
    span_segment_ids = segment_ids[is_span_start]
    shift = starts[span_segment_ids] - segment_offsets[span_segment_ids]
    bounds = {
        "start": repeated[is_span_start] + shift,
        "end": repeated[np.roll(is_span_start, -1)] + shift + length,
    }
    return pa.table(
        {"key": keys[span_segment_ids]}
        | {name: bound.astype(np.int32) for name, bound in bounds.items()}
    )


def _remove_byte_spans(text: Column, spans: Column) -> Column:
    """Concatenate the bytes outside the spans. Casts between binary and string leave the bytes unchanged."""
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(text))
    gaps = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(text, start + 1, end - start).cast("string"),
    )
    return F.array_join(gaps, "").cast("binary")
