"""Candidate filtering and span merging shared by the two substring deduplication operators."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketsquare.llm.hashing import splitmix64, winnow
from marketsquare.llm.packed import is_run_start, rebatch_by_text_size
from marketsquare.operators.joins import broadcast_if_small

# Encodes texts as a flat symbol array plus the offset of each text in that array.
SymbolEncoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def find_shared_anchors(
    texts_df: DataFrame, encoder: SymbolEncoder, ngram_size: int, window_size: int
) -> DataFrame:
    """Return the winnowed anchors of ``texts_df`` (``key``, ``text``) whose hash occurs more than once.

    Each row has the text's ``key``, the anchor's ``position``, and the ``start`` and ``end`` of the windows that
    selected it. Every repeated window falls within one of these ranges, so the rest of the corpus can be skipped.
    To limit skew from frequent anchors, each batch sends an anchor to its hash partition only once.
    """

    def extract_anchors(chunk: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        symbols, offsets = encoder(chunk["text"])
        hashes, *position_arrays = winnow(symbols, offsets, ngram_size, window_size)
        row_idx = np.searchsorted(offsets, position_arrays[0], "right") - 1
        return (
            hashes,
            chunk["key"].to_numpy()[row_idx],
            *(
                (positions - offsets[row_idx]).astype(np.int32)
                for positions in position_arrays
            ),
        )

    def extract_anchor_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, keys, positions, starts, ends = map(
                np.concatenate,
                zip(*map(extract_anchors, rebatch_by_text_size([batch]))),
            )
            order = np.argsort(hashes)
            is_first = is_run_start(hashes[order])
            seen_twice = np.ones(len(order), bool)
            seen_twice[order[is_first & np.roll(is_first, -1)]] = False
            # In-batch duplicates are known to be shared, so rehash them across tasks. A collision only adds a candidate.
            duplicate_idx = order[~is_first]
            hashes[duplicate_idx] = splitmix64(
                splitmix64(keys[duplicate_idx]), positions[duplicate_idx]
            )
            columns = [hashes.view(np.int64), seen_twice, keys, positions, starts, ends]
            yield pa.record_batch(
                columns, ["hash", "seen_twice", "key", "position", "start", "end"]
            )

    anchors_df = texts_df.mapInArrow(
        extract_anchor_batches,
        "hash long, seen_twice boolean, key long, position int, start int, end int",
    )
    counted_df = anchors_df.withColumn(
        "batches", F.count("*").over(Window.partitionBy("hash"))
    )
    return counted_df.filter("seen_twice OR batches > 1").select(
        "key", "position", "start", "end"
    )


def merge_spans(spans_df: DataFrame, overlap: int = 0) -> DataFrame:
    """Merge spans (``key``, ``start``, ``end``) of the same text that overlap by at least ``overlap`` positions."""
    window = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    group_start = F.when(
        prev_max_end.isNull() | (F.col("start") > prev_max_end - overlap),
        F.col("start"),
    )
    return (
        spans_df.withColumn("opening", group_start)
        .withColumn("start", F.max("opening").over(window))
        .groupBy("key", "start")
        .agg(F.max("end").alias("end"))
    )


def with_spans(records_df: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Add a ``spans`` column holding the sorted, merged spans for each row's ``key``."""
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "end")))
    spans_by_key_df = (
        merge_spans(spans_df).groupBy("key").agg(sorted_spans.alias("spans"))
    )
    return records_df.join(
        broadcast_if_small(spans_by_key_df), "key", "left"
    ).withColumn("spans", F.coalesce("spans", F.array()))


def total_span_length(spans_col: str) -> Column:
    """Return the total length of an array of disjoint spans."""
    return F.aggregate(
        spans_col,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
