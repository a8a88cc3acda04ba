"""Word-level substring deduplication using seed-and-extend matching.

1. Winnowing selects an anchor for every window. Only repeated anchors become seeds, each with its surrounding words.
2. Every occurrence of a seed is compared with the seed's earliest occurrence, and the match is extended word by word
   in both directions. The windows inside the match are duplicates.
3. A window that crosses a mismatch can still equal a window of another occurrence with the same mismatch, so the
   seed is extended by that word and step 2 is repeated. This finds every duplicate without an all-pairs comparison.
4. The matches in each document are merged into maximal spans.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketsquare.llm.frames import add_surrogate_key, store, unwrap_with_results
from marketsquare.llm.hashing import splitmix64, hash_ranges, hash_words
from marketsquare.llm.packed import (
    coverage_mask,
    extract_byte_ranges,
    flat_bytes,
    flatten_structs,
    is_run_start,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    split_words,
    rebatch_by_text_size,
)
from marketsquare.llm.repeats import find_shared_anchors, total_span_length, with_spans
from marketsquare.operators.skew import split_hot_keys
from marketsquare.session import get_rows_per_task
from marketsquare.storage.scratch import delete_materialized

# A seed represents the windows that start at word offsets ``first`` to ``last`` of a text. Its anchor is at
# ``position``, and its ``context`` begins at word ``start``. A row with a null context is a completed match.
_SEED_SCHEMA = (
    "seed long, key long, position int, start int, first int, last int, context string"
)
_SEED_COLUMNS = [column.split()[0] for column in _SEED_SCHEMA.split(", ")]


def remove_repeated_words(
    docs: DataFrame, window: int = 20, anchor: int = 8
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or earlier in the same document, so the first occurrence is kept.
    Words are compared without normalisation, and windows are matched against the original input. ``anchor`` is the
    number of words in a seed and affects only performance.

    Adds ``n_words``, ``n_removed``, ``removed_spans`` (zero-based word offsets, end exclusive) and ``kept_text``, the
    remaining words joined by single spaces. A null or blank text has no words, and nothing is removed from a text
    shorter than the window. Among duplicate rows, one is treated as the first occurrence.
    """
    if not 1 <= anchor <= window:
        raise ValueError("anchor must be between 1 and window")
    records = add_surrogate_key(docs)
    texts = records.select("key", "record.text")
    shared_anchors = find_shared_anchors(texts, _encode_words, anchor, window)
    anchors = store(
        shared_anchors.groupBy("key").agg(
            F.collect_list(F.struct("position", "start", "end")).alias("anchors")
        )
    )
    seeds = store(
        texts.join(anchors, "key").mapInArrow(
            partial(_extract_seeds, anchor), _SEED_SCHEMA
        )
    )
    matches = _match_seeds(seeds, window, anchor)
    delete_materialized(anchors, seeds)

    spans = matches.select(
        "key", F.col("first").alias("start"), (F.col("last") + window).alias("end")
    )
    deduplicated = F.arrow_udf(_keep_words, "n_words long, text string")(
        "record.text", "spans"
    )
    return unwrap_with_results(
        with_spans(records, spans),
        n_words=deduplicated["n_words"],
        n_removed=total_span_length("spans"),
        removed_spans=F.col("spans"),
        kept_text=deduplicated["text"],
    )


def _encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts)
    return hash_words(words), words.offsets


def _extract_seeds(
    anchor: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        words = split_words(batch["text"])
        row, position, start, end = flatten_structs(batch["anchors"])
        doc_offset = words.offsets[row]
        seed = hash_ranges(
            hash_words(words), doc_offset + position, doc_offset + position + anchor
        )
        context = extract_byte_ranges(
            words.data,
            words.starts[doc_offset + start],
            words.ends[doc_offset + end - 1],
        )
        offset_columns = (
            offset.astype(np.int32) for offset in (position, start, start, position)
        )
        columns = [
            seed.view(np.int64),
            batch["key"].to_numpy()[row],
            *offset_columns,
            context.view(pa.string()),
        ]
        yield pa.record_batch(columns, _SEED_COLUMNS)


def _match_seeds(seeds: DataFrame, window: int, anchor: int) -> DataFrame:
    """Return all matches. Regular seeds are fully extended in one task; hot seeds are extended one word per shuffle."""
    rows_per_group = max(1, get_rows_per_task(seeds.sparkSession) // 4)

    def extend_fully(group: pa.Table) -> pa.Table:
        return _extend_seeds(group, window, anchor, to_the_end=True)

    def extend_once(group: pa.Table) -> pa.Table:
        return _extend_seeds(group, window, anchor, to_the_end=False)

    results = []
    while seeds is not None:
        regular_seeds, hot_seeds = split_hot_keys(seeds, ["seed"])
        bucket = F.pmod(
            "seed", F.lit(max(1, math.ceil(seeds.count() / rows_per_group)))
        )
        extended = (
            regular_seeds.withColumn("bucket", bucket)
            .groupBy("bucket")
            .applyInArrow(extend_fully, _SEED_SCHEMA)
        )
        if hot_seeds is not None:
            extended = extended.union(
                _salt_hot_seeds(hot_seeds, rows_per_group)
                .groupBy("seed", "share")
                .applyInArrow(extend_once, _SEED_SCHEMA)
            )
        results.append(store(extended))
        seeds = None if hot_seeds is None else results[-1].filter("context IS NOT NULL")
    return reduce(DataFrame.union, results).filter("context IS NULL")


def _salt_hot_seeds(hot_seeds: DataFrame, rows_per_group: int) -> DataFrame:
    """Salt hot seeds and replicate each seed's earliest occurrence to all of its salted groups."""
    summary = store(
        hot_seeds.groupBy("seed").agg(
            F.min(F.struct(*_SEED_COLUMNS)).alias("earliest"),
            F.ceil(F.count("*") / rows_per_group).alias("shares"),
        )
    )
    # Safe to broadcast: there is one small row per hot seed, and ``split_hot_keys`` bounds their number.
    salt_counts = summary.select(
        "seed", "shares", F.struct("earliest.key", "earliest.position").alias("place")
    )
    salted = hot_seeds.join(F.broadcast(salt_counts), "seed").filter(
        F.struct("key", "position") != F.col("place")
    )
    salted = salted.select(
        *_SEED_COLUMNS, F.pmod(F.xxhash64("key", "position"), "shares").alias("share")
    )
    return salted.union(
        summary.select(
            "earliest.*", F.explode(F.sequence(F.lit(0), F.col("shares") - 1))
        )
    )


def _extend_seeds(
    seeds: pa.Table, window: int, anchor: int, to_the_end: bool
) -> pa.Table:
    """Extend each occurrence against its seed's earliest one. Return matches, plus pending seeds unless ``to_the_end``."""
    seeds = (
        seeds.select(_SEED_COLUMNS)
        .sort_by([("key", "ascending"), ("position", "ascending")])
        .combine_chunks()
    )
    anchor_col = window - anchor + 1
    origin = seeds["position"].to_numpy() - anchor_col
    word_ids, hashes, ends = _align_contexts(
        seeds["context"].chunk(0),
        seeds["start"].to_numpy() - origin,
        anchor_col + window + 1,
    )

    def build_rows(
        row: np.ndarray,
        seed: np.ndarray,
        first: np.ndarray,
        last: np.ndarray,
        is_pending: bool,
    ) -> pa.Table:
        context = (
            seeds["context"].take(row)
            if is_pending
            else pa.nulls(len(row), pa.string())
        )
        starts = ((offset + origin[row]).astype(np.int32) for offset in (first, last))
        unchanged = (seeds[name].take(row) for name in ("key", "position", "start"))
        return pa.table(
            [seed.view(np.int64), *unchanged, *starts, context], _SEED_COLUMNS
        )

    row, seed = np.arange(len(seeds)), seeds["seed"].to_numpy().view(np.uint64)
    first, last = seeds["first"].to_numpy() - origin, np.minimum(
        seeds["last"].to_numpy() - origin, ends - window
    )
    matches = []
    while len(row):
        order = np.lexsort((row, seed))
        is_earliest = is_run_start(seed[order])
        earliest = row[order[is_earliest]][np.cumsum(is_earliest)[~is_earliest] - 1]
        row, seed, first, last = (
            column[order[~is_earliest]] for column in (row, seed, first, last)
        )
        is_mismatch = (word_ids[row] != word_ids[earliest]) | (word_ids[row] < 0)
        left = anchor_col - 1 - is_mismatch[:, anchor_col - 1 :: -1].argmax(axis=1)
        right = anchor_col + is_mismatch[:, anchor_col:].argmax(axis=1)

        match_start = np.maximum(first, left + 1)
        matches.append(
            build_rows(
                *_drop_empty_ranges(
                    row, seed, match_start, np.minimum(last, right - window)
                ),
                is_pending=False
            )
        )
        row, mismatch_col = np.tile(row, 2), np.concatenate([left, right])
        row, seed, first, last = _drop_empty_ranges(
            row,
            splitmix64(np.tile(seed, 2), mismatch_col)
            ^ hashes[word_ids[row, mismatch_col]],
            np.concatenate([first, np.maximum(match_start, right - window + 1)]),
            np.concatenate([np.minimum(last, left), last]),
        )
        if not to_the_end:
            break
    return pa.concat_tables(
        [*matches, build_rows(row, seed, first, last, is_pending=True)]
    )


def _drop_empty_ranges(
    row: np.ndarray, seed: np.ndarray, first: np.ndarray, last: np.ndarray
) -> tuple[np.ndarray, ...]:
    return tuple(column[first <= last] for column in (row, seed, first, last))


def _align_contexts(
    contexts: pa.Array, left_padding: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return an anchor-aligned matrix of word ids padded with -1, the hash of each id, and each row's end offset."""
    word_lists = pc.ascii_split_whitespace(contexts)
    lengths = pc.list_value_length(word_lists).to_numpy()
    encoded = word_lists.flatten().dictionary_encode()
    word_ids = np.full(len(contexts) * width, -1, np.int32)
    word_ids[
        concat_ranges(np.arange(len(contexts)) * width + left_padding, lengths)
    ] = encoded.indices.to_numpy()
    data, offsets = flat_bytes(encoded.dictionary)
    return (
        word_ids.reshape(-1, width),
        hash_ranges(data, offsets[:-1], offsets[1:]),
        left_padding + lengths,
    )


def _keep_words(texts: pa.Array, spans: pa.Array) -> pa.Array:
    results = []
    for batch in rebatch_by_text_size(
        [pa.record_batch({"text": texts, "spans": spans})]
    ):
        words = split_words(batch["text"])
        row, start, end = flatten_structs(batch["spans"])
        keep_mask = ~coverage_mask(
            len(words.starts), words.offsets[row] + start, words.offsets[row] + end
        )
        remaining = extract_byte_ranges(
            words.data, words.starts[keep_mask], words.ends[keep_mask]
        ).view(pa.string())
        joined = pc.binary_join(
            to_list_array(remaining, lengths_to_offsets(keep_mask)[words.offsets]), " "
        )
        results.append(
            pa.StructArray.from_arrays(
                [np.diff(words.offsets), joined], ["n_words", "text"]
            )
        )
    return pa.concat_arrays(results)
