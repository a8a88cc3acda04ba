"""Character-level PII tagging: train a BiLSTM-CRF on labelled spans and run inference on full texts."""

import itertools
import math
import pickle
import random
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from marketsquare.llm.bilstm_crf import (
    BiLstmCrfParams,
    compute_background_margins,
    viterbi_decode,
    compute_emissions,
    fit,
    loss_and_gradient,
    init_network,
)
from marketsquare.llm.frames import store
from marketsquare.llm.packed import flat_code_points, lengths_to_offsets, concat_ranges
from marketsquare.llm.pii_patterns import PII_KINDS, Span

# BIO encoding: tag 0 is the background (O). PII kind k uses 2k + 1 for begin (B) and 2k + 2 for inside (I).
NUM_TAGS = 2 * len(PII_KINDS) + 1
EXAMPLE_CHARACTERS = 64
# Each window scores CORE characters. The MARGIN on either side is context only and is scored by adjacent windows.
CORE, MARGIN = 448, 32
_WINDOW_BATCH_SIZE = 512

# The vocabulary is ASCII. Whitespace, digits and non-ASCII characters each map to a single symbol.
_BLANK, _OTHER = ord(" "), 127
_SYMBOL_TABLE = np.array(
    [ord("0") if chr(code).isdigit() else max(code, _BLANK) for code in range(128)],
    np.uint8,
)
_SYMBOL_CLASSES = np.array(
    [ord("a") if chr(code).isalpha() or code == _OTHER else code for code in range(128)]
)
_SYMBOL_CLASSES[[ord(char) for char in "!\"#$%&'*,/:;<=>?\\^`{|}~"]] = _BLANK


def train_tagger(
    labelled_df: DataFrame,
    examples_per_kind: int = 800,
    steps: int = 900,
    hidden_size: int = 8,
    num_restarts: int = 3,
) -> BiLstmCrfParams | None:
    """Train a tagger on ``text`` and ``spans`` (kind, start, end). Return None if there are no labelled spans.

    Training examples are short windows, sampled by hash. ``examples_per_kind`` caps each stratum: every PII kind,
    non-PII numbers, and plain text. A network this small can converge to a poor local optimum, so it is trained
    from ``num_restarts`` random initializations, one per task, and the model with the lowest loss is returned.
    """
    examples_df = labelled_df.select("text", "spans").mapInArrow(
        _extract_example_batches, "stratum string, symbols binary, tags binary"
    )
    rows = _sample_examples(store(examples_df.distinct()), examples_per_kind)
    if not any(row.stratum in PII_KINDS for row in rows):
        return None
    symbols, tags = (
        np.array([list(row[name]) for row in rows]).T for name in ("symbols", "tags")
    )

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for seed in (seed for batch in batches for seed in batch["id"].to_pylist()):
            rng = np.random.default_rng(seed)
            network = init_network(_SYMBOL_CLASSES, NUM_TAGS, hidden_size, rng)
            fit(network, symbols, tags, steps, rng)
            chunks = np.array_split(
                np.arange(tags.shape[1]), math.ceil(tags.shape[1] / _WINDOW_BATCH_SIZE)
            )
            loss = sum(
                loss_and_gradient(network, symbols[:, chunk], tags[:, chunk])[0]
                for chunk in chunks
            )
            yield pa.record_batch(
                {"loss": [float(loss)], "weights": [pickle.dumps(tuple(network))]}
            )

    models_df = labelled_df.sparkSession.range(
        num_restarts, numPartitions=num_restarts
    ).mapInArrow(train, "loss double, weights binary")
    return BiLstmCrfParams(*pickle.loads(min(models_df.collect()).weights))


def tag_texts(network: BiLstmCrfParams, texts: pa.Array) -> list[list[Span]]:
    """Return the predicted PII spans for each text.

    The LSTM runs on overlapping windows. Each character takes its emission scores from the window in which it is
    most central. Viterbi decoding then runs over the whole text, so a span may cross any number of windows.
    """
    code_points, offsets = flat_code_points(texts)
    lengths = np.diff(offsets)
    window_counts = -(-lengths // CORE)
    # Pad each text with blanks so that its predictions do not depend on adjacent texts in the batch.
    text_starts = lengths_to_offsets(window_counts * CORE + MARGIN) + MARGIN
    positions = concat_ranges(text_starts[:-1], lengths)
    padded = np.full(text_starts[-1], _BLANK, np.intp)
    is_text = np.zeros(text_starts[-1], bool)
    padded[positions], is_text[positions] = _encode_characters(code_points), True

    core_starts = (
        np.repeat(text_starts[:-1], window_counts)
        + concat_ranges(0, window_counts) * CORE
    )
    margins = compute_background_margins(network.transitions)
    candidate_positions = [np.empty(0, np.int64)]
    candidate_scores = [np.empty((0, NUM_TAGS))]
    for batch_start in range(0, len(core_starts), _WINDOW_BATCH_SIZE):
        starts = core_starts[batch_start : batch_start + _WINDOW_BATCH_SIZE]
        scores = compute_emissions(
            network, padded[np.arange(-MARGIN, CORE + MARGIN)[:, None] + starts]
        )[MARGIN:-MARGIN]
        window, step = np.nonzero(
            ((scores[:, 1:] + margins[1:, None]).max(axis=1) >= scores[:, 0]).T
        )
        in_text = is_text[starts[window] + step]
        candidate_positions.append((starts[window] + step)[in_text])
        candidate_scores.append(scores[step[in_text], :, window[in_text]])

    positions = np.concatenate(candidate_positions)
    tags = viterbi_decode(
        network.transitions,
        np.concatenate(candidate_scores),
        positions - np.arange(len(positions)),
    )
    positions = positions[tags > 0]
    tags = tags[tags > 0]
    kinds = (tags - 1) // 2
    is_span_start = (
        (tags % 2 == 1)
        | (np.diff(positions, prepend=-2) > 1)
        | (np.diff(kinds, prepend=-1) != 0)
    )
    spans_by_text: list[list[Span]] = [[] for _ in lengths]
    for kind, start, last in zip(
        kinds[is_span_start],
        positions[is_span_start],
        positions[np.roll(is_span_start, -1)],
    ):
        text_idx = np.searchsorted(text_starts, start, "right") - 1
        spans_by_text[text_idx].append(
            Span(
                PII_KINDS[kind],
                int(start - text_starts[text_idx]),
                int(last + 1 - text_starts[text_idx]),
            )
        )
    return spans_by_text


def _encode_characters(code_points: np.ndarray) -> np.ndarray:
    return _SYMBOL_TABLE[np.minimum(code_points, _OTHER)]


def _sample_examples(examples_df: DataFrame, limit: int) -> list[Row]:
    """Return the ``limit`` lowest-hash examples per stratum, prefiltering so that few extra rows reach the driver."""
    counts = examples_df.groupBy("stratum").count().collect()
    fractions = (
        F.when(F.col("stratum") == stratum, (limit + 200) / count)
        for stratum, count in counts
    )
    hashed_df = examples_df.select(
        "stratum",
        (F.xxhash64("symbols", "tags") / 2.0**64 + 0.5).alias("draw"),
        "symbols",
        "tags",
    )
    candidates = sorted(
        hashed_df.filter(F.col("draw") <= F.coalesce(*fractions, F.lit(0))).collect()
    )
    strata = (
        itertools.islice(rows, limit)
        for _, rows in itertools.groupby(candidates, lambda row: row.stratum)
    )
    return sorted(
        itertools.chain.from_iterable(strata),
        key=lambda row: (row.stratum, row.symbols, row.tags),
    )


def _extract_example_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {"stratum": pa.string(), "symbols": pa.binary(), "tags": pa.binary()}
    )
    for batch in batches:
        rows = zip(batch["text"].to_pylist(), batch["spans"].to_pylist())
        examples = [
            example
            for text, spans in rows
            if text
            for example in _extract_examples(text, spans or [])
        ]
        yield pa.RecordBatch.from_pylist(examples, schema)


def _extract_examples(text: str, labels: list[dict]) -> Iterator[dict]:
    """Yield a training window around each labelled span and each non-PII number, plus one at a random position."""
    size = EXAMPLE_CHARACTERS
    rng = random.Random(zlib.crc32(text.encode()))
    targets = [Span(**label) for label in labels]
    padded = f"{' ' * size}{text}{' ' * size}"
    tags = np.zeros(len(text) + 2 * size, np.uint8)
    for kind, start, end in targets:
        tags[size + start : size + end] = 2 * PII_KINDS.index(kind) + 2
        tags[size + start] -= 1
    numbers = re.finditer(r"[0-9]\S*", text)
    targets += [
        Span("number", *number.span())
        for number in numbers
        if not tags[size + number.start()]
    ]
    targets.append(Span("plain", position := rng.randrange(len(text)), position + 1))
    for stratum, start, end in targets:
        window_start = size + start - rng.randint(1, max(1, size - (end - start) - 1))
        symbols = _encode_characters(
            np.frombuffer(
                padded[window_start : window_start + size].encode("utf-32-le"), "<i4"
            )
        )
        yield {
            "stratum": stratum,
            "symbols": symbols.tobytes(),
            "tags": tags[window_start : window_start + size].tobytes(),
        }
