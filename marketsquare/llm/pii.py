"""Finding and masking personal data: e-mail and IP addresses, card numbers and phone numbers.

Patterns find the well-formed cases. A character-level tagger adds those that they miss, such as a mistyped card
number, a phone number without its country code, or an address written with "[at]".
"""

import random
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketsquare.llm.bilstm_crf import BiLstmCrfParams
from marketsquare.llm.packed import rebatch_by_text_size
from marketsquare.llm.pii_patterns import (
    Span,
    extract_digits,
    sort_spans,
    pattern_spans,
)
from marketsquare.llm.pii_tagger import tag_texts

SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"
_ARROW_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)

_CARD_LIKE_PATTERN = re.compile(r"[0-9](?<!\w[0-9])[0-9]{12,18}(?!\w)")
# How else people write a number of each kind, and numbers that are nobody's data. A # stands for a digit.
_PII_FORMATS = {
    "card": ("#### #### #### ####", "####-####-####-####", "###############"),
    "phone": ("(###) ###-####", "###-###-####", "+## ## #### ####"),
    "ip": ("#.#.#.#", "##.#.##.###"),
}
_NON_PII_FORMATS = (
    "#",
    "##",
    "###",
    "####",
    "#####",
    "######",
    "#.#",
    "##.##",
    "#.#.#",
    "####-##-##",
    "##/##/####",
    "##:##",
    "$#,###.##",
    "##%",
    "(####)",
    "####-####",
    "[#]",
)
_AT_SIGNS = ("@", "[at]", "(at)", " [at] ")
# No address or number of these kinds can be shorter.
_MIN_SPAN_LENGTH = 5


def detect_pii(docs: DataFrame, tagger: BiLstmCrfParams | None) -> DataFrame:
    """Add ``pattern_spans``, what the patterns find, and ``spans``: those, and what the tagger finds apart from them.

    Spans count code points, end exclusive, and are ordered by start and then kind. A null or empty text has none.
    Each row is judged alone, so repeated rows get equal spans. Without a tagger, both columns are the same.
    """

    def find(texts: pa.Array) -> pa.Array:
        certain, combined = [], []
        for piece in rebatch_by_text_size(
            [pa.record_batch({"text": texts})], limit=1 << 20
        ):
            tagged = (
                [[]] * len(piece)
                if tagger is None
                else tag_texts(tagger, piece["text"])
            )
            for text, guesses in zip(piece["text"].to_pylist(), tagged):
                certain.append(pattern_spans(text or ""))
                combined.append(
                    _add_non_overlapping(
                        certain[-1],
                        [s for s in guesses if s.end - s.start >= _MIN_SPAN_LENGTH],
                    )
                )
        columns = [pa.array(spans, _ARROW_SPANS_TYPE) for spans in (certain, combined)]
        return pa.StructArray.from_arrays(columns, ["certain", "combined"])

    found = F.arrow_udf(find, f"certain {SPANS_TYPE}, combined {SPANS_TYPE}")(
        F.make_valid_utf8("text")
    )
    return docs.withColumns(
        {"pattern_spans": found["certain"], "spans": found["combined"]}
    )


def mask_spans(text: Column | str, spans: Column | str) -> Column:
    """The text with each span replaced by its kind, such as ``<EMAIL>``. Spans that overlap get one mask."""

    def mask(texts: pa.Array, lists: pa.Array) -> pa.Array:
        def masked(text: str, found: list[dict]) -> str:
            return _replace_spans(
                text,
                [(Span(**span), f"<{span['kind'].upper()}>", False) for span in found],
            )[0]

        rows = zip(texts.to_pylist(), lists.to_pylist())
        return pa.array(
            [masked(text, found) if found else text for text, found in rows],
            pa.string(),
        )

    return F.arrow_udf(mask, "string")(F.make_valid_utf8(text), spans)


def generate_weak_labels(
    docs: DataFrame, sample_texts: int = 20_000, variants: int = 4
) -> DataFrame:
    """Labelled texts (``text``, ``spans``) for ``train_tagger``, for a corpus that has no labels of its own.

    About ``sample_texts`` texts, chosen by their hash, are labelled with the patterns; a number that is shaped like
    a card counts even if its check digit is wrong. Each text with spans also gives some ``variants``, in which
    those are written in ways that the patterns miss, or replaced by harmless numbers.
    """

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in rebatch_by_text_size(batches):
            rows = []
            for text in piece["text"].to_pylist():
                spans = _add_non_overlapping(
                    pattern_spans(text),
                    [
                        Span("card", *m.span())
                        for m in _CARD_LIKE_PATTERN.finditer(text)
                    ],
                )
                rows.append((text, spans))
                draw = random.Random(zlib.crc32(text.encode()))
                for _ in range(variants if spans else 0):
                    rows.append(
                        _replace_spans(
                            text,
                            [
                                (span, *_generate_variant(text, span, draw))
                                for span in spans
                            ],
                        )
                    )
            texts, spans = zip(*rows)
            yield pa.record_batch(
                {
                    "text": pa.array(texts, pa.string()),
                    "spans": pa.array(spans, _ARROW_SPANS_TYPE),
                }
            )

    share = sample_texts / max(docs.count(), 1)
    sample = docs.filter(
        F.col("text").isNotNull() & (F.xxhash64("text") / 2.0**64 + 0.5 <= share)
    )
    return sample.select(F.make_valid_utf8("text").alias("text")).mapInArrow(
        label, f"text string, spans {SPANS_TYPE}"
    )


def _add_non_overlapping(spans: list[Span], more: list[Span]) -> list[Span]:
    """``spans``, and those of ``more`` that overlap none of them."""
    if not more:
        return spans
    taken = {place for span in spans for place in range(span.start, span.end)}
    return sort_spans(
        spans + [span for span in more if taken.isdisjoint(range(span.start, span.end))]
    )


def _generate_variant(text: str, span: Span, draw: random.Random) -> tuple[str, bool]:
    """Something to write in place of a span, and whether that is personal data too."""
    value = text[span.start : span.end]
    is_personal = draw.random() < 0.6
    if is_personal and span.kind == "email":
        value = draw.choice((value, re.sub(r"\.?[0-9]+", "", value)))
        return value.replace("@", draw.choice(_AT_SIGNS)), True
    layout = draw.choice(_PII_FORMATS[span.kind] if is_personal else _NON_PII_FORMATS)
    return (
        re.sub("#", lambda _: draw.choice(extract_digits(value) or "0"), layout),
        is_personal,
    )


def _replace_spans(
    text: str, changes: list[tuple[Span, str, bool]]
) -> tuple[str, list[Span]]:
    """The text with spans replaced by new values, and where those values stand that are marked to be kept."""
    parts, moved, read, written = [], [], 0, 0
    for span, value, keep in changes:
        if span.start >= read:
            written += span.start - read
            moved += [Span(span.kind, written, written + len(value))] * keep
            parts += [text[read : span.start], value]
            written += len(value)
        read = max(read, span.end)
    return "".join([*parts, text[read:]]), moved
