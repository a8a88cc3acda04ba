"""Tests for PII detection and masking. All addresses and numbers are synthetic."""

import itertools
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketsquare.llm.bilstm_crf import (
    BiLstmCrfParams,
    compute_background_margins,
    viterbi_decode,
    loss_and_gradient,
    init_network,
)
from marketsquare.llm.pii import detect_pii, mask_spans, generate_weak_labels
from marketsquare.llm.pii_patterns import pattern_spans
from marketsquare.llm.pii_tagger import CORE, tag_texts, train_tagger
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, collect_sorted_by_id

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    luhn_sum = sum(
        sum(divmod(digit << position % 2, 10))
        for position, digit in enumerate(reversed(digits))
    )
    if kind == "ip":
        return max(map(int, value.split("."))) <= 255
    return {
        "email": True,
        "card": 12 <= len(digits) <= 19 and luhn_sum % 10 == 0,
        "phone": 9 <= len(digits) <= 15,
    }[kind]


@pytest.fixture(scope="module")
def tagger(spark, sample_data):
    return train_tagger(
        generate_weak_labels(spark.read.parquet(f"{sample_data}/documents.parquet"))
    )


@pytest.fixture(scope="module")
def clean_texts(data_root):
    """Return digit-free texts that are not in the tagger's training set."""
    texts = pq.read_table(data_root / "sf0.1/documents.parquet")["text"][
        -1200:
    ].to_pylist()
    return [
        text for text in texts if len(text) > 2 * CORE and not re.search("[0-9]", text)
    ]


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*"a_@.+- (é٣", "@b.c", "0", "0000", "4242", "256", "1.2", ".3", "+1"]
        ),
        max_size=25,
    )
)
def test_linear_time_search_matches_reference_patterns(parts):
    text = "".join(parts)
    matches = [
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    expected = [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]
    assert pattern_spans(text) == sorted(expected, key=lambda span: span[1])


def test_long_runs_do_not_cause_excessive_backtracking():
    assert (
        pattern_spans(
            "a" * 10**6
            + "@ "
            + "1" * 10**6
            + " x "
            + "9" * 5000
            + ".1.1.1 +1"
            + " " * 10**6
        )
        == []
    )


@pytest.mark.parametrize(
    ("kind", "layout"),
    [
        ("card", "#" * 16),
        ("phone", "(###) ###-####"),
        ("email", "erna.##[at]mail#.example.com"),
        ("ip", "9##.##.#.##"),
    ],
)
def test_tagger_detects_pii_missed_by_patterns_across_window_boundaries(
    tagger, clean_texts, kind, layout
):
    rng = np.random.default_rng(0)
    starts = range(CORE - 40, CORE + 20)
    values = [re.sub("#", lambda _: str(rng.integers(10)), layout) for _ in starts]
    texts = [
        f"{text[: start - 1]} {value} {text[start:]}"
        for text, value, start in zip(clean_texts, values, starts)
    ]
    predictions = tag_texts(tagger, pa.array(texts))
    assert (
        np.mean(
            [
                spans == [(kind, start, start + len(layout))]
                for spans, start in zip(predictions, starts)
            ]
        )
        >= 0.9
    )


def test_tagger_ignores_clean_texts_and_non_pii_numbers(tagger, clean_texts):
    non_pii_texts = [
        "in 1998 and 2024-03-01 at 10:30 it was",
        "version 2.0. is the",
        "a $1,250.00 or 15% of 300",
    ]
    assert not any(tag_texts(tagger, pa.array(clean_texts + non_pii_texts)))


def test_detects_and_masks_pii(spark, tagger):
    texts = [
        "𝄞 to a.1@b.org or 10.0.0.1",
        "the 1234567812345678 and",
        "the +1 (555) 000-1111 or " * 20_000,
        *EDGE_CASE_TEXTS,
    ]
    masked_df = detect_pii(make_documents_df(spark, texts), tagger).withColumn(
        "masked", mask_spans("text", "spans")
    )
    pattern_row, tagger_row, long_row, *edge_case_rows = collect_sorted_by_id(
        masked_df, "pattern_spans", "spans", "masked"
    )
    assert pattern_row == (
        *[[("email", 5, 14), ("ip", 18, 26)]] * 2,
        "𝄞 to <EMAIL> or <IP>",
    )
    assert tagger_row == ([], [("card", 4, 20)], "the <CARD> and")
    assert long_row[2] == "the <PHONE> or " * 20_000
    assert edge_case_rows == [([], [], text) for text in EDGE_CASE_TEXTS]


def test_train_tagger_returns_none_without_labelled_spans(spark):
    assert (
        train_tagger(generate_weak_labels(make_documents_df(spark, EDGE_CASE_TEXTS)))
        is None
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = BiLstmCrfParams(
        *(
            param + rng.normal(0, 0.2, param.shape)
            for param in init_network(np.arange(5), 3, 4, rng)
        )
    )
    symbols = rng.integers(5, size=(9, 2))
    tags = rng.integers(3, size=(9, 2))
    loss, gradient = loss_and_gradient(network, symbols, tags)
    for name, param_grad in gradient._asdict().items():
        delta = rng.normal(0, 1e-7, param_grad.shape)
        perturbed_loss, _ = loss_and_gradient(
            network._replace(**{name: getattr(network, name) + delta}), symbols, tags
        )
        assert perturbed_loss - loss == pytest.approx(
            (param_grad * delta).sum(), rel=1e-3
        )


def test_pruned_viterbi_decoding_finds_globally_optimal_path():
    rng = np.random.default_rng(0)
    paths = np.array([(0, *path, 0) for path in itertools.product(range(3), repeat=7)])
    for _ in range(200):
        transitions = rng.normal(size=(3, 3))
        scores = rng.normal([2, 0, 0], 3, (7, 3))
        path_scores = transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1) + scores[
            range(7), paths[:, 1:-1]
        ].sum(axis=1)
        candidates = np.flatnonzero(
            (scores + compute_background_margins(transitions))[:, 1:].max(axis=1)
            >= scores[:, 0]
        )
        tags = np.zeros(7, int)
        tags[candidates] = viterbi_decode(
            transitions, scores[candidates], candidates - np.arange(len(candidates))
        )
        assert tags.tolist() == paths[path_scores.argmax(), 1:-1].tolist()
