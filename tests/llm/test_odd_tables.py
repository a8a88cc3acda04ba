"""Contract tests for all document operators: empty tables, null and duplicate ids, and column name collisions."""

import pytest
from pyspark.sql import functions as F

from marketsquare.llm.exact_dedup import drop_exact_copies
from marketsquare.llm.language_id import (
    drop_unidentified,
    identify_languages,
    train_language_model,
)
from marketsquare.llm.minhash_dedup import drop_near_copies, group_near_copies
from marketsquare.llm.mixing import mix_sources, plan_mix
from marketsquare.llm.pii import detect_pii, generate_weak_labels
from marketsquare.llm.pii_tagger import train_tagger
from marketsquare.llm.queries import default_tokenizer
from marketsquare.llm.sharding import write_shards
from marketsquare.llm.substring_dedup import remove_repeated_words
from marketsquare.llm.suffix_dedup import remove_repeated_bytes
from marketsquare.storage.scratch import new_scratch_path
from tests.llm.corpus import DOCUMENTS_SCHEMA, generate_text
from tests.support import assert_same_rows, make_df

TWICE = generate_text(1, 100)
ONCE = generate_text(2, 100)
ROWS = [
    (1, TWICE, "en", "a"),
    (1, TWICE, "en", "a"),
    (1, ONCE, None, None),
    (None, TWICE, "en", "a"),
    (None,) * 4,
]
CLASHING_COLUMN_NAMES = "key record row digest spans bucket size score kept shard slot copies locator origin id _metadata".split()


def with_decoded_text(tokenized, order):
    decoded_df = tokenized.withColumn(
        "text", default_tokenizer(tokenized.sparkSession).decode("ids")
    )
    return decoded_df.select(*(f"`{name}`" for name in order), "round_trip")


# Stage name -> (operator, output column, expected values for ROWS).
ANNOTATION_STAGES = {
    "tokens": (
        lambda docs: default_tokenizer(docs.sparkSession)
        .tokenize(docs)
        .transform(with_decoded_text, docs.columns),
        "round_trip",
        [True] * 5,
    ),
    "language": (
        lambda docs: identify_languages(docs, train_language_model(docs)),
        "score",
        [1, 1, 1, 1, 0],
    ),
    "words": (remove_repeated_words, "n_removed", [0, 100, 0, 100, 0]),
    "bytes": (
        remove_repeated_bytes,
        "n_removed",
        [len(TWICE), len(TWICE), 0, len(TWICE), 0],
    ),
    "near": (group_near_copies, "kept", [True, False, True, False, True]),
    "mix": (lambda docs: plan_mix(docs, [3, 1]), "size", [100, 100, 100, 100, 0]),
    "shards": (
        lambda docs: write_shards(
            docs, new_scratch_path(docs.sparkSession, "shards"), 40
        ),
        "slot",
        [0] * 5,
    ),
    "pii": (
        lambda docs: detect_pii(docs, train_tagger(generate_weak_labels(docs))),
        "spans",
        [[]] * 5,
    ),
}
# Stage name -> (operator, indices of the ROWS expected in the output).
FILTER_STAGES = {
    "language": (
        lambda docs: drop_unidentified(docs, train_language_model(docs)),
        [0, 1, 2, 3],
    ),
    "exact": (drop_exact_copies, [0, 2, 4]),
    "near": (drop_near_copies, [0, 2, 4]),
    "mix": (lambda docs: mix_sources(docs, {None: 1}), [2, 2, 2, 4, 4, 4]),
}


@pytest.fixture(scope="module")
def odd(spark):
    extra_columns = {name: F.lit("mine") for name in CLASHING_COLUMN_NAMES} | {
        "a.b": F.create_map(F.lit(1), F.lit(2))
    }
    return make_df(spark, DOCUMENTS_SCHEMA, ROWS).withColumns(extra_columns)


@pytest.mark.parametrize("name", ANNOTATION_STAGES)
def test_annotates_every_row(odd, name):
    operator, column, expected_values = ANNOTATION_STAGES[name]
    result = operator(odd)
    assert len(set(result.columns)) == len(result.columns) and set(odd.columns) <= set(
        result.columns
    )
    expected = [
        (*row[:2], "mine", "mine", value) for row, value in zip(ROWS, expected_values)
    ]
    assert_same_rows(result.select("doc_id", "text", "key", "record", column), expected)


@pytest.mark.parametrize("name", FILTER_STAGES)
def test_filters_return_rows_unchanged(odd, name):
    operator, expected_indices = FILTER_STAGES[name]
    result = operator(odd)
    assert result.dtypes == odd.dtypes
    assert_same_rows(
        result.drop("a.b"),
        [(*ROWS[i], *["mine"] * len(CLASHING_COLUMN_NAMES)) for i in expected_indices],
    )


@pytest.mark.parametrize("name", FILTER_STAGES | ANNOTATION_STAGES)
def test_empty_input_returns_empty_result(spark, name):
    result = (FILTER_STAGES | ANNOTATION_STAGES)[name][0](
        make_df(spark, DOCUMENTS_SCHEMA, [])
    )
    assert result.columns[:2] == ["doc_id", "text"] and result.collect() == []
