"""End-to-end and per-stage tests for the corpus pipeline. All texts are synthetic."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from marketsquare.llm.queries import default_tokenizer
from tests.llm.corpus import DOCUMENTS_SCHEMA, replace_random_words, generate_text
from tests.support import make_arrow_table, assert_same_rows, make_df


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_rows = [
        (i, generate_text(i, 100), "en", "rare" if i < 5 else "usual")
        for i in range(14)
    ]
    noisy_texts = [
        None,
        "1 2 3",
        clean_rows[0][1].replace(" ", "\n"),
        replace_random_words(clean_rows[1][1], 0, 1),
    ]
    rows = [
        *clean_rows,
        clean_rows[2],
        *((20 + i, text, None, "rare") for i, text in enumerate(noisy_texts)),
    ]
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, rows), tmp_path / "documents.parquet"
    )

    result = corpus_pipeline.run(spark, str(tmp_path))
    actual = result.select(
        "doc_id", default_tokenizer(spark).decode("ids"), "lang", "source"
    ).collect()
    assert set(actual) <= set(clean_rows) and result.filter("NOT round_trip").isEmpty()
    # Source weights are 5 and 2, so all five "rare" texts are sampled twice and four of the nine "usual" texts once.
    sample_counts = sorted(
        (row.source, count) for row, count in Counter(actual).items()
    )
    assert sample_counts == [("rare", 2)] * 5 + [("usual", 1)] * 4


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", [1, 1, 2, None]),
        ("exact_dedup", [1, 2, 3]),
        ("minhash_dedup", [1, 2, 3]),
        ("source_mix", [1, 1, 2, 3, 4, None]),
        ("sentencepiece", [1, 1, 2, 3, 4, None]),
    ],
)
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, tmp_path, name, kept):
    duplicate_text = generate_text(1, 50)
    long_text = generate_text(2, 50_000)
    rows = [
        (1, duplicate_text, "en"),
        (1, duplicate_text, "en"),
        (2, long_text, "en"),
        (3, None, None),
        (4, "", "en"),
        (None, duplicate_text, None),
    ]
    docs = make_df(
        spark,
        f"{DOCUMENTS_SCHEMA}, key string, record string",
        [(*row, None, "a", "b") for row in rows],
    )
    stage = dict(corpus_pipeline.STAGES)[name]
    result, empty_result = (
        stage(spark, df, str(tmp_path)) for df in (docs, docs.limit(0))
    )
    assert_same_rows(
        result.select("doc_id", "key", "record"),
        [(doc_id, "a", "b") for doc_id in kept],
    )
    assert empty_result.dtypes == result.dtypes and empty_result.collect() == []
    assert name == "sentencepiece" or result.dtypes == docs.dtypes
