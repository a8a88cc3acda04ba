"""The named queries on the sample tables."""

import hashlib
import zlib

import duckdb
import pyarrow.parquet as pq
import pytest

from marketsquare.definitions import build_sql
from marketsquare.llm import queries
from marketsquare.llm.pii_patterns import PII_KINDS, pattern_spans
from tests.llm.corpus import collect_sorted_by_id, words_of
from tests.llm.test_suffix_dedup import brute_force_dedup
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def small_data(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def texts(small_data):
    return (
        pq.read_table(f"{small_data}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


@pytest.mark.parametrize(
    "query", [queries.exact_dedup, queries.substring_dedup, queries.embedding_dedup]
)
def test_a_query_equals_its_sql(spark, sample_data, query):
    database = duckdb.connect(config={"temp_directory": ""})
    for table in ("documents", "embeddings"):
        database.read_parquet(f"{sample_data}/{table}.parquet").create_view(table)
    assert_same_rows(
        query(spark, sample_data), database.sql(build_sql(query)).to_arrow_table()
    )


def test_held_out_languages_are_recognised(spark, sample_data):
    truth = pq.read_table(f"{sample_data}/documents.parquet").to_pandas()
    found = queries.language_id(spark, sample_data).toPandas().merge(truth)
    assert found.held_out.tolist() == [
        zlib.crc32(str(number).encode()) % 5 == 0 for number in found.doc_id
    ]
    assert (found.lang_pred == found.lang)[found.held_out].mean() >= 0.98


def test_removed_bytes_are_those_of_brute_force(spark, small_data, texts):
    found = collect_sorted_by_id(
        queries.suffix_array_dedup(spark, small_data),
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
    )
    expected = brute_force_dedup(texts, 400)
    assert found == [
        (*counts, len(spans), hashlib.sha256(kept).hexdigest())
        for *counts, spans, kept in expected
    ]


def test_the_mix_shares_out_all_words(spark, small_data, texts):
    mix = queries.source_mix(spark, small_data).toPandas().sort_values("doc_id")
    assert (
        mix["size"].tolist() == [len(words_of(text)) for text in texts]
        and (mix.taken <= 3 * mix["size"]).all()
    )
    sources = mix.groupby("source").agg(
        target=("target", "first"), taken=("taken", "sum"), longest=("size", "max")
    )
    assert sources.target.sum() == pytest.approx(mix["size"].sum())
    assert ((sources.taken - sources.target).abs() <= sources.longest / 2).all()


def test_the_shards_hold_every_text_once(spark, small_data, texts):
    shards = queries.shuffled_shards(spark, small_data)
    contents = [text.encode() for text in texts]
    assert collect_sorted_by_id(shards, "size", "text_crc32") == [
        (len(text) + 16, zlib.crc32(text)) for text in contents
    ]
    slots = shards.toPandas().groupby("shard").slot.agg(sorted)
    assert (
        slots.index.tolist() == list(range(40))
        and slots.map(len).max() - slots.map(len).min() <= 1
    )
    assert all(own == list(range(len(own))) for own in slots)


def test_personal_data_keeps_every_pattern_span(spark, small_data, texts):
    found = collect_sorted_by_id(
        queries.personal_data(spark, small_data),
        "base_sha256",
        "spans",
        *(f"n_{k}" for k in PII_KINDS),
    )
    for text, (digest, spans, *counts) in zip(texts, found, strict=True):
        certain = [f"{kind}:{start}:{end}" for kind, start, end in pattern_spans(text)]
        assert digest == hashlib.sha256(",".join(certain).encode()).hexdigest()
        assert counts == [
            sum(span.startswith(kind) for span in certain) for kind in PII_KINDS
        ]
        assert set(certain) <= set(spans.split(",")) and (
            not spans or any(map(str.isdigit, text))
        )
