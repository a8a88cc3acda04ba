import numpy as np
import pytest

from marketsquare.llm.mixing import (
    run_flight_phase,
    run_landing_phase,
    mix_sources,
    plan_mix,
)
from tests.llm.corpus import DOCUMENTS_SCHEMA, collect_sorted_by_id
from tests.support import make_df


def make_corpus_df(spark, sizes_by_source):
    source_sizes = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    return make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [
            (doc_id, "w " * size or None, "en", source)
            for doc_id, (source, size) in enumerate(source_sizes)
        ],
    )


def test_redistributes_excess_from_capped_targets(spark):
    # In code point order the weights are B 5, a 2, é 1, 𝄞 5, null 2. B is capped first, and its excess pushes a to its cap.
    docs = make_corpus_df(
        spark, {"a": [30] * 4, "B": [10], None: [30] * 10, "é": [19] * 30, "𝄞": [0, 0]}
    )
    totals = plan_mix(docs, [5, 2, 1]).selectExpr(
        "source", "target", "size * copies AS taken"
    )
    actual = {
        source: rest
        for source, *rest in totals.groupBy("source", "target").sum("taken").collect()
    }
    assert actual == {
        "B": [30, 30],
        "a": [360, 360],
        "é": [pytest.approx(610 / 3), 209],
        "𝄞": [0, 0],
        None: [pytest.approx(1220 / 3), 420],
    }


def test_balances_word_and_document_counts_across_blocks(spark):
    rng = np.random.default_rng(0)
    sizes = {
        name: rng.lognormal(4, 1, count).astype(int).tolist()
        for name, count in (("big", 4000), ("small", 900))
    }
    docs = make_corpus_df(spark, sizes | {"unlisted": [50] * 9})
    weights = {"big": 1, "small": 1}
    plan_df = plan_mix(docs, weights, share=0.7)
    for source, rows in plan_df.toPandas().groupby("source"):
        rate = (rows.target / rows.source_size).max()
        assert (rate == 0) == (source == "unlisted")
        assert set(rows.copies) <= {int(rate), int(rate) + 1}
        assert (
            abs(rows.copies @ rows["size"] - rows.target.max()) <= rows["size"].median()
        )
        assert abs(rows.copies.sum() - rate * len(rows)) < 2
    assert collect_sorted_by_id(
        plan_mix(docs.repartition(5), weights, share=0.7), "copies"
    ) == collect_sorted_by_id(plan_df, "copies")


def test_mix_upsamples_and_downsamples_sources(spark):
    docs = make_corpus_df(spark, {"rare": [10], "common": [10] * 3})
    mixed_df = mix_sources(docs, {"rare": 3, "common": 1})
    assert mixed_df.columns == docs.columns
    assert sorted(row.source for row in mixed_df.collect()) == [
        "common",
        "rare",
        "rare",
        "rare",
    ]


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    sizes = np.array([900, 40, 30, 30, 12, 5, 5, 5, 0])
    probabilities = rng.uniform(0.1, 0.9, 9)
    samples = np.array(
        [run_flight_phase(probabilities, sizes, rng) for _ in range(2000)]
    )
    assert samples @ sizes == pytest.approx(probabilities @ sizes) and samples.sum(
        axis=1
    ) == pytest.approx(probabilities.sum())
    assert np.count_nonzero(samples % 1, axis=1).max() <= 2
    assert samples.mean(axis=0) == pytest.approx(probabilities, abs=0.04)


def test_landing_phase_minimizes_word_count_error():
    assert run_landing_phase(
        np.array([1, 0.4, 0.4]), np.array([500, 100, 60])
    ).tolist() == [1, 0, 1]
