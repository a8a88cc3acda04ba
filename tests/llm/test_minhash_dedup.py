import itertools
import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from marketsquare.llm.dart_minhash import compute_dart_signatures
from marketsquare.llm.minhash_dedup import MinHashConfig, group_near_copies
from marketsquare.llm.shingles import (
    paired_similarity,
    build_shingle_bags,
    similarity_matrix,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    collect_sorted_by_id,
    generate_text,
    words_of,
)


def weighted_shingles(text):
    words = words_of(text)
    counts = Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )
    return Counter({shingle: 1 + math.log(count) for shingle, count in counts.items()})


def compute_jaccard_matrix(texts):
    bags = list(map(weighted_shingles, texts))
    return np.array([[(a & b).total() / (a | b).total() for a in bags] for b in bags])


def assert_matches_brute_force(spark, texts, config):
    group_ids = list(range(len(texts)))
    for a, b in zip(*np.nonzero(compute_jaccard_matrix(texts) >= config.threshold)):
        low, high = sorted((group_ids[a], group_ids[b]))
        group_ids = [low if label == high else label for label in group_ids]
    expected = [
        (label, group_ids.count(label), label == doc_id)
        for doc_id, label in enumerate(group_ids)
    ]
    result = group_near_copies(make_documents_df(spark, texts), config)
    assert collect_sorted_by_id(result, "group_id", "group_size", "kept") == expected


def test_handles_duplicates_transitive_matches_threshold_and_edge_cases(spark):
    edit_chain = list(
        itertools.accumulate(
            range(8),
            lambda text, seed: replace_random_words(text, seed, 3),
            initial=generate_text(1, 200),
        )
    )
    near_threshold = [
        generate_text(2, 104),
        generate_text(2, 84),
        generate_text(3, 104),
        generate_text(3, 83),
    ]
    long_texts = [
        generate_text(4, 30_000),
        replace_random_words(generate_text(4, 30_000), 5, 100),
    ]
    padded_texts = [generate_text(seed, 40) + " buy it now" * 200 for seed in (6, 7)]
    assert_matches_brute_force(
        spark,
        [
            *EDGE_CASE_TEXTS,
            "x ",
            *edit_chain[::-1],
            edit_chain[3],
            *near_threshold,
            *long_texts,
            *padded_texts,
        ],
        MinHashConfig(),
    )


def test_finds_all_matches_in_large_lsh_buckets(spark, tiny_tasks):
    # Single-row bands put most of these texts into shared buckets whose first text matches none of the others.
    template = generate_text(1, 100)
    boilerplate = [f"{template} {generate_text(seed, 40)}" for seed in range(100, 130)]
    template_variants = [
        replace_random_words(template, seed, 1 + seed % 3) for seed in range(70)
    ]
    near_duplicates = [replace_random_words(text, 0, 1) for text in boilerplate[5:10]]
    assert_matches_brute_force(
        spark,
        [*boilerplate, *template_variants, *near_duplicates],
        MinHashConfig(bands=8, band_rows=1, tile_texts=8),
    )


def test_exact_similarities_match_reference_jaccard():
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 80, vocabulary=2) for seed in range(6)),
        generate_text(9, 9000),
        generate_text(9, 8000),
    ]
    bags = build_shingle_bags(pa.array(texts), 5)
    expected = compute_jaccard_matrix(texts)
    assert similarity_matrix(bags) == pytest.approx(expected)
    assert paired_similarity(
        bags, build_shingle_bags(pa.array(texts[::-1]), 5)
    ) == pytest.approx(expected[::-1].diagonal())


@pytest.mark.parametrize(
    ("elements", "scale"), [(1, 1), (3, 0.01), (40, 30), (20_000, 2)]
)
def test_signature_match_rate_estimates_weighted_jaccard_similarity(elements, scale):
    weights = np.random.default_rng(elements).exponential(scale, (2, elements))
    row_indices = np.repeat([0, 1], elements)
    element_ids = np.tile(np.arange(elements, dtype=np.uint64), 2)
    left, right = compute_dart_signatures(
        row_indices, element_ids, weights.ravel(), 4096
    )
    assert np.mean(left == right) == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.03
    )
    assert np.array_equal(
        compute_dart_signatures(
            row_indices[:elements], element_ids[:elements], weights[1], 4096
        )[0],
        right,
    )
