import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from marketsquare.llm.sample_sort import (
    join_ranks_to_blocks,
    pack_rows,
    to_payloads,
    stable_argsort,
    unpack_rows,
)
from marketsquare.llm.suffix_array import (
    BLOCK_SCHEMA,
    make_block,
    rank_suffixes,
    build_blocked_text,
)
from marketsquare.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    collect_sorted_by_id,
    generate_text,
)


def brute_force_dedup(texts, min_length):
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        text[start : start + min_length]
        for text in texts
        for start in range(len(text) - min_length + 1)
    )
    results = []
    for text in texts:
        removed = np.zeros(len(text), bool)
        for start in range(len(text) - min_length + 1):
            removed[start : start + min_length] |= (
                counts[text[start : start + min_length]] > 1
            )
        spans = np.flatnonzero(np.diff(removed, prepend=False, append=False)).reshape(
            -1, 2
        )
        results.append(
            (
                len(text),
                removed.sum(),
                list(map(tuple, spans)),
                bytes(itertools.compress(text, ~removed)),
            )
        )
    return results


def assert_matches_brute_force(spark, texts, min_length, **options):
    result = remove_repeated_bytes(
        make_documents_df(spark, texts), min_length, **options
    )
    assert collect_sorted_by_id(
        result, "n_bytes", "n_removed", "removed_spans", "kept_bytes"
    ) == brute_force_dedup(texts, min_length)


def test_removes_repeats_of_at_least_400_bytes(spark):
    at_threshold = generate_text(1, 100)[:400]
    below_threshold = generate_text(2, 100)[:399]
    original = generate_text(3, 600)
    boundary_cases = [
        f"<{at_threshold}>{below_threshold}.",
        f"[{at_threshold}]{below_threshold}!",
        f"ä{at_threshold}ä",
        f"ö{at_threshold}ö",
    ]
    boundary_cases += [original[:300], original[300:600]]
    duplicates = [
        original,
        original,
        replace_random_words(original, 4, 5),
        generate_text(5, 90),
        generate_text(5, 90),
        generate_text(6, 50_000),
    ]
    assert_matches_brute_force(
        spark,
        [
            *EDGE_CASE_TEXTS,
            *boundary_cases,
            *duplicates,
            "z" * 400,
            "y" * 401,
            "abc" * 900,
        ],
        400,
    )


def test_handles_skew_across_many_blocks_and_buckets(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("ab", [5, 1], k=rng.randrange(90))) for _ in range(120)
    ]
    assert_matches_brute_force(spark, [*texts, "a" * 2500], 17, block_bytes=200)


def test_suffixes_are_ranked_in_order_across_blocks(spark):
    rng, depth = np.random.default_rng(0), 140
    strings = [
        rng.choice([1, 2], size, p=[0.95, 0.05]) for size in (1, 2, 300, 301, 302)
    ] + [np.tile([1, 1, 2], 70)]
    rows = [
        make_block(block_id, symbols, symbols > 0, 2000)
        for block_id, symbols in enumerate(strings)
    ]
    blocks_df = spark.createDataFrame(pa.Table.from_pylist(rows), BLOCK_SCHEMA)

    def to_rank_row(block, ranks):
        return {"block": block["block"], "ranks": ranks.tolist()}

    ranks = rank_suffixes(build_blocked_text(blocks_df, 2000, 100), depth)
    rank_rows = join_ranks_to_blocks(
        blocks_df, ranks, to_rank_row, "block long, ranks array<long>"
    ).collect()
    ranked = sorted(
        (rank, tuple(strings[b][i : i + depth]))
        for b, block_ranks in rank_rows
        for i, rank in enumerate(block_ranks)
    )
    assert len(ranked) == sum(map(len, strings))
    assert all(
        a[1] == b[1] or (a[1] < b[1] and a[0] < b[0])
        for a, b in itertools.pairwise(ranked)
    )


@given(
    st.lists(
        st.tuples(st.integers(0, 2), st.integers(0, 2**40 - 1), st.integers(0, 2**62))
    )
)
def test_rows_round_trip_through_packing_and_sort_lexicographically(rows):
    columns = list(np.array(rows, np.int64).reshape(-1, 3).T)
    dtypes = [np.uint8, np.uint64, np.int64]
    sizes, unpacked = unpack_rows(
        pa.chunked_array([to_payloads(pack_rows(columns, dtypes), np.array([0]))]),
        dtypes,
    )
    assert sizes.tolist() == [len(rows)] and np.array_equal(unpacked, columns)
    for num_keys in (1, 2, 3):
        assert stable_argsort(columns[:num_keys]).tolist() == sorted(
            range(len(rows)), key=lambda i: rows[i][:num_keys]
        )
