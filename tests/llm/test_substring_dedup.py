import pytest

from marketsquare.llm.substring_dedup import remove_repeated_words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    collect_sorted_by_id,
    generate_text,
    words_of,
)


def brute_force_dedup(texts, window):
    seen, results = set(), []
    for words in map(words_of, texts):
        removed = set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        results.append(
            (
                len(words),
                len(removed),
                " ".join(w for i, w in enumerate(words) if i not in removed),
            )
        )
    return results


def assert_matches_brute_force(spark, texts, window=20, anchor=8):
    result = remove_repeated_words(make_documents_df(spark, texts), window, anchor)
    assert collect_sorted_by_id(
        result, "n_words", "n_removed", "kept_text"
    ) == brute_force_dedup(texts, window)


def test_keeps_first_occurrence_and_repeats_shorter_than_window(spark):
    long_passage = generate_text(1, 25)
    short_passage = generate_text(2, 19)
    texts = [
        f"{long_passage} a {short_passage}",
        f"b c {long_passage.replace(' ', chr(10))} d {short_passage} e",
    ]
    result = remove_repeated_words(make_documents_df(spark, texts))
    assert collect_sorted_by_id(result, "removed_spans", "kept_text") == [
        ([], texts[0]),
        ([(2, 27)], f"b c d {short_passage} e"),
    ]


def test_handles_duplicates_edits_periodic_texts_and_edge_cases(spark):
    original = generate_text(1, 400)
    revision = replace_random_words(generate_text(1, 400), 2, 12)
    passages = [
        f"{generate_text(seed, seed)} {generate_text(99, 30)} {generate_text(seed % 3, 9)}"
        for seed in range(10, 30)
    ]
    repetitive_texts = [
        "la " * 300,
        "tic tac toe " * 50,
        f"{generate_text(5, 60_000)} {original}",
    ]
    duplicates = [original, revision, revision, replace_random_words(revision, 3, 9)]
    assert_matches_brute_force(
        spark, [*EDGE_CASE_TEXTS, *duplicates, *passages, *repetitive_texts]
    )


@pytest.mark.parametrize(("window", "anchor"), [(9, 3), (5, 5), (1, 1)])
def test_finds_repeats_absent_from_first_seed_occurrence(spark, window, anchor):
    assert_matches_brute_force(
        spark,
        [generate_text(seed, 60, vocabulary=2) for seed in range(12)],
        window,
        anchor,
    )


def test_splitting_skewed_seeds_preserves_all_repeats(spark, tiny_tasks):
    assert_matches_brute_force(
        spark,
        [generate_text(seed, 50, vocabulary=3) for seed in range(20)],
        window=6,
        anchor=3,
    )
