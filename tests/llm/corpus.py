"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
EDGE_CASE_TEXTS = [None, "", " \t\n", "x", "ünï 𝄞 文字", "a\x0bb\x0cc d e\x00f"]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, num_words: int, vocabulary: int = 100_000) -> str:
    """Generate random words. Texts with different seeds share no long passage unless the vocabulary is tiny."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), words_of(text)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"é{rng.randrange(10**6)}"
    return " ".join(words)


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)],
    ).repartition(3)


def collect_sorted_by_id(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` as tuples, sorted by the DataFrame's first column, which must be a unique id."""
    return [
        tuple(row[1:]) for row in sorted(df.select(df.columns[0], *columns).collect())
    ]
