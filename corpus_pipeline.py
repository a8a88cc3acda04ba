"""Pipeline that turns raw documents into token ids for a training data mix.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages process texts without
truncation, pass through other columns regardless of name, treat every row as a separate document even if its id is null
or duplicated, and return an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from marketsquare.llm.exact_dedup import drop_exact_copies
from marketsquare.llm.frames import configure_small_batches, store
from marketsquare.llm.language_id import drop_unidentified, train_language_model
from marketsquare.llm.minhash_dedup import drop_near_copies
from marketsquare.llm.mixing import mix_sources
from marketsquare.llm.queries import SOURCE_WEIGHTS, default_tokenizer, is_held_out
from marketsquare.operators.skew import repartition_if_small
from marketsquare.sources.tables import table_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or cannot be confidently classified as one of the corpus languages.

    Null and empty texts are dropped. Rows without ``lang`` are excluded from training but still classified, and
    duplicate rows are kept or dropped together. The result is empty if no language can be learned from the input.
    """
    configure_small_batches(spark)
    return drop_unidentified(
        repartition_if_small(docs), train_language_model(docs.filter(~is_held_out()))
    )


def keep_one_of_equal_texts(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that are identical up to whitespace, keeping the smallest id.

    Null and empty texts are treated as equal. Duplicate rows are reduced to one, and null ids sort last.
    """
    return drop_exact_copies(docs)


def keep_one_of_similar_texts(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the smallest id in each cluster.

    Texts shorter than five words only match texts with the same words, so null and blank texts form one cluster.
    Duplicate rows are reduced to one, and null ids sort last.
    """
    configure_small_batches(spark)
    return drop_near_copies(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times so that word counts per source follow the source weights.

    A null source is treated as its own source and sorts last. Null and blank texts count as zero words, and
    duplicate rows are sampled independently.
    """
    configure_small_batches(spark)
    return mix_sources(docs, SOURCE_WEIGHTS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece token ids and flag whether they round-trip to the original text.

    Null text yields null ids and empty text yields an empty array. Duplicates from upsampling are preserved.
    """
    configure_small_batches(spark)
    return default_tokenizer(spark).tokenize(repartition_if_small(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_one_of_equal_texts),
    ("minhash_dedup", keep_one_of_similar_texts),
    ("source_mix", mix_to_weights),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output to the shared directory."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
