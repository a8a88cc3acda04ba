"""Named queries that each run a corpus operator over a full table in a data directory."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketsquare.llm.embedding_dedup import cluster_embeddings
from marketsquare.llm.exact_dedup import ExactDeduplicator
from marketsquare.llm.language_id import identify_languages, train_language_model
from marketsquare.llm.minhash_dedup import group_near_copies
from marketsquare.llm.mixing import plan_mix
from marketsquare.llm.pii import detect_pii, generate_weak_labels
from marketsquare.llm.pii_patterns import PII_KINDS
from marketsquare.llm.pii_tagger import train_tagger
from marketsquare.llm.sharding import write_shards
from marketsquare.llm.substring_dedup import remove_repeated_words
from marketsquare.llm.suffix_dedup import remove_repeated_bytes
from marketsquare.llm.tokenization import PieceTokenizer
from marketsquare.operators.skew import repartition_if_small
from marketsquare.sources.tables import table_path
from marketsquare.storage.scratch import new_scratch_path

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
SOURCE_WEIGHTS = (5, 2, 1)
NUM_SHARDS = 40
RECORD_HEADER_BYTES = 16


def default_tokenizer(
    spark: SparkSession, model_dir: str | None = None
) -> PieceTokenizer:
    """Load ``SENTENCEPIECE_MODEL_FILE`` from ``model_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return PieceTokenizer(
        spark, Path(model_dir or os.environ["TOKENIZER_DIR"], SENTENCEPIECE_MODEL_FILE)
    )


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out from training. Null ids are always held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))


def sentencepiece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each text into SentencePiece ids and report whether decoding round-trips."""
    return default_tokenizer(spark).tokenize(
        _read(spark, data_dir).select("doc_id", "text")
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each text with a model trained on 80% of the documents."""
    docs_df = _read(spark, data_dir)
    predictions_df = identify_languages(
        docs_df, train_language_model(docs_df.filter(~is_held_out()))
    )
    return predictions_df.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 20-word sequence that has appeared before, and summarize the remaining text."""
    deduped_df = remove_repeated_words(_read(spark, data_dir))
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link vectors with cosine similarity >= 0.9 and keep one per connected component."""
    return cluster_embeddings(_read(spark, data_dir, "embeddings")).select(
        "vec_id", "n_links", "component_id", "kept"
    )


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a similarity threshold of 0.8."""
    return group_near_copies(_read(spark, data_dir)).select(
        "doc_id", "group_id", "group_size", "kept"
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 400-byte substring that occurs more than once, and summarize the remaining text."""
    deduped_df = remove_repeated_bytes(_read(spark, data_dir))
    span_count = F.size("removed_spans").cast("long").alias("n_spans")
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        span_count,
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring whitespace differences."""
    deduplicator = ExactDeduplicator(
        spark, table_path(data_dir, "documents"), new_scratch_path(spark, "exact-dedup")
    )
    return (
        deduplicator.update()
        .decisions()
        .drop("locator")
        .withColumnRenamed("digest", "text_sha256")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix whose source weights cycle through 5, 2 and 1."""
    plan_df = plan_mix(_read(spark, data_dir), SOURCE_WEIGHTS)
    return plan_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the documents into 40 shards of equal row counts and return each document's shard and slot."""
    sharded_df = write_shards(
        _read(spark, data_dir), new_scratch_path(spark, "shards"), NUM_SHARDS
    )
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return sharded_df.select(
        "doc_id",
        (F.length(text_bytes) + RECORD_HEADER_BYTES).cast("long").alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect email addresses, IP addresses, card numbers and phone numbers in each text."""

    def format_spans(spans_col: str) -> Column:
        return F.array_join(
            F.transform(
                spans_col, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("pattern_spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs_df = _read(spark, data_dir)
    pii_df = detect_pii(docs_df, train_tagger(generate_weak_labels(docs_df)))
    digest = F.sha2(format_spans("pattern_spans"), 256).alias("base_sha256")
    return pii_df.select(
        "doc_id",
        *map(count_spans, PII_KINDS),
        digest,
        format_spans("spans").alias("spans"),
    )


def _read(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    return repartition_if_small(spark.read.parquet(table_path(data_dir, table)))
