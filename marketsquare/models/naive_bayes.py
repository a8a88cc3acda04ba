"""Naive Bayes text classifier implemented with joins and aggregations.

MLlib's implementation stores a dense label-by-word matrix on a single machine. This model is a sparse table with
one row per observed (word, label) pair, so neither the vocabulary size nor the number of labels is limited.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketsquare.operators.frequency import count_by, sum_counts_by
from marketsquare.operators.joins import salted_join
from marketsquare.storage.scratch import checkpoint


def _explode_distinct_words() -> Column:
    return F.explode(
        F.array_distinct(F.regexp_extract_all("text", F.lit(r"[\p{L}\p{N}]+"), 0))
    ).alias("word")


@dataclass(frozen=True)
class WordModel:
    """Fitted ``weights`` per word and label, and the most frequent label (None if the training set is empty)."""

    weights: DataFrame
    usual_label: str | None

    @classmethod
    def fit(cls, train_df: DataFrame, smoothing: float = 0.05) -> "WordModel":
        """Train the model on a DataFrame with ``text`` and ``label`` columns.

        A label's score for a text is its ``prior``, plus ``per_word`` for each in-vocabulary word, plus the
        ``evidence`` of each word that occurred with that label in training.
        """
        label_counts = count_by(train_df, "label").withColumnRenamed("n", "n_examples")
        word_counts = checkpoint(
            count_by(
                train_df.select("label", _explode_distinct_words()), "label", "word"
            )
        )
        label_stats = (
            sum_counts_by(word_counts, "label")
            .withColumnRenamed("n", "n_words")
            .join(label_counts, "label")
        )
        vocab_size = word_counts.agg(F.count_distinct("word")).scalar()
        weights = salted_join(word_counts, label_stats, ["label"], "word").select(
            "word",
            "label",
            F.log("n_examples").alias("prior"),
            F.log(smoothing / (F.col("n_words") + smoothing * vocab_size)).alias(
                "per_word"
            ),
            F.log1p(F.col("n") / smoothing).alias("evidence"),
        )
        (most_frequent_label,) = label_counts.agg(
            F.max(F.struct("n_examples", "label"))["label"]
        ).first()
        return cls(checkpoint(weights), most_frequent_label)

    def guess(self, df: DataFrame) -> DataFrame:
        """Predict a label (``guess``) for each distinct ``text`` with at least one in-vocabulary word.

        Only labels that share a word with the text are considered.
        """
        words = df.select("text").distinct().select("text", _explode_distinct_words())
        known_word_count = F.size(
            F.collect_set("word").over(Window.partitionBy("text"))
        )
        score = (
            F.max("prior")
            + F.max(F.col("known_words") * F.col("per_word"))
            + F.sum("evidence")
        )
        # Floating-point sums depend on summation order, so round the score to keep tie-breaking deterministic.
        best = F.max(F.struct(F.round("score", 9), "label"))
        return (
            salted_join(words, self.weights, ["word"], "text", fan_out=100)
            .withColumn("known_words", known_word_count)
            .groupBy("text", "label")
            .agg(score.alias("score"))
            .groupBy("text")
            .agg(best["label"].alias("guess"))
        )
