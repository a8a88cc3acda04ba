"""Two-stage language identification: predict the language family, then the language within that family.

Both stages use one-vs-one voting over linear support vector machines (SVMs). The SVM for two related languages
is trained only on their texts, so its weights focus on what distinguishes them. The features are hashed byte
trigram counts over the whole text.
"""

import itertools
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketsquare.errors import InputError
from marketsquare.llm.packed import (
    byte_lengths,
    flat_bytes,
    offsets_to_parent_indices,
    slice_bounds,
)

UNDETERMINED = "und"
FEATURE_BITS = 12
MAX_LANGUAGES = 500

# ISO 639-1 codes of languages that are easily confused. All other labels fall into one catch-all family.
LANGUAGE_FAMILIES = {
    "germanic": "af da de en fy is lb nl no sv",
    "romance": "ca es fr gl it oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk ky tk tr uz",
    "uralic": "et fi hu",
    "indo-iranian": "bn fa hi mr ne pa ur",
    "austronesian": "id jv ms tl",
}
FAMILY_BY_LANGUAGE = {
    code: family
    for family, codes in LANGUAGE_FAMILIES.items()
    for code in codes.split()
}

# Byte lookup table that maps every non-letter ASCII character to a space.
_LETTER_OR_SPACE_TABLE = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)],
    np.uint32,
)
# Maps a margin of 1, the training target for every example, to a confidence of 0.98.
_CONFIDENCE_SLOPE = 4.0


@dataclass(frozen=True)
class OneVsOneClassifier:
    """Candidate classes and one weight column per class pair. A positive margin favours the pair's first class."""

    candidates: list[str]
    weights: np.ndarray

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and confidence of the class with the most votes, breaking ties by minimum margin."""
        votes = np.zeros((len(self.candidates), len(features)))
        min_margins = np.full_like(votes, np.inf)
        pairs = itertools.combinations(range(len(self.candidates)), 2)
        for pair, margin in zip(pairs, (features @ self.weights).T):
            for candidate, signed_margin in zip(pair, (margin, -margin)):
                votes[candidate] += signed_margin > 0
                min_margins[candidate] = np.minimum(
                    min_margins[candidate], signed_margin
                )
        confidence = (1 + np.tanh(_CONFIDENCE_SLOPE * min_margins / 2)) / 2
        winner = (votes + confidence / 2).argmax(axis=0)
        return winner, confidence[winner, np.arange(len(features))]


@dataclass(frozen=True)
class LanguageModel:
    """A language family classifier and one language classifier per family."""

    families: OneVsOneClassifier
    languages: list[OneVsOneClassifier]

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return a struct of ``lang`` and ``score`` for each text."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letter = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        for start, end in _feature_slice_bounds(texts) if self.languages else ():
            features = extract_trigram_features(texts[start:end])
            family, family_confidence = self.families.decide(features)
            for family_index, classifier in enumerate(self.languages):
                rows = np.flatnonzero((family == family_index) & has_letter[start:end])
                language, language_confidence = classifier.decide(features[rows])
                labels[start + rows] = np.array(classifier.candidates, object)[language]
                scores[start + rows] = family_confidence[rows] * language_confidence
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), scores.round(6)], ["lang", "score"]
        )


def train_language_model(
    labelled_df: DataFrame,
    texts_per_class: int = 1500,
    family_by_language: Mapping[str, str] = FAMILY_BY_LANGUAGE,
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, ignoring rows with a null label or no letters.

    Each class of a pairwise SVM uses at most ``texts_per_class`` distinct texts, sampled by hash. The SVMs are
    trained in parallel, each within a single task.
    """
    valid_df = labelled_df.select("lang", "text").filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    valid_df = valid_df.withColumn("draw", F.xxhash64("text") / 2.0**64 + 0.5)
    counts = dict(
        valid_df.groupBy("lang")
        .agg(F.count_distinct("draw"))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(counts) > MAX_LANGUAGES:
        raise InputError(f"lang has more than {MAX_LANGUAGES} values")
    langs_by_family: dict[str, list[str]] = {}
    for lang in sorted(counts):
        langs_by_family.setdefault(family_by_language.get(lang, "other"), []).append(
            lang
        )
    class_maps = [
        langs_by_family,
        *({lang: [lang] for lang in langs} for langs in langs_by_family.values()),
    ]
    class_pairs = [
        pair
        for classes in class_maps
        for pair in itertools.combinations(classes.values(), 2)
    ]

    weights = iter(
        _train_pairwise_svms(valid_df, class_pairs, counts, texts_per_class)
        if class_pairs
        else ()
    )
    classifiers = []
    for classes in class_maps:
        pair_weights = list(
            itertools.islice(weights, len(classes) * (len(classes) - 1) // 2)
        )
        classifiers.append(
            OneVsOneClassifier(
                list(classes),
                np.array(pair_weights).reshape(len(pair_weights), 2**FEATURE_BITS).T,
            )
        )
    return LanguageModel(classifiers[0], classifiers[1:])


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (the product of both stages' confidences), based only on ``text``.

    Null texts and texts without letters get ``und`` and 0, as do all texts if the model has no trained languages.
    """

    def predict(texts: pa.Array) -> pa.Array:
        return model.predict(texts)

    prediction = F.arrow_udf(predict, "lang string, score double")("text")
    return docs.withColumns(
        {"lang_pred": prediction["lang"], "score": prediction["score"]}
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep only the rows whose language is identified with a score of at least ``min_score``."""
    scored_df = identify_languages(
        docs.select("text", F.struct("*").alias("row")), model
    )
    return scored_df.filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    ).select("row.*")


def extract_trigram_features(texts: pa.Array) -> np.ndarray:
    """Return an L2-normalised row of square-rooted trigram counts per text, ignoring case and punctuation."""
    data, offsets = flat_bytes(
        pc.binary_join_element_wise(
            " ", pc.utf8_lower(texts.cast(pa.string())), " ", ""
        )
    )
    letters = _LETTER_OR_SPACE_TABLE[np.append(data, [32, 32]).astype(np.uint8)]
    trigrams = letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]
    flat_indices = (
        offsets_to_parent_indices(offsets) << FEATURE_BITS
        | trigrams * np.uint32(0x9E3779B1) >> 32 - FEATURE_BITS
    )
    # Skip trigrams centred on a space, which would span two words or two texts.
    counts = np.bincount(
        flat_indices[letters[1:-1] != 32], minlength=len(texts) << FEATURE_BITS
    ).reshape(len(texts), -1)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def fit_svm(
    features: np.ndarray, labels: np.ndarray, cost: float = 4.0, epochs: int = 30
) -> np.ndarray:
    """Fit hinge-loss linear SVM weights by dual coordinate descent (Hsieh et al., 2008). Rows must have unit norm."""
    weights = np.zeros(features.shape[1], features.dtype)
    duals = np.zeros(len(features))
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        gradients = 1 - labels * (features @ weights)
        active_rows = np.flatnonzero(
            np.abs(np.clip(duals + gradients, 0, cost) - duals) > 0.01
        )
        for row in rng.permutation(active_rows):
            dual = min(
                max(duals[row] + 1 - labels[row] * (features[row] @ weights), 0), cost
            )
            weights += features[row] * float((dual - duals[row]) * labels[row])
            duals[row] = dual
    return weights


def _feature_slice_bounds(texts: pa.Array) -> Iterator[tuple[int, int]]:
    return slice_bounds(byte_lengths(texts) + 2**FEATURE_BITS, 1 << 18)


def _train_pairwise_svms(
    valid_df: DataFrame,
    class_pairs: list[tuple[list[str], list[str]]],
    counts: Mapping[str, int],
    limit: int,
) -> list[list[float]]:
    """Train one SVM per pair of (positive languages, negative languages) and return the weights in pair order."""
    assignments = [
        {"lang": lang, "machine": pair_index, "sign": sign}
        for pair_index, pair in enumerate(class_pairs)
        for langs, sign in zip(pair, (1, -1))
        for lang in langs
    ]
    # Pre-sample with some headroom to keep the shuffle small; the rank filter then enforces the exact limit.
    fractions = F.create_map(
        *(
            F.lit(item)
            for lang, count in counts.items()
            for item in (lang, (limit + 200) / count)
        )
    )
    examples_df = (
        valid_df.withColumn("draw", F.col("draw") / fractions[F.col("lang")])
        .filter("draw <= 1")
        .distinct()
    )
    examples_df = examples_df.join(
        F.broadcast(
            valid_df.sparkSession.createDataFrame(pa.Table.from_pylist(assignments))
        ),
        "lang",
    )
    rank = F.row_number().over(
        Window.partitionBy("machine", "sign").orderBy("draw", "lang")
    )

    def fit(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("sign", "ascending"), ("rank", "ascending")])
        texts = rows["text"].combine_chunks()
        features = np.empty((len(texts), 2**FEATURE_BITS), np.float32)
        for start, end in _feature_slice_bounds(texts):
            features[start:end] = extract_trigram_features(texts[start:end])
        return pa.table(
            {
                "machine": rows["machine"][:1],
                "weights": [fit_svm(features, rows["sign"].to_numpy())],
            }
        )

    train_df = (
        examples_df.withColumn("rank", rank)
        .filter(F.col("rank") <= limit)
        .repartition(len(class_pairs), "machine")
    )
    weights_df = train_df.groupBy("machine").applyInArrow(
        fit, "machine long, weights array<float>"
    )
    return weights_df.toArrow().sort_by("machine")["weights"].to_pylist()
