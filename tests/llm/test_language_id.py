import random

import pyarrow as pa
import pytest

from marketsquare.llm.language_id import (
    drop_unidentified,
    identify_languages,
    train_language_model,
)
from tests.llm.corpus import DOCUMENTS_SCHEMA, make_documents_df, collect_sorted_by_id
from tests.support import make_df

# Synthetic languages. Languages in the same family share most of their syllables.
SYLLABLES = {
    "da": "sk ed en ig he øj",
    "no": "sk ed en ig he kj",
    "sv": "sk ed en ig he ää",
    "es": "ra do ta mi os ñu",
    "pt": "ra do ta mi os ão",
    "qq": "ж ы щ ю",
}


def generate_language_text(lang, seed, num_words=40):
    rng = random.Random(f"{lang}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (0, generate_language_text(lang, seed), lang, None)
        for lang in SYLLABLES
        for seed in range(300)
    ]
    rows += [(0, generate_language_text("da", 0), "da", None)] * 900
    rows += [(0, None, "xx", None), (0, "12", "yy", None), (0, "a", None, None)]
    return train_language_model(
        make_df(spark, DOCUMENTS_SCHEMA, rows), texts_per_class=60
    )


def test_trains_classifiers_across_and_within_language_families(model):
    assert model.families.candidates == ["germanic", "romance", "other"]
    assert [
        (classifier.candidates, classifier.weights.shape[1])
        for classifier in model.languages
    ] == [
        (["da", "no", "sv"], 3),
        (["es", "pt"], 1),
        (["qq"], 0),
    ]


def test_distinguishes_related_languages_in_held_out_texts(model):
    labels = [lang for lang in SYLLABLES for _ in range(50)]
    predictions = model.predict(
        pa.array(
            [
                generate_language_text(lang, -1 - seed)
                for seed, lang in enumerate(labels)
            ]
        )
    )
    assert (
        sum(
            predicted == lang
            for predicted, lang in zip(predictions.field("lang").to_pylist(), labels)
        )
        >= 297
    )


def test_classifies_full_text_and_marks_letterless_texts_undetermined(spark, model):
    texts = [
        None,
        "",
        "12 + 3 → 15",
        generate_language_text("pt", 1).upper(),
        f"{generate_language_text('es', 1, 2000)} {generate_language_text('sv', 1, 100_000)}",
    ]
    predictions = collect_sorted_by_id(
        identify_languages(make_documents_df(spark, texts), model), "lang_pred", "score"
    )
    assert predictions[:3] == [("und", 0)] * 3
    assert [lang for lang, score in predictions if 0.5 < score <= 1] == ["pt", "sv"]


def test_drops_texts_in_unknown_languages(spark, model):
    docs = make_documents_df(spark, [generate_language_text("no", -1), "…", "漢字"])
    assert (
        drop_unidentified(docs, model).collect() == docs.filter("doc_id = 0").collect()
    )


@pytest.mark.parametrize(("label", "expected"), [(None, ("und", 0)), ("da", ("da", 1))])
def test_handles_fewer_than_two_training_languages(spark, label, expected):
    docs = make_df(spark, DOCUMENTS_SCHEMA, [(0, "text", label, None)])
    assert collect_sorted_by_id(
        identify_languages(docs, train_language_model(docs)), "lang_pred", "score"
    ) == [expected]
