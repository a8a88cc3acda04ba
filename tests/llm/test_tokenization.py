import itertools
import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from marketsquare.errors import InputError
from marketsquare.llm.queries import SENTENCEPIECE_MODEL_FILE, default_tokenizer
from marketsquare.llm.tokenization import Codec, parse_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_sorted_by_id,
    generate_text,
)
from tests.support import make_df

HARD_TEXTS = [
    "a" * 5000,
    " " * 777,
    "the" * 900,
    "  lead and trail  ",
    "<s></s><unk><0x41>",
    "=-" * 99,
    "x\r\n\r\ny",
]


def load_public_model() -> ModelProto:
    return ModelProto.FromString(
        Path(os.environ["TOKENIZER_DIR"], SENTENCEPIECE_MODEL_FILE).read_bytes()
    )


@pytest.fixture(scope="module", params=["bpe", "unigram"])
def codecs(request):
    """Return this library's codec and the SentencePiece reference. The unigram model reuses the vocabulary with synthetic scores."""
    model = load_public_model()
    if request.param == "unigram":
        model.trainer_spec.model_type = TrainerSpec.UNIGRAM
        for piece_id, piece in enumerate(model.pieces):
            piece.score = -3 - piece_id % 8
    serialized = model.SerializeToString()
    return Codec(**parse_model(serialized)), SentencePieceProcessor(
        model_proto=serialized
    )


def test_token_ids_match_sentencepiece(codecs, data_root):
    codec, reference = codecs
    texts = [
        *pq.read_table(data_root / "sf0.001/documents.parquet")["text"].to_pylist(),
        *HARD_TEXTS,
        *EDGE_CASE_TEXTS[1:],
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == reference.encode(texts)


@settings(deadline=None)
@given(st.lists(st.text() | st.text("aeinrst ▁.-", max_size=200), min_size=1))
def test_encode_and_decode_match_sentencepiece_on_arbitrary_text(codecs, texts):
    codec, reference = codecs
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts)
    assert codec.decode(ids).to_pylist() == [
        text.replace("▁", " ").encode() for text in texts
    ]


def test_streaming_segmenter_emits_pieces_with_bounded_lookahead(codecs):
    read_counter = itertools.count()
    infinite_stream = (
        ord(char)
        for char, _ in zip(itertools.cycle("internationalisation"), read_counter)
    )
    *_, (_, end) = itertools.islice(codecs[0].segmenter.stream(infinite_stream), 2000)
    assert next(read_counter) - end <= 4 * codecs[0].segmenter.window


def test_round_trip_in_spark(spark):
    texts = [*EDGE_CASE_TEXTS, *HARD_TEXTS, generate_text(0, 400_000)]
    tokenizer = default_tokenizer(spark)
    encoded_df = make_documents_df(spark, texts).withColumn(
        "ids", tokenizer.encode("text")
    )
    actual = collect_sorted_by_id(
        encoded_df.withColumn("text", tokenizer.decode("ids")), "ids", "text"
    )
    assert [text for _, text in actual] == texts
    assert [ids for ids, _ in actual[:2]] == [None, []]


def test_decodes_control_tokens_and_invalid_ids(spark):
    ids_df = make_df(
        spark,
        "ids array<int>",
        [([1, 272, 2],), ([272, None, -1, 32_000],), ([3 + 0xE2],)],
    )
    decoded = [
        text
        for (text,) in ids_df.select(default_tokenizer(spark).decode("ids")).collect()
    ]
    assert decoded == ["the", "the" + " ⁇ " * 3, "�"]


def test_rejects_lossy_model():
    model = load_public_model()
    model.normalizer_spec.remove_extra_whitespaces = True
    with pytest.raises(InputError):
        parse_model(model.SerializeToString())
