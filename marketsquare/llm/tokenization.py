"""SentencePiece encoding and decoding for DataFrames and column expressions."""

import itertools
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from marketsquare.errors import InputError
from marketsquare.llm.frames import unwrap_with_results
from marketsquare.llm.packed import (
    to_binary_array,
    flat_code_points,
    flat_bytes,
    to_list_array,
    lengths_to_offsets,
    release_memory,
    slice_bounds,
    rebatch_by_text_size,
)
from marketsquare.llm.viterbi import NO_PIECE_ID, Segmenter

WORD_BOUNDARY_MARKER = "▁"
# Larger slices contain more repeated words, each of which is segmented only once.
_SLICE_BYTES = 1 << 19
_SLICE_IDS = 1 << 20


class PieceTokenizer:
    """A SentencePiece tokenizer that loads a unigram or BPE model from a file on the driver.

    The model must be lossless: byte fallback enabled, and no normalisation rules or user-defined pieces.
    """

    def __init__(self, spark: SparkSession, model_path: str | Path):
        self._model = spark.sparkContext.broadcast(
            parse_model(Path(model_path).read_bytes())
        )

    def tokenize(self, docs: DataFrame) -> DataFrame:
        """Replace ``text`` with token ``ids``, their count ``n_tokens``, and ``round_trip`` (whether decoding restores it).

        A null text yields null ids and an empty text yields an empty array. Rows are encoded independently, so
        duplicate rows get identical ids. Results are streamed from the worker one slice at a time, so this uses less
        memory than ``encode`` followed by ``decode``.
        """
        model = self._model

        def tokenize_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            release_memory()
            codec = _get_codec(model)
            for batch in rebatch_by_text_size(batches, limit=_SLICE_BYTES):
                ids = codec.encode(batch["text"])
                round_trip_ok = pc.equal(
                    codec.decode(ids), batch["text"].cast(pa.binary())
                ).fill_null(True)
                yield pa.record_batch(
                    {"record": batch["record"], "ids": ids, "round_trip": round_trip_ok}
                )
            release_memory()

        records = docs.select(
            F.struct("*").dropFields("text").alias("record"),
            F.make_valid_utf8("text").alias("text"),
        )
        schema = StructType(
            [
                records.schema["record"],
                *StructType.fromDDL("ids array<int>, round_trip boolean"),
            ]
        )
        return unwrap_with_results(
            records.mapInArrow(tokenize_partition, schema),
            ids=F.col("ids"),
            n_tokens=F.array_size("ids").cast("long"),
            round_trip=F.col("round_trip"),
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids, matching the SentencePiece library. Null stays null, and "" yields an empty array."""
        model = self._model

        def encode(texts: pa.Array) -> pa.Array:
            return _get_codec(model).encode(texts)

        # Mark the UDF as nondeterministic so the optimiser does not re-evaluate it for every reference to the ids.
        return F.arrow_udf(encode, "array<int>").asNondeterministic()(
            F.make_valid_utf8(text)
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text. This inverts ``encode``, except for U+2581, which SentencePiece treats as a space.

        Null stays null. Control ids produce no output, null and out-of-vocabulary ids decode to the model's
        unknown-token string, and invalid UTF-8 bytes decode to U+FFFD.
        """
        model = self._model

        def decode(id_lists: pa.Array) -> pa.Array:
            return _get_codec(model).decode(id_lists)

        return F.make_valid_utf8(F.arrow_udf(decode, "binary")(ids).cast("string"))


def parse_model(serialized: bytes) -> dict:
    """Parse a serialized SentencePiece model into keyword arguments for ``Codec``."""
    model = ModelProto.FromString(serialized)
    piece_types = ModelProto.SentencePiece
    trainer_spec = model.trainer_spec
    normalizer_spec = model.normalizer_spec
    if (
        trainer_spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE)
        or not (trainer_spec.byte_fallback and normalizer_spec.escape_whitespaces)
        or normalizer_spec.precompiled_charsmap
        or normalizer_spec.remove_extra_whitespaces
        or trainer_spec.treat_whitespace_as_suffix
        or any(
            piece.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
            for piece in model.pieces
        )
    ):
        raise InputError("Only lossless unigram and BPE models are supported")

    def get_surface(piece) -> bytes:
        if piece.type == piece_types.BYTE:
            return bytes.fromhex(piece.piece[3:5])
        special_surfaces = {
            piece_types.CONTROL: "",
            piece_types.UNKNOWN: trainer_spec.unk_surface,
        }
        return special_surfaces.get(
            piece.type, piece.piece.replace(WORD_BOUNDARY_MARKER, " ")
        ).encode()

    piece_to_id = {piece.piece: piece_id for piece_id, piece in enumerate(model.pieces)}
    return {
        "ids": {
            piece.piece: piece_to_id[piece.piece]
            for piece in model.pieces
            if piece.type == piece_types.NORMAL
        },
        "scores": [piece.score for piece in model.pieces],
        "unknown": [piece.type for piece in model.pieces].index(piece_types.UNKNOWN),
        "is_bpe": trainer_spec.model_type == TrainerSpec.BPE,
        "byte_ids": [piece_to_id[f"<0x{byte:02X}>"] for byte in range(256)],
        "surfaces": [get_surface(piece) for piece in model.pieces],
        "leading_blank": normalizer_spec.add_dummy_prefix,
    }


class Codec:
    """Encodes and decodes Arrow batches on a single worker."""

    def __init__(
        self,
        byte_ids: list[int],
        surfaces: list[bytes],
        leading_blank: bool,
        **vocabulary,
    ):
        self.segmenter = Segmenter(**vocabulary)
        self._byte_ids = np.array(byte_ids, np.int32)
        self._surfaces = pa.array(surfaces, pa.binary())
        self._leading_blank = leading_blank
        bigrams = np.array(
            [
                [*map(ord, pair)]
                for piece in vocabulary["ids"]
                for pair in itertools.pairwise(piece)
            ],
            int,
        )
        alphabet = np.unique(bigrams)
        self._letter_numbers = np.zeros(0x110000, np.int32)
        self._letter_numbers[alphabet] = np.arange(1, len(alphabet) + 1)
        self._in_one_piece = np.zeros((len(alphabet) + 1,) * 2, bool)
        self._in_one_piece[tuple(self._letter_numbers[bigrams.reshape(-1, 2).T])] = True

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        batches = rebatch_by_text_size(
            [pa.record_batch({"text": texts.cast(pa.string())})], limit=_SLICE_BYTES
        )
        return pa.concat_arrays(
            [self._encode_slice(batch["text"]) for batch in batches]
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        bounds = slice_bounds(
            pc.list_value_length(id_lists).fill_null(0).to_numpy(), _SLICE_IDS
        )
        return pa.concat_arrays(
            [self._decode_slice(id_lists[start:end]) for start, end in bounds]
        )

    def _decode_slice(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        surfaces = self._surfaces.take(
            np.where(
                (ids < 0) | (ids >= len(self._surfaces)), self.segmenter.unknown, ids
            )
        )
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        texts = pc.binary_join(
            to_list_array(surfaces, offsets, id_lists.is_null()), b""
        )
        if not self._leading_blank:
            return texts
        return pc.if_else(
            pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, b""), texts
        )

    def _encode_slice(self, texts: pa.Array) -> pa.Array:
        """Split texts at boundaries that no piece can span, then encode the resulting chunks independently."""
        if self._leading_blank:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_join_element_wise(" ", texts, "")
            )
        code_points, offsets = flat_code_points(texts)
        code_points = np.where(
            code_points == ord(" "), np.int32(ord(WORD_BOUNDARY_MARKER)), code_points
        )
        char_ids = self._letter_numbers[code_points]
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = ~self._in_one_piece.ravel()[
            char_ids[:-1] * len(self._in_one_piece) + char_ids[1:]
        ]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        chunks = to_binary_array(
            code_points, boundaries * code_points.itemsize
        ).dictionary_encode()
        distinct_chunks, byte_offsets = flat_bytes(chunks.dictionary)
        encoded = self._encode_stretches(
            distinct_chunks.view(np.int32), byte_offsets // code_points.itemsize
        ).take(chunks.indices)
        return to_list_array(
            encoded.values,
            encoded.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
            texts.is_null(),
        )

    def _encode_stretches(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> pa.Array:
        piece_ids = self.segmenter.segment(code_points, offsets)
        is_unknown = piece_ids == self.segmenter.unknown
        token_counts = (piece_ids != NO_PIECE_ID).astype(np.int64)
        token_counts[is_unknown] = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], code_points[is_unknown], "right"
        )
        fallback_bytes = np.frombuffer(
            code_points[is_unknown].tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids = np.repeat(piece_ids, token_counts)
        ids[ids == self.segmenter.unknown] = self._byte_ids[fallback_bytes]
        return to_list_array(ids, lengths_to_offsets(token_counts)[offsets])


def _get_codec(model: Broadcast) -> Codec:
    """Return the codec, cached on the broadcast value so that later tasks on the worker reuse its computed state."""
    if "codec" not in model.value:
        model.value["codec"] = Codec(**model.value)
    return model.value["codec"]
