"""Byte-level BPE backed by a SentencePiece model built directly from a table of token ranks.

SentencePiece merges the adjacent pieces whose concatenation scores highest, leftmost first. This equals rank-based BPE
when each byte maps to one character, each token is a piece scored by its negative rank, and normalisation is disabled.
Token ids are stored as packed little-endian uint32 values, readable with ``numpy.frombuffer(ids, "<u4")``.
"""

import base64
import codecs
import struct
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchfloor.llm.arrays import Ragged
from watchfloor.llm.batches import broadcast, map_column
from watchfloor.llm.words import Lexicon, dictionary_encode

# Standard byte-level BPE pre-tokenisation: contractions, runs of letters, digits or other symbols, and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Byte b maps to the character U+0100 + b. None of these is whitespace or special to SentencePiece.
_BYTE_ALPHABET = "".join(chr(0x100 + byte) for byte in range(256))

# Field numbers and enum values from SentencePiece's public protobuf model schema.
_MODEL_FIELDS = {"piece": 1, "trainer_spec": 2, "normalizer_spec": 3}
_PIECE_FIELDS = {"piece": 1, "score": 2, "type": 3}
_TRAINER_FIELDS = {
    "model_type": 3,
    "vocab_size": 4,
    "unk_id": 40,
    "bos_id": 41,
    "eos_id": 42,
    "pad_id": 43,
}
_NORMALIZER_FIELDS = {
    "name": 1,
    "add_dummy_prefix": 3,
    "remove_extra_whitespaces": 4,
    "escape_whitespaces": 5,
}
_UNKNOWN_PIECE = 2
_BPE_MODEL = 2


def read_ranks(path: str) -> list[bytes]:
    """Read a file of base64-encoded tokens and their ranks, and return the tokens in rank order."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    ranked_tokens = sorted(
        (int(rank), base64.b64decode(token)) for token, rank in lines
    )
    if [rank for rank, _ in ranked_tokens] != list(range(len(ranked_tokens))):
        raise ValueError(
            f"the ranks in {path} must count from zero without gaps or repeats"
        )
    return [token for _, token in ranked_tokens]


def serialise_model(tokens: list[bytes]) -> bytes:
    """Serialise a SentencePiece model that uses ranks as token ids. The required ``<unk>`` piece is never emitted."""
    if sum(len(token) == 1 for token in set(tokens)) != 256:
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    pieces = [
        _encode_protobuf_message(
            _PIECE_FIELDS, piece=_bytes_to_unicode(token), score=-float(rank)
        )
        for rank, token in enumerate(tokens)
    ]
    pieces.append(
        _encode_protobuf_message(
            _PIECE_FIELDS, piece="<unk>", score=0.0, type=_UNKNOWN_PIECE
        )
    )
    disabled_special_ids = {"bos_id": -1, "eos_id": -1, "pad_id": -1}
    trainer = _encode_protobuf_message(
        _TRAINER_FIELDS,
        model_type=_BPE_MODEL,
        vocab_size=len(pieces),
        unk_id=len(tokens),
        **disabled_special_ids,
    )
    normalizer = _encode_protobuf_message(
        _NORMALIZER_FIELDS,
        name="identity",
        add_dummy_prefix=0,
        remove_extra_whitespaces=0,
        escape_whitespaces=0,
    )
    specs = _encode_protobuf_message(
        _MODEL_FIELDS, trainer_spec=trainer, normalizer_spec=normalizer
    )
    return (
        b"".join(
            _encode_protobuf_message(_MODEL_FIELDS, piece=piece) for piece in pieces
        )
        + specs
    )


@dataclass(frozen=True)
class BytePairCodec:
    """A BPE tokeniser defined by a serialised model and a pre-tokenisation regex. Tasks build other state lazily."""

    model: bytes
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_ranks(cls, path: str, pattern: str = SPLIT_PATTERN) -> "BytePairCodec":
        return cls(serialise_model(read_ranks(path)), pattern)

    def __reduce__(self) -> tuple:
        return type(self), (self.model, self.pattern)

    def encode(self, texts: pa.Array) -> Ragged:
        pre_tokenise = regex.compile(self.pattern).findall
        matches = [
            pre_tokenise(text.tobytes().decode(errors="replace"))
            for text in Ragged.from_binary(texts)
        ]
        pre_tokens = pa.array(matches, pa.list_(pa.string()))
        codes, vocabulary = dictionary_encode(pre_tokens.values.view(pa.binary()))
        return self._lexicon.encode(
            Ragged(codes, pre_tokens.offsets.to_numpy()), vocabulary
        )

    def decode(self, ids: Ragged) -> Ragged:
        token_bytes = Ragged.from_binary(self._tokens.take(ids.values))
        return Ragged(token_bytes.values, token_bytes.offsets[ids.offsets])

    @cached_property
    def _processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def _tokens(self) -> pa.Array:
        pieces = self._processor.id_to_piece(list(range(self._processor.unk_id())))
        return pa.array(
            [bytes(map(_BYTE_ALPHABET.index, piece)) for piece in pieces],
            pa.large_binary(),
        )

    @cached_property
    def _lexicon(self) -> Lexicon:
        ranks = {token: rank for rank, token in enumerate(self._tokens.to_pylist())}

        def encode_pre_tokens(pre_tokens: list[bytes]) -> list[list[int]]:
            # An in-vocabulary pre-token encodes as a single token, even if no sequence of merges would produce it.
            merged_ids = self._processor.encode(
                [_bytes_to_unicode(pre_token) for pre_token in pre_tokens],
                num_threads=1,
            )
            return [
                [ranks[pre_token]] if pre_token in ranks else ids
                for pre_token, ids in zip(pre_tokens, merged_ids)
            ]

        return Lexicon(encode_pre_tokens)


def encode_texts(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add or replace ``ids`` with the token ids of the full ``text``. Special-token strings are treated as plain text.

    Rows are encoded independently, so null ids, duplicate rows and other columns pass through. Null text yields no
    tokens, and invalid UTF-8 is replaced with U+FFFD. Whether newly assigned characters count as letters depends on
    the Unicode version of the installed ``regex`` package.
    """
    broadcast_codec = broadcast(docs.sparkSession, codec)
    return docs.withColumn(
        "ids",
        map_column(
            "text",
            lambda texts: broadcast_codec.value.encode(texts).to_binary(),
            "binary",
        ),
    )


def decode_ids(df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add or replace ``decoded`` with the bytes decoded from ``ids``. Nulls yield empty bytes; unknown ids raise."""
    broadcast_codec = broadcast(df.sparkSession, codec)

    def decode(ids: pa.Array) -> pa.Array:
        return broadcast_codec.value.decode(Ragged.from_binary(ids, "<u4")).to_binary()

    return df.withColumn("decoded", map_column("ids", decode, "binary"))


def encode_and_decode(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Fuse :func:`encode_texts` and :func:`decode_ids` into one UDF, so each task uses one Python worker, not two."""
    broadcast_codec = broadcast(docs.sparkSession, codec)

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = broadcast_codec.value.encode(texts)
        return pa.StructArray.from_arrays(
            [ids.to_binary(), broadcast_codec.value.decode(ids).to_binary()],
            ["ids", "decoded"],
        )

    results = map_column("text", round_trip, "ids binary, decoded binary").alias(
        "results"
    )
    return (
        docs.drop("ids", "decoded")
        .select(F.struct("*").alias("row"), results)
        .select("row.*", "results.*")
    )


def _bytes_to_unicode(token: bytes) -> str:
    return codecs.charmap_decode(token, "strict", _BYTE_ALPHABET)[0]


def _encode_protobuf_message(
    field_numbers: dict[str, int], **fields: int | float | str | bytes
) -> bytes:
    """Encode ``fields`` in the protobuf wire format."""
    encoded = b""
    for name, value in fields.items():
        tag = field_numbers[name] << 3
        if isinstance(value, int):
            encoded += _encode_varint(tag) + _encode_varint(value % 2**64)
        elif isinstance(value, float):
            encoded += _encode_varint(tag | 5) + struct.pack("<f", value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += _encode_varint(tag | 2) + _encode_varint(len(payload)) + payload
    return encoded


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
