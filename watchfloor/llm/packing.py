"""Pack documents into training sequences so that similar documents share a sequence.

Each document's tokens are hashed to a vector, which is projected to a few dimensions. Documents are sorted along a
Hilbert curve through that space, concatenated, and split every ``sequence_length`` tokens, so only the final
sequence needs padding. Token ids are stored as binary, four little-endian bytes per id.
"""

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate, batched, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr
from tokenizers import Tokenizer

from watchfloor.llm.arrays import Ragged, ragged_ranges
from watchfloor.llm.batches import (
    broadcast,
    iter_chunks,
    map_chunks,
    shuffle_partitions,
)
from watchfloor.llm.hilbert import hilbert_keys
from watchfloor.llm.words import Lexicon, split_words
from watchfloor.session import stage

CURVE_DIMENSIONS = 8
CURVE_BITS = 4

# A document's sort key is its Hilbert key followed by this many bits of its id's hash. These let range boundaries split
# a group of duplicates. The combined key must be exact as a double, the type Spark uses to compute quantiles.
_TIE_BITS = 52 - CURVE_DIMENSIONS * CURVE_BITS


@dataclass(frozen=True)
class DocumentTokenizer:
    """A tokenizer's JSON definition and end-of-document token id. Tasks initialize all other state lazily."""

    definition: str
    end_id: int

    @classmethod
    def from_file(cls, path: str, end_id: int) -> "DocumentTokenizer":
        return cls(Path(path).read_text(encoding="utf-8"), end_id)

    def __reduce__(self) -> tuple:
        return type(self), (self.definition, self.end_id)

    @cached_property
    def n_ids(self) -> int:
        return max(self.end_id, *self._tokenizer.get_vocab().values()) + 1

    @property
    def narrow_dtype(self) -> str:
        return "<u2" if self.n_ids <= 2**16 else "<u4"

    def encode(self, texts: pa.Array) -> Ragged:
        """Return each text's token ids followed by ``end_id``. Special token strings are treated as ordinary text."""
        if self._encodes_by_word:
            words = split_words(texts, marks_apart=True)
            ids = self._lexicon.encode(words.codes, words.vocabulary)
        else:
            encoded = list(
                self._translate([text.tobytes() for text in Ragged.from_binary(texts)])
            )
            ids = Ragged.from_lengths(
                np.fromiter(chain.from_iterable(encoded), "<u4"),
                list(map(len, encoded)),
            )
        return Ragged.from_lengths(
            np.insert(ids.values, ids.offsets[1:], self.end_id), ids.lengths + 1
        )

    @cached_property
    def directions(self) -> np.ndarray:
        """A fixed pseudo-random direction per token id, combining feature hashing and random projection in one matrix."""
        return np.random.default_rng(0).standard_normal(
            (CURVE_DIMENSIONS, self.n_ids), np.float32
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        os.environ.setdefault(
            "TOKENIZERS_PARALLELISM", "false"
        )  # Each Spark task has only one core.
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        return tokenizer

    @cached_property
    def _encodes_by_word(self) -> bool:
        """Whether word-by-word encoding matches full-text encoding, so each distinct word can be encoded just once."""
        probe = b" a b\tc.\n\n1 2,\r\x0b\x0c-  it's e.g. x-ray!! and/or "
        words = split_words(pa.array([probe]), marks_apart=True)
        text_ids, *ids_per_word = self._translate(
            [probe, *words.vocabulary.take(words.codes.values).to_pylist()]
        )
        has_added_tokens = any(
            not token.special
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        return (
            text_ids == list(chain.from_iterable(ids_per_word)) and not has_added_tokens
        )

    @cached_property
    def _lexicon(self) -> Lexicon:
        return Lexicon(self._translate_words)

    def _translate_words(self, words: list[bytes]) -> Iterator[list[int]]:
        """Yield each word's token ids. Words are joined with a separator and encoded together to reduce call overhead."""
        (separator_ids,) = self._translate([b"~"])
        for batch in batched(words, 256):
            (ids,) = self._translate([b" ~ ".join(batch) + b" ~"])
            ends = (
                np.flatnonzero(np.array(ids) == separator_ids[0]).tolist()
                if len(separator_ids) == 1
                else []
            )
            if len(ends) == len(batch):
                yield from (
                    ids[prev_end + 1 : end] for prev_end, end in pairwise([-1, *ends])
                )
            else:
                yield from self._translate(batch)

    def _translate(self, texts: Iterable[bytes]) -> Iterator[list[int]]:
        for batch in batched((text.decode(errors="replace") for text in texts), 256):
            yield from (
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    list(batch), add_special_tokens=False
                )
            )


def pack_documents(
    docs: DataFrame, tokenizer: DocumentTokenizer, sequence_length: int = 4096
) -> DataFrame:
    """Pack documents into sequences, returning one row per document piece in sequence order.

    A piece has ``doc_id``, ``start`` and ``length`` within its document's ``doc_tokens``, a zero-based ``sequence_id``
    and ``offset``, the document's ``curve_key``, and its token ``ids``. Every row of ``docs (doc_id, text)`` is packed,
    including duplicates and rows with a null id. A null or empty text yields only the end id, and a long text spans as
    many sequences as needed. Documents with the same key are ordered by the hash of their id. Other columns are
    ignored, and empty input produces no rows.
    """
    broadcast_tokenizer = broadcast(docs.sparkSession, tokenizer)
    encoded = map_chunks(
        docs.selectExpr("bigint(doc_id) AS doc_id", "text"),
        partial(_encode_chunk, broadcast_tokenizer),
        "doc_id bigint, doc_tokens bigint, curve_key bigint, ids binary",
    )
    sort_key_expr = f"shiftleft(curve_key, {_TIE_BITS}) + pmod(xxhash64(doc_id), {2**_TIE_BITS}) AS place"
    keyed_docs = stage(encoded.selectExpr("*", sort_key_expr))

    # With fixed boundaries, each range's token offset comes from the small columns alone, so tokens are shuffled once.
    n_ranges = shuffle_partitions(docs)
    boundaries = _compute_range_boundaries(keyed_docs, n_ranges)

    @arrow_udf("int")
    def assign_range(sort_keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(boundaries, sort_keys.to_numpy()), pa.int32())

    docs_with_range = keyed_docs.withColumn("range", assign_range("place"))
    token_counts = dict(
        docs_with_range.groupBy("range").sum("doc_tokens").collect()
    )  # One row per shuffle partition.
    range_offsets = list(
        accumulate(
            (token_counts.get(range_id, 0) for range_id in range(n_ranges)), initial=0
        )
    )

    return (
        docs_with_range.repartitionById(n_ranges, "range")
        .sortWithinPartitions("place", "doc_id", "ids")
        .mapInArrow(
            partial(
                _split_range_into_sequences,
                range_offsets,
                sequence_length,
                tokenizer.narrow_dtype,
            ),
            "doc_id bigint, start bigint, length bigint, doc_tokens bigint, "
            "sequence_id bigint, offset bigint, curve_key bigint, ids binary",
        )
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, its unpadded ``ids``, and its pieces' ``doc_ids`` and ``offsets``."""
    parts = expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS parts")
    return (
        pieces.groupBy("sequence_id")
        .agg(parts)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, binary(''), (joined, more) -> concat(joined, more)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def compute_curve_keys(ids: Ragged, directions: np.ndarray) -> np.ndarray:
    """Compute the Hilbert key of each non-empty document from the direction of its projected vector.

    A token that occurs ``n`` times has weight ``n / (n + 1)``, so neither frequent nor rare tokens dominate.
    """
    tokens, counts = ids.counted()
    weights = counts / (counts + 1)
    projections = np.column_stack(
        [
            np.add.reduceat(axis[tokens.values] * weights, tokens.offsets[:-1])
            for axis in directions
        ]
    )
    coordinates = (
        1 + projections / np.linalg.norm(projections, axis=1, keepdims=True)
    ) / 2
    return hilbert_keys(
        np.minimum(coordinates * 2**CURVE_BITS, 2**CURVE_BITS - 1), CURVE_BITS
    )


def _encode_chunk(shared: Broadcast, chunk: pa.RecordBatch) -> pa.RecordBatch:
    tokenizer = shared.value
    ids = tokenizer.encode(chunk["text"])
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "doc_tokens": ids.lengths,
            "curve_key": compute_curve_keys(ids, tokenizer.directions),
            "ids": Ragged(
                ids.values.astype(tokenizer.narrow_dtype), ids.offsets
            ).to_binary(),
        }
    )


def _compute_range_boundaries(keyed_docs: DataFrame, n_ranges: int) -> np.ndarray:
    """Return range boundaries balanced by token count. Row counts would cause skew, as long documents sort together."""
    weighted = keyed_docs.selectExpr(
        "explode(array_repeat(place, int(doc_tokens DIV 512) + 1)) AS place"
    )
    return np.array(
        weighted.approxQuantile(
            "place", [i / n_ranges for i in range(1, n_ranges)], 0.1 / n_ranges
        )
    )


def _split_range_into_sequences(
    first_tokens: list[int],
    sequence_length: int,
    dtype: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split one range's sorted documents wherever the global token offset is a multiple of ``sequence_length``."""
    n_tokens_seen = 0
    for chunk in iter_chunks(batches, "ids"):
        ids = Ragged.from_binary(chunk["ids"], dtype)
        doc_offsets = (
            first_tokens[chunk["range"][0].as_py()] + n_tokens_seen + ids.offsets
        )
        n_tokens_seen += len(ids.values)
        first_sequence = doc_offsets[:-1] // sequence_length
        last_sequence = (doc_offsets[1:] - 1) // sequence_length
        sequences = ragged_ranges(first_sequence, last_sequence - first_sequence + 1)
        rows = sequences.owners()
        starts = np.maximum(doc_offsets[rows], sequences.values * sequence_length)
        pieces = Ragged(
            ids.values.astype("<u4"),
            np.append(starts, doc_offsets[-1]) - doc_offsets[0],
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(rows),
                "start": starts - doc_offsets[rows],
                "length": pieces.lengths,
                "doc_tokens": ids.lengths[rows],
                "sequence_id": sequences.values,
                "offset": starts % sequence_length,
                "curve_key": chunk["curve_key"].take(rows),
                "ids": pieces.to_binary(),
            }
        )
