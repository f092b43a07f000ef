"""Vectorised word tokenisation and shingling for batches of texts."""

import struct
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from watchfloor.llm.arrays import Ragged, ragged_ranges, window_hashes

# Rough estimate, used only to choose the number of partitions for a corpus.
BYTES_PER_WORD = 6


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, where a word is a maximal run of bytes other than ASCII whitespace."""

    texts: Ragged  # the bytes of each text
    codes: Ragged  # per text, the vocabulary index of each word
    vocabulary: pa.Array
    starts: np.ndarray  # each word is texts.values[start:stop]
    stops: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word in ``codes.values``, stable across processes."""
        return hash_items(self.vocabulary.to_numpy(zero_copy_only=False))[
            self.codes.values
        ]

    def line_borders(self) -> np.ndarray:
        """Return the start offset of each line in ``texts.values``, followed by the end offset of the last line."""
        return np.union1d(
            self.texts.offsets, np.flatnonzero(self.texts.values == ord("\n")) + 1
        )


def split_words(column: pa.Array, marks_apart: bool = False) -> Words:
    """Split each text on ASCII whitespace. A null text has no words.

    With ``marks_apart``, also split where an ASCII letter is followed by punctuation from '!' to '/', such as a comma.
    """
    texts = Ragged.from_binary(column)
    is_non_space = (texts.values != ord(" ")) & (
        (texts.values < ord("\t")) | (texts.values > ord("\r"))
    )
    is_boundary = np.ones(len(is_non_space) + 1, bool)
    is_boundary[1:-1] = is_non_space[1:] != is_non_space[:-1]
    if marks_apart:
        lowercased = texts.values[:-1] | 0x20
        next_bytes = texts.values[1:]
        is_boundary[1:-1] |= (
            (lowercased >= ord("a"))
            & (lowercased <= ord("z"))
            & (next_bytes >= ord("!"))
            & (next_bytes <= ord("/"))
        )
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_word = is_non_space[boundaries[:-1]]
    starts = boundaries[:-1][is_word]
    stops = boundaries[1:][is_word]
    codes, vocabulary = dictionary_encode(
        Ragged(texts.values, boundaries).to_binary().filter(is_word)
    )
    return Words(
        texts,
        Ragged(codes, np.searchsorted(starts, texts.offsets)),
        vocabulary,
        starts,
        stops,
    )


def dictionary_encode(items: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return each item's dictionary index, and the dictionary of distinct items."""
    encoded = items.dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary


def hash_items(items: Iterable[bytes | np.ndarray]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, items), np.uint64)


def build_shingle_sets(
    word_hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> Ragged:
    """Return the sorted, distinct hashes of the ``width``-word shingles in each span of ``word_hashes``.

    A span shorter than ``width`` forms a single shingle, and an empty span has none.
    """
    shingle_starts = ragged_ranges(
        starts, np.where(lengths > 0, np.maximum(lengths - width + 1, 1), 0)
    )
    shingles = window_hashes(np.pad(word_hashes, (0, width)), width)[
        shingle_starts.values
    ]
    short_spans = np.flatnonzero((lengths > 0) & (lengths < width))
    shingles[shingle_starts.offsets[short_spans]] = hash_items(
        word_hashes[span]
        for span in ragged_ranges(starts[short_spans], lengths[short_spans])
    )
    return Ragged(shingles, shingle_starts.offsets).distinct()


def text_shingles(width: int, texts: pa.Array) -> Ragged:
    """Apply :func:`build_shingle_sets` to whole texts after lowercasing ASCII letters."""
    words = split_words(pc.ascii_lower(texts))
    return build_shingle_sets(
        words.hashes(), words.codes.offsets[:-1], words.codes.lengths, width
    )


class Lexicon:
    """Encodes words as 32-bit ids, with a bounded cache to avoid re-encoding the same word."""

    def __init__(
        self,
        encode_words: Callable[[list[bytes]], Iterable[Sequence[int]]],
        capacity: int = 1_000_000,
    ):
        self._translate = encode_words
        self._capacity = capacity
        self._words = self._ids = pa.array([], pa.binary())

    def encode(self, codes: Ragged, vocabulary: pa.Array) -> Ragged:
        """Return the concatenated ids of the words in each sequence of ``vocabulary`` indices."""
        vocab_indices = pc.index_in(self._words, value_set=vocabulary)
        cache_hits = vocab_indices.drop_null().to_numpy()
        cache_misses = np.setdiff1d(
            np.arange(len(vocabulary)), cache_hits, assume_unique=True
        )
        new_words = vocabulary.take(cache_misses)
        encoded = self._translate(new_words.to_numpy(zero_copy_only=False).tolist())
        new_ids = pa.array(
            [struct.pack(f"<{len(ids)}I", *ids) for ids in encoded], pa.binary()
        )
        ids = pa.concat_arrays(
            [self._ids.filter(vocab_indices.is_valid()), new_ids]
        ).take(np.argsort(np.append(cache_hits, cache_misses)))

        if len(self._words) < self._capacity:
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays([self._ids, new_ids])
        else:
            self._words, self._ids = vocabulary, ids
        ids_by_word = Ragged.from_binary(ids.take(codes.values), "<u4")
        return Ragged(ids_by_word.values, ids_by_word.offsets[codes.offsets])
