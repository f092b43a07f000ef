"""Vectorised term extraction and hashing for classifier features."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from watchfloor.llm.arrays import Ragged, ragged_ranges, mix_hashes

_SIGN, _LETTER, _SPACE = range(3)


@dataclass(frozen=True)
class Terms:
    """The terms in a batch of texts: runs of alphanumeric characters and runs of other non-whitespace characters."""

    starts: Ragged  # start character offset of each term, grouped by text
    lengths: np.ndarray
    is_word: np.ndarray
    sums: (
        np.ndarray
    )  # prefix sums of the hashes of (character, position within its run)

    def words(self) -> "Terms":
        return Terms(
            self.starts.where(self.is_word),
            self.lengths[self.is_word],
            self.is_word[self.is_word],
            self.sums,
        )

    def hashes(self, max_length: int | None = None) -> Ragged:
        """Return a 32-bit hash of each term, or of its first ``max_length`` characters, grouped by text."""
        stops = self.starts.values + (
            self.lengths if max_length is None else np.minimum(self.lengths, max_length)
        )
        return Ragged(
            self.sums[stops] - self.sums[self.starts.values], self.starts.offsets
        )


def split_terms(column: pa.Array, normalise: Callable[[str], str] = str) -> Terms:
    """Apply ``normalise`` to each text and split it into terms. Null text yields no terms."""
    texts = [
        normalise(text.tobytes().decode(errors="replace"))
        for text in Ragged.from_binary(column)
    ]
    code_points = Ragged.from_lengths(
        np.frombuffer("".join(texts).encode("utf-32-le"), "<u4"), list(map(len, texts))
    )
    alphabet = np.arange(code_points.values.max(initial=0) + 1, dtype=np.uint32).view(
        "U1"
    )
    class_lookup = np.select(
        [np.char.isalnum(alphabet), np.char.isspace(alphabet)], [_LETTER, _SPACE], _SIGN
    )
    char_classes = class_lookup.astype(np.uint8).take(code_points.values)

    is_boundary = np.ones(len(char_classes) + 1, bool)
    is_boundary[1:-1] = char_classes[1:] != char_classes[:-1]
    is_boundary[code_points.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    starts = boundaries[:-1]
    lengths = np.diff(boundaries)
    positions = ragged_ranges(np.ones_like(lengths), lengths).values.view(np.uint64)
    prefix_sums = np.zeros(len(char_classes) + 1, np.uint32)
    np.cumsum(
        mix_hashes(mix_hashes(positions << 21 | code_points.values)).astype(np.uint32),
        out=prefix_sums[1:],
    )

    term_indices = np.flatnonzero(char_classes[starts] != _SPACE)
    starts = starts[term_indices]
    lengths = lengths[term_indices]
    return Terms(
        Ragged(starts, np.searchsorted(starts, code_points.offsets)),
        lengths,
        char_classes[starts] == _LETTER,
        prefix_sums,
    )
