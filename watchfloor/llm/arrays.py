"""NumPy helpers for ragged arrays: variable-length sequences stored contiguously in one flat array."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The odd 64-bit multiplier used in Fibonacci hashing.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which sequence ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def from_rows(cls, matrix: np.ndarray) -> "Ragged":
        return cls(matrix.ravel(), matrix.shape[1] * np.arange(len(matrix) + 1))

    @classmethod
    def from_binary(
        cls, column: pa.Array | pa.ChunkedArray, dtype: str = "u1"
    ) -> "Ragged":
        """View a string or binary column as packed ``dtype`` values. Nulls become empty sequences."""
        array = (
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        filled = array.cast(pa.large_binary()).fill_null(b"")
        _, offset_buffer, data = filled.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(filled) + 1, 8 * filled.offset
        )
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the sequence that each value belongs to."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter each sequence to the values where ``mask`` is true."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def take(self, indices: np.ndarray) -> "Ragged":
        """Select the sequences at the given indices."""
        positions = ragged_ranges(
            self.offsets[indices], self.offsets[indices + 1] - self.offsets[indices]
        )
        return Ragged(self.values[positions.values], positions.offsets)

    def windows(self, width: int) -> "Ragged":
        """Return the start positions in ``values`` of each sequence's full sliding windows of size ``width``."""
        return ragged_ranges(self.offsets[:-1], np.maximum(self.lengths - width + 1, 0))

    def distinct(self) -> "Ragged":
        """Deduplicate each sequence and sort it in ascending order."""
        return self.counted()[0]

    def counted(self) -> tuple["Ragged", np.ndarray]:
        """Return the :meth:`distinct` values and the count of each within its sequence."""
        sorted_sequences = Ragged(self.values.copy(), self.offsets)
        for sequence in sorted_sequences:
            sequence.sort()
        first_indices = np.flatnonzero(
            run_start_mask(sorted_sequences.values, sorted_sequences.owners())
        )
        counts = np.diff(first_indices, append=len(sorted_sequences.values))
        return (
            Ragged(
                sorted_sequences.values[first_indices],
                np.searchsorted(first_indices, self.offsets),
            ),
            counts,
        )

    def to_binary(self) -> pa.Array:
        offsets = pa.py_buffer(self.offsets.astype(np.int64) * self.values.itemsize)
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, offsets, data]
        ).cast(pa.binary())

    def to_list(self) -> pa.Array:
        """Convert to an Arrow list array. Spark has no unsigned integers, so values are reinterpreted as signed."""
        return pa.ListArray.from_arrays(
            self.offsets.astype(np.int32), self.values.view(f"i{self.values.itemsize}")
        )


def ragged_ranges(starts: np.ndarray, lengths: np.ndarray) -> Ragged:
    """Build one range of consecutive integers for each start and length."""
    offsets = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
    return Ragged(
        np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths), offsets
    )


def iter_byte_slices(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> Iterator[bytes]:
    """Yield the bytes of ``data[start:stop]`` for each start and stop."""
    buffer, itemsize = data.tobytes(), data.itemsize
    return (
        buffer[start:stop]
        for start, stop in zip(
            (starts * itemsize).tolist(), (stops * itemsize).tolist()
        )
    )


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one in any of ``columns``."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def alone(is_run_start: np.ndarray) -> np.ndarray:
    """Given a :func:`run_start_mask`, return a mask of the rows in runs of length one."""
    return is_run_start & np.roll(is_run_start, -1)


def run_start_indices(is_run_start: np.ndarray) -> np.ndarray:
    """Given a :func:`run_start_mask`, return the start index of each row's run."""
    return np.flatnonzero(is_run_start)[np.cumsum(is_run_start) - 1]


def merge_spans(
    sequence_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent spans per sequence and return sorted ``(sequence_ids, starts, lengths)``."""
    packed_starts = (sequence_ids << 32) + starts
    merged_starts, merged_stops = _merge_intervals(
        packed_starts, packed_starts + lengths
    )
    return merged_starts >> 32, merged_starts & 0xFFFFFFFF, merged_stops - merged_starts


def span_coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` that is true at positions covered by any of the half-open spans."""
    edges = np.column_stack(_merge_intervals(starts, stops)).ravel()
    return np.repeat(
        np.arange(len(edges) + 1) % 2 == 1, np.diff(edges, prepend=0, append=size)
    )


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective mixing function that spreads even small hashes over the full 64-bit range."""
    mixed = hashes * _MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return mixed


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of hashes into one 64-bit hash."""
    mixed = mix_hashes(first)
    mixed += second
    return mixed


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive ``hashes``."""
    for step in _doubling_steps(width):
        hashes = combine_hashes(hashes[:-step], hashes[step:])
    return hashes


def window_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index in ``hashes`` of each sliding window's leftmost minimum, comparing only the upper 32 bits."""
    packed = hashes & np.uint64(0xFFFFFFFF00000000)
    packed |= np.arange(len(hashes), dtype=np.uint64)
    for step in _doubling_steps(width):
        packed = np.minimum(packed[:-step], packed[step:])
    return (packed & np.uint64(0xFFFFFFFF)).view(np.int64)


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts that grow a window from size 1 to ``width`` by combining it with a shifted copy."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        yield step
        current_width += step


def _merge_intervals(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    starts, stops = np.sort(starts), np.sort(stops)
    is_new_interval = np.ones(len(starts), bool)
    is_new_interval[1:] = starts[1:] > stops[:-1]
    return starts[is_new_interval], stops[np.roll(is_new_interval, -1)]
