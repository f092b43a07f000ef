"""Split sequences so that identical windows fall into segments with the same anchor, wherever they occur.

A window's anchor is its minimizer: the fixed-width substring with the smallest hash, or its MinHash under one hash
function (Schleimer, Wilkerson and Aiken, "Winnowing: local algorithms for document fingerprinting", 2003). Consecutive
windows usually share an anchor position, and those that do form a segment.
"""

import numpy as np

from watchfloor.llm.arrays import (
    Ragged,
    span_coverage_mask,
    mix_hashes,
    window_argmin,
    window_hashes,
)
from watchfloor.llm.fingerprints import Records

# Number of windows hashed per block. Bounds memory use on very long texts and keeps each block in the CPU cache.
_HASH_BLOCK = 2**15

_BYTE_HASHES = np.random.PCG64(0).random_raw(256)


def estimate_segment_count(n_symbols: int, window_size: int, anchor_width: int) -> int:
    return 2 * n_symbols // (window_size - anchor_width + 2)


def find_anchored_segments(
    sequences: Ragged, window_size: int, anchor_width: int
) -> Records:
    """Return the ``row``, ``start``, ``length`` and ``anchor`` of each segment in sequences of bytes or 64-bit hashes.

    Windows within a segment are distinct, since each has its anchor at a different offset.
    """
    values = sequences.values
    offsets = sequences.offsets
    is_window_start = span_coverage_mask(
        offsets[:-1],
        np.maximum(offsets[1:] - window_size + 1, offsets[:-1]),
        len(values),
    )
    segment_starts = [np.empty(0, np.intp)]
    anchors = [np.empty(0, np.uint64)]
    prev_anchor_pos = -1
    for block_start in range(0, len(values), _HASH_BLOCK):
        block = values[block_start : block_start + _HASH_BLOCK + window_size - 1]
        hashes = window_hashes(
            _BYTE_HASHES[block] if block.itemsize == 1 else block, anchor_width
        )
        window_starts = np.flatnonzero(
            is_window_start[block_start : block_start + _HASH_BLOCK]
        )
        anchor_positions = np.append(
            prev_anchor_pos,
            block_start
            + window_argmin(hashes, window_size - anchor_width + 1)[window_starts],
        )
        change_indices = np.flatnonzero(np.diff(anchor_positions))
        prev_anchor_pos = anchor_positions[-1]
        segment_starts.append(block_start + window_starts[change_indices])
        anchors.append(hashes[anchor_positions[change_indices + 1] - block_start])

    starts = np.concatenate(segment_starts)
    rows = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(
        np.append(starts, len(values))[1:] + window_size - 1, offsets[rows + 1]
    )
    return {
        "row": rows,
        "start": starts - offsets[rows],
        "length": ends - starts,
        "anchor": mix_hashes(np.concatenate(anchors)),
    }
