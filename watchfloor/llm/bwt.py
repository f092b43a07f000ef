"""Build multi-string Burrows-Wheeler transforms (BWTs) and merge them without re-sorting their suffixes.

A BWT has one row per suffix, in sorted order, and stores the symbol preceding each suffix. A symbol is a byte (or wider
value) plus one, with 0 reserved as the end-of-string sentinel. Sentinels sort before all bytes, and among themselves by
string index, so no common prefix extends past a sentinel and row ``i`` is the empty suffix of string ``i``.
"""

from dataclasses import dataclass

import numpy as np

from watchfloor.llm.arrays import Ragged, alone, run_start_mask

SYMBOL_DTYPE = "<u2"

# Passes up to this prefix length scan all rows, because nearly every block still splits and none can be skipped.
_DENSE_DEPTH = 5


@dataclass(frozen=True)
class MergedTransform:
    """The merged row order of several BWTs, exact up to a given prefix depth."""

    interleave: np.ndarray  # index of each merged row in the concatenated input BWTs
    common_prefixes: (
        np.ndarray
    )  # longest common prefix (LCP) with the previous row, in bytes, capped at the depth
    strings: np.ndarray  # index of each merged row's string across all input BWTs
    lengths: np.ndarray  # length of each merged row's suffix


def transform(strings: Ragged) -> np.ndarray:
    """Compute the BWT of a shard of strings. Each pass re-ranks the tied suffixes by a longer prefix."""
    symbols = np.insert(strings.values.astype(SYMBOL_DTYPE) + 1, strings.offsets[1:], 0)
    ranks = symbols.astype(np.int64) + len(strings)
    ranks[symbols == 0] = np.arange(len(strings))
    rank_bits = (len(symbols) + 2**16).bit_length()
    prefix_length = 1
    tied_suffixes = rows = np.arange(len(symbols))
    while len(tied_suffixes):
        sort_keys = ranks.take(tied_suffixes)
        for key_part in range(1, 63 // rank_bits):
            sort_keys <<= rank_bits
            sort_keys |= ranks[min(key_part * prefix_length, len(ranks) - 1) :].take(
                tied_suffixes, mode="clip"
            )
        order = np.argsort(sort_keys)
        tied_suffixes = tied_suffixes.take(order)
        is_run_start = run_start_mask(sort_keys.take(order))
        ranks[tied_suffixes] = np.maximum.accumulate(rows * is_run_start)
        still_tied = np.flatnonzero(~alone(is_run_start))
        tied_suffixes = tied_suffixes.take(still_tied)
        rows = rows.take(still_tied)
        prefix_length = prefix_length * (63 // rank_bits)
    bwt = np.empty_like(symbols)
    bwt[ranks] = np.roll(symbols, 1)
    return bwt


def last_to_first(bwts: Ragged) -> np.ndarray:
    """Compute the LF mapping, which takes each row to the row in the same BWT whose suffix is one symbol longer."""
    lf_mapping = np.empty(len(bwts.values), np.intp)
    for start, symbols in zip(bwts.offsets, bwts):
        lf_mapping[start:][np.argsort(symbols, kind="stable")] = np.arange(
            start, start + len(symbols)
        )
    return lf_mapping


def merge_transforms(bwts: Ragged, depth: int) -> MergedTransform:
    """Interleave the rows of ``bwts`` by the first ``depth`` bytes of their suffixes.

    Each pass stably sorts the rows of the current interleave by their BWT symbol, which orders the suffixes by one
    more byte (Holt and McMillan, "Merging of multi-string BWTs with applications", 2014). The pass that first
    separates two adjacent rows gives their LCP (Egidi and Manzini, "Lightweight BWT and LCP merging via the Gap
    algorithm", 2017); equal suffixes are never separated. A block of rows with a common prefix can only split if the
    block that maps to it split in the previous pass, so later passes scan only the newly split blocks.
    """
    symbols = bwts.values
    lf_mapping = last_to_first(bwts)
    symbol_order = np.argsort(symbols, kind="stable")
    interleave = lf_mapping.take(symbol_order)
    is_boundary = run_start_mask(symbols.take(symbol_order))
    n_strings = len(symbols) - np.count_nonzero(symbols)
    lcp = (~is_boundary).astype(np.min_scalar_type(depth))
    was_boundary = np.zeros_like(is_boundary)

    for _ in range(1, min(depth, _DENSE_DEPTH)):
        symbol_order = np.argsort(symbols.take(interleave), kind="stable")
        was_boundary = is_boundary.copy()
        interleave[n_strings:] = lf_mapping.take(
            interleave.take(symbol_order[n_strings:])
        )
        is_boundary[n_strings:] |= run_start_mask(
            _assign_block_ids(was_boundary).take(symbol_order[n_strings:])
        )
        lcp += ~is_boundary
    lcp = np.where(is_boundary, lcp, depth)

    sources = _find_split_block_rows(
        was_boundary, np.flatnonzero(is_boundary ^ was_boundary)
    )
    destinations = np.empty(len(symbols), np.int32)
    destinations[symbol_order] = np.arange(len(symbols), dtype=np.int32)
    for prefix_length in range(_DENSE_DEPTH, depth):
        active_rows = interleave.take(sources)
        active_symbols = symbols.take(active_rows)
        active_order = np.argsort(active_symbols, kind="stable")
        targets = np.sort(destinations.take(sources))
        destinations[sources.take(active_order)] = targets
        n_sentinels = len(active_rows) - np.count_nonzero(active_symbols)
        active_order = active_order[n_sentinels:]
        targets = targets[n_sentinels:].astype(np.intp)
        interleave[targets] = lf_mapping.take(active_rows.take(active_order))

        was_boundary = is_boundary.take(targets)
        split_indices = np.flatnonzero(
            run_start_mask(
                _assign_block_ids(is_boundary.take(sources)).take(active_order)
            )
            > was_boundary
        )
        new_boundaries = targets.take(split_indices)
        lcp[new_boundaries], is_boundary[new_boundaries] = prefix_length, True
        sources = targets.take(_find_split_block_rows(was_boundary, split_indices))

    string_ids, suffix_lengths = (
        column.take(interleave)
        for column in _locate_suffixes(symbols, lf_mapping, interleave[:n_strings])
    )
    return MergedTransform(
        interleave, np.minimum(lcp, suffix_lengths), string_ids, suffix_lengths
    )


def _assign_block_ids(is_boundary: np.ndarray) -> np.ndarray:
    return np.cumsum(is_boundary, dtype=np.int32)


def _find_split_block_rows(
    was_boundary: np.ndarray, split_indices: np.ndarray
) -> np.ndarray:
    """Return the row indices of every block that gained a boundary at one of ``split_indices``."""
    block_ids = _assign_block_ids(was_boundary)
    has_split = np.zeros(len(was_boundary) + 1, bool)
    has_split[block_ids.take(split_indices)] = True
    return np.flatnonzero(has_split.take(block_ids))


def _locate_suffixes(
    symbols: np.ndarray, lf_mapping: np.ndarray, end_rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's string index and suffix length by following the LF mapping back from each string's end."""
    string_ids, suffix_lengths = np.empty((2, len(lf_mapping)), np.int32)
    rows = end_rows
    active_ids = np.arange(len(end_rows), dtype=np.int32)
    length = 0
    while len(rows):
        string_ids[rows], suffix_lengths[rows] = active_ids, length
        has_predecessor = symbols.take(rows) != 0
        rows = lf_mapping.take(rows[has_predecessor])
        active_ids = active_ids[has_predecessor]
        length = length + 1
    return string_ids, suffix_lengths
