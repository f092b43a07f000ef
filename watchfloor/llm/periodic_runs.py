"""Detect and collapse periodic runs of words, such as those produced by looping generators and scrapers.

In a text's self-comparison matrix, a word and an earlier occurrence of it form a cell on the diagonal given by their
distance, or lag. A run of period q is a contiguous segment of diagonal q. The scan makes a single pass over the words
and tracks the match length of each active diagonal. A match at that lag increments the length; a mismatch closes the
diagonal, which is reported as a run if it is long enough.

Two exact pruning rules keep the diagonals sparse, so n words cost about n log n cells even if they are all identical:

* A run's diagonal is several times as long as its lag. It is therefore enough to check long lags only at intervals,
  open the diagonals that have matched for a full period, and extend their matches backwards.
* A diagonal is skipped if the match length of a shorter lag has reached its lag, since its period would not be minimal
  (Fine and Wilf, "Uniqueness theorems for periodic functions", 1965).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from watchfloor.llm.arrays import Ragged, span_coverage_mask
from watchfloor.llm.batches import map_column
from watchfloor.llm.words import split_words

PERIODIC_RUNS_SCHEMA = "n_words bigint, runs array<struct<start bigint, period bigint, length bigint>>, collapsed string"


class PeriodicRun(NamedTuple):
    """A maximal periodic span of words, with its minimal period. Word positions are zero-based."""

    start: int
    period: int
    length: int


@dataclass(frozen=True)
class RunRules:
    """Detection thresholds: a run needs at least ``min_words`` words and ``min_repeats`` full periods."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self) -> None:
        if self.min_repeats < 3:
            raise ValueError(
                f"a run has at least three periods, unlike {self.min_repeats}"
            )


def find_periodic_runs(
    text: Column | str = "text", rules: RunRules = RunRules()
) -> Column:
    """Return a ``PERIODIC_RUNS_SCHEMA`` struct with ``runs`` sorted by start and period, and the ``collapsed`` text.

    Words are split on ASCII whitespace and compared exactly. Collapsing removes every word after a run's first period,
    along with its preceding whitespace. Runs may nest and overlap. Text without runs, including null or empty text, is
    returned unchanged.
    """
    return map_column(
        text, partial(_ends_in_tandem_repeat, rules), PERIODIC_RUNS_SCHEMA
    )


def collapse_runs(docs: DataFrame, rules: RunRules = RunRules()) -> DataFrame:
    """Collapse periodic runs in each row's ``text`` independently, preserving duplicate rows and other columns."""
    return docs.withColumn("text", find_periodic_runs("text", rules)["collapsed"])


def scan_diagonals(
    word_ids: np.ndarray, rules: RunRules = RunRules()
) -> Iterator[PeriodicRun]:
    """Scan a text's word IDs in order and yield each run as it ends."""
    sequence, packed = [
        *word_ids.tolist(),
        None,
    ], word_ids.tobytes()  # the None sentinel closes all active diagonals
    unseen_pos = -len(sequence)
    spare_periods = rules.min_repeats - 2
    last_seen: dict[int | None, int] = {}  # word -> most recent position
    gaps: list[int] = []  # per position, the distance to the word's previous occurrence
    match_lengths: dict[int, int] = (
        {}
    )  # active lag -> number of consecutive words that match at that lag

    for pos, word in enumerate(sequence):
        for lag in tuple(match_lengths):
            if sequence[pos - lag] == word:
                match_lengths[lag] += 1
            elif (length := match_lengths.pop(lag) + lag) >= max(
                rules.min_words, rules.min_repeats * lag
            ):
                yield PeriodicRun(pos - length, lag, length)

        lag, last_seen[word] = pos - last_seen.get(word, unseen_pos), pos
        gaps.append(lag)
        max_lag = 2 * (pos & -pos) // spare_periods
        max_pruned_lag = 0
        while lag <= max_lag and 2 * lag <= pos + 1:
            if (
                lag > max_pruned_lag
                and lag not in match_lengths
                and _ends_in_square(packed, word_ids.itemsize, pos + 1, lag)
            ):
                match_lengths[lag] = _match_length(sequence, pos, lag)
            max_pruned_lag = match_lengths.get(lag, max_pruned_lag)
            lag += gaps[pos - lag]


def _ends_in_square(packed: bytes, itemsize: int, stop: int, lag: int) -> bool:
    """Return whether the ``lag`` words before ``stop`` equal the preceding ``lag`` words."""
    middle = (stop - lag) * itemsize
    return packed.endswith(memoryview(packed)[middle : stop * itemsize], 0, middle)


def _match_length(sequence: list, pos: int, lag: int) -> int:
    """Return the length of the match ending at ``pos``, which must already be at least ``lag`` words long."""
    start = pos - lag + 1
    while start > lag and sequence[start - 1] == sequence[start - 1 - lag]:
        start -= 1
    return pos - start + 1


def _ends_in_tandem_repeat(rules: RunRules, texts: pa.Array) -> pa.StructArray:
    words = split_words(texts)
    runs_per_text = [sorted(scan_diagonals(codes, rules)) for codes in words.codes]
    runs = Ragged.from_lengths(
        np.array([run for text_runs in runs_per_text for run in text_runs], np.int64),
        list(map(len, runs_per_text)),
    )
    fields = dict(
        zip(PeriodicRun._fields, runs.values.reshape(-1, len(PeriodicRun._fields)).T)
    )
    prev_word_indices = words.codes.offsets[runs.owners()] + fields["start"] - 1
    drop_starts = words.stops[prev_word_indices + fields["period"]]
    drop_stops = words.stops[prev_word_indices + fields["length"]]
    collapsed = words.texts.where(
        ~span_coverage_mask(drop_starts, drop_stops, len(words.texts.values))
    )
    columns = {
        "n_words": words.codes.lengths,
        "runs": pa.ListArray.from_arrays(
            runs.offsets.astype(np.int32), pa.record_batch(fields).to_struct_array()
        ),
        "collapsed": pc.if_else(
            texts.is_valid(), collapsed.to_binary().view(pa.string()), None
        ),
    }
    return pa.record_batch(columns).to_struct_array()
