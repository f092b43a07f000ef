"""Filter out text that is too repetitive or too random to be prose, based on its compression ratio.

Longer text compresses better, so the acceptable range of zstandard ratios depends on length. The whole document must
fall within its range. Fixed-size chunks are also checked against the range for their own length, which catches
documents whose repetitive and random parts average out.

Noise over a small alphabet, such as random letters or hex, compresses as well as prose up to a few kilobytes.
It is detected by its near-uniform letter frequencies, which no natural language has.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame

from watchfloor.llm.arrays import (
    Ragged,
    alone,
    combine_hashes,
    span_coverage_mask,
    ragged_ranges,
    run_start_mask,
    window_hashes,
)
from watchfloor.llm.batches import map_column
from watchfloor.llm.words import Words, split_words

# Characters that are typical of markup and spam rather than prose.
SYMBOLS = b"#*$%&|<>"

# (length in bytes, min ratio, max ratio) for prose in Latin and other scripts, where the ratio is compressed size over
# original size. It can exceed 1 for very short text because every zstandard frame has a header.
PROSE_BANDS = (
    (32, 0.70, 1.60),
    (128, 0.42, 1.15),
    (512, 0.28, 0.82),
    (2_048, 0.22, 0.70),
    (16_384, 0.17, 0.62),
    (262_144, 0.13, 0.58),
)

# (length in bytes, max ratio) for prose made up almost entirely of single-byte characters.
SINGLE_BYTE_LIMITS = (
    (32, 1.60),
    (128, 1.15),
    (512, 0.82),
    (2_048, 0.64),
    (16_384, 0.52),
    (262_144, 0.49),
)

QUALITY_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, kept boolean, ratio double, n_chunks bigint, n_odd_chunks bigint, reason string"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filter. Words are split on ASCII whitespace."""

    min_words: int = 20
    repeat_width: int = (
        8  # n-gram size; a word is repeated if it is in an n-gram occurring more than once in its text
    )
    max_repeat_percent: int = 30
    bands: tuple[tuple[int, float, float], ...] = (
        PROSE_BANDS  # interpolated over log length
    )
    chunk_bytes: int = 2_048
    max_odd_chunk_percent: int = 30
    level: int = 3
    single_byte_limits: tuple[tuple[int, float], ...] = SINGLE_BYTE_LIMITS
    min_ascii_percent: int = (
        95  # percentage of ASCII bytes required to treat a text as single-byte
    )
    min_coincidence: float = (
        1.1  # index of coincidence: 1 for random letters, about 1.7 for English
    )
    min_letters: int = (
        200  # shorter prose can have near-uniform letter frequencies by chance
    )

    def band(
        self, n_bytes: np.ndarray, is_single_byte: np.ndarray | bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        lengths, min_ratios, max_ratios = np.array(self.bands).T
        single_byte_lengths, single_byte_max_ratios = np.array(
            self.single_byte_limits
        ).T
        log_bytes = np.log(np.maximum(n_bytes, 1))
        ratio_caps = np.where(
            is_single_byte,
            np.interp(log_bytes, np.log(single_byte_lengths), single_byte_max_ratios),
            np.inf,
        )
        min_ratios, max_ratios = (
            np.interp(log_bytes, np.log(lengths), limits)
            for limits in (min_ratios, max_ratios)
        )
        return min_ratios, np.minimum(max_ratios, ratio_caps)


def compute_quality_metrics(
    text: Column | str = "text", rules: QualityRules = QualityRules()
) -> Column:
    """Return a ``QUALITY_METRICS_SCHEMA`` struct computed over the full text.

    ``word_chars`` counts the code points in words, and ``n_dup_lines`` counts non-blank lines that duplicate an earlier
    line. ``base_failed`` flags too few words or too many repeated words. ``reason`` names the first failed rule, and
    is null when ``kept`` is true. Null or empty text has no words and a null ratio, and is rejected.
    """
    return map_column(
        text, partial(_compute_batch_metrics, rules), QUALITY_METRICS_SCHEMA
    )


def filter_by_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Keep each row whose ``text`` passes all rules, preserving duplicate rows and other columns."""
    return docs.where(compute_quality_metrics("text", rules)["kept"])


def _compute_batch_metrics(rules: QualityRules, texts: pa.Array) -> pa.StructArray:
    words = split_words(texts)
    n_words = words.codes.lengths
    n_repeat_words = _count_repeated_ngram_words(words, rules.repeat_width)
    compress = zstandard.ZstdCompressor(
        level=rules.level, write_content_size=False
    ).compress
    n_bytes = words.texts.lengths
    ratios = np.array([len(compress(text)) for text in words.texts]) / np.maximum(
        n_bytes, 1
    )
    byte_counts = np.array(
        [np.bincount(text, minlength=256) for text in words.texts]
    ).reshape(-1, 256)
    is_single_byte = (
        100 * byte_counts[:, :128].sum(axis=1) >= rules.min_ascii_percent * n_bytes
    )
    min_ratios, max_ratios = rules.band(n_bytes, is_single_byte)

    starts = _chunk_starts(words.texts, rules.chunk_bytes)
    compressed_sizes = np.array(
        [
            len(compress(words.texts.values[start : start + rules.chunk_bytes]))
            for start in starts.values
        ]
    )
    min_sizes, max_sizes = (
        rules.chunk_bytes * limit
        for limit in rules.band(rules.chunk_bytes, is_single_byte[starts.owners()])
    )
    n_chunks = starts.lengths
    n_outlier_chunks = starts.where(
        (compressed_sizes < min_sizes) | (compressed_sizes > max_sizes)
    ).lengths

    violations = {
        "too_few_words": n_words < rules.min_words,
        "repeated_words": 100 * n_repeat_words > rules.max_repeat_percent * n_words,
        "repetitive": ratios < min_ratios,
        "incompressible": ratios > max_ratios,
        "odd_chunks": 100 * n_outlier_chunks > rules.max_odd_chunk_percent * n_chunks,
        "random_letters": is_single_byte
        & _has_low_coincidence_index(byte_counts, rules),
    }
    reasons = np.select(list(violations.values()), list(violations), "")
    word_bytes = np.bincount(
        words.codes.owners(), words.stops - words.starts, len(texts)
    ).astype(np.int64)
    columns = {
        "n_words": n_words,
        "word_chars": word_bytes
        - words.texts.where(words.texts.values >> 6 == 0b10).lengths,
        "n_symbols": words.texts.where(
            np.isin(words.texts.values, list(SYMBOLS), kind="sort")
        ).lengths,
        "n_dup_lines": np.array(
            [_count_duplicate_lines(text.tobytes()) for text in words.texts]
        ),
        "n_repeat_words": n_repeat_words,
        "base_failed": violations["too_few_words"] | violations["repeated_words"],
        "kept": reasons == "",
        "ratio": pa.array(ratios, mask=n_bytes == 0),
        "n_chunks": n_chunks,
        "n_odd_chunks": n_outlier_chunks,
        "reason": pa.array(reasons, mask=reasons == ""),
    }
    return pa.record_batch(columns).to_struct_array()


def _chunk_starts(texts: Ragged, size: int) -> Ragged:
    """Return chunk start offsets for texts longer than ``size``. The last chunk may overlap to stay full-sized."""
    n_chunks = np.where(texts.lengths > size, (texts.lengths + size - 1) // size, 0)
    chunk_indices = ragged_ranges(np.zeros_like(n_chunks), n_chunks)
    rows = chunk_indices.owners()
    starts = np.minimum(
        texts.offsets[rows] + chunk_indices.values * size,
        texts.offsets[rows + 1] - size,
    )
    return Ragged(starts, chunk_indices.offsets)


def _has_low_coincidence_index(
    byte_counts: np.ndarray, rules: QualityRules
) -> np.ndarray:
    """Flag texts whose alphanumeric characters are near-uniformly distributed, given each text's byte histogram.

    The index of coincidence is the probability that two such characters match, times the number of distinct ones.
    """
    alnum_counts = byte_counts[
        :, [bytes([code]).isalnum() for code in range(256)]
    ].astype(np.float64)
    total = alnum_counts.sum(axis=1)
    equal_pairs = (alnum_counts * (alnum_counts - 1)).sum(axis=1)
    is_uniform = np.count_nonzero(
        alnum_counts, axis=1
    ) * equal_pairs < rules.min_coincidence * total * (total - 1)
    return is_uniform & (total >= rules.min_letters)


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_ngram_words(words: Words, ngram_size: int) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram occurring more than once in that text."""
    windows = words.codes.windows(ngram_size)
    hashes = combine_hashes(
        window_hashes(words.hashes(), ngram_size)[windows.values],
        windows.owners().view(np.uint64),
    )
    order = np.argsort(hashes)
    repeat_starts = windows.values[order[~alone(run_start_mask(hashes[order]))]]
    return words.codes.where(
        span_coverage_mask(
            repeat_starts, repeat_starts + ngram_size, len(words.codes.values)
        )
    ).lengths
