"""Learn word vectors by random indexing (Sahlgren, "An introduction to random indexing", 2005).

Each token has a fixed, sparse index vector with a few random +1 or -1 entries. Its word vector is the sum of its
neighbours' index vectors over the whole corpus, so tokens with similar contexts get similar vectors. Tokens are hashed
to a fixed number of rows, which bounds the table size regardless of the vocabulary. The sums are integers, so they do
not depend on the order in which tasks finish.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from watchfloor.llm.arrays import Ragged
from watchfloor.llm.batches import iter_chunks, shuffle_partitions
from watchfloor.llm.terms import split_terms

# Each task splits its partial sums into this many bands (row ranges), which are aggregated in parallel.
_NUM_BANDS = 256

# ``rows`` indexes a band's non-zero rows, and ``sums`` holds their values in the smallest integer ``type`` that fits.
_PARTIAL_SUMS_SCHEMA = "band int, rows binary, type string, sums binary"

# Maximum number of token vectors pooled at a time.
_POOLING_BLOCK = 2**12


@dataclass(frozen=True)
class RandomIndexing:
    """Settings for an embedding table of shape ``(rows, dimensions)``. ``rows`` must be a multiple of 256."""

    rows: int = 2**16
    dimensions: int = 64
    signs: int = (
        2  # non-zero entries per index vector; a token has separate vectors for left and right context
    )


def hash_tokens(texts: pa.Array) -> Ragged:
    """Hash the words and symbol runs in each text. Case is preserved, since all-caps text is a useful signal."""
    return split_terms(texts).hashes()


def learn_word_vectors(
    docs: DataFrame, indexing: RandomIndexing = RandomIndexing()
) -> np.ndarray:
    """Learn a unit vector per token hash bucket from the full ``text`` of all ``docs``. Unused buckets are all zeros.

    Partial sums are aggregated in two stages. The first spreads the work over all shuffle partitions, salting the band
    key when there are more partitions than bands. The second merges the salted results for each band.
    """
    n_partitions = shuffle_partitions(docs)
    merge_sums = partial(_sum_bands, indexing)
    salted_band = expr(
        f"band + {_NUM_BANDS} * pmod(hash(sums), {math.ceil(n_partitions / _NUM_BANDS)})"
    )
    task_sums = docs.select("text").mapInArrow(
        partial(_sum_contexts, indexing), _PARTIAL_SUMS_SCHEMA
    )
    salted_sums = task_sums.repartitionById(n_partitions, salted_band).mapInArrow(
        merge_sums, _PARTIAL_SUMS_SCHEMA
    )
    band_sums = salted_sums.repartition("band").mapInArrow(
        merge_sums, _PARTIAL_SUMS_SCHEMA
    )
    sums = np.zeros(
        (_NUM_BANDS, indexing.rows // _NUM_BANDS, indexing.dimensions), np.float32
    )
    for record in band_sums.collect():  # at most _NUM_BANDS rows
        _accumulate_partial_sums(sums[record.band], record.asDict())
    vectors = sums.reshape(indexing.rows, indexing.dimensions)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def pool_token_vectors(vectors: np.ndarray, tokens: Ragged) -> np.ndarray:
    """Pool each text's token vectors into one row: mean, standard deviation and similarity of adjacent tokens."""
    dimensions = vectors.shape[1]
    totals = np.zeros((len(tokens), 2 * dimensions + 1))
    for total, rows in zip(
        totals, Ragged(tokens.values % len(vectors), tokens.offsets)
    ):
        for start in range(0, len(rows), _POOLING_BLOCK):
            block_with_overlap = vectors.take(
                rows[start : start + _POOLING_BLOCK + 1], axis=0
            )
            block = block_with_overlap[:_POOLING_BLOCK]
            total[:dimensions] += np.einsum("ij->j", block)
            total[dimensions:-1] += np.einsum("ij,ij->j", block, block)
            total[-1] += np.einsum(
                "ij,ij->", block_with_overlap[:-1], block_with_overlap[1:]
            )
    means, mean_squares, similarity = np.split(
        totals / np.maximum(tokens.lengths, 1)[:, None], [dimensions, -1], axis=1
    )
    return np.hstack(
        [means, np.sqrt(np.maximum(mean_squares - means**2, 0)), similarity]
    ).astype(np.float32)


def _sum_contexts(
    indexing: RandomIndexing, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    random_bits = np.random.PCG64(0).random_raw((2, indexing.signs, indexing.rows))
    dim_indices = (random_bits >> 1) % indexing.dimensions
    signs = np.where(random_bits & 1, 1, -1)
    dim_indices = dim_indices.astype(np.int32)
    sums = np.zeros(indexing.rows * indexing.dimensions, np.int64)
    for chunk in iter_chunks(batches):
        tokens = hash_tokens(chunk["text"])
        rows = (tokens.values % indexing.rows).astype(np.intp)
        pair_starts = tokens.windows(2).values
        for side, (token, neighbour) in enumerate(
            [
                (rows[pair_starts], rows[pair_starts + 1]),
                (rows[pair_starts + 1], rows[pair_starts]),
            ]
        ):
            for dim_index, sign in zip(dim_indices[side], signs[side]):
                np.add.at(
                    sums,
                    token * indexing.dimensions + dim_index[neighbour],
                    sign[neighbour],
                )
    yield from _serialise_partial_sums(
        enumerate(sums.reshape(_NUM_BANDS, -1, indexing.dimensions))
    )


def _sum_bands(
    indexing: RandomIndexing, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(
        partial(np.zeros, (indexing.rows // _NUM_BANDS, indexing.dimensions), np.int64)
    )
    for batch in batches:
        for record in batch.to_pylist():
            _accumulate_partial_sums(totals[record["band"]], record)
    yield from _serialise_partial_sums(totals.items())


def _serialise_partial_sums(
    bands: Iterable[tuple[int, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    for band, sums in bands:
        rows = np.flatnonzero(sums.any(axis=1)).astype(np.int32)
        if len(rows):
            downcast_sums = sums[rows].astype(
                np.min_scalar_type(-np.abs(sums).max() - 1)
            )
            serialised = {
                "rows": [rows.tobytes()],
                "type": [downcast_sums.dtype.str],
                "sums": [downcast_sums.tobytes()],
            }
            yield pa.record_batch({"band": pa.array([band], pa.int32()), **serialised})


def _accumulate_partial_sums(total: np.ndarray, record: Mapping) -> None:
    rows = np.frombuffer(record["rows"], np.int32)
    total[rows] += np.frombuffer(record["sums"], record["type"]).reshape(len(rows), -1)
