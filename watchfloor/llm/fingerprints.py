"""Find duplicate fingerprints across a corpus with about one fingerprint per word.

At that density, one Spark row per fingerprint would be several times larger than the text. Instead, the 64-bit hash
range is partitioned into fragments of bounded size, and each chunk of documents sends one row of packed columns to each
fragment. Chunks are pre-aggregated on the map side, so even a hot fingerprint present in a third of the corpus reaches
its fragment only once per chunk. A second shuffle, packed the same way, routes each document's results to one fragment.
"""

import math
from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from watchfloor.llm.arrays import (
    Ragged,
    alone,
    combine_hashes,
    merge_spans,
    run_start_indices,
    run_start_mask,
)
from watchfloor.llm.batches import map_chunks, map_groups, shuffle_partitions
from watchfloor.llm.corpus import KEY_COLUMNS, SPAN_COLUMNS, SPAN_SCHEMA

# Columns of equal length.
Records = dict[str, np.ndarray]

# Records, each with a 64-bit partition key that determines its fragment.
RoutedRecords = tuple[np.ndarray, Records]

# Target number of records per fragment.
RECORDS_PER_FRAGMENT = 1_000_000

# ``tally`` is 0 for a fingerprint that occurs once in its chunk and _MULTIPLE_OWNERS for one that repeats. A positive
# value marks a partial count instead of a fingerprint: the number of fingerprints its owner shares within the chunk.
_COUNT_DTYPES = {"fingerprint": "u4", "owner": "i8", "tally": "i4"}
_MULTIPLE_OWNERS = -1

# A span is _OPEN until it is resolved as a duplicate (_COPY) or as an anchor collision (_RIVAL). A _STAND_IN is a
# placeholder for colliding spans that are already resolved.
_SPAN_DTYPES = {
    "doc_order": "i8",
    "text_hash": "i8",
    "start": "i4",
    "length": "i4",
    "anchor": "u8",
    "digest": "u8",
    "state": "u1",
}
_OPEN, _STAND_IN, _COPY, _RIVAL = range(4)
_POSITION_COLUMNS = (*KEY_COLUMNS, "start")


def count_shared_fingerprints(
    texts: DataFrame, fingerprint_fn: Callable[[pa.Array], Ragged], estimated_count: int
) -> DataFrame:
    """Count the fingerprints each owner in ``texts (owner, text)`` shares with others, as ``(owner, n_shared)``.

    ``fingerprint_fn`` returns the distinct 64-bit fingerprints of each text, about ``estimated_count`` in total. Rows
    with the same owner must have the same text. Owners with no shared fingerprints are omitted. The count is an upper
    bound: fragments compare only 32 bits, and an owner that appears in several chunks may be counted in each.
    """

    def emit_counts(chunk: pa.RecordBatch) -> RoutedRecords:
        deduplicated = chunk.filter(run_start_mask(chunk["owner"].to_numpy()))
        return _count_chunk_fingerprints(
            fingerprint_fn(deduplicated["text"]), deduplicated["owner"].to_numpy()
        )

    sorted_texts = texts.sortWithinPartitions("owner")
    schema = "owner bigint, n_shared bigint"
    return _run_two_stage_shuffle(
        sorted_texts,
        _COUNT_DTYPES,
        estimated_count,
        emit_counts,
        _count_shared_in_fragment,
        _sum_counts_by_owner,
        schema,
    )


def classify_spans(
    texts: DataFrame,
    extract_spans: Callable[[pa.RecordBatch], Records],
    estimated_count: int,
) -> DataFrame:
    """Find duplicates and anchor collisions among the roughly ``estimated_count`` spans of the keyed ``texts``.

    Each text begins at offset ``start`` in its document. ``extract_spans`` returns each span's ``row`` in the chunk,
    its ``start`` in that text, its ``length`` and two hashes. Spans are duplicates if both ``anchor`` and ``digest``
    match, and collide if only ``anchor`` does.

    Returns ``(*SPAN_COLUMNS, anchor, digest, is_copy)``. Rows with ``is_copy`` cover duplicates of earlier spans. The
    other rows are colliding spans, which may still include duplicates. Omitted spans are first occurrences with no
    collision.
    """

    def emit_spans(chunk: pa.RecordBatch) -> RoutedRecords:
        spans = extract_spans(chunk)
        rows = spans.pop("row")
        keys = {name: chunk[name].to_numpy()[rows] for name in KEY_COLUMNS}
        starts = chunk["start"].to_numpy()[rows] + spans["start"]
        spans = _resolve_spans(
            spans | keys | {"start": starts, "state": np.full(len(rows), _OPEN)}
        )
        position_hashes = combine_hashes(
            (spans["doc_order"] + spans["start"]).view(np.uint64),
            spans["text_hash"].view(np.uint64),
        )
        return (
            np.where(spans["state"] >= _COPY, position_hashes, spans["anchor"]),
            spans,
        )

    schema = f"{SPAN_SCHEMA}, anchor bigint, digest bigint, is_copy boolean"
    sorted_texts = texts.sortWithinPartitions(*texts.columns)
    return _run_two_stage_shuffle(
        sorted_texts,
        _SPAN_DTYPES,
        estimated_count,
        emit_spans,
        _resolve_fragment_spans,
        _spans_to_table,
        schema,
    )


def _run_two_stage_shuffle(
    df: DataFrame,
    dtypes: Mapping[str, str],
    estimated_count: int,
    map_fn: Callable[[pa.RecordBatch], RoutedRecords],
    reduce_fn: Callable[[Records], RoutedRecords],
    finalize_fn: Callable[[Records], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``map_fn`` per chunk, shuffle, apply ``reduce_fn`` per fragment, shuffle again, and apply ``finalize_fn``.

    A chunk's output depends on which rows it contains. ``df`` must therefore be sorted within partitions, or a task
    retried after executor loss might produce different shuffle output.
    """
    n_partitions = shuffle_partitions(df)
    n_fragments = n_partitions * max(
        1, math.ceil(estimated_count / RECORDS_PER_FRAGMENT / n_partitions)
    )

    def pack(partition_keys: np.ndarray, records: Records) -> pa.RecordBatch:
        fragments = ((partition_keys >> 32) * n_fragments >> 32).astype(
            np.min_scalar_type(n_fragments)
        )
        order = np.argsort(fragments, kind="stable")
        starts = np.flatnonzero(run_start_mask(fragments[order]))
        offsets = np.append(starts, len(order))
        columns = {
            name: Ragged(records[name].astype(dtypes[name])[order], offsets).to_binary()
            for name in dtypes
        }
        return pa.record_batch(
            {"fragment": fragments[order[starts]].astype(np.int32), **columns}
        )

    def unpack(fragment: pa.Table) -> Records:
        return {
            name: Ragged.from_binary(fragment[name], dtype).values
            for name, dtype in dtypes.items()
        }

    packed_schema = ", ".join(["fragment int", *(f"{name} binary" for name in dtypes)])
    mapped = map_chunks(df, lambda chunk: pack(*map_fn(chunk)), packed_schema)
    reduced = map_groups(
        mapped,
        "fragment",
        lambda fragment: pa.table(pack(*reduce_fn(unpack(fragment)))),
        packed_schema,
    )
    return map_groups(
        reduced, "fragment", lambda fragment: finalize_fn(unpack(fragment)), schema
    )


def _count_chunk_fingerprints(
    fingerprints: Ragged, owners: np.ndarray
) -> RoutedRecords:
    order = np.argsort(fingerprints.values)
    is_run_start = run_start_mask(fingerprints.values[order])
    is_singleton = np.empty(len(order), bool)
    is_singleton[order] = alone(is_run_start)
    singletons = fingerprints.where(is_singleton)
    repeated = fingerprints.values[order[is_run_start & ~alone(is_run_start)]]
    shared_counts = fingerprints.lengths - singletons.lengths
    sharing_owners = owners[shared_counts > 0]
    records = _concat_records(
        {
            "fingerprint": singletons.values,
            "owner": owners[singletons.owners()],
            "tally": np.zeros(len(singletons.values), int),
        },
        {
            "fingerprint": repeated,
            "owner": np.zeros(len(repeated), int),
            "tally": np.full(len(repeated), _MULTIPLE_OWNERS),
        },
        {
            "fingerprint": sharing_owners.view(np.uint64),
            "owner": sharing_owners,
            "tally": shared_counts[shared_counts > 0],
        },
    )
    return records["fingerprint"], records


def _count_shared_in_fragment(records: Records) -> RoutedRecords:
    partial_counts = _take_rows(records, records["tally"] > 0)
    occurrences = _take_rows(records, records["tally"] <= 0)
    occurrences = _take_rows(occurrences, np.argsort(occurrences["fingerprint"]))
    run_starts = run_start_indices(run_start_mask(occurrences["fingerprint"]))
    is_multi_owner = occurrences["tally"] == _MULTIPLE_OWNERS
    is_shared = np.zeros(len(run_starts), bool)
    is_shared[
        run_starts[
            is_multi_owner | (occurrences["owner"] != occurrences["owner"][run_starts])
        ]
    ] = True
    owners, counts = np.unique(
        occurrences["owner"][is_shared[run_starts] & ~is_multi_owner],
        return_counts=True,
    )
    owner_counts = _concat_records(
        partial_counts,
        {
            "fingerprint": np.zeros(len(owners), np.uint32),
            "owner": owners,
            "tally": counts,
        },
    )
    return owner_counts["owner"].view(np.uint64), owner_counts


def _sum_counts_by_owner(records: Records) -> pa.Table:
    owners, owner_indices = np.unique(records["owner"], return_inverse=True)
    return pa.table(
        {
            "owner": owners,
            "n_shared": np.bincount(owner_indices, records["tally"]).astype(np.int64),
        }
    )


def _resolve_spans(spans: Records) -> Records:
    """Mark duplicates and anchor collisions among open spans, leaving one open span or placeholder per anchor."""
    anchor_order = np.argsort(spans["anchor"])
    has_unique_anchor = np.empty(len(anchor_order), bool)
    has_unique_anchor[anchor_order] = alone(
        run_start_mask(spans["anchor"][anchor_order])
    )
    candidates = _deduplicate_records(
        _take_rows(spans, ~has_unique_anchor), "anchor", "digest", *_POSITION_COLUMNS
    )

    is_first = run_start_mask(candidates["anchor"], candidates["digest"])
    duplicates = _merge_span_records(
        _take_rows(candidates, ~is_first & (candidates["state"] == _OPEN))
    )
    first_spans = _take_rows(candidates, is_first)
    is_new_anchor = run_start_mask(first_spans["anchor"])
    has_collision = ~alone(is_new_anchor)
    collisions = _take_rows(
        first_spans, has_collision & (first_spans["state"] == _OPEN)
    )
    placeholders = _take_rows(first_spans, has_collision & is_new_anchor)
    duplicates["state"][:], collisions["state"][:] = _COPY, _RIVAL
    placeholders["state"][:], placeholders["digest"][:] = _STAND_IN, 0
    return _concat_records(
        _take_rows(spans, has_unique_anchor),
        _take_rows(first_spans, ~has_collision),
        placeholders,
        duplicates,
        collisions,
    )


def _resolve_fragment_spans(spans: Records) -> RoutedRecords:
    classified = _resolve_spans(_take_rows(spans, spans["state"] < _COPY))
    resolved = _concat_records(
        _take_rows(spans, spans["state"] >= _COPY),
        _take_rows(classified, classified["state"] >= _COPY),
    )
    return (
        combine_hashes(*(resolved[name].view(np.uint64) for name in KEY_COLUMNS)),
        resolved,
    )


def _spans_to_table(settled: Records) -> pa.Table:
    is_copy = settled["state"] == _COPY
    spans = _concat_records(
        _merge_span_records(_take_rows(settled, is_copy)),
        _deduplicate_records(
            _take_rows(settled, ~is_copy), *_POSITION_COLUMNS, "anchor"
        ),
    )
    span_columns = {
        name: spans[name].astype(_SPAN_DTYPES[name]) for name in SPAN_COLUMNS
    }
    hash_columns = {name: spans[name].view(np.int64) for name in ("anchor", "digest")}
    return pa.table(span_columns | hash_columns | {"is_copy": spans["state"] == _COPY})


def _merge_span_records(spans: Records) -> Records:
    """Merge overlapping or adjacent spans within each document. The hash columns are set to zero."""
    spans = _take_rows(spans, np.lexsort([spans[name] for name in KEY_COLUMNS]))
    doc_indices = run_start_indices(
        run_start_mask(*(spans[name] for name in KEY_COLUMNS))
    )
    rows, starts, lengths = merge_spans(doc_indices, spans["start"], spans["length"])
    zero_hashes = np.zeros(len(rows), np.uint64)
    return _take_rows(spans, rows) | {
        "start": starts,
        "length": lengths,
        "anchor": zero_hashes,
        "digest": zero_hashes,
    }


def _deduplicate_records(records: Records, *key_columns: str) -> Records:
    """Return one record per distinct value of ``key_columns``, sorted by those columns."""
    order = np.lexsort([records[name] for name in reversed(key_columns)])
    return _take_rows(
        records, order[run_start_mask(*(records[name][order] for name in key_columns))]
    )


def _take_rows(records: Records, rows: np.ndarray) -> Records:
    return {name: column[rows] for name, column in records.items()}


def _concat_records(*parts: Records) -> Records:
    return {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}
