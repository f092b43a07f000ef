"""Exact substring deduplication: remove every byte covered by a long substring that also starts earlier in the corpus.

Repeated substrings are intervals of the sorted suffix order in which adjacent suffixes share a prefix of at least
``min_bytes``. That order is built by merging the Burrows-Wheeler transforms (BWTs) of shards. To keep each merge within
one task, the corpus is first partitioned by content:

1. Each window of ``min_bytes`` has an anchor: its minimum-hash substring of a third of that length. Identical windows
   have identical anchors. Consecutive windows with the same anchor form a segment.
2. Exact duplicate documents are collapsed. A segment with a unique anchor cannot contain a repeat.
3. Every other anchor gets a partition key (``home``) identifying a region of one of the documents that contain it. The
   segments of a long repeat usually share a key and are coalesced. Segments are bucketed by key, and each bucket's
   shards are transformed in separate tasks, then merged.
4. Skewed keys are salted across several buckets. Each bucket emits its earliest occurrence of each window, and these go
   through the same steps again, anchored by their full content, until no key needs salting.
"""

import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from watchfloor.functions.sql import to_columns
from watchfloor.llm import bwt
from watchfloor.llm.arrays import (
    Ragged,
    alone,
    combine_hashes,
    span_coverage_mask,
    merge_spans,
    ragged_ranges,
    run_start_indices,
    run_start_mask,
    iter_byte_slices,
)
from watchfloor.llm.batches import map_chunks, map_groups
from watchfloor.llm.corpus import (
    KEY_COLUMNS,
    SPAN_COLUMNS,
    SPAN_SCHEMA,
    select_with_doc_key,
    count_text_bytes,
    flatten_spans,
    with_spans,
)
from watchfloor.llm.fingerprints import Records, classify_spans
from watchfloor.llm.scratch import Materializer, scratch_tables
from watchfloor.llm.segments import find_anchored_segments, estimate_segment_count
from watchfloor.operators.joins import lookup_join, narrow
from watchfloor.session import stage

# Number of disjoint alphabets used to encode a bucket's segment groups. Suffixes of unrelated groups then differ in
# their first symbol, which avoids most refinement steps in the merge.
_ALPHABETS = 255

# In periodic text, one anchor can persist indefinitely. Its segments are split at every multiple of this many bytes.
_SEGMENT_STRIDE = 256

# A salted group has capacity for at least this many occurrences of each window in its key's region, and emits one.
_FAN_IN = 8


def find_repeated_spans(
    docs: DataFrame, min_bytes: int = 100, merge_bytes: int = 2**19, shards: int = 4
) -> DataFrame:
    """Return UTF-8 byte spans ``(*KEY_COLUMNS, start, length)`` covering exactly the windows that also occur earlier.

    Occurrences are ordered by document, as defined in :mod:`~watchfloor.llm.corpus`, then by offset. Spans may overlap.
    Spans with ``is_copy`` belong to an exact duplicate document; all others come from a merge's repeated intervals.
    Each merge combines ``shards`` transforms totalling about ``merge_bytes``. Neither parameter affects coverage.
    """
    texts = select_with_doc_key(docs, "0 AS start", "text")
    span_dfs = []
    pending_texts = texts
    anchor_bytes = (min_bytes + 2) // 3
    with scratch_tables(docs.sparkSession) as materialize:
        while True:
            expected_segments = estimate_segment_count(
                count_text_bytes(pending_texts), min_bytes, anchor_bytes
            )
            candidates = materialize(
                classify_spans(
                    pending_texts,
                    partial(_extract_segments, min_bytes, anchor_bytes),
                    expected_segments,
                ).drop("digest")
            )
            groups = _group_by_anchor_bucket(
                candidates.where("NOT is_copy"),
                min_bytes,
                merge_bytes // 2,
                materialize,
            )
            merged = materialize(
                _merge_buckets(
                    materialize(_with_span_text(texts, groups, min_bytes)),
                    min_bytes,
                    merge_bytes,
                    shards,
                )
            )
            span_dfs.append(
                candidates.where("is_copy").select(*SPAN_COLUMNS, "is_copy")
            )
            span_dfs.append(
                merged.where("is_repeat").selectExpr(*SPAN_COLUMNS, "false AS is_copy")
            )
            pending_spans = merged.where("NOT is_repeat").select(*SPAN_COLUMNS)
            if pending_spans.isEmpty():
                return stage(reduce(DataFrame.union, span_dfs))
            texts = narrow(texts, pending_spans, KEY_COLUMNS)
            pending_texts, anchor_bytes = (
                materialize(_with_span_text(texts, pending_spans, min_bytes)),
                min_bytes,
            )


def remove_repeated_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove the ``spans`` returned by :func:`find_repeated_spans` from ``docs (doc_id, text)``.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``removed`` (the merged spans as ``start`` and ``stop``)
    and ``kept``, which is binary because a span may end inside a character. Null text is treated as empty, other
    columns are ignored, rows with the same ID and text get the same result, and empty input gives an empty result.
    """
    docs_with_spans = with_spans(
        select_with_doc_key(docs, "bigint(doc_id) AS doc_id", "text"), spans
    )
    schema = "doc_id bigint, n_bytes bigint, removed array<struct<start bigint, stop bigint>>, kept binary"
    return map_chunks(docs_with_spans, _remove_byte_spans, schema)


def _group_by_anchor_bucket(
    segments: DataFrame,
    min_bytes: int,
    target_group_bytes: int,
    materialize: Materializer,
) -> DataFrame:
    """Assign each segment a ``group`` from its anchor's partition key, salting keys over ``target_group_bytes``."""
    region_bytes = max(target_group_bytes // (_FAN_IN * min_bytes), 1)
    partition_key_expr = (
        f"min(shiftright(text_hash, 1) + start DIV {region_bytes}) AS home"
    )
    anchors = materialize(
        segments.groupBy("anchor").agg(
            *to_columns(partition_key_expr, "sum(length) AS weight")
        )
    )
    salt_counts = anchors.groupBy("home").agg(
        expr(f"ceil(sum(weight) / {_FAN_IN * region_bytes * min_bytes}) AS shares")
    )
    group_expr = (
        "xxhash64(home, pmod(hash(doc_order, text_hash, stretch), shares)) AS group"
    )
    return (
        lookup_join(
            segments,
            lookup_join(anchors, salt_counts.where("shares > 1"), ["home"]),
            ["anchor"],
        )
        .selectExpr(
            "*",
            f"start DIV {_FAN_IN * region_bytes} AS stretch",
            "shares IS NOT NULL AS is_share",
        )
        .selectExpr(*SPAN_COLUMNS, "stretch", "is_share", group_expr)
    )


def _with_span_text(texts: DataFrame, spans: DataFrame, min_bytes: int) -> DataFrame:
    """Add each span's bytes as ``text``, merging spans whose windows are consecutive and whose other columns match."""
    schema = f"{spans.schema.toDDL()}, text binary"
    return map_chunks(
        with_spans(texts, spans, "inner"), partial(_read_spans, min_bytes - 1), schema
    )


def _merge_buckets(
    segments: DataFrame, min_bytes: int, merge_bytes: int, shards: int
) -> DataFrame:
    n_bytes = segments.selectExpr("coalesce(sum(length), 1)").first()[0]
    bucket_expr = f"pmod(group, {math.ceil(n_bytes / merge_bytes)})"
    shard_expr = f"int({bucket_expr} * {shards} + pmod(hash(doc_order, start), {shards})) AS shard"
    transforms = map_groups(
        segments.selectExpr(
            shard_expr,
            f"pmod(hash(group), {_ALPHABETS}) AS alphabet",
            *SPAN_COLUMNS,
            "is_share",
            "text",
        ),
        "shard",
        partial(_transform_shard, shards),
        f"bucket int, transform binary, segments array<struct<{SPAN_SCHEMA}, is_share boolean>>",
    )
    return map_groups(
        transforms,
        "bucket",
        partial(_classify_windows, min_bytes),
        f"{SPAN_SCHEMA}, is_repeat boolean",
    )


def _extract_segments(
    min_bytes: int, anchor_bytes: int, chunk: pa.RecordBatch
) -> Records:
    """Extract a chunk's segments. Digests match only for segments at the same position in identical documents."""
    segments = find_anchored_segments(
        Ragged.from_binary(chunk["text"]), min_bytes, anchor_bytes
    )
    # Merge consecutive segments with the same anchor. Keep the first separate so the anchor is still seen as repeated.
    is_new_anchor = run_start_mask(segments["row"], segments["anchor"])
    is_first = (
        is_new_anchor
        | np.roll(is_new_anchor, 1)
        | run_start_mask(segments["start"] // _SEGMENT_STRIDE)
    )
    rows, starts, anchors = (
        segments[name][is_first] for name in ("row", "start", "anchor")
    )
    lengths = (segments["start"] + segments["length"])[np.roll(is_first, -1)] - starts
    packed_spans = ((chunk["start"].to_numpy()[rows] + starts) << 32) + lengths
    digests = combine_hashes(
        chunk["text_hash"].to_numpy()[rows].view(np.uint64),
        packed_spans.view(np.uint64),
    )
    return {
        "row": rows,
        "start": starts,
        "length": lengths,
        "anchor": anchors,
        "digest": digests,
    }


def _read_spans(overlap: int, chunk: pa.RecordBatch) -> pa.RecordBatch:
    unique_docs = chunk.filter(
        run_start_mask(*(chunk[name].to_numpy() for name in KEY_COLUMNS))
    )
    texts = Ragged.from_binary(unique_docs["text"])
    rows, spans = flatten_spans(unique_docs["spans"])
    group_keys = [
        rows,
        *(column for name, column in spans.items() if name not in SPAN_COLUMNS),
    ]
    order = np.lexsort(group_keys[::-1])
    group_ids = run_start_indices(
        run_start_mask(*(column[order] for column in group_keys))
    )
    group_starts, starts, n_windows = merge_spans(
        group_ids, spans["start"][order], spans["length"][order] - overlap
    )
    rows, merged = rows[order[group_starts]], {
        "start": starts,
        "length": n_windows + overlap,
    }
    spans = {
        name: merged.get(name, column[order[group_starts]]).astype(column.dtype)
        for name, column in spans.items()
    }

    starts = texts.offsets[rows] + spans["start"]
    contents = iter_byte_slices(texts.values, starts, starts + spans["length"])
    keys = {name: unique_docs[name].take(rows) for name in KEY_COLUMNS}
    return pa.record_batch(keys | spans | {"text": pa.array(contents, pa.binary())})


def _transform_shard(shards: int, shard: pa.Table) -> pa.Table:
    texts = Ragged.from_binary(shard["text"])
    symbols = (
        np.repeat(
            shard["alphabet"].to_numpy().astype(bwt.SYMBOL_DTYPE) << 8, texts.lengths
        )
        + texts.values
    )
    segments = (
        shard.select([*SPAN_COLUMNS, "is_share"]).to_struct_array().combine_chunks()
    )
    return pa.table(
        {
            "bucket": pa.array([shard["shard"][0].as_py() // shards], pa.int32()),
            "transform": [bwt.transform(Ragged(symbols, texts.offsets)).tobytes()],
            "segments": pa.ListArray.from_arrays([0, len(segments)], segments),
        }
    )


def _classify_windows(min_bytes: int, bucket: pa.Table) -> pa.Table:
    """Merge a bucket's BWTs and return spans covering all but the earliest window of each repeated interval.

    Spans with ``is_repeat`` false cover the remaining windows of salted groups, which may still have an earlier
    occurrence in another bucket.
    """
    transforms = Ragged.from_binary(bucket["transform"], bwt.SYMBOL_DTYPE)
    _, segments = flatten_spans(bucket["segments"].combine_chunks())
    merged = bwt.merge_transforms(transforms, min_bytes)
    is_interval_start = merged.common_prefixes < min_bytes
    repeated = np.flatnonzero(~alone(is_interval_start))
    segment_ids = merged.strings[repeated].astype(np.intp)
    offsets = segments["length"][segment_ids] - merged.lengths[repeated]

    order = np.lexsort([segments[name] for name in reversed(KEY_COLUMNS)])
    doc_ranks = np.empty_like(order)
    doc_ranks[order] = run_start_indices(
        run_start_mask(*(segments[name][order] for name in KEY_COLUMNS))
    )
    positions = (
        (doc_ranks[segment_ids] << 32) + segments["start"][segment_ids] + offsets
    )
    is_later = (
        positions
        > np.minimum.reduceat(positions, np.flatnonzero(is_interval_start[repeated]))[
            np.cumsum(is_interval_start[repeated]) - 1
        ]
    )

    windows = ragged_ranges(segments["start"], segments["length"] - min_bytes + 1)
    window_segment_ids = windows.owners()
    is_repeat = np.zeros(len(windows.values), bool)
    is_repeat[(windows.offsets[segment_ids] + offsets)[is_later]] = True
    should_emit = is_repeat | segments["is_share"][window_segment_ids]
    span_keys, starts, lengths = merge_spans(
        (2 * window_segment_ids + is_repeat)[should_emit],
        windows.values[should_emit],
        min_bytes,
    )
    spans = {
        "start": starts.astype(np.int32),
        "length": lengths.astype(np.int32),
        "is_repeat": span_keys % 2 == 1,
    }
    return pa.table(
        {name: segments[name][span_keys // 2] for name in KEY_COLUMNS} | spans
    )


def _remove_byte_spans(chunk: pa.RecordBatch) -> pa.RecordBatch:
    texts = Ragged.from_binary(chunk["text"])
    rows, spans = flatten_spans(chunk["spans"])
    rows, starts, lengths = merge_spans(rows, spans["start"], spans["length"])
    is_removed = span_coverage_mask(
        texts.offsets[rows] + starts,
        texts.offsets[rows] + starts + lengths,
        len(texts.values),
    )
    removed_spans = pa.record_batch(
        {"start": starts, "stop": starts + lengths}
    ).to_struct_array()
    span_offsets = np.searchsorted(rows, np.arange(len(texts) + 1)).astype(np.int32)
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "n_bytes": texts.lengths,
            "removed": pa.ListArray.from_arrays(span_offsets, removed_spans),
            "kept": texts.where(~is_removed).to_binary(),
        }
    )
