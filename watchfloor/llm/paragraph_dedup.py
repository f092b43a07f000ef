"""Deduplicate paragraphs and passages across a corpus using MinHash LSH.

Each paragraph gets band keys tuned for high recall. Two paragraphs are linked if they collide in a band and their exact
Jaccard similarity meets the threshold. All but the first in each connected component are duplicates. Adjacent
duplicates are removed if they total at least ``min_words`` words, so a passage of short paragraphs is removed while an
isolated boilerplate line is kept.

Paragraph matching misses passages that are embedded in other text or have different line breaks, so every sliding
window of ``min_words`` words is also checked. A window has a single band of one row, in which identical windows always
collide, and it is removed if it matches an earlier window word for word.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from watchfloor.functions.sql import to_columns
from watchfloor.llm.arrays import (
    Ragged,
    span_coverage_mask,
    merge_spans,
    mix_hashes,
    iter_byte_slices,
    window_hashes,
)
from watchfloor.llm.batches import map_chunks, map_column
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
from watchfloor.llm.linkage import (
    Threshold,
    link_buckets,
    build_prefix_buckets,
    filter_shared_shingles,
)
from watchfloor.llm.minhash import Banding
from watchfloor.llm.scratch import Materializer, scratch_tables
from watchfloor.llm.segments import find_anchored_segments, estimate_segment_count
from watchfloor.llm.words import (
    BYTES_PER_WORD,
    Words,
    hash_items,
    build_shingle_sets,
    split_words,
    text_shingles,
)
from watchfloor.operators.joins import lookup_join
from watchfloor.session import stage

# Offset added to sliding segment positions while they are classified together with paragraphs, so that the two kinds
# of span are never merged. It exceeds the word count of any text that Spark can hold.
_SLIDING_SEGMENT_MARKER = 2**30


@dataclass(frozen=True)
class ParagraphRules:
    """Duplicate detection settings. Words are split on ASCII whitespace, and ASCII letters are lowercased."""

    min_words: int = 50  # Shorter passages are kept, however many paragraphs they span.
    similarity: float = 0.75
    width: int = 5  # Words per shingle.
    recall: float = (
        0.995  # Recall for pairs exactly at the threshold; it is higher for more similar pairs.
    )
    max_hashes: int = 128

    @property
    def sliding_width(self) -> int:
        """Words per shingle in a sliding window. Long shingles keep unrelated text from colliding in its single band."""
        return (self.min_words + 1) // 2

    def banding(self) -> Banding:
        return Banding.tuned(self.similarity, self.recall, self.max_hashes)


def find_duplicate_passages(
    docs: DataFrame, rules: ParagraphRules = ParagraphRules()
) -> DataFrame:
    """Return the word spans to remove from ``docs (doc_id, text)``, as possibly overlapping ``SPAN_COLUMNS`` rows.

    Each line is a paragraph. Occurrences are ordered by document (see :mod:`~watchfloor.llm.corpus`), then by position.
    """
    banding = rules.banding()
    texts = select_with_doc_key(docs, "0 AS start", "text")
    with scratch_tables(docs.sparkSession) as materialize:
        size_exprs = "octet_length(text)", r"regexp_count(text, '\n+') + 1"
        n_bytes, n_lines = docs.selectExpr(
            *(f"coalesce(sum({expr}), 0)" for expr in size_exprs)
        ).first()
        n_segments = estimate_segment_count(
            n_bytes // BYTES_PER_WORD, rules.min_words, rules.sliding_width
        )
        classified = materialize(
            classify_spans(
                texts,
                partial(_extract_candidate_spans, rules, banding),
                n_lines * banding.bands + n_segments,
            )
        )
        paragraph_spans = classified.where(f"start < {_SLIDING_SEGMENT_MARKER}")
        segment_spans = classified.where(
            f"start >= {_SLIDING_SEGMENT_MARKER}"
        ).withColumn("start", col("start") - _SLIDING_SEGMENT_MARKER)

        # Exact duplicates need no verification. Re-read only the spans that collide with different content.
        collisions = paragraph_spans.where("NOT is_copy").selectExpr(
            *SPAN_COLUMNS, "anchor AS bucket", "digest AS set_id"
        )
        segments = segment_spans.where("NOT is_copy").selectExpr(
            *SPAN_COLUMNS, "0L AS set_id", "false AS is_paragraph"
        )
        spans_to_verify = (
            collisions.selectExpr(*SPAN_COLUMNS, "set_id", "true AS is_paragraph")
            .distinct()
            .union(segments)
        )
        schema = f"{SPAN_SCHEMA}, set_id bigint, is_paragraph boolean, text string"
        excerpts = materialize(
            map_chunks(
                with_spans(texts, spans_to_verify, "inner"), _read_excerpts, schema
            )
        )

        partial_matches = excerpts.where("NOT is_paragraph").select(*texts.columns)
        windows = classify_spans(
            partial_matches,
            partial(_extract_word_windows, rules),
            count_text_bytes(partial_matches) // BYTES_PER_WORD,
        )
        exact_duplicates = (
            segment_spans.union(windows).where("is_copy").select(*SPAN_COLUMNS)
        )
        near_duplicates = _find_duplicate_paragraphs(
            excerpts.where("is_paragraph"), collisions, rules, materialize
        )
        return stage(
            exact_duplicates.union(
                _merge_and_filter_spans(
                    paragraph_spans.where("is_copy")
                    .select(*SPAN_COLUMNS)
                    .union(near_duplicates),
                    rules.min_words,
                )
            )
        )


def remove_duplicate_passages(
    docs: DataFrame, rules: ParagraphRules = ParagraphRules(), report: str | None = None
) -> DataFrame:
    """Remove the spans found by :func:`find_duplicate_passages` from ``text``, keeping all rows and columns of ``docs``.

    Texts without duplicates, including null or blank ones, are unchanged, and fully duplicated texts become empty. Rows
    with the same id and text count as one document, not as duplicates. Empty input produces an empty result.
    ``report`` names a column to add or replace, which holds ``n_words``, ``n_removed_words`` and ``n_spans``.
    """
    docs_with_spans = with_spans(
        select_with_doc_key(docs, "struct(*) AS document"),
        find_duplicate_passages(docs, rules),
    )
    removal_result = map_column(
        struct("document.text", "spans"),
        _remove_word_spans,
        "text string, n_words bigint, n_removed_words bigint, n_spans bigint",
    )
    updated_doc = col("document").withField("text", col("cut.text"))
    if report is not None:
        updated_doc = updated_doc.withField(report, col("cut").dropFields("text"))
    return (
        docs_with_spans.withColumn("cut", removal_result)
        .select(updated_doc.alias("document"))
        .select("document.*")
    )


def _merge_and_filter_spans(spans: DataFrame, min_words: int) -> DataFrame:
    """Merge overlapping or adjacent spans in each document, and keep merged spans of at least ``min_words`` words."""
    window_spec = f"PARTITION BY {', '.join(KEY_COLUMNS)} ORDER BY start"
    prev_max_end = f"max(start + length) OVER ({window_spec} RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        spans.selectExpr("*", f"start > {prev_max_end} AS after_gap")
        .selectExpr("*", f"count_if(after_gap) OVER ({window_spec}) AS run")
        .groupBy(*KEY_COLUMNS, "run")
        .agg(*to_columns("min(start) AS start", "max(start + length) AS stop"))
        .selectExpr(*KEY_COLUMNS, "start", "stop - start AS length")
        .where(f"length >= {min_words}")
    )


def _find_duplicate_paragraphs(
    paragraphs: DataFrame,
    collisions: DataFrame,
    rules: ParagraphRules,
    materialize: Materializer,
) -> DataFrame:
    """Return the colliding paragraphs that are not the first in their connected component.

    Band buckets are merged by leader (their smallest ``set_id``), so near-duplicates are paired once rather than once
    per band. Boilerplate makes many dissimilar paragraphs collide, so candidates must also share a rare shingle. This
    prefix filter drops no true matches.
    """
    threshold = Threshold.of(rules.similarity)
    entries = collisions.select("bucket", "set_id")
    entries_with_leader = lookup_join(
        entries,
        entries.groupBy("bucket").agg(F.expr("min(set_id) AS leader")),
        ["bucket"],
    )
    bands_by_set = entries_with_leader.groupBy("set_id").agg(
        *to_columns("collect_set(bucket) AS bands", "collect_set(leader) AS leaders")
    )

    shingles = map_column(
        "text",
        lambda texts: text_shingles(rules.width, texts).to_list(),
        "array<bigint>",
    )
    distinct_paragraphs = paragraphs.select("set_id", "text").dropDuplicates(["set_id"])
    full_sets = materialize(
        distinct_paragraphs.select("set_id", shingles.alias("shingles"))
    )
    sets = materialize(
        filter_shared_shingles(
            full_sets.selectExpr("*", "bigint(cardinality(shingles)) AS size")
        ).join(bands_by_set, "set_id")
    )
    buckets = build_prefix_buckets(
        sets.selectExpr("*", "explode(leaders) AS leader"), threshold, "leader"
    )
    _, components = link_buckets(
        buckets, sets, partial(_compute_overlaps, sets), threshold, materialize
    )

    members = lookup_join(paragraphs, components, ["set_id"]).selectExpr(
        "coalesce(component, set_id) AS component",
        "struct(doc_order, text_hash, start) AS place",
        "length",
    )
    first_occurrences = members.groupBy("component").agg(F.min("place").alias("first"))
    return (
        lookup_join(members, first_occurrences, ["component"])
        .where("place > first")
        .select("place.*", "length")
    )


def _compute_overlaps(sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the ``pairs`` that collide in a band, with their exact ``overlap``."""
    a, b = (
        sets.selectExpr(
            f"set_id AS {side}",
            f"bands AS {side}_bands",
            f"shingles AS {side}_shingles",
        )
        for side in "ab"
    )
    colliding_pairs = (
        pairs.join(a, "a").join(b, "b").where("arrays_overlap(a_bands, b_bands)")
    )
    return colliding_pairs.selectExpr(
        *pairs.columns,
        "bigint(cardinality(array_intersect(a_shingles, b_shingles))) AS overlap",
    )


def _extract_candidate_spans(
    rules: ParagraphRules, banding: Banding, chunk: pa.RecordBatch
) -> Records:
    """Extract paragraph bands and sliding segments, splitting the text into words only once."""
    words = split_words(pc.ascii_lower(chunk["text"]))
    hashes = Ragged(words.hashes(), words.codes.offsets)
    paragraphs = _extract_paragraph_bands(rules, banding, words, hashes)
    segments = _extract_sliding_segments(rules, hashes)
    segments["start"] += _SLIDING_SEGMENT_MARKER
    return {
        name: np.concatenate([column, segments[name]])
        for name, column in paragraphs.items()
    }


def _extract_paragraph_bands(
    rules: ParagraphRules, banding: Banding, words: Words, hashes: Ragged
) -> Records:
    """Return one span per band of each non-blank line, with the band key and a digest of the line's shingle set.

    A set so small that one extra shingle takes it below the threshold can only match identical sets, so it gets one key.
    """
    line_boundaries = np.searchsorted(words.starts, words.line_borders())
    has_words = np.diff(line_boundaries) > 0
    starts = line_boundaries[:-1][has_words]
    lengths = np.diff(line_boundaries)[has_words]
    rows = np.searchsorted(words.codes.offsets, starts, "right") - 1
    sets = build_shingle_sets(hashes.values, starts, lengths, rules.width)
    lines = {
        "row": rows,
        "start": starts - words.codes.offsets[rows],
        "length": lengths,
        "digest": hash_items(sets),
    }
    threshold = Threshold.of(rules.similarity)
    keys = banding.keys(sets)
    exact_match_only = (
        sets.lengths * threshold.denominator < (sets.lengths + 1) * threshold.numerator
    )
    keys[exact_match_only, 0] = lines["digest"][exact_match_only]
    n_keys = np.where(exact_match_only, 1, banding.bands)
    anchors = mix_hashes(keys[np.arange(banding.bands) < n_keys[:, None]])
    return {name: np.repeat(column, n_keys) for name, column in lines.items()} | {
        "anchor": anchors
    }


def _extract_sliding_segments(rules: ParagraphRules, hashes: Ragged) -> Records:
    segments = find_anchored_segments(hashes, rules.min_words, rules.sliding_width)
    starts = hashes.offsets[segments["row"]] + segments["start"]
    return segments | {
        "digest": hash_items(
            iter_byte_slices(hashes.values, starts, starts + segments["length"])
        )
    }


def _read_excerpts(chunk: pa.RecordBatch) -> pa.RecordBatch:
    words = split_words(chunk["text"])
    rows, spans = flatten_spans(chunk["spans"])
    first_word = words.codes.offsets[rows] + spans["start"]
    excerpts = iter_byte_slices(
        words.texts.values,
        words.starts[first_word],
        words.stops[first_word + spans["length"] - 1],
    )
    keys = {name: chunk[name].take(rows) for name in KEY_COLUMNS}
    return pa.record_batch(
        keys | spans | {"text": pa.array(excerpts, pa.binary()).view(pa.string())}
    )


def _extract_word_windows(rules: ParagraphRules, chunk: pa.RecordBatch) -> Records:
    words = split_words(pc.ascii_lower(chunk["text"]))
    windows = words.codes.windows(rules.min_words)
    rows = windows.owners()
    return {
        "row": rows,
        "start": windows.values - words.codes.offsets[rows],
        "length": np.full(len(rows), rules.min_words),
        "anchor": window_hashes(words.hashes(), rules.min_words)[windows.values],
        "digest": np.zeros(len(rows), np.uint64),
    }


def _remove_word_spans(marked: pa.StructArray) -> pa.StructArray:
    """Remove word spans from each text, keeping the whitespace on whichever side of a span has more line breaks."""
    texts = marked.field("text")
    words = split_words(texts)
    rows, spans = flatten_spans(marked.field("spans"))
    rows, starts, lengths = merge_spans(rows, spans["start"], spans["length"])
    first_word = words.codes.offsets[rows] + starts
    last_word = first_word + lengths - 1

    at_text_start = first_word == words.codes.offsets[rows]
    at_text_end = last_word + 1 == words.codes.offsets[rows + 1]
    span_start = words.starts[first_word]
    span_end = words.stops[last_word]
    padded_start = np.where(
        at_text_start, words.texts.offsets[rows], words.stops[first_word - 1]
    )
    padded_end = np.where(
        at_text_end,
        words.texts.offsets[rows + 1],
        words.starts.take(last_word + 1, mode="clip"),
    )
    newline_counts = np.searchsorted(
        np.flatnonzero(words.texts.values == ord("\n")),
        [padded_start, span_start, span_end, padded_end],
    )
    keep_left = (
        newline_counts[1] - newline_counts[0] >= newline_counts[3] - newline_counts[2]
    )
    is_interior = ~at_text_start & ~at_text_end
    removal_mask = span_coverage_mask(
        np.where(is_interior & keep_left, span_start, padded_start),
        np.where(is_interior & ~keep_left, span_end, padded_end),
        len(words.texts.values),
    )
    columns = {
        "text": pc.if_else(
            texts.is_valid(),
            words.texts.where(~removal_mask).to_binary().view(pa.string()),
            None,
        ),
        "n_words": words.codes.lengths,
        "n_removed_words": np.bincount(rows, lengths, len(texts)).astype(np.int64),
        "n_spans": np.bincount(rows, minlength=len(texts)),
    }
    return pa.record_batch(columns).to_struct_array()
