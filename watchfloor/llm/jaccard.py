"""Detect near-duplicate documents by the exact Jaccard similarity of their word n-grams.

The join is partitioned vertically (Rong et al., "Fast and scalable distributed set similarity joins for big data
analytics", 2017). N-grams are range-partitioned into fragments by their 64-bit hashes. Each fragment counts overlaps
within its own range, and the counts are summed. This runs twice: first per document against the whole corpus, to prune
documents with too few shared n-grams, and then per pair of remaining candidates.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, xxhash64

from watchfloor.functions.sql import to_columns
from watchfloor.llm.batches import map_chunks
from watchfloor.llm.corpus import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    select_with_doc_key,
    count_text_bytes,
)
from watchfloor.llm.fingerprints import count_shared_fingerprints
from watchfloor.llm.linkage import (
    Threshold,
    link_buckets,
    build_prefix_buckets,
    filter_shared_shingles,
)
from watchfloor.llm.scratch import scratch_tables
from watchfloor.llm.words import BYTES_PER_WORD, hash_items, text_shingles
from watchfloor.operators.joins import lookup_join
from watchfloor.session import stage


@dataclass(frozen=True)
class NearDuplicates:
    """The result of :func:`jaccard_join`.

    ``documents`` has one row per input row: its key, ``doc_id``, ``n_shingles``, ``set_id`` (shared by identical sets),
    ``component_id`` (the smallest id in its connected component), ``component_size`` in rows, and ``is_first``.

    ``links`` has verified pairs of sets ``(a, b, a_size, b_size, overlap)``. They span every component, but a pair
    whose sets were already connected may be absent.
    """

    documents: DataFrame
    links: DataFrame


def jaccard_join(
    docs: DataFrame, similarity: float = 0.75, width: int = 5, n_fragments: int = 8
) -> NearDuplicates:
    """Group ``docs (doc_id, text)`` into connected components, linking pairs with at least this Jaccard ``similarity``.

    A document's shingle set holds its distinct n-grams of ``width`` words, after ASCII lowercasing. A shorter text is
    one shingle. A null or blank text has none and forms its own component. Null and duplicate ids are handled as
    described in :mod:`~watchfloor.llm.corpus`, other columns are ignored, and empty input gives empty results.
    ``n_fragments`` is the number of hash ranges used to count a candidate pair's overlap; it never changes the result.
    """
    threshold = Threshold.of(similarity)
    texts = select_with_doc_key(docs, "bigint(doc_id) AS doc_id", "text")
    with scratch_tables(docs.sparkSession) as materialize:
        owner_texts = texts.selectExpr("text_hash AS owner", "text")
        shared_counts = materialize(
            count_shared_fingerprints(
                owner_texts,
                partial(text_shingles, width),
                count_text_bytes(docs) // BYTES_PER_WORD,
            )
        )
        summaries = materialize(
            map_chunks(
                lookup_join(
                    texts,
                    shared_counts.withColumnRenamed("owner", "text_hash"),
                    ["text_hash"],
                ),
                partial(_summarize_shingle_sets, width, threshold),
                f"{KEY_SCHEMA}, doc_id bigint, set_id bigint, size bigint, shingles array<bigint>",
            )
        )
        candidates = summaries.where("cardinality(shingles) > 0").select(
            "set_id", "size", "shingles"
        )
        shared_shingles = materialize(
            filter_shared_shingles(materialize(candidates.dropDuplicates(["set_id"])))
        )
        overlap_fn = partial(
            sum_partial_overlaps,
            materialize(split_into_segments(shared_shingles, n_fragments)),
        )
        links, components = link_buckets(
            build_prefix_buckets(shared_shingles, threshold),
            shared_shingles,
            overlap_fn,
            threshold,
            materialize,
        )
        return NearDuplicates(
            stage(_assign_component_ids(summaries.drop("shingles"), components)),
            stage(links),
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: float = 0.75, width: int = 5
) -> DataFrame:
    """Deduplicate ``docs``, keeping the first row by id in each :func:`jaccard_join` component, with all its columns."""
    first_keys = (
        jaccard_join(docs, similarity, width)
        .documents.where("is_first")
        .select(*KEY_COLUMNS)
        .distinct()
    )
    unique_docs = select_with_doc_key(docs, "struct(*) AS document").dropDuplicates(
        KEY_COLUMNS
    )
    return unique_docs.join(first_keys, list(KEY_COLUMNS), "left_semi").select(
        "document.*"
    )


def split_into_segments(sets: DataFrame, n_fragments: int) -> DataFrame:
    """Split each set across ``n_fragments`` equal hash ranges, returning ``(set_id, fragment, segment)``."""
    fragment_sql = f"shiftright(shiftrightunsigned(shingle, 32) * {n_fragments}, 32)"
    segments_sql = f"transform(sequence(0, {n_fragments - 1}), part -> filter(shingles, shingle -> {fragment_sql} = part))"
    return sets.selectExpr(
        "set_id", f"posexplode({segments_sql}) AS (fragment, segment)"
    ).where("cardinality(segment) > 0")


def sum_partial_overlaps(segments: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add an ``overlap`` column to ``pairs`` of sets ``a`` and ``b`` by summing per-fragment intersection sizes."""
    with_a_segments = pairs.join(segments.toDF("a", "fragment", "a_segment"), "a")
    segment_pairs = with_a_segments.join(
        segments.toDF("b", "fragment", "b_segment"), ["b", "fragment"]
    )
    partial_overlaps = segment_pairs.selectExpr(
        *pairs.columns, "cardinality(array_intersect(a_segment, b_segment)) AS overlap"
    )
    return partial_overlaps.groupBy(*pairs.columns).agg(expr("sum(overlap) AS overlap"))


def _summarize_shingle_sets(
    width: int, threshold: Threshold, chunk: pa.RecordBatch
) -> pa.RecordBatch:
    """Compute each document's set id and size. Include its shingles only if enough are shared to meet ``threshold``."""
    sets = text_shingles(width, chunk["text"])
    n_shared = chunk["n_shared"].fill_null(0).to_numpy()
    is_candidate = (
        n_shared * threshold.denominator >= sets.lengths * threshold.numerator
    )
    return pa.record_batch(
        {
            **{name: chunk[name] for name in (*KEY_COLUMNS, "doc_id")},
            "set_id": pa.array(hash_items(sets).view(np.int64), mask=sets.lengths == 0),
            "size": sets.lengths,
            "shingles": sets.where(np.repeat(is_candidate, sets.lengths)).to_list(),
        }
    )


def _assign_component_ids(summaries: DataFrame, components: DataFrame) -> DataFrame:
    members = lookup_join(summaries, components, ["set_id"]).withColumn(
        "component", coalesce("component", "set_id", xxhash64(*KEY_COLUMNS))
    )
    component_stats = members.groupBy("component").agg(
        *to_columns(
            "min(struct(doc_order, text_hash)) AS first",
            "min(doc_id) AS component_id",
            "count(*) AS n_rows",
        )
    )
    return lookup_join(members, component_stats, ["component"]).selectExpr(
        *KEY_COLUMNS,
        "doc_id",
        "size AS n_shingles",
        "set_id",
        "component_id",
        "n_rows AS component_size",
        "struct(doc_order, text_hash) = first AS is_first",
    )
