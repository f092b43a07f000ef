"""Detect and remove benchmark contamination in training documents using phrase search over an inverted index."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from watchfloor.functions.sql import with_columns_evaluated_once, to_columns
from watchfloor.llm.inverted_index import (
    build_postings,
    find_phrases,
    get_indexed_documents,
    text_pieces_sql,
    terms_sql,
)
from watchfloor.llm.scratch import scratch_tables
from watchfloor.operators.joins import lookup_join
from watchfloor.session import stage


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = 10, slop: int = 0
) -> DataFrame:
    """Build a temporary index of ``docs (doc_id, text)`` and search it with :func:`find_contamination_in_index`."""
    with scratch_tables(docs.sparkSession) as materialise:
        return find_contamination_in_index(
            build_postings(docs, materialise), benchmark, ngram_size, slop
        )


def find_contamination_in_index(
    postings: DataFrame, benchmark: DataFrame, ngram_size: int = 10, slop: int = 0
) -> DataFrame:
    """Search a stored index for the n-grams of ``benchmark (item_id, text)``, without reading the document texts.

    Returns one row per indexed row: ``doc_id``, ``n_words``, the merged ``spans`` of matched words (``start`` and
    ``stop``), ``n_hit`` (the number of words in those spans), the sorted ``item_ids`` of the matching items, and
    ``contaminated``. N-grams come from :func:`build_benchmark_ngrams`. Their words may be displaced by up to ``slop``
    positions and still match, for example after an insertion or a transposition.

    Null or empty text has no words. Rows with null or duplicate ids are evaluated independently like any other, and
    other columns are ignored. An item with a null id still flags documents but is not listed, and duplicate item ids
    are listed once. An empty corpus returns no rows, and an empty benchmark leaves all rows uncontaminated.
    """
    with scratch_tables(postings.sparkSession) as materialise:
        ngrams = materialise(build_benchmark_ngrams(benchmark, ngram_size))
        matches = materialise(find_phrases(postings, ngrams, slop, materialise))
        matched_items = (
            lookup_join(
                matches.select("doc", "phrase_id").distinct(),
                ngrams.drop("terms"),
                ["phrase_id"],
                "inner",
            )
            .groupBy("doc")
            .agg(expr("sort_array(collect_set(item_id)) AS item_ids"))
        )
        annotated_docs = get_indexed_documents(postings).join(
            _merge_match_spans(matches).join(matched_items, "doc"), "doc", "left"
        )
        return stage(
            annotated_docs.selectExpr(
                "doc_id",
                "n_words",
                "coalesce(spans, array()) AS spans",
                "coalesce(n_hit, 0) AS n_hit",
                "coalesce(item_ids, array()) AS item_ids",
                "n_hit IS NOT NULL AS contaminated",
            )
        )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    max_overlap_ratio: float = 0.0,
    ngram_size: int = 10,
    slop: int = 0,
) -> DataFrame:
    """Remove the contamination detected by :func:`find_contamination` from ``docs``, preserving all columns.

    A row is dropped if its fraction of matched words exceeds ``max_overlap_ratio``, so by default on any match. In the
    remaining rows, matched words and their trailing separators are removed; newly adjacent words are not searched
    again. Rows are evaluated on text alone, so ids may be null or duplicated. Uncontaminated, null and empty texts are
    unchanged, and empty input returns no rows.
    """
    if not 0 <= max_overlap_ratio <= 1:
        raise ValueError(f"a share is from 0 to 1, unlike {max_overlap_ratio}")
    keyed_docs = docs.selectExpr("xxhash64(text) AS doc_id", "struct(*) AS document")
    contaminated_docs = find_contamination(
        keyed_docs.select("doc_id", "document.text"), benchmark, ngram_size, slop
    ).where("contaminated")
    overlaps = contaminated_docs.selectExpr(
        "doc_id", "spans", "n_hit / n_words AS share"
    ).distinct()
    retained_docs = lookup_join(keyed_docs, overlaps, ["doc_id"]).where(
        coalesce("share", lit(0.0)) <= max_overlap_ratio
    )

    gap_bounds_sql = "array_prepend(spans.stop, -1), array_append(spans.start, cardinality(pieces) - 1)"
    clean_segments_sql = (
        f"zip_with({gap_bounds_sql}, (low, high) -> slice(pieces, low + 2, high - low))"
    )
    cleaned_text = expr(
        f"if(spans IS NULL, document.text, array_join(flatten({clean_segments_sql}), ''))"
    )
    split_docs = with_columns_evaluated_once(
        retained_docs,
        pieces=f"if(spans IS NULL, NULL, {text_pieces_sql('document.text')})",
    )
    return split_docs.select(
        col("document").withField("text", cleaned_text).alias("document")
    ).select("document.*")


def build_benchmark_ngrams(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Return ``(item_id, phrase_id, terms)`` for each item's distinct word n-grams. Identical n-grams share an id.

    An item shorter than ``ngram_size`` yields a single n-gram of all its words, and an item with no words yields none.
    """
    items = with_columns_evaluated_once(
        benchmark.select("item_id", "text"), words=terms_sql("text")
    ).where("cardinality(words) > 0")
    return (
        items.selectExpr(
            "*",
            f"explode(sequence(1, greatest(cardinality(words) - {ngram_size - 1}, 1))) AS first",
        )
        .selectExpr("item_id", f"slice(words, first, {ngram_size}) AS terms")
        .selectExpr("item_id", "xxhash64(terms) AS phrase_id", "terms")
        .distinct()
    )


def _merge_match_spans(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches per document. The span count is bounded by the document's word count."""
    window_spec = "PARTITION BY doc ORDER BY start"
    previous_max_stop = f"max(start + length) OVER ({window_spec} RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        matches.selectExpr(
            "doc", "start", "length", f"start > {previous_max_stop} AS after_gap"
        )
        .selectExpr("*", f"count_if(after_gap) OVER ({window_spec}) AS span")
        .groupBy("doc", "span")
        .agg(*to_columns("min(start) AS start", "max(start + length) AS stop"))
        .groupBy("doc")
        .agg(
            *to_columns(
                "sort_array(collect_list(struct(start, stop))) AS spans",
                "sum(stop - start) AS n_hit",
            )
        )
    )
