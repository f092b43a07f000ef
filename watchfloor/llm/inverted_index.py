"""A positional inverted index with phrase and proximity search, implemented in Spark SQL.

Each task writes the postings of its own documents sorted by term. Building the index therefore needs no shuffle, and
the posting list of a very common term is spread over all files. A search intersects a phrase's posting lists, each
shifted by its term's offset, rarest first (Zobel and Moffat, "Inverted files for text search engines", 2006).

A word is a maximal run of ASCII letters, digits and non-ASCII characters. Its term is its 64-bit hash after ASCII
lowercasing.
"""

import string

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from watchfloor.functions.sql import to_columns
from watchfloor.operators.joins import lookup_join, narrow
from watchfloor.session import Materializer, stage

_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD_PATTERN = f"[^{_SEPARATORS}]+"


def terms_sql(text: str) -> str:
    """Return SQL for a text's terms, in order. A null text yields an empty array."""
    return f"transform({_words(text)}, word -> {_normalize_term_sql('word')})"


def text_pieces_sql(text: str) -> str:
    """Return SQL that splits a text losslessly: its leading separators, then each word with its trailing separators."""
    words = f"regexp_extract_all({text}, r'{_WORD_PATTERN}[{_SEPARATORS}]*', 0)"
    return f"array_prepend({words}, regexp_extract({text}, r'^[{_SEPARATORS}]*', 0))"


def build_postings(docs: DataFrame, materialize: Materializer = stage) -> DataFrame:
    """Index every word of ``docs (doc_id, text)`` in one pass and materialize the postings ``(term, doc, position)``.

    ``doc`` is a surrogate key per input row, so null and duplicate ids are safe. ``position`` is the zero-based word
    index. A document's first posting also carries its ``doc_id`` and ``n_words``; a document without words gets a
    single such posting with null ``term`` and ``position``.
    """
    tokenized = docs.selectExpr(
        "monotonically_increasing_id() AS doc", "doc_id", f"{_words('text')} AS words"
    )
    exploded = tokenized.selectExpr("*", "cardinality(words) AS n_words").selectExpr(
        "doc", "doc_id", "n_words", "posexplode_outer(words) AS (position, word)"
    )
    postings = exploded.selectExpr(
        f"if(word IS NULL, NULL, {_normalize_term_sql('word')}) AS term",
        "doc",
        "position",
        *(
            f"if(position > 0, NULL, {column}) AS {column}"
            for column in ("doc_id", "n_words")
        ),
    )
    return materialize(postings.sortWithinPartitions("term"))


def get_indexed_documents(postings: DataFrame) -> DataFrame:
    """Return ``(doc, doc_id, n_words)`` for every indexed document."""
    return postings.where("n_words IS NOT NULL").selectExpr(
        "doc", "doc_id", "bigint(n_words) AS n_words"
    )


def find_phrases(
    postings: DataFrame,
    phrases: DataFrame,
    slop: int = 0,
    materialize: Materializer = stage,
) -> DataFrame:
    """Return every match of ``phrases (phrase_id, terms)`` as ``(phrase_id, doc, start, length, distance)``.

    A phrase matches when its first word is at ``start`` and every other word is within ``slop`` positions of its
    expected position. ``distance`` is the minimum slop needed, so 0 is an exact match. Repeated words in a phrase may
    match the same occurrence. Each id must identify one phrase; a phrase without terms matches nothing. The result
    reads intermediate tables stored by ``materialize``.
    """
    if slop < 0:
        raise ValueError(f"the slop is a number of words, unlike {slop}")
    ranked_terms = materialize(_rank_terms_by_frequency(postings, phrases))
    candidates = materialize(_intersect_two_rarest(postings, ranked_terms, slop))
    expected_postings = (
        lookup_join(candidates, ranked_terms, ["phrase_id"], "inner")
        .selectExpr(
            "phrase_id", "doc", "start", "cardinality(words) AS length", "inline(words)"
        )
        .selectExpr("* EXCEPT (frequency)", _explode_shifts_sql(slop))
        .where("offset > 0 OR shift = 0")
        .selectExpr("*", "start + offset + shift AS position")
    )
    # Prefilter to candidate documents to avoid shuffling the full posting lists of frequent terms.
    candidate_postings = narrow(
        _filter_postings(
            postings, ranked_terms.selectExpr("explode(words.term) AS term")
        ),
        candidates,
        ["doc"],
    )
    match_keys = ("phrase_id", "doc", "start", "length")
    return (
        expected_postings.join(
            candidate_postings, ["doc", "position", "term"], "left_semi"
        )
        .repartition(*match_keys)
        .groupBy(*match_keys, "offset")
        .agg(expr("min(abs(shift)) AS distance"))
        .groupBy(*match_keys)
        .agg(*to_columns("max(distance) AS distance", "count(*) AS n_found"))
        .where("n_found = length")
        .drop("n_found")
    )


def _rank_terms_by_frequency(postings: DataFrame, phrases: DataFrame) -> DataFrame:
    """Sort each phrase's ``words`` by ascending corpus frequency. Drop phrases with a term missing from the corpus."""
    phrase_terms = phrases.selectExpr(
        "phrase_id", "posexplode(terms) AS (offset, term)"
    )
    frequencies = (
        _filter_postings(postings, phrase_terms)
        .groupBy("term")
        .agg(expr("count(*) AS frequency"))
    )
    return (
        lookup_join(phrase_terms, frequencies, ["term"])
        .groupBy("phrase_id")
        .agg(expr("sort_array(collect_set(struct(frequency, term, offset))) AS words"))
        .where("words[0].frequency IS NOT NULL")
    )


def _intersect_two_rarest(
    postings: DataFrame, ranked_terms: DataFrame, slop: int
) -> DataFrame:
    """Return candidates ``(phrase_id, doc, start)`` where a phrase's two rarest terms occur at the required distance.

    Phrases with the same rarest term are intersected together, once per gap to their second term. This bounds the
    probes per posting regardless of the number of phrases. A single-word phrase uses that word for both terms.
    """
    term_pairs = ranked_terms.selectExpr(
        "phrase_id",
        "words[0] AS rarest",
        "coalesce(get(words, 1), words[0]) AS next",
        _explode_shifts_sql(2 * slop),
    ).selectExpr(
        "phrase_id",
        "rarest.offset",
        "rarest.term",
        "next.term AS next_term",
        "next.offset - rarest.offset + shift AS gap",
    )
    probes = lookup_join(
        _filter_postings(postings, term_pairs),
        term_pairs.select("term", "gap").distinct(),
        ["term"],
        "inner",
    )
    next_postings = _filter_postings(
        postings, term_pairs.selectExpr("next_term AS term")
    ).toDF("next_term", "doc", "next_position")
    cooccurrences = probes.selectExpr("*", "position + gap AS next_position").join(
        next_postings, ["doc", "next_position"]
    )
    return (
        lookup_join(cooccurrences, term_pairs, ["term", "gap", "next_term"], "inner")
        .selectExpr("*", _explode_shifts_sql(slop))
        .selectExpr("phrase_id", "doc", "position - offset + shift AS start")
        .where("start >= 0")
        .distinct()
    )


def _filter_postings(postings: DataFrame, terms: DataFrame) -> DataFrame:
    """Return the posting lists of ``terms``. The filter is approximate and may let a few other terms through."""
    return narrow(
        postings.where("term IS NOT NULL").select("term", "doc", "position"),
        terms,
        ["term"],
    )


def _explode_shifts_sql(max_shift: int) -> str:
    return f"explode(sequence({-max_shift}, {max_shift})) AS shift"


def _words(text: str) -> str:
    return f"regexp_extract_all(coalesce({text}, ''), r'{_WORD_PATTERN}', 0)"


def _normalize_term_sql(word: str) -> str:
    """Return SQL that lowercases a word's ASCII letters and hashes it.

    ``lower`` is much faster than ``translate`` but also changes non-ASCII letters, so it is used only for ASCII words.
    """
    translate_sql = (
        f"translate({word}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    return f"xxhash64(if(length({word}) = octet_length({word}), lower({word}), {translate_sql}))"
