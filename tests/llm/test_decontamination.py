import random
import re

import pytest

from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    to_multiset,
    final_plan,
    make_df,
    settings,
    max_shuffle_rows,
)
from watchfloor.llm import duckdb_sql, queries
from watchfloor.llm.decontamination import (
    find_contamination_in_index,
    decontaminate,
    find_contamination,
)
from watchfloor.llm.inverted_index import build_postings, find_phrases, terms_sql


def items(spark, rows):
    return make_df(spark, "item_id bigint, text string", rows)


def indexed_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(doc_id, text, benchmark):
    words = indexed_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in benchmark:
        item_words = indexed_words(item)
        width = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[start : start + width])
            for start in range(len(item_words) - width + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + width]) in ngrams:
                hit_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    spans = zip(
        sorted(pos for pos in hit_positions if pos - 1 not in hit_positions),
        sorted({pos + 1 for pos in hit_positions} - hit_positions),
    )
    return (
        doc_id,
        len(words),
        list(spans),
        len(hit_positions),
        sorted(matched_ids - {None}),
        bool(hit_positions),
    )


@pytest.mark.parametrize("slop", [0, 2])
def test_phrase_and_proximity_search_matches_brute_force(spark, slop):
    rng = random.Random(slop)
    texts = [
        rng.choices("abcdef", [20, 9, 5, 3, 2, 1], k=rng.randrange(60))
        for _ in range(30)
    ]
    phrases = [
        rng.choices("abcdefz", [9, 9, 5, 5, 3, 3, 1], k=rng.randrange(6))
        for _ in range(50)
    ]

    def phrase_distance(text, start, phrase):
        def term_distance(offset, term):
            return min(
                (
                    abs(pos - start - offset)
                    for pos, word in enumerate(text)
                    if word == term
                ),
                default=99,
            )

        return (
            max(term_distance(*entry) for entry in enumerate(phrase))
            if phrase[:1] == [text[start]]
            else 99
        )

    expected = [
        (phrase_id, doc_id, start, len(phrase), distance)
        for phrase_id, phrase in enumerate(phrases)
        for doc_id, text in enumerate(texts)
        for start in range(len(text))
        if (distance := phrase_distance(text, start, phrase)) <= slop
    ]
    postings = build_postings(documents(spark, list(map(" ".join, texts))))
    phrases_df = items(spark, enumerate(map(" ".join, phrases))).selectExpr(
        "item_id", terms_sql("text")
    )
    matches_df = find_phrases(postings, phrases_df.toDF("phrase_id", "terms"), slop)
    result_df = matches_df.join(
        postings.where("position = 0").select("doc", "doc_id"), "doc"
    )
    assert to_multiset(
        result_df.select("phrase_id", "doc_id", "start", "length", "distance")
    ) == to_multiset(expected)


def test_contamination_matches_brute_force_on_edge_cases(spark):
    question = generate_text("question", 30)
    other_question = generate_text("other", 12)
    words = question.split()
    benchmark = [
        (1, question),
        (1, other_question),
        (10, question),
        (2, "Two; WORDS"),
        (None, "one"),
        (3, None),
        (4, "?!"),
    ]
    benchmark += [
        (5, "école i̇stanbul"),
        (6, "ÉcOLE İSTANBUL"),
        (7, "la " * 12),
        (7, "la " * 12),
    ]
    texts = [
        f"{generate_text(0, 100_000)} {question}",
        question.replace(" ", "_\n").replace("an", "AN"),
        f"{' '.join(words[:10])} gap {' '.join(words[10:19])} gap {' '.join(words[19:])} {other_question}",
        " ".join(words[:9]),
        " ".join(words[9:]),
        " ".join(words[9:]),
        "la " * 500,
        *EDGE_CASE_TEXTS,
    ]
    doc_ids = [0, None, None, 1, 2, 2, 2, *range(3, 3 + len(EDGE_CASE_TEXTS))]
    docs = documents(spark, texts, doc_ids).selectExpr(
        "*", "0 AS doc", "0 AS term", "0 AS words", "0 AS n_hit"
    )
    with settings(spark, LARGE_DATA_CONF):
        result_df = find_contamination(
            docs, items(spark, benchmark).selectExpr("*", "0 AS words", "0 AS first")
        )
    assert to_multiset(result_df) == to_multiset(
        brute_force_contamination(doc_id, text, benchmark)
        for doc_id, text in zip(doc_ids, texts)
    )


def test_empty_tables(spark):
    docs = documents(spark, ["a b"])
    benchmark = items(spark, [(1, "a b")])
    assert find_contamination(docs.limit(0), benchmark).collect() == []
    assert find_contamination(docs, benchmark.limit(0)).collect() == [
        (0, 2, [], 0, [], False)
    ]


def test_slop_matches_reworded_item_without_shuffling_frequent_term_postings(spark):
    item = "the quick brown fox jumps over the lazy dog today"
    texts = [item.replace("lazy", "very lazy"), *(f"the {i} " * 50 for i in range(400))]
    postings = build_postings(documents(spark, texts))
    benchmark = items(spark, [(1, item)])
    results = []
    with settings(spark, LARGE_DATA_CONF):
        assert max_shuffle_rows(
            spark,
            lambda: results.append(
                find_contamination_in_index(postings, benchmark, slop=1)
            ),
        ) <= len(texts)
    assert [row.doc_id for row in results[0].where("contaminated").collect()] == [0]
    assert (
        find_contamination_in_index(postings, benchmark).where("contaminated").isEmpty()
    )


def test_sample_document_contamination_matches_duckdb(spark, sample_tables):
    result_df = queries.benchmark_contamination(spark, sample_tables)
    assert_matches_sql(result_df, duckdb_sql.BENCHMARK_CONTAMINATION, sample_tables)
    assert not result_df.where("contaminated").isEmpty()


@pytest.mark.parametrize("max_share", [0, 0.5, 1])
def test_decontaminate_drops_documents_or_removes_only_matched_words(spark, max_share):
    question = "Which of these twelve rivers flows north into the Arctic sea, Émile?"
    benchmark = [(1, question), (None, "two words"), (3, None)]
    filler = "some harmless text, kept as it is.\n" * 3
    contaminated = [
        question,
        f" ({question}) {filler}",
        f"{filler}TWO-words {filler}{question}",
        f"{question} Yes",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *contaminated,
        *contaminated,
        filler,
        f"{filler * 3_000}{question} {filler}",
    ]
    rows = [(i % 3 or None, text, i, "mine") for i, text in enumerate(texts)]

    expected = []
    for doc_id, text, *extra_values in rows:
        _, n_words, spans, n_hit, _, _ = brute_force_contamination(
            doc_id, text, benchmark
        )
        word_offsets = [
            word.start()
            for word in re.finditer(r"[0-9A-Za-z\x80-\U0010FFFF]+|\Z", text or "")
        ]
        for start, stop in reversed(spans):
            text = text[: word_offsets[start]] + text[word_offsets[stop] :]
        expected += [(doc_id, text, *extra_values)] * (n_hit <= max_share * n_words)

    docs = make_df(
        spark, "doc_id bigint, text string, spans int, document string", rows
    )
    with settings(spark, LARGE_DATA_CONF):
        cleaned_df = decontaminate(docs, items(spark, benchmark), max_share)
        assert cleaned_df.columns == docs.columns and to_multiset(
            cleaned_df
        ) == to_multiset(expected)
        assert not re.search("Python|Arrow", final_plan(cleaned_df))
    assert len(rows) - len(expected) >= {0: 9, 0.5: 4, 1: 0}[max_share]


def test_decontaminate_handles_empty_table(spark):
    assert decontaminate(
        make_df(spark, "doc_id bigint, text string", []), items(spark, [(1, "a b")])
    ).isEmpty()
