import base64
import math
import random
import string
from collections import Counter
from itertools import pairwise

import zstandard

from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text, words_of
from tests.support import assert_matches_sql
from watchfloor.llm import duckdb_sql, queries
from watchfloor.llm.quality_rules import (
    PROSE_BANDS,
    SINGLE_BYTE_LIMITS,
    QualityRules,
    filter_by_quality_rules,
    compute_quality_metrics,
)


def compute_quality_measures(spark, texts, rules=QualityRules()):
    return [
        row[0]
        for row in documents(spark, texts)
        .select(compute_quality_metrics("text", rules))
        .collect()
    ]


def make_encoded_text(n_words: int) -> str:
    """Generate random Base85 words, each 16 characters long including the separator."""
    rng = random.Random(0)
    return " ".join(
        base64.b85encode(rng.randbytes(12)).decode() for _ in range(n_words)
    )


def make_log_text(n_lines: int) -> str:
    """Generate synthetic log lines that compress well but contain no repeated word 8-grams."""
    return "\n".join(
        f"connection_pool_manager heartbeat_acknowledged {line} status=nominal"
        for line in range(n_lines)
    )


def plain_counts(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_counts_match_reference(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 400_000),
        generate_text(1, 9),
        generate_text(1, 9),
        "a\na\r\n \n \na\n<b>&#",
        "a " * 8,
        "a " * 9,
    ]
    texts += [
        "".join(
            rng.choices(["a ", "b ", "é\n", "| "], [8, 2, 1, 1], k=rng.randrange(60))
        )
        for _ in range(200)
    ]
    assert [row[:6] for row in compute_quality_measures(spark, texts)] == list(
        map(plain_counts, texts)
    )


def reference_threshold(table, column, n_bytes):
    n_bytes = min(max(n_bytes, table[0][0]), table[-1][0])
    low, high = next(rows for rows in pairwise(table) if n_bytes <= rows[1][0])
    return low[column] + (high[column] - low[column]) * math.log(
        n_bytes / low[0], high[0] / low[0]
    )


def plain_reason(text):
    n_words, *_, base_failed = plain_counts(text)
    if base_failed:
        return "too_few_words" if n_words < 20 else "repeated_words"
    data = text.encode()
    is_mostly_ascii = sum(byte < 128 for byte in data) >= 0.95 * len(data)

    def get_compression_violation(segment):
        ratio = len(
            zstandard.ZstdCompressor(level=3, write_content_size=False).compress(
                segment
            )
        ) / len(segment)
        upper_bounds = [
            reference_threshold(PROSE_BANDS, 2, len(segment)),
            reference_threshold(SINGLE_BYTE_LIMITS, 1, len(segment)),
        ]
        if ratio < reference_threshold(PROSE_BANDS, 1, len(segment)):
            return "repetitive"
        return (
            "incompressible"
            if ratio > min(upper_bounds[: 1 + is_mostly_ascii])
            else None
        )

    chunks = [data[: start + 2_048][-2_048:] for start in range(0, len(data), 2_048)]
    char_counts = Counter(
        char for char in text if char in string.ascii_letters + string.digits
    )
    equal_pairs = sum(count * (count - 1) for count in char_counts.values())
    total = char_counts.total()
    if get_compression_violation(data) or 100 * sum(
        bool(get_compression_violation(chunk)) for chunk in chunks
    ) > 30 * len(chunks):
        return get_compression_violation(data) or "odd_chunks"
    is_uniform = total >= 200 and len(char_counts) * equal_pairs < 1.1 * total * (
        total - 1
    )
    return "random_letters" if is_mostly_ascii and is_uniform else None


def test_rejection_reasons_match_reference(spark, tiny_tables):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            row.text
            for row in queries.read_table(spark, tiny_tables, "documents").collect()
        ),
    ]
    for size in (20, 60, 200, 900, 30_000):
        hex_text = " ".join(rng.randbytes(3).hex() for _ in range(size))
        texts += [
            generate_text(size, size),
            make_encoded_text(size),
            make_log_text(size),
            hex_text,
            "again " * size,
        ]
        texts += [
            f"{generate_text(size, 2 * size)} {make_encoded_text(size // 3)} {make_log_text(size // 8)}"
        ]
    expected = list(map(plain_reason, texts))
    assert len(set(expected)) == 7
    assert [
        (row.reason, row.kept) for row in compute_quality_measures(spark, texts)
    ] == [(reason, reason is None) for reason in expected]


def test_word_count_and_repetition_threshold_boundaries(spark):
    def make_text_with_repeats(n_unique_words):
        phrase = " ".join(f"r{i}" for i in range(9))
        return f"{phrase} {' '.join(f'w{i}' for i in range(n_unique_words))} {phrase}"

    rows = compute_quality_measures(
        spark,
        [
            generate_text(0, 19),
            generate_text(0, 20),
            make_text_with_repeats(42),
            make_text_with_repeats(41),
        ],
    )  # 18/60 and 18/59 words repeated
    assert [row.base_failed for row in rows] == [True, False, False, True]


def test_keeps_prose_of_any_length_despite_decreasing_compression_ratio(spark):
    rows = compute_quality_measures(
        spark, [generate_text(0, n_words) for n_words in (20, 100, 1_000, 100_000)]
    )
    assert all(row.kept and row.n_odd_chunks == 0 for row in rows)
    assert rows[0].ratio > QualityRules().band(500_000)[1]


def test_rejects_low_quality_texts_with_expected_reasons(spark):
    rows = compute_quality_measures(
        spark,
        [
            make_log_text(300),
            make_encoded_text(300),
            f"{make_encoded_text(300)}\n{make_log_text(80)}",
            "spam " * 50,
            None,
        ],
    )
    reasons = [
        "repetitive",
        "incompressible",
        "odd_chunks",
        "repeated_words",
        "too_few_words",
    ]
    assert [(row.kept, row.reason) for row in rows] == [
        (False, reason) for reason in reasons
    ]


def test_rejects_random_letters_and_hex_but_keeps_prose_in_any_script(spark):
    def make_random_text(alphabet, n_bytes):
        """Generate random words of 3 to 10 characters from the alphabet."""
        rng = random.Random(n_bytes)
        return " ".join(
            "".join(rng.choices(alphabet, k=rng.randint(3, 10))) for _ in range(n_bytes)
        )[:n_bytes]

    sizes = (500, 1_000, 2_048, 5_000, 50_000)
    random_texts = [
        make_random_text(alphabet, size)
        for alphabet in (string.ascii_lowercase, "0123456789abcdef")
        for size in sizes
    ]
    assert {row.reason for row in compute_quality_measures(spark, random_texts)} == {
        "random_letters",
        "incompressible",
    }
    scripts = [
        str.maketrans("éñ", "en"),
        *(
            {97 + n: first_code_point + n for n in range(26)}
            for first_code_point in (0x430, 0x4E00)
        ),
    ]
    texts = [
        generate_text(size, size // 8).translate(script)
        for script in scripts
        for size in sizes
    ]
    assert all(row.kept for row in compute_quality_measures(spark, texts))


def test_checks_final_chunk_of_long_text(spark):
    [row] = compute_quality_measures(
        spark,
        [f"{generate_text(0, 5_000)} {make_encoded_text(130)}"],
        QualityRules(max_odd_chunk_percent=0),
    )
    assert row.reason == "odd_chunks"


def test_filter_preserves_duplicate_rows_and_extra_columns(spark):
    docs = documents(
        spark,
        [generate_text(0, 50), generate_text(0, 50), None, ""],
        [None, None, 1, 2],
    ).selectExpr("*", "false AS kept")
    assert (
        filter_by_quality_rules(docs).collect()
        == [(None, generate_text(0, 50), False)] * 2
    )
    assert filter_by_quality_rules(docs.limit(0)).collect() == []


def test_sample_document_results_agree_with_duckdb_and_labels(spark, sample_tables):
    result_df = queries.quality_rule_verdicts(spark, sample_tables)
    assert_matches_sql(
        result_df.select(result_df.columns[:7]), duckdb_sql.WORD_MEASURES, sample_tables
    )
    high_quality_df = result_df.join(
        queries.read_table(spark, sample_tables, "labels").where("quality = 1"),
        "doc_id",
    )
    assert high_quality_df.where("NOT base_failed AND NOT kept").isEmpty()
    assert result_df.where("base_failed AND kept").isEmpty()
