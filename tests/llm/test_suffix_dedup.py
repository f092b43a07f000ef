import hashlib
import random
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
)
from watchfloor.llm import bwt, queries
from watchfloor.llm.arrays import Ragged
from watchfloor.llm.suffix_dedup import find_repeated_spans, remove_repeated_spans

strings = st.lists(st.sampled_from(b"ab\x00\xff"), max_size=12).map(bytes)
shards = st.lists(st.lists(strings, min_size=1, max_size=4), min_size=1, max_size=4)


def compute_bwt(byte_strings: list[bytes]) -> np.ndarray:
    return bwt.transform(Ragged.from_binary(pa.array(byte_strings, pa.binary())))


def reference_suffix_dedup(
    texts: list[str | None], min_bytes: int
) -> list[tuple[int, list[tuple[int, int]], bytes]]:
    """Return each text's size, removed spans and remaining bytes after brute-force sliding-window deduplication."""
    seen, results = set(), []
    for text in texts:
        data = (text or "").encode()
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - min_bytes + 1):
            if data[start : start + min_bytes] in seen:
                removed_mask[start : start + min_bytes] = True
            seen.add(data[start : start + min_bytes])
        spans = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        results.append(
            (
                len(data),
                list(map(tuple, spans.tolist())),
                np.frombuffer(data, np.uint8)[~removed_mask].tobytes(),
            )
        )
    return results


@given(shards, st.integers(1, 14))
def test_shard_merge_matches_full_suffix_sort(input_shards, depth):
    byte_strings = [string for shard in input_shards for string in shard]
    suffixes = sorted(
        (text[start:], index)
        for index, text in enumerate(byte_strings)
        for start in range(len(text) + 1)
    )
    transforms = Ragged.from_binary(
        pa.array([compute_bwt(shard).tobytes() for shard in input_shards]),
        bwt.SYMBOL_DTYPE,
    )
    merged = bwt.merge_transforms(transforms, depth)

    suffix_locations = zip(merged.strings, merged.lengths)
    merged_suffixes = [
        byte_strings[index][len(byte_strings[index]) - length :]
        for index, length in suffix_locations
    ]
    assert [suffix[:depth] for suffix in merged_suffixes] == [
        suffix[:depth] for suffix, _ in suffixes
    ]
    expected_lcp = [
        min(len(commonprefix(pair)), depth)
        for pair in zip([b"", *merged_suffixes], merged_suffixes)
    ]
    assert merged.common_prefixes.tolist() == expected_lcp
    if depth > 12:
        assert (
            transforms.values[merged.interleave].tolist()
            == compute_bwt(byte_strings).tolist()
        )


def test_bwt_of_banana():
    assert [
        chr(symbol - 1) if symbol else "$" for symbol in compute_bwt([b"banana"])
    ] == list("annb$aa")


@pytest.mark.parametrize(
    ("min_bytes", "merge_bytes"), [(100, 2**19), (100, 2_000), (12, 1_500)]
)
def test_deduplication_matches_brute_force(spark, min_bytes, merge_bytes):
    rng = random.Random(0)
    passage = generate_text("passage", 60).encode("ascii", "ignore").decode()
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text("long", 20_000),
        replace_random_words(generate_text("long", 20_000), 0, 100),
        "é" * 90 + "è" * 90,
    ]
    lengths = enumerate([60, 99, 100, 101, 200] * 30)
    texts += [
        f"{generate_text(seed, 9)}{passage[:length]}{seed}{generate_text(seed + 500, 9)}"
        for seed, length in lengths
    ]
    texts += [
        replace_random_words(generate_text("family", 150), seed, rng.randrange(4))
        for seed in range(40)
    ]
    texts += ["".join(rng.choices("ab", [30, 1], k=300)) for _ in range(10)]
    rng.shuffle(texts)
    texts += [
        generate_text("halves", 40)[:70],
        generate_text("halves", 40)[70:140],
        generate_text("halves", 40)[:140],
    ]
    docs = documents(spark, texts)
    rows = sorted(
        remove_repeated_spans(
            docs, find_repeated_spans(docs, min_bytes, merge_bytes)
        ).collect()
    )
    assert [
        (row.n_bytes, row.removed, row.kept) for row in rows
    ] == reference_suffix_dedup(texts, min_bytes)


def test_only_exact_duplicate_documents_bypass_merge(spark):
    passage = generate_text("passage", 120)
    texts = [
        f"{generate_text(seed, 30)} {passage} {generate_text(-seed, 30)}"
        for seed in range(1, 200)
    ]
    texts += [generate_text("copied", 100)] * 3 + ["again " * 20_000]
    docs = documents(spark, texts)
    spans_df = find_repeated_spans(docs, merge_bytes=80_000)
    assert {row.doc_order for row in spans_df.where("is_copy").collect()} == {200, 201}
    merge_only_rows = sorted(
        remove_repeated_spans(docs, spans_df.where("NOT is_copy")).collect()
    )
    expected = [remaining for _, _, remaining in reference_suffix_dedup(texts, 100)]
    assert [
        row.doc_id
        for row, remaining in zip(merge_only_rows, expected)
        if row.kept != remaining
    ] == [200, 201]


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    text = generate_text(0, 100)
    docs = documents(spark, [text, text, text, None], [None, 4, 4, 4]).selectExpr(
        "*", "9 AS start", "9 AS spans"
    )
    rows = (
        remove_repeated_spans(docs, find_repeated_spans(docs))
        .select("doc_id", "kept")
        .collect()
    )
    assert sorted(map(tuple, rows), key=repr) == [
        (4, b""),
        (4, text.encode()),
        (4, text.encode()),
        (None, b""),
    ]


def test_duplicate_rows_are_treated_as_one_document(spark):
    docs = documents(spark, ["ab" * 2_000] * 300, [7] * 300)
    result_df = remove_repeated_spans(
        docs, find_repeated_spans(docs, merge_bytes=8_000)
    )
    assert result_df.groupBy("kept").count().collect() == [(b"ab", 300)]


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert remove_repeated_spans(docs, find_repeated_spans(docs)).collect() == []


def test_digests_match_reference_on_sample_documents(spark, sample_tables):
    texts = [
        doc.text
        for doc in sorted(
            queries.read_table(spark, sample_tables, "documents").collect()
        )
    ]
    expected = [
        (size, size - len(remaining), len(spans), hashlib.sha256(remaining).hexdigest())
        for size, spans, remaining in reference_suffix_dedup(texts, 100)
    ]
    assert [
        row[1:]
        for row in sorted(queries.deduplicated_bytes(spark, sample_tables).collect())
    ] == expected
