import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.texts import EDGE_CASE_TEXTS, shingles_of, words_of
from watchfloor.llm.arrays import (
    Ragged,
    span_coverage_mask,
    merge_spans,
    window_argmin,
    window_hashes,
)
from watchfloor.llm.batches import CHUNK_BYTES, iter_chunks
from watchfloor.llm.words import Lexicon, hash_items, build_shingle_sets, split_words

short_texts = st.lists(st.none() | st.text("ab \n\té", max_size=30), max_size=6)


@given(short_texts, st.integers(0, 2))
def test_split_words_splits_sliced_arrays_on_ascii_whitespace(texts, offset):
    words = split_words(pa.array(texts + EDGE_CASE_TEXTS, pa.string()).slice(offset))
    actual = [
        [words.vocabulary[code].as_py().decode() for code in codes]
        for codes in words.codes
    ]
    assert actual == [words_of(text) for text in (texts + EDGE_CASE_TEXTS)[offset:]]


@given(short_texts)
def test_hashed_shingle_sets_preserve_intersection_sizes(texts):
    words = split_words(pa.array(texts, pa.string()))
    hashed_sets = [
        set(hashes)
        for hashes in build_shingle_sets(
            words.hashes(), words.codes.offsets[:-1], words.codes.lengths, 5
        )
    ]
    raw_sets = [shingles_of(text) for text in texts]
    assert [len(a & b) for a in hashed_sets for b in hashed_sets] == [
        len(a & b) for a in raw_sets for b in raw_sets
    ]


@given(st.text("ab", max_size=80), st.integers(1, 12))
def test_window_hashes_match_iff_windows_match(text, width):
    hashes = window_hashes(
        hash_items(letter.encode() for letter in text), width
    ).tolist()
    windows = [text[start : start + width] for start in range(len(text) - width + 1)]
    assert [hashes.index(value) for value in hashes] == [
        windows.index(window) for window in windows
    ]


@given(st.lists(st.integers(0, 4), max_size=30), st.integers(1, 9))
def test_window_argmin_selects_leftmost_minimum(values, width):
    windows = [range(start, start + width) for start in range(len(values) - width + 1)]
    actual = window_argmin(np.array(values, np.uint64) << 32, width)
    assert actual.tolist() == [
        min(window, key=values.__getitem__) for window in windows
    ]


@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 20), st.integers(1, 5))))
def test_merge_spans_preserves_coverage_with_fewest_spans(spans):
    doc_ids, starts, lengths = np.array(spans, np.int64).reshape(-1, 3).T
    positions = {
        (doc_id, start + offset)
        for doc_id, start, length in spans
        for offset in range(length)
    }
    merged = list(zip(*merge_spans(doc_ids, starts, lengths)))
    assert [
        (doc_id, start + offset)
        for doc_id, start, length in merged
        for offset in range(length)
    ] == sorted(positions)
    assert len(merged) == sum(
        (doc_id, pos - 1) not in positions for doc_id, pos in positions
    )
    assert set(np.flatnonzero(span_coverage_mask(starts, starts + lengths, 25))) == {
        pos for _, pos in positions
    }


def test_lexicon_cache_eviction_preserves_token_ids():
    lexicon = Lexicon(lambda words: [list(word) for word in words], capacity=2)
    for text in ["a bc d", "bc ef", "", "g a h bc"]:
        words = split_words(pa.array([text]))
        assert lexicon.encode(words.codes, words.vocabulary).values.tolist() == list(
            text.replace(" ", "").encode()
        )


def test_iter_chunks_limits_chunk_size_and_preserves_rows():
    texts = (
        ["x" * (CHUNK_BYTES // 3)] * 7 + [None] * 10_000 + ["y" * 3 * CHUNK_BYTES, "z"]
    )
    chunks = [
        chunk["text"] for chunk in iter_chunks([pa.record_batch({"text": texts})])
    ]
    assert pa.concat_arrays(chunks).to_pylist() == texts
    assert all(
        len(chunk) < 5_000 and Ragged.from_binary(chunk).lengths[1:].sum() < CHUNK_BYTES
        for chunk in chunks
    )
