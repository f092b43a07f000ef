import hashlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.texts import EDGE_CASE_TEXTS, collect_by_doc_id, documents, generate_text
from watchfloor.llm import queries
from watchfloor.llm.bpe import (
    SPLIT_PATTERN,
    BytePairCodec,
    decode_ids,
    encode_and_decode,
    encode_texts,
    read_ranks,
    serialise_model,
)

BYTES = [bytes([byte]) for byte in range(256)]


@pytest.fixture(scope="module")
def codec(tokenizer_folder):
    return queries.load_byte_pair_codec(tokenizer_folder)


@pytest.fixture(scope="module")
def expected_ids(tokenizer_folder):
    ranks = {
        token: rank
        for rank, token in enumerate(
            read_ranks(f"{tokenizer_folder}/byte_bpe_multi_50k.tiktoken")
        )
    }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def encode(tokens, text):
    return (
        BytePairCodec(serialise_model(BYTES + tokens))
        .encode(pa.array([text]))
        .values.tolist()
    )


def test_merges_lowest_rank_first_and_breaks_ties_leftmost():
    assert encode([b"bc", b"ab"], "abc") == [ord("a"), 256]
    assert encode([b"ab", b"bc"], "abc") == [256, ord("c")]
    assert encode([b"aa"], "aaa") == [256, ord("a")]


def test_token_unreachable_by_merges_only_matches_whole_pre_token():
    assert encode([b"abc"], "abc") == [256]
    assert encode([b"abc"], "abcd") == list(b"abcd")


def test_pieces_are_scored_by_negative_rank():
    model = sentencepiece.SentencePieceProcessor(
        model_proto=serialise_model(BYTES + [b"ab"])
    )
    assert [model.get_score(rank) for rank in (0, 97, 256)] == [0, -97, -256]


def test_rejects_invalid_vocabularies(tmp_path):
    with pytest.raises(ValueError, match="256 bytes"):
        serialise_model(BYTES[1:])
    (tmp_path / "gap").write_text("YQ== 0\nYg== 2\n")
    with pytest.raises(ValueError, match="without gaps"):
        read_ranks(tmp_path / "gap")


@given(st.lists(st.text() | st.text(" \n\t'slt1.é\x85\x1c "), max_size=4))
def test_encoding_matches_tiktoken_and_round_trips(codec, expected_ids, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert [token_ids.tolist() for token_ids in ids] == [
        expected_ids(text) for text in texts
    ]
    assert [decoded.tobytes().decode() for decoded in codec.decode(ids)] == texts


def test_handles_edge_case_rows_and_column_name_collisions(spark, codec, expected_ids):
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 400_000), "twice", "twice"]
    docs = documents(spark, texts, [None] * len(texts)).selectExpr(
        "*", "1 AS ids", "2 AS decoded", "3 AS other"
    )
    rows = decode_ids(encode_texts(docs, codec), codec).collect()
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in rows] == [
        expected_ids(text or "") for text in texts
    ]
    assert [(row.decoded.decode(), row.other) for row in rows] == [
        (text or "", 3) for text in texts
    ]
    assert encode_and_decode(docs, codec).select(docs.columns).collect() == rows
    assert decode_ids(encode_texts(docs.limit(0), codec), codec).collect() == []


def test_invalid_utf8_becomes_replacement_character(spark, codec):
    invalid_df = spark.sql(
        "SELECT string(X'61FF62') AS text"
    )  # Intentionally invalid UTF-8
    assert (
        decode_ids(encode_texts(invalid_df, codec), codec).first().decoded.decode()
        == "a�b"
    )


def test_sample_document_digests_match_reference(spark, sample_tables, expected_ids):
    rows_by_doc_id = collect_by_doc_id(
        queries.byte_pair_round_trip(spark, sample_tables)
    )
    for doc in queries.read_table(spark, sample_tables, "documents").collect():
        ids = np.array(expected_ids(doc.text), "<u4")
        digests = [
            hashlib.sha256(content).hexdigest() for content in (ids, doc.text.encode())
        ]
        assert list(rows_by_doc_id.pop(doc.doc_id)) == [doc.doc_id, len(ids), *digests]
    assert not rows_by_doc_id
