import random
import string
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import settings
from watchfloor.llm import queries
from watchfloor.llm.hilbert import hilbert_keys
from watchfloor.llm.packing import DocumentTokenizer, assemble_sequences, pack_documents


def whole_text_encoder(path):
    reference_tokenizer = Tokenizer.from_file(path)
    reference_tokenizer.encode_special_tokens = True
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids + [2]


@pytest.fixture(scope="module")
def tokenizer(tokenizer_folder):
    return queries.load_word_tokenizer(tokenizer_folder)


@pytest.fixture(scope="module")
def expected_ids(tokenizer_folder):
    return whole_text_encoder(f"{tokenizer_folder}/word_bpe_49k.json")


def sort_and_validate_pieces(pieces_df, sequence_length):
    """Return the sorted pieces, asserting that they are contiguous and fill every sequence except the last."""
    sorted_pieces = sorted(
        pieces_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )
    global_offset = 0
    for piece in sorted_pieces:
        assert (piece.sequence_id, piece.offset) == divmod(
            global_offset, sequence_length
        )
        assert 0 < piece.length <= sequence_length - piece.offset
        global_offset += piece.length
    return sorted_pieces


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 1), (2, 5), (3, 3), (4, 3)]
)
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@given(st.lists(st.text() | st.text(" \n'sΣİa1~,.́\xa0"), max_size=3))
def test_per_word_encoding_matches_whole_text_encoding(tokenizer, expected_ids, texts):
    assert [
        ids.tolist() for ids in tokenizer.encode(pa.array(texts, pa.string()))
    ] == list(map(expected_ids, texts))


def test_whitespace_preserving_tokenizer_encodes_whole_texts(tokenizer_folder):
    path = f"{tokenizer_folder}/byte_bpe_50k.json"
    encoded = DocumentTokenizer.from_file(path, 2).encode(pa.array(EDGE_CASE_TEXTS))
    assert [ids.tolist() for ids in encoded] == list(
        map(whole_text_encoder(path), EDGE_CASE_TEXTS)
    )


def test_packs_every_token_exactly_once_for_edge_case_rows(
    spark, tokenizer, expected_ids
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 20_000),
        "twice",
        "twice",
        "same id",
        "no id",
    ]
    doc_ids = [*range(len(texts) - 4), 50, 50, 50, None]
    docs = documents(spark, texts, doc_ids).selectExpr(
        "*", "0 AS ids", "0 AS place", "0 AS offset"
    )
    pieces_df = pack_documents(docs, tokenizer, 64)
    rebuilt_docs = []
    for piece in sort_and_validate_pieces(pieces_df, 64):
        rebuilt_docs += [[piece.doc_id]] * (piece.start == 0)
        assert len(rebuilt_docs[-1]) - 1 == piece.start
        rebuilt_docs[-1] += np.frombuffer(piece.ids, "<u4").tolist()
    assert Counter(map(tuple, rebuilt_docs)) == Counter(
        (doc_id, *expected_ids(text)) for doc_id, text in zip(doc_ids, texts)
    )

    sequences = sorted(assemble_sequences(pieces_df).collect())
    assert {len(row.ids) for row in sequences[:-1]} == {4 * 64}
    packed_ids = np.frombuffer(b"".join(row.ids for row in sequences), "<u4")
    assert packed_ids.tolist() == [
        token for document in rebuilt_docs for token in document[1:]
    ]


def test_empty_input_returns_no_pieces(spark, tokenizer):
    assert pack_documents(documents(spark, []), tokenizer).collect() == []


def test_similar_documents_are_packed_together_regardless_of_partitioning(
    spark, tokenizer
):
    rng = random.Random(0)
    topics = [
        ["".join(rng.choices(string.ascii_lowercase, k=5)) for _ in range(100)]
        for _ in range(20)
    ]
    docs = documents(
        spark,
        [" ".join(rng.choices(topics[doc_id % 20], k=300)) for doc_id in range(200)],
    )
    pieces, repartitioned_pieces = (
        sort_and_validate_pieces(pack_documents(df, tokenizer), 4096)
        for df in (docs, docs.repartition(3))
    )
    assert pieces == repartitioned_pieces
    topic_order = np.array([piece.doc_id % 20 for piece in pieces if piece.start == 0])
    assert (
        np.diff(topic_order) == 0
    ).mean() > 0.6  # A random order would give about 0.05


def test_duplicate_texts_do_not_cause_partition_skew(spark, tokenizer):
    with settings(spark, {"spark.sql.shuffle.partitions": "8"}):
        pieces_df = pack_documents(
            documents(spark, ["the same text"] * 4_000), tokenizer
        )
    assert (
        max(Counter(pieces_df.selectExpr("spark_partition_id()").collect()).values())
        < 800
    )


def test_packed_pieces_match_reference_on_sample_documents(
    spark, sample_tables, expected_ids
):
    docs = queries.read_table(spark, sample_tables, "documents").collect()
    tokens_by_doc = {doc.doc_id: expected_ids(doc.text) for doc in docs}
    n_packed = defaultdict(int)
    for piece in sort_and_validate_pieces(
        queries.packed_pieces(spark, sample_tables), 4096
    ):
        token_ids = np.array(tokens_by_doc[piece.doc_id], "<u4")
        assert (piece.start, piece.doc_tokens) == (
            n_packed[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        n_packed[piece.doc_id] += piece.length
    assert n_packed == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
