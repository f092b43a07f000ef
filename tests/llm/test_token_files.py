import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import to_multiset
from watchfloor.llm.queries import load_byte_pair_codec
from watchfloor.llm.token_files import (
    count_tokens,
    count_written_tokens,
    list_token_files,
    write_token_files,
)

END = 7

# The first token id not used by the byte-level vocabulary.
UNUSED_TOKEN_ID = 50_256


def reference_document_index(token_ids):
    """Return each document's position, start offset, length and whether it ends with a separator."""
    entries, start = [], 0
    for offset, token in enumerate(token_ids):
        if token == END:
            entries.append((len(entries), start, offset - start, True))
            start = offset + 1
    return entries + [(len(entries), start, len(token_ids) - start, False)] * (
        start < len(token_ids)
    )


def counted(files_df, **options):
    return sorted(
        (row.path.rpartition("/")[2], *row[1:])
        for row in count_tokens(files_df, END, **options).collect()
    )


@pytest.mark.parametrize(
    ("dtype", "block_ids"), [("<u2", 1), ("<u2", 4), (">u4", 25), ("<u4", 10_000)]
)
def test_counts_document_tokens_across_block_boundaries(
    spark, tmp_path, dtype, block_ids
):
    rng = random.Random(0)
    tokens_by_file = {
        "mixed": [rng.choice([END, 1, 2, END << 8]) for _ in range(300)],
        "one long document": [1] * 200 + [END],
        "ends_on_block_borders": [1, 1, 1, END, END, 1, 1, END],
        "only_separators": [END] * 9,
        "no_separator": [2] * 50,
        "cut_off": [1, END, 3, 3, 3, 3, 3, 3],
        "empty": [],
    }
    for name, token_ids in tokens_by_file.items():
        np.array(token_ids, dtype).tofile(tmp_path / name)
    expected = [
        (name, *row)
        for name, token_ids in tokens_by_file.items()
        for row in reference_document_index(token_ids)
    ]
    assert counted(
        list_token_files(spark, str(tmp_path)), dtype=dtype, block_ids=block_ids
    ) == sorted(expected)


def test_ignores_duplicate_or_null_file_entries_and_truncated_last_token(
    spark, tmp_path
):
    truncated_file = tmp_path / "torn"
    truncated_file.write_bytes(np.array([1, 2, END], "<u2").tobytes() + b"\x01")
    listing = [
        (truncated_file.as_uri(), 7, 0, 0),
        (truncated_file.as_uri(), 7, 1, 1),
        (None, 4, 0, 0),
        ("file:/absent", None, 0, 0),
    ]
    files_df = spark.createDataFrame(
        listing, "path string, length bigint, first_id int, position int"
    )
    assert counted(files_df) == [("torn", 0, 0, 2, True)]
    assert counted(files_df.limit(0)) == []


def test_round_trip_preserves_ids_and_token_counts(spark, tmp_path, tokenizer_folder):
    codec = load_byte_pair_codec(tokenizer_folder)
    texts = [generate_text(0, 200_000), "twice", "twice", "no id", *EDGE_CASE_TEXTS]
    doc_ids = [0, 1, 1, None, *range(2, 2 + len(EDGE_CASE_TEXTS))]
    docs = documents(spark, texts, doc_ids).selectExpr(
        "*", "0 AS path", "0 AS length", "0 AS n_tokens"
    )
    manifest_df = write_token_files(
        docs, codec, f"{tmp_path}/token files", UNUSED_TOKEN_ID
    )
    expected = [
        (doc_id, token_ids.tolist())
        for doc_id, token_ids in zip(doc_ids, codec.encode(pa.array(texts)))
    ]

    def read_document_tokens(row):
        token_ids = np.fromfile(row.path.removeprefix("file:"), "<u2")
        return (
            row.doc_id,
            np.split(token_ids, np.flatnonzero(token_ids == UNUSED_TOKEN_ID) + 1)[
                row.position
            ][:-1].tolist(),
        )

    assert to_multiset(map(read_document_tokens, manifest_df.collect())) == to_multiset(
        expected
    )
    assert to_multiset(
        count_written_tokens(manifest_df, UNUSED_TOKEN_ID)
    ) == to_multiset((doc_id, len(token_ids), True) for doc_id, token_ids in expected)
    assert (
        count_written_tokens(
            write_token_files(
                docs.limit(0), codec, f"{tmp_path}/none", UNUSED_TOKEN_ID
            ),
            UNUSED_TOKEN_ID,
        ).collect()
        == []
    )


def test_rejects_token_ids_that_overflow_dtype(spark, tmp_path, tokenizer_folder):
    docs = documents(spark, ["several words"])
    with pytest.raises(PythonException, match="must fit"):
        write_token_files(
            docs, load_byte_pair_codec(tokenizer_folder), str(tmp_path), 0, "u1"
        )
