from pathlib import Path

import numpy as np
import pyarrow as pa

import corpus_pipeline
from tests.llm.texts import replace_random_words, generate_text
from watchfloor.llm.queries import load_word_tokenizer
from watchfloor.session import get_shared_dir, stage

# The standard columns, plus some whose names collide with the operators' internal columns.
DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, n_chars bigint, kept int, label int, spans int, text_hash int"


def write_tables(spark, data_dir, texts, labels):
    rows = [
        (doc_id, text, None, text and len(text) or 0, 1, 2, 3, 4)
        for doc_id, text in texts
    ]
    spark.createDataFrame(rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_only_targeted_content(spark, tmp_path, tokenizer_folder):
    passage = generate_text("passage", 60)
    clean = [
        *((seed, generate_text(seed, 150)) for seed in range(100)),
        (None, generate_text("long", 30_000)),
    ]
    clean.append((100, f"{generate_text('a', 80)} {passage} {generate_text('b', 80)}"))
    with_passage = (101, f"{generate_text('c', 80)} {passage} {generate_text('d', 80)}")
    without_passage = (101, f"{generate_text('c', 80)} {generate_text('d', 80)}")
    duplicates = [
        clean[0],
        (200, clean[1][1]),
        (201, replace_random_words(clean[2][1], 0, 2)),
        (None, clean[3][1]),
    ]
    spam = [
        (seed, generate_text(seed, 150).replace(" ", "$$$ "))
        for seed in range(300, 340)
    ]
    low_quality = [(400, None), (401, ""), (402, "too short"), (403, "again " * 200)]
    labels = [
        *((doc_id, 1) for doc_id in range(70)),
        *((doc_id, 0) for doc_id in range(300, 325)),
    ]
    data_dir = write_tables(
        spark,
        tmp_path,
        [*clean, with_passage, *duplicates, *spam, *low_quality],
        labels,
    )

    docs = input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    expected_by_stage = [
        [*clean, with_passage, *duplicates, *spam],
        [*clean, with_passage, *duplicates],
        [*clean, with_passage],
        [*clean, without_passage],
    ]
    for (_, stage_fn), texts in zip(
        corpus_pipeline.STAGES[:-1], expected_by_stage, strict=True
    ):
        docs = stage(stage_fn(spark, docs, data_dir))
        expected = [
            (doc_id, text, None, len(text), 1, 2, 3, 4) for doc_id, text in texts
        ]
        assert docs.dtypes == input_df.dtypes
        assert sorted(map(tuple, docs.collect()), key=repr) == sorted(
            expected, key=repr
        )

    tokens_by_doc = {doc_id: [] for doc_id, _ in expected_by_stage[-1]}
    for piece in (
        corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).orderBy("start").collect()
    ):
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    expected_ids = load_word_tokenizer(tokenizer_folder).encode(
        pa.array([text for _, text in expected_by_stage[-1]])
    )
    assert list(tokens_by_doc.values()) == [
        token_ids.tolist() for token_ids in expected_ids
    ]
    assert not list(Path(get_shared_dir(spark)).glob("scratch-*"))


def test_run_deletes_each_staged_corpus_once_next_is_written(
    spark, tmp_path, monkeypatch, new_scratch
):
    scratch_counts = []

    def record_scratch_count(spark, docs, sf_dir):
        scratch_counts.append(len(new_scratch()))
        return docs

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*[("look", record_scratch_count)] * 4, corpus_pipeline.STAGES[-1]],
    )
    pieces_df = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, [(1, generate_text(0, 50)), (2, None)], [])
    )
    assert scratch_counts == [0, 1, 1, 1] and not any(
        name.startswith("scratch-") for name in new_scratch()
    )
    assert sorted(piece.doc_id for piece in pieces_df.collect()) == [1, 2]


def test_empty_corpus_returns_no_sequences(spark, tmp_path, tokenizer_folder):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).collect()
        == []
    )
