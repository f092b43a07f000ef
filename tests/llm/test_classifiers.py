import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text
from watchfloor.llm import queries
from watchfloor.llm.arrays import Ragged
from watchfloor.llm.quality_classifier import (
    QualityModel,
    QualityTrainingConfig,
    fit_network,
    fit_temperature,
    filter_by_quality_score,
    quality_score,
    train_quality,
)
from watchfloor.llm.toxicity import toxicity_score, train_toxicity
from watchfloor.llm.training import (
    sample_labelled_examples,
    load_arrays,
    save_arrays,
    sigmoid,
)
from watchfloor.llm.word_vectors import (
    RandomIndexing,
    learn_word_vectors,
    pool_token_vectors,
    hash_tokens,
)

SMALL_TRAINING_CONFIG = QualityTrainingConfig(
    indexing=RandomIndexing(rows=2**12, dimensions=32)
)


def make_labels_df(spark, labels):
    return spark.createDataFrame(list(enumerate(labels)), "doc_id bigint, label int")


def scores(spark, texts, column):
    return np.array(
        [row[0] for row in documents(spark, texts).select(column).collect()]
    )


def test_tokens_with_same_context_get_similar_vectors_regardless_of_partitioning(spark):
    texts = [
        f"{before} {noun} {after}"
        for noun in ("cat", "dog")
        for before, after in pairwise(generate_text(0, 200).split())
    ]
    docs = documents(spark, [*texts, "1 tax 2", "3 tax 4", None, "alone"])
    vectors = learn_word_vectors(docs, SMALL_TRAINING_CONFIG.indexing)
    cat_vec, dog_vec, tax_vec, alone_vec = vectors[
        hash_tokens(pa.array(["cat dog tax alone"])).values % len(vectors)
    ]
    assert (
        cat_vec @ dog_vec > 0.99
        and abs(cat_vec @ tax_vec) < 0.6
        and not alone_vec.any()
    )
    assert np.array_equal(
        vectors, learn_word_vectors(docs.repartition(3), SMALL_TRAINING_CONFIG.indexing)
    )


def test_context_sums_of_varying_magnitude_aggregate_across_partitions(
    spark, monkeypatch
):
    docs = documents(
        spark,
        [
            f"a{count} b{count} " * count + "end"
            for count in (1, 127, 128, 32_767, 32_768, 70_000)
        ],
    )
    expected = learn_word_vectors(docs.coalesce(1), SMALL_TRAINING_CONFIG.indexing)
    monkeypatch.setattr(
        "watchfloor.llm.word_vectors.shuffle_partitions", lambda df: 257
    )
    assert np.array_equal(
        expected,
        learn_word_vectors(docs.repartition(6), SMALL_TRAINING_CONFIG.indexing),
    )


def test_vector_direction_is_independent_of_token_frequency(spark):
    expected = learn_word_vectors(
        documents(spark, ["left right"]), SMALL_TRAINING_CONFIG.indexing
    )
    for count in (128, 32_768):
        docs = spark.range(0, count, 1, 1).selectExpr("'left right' AS text")
        assert np.allclose(
            learn_word_vectors(docs, SMALL_TRAINING_CONFIG.indexing), expected
        )


def test_word_vectors_and_scores_match_reference_implementation(spark):
    texts = [
        *(
            generate_text(seed, 60).replace(" ", "$ " if seed % 3 else " ")
            for seed in range(60)
        ),
        *EDGE_CASE_TEXTS,
    ]
    model = train_quality(
        documents(spark, texts),
        make_labels_df(spark, [int(seed % 3 == 0) for seed in range(60)]),
        SMALL_TRAINING_CONFIG,
    )
    n_rows, dimensions = model.vectors.shape
    tokens = [
        (hash_tokens(pa.array([text], pa.string())).values % n_rows).tolist()
        for text in texts
    ]

    context_sums = np.zeros(model.vectors.shape)
    random_bits = np.random.PCG64(0).random_raw(
        (2, SMALL_TRAINING_CONFIG.indexing.signs, n_rows)
    )
    for left, right in (pair for doc_tokens in tokens for pair in pairwise(doc_tokens)):
        for token, neighbour_bits in (
            (left, random_bits[0, :, right]),
            (right, random_bits[1, :, left]),
        ):
            for bits in neighbour_bits.tolist():
                context_sums[token, bits // 2 % dimensions] += 1 if bits % 2 else -1
    vectors = np.array(
        [row / np.linalg.norm(row) if row.any() else row for row in context_sums]
    )
    assert np.allclose(model.vectors, vectors, atol=1e-6)

    def reference_score(doc_tokens):
        embeddings = vectors[doc_tokens] if doc_tokens else np.zeros((1, dimensions))
        pooled = np.array(
            [
                *embeddings.mean(axis=0),
                *embeddings.std(axis=0),
                sum(a @ b for a, b in pairwise(embeddings)) / len(embeddings),
            ]
        )
        hidden = np.maximum(
            (pooled - model.centre) / model.scale @ model.hidden_weights
            + model.hidden_bias,
            0,
        )
        return 1 / (
            1
            + np.exp(
                -(hidden @ model.output_weights + model.output_bias) / model.temperature
            )
        )

    assert scores(spark, texts, quality_score(spark, model)) == pytest.approx(
        list(map(reference_score, tokens)), abs=1e-3
    )


def test_blockwise_pooling_includes_all_tokens_of_long_text():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(50, 4)).astype(np.float32)
    tokens = np.sort(rng.integers(50, size=10_000))
    embeddings = vectors[tokens].astype(float)
    expected = [
        *embeddings.mean(axis=0),
        *embeddings.std(axis=0),
        (embeddings[1:] * embeddings[:-1]).sum() / len(tokens),
    ]
    assert np.allclose(
        pool_token_vectors(vectors, Ragged.from_lengths(tokens, [0, len(tokens)])),
        [[0] * 9, expected],
        atol=1e-3,
    )


def test_hidden_layer_learns_nonlinear_decision_boundary():
    inputs = np.random.default_rng(0).normal(size=(2_000, 2)).astype(np.float32)
    targets = (inputs[:, 0] * inputs[:, 1] > 0).astype(np.float32)
    network = fit_network(inputs[:1_500], targets[:1_500], QualityTrainingConfig())
    hidden = np.maximum(
        inputs[1_500:] @ network["hidden_weights"] + network["hidden_bias"], 0
    )
    assert (
        (hidden @ network["output_weights"] + network["output_bias"] > 0)
        == targets[1_500:]
    ).mean() > 0.95


def test_temperature_scaling_calibrates_overconfident_logits():
    rng = np.random.default_rng(0)
    true_logits = rng.normal(0, 2, 20_000)
    targets = (rng.random(20_000) < sigmoid(true_logits)).astype(float)
    assert fit_temperature(3 * true_logits, targets) == pytest.approx(3, rel=0.1)


def test_reloaded_quality_model_handles_edge_case_rows(spark, tmp_path):
    def generate_spam(seed):
        return generate_text(seed, 60).replace(" ", "$$$ ")

    texts = [
        generate_spam(seed) if seed % 4 == 0 else generate_text(seed, 60)
        for seed in range(200)
    ]
    labels = make_labels_df(spark, [int(seed % 4 != 0) for seed in range(200)])
    save_arrays(
        spark,
        vars(
            train_quality(
                documents(spark, texts + EDGE_CASE_TEXTS), labels, SMALL_TRAINING_CONFIG
            )
        ),
        str(tmp_path / "model"),
    )
    model = QualityModel(**load_arrays(spark, str(tmp_path / "model")))
    clean_text = generate_text("unseen", 100_000)
    docs = documents(
        spark, [clean_text, clean_text, generate_spam("unseen")], [None, None, 1]
    ).selectExpr("*", "0 AS score")
    assert filter_by_quality_score(docs, model).collect() == [(None, clean_text, 0)] * 2
    actual = scores(spark, EDGE_CASE_TEXTS, quality_score(spark, model))
    assert ((actual >= 0) & (actual <= 1)).all() and actual[0] == actual[1]


@pytest.mark.parametrize(
    ("texts", "labels", "share"),
    [([], [], 0.5), (["a b", None, "c"], [1, 1, None], 0.75)],
)
def test_scores_fall_back_to_smoothed_prior_when_class_is_missing(
    spark, texts, labels, share
):
    docs = documents(spark, texts)
    labels_df = make_labels_df(spark, labels)
    assert scores(
        spark, EDGE_CASE_TEXTS, toxicity_score(train_toxicity(docs, labels_df))
    ) == pytest.approx(share)
    assert scores(
        spark,
        EDGE_CASE_TEXTS,
        quality_score(spark, train_quality(docs, labels_df, SMALL_TRAINING_CONFIG)),
    ) == pytest.approx(share)


def test_sampling_respects_limit_and_ignores_invalid_labels(spark):
    docs = documents(
        spark, ["b", "a", "c", "d", "e", "f"], [1, 1, 2, 3, 4, None]
    ).selectExpr("*", "5 AS label")
    rows = [
        (1, 0),
        (1, 1),
        (2, 0),
        (3, None),
        (4, 2),
        (None, 1),
        *((unmatched_id, 1) for unmatched_id in range(10, 50)),
    ]
    labels = spark.createDataFrame(rows, "doc_id bigint, label int").selectExpr(
        "*", "'x' AS text"
    )
    assert sorted(
        sample_labelled_examples(docs, labels, docs["text"], 2).collect()
    ) == [(1, 1, "a"), (2, 0, "c")]
    assert sample_labelled_examples(docs, labels, docs["text"], 1).count() == 1


@pytest.mark.parametrize(
    ("query", "column"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_predicts_held_out_labels_without_leakage(
    spark, sample_tables, tmp_path, query, column
):
    predictions = sorted(query(spark, sample_tables).collect())
    assert [row.held_out for row in predictions] == [
        zlib.crc32(str(row.doc_id).encode()) % 5 == 0 for row in predictions
    ]
    labels = pq.read_table(f"{sample_tables}/labels.parquet").to_pylist()
    held_out_labels = [
        label for label in labels if predictions[label["doc_id"]].held_out
    ]
    assert (
        np.mean(
            [
                predictions[label["doc_id"]].predicted == label[column]
                for label in held_out_labels
            ]
        )
        >= 0.95
    )

    for label in held_out_labels:
        label[column] = 1 - label[column]
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    docs_table = pq.read_table(
        f"{sample_tables}/documents.parquet", columns=["doc_id", "text"]
    )
    pq.write_table(docs_table, tmp_path / "documents.parquet")
    assert sorted(query(spark, str(tmp_path)).collect()) == predictions


@pytest.mark.parametrize("query", [queries.toxicity_scores, queries.quality_scores])
def test_empty_tables_produce_no_scores(spark, tmp_path, query):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert query(spark, str(tmp_path)).collect() == []
