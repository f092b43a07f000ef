"""Tests for the toxicity classifier. All insults and group names are made-up words."""

from dataclasses import replace
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest

from tests.llm.test_classifiers import make_labels_df, scores
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text
from watchfloor.llm import queries
from watchfloor.llm.arrays import Ragged
from watchfloor.llm.factorization import (
    FitConfig,
    Machine,
    average_models,
    compute_gradients,
)
from watchfloor.llm.toxicity import (
    ToxicityTrainingConfig,
    toxicity_score,
    train_toxicity,
)
from watchfloor.llm.training import load_arrays, save_arrays

EXAMPLES = [[], [3], [0, 1, 2, 3, 4, 5], [], [5, 1], [4, 2, 0], []]


def make_random_model(seed, feature_ids) -> Machine:
    rng = np.random.default_rng(seed)
    return Machine(
        np.array(feature_ids),
        *(
            np.array(rng.normal(size=shape))
            for shape in ((), len(feature_ids), (len(feature_ids), 3))
        ),
    )


def to_ragged(examples) -> Ragged:
    return Ragged.from_lengths(
        np.array([feature_id for example in examples for feature_id in example]),
        list(map(len, examples)),
    )


def reference_logits(model, examples) -> np.ndarray:
    """Compute logits by explicitly summing the bias, known feature weights and pairwise interactions."""
    known_features = model.slots.tolist()
    example_indices = [
        [
            known_features.index(feature_id)
            for feature_id in set(example)
            if feature_id in known_features
        ]
        for example in examples
    ]
    interactions = [
        sum(model.factors[a] @ model.factors[b] for a, b in combinations(indices, 2))
        for indices in example_indices
    ]
    return (
        model.bias
        + np.array([model.weights[indices].sum() for indices in example_indices])
        + interactions
    )


def test_logits_match_pairwise_reference():
    model = make_random_model(0, [5, 0, 3, 1, 4])
    examples = [*EXAMPLES, [1, 1, 5, 9, 1]]
    assert model.logits(to_ragged(examples)) == pytest.approx(
        reference_logits(model, examples)
    )


def test_gradients_match_finite_differences():
    model = make_random_model(1, range(6))
    labels = np.array([0, 1, 1, 1, 0, 1, 0])

    def estimate_gradient(values, index):
        losses = []
        for step in (1e-6, -2e-6, 1e-6):
            values[index] += step
            logits = reference_logits(model, EXAMPLES)
            losses.append((np.logaddexp(0, logits) - labels * logits).sum())
        return (losses[0] - losses[1]) / 2e-6

    parameters = model.bias, model.weights, model.factors
    for values, gradient in zip(
        parameters,
        compute_gradients(*parameters, to_ragged(EXAMPLES), labels),
        strict=True,
    ):
        assert np.ravel(gradient) == pytest.approx(
            [estimate_gradient(values, index) for index in np.ndindex(values.shape)],
            abs=1e-6,
        )


def test_averaged_model_returns_mean_logits():
    models = [
        make_random_model(seed, feature_ids)
        for seed, feature_ids in enumerate([[0, 1, 2], [5, 2, 4, 1], [3]])
    ]
    expected = np.mean([reference_logits(model, EXAMPLES) for model in models], axis=0)
    assert average_models(models).logits(to_ragged(EXAMPLES)) == pytest.approx(
        expected, abs=1e-5
    )


def test_rank_reduction_is_lossless_for_average_of_rotated_models():
    model = make_random_model(2, range(6))
    rotation, _ = np.linalg.qr(np.random.default_rng(0).normal(size=(3, 3)))
    reduced = average_models(
        [model, replace(model, factors=model.factors @ rotation)]
    ).reduced(3)
    assert reduced.factors.shape == (6, 3)
    assert reduced.logits(to_ragged(EXAMPLES)) == pytest.approx(
        reference_logits(model, EXAMPLES), abs=1e-4
    )


@pytest.mark.parametrize(
    ("training", "n_each", "accuracies"),
    [
        (ToxicityTrainingConfig(), 60, (0.99, 1)),
        (ToxicityTrainingConfig(shard_examples=400), 250, (0.99, 1)),
        (ToxicityTrainingConfig(fitting=FitConfig(n_factors=0)), 60, (0.3, 0.7)),
    ],
    ids=["one shard", "three shards", "weights alone"],
)
def test_interaction_terms_detect_toxic_pairs_of_neutral_words(
    spark, training, n_each, accuracies
):
    phrase_labels = {
        "grubbish marlins": 1,
        "snarfy pelvans": 1,
        "grubbish pelvans": 0,
        "snarfy marlins": 0,
    }
    texts = [
        f"{generate_text(f'{phrase}{seed}', 40)} {phrase}"
        for seed in range(n_each)
        for phrase in phrase_labels
    ]
    model = train_toxicity(
        documents(spark, texts),
        make_labels_df(spark, list(phrase_labels.values()) * n_each),
        training,
    )
    held_out_texts = [
        f"{phrase.title()}! {generate_text(f'{seed}{phrase}', 40)}"
        for seed in range(50)
        for phrase in phrase_labels
    ]
    is_correct = (scores(spark, held_out_texts, toxicity_score(model)) >= 0.5) == list(
        phrase_labels.values()
    ) * 50
    assert accuracies[0] <= is_correct.mean() <= accuracies[1]


def test_reloaded_model_detects_insult_at_end_of_long_text(spark, tmp_path):
    texts = [
        generate_text(seed, 80) + " grubbish" * (seed % 5 == 0) for seed in range(300)
    ] + EDGE_CASE_TEXTS
    labels_df = make_labels_df(
        spark, [int("grubbish" in (text or "")) for text in texts]
    )
    save_arrays(
        spark,
        vars(train_toxicity(documents(spark, texts), labels_df)),
        str(tmp_path / "model"),
    )
    loaded_model = Machine(**load_arrays(spark, str(tmp_path / "model")))
    long_text = generate_text("long", 200_000)
    predictions = scores(
        spark,
        [f"{long_text} “GRUBBISH”", long_text, *EDGE_CASE_TEXTS],
        toxicity_score(loaded_model),
    )
    assert (
        predictions[0] > 0.9
        and (predictions[1:] < 0.1).all()
        and (predictions >= 0).all()
    )


def test_training_without_words_learns_only_class_prior(spark):
    model = train_toxicity(
        documents(spark, [None, "", "...", " "]), make_labels_df(spark, [0, 1, 0, 1])
    )
    assert scores(spark, EDGE_CASE_TEXTS, toxicity_score(model)) == pytest.approx(0.5)


def test_held_out_recall_and_false_positive_rate_meet_targets(spark, sample_tables):
    data_dir = str(Path(sample_tables).with_name("sf0.1"))
    held_out_df = queries.toxicity_scores(spark, data_dir).where("held_out")
    labelled_df = held_out_df.join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    positive_rate_by_label = dict(
        labelled_df.groupBy("toxic").avg("predicted").collect()
    )
    assert (
        positive_rate_by_label[1] >= 0.9 and positive_rate_by_label[0] <= 0.01
    ), positive_rate_by_label
