"""Score text quality with a two-layer network over pooled word vectors.

Word vectors are learned from all documents, labelled or not. The network's logits are calibrated by temperature
scaling, fitted on out-of-fold predictions, so that scores can be interpreted as probabilities (Guo, Pleiss, Sun and
Weinberger, "On calibration of modern neural networks", 2017).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from watchfloor.llm.arrays import Ragged
from watchfloor.llm.batches import broadcast, map_column
from watchfloor.llm.training import (
    Arrays,
    minimise_with_adam,
    sample_labelled_examples,
    log_odds,
    sigmoid,
)
from watchfloor.llm.word_vectors import (
    RandomIndexing,
    learn_word_vectors,
    pool_token_vectors,
    hash_tokens,
)

# Documents scoring below this are rejected. It is under 0.5 because dropping good text costs more than keeping bad.
MIN_SCORE = 0.3

_TEMPERATURES = np.geomspace(0.25, 16, 97)


@dataclass(frozen=True)
class QualityTrainingConfig:
    """Hyperparameters. The model is fitted on the driver, on the pooled vectors of at most ``max_examples`` texts."""

    max_examples: int = 50_000
    indexing: RandomIndexing = RandomIndexing()
    hidden_units: int = 32
    penalty: float = (
        1.0  # L2 coefficient on half the squared weights, in units of one example's loss
    )
    steps: int = 800
    rate: float = 0.01
    folds: int = 4  # cross-validation folds for temperature scaling


@dataclass(frozen=True)
class QualityModel:
    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: np.ndarray

    def probabilities(self, tokens: Ragged) -> np.ndarray:
        _, logits = _forward(
            vars(self),
            (pool_token_vectors(self.vectors, tokens).astype(np.float64) - self.centre)
            / self.scale,
        )
        return sigmoid(logits / self.temperature)


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    config: QualityTrainingConfig = QualityTrainingConfig(),
) -> QualityModel:
    """Fit the model to the texts in ``docs`` that ``labels (doc_id, label)`` marks as good (1) or bad (0).

    See :func:`~watchfloor.llm.training.sample_labelled_examples` for input edge cases. If either class is missing,
    every text is scored with the smoothed fraction of positive examples, which is 0.5 for an empty training set.
    """
    vectors = learn_word_vectors(docs, config.indexing)
    broadcast_vectors = broadcast(docs.sparkSession, vectors)

    def extract_features(texts: pa.Array) -> pa.Array:
        return Ragged.from_rows(
            pool_token_vectors(broadcast_vectors.value, hash_tokens(texts))
        ).to_binary()

    examples = sample_labelled_examples(
        docs,
        labels,
        map_column("text", extract_features, "binary"),
        config.max_examples,
    )
    table = examples.toArrow().sort_by("doc_id")
    broadcast_vectors.destroy()
    features = Ragged.from_binary(table["features"], "f4").values.reshape(
        len(table), 2 * vectors.shape[1] + 1
    )
    targets = table["label"].to_numpy().astype(np.float32)

    centre = features.sum(axis=0) / max(len(features), 1)
    scale = np.sqrt(
        ((features - centre) ** 2).sum(axis=0) / max(len(features), 1)
    ) + np.float32(1e-3)
    inputs = (features - centre) / scale
    oof_logits = np.zeros(len(targets))
    for fold in range(config.folds):
        val_mask = np.arange(len(targets)) % config.folds == fold
        _, oof_logits[val_mask] = _forward(
            fit_network(inputs[~val_mask], targets[~val_mask], config), inputs[val_mask]
        )
    temperature = fit_temperature(oof_logits, targets)
    return QualityModel(
        vectors,
        centre,
        scale,
        **fit_network(inputs, targets, config),
        temperature=temperature,
    )


def quality_score(
    spark: SparkSession, model: QualityModel, text: Column | str = "text"
) -> Column:
    """Return the probability that the full text is good quality. Null or empty text uses an all-zero pooled vector."""
    broadcast_model = broadcast(spark, model)
    return map_column(
        text,
        lambda texts: pa.array(broadcast_model.value.probabilities(hash_tokens(texts))),
        "double",
    )


def filter_by_quality_score(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep each row whose ``text`` scores at least ``min_score``, preserving duplicate rows and other columns."""
    return docs.where(quality_score(docs.sparkSession, model) >= min_score)


def fit_network(
    inputs: np.ndarray, targets: np.ndarray, config: QualityTrainingConfig
) -> Arrays:
    """Fit a network with one hidden ReLU layer by minimising L2-regularised logistic loss, and return its weights."""
    shape = (inputs.shape[1], config.hidden_units)
    network = {
        "hidden_weights": np.random.default_rng(0)
        .normal(0, shape[0] ** -0.5, shape)
        .astype(np.float32),
        "hidden_bias": np.zeros(config.hidden_units, np.float32),
        "output_weights": np.zeros(config.hidden_units, np.float32),
        "output_bias": np.array(log_odds(targets), np.float32),
    }

    def compute_gradients(batch_indices: np.ndarray) -> Arrays:
        hidden, logits = _forward(network, inputs[batch_indices])
        errors = (sigmoid(logits) - targets[batch_indices]) / len(batch_indices)
        hidden_errors = np.outer(errors, network["output_weights"]) * (hidden > 0)
        l2_coeff = config.penalty / len(targets)
        return {
            "hidden_weights": inputs[batch_indices].T @ hidden_errors
            + l2_coeff * network["hidden_weights"],
            "hidden_bias": hidden_errors.sum(axis=0),
            "output_weights": errors @ hidden + l2_coeff * network["output_weights"],
            "output_bias": errors.sum(),
        }

    if _has_both_classes(targets):
        minimise_with_adam(
            network, compute_gradients, len(targets), config.steps, config.rate
        )
    return network


def fit_temperature(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Grid-search for the temperature that minimises logistic loss.

    Targets are smoothed with one pseudo-count per class, as in Platt scaling. Otherwise, perfectly separated examples
    would push the probabilities towards 0 and 1.
    """
    if not _has_both_classes(targets):
        return np.array(1.0)
    n_positive = targets.sum()
    smoothed_targets = np.where(
        targets == 1,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(targets) - n_positive + 2),
    )
    losses = [
        (
            np.logaddexp(0, logits / temperature)
            - smoothed_targets * logits / temperature
        ).sum()
        for temperature in _TEMPERATURES
    ]
    return np.array(_TEMPERATURES[np.argmin(losses)])


def _forward(network: Arrays, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.maximum(inputs @ network["hidden_weights"] + network["hidden_bias"], 0)
    return hidden, hidden @ network["output_weights"] + network["output_bias"]


def _has_both_classes(targets: np.ndarray) -> bool:
    return 0 < targets.sum() < len(targets)
