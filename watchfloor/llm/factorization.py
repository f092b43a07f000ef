"""A factorization machine over a table of hashed features (Rendle, "Factorization machines", 2010).

Each slot (hash bucket) has a linear weight and a short latent factor vector. An example is a set of slots. Its logit is
the sum of their weights plus the inner products of all pairs of their factor vectors.

Every slot is trained, but each step updates only the slots in its mini-batch. L1 regularization of the weights and
group lasso regularization of the factors shrink uninformative slots to exactly zero, so the fitted model is sparse.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from watchfloor.llm.arrays import Ragged
from watchfloor.llm.training import log_odds, sigmoid
from watchfloor.llm.words import dictionary_encode

# A weight or factor vector with this norm is unlikely to be noise, so its ``chance_penalty`` is halved.
_PROVEN = 0.1


@dataclass(frozen=True)
class LearningSchedule:
    """Optimizer settings for one parameter group. Penalties are per epoch, in units of one example's loss."""

    rate: float
    patience: float  # sum of squared gradients at which the learning rate has decayed by a factor of sqrt(2)
    penalty: float
    chance_penalty: float  # multiplied by the square root of a slot's example count, the scale of its gradient noise


@dataclass(frozen=True)
class FitConfig:
    """Training hyperparameters. Rarer slots are regularized more strongly per example."""

    n_factors: int = 8
    bias: LearningSchedule = LearningSchedule(
        rate=0.1, patience=100, penalty=0, chance_penalty=0
    )
    weights: LearningSchedule = LearningSchedule(
        rate=1.5, patience=1, penalty=0.2, chance_penalty=0.7
    )
    factors: LearningSchedule = LearningSchedule(
        rate=0.01, patience=1_000, penalty=10, chance_penalty=1.5
    )
    common: int = (
        100  # example count at which a slot's factors get half the learning rate; rarer slots get less
    )
    dropout: float = (
        0.3  # fraction of slots dropped in each step, to prevent co-adaptation
    )
    batch_size: int = 64
    epochs: int = 10
    min_steps: int = 300  # small datasets train for extra epochs


@dataclass(frozen=True)
class Machine:
    """A fitted model's nonzero parameter rows. Save it with :func:`~watchfloor.llm.training.save_arrays`."""

    slots: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def logits(self, examples: Ragged) -> np.ndarray:
        """Return the logit of each sequence of slots. Duplicate slots count once."""
        rows = (
            pc.index_in(examples.values, value_set=pa.array(self.slots))
            .fill_null(-1)
            .to_numpy()
        )
        encoded = Ragged(rows, examples.offsets).where(rows >= 0).distinct()
        return self.bias + _forward(self.weights, self.factors, encoded)[0]

    def reduced(self, n_factors: int) -> "Machine":
        """Return the model with ``n_factors`` factors that best approximates this one's pairwise interactions."""
        _, eigenvectors = np.linalg.eigh(self.factors.T @ self.factors)
        return replace(
            self, factors=self.factors @ eigenvectors[:, ::-1][:, :n_factors]
        )


def fit_factorization_machine(
    examples: Ragged, labels: np.ndarray, config: FitConfig = FitConfig()
) -> Machine:
    """Minimize the regularized logistic loss on one or more sets of slots with labels 0 and 1.

    Factors are initialized to small random values and regularized only in the second half of the epochs. This warm-up
    lets the model learn pairwise interactions even when neither slot predicts the label on its own.
    """
    rng = np.random.default_rng(1)
    codes, slots = dictionary_encode(pa.array(examples.values))
    encoded = Ragged(codes, examples.offsets)
    slot_counts = np.bincount(codes).astype(np.float32)
    lr_scale = slot_counts / (slot_counts + config.common)
    bias = _DualAveragingParameters(
        np.full((1, 1), log_odds(labels)), config.bias, np.ones(1), np.ones(1)
    )
    weights = _DualAveragingParameters(
        np.zeros((len(slots), 1)), config.weights, slot_counts, np.ones_like(lr_scale)
    )
    initial_factors = (
        rng.normal(0, 0.02, (len(slots), config.n_factors)) * lr_scale[:, None]
    )
    factors = _DualAveragingParameters(
        initial_factors, config.factors, slot_counts, lr_scale
    )
    weights.step(
        np.arange(len(slots)), np.zeros_like(weights.values), 1 + slot_counts**-1.5
    )  # avoid fitting a single occurrence

    n_batches = math.ceil(len(labels) / config.batch_size)
    n_epochs = max(config.epochs, config.min_steps // n_batches)
    for epoch in range(n_epochs):
        for batch_indices in np.array_split(rng.permutation(len(labels)), n_batches):
            batch = encoded.take(batch_indices)
            batch = batch.where(
                rng.random(len(batch.values), np.float32) >= config.dropout
            )
            batch_codes, rows = (
                np.asarray(part, np.intp)
                for part in dictionary_encode(pa.array(batch.values))
            )
            params = (
                bias.values[0, 0],
                weights.values[rows, 0],
                factors.values.take(rows, axis=0),
            )
            bias_grad, weight_grad, factor_grad = compute_gradients(
                *params, Ragged(batch_codes, batch.offsets), labels[batch_indices]
            )
            epoch_fraction = (
                np.bincount(batch_codes).astype(np.float32) / slot_counts[rows]
            )
            bias.step(np.zeros(1, np.intp), np.full((1, 1), bias_grad), 0)
            weights.step(rows, weight_grad[:, None], epoch_fraction)
            factors.step(rows, factor_grad, epoch_fraction * (2 * epoch >= n_epochs))

    nonzero = weights.values.any(axis=1) | factors.values.any(axis=1)
    return Machine(
        slots.to_numpy()[nonzero],
        np.array(bias.values[0, 0]),
        weights.values[nonzero, 0],
        factors.values[nonzero],
    )


def compute_gradients(
    bias: float,
    weights: np.ndarray,
    factors: np.ndarray,
    examples: Ragged,
    labels: np.ndarray,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the bias, weight and factor gradients of the summed logistic loss. Examples are sets of row indices."""
    logits, factor_sums = _forward(weights, factors, examples)
    errors = sigmoid(bias + logits) - labels
    totals = np.empty((len(weights), 1 + factor_sums.shape[1]), factors.dtype)
    for column, per_example in enumerate([errors, *(errors * factor_sums.T)]):
        totals[:, column] = np.bincount(
            examples.values, np.repeat(per_example, examples.lengths), len(weights)
        )
    return errors.sum(), totals[:, 0], totals[:, 1:] - totals[:, :1] * factors


def average_models(models: Sequence[Machine]) -> Machine:
    """Return a model whose logit is the mean of the given models' logits.

    Inner products are invariant under rotation of the factors, so factors from different fits cannot be summed. They
    are concatenated instead.
    """
    slots = np.unique(np.concatenate([model.slots for model in models]))

    def align_to_slots(model: Machine, values: np.ndarray) -> np.ndarray:
        table = np.zeros((len(slots), *values.shape[1:]), np.float32)
        table[np.searchsorted(slots, model.slots)] = values
        return table

    weights = np.mean(
        [align_to_slots(model, model.weights) for model in models], axis=0
    )
    factors = (
        np.hstack([align_to_slots(model, model.factors) for model in models])
        / len(models) ** 0.5
    )
    return Machine(
        slots, np.array(np.mean([model.bias for model in models])), weights, factors
    )


class _DualAveragingParameters:
    """One parameter row per slot, trained by dual averaging (Xiao, "Dual averaging methods for regularized stochastic
    learning and online optimization", 2010). A row is zero unless its gradient sum's norm exceeds its total penalty.
    """

    def __init__(
        self,
        initial: np.ndarray,
        schedule: LearningSchedule,
        slot_counts: np.ndarray,
        lr_scale: np.ndarray,
    ):
        self.values = initial.astype(np.float32)
        self._schedule = schedule
        self._rates = schedule.rate * lr_scale
        self._chances = schedule.chance_penalty * np.sqrt(slot_counts)
        self._pulls = self.values / self._rates[:, None]
        self._squares = np.ones(len(slot_counts), np.float32)
        self._debts = np.zeros(len(slot_counts), np.float32)

    def step(
        self, rows: np.ndarray, gradient: np.ndarray, epochs: np.ndarray | float
    ) -> None:
        """Apply a gradient update to ``rows``, accumulating the per-epoch penalty scaled by ``epochs``."""
        norms = np.sqrt(_squared_norms(self.values.take(rows, axis=0)))
        penalties = self._schedule.penalty + self._chances[rows] / (1 + norms / _PROVEN)
        penalty_sums = self._debts[rows] = self._debts[rows] + epochs * penalties
        neg_grad_sums = self._pulls[rows] = self._pulls.take(rows, axis=0) - gradient
        sq_grad_sums = self._squares[rows] = (
            self._squares[rows] + _squared_norms(gradient) / self._schedule.patience
        )
        shrinkage = np.maximum(
            1 - penalty_sums / np.sqrt(_squared_norms(neg_grad_sums) + 1e-20), 0
        )
        self.values[rows] = (
            neg_grad_sums
            * (self._rates[rows] * shrinkage / np.sqrt(sq_grad_sums))[:, None]
        )


def _forward(
    weights: np.ndarray, factors: np.ndarray, examples: Ragged
) -> tuple[np.ndarray, np.ndarray]:
    """Return each example's logit without the bias, and its factor sum.

    Pairwise interactions are computed as (square of the sum - sum of the squares) / 2.
    """
    table = np.column_stack([weights - _squared_norms(factors) / 2, factors])
    totals = np.zeros((len(examples), table.shape[1]))
    non_empty = examples.lengths > 0
    totals[non_empty] = np.add.reduceat(
        table.take(examples.values, axis=0), examples.offsets[:-1][non_empty]
    )
    return totals[:, 0] + _squared_norms(totals[:, 1:]) / 2, totals[:, 1:]


def _squared_norms(rows: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", rows, rows)
