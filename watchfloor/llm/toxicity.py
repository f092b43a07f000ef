"""Score toxicity with a :mod:`~watchfloor.llm.factorization` machine over hashed words and stems.

Each term hashes to a slot with a weight and latent factors. The factors capture interactions between terms that are
harmless alone but toxic together, such as a harsh word and the name of a group. Terms are deduplicated and the logit is
not normalised by length, so a few toxic words are not diluted in a long text.

Each task fits a model to one shard of the labelled examples, and the models are averaged (Zinkevich, Weimer, Smola
and Li, "Parallelized stochastic gradient descent", 2010). The driver collects the fitted models, never the features.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row

from watchfloor.llm.arrays import Ragged
from watchfloor.llm.batches import map_column, map_groups
from watchfloor.llm.factorization import (
    FitConfig,
    Machine,
    average_models,
    fit_factorization_machine,
)
from watchfloor.llm.scratch import scratch_tables
from watchfloor.llm.terms import split_terms
from watchfloor.llm.training import sample_labelled_examples, log_odds, sigmoid

# Number of hash buckets for terms.
NUM_SLOTS = 2**22

# Word prefixes of these lengths are added as terms, so that the model generalises to unseen inflections.
STEM_LENGTHS = (4, 5, 6, 7)

_SHARD_MODEL_SCHEMA = (
    "shard int, slots binary, bias double, weights binary, factors binary"
)


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training settings: use at most ``max_examples`` labelled documents, with about ``shard_examples`` per task."""

    max_examples: int = 50_000
    shard_examples: int = 4_500
    fitting: FitConfig = FitConfig()


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> Machine:
    """Fit the model to the texts in ``docs`` that ``labels (doc_id, label)`` marks as toxic (1) or non-toxic (0).

    See :func:`~watchfloor.llm.training.sample_labelled_examples` for how invalid and duplicate rows are handled. If
    either class is missing, as with empty input, return a bias-only model that scores every text with the smoothed
    fraction of toxic examples.
    """
    packed_slots = map_column(
        "text",
        lambda texts: hash_terms_to_slots(texts).distinct().to_binary(),
        "binary",
    )
    with scratch_tables(docs.sparkSession) as materialise:
        examples = materialise(
            sample_labelled_examples(docs, labels, packed_slots, config.max_examples)
        )
        label_values = examples.select("label").toArrow()["label"].to_numpy()
        if len(set(label_values)) < 2:
            return Machine(
                np.empty(0, np.uint32),
                np.array(log_odds(label_values)),
                np.empty(0),
                np.empty((0, 0)),
            )
        shard_expr = f"pmod(hash(doc_id), {math.ceil(len(label_values) / config.shard_examples)}) AS shard"
        shard_models = map_groups(
            examples.selectExpr("*", shard_expr),
            "shard",
            partial(_fit_shard, config.fitting),
            _SHARD_MODEL_SCHEMA,
        )
        models = [
            _deserialise_model(row, config.fitting)
            for row in sorted(shard_models.collect())
        ]
    return average_models(models).reduced(config.fitting.n_factors)


def toxicity_score(model: Machine, text: Column | str = "text") -> Column:
    """Return the probability that the whole text is toxic. A null or empty text is scored from the bias alone."""
    return map_column(
        text,
        lambda texts: pa.array(sigmoid(model.logits(hash_terms_to_slots(texts)))),
        "double",
    )


def hash_terms_to_slots(texts: pa.Array) -> Ragged:
    """For each text, return the hash slot of every case-folded word, followed by the slots of that word's stems."""
    words = split_terms(texts, str.casefold).words()
    stem_hashes = [
        words.hashes(length).values + 1 for length in STEM_LENGTHS
    ]  # +1 distinguishes a stem from an identical word
    term_mask = words.lengths[:, None] > np.array([0, *STEM_LENGTHS])
    slots_by_word = Ragged.from_rows(
        np.column_stack([words.hashes().values, *stem_hashes]) % NUM_SLOTS
    )
    return Ragged(
        slots_by_word.values, slots_by_word.offsets[words.starts.offsets]
    ).where(term_mask.ravel())


def _fit_shard(fitting: FitConfig, shard: pa.Table) -> pa.Table:
    examples = shard.sort_by(
        "doc_id"
    )  # sort so that a retried task fits the same model
    model = fit_factorization_machine(
        Ragged.from_binary(examples["features"], "<u4"),
        examples["label"].to_numpy(),
        fitting,
    )
    serialised = {name: [values.tobytes()] for name, values in vars(model).items()}
    return pa.table(
        {"shard": shard["shard"][:1], **serialised, "bias": [float(model.bias)]}
    )


def _deserialise_model(row: Row, fitting: FitConfig) -> Machine:
    weights, factors = (
        np.frombuffer(row[name], "<f4") for name in ("weights", "factors")
    )
    slots = np.frombuffer(row.slots, "<u4")
    return Machine(
        slots,
        np.array(row.bias),
        weights,
        factors.reshape(len(slots), fitting.n_factors),
    )
