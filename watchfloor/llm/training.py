"""Shared utilities for the text classifiers: sampling labelled examples, gradient descent and model persistence."""

import io
from collections.abc import Callable, Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit, xxhash64

Arrays = dict[str, np.ndarray]


def is_held_out(doc_id: Column | str = "doc_id", n_folds: int = 5) -> Column:
    """Return whether a document is in the held-out test fold. Documents with a null id are never held out."""
    column = col(doc_id) if isinstance(doc_id, str) else doc_id
    return coalesce(crc32(column.cast("string")) % n_folds == 0, lit(False))


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, features: Column, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` labelled documents by id hash and return ``(doc_id, label, features)``.

    ``labels`` has columns ``doc_id`` and ``label``. Rows with a null id or a label other than 0 or 1 are ignored.
    Duplicate ids are resolved by taking the maximum label and the minimum ``features`` value.
    """
    valid_labels = labels.selectExpr("doc_id", "int(label) AS label").where(
        "label IN (0, 1)"
    )
    deduplicated_labels = valid_labels.groupBy("doc_id").agg(
        F.max("label").alias("label")
    )
    matched_labels = deduplicated_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .withColumn("features", features)
    )
    return examples.groupBy("doc_id", "label").agg(F.min("features").alias("features"))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def log_odds(labels: np.ndarray) -> float:
    """Return the smoothed log odds of label 1, or 0 if there are no labels."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


def minimise_with_adam(
    parameters: Arrays,
    gradient_fn: Callable[[np.ndarray], Arrays],
    n_examples: int,
    n_steps: int,
    learning_rate: float,
    batch_size: int = 256,
) -> None:
    """Optimise ``parameters`` in place with Adam. ``gradient_fn`` maps a batch of example indices to loss gradients.

    The learning rate decays linearly to zero. Batch sampling is seeded, so the same examples give the same parameters.
    """
    rng = np.random.default_rng(0)
    first_moments = {name: np.zeros_like(values) for name, values in parameters.items()}
    second_moments = {
        name: np.zeros_like(values) for name, values in parameters.items()
    }
    for step in range(1, n_steps + 1 if n_examples else 0):
        step_size = (
            learning_rate
            * (1 - step / n_steps)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, gradient in gradient_fn(
            rng.integers(n_examples, size=batch_size)
        ).items():
            first_moments[name] += 0.1 * (gradient - first_moments[name])
            second_moments[name] += 0.001 * (gradient**2 - second_moments[name])
            parameters[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )


def save_arrays(
    spark: SparkSession, arrays: Mapping[str, np.ndarray], path: str
) -> None:
    """Save a model, passed as ``vars(model)``, to a new Parquet directory on any filesystem that Spark can write to."""
    buffer = io.BytesIO()
    np.savez_compressed(buffer, **arrays)
    spark.createDataFrame([(buffer.getvalue(),)], "arrays binary").write.parquet(path)


def load_arrays(spark: SparkSession, path: str) -> Arrays:
    """Load the arrays written by :func:`save_arrays`, as keyword arguments for the model's constructor."""
    return dict(np.load(io.BytesIO(spark.read.parquet(path).first()["arrays"])))
