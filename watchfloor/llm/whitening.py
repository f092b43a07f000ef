"""PCA whitening: project embeddings onto uncorrelated principal components and scale them to unit variance.

Spark computes the mean and covariance of all vectors, :mod:`~watchfloor.llm.feast` finds the leading eigenvectors, and
a column function applies the projection. The data collected to the driver is quadratic in the embedding dimension and
independent of the row count.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    col,
    forall,
    lit,
    posexplode_outer,
)

from watchfloor.functions.sql import to_columns
from watchfloor.llm.batches import broadcast
from watchfloor.llm.feast import EPSILON, compute_leading_eigenpairs


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted whitening model. Save it with :func:`~watchfloor.llm.training.save_arrays`."""

    mean: np.ndarray
    components: (
        np.ndarray
    )  # unit eigenvectors of the covariance as rows, in descending order of eigenvalue
    variances: np.ndarray  # the corresponding eigenvalues
    explained: np.ndarray  # explained variance ratio of each component


def filter_valid_vectors(df: DataFrame, column: str = "embedding") -> DataFrame:
    """Return the rows whose vectors are valid for fitting, preserving all columns and duplicate rows.

    Drops vectors that are null or empty, contain a null or non-finite element, or do not have the most common length.
    Ties for the most common length go to the larger one.
    """
    is_finite = forall(
        column, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))
    )
    valid_df = df.where(is_finite & (array_size(column) > 0))
    length_counts = (
        valid_df.select(array_size(column).alias("length")).groupBy("length").count()
    )
    most_common_length = length_counts.selectExpr(
        "max(struct(count, length)).length"
    ).first()[0]
    return valid_df.where(array_size(column) == lit(most_common_length))


def compute_column_sums(
    vectors: DataFrame, column: str = "embedding"
) -> tuple[int, list]:
    """Return the row count and per-dimension sums of the output of :func:`filter_valid_vectors`.

    Integer sums are exact, or null on overflow.
    """
    entries = vectors.select(
        posexplode_outer(column).alias("dimension", "entry")
    ).where("dimension IS NOT NULL")
    totals = sorted(
        entries.groupBy("dimension")
        .agg(*to_columns("count(*) AS n", "try_sum(entry) AS total"))
        .collect()
    )
    return (totals[0].n if totals else 0), [row.total for row in totals]


def compute_moments(
    vectors: DataFrame, column: str = "embedding"
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and population covariance (divisor n) of the output of :func:`filter_valid_vectors`.

    Vectors are centred before multiplication, so a large common offset does not reduce precision. Each task emits one
    partial matrix, and the matrices are summed in parallel, partitioned by row.
    """
    double_vectors = vectors.select(col(column).cast("array<double>").alias("vector"))
    n, sums = compute_column_sums(double_vectors, "vector")
    if n == 0:
        return np.empty(0), np.empty((0, 0))
    centre = np.array(sums) / n
    entries = (
        double_vectors.mapInArrow(
            partial(_sum_centred_products, centre), "row int, products array<double>"
        )
        .repartition("row")
        .selectExpr("row", "posexplode(products) AS (column, product)")
        .groupBy("row", "column")
        .agg(F.sum("product").alias("product"))
        .toArrow()
    )
    products = np.empty((len(centre) + 1, len(centre)))
    products[entries["row"].to_numpy(), entries["column"].to_numpy()] = (
        entries["product"].to_numpy() / n
    )
    residual_mean = products[
        -1
    ]  # mean of the centred vectors, non-zero only because of rounding error
    covariance = products[:-1] - np.outer(residual_mean, residual_mean)
    return centre + residual_mean, (covariance + covariance.T) / 2


def fit_whitening(
    df: DataFrame, n_components: int = 32, column: str = "embedding"
) -> WhiteningModel:
    """Fit up to ``n_components`` components to all rows of ``df`` that pass :func:`filter_valid_vectors`.

    Zero-variance directions cannot be scaled to unit variance, so too few or identical vectors yield fewer components,
    and empty input yields none. Repeated eigenvalues get an arbitrary orthonormal basis of their eigenspace.
    """
    mean, covariance = compute_moments(filter_valid_vectors(df, column), column)
    if not np.isfinite(np.linalg.norm(covariance)):
        raise OverflowError(
            "the covariance of these vectors is beyond double precision; scale them down first"
        )
    noise_floor = float(np.sum((EPSILON * mean) ** 2))
    variances, components = compute_leading_eigenpairs(
        df.sparkSession, covariance, n_components, noise_floor
    )
    return WhiteningModel(mean, components, variances, variances / np.trace(covariance))


def whiten(
    spark: SparkSession, model: WhiteningModel, vector: Column | str = "embedding"
) -> Column:
    """Project a vector onto the model's components, in units of standard deviations.

    Returns null if the vector is null, contains a null or non-finite element, or does not match the model's dimension.
    """
    broadcast_params = broadcast(
        spark, (model.mean, model.components.T / np.sqrt(model.variances))
    )

    @arrow_udf("array<double>")
    def whiten_batch(vectors: pa.Array) -> pa.Array:
        mean, projection = broadcast_params.value
        is_valid = vectors.value_lengths().fill_null(-1).to_numpy() == len(mean)
        matrix = _to_matrix(vectors.filter(is_valid), len(mean))
        is_finite = np.isfinite(matrix).all(axis=1)
        is_valid[is_valid] = is_finite
        offsets = np.append(0, np.cumsum(is_valid) * projection.shape[1]).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(
            offsets,
            ((matrix[is_finite] - mean) @ projection).ravel(),
            mask=pa.array(~is_valid),
        )

    return whiten_batch(
        (col(vector) if isinstance(vector, str) else vector).cast("array<double>")
    )


def compute_whitening_error(
    df: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity matrix.

    Uses the rows of ``df`` that pass :func:`filter_valid_vectors`. On the training data the result is just rounding
    error. On newer data it measures embedding drift.
    """
    whitened_df = filter_valid_vectors(df, column).select(
        whiten(df.sparkSession, model, column).alias("whitened")
    )
    _, covariance = compute_moments(whitened_df, "whitened")
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def _to_matrix(vectors: pa.Array, n_dims: int) -> np.ndarray:
    return (
        vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), n_dims)
    )


def _sum_centred_products(
    centre: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the rows of a partition's scatter matrix, followed by one row with the sum of its centred vectors."""
    n_dims = len(centre)
    totals = np.zeros((n_dims + 1, n_dims))
    for batch in batches:
        centred = _to_matrix(batch["vector"], n_dims) - centre
        totals[:-1] += centred.T @ centred
        totals[-1] += centred.sum(axis=0)
    indices = np.arange(n_dims + 2, dtype=np.int32)
    yield pa.record_batch(
        {
            "row": indices[:-1],
            "products": pa.ListArray.from_arrays(indices * n_dims, totals.ravel()),
        }
    )
