from dataclasses import replace

import numpy as np
import pytest

from tests.support import make_df
from watchfloor.llm.feast import (
    InertiaCounter,
    MissingEigenvaluesError,
    find_eigenpairs_in_interval,
    apply_spectral_projector,
    slice_spectrum,
)
from watchfloor.llm.training import load_arrays, save_arrays
from watchfloor.llm.whitening import (
    WhiteningModel,
    filter_valid_vectors,
    fit_whitening,
    compute_whitening_error,
    whiten,
)

SPECTRA = {
    "even": np.linspace(1, 2, 64),
    "steep": np.geomspace(1e-9, 1, 40),
    "all equal": np.ones(30),
    "ties and near ties": np.repeat([1, 2, 2 + 1e-12, 2 + 1e-8, 2 + 1e-5, 3], 7),
    "low rank": np.append(np.zeros(50), [1, 2, 3]),
    "one outlier": np.append(np.linspace(1, 2, 40), 1e8),
    "single": np.ones(1),
}

INVALID_VECTORS = [
    None,
    [],
    [1.0, None],
    [1.0, float("nan")],
    [float("-inf"), 1.0],
    [1.0, 2.0, 3.0],
]


def make_matrix_with_spectrum(eigenvalues):
    """Return a symmetric matrix with unit Frobenius norm and its eigenvalues in ascending order."""
    rotation, _ = np.linalg.qr(
        np.random.default_rng(0).normal(size=(len(eigenvalues), len(eigenvalues)))
    )
    scaled = np.sort(eigenvalues) / np.linalg.norm(eigenvalues)
    matrix = rotation * scaled @ rotation.T
    return (matrix + matrix.T) / 2, scaled


def make_embeddings_df(spark, vectors):
    return make_df(spark, "vec_id bigint, embedding array<double>", enumerate(vectors))


def test_inertia_counts_eigenvalues_below_each_shift():
    matrix, eigenvalues = make_matrix_with_spectrum(
        np.random.default_rng(1).normal(size=50)
    )
    shifts = np.linspace(-1, 1, 201)
    assert (
        InertiaCounter(matrix).below(shifts).tolist()
        == np.searchsorted(eigenvalues, shifts).tolist()
    )
    assert InertiaCounter(np.array([[0.0, 0.5], [0.5, 0.0]])).below(
        np.array([0.0])
    ).tolist() == [
        1
    ]  # Zero pivot


def test_spectral_projector_keeps_only_eigenvalues_inside_contour():
    gains = np.diag(
        apply_spectral_projector(
            np.diag([0.0, 0.3, 0.45, 0.5, 0.55, 0.7, 1.0]), 0.4, 0.6, np.eye(7)
        )
    )
    assert gains == pytest.approx([0, 0, 1, 1, 1, 0, 0], abs=1e-9)


@pytest.mark.parametrize("spectrum", SPECTRA.values(), ids=SPECTRA)
def test_spectrum_slicing_finds_each_eigenpair_once(spectrum):
    matrix, expected = make_matrix_with_spectrum(spectrum)
    parts = [
        find_eigenpairs_in_interval(matrix, interval)
        for interval in slice_spectrum(InertiaCounter(matrix), 1e-12, 99, 8)
    ]
    eigenvalues, eigenvectors = (np.concatenate(arrays[::-1]) for arrays in zip(*parts))
    assert eigenvalues == pytest.approx(expected[expected > 0], abs=1e-14)
    assert (
        np.abs(eigenvectors @ matrix - eigenvalues[:, None] * eigenvectors).max()
        < 1e-14
    )
    assert np.abs(eigenvectors @ eigenvectors.T - np.eye(len(eigenvalues))).max() < 1e-8


def test_undersized_subspace_raises_missing_eigenvalues_error():
    matrix, _ = make_matrix_with_spectrum(SPECTRA["even"])
    interval = max(
        slice_spectrum(InertiaCounter(matrix), 1e-12, 64, 8),
        key=lambda interval: interval.count,
    )
    with pytest.raises(MissingEigenvaluesError):
        find_eigenpairs_in_interval(
            matrix, replace(interval, subspace=interval.count - 1)
        )


def test_saved_model_matches_dense_solver_with_large_offset_and_many_duplicates(
    spark, tmp_path
):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(900, 48)) @ rng.normal(size=(48, 48)) + 1e8
    vectors[::3] = vectors[1]
    df = make_embeddings_df(spark, vectors.tolist()).repartition(3)
    save_arrays(spark, vars(fit_whitening(df, 20)), str(tmp_path / "model"))
    model = WhiteningModel(**load_arrays(spark, str(tmp_path / "model")))

    centred = (vectors - 1e8) - (vectors - 1e8).mean(axis=0)
    eigenvalues, eigenvectors = (
        array[..., ::-1] for array in np.linalg.eigh(centred.T @ centred / len(centred))
    )
    expected = centred @ eigenvectors[:, :20] / np.sqrt(eigenvalues[:20])
    actual = np.array(
        [row[1] for row in sorted(df.select("vec_id", whiten(spark, model)).collect())]
    )
    assert model.explained == pytest.approx(
        eigenvalues[:20] / eigenvalues.sum(), rel=1e-12
    )
    assert (
        np.abs(actual * np.sign((actual * expected).sum(axis=0)) - expected).max()
        < 1e-7
    )
    assert compute_whitening_error(df, model) < 1e-12
    assert compute_whitening_error(
        df.selectExpr("transform(embedding, x -> 2 * x) AS embedding"), model
    ) == pytest.approx(3)


def test_invalid_vectors_are_excluded_from_fit_and_whiten_to_null(spark):
    valid_vectors = [
        [3.0, 0.0],
        [-3.0, 0.0],
        [0.0, 1.0],
        [0.0, -1.0],
        [0.0, 0.0],
        [0.0, 0.0],
        [0.0, 0.0],
        [0.0, 0.0],
    ]
    df = make_embeddings_df(spark, valid_vectors + INVALID_VECTORS).selectExpr(
        "NULL AS vec_id", "embedding", "0 AS length"
    )
    model = fit_whitening(df)
    assert filter_valid_vectors(df).collect() == [
        (None, vector, 0) for vector in valid_vectors
    ]
    assert model.explained == pytest.approx([0.9, 0.1])
    actual = [row[0] for row in df.select(whiten(spark, model)).collect()]
    assert (
        np.allclose(actual[:8], [[2, 0], [-2, 0], [0, 2], [0, -2], *[[0, 0]] * 4])
        and actual[8:] == [None] * 6
    )


@pytest.mark.parametrize(
    ("vectors", "rank"),
    [
        ([], 0),
        ([None], 0),
        ([[0.1, 0.7]] * 7, 0),
        ([[1.0, 2.0, 3.0], [2.0, 4.0, 6.0], [4.0, 8.0, 12.0]], 1),
    ],
)
def test_zero_variance_components_are_dropped(spark, vectors, rank):
    df = make_embeddings_df(spark, vectors)
    model = fit_whitening(df)
    assert len(model.components) == rank and compute_whitening_error(df, model) < 1e-12
    assert [len(row[0] or ()) for row in df.select(whiten(spark, model)).collect()] == [
        rank
    ] * len(vectors)
