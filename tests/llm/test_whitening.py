"""Test contour integration and whitening against a dense eigensolver."""

import math

import numpy as np
import pytest

from addrforge.errors import RejectedInputError, VerificationError
from addrforge.llm import feast, queries, whitening
from tests.llm.corpus import keeps_clashing_columns, with_clashing_columns
from tests.support import frame, rows_of, stored, to_sorted_tuples

SPECTRA = {
    "even": np.linspace(2, 1, 40),
    "steep": 10.0 ** -np.arange(12),
    "tied": np.array([5, 3, 3, 3, 1, 1, 1, 1, 1, 1, 1, 0.5]),
    "all equal": np.ones(30),
    "nearly tied": 1 + 1e-9 * np.arange(20, 0, -1),
    "just apart": 1 + 3e-6 * np.arange(20, 0, -1),
    "low rank": np.array([4, 2, 1, 0, 0, 0, 0, 0, 0, 0]),
    "single": np.array([7.0]),
}
INVALID_VECTORS = [
    (90, None),
    (91, [None, 1.0]),
    (92, [math.nan, 1.0]),
    (93, [1.0, -math.inf]),
]


def make_matrix_with_spectrum(eigenvalues):
    rotation = np.linalg.qr(
        np.random.default_rng(1).normal(size=(len(eigenvalues),) * 2)
    ).Q
    matrix = rotation * eigenvalues @ rotation.T
    return (matrix + matrix.T) / 2, rotation


def embeddings(spark, rows):
    return frame(spark, rows, "vec_id bigint, embedding array<double>").repartition(3)


@pytest.mark.parametrize("name", SPECTRA)
def test_leading_eigenpairs(name):
    matrix, _ = make_matrix_with_spectrum(SPECTRA[name])
    expected = SPECTRA[name][SPECTRA[name] > 0][:8]
    eigenvalues, eigenvectors = feast.leading_eigenpairs(matrix, 8)
    assert eigenvalues == pytest.approx(expected, abs=1e-13)
    assert np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max() < 1e-13
    assert np.abs(eigenvectors.T @ eigenvectors - np.eye(len(eigenvalues))).max() < 1e-8


def test_contour_integral_projects_onto_interval_eigenspace():
    matrix, eigenvectors = make_matrix_with_spectrum(np.array([9, 5.1, 5, 4.9, 1]))
    projector = feast.project(matrix, np.eye(5), 4, 6)
    assert (
        np.abs(projector - eigenvectors[:, 1:4] @ eigenvectors[:, 1:4].T).max() < 1e-5
    )


def test_inertia_counts_eigenvalues_and_detects_missing_eigenvalue():
    matrix, _ = make_matrix_with_spectrum(SPECTRA["tied"])
    inertia = feast.Inertia(matrix)
    assert inertia.above([6, 4, 2, 0.7, 0]).tolist() == [0, 1, 4, 11, 12]
    mismatched_matrix, _ = make_matrix_with_spectrum(
        np.array([5, 3, 3, 1, 1, 1, 1, 1, 1, 1, 1, 0.5])
    )
    with pytest.raises(VerificationError):
        feast.eigenpairs_between(mismatched_matrix, inertia, 2.5, 3.5)


def test_query_matches_dense_eigensolver(spark, sample_dir):
    input_rows = sorted(stored(sample_dir, "embeddings"), key=lambda row: row["vec_id"])
    x = (
        np.floor(1024 * np.array([row["embedding"] for row in input_rows])).astype(
            np.int64
        )
        + 100_000
    )
    centred = x - x.mean(axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(centred.T @ centred / len(x))
    expected = (centred @ eigenvectors / np.sqrt(eigenvalues))[:, :-9:-1]

    result = (
        queries.whitened_embeddings(spark, sample_dir)
        .orderBy("vec_id", "component")
        .toArrow()
    )
    actual = {
        name: result[name].to_numpy().reshape(-1, 8) for name in result.column_names
    }
    assert actual["vec_id"][:, 0].tolist() == [row["vec_id"] for row in input_rows]
    assert np.all(actual["component"] == range(1, 9)) and np.all(actual["n"] == len(x))
    assert np.all(
        actual["deviation"].T == np.square(len(x) * x - x.sum(axis=0)).sum(axis=1)
    )
    signs = np.sign(actual["whitened"][0] * expected[0])
    assert np.abs(actual["whitened"] - expected * signs).max() < 1e-10
    assert np.allclose(
        actual["explained"], eigenvalues[:-9:-1] / eigenvalues.sum(), rtol=1e-12
    )
    assert actual["identity_error"].max() < 1e-12


def test_preserves_precision_with_large_mean_offset(spark):
    noise = np.random.default_rng(2).normal(size=(500, 6)) * [30, 10, 3, 1, 0.3, 0.1]
    embeddings_df = embeddings(spark, enumerate((noise + 1e9).tolist()))
    model = whitening.fit_whitening(embeddings_df, 6)
    assert model.variances == pytest.approx(
        np.linalg.eigvalsh(np.cov(noise.T, ddof=0))[::-1]
    )
    assert whitening.identity_error(whitening.whiten(embeddings_df, model)) < 1e-9


@pytest.mark.parametrize("shape", ["wild entry", "wild vector", "nearly flat", "flat"])
def test_recovers_and_whitens_components_of_ill_conditioned_data(spark, shape):
    rng = np.random.default_rng(4)
    noise = rng.integers(-9, 10, (70, 12)).astype(float)
    low_rank = (
        rng.integers(-9_999, 9_999, (70, 2))
        @ rng.integers(-9_999, 9_999, (2, 12))
        * 1.0
    )
    matrix = {
        "wild entry": noise + 1e10 * np.eye(1, noise.size).reshape(noise.shape),
        "wild vector": noise * (1 + 1e8 * np.eye(70, 1)),
        "nearly flat": low_rank + noise,
        "flat": low_rank,
    }[shape]
    embeddings_df = embeddings(spark, enumerate(matrix.tolist()))
    model = whitening.fit_whitening(embeddings_df, 8)
    expected = np.linalg.svd(matrix - matrix.mean(axis=0), compute_uv=False) ** 2 / len(
        matrix
    )
    assert model.variances == pytest.approx(expected[: 2 if shape == "flat" else 8])
    assert whitening.identity_error(whitening.whiten(embeddings_df, model)) < 1e-6


def test_handles_edge_case_rows_and_clashing_columns(spark):
    valid_rows = [(None, [0.0, 1.0, 0.0]), (1, [2.0]), (1, [2.0]), (2, [-4.0])]
    valid_rows += [(3, [0.0, -1.0]), (4, [])]
    embeddings_df = with_clashing_columns(
        embeddings(spark, valid_rows + INVALID_VECTORS), "whitened"
    )
    model = whitening.fit_whitening(embeddings_df, 8)
    assert model.moments.count == 6 and model.variances == pytest.approx([4, 1 / 3])
    result_df = whitening.whiten(embeddings_df, model)
    expected = [[0, 3**0.5], [1, 0], [1, 0], [-2, 0], [0, -(3**0.5)], [0, 0]]
    assert np.allclose(
        [row[1] for row in to_sorted_tuples(result_df, "vec_id", "whitened")], expected
    )
    assert keeps_clashing_columns(rows_of(result_df))


@pytest.mark.parametrize(
    "rows", [[], INVALID_VECTORS, [(1, [0.1, 0.2])], [(n, [0.1]) for n in range(7)]]
)
def test_zero_variance_input_has_no_components(spark, tmp_path, rows):
    embeddings(spark, rows).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert rows_of(queries.whitened_embeddings(spark, str(tmp_path))) == []


def test_deviation_is_null_only_for_overflowing_vector(spark, tmp_path):
    matrix = np.random.default_rng(3).normal(size=(100, 10))
    matrix[0, 3] = 1e5
    embeddings(spark, enumerate(matrix.tolist())).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    rows = rows_of(queries.whitened_embeddings(spark, str(tmp_path)))
    assert len(rows) == 800 and rows[0]["identity_error"] < 1e-6
    assert {row["vec_id"] for row in rows if row["deviation"] is None} == {0}


def test_rejects_embeddings_exceeding_max_dimensions(spark):
    with pytest.raises(RejectedInputError):
        whitening.fit_whitening(
            embeddings(spark, [(1, [0.0] * (whitening.MAX_DIMENSIONS + 1))]), 1
        )
