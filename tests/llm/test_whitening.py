"""Test whitening against a dense double-precision NumPy reference."""

from __future__ import annotations

import math

import numpy as np
import pytest

from lexivote.llm import eigen, queries
from lexivote.llm.whitening import WhiteningModel
from tests.llm.samples import (
    preserves_conflicting_columns,
    table,
    add_conflicting_columns,
)

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"
SPECTRA = {
    "spread": np.linspace(1, 2, 60),
    "steep": np.logspace(0, -14, 60),
    "closer than single precision": 1 + 1e-9 * np.arange(60),
    "clusters within clusters": np.add.outer(
        [1, 2, 2 + 1e-8], 1e-12 * np.arange(20)
    ).ravel(),
    "tied": np.repeat([0.0, 1, 5], 20),
    "all equal": np.ones(60),
    "beyond the range of single precision": np.linspace(1e200, 2e200, 60),
    "one": np.ones(1),
}


def make_matrix_with_spectrum(
    eigenvalues: np.ndarray, seed: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    basis = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(len(eigenvalues),) * 2)
    ).Q
    matrix = basis * eigenvalues @ basis.T
    return (matrix + matrix.T) / 2, basis


@pytest.mark.parametrize("name", SPECTRA)
def test_refinement_reaches_double_precision(name):
    spectrum = SPECTRA[name]
    for seed in range(10):
        matrix, _ = make_matrix_with_spectrum(spectrum, seed)
        values, vectors = eigen.eigendecompose(matrix)
        tolerance = 1e-13 * spectrum.max()
        np.testing.assert_allclose(
            values, np.sort(spectrum)[::-1], rtol=0, atol=tolerance
        )
        np.testing.assert_allclose(
            matrix @ vectors, vectors * values, rtol=0, atol=tolerance
        )
        np.testing.assert_allclose(
            vectors.T @ vectors, np.eye(len(values)), rtol=0, atol=1e-13
        )


def test_clustered_eigenvalues_require_subspace_solves(monkeypatch):
    matrix, basis = make_matrix_with_spectrum(SPECTRA["closer than single precision"])
    assert (
        np.abs((eigen.eigendecompose(matrix)[1] * basis[:, ::-1]).sum(axis=0)).min()
        > 1 - 1e-9
    )
    monkeypatch.setattr(eigen, "_untangle", lambda matrix, basis: basis)
    with pytest.raises(ArithmeticError):
        eigen.eigendecompose(matrix)


def check_query(spark, data_dir: str, rows: list[tuple]) -> None:
    quantized = (
        np.floor(64 * np.array([vector for _, vector in sorted(rows)])).astype(int)
        + 1_000_000
    )
    n_rows = quantized.shape[0]
    n_components = min(quantized.shape[1], 32)
    centred = (n_rows * quantized - quantized.sum(axis=0)) / n_rows
    values, vectors = (
        x[..., ::-1] for x in np.linalg.eigh(centred.T @ centred / n_rows)
    )
    expected = (centred @ vectors / np.sqrt(values))[:, :n_components]

    actual = (
        queries.whitened_embeddings(spark, data_dir)
        .orderBy("vec_id", "component")
        .toArrow()
    )
    columns = {
        name: actual[name].to_numpy().reshape(n_rows, n_components)
        for name in actual.column_names
    }
    signs = np.sign((columns["whitened"] * expected).sum(axis=0))
    np.testing.assert_allclose(columns["whitened"] * signs, expected, atol=1e-9)
    np.testing.assert_allclose(
        columns["explained"][-1], values[:n_components] / values.sum(), rtol=1e-12
    )
    assert (columns["component"] == np.arange(1, n_components + 1)).all() and (
        columns["n"] == n_rows
    ).all()
    assert (
        columns["deviation"].T
        == ((n_rows * quantized - quantized.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    assert columns["identity_error"].max() < 1e-12


def test_query_matches_dense_reference(spark, medium_dir):
    check_query(
        spark, medium_dir, table(medium_dir, "embeddings", "vec_id", "embedding")
    )


def test_query_drops_invalid_vectors_and_keeps_zero_vectors(spark, tmp_path):
    valid_rows = [
        *enumerate(np.random.default_rng(1).normal(size=(20, 3)).tolist()),
        (20, [0.0] * 3),
    ]
    invalid_vectors = [
        None,
        *([1.0, entry, 1.0] for entry in (None, math.nan, math.inf, -math.inf)),
    ]
    df = spark.createDataFrame(
        [*valid_rows, *enumerate(invalid_vectors, 100)], VECTORS_SCHEMA
    )
    df.write.parquet(str(tmp_path / "some/embeddings.parquet"))
    check_query(spark, str(tmp_path / "some"), valid_rows)
    df.limit(0).write.parquet(str(tmp_path / "none/embeddings.parquet"))
    assert queries.whitened_embeddings(spark, str(tmp_path / "none")).collect() == []


def test_handles_invalid_rows_large_offset_and_zero_variance_dimension(spark):
    vectors = np.random.default_rng(2).normal(size=(200, 4)) * [1, 5, 0, 0.01] + 1e8
    valid_rows = [(None, vector) for vector in vectors.tolist()] * 2
    invalid_vectors = [None, [], [1.0], [1e300] * 4, [None] * 4]
    df = add_conflicting_columns(
        spark.createDataFrame(
            [*valid_rows, *enumerate(invalid_vectors)], VECTORS_SCHEMA
        ),
        "whitened",
    )
    model = WhiteningModel.fit(df)
    actual = model.apply(df).collect()
    assert model.n_rows == len(actual) == 400 and preserves_conflicting_columns(actual)
    whitened = np.array([row.whitened for row in actual])
    np.testing.assert_allclose(np.cov(whitened.T, bias=True), np.eye(3), atol=1e-10)
    assert model.identity_error(df) < 1e-10 and model.identity_error(df.limit(5)) > 0.1


@pytest.mark.parametrize(
    ("vectors", "rank"), [([], 0), ([[0.1, 0.7]] * 7, 0), ([[0.0] * 3, [1.0] * 3], 1)]
)
def test_rank_deficient_input_yields_fewer_components(spark, vectors, rank):
    df = spark.createDataFrame(list(enumerate(vectors)), VECTORS_SCHEMA)
    model = WhiteningModel.fit(df)
    assert [len(row.whitened) for row in model.apply(df).collect()] == [rank] * len(
        vectors
    )
    assert model.identity_error(df) < 1e-12


@pytest.mark.parametrize("n_rows", [0, 1, 50])
def test_reloaded_model_transforms_new_vectors_identically(spark, tmp_path, n_rows):
    vectors = list(enumerate(np.random.default_rng(3).normal(size=(60, 5)).tolist()))
    train_df, full_df = (
        spark.createDataFrame(data, VECTORS_SCHEMA)
        for data in (vectors[:n_rows], vectors)
    )
    model = WhiteningModel.fit(train_df, n_components=3)
    path = str(tmp_path / "fit")
    model.save(spark, path)
    loaded = WhiteningModel.load(spark, path)
    np.testing.assert_equal(vars(loaded), vars(model))
    transformed = (
        [row.whitened for row in m.apply(full_df).collect()] for m in (loaded, model)
    )
    np.testing.assert_allclose(*transformed, rtol=0, atol=1e-13)
    with pytest.raises(FileExistsError):
        model.save(spark, path)
