"""Whitening against a dense computation over all rows, and the eigenvalue solver against numpy."""

import numpy as np
import pytest

from pitwall.llm import eigen, whitening


def symmetric(values):
    turn = np.linalg.qr(np.random.default_rng(7).normal(size=(len(values), len(values))))[0]
    return (turn * np.array(values, float)) @ turn.T


@pytest.mark.parametrize("matrix", [
    symmetric(np.geomspace(1, 1e-6, 40)), symmetric([5.0] * 20 + [5 - 1e-12] * 10 + [1.0] * 10), symmetric([3.0, 0, 0, 0, 0]),
    np.eye(9), np.zeros((4, 4)), np.array([[2.0, 1], [1, 2]]), np.array([[2.0]]), np.diag([1.0, -2, 3, 3])])
def test_leading_pairs_are_eigenpairs(matrix):
    values, vectors = eigen.leading_eigenpairs(matrix, 32)
    size = max(1.0, np.abs(matrix).max())
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:32], atol=1e-13 * size)
    assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-13)
    assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-13 * size)


def save(spark, tmp_path, rows):
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, n string").write.parquet(str(tmp_path / "embeddings.parquet"))


def test_whitened_rows_match_a_dense_computation(spark, tmp_path):
    rng = np.random.default_rng(8)
    # A third are copies of one vector; one direction never varies; odd rows take no part.
    vectors = rng.normal(size=(300, 40)) * np.geomspace(1, 0.1, 40)
    vectors[::3], vectors[:, 7] = vectors[0], 0.5
    rows = [(i, v.tolist(), "kept") for i, v in enumerate(vectors.astype(np.float32))]
    odd = [None, [], [float("nan")] * 40, [float("inf")] * 40, [None] * 40, [1.0] * 3, [1e30] * 40]
    save(spark, tmp_path, rows + [(1000 + i, v, None) for i, v in enumerate(odd)])
    got = whitening.whitened_embeddings(spark, str(tmp_path)).toPandas()
    x = np.floor(64 * vectors.astype(np.float32).astype(float)).astype(np.int64) + 1_000_000
    off = len(x) * x - x.sum(axis=0)
    spread = (off / len(x)).T @ (off / len(x)) / len(x)
    values, turn = (a[..., ::-1][..., :32] for a in np.linalg.eigh(spread))
    expected = off / len(x) @ turn / np.sqrt(values)
    table = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(table * np.sign((table * expected).sum(axis=0)), expected, atol=1e-8)
    first = got[got.component == 1].sort_values("vec_id")
    assert first.deviation.tolist() == (off**2).sum(axis=1).tolist() and set(got.n) == {300}
    assert np.allclose(first.explained, values[0] / np.trace(spread)) and got.identity_error.max() < 1e-8


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0], None)], [(1, [1.0, 2.0], None)] * 3, [(1, None, None)]])
def test_vectors_that_do_not_vary_have_no_components(spark, tmp_path, rows):
    save(spark, tmp_path, rows)
    assert whitening.whitened_embeddings(spark, str(tmp_path)).collect() == []
