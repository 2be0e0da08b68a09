import numpy as np
import pytest

from sigmawatch.llm import whitening


def test_directions_of_a_dense_matrix():
    """More dimensions than are searched at once, with close and repeated eigenvalues."""
    rng = np.random.default_rng(5)
    turn = np.linalg.qr(rng.standard_normal((150, 150)))[0]
    values = np.concatenate([[9, 5, 5, 5], np.linspace(4, 1, 146)])
    matrix = turn * values @ turn.T
    found, directions = whitening.leading_directions(lambda q: matrix @ q, 150, 32)
    assert np.allclose(found, values[:32], atol=1e-11)
    assert np.abs(matrix @ directions - directions * found).max() < 1e-12
    assert np.abs(directions.T @ directions - np.eye(32)).max() < 1e-12


def test_minres_solves_all_columns():
    rng = np.random.default_rng(2)
    a = rng.standard_normal((12, 12))
    a, b = a + a.T, rng.standard_normal((12, 3))
    assert np.allclose(a @ whitening.minres(lambda x: a @ x, b, 14), b, atol=1e-8)


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(1)
    rows = [(i, (rng.standard_normal(5) * [5, 3, 2, 1, 0]).tolist(), "kept") for i in range(300)]
    odd = [(1000, None, "x"), (1001, [1.0, None, 1.0, 1.0, 1.0], "x"), (1002, [float("nan")] * 5, "x"), (1003, [float("inf")] * 5, "x"),
           (1004, [], "x"), (1005, [1.0, 2.0], "x")]
    return spark.createDataFrame(rows + rows[:50] + odd, "vec_id long, embedding array<double>, whitened_by string")


def test_whitened_vectors_have_unit_covariance(vectors):
    rows = whitening.usable(vectors)
    assert {r.whitened_by for r in rows.collect()} == {"kept"} and rows.count() == 350
    model = whitening.fit(rows)
    # The last dimension never varies, so it gives no direction.
    assert model.directions.shape == (5, 4) and model.identity_error < 1e-10
    found = np.array([r.whitened for r in whitening.whiten(rows, model).collect()])
    assert np.allclose(found.T @ found / len(found), np.eye(4), atol=1e-10) and np.allclose(found.mean(0), 0, atol=1e-10)
    given = np.array([r.embedding for r in rows.collect()])
    assert np.allclose(np.linalg.eigvalsh(np.cov(given.T, bias=True))[::-1][:4], model.variances)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [2.0, 2.0])], [(1, [2.0, 2.0]), (2, [2.0, 2.0])]])
def test_vectors_without_variance_give_no_components(spark, rows):
    usable = whitening.usable(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    model = whitening.fit(usable)
    assert model.directions.shape[1] == 0
    assert all(r.whitened == [] for r in whitening.whiten(usable, model).collect())
