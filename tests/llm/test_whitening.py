"""Whitening against NumPy's own eigenvalues and exact integer arithmetic."""

import math

import numpy as np
import pytest

from playtrace.llm.whitening import polar_factor, principal_components, whiten


def _symmetric(values, seed=3):
    q = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))[0]
    return (q * values) @ q.T, q


@pytest.mark.parametrize("values", [
    [5.0, 3.0, 1.0], list(np.linspace(60, 61, 40)), [1e6, 1.0, 1e-3, 1e-6], [4.0, 4.0, 4.0, 1.0, 1.0], [2.0] * 6, [3.0, 2.0, 1.0, 0.0, 0.0], [7.0]])
def test_components_of_a_known_matrix(values):
    a, _ = _symmetric(np.array(values))
    found, vectors = principal_components(a)
    assert np.allclose(found, sorted(values, reverse=True), atol=1e-13 * max(values) * len(values))
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)
    assert np.allclose(a @ vectors, vectors * found, atol=1e-12 * max(values))


def test_polar_factor_has_the_signs_of_the_eigenvalues():
    a, q = _symmetric(np.array([9.0, 1e-9, -1e-12, -4.0]))
    assert np.allclose(polar_factor(a), (q * [1, 1, -1, -1]) @ q.T, atol=1e-3)


def test_whitening_with_odd_rows(spark):
    dice = np.random.default_rng(11)
    good = (dice.standard_normal((300, 6)) @ dice.standard_normal((6, 6))).astype(np.float32).tolist()
    good += good[:40]
    odd = [None, [1.0] * 5, [None] + [1.0] * 5, [math.nan] * 6, [math.inf] * 6, [1e30] * 6, []]
    rows = spark.createDataFrame([(i, v, "x", i) for i, v in enumerate(good + odd)], "vec_id long, embedding array<float>, z string, n long")
    got = whiten(rows.repartition(5), 4).toPandas().sort_values(["vec_id", "component"])
    x = [[math.floor(64 * c) + 1_000_000 for c in v] for v in good]
    n, total = len(x), [sum(column) for column in zip(*x)]
    assert len(got) == 4 * n and set(got["n"]) == {n}
    assert got["deviation"].tolist()[::4] == [sum((n * a - s) ** 2 for a, s in zip(v, total)) for v in x]
    values, vectors = np.linalg.eigh(np.cov(np.array(x).T, bias=True))
    expected = (x - np.mean(x, axis=0)) @ vectors[:, :-5:-1] / np.sqrt(values[:-5:-1])
    whitened = got["whitened"].to_numpy().reshape(n, 4)
    assert np.allclose(np.abs(whitened), np.abs(expected), atol=1e-9)
    assert np.allclose(got["explained"][:4], values[:-5:-1] / values.sum(), rtol=1e-9)
    assert got["identity_error"].nunique() == 1 and got["identity_error"].iloc[0] < 1e-10


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 9])
def test_no_variance_gives_no_rows(spark, vectors):
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    assert whiten(rows).collect() == []


def test_vectors_on_a_line_have_one_component(spark):
    rows = spark.createDataFrame([(i, [float(i), 2.0 * i, 0.0]) for i in range(20)], "vec_id long, embedding array<double>")
    got = whiten(rows).toPandas()
    assert set(got["component"]) == {1} and abs(got["whitened"].var(ddof=0) - 1) < 1e-9
