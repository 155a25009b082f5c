"""Whitening against NumPy's own decomposition."""

import numpy as np
import pytest

from salesmart.llm import whitening


@pytest.mark.parametrize("kind", ["random", "equal values", "blocks", "one direction"])
def test_components_of_a_matrix(kind):
    draw = np.random.default_rng(2)
    q = np.linalg.qr(draw.standard_normal((40, 40)))[0]
    values = {"random": draw.random(40) * 9, "equal values": np.repeat([5.0, 3.0, 3.0 + 1e-9, 1.0], 10), "blocks": np.arange(40.0), "one direction": np.eye(40)[0]}[kind]
    matrix = np.diag(values) if kind == "blocks" else (q * values) @ q.T
    found, axes = whitening.leading_components((matrix + matrix.T) / 2, 16)
    expected = np.sort(values)[::-1][:16]
    assert np.allclose(found, expected[expected > 1e-9], atol=1e-12 * 40)
    assert np.abs(axes.T @ axes - np.eye(len(found))).max() < 1e-12
    assert np.abs(matrix @ axes - axes * found).max() < 1e-11


def test_whiten(spark):
    draw = np.random.default_rng(3)
    values = draw.standard_normal((500, 20)) @ draw.standard_normal((20, 20)) / 8
    values = np.concatenate([values, np.repeat(values[:1], 300, 0)]).astype(np.float32)
    rows = [(i, x.tolist()) for i, x in enumerate(values)]
    odd = [(1000, None), (1001, [1.0, None]), (1002, [float("nan")] * 20), (1003, [float("inf")] * 20)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").repartition(5)
    found = sorted(map(tuple, whitening.whiten(vectors).collect()))
    assert [x[:2] for x in found] == [(i, c) for i in range(800) for c in range(1, 17)]

    x = np.floor(64 * values.astype(float)).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    away = fit - sums / n
    e, axes = np.linalg.eigh(away.T @ away / n)
    e, axes = e[::-1][:16], axes[:, ::-1][:, :16]
    expected = (x - sums / n) @ axes / np.sqrt(e)
    given = np.array([row[4] for row in found]).reshape(800, 16)
    assert np.allclose(given * np.sign(given[1]), expected * np.sign(expected[1]), atol=1e-8)
    assert [row[3] for row in found[::16]] == ((n * x - sums) ** 2).sum(1).tolist()
    assert {row[2] for row in found} == {n} and found[0][6] < 1e-9
    assert np.allclose([row[5] for row in found[:16]], e / np.trace(away.T @ away / n))


def test_vectors_without_variance(spark):
    vectors = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [])], "vec_id long, embedding array<double>")
    assert whitening.whiten(vectors.where("vec_id < 3")).count() == 0
    assert whitening.whiten(vectors.where("false")).count() == 0
