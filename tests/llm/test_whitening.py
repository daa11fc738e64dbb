"""Principal components and whitened vectors against a dense eigensolver and exact integers."""

import numpy as np
import pytest

from orderpay.llm.whitening import principal_components, whiten

SCHEMA = "vec_id long, embedding array<float>, component string, vector string, n string"


@pytest.mark.parametrize(
    "values",
    [
        [5.0, 3.0, 1.0, 0.5, 0.25, 0.1],
        [-1.0, 0.0, 1.0],
        [2.0, 2.0, 2.0, 1.0],
        [7.0, 7.0],
        [1e12, 1.0, 1e-3, 0.0],
        [3.0],
        list(range(40, 0, -1)),
    ],
)
def test_components_of_known_spectra(values):
    size = len(values)
    turn, _ = np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))
    matrix = turn * values @ turn.T
    matrix = (matrix + matrix.T) / 2
    got, vectors = principal_components(matrix, size)
    scale = max(abs(v) for v in values)
    assert np.allclose(got, sorted(values, reverse=True), atol=1e-13 * size * scale)
    assert np.allclose(vectors.T @ vectors, np.eye(size), atol=1e-12)
    assert np.linalg.norm(matrix @ vectors - vectors * got) <= 1e-13 * size * scale


def test_whitened_vectors(spark):
    rng = np.random.default_rng(3)
    made = (rng.normal(size=(300, 12)) * np.linspace(0.1, 1.5, 12) @ rng.normal(size=(12, 12)) / 3 + 5).astype(np.float32)
    rows = [(i, v.tolist(), "c", "v", "n") for i, v in enumerate(made)]
    rows += [(0, made[0].tolist(), None, None, None), (None, made[1].tolist(), None, None, None)]
    odd = [None, [], [None] * 12, [float("nan")] * 12, [1.0] * 11 + [float("inf")], [1e38] * 12, [1.0, 2.0]]
    rows += [(1000 + i, v, None, None, None) for i, v in enumerate(odd)]
    got = whiten(spark.createDataFrame(rows, SCHEMA).repartition(5), 8).collect()

    x = np.floor(np.vstack([made, made[:2]]).astype(float) * 1024).astype(int)
    n, total = len(x), x.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    want = (x - total / n) @ axes / np.sqrt(values)
    assert len(got) == n * 8 and {r.n for r in got} == {n}
    deviations = [sum((n * int(v) - int(t)) ** 2 for v, t in zip(row, total)) for row in x]
    for r in got:
        at = 1 if r.vec_id is None else r.vec_id
        assert r.deviation == deviations[at]
        assert abs(abs(r.whitened) - abs(want[at, r.component - 1])) < 1e-8
        assert abs(r.explained - values[r.component - 1] / values.sum()) < 1e-12
        assert r.identity_error < 1e-9


def test_deviations_beyond_64_bits_and_vectors_without_variance(spark):
    rows = [(i, [float(i) * 2**36, 1.0]) for i in range(4)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = whiten(frame).collect()
    assert {(r.vec_id, r.component, int(r.deviation)) for r in got} == {(i, 1, (4 * i * 2**46 - 6 * 2**46) ** 2) for i in range(4)}
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0])] * 3, "vec_id long, embedding array<double>")).collect() == []
    assert whiten(frame.limit(0)).collect() == []
