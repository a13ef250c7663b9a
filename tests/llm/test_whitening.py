import math
from fractions import Fraction

import numpy as np
import pytest

from tidemark.llm import whitening


def brute_force(vectors):
    """n, sums and exact covariance of the distinct vectors."""
    rows = sorted(set(map(tuple, vectors)))
    n, sums = len(rows), [sum(column) for column in zip(*rows)]
    parts = [[Fraction(n * x - s, n) for x, s in zip(row, sums)] for row in rows]
    width = range(len(sums))
    return n, sums, np.array([[float(sum(p[i] * p[j] for p in parts) / n) for j in width] for i in width])


@pytest.fixture(scope="module")
def embeddings(spark):
    draw = np.random.default_rng(4)
    scale = np.array([4, 3, 3, 1, 0.5, 0.1])
    rows = [(i, row.tolist(), 1.0) for i, row in enumerate(draw.normal(size=(200, 6)) * scale)]
    rows += [(500 + i, rows[3][1], 2.0) for i in range(300)]
    rows += [(900, None, 0.0), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0], 0.0), (902, [float("nan")] * 6, 0.0), (903, [], 0.0),
             (904, [1.0, 2.0, -math.inf, 0.0, 0.0, 0.0], 0.0), (905, [1e300] * 6, 0.0), (906, [1.0, 2.0], 0.0), (None, rows[5][1], None)]
    return rows, spark.createDataFrame(rows, "vec_id long, embedding array<double>, whitened double").repartition(5)


def test_whitened_rows_match_brute_force(spark, scratch, embeddings):
    rows, table = embeddings
    table.write.parquet(f"{scratch}/whitening/embeddings.parquet")
    found = whitening.whitened_embeddings(spark, f"{scratch}/whitening").collect()
    used = {i: [math.floor(64 * c) + 1_000_000 for c in vector] for i, vector, _ in rows if i is None or i < 900}
    n, sums, covariance = brute_force(used.values())
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1], axes[:, ::-1]
    assert len(found) == 6 * len(used) and {r.vec_id for r in found} == set(used)
    signs = {}
    for row in found:
        apart = [n * x - s for x, s in zip(used[row.vec_id], sums)]
        k = row.component - 1
        expected = np.dot(apart, axes[:, k]) / n / math.sqrt(values[k])
        sign = signs.setdefault(k, np.sign(expected * row.whitened))
        assert row.n == n and row.deviation == sum(a * a for a in apart)
        assert math.isclose(row.whitened, sign * expected, abs_tol=1e-9)
        assert math.isclose(row.explained, values[k] / values.sum(), rel_tol=1e-12) and row.identity_error < 1e-9


@pytest.mark.parametrize("values", [
    [5, 4, 3, 2, 1, 0.5], [3, 3, 3, 1, 1, 0], [1 + 1e-9, 1, 1 - 1e-9, 1e-3, 1e-3 + 1e-12, 1e-6], [1e6, 1, 1 + 1e-7, 1e-4, 0, 0], [0] * 6])
def test_eigenvectors_of_close_eigenvalues(values):
    turn = np.linalg.qr(np.random.default_rng(7).normal(size=(6, 6)))[0].astype(np.longdouble)
    turn = turn @ (1.5 * np.eye(6) - 0.5 * turn.T @ turn)
    matrix = (turn * np.array(values, np.longdouble)) @ turn.T
    found, axes = whitening.eigenvectors(matrix)
    assert np.allclose(found, sorted(values, reverse=True), rtol=1e-12, atol=1e-15 * max(values))
    assert np.abs(axes.T @ axes - np.eye(6)).max() < 1e-14
    assert np.abs(matrix @ axes - axes * found).max() <= 4e-16 * max(values) * 6


def test_vectors_that_do_not_vary_have_no_components(spark, scratch, embeddings):
    rows, table = embeddings
    for name, chosen in {"none": table.limit(0), "one": table.where("vec_id >= 500")}.items():
        chosen.write.parquet(f"{scratch}/{name}/embeddings.parquet")
        assert whitening.whitened_embeddings(spark, f"{scratch}/{name}").collect() == []
