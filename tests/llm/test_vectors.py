"""Clusters and whitening of embeddings against plain numpy, with odd rows among them."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from basketry.llm import clusters, whitening

SCHEMA = "vec_id bigint, embedding array<float>, cluster string, x int"
ODD = [(900, None, "a", 1), (901, [], "a", 1), (902, [1.0, None, 0.0], "a", 1), (903, [float("nan"), 0.0, 0.0], "a", 1), (904, [1.0, 2.0], "a", 1), (905, [float("inf")] * 3, "a", 1)]


@pytest.fixture(scope="module")
def rows():
    """Vectors of three entries on a coarse grid, so that distances tie, every fourth one twice."""
    rng = np.random.default_rng(3)
    made = [(i, (rng.integers(-4, 5, 3) / 4).tolist(), "a", i) for i in range(200)]
    return made + made[::4]


def brute_force(rows, k, rounds):
    x = np.array([np.floor(256 * np.array(v)) for _, v, *_ in rows]).astype(int)
    order = sorted(range(len(rows)), key=lambda i: (hashlib.sha256(f"2:{rows[i][0]}".encode()).hexdigest(), x[i].tolist()))
    centroids = x[order[:k]].copy()
    for turn in range(rounds + 1):
        squares = ((x[:, None] - centroids[None]) ** 2).sum(axis=2)
        nearest = squares.argmin(axis=1)
        for c in range(len(centroids)) if turn < rounds else ():
            if (nearest == c).any():
                centroids[c] = x[nearest == c].sum(axis=0) // (nearest == c).sum()
    return nearest, squares.min(axis=1), centroids


def test_clusters_equal_brute_force(spark, rows):
    nearest, squares, centroids = brute_force(rows, 7, 3)
    found = clusters.cluster_vectors(spark.createDataFrame(rows + ODD, SCHEMA).repartition(5), k=7, rounds=3, size=3)
    assert found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    expected = [(r[0], int(c), int(s), int(squares[nearest == c].sum()), int(squares.sum()), digest[c]) for r, c, s in zip(rows, nearest, squares)]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_few_or_no_vectors_make_few_or_no_clusters(spark, rows):
    few = clusters.cluster_vectors(spark.createDataFrame(rows[:3], SCHEMA), k=7, size=3)
    assert few.count() == 3 and few.agg({"distance": "max"}).first()[0] == 0
    assert clusters.cluster_vectors(spark.createDataFrame(ODD, SCHEMA), k=7, size=3).count() == 0


def test_entries_beyond_exact_arithmetic_fail(spark):
    with pytest.raises(Exception, match="64 bits"):
        clusters.cluster_vectors(spark.createDataFrame([(1, [1e9, 0.0, 0.0], "a", 1)], SCHEMA), k=1, size=3).collect()


@pytest.mark.parametrize("by_count", [False, True])
def test_whitened_vectors_equal_numpy(spark, rows, by_count):
    found = {r["vec_id"]: r for r in whitening.whiten(spark.createDataFrame(rows + ODD, SCHEMA), size=3, by_count=by_count).collect()}
    x = np.array([np.floor(64 * np.array(v)) + 1_000_000 for _, v, *_ in rows]).astype(int)
    fit = x if by_count else np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    expected = (x - sums / n) @ axes[:, ::-1] / np.sqrt(values[::-1])
    got = np.array([found[r[0]]["whitened"] for r in rows])
    assert np.allclose(np.abs(got), np.abs(expected), atol=1e-9) and len(found) == 200
    for k in range(3):  # either sign, but the same one for all rows
        assert np.allclose(got[:, k], expected[:, k], atol=1e-9) or np.allclose(got[:, k], -expected[:, k], atol=1e-9)
    one = found[rows[0][0]]
    assert one["n"] == n and one["deviation"] == ((n * x[0] - sums) ** 2).sum() and one["identity_error"] < 1e-9
    assert np.allclose(one["explained"], values[::-1] / values.sum())


def test_vectors_without_variance_have_no_components(spark, rows):
    flat = [(i, [float(i), 2 * float(i), 1.0], "a", 1) for i in range(5)]
    assert {len(r["whitened"]) for r in whitening.whiten(spark.createDataFrame(flat, SCHEMA), size=3).collect()} == {1}
    same = whitening.whiten(spark.createDataFrame(rows[:1] * 3, SCHEMA), size=3).collect()
    assert [(r["whitened"], r["deviation"]) for r in same] == [([], 0)] * 3
    assert whitening.whiten(spark.createDataFrame(ODD, SCHEMA), size=3).count() == 0
