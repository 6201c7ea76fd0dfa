"""Whitening and clustering of vectors against plain numpy, on vectors made up for these tests."""

import numpy as np
import pytest

from busflow.llm import clusters, whitening
from busflow.llm.vectors import is_complete, whole_steps


def table(spark, vectors):
    return spark.createDataFrame([(i, [int(x) for x in v], "a") for i, v in enumerate(vectors)], "id long, vector array<long>, cluster string")


@pytest.mark.parametrize("kind", ["random", "equal values", "two values", "rank one"])
@pytest.mark.parametrize("size", [1, 2, 3, 9, 60])
def test_leading_eigenvectors(kind, size):
    rng = np.random.default_rng(size)
    turned = np.linalg.qr(rng.standard_normal((size, size)))[0]
    values = {"random": rng.random(size) * 1e6, "equal values": np.full(size, 3.0),
              "two values": np.where(np.arange(size) < size // 2, 5.0, 1.0), "rank one": np.eye(size)[0]}[kind]
    matrix = turned @ np.diag(values) @ turned.T
    matrix = (matrix + matrix.T) / 2
    count = min(size, 16)
    found, vectors = whitening.leading_eigenvectors(matrix, count)
    assert np.allclose(found, np.sort(values)[::-1][:count], atol=1e-13 * values.max(), rtol=0)
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-13 * values.max() * size
    assert np.abs(vectors.T @ vectors - np.eye(count)).max() < 1e-12


def test_whitening_equals_numpy(spark):
    rng = np.random.default_rng(3)
    vectors = np.floor(rng.standard_normal((300, 5)) @ rng.standard_normal((5, 5)) * 40).astype(int) + 1_000_000
    repeated = np.concatenate([vectors, np.repeat(vectors[:1], 500, axis=0)])
    rows = table(spark, repeated)
    model = whitening.fit_whitening(rows, 4)
    distinct = np.unique(vectors, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    values, axes = values[::-1][:4], axes[:, ::-1][:, :4]
    expected = (repeated - sums / n) @ axes / np.sqrt(values)
    found = rows.select("id", whitening.whitened(rows, model).alias("w")).orderBy("id").collect()
    got = np.array([r["w"]["whitened"] for r in found])
    assert np.allclose(got * np.sign((got * expected).sum(axis=0)), expected, atol=1e-9)
    assert [int(r["w"]["deviation"]) for r in found] == ((n * repeated - sums) ** 2).sum(axis=1).tolist()
    assert (model.count, model.sums) == (n, sums.tolist())
    assert model.identity_error < 1e-9


def test_whitening_of_very_large_numbers_stays_exact(spark):
    vectors = [[2**40 + 1, 5], [-(2**41), 7], [3, 2**42]]
    rows = table(spark, vectors)
    model = whitening.fit_whitening(rows, 2)
    sums = [sum(v[j] for v in vectors) for j in range(2)]
    found = rows.select("id", whitening.whitened(rows, model).alias("w")).orderBy("id").collect()
    assert [int(r["w"]["deviation"]) for r in found] == [sum((3 * v[j] - sums[j]) ** 2 for j in range(2)) for v in vectors]


def test_vectors_without_variance_have_no_components(spark):
    rows = table(spark, [[4, 5]] * 3)
    model = whitening.fit_whitening(rows, 2)
    assert model.projection.shape == (2, 0)
    assert [r[0]["whitened"] for r in rows.select(whitening.whitened(rows, model)).collect()] == [[], [], []]
    nothing = rows.limit(0)
    model = whitening.fit_whitening(nothing, 2)
    assert nothing.select(whitening.whitened(nothing, model)).collect() == []


def plain_clusters(vectors, centroids, rounds):
    centroids = [list(map(int, c)) for c in centroids]
    nearest = lambda v: min(range(len(centroids)), key=lambda k: (sum((a - b) ** 2 for a, b in zip(v, centroids[k])), k))
    for _ in range(rounds):
        own = [nearest(v) for v in vectors]
        for k in set(own):
            group = [v for v, o in zip(vectors, own) if o == k]
            centroids[k] = [sum(map(int, column)) // len(group) for column in zip(*group)]
    own = [nearest(v) for v in vectors]
    return own, [sum((int(a) - b) ** 2 for a, b in zip(v, centroids[o])) for v, o in zip(vectors, own)], centroids


@pytest.mark.parametrize("rounds", [0, 1, 6])
def test_clusters_equal_the_plain_method(spark, rounds):
    rng = np.random.default_rng(rounds)
    # Few distinct values, so that there are ties, repeated rows and empty clusters.
    vectors = rng.integers(-3, 4, (200, 3))
    rows = table(spark, vectors)
    starts = clusters.first_centroids(rows, 9, rows["id"] % 50)
    assert starts[:4] == [v.tolist() for v in sorted(vectors[[0, 50, 100, 150]], key=list)]
    found = clusters.cluster_vectors(rows, starts, rounds, ["id"])
    own, distances, centroids = plain_clusters(vectors, starts, rounds)
    assert [tuple(r) for r in found.rows.select("row.id", "cluster", "distance").orderBy("id").collect()] == [
        (i, *both) for i, both in enumerate(zip(own, distances))]
    assert found.centroids == centroids


def test_products_follow_moved_components():
    rng = np.random.default_rng(1)
    vectors, before = rng.integers(-9, 9, (50, 6)), rng.integers(-9, 9, (4, 6))
    after = before.copy()
    after[1, 2] += 5
    after[3] = 0
    assert np.array_equal(clusters.moved(vectors @ before.T, vectors, before, after), vectors @ after.T)


def test_no_vectors_have_no_clusters(spark):
    rows = table(spark, [[1]]).limit(0)
    assert clusters.cluster_vectors(rows, clusters.first_centroids(rows, 3, rows["id"]), 2, ["id"]).rows.collect() == []


def test_complete_vectors_and_whole_steps(spark):
    values = [None, [], [1.5, -0.3], [1.0, None], [float("nan")], [float("-inf"), 1.0]]
    rows = spark.createDataFrame([(v,) for v in values], "v array<float>")
    found = rows.select(is_complete(rows["v"]), whole_steps(rows["v"], 10, 100)).collect()
    assert [r[0] for r in found] == [False, True, True, False, False, False]
    assert found[2][1] == [115, 96]
