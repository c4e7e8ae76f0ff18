"""Clusters of vectors against plain k-means in Python integers. All vectors are made up."""

import random

import numpy as np
from pyspark.sql import functions as F

from landfall.llm import centroid_clusters


def _plain_k_means(vectors, k, rounds):
    centroids = [list(v) for v in vectors[:k]]

    def assign():
        found = []
        for v in vectors:
            far = [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids]
            found.append((far.index(min(far)), min(far)))
        return found

    for _ in range(rounds):
        held = assign()
        for number in range(len(centroids)):
            own = [v for v, (cluster, _) in zip(vectors, held) if cluster == number]
            if own:
                centroids[number] = [sum(column) // len(own) for column in zip(*own)]
    return assign(), centroids


def _check(spark, vectors, k, rounds):
    rows = spark.createDataFrame(list(enumerate(vectors)), "id long, vector array<long>").repartition(3)
    found, centroids = centroid_clusters.cluster_vectors(rows, F.col("id"), k, rounds, key="id")
    expected, means = _plain_k_means(vectors, k, rounds)
    assert centroids.tolist() == means
    assert [(r.cluster, r.distance) for r in found.orderBy("id").collect()] == expected


def test_clusters_equal_plain_k_means(spark):
    rng = random.Random(9)
    around = [[rng.randrange(-900, 900) for _ in range(5)] for _ in range(4)]
    vectors = [[x + rng.randrange(-200, 200) for x in rng.choice(around)] for _ in range(300)]
    _check(spark, vectors + vectors[:40], 6, 4)  # repeated rows count again


def test_clusters_with_ties_equal_starts_and_large_numbers(spark):
    line = [[x] for x in (0, 0, 4, 2, 2, 1, 3, 9)]  # two equal centroids, and vectors half way
    _check(spark, line, 3, 3)
    _check(spark, [[x * (1 << 28), -x] for x in (0, 7, 8, 1, 2)], 2, 2)
    _check(spark, [[5, 5], [1, 1]], 8, 2)  # fewer vectors than centroids
    empty = spark.createDataFrame([], "id long, vector array<long>")
    found, centroids = centroid_clusters.cluster_vectors(empty, F.col("id"), key="id")
    assert found.count() == 0 and found.columns == ["id", "cluster", "distance"] and not len(centroids)


def test_bounds_hold_and_save_distances():
    rng = np.random.default_rng(4)
    centres = rng.integers(-3000, 3000, (8, 16))
    vectors = centres[rng.integers(0, 8, 2000)] + rng.integers(-60, 60, (2000, 16))
    pivots = vectors[:6]
    to_pivots = np.stack([np.sqrt(centroid_clusters.squared_distances(vectors, p[None])) for p in pivots], 1)
    bounds = centroid_clusters.Bounds(pivots, centres)
    exact = np.stack([np.sqrt(centroid_clusters.squared_distances(vectors, c[None])) for c in centres], 1)
    assert (bounds.of(to_pivots) <= exact).all()
    cluster, _, computed = centroid_clusters.nearest(vectors, to_pivots, centres, bounds)
    assert (cluster == exact.argmin(1)).all()
    assert computed < 2000 * 8 / 2
