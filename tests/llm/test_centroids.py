"""Exact clustering against plain Python, on vectors made up here."""

import numpy as np
from pyspark.sql import functions as F

from quire.llm.centroids import cluster_vectors


def brute(vectors, first, rounds):
    centroids = [list(vectors[i]) for i in first]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))
    for _ in range(rounds):
        own = {}
        for v in vectors.values():
            own.setdefault(nearest(v)[1], []).append(v)
        for k, members in own.items():
            centroids[k] = [sum(x) // len(members) for x in zip(*members)]
    return {i: nearest(v)[::-1] for i, v in vectors.items()}, centroids


def test_clusters_equal_plain_rounds(spark):
    rng = np.random.default_rng(8)
    vectors = {i: (rng.integers(-50, 50, 5) + 200 * (i % 4)).tolist() for i in range(300)}
    for i in range(20, 60):
        vectors[i] = vectors[4]  # one vector many times, also among the first centroids
    odd = [(900, None), (901, [1, 2, 3]), (902, [1, None, 3, 4, 5]), (903, [])]
    df = spark.createDataFrame([*vectors.items(), *odd], "id long, v array<long>").repartition(5)
    order = sorted(vectors, key=lambda i: (i * 7 % 64, i))
    for rounds in (0, 1, 6):
        assigned, clusters = cluster_vectors(df, "id", "v", 5, F.col("id") * 7 % 64, 6, rounds)
        expected, centroids = brute(vectors, order[:6], rounds)
        assert {r.id: (r.cluster, r.distance) for r in assigned.collect()} == expected
        told = {r.cluster: r for r in clusters.collect()}
        assert [told[k].centroid for k in range(6)] == centroids
        assert all(told[k].inertia == sum(d for c, d in expected.values() if c == k) and told[k].members == sum(c == k for c, _ in expected.values()) for k in told)


def test_fewer_vectors_than_clusters(spark):
    df = spark.createDataFrame([(1, [1, 1]), (1, [1, 1]), (None, [9, 9])], "id long, v array<long>")
    assigned, clusters = cluster_vectors(df, "id", "v", 2, F.col("id"), 8, 3)
    assert clusters.count() == 3 and sorted(r.distance for r in assigned.collect()) == [0, 0, 0]
    assigned, clusters = cluster_vectors(df.limit(0), "id", "v", 2, F.col("id"), 8, 3)
    assert assigned.count() == clusters.count() == 0
