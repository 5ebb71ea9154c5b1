from __future__ import annotations

import hashlib
import random

from tickflow.llm.centroid_clusters import cluster_vectors

SCHEMA = "vec_id bigint, embedding array<float>, x int, cluster string"
ODD = [(900, None), (901, [0.5, None, 0.1]), (902, [0.5, float("nan"), 0.1]), (903, [float("inf")] * 3), (904, [1.0]), (905, [])]


def table(spark, rows):
    return spark.createDataFrame([(*r, 1, "other") for r in rows], SCHEMA)


def plain_clusters(rows, clusters, rounds):
    """The same rule, vector by vector."""
    grid = [(i, [int(v * 256 // 1) for v in vector]) for i, vector in rows]
    order = sorted(grid, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [x for _, x in order[:clusters]]

    def near(x):
        return min((sum((a - b) ** 2 for a, b in zip(x, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        members = [[x for _, x in grid if near(x)[1] == k] for k in range(len(centroids))]
        centroids = [[sum(v) // len(m) for v in zip(*m)] if m else centroids[k] for k, m in enumerate(members)]
    found = [(i, *near(x)[::-1]) for i, x in grid]
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    inertia = [sum(d for _, k, d in found if k == c) for c in range(len(centroids))]
    return sorted((i, k, d, inertia[k], sum(inertia), digest[k]) for i, k, d in found)


def test_equals_a_plain_search_with_ties_copies_and_odd_rows(spark):
    rng = random.Random(3)
    rows = [(i, [rng.randint(-8, 8) / 16 for _ in range(3)]) for i in range(120)]
    rows += rows[:5] + [(200 + i, [0.25, 0.25, 0.25]) for i in range(40)]
    found = cluster_vectors(table(spark, rows + ODD), clusters=7, rounds=3, dimensions=3)
    assert found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert sorted(map(tuple, found.collect())) == plain_clusters(rows, 7, 3)


def test_fewer_vectors_than_clusters_and_none(spark):
    rows = [(1, [0.5, 0.5, 0.5]), (2, [0.5, 0.5, 0.5]), (3, [-1.0, 0.0, 0.0])]
    assert sorted(map(tuple, cluster_vectors(table(spark, rows), dimensions=3).collect())) == plain_clusters(rows, 40, 5)
    assert cluster_vectors(table(spark, ODD), dimensions=3).collect() == []
