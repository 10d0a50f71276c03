"""Centroid clustering against plain loops over all centroids and components."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from adtrail.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, cluster int"


def plain_groups(vectors, clusters, rounds, seed):
    """vec_id -> (cluster, distance, centroid), one distance at a time."""
    points = {i: [math.floor(1024 * x) for x in v] for i, v in vectors.items()}
    digest = lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()
    middle = [points[i] for i in sorted(points, key=digest)[:clusters]]
    far = lambda p, c: sum((x - y) ** 2 for x, y in zip(p, c))

    def place():
        return {i: min(range(len(middle)), key=lambda k: (far(p, middle[k]), k)) for i, p in points.items()}

    for _ in range(rounds):
        placed = place()
        for k in range(len(middle)):
            own = [points[i] for i in points if placed[i] == k]
            if own:
                middle[k] = [sum(column) // len(own) for column in zip(*own)]
    return {i: (k, far(points[i], middle[k]), middle[k]) for i, k in place().items()}


def some_vectors(count, size, seed):
    rng = random.Random(seed)
    return {i: np.array([rng.gauss(i % 5 / 5, 0.3) for _ in range(size)], dtype=np.float32).tolist() for i in range(count)}


@pytest.mark.parametrize("size", [1, 4, 64])
def test_groups_match_plain_search(spark, size):
    vectors = some_vectors(150, size, 1)
    vectors |= {200: vectors[3], 201: vectors[3], 202: [0.0] * size}
    odd = [(300, None), (301, []), (302, [0.5] * (size + 1)), (303, [None] + [0.1] * (size - 1)), (304, [float("nan")] * size), (305, [float("-inf")] * size)]
    table = spark.createDataFrame([(i, v, 7) for i, v in [*vectors.items(), *odd]], SCHEMA)
    got = centroids.cluster_vectors(table, clusters=6, rounds=4, dimensions=size).collect()
    want = plain_groups(vectors, 6, 4, 3)
    assert {r.vec_id: (r.cluster, r.distance, r.centroid) for r in got} == want and len(got) == len(want)
    for row in got:
        assert row.inertia == sum(d for _, d, _ in want.values())
        assert row.cluster_inertia == sum(d for k, d, _ in want.values() if k == row.cluster)


def test_transform_keeps_distances_and_ties_go_to_the_smaller_number():
    rng = np.random.default_rng(2)
    rows = rng.integers(-50, 50, (40, 16))
    assert ((centroids.transform(rows) ** 2).sum(axis=1) == 16 * (rows**2).sum(axis=1)).all()
    known = np.array([[3] * 16, [1] * 16, [-1] * 16, [1] * 16])
    number, distance = centroids.nearest(np.array([[0] * 16, [1] * 16, [2] * 16]), known)
    assert number.tolist() == [1, 1, 0] and distance.tolist() == [16, 0, 16]


def test_few_repeated_and_unnamed_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0], 0), (1, [1.0, 0.0], 0), (None, [0.0, 0.0], 0)], SCHEMA)
    got = centroids.cluster_vectors(table, dimensions=2).collect()
    assert sorted((r.vec_id or 0, r.cluster, r.distance) for r in got) == [(0, 2, 0), (1, 0, 0), (1, 0, 0)]
    assert centroids.cluster_vectors(table.limit(0), dimensions=2).count() == 0


def test_query_covers_all_embeddings(spark, sf001):
    table = spark.read.parquet(f"{sf001}/embeddings.parquet")
    want = plain_groups({r.vec_id: r.embedding for r in table.collect()}, 8, 10, 3)
    got = centroids.clustered_embeddings(spark, sf001).collect()
    digest = lambda c: hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()
    assert {r.vec_id: (r.cluster, r.distance, r.centroid_sha256) for r in got} == {i: (k, d, digest(c)) for i, (k, d, c) in want.items()}
