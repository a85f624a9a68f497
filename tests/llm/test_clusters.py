"""Clusters against a plain version of the same algorithm."""

from __future__ import annotations

import hashlib
import math

import numpy as np
from pyspark.sql import functions as F

from starloom.llm import clusters, queries

SCHEMA = "vec_id long, embedding array<float>, label int"


def usable(vector, dims):
    return vector is not None and len(vector) == dims and all(x is not None and math.isfinite(x) for x in vector)


def plain_clusters(rows, k, rounds, seed, dims, scale):
    """Every distance to every centroid, with Python's whole numbers."""
    points = [(i, [math.floor(float(np.float32(x)) * scale) for x in v]) for i, v in rows if usable(v, dims)]
    order = sorted(points, key=lambda p: (hashlib.sha256(f"{seed}:{'' if p[0] is None else p[0]}".encode()).hexdigest(), p[1]))
    centroids = [v for _, v in order[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        members = {}
        for _, v in points:
            members.setdefault(nearest(v)[1], []).append(v)
        for n, vs in members.items():
            centroids[n] = [sum(x) // len(vs) for x in zip(*vs)]
    found = [(i, *nearest(v)[::-1]) for i, v in points]
    return found, centroids


def test_clusters_equal_the_plain_version(spark):
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in rng.normal(size=6) + 2 * (i % 5)]) for i in range(400)]
    rows += [(7, rows[7][1]), (None, rows[9][1]), (900, [0.0] * 6), (901, [0.0] * 6), (902, [-1e-9] * 6)]
    odd = [(903, None), (904, []), (905, [1.0] * 5), (906, [1.0, None] * 3), (907, [float("nan")] * 6), (908, [float("inf")] * 6)]
    table = spark.createDataFrame([(*r, 0) for r in rows + odd], SCHEMA).withColumn("cluster", F.lit("other"))
    got = clusters.clusters(table, k=7, rounds=4, seed=3, dims=6, scale=100).collect()
    expected, centroids = plain_clusters(rows + odd, 7, 4, 3, 6, 100)
    key = lambda r: (str(r[0]), *r[1:])
    assert sorted(((r.id, r.cluster, r.distance) for r in got), key=key) == sorted(expected, key=key)
    for r in got:
        assert r.centroid == centroids[r.cluster]
        assert r.cluster_inertia == sum(d for _, c, d in expected if c == r.cluster)
        assert r.inertia == sum(d for _, _, d in expected)


def test_few_equal_and_no_vectors(spark):
    same = spark.createDataFrame([(1, [0.5, 0.5], 0), (2, [0.5, 0.5], 0)], SCHEMA)
    assert [(r.cluster, r.distance, r.inertia) for r in clusters.clusters(same, dims=2).collect()] == [(0, 0, 0)] * 2
    assert clusters.clusters(same.limit(1), dims=2).count() == 1
    none = clusters.clusters(same.limit(0), dims=2)
    assert none.count() == 0 and none.columns == ["id", "cluster", "distance", "cluster_inertia", "centroid", "inertia"]


def test_bounds_stay_below_distances():
    rng = np.random.default_rng(1)
    centroids = rng.integers(-clusters.LARGEST, clusters.LARGEST, size=(9, 8))
    vectors = np.concatenate([centroids + rng.integers(-2, 3, size=(9, 8)), rng.integers(-50, 50, size=(50, 8))])
    axes = np.linalg.qr(rng.normal(size=(8, 8)))[0][:, :3]
    best, least = clusters.nearest(vectors, *clusters._rotated(vectors, axes), centroids, axes)
    distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assert (best == distances.argmin(axis=1)).all() and (least == distances.min(axis=1)).all()


def test_digests_of_embeddings(spark, small):
    got = queries.vector_clusters(spark, small).collect()
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{small}/embeddings.parquet").collect()]
    expected, centroids = plain_clusters(rows, 8, 10, 3, 64, 1024)
    assert sorted((r.vec_id, r.cluster, r.distance) for r in got) == sorted(expected)
    for r in got:
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()
