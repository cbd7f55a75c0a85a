"""Clusters against plain k-means in Python's whole numbers."""

import hashlib
import math
import random

import numpy as np

from cohortlens.llm import centroids


def plain_kmeans(rows, clusters=8, rounds=10, size=64):
    kept = {
        i: [math.floor(1024 * x) for x in v] for i, v in rows
        if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)
    }
    order = sorted(kept, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())
    points = [kept[i] for i in order[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, p)), c) for c, p in enumerate(points))

    for _ in range(rounds):
        groups = {}
        for v in kept.values():
            groups.setdefault(nearest(v)[1], []).append(v)
        points = [[sum(x) // len(groups[c]) for x in zip(*groups[c])] if c in groups else p for c, p in enumerate(points)]
    return {i: nearest(v)[::-1] for i, v in kept.items()}, points


def check(spark, rows):
    table = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<double>, cluster int")
    found = centroids.cluster_vectors(table)
    want, points = plain_kmeans(rows)
    assert found.centroids.tolist() == points
    got = found.assigned.join(found.figures(), "cluster").collect()
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in got} == want and len(got) == len(want)
    for r in got:
        assert r["inertia"] == sum(d for _, d in want.values())
        assert r["cluster_inertia"] == sum(d for c, d in want.values() if c == r["cluster"])
        assert r["centroid_sha256"] == hashlib.sha256(",".join(map(str, points[r["cluster"]])).encode()).hexdigest()


def test_clusters_equal_plain_kmeans(spark):
    rnd = random.Random(5)
    middles = [[rnd.gauss(0, 1) for _ in range(64)] for _ in range(5)]
    rows = [(i, [x + rnd.gauss(0, 0.3) for x in rnd.choice(middles)]) for i in range(300)]
    rows += [(1_000 + i, middles[0]) for i in range(200)]  # a very common vector
    rows += [(2_000, None), (2_001, [0.5] * 63), (2_002, [None] + [0.5] * 63), (2_003, [math.nan] * 64), (2_004, [math.inf] * 64), (2_005, [])]
    check(spark, rows)


def test_few_equal_and_no_vectors(spark):
    check(spark, [(i, [0.25] * 64) for i in range(20)])
    check(spark, [(1, [1.0] * 64), (2, [-1.0] * 64)])
    check(spark, [(i, [float(i // 3)] + [0.0] * 63) for i in range(30)])  # all on one line, many ties
    empty = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert centroids.cluster_vectors(empty).figures().count() == 0


def test_bounds_hold_every_distance():
    rng = np.random.default_rng(2)
    vectors = rng.integers(-3_000, 3_000, (400, 64))
    simplex = centroids.Simplex(np.vstack([vectors[:10], vectors[:3], vectors[:1] * 2 - vectors[1:2]]))
    assert len(simplex.pivots) == 10
    apexes = simplex.apexes(vectors)
    for n in range(40):
        exact = np.sqrt(centroids.squared_distances(vectors, vectors[n]))
        flat = ((apexes[:, :-1] - apexes[n, :-1]) ** 2).sum(axis=1)
        assert (np.sqrt(flat + (apexes[:, -1] - apexes[n, -1]) ** 2) <= exact + 1e-2).all()
        assert (np.sqrt(flat + (apexes[:, -1] + apexes[n, -1]) ** 2) >= exact - 1e-2).all()
