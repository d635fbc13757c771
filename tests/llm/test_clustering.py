"""Clusters against plain arithmetic on every pair of a vector and a centroid."""

import hashlib
import math
import random

import numpy as np

from tideline.llm.clustering import cluster_vectors


def plain(rows, clusters, rounds, scale):
    """{id: (cluster, distance, cluster inertia, inertia, centroid)} by the definition."""
    kept = {i: [math.floor(scale * x) for x in v] for i, v in rows
            if v is not None and len(v) == 8 and all(x is not None and math.isfinite(x) for x in v)}
    first = sorted(kept, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:clusters]
    centroids = [kept[i] for i in first]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        groups = [[] for _ in centroids]
        for v in kept.values():
            groups[nearest(v)[1]].append(v)
        centroids = [[sum(c) // len(g) for c in zip(*g)] if g else old for g, old in zip(groups, centroids)]
    found = {i: nearest(v) for i, v in kept.items()}
    own = [sum(d for d, n in found.values() if n == c) for c in range(len(centroids))]
    return {i: (n, d, own[n], sum(own), centroids[n]) for i, (d, n) in found.items()}


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, -1, "kept out") for i, v in rows],
                                 "vec_id bigint, embedding array<float>, cluster int, known string").repartition(3)


def results(frame):
    return {r.vec_id: (r.cluster, r.distance, r.cluster_inertia, r.inertia, r.centroid) for r in frame.collect()}


def test_equals_plain_arithmetic(spark):
    rng = random.Random(3)
    middles = [[rng.uniform(-1, 1) for _ in range(8)] for _ in range(6)]
    rows = [(i, [x + rng.gauss(0, 0.1) for x in rng.choice(middles)]) for i in range(400)]
    rows += [(400 + i, [0.25] * 8) for i in range(100)]  # a large group of copies
    rows += [(500 + i, [rng.choice((0.0, 0.5)) for _ in range(8)]) for i in range(60)]  # many equal distances
    rows += [(600, None), (601, []), (602, [1.0] * 7), (603, [1.0] * 7 + [None]), (604, [math.nan] + [0.0] * 7),
             (605, [math.inf] + [0.0] * 7), (606, [-math.inf] * 8)]
    rows = [(i, v and [None if x is None else float(np.float32(x)) for x in v]) for i, v in rows]
    for clusters, rounds in ((6, 5), (16, 3), (3, 0)):
        found = cluster_vectors(vectors(spark, rows), clusters, rounds, size=8)
        assert results(found) == plain(rows, clusters, rounds, 64)
    compared = cluster_vectors(vectors(spark, rows), 6, 5, size=8).agg({"compared": "avg"}).first()[0]
    assert compared < 4  # bounds spare a good part of the six distances


def test_few_vectors_none_and_huge_ones(spark):
    assert results(cluster_vectors(vectors(spark, []), size=8)) == {}
    assert results(cluster_vectors(vectors(spark, [(1, None)]), size=8)) == {}
    two = [(1, [0.0] * 8), (2, [1.0] * 8)]
    assert results(cluster_vectors(vectors(spark, two), size=8)) == plain(two, 16, 3, 64)
    huge = results(cluster_vectors(vectors(spark, [*two, (3, [3e38] * 8)]), size=8))
    assert huge[3][1] == 0 and huge[3][4] == [1 << 21] * 8
