"""Clusters of vectors against plain integer k-means, on small vectors made up for these tests."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from engagekit.llm import centroids

SCHEMA = "vec_id long, v array<float>, cluster string, point int"


def plain_clusters(rows, k, rounds, dimensions):
    kept = []
    for id_, vector in rows:
        if vector is not None and len(vector) == dimensions and all(x is not None and math.isfinite(x) for x in vector):
            kept.append((id_, [math.floor(256 * float(np.float32(x))) for x in vector]))
    middle = [p for _, p in sorted(kept, key=lambda r: (r[0] is None, r[0]))[:k]]

    def nearest(p):
        return min((sum((a - b) ** 2 for a, b in zip(p, c)), i) for i, c in enumerate(middle))

    for _ in range(rounds):
        members = {}
        for _, p in kept:
            members.setdefault(nearest(p)[1], []).append(p)
        middle = [[sum(x) // len(members[i]) for x in zip(*members[i])] if i in members else c for i, c in enumerate(middle)]
    return sorted((id_ is None, id_ or 0, nearest(p)[1], nearest(p)[0]) for id_, p in kept), middle


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_clusters_equal_plain_k_means(spark, seed):
    rng = random.Random(seed)
    centres = [[rng.uniform(-1, 1) for _ in range(5)] for _ in range(6)]
    rows = [(i, [x + rng.gauss(0, 0.2) for x in rng.choice(centres)]) for i in range(150)]
    rows += [(200 + i, [rng.choice([-0.01, 0.0, 0.01]) for _ in range(5)]) for i in range(40)]
    rows += [(300 + i, rows[0][1]) for i in range(60)] + [rows[3], (None, rows[4][1])]
    rows += [(400, None), (401, []), (402, [0.0] * 4), (403, [0.0, None, 0.0, 0.0, 0.0]), (404, [math.nan] * 5), (405, [math.inf] * 5)]
    table = spark.createDataFrame([(i, v, None, 1) for i, v in rows], SCHEMA).repartition(5)
    found = centroids.cluster_vectors(table, "vec_id", "v", F.col("vec_id"), 5, clusters=9, rounds=4, n_pivots=3)
    got = sorted((r.vec_id is None, r.vec_id or 0, r.cluster, r.distance) for r in found.assigned.collect())
    assert (got, found.centroids) == plain_clusters(rows, 9, 4, 5)


def test_few_or_no_vectors(spark):
    few = spark.createDataFrame([(1, [0.5, 0.5], None, 1), (2, [0.5, 0.5], None, 1)], SCHEMA)
    found = centroids.cluster_vectors(few, "vec_id", "v", F.col("vec_id"), 2)
    assert sorted(tuple(r) for r in found.assigned.collect()) == [(1, 0, 0), (2, 0, 0)] and found.centroids == [[128, 128]] * 2
    nothing = centroids.cluster_vectors(few.where("vec_id = 3"), "vec_id", "v", F.col("vec_id"), 2)
    assert nothing.assigned.columns == ["vec_id", "cluster", "distance"] and nothing.assigned.count() == 0


def test_pivots_spare_most_comparisons():
    rng = np.random.default_rng(4)
    middle = rng.integers(-2000, 2000, (30, 8))
    points = middle[rng.integers(0, 30, 3000)] + rng.integers(-40, 40, (3000, 8))
    pivots = centroids.spread_out(middle, 6)
    far = np.sqrt(np.stack([((points - p) ** 2).sum(1) for p in pivots], axis=1)).astype(np.float32)
    cluster, distance, compared = centroids.nearest_centroids(points, far, middle, pivots)
    every = ((points[:, None] - middle) ** 2).sum(2)
    assert (cluster == every.argmin(1)).all() and (distance == every.min(1)).all() and compared.mean() < 6
