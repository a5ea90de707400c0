"""Nearest-neighbour search and class rebalancing against brute force."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from engagekit.operators import model as M
from engagekit.operators.neighbours import nearest_instances


def _brute(vals, counts, i, k):
    dists = []
    for j in range(len(vals)):
        dists += [float(((vals[i] - vals[j]) ** 2).sum())] * int(counts[j] - (1 if j == i else 0))
    return sorted(dists)[:k]


@pytest.mark.parametrize("n,dim,block", [(120, 3, 2), (200, 6, 16), (6, 2, 16)])
def test_nearest_instances_equal_brute_force(spark, n, dim, block):
    rng = np.random.default_rng(n)
    x = rng.normal(size=(n, dim)).round(1)
    x[: n // 3] = x[0]  # one vector held by a third of the rows
    vals, counts = np.unique(x, axis=0, return_counts=True)
    pts = spark.createDataFrame(
        [(i, [float(v) for v in vals[i]], int(counts[i])) for i in range(len(vals))], "_vid long, x array<double>, cnt long"
    )
    got = {r["_vid"]: r["nbrs"] for r in nearest_instances(pts, 5, block=block).collect()}
    for i in range(len(vals)):
        have = sorted(float(((vals[i] - np.array(y)) ** 2).sum()) for y in got[i])
        assert np.allclose(have, _brute(vals, counts, i, 5))


def test_oversample_laws(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(300, 4)).round(2)
    y = (rng.random(300) < 0.25).astype(int)
    minority = np.where(y == 1)[0]
    x[minority[: len(minority) // 3]] = x[minority[0]]
    df = spark.createDataFrame([([float(v) for v in x[i]], int(y[i])) for i in range(300)], "features array<double>, high_engagement int")
    rows = M.oversample(df).collect()
    counts = Counter((r.label, r.is_synthetic) for r in rows)
    n_major = int((y == 0).sum())
    assert counts[(0, False)] == n_major and counts[(0, True)] == 0
    assert counts[(1, False)] + counts[(1, True)] == n_major
    original = sorted(tuple(r.features) + (r.label,) for r in rows if not r.is_synthetic)
    assert original == sorted(tuple(map(float, x[i])) + (int(y[i]),) for i in range(300))
    lo, hi = x[y == 1].min(0), x[y == 1].max(0)
    synth = np.array([r.features for r in rows if r.is_synthetic])
    assert ((synth >= lo - 1e-9) & (synth <= hi + 1e-9)).all()


def test_oversample_single_minority_row_copies_it(spark):
    df = spark.createDataFrame(
        [([0.0, 0.0], 0), ([1.0, 0.0], 0), ([0.0, 1.0], 0), ([5.0, 5.0], 1)], "features array<double>, high_engagement int"
    )
    rows = M.oversample(df).collect()
    synth = [r.features for r in rows if r.is_synthetic]
    assert len(synth) == 2 and all(s == [5.0, 5.0] for s in synth)


def test_oversample_is_repeatable(spark):
    df = spark.createDataFrame(
        [([float(i), float(i % 3)], int(i % 4 == 0)) for i in range(40)], "features array<double>, high_engagement int"
    )
    first = sorted(map(tuple, (r.features for r in M.oversample(df).collect())))
    second = sorted(map(tuple, (r.features for r in M.oversample(df.repartition(7)).collect())))
    assert first == second


def test_only_a_small_share_of_realistic_pairs_is_compared(spark):
    """Feature rows of mixed scales, made up here: lengths and scores that vary a lot, and many flags and small components."""
    import numpy as np
    from pyspark.sql import functions as F

    from engagekit.functions import vectors as V
    from engagekit.operators.neighbours import leading_directions, within_box

    rng = np.random.default_rng(3)
    n, k = 600, 5
    x = np.hstack([rng.normal(0, [60, 400, 25], (n, 3)), rng.integers(0, 2, (n, 15)), rng.normal(0, 0.3, (n, 26))])
    gaps = np.sqrt(((x[:, None] - x) ** 2).sum(axis=2))
    radius = np.sort(gaps, axis=1)[:, k]
    rows = spark.createDataFrame(
        [(i, [float(v) for v in row], 1, float(r)) for i, (row, r) in enumerate(zip(x, radius))], "_vid long, x array<double>, cnt long, _r double"
    )
    directions = leading_directions(rows, x.shape[1])
    projected = rows.withColumn("_p", F.array(*[V.dot(F.col("x"), F.array(*[F.lit(v) for v in d])) for d in directions]))
    pairs = {(r["_vid"], r["_nid"]) for r in within_box(projected, projected, len(directions)).select("_vid", "_nid").collect()}
    assert len(pairs) < 0.1 * n * n
    near = {(i, j) for i in range(n) for j in np.flatnonzero(gaps[i] < radius[i] * (1 - 1e-9)) if i != j}
    assert near <= pairs


def test_points_visit_few_tiles_and_pairs_are_found_within_them(spark):
    """Made-up points of mixed scales: each visits a small share of the tiles, also with many tiles, and the search stays exact."""
    from pyspark.sql import functions as F

    from engagekit.operators.neighbours import in_tiles, visits

    rng = np.random.default_rng(5)
    x = np.hstack([rng.normal(0, [400, 30, 10], (2000, 3)), rng.normal(0, 0.2, (2000, 5))])
    points = spark.createDataFrame([(i, [float(v) for v in row], 1) for i, row in enumerate(x)], "_vid long, x array<double>, cnt long")
    tiled = in_tiles(points.withColumn("_p", F.slice("x", 1, 3)), 3, block=20).cache()
    assert tiled.groupBy("_tile").count().agg(F.max("count")).first()[0] == 20
    gaps = np.sqrt(((x[:, None] - x) ** 2).sum(axis=2))
    radius = float(np.median(np.sort(gaps, axis=1)[:, 5]))
    assert visits(tiled.withColumn("_r", F.lit(radius)), tiled, 3).count() < 0.1 * 2000 * 100
    got = {r["_vid"]: r["nbrs"] for r in nearest_instances(points, 5, block=20).collect()}
    for i in range(0, 2000, 97):
        assert [list(map(float, x[j])) for j in np.argsort(gaps[i])[1:6]] == got[i]
