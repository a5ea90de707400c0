"""Exact integer k-means with a pivot table (LAESA).

Vectors and centroids are whole numbers, so every distance, mean and tie is
exact and a rerun gives the same clusters.

The distances of every vector to a few fixed pivots are worked out once and
stored beside it.  In each round the centroids get theirs, and by the triangle
inequality the difference of two pivot distances is a lower bound of the
distance between vector and centroid.  Only centroids whose bound does not
exceed the best distance found so far are compared component by component.

A task adds up the vectors of each cluster before anything moves, so a round
shuffles one row per task, cluster and component, however often a vector occurs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from engagekit.session import materialize

CLUSTERS = 40
ROUNDS = 5
#: Components become whole numbers of this fraction of one.
SCALE = 256
PIVOTS = 8
#: Vectors with a larger component after scaling are not used: their squared distances could exceed 64 bits.
LARGEST = (1 << 27) - 1

#: Stored pivot distances are rounded to 24 bits; a bound gives way by more than that.
_SLACK = 2.0**-22


@dataclass
class Clustering:
    """The clusters of all vectors and the final centroids, one array of whole numbers each."""

    assigned: DataFrame
    centroids: list[list[int]]


def whole_numbers(vector: Column, dimensions: int, scale: int = SCALE) -> Column:
    """The vector in whole numbers; null if it has another length or a component that is null, not finite or too large."""
    numbers = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    fits = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double") * scale) <= LARGEST, F.lit(False)))
    return F.when((F.size(vector) == dimensions) & fits, numbers)


def _distances(points: np.ndarray, to: np.ndarray) -> np.ndarray:
    """Squared distances of all ``points`` to one point."""
    apart = points - to
    return np.einsum("ij,ij->i", apart, apart)


def spread_out(points: np.ndarray, n: int) -> np.ndarray:
    """Up to ``n`` distinct rows of ``points``, each the farthest from those before it."""
    chosen = [0]
    nearest = _distances(points, points[0])
    while len(chosen) < n and nearest.max():
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, _distances(points, points[chosen[-1]]))
    return points[chosen]


def nearest_centroids(points: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, ...]:
    """(cluster, squared distance, comparisons) of each point; ties go to the smaller cluster."""
    centroid_to_pivots = np.sqrt(np.stack([_distances(centroids, p) for p in pivots], axis=1))
    least = np.zeros((len(points), len(centroids)))
    for mine, theirs in zip(to_pivots.T.astype(np.float64), centroid_to_pivots.T):
        bound = np.abs(mine[:, None] - theirs) - _SLACK * (mine[:, None] + theirs)
        np.maximum(least, bound, out=least)
    least *= least
    cluster = least.argmin(axis=1)
    apart = points - centroids[cluster]
    best = np.einsum("ij,ij->i", apart, apart)
    compared = np.ones(len(points), np.int64)
    first = cluster.copy()
    for c, centroid in enumerate(centroids):
        left = np.flatnonzero((least[:, c] <= best) & (first != c))
        distance = _distances(points[left], centroid)
        nearer = (distance < best[left]) | ((distance == best[left]) & (c < cluster[left]))
        cluster[left[nearer]], best[left[nearer]] = c, distance[nearer]
        compared[left] += 1
    return cluster, best, compared


def _points(batch: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    return np.stack(batch["point"]).astype(np.int64), np.stack(batch["to_pivots"])


def _with_pivot_distances(rows: DataFrame, pivots: np.ndarray) -> DataFrame:
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                points = np.stack(batch["point"]).astype(np.int64)
                far = np.sqrt(np.stack([_distances(points, p) for p in pivots], axis=1)).astype(np.float32)
                yield batch.assign(to_pivots=list(far))

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInPandas(measure, f"id {id_type}, point array<int>, to_pivots array<float>")


def _moved(table: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The centroids after one round: the floor of each mean; those without a vector stay."""
    n_clusters, dimensions = centroids.shape

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals, sizes = np.zeros(centroids.shape, np.int64), np.zeros(n_clusters, np.int64)
        for batch in batches:
            if len(batch):
                points, to_pivots = _points(batch)
                cluster = nearest_centroids(points, to_pivots, centroids, pivots)[0]
                order = np.argsort(cluster, kind="stable")
                present, starts = np.unique(cluster[order], return_index=True)
                totals[present] += np.add.reduceat(points[order], starts, axis=0)
                sizes += np.bincount(cluster, minlength=n_clusters)
        place = np.repeat(np.arange(n_clusters), dimensions)
        rows = pd.DataFrame({
            "cluster": place, "component": np.tile(np.arange(dimensions), n_clusters), "total": totals.ravel(), "n": sizes[place],
        })
        yield rows[rows["n"] > 0]

    sums = table.mapInPandas(add_up, "cluster int, component int, total long, n long")
    exact = [F.sum(F.col(c).cast("decimal(20,0)")).alias(c) for c in ("total", "n")]
    moved = centroids.copy()
    for row in sums.groupBy("cluster", "component").agg(*exact).collect():
        moved[row["cluster"], row["component"]] = int(row["total"]) // int(row["n"])
    return moved


def cluster_vectors(
    vectors: DataFrame, id_col: str, vector_col: str, start_order: Column, dimensions: int,
    clusters: int = CLUSTERS, rounds: int = ROUNDS, scale: int = SCALE, n_pivots: int = PIVOTS,
) -> Clustering:
    """Cluster all usable vectors; ``assigned`` has the id, ``cluster`` and squared ``distance`` of each.

    The first ``clusters`` vectors in ``start_order`` are the first centroids,
    those with a null order last; with fewer vectors there are fewer clusters.
    Vectors with another length than ``dimensions``, or with a null, infinite or
    huge component, are left out.  Repeated rows and rows without an id count
    like any other.  An empty table has no clusters.
    """
    whole = whole_numbers(F.col(vector_col), dimensions, scale)
    rows = vectors.select(F.col(id_col).alias("id"), whole.cast("array<int>").alias("point"), start_order.alias("start"))
    usable = rows.where("point is not null")
    starts = usable.orderBy(F.col("start").asc_nulls_last(), "id", "point").limit(clusters).collect()
    id_type = vectors.schema[id_col].dataType.simpleString()
    if not starts:
        return Clustering(vectors.sparkSession.createDataFrame([], f"{id_col} {id_type}, cluster int, distance long"), [])
    centroids = np.array([r["point"] for r in starts], np.int64)
    pivots = spread_out(centroids, n_pivots)
    table = materialize(_with_pivot_distances(usable.select("id", "point"), pivots), "pivot-table")
    for _ in range(rounds):
        centroids = _moved(table, centroids, pivots)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                cluster, distance, _ = nearest_centroids(*_points(batch), centroids, pivots)
                yield pd.DataFrame({id_col: batch["id"], "cluster": cluster, "distance": distance})

    assigned = materialize(table.mapInPandas(assign, f"{id_col} {id_type}, cluster int, distance long"), "vector-clusters")
    return Clustering(assigned, centroids.tolist())
