"""Exact k nearest neighbours (Euclidean) within one table of vectors, without
comparing all pairs.

Used to pick interpolation partners when rebalancing classes:

1. **Copies collapse.**  Identical vectors become one point with a count, so a
   vector repeated across a third of the rows is one row here.
2. **Tiles.**  Points are ranked along the direction in which they spread most,
   their first principal component, and cut into slices; each slice is ranked
   along the second and cut into tiles of equally many points.
3. **Bounding radius.**  The k nearest points of a point's own tile bound the
   distance of its k-th neighbour from above.
4. **Exact search.**  A projection on a unit direction never lengthens a distance,
   so a tile whose box, along the leading directions, lies farther away than
   that bound holds no neighbour.  Each point visits the other tiles only.

A tile and the points that visit it are compared as matrices in one task, which
returns at most k points per visit; pairs of points are never rows of a table.
The rankings use the distributed row numbering of ``operators.ordering``.
"""

from __future__ import annotations

import math
import random
import threading

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from engagekit.functions import vectors as V
from engagekit.operators.ordering import global_row_number
from engagekit.session import discard, materialize

#: Points in a tile, and tiles in a slice.
BLOCK = 2048
TILES_PER_SLICE = 4
#: About so many visitors are compared with a tile in one task; more are dealt to several tasks.
VISITORS = 1 << 16
# Distances worked out at once.
_CELLS = 1 << 22

DIRECTIONS = 3
# The decomposition behind PCA shares state between threads and fails now and then when two run at once.
_ONE_PCA = threading.Lock()

PAIRS = "_vid long, _nid long, y array<double>, _ncnt long, _d double"


def _random_direction(dim: int, seed: int) -> list[float]:
    rng = random.Random(seed)
    d = [rng.gauss(0.0, 1.0) for _ in range(dim)]
    n = math.sqrt(sum(x * x for x in d)) or 1.0
    return [x / n for x in d]


def leading_directions(points: DataFrame, dim: int, seed: int = 42) -> list[list[float]]:
    """Up to ``DIRECTIONS`` orthogonal unit directions of greatest spread; a random one for fewer than two points."""
    if dim < 2 or len(points.select("_vid").head(2)) < 2:
        return [_random_direction(dim, seed)]
    with _ONE_PCA:
        fitted = PCA(k=min(DIRECTIONS, dim), inputCol="v", outputCol="p").fit(points.select(array_to_vector("x").alias("v")))
    return [[float(value) for value in column] for column in fitted.pc.toArray().T]


def in_tiles(points: DataFrame, directions: int, block: int = BLOCK) -> DataFrame:
    """Add ``_tile``: at most ``block`` points near each other along the first two of ``directions``."""
    ranked = global_row_number(points.withColumn("_v", F.col("_p")[0]), ["_v", "_vid"]).drop("_v")
    in_slice = Window.partitionBy("_slice").orderBy(F.col("_p")[min(1, directions - 1)], "_vid")
    tile = F.col("_slice") * TILES_PER_SLICE + F.floor((F.row_number().over(in_slice) - 1) / block)
    sliced = ranked.withColumn("_slice", F.floor(F.col("row_idx") / (block * TILES_PER_SLICE)))
    return sliced.withColumn("_tile", tile).drop("_slice", "row_idx")


def visits(queries: DataFrame, tiled: DataFrame, directions: int) -> DataFrame:
    """Each query with every tile whose box is at most ``_r`` away, as ``_tile``; all tiles for a null ``_r``."""
    edges = [f(F.col("_p")[i]).alias(f"_{name}{i}") for i in range(directions) for name, f in (("low", F.min), ("high", F.max))]
    boxes = tiled.groupBy("_tile").agg(*edges)
    gaps = [F.greatest(F.col(f"_low{i}") - F.col("_p")[i], F.col("_p")[i] - F.col(f"_high{i}"), F.lit(0.0)) for i in range(directions)]
    # There is one box for thousands of points.
    near = F.col("_r").isNull() | (sum(g * g for g in gaps) <= F.col("_r") * F.col("_r"))
    return queries.drop("_tile").join(F.broadcast(boxes), near).select("_vid", "x", "_r", "_tile")


def _matrix(table: pa.Table, column: str) -> np.ndarray:
    return table[column].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(table), -1)


def _compare(visitors: pa.Table, tile: pa.Table, most: int | None) -> pa.Table:
    """For each visitor the ``most`` nearest points of the tile within its ``_r``."""
    schema = pa.schema([("_vid", pa.int64()), ("_nid", pa.int64()), ("y", pa.list_(pa.float64())), ("_ncnt", pa.int64()), ("_d", pa.float64())])
    if not len(visitors) or not len(tile):
        return schema.empty_table()
    x, y = _matrix(visitors, "x"), _matrix(tile, "y")
    vid, nid = visitors["_vid"].to_numpy(), tile["_nid"].to_numpy()
    reach = visitors["_r"].to_numpy().astype(float) ** 2
    reach[np.isnan(reach)] = np.inf
    centre = y.mean(axis=0)
    cx, cy = x - centre, y - centre
    nx, ny = (cx * cx).sum(axis=1), (cy * cy).sum(axis=1)
    found = []
    step = max(1, _CELLS // len(y))
    for low in range(0, len(x), step):
        part = slice(low, low + step)
        # The product rounds, so it only picks the pairs whose distance is then worked out term by term.
        slack = 1e-9 * (nx[part, None] + ny.max())
        rough = nx[part, None] + ny - 2 * (cx[part] @ cy.T)
        limit = reach[part, None]
        if most is not None and len(y) > most + 1:
            # One place more, for the visitor itself.
            limit = np.minimum(limit, np.partition(rough, most, axis=1)[:, most : most + 1])
        i, j = np.nonzero(rough <= limit + slack)
        i += low
        other = vid[i] != nid[j]
        i, j = i[other], j[other]
        d = np.zeros(len(i))
        for c in range(x.shape[1]):
            gap = x[i, c] - y[j, c]
            d += gap * gap
        inside = d <= reach[i]
        i, j, d = i[inside], j[inside], d[inside]
        order = np.lexsort((nid[j], d, i))
        i, j, d = i[order], j[order], d[order]
        if most is not None:
            place = np.arange(len(i)) - np.searchsorted(i, i)
            i, j, d = i[place < most], j[place < most], d[place < most]
        found.append((i, j, d))
    i, j, d = (np.concatenate(parts) for parts in zip(*found))
    vectors = pa.ListArray.from_arrays(np.arange(len(j) + 1, dtype=np.int32) * y.shape[1], y[j].ravel())
    return pa.Table.from_arrays([pa.array(vid[i]), pa.array(nid[j]), vectors, tile["_ncnt"].combine_chunks().take(pa.array(j)), pa.array(d)], schema=schema)


def within_box(queries: DataFrame, points: DataFrame, directions: int, most: int | None = None, block: int = BLOCK) -> DataFrame:
    """Pairs of a query and another point at most ``_r`` apart, found in the tiles whose box the query reaches.

    ``queries``: (``_vid``, ``x``, ``_p``, ``_r``), ``points``: (``_vid``, ``x``,
    ``cnt``, ``_p``), where ``_p`` holds the projections; points may come with their
    ``_tile``.  With ``most``, at most so many pairs of a query and each tile, the nearest.
    Returns ``PAIRS``.
    """
    tiled = points if "_tile" in points.columns else in_tiles(points, directions, block)
    return _search_tiles(visits(queries, tiled, directions), tiled, most)


def _search_tiles(visiting: DataFrame, tiled: DataFrame, most: int | None) -> DataFrame:
    parts = max(1, math.ceil(tiled.count() / VISITORS))
    dealt = visiting.select("_tile", F.pmod(F.xxhash64("_vid"), F.lit(parts).cast("long")).alias("_part"), "_vid", "x", F.col("_r").cast("double").alias("_r"))
    held = tiled.select(
        F.col("_tile").alias("_home"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("_share"),
        F.col("_vid").alias("_nid"), F.col("x").alias("y"), F.col("cnt").alias("_ncnt"),
    )
    both = dealt.groupBy("_tile", "_part").cogroup(held.groupBy("_home", "_share"))
    return both.applyInArrow(lambda visitors, tile: _compare(visitors, tile, most), PAIRS)


def nearest_instances(points: DataFrame, k: int, seed: int = 42, block: int = BLOCK) -> DataFrame:
    """For each distinct vector, its k nearest other instances.

    ``points``: (``_vid`` long, unique; ``x`` array<double>; ``cnt`` long, the
    number of rows holding this vector).  Returns (``_vid``, ``nbrs``
    array<array<double>>): the vectors of the k nearest instances other than
    the row itself, nearest first, where the other ``cnt - 1`` copies of the
    same vector come first at distance 0.  Fewer than k when the table holds
    fewer instances.
    """
    dim = points.select(F.max(F.size("x"))).first()[0] or 0
    directions = leading_directions(points, dim, seed)
    projections = [V.dot(F.col("x"), F.array(*[F.lit(v) for v in d])) for d in directions]
    tiled = materialize(in_tiles(points.withColumn("_p", F.array(*projections)), len(directions), block), "tiled_points")

    # A point with k copies needs no other neighbours.
    asking = tiled.where(F.col("cnt") <= k)
    # The k-th nearest point of the own tile bounds the distance; a smaller tile gives no bound.
    own = _search_tiles(asking.withColumn("_r", F.lit(None).cast("double")), tiled, k)
    bound = own.groupBy("_vid").agg(F.max("_d").alias("_d"), F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= k)
    # Rounding must not push the k-th neighbour out of reach.
    radius = bound.select("_vid", (F.sqrt("_d") * (1 + 1e-9) + 1e-9).alias("_r"))
    bounded = materialize(asking.join(radius, "_vid", "left"), "bounded_points")
    candidates = within_box(bounded, tiled, len(directions), k)

    # Take instances nearest first until k are found (copies of a vector count one each).
    lists = candidates.groupBy("_vid").agg(F.array_sort(F.collect_list(F.struct("_d", "_nid", "y", "_ncnt"))).alias("_l"))
    nearest = F.transform(F.slice("_l", 1, k), lambda s: F.array_repeat(s["y"], F.least(s["_ncnt"], F.lit(k)).cast("int")))
    with_self = points.join(lists.select("_vid", F.flatten(nearest).alias("_others")), "_vid", "left").select(
        "_vid",
        F.concat(
            F.array_repeat(F.col("x"), F.least(F.col("cnt") - 1, F.lit(k)).cast("int")),
            F.coalesce(F.col("_others"), F.array().cast("array<array<double>>")),
        ).alias("_all"),
    )
    found = materialize(with_self.select("_vid", F.slice("_all", 1, k).alias("nbrs")), "neighbours")
    discard(tiled, bounded)
    return found
