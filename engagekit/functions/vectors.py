"""Vector arithmetic on ``array<float>`` / ``array<double>`` columns.

Higher-order array functions run in the JVM with no Python; they are
interpreted rather than code-generated, but never leave the executor.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(a: Column, b: Column) -> Column:
    """Sum of element-wise products (double)."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")), F.lit(0.0), lambda s, v: s + v)


def squared_norm(v: Column) -> Column:
    return F.aggregate(v, F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))


def norm(v: Column) -> Column:
    """Euclidean length; null for a null vector."""
    return F.sqrt(squared_norm(v))


def unit(v: Column) -> Column:
    """``v / |v|`` as ``array<double>``; a zero vector stays all zeros."""
    n = norm(v)
    return F.when(n > 0, F.transform(v, lambda x: x.cast("double") / n)).otherwise(
        F.transform(v, lambda x: F.lit(0.0))
    )


def squared_distance(a: Column, b: Column) -> Column:
    """Squared Euclidean distance of two equally long vectors."""
    return F.aggregate(
        F.zip_with(a, b, lambda x, y: (x.cast("double") - y.cast("double")) * (x.cast("double") - y.cast("double"))),
        F.lit(0.0),
        lambda s, d: s + d,
    )


def similarity(distance: Column) -> Column:
    """``1 / (1 + d)``: 1 for identical vectors, falling with distance."""
    return F.lit(1.0) / (F.lit(1.0) + distance)
