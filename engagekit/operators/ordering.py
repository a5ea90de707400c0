"""Order statistics that stay distributed: exact quantiles, running totals,
global row numbers and rank-sum AUC.

A window without ``partitionBy`` sorts everything in one task, and Spark's
exact ``percentile`` merges every distinct value of a group in one task.  These
helpers avoid both:

* rows are first collapsed to one row per distinct sort value (a hot value that
  holds a third of the rows becomes a single row, combined map-side);
* distinct values are cut into ``buckets`` value ranges whose edges come from
  ``percentile_approx`` (a bounded sketch);
* each bucket is totalled, the running offsets of the buckets are computed over
  the small table of bucket totals, and the running sums are finished with a
  window inside each bucket.

The results are exact; only the bucket edges are approximate, and they only
affect how work is spread.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _bucket_edges(df: DataFrame, key: str, group_cols: Sequence[str], buckets: int) -> DataFrame | list[float]:
    probs = [i / buckets for i in range(1, buckets)]
    edges = F.percentile_approx(F.col(key).cast("double"), probs, 10000).alias("_edges")
    if group_cols:
        return df.groupBy(*group_cols).agg(edges)
    row = df.agg(edges).first()
    return list(row["_edges"] or []) if row is not None else []


def _with_bucket(df: DataFrame, key: str, group_cols: Sequence[str], buckets: int | None) -> DataFrame:
    """Add ``_bucket``: the number of edges strictly below the key value.

    By default there are as many buckets as shuffle partitions, the setting
    that follows the size of the data.
    """
    buckets = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if buckets <= 1:
        return df.withColumn("_bucket", F.lit(0))
    edges = _bucket_edges(df, key, group_cols, buckets)
    value = F.col(key).cast("double")
    if isinstance(edges, list):
        distinct_edges = sorted(set(edges))
        if not distinct_edges:
            return df.withColumn("_bucket", F.lit(0))
        return df.withColumn("_bucket", F.coalesce(F.size(F.filter(F.lit(distinct_edges), lambda e: e < value)), F.lit(0)))
    with_edges = df.join(edges, list(group_cols), "left")
    bucket = F.size(F.filter(F.coalesce(F.col("_edges"), F.array().cast("array<double>")), lambda e: e < value))
    return with_edges.withColumn("_bucket", bucket).drop("_edges")


def running_totals(
    df: DataFrame,
    key: str,
    weights: Sequence[str],
    group_cols: Sequence[str] = (),
    descending: bool = False,
    buckets: int | None = None,
) -> DataFrame:
    """Running sums of ``weights`` in order of ``key`` within each group.

    ``df`` must hold one row per (group, key).  Adds ``cum_<w>`` (inclusive
    running total) and ``tot_<w>`` (group total) for each weight.
    """
    group_cols = list(group_cols)
    sort_key = "_sort_key"
    keyed = df.withColumn(sort_key, (-F.col(key) if descending else F.col(key)).cast("double"))
    bucketed = _with_bucket(keyed, sort_key, group_cols, buckets)
    bucket_sums = bucketed.groupBy(*group_cols, "_bucket").agg(
        *[F.sum(w).alias(f"_bsum_{w}") for w in weights]
    )
    before = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group_cols)
    offsets = bucket_sums.select(
        *group_cols,
        "_bucket",
        *[F.coalesce(F.sum(f"_bsum_{w}").over(before), F.lit(0)).alias(f"_off_{w}") for w in weights],
        *[F.sum(f"_bsum_{w}").over(whole).alias(f"tot_{w}") for w in weights],
    )
    inside = Window.partitionBy(*group_cols, "_bucket").orderBy(sort_key).rowsBetween(
        Window.unboundedPreceding, 0
    )
    joined = bucketed.join(offsets, [*group_cols, "_bucket"], "inner")
    return joined.select(
        *[c for c in df.columns],
        *[(F.col(f"_off_{w}") + F.sum(w).over(inside)).alias(f"cum_{w}") for w in weights],
        *[F.col(f"tot_{w}") for w in weights],
    )


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    group_cols: Sequence[str] = (),
    buckets: int | None = None,
) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics.

    For n non-null values and probability p the result is
    ``v[lo] + (h - lo) * (v[hi] - v[lo])`` with ``h = (n - 1) * p`` (0-based
    order statistics), the convention of pandas and Spark's ``percentile``;
    p = 0.5 is the median (mean of the two middle values when n is even).

    Returns one row per group: the group columns plus ``q_<i>`` for the i-th
    probability (null for an empty group).
    """
    group_cols = list(group_cols)
    counts = (
        df.where(F.col(value).isNotNull())
        .groupBy(*group_cols, F.col(value).cast("double").alias("_v"))
        .agg(F.count(F.lit(1)).alias("_w"))
    )
    ranked = running_totals(counts, "_v", ["_w"], group_cols, buckets=buckets)
    start = F.col("cum__w") - F.col("_w")
    targets = F.array(
        *[
            F.struct(
                F.lit(i).alias("i"),
                ((F.col("tot__w") - 1) * F.lit(float(p))).alias("h"),
            )
            for i, p in enumerate(probs)
        ]
    )
    with_targets = ranked.select(
        *group_cols,
        "_v",
        start.alias("_start"),
        F.col("cum__w").alias("_end"),
        F.explode(targets).alias("_t"),
    ).select(
        *group_cols,
        "_v",
        "_start",
        "_end",
        F.col("_t.i").alias("_i"),
        F.col("_t.h").alias("_h"),
        F.floor(F.col("_t.h")).alias("_lo"),
        F.ceil(F.col("_t.h")).alias("_hi"),
    )
    hits = with_targets.where(
        ((F.col("_lo") >= F.col("_start")) & (F.col("_lo") < F.col("_end")))
        | ((F.col("_hi") >= F.col("_start")) & (F.col("_hi") < F.col("_end")))
    )
    per_prob = hits.groupBy(*group_cols, "_i").agg(
        F.max(F.when((F.col("_lo") >= F.col("_start")) & (F.col("_lo") < F.col("_end")), F.col("_v"))).alias("_vlo"),
        F.max(F.when((F.col("_hi") >= F.col("_start")) & (F.col("_hi") < F.col("_end")), F.col("_v"))).alias("_vhi"),
        F.first("_h").alias("_h"),
    )
    interpolated = per_prob.select(
        *group_cols,
        "_i",
        (F.col("_vlo") + (F.col("_h") - F.floor(F.col("_h"))) * (F.col("_vhi") - F.col("_vlo"))).alias("_q"),
    )
    pivoted = interpolated.groupBy(*group_cols).agg(
        *[F.max(F.when(F.col("_i") == i, F.col("_q"))).alias(f"q_{i}") for i in range(len(probs))]
    )
    return pivoted


def scalar_quantiles(df: DataFrame, value: str, probs: Sequence[float]) -> list[float | None]:
    """``exact_quantiles`` of the whole table as a small Python list.

    The result is ``len(probs)`` numbers, so it is safe to bring to the driver
    and use as literals in a later plan.
    """
    row = exact_quantiles(df, value, probs).first()
    if row is None:
        return [None for _ in probs]
    return [row[f"q_{i}"] for i in range(len(probs))]


def global_row_number(
    df: DataFrame,
    order_cols: Sequence[str],
    buckets: int | None = None,
) -> DataFrame:
    """Add ``row_idx``: the 0-based place of each row in the order of ``order_cols``.

    The first order column must be numeric or a timestamp and non-null; the
    rest break ties and must make the order total.  Rows are bucketed by value
    ranges of the first column, each bucket is numbered by its own window, and
    the bucket offsets come from the small table of bucket sizes.
    """
    first = order_cols[0]
    if _is_time(df, first):
        k = F.unix_micros(F.col(first).cast("timestamp")).cast("double")
    else:
        k = F.col(first).cast("double")
    keyed = df.withColumn("_k", k)
    bucketed = _with_bucket(keyed, "_k", [], buckets)
    sizes = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    inside = Window.partitionBy("_bucket").orderBy("_k", *order_cols[1:])
    joined = bucketed.join(F.broadcast(offsets), "_bucket")
    return joined.select(
        *df.columns, (F.col("_off") + F.row_number().over(inside) - 1).cast("long").alias("row_idx")
    )


def _is_time(df: DataFrame, name: str) -> bool:
    return df.schema[name].dataType.typeName() in ("timestamp", "timestamp_ntz", "date")


def rank_sum_auc(df: DataFrame, score: str, label: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """ROC AUC per group: the chance a random positive outscores a random negative, ties half.

    Rows are collapsed to one row per distinct score with its positive and
    negative counts; the negatives below each score come from ``running_totals``.
    Returns group columns plus ``auc`` (null without both classes), ``n`` and
    ``positives``.
    """
    group_cols = list(group_cols)
    per_score = (
        df.where(F.col(score).isNotNull() & F.col(label).isNotNull())
        .groupBy(*group_cols, F.col(score).cast("double").alias("_s"))
        .agg(
            F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("long").alias("_pos"),
            F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).cast("long").alias("_neg"),
        )
    )
    ranked = running_totals(per_score, "_s", ["_neg", "_pos"], group_cols)
    contrib = ranked.select(
        *group_cols,
        (F.col("_pos") * (F.col("cum__neg") - F.col("_neg")) + F.lit(0.5) * F.col("_pos") * F.col("_neg")).alias("_c"),
        F.col("tot__pos").alias("_p"),
        F.col("tot__neg").alias("_n"),
    )
    out = contrib.groupBy(*group_cols).agg(
        F.sum("_c").alias("_c"), F.first("_p").alias("positives"), F.first("_n").alias("_negs")
    )
    return out.select(
        *group_cols,
        F.when((F.col("positives") > 0) & (F.col("_negs") > 0), F.col("_c") / (F.col("positives") * F.col("_negs"))).alias("auc"),
        (F.col("positives") + F.col("_negs")).cast("long").alias("n"),
        F.col("positives").cast("long").alias("positives"),
    )
