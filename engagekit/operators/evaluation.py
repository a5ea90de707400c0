"""Model evaluation and monitoring over scored article tables.

Every metric is an aggregate over the scored rows.  Order-dependent metrics
(AUC, precision-recall curve, KS distance) use the distributed running totals
of ``engagekit.operators.ordering``: rows collapse to one row per distinct
score or value before anything is ordered, so no single task sorts the table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from engagekit.operators.insights import pearson
from engagekit.operators.ordering import global_row_number, rank_sum_auc, running_totals

PRECISION_KS = (10, 50, 100, 500)
LOG_LOSS_EPS = 1e-15


def classification_metrics(scored: DataFrame, label: str = "high_engagement") -> DataFrame:
    """AUC (ties half) and precision, recall and F1 of ``predicted = 1``."""
    y = F.col(label)
    counts = scored.where(y.isNotNull()).agg(
        F.count_if((F.col("predicted") == 1) & (y == 1)).alias("tp"),
        F.count_if((F.col("predicted") == 1) & (y == 0)).alias("fp"),
        F.count_if((F.col("predicted") == 0) & (y == 1)).alias("fn"),
    )
    auc = rank_sum_auc(scored, "p", label)
    # Both sides are single-row aggregates.
    both = counts.crossJoin(auc)
    precision = F.when(F.col("tp") + F.col("fp") > 0, F.col("tp") / (F.col("tp") + F.col("fp")))
    recall = F.when(F.col("tp") + F.col("fn") > 0, F.col("tp") / (F.col("tp") + F.col("fn")))
    out = both.select("auc", precision.alias("precision"), recall.alias("recall"), "n", "positives")
    f1 = F.when(
        (F.col("precision") + F.col("recall")) > 0,
        2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")),
    )
    return out.select("auc", "precision", "recall", f1.alias("f1"), F.col("n").cast("long"), F.col("positives").cast("long"))


def precision_at_k(scored: DataFrame, ks: Sequence[int] = PRECISION_KS, label: str = "high_engagement") -> DataFrame:
    """Positive share among the k best-scored rows (ties: smaller news_id first), per k.

    Only ``max(ks)`` rows are kept (a bounded top-k); a k above the row count is
    skipped.
    """
    rows = scored.where(F.col(label).isNotNull())
    top = rows.orderBy(F.col("p").desc(), F.col("news_id")).limit(max(ks)).select("p", "news_id", F.col(label).alias("y"))
    # At most max(ks) rows reach this window.
    order = Window.orderBy(F.col("p").desc(), F.col("news_id")).rowsBetween(Window.unboundedPreceding, 0)
    ranked = top.select(
        F.row_number().over(Window.orderBy(F.col("p").desc(), F.col("news_id"))).alias("k"),
        F.avg(F.col("y").cast("double")).over(order).alias("precision"),
    )
    wanted = scored.sparkSession.createDataFrame([(int(k),) for k in ks], "k int")
    return ranked.join(wanted, "k", "inner").select(F.col("k").cast("int"), "precision")


def ctr_lift(scored: DataFrame) -> DataFrame:
    """Mean CTR of rows predicted high against all rows, and the score-CTR correlation."""
    stats = scored.where(F.col("ctr").isNotNull()).agg(
        F.avg("ctr").alias("mean_ctr_all"),
        F.avg(F.when(F.col("p") > 0.5, F.col("ctr"))).alias("mean_ctr_predicted"),
        pearson(F.col("p"), F.col("ctr")).alias("correlation"),
    )
    gain = F.col("mean_ctr_predicted") - F.col("mean_ctr_all")
    return stats.select(
        "mean_ctr_all",
        "mean_ctr_predicted",
        gain.alias("gain"),
        F.when(F.col("mean_ctr_all") > 0, gain / F.col("mean_ctr_all")).otherwise(F.lit(0.0)).alias("lift"),
        "correlation",
    )


def quality_gates(metrics: DataFrame, lift: DataFrame, at_k: DataFrame) -> DataFrame:
    """AUC >= 0.70, CTR gain >= 0.01 and precision at 100 >= 0.5; a missing value fails."""
    p100 = at_k.where(F.col("k") == 100).agg(F.max("precision").alias("p100"))
    # Three single-row frames.
    row = metrics.select("auc").crossJoin(lift.select("gain")).crossJoin(p100)
    gates = F.array(
        F.struct(F.lit("auc").alias("gate"), F.col("auc").alias("value"), F.lit(0.70).alias("threshold")),
        F.struct(F.lit("ctr_gain").alias("gate"), F.col("gain").alias("value"), F.lit(0.01).alias("threshold")),
        F.struct(F.lit("precision_at_100").alias("gate"), F.col("p100").alias("value"), F.lit(0.5).alias("threshold")),
    )
    out = row.select(F.inline(gates))
    return out.withColumn("passed", F.coalesce(F.col("value") >= F.col("threshold"), F.lit(False)))


def pr_curve(scored: DataFrame, label: str = "high_engagement") -> DataFrame:
    """Precision and recall of ``p >= threshold`` at each distinct score, descending, with AP."""
    per_score = (
        scored.where(F.col(label).isNotNull() & F.col("p").isNotNull())
        .groupBy(F.col("p").alias("threshold"))
        .agg(F.count_if(F.col(label) == 1).alias("pos"), F.count(F.lit(1)).alias("cnt"))
    )
    ranked = running_totals(per_score, "threshold", ["pos", "cnt"], descending=True)
    curve = ranked.select(
        "threshold",
        (F.col("cum_pos") / F.col("cum_cnt")).alias("precision"),
        F.when(F.col("tot_pos") > 0, F.col("cum_pos") / F.col("tot_pos")).alias("recall"),
        F.when(F.col("tot_pos") > 0, F.col("pos") / F.col("tot_pos")).alias("_dr"),
        (F.col("tot_pos") / F.col("tot_cnt")).alias("no_skill"),
    )
    ap = curve.agg(F.sum(F.col("_dr") * F.col("precision")).alias("ap"))
    # ``ap`` is one row.
    return curve.crossJoin(ap).select("threshold", "precision", "recall", "ap", "no_skill")


def log_loss_term(p: Column, y: Column) -> Column:
    q = F.least(F.greatest(p, F.lit(LOG_LOSS_EPS)), F.lit(1 - LOG_LOSS_EPS))
    return -(y * F.log(q) + (F.lit(1) - y) * F.log(F.lit(1.0) - q))


def topic_performance(scored: DataFrame, min_rows: int = 20, label: str = "high_engagement") -> DataFrame:
    """Per category with enough rows and both classes: AUC, log loss and lift over chance."""
    rows = scored.where(F.col(label).isNotNull())
    stats = rows.groupBy("category").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col(label).cast("double")).alias("positive_rate"),
        F.avg(log_loss_term(F.col("p"), F.col(label).cast("double"))).alias("log_loss"),
    )
    aucs = rank_sum_auc(rows, "p", label, ["category"]).select("category", "auc")
    overall = rank_sum_auc(rows, "p", label).select(F.col("auc").alias("overall"))
    joined = stats.join(aucs, "category").crossJoin(overall)
    kept = joined.where((F.col("n") >= min_rows) & F.col("auc").isNotNull())
    return kept.select(
        "category",
        F.col("n").cast("long"),
        "positive_rate",
        "auc",
        "log_loss",
        (F.col("auc") - 0.5).alias("lift"),
        (F.col("auc") - F.col("overall")).alias("vs_overall"),
    )


def weekly_monitor(scored: DataFrame, retrain_below: float = 0.60, label: str = "high_engagement") -> DataFrame:
    """Per Monday-start week of first sighting: predicted vs actual CTR and AUC.

    A week without both classes has no AUC, so whether to retrain is unknown (null).
    """
    rows = scored.where(F.col(label).isNotNull() & F.col("first_seen").isNotNull()).withColumn(
        "week", F.to_date(F.date_trunc("week", F.col("first_seen")))
    )
    stats = rows.groupBy("week").agg(
        F.count(F.lit(1)).alias("n"), F.avg("estimated_ctr").alias("mean_estimated_ctr"), F.avg("ctr").alias("mean_ctr")
    )
    aucs = rank_sum_auc(rows, "p", label, ["week"]).select("week", "auc")
    out = stats.join(aucs, "week", "left")
    return out.select(
        "week", F.col("n").cast("long"), "mean_estimated_ctr", "mean_ctr", "auc",
        (F.col("auc") < retrain_below).alias("retrain"),
    )


def editorial_triage(scored: DataFrame, low: float = 0.4, high: float = 0.6) -> DataFrame:
    """Count of articles per split in the filter, consider and prioritize tiers."""
    tier = F.when(F.col("p") < low, "filter").when(F.col("p") <= high, "consider").otherwise("prioritize")
    return scored.where(F.col("p").isNotNull()).groupBy("split", tier.alias("tier")).agg(
        F.count(F.lit(1)).cast("long").alias("n")
    )


def fit_ctr_curve(scored: DataFrame) -> IsotonicRegressionModel:
    """The rising curve from ``p`` to ``calibrated_ctr`` closest to the measured ``ctr``, weighted by impressions."""
    curve = IsotonicRegression(featuresCol="p", labelCol="ctr", weightCol="total_impressions", predictionCol="calibrated_ctr")
    return curve.fit(scored.withColumn("total_impressions", F.col("total_impressions").cast("double")))


def interpret_scores(scored: DataFrame, threshold: float = 0.15) -> DataFrame:
    """Score out of 100, confidence level, suggested action and engagement level."""
    p = F.col("p")
    return scored.select(
        "split",
        "news_id",
        F.least(F.lit(100.0), p * 100).alias("score"),
        F.when(p > 0.7, "High").when(p > 0.4, "Medium").otherwise("Low").alias("confidence_level"),
        F.when(p > 0.6, "Prioritize").when(p > 0.3, "Consider").otherwise("Review").alias("action"),
        F.when(p >= threshold, "High").otherwise("Low").alias("level"),
    )


# ---------------------------------------------------------------- drift


def kolmogorov_sf(x: Column, terms: int = 20) -> Column:
    """P(K > x) of the Kolmogorov distribution, clipped to [0, 1].

    Two series give the same value.  The alternating one converges fast for
    large ``x`` and hardly at all near 0, where the theta series takes over.
    """
    def total(term) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.lit(terms)), F.lit(0.0), lambda s, j: s + term(j))

    tail = 2 * total(lambda j: F.pow(F.lit(-1.0), j - 1) * F.exp(F.lit(-2.0) * j * j * x * x))
    odd = total(lambda j: F.exp(-(2 * j - 1) * (2 * j - 1) * F.lit(math.pi**2 / 8) / (x * x)))
    body = 1 - F.lit(math.sqrt(2 * math.pi)) / x * odd
    p = F.when(x < 1.18, body).otherwise(tail)
    return F.when(x <= 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), F.greatest(F.lit(0.0), p)))


def feature_drift(
    rows: DataFrame, features: Sequence[str], sample_col: str = "split", a: str = "train", b: str = "val", alpha: float = 0.05
) -> DataFrame:
    """Two-sample Kolmogorov-Smirnov statistic and asymptotic p-value per feature.

    Features are unpivoted to (feature, value); each (feature, value) becomes
    one row with its count in each sample; running totals per feature give both
    empirical CDFs at every distinct value, and the statistic is their largest
    gap.  p-value: Kolmogorov survival at ``sqrt(n m / (n + m)) * D``.  Where one
    sample has no values, the three results are null.
    """
    long = rows.where(F.col(sample_col).isin(a, b)).select(
        F.col(sample_col).alias("_s"),
        F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])),
    ).where(F.col("value").isNotNull())
    counts = long.groupBy("feature", "value").agg(
        F.count_if(F.col("_s") == a).alias("ca"), F.count_if(F.col("_s") == b).alias("cb")
    )
    cdf = running_totals(counts, "value", ["ca", "cb"], ["feature"])
    gaps = cdf.select(
        "feature",
        F.abs(F.try_divide("cum_ca", "tot_ca") - F.try_divide("cum_cb", "tot_cb")).alias("gap"),
        F.col("tot_ca").alias("n"),
        F.col("tot_cb").alias("m"),
    )
    ks = gaps.groupBy("feature").agg(F.max("gap").alias("ks"), F.first("n").alias("n"), F.first("m").alias("m"))
    en = F.col("n") * F.col("m") / (F.col("n") + F.col("m"))
    p = F.when(F.col("ks").isNotNull(), kolmogorov_sf(F.sqrt(en) * F.col("ks")))
    return ks.select("feature", "ks", p.alias("p_value"), (p < alpha).alias("drifted"))


# ---------------------------------------------------------------- time order


def chronological_split(rows: DataFrame, train_share: float = 0.7, val_share: float = 0.15) -> DataFrame:
    """Label rows train, val or test by their place in time order (ties: split, news_id).

    Positions come from ``global_row_number`` (bucketed, no single-task sort);
    the cuts are ``int(n * 0.7)`` and ``int(n * (0.7 + 0.15))`` in doubles.
    """
    dated = rows.where(F.col("first_seen").isNotNull())
    n = dated.count()
    cut1 = int(n * train_share)
    cut2 = int(n * (train_share + val_share))
    numbered = global_row_number(dated, ["first_seen", "split", "news_id"])
    label = F.when(F.col("row_idx") < cut1, "train").when(F.col("row_idx") < cut2, "val").otherwise("test")
    return numbered.select("split", "news_id", "first_seen", label.alias("time_split"))


def time_blocks(rows: DataFrame, blocks: int) -> DataFrame:
    """Add ``block``: rows ordered by (first_seen, news_id) cut into ``blocks`` near-equal runs.

    The first ``n % blocks`` runs hold one row more.
    """
    n = rows.count()
    q, r = divmod(n, blocks)
    numbered = global_row_number(rows, ["first_seen", "news_id"])
    i = F.col("row_idx")
    big = r * (q + 1)
    block = F.when(i < big, F.floor(i / (q + 1))).otherwise(F.lit(r) + F.floor((i - big) / F.lit(max(q, 1))))
    return numbered.withColumn("block", block.cast("int"))


def importance_ranks(importances: DataFrame) -> DataFrame:
    """Descending rank with ties averaged, percentile = rank / n, and feature family.

    The importance table has one row per model feature (tens of rows).
    """
    order = Window.orderBy(F.col("importance").desc())
    ties = Window.partitionBy("importance")
    n = importances.count()
    ranked = importances.withColumn("_r", F.rank().over(order)).withColumn("_t", F.count(F.lit(1)).over(ties))
    family = (
        F.when(F.col("feature").startswith("title_pca_"), "embedding")
        .when(F.col("feature").contains("_x_"), "interaction")
        .when(F.col("feature") == "category_code", "category")
        .otherwise("editorial")
    )
    rank = F.col("_r") + (F.col("_t") - 1) / 2.0
    return ranked.select("feature", "importance", rank.alias("rank"), (rank / n).alias("percentile"), family.alias("family"))


def shuffled_copies(rows: DataFrame, cols: Sequence[str], repeats: int, seed: int) -> DataFrame:
    """All rows once per repeat and column, with that column shuffled: ctr, the columns, repeat, feature.

    ``rows`` are numbered by ``row_idx``.  A shuffled column takes the value of the
    row at the same place in a seeded hash order of the news_id; the rows of a
    repeat are joined with those of its order once for all columns.
    """
    copies = []
    for r in range(repeats):
        order = global_row_number(rows.drop("row_idx").withColumn("_h", F.xxhash64(F.lit(seed), F.lit(r), F.col("news_id"))), ["_h", "news_id"])
        donor = order.select(F.col("row_idx").alias("_place"), *[F.col(c).alias(f"_d_{c}") for c in cols])
        paired = rows.join(donor, F.col("row_idx") == F.col("_place"))
        shuffled = [F.struct(*[F.col(f"_d_{x}" if x == c else x).alias(x) for x in cols], F.lit(r).alias("repeat"), F.lit(c).alias("feature")) for c in cols]
        copies.append(paired.select("ctr", F.inline(F.array(*shuffled))))
    return reduce(DataFrame.unionByName, copies)
