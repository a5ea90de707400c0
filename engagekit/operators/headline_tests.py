"""Headline tests: which variant of an article's headline readers click most."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.operators import features as feat

TRAITS = feat.HEADLINE_FLAGS + feat.EDITORIAL_FLAGS


def assigned_articles(variants: DataFrame, assignments: DataFrame) -> DataFrame:
    """The variant of each assigned page view with its article: variant_id, impression_id, news_id."""
    return assignments.distinct().join(variants.select("variant_id", "news_id"), "variant_id")


def variant_ctr(variants: DataFrame, assignments: DataFrame, shown: DataFrame) -> DataFrame:
    """Page views, clicked page views and CTR of every variant; zero and null where it was never shown.

    ``shown`` has a row per shown article (``explode_impressions``, or
    ``shown_among`` for the assigned ones, which are all that count).  A page
    view counts once for a variant, also when it lists the article twice or its
    assignment was delivered twice.  Assignments to unknown variants, and those
    whose page view does not show the article, count nowhere.
    """
    views = shown.groupBy("impression_id", "news_id").agg(F.max("clicked").alias("clicked"))
    totals = assigned_articles(variants, assignments).join(views, ["impression_id", "news_id"]).groupBy("variant_id").agg(
        F.count(F.lit(1)).alias("impressions"), F.sum("clicked").alias("clicks")
    )
    counted = variants.join(totals, "variant_id", "left").fillna(0, ["impressions", "clicks"])
    return counted.withColumn("ctr", F.when(F.col("impressions") > 0, F.col("clicks") / F.col("impressions")))


def pick_winners(variants: DataFrame, min_impressions: int = 100) -> DataFrame:
    """Per test the variant with the highest CTR (ties: smallest id), once all have enough impressions.

    ``variants`` is the output of ``variant_ctr``.  A test with a variant below
    ``min_impressions`` is not ready and has no winner yet.
    """
    tests = variants.groupBy("test_id").agg(
        F.first("news_id").alias("news_id"),
        F.count(F.lit(1)).alias("n_variants"),
        F.min("impressions").alias("least_impressions"),
        F.max_by(F.struct("variant_id", "headline", "ctr"), F.struct("ctr", -F.col("variant_id"))).alias("best"),
    )
    ready = F.col("least_impressions") >= min_impressions
    return tests.select(
        "test_id",
        "news_id",
        "n_variants",
        "least_impressions",
        ready.alias("ready"),
        F.when(ready, F.col("best.variant_id")).alias("winner_id"),
        F.when(ready, F.col("best.headline")).alias("winner"),
        F.when(ready, F.col("best.ctr")).alias("winner_ctr"),
    )


def trait_lift(variants: DataFrame) -> DataFrame:
    """What each headline trait does to CTR, from comparisons within tests only.

    ``variants`` is the output of ``variant_ctr``.  The lift is the Mantel-Haenszel
    ratio of the CTRs with and without the trait, less one, in percent: every
    test compares headlines of one article, so articles that are read more
    anyway don't count for the traits their headlines happen to have.  One row
    per trait; tests whose shown variants all have or all lack it say nothing about it.
    """
    texts = variants.withColumns({"title": F.coalesce("headline", F.lit("")), "abstract": F.lit("")})
    traits = F.array(*[F.struct(F.lit(t).alias("feature"), (F.col(t) == 1).alias("has")) for t in TRAITS])
    rows = feat.with_text_features(texts).select("test_id", "impressions", "clicks", F.inline(traits))
    n1, n0, c1, c0 = (F.sum(F.when(F.col("has") == has, F.col(c)).otherwise(0)) for c in ("impressions", "clicks") for has in (True, False))
    tests = rows.groupBy("feature", "test_id").agg(n1.alias("n1"), n0.alias("n0"), c1.alias("c1"), c0.alias("c0"))
    counts = (F.col("n1") > 0) & (F.col("n0") > 0)
    with_, without = (F.sum(F.when(counts, F.col(c) * F.col(n) / (F.col("n1") + F.col("n0")))) for c, n in (("c1", "n0"), ("c0", "n1")))
    return tests.groupBy("feature").agg(
        F.count_if(counts).alias("tests"),
        F.sum(F.when(counts, F.col("n1")).otherwise(0)).alias("impressions_with"),
        F.sum(F.when(counts, F.col("n0")).otherwise(0)).alias("impressions_without"),
        (100 * (F.try_divide(with_, without) - 1)).alias("lift_percent"),
    )
