"""Headline tests, feature histograms and proposed headlines on small hand-made rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from engagekit.operators import headline_tests, impressions, insights, rewrite


def test_winner_needs_enough_views_of_every_variant(spark):
    variants = spark.createDataFrame(
        [(1, 1, "a", "x"), (2, 1, "a", "y"), (3, 2, "b", "z"), (4, 2, "b", None)],
        "variant_id long, test_id long, news_id string, headline string",
    )
    assigned = spark.createDataFrame(
        [(10, 1), (10, 1), (11, 1), (12, 2), (13, 2), (10, 3), (14, 9)], "impression_id long, variant_id long"
    )
    shown = spark.createDataFrame(
        [(10, "a", 0), (10, "a", 1), (11, "a", 0), (12, "a", 1), (13, "a", 1), (10, "b", 1)],
        "impression_id long, news_id string, clicked int",
    )
    counted = headline_tests.variant_ctr(variants, assigned, shown)
    got = {r.variant_id: (r.impressions, r.clicks, r.ctr) for r in counted.collect()}
    assert got == {1: (2, 1, 0.5), 2: (2, 2, 1.0), 3: (1, 1, 1.0), 4: (0, 0, None)}
    winners = {r.test_id: (r.ready, r.winner_id, r.winner) for r in headline_tests.pick_winners(counted, 2).collect()}
    assert winners == {1: (True, 2, "y"), 2: (False, None, None)}


def test_only_the_articles_of_a_test_become_rows(spark):
    log = [
        (1, "train", "N1-0 N2-1  N1-1 N3-0"), (1, "train", "N1-0 N2-1  N1-1 N3-0"), (2, "test", "N1 N2-1 N4"), (3, "val", "N1 -1 N1-2 N5-0"),
    ]
    behaviors = spark.createDataFrame([(*row, "3/2/2026 12:30:00 PM") for row in log], "impression_id long, split string, impressions string, time string")
    wanted = spark.createDataFrame(
        [(1, "N1"), (1, "N9"), (2, "N1"), (2, "N2-1"), (2, "N4-"), (3, "N1"), (3, ""), (3, "N5"), (4, "N1")], "impression_id long, news_id string"
    )
    among = impressions.shown_among(behaviors, wanted)
    assert among.count() == 7
    every = impressions.explode_impressions(behaviors).join(wanted, ["impression_id", "news_id"]).select("impression_id", "news_id", "clicked")
    assert {tuple(r) for r in among.collect()} == {tuple(r) for r in every.collect()} == {(1, "N1", 0), (1, "N1", 1), (2, "N1", None), (2, "N2-1", None), (3, "N5", 0)}


def test_each_series_has_its_own_range_and_keeps_empty_bins(spark):
    rows = spark.createDataFrame(
        [("train", 1, 0.0, 10), ("train", 0, 1.0, 10), ("train", 0, 0.021, 10), ("val", 1, 0.3, 40), ("test", None, None, 7)],
        "split string, high_engagement int, ctr double, title_length int",
    ).withColumns({c: F.lit(0.5) for c in ("title_word_count", "title_reading_ease", "editorial_readability_score", "editorial_total_score")})
    got = insights.feature_distributions(rows).collect()
    ctr = {r.bin: r["count"] for r in got if (r.feature, r.series) == ("ctr", "train")}
    assert len(ctr) == 50 and (ctr[0], ctr[1], ctr[49]) == (1, 1, 1) and sum(ctr.values()) == 3
    assert [(r.bin, r.lo, r.hi, r["count"]) for r in got if (r.feature, r.series) == ("title_length", "train")] == [(0, 10.0, 10.0, 3)]
    assert {r.series: r["count"] for r in got if r.feature == "editorial_total_score"} == {"high": 1, "low": 2}


def test_candidates_from_templates_and_from_a_generator(spark):
    headlines = spark.createDataFrame([("a", " Rates  fall "), ("b", None), ("c", "Rain")], "news_id string, headline string")
    got = {(r.news_id, r.pos): r.candidate for r in rewrite.propose_candidates(headlines).collect()}
    assert got == {
        ("a", 0): "Rates  fall", ("a", 1): "Update: Rates  fall", ("a", 2): "Rates  fall?", ("a", 3): "Rates fall",
        ("a", 4): "5 facts: Rates fall", ("b", 0): "", ("c", 0): "Rain", ("c", 1): "Update: Rain", ("c", 2): "Rain?",
        ("c", 4): "5 facts: Rain",
    }

    def generator(table):
        answer = F.when(F.col("news_id") == "a", "1. Rates  fall\n2) \"Rates drop\"\n\nx\ny\nz")
        return table.where("news_id <> 'c'").select("news_id", answer.alias("response"))

    got = sorted((r.news_id, r.pos, r.candidate) for r in rewrite.propose_candidates(headlines, generator).collect())
    assert got == [("a", 0, "Rates  fall"), ("a", 2, "Rates drop"), ("a", 3, "x"), ("a", 4, "y"), ("b", 0, ""), ("c", 0, "Rain")]
