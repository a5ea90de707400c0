"""Rounds of headline refinement with a scripted generator and scorer; all headlines are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from engagekit.operators.rewrite import refine_headlines

ESTIMATES = {
    "start": 0.020, "a1": 0.030, "a2": 0.030, "b1": 0.0205, "c1": 0.040, "a3": 0.035, "c2": 0.010, "a4": 0.035, "worse": 0.011,
}


def test_only_headlines_that_gain_go_on(spark, tmp_path):
    answers = {
        "A": {"start": "a1\na2", "a1": "a3", "a3": "a4"}, "B": {"start": "b1"}, "C": {"start": "worse\nc1", "c1": "c2"},
        "D": {"start": None}, "E": {"start": "start"},
    }
    asked = []

    def generator(headlines):
        rows = [(r.news_id, r.headline) for r in headlines.collect()]
        asked.append(sorted(rows))
        return spark.createDataFrame([(i, answers[i][h]) for i, h in rows], "news_id string, response string")

    def score(rows):
        known = F.create_map(*[F.lit(x) for pair in ESTIMATES.items() for x in pair])
        return rows.withColumn("estimated_ctr", known[F.col("title")])

    articles = spark.createDataFrame([(i, " start ", None, "news") for i in answers], "news_id string, title string, abstract string, category string")
    found = refine_headlines(articles, score, str(tmp_path / "rounds"), generator).collect()
    # B gains too little and C loses in round 2; nothing better is offered for D and E.
    assert asked == [[(i, "start") for i in "ABCDE"], [("A", "a1"), ("C", "c1")], [("A", "a3")]]
    assert sorted((r.news_id, r["round"], r.headline, r.chosen) for r in found) == [
        ("A", 0, "start", False), ("A", 1, "a1", False), ("A", 2, "a3", True), ("A", 3, "a4", False),
        ("B", 0, "start", False), ("B", 1, "b1", True), ("C", 0, "start", False), ("C", 1, "c1", True), ("C", 2, "c2", False),
        ("D", 0, "start", True), ("E", 0, "start", True),
    ]
    stored = spark.read.parquet(str(tmp_path / "rounds"))
    assert stored.count() == 5 + 5 + 2 + 1 and stored.where("est_ctr is null").count() == 0
