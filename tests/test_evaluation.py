"""Model evaluation on a dozen made-up scored articles, with values worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from engagekit.operators import evaluation as ev

#: news_id, category, p, label, ctr, day of first sighting
ROWS = [
    ("N1", "news", 0.9, 1, 0.10, 2), ("N2", "news", 0.8, 0, 0.02, 2), ("N3", "news", 0.8, 1, 0.06, 3), ("N4", "news", 0.5, 0, 0.04, 3),
    ("N5", "sports", 0.4, 1, 0.05, 9), ("N6", "sports", 0.2, 0, 0.00, 9), ("N7", "sports", 0.2, 0, 0.01, 10), ("N8", "sports", 0.1, 0, 0.00, None),
]


@pytest.fixture(scope="module")
def scored(spark):
    rows = [
        ("val", i, c, p, int(p > 0.5), y, ctr, p / 10, dt.datetime(2026, 3, day, 12) if day else None) for i, c, p, y, ctr, day in ROWS
    ]
    names = "split string, news_id string, category string, p double, predicted int, high_engagement int, ctr double, estimated_ctr double, first_seen timestamp"
    return spark.createDataFrame(rows, names).cache()


def test_classification_metrics(scored):
    got = ev.classification_metrics(scored).first()
    # Of the 15 pairs, N3 ties with N2 and N5 loses to N2 and N4.
    assert got.auc == pytest.approx((15 - 0.5 - 2) / 15)
    assert (got.precision, got.recall, got.f1) == pytest.approx((2 / 3, 2 / 3, 2 / 3)) and (got.n, got.positives) == (8, 3)
    one_class = ev.classification_metrics(scored.where("high_engagement = 0 and predicted = 0")).first()
    assert (one_class.auc, one_class.precision, one_class.recall, one_class.f1) == (None, None, None, None)


def test_precision_at_k_breaks_ties_by_id(scored):
    assert {r.k: r.precision for r in ev.precision_at_k(scored, [1, 2, 3, 8, 9]).collect()} == pytest.approx({1: 1, 2: 0.5, 3: 2 / 3, 8: 3 / 8})


def test_ctr_lift_and_gates(scored):
    lift = ev.ctr_lift(scored)
    got = lift.first()
    assert (got.mean_ctr_all, got.mean_ctr_predicted, got.gain, got.lift) == pytest.approx((0.035, 0.06, 0.025, 0.025 / 0.035))
    p, c = [r[2] for r in ROWS], [r[4] for r in ROWS]
    mp, mc = sum(p) / 8, sum(c) / 8
    spread = math.sqrt(sum((x - mp) ** 2 for x in p) * sum((y - mc) ** 2 for y in c))
    assert got.correlation == pytest.approx(sum((x - mp) * (y - mc) for x, y in zip(p, c)) / spread)
    gates = ev.quality_gates(ev.classification_metrics(scored), lift, ev.precision_at_k(scored))
    assert {r.gate: (r.value is None, r.passed) for r in gates.collect()} == {
        "auc": (False, True), "ctr_gain": (False, True), "precision_at_100": (True, False),
    }


def test_precision_recall_curve(scored):
    got = ev.pr_curve(scored).orderBy(F.desc("threshold")).collect()
    assert [(r.threshold, r.precision, r.recall) for r in got] == [
        pytest.approx(x) for x in ((0.9, 1, 1 / 3), (0.8, 2 / 3, 2 / 3), (0.5, 0.5, 2 / 3), (0.4, 0.6, 1), (0.2, 3 / 7, 1), (0.1, 3 / 8, 1))
    ]
    assert {round(r.ap, 9) for r in got} == {round((1 + 2 / 3 + 0.6) / 3, 9)} and {r.no_skill for r in got} == {3 / 8}


def test_topic_performance(scored):
    got = {r.category: r for r in ev.topic_performance(scored, min_rows=4).collect()}
    assert got["news"].auc == pytest.approx(3.5 / 4) and got["sports"].auc == 1 and got["news"].positive_rate == 0.5
    loss = -(math.log(0.9) + math.log(0.2) + math.log(0.8) + math.log(0.5)) / 4
    assert got["news"].log_loss == pytest.approx(loss) and got["news"].vs_overall == pytest.approx(3.5 / 4 - 12.5 / 15)
    assert ev.topic_performance(scored, min_rows=5).count() == 0


def test_weeks_without_both_classes_leave_retraining_open(scored):
    rows = {str(r.week): r for r in ev.weekly_monitor(scored).collect()}
    assert {w: (r.n, r.retrain) for w, r in rows.items()} == {"2026-03-02": (4, False), "2026-03-09": (3, False)}
    assert rows["2026-03-02"].mean_ctr == pytest.approx(0.055) and rows["2026-03-02"].mean_estimated_ctr == pytest.approx(0.075)
    assert [r.retrain for r in ev.weekly_monitor(scored.where("high_engagement = 0")).collect()] == [None, None]
    upside_down = scored.withColumn("p", 1 - F.col("p"))
    assert {r.retrain for r in ev.weekly_monitor(upside_down).collect()} == {True}


def test_tiers_and_readings_of_scores(scored):
    assert {r.tier: r.n for r in ev.editorial_triage(scored).collect()} == {"prioritize": 3, "consider": 2, "filter": 3}
    got = {r.news_id: (r.score, r.confidence_level, r.action, r.level) for r in ev.interpret_scores(scored).collect()}
    assert got["N1"] == (90, "High", "Prioritize", "High") and got["N5"] == (40, "Low", "Consider", "High")
    assert got["N4"] == (50, "Medium", "Consider", "High") and got["N8"] == (10, "Low", "Review", "Low")


def test_drift_with_and_without_a_second_sample(spark):
    rows = [("train", float(x), 1.0) for x in range(100)] + [("val", float(x + 50), None) for x in range(100)]
    table = spark.createDataFrame(rows, "split string, a double, b double")
    got = {r.feature: (r.ks, r.drifted) for r in ev.feature_drift(table, ["a", "b"]).collect()}
    assert got == {"a": (0.5, True), "b": (None, None)}
    assert [r.ks for r in ev.feature_drift(table.where("split = 'train'"), ["a"]).collect()] == [None]


def test_importance_ranks_average_ties(spark):
    rows = [("title_pca_0", 0.5), ("has_colon", 0.2), ("category_code", 0.2), ("words_x_abstract", 0.1)]
    got = {r.feature: (r.rank, r.family) for r in ev.importance_ranks(spark.createDataFrame(rows, "feature string, importance double")).collect()}
    assert got == {
        "title_pca_0": (1, "embedding"), "has_colon": (2.5, "editorial"), "category_code": (2.5, "category"), "words_x_abstract": (4, "interaction"),
    }


def test_ctr_curve_is_the_closest_rising_one(spark):
    points = [(0.1, 0.05, 10), (0.2, 0.01, 30), (0.2, 0.03, 10), (0.3, 0.02, 50), (0.6, 0.08, 5), (0.7, 0.06, 15)]
    rows = spark.createDataFrame([(p, c, n) for p, c, n in points], "p double, ctr double, total_impressions long")
    curve = ev.fit_ctr_curve(rows)
    new = spark.createDataFrame([(x,) for x in (0.0, 0.1, 0.2, 0.3, 0.45, 0.6, 0.7, 0.9)], "p double")
    low, high = (0.5 + 0.3 + 0.3 + 1.0) / 100, (0.4 + 0.9) / 20
    got = [r.calibrated_ctr for r in curve.transform(new).orderBy("p").collect()]
    assert got == pytest.approx([low] * 4 + [(low + high) / 2] + [high] * 3)


def test_a_repeat_shuffles_every_column_after_one_join(spark):
    rows = spark.createDataFrame([(f"n{i}", i / 10, i, -i, i) for i in range(30)], "news_id string, ctr double, a int, b int, row_idx long")
    got = ev.shuffled_copies(rows, ["a", "b"], 2, seed=7)
    # One join gives the places, the other one the pairs.
    assert got._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 2 * 2
    found = {(r, f): [] for r in range(2) for f in ("a", "b")}
    for row in got.collect():
        found[row.repeat, row.feature].append(row)
    for (_, feature), part in found.items():
        other, sign = ("b", -1) if feature == "a" else ("a", 1)
        assert sorted(abs(r[feature]) for r in part) == list(range(30))
        assert all(r[other] == sign * round(r.ctr * 10) for r in part)
        assert any(abs(r[feature]) != round(r.ctr * 10) for r in part)
