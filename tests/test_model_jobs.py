"""The stored features and the trained model behind the jobs that report on them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from engagekit.operators import model as M
from engagekit.plans import model_jobs


@pytest.fixture(scope="module")
def data(data_root):
    return f"{data_root}/sf0.001"


def test_feature_store_passes_its_own_checks(spark, data):
    rows = model_jobs.build_feature_store(spark, data)
    features = M.feature_order(M.PCA_COMPONENTS)
    assert set(features) < set(rows.columns) and rows.select("split", "news_id").distinct().count() == rows.count()
    assert rows.where("split = 'test' and high_engagement is not null").count() == 0
    train = rows.where("split = 'train'")
    checks = {r.check: r for r in model_jobs.readiness_checks(spark, data).collect()}
    rate = train.agg(F.avg("high_engagement")).first()[0]
    missing = train.select(sum(F.col(f).isNull().cast("int") for f in features).alias("n")).agg(F.sum("n")).first()[0]
    assert checks["balanced_labels"].value == pytest.approx(rate) and checks["balanced_labels"].passed == (0.1 <= rate <= 0.3)
    assert checks["no_missing_values"].value == missing and checks["enough_features"].value == len(features)
    assert {r.n_passed for r in checks.values()} == {sum(r.passed for r in checks.values())}


def test_saved_model_scores_every_article(spark, data):
    (report,) = model_jobs.train_engagement_model(spark, data).collect()
    scores = model_jobs.score_articles(spark, data).collect()
    articles = model_jobs.feature_rows(spark, data)[0]
    labelled = {r.news_id: r.high_engagement for r in articles.where("split = 'val' and high_engagement is not null").collect()}
    assert len(scores) == articles.count() and all(0 <= r.p <= 1 for r in scores)
    val = [(r.p, labelled[r.news_id]) for r in scores if r.split == "val" and r.news_id in labelled]
    ones, zeros = ([p for p, label in val if label == wanted] for wanted in (1, 0))
    assert (report.n_rows, report.positives) == (len(val), len(ones))
    if ones and zeros:
        wins = sum((a > b) + (a == b) / 2 for a in ones for b in zeros)
        assert report.auc == pytest.approx(wins / len(ones) / len(zeros))
    weights = [r.importance for r in model_jobs.feature_importance(spark, data).collect()]
    assert weights == sorted(weights, reverse=True) and sum(weights) == pytest.approx(1)
