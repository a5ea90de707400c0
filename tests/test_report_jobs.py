"""Reports, briefs, audits and title search against plain recounts of their rows."""

from __future__ import annotations

import math
import statistics

import numpy as np
import pytest

from engagekit.functions.text import trim_ws
from engagekit.operators import insights
from engagekit.operators import vectors as vec
from engagekit.plans import engagement_jobs, insight_jobs, rewrite_jobs
from engagekit.plans.common import table, train_features


@pytest.fixture(scope="module")
def data(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def train(spark, data):
    return {r.news_id: r for r in train_features(spark, data).collect()}


def test_samples_depend_on_their_seed_only(spark, data, train):
    n = len(train) // 2
    rows = engagement_jobs.sample_rows(spark, data, n).collect()
    ids = {r.news_id for r in rows}
    assert len(rows) == len(ids) == n and ids < set(train)
    assert all(r.ctr == train[r.news_id].ctr and math.isclose(r.log_impressions, math.log10(r.total_impressions)) for r in rows)
    assert ids == {r.news_id for r in engagement_jobs.sample_rows(spark, data, n).collect()}
    assert ids != {r.news_id for r in engagement_jobs.sample_rows(spark, data, n, seed=7).collect()}
    assert engagement_jobs.sample_rows(spark, data).count() == len(train)


def test_triggers_take_two_of_the_first_three_traits(spark):
    def groups(*features):
        top = spark.createDataFrame([(f, i + 1) for i, f in enumerate(features)], "feature string, rank int")
        return [tuple(r) for r in insights.trigger_groups(top).orderBy("rank").collect()]

    assert groups("has_colon", "has_dash", "has_question", "has_number") == [("has_colon", "CURIOSITY", 1), ("has_dash", "CURIOSITY", 2)]
    assert groups("has_number", "has_quotes", "has_exclamation") == [
        ("has_number", "URGENCY", 1), ("has_quotes", "CREDIBILITY", 2), ("has_exclamation", "EMOTION", 3)
    ]


def test_constant_features_are_filtered(spark, data, train):
    rows = insight_jobs.variance_filter(spark, data).collect()
    assert len(rows) > 20
    for r in rows:
        assert r.variance == pytest.approx(statistics.variance(float(t[r.feature]) for t in train.values()), abs=1e-9)
        assert r.kept == (r.variance > 0)
    middle = statistics.median(r.variance for r in rows)
    kept = {r.feature for r in insight_jobs.variance_filter(spark, data, floor=middle).where("kept").collect()}
    assert kept == {r.feature for r in rows if r.variance > middle}


def test_briefs_aim_at_the_mean_ctr(spark, data, train):
    briefs = {r.news_id: r for r in rewrite_jobs.rewrite_briefs(spark, data).collect()}
    assert set(briefs) == {i for i, t in train.items() if t.needs_rewrite == 1}
    mean = statistics.fmean(t.ctr for t in train.values())
    for r in briefs.values():
        assert r.target_gain == pytest.approx(max(0.005, mean - r.ctr))
        assert len(r.top_traits) <= 3 and len(r.starters) <= 3 and f"{r.ctr:.4f}" in r.brief


def test_audit_measures_every_headline(spark, data, train):
    rows = rewrite_jobs.audit_headlines(spark, data).collect()
    assert {r.news_id for r in rows} == set(train)
    mean, median = statistics.fmean(t.ctr for t in train.values()), statistics.median(t.ctr for t in train.values())
    for r in rows:
        t = train[r.news_id]
        assert (r.gap_to_mean, r.gap_to_median) == pytest.approx((t.ctr - mean, t.ctr - median))
        assert (r.words_ok, r.length_ok, r.ease_ok) == (8 <= t.title_word_count <= 12, t.title_length <= 100, t.title_reading_ease >= 60)
        assert ("use 8-12 words" in r.advice) == (not r.words_ok)


def test_equal_titles_get_one_vector(spark):
    titles = [("a", "Storm hits coast"), ("b", "storm  HITS coast"), ("c", "storm hits"), ("d", "quiet budget talks"), ("e", None)]
    rows = vec.embed_titles(spark.createDataFrame(titles, "id string, title string")).collect()
    v = {r.id: np.array(r.vector) for r in rows}
    assert len(rows) == 5 and (v["a"] == v["b"]).all() and {r.id: r.title for r in rows} == dict(titles)
    assert all(np.linalg.norm(v[i]) == pytest.approx(1) for i in "abcd")
    assert v["a"] @ v["c"] > v["a"] @ v["d"]
