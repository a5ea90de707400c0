"""The search over model settings and the length of training, on rows made up for these tests."""

from __future__ import annotations

import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from engagekit.operators import model as M

FEATURES = ["a", "b", "c"]


@pytest.fixture(scope="module")
def rows(spark):
    """The label needs two features at once, which trees of one level cannot see; a tenth of the labels are wrong."""
    rng = random.Random(1)
    made = []
    for i in range(900):
        a, b, c = rng.random(), rng.random(), rng.random()
        made.append((f"N{i}", a, b, c, int(((a > 0.5) == (b > 0.4) and c > 0.3) != (rng.random() < 0.1))))
    return spark.createDataFrame(made, f"news_id string, a double, b double, c double, {M.LABEL} int").cache()


def test_a_cut_model_scores_like_a_shorter_fit(rows):
    settings = M.ModelSettings(max_depth=3)
    prepared = M.training_rows(rows, FEATURES, "weights")
    long, short = (M.fit_trees(prepared, FEATURES, replace(settings, max_iter=n)) for n in (12, 5))
    cut = M.cut(long, 5)
    assert (long.trees, cut.trees) == (12, 5)
    both = short.score(rows).select("news_id", F.col("p").alias("q")).join(cut.score(rows), "news_id")
    assert both.where("abs(p - q) > 1e-12").count() == 0
    assert long.score(rows).select("p").exceptAll(cut.score(rows).select("p")).count() > 0


def test_the_data_decides_the_length(rows, tmp_path):
    settings = M.ModelSettings(max_depth=6, step_size=0.3)
    model = M.fit_to_best_length(rows, FEATURES, settings, most_trees=30)
    assert 2 <= model.trees < 30
    model.save(str(tmp_path))
    again = M.EngagementModel.load(str(tmp_path))
    assert again.trees == model.trees and again.score(rows).select("p").exceptAll(model.score(rows).select("p")).count() == 0


def test_trees_read_their_rows_in_few_tasks(spark, rows, monkeypatch):
    """Every level of a tree starts all tasks anew, and rows that say how wide they are need no look at them first."""
    scattered = rows.repartition(6)
    assert M.training_rows(scattered, FEATURES, "weights").rdd.getNumPartitions() == 1
    monkeypatch.setattr(M, "TASK_ROWS", 450)
    prepared = M.training_rows(scattered, FEATURES, "weights")
    assert prepared.rdd.getNumPartitions() == 2 and prepared.count() == 900
    assert M.as_vectors(prepared, FEATURES).schema["features"].metadata == {"ml_attr": {"num_attrs": 3}}


def test_class_weights_even_out_the_classes(rows):
    sums = M.training_rows(rows, FEATURES, "weights").groupBy("label").agg(F.sum("weight").alias("w"), F.count("*").alias("n")).collect()
    assert sums[0].w == pytest.approx(sums[1].w) and sum(r.n for r in sums) == 900
