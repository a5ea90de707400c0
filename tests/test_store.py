"""Stored results: the latest whole version is opened, and changed inputs or titles are noticed."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from engagekit.operators.preparation import Preparation, fit_preparation
from engagekit.schemas import NEWS
from engagekit.sources import store


@pytest.fixture
def stored_under(spark, tmp_path):
    spark.conf.set(store.STORE_SETTING, str(tmp_path / "store"))
    yield tmp_path
    spark.conf.unset(store.STORE_SETTING)


def _articles(spark, titles):
    rows = [(f"N{i}", "train", "news", None, title, None, "u", "[]", "[]") for i, title in enumerate(titles)]
    return spark.createDataFrame(rows, NEWS)


def test_only_whole_versions_for_the_present_inputs_are_opened(spark, stored_under):
    data = stored_under / "data"
    data.mkdir()
    (data / "table").write_text("1")
    assert store.latest_version(spark, str(data), "result") is None
    first = store.new_version(spark, str(data), "result")
    store.publish(spark, first)
    store.new_version(spark, str(data), "result")
    assert store.latest_version(spark, str(data), "result").endswith(first)
    second = store.new_version(spark, str(data), "result")
    store.publish(spark, second)
    assert store.latest_version(spark, str(data), "result").endswith(second)
    (data / "table").write_text("changed")
    assert store.latest_version(spark, str(data), "result") is None


def test_new_headlines_get_the_features_of_equal_articles(spark, tmp_path):
    words = ["rates", "fall", "rain", "sun", "team", "wins", "vote", "storm"]
    articles = _articles(spark, [f"{a} {b}" for a in words for b in words])
    fitted = fit_preparation(articles, 3)
    fitted.save(str(tmp_path / "p"))
    loaded = Preparation.load(spark, str(tmp_path / "p"))
    headline = spark.createDataFrame([("rain wins", "", "news"), ("", "", None)], "title string, abstract string, category string")
    names = ["title_length", "category_code", "title_pca_0", "title_pca_1", "title_pca_2", "ease_x_upper"]
    known = fitted.transform(articles).where(F.col("title") == "rain wins").select(*names).first()
    new = loaded.transform(headline).select("title", *names).collect()
    assert tuple(new[0])[1:] == tuple(known)
    assert new[1].title_length == 0 and None not in tuple(new[1])
