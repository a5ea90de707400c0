"""Stored outputs: the usage log appends, and a vector-cache refresh without new titles changes nothing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from engagekit.operators import vectors as vec
from engagekit.schemas import NEWS


def test_refresh_then_rerun_changes_nothing(spark):
    news = spark.createDataFrame(
        [("N1", "train", "news", None, "Old title", None, "u", "[]", "[]"),
         ("N1", "test", "news", None, "New title", None, "u", "[]", "[]"),
         ("N2", "train", "sports", None, "Kept title", None, "u", "[]", "[]")],
        NEWS,
    )
    t0 = dt.datetime(2026, 3, 1)
    hashes = {r.title: r.h for r in news.select("title", vec.title_hash(F.col("title")).alias("h")).collect()}
    cache = spark.createDataFrame(
        [("N1", "lex-64-v2", hashes["Old title"], t0, [1.0, 0.0]), ("N2", "lex-64-v2", hashes["Kept title"], t0, [0.0, 1.0])],
        "news_id string, encoder string, title_hash string, computed_at timestamp, vector array<float>",
    )
    status = {r.news_id: r.needs_embedding for r in vec.refresh_status(news, cache).collect()}
    assert status == {"N1": True, "N2": False}
    fresh = spark.createDataFrame(
        [("N1", "lex-64-v2", hashes["New title"], t0 + dt.timedelta(hours=1), [0.5, 0.5])],
        "news_id string, encoder string, title_hash string, computed_at timestamp, vector array<float>",
    )
    merged = vec.merge_cache(news, cache, fresh)
    assert merged.count() == 2
    assert not any(r.needs_embedding for r in vec.refresh_status(news, merged).collect())
    again = vec.merge_cache(news, merged, fresh.limit(0))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))
