"""Streams equal their batch forms, also when resumed from the checkpoint."""

from __future__ import annotations

from engagekit.operators import impressions as imp
from engagekit.schemas import BEHAVIORS
from engagekit.streaming.article_ctr import run_article_ctr_stream
from frames import same_rows

# Made-up impression rows: file 3 re-delivers impression 2 and carries a late
# row (time before the others), a bad token and an empty list.
BEHAVIOR_FILES = [
    [(1, "U1", "3/2/2026 9:05:00 AM", None, "N1-1 N2-0 N1-0", "train"),
     (2, "U2", "3/2/2026 10:00:00 PM", "N9", "N2-1 N3-0", "train")],
    [(3, "U1", "3/16/2026 1:00:00 AM", None, "N1-0 N4-1", "val"),
     (4, "U3", "3/23/2026 2:00:00 PM", None, "N1 N5 N5", "test")],
    [(2, "U2", "3/2/2026 10:00:00 PM", "N9", "N2-1 N3-0", "train"),
     (5, "U4", "3/1/2026 11:59:59 PM", None, "N1-1 N5- N3-0", "train"),
     (6, "U5", None, None, "", "train")],
]


def test_article_ctr_stream_equals_batch(spark, tmp_path):
    source = str(tmp_path / "behaviors")
    for rows in BEHAVIOR_FILES:
        spark.createDataFrame(rows, BEHAVIORS).coalesce(1).write.mode("append").parquet(source)
    got = run_article_ctr_stream(spark, source, str(tmp_path / "sink"), str(tmp_path / "ckpt"))
    everything = spark.read.schema(BEHAVIORS).parquet(source)
    want = imp.article_engagement(imp.explode_impressions(everything))
    cols = ["split", "news_id", "total_clicks", "total_impressions", "first_seen", "ctr"]
    ok, diff = same_rows(got.select(*cols).collect(), want.select(*cols).collect())
    assert ok, diff


def test_article_ctr_stream_restart_counts_nothing_twice(spark, tmp_path):
    source = str(tmp_path / "behaviors")
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    for rows in BEHAVIOR_FILES[:2]:
        spark.createDataFrame(rows, BEHAVIORS).coalesce(1).write.mode("append").parquet(source)
    run_article_ctr_stream(spark, source, sink, ckpt)
    # After the stop, the third file arrives; it re-delivers impression 2 from the first file.
    spark.createDataFrame(BEHAVIOR_FILES[2], BEHAVIORS).coalesce(1).write.mode("append").parquet(source)
    got = run_article_ctr_stream(spark, source, sink, ckpt)
    everything = spark.read.schema(BEHAVIORS).parquet(source)
    want = imp.article_engagement(imp.explode_impressions(everything))
    cols = ["split", "news_id", "total_clicks", "total_impressions", "first_seen", "ctr"]
    ok, diff = same_rows(got.select(*cols).collect(), want.select(*cols).collect())
    assert ok, diff
    bad = spark.read.parquet(f"{sink}/bad_tokens")
    assert [(r.impression_id, r.pos, r.token) for r in bad.collect()] == [(5, 1, "N5-")]
    n2 = [r for r in got.collect() if r.split == "train" and r.news_id == "N2"][0]
    assert n2.total_impressions == 2 and n2.total_clicks == 1
