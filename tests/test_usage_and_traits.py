"""The growing usage log, traits of tested headlines and title components; rows are made up."""

from __future__ import annotations

import json

import pytest

from engagekit.operators.headline_tests import trait_lift
from engagekit.plans import engagement_jobs, usage_jobs
from engagekit.sources import store


@pytest.fixture
def stored_under(spark, tmp_path):
    spark.conf.set(store.STORE_SETTING, str(tmp_path / "store"))
    yield tmp_path
    spark.conf.unset(store.STORE_SETTING)


def test_every_upload_is_logged_once(spark, stored_under):
    data = str(stored_under / "tables")
    lines = ['{"timestamp": "2026-03-02T12:30:00", "event": "batch_optimization"}', "not JSON", '{"timestamp": "2026-03-02T12:31:00"}']
    spark.createDataFrame(list(enumerate(lines)), "line_no long, line string").write.parquet(f"{data}/usage_log.parquet")
    uploads = [(7, 1, "a", None), (7, 2, "b", None), (9, 1, None, None)]
    spark.createDataFrame(uploads, "upload_id long, line_no int, headline string, category string").write.parquet(f"{data}/headline_batch.parquet")
    # Another job records one of them first, with details of its own.
    usage_jobs.record_uploads(spark, data, spark.createDataFrame([(9, 4)], "upload_id long, improved long"))
    expected = {("batch_optimization", False, 3, 2), (None, False, 1, 0), ("ALL", True, 4, 2)}
    for _ in range(2):
        assert {tuple(r) for r in usage_jobs.log_uploads(spark, data).collect()} == expected
    log = usage_jobs.usage_log_with_uploads(spark, data).orderBy("line_no").collect()
    assert [r.line for r in log[:3]] == lines and [r.line_no for r in log] == [0, 1, 2, 3, 4]
    assert [json.loads(r.line)["data"] for r in log[3:]] == [{"mode": "batch", "upload_id": 9, "improved": 4}, {"mode": "batch", "upload_id": 7}]


def test_traits_are_compared_within_tests_only(spark):
    rows = [
        # Test 1 has an article that everybody reads; test 3 has questions only, and test 4 shows one variant.
        (1, "Who won?", 100, 50), (1, "The winner", 300, 100), (2, "Why rain?", 50, 2), (2, "It rains", 50, 1), (2, None, 50, 0),
        (3, "Who?", 500, 499), (3, "What?", 10, 0), (4, "How?", 0, 0), (4, "So", 80, 80),
    ]
    table = spark.createDataFrame(rows, "test_id long, headline string, impressions long, clicks long")
    got = {r.feature: r for r in trait_lift(table).collect()}
    question = got["has_question"]
    a, b = 50 * 300 / 400 + 2 * 100 / 150, 100 * 100 / 400 + 1 * 50 / 150
    assert (question.tests, question.impressions_with, question.impressions_without) == (2, 150, 400)
    assert question.lift_percent == pytest.approx(100 * (a / b - 1))
    assert len(got) == 9 and (got["has_colon"].tests, got["has_colon"].impressions_with, got["has_colon"].lift_percent) == (0, 0, None)


def test_the_lift_of_traits_reads_lists_without_taking_all_of_them_apart(spark, tmp_path):
    log = [(i, "u", "3/2/2026 12:30:00 PM", "", f"N7-0 N1-{int(i < 3)} N8-1", "train") for i in range(8)]
    tables = {
        "behaviors": (log, "impression_id long, user_id string, time string, history string, impressions string, split string"),
        "headline_variants": ([(1, 1, "N1", "Who won?"), (2, 1, "N1", "The winner")], "variant_id long, test_id long, news_id string, headline string"),
        "variant_assignments": ([(i, 1 + i % 2) for i in range(8)], "impression_id long, variant_id long"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    lift = engagement_jobs.tested_trait_lift(spark, str(tmp_path))
    assert "posexplode(" not in lift._jdf.queryExecution().optimizedPlan().toString()
    question = next(r for r in lift.collect() if r.feature == "has_question")
    # Views 0 and 2 clicked the question, view 1 the other headline.
    assert (question.tests, question.impressions_with, question.impressions_without, question.lift_percent) == (1, 4, 4, pytest.approx(100))
