from datetime import datetime

from pyspark.sql import functions as F

from engagekit.operators import impressions as imp
from engagekit.schemas import BEHAVIORS


def _log(spark, rows):
    return spark.createDataFrame(rows, BEHAVIORS)


def test_tokens_clicks_and_bad_tokens(spark):
    rows = [
        (1, "U1", "3/2/2026 9:05:00 AM", None, "N1-1 N2-0  N2-0 N-3-1", "train"),
        (1, "U1", "3/2/2026 9:05:00 AM", None, "N1-1 N2-0  N2-0 N-3-1", "train"),  # re-delivered copy
        (2, "U2", "3/3/2026 1:00:00 PM", "N9", "N5- N5 N5-2 -1 N5-x N1-0 ", "val"),
        (3, "U3", "bad time", None, "N1 N7", "test"),
        (4, "U4", None, None, "", "train"),
    ]
    log = _log(spark, rows)
    shown = {(r.impression_id, r.pos): r for r in imp.explode_impressions(log).collect()}
    assert sorted(shown) == [(1, 0), (1, 1), (1, 2), (1, 3), (2, 5), (3, 0), (3, 1)]
    assert shown[(1, 3)].news_id == "N-3" and shown[(1, 3)].clicked == 1
    assert shown[(3, 0)].clicked is None and shown[(3, 0)].ts is None
    assert shown[(1, 0)].ts == datetime(2026, 3, 2, 9, 5)
    bad = sorted(r.token for r in imp.bad_tokens(log).collect())
    assert bad == ["-1", "N5", "N5-", "N5-2", "N5-x"]
    ctr = {(r.split, r.news_id): r for r in imp.article_ctr(imp.explode_impressions(log)).collect()}
    assert ctr[("train", "N2")].total_impressions == 2 and ctr[("train", "N2")].ctr == 0.0
    assert ctr[("train", "N1")].ctr == 1.0
    assert ("test", "N1") not in ctr
    exposure = {r.news_id: r for r in imp.article_exposure(imp.explode_impressions(log)).collect()}
    assert exposure["N7"].total_clicks == 0 and exposure["N7"].ctr is None


def test_times_are_parsed_once_per_list(spark):
    log = _log(spark, [(1, "U1", "3/2/2026 9:05:00 AM", None, "N1-1 N2-0", "train")])
    plan = imp.explode_impressions(log)._jdf.queryExecution().optimizedPlan().toString().lower()
    # The plan reads from the last step to the first.
    assert plan.index("posexplode") < plan.index("gettimestamp")


def test_impressions_are_conserved_and_partition_independent(spark, sf001):
    from engagekit.plans.common import table

    log = table(spark, sf001, "behaviors")
    tokens = imp.all_tokens(log)
    shown = imp.explode_impressions(log)
    per_article = imp.article_engagement(shown)
    total = per_article.agg(F.sum("total_impressions")).first()[0]
    assert total == shown.count() == tokens.where("valid").count()
    a = sorted(per_article.collect())
    b = sorted(imp.article_engagement(imp.explode_impressions(log.repartition(13))).collect())
    assert a == b


def test_parts_of_a_log_add_up_to_the_whole(spark, sf001):
    from engagekit.plans.common import table

    shown = imp.explode_impressions(table(spark, sf001, "behaviors"))
    parts = [imp.article_engagement(shown.where(f"impression_id % 3 = {part}")) for part in range(3)]
    whole = imp.add_up_engagement(parts[0].unionByName(parts[1]).unionByName(parts[2]))
    assert sorted(whole.collect()) == sorted(imp.article_engagement(shown).collect())


def test_jobs_remove_repeated_rows_once(spark, tmp_path):
    from engagekit.plans import engagement_jobs

    # Made-up shown-lists, one delivered twice.
    rows = [(1, "U1", "3/2/2026 9:05:00 AM", "N9", "N1-1 N2- N3-0", "train")] * 2
    rows.append((2, "U2", "never", None, "N1 N5", "test"))
    _log(spark, rows).write.parquet(str(tmp_path / "behaviors.parquet"))
    exploded = engagement_jobs.explode_impressions(spark, str(tmp_path))
    assert "Exchange" not in exploded._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.impression_id, r.pos, r.news_id) for r in exploded.collect()) == [(1, 0, "N1"), (1, 2, "N3"), (2, 0, "N1"), (2, 1, "N5")]
    log = engagement_jobs.ingest_behaviors(spark, str(tmp_path)).orderBy("impression_id").collect()
    assert [(r.impression_id, r.ts, r.history, r.n_tokens, r.n_bad) for r in log] == [
        (1, datetime(2026, 3, 2, 9, 5), "N9", 3, 1), (2, None, None, 2, 0)
    ]


def test_bad_token_counts_by_kind(spark):
    from engagekit.operators.impressions import bad_token_counts
    from engagekit.schemas import BEHAVIORS

    # Made-up shown-lists with one token of each defect, and a repeated row.
    rows = [
        (1, "U1", None, None, "N1-1 -1 N5- N5 N5-2 N5-x a-b-0", "train"),
        (1, "U1", None, None, "N1-1 -1 N5- N5 N5-2 N5-x a-b-0", "train"),
        (2, "U2", None, None, "N5 N6", "test"),
        (3, "U3", None, None, "N7-x", "val"),
    ]
    got = {(r.split, r.kind): (r.tokens, r.impressions) for r in bad_token_counts(spark.createDataFrame(rows, BEHAVIORS)).collect()}
    assert got == {
        ("train", "missing_id"): (1, 1),
        ("train", "missing_label"): (1, 1),
        ("train", "bare_id"): (1, 1),
        ("train", "bad_label"): (2, 1),
        ("val", "bad_label"): (1, 1),
    }
