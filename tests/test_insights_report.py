"""The insights report: every required section, and an exact JSON round trip."""

from __future__ import annotations

from engagekit.operators import features as feat
from engagekit.operators import insights as ins
from engagekit.sources.reports import read_insights, write_insights


def _train(spark):
    # Made-up training articles: titles with and without traits, one category per half.
    rows = []
    for i in range(60):
        title = ["Why this works?", "5 steps: a plan", "Plain words here today now", "A - dash and 'quote'!"][i % 4]
        rows.append((f"N{i}", "sports" if i < 30 else "news", f"{title} {i}", "Some abstract." if i % 3 else None,
                     (i % 7) / 40.0, int((i % 7) / 40.0 >= 0.05)))
    df = spark.createDataFrame(rows, "news_id string, category string, title string, abstract string, ctr double, high_engagement int")
    return feat.with_text_features(df.withColumn("needs_rewrite", (df.ctr < 0.075).cast("int")))


def test_report_has_every_section_and_round_trips(spark, tmp_path):
    report = ins.insights_report(_train(spark), 0.075)
    assert ins.missing_sections(report) == []
    row = report.first()
    assert set(row.feature_improvements) == set(ins.LIFT_FEATURES)
    assert row.baseline_metrics.training_median_ctr == 0.075
    path = str(tmp_path / "insights")
    schema = write_insights(report, path)
    back = read_insights(spark, path, schema).first()
    assert back.asDict(recursive=True) == row.asDict(recursive=True)


def test_report_sections_agree_with_their_jobs(spark):
    train = _train(spark)
    row = ins.insights_report(train, 0.075).first()
    lift = {r.feature: r for r in ins.feature_lift(train).collect()}
    for name, entry in row.feature_improvements.items():
        assert entry.improvement_percent == lift[name].improvement_percent
    assert row.patterns.total_articles == 60
