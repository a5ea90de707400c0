"""Values worked out by hand for usage log lines, drift and changed inputs; all rows are made up."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from engagekit.operators.evaluation import kolmogorov_sf
from engagekit.plans.common import engagement
from engagekit.sources.catalog import ingest_news


def test_kolmogorov_probabilities(spark):
    # Tabulated values of the distribution.
    known = [(0.0, 1.0), (0.001, 1.0), (0.4, 0.99719), (0.82757, 0.5), (1.1, 0.17772), (1.2, 0.11225), (1.35810, 0.05), (1.62762, 0.01)]
    got = spark.createDataFrame(known, "x double, p double").select("p", kolmogorov_sf(F.col("x")).alias("got")).collect()
    for row in got:
        assert row.got == pytest.approx(row.p, abs=1e-4)


def test_a_changed_log_changes_the_engagement_table(spark, data_root, tmp_path):
    folder = tmp_path / "data"
    folder.mkdir()
    for name in ("news", "behaviors"):
        shutil.copyfile(f"{data_root}/sf0.001/{name}.parquet", folder / f"{name}.parquet")
    shown = engagement(spark, str(folder)).table.agg(F.sum("total_impressions")).first()[0]
    part = spark.read.parquet(f"{data_root}/sf0.001/behaviors.parquet").where("impression_id % 5 = 0").toPandas()
    part.to_parquet(folder / "behaviors.parquet", index=False)
    again = engagement(spark, str(folder)).table.agg(F.sum("total_impressions")).first()[0]
    assert 0 < again < shown / 2
