"""Generator output cleaning, candidate choice and rewrite quality."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from engagekit.functions import text as X
from engagekit.operators import rewrite as rw


def test_clean_lines_strips_numbering_quotes_and_blanks(spark):
    # Made-up generator output for the test.
    response = 'Here are four rewrites:\n1. "First one"\n2) “Second”\n\n   \n"3. Third"\nFourth\nFifth'
    df = spark.createDataFrame([(1, response), (2, None), (3, "")], "request_id long, response string")
    rows = rw.clean_candidates(df).orderBy("request_id", "pos").collect()
    assert [(r.request_id, r.pos, r.candidate) for r in rows] == [
        (1, 1, "Here are four rewrites:"),
        (1, 2, "First one"),
        (1, 3, "Second"),
        (1, 4, "3. Third"),
    ]


def test_best_candidate_keeps_original_on_ties(spark):
    def scorer(text):
        return F.length(text).cast("double")

    req = spark.createDataFrame(
        [(1, "N1", "same", [(1, "same"), (2, "four")]), (2, "N2", "short", [(1, "a longer one"), (2, "tiny")])],
        "request_id long, news_id string, original string, cands array<struct<pos:int,candidate:string>>",
    )
    rows = {r.request_id: r for r in rw.best_candidate(req, scorer).collect()}
    assert rows[1].best_pos == 0 and rows[1].best == "same" and rows[1].gain == 0.0
    assert rows[2].best == "a longer one" and rows[2].gain_percent == pytest.approx((12 - 5) / 5 * 100)


def test_rewrite_quality_formula(spark):
    df = spark.createDataFrame([("The cat sat", "The cat sat down today"), ("", "")], "o string, c string")
    cols = rw.quality_columns(F.col("o"), F.col("c"))
    row, empty = df.select(*[c.alias(n) for n, c in cols.items()], X.reading_ease(F.col("o")).alias("eo"),
                           X.reading_ease(F.col("c")).alias("ec")).collect()
    assert row.sim == pytest.approx(3 / 5)
    d_ease = row.ec - row.eo
    gain = max(0.0, d_ease / 100 * 0.01 - 2 * 0.002)

    def clip(v):
        return min(1.0, max(0.0, v))

    assert row.quality == pytest.approx(0.4 * 0.6 + 0.3 * clip(d_ease / 20) + 0.3 * clip(gain * 100))
    assert empty.sim == 0.5 and empty.quality == 0.5
