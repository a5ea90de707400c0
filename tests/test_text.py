import pytest
from pyspark.sql import functions as F

from engagekit.functions import text as X
from engagekit.operators import features as feat


def _features(spark, titles, abstracts=None):
    abstracts = abstracts or [None] * len(titles)
    df = spark.createDataFrame(list(zip(range(len(titles)), titles, abstracts)), "i int, title string, abstract string")
    return {r.i: r for r in feat.with_text_features(df).collect()}


def test_flags_and_counts(spark):
    rows = _features(
        spark,
        ["Why NASA's U.S. plan: 5 steps?", "  double  spaces ", None, "", "Em—dash and “curly” quotes", "٣ apples!"],
        ["One sentence. Two here!", None, None, "", "", "x"],
    )
    a = rows[0]
    assert (a.has_question, a.has_colon, a.has_number, a.has_quotes, a.has_dash) == (1, 1, 1, 1, 0)
    # Runs of letters, digits and underscore: Why NASA s U S plan 5 steps; only NASA is 2+ capitals.
    assert a.title_word_count == 6 and a.title_caps_words == 1
    assert rows[1].title_word_count == 2 and rows[1].title_length == 17
    assert rows[2].title_length == 0 and rows[2].has_question == 0 and rows[2].title_reading_ease == 0.0
    assert rows[3].avg_word_length == 0.0 and rows[3].title_upper_ratio == 0.0
    assert rows[4].has_dash == 1 and rows[4].has_quotes == 0
    assert rows[5].has_number == 1 and rows[5].has_exclamation == 1
    assert rows[0].has_abstract == 1 and rows[1].has_abstract == 0
    assert rows[0].abstract_word_count == 4


def test_caps_words_counts_whole_runs(spark):
    r = _features(spark, ["U.S. backs NATO-EU plan for NASA's moon", "ÉTÉ OK A"])
    assert r[0].title_caps_words == 3
    # Accented capitals are not A-Z, and a single capital is too short.
    assert r[1].title_caps_words == 1


def test_reading_ease_follows_the_formula(spark):
    # "The cat sat." : 3 words, 1 sentence, 3 syllables.
    r = _features(spark, ["The cat sat.", "Beautiful education everywhere", "The cat sat on the mat."])
    assert r[0].title_reading_ease == pytest.approx(206.835 - 1.015 * 3 - 84.6 * 1.0)
    # Vowel groups: b(eau)t(i)f(u)l 3; (e)d(u)c(a)t(io)n 4; (e)v(e)r(y)wh(e)r(e) 5 less the final e = 4.
    assert r[1].title_reading_ease == pytest.approx(206.835 - 1.015 * 3 - 84.6 * 11 / 3)
    assert r[2].title_reading_ease == pytest.approx(116.145)


def test_editorial_flags_and_scores(spark):
    r = _features(spark, ["a b c d e f g h", "x" * 80])
    assert r[0].suboptimal_word_count == 0 and r[1].suboptimal_word_count == 1
    assert r[1].too_long_title == 1 and r[0].too_long_title == 0
    score = r[0].editorial_readability_score
    assert 0.0 <= score <= 0.3
    assert r[0].editorial_total_score == pytest.approx(score + r[0].editorial_headline_score)


def test_no_python_in_feature_plan(spark):
    df = spark.createDataFrame([("t", "a")], "title string, abstract string")
    plan = feat.with_text_features(df)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_a_very_long_word_is_measured_in_linear_time(spark):
    """A made-up text of one word with 100,000 syllables, and one that ends in a silent e."""
    rows = spark.createDataFrame([("ba" * 100_000,), ("ba" * 100_000 + "te",)], "t string")
    got = sorted(r[0] for r in rows.select(X.reading_ease(F.col("t"))).collect())
    # The second text has as many syllables, since its last e is silent.
    assert got == pytest.approx([206.835 - 1.015 - 84.6 * 100_000] * 2)
