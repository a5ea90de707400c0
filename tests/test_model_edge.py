"""Feature columns at the model edge: sanitising, selection and alignment."""

from __future__ import annotations

from engagekit.operators import model as M


def test_sanitize_select_align(spark):
    df = spark.createDataFrame(
        [("1.5", True, float("nan"), 0.2, 3), ("x", False, None, 0.1, 4)],
        "a string, b boolean, c double, ctr double, d int",
    )
    clean = M.sanitize_features(df, ["a", "b", "c", "d"]).collect()
    assert [(r.a, r.b, r.c, r.d) for r in clean] == [(1.5, 1.0, 0.0, 3.0), (0.0, 0.0, 0.0, 4.0)]
    usable, absent = M.select_features(df, ["a", "ctr", "zz", "d"])
    assert usable == ["a", "d"] and absent == ["zz"]
    aligned = M.align_features(df, ["d", "zz"])
    assert aligned.first().zz == 0.0 and "a" in aligned.columns
