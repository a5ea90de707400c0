"""Distributed order statistics against plain Python."""

from __future__ import annotations

import numpy as np
import pytest

from engagekit.operators.ordering import exact_quantiles, global_row_number, rank_sum_auc


@pytest.fixture(scope="module")
def values(spark):
    rng = np.random.default_rng(11)
    x = np.concatenate([rng.normal(size=500).round(2), np.full(300, 0.5)])  # a hot value
    g = np.where(np.arange(len(x)) % 3 == 0, "a", "b")
    rows = [(i, str(g[i]), float(x[i])) for i in range(len(x))] + [(10_000, "a", None)]
    return spark.createDataFrame(rows, "id long, g string, x double"), x, g


def test_quantiles_match_linear_interpolation(values):
    df, x, g = values
    probs = [0.0, 0.1, 0.5, 0.9, 1.0]
    got = {r["g"]: r for r in exact_quantiles(df, "x", probs, ["g"], buckets=8).collect()}
    for grp in ("a", "b"):
        want = np.percentile(x[g == grp], [p * 100 for p in probs], method="linear")
        assert [got[grp][f"q_{i}"] for i in range(len(probs))] == pytest.approx(list(want))


def test_global_row_number_is_a_total_order(values):
    df, x, _ = values
    rows = global_row_number(df.where("x IS NOT NULL"), ["x", "id"], buckets=8).collect()
    got = sorted((r.row_idx, r.x, r.id) for r in rows)
    assert [r[0] for r in got] == list(range(len(x)))
    assert [(r[1], r[2]) for r in got] == sorted((float(x[i]), i) for i in range(len(x)))


def test_rank_sum_auc_counts_ties_half(spark):
    scores = [0.1, 0.4, 0.4, 0.8, 0.8, 0.9, 0.2, 0.4]
    labels = [0, 0, 1, 1, 0, 1, 0, 1]
    df = spark.createDataFrame(list(zip(scores, labels)), "p double, y int")
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    want = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg) / (len(pos) * len(neg))
    assert rank_sum_auc(df, "p", "y").first()["auc"] == pytest.approx(want)
