"""A fixed, transparent headline scorer and the CTR rescaling of model scores.

The stand-in scorer gives every headline an engagement probability from its
surface traits; it serves the rewrite and batch jobs when no trained model is
plugged in, and makes their choices reproducible:

    p = (100 + 400*[has ':'] + 100*[has a decimal digit] + 50*[has '?']
         + 10*min(words, 20)) / 1000
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from engagekit.functions.text import word_count

MIN_ESTIMATED_CTR = 0.01
CTR_SCALE = 0.1


def stand_in_probability(col: Column) -> Column:
    text = F.coalesce(col, F.lit(""))
    points = (
        F.lit(100)
        + F.lit(400) * text.contains(":").cast("int")
        + F.lit(100) * text.rlike(r"\p{Nd}").cast("int")
        + F.lit(50) * text.contains("?").cast("int")
        + F.lit(10) * F.least(word_count(text), F.lit(20))
    )
    return points.cast("double") / 1000.0


def estimated_ctr(p: Column) -> Column:
    """``max(0.01, 0.1 * p)``: a rescaling of a probability, not a calibrated CTR."""
    return F.greatest(F.lit(MIN_ESTIMATED_CTR), F.lit(CTR_SCALE) * p)


def stand_in_ctr(col: Column) -> Column:
    return estimated_ctr(stand_in_probability(col))
