"""Toxicity scores from gradient-boosted trees over dense text features.

The features are densities: insults, insults near a second person, capitals,
punctuation and obfuscated spellings.  The insults are a given word list plus
words that the training texts show to be typical of toxic ones.  An isotonic
curve, fitted on texts that the trees have not seen, turns the trees' margins
into probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from engagekit.session import discard, materialize

#: Common English insults.
INSULTS = (
    "idiot", "moron", "stupid", "dumb", "loser", "trash", "garbage", "scum", "worthless", "pathetic",
    "disgusting", "clown", "fool", "imbecile", "jerk", "freak", "ugly", "vermin", "filth", "coward",
)
#: Second person in English, German, French and Spanish.
SECOND_PERSON = ("you", "your", "yours", "yourself", "du", "dich", "dir", "dein", "tu", "toi", "vous", "usted")
NEAR_WORDS = 5

#: Upper bound (expected value) on the labelled texts that the model is fitted on.
TRAINING_TEXTS = 20_000
#: A learnt insult is in so many toxic training texts at least, in this share of them, and so many times as common there.
LEARNT_LEAST_TEXTS, LEARNT_LEAST_SHARE, LEARNT_RATIO = 5, 0.01, 20.0
LEARNT_WORDS = 100

TREES, TREE_DEPTH = 20, 4
FEATURES = (
    "insult_density", "learnt_density", "near_you_density", "second_person_density",
    "capital_share", "punctuation_share", "exclamation_share", "obfuscated_density",
)


@dataclass
class ToxicityModel:
    """A fitted scorer.  Without two classes to learn from there are no trees, and ``base_rate`` is every score."""

    learnt: list[str]
    base_rate: float
    trees: GBTClassificationModel | None = None
    curve: IsotonicRegressionModel | None = None


def _words(text: Column) -> Column:
    return F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+")


def text_features(texts: DataFrame, text: str, learnt: list[str]) -> DataFrame:
    """``texts`` with ``text`` replaced by its features; a null text counts as empty."""
    filled = texts.withColumn(text, F.coalesce(text, F.lit("")))
    split = filled.withColumn("_words", _words(F.col(text)))
    n_words = F.size("_words")

    def density(count: Column) -> Column:
        return count / n_words

    def share(characters: str) -> Column:
        return F.length(F.regexp_replace(text, f"[^{characters}]+", "")) / F.greatest(F.length(text), F.lit(1))

    def is_insult(word: Column) -> Column:
        return word.isin(*INSULTS, *learnt)

    def near_you(word: Column, at: Column) -> Column:
        around = F.slice("_words", F.greatest(at + 1 - NEAR_WORDS, F.lit(1)), 2 * NEAR_WORDS + 1)
        return is_insult(word) & F.exists(around, lambda w: w.isin(*SECOND_PERSON))

    return split.withColumns({
        "insult_density": density(F.size(F.filter("_words", lambda w: w.isin(*INSULTS)))),
        "learnt_density": density(F.size(F.filter("_words", lambda w: w.isin(*learnt)))) if learnt else F.lit(0.0),
        "near_you_density": density(F.size(F.filter("_words", near_you))),
        "second_person_density": density(F.size(F.filter("_words", lambda w: w.isin(*SECOND_PERSON)))),
        "capital_share": share(r"\p{Lu}"),
        "punctuation_share": share(r".,;:!?"),
        "exclamation_share": share("!"),
        "obfuscated_density": density(F.regexp_count(F.col(text), F.lit(r"\p{L}[*@$#0-9]+\p{L}"))),
    }).drop("_words", text)


def learn_insults(labelled: DataFrame) -> list[str]:
    """Words of (text, toxic) rows that are typical of toxic texts, the commonest first."""
    totals = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    toxic, other = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not other:
        return []
    counts = labelled.select("toxic", F.explode(F.array_distinct(_words(F.col("text")))).alias("word")).groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("other")
    )
    typical = counts.where(
        (F.length("word") > 2)
        & (F.col("toxic") >= max(LEARNT_LEAST_TEXTS, LEARNT_LEAST_SHARE * toxic))
        & (F.col("toxic") / toxic >= LEARNT_RATIO * (F.col("other") + 0.5) / other)
    )
    return [r["word"] for r in typical.orderBy(F.desc("toxic"), "word").limit(LEARNT_WORDS).collect()]


def train(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
    training_texts: int = TRAINING_TEXTS,
) -> ToxicityModel:
    """A model fitted on a random sample of about ``training_texts`` labelled texts.

    A quarter of the sample is left for the isotonic curve.  Labels other than
    0 and 1 are not used, and neither are null texts.
    """
    usable = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
    share = training_texts / max(training_texts, usable.count())
    draw = F.pmod(F.xxhash64(id_col), F.lit(1_000_003))
    chosen = materialize(
        usable.where(draw < int(share * 1_000_003)).select(id_col, F.col(label_col).cast("int").alias("toxic")), "toxicity-sample"
    )
    sample = docs.join(chosen, id_col).where(F.col(text_col).isNotNull())
    sample = materialize(sample.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), "toxic"), "toxicity-texts")
    rate = sample.agg(F.avg("toxic")).first()[0] or 0.0
    fit, rest = F.pmod(F.xxhash64(F.lit("fold"), "id"), F.lit(4)) > 0, F.pmod(F.xxhash64(F.lit("fold"), "id"), F.lit(4)) == 0
    learnt = learn_insults(sample.where(fit))
    features = materialize(text_features(sample, "text", learnt), "toxicity-features")
    model = ToxicityModel(learnt, rate)
    if features.where(fit).select("toxic").distinct().count() == 2 and features.where(rest).count():
        vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(features)
        model.trees = GBTClassifier(labelCol="toxic", maxIter=TREES, maxDepth=TREE_DEPTH, stepSize=0.2, seed=1).fit(vectors.where(fit))
        margins = _margins(model.trees, vectors.where(rest))
        model.curve = IsotonicRegression(featuresCol="margin", labelCol="toxic").fit(margins)
    discard(chosen, sample, features)
    return model


def _margins(trees: GBTClassificationModel, vectors: DataFrame) -> DataFrame:
    return trees.transform(vectors).withColumn("margin", vector_to_array("rawPrediction")[1]).drop("prediction")


def score(model: ToxicityModel, docs: DataFrame, keep: dict[str, Column], text_col: str = "text") -> DataFrame:
    """The columns ``keep`` and the probability ``score`` that a text is toxic; null and empty texts have one too."""
    texts = docs.select(F.struct(*[column.alias(name) for name, column in keep.items()]).alias("kept"), F.col(text_col).alias("text"))
    if model.trees is None:
        return texts.select("kept.*", F.lit(model.base_rate).alias("score"))
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(text_features(texts, "text", model.learnt))
    margins = _margins(model.trees, vectors).select("kept", "margin")
    return model.curve.transform(margins).select("kept.*", F.col("prediction").alias("score"))
