"""From title, abstract and category to the features of the engagement model.

What is fitted on the training articles (category codes, title components) is
kept in one object and saved with the model, so catalogue articles and new
headlines get their features by the same route.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.operators import features as feat
from engagekit.operators import vectors as vec
from engagekit.operators.model import with_model_features


@dataclass
class Preparation:
    """Category codes and the title reduction of the training articles, with the encoder of titles."""

    categories: DataFrame
    reduction: vec.ReducedVectors
    encoder: vec.Encoder

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add every model feature to rows with ``title``, ``abstract`` and ``category``.

        A row-local projection, so equal texts and categories get equal
        features.  The category comes back cleaned.
        """
        coded = feat.encode_category(feat.with_text_features(rows), self.categories)
        reduced = self.reduction.transform(self.encoder(coded))
        return with_model_features(reduced, self.reduction.k).drop("vector", "pca")

    def save(self, path: str) -> None:
        self.categories.write.mode("overwrite").parquet(f"{path}/categories")
        self.reduction.save(f"{path}/titles")

    @classmethod
    def load(cls, spark: SparkSession, path: str, encoder: vec.Encoder | None = None) -> "Preparation":
        """A saved preparation; pass the encoder that it was fitted with, if not the default."""
        categories = spark.read.parquet(f"{path}/categories")
        return cls(categories, vec.ReducedVectors.load(f"{path}/titles"), encoder or vec.lexical_encoder())


def fit_preparation(articles: DataFrame, k: int, encoder: vec.Encoder | None = None) -> Preparation:
    """Fit on the train split of a catalogue; ``k`` title components are kept."""
    encoder = encoder or vec.lexical_encoder()
    train = articles.where(F.col("split") == "train")
    return Preparation(feat.training_categories(articles), vec.fit_reduction(encoder(train.select("title")), k), encoder)
