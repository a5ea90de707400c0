"""Title vectors: the cache, unit scaling, the lexical default encoder and a
principal-component reduction fitted on train.

All jobs here are aggregates and narrow projections; the only learned state
(PCA mean and components, at most dim x dim numbers) is small by construction.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import Pipeline
from pyspark.ml.feature import PCA, HashingTF, Normalizer, PCAModel, RegexTokenizer, StandardScaler, StandardScalerModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from engagekit.functions import vectors as V
from engagekit.functions.text import WS

CURRENT_ENCODER = "lex-64-v2"
# Name under which vectors of the built-in ``lexical_encoder`` are stored.
LEXICAL_ENCODER = "hashed-words-64"
# Priority of splits when an article's current title is needed: the latest split wins.
LATEST_SPLIT_FIRST = {"test": 0, "val": 1, "train": 2}
# Priority of splits when corpus rows are deduplicated: train first.
TRAIN_FIRST = {"train": 0, "val": 1, "test": 2}


def split_priority(order: dict[str, int]) -> Column:
    expr = None
    for name, rank in order.items():
        expr = (F.when(F.col("split") == name, rank) if expr is None else expr.when(F.col("split") == name, rank))
    return expr.otherwise(len(order))


def normalize_vectors(cache: DataFrame) -> DataFrame:
    """Per cached row with a vector: its norm and its unit-length copy."""
    rows = cache.where(F.col("vector").isNotNull())
    return rows.select(
        "news_id", "encoder", "computed_at", V.norm(F.col("vector")).alias("norm"), V.unit(F.col("vector")).alias("unit")
    )


def latest_vectors(cache: DataFrame, encoder: str = CURRENT_ENCODER) -> DataFrame:
    """One row per news_id: the latest vector of ``encoder`` by computed_at (ties: larger title_hash).

    A hash aggregate with ``max_by``; it combines map-side, so an article with
    many cache rows costs one partial row per task.
    """
    pick = F.max_by(F.struct("vector", "title_hash", "computed_at"), F.struct("computed_at", "title_hash"))
    latest = cache.where(F.col("encoder") == encoder).groupBy("news_id").agg(pick.alias("v"))
    return latest.select(
        "news_id", F.col("v.vector").alias("vector"), F.col("v.title_hash").alias("title_hash"), F.col("v.computed_at").alias("computed_at")
    )


def title_hash(title: Column) -> Column:
    """First 16 lower-case hex digits of SHA-1 of the UTF-8 title; null reads as empty."""
    return F.substring(F.sha1(F.encode(F.coalesce(title, F.lit("")), "UTF-8")), 1, 16)


def current_titles(news: DataFrame) -> DataFrame:
    """Per news_id the title of its latest split (test, then val, then train) and its hash."""
    current = news.groupBy("news_id").agg(F.min_by(F.col("title"), split_priority(LATEST_SPLIT_FIRST)).alias("title"))
    return current.withColumn("title_hash", title_hash(F.col("title")))


def refresh_status(news: DataFrame, cache: DataFrame, encoder: str = CURRENT_ENCODER) -> DataFrame:
    """Per article: current title hash, when a fresh vector was cached, and whether one is needed.

    A cache row is fresh when its encoder matches, its hash equals the current
    title's hash and its vector is not null.  One aggregate on each side, then
    an equi-join on news_id.
    """
    titles = current_titles(news)
    fresh = (
        cache.where((F.col("encoder") == encoder) & F.col("vector").isNotNull())
        .groupBy("news_id", "title_hash")
        .agg(F.max("computed_at").alias("cached_at"))
    )
    joined = titles.join(fresh, ["news_id", "title_hash"], "left")
    return joined.select("news_id", "title", "title_hash", "cached_at", F.col("cached_at").isNull().alias("needs_embedding"))


def merge_cache(news: DataFrame, cache: DataFrame, new_rows: DataFrame) -> DataFrame:
    """The cache with ``new_rows`` merged in: per article of ``news`` and encoder the latest row that counts.

    Rows of an earlier title or without a vector do not count.  Merging nothing
    new returns the same rows.
    """
    cols = ["news_id", "encoder", "title_hash", "computed_at", "vector"]
    rows = cache.select(*cols).unionByName(new_rows.select(*cols)).where("vector is not null")
    counting = rows.join(current_titles(news).select("news_id", "title_hash"), ["news_id", "title_hash"], "left_semi")
    latest = F.max_by(F.struct(*cols), "computed_at")
    return counting.groupBy("news_id", "encoder").agg(latest.alias("r")).select("r.*")


# ---------------------------------------------------------------- encoders

Encoder = Callable[[DataFrame], DataFrame]


def lexical_encoder(dim: int = 64) -> Encoder:
    """Default title encoder: hashed lower-case word counts, scaled to unit length.

    The vectors are lexical, not semantic: titles sharing words are close.
    Input has a ``title`` column; output adds ``vector`` (array<float>).  A
    model-backed encoder with the same interface can be plugged in instead
    (for example a ``predict_batch_udf`` over a sentence encoder).
    """

    def encode(df: DataFrame) -> DataFrame:
        stages = [
            RegexTokenizer(inputCol="_text", outputCol="_tokens", pattern=f"[{WS}]+", toLowercase=True),
            HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=dim),
            Normalizer(inputCol="_tf", outputCol="_unit", p=2.0),
        ]
        prepared = df.withColumn("_text", F.coalesce(F.col("title"), F.lit("")))
        model = Pipeline(stages=stages).fit(prepared)
        out = model.transform(prepared)
        return out.withColumn("vector", vector_to_array("_unit", "float32")).drop("_text", "_tokens", "_tf", "_unit")

    return encode


def embed_titles(articles: DataFrame, encoder: Encoder | None = None) -> DataFrame:
    """One vector per distinct title, attached to every article carrying it.

    Titles are de-duplicated first (an aggregate), so a title repeated across
    articles and splits is encoded once; a null title reads as empty.
    """
    encoder = encoder or lexical_encoder()
    titles = articles.select(F.coalesce(F.col("title"), F.lit("")).alias("title")).distinct()
    vectors = encoder(titles)
    keyed = articles.withColumn("_t", F.coalesce(F.col("title"), F.lit("")))
    return keyed.join(vectors.withColumnRenamed("title", "_t"), "_t", "left").drop("_t")


# ---------------------------------------------------------------- reduction


class ReducedVectors:
    """A fitted reduction: centring mean, sign-fixed components and variance kept."""

    def __init__(self, scaler: StandardScalerModel, pca: PCAModel):
        self.scaler = scaler
        self.pca = pca
        components = pca.pc.toArray()
        self.k = components.shape[1]
        # The largest loading of each component is made positive.
        self.signs = [1.0 if max(column, key=abs) >= 0 else -1.0 for column in components.T.tolist()]
        self.explained = float(sum(pca.explainedVariance.toArray()))

    def transform(self, df: DataFrame, vector: str = "vector") -> DataFrame:
        """Add ``pca`` (array<double> of k); rows without a vector get k zeros.

        They are given the mean vector, which the centring takes to zero.
        """
        mean = F.array(*[F.lit(float(x)) for x in self.scaler.mean])
        filled = df.withColumn("_v", array_to_vector(F.coalesce(F.col(vector).cast("array<double>"), mean)))
        projected = self.pca.transform(self.scaler.transform(filled))
        signs = F.array(*[F.lit(s) for s in self.signs])
        pca = F.zip_with(vector_to_array("_pc"), signs, lambda x, s: x * s + F.lit(0.0))
        return projected.withColumn("pca", pca).drop("_v", "_c", "_pc")

    def save(self, path: str) -> None:
        self.scaler.write().overwrite().save(f"{path}/mean")
        self.pca.write().overwrite().save(f"{path}/components")

    @classmethod
    def load(cls, path: str) -> "ReducedVectors":
        return cls(StandardScalerModel.load(f"{path}/mean"), PCAModel.load(f"{path}/components"))


def fit_reduction(train: DataFrame, k: int, vector: str = "vector") -> ReducedVectors:
    """Centre by the train mean, then fit k principal components of the train covariance.

    MLlib accumulates the mean and the d x d Gramian with tree aggregates, so
    the driver only sees d x d numbers.  Each component's sign makes its
    largest-magnitude loading positive.
    """
    rows = train.where(F.col(vector).isNotNull()).select(array_to_vector(F.col(vector)).alias("_v"))
    scaler = StandardScaler(inputCol="_v", outputCol="_c", withMean=True, withStd=False).fit(rows)
    pca = PCA(k=k, inputCol="_c", outputCol="_pc").fit(scaler.transform(rows))
    return ReducedVectors(scaler, pca)


def reduce_articles(articles: DataFrame, cache: DataFrame, k: int) -> DataFrame:
    """(split, news_id, pca, explained) from each article's latest cached vector, fitted on the train split."""
    rows = articles.select("split", "news_id").join(latest_vectors(cache).select("news_id", "vector"), "news_id", "left")
    fitted = fit_reduction(rows.where(F.col("split") == "train"), k)
    return fitted.transform(rows).select("split", "news_id", "pca", F.lit(fitted.explained).alias("explained"))
