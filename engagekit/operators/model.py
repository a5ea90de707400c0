"""The engagement classifier: feature rows, rebalancing, fitting, scoring.

Features are those known at publication: the editorial text features, the
category code, reduced title vectors and five interactions.  CTR, clicks,
impressions and everything derived from them stay out.

Rebalancing (synthetic minority rows between near neighbours, after Chawla et
al., 2002) runs inside ``fit_engagement_model`` on the rows it is given, so
validation and cross-validation folds are never touched by it.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark import SparkContext
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.functions.scoring import estimated_ctr
from engagekit.operators import features as feat
from engagekit.operators.neighbours import nearest_instances
from engagekit.operators.ordering import global_row_number, running_totals
from engagekit.session import discard, materialize

LABEL = "high_engagement"
TEXT_FEATURES = [f for f in feat.EDITORIAL_FEATURES if f != "category_enc"] + ["category_code"]
INTERACTIONS = ["question_x_number", "words_x_abstract", "ease_x_upper", "category_x_pca0", "wordlen_x_number"]
PCA_COMPONENTS = 32
NEIGHBOURS = 5
# Most synthetic rows one task generates for one minority vector.
DRAW_CHUNK = 10000
SEED = 42
# Longest fit when the data decides the number of trees.
MOST_TREES = 60
# Training rows that one task reads.  A pass over them takes a fraction of a second, and for every
# level of a tree each task is started anew and shuffles its own sums for all nodes, features and bins.
TASK_ROWS = 100_000
# Ways to balance the classes: more rows of the rarer one, or a higher weight for each.
BALANCES = ("synthetic", "weights")


def pca_names(k: int) -> list[str]:
    return [f"title_pca_{i}" for i in range(k)]


def feature_order(k: int = PCA_COMPONENTS) -> list[str]:
    """The ordered model features: text features, title components, interactions."""
    return TEXT_FEATURES + pca_names(k) + INTERACTIONS


def with_model_features(rows: DataFrame, k: int = PCA_COMPONENTS) -> DataFrame:
    """Split the ``pca`` array into named columns and add the interactions."""
    comps = {name: F.coalesce(F.col("pca").getItem(i), F.lit(0.0)) for i, name in enumerate(pca_names(k))}
    out = rows.withColumns(comps)
    return out.withColumns(feat.interaction_columns(F.col("title_pca_0")))


# Columns that carry the outcome (CTR and everything derived from it). They
# are never model features: they are unknown when a headline is published.
OUTCOME_COLUMNS = [
    "ctr", "total_clicks", "total_impressions", "first_seen", "high_engagement", "needs_rewrite",
    "ctr_gain_potential", "below_median_ctr",
]


def sanitize_features(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Feature columns as doubles: text that is not a number, NaN and null become 0; booleans 0/1."""
    out = {}
    for c in cols:
        kind = df.schema[c].dataType.typeName()
        if kind == "boolean":
            value = F.col(c).cast("int").cast("double")
        elif kind == "string":
            value = F.expr(f"try_cast(`{c}` AS DOUBLE)")
        else:
            value = F.col(c).cast("double")
        out[c] = F.coalesce(F.nanvl(value, F.lit(None).cast("double")), F.lit(0.0))
    return df.withColumns(out)


def select_features(df: DataFrame, wanted: Sequence[str]) -> tuple[list[str], list[str]]:
    """(usable, absent): the wanted features present in ``df`` and not outcome columns, in order; and the absent ones."""
    usable = [c for c in wanted if c in df.columns and c not in OUTCOME_COLUMNS]
    absent = [c for c in wanted if c not in df.columns]
    return usable, absent


def align_features(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add each model feature missing from ``df`` as 0.0, so rows can be scored in the model's order."""
    missing = {c: F.lit(0.0) for c in order if c not in df.columns}
    return df.withColumns(missing) if missing else df


# ---------------------------------------------------------------- rebalancing


def _features_array(cols: Sequence[str]) -> Column:
    return F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in cols])


def _uniform(*cols: Column) -> Column:
    """A draw in [0, 1) from a hash of the given columns; the same on every retry."""
    h = F.xxhash64(*cols)
    return (F.pmod(h, F.lit(1 << 30)).cast("double")) / float(1 << 30)


def oversample(rows: DataFrame, label: str = LABEL, seed: int = SEED, k: int = NEIGHBOURS) -> DataFrame:
    """All rows plus synthetic minority rows until both classes have the majority count.

    ``rows`` has ``features`` (array<double>) and the 0/1 ``label``.  Each
    minority row x makes ``need // m`` or one more synthetic rows; each is
    ``x + u * (y - x)`` with y one of x's k nearest minority neighbours and u in
    [0, 1], both drawn from a hash of (seed, vector, draw), so a retried task
    draws the same rows.  Output: features,
    label, is_synthetic.
    """
    base = rows.select("features", F.col(label).cast("int").alias("label"))
    counts = {r["label"]: r["n"] for r in base.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    originals = base.withColumn("is_synthetic", F.lit(False))
    if len(counts) < 2:
        return originals
    minority_label = min(counts, key=lambda c: (counts[c], c))
    m, majority = counts[minority_label], max(counts.values())
    need = majority - m
    if need == 0:
        return originals
    minority = base.where(F.col("label") == minority_label)
    # Distinct minority vectors with their counts: copies of a vector are
    # interchangeable, so neighbours and synthetic rows are made per vector.
    distinct = minority.groupBy("features").agg(F.count(F.lit(1)).alias("cnt"))
    distinct = distinct.withColumn("_h", F.xxhash64(F.lit(seed), F.col("features").cast("string")))
    distinct = global_row_number(distinct, ["_h", "features"]).select(
        F.col("row_idx").alias("_vid"), F.col("features").alias("x"), "cnt"
    )
    distinct = materialize(distinct, "minority_vectors")
    nbrs = nearest_instances(distinct, k, seed)
    # Row i of the minority (rows in _vid order) makes per_row draws, plus one
    # when i < extra: a vector holding rows off .. off + cnt - 1 makes
    # cnt * per_row + clamp(extra - off, 0, cnt) draws.
    per_row, extra = divmod(need, m)
    totals = running_totals(distinct.select("_vid", "cnt"), "_vid", ["cnt"])
    off = F.col("cum_cnt") - F.col("cnt")
    n_draws = F.col("cnt") * per_row + F.least(F.greatest(F.lit(extra) - off, F.lit(0)), F.col("cnt"))
    makers = totals.select("_vid", n_draws.alias("_n")).where(F.col("_n") > 0)
    # Draws are cut into chunks of DRAW_CHUNK before they are generated, so a
    # vector shared by a third of the rows is spread over many tasks.
    partners = distinct.select("_vid", F.col("x").alias("features")).join(nbrs, "_vid")
    chunks = makers.join(partners, "_vid").select(
        "*", F.explode(F.sequence(F.lit(0), F.floor((F.col("_n") - 1) / DRAW_CHUNK))).alias("_c")
    ).repartition("_vid", "_c")
    draws = chunks.select(
        "_vid",
        "features",
        "nbrs",
        F.explode(
            F.sequence(F.col("_c") * DRAW_CHUNK + 1, F.least(F.col("_n"), (F.col("_c") + 1) * DRAW_CHUNK))
        ).alias("_j"),
    )
    size = F.size(F.col("nbrs"))
    pick = F.when(size > 0, F.pmod(F.xxhash64(F.lit(seed), F.col("_vid"), F.col("_j"), F.lit(1)), size).cast("int"))
    u = _uniform(F.lit(seed), F.col("_vid"), F.col("_j"), F.lit(2))
    # A class of one row has no partner: its synthetic rows are copies of it.
    y = F.coalesce(F.element_at(F.col("nbrs"), pick + 1), F.col("features"))
    synth = draws.select(
        F.zip_with(F.col("features"), y, lambda a, b: a + u * (b - a)).alias("features"),
        F.lit(minority_label).cast("int").alias("label"),
        F.lit(True).alias("is_synthetic"),
    )
    return originals.unionByName(synth)


# ---------------------------------------------------------------- fitting and scoring


@dataclass
class ModelSettings:
    """Tree-ensemble settings (boosted trees, logistic loss); ``balance`` is one of ``BALANCES``."""

    max_iter: int = 20
    max_depth: int = 4
    step_size: float = 0.1
    subsampling_rate: float = 1.0
    feature_subset: str = "all"
    min_instances: int = 1
    min_weight: float = 0.0
    min_info_gain: float = 0.0
    max_bins: int = 32
    balance: str = "synthetic"
    seed: int = SEED

    def estimator(self) -> GBTClassifier:
        return GBTClassifier(
            featuresCol="_fv",
            labelCol="label",
            maxIter=self.max_iter,
            maxDepth=self.max_depth,
            stepSize=self.step_size,
            subsamplingRate=self.subsampling_rate,
            featureSubsetStrategy=self.feature_subset,
            minInstancesPerNode=self.min_instances,
            minWeightFractionPerNode=self.min_weight,
            minInfoGain=self.min_info_gain,
            maxBins=self.max_bins,
            weightCol="weight",
            seed=self.seed,
        )


@dataclass
class EngagementModel:
    """A fitted classifier with the feature order it expects."""

    model: PipelineModel
    features: list[str]
    manifest: dict = field(default_factory=dict)

    def score(self, rows: DataFrame) -> DataFrame:
        """Add p, predicted, confidence and estimated_ctr to feature rows."""
        aligned = align_features(rows, self.features)
        with_arr = aligned.withColumn("features", array_to_vector(_features_array(self.features)))
        scored = self.model.transform(with_arr)
        p = vector_to_array(F.col("probability")).getItem(1)
        out = scored.withColumn("p", p)
        out = out.drop("_fv", "rawPrediction", "probability", "prediction", "features")
        return out.withColumns(
            {
                "predicted": (F.col("p") > 0.5).cast("int"),
                "confidence": F.greatest(F.col("p"), F.lit(1.0) - F.col("p")),
                "estimated_ctr": estimated_ctr(F.col("p")),
            }
        )

    @property
    def trees(self) -> int:
        return self.model.stages[-1].getNumTrees

    def save(self, path: str) -> None:
        """Model with its manifest (feature order, training median, ...) beside it."""
        self.model.write().overwrite().save(f"{path}/model")
        write_manifest(path, dict(self.manifest, features=self.features))

    @staticmethod
    def load(path: str) -> "EngagementModel":
        manifest = read_manifest(path)
        return EngagementModel(PipelineModel.load(f"{path}/model"), list(manifest["features"]), manifest)


def write_manifest(path: str, manifest: dict) -> None:
    spark = SparkSession.getActiveSession()
    text = spark.createDataFrame([(json.dumps(manifest, sort_keys=True),)], "value string")
    text.coalesce(1).write.mode("overwrite").text(f"{path}/manifest.json")


def read_manifest(path: str) -> dict:
    return json.loads(SparkSession.getActiveSession().read.text(f"{path}/manifest.json").first()["value"])


def _class_weights(rows: DataFrame) -> DataFrame:
    """Add ``weight``, with which both classes of ``label`` have the same sum."""
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    weight = F.lit(1.0)
    for label, n in counts.items():
        weight = F.when(F.col("label") == label, sum(counts.values()) / len(counts) / n).otherwise(weight)
    return rows.withColumn("weight", weight)


def training_rows(train: DataFrame, features: Sequence[str], balance: str | None = "synthetic", seed: int = SEED) -> DataFrame:
    """The labelled rows as feature arrays with weights, balanced as asked (None: not at all), and written.

    The trees read their input many times, and a lost executor then re-reads
    files instead of replaying the rebalancing.
    """
    labelled = train.where(F.col(LABEL).isNotNull()).withColumn("features", _features_array(features))
    if balance == "synthetic":
        rows = oversample(labelled, seed=seed).withColumn("weight", F.lit(1.0))
    else:
        rows = labelled.select("features", F.col(LABEL).cast("int").alias("label"))
        rows = _class_weights(rows) if balance == "weights" else rows.withColumn("weight", F.lit(1.0))
    return materialize(rows.select("features", "label", "weight"), "model_input", TASK_ROWS)


def as_vectors(prepared: DataFrame, features: Sequence[str]) -> DataFrame:
    """The output of ``training_rows`` as the trees take it; the stated width saves a look at the rows."""
    width = {"ml_attr": {"num_attrs": len(features)}}
    return prepared.select(array_to_vector("features").alias("features", metadata=width), "label", "weight")


def fit_trees(
    prepared: DataFrame, features: Sequence[str], settings: ModelSettings | None = None, manifest: dict | None = None
) -> EngagementModel:
    """Fit boosted trees on the output of ``training_rows``."""
    assembler = VectorAssembler(inputCols=["features"], outputCol="_fv")
    pipeline = Pipeline(stages=[assembler, (settings or ModelSettings()).estimator()])
    return EngagementModel(pipeline.fit(as_vectors(prepared, features)), list(features), dict(manifest or {}))


def cut(model: EngagementModel, trees: int) -> EngagementModel:
    """The model as it was after its first ``trees`` trees."""
    assembler, boosted = model.model.stages
    long = boosted._java_obj
    gateway = SparkContext._active_spark_context._gateway
    jvm = gateway.jvm
    first = gateway.new_array(jvm.org.apache.spark.ml.regression.DecisionTreeRegressionModel, trees)
    weights = gateway.new_array(jvm.double, trees)
    for i, (tree, weight) in enumerate(zip(long.trees()[:trees], boosted.treeWeights)):
        first[i], weights[i] = tree, weight
    short = jvm.org.apache.spark.ml.classification.GBTClassificationModel(long.uid(), first, weights, long.numFeatures(), 2)
    long.copyValues(short, jvm.org.apache.spark.ml.param.ParamMap.empty())
    shorter = GBTClassificationModel(short)
    shorter._transfer_params_from_java()
    return EngagementModel(PipelineModel([assembler, shorter]), model.features, model.manifest)


def cut_at_best(model: EngagementModel, held_out: DataFrame) -> EngagementModel:
    """The model cut at the tree after which its loss on ``held_out`` is least.

    ``held_out`` is the output of ``training_rows`` with weights: with unequal
    classes the loss would mostly measure how common the positives are.  All
    lengths are compared, since a tree without gain is often followed by better ones.
    """
    assembler, boosted = model.model.stages
    losses = boosted.evaluateEachIteration(assembler.transform(as_vectors(held_out, model.features)))
    return cut(model, losses.index(min(losses)) + 1)


def fit_engagement_model(
    train: DataFrame, features: Sequence[str], settings: ModelSettings | None = None, manifest: dict | None = None
) -> EngagementModel:
    """Fit boosted trees on labelled rows, balanced first as the settings say."""
    settings = settings or ModelSettings()
    prepared = training_rows(train, features, settings.balance, settings.seed)
    model = fit_trees(prepared, features, settings, manifest)
    discard(prepared)
    return model


def fit_to_best_length(
    train: DataFrame, features: Sequence[str], settings: ModelSettings | None = None, most_trees: int = MOST_TREES,
    manifest: dict | None = None,
) -> EngagementModel:
    """Fit on all labelled rows with as many trees as served a held-out part of them best.

    A long fit on four fifths of the articles finds the length.
    """
    settings = settings or ModelSettings()
    aside = F.pmod(F.xxhash64(F.lit(settings.seed), "news_id"), F.lit(5)) == 0
    held_out = training_rows(train.where(aside), features, "weights")
    if held_out.isEmpty() or train.where(~aside).where(F.col(LABEL).isNotNull()).isEmpty():
        return fit_engagement_model(train, features, settings, manifest)
    longest = fit_engagement_model(train.where(~aside), features, replace(settings, max_iter=most_trees))
    length = cut_at_best(longest, held_out).trees
    discard(held_out)
    return fit_engagement_model(train, features, replace(settings, max_iter=length), manifest)
