"""Jobs of the engagement classifier: feature store, training, scoring,
evaluation and monitoring."""

from __future__ import annotations

from dataclasses import replace

from pyspark.ml.regression import IsotonicRegressionModel, RandomForestRegressor
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.functions.text import trim_ws
from engagekit.operators import evaluation as ev
from engagekit.operators import features as feat
from engagekit.operators import model as M
from engagekit.operators import tuning
from engagekit.operators import vectors as vec
from engagekit.operators.ordering import global_row_number, rank_sum_auc
from engagekit.operators.preparation import Preparation, fit_preparation
from engagekit.operators.rewrite import map_category
from engagekit.plans.common import engagement, table
from engagekit.plans.engagement_jobs import ENGAGEMENT_SQL
from engagekit.session import materialize
from engagekit.sources import catalog
from engagekit.sources.store import growing_table, latest_version, new_version, publish, published_versions
from engagekit.sources.uploads import read_headline_batch

SCORE_COLUMNS = ["split", "news_id", "p", "predicted", "confidence", "estimated_ctr"]
LABEL_COLUMNS = ["ctr", "total_clicks", "total_impressions", "first_seen", "high_engagement", "needs_rewrite"]

def feature_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, dict, str]:
    """The stored feature table, its manifest and the folder of its preparation; built where none is stored."""
    path = latest_version(spark, data_dir, "feature_store") or _store_features(spark, data_dir)
    return spark.read.parquet(f"{path}/features"), M.read_manifest(path), f"{path}/preparation"


def _store_features(spark: SparkSession, data_dir: str, k: int = M.PCA_COMPONENTS) -> str:
    """Write every catalogue article with its model features and, where shown, its CTR and labels.

    The category codes and the title reduction are fitted on train only,
    applied to every split, and stored beside the table.
    """
    news = catalog.ingest_news(table(spark, data_dir, "news"))
    preparation = fit_preparation(news, k)
    e = engagement(spark, data_dir)
    rows = preparation.transform(news).join(e.table.select("split", "news_id", *LABEL_COLUMNS), ["split", "news_id"], "left")
    path = new_version(spark, data_dir, "feature_store")
    rows.write.partitionBy("split").parquet(f"{path}/features")
    preparation.save(f"{path}/preparation")
    counts = spark.read.parquet(f"{path}/features").groupBy("split").count().collect()
    manifest = {
        "features": M.feature_order(k),
        "train_median_ctr": e.train_median,
        "pca_components": k,
        "pca_explained": preparation.reduction.explained,
        "label": M.LABEL,
        "rows_per_split": {row["split"]: row["count"] for row in counts},
    }
    M.write_manifest(path, manifest)
    publish(spark, path)
    return path


def build_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the per-article feature table partitioned by split, with a manifest beside it.

    Later jobs open the latest one.  Test rows carry no targets.
    """
    _store_features(spark, data_dir)
    rows, manifest, _ = feature_rows(spark, data_dir)
    return rows.select("split", "news_id", *manifest["features"], *LABEL_COLUMNS)


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five products for every article, with the first component of its cached title vector.

    The model's own products use its title encoder, which also knows new headlines.
    """
    news = catalog.ingest_news(table(spark, data_dir, "news"))
    coded = feat.encode_category(feat.with_text_features(news), feat.training_categories(news))
    first = vec.reduce_articles(news, table(spark, data_dir, "title_vectors"), M.PCA_COMPONENTS).select("split", "news_id", F.col("pca")[0].alias("first"))
    joined = coded.join(first, ["split", "news_id"], "left")
    return joined.withColumns(feat.interaction_columns(F.col("first"))).select("split", "news_id", *M.INTERACTIONS)


def readiness_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six checks of the training feature table, each with its measured value, and the number passed."""
    rows, manifest, _ = feature_rows(spark, data_dir)
    features = manifest["features"]
    train = rows.where(F.col("split") == "train")
    stats = train.agg(
        F.avg(F.col(M.LABEL).cast("double")).alias("positive_rate"),
        sum(F.count_if(F.col(c).isNull()) for c in features).alias("nulls"),
    ).first()
    rate = stats["positive_rate"]
    checks = [
        ("enough_features", float(len(features)), len(features) >= 50),
        ("balanced_labels", rate, rate is not None and 0.1 <= rate <= 0.3),
        ("no_missing_values", float(stats["nulls"]), stats["nulls"] == 0),
        ("has_embeddings", float(sum(f.startswith("title_pca_") for f in features)), any(f.startswith("title_pca_") for f in features)),
        ("has_editorial_scores", float(sum(c in train.columns for c in ("editorial_readability_score", "editorial_headline_score"))),
         all(c in train.columns for c in ("editorial_readability_score", "editorial_headline_score"))),
        ("has_category_code", 1.0 if "category_code" in features else 0.0, "category_code" in features),
    ]
    passed = sum(1 for c in checks if c[2])
    return spark.createDataFrame(
        [(name, value, bool(ok), passed) for name, value, ok in checks], "check string, value double, passed boolean, n_passed int"
    )


def _publish_model(spark: SparkSession, data_dir: str, model: M.EngagementModel, preparation: str) -> str:
    """Save the model with the preparation of its features, and serve it from now on."""
    path = new_version(spark, data_dir, "engagement_model")
    model.save(path)
    Preparation.load(spark, preparation).save(f"{path}/preparation")
    publish(spark, path)
    return path


def _store_model(spark: SparkSession, data_dir: str) -> tuple[M.EngagementModel, str]:
    """Fit on the stored train features, with as many trees as they call for, and save the model."""
    rows, manifest, preparation = feature_rows(spark, data_dir)
    model = M.fit_to_best_length(rows.where(F.col("split") == "train"), manifest["features"], manifest=manifest)
    return model, _publish_model(spark, data_dir, model, preparation)


def _trained_model(spark: SparkSession, data_dir: str) -> tuple[M.EngagementModel, str]:
    """The latest model that knows the train articles only, and its folder."""
    for path in reversed(published_versions(spark, data_dir, "engagement_model")):
        model = M.EngagementModel.load(path)
        if not model.manifest.get("retrained"):
            return model, path
    return _store_model(spark, data_dir)


def saved_model(spark: SparkSession, data_dir: str) -> tuple[M.EngagementModel, Preparation]:
    """The latest saved model and its preparation; trained first only where none is saved."""
    path = latest_version(spark, data_dir, "engagement_model") or _store_model(spark, data_dir)[1]
    return M.EngagementModel.load(path), Preparation.load(spark, f"{path}/preparation")


def train_engagement_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on train (rebalanced inside the fit), save, reload, and report validation AUC.

    The reloaded model must score every validation article exactly as the
    fitted one did; a difference is an error.
    """
    model, path = _store_model(spark, data_dir)
    reloaded = M.EngagementModel.load(path)
    val = feature_rows(spark, data_dir)[0].where(F.col("split") == "val")
    a = model.score(val).select("news_id", F.col("p").alias("p1"))
    b = reloaded.score(val).select("news_id", F.col("p").alias("p2"))
    differ = a.join(b, "news_id", "full").where(~F.col("p1").eqNullSafe(F.col("p2"))).count()
    if differ:
        raise RuntimeError(f"the reloaded model scores {differ} validation articles differently")
    scored = reloaded.score(val).where(F.col(M.LABEL).isNotNull())
    auc = rank_sum_auc(scored, "p", M.LABEL)
    return auc.select(F.lit("val").alias("split"), F.col("n").alias("n_rows"), "positives", "auc")


def score_texts(model: M.EngagementModel, preparation: Preparation, rows: DataFrame) -> DataFrame:
    """Score any rows with ``title``, ``abstract`` and ``category``: adds p, predicted, confidence, estimated_ctr."""
    return model.score(preparation.transform(rows))


def score_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score uploaded headlines, which have no abstract, with the saved model."""
    batch = read_headline_batch(table(spark, data_dir, "headline_batch")).where("usable")
    headlines = batch.select(
        "upload_id",
        "line_no",
        trim_ws(F.col("headline")).alias("title"),
        F.lit("").alias("abstract"),
        map_category(F.col("category_in")).alias("category"),
    )
    scored = score_texts(*saved_model(spark, data_dir), headlines).withColumnRenamed("title", "headline")
    return scored.select("upload_id", "line_no", "headline", "category", *SCORE_COLUMNS[2:])


def calibrate_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store the curve from model score to measured CTR, on the validation articles.

    The curve never falls, and an article counts as often as it was shown.
    """
    val = _val(spark, data_dir).select("news_id", "total_impressions", "ctr", "p")
    val = materialize(val, "scored-validation")
    version = new_version(spark, data_dir, "ctr_curve")
    ev.fit_ctr_curve(val).save(f"{version}/curve")
    publish(spark, version)
    return with_calibrated_ctr(spark, data_dir, val)


def with_calibrated_ctr(spark: SparkSession, data_dir: str, scored: DataFrame) -> DataFrame:
    """Add ``calibrated_ctr`` to rows with a score ``p``, from the stored curve.

    It serves new headlines as well as articles; ``calibrate_ctr`` stores the curve.
    """
    version = latest_version(spark, data_dir, "ctr_curve")
    if version is None:
        raise ValueError("no curve is stored yet for these tables; run calibrate_ctr first")
    return IsotonicRegressionModel.load(f"{version}/curve").transform(scored)


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return saved_model(spark, data_dir)[0].score(feature_rows(spark, data_dir)[0])


def score_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scored(spark, data_dir).select(*SCORE_COLUMNS)


def _val(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scored(spark, data_dir).where((F.col("split") == "val") & F.col(M.LABEL).isNotNull())


def interpret_scores(spark: SparkSession, data_dir: str, threshold: float = 0.15) -> DataFrame:
    return ev.interpret_scores(_scored(spark, data_dir), threshold)


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.classification_metrics(_val(spark, data_dir))


def precision_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.precision_at_k(_val(spark, data_dir))


def ctr_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.ctr_lift(_val(spark, data_dir))


def quality_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    val = _val(spark, data_dir)
    return ev.quality_gates(ev.classification_metrics(val), ev.ctr_lift(val), ev.precision_at_k(val))


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.pr_curve(_val(spark, data_dir))


def topic_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.topic_performance(_val(spark, data_dir))


def weekly_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = _scored(spark, data_dir).where(F.col(M.LABEL).isNotNull())
    return ev.weekly_monitor(scored)


def editorial_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.editorial_triage(_scored(spark, data_dir))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of each model feature by name, highest first (ties by name)."""
    model, _ = saved_model(spark, data_dir)
    weights = model.model.stages[-1].featureImportances.toArray()
    rows = [(name, float(w)) for name, w in zip(model.features, weights)]
    df = spark.createDataFrame(rows, "feature string, importance double")
    return df.orderBy(F.col("importance").desc(), F.col("feature"))


def importance_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.importance_ranks(feature_importance(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """KS drift of the text features between train and validation articles."""
    rows = feat.with_text_features(engagement(spark, data_dir).table)
    features = [
        "title_length", "title_word_count", "abstract_length", "abstract_word_count", "has_abstract",
        "title_abstract_ratio", *feat.HEADLINE_FLAGS, "title_upper_ratio", "title_caps_words", "avg_word_length",
        "title_reading_ease", "abstract_reading_ease",
    ]
    return ev.feature_drift(rows, features)


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.chronological_split(engagement(spark, data_dir).table)


def oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training feature rows rebalanced with synthetic minority rows."""
    rows, manifest, _ = feature_rows(spark, data_dir)
    train = rows.where((F.col("split") == "train") & F.col(M.LABEL).isNotNull())
    arrays = train.select(M._features_array(manifest["features"]).alias("features"), M.LABEL)
    return M.oversample(arrays)


def time_aware_validation(spark: SparkSession, data_dir: str, folds: int = 3, settings: M.ModelSettings | None = None) -> DataFrame:
    """Expanding-window folds in time order: fold i trains on blocks before i, tests on block i."""
    rows, manifest, _ = feature_rows(spark, data_dir)
    train = rows.where((F.col("split") == "train") & F.col(M.LABEL).isNotNull() & F.col("first_seen").isNotNull())
    blocked = materialize(ev.time_blocks(train, folds + 1), "time_blocks")
    out = []
    for i in range(1, folds + 1):
        fit_rows = blocked.where(F.col("block") < i)
        test_rows = blocked.where(F.col("block") == i)
        model = M.fit_engagement_model(fit_rows, manifest["features"], settings)
        auc = rank_sum_auc(model.score(test_rows), "p", M.LABEL).first()
        out.append((i, fit_rows.count(), test_rows.count(), auc["auc"] if auc else None))
    return spark.createDataFrame(out, "fold int, n_train bigint, n_test bigint, auc double")


def tune_classifier(spark: SparkSession, data_dir: str, trials: int = 25, folds: int = 3) -> DataFrame:
    """Every setting tried on the train articles, with its cross-validated AUC in each round it reached.

    Settings cover both ways to balance the classes.  A later run continues
    from the stored trials.  ``best`` marks the setting that came first in the last round.
    """
    rows, manifest, _ = feature_rows(spark, data_dir)
    path = growing_table(spark, data_dir, f"trials-{folds}-folds")
    best = _search(rows.where("split = 'train'"), manifest["features"], path, trials, folds)
    done = tuning.stored_trials(spark, path)
    found = [
        (i, round_, trees, s.balance, s.max_depth, s.step_size, s.subsampling_rate, float(s.feature_subset), s.min_instances, s.min_weight,
         s.min_info_gain, s.max_bins, *done[tuning.name_of(s), trees], replace(s, max_iter=best.max_iter) == best)
        for i, s in enumerate(tuning.draw_settings(trials))
        for round_, trees in enumerate(tuning.ROUNDS, 1)
        if (tuning.name_of(s), trees) in done
    ]
    return spark.createDataFrame(found, """trial int, round int, trees int, balance string, max_depth int, step_size double,
        subsampling_rate double, feature_share double, min_instances int, min_weight double, min_info_gain double, max_bins int,
        cv_auc double, best_trees int, best boolean""")


def _search(rows: DataFrame, features: list[str], path: str, trials: int, folds: int) -> M.ModelSettings:
    dealt = tuning.make_folds(rows, features, folds)
    return tuning.search(tuning.draw_settings(trials), dealt, features, path)


def retrain_model(spark: SparkSession, data_dir: str, trials: int = 25, folds: int = 3) -> DataFrame:
    """Fit again with the older half of the validation articles, and serve the new model if it ranks the newer half better.

    One row per model with its AUC on the newer half, which no fit and no trial
    sees.  The model that was replaced stays stored as an earlier version.
    """
    current, path = _trained_model(spark, data_dir)
    rows, manifest, preparation = feature_rows(spark, data_dir)
    labelled = rows.where(F.col(M.LABEL).isNotNull())
    train, val = labelled.where("split = 'train'"), labelled.where("split = 'val'")
    # Articles without a first sighting come first.
    dated = val.withColumn("seen", F.coalesce(F.unix_micros("first_seen"), F.lit(-(1 << 62))))
    ordered = materialize(global_row_number(dated, ["seen", "news_id"]).drop("seen"), "newly-labelled")
    half = ordered.count() // 2
    known = train.unionByName(ordered.where(F.col("row_idx") < half).drop("row_idx"))
    newest = ordered.where(F.col("row_idx") >= half)
    best = _search(known, manifest["features"], growing_table(spark, data_dir, f"retraining-trials-{folds}-folds"), trials, folds)
    retrained = M.fit_engagement_model(known, manifest["features"], best, dict(manifest, retrained=True))

    n_train, n_test = train.count(), newest.count()
    areas = [(rank_sum_auc(model.score(newest), "p", M.LABEL).first() or {"auc": None})["auc"] for model in (current, retrained)]
    better = None not in areas and areas[1] > areas[0]
    if better:
        _publish_model(spark, data_dir, retrained, preparation)
    elif path != latest_version(spark, data_dir, "engagement_model"):
        _publish_model(spark, data_dir, current, preparation)
    return spark.createDataFrame(
        [("current", n_train, n_test, areas[0], not better), ("retrained", n_train + half, n_test, areas[1], better)],
        "model string, n_train long, n_test long, auc double, serving boolean",
    )


def permutation_importance(spark: SparkSession, data_dir: str, repeats: int = 10, trees: int = 100, seed: int = M.SEED) -> DataFrame:
    """Mean fall in training R-squared of a CTR forest on the interactions when one is shuffled.

    Every (repeat, feature) shuffle is built in one plan, and one aggregate gives
    every R-squared.
    """
    rows = feature_rows(spark, data_dir)[0]
    cols = M.INTERACTIONS
    train = rows.where((F.col("split") == "train") & F.col("ctr").isNotNull())
    for c in cols:
        train = train.where(F.col(c).isNotNull())
    keyed = train.select("news_id", "ctr", *cols).withColumn("_k", F.xxhash64(F.col("news_id")))
    train = materialize(global_row_number(keyed, ["_k", "news_id"]).drop("_k"), "perm_base")
    assembler = VectorAssembler(inputCols=cols, outputCol="_fv")
    forest = RandomForestRegressor(featuresCol="_fv", labelCol="ctr", numTrees=trees, seed=seed).fit(assembler.transform(train))

    base = forest.transform(assembler.transform(train))
    mean_ctr = train.agg(F.avg("ctr")).first()[0]
    base_r2 = base.agg(
        (F.lit(1.0) - F.sum((F.col("ctr") - F.col("prediction")) ** 2) / F.sum((F.col("ctr") - F.lit(mean_ctr)) ** 2)).alias("r2")
    ).first()["r2"]
    allrows = ev.shuffled_copies(train, cols, repeats, seed)
    pred = forest.transform(assembler.transform(allrows))
    scores = pred.groupBy("feature", "repeat").agg(
        (F.lit(1.0) - F.sum((F.col("ctr") - F.col("prediction")) ** 2) / F.sum((F.col("ctr") - F.lit(mean_ctr)) ** 2)).alias("r2")
    )
    return scores.groupBy("feature").agg(
        F.avg(F.lit(base_r2) - F.col("r2")).alias("importance_mean"),
        F.stddev_pop(F.lit(base_r2) - F.col("r2")).alias("importance_std"),
    ).withColumn("base_r2", F.lit(base_r2)).orderBy(F.col("importance_mean").desc(), F.col("feature"))


# ---------------------------------------------------------------- SQL restatements (DuckDB)

CHRONOLOGICAL_SPLIT_SQL = f"""WITH {ENGAGEMENT_SQL.strip()},
dated AS (
  SELECT split, news_id, first_seen, row_number() OVER (ORDER BY first_seen, split, news_id) - 1 AS i,
         count(*) OVER () AS n
  FROM eng WHERE first_seen IS NOT NULL
)
SELECT split, news_id, first_seen,
       CASE WHEN i < floor(n * CAST(0.7 AS DOUBLE)) THEN 'train'
            WHEN i < floor(n * (CAST(0.7 AS DOUBLE) + CAST(0.15 AS DOUBLE))) THEN 'val'
            ELSE 'test' END AS time_split
FROM dated
"""
