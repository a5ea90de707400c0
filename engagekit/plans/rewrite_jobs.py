"""Jobs over uploaded headline lists and text-generator responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from engagekit.functions import text as X

from engagekit.functions.scoring import stand_in_ctr
from engagekit.operators import insights as ins
from engagekit.operators import rewrite as rw
from engagekit.plans.common import engagement, table, train_features
from engagekit.plans.engagement_jobs import ENGAGEMENT_SQL, ease_sql
from engagekit.plans.model_jobs import saved_model, score_texts
from engagekit.plans.usage_jobs import record_uploads
from engagekit.session import materialize, new_output_path
from engagekit.sources import catalog
from engagekit.sources.store import new_version, publish
from engagekit.sources.csv_files import read_csv, write_csv
from engagekit.sources.uploads import read_headline_batch as _read_batch


def read_headline_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded lines with the category defaulted and a usability flag."""
    return _read_batch(table(spark, data_dir, "headline_batch"))


def map_category(spark: SparkSession, data_dir: str) -> DataFrame:
    batch = table(spark, data_dir, "headline_batch")
    return batch.select("upload_id", "line_no", "category", rw.map_category(F.col("category")).alias("model_category"))


def _batch_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return rw.optimize_headlines(read_headline_batch(spark, data_dir))


def optimize_headline_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best template rewrite of every usable uploaded headline.

    Side outputs, as the application does: the formatted results are written
    as CSV with a header, and every upload is recorded once in the stored usage log.
    """
    results = _batch_results(spark, data_dir)
    base = new_output_path(spark, "batch_results")
    write_csv(rw.format_results(results), f"{base}/csv")
    record_uploads(spark, data_dir, rw.batch_summary(results).select("upload_id", F.col("n").alias("count"), "improved"))
    return results.select(
        "upload_id", "line_no", "headline", "category", "best_headline", "original_ctr", "best_ctr", "change_percent"
    )


def export_results_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch results formatted for export, written as CSV with a header and read back."""
    formatted = rw.format_results(_batch_results(spark, data_dir))
    path = new_output_path(spark, "results_csv")
    write_csv(formatted, path)
    schema = "upload_id bigint, line_no int, headline string, best_headline string, original_pct string, best_pct string, change string"
    return read_csv(spark, path, schema)


def rank_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    return rw.rank_headlines(read_headline_batch(spark, data_dir))


def change_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    return rw.change_verdict(_batch_results(spark, data_dir))


def headline_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    return rw.headline_tips(_batch_results(spark, data_dir))


def batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    out = rw.batch_summary(_batch_results(spark, data_dir))
    return out.select("upload_id", F.col("n").cast("long"), F.col("improved").cast("long"), "mean_change", "best_change")


# ---------------------------------------------------------------- generator responses


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    news = catalog.ingest_news(table(spark, data_dir, "news"))
    responses = table(spark, data_dir, "candidate_responses")
    return rw.request_candidates(responses, rw.original_titles(news))


def clean_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return rw.clean_candidates(table(spark, data_dir, "candidate_responses"))


def assign_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    return rw.assign_strategies(_requests(spark, data_dir)).select("request_id", "pos", "candidate", "strategy")


def generate_candidates(spark: SparkSession, data_dir: str, generator: rw.Generator | None = None) -> DataFrame:
    """Alternative headlines for every training article that needs a rewrite, written before they are returned."""
    weak = engagement(spark, data_dir).table.where("split = 'train' and needs_rewrite = 1")
    return materialize(rw.propose_candidates(weak.select("news_id", F.col("title").alias("headline")), generator), "candidates")


def improve_weak_headlines(spark: SparkSession, data_dir: str, generator: rw.Generator | None = None) -> DataFrame:
    """Rewrite every training article that needs it, judged by the saved engagement model.

    One row per article and round that ran; the alternatives of all rounds are
    stored with their estimates.
    """
    weak = engagement(spark, data_dir).table.where("split = 'train' and needs_rewrite = 1")
    model, preparation = saved_model(spark, data_dir)
    path = new_version(spark, data_dir, "improved_headlines")
    improved = rw.refine_headlines(
        materialize(weak.select("news_id", "title", "abstract", "category"), "weak-articles"),
        lambda rows: score_texts(model, preparation, rows), path, generator,
    )
    publish(spark, path)
    return improved


def best_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    return rw.best_candidate(_requests(spark, data_dir)).select(
        "request_id", "best_pos", "best", "original_ctr", "best_ctr", "gain", "gain_percent"
    )


def rewrite_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = rw.assign_strategies(_requests(spark, data_dir))
    q = rw.quality_columns(F.coalesce(F.col("original"), F.lit("")), F.col("candidate"))
    return labelled.select("request_id", "pos", *[q[n].alias(n) for n in ("sim", "d_ease", "gain", "quality")])


def _rewrite_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return rw.rewrite_rows(_requests(spark, data_dir))


def rewrite_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    out = rw.rewrite_summary(_rewrite_rows(spark, data_dir))
    return out.select(
        F.col("n").cast("long"), F.col("originals").cast("long"), F.col("strategies").cast("long"), "mean_quality",
        "mean_d_ease", "mean_gain", "mean_model_gain", "similar_share", F.col("gains").cast("long"),
        F.col("losses").cast("long"), "best_gain", "best_strategy",
    )


def strategy_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    out = rw.strategy_performance(_rewrite_rows(spark, data_dir))
    return out.select("strategy", F.col("n").cast("long"), "mean_quality", "mean_d_ease", "mean_model_gain")


def top_rewrites(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """The k variants with the largest model gain (a bounded top-k)."""
    rows = _rewrite_rows(spark, data_dir)
    top = rows.orderBy(F.desc("model_gain"), F.asc("request_id"), F.asc("pos")).limit(k)
    order = Window.orderBy(F.desc("model_gain"), F.asc("request_id"), F.asc("pos"))
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "request_id",
        "strategy",
        F.coalesce(F.col("original"), F.lit("Unknown")).alias("original"),
        F.col("candidate"),
        "model_gain",
    )


def latest_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest rewrite of each article by strategy: original_id, news_id (of the variant), dataset, title."""
    rows = _rewrite_rows(spark, data_dir)
    latest = rows.groupBy("news_id", "strategy").agg(F.max_by("candidate", F.col("request_id")).alias("title"))
    return latest.select(
        F.col("news_id").alias("original_id"),
        F.concat(F.col("news_id"), F.lit("_rewrite_"), F.col("strategy")).alias("news_id"),
        F.lit("rewrite_variant").alias("dataset"),
        "title",
    )


def variant_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus rows for rewrite variants, inheriting abstract, CTR and label from their original."""
    e = engagement(spark, data_dir).table
    priority = F.when(F.col("split") == "train", 0).when(F.col("split") == "val", 1).otherwise(2)
    inherited = e.groupBy(F.col("news_id").alias("original_id")).agg(
        F.min_by(F.struct("abstract", "ctr", "high_engagement"), priority).alias("o")
    )
    joined = latest_variants(spark, data_dir).join(inherited, "original_id", "left")
    return joined.select(
        "news_id",
        "dataset",
        "title",
        F.col("o.abstract").alias("abstract"),
        F.col("o.ctr").alias("ctr"),
        F.col("o.high_engagement").alias("high_engagement"),
    )


def meaningful_rewrites(spark: SparkSession, data_dir: str, baseline: float | None = None) -> DataFrame:
    """Candidates far enough from the original and clearly above a baseline CTR.

    The baseline defaults to the mean training CTR.
    """
    if baseline is None:
        train = engagement(spark, data_dir).table.where(F.col("split") == "train")
        baseline = train.agg(F.avg("ctr")).first()[0] or 0.0
    return rw.meaningful_rewrites(_requests(spark, data_dir), float(baseline))


def optimize_worst(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The best rewrite from each first-round request of the n lowest-CTR training articles."""
    train = engagement(spark, data_dir).table.where(F.col("split") == "train")
    worst = train.orderBy(F.asc("ctr"), F.asc("news_id")).limit(n).select("news_id")
    requests = _requests(spark, data_dir).where(F.col("layer") == 1)
    # ``worst`` holds at most n rows, a proven bound for the broadcast.
    chosen = requests.join(F.broadcast(worst), "news_id", "left_semi")
    return rw.best_candidate(chosen).select("news_id", "request_id", "best", "original_ctr", "best_ctr")


def refine_in_layers(spark: SparkSession, data_dir: str, min_gain: float = 0.001) -> DataFrame:
    """Up to three gated rounds of candidates per article, returning the best round.

    Round r takes the best candidate of all requests of layer r for the article
    and keeps the previous round's winner unless it is beaten.  Round 2 runs
    when round 1 gained more than ``min_gain``; round 3 when round 2 beat
    round 1.  The candidates are reduced to the best per article and layer on
    the map side.
    """
    requests = _requests(spark, data_dir).withColumn(
        "found", rw.choose_best(F.transform("cands", lambda c: F.struct(c["pos"].alias("pos"), c["candidate"].alias("text"))))
    )
    # Of equally good candidates the one of the earliest request counts.
    found = F.struct("found.score", (-F.col("request_id")).alias("order"), "found.text")
    per_layer = requests.groupBy("news_id").agg(
        F.coalesce(F.first("original"), F.lit("")).alias("original"),
        *[F.max(F.when((F.col("layer") == r) & F.col("found").isNotNull(), found)).alias(f"c{r}") for r in (1, 2, 3)],
    )

    def improved(start: str, found: str):
        better = F.struct(f"{found}.score", f"{found}.text")
        return F.when(F.col(f"{found}.score") > F.col(f"{start}.score"), better).otherwise(F.col(start))

    base = per_layer.withColumn("original_ctr", stand_in_ctr(F.col("original")))
    r0 = base.withColumn("b0", F.struct(F.col("original_ctr").alias("score"), F.col("original").alias("text")))
    r1 = r0.withColumn("b1", improved("b0", "c1"))
    run2 = (F.col("b1.score") - F.col("original_ctr")) > min_gain
    r2 = r1.withColumn("b2", F.when(run2, improved("b1", "c2")))
    run3 = run2 & (F.col("b2.score") > F.col("b1.score"))
    r3 = r2.withColumn("b3", F.when(run3, improved("b2", "c3")))
    rounds = F.array(*[F.struct(f"b{r}.score", F.lit(-r).alias("neg_round"), f"b{r}.text") for r in range(4)])
    best = F.array_max(F.filter(rounds, lambda r: r["score"].isNotNull()))
    return r3.select(
        "news_id",
        (F.lit(1) + run2.cast("int") + F.coalesce(run3, F.lit(False)).cast("int")).alias("rounds_run"),
        (-best["neg_round"]).alias("best_round"),
        "original",
        best["text"].alias("best"),
        "original_ctr",
        best["score"].alias("best_ctr"),
    )


def rewrite_analysis(spark: SparkSession, data_dir: str, n: int | None = None) -> DataFrame:
    """Scored rewrite variants of the training articles that need a rewrite.

    Articles are the training rows with CTR below the training median (the n
    lowest of them when n is given).  One row per changed candidate with the
    CTRs that the saved model estimates for both titles, and the quality
    measures; written as Parquet and read back.
    """
    e = engagement(spark, data_dir)
    train = e.table.where((F.col("split") == "train") & (F.col("needs_rewrite") == 1))
    if n is not None:
        train = train.orderBy(F.asc("ctr"), F.asc("news_id")).limit(n)
    articles = train.select("news_id", "category", "abstract", F.col("ctr").alias("article_ctr"))
    model, preparation = saved_model(spark, data_dir)
    rows = rw.rewrite_rows(_requests(spark, data_dir)).drop("original_ctr", "candidate_ctr", "model_gain").join(articles, "news_id")
    # Both titles of a row are scored with the article's abstract and category.
    titles = F.array(*[F.struct(F.lit(f"{c}_ctr").alias("kind"), F.col(c).alias("title")) for c in ("original", "candidate")])
    texts = rows.select("news_id", "request_id", "pos", "abstract", "category", F.inline(titles))
    estimates = score_texts(model, preparation, texts).groupBy("news_id", "request_id", "pos").pivot("kind", ["original_ctr", "candidate_ctr"])
    rows = rows.join(estimates.agg(F.first("estimated_ctr")), ["news_id", "request_id", "pos"])
    rows = rows.withColumn("model_gain", F.col("candidate_ctr") - F.col("original_ctr"))
    out = rows.select(
        "news_id",
        "request_id",
        F.col("original").alias("original_title"),
        "strategy",
        F.col("candidate").alias("rewritten_title"),
        "category",
        "article_ctr",
        F.col("original_ctr"),
        F.col("candidate_ctr").alias("rewritten_ctr"),
        F.col("model_gain").alias("model_ctr_improvement"),
        F.col("quality").alias("quality_score"),
        F.col("d_ease").alias("readability_improvement"),
        F.col("gain").alias("predicted_ctr_improvement"),
        F.col("sim").alias("semantic_similarity"),
    )
    path = new_output_path(spark, "rewrite_analysis")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def assign_persona(spark: SparkSession, data_dir: str) -> DataFrame:
    news = catalog.ingest_news(table(spark, data_dir, "news"))
    return rw.assign_persona(news).select("split", "news_id", "persona")


def _insight_literals(spark: SparkSession, data_dir: str):
    """Small report results used as literals: top traits, best ranges, starters, baselines."""
    train = train_features(spark, data_dir)
    lift = ins.feature_lift(train)
    top = [r["feature"] for r in ins.top_features(lift, 3).orderBy("rank").collect()]
    specs = {r["dimension"]: r["bin"] for r in ins.optimal_specs(ins.range_performance(train)).collect()}
    titles = ins.high_performers(train).select(F.explode("top_titles").alias("title"))
    starters = [r["starter"] for r in ins.proven_starters(titles).orderBy(F.desc("n"), "starter").collect()]
    lifts = {r["feature"]: r["improvement_percent"] for r in lift.collect()}
    base = train.agg(F.avg("ctr").alias("mean")).first()["mean"]
    return train, top, specs, starters, lifts, base


def rewrite_briefs(spark: SparkSession, data_dir: str) -> DataFrame:
    """A rewrite brief per training article that needs a rewrite.

    The report inputs (three top traits, best ranges, up to ten starters) are a
    few values, computed once and attached as literals.  Starters are offered
    when the category mentions sport or the title already contains a starter.
    """
    train, top, specs, starters, _, baseline = _insight_literals(spark, data_dir)
    rows = train.where(F.col("needs_rewrite") == 1)
    starter_arr = F.array(*[F.lit(s) for s in starters]).cast("array<string>")
    title_l = F.lower(F.coalesce(F.col("title"), F.lit("")))
    offer = F.lower(F.col("category")).contains("sport") | F.exists(starter_arr, lambda s: title_l.contains(s))
    target = F.greatest(F.lit(0.005), F.lit(baseline or 0.0) - F.col("ctr"))
    return rows.select(
        "news_id",
        "title",
        "category",
        "ctr",
        target.alias("target_gain"),
        F.array(*[F.lit(t) for t in top]).cast("array<string>").alias("top_traits"),
        F.lit(specs.get("words")).alias("best_words"),
        F.lit(specs.get("length")).alias("best_length"),
        F.lit(specs.get("ease")).alias("best_ease"),
        F.when(offer, F.slice(starter_arr, 1, 3)).otherwise(F.array().cast("array<string>")).alias("starters"),
        F.format_string(
            "Raise CTR from %.4f by %.4f; aim for %s words, %s characters, ease %s.",
            F.col("ctr"), target, F.lit(specs.get("words")), F.lit(specs.get("length")), F.lit(specs.get("ease")),
        ).alias("brief"),
    )


def audit_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every training headline against baseline CTR and the editorial rules."""
    from engagekit.operators.ordering import scalar_quantiles

    train, top, _, _, lifts, mean_ctr = _insight_literals(spark, data_dir)
    median = scalar_quantiles(train, "ctr", [0.5])[0]
    words = F.col("title_word_count")
    advice = [F.when((F.col(f) == 0) & F.lit((lifts.get(f) or 0) > 5), F.lit(f"consider {f}")) for f in top]
    advice += [
        F.when((words < 8) | (words > 12), F.lit("use 8-12 words")),
        F.when(F.col("ctr") < F.lit(mean_ctr), F.lit("CTR is below the mean; rework the hook")),
    ]
    return train.select(
        "news_id",
        "title",
        "ctr",
        (F.col("ctr") - F.lit(mean_ctr)).alias("gap_to_mean"),
        (F.col("ctr") - F.lit(median)).alias("gap_to_median"),
        words.between(8, 12).alias("words_ok"),
        (F.col("title_length") <= 100).alias("length_ok"),
        (F.col("title_reading_ease") >= 60).alias("ease_ok"),
        F.array_compact(F.array(*advice)).alias("advice"),
    )




# ---------------------------------------------------------------- SQL restatements (DuckDB)

MAP_CATEGORY_SQL = r"""
SELECT upload_id, line_no, category,
       CASE WHEN category IN ('news', 'sports', 'health', 'lifestyle', 'entertainment', 'travel') THEN category
            WHEN category = 'business' THEN 'finance'
            WHEN category = 'food' THEN 'foodanddrink'
            WHEN category = 'culture' THEN 'entertainment'
            ELSE 'news' END AS model_category
FROM headline_batch
"""

def _trim_sql(x: str) -> str:
    """SQL trim of Unicode whitespace at both ends of the expression ``x``."""
    return "regexp_replace(" + x + ", '^[" + X.WS + "]+|[" + X.WS + "]+$', '', 'g')"


READ_HEADLINE_BATCH_SQL = f"""
SELECT upload_id, line_no, headline, coalesce(category, 'news') AS category_in,
       headline IS NOT NULL AND {_trim_sql("headline")} <> '' AS usable
FROM headline_batch
"""

# One response line cleaned: trim, drop leading numbering, trim, drop edge quotes, trim.
_CLEAN_LINE_SQL = _trim_sql(
    "regexp_replace("
    + _trim_sql("regexp_replace(" + _trim_sql("l") + ", '^[0-9]+[.)][" + X.WS + "]*', '')")
    + r""", '^["“”'']+|["“”'']+$', '', 'g')"""
)

CLEANED_SQL = f"""
cleaned AS (
  SELECT request_id, news_id,
         list_slice(list_filter(list_transform(regexp_split_to_array(coalesce(response, ''), '\\r\\n|\\n|\\r'),
                                               lambda l: {_CLEAN_LINE_SQL}), lambda c: c <> ''), 1, 4) AS l
  FROM candidate_responses
), cands AS (
  SELECT request_id, news_id, unnest(l) AS candidate, unnest(generate_series(1, len(l))) AS pos FROM cleaned
)"""

CLEAN_CANDIDATES_SQL = f"""WITH {CLEANED_SQL.strip()}
SELECT request_id, CAST(pos AS INTEGER) AS pos, candidate FROM cands
"""

ASSIGN_STRATEGIES_SQL = f"""WITH {CLEANED_SQL.strip()},
originals AS (
  SELECT news_id, arg_min_null(nullif(title, ''), CASE split WHEN 'train' THEN 0 WHEN 'val' THEN 1 ELSE 2 END) AS original
  FROM news WHERE split IN ('train', 'val', 'test') AND trim(news_id) <> '' GROUP BY news_id
)
SELECT request_id, CAST(pos AS INTEGER) AS pos, candidate,
       ['comprehensive', 'engagement', 'readability', 'structure'][pos] AS strategy
FROM cands
UNION ALL
SELECT c.request_id, 0, o.original, 'comprehensive'
FROM cleaned c LEFT JOIN originals o USING (news_id) WHERE len(c.l) = 0
"""

ASSIGN_PERSONA_SQL = r"""
WITH cat AS (
  SELECT split, news_id, lower(concat_ws(' ', coalesce(any_value(nullif(category, '')), ''),
                                         coalesce(any_value(nullif(title, '')), ''),
                                         coalesce(any_value(nullif(abstract, '')), ''))) AS t
  FROM news WHERE split IN ('train', 'val', 'test') AND trim(news_id) <> '' GROUP BY split, news_id
), s AS (
  SELECT split, news_id,
    CAST(contains(t, 'sport') AS INT) + CAST(contains(t, 'game') AS INT) + CAST(contains(t, 'team') AS INT)
      + CAST(contains(t, 'player') AS INT) + CAST(contains(t, 'match') AS INT) AS s1,
    CAST(contains(t, 'business') AS INT) + CAST(contains(t, 'market') AS INT) + CAST(contains(t, 'company') AS INT)
      + CAST(contains(t, 'economy') AS INT) + CAST(contains(t, 'finance') AS INT) AS s2,
    CAST(contains(t, 'news') AS INT) + CAST(contains(t, 'politics') AS INT) + CAST(contains(t, 'world') AS INT)
      + CAST(contains(t, 'society') AS INT) AS s3,
    CAST(contains(t, 'health') AS INT) + CAST(contains(t, 'lifestyle') AS INT) + CAST(contains(t, 'food') AS INT)
      + CAST(contains(t, 'travel') AS INT) + CAST(contains(t, 'entertainment') AS INT) AS s4
  FROM cat
)
SELECT split, news_id,
       CASE WHEN greatest(s1, s2, s3, s4) = 0 THEN 'general_news'
            WHEN s1 = greatest(s1, s2, s3, s4) THEN 'sports_fans'
            WHEN s2 = greatest(s1, s2, s3, s4) THEN 'business_readers'
            WHEN s3 = greatest(s1, s2, s3, s4) THEN 'general_news'
            ELSE 'lifestyle' END AS persona
FROM s
"""


def _score_sql(x: str) -> str:
    """The stand-in scorer's estimated CTR of the SQL text expression ``x``."""
    words = "len(regexp_extract_all(" + x + ", '[^" + X.WS + "]+'))"
    points = (
        f"(100 + 400 * CAST(contains({x}, ':') AS INTEGER) + 100 * CAST(regexp_matches({x}, '\\p{{Nd}}') AS INTEGER)"
        f" + 50 * CAST(contains({x}, '?') AS INTEGER) + 10 * least({words}, 20))"
    )
    return f"greatest(0.01, 0.1 * (CAST({points} AS DOUBLE) / 1000.0))"


def _first_words_sql(x: str, n: int) -> str:
    return "array_to_string(list_slice(regexp_extract_all(" + x + ", '[^" + X.WS + "]+'), 1, " + str(n) + "), ' ')"


# The optimised batch ``opt``: one row per usable uploaded headline.
OPTIMIZED_BATCH_SQL = f"""
usable AS (
  SELECT upload_id, line_no, {_trim_sql("headline")} AS h, coalesce(category, 'news') AS category_in
  FROM headline_batch WHERE headline IS NOT NULL AND {_trim_sql("headline")} <> ''
), cands AS (
  SELECT upload_id, line_no, h, category_in, c.pos, c.text
  FROM usable, LATERAL (
    SELECT * FROM (VALUES (0, h), (1, 'Update: ' || h), (2, h || '?'), (3, {_first_words_sql("h", 8)}),
                          (4, '5 facts: ' || {_first_words_sql("h", 6)})) v(pos, text)
  ) c
  WHERE c.pos = 0 OR c.text <> h
), scored AS (
  SELECT *, {_score_sql("text")} AS s FROM cands
), best AS (
  SELECT upload_id, line_no, arg_max(text, s * 10 - pos * 0.0000001) AS best_headline, max(s) AS best_ctr
  FROM scored GROUP BY upload_id, line_no
), opt AS (
  SELECT u.upload_id, u.line_no, u.h AS headline,
         CASE WHEN category_in IN ('news', 'sports', 'health', 'lifestyle', 'entertainment', 'travel') THEN category_in
              WHEN category_in = 'business' THEN 'finance' WHEN category_in = 'food' THEN 'foodanddrink'
              WHEN category_in = 'culture' THEN 'entertainment' ELSE 'news' END AS category,
         b.best_headline, {_score_sql("u.h")} AS original_ctr, b.best_ctr,
         (b.best_ctr - {_score_sql("u.h")}) / {_score_sql("u.h")} * 100.0 AS change_percent
  FROM usable u JOIN best b USING (upload_id, line_no)
)"""

OPTIMIZE_HEADLINE_BATCH_SQL = f"""WITH {OPTIMIZED_BATCH_SQL.strip()}
SELECT upload_id, line_no, headline, category, best_headline, original_ctr, best_ctr, change_percent FROM opt
"""

BATCH_SUMMARY_SQL = f"""WITH {OPTIMIZED_BATCH_SQL.strip()}
SELECT upload_id, CAST(count(*) AS BIGINT) AS n, CAST(count(*) FILTER (WHERE change_percent > 0) AS BIGINT) AS improved,
       avg(change_percent) AS mean_change, max(change_percent) AS best_change
FROM opt GROUP BY upload_id
"""

_WORD_SET_SQL = "list_distinct(regexp_extract_all(lower({x}), '[^" + X.WS + "]+'))"

CHANGE_VERDICT_SQL = f"""WITH {OPTIMIZED_BATCH_SQL.strip()},
j AS (
  SELECT *, {_WORD_SET_SQL.replace("{x}", "headline")} AS a, {_WORD_SET_SQL.replace("{x}", "best_headline")} AS b FROM opt
), v AS (
  SELECT *, best_headline <> headline AS changed,
         coalesce(CASE WHEN len(list_distinct(list_concat(a, b))) > 0
                       THEN len(list_intersect(a, b)) / len(list_distinct(list_concat(a, b))) END, 1.0) AS sim
  FROM j
)
SELECT upload_id, line_no,
       CASE WHEN changed AND change_percent > 1 AND sim < 0.8 THEN 'optimized' WHEN changed THEN 'alternative'
            ELSE 'current' END AS verdict,
       CASE WHEN change_percent > 5 THEN 'excellent' WHEN change_percent > 2 THEN 'good'
            WHEN change_percent > 0.5 THEN 'modest' WHEN change_percent > -0.5 THEN 'neutral' ELSE 'worse' END AS tier
FROM v
"""

RANK_HEADLINES_SQL = f"""
WITH usable AS (
  SELECT upload_id, line_no, {_score_sql(_trim_sql("headline"))} AS est_ctr
  FROM headline_batch WHERE headline IS NOT NULL AND {_trim_sql("headline")} <> ''
), r AS (
  SELECT *, count(*) OVER (PARTITION BY upload_id) AS n,
         CAST(row_number() OVER (PARTITION BY upload_id ORDER BY est_ctr DESC, line_no ASC) AS INTEGER) AS rank
  FROM usable
)
SELECT upload_id, line_no, est_ctr, rank,
       CASE WHEN rank = 1 THEN 'winner' WHEN rank = 2 THEN 'runner_up' END AS role
FROM r WHERE n >= 2
"""

_ORIGINALS_SQL = """
originals AS (
  SELECT news_id, arg_min_null(nullif(title, ''), CASE split WHEN 'train' THEN 0 WHEN 'val' THEN 1 ELSE 2 END) AS original
  FROM news WHERE split IN ('train', 'val', 'test') AND trim(news_id) <> '' GROUP BY news_id
)"""

BEST_CANDIDATE_SQL = f"""WITH {CLEANED_SQL.strip()}, {_ORIGINALS_SQL.strip()},
req AS (
  SELECT c.request_id, coalesce(o.original, '') AS original FROM cleaned c LEFT JOIN originals o USING (news_id)
), options AS (
  SELECT request_id, 0 AS pos, original AS text FROM req
  UNION ALL
  SELECT k.request_id, k.pos, k.candidate FROM cands k JOIN req r USING (request_id) WHERE k.candidate <> r.original
), scored AS (
  SELECT *, {_score_sql("text")} AS s, row_number() OVER (PARTITION BY request_id ORDER BY {_score_sql("text")} DESC, pos) AS r
  FROM options
)
SELECT b.request_id, CAST(b.pos AS INTEGER) AS best_pos, b.text AS best, {_score_sql("q.original")} AS original_ctr,
       b.s AS best_ctr, b.s - {_score_sql("q.original")} AS gain,
       (b.s - {_score_sql("q.original")}) / {_score_sql("q.original")} * 100.0 AS gain_percent
FROM scored b JOIN req q USING (request_id) WHERE b.r = 1
"""


def _words_sql(x: str) -> str:
    return "regexp_extract_all(" + x + ", '[^" + X.WS + "]+')"


REWRITE_QUALITY_SQL = f"""WITH {CLEANED_SQL.strip()}, {_ORIGINALS_SQL.strip()},
pairs AS (
  SELECT k.request_id, k.pos, coalesce(o.original, '') AS o, k.candidate AS c
  FROM cands k JOIN cleaned USING (request_id) LEFT JOIN originals o ON o.news_id = cleaned.news_id
  UNION ALL
  SELECT c.request_id, 0, coalesce(o.original, ''), o.original
  FROM cleaned c LEFT JOIN originals o USING (news_id) WHERE len(c.l) = 0
), m AS (
  SELECT request_id, pos, len({_words_sql("o")}) AS ow, len({_words_sql("coalesce(c, '')")}) AS cw,
         len(list_intersect(list_distinct({_words_sql("lower(o)")}), list_distinct({_words_sql("lower(coalesce(c, ''))")})))
           AS shared,
         {ease_sql("coalesce(c, '')")} - {ease_sql("o")} AS d_ease
  FROM pairs
), g AS (
  SELECT *, CASE WHEN ow = 0 AND cw = 0 THEN 0.5 ELSE shared / greatest(ow, cw) END AS sim,
         greatest(0.0, d_ease / 100.0 * 0.01 - abs(cw - ow) * 0.002) AS gain
  FROM m
)
SELECT request_id, CAST(pos AS INTEGER) AS pos, CAST(sim AS DOUBLE) AS sim, d_ease, gain,
       CASE WHEN ow = 0 AND cw = 0 THEN 0.5
            ELSE 0.4 * least(1.0, sim) + 0.3 * least(1.0, greatest(0.0, d_ease / 20.0))
                 + 0.3 * least(1.0, greatest(0.0, gain * 100.0)) END AS quality
FROM g
"""

HEADLINE_TIPS_SQL = f"""WITH {OPTIMIZED_BATCH_SQL.strip()}
SELECT upload_id, line_no,
       CASE WHEN change_percent >= 2 THEN CAST([] AS VARCHAR[])
            ELSE list_slice(list_filter([
              CASE WHEN NOT regexp_matches(headline, '\\p{{Nd}}') THEN 'add_number' END,
              CASE WHEN NOT contains(headline, '?') THEN 'add_question' END,
              CASE WHEN length(headline) > 75 THEN 'shorten' END,
              CASE WHEN len({_words_sql("headline")}) < 6 OR len({_words_sql("headline")}) > 15 THEN 'word_count' END,
              CASE WHEN {ease_sql("headline")} < 50 THEN 'simplify' END,
              CASE WHEN original_ctr < 0.03 THEN 'hook' END,
              CASE WHEN original_ctr < 0.03 THEN 'emotion' END], lambda t: t IS NOT NULL), 1, 3) END AS tips
FROM opt
"""

MEANINGFUL_REWRITES_SQL = f"""WITH {ENGAGEMENT_SQL.strip()},
base AS (SELECT avg(ctr) AS baseline FROM eng WHERE split = 'train'),
{CLEANED_SQL.strip()}, {_ORIGINALS_SQL.strip()},
req AS (
  SELECT c.request_id, coalesce(o.original, '') AS original FROM cleaned c LEFT JOIN originals o USING (news_id)
), sets AS (
  SELECT k.request_id, k.pos, k.candidate, r.original, {_score_sql("k.candidate")} AS s,
         {_WORD_SET_SQL.replace("{x}", "r.original")} AS a, {_WORD_SET_SQL.replace("{x}", "k.candidate")} AS b
  FROM cands k JOIN req r USING (request_id)
), kept AS (
  SELECT request_id, pos, candidate, s,
         row_number() OVER (PARTITION BY request_id ORDER BY s DESC, pos) AS r
  FROM sets, base
  WHERE candidate <> original AND s >= baseline + 0.02
    AND coalesce(CASE WHEN len(list_distinct(list_concat(a, b))) > 0
                      THEN len(list_intersect(a, b)) / len(list_distinct(list_concat(a, b))) END, 1.0) <= 0.7
)
SELECT q.request_id, CAST(coalesce(k.pos, 0) AS INTEGER) AS pos, coalesce(k.candidate, q.original) AS chosen,
       coalesce(k.s, {_score_sql("q.original")}) AS est_ctr
FROM req q LEFT JOIN kept k ON k.request_id = q.request_id AND k.r = 1
"""

# Changed candidates (pos >= 1, differing from the original) with quality and model gain.
REWRITE_ROWS_SQL = f"""
{CLEANED_SQL.strip()}, {_ORIGINALS_SQL.strip()},
pairs1 AS (
  SELECT k.request_id, cleaned.news_id, k.pos, o.original, coalesce(o.original, '') AS o, k.candidate AS c,
         ['comprehensive', 'engagement', 'readability', 'structure'][k.pos] AS strategy
  FROM cands k JOIN cleaned USING (request_id) LEFT JOIN originals o ON o.news_id = cleaned.news_id
  WHERE k.candidate IS DISTINCT FROM o.original
), m1 AS (
  SELECT *, len({_words_sql("o")}) AS ow, len({_words_sql("c")}) AS cw,
         len(list_intersect(list_distinct({_words_sql("lower(o)")}), list_distinct({_words_sql("lower(c)")}))) AS shared,
         {ease_sql("c")} - {ease_sql("o")} AS d_ease,
         {_score_sql("c")} - {_score_sql("o")} AS model_gain
  FROM pairs1
), g1 AS (
  SELECT *, CASE WHEN ow = 0 AND cw = 0 THEN 0.5 ELSE shared / greatest(ow, cw) END AS sim,
         greatest(0.0, d_ease / 100.0 * 0.01 - abs(cw - ow) * 0.002) AS gain
  FROM m1
), rewrites AS (
  SELECT *, CASE WHEN ow = 0 AND cw = 0 THEN 0.5
                 ELSE 0.4 * least(1.0, sim) + 0.3 * least(1.0, greatest(0.0, d_ease / 20.0))
                      + 0.3 * least(1.0, greatest(0.0, gain * 100.0)) END AS quality
  FROM g1
)"""

REWRITE_SUMMARY_SQL = f"""WITH {REWRITE_ROWS_SQL.strip()},
top AS (SELECT strategy FROM rewrites ORDER BY model_gain DESC, request_id ASC, pos ASC LIMIT 1)
SELECT CAST(count(*) AS BIGINT) AS n, CAST(count(DISTINCT request_id) AS BIGINT) AS originals,
       CAST(count(DISTINCT strategy) AS BIGINT) AS strategies, avg(quality) AS mean_quality, avg(d_ease) AS mean_d_ease,
       avg(gain) AS mean_gain, avg(model_gain) AS mean_model_gain, avg(CAST(sim >= 0.85 AS DOUBLE)) AS similar_share,
       CAST(count(*) FILTER (WHERE model_gain > 0) AS BIGINT) AS gains,
       CAST(count(*) FILTER (WHERE model_gain < 0) AS BIGINT) AS losses, max(model_gain) AS best_gain,
       (SELECT strategy FROM top) AS best_strategy
FROM rewrites
"""

STRATEGY_PERFORMANCE_SQL = f"""WITH {REWRITE_ROWS_SQL.strip()}
SELECT strategy, CAST(count(*) AS BIGINT) AS n, avg(quality) AS mean_quality, avg(d_ease) AS mean_d_ease,
       avg(model_gain) AS mean_model_gain
FROM rewrites GROUP BY strategy
"""

TOP_REWRITES_SQL = f"""WITH {REWRITE_ROWS_SQL.strip()},
top AS (SELECT * FROM rewrites ORDER BY model_gain DESC, request_id ASC, pos ASC LIMIT 2)
SELECT CAST(row_number() OVER (ORDER BY model_gain DESC, request_id ASC, pos ASC) AS INTEGER) AS rank, request_id,
       strategy, coalesce(original, 'Unknown') AS original, c AS candidate, model_gain
FROM top
"""

VARIANT_ROWS_SQL = f"""WITH {ENGAGEMENT_SQL.strip()}, {REWRITE_ROWS_SQL.strip()},
latest AS (SELECT news_id, strategy, arg_max(c, request_id) AS title FROM rewrites GROUP BY news_id, strategy),
inherited AS (
  SELECT news_id, arg_min_null(abstract, CASE split WHEN 'train' THEN 0 WHEN 'val' THEN 1 ELSE 2 END) AS abstract,
         arg_min_null(ctr, CASE split WHEN 'train' THEN 0 WHEN 'val' THEN 1 ELSE 2 END) AS ctr,
         arg_min_null(high_engagement, CASE split WHEN 'train' THEN 0 WHEN 'val' THEN 1 ELSE 2 END) AS high_engagement
  FROM eng GROUP BY news_id
)
SELECT l.news_id || '_rewrite_' || l.strategy AS news_id, 'rewrite_variant' AS dataset, l.title, i.abstract, i.ctr,
       i.high_engagement
FROM latest l LEFT JOIN inherited i USING (news_id)
"""

OPTIMIZE_WORST_SQL = f"""WITH {ENGAGEMENT_SQL.strip()},
worst AS (SELECT news_id FROM eng WHERE split = 'train' ORDER BY ctr ASC, news_id ASC LIMIT 10),
{CLEANED_SQL.strip()}, {_ORIGINALS_SQL.strip()},
req AS (
  SELECT c.request_id, c.news_id, coalesce(o.original, '') AS original
  FROM cleaned c JOIN candidate_responses r USING (request_id) LEFT JOIN originals o ON o.news_id = c.news_id
  WHERE r.layer = 1 AND c.news_id IN (SELECT news_id FROM worst)
), options AS (
  SELECT request_id, 0 AS pos, original AS text FROM req
  UNION ALL
  SELECT k.request_id, k.pos, k.candidate FROM cands k JOIN req r USING (request_id) WHERE k.candidate <> r.original
), scored AS (
  SELECT *, {_score_sql("text")} AS s, row_number() OVER (PARTITION BY request_id ORDER BY {_score_sql("text")} DESC, pos) AS r
  FROM options
)
SELECT q.news_id, b.request_id, b.text AS best, {_score_sql("q.original")} AS original_ctr, b.s AS best_ctr
FROM scored b JOIN req q USING (request_id) WHERE b.r = 1
"""
