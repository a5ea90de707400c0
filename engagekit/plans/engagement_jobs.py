"""Jobs over the impression log and the catalogue: ingestion, per-article CTR,
the labelled engagement table and per-article features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.operators import engagement as eng
from engagekit.operators import features as feat
from engagekit.operators import headline_tests
from engagekit.operators import impressions as imp
from engagekit.plans.common import engagement, stored_tokens, table
from engagekit.session import new_output_path
from engagekit.functions.text import WS
from engagekit.sources import catalog


def ingest_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the catalogue and store one clean row per (split, news_id), partitioned by split.

    Rows with an unknown split or a null or blank id are stored aside in
    ``<path>/rejected``.
    """
    news = table(spark, data_dir, "news")
    clean = catalog.ingest_news(news)
    path = new_output_path(spark, "news")
    clean.write.mode("overwrite").partitionBy("split").parquet(f"{path}/catalogue")
    catalog.rejected_news(news).write.mode("overwrite").parquet(f"{path}/rejected")
    stored = spark.read.parquet(f"{path}/catalogue")
    return stored.select(*[c for c in clean.columns])


def ingest_behaviors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the impression log: one row per impression with parsed time and token counts.

    Bad tokens are written aside with their impression_id and place; the log is
    stored partitioned by split.  Rows whose time does not parse are kept and
    flagged (``time_unparsable``) in the stored table.
    """
    behaviors = table(spark, data_dir, "behaviors")
    validated = imp.validate_impressions(behaviors)
    base = new_output_path(spark, "behaviors")
    validated.write.mode("overwrite").partitionBy("split").parquet(f"{base}/log")
    stored = spark.read.parquet(f"{base}/log")
    bad = imp.set_aside_tokens(imp.split_tokens(stored.where("n_bad > 0")))
    bad.write.mode("overwrite").parquet(f"{base}/bad_tokens")
    return stored.select("impression_id", "user_id", "ts", "split", "history", "n_tokens", "n_bad")


def explode_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per valid shown article with its click flag and parsed time.

    The invalid tokens are stored aside with their impression_id and pos.
    """
    tokens = stored_tokens(spark, data_dir)
    imp.set_aside_tokens(tokens).write.mode("overwrite").parquet(new_output_path(spark, "bad_tokens"))
    return imp.shown_articles(tokens)


def article_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks, impressions, first sighting and CTR per article of train and val."""
    shown = imp.explode_impressions(table(spark, data_dir, "behaviors"))
    return imp.article_ctr(shown)


def article_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions and first sighting per article of the unlabelled test split."""
    shown = imp.explode_impressions(table(spark, data_dir, "behaviors"))
    return imp.article_exposure(shown)


def engagement_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """When readers click: page views, impressions, clicks and CTR per weekday and hour."""
    return imp.engagement_by_hour(table(spark, data_dir, "behaviors"))


def ab_winner(spark: SparkSession, data_dir: str, min_impressions: int = 100) -> DataFrame:
    """The winning headline of every test whose variants all have at least ``min_impressions``."""
    return headline_tests.pick_winners(_tested_variants(spark, data_dir), min_impressions)


def _tested_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    variants, assignments = table(spark, data_dir, "headline_variants"), table(spark, data_dir, "variant_assignments")
    shown = imp.shown_among(table(spark, data_dir, "behaviors"), headline_tests.assigned_articles(variants, assignments))
    return headline_tests.variant_ctr(variants, assignments, shown)


def tested_trait_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """The CTR lift of nine headline traits, measured between headlines of the same article."""
    return headline_tests.trait_lift(_tested_variants(spark, data_dir))


def build_engagement_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled per-article engagement table, written partitioned by split.

    Each run writes a fresh table (a rerun replaces, never appends), with the
    set-aside bad tokens and their counts beside it.
    """
    tokens = stored_tokens(spark, data_dir)
    e = engagement(spark, data_dir)
    cols = [
        "split", "news_id", "category", "title", "abstract", "total_clicks",
        "total_impressions", "first_seen", "ctr", "high_engagement", "needs_rewrite",
    ]
    path = new_output_path(spark, "engagement_table")
    e.table.select(*cols).write.mode("overwrite").partitionBy("split").parquet(f"{path}/table")
    # Tokens that could not be read are stored aside with their counts per kind.
    imp.set_aside_tokens(tokens).write.mode("overwrite").parquet(f"{path}/bad_tokens")
    spark.read.parquet(f"{path}/bad_tokens").withColumn("kind", imp.bad_token_kind(F.col("token"))).groupBy(
        "split", "kind"
    ).agg(F.count(F.lit(1)).alias("tokens")).write.mode("overwrite").json(f"{path}/bad_token_counts")
    return spark.read.parquet(f"{path}/table").select(*cols)


def engagement_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    e = engagement(spark, data_dir)
    return e.table.select(
        "split", "news_id", "ctr", F.lit(e.train_median).cast("double").alias("train_median"), "high_engagement", "needs_rewrite"
    )


def ctr_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    e = engagement(spark, data_dir)
    return e.table.select("split", "news_id", *[c.alias(n) for n, c in eng.ctr_gap_columns(e.train_median).items()])


def temporal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    e = engagement(spark, data_dir)
    return e.table.select("split", "news_id", *[c.alias(n) for n, c in feat.temporal_columns(F.col("first_seen")).items()])


def _catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.ingest_news(table(spark, data_dir, "news"))


def text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    news = _catalogue(spark, data_dir)
    cols = feat.text_length_columns(F.col("title"), F.col("abstract"))
    return news.select("split", "news_id", *[c.alias(n) for n, c in cols.items()])


def reading_ease(spark: SparkSession, data_dir: str) -> DataFrame:
    news = _catalogue(spark, data_dir)
    cols = feat.ease_columns(F.col("title"), F.col("abstract"))
    return news.select("split", "news_id", *[c.alias(n) for n, c in cols.items()])


def headline_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    news = _catalogue(spark, data_dir)
    return news.select("split", "news_id", *[c.alias(n) for n, c in feat.flag_columns(F.col("title")).items()])


def word_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    news = _catalogue(spark, data_dir)
    return news.select("split", "news_id", *[c.alias(n) for n, c in feat.shape_columns(F.col("title")).items()])


def editorial_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = feat.with_text_features(_catalogue(spark, data_dir))
    return rows.select("split", "news_id", *feat.EDITORIAL_FLAGS)


def editorial_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = feat.with_text_features(_catalogue(spark, data_dir))
    return rows.select("split", "news_id", "editorial_readability_score", "editorial_headline_score", "editorial_total_score")


def encode_category(spark: SparkSession, data_dir: str) -> DataFrame:
    news = _catalogue(spark, data_dir)
    codes = feat.training_categories(news)
    return feat.encode_category(news, codes).select("split", "news_id", "category", "category_code")


def category_crosses(spark: SparkSession, data_dir: str) -> DataFrame:
    news = _catalogue(spark, data_dir)
    rows = feat.encode_category(feat.with_text_features(news), feat.training_categories(news))
    return rows.select("split", "news_id", *[c.alias(n) for n, c in feat.category_cross_columns().items()])


def sample_rows(spark: SparkSession, data_dir: str, n: int = 5000, seed: int = 42) -> DataFrame:
    """A seeded sample of exactly min(n, count) training articles.

    Each article gets a hash of (seed, news_id); the n smallest are taken.  The
    choice depends only on the seed and the ids, never on partitioning, and the
    top-n is a bounded ``TakeOrderedAndProject``.
    """
    train = engagement(spark, data_dir).table.where(F.col("split") == "train")
    draw = F.xxhash64(F.lit(seed), F.col("news_id"))
    picked = train.orderBy(draw, F.col("news_id")).limit(n)
    return picked.select(
        "news_id", "ctr", "total_impressions", F.log10(F.col("total_impressions").cast("double")).alias("log_impressions")
    )


# ---------------------------------------------------------------- SQL restatements (DuckDB)
# DuckDB restatements over the raw tables (registered as views by name), used
# by the tests to check the jobs above.

_LABELLED_TOKENS_SQL = r"""
WITH b AS (
  SELECT impression_id, any_value(split) AS split, any_value(time) AS time, any_value(impressions) AS impressions
  FROM behaviors GROUP BY impression_id
), t AS (
  SELECT split, try_strptime(time, '%m/%d/%Y %I:%M:%S %p') AS ts,
         unnest(regexp_extract_all(coalesce(impressions, ''), '\S+')) AS token
  FROM b
)"""

ARTICLE_CTR_SQL = _LABELLED_TOKENS_SQL + r"""
, v AS (
  SELECT split, ts, regexp_extract(token, '^(.+)-([01])$', 1) AS news_id,
         CAST(regexp_extract(token, '^(.+)-([01])$', 2) AS INTEGER) AS clicked
  FROM t WHERE split IN ('train', 'val') AND regexp_full_match(token, '^(.+)-([01])$')
)
SELECT split, news_id, CAST(sum(clicked) AS BIGINT) AS total_clicks, CAST(count(*) AS BIGINT) AS total_impressions,
       min(ts) AS first_seen, sum(clicked) / count(*) AS ctr
FROM v GROUP BY split, news_id
"""

AB_WINNER_SQL = r"""
WITH b AS (
  SELECT impression_id, any_value(split) AS split, any_value(impressions) AS impressions FROM behaviors GROUP BY impression_id
), t AS (
  SELECT impression_id, unnest(regexp_extract_all(coalesce(impressions, ''), '\S+')) AS token
  FROM b WHERE split IN ('train', 'val')
), v AS (
  SELECT impression_id, regexp_extract(token, '^(.+)-([01])$', 1) AS news_id, max(token LIKE '%-1') AS clicked
  FROM t WHERE regexp_full_match(token, '^(.+)-([01])$') GROUP BY ALL
), c AS (
  SELECT h.test_id, h.variant_id, any_value(h.news_id) AS news_id, any_value(h.headline) AS headline,
         count(v.impression_id) AS n, count(*) FILTER (WHERE v.clicked) / nullif(count(v.impression_id), 0) AS ctr
  FROM headline_variants h
  LEFT JOIN (SELECT DISTINCT * FROM variant_assignments) a USING (variant_id)
  LEFT JOIN v ON v.impression_id = a.impression_id AND v.news_id = h.news_id
  GROUP BY h.test_id, h.variant_id
), r AS (
  SELECT *, row_number() OVER (PARTITION BY test_id ORDER BY ctr DESC NULLS LAST, variant_id) AS place,
         min(n) OVER (PARTITION BY test_id) AS least_n, count(*) OVER (PARTITION BY test_id) AS variants
  FROM c
)
SELECT test_id, news_id, variants AS n_variants, least_n AS least_impressions, least_n >= 100 AS ready,
       CASE WHEN least_n >= 100 THEN variant_id END AS winner_id, CASE WHEN least_n >= 100 THEN headline END AS winner,
       CASE WHEN least_n >= 100 THEN ctr END AS winner_ctr
FROM r WHERE place = 1
"""

ENGAGEMENT_BY_HOUR_SQL = r"""
WITH b AS (
  SELECT impression_id, any_value(split) AS split,
         try_strptime(any_value(time), '%m/%d/%Y %I:%M:%S %p') AS ts, any_value(impressions) AS impressions
  FROM behaviors GROUP BY impression_id
), t AS (
  SELECT impression_id, split, ts, unnest(regexp_extract_all(coalesce(impressions, ''), '\S+')) AS token
  FROM b WHERE split IN ('train', 'val')
)
SELECT split, CAST(isodow(ts) - 1 AS INTEGER) AS day_of_week, CAST(hour(ts) AS INTEGER) AS hour,
       count(DISTINCT impression_id) AS page_views, count(*) AS impressions,
       count(*) FILTER (WHERE token LIKE '%-1') AS clicks,
       count(*) FILTER (WHERE token LIKE '%-1') / count(*) AS ctr
FROM t WHERE regexp_full_match(token, '^(.+)-([01])$')
GROUP BY ALL
"""

ARTICLE_EXPOSURE_SQL = _LABELLED_TOKENS_SQL + r"""
SELECT split, token AS news_id, CAST(0 AS BIGINT) AS total_clicks, CAST(count(*) AS BIGINT) AS total_impressions,
       min(ts) AS first_seen, CAST(NULL AS DOUBLE) AS ctr
FROM t WHERE split = 'test' GROUP BY split, token
"""

HEADLINE_FLAGS_SQL = r"""
SELECT split, news_id,
  CAST(coalesce(contains(title, '?'), false) AS INTEGER) AS has_question,
  CAST(coalesce(contains(title, '!'), false) AS INTEGER) AS has_exclamation,
  CAST(coalesce(regexp_matches(title, '\p{Nd}'), false) AS INTEGER) AS has_number,
  CAST(coalesce(contains(title, ':'), false) AS INTEGER) AS has_colon,
  CAST(coalesce(regexp_matches(title, '["'']'), false) AS INTEGER) AS has_quotes,
  CAST(coalesce(regexp_matches(title, '[-–—]'), false) AS INTEGER) AS has_dash
FROM (SELECT split, news_id, any_value(title) AS title FROM news
      WHERE split IN ('train', 'val', 'test') AND trim(news_id) <> '' GROUP BY split, news_id)
"""


# The same results written as plain SQL over the raw tables, used by the tests
# to check the Spark plans.  They share two CTE chains: the catalogue with its
# text features, and the labelled engagement table.

# Unicode White_Space as a character-class body (the same text in RE2 and Java syntax).
_WS_SQL = WS


def ease_sql(text: str) -> str:
    """Flesch reading ease of a non-null text expression, with list lambdas."""
    words = f"list_filter(regexp_extract_all({text}, '[^{_WS_SQL}]+'), lambda w: regexp_matches(w, '[\\p{{L}}\\p{{Nd}}]'))"
    sentences = (
        f"greatest(len(list_filter(regexp_split_to_array({text}, '[.!?]+'), "
        f"lambda p: regexp_matches(p, '[\\p{{L}}\\p{{Nd}}]'))), 1)"
    )
    syllables = (
        f"list_sum(list_transform({words}, lambda w: greatest(len(regexp_extract_all(w, '[aeiouyAEIOUY]+')) - "
        f"CASE WHEN regexp_matches(w, '[eE][^\\p{{L}}]*$') AND len(regexp_extract_all(w, '[aeiouyAEIOUY]+')) >= 2 "
        f"THEN 1 ELSE 0 END, 1)))"
    )
    return (
        f"CASE WHEN len({words}) > 0 THEN 206.835 - 1.015 * len({words}) / {sentences} "
        f"- 84.6 * {syllables} / len({words}) ELSE 0.0 END"
    )


# One clean row per (split, news_id) with the text features of title and abstract.
CATALOGUE_FEATURES_SQL = rf"""
cat AS (
  SELECT split, news_id, any_value(category) AS category,
         any_value(nullif(title, '')) AS title, any_value(nullif(abstract, '')) AS abstract
  FROM news WHERE split IN ('train', 'val', 'test') AND trim(news_id) <> '' GROUP BY split, news_id
), txt AS (
  SELECT *, coalesce(title, '') AS t, coalesce(abstract, '') AS a FROM cat
), feats AS (
  SELECT split, news_id, category, title, abstract,
    CAST(length(t) AS INTEGER) AS title_length,
    CAST(len(regexp_extract_all(t, '[^{_WS_SQL}]+')) AS INTEGER) AS title_word_count,
    CAST(length(a) AS INTEGER) AS abstract_length,
    CAST(len(regexp_extract_all(a, '[^{_WS_SQL}]+')) AS INTEGER) AS abstract_word_count,
    CAST(length(a) > 0 AS INTEGER) AS has_abstract,
    length(t) / (length(a) + 1) AS title_abstract_ratio,
    CAST(contains(t, '?') AS INTEGER) AS has_question,
    CAST(contains(t, '!') AS INTEGER) AS has_exclamation,
    CAST(regexp_matches(t, '\p{{Nd}}') AS INTEGER) AS has_number,
    CAST(contains(t, ':') AS INTEGER) AS has_colon,
    CAST(regexp_matches(t, '["'']') AS INTEGER) AS has_quotes,
    CAST(regexp_matches(t, '[-–—]') AS INTEGER) AS has_dash,
    {ease_sql("t")} AS title_reading_ease,
    {ease_sql("a")} AS abstract_reading_ease,
    CASE WHEN length(t) > 0 THEN len(regexp_extract_all(t, '\p{{Lu}}')) / length(t) ELSE 0.0 END AS title_upper_ratio,
    CAST(len(list_filter(regexp_extract_all(t, '[\p{{L}}\p{{N}}_]+'), lambda w: regexp_full_match(w, '[A-Z]{{2,}}')))
         AS INTEGER) AS title_caps_words,
    CASE WHEN len(regexp_extract_all(t, '[^{_WS_SQL}]+')) > 0
         THEN (length(t) - len(regexp_extract_all(t, '[{_WS_SQL}]'))) / len(regexp_extract_all(t, '[^{_WS_SQL}]+'))
         ELSE 0.0 END AS avg_word_length
  FROM txt
), feats2 AS (
  SELECT *,
    CAST(title_reading_ease < 60 AS INTEGER) AS needs_readability_improvement,
    CAST(title_word_count < 8 OR title_word_count > 12 AS INTEGER) AS suboptimal_word_count,
    CAST(title_length > 75 AS INTEGER) AS too_long_title,
    least(1.0, greatest(0.0, title_reading_ease / 100)) * 0.3 AS editorial_readability_score,
    (has_question + has_number + has_colon) / 3 * 0.2 AS editorial_headline_score
  FROM feats
)"""

# The labelled engagement table ``eng`` (one row per shown catalogue article and split).
ENGAGEMENT_SQL = rf"""
b AS (
  SELECT impression_id, any_value(split) AS split, any_value(time) AS time, any_value(impressions) AS impressions
  FROM behaviors GROUP BY impression_id
), tok AS (
  SELECT split, try_strptime(time, '%m/%d/%Y %I:%M:%S %p') AS ts,
         unnest(regexp_extract_all(coalesce(impressions, ''), '\S+')) AS token
  FROM b
), shown AS (
  SELECT split, ts, regexp_extract(token, '^(.+)-([01])$', 1) AS news_id,
         CAST(regexp_extract(token, '^(.+)-([01])$', 2) AS INTEGER) AS clicked
  FROM tok WHERE split IN ('train', 'val') AND regexp_full_match(token, '^(.+)-([01])$')
  UNION ALL
  SELECT split, ts, token AS news_id, CAST(NULL AS INTEGER) AS clicked FROM tok WHERE split = 'test'
), per_article AS (
  SELECT split, news_id, CAST(coalesce(sum(clicked), 0) AS BIGINT) AS total_clicks,
         CAST(count(*) AS BIGINT) AS total_impressions, min(ts) AS first_seen,
         CASE WHEN split IN ('train', 'val') THEN coalesce(sum(clicked), 0) / count(*) END AS ctr
  FROM shown GROUP BY split, news_id
), {CATALOGUE_FEATURES_SQL.strip()},
eng0 AS (
  SELECT f.split, f.news_id, CASE WHEN f.category IS NULL OR f.category = 'nan' THEN 'unknown' ELSE f.category END AS category,
         f.title, f.abstract, p.total_clicks, p.total_impressions, p.first_seen, p.ctr,
         f.* EXCLUDE (split, news_id, category, title, abstract)
  FROM per_article p JOIN feats2 f USING (split, news_id)
), med AS (
  SELECT median(ctr) AS train_median FROM eng0 WHERE split = 'train'
), eng AS (
  SELECT eng0.*, med.train_median,
         CASE WHEN ctr IS NOT NULL THEN CAST(ctr >= 0.05 AS INTEGER) END AS high_engagement,
         CASE WHEN ctr IS NOT NULL THEN CAST(ctr < med.train_median AS INTEGER) END AS needs_rewrite
  FROM eng0 CROSS JOIN med
)"""

BUILD_ENGAGEMENT_TABLE_SQL = f"""WITH {ENGAGEMENT_SQL.strip()}
SELECT split, news_id, category, title, abstract, total_clicks, total_impressions, first_seen, ctr,
       high_engagement, needs_rewrite
FROM eng
"""

ENGAGEMENT_LABELS_SQL = f"""WITH {ENGAGEMENT_SQL.strip()}
SELECT split, news_id, ctr, train_median, high_engagement, needs_rewrite FROM eng
"""

CTR_GAP_SQL = f"""WITH {ENGAGEMENT_SQL.strip()}
SELECT split, news_id,
       CASE WHEN ctr IS NULL THEN 0.05 ELSE greatest(0.0, 0.05 - (ctr - train_median)) END AS ctr_gain_potential,
       CASE WHEN ctr IS NULL THEN 0 ELSE CAST(ctr < train_median AS INTEGER) END AS below_median_ctr
FROM eng
"""

TEXT_LENGTHS_SQL = f"""WITH {CATALOGUE_FEATURES_SQL.strip()}
SELECT split, news_id, title_length, title_word_count, abstract_length, abstract_word_count, has_abstract,
       title_abstract_ratio
FROM feats2
"""

READING_EASE_SQL = f"""WITH {CATALOGUE_FEATURES_SQL.strip()}
SELECT split, news_id, title_reading_ease, abstract_reading_ease FROM feats2
"""

EDITORIAL_FLAGS_SQL = f"""WITH {CATALOGUE_FEATURES_SQL.strip()}
SELECT split, news_id, needs_readability_improvement, suboptimal_word_count, too_long_title FROM feats2
"""

EDITORIAL_SCORES_SQL = f"""WITH {CATALOGUE_FEATURES_SQL.strip()}
SELECT split, news_id, editorial_readability_score, editorial_headline_score,
       editorial_readability_score + editorial_headline_score AS editorial_total_score
FROM feats2
"""

INGEST_NEWS_SQL = r"""
SELECT news_id, split, any_value(nullif(category, '')) AS category, any_value(nullif(subcategory, '')) AS subcategory,
       any_value(nullif(title, '')) AS title, any_value(nullif(abstract, '')) AS abstract, any_value(nullif(url, '')) AS url,
       any_value(nullif(title_entities, '')) AS title_entities, any_value(nullif(abstract_entities, '')) AS abstract_entities
FROM news WHERE split IN ('train', 'val', 'test') AND news_id IS NOT NULL AND trim(news_id) <> ''
GROUP BY split, news_id
"""

EXPLODE_IMPRESSIONS_SQL = rf"""
WITH b AS (
  SELECT impression_id, any_value(split) AS split, any_value(time) AS time, any_value(impressions) AS impressions
  FROM behaviors GROUP BY impression_id
), toks AS (
  SELECT impression_id, split, try_strptime(time, '%m/%d/%Y %I:%M:%S %p') AS ts,
         regexp_extract_all(coalesce(impressions, ''), '[^{_WS_SQL}]+') AS l
  FROM b
), tok AS (
  SELECT impression_id, split, ts, unnest(l) AS token, unnest(generate_series(0, len(l) - 1)) AS pos FROM toks
)
SELECT impression_id, CAST(pos AS INTEGER) AS pos, split,
       CASE WHEN split IN ('train', 'val') THEN regexp_extract(token, '^(.+)-([01])$', 1) ELSE token END AS news_id,
       CASE WHEN split IN ('train', 'val') THEN CAST(regexp_extract(token, '^(.+)-([01])$', 2) AS INTEGER) END AS clicked,
       ts
FROM tok WHERE split NOT IN ('train', 'val') OR regexp_full_match(token, '^(.+)-([01])$')
"""

TEMPORAL_FEATURES_SQL = f"""WITH {ENGAGEMENT_SQL.strip()}
SELECT split, news_id, CAST(hour(first_seen) AS INTEGER) AS hour, CAST(isodow(first_seen) - 1 AS INTEGER) AS day_of_week,
       CAST(month(first_seen) AS INTEGER) AS month, CAST(day(first_seen) AS INTEGER) AS day_of_month,
       CAST(isodow(first_seen) >= 6 AS INTEGER) AS is_weekend, CAST(floor(hour(first_seen) / 6) AS INTEGER) AS time_of_day
FROM eng
"""

# Category codes: place among the sorted distinct cleaned training categories.
_CATEGORY_CODES_SQL = """
clean AS (
  SELECT f.*, CASE WHEN category IS NULL OR category = 'nan' THEN 'unknown' ELSE category END AS cat_clean FROM feats2 f
), codes AS (
  SELECT cat_clean, CAST(row_number() OVER (ORDER BY cat_clean) - 1 AS INTEGER) AS code
  FROM (SELECT DISTINCT cat_clean FROM clean WHERE split = 'train')
), coded AS (
  SELECT clean.*, coalesce(codes.code, (SELECT code FROM codes WHERE cat_clean = 'unknown'), 0) AS category_code
  FROM clean LEFT JOIN codes USING (cat_clean)
)"""

ENCODE_CATEGORY_SQL = f"""WITH {CATALOGUE_FEATURES_SQL.strip()}, {_CATEGORY_CODES_SQL.strip()}
SELECT split, news_id, cat_clean AS category, category_code FROM coded
"""

CATEGORY_CROSSES_SQL = f"""WITH {CATALOGUE_FEATURES_SQL.strip()}, {_CATEGORY_CODES_SQL.strip()}
SELECT split, news_id, CAST(title_length * category_code AS BIGINT) AS length_x_category,
       CAST(has_colon * category_code AS BIGINT) AS colon_x_category,
       CAST(title_word_count * category_code AS BIGINT) AS words_x_category,
       CAST(has_quotes * category_code AS BIGINT) AS quotes_x_category,
       CAST(has_question + has_exclamation + has_number + has_colon + has_quotes AS INTEGER) AS title_features_combined
FROM coded
"""


def bad_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shown-list tokens set aside by ingestion, counted per split and kind of defect."""
    return imp.bad_token_counts(table(spark, data_dir, "behaviors"))


BAD_TOKEN_COUNTS_SQL = rf"""
WITH b AS (
  SELECT impression_id, any_value(split) AS split, any_value(impressions) AS impressions
  FROM behaviors GROUP BY impression_id
), tok AS (
  SELECT impression_id, split, unnest(regexp_extract_all(coalesce(impressions, ''), '[^{_WS_SQL}]+')) AS token FROM b
), bad AS (
  SELECT impression_id, split,
         CASE WHEN regexp_full_match(token, '-[^-]*') THEN 'missing_id'
              WHEN ends_with(token, '-') THEN 'missing_label'
              WHEN NOT contains(token, '-') THEN 'bare_id'
              ELSE 'bad_label' END AS kind
  FROM tok WHERE split IN ('train', 'val') AND NOT regexp_full_match(token, '(.+)-([01])')
)
SELECT split, kind, CAST(count(*) AS BIGINT) AS tokens, CAST(count(DISTINCT impression_id) AS BIGINT) AS impressions
FROM bad GROUP BY split, kind
"""

WORD_SHAPE_SQL = f"""WITH {CATALOGUE_FEATURES_SQL.strip()}
SELECT split, news_id, title_upper_ratio, title_caps_words, avg_word_length FROM feats2
"""
