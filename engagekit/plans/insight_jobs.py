"""Insight reports over the training articles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.operators import insights as ins
from engagekit.plans.common import article_features, train_features
from engagekit.functions.text import WS
from engagekit.plans.engagement_jobs import ENGAGEMENT_SQL


def feature_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean training CTR with and without each of ten headline traits, and the lift."""
    return ins.feature_lift(train_features(spark, data_dir))


def baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ins.baseline_metrics(train_features(spark, data_dir))


def editorial_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    return ins.editorial_strategies(train_features(spark, data_dir))


def range_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return ins.range_performance(train_features(spark, data_dir))


def optimal_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ins.optimal_specs(ins.range_performance(train_features(spark, data_dir)))


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return ins.category_performance(train_features(spark, data_dir))


def category_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    return ins.category_engagement(train_features(spark, data_dir))


def high_performers(spark: SparkSession, data_dir: str) -> DataFrame:
    return ins.high_performers(train_features(spark, data_dir))


def editorial_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    return ins.editorial_effectiveness(train_features(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return ins.correlation_matrix(train_features(spark, data_dir))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, _ = article_features(spark, data_dir)
    return ins.class_balance(rows.where(F.col("split").isin("train", "val")))


def flag_rates_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return ins.flag_rates_by_class(train_features(spark, data_dir))


def ctr_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    return ins.equal_width_histogram(train_features(spark, data_dir), "ctr", bins)


def feature_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histograms of CTR and headline measures by split, and of editorial scores by engagement class."""
    rows, _ = article_features(spark, data_dir)
    return ins.feature_distributions(rows)


def ctr_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return ins.ctr_box_stats(train_features(spark, data_dir))


def readability_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return ins.readability_bands(train_features(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts of the nine catalogue columns as stored, repeats included."""
    from engagekit.plans.common import table

    return ins.null_profile(table(spark, data_dir, "news"))


def top_features(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    return ins.top_features(ins.feature_lift(train_features(spark, data_dir)), k)


# Features whose correlation with the label is reported.
CORRELATED_FEATURES = [
    "title_length", "title_word_count", "abstract_length", "abstract_word_count", "has_abstract",
    "title_abstract_ratio", "has_question", "has_exclamation", "has_number", "has_colon", "has_quotes",
    "has_dash", "title_upper_ratio", "title_caps_words", "avg_word_length", "title_reading_ease",
    "abstract_reading_ease", "needs_readability_improvement", "suboptimal_word_count", "too_long_title",
    "editorial_readability_score", "editorial_headline_score", "editorial_total_score",
]


def top_correlations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return ins.top_correlations(train_features(spark, data_dir), "high_engagement", CORRELATED_FEATURES, k)


def low_performers(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    from engagekit.plans.common import engagement

    e = engagement(spark, data_dir)
    train = e.table.where(F.col("split") == "train")
    below = train.where(F.col("ctr") < F.lit(e.train_median))
    return below.orderBy(F.asc("ctr"), F.asc("news_id")).limit(n).select("news_id", "title", "category", "ctr")


def proven_starters(spark: SparkSession, data_dir: str) -> DataFrame:
    top = ins.high_performers(train_features(spark, data_dir))
    return ins.proven_starters(top.select(F.explode("top_titles").alias("title")))


def trigger_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    top = ins.top_features(ins.feature_lift(train_features(spark, data_dir)))
    return ins.trigger_groups(top)


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    from engagekit.operators.ordering import exact_quantiles

    rows, _ = article_features(spark, data_dir)
    stats = rows.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_articles"),
        F.avg(F.col("high_engagement").cast("double")).alias("positive_rate"),
        F.avg(F.col("needs_rewrite").cast("double")).alias("rewrite_rate"),
        F.avg("ctr").alias("mean_ctr"),
        F.countDistinct("category").alias("n_categories"),
    )
    medians = exact_quantiles(rows, "ctr", [0.5], ["split"]).withColumnRenamed("q_0", "median_ctr")
    return stats.join(medians, "split", "left").select(
        "split", F.col("n_articles").cast("long"), "positive_rate", "rewrite_rate", "mean_ctr", "median_ctr",
        F.col("n_categories").cast("long"),
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    train = train_features(spark, data_dir)
    counts = train.agg(
        F.count_if(F.col("high_engagement") == 0).alias("negatives"), F.count_if(F.col("high_engagement") == 1).alias("positives")
    )
    return counts.select(
        F.col("negatives").cast("long"),
        F.col("positives").cast("long"),
        F.when(F.col("positives") > 0, F.col("negatives") / F.col("positives")).alias("pos_weight"),
    )


def variance_filter(spark: SparkSession, data_dir: str, floor: float = 0.0) -> DataFrame:
    train = train_features(spark, data_dir)
    wide = train.agg(*[F.var_samp(F.col(f).cast("double")).alias(f"{f}__variance") for f in CORRELATED_FEATURES])
    rows = ins._stack(wide, CORRELATED_FEATURES, ["variance"])
    return rows.select("feature", "variance", F.coalesce(F.col("variance") > F.lit(floor), F.lit(False)).alias("kept"))


def _report(spark: SparkSession, data_dir: str) -> DataFrame:
    from engagekit.plans.common import engagement
    from engagekit.session import materialize

    e = engagement(spark, data_dir)
    # Every section reads the training feature rows; they are written once so
    # the text features are computed once, not once per section.
    train = materialize(train_features(spark, data_dir), "train_features")
    return ins.insights_report(train, e.train_median)


def generate_insights_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nested insights report of the training articles, one row, checked for required sections."""
    report = _report(spark, data_dir)
    missing = ins.missing_sections(report)
    if missing:
        raise ValueError(f"insights report lacks {missing}")
    return report


def export_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report as one JSON document to the shared folder and read it back, as the rewriter does."""
    from engagekit.session import new_output_path
    from engagekit.sources.reports import read_insights, write_insights

    path = new_output_path(spark, "insights")
    schema = write_insights(_report(spark, data_dir), path)
    return read_insights(spark, path, schema)


# ---------------------------------------------------------------- SQL restatements (DuckDB)

_LIFT_FLAGS = ", ".join(ins.LIFT_FEATURES)

FEATURE_LIFT_SQL = f"""WITH {ENGAGEMENT_SQL.strip()},
flags AS (
  UNPIVOT (SELECT news_id, ctr, {_LIFT_FLAGS} FROM eng WHERE split = 'train')
  ON {_LIFT_FLAGS} INTO NAME feature VALUE flag
), lift AS (
  SELECT feature, avg(ctr) FILTER (WHERE flag = 1) AS w, avg(ctr) FILTER (WHERE flag = 0) AS wo,
         CAST(count(*) FILTER (WHERE flag = 1) AS BIGINT) AS nw, CAST(count(*) FILTER (WHERE flag = 0) AS BIGINT) AS nwo
  FROM flags GROUP BY feature
)
SELECT feature, w AS with_feature_ctr, wo AS without_feature_ctr,
       CASE WHEN w IS NOT NULL AND wo IS NOT NULL AND wo > 0 THEN (w - wo) / wo * 100 ELSE 0.0 END AS improvement_percent,
       nw AS sample_size_with, nwo AS sample_size_without
FROM lift
"""

BASELINE_METRICS_SQL = f"""WITH {ENGAGEMENT_SQL.strip()}
SELECT CAST(count(*) AS BIGINT) AS n_articles, avg(ctr) AS mean_ctr, median(ctr) AS median_ctr,
       stddev_samp(ctr) AS std_ctr, min(ctr) AS min_ctr, max(ctr) AS max_ctr,
       avg(ctr) FILTER (WHERE high_engagement = 1) AS mean_ctr_high,
       CAST(count(*) FILTER (WHERE high_engagement = 1) AS BIGINT) AS n_high,
       avg(ctr) FILTER (WHERE high_engagement = 0) AS mean_ctr_low,
       CAST(count(*) FILTER (WHERE high_engagement = 0) AS BIGINT) AS n_low,
       count(*) FILTER (WHERE high_engagement = 1) / count(*) AS positive_rate
FROM eng WHERE split = 'train'
"""

CLASS_BALANCE_SQL = f"""WITH {ENGAGEMENT_SQL.strip()}
SELECT split, high_engagement, CAST(count(*) AS BIGINT) AS count,
       count(*) / sum(count(*)) OVER (PARTITION BY split) AS share
FROM eng WHERE split IN ('train', 'val') GROUP BY split, high_engagement
"""

READABILITY_BANDS_SQL = f"""WITH {ENGAGEMENT_SQL.strip()},
banded AS (
  SELECT high_engagement,
         CASE WHEN title_reading_ease > 0 AND title_reading_ease <= 30 THEN 'Very Hard'
              WHEN title_reading_ease > 30 AND title_reading_ease <= 50 THEN 'Hard'
              WHEN title_reading_ease > 50 AND title_reading_ease <= 70 THEN 'Medium'
              WHEN title_reading_ease > 70 AND title_reading_ease <= 90 THEN 'Easy'
              WHEN title_reading_ease > 90 AND title_reading_ease <= 100 THEN 'Very Easy' END AS band
  FROM eng WHERE split = 'train'
)
SELECT band, CAST(count(*) AS BIGINT) AS count, avg(CAST(high_engagement = 1 AS DOUBLE)) AS positive_rate
FROM banded WHERE band IS NOT NULL GROUP BY band
"""

CATEGORY_ENGAGEMENT_SQL = f"""WITH {ENGAGEMENT_SQL.strip()},
stats AS (
  SELECT category, avg(CAST(high_engagement AS DOUBLE)) AS positive_rate, avg(ctr) AS mean_ctr,
         CAST(count(*) AS BIGINT) AS count
  FROM eng WHERE split = 'train' GROUP BY category HAVING count(*) >= 50
)
SELECT category, positive_rate, mean_ctr, count,
       row_number() OVER (ORDER BY positive_rate DESC, category ASC) <= 3 AS is_top3
FROM stats
"""

CATEGORY_PERFORMANCE_SQL = f"""WITH {ENGAGEMENT_SQL.strip()}
SELECT category, CAST(count(*) AS BIGINT) AS count, avg(ctr) AS mean_ctr, quantile_cont(ctr, 0.5) AS median_ctr,
       stddev_samp(ctr) AS std_ctr, quantile_cont(ctr, 0.9) AS p90_ctr,
       avg(CAST(high_engagement AS DOUBLE)) AS high_rate, avg(CAST(needs_rewrite AS DOUBLE)) AS rewrite_rate
FROM eng WHERE split = 'train' GROUP BY category HAVING count(*) >= 20
"""

DATASET_MANIFEST_SQL = f"""WITH {ENGAGEMENT_SQL.strip()}
SELECT split, CAST(count(*) AS BIGINT) AS n_articles, avg(CAST(high_engagement AS DOUBLE)) AS positive_rate,
       avg(CAST(needs_rewrite AS DOUBLE)) AS rewrite_rate, avg(ctr) AS mean_ctr, quantile_cont(ctr, 0.5) AS median_ctr,
       CAST(count(DISTINCT category) AS BIGINT) AS n_categories
FROM eng GROUP BY split
"""

NULL_PROFILE_SQL = r"""
WITH counts AS (
  UNPIVOT (
    SELECT count(*) - count(news_id) AS news_id, count(*) - count(split) AS split,
           count(*) - count(category) AS category, count(*) - count(subcategory) AS subcategory,
           count(*) - count(title) AS title, count(*) - count(abstract) AS abstract, count(*) - count(url) AS url,
           count(*) - count(title_entities) AS title_entities, count(*) - count(abstract_entities) AS abstract_entities
    FROM news
  ) ON COLUMNS(*) INTO NAME "column" VALUE nulls
)
SELECT "column", CAST(nulls AS BIGINT) AS nulls FROM counts ORDER BY nulls DESC, "column" ASC LIMIT 10
"""

_STRATEGY_FLAGS = ", ".join(ins.STRATEGY_FEATURES)

EDITORIAL_STRATEGIES_SQL = f"""WITH {ENGAGEMENT_SQL.strip()},
flags AS (
  UNPIVOT (SELECT news_id, ctr, high_engagement, {_STRATEGY_FLAGS} FROM eng WHERE split = 'train')
  ON {_STRATEGY_FLAGS} INTO NAME feature VALUE flag
), s AS (
  SELECT feature, avg(ctr) FILTER (WHERE flag = 1) AS w, avg(ctr) FILTER (WHERE flag = 0) AS wo,
         avg(CAST(high_engagement AS DOUBLE)) FILTER (WHERE flag = 1) AS success_rate,
         CAST(count(*) FILTER (WHERE flag = 1) AS BIGINT) AS sample_size
  FROM flags GROUP BY feature
)
SELECT feature, (w - wo) / wo AS lift, success_rate, sample_size, w AS with_ctr, wo AS without_ctr
FROM s WHERE w IS NOT NULL AND wo IS NOT NULL AND wo > 0 AND (w - wo) / wo > 0
"""

FLAG_RATES_BY_CLASS_SQL = f"""WITH {ENGAGEMENT_SQL.strip()}
SELECT high_engagement, avg(has_question) AS question_rate, avg(has_number) AS number_rate,
       avg(has_exclamation) AS exclamation_rate, avg(has_colon) AS colon_rate, avg(has_quotes) AS quotes_rate
FROM eng WHERE split = 'train' AND high_engagement IS NOT NULL GROUP BY high_engagement
"""


def _pearson_sql(a: str, b: str) -> str:
    """Pearson correlation over rows where both are non-null; null when undefined."""
    both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    return (
        f"CASE WHEN count(*) FILTER (WHERE {both}) >= 2 AND stddev_samp({a}) FILTER (WHERE {both}) > 0 "
        f"AND stddev_samp({b}) FILTER (WHERE {both}) > 0 THEN corr({a}, {b}) FILTER (WHERE {both}) END"
    )


EDITORIAL_EFFECTIVENESS_SQL = f"""WITH {ENGAGEMENT_SQL.strip()},
t AS (
  SELECT ctr, editorial_readability_score, editorial_headline_score,
         editorial_readability_score + editorial_headline_score AS editorial_total_score
  FROM eng WHERE split = 'train'
)
SELECT 'editorial_readability_score' AS score, {_pearson_sql("editorial_readability_score", "ctr")} AS correlation FROM t
UNION ALL
SELECT 'editorial_headline_score', {_pearson_sql("editorial_headline_score", "ctr")} FROM t
UNION ALL
SELECT 'editorial_total_score', {_pearson_sql("editorial_total_score", "ctr")} FROM t
"""

CORRELATION_MATRIX_SQL = f"""WITH {ENGAGEMENT_SQL.strip()},
t AS (SELECT {", ".join(ins.CORRELATION_COLUMNS)} FROM eng WHERE split = 'train')
""" + "UNION ALL\n".join(
    f"SELECT '{a}' AS a, '{b}' AS b, {_pearson_sql(a, b)} AS correlation FROM t\n"
    for a in ins.CORRELATION_COLUMNS
    for b in ins.CORRELATION_COLUMNS
)

TOP_FEATURES_SQL = f"""WITH lift AS ({FEATURE_LIFT_SQL.strip()})
SELECT CAST(row_number() OVER (ORDER BY improvement_percent DESC, feature ASC) AS INTEGER) AS rank,
       feature, improvement_percent, sample_size_with
FROM lift WHERE improvement_percent > 0 AND sample_size_with >= 100
ORDER BY rank LIMIT 8
"""

LOW_PERFORMERS_SQL = f"""WITH {ENGAGEMENT_SQL.strip()}
SELECT news_id, title, category, ctr FROM eng
WHERE split = 'train' AND ctr < train_median ORDER BY ctr ASC, news_id ASC LIMIT 2
"""


def _range_bins_sql() -> str:
    parts = []
    for dim, (col, edges, least) in ins.RANGE_BINS.items():
        for lo, hi in zip(edges[:-1], edges[1:]):
            parts.append(
                f"SELECT '{dim}' AS dimension, '{lo}-{hi}' AS bin, CAST({lo} AS DOUBLE) AS lo, CAST({hi} AS DOUBLE) AS hi, "
                f"ctr, high_engagement, {least} AS least FROM eng WHERE split = 'train' AND {col} >= {lo} AND {col} < {hi}"
            )
    return "\nUNION ALL\n".join(parts)


RANGE_PERFORMANCE_SQL = f"""WITH {ENGAGEMENT_SQL.strip()},
binned AS ({_range_bins_sql()})
SELECT dimension, bin, lo, hi, avg(ctr) AS mean_ctr, quantile_cont(ctr, 0.5) AS median_ctr,
       CAST(count(*) AS BIGINT) AS count, avg(CAST(high_engagement = 1 AS DOUBLE)) AS positive_rate
FROM binned GROUP BY dimension, bin, lo, hi, least HAVING count(*) > least
"""

CTR_HISTOGRAM_SQL = f"""WITH {ENGAGEMENT_SQL.strip()},
v AS (SELECT ctr AS x FROM eng WHERE split = 'train' AND ctr IS NOT NULL),
edges AS (SELECT min(x) AS mn, max(x) AS mx, (max(x) - min(x)) / 50 AS w FROM v),
counts AS (
  SELECT CAST(least(floor((x - mn) / w), 49) AS INTEGER) AS bin, count(*) AS n FROM v, edges WHERE mx > mn GROUP BY 1
)
SELECT CAST(i AS INTEGER) AS bin, mn + i * w AS lo, CASE WHEN i = 49 THEN mx ELSE mn + (i + 1) * w END AS hi,
       CAST(coalesce(n, 0) AS BIGINT) AS count
FROM edges, range(50) r(i) LEFT JOIN counts ON counts.bin = r.i WHERE mx > mn
UNION ALL
SELECT 0, mn, mx, CAST((SELECT count(*) FROM v) AS BIGINT) FROM edges WHERE mx = mn
"""

CLASS_WEIGHTS_SQL = f"""WITH {ENGAGEMENT_SQL.strip()}
SELECT CAST(count(*) FILTER (WHERE high_engagement = 0) AS BIGINT) AS negatives,
       CAST(count(*) FILTER (WHERE high_engagement = 1) AS BIGINT) AS positives,
       CASE WHEN count(*) FILTER (WHERE high_engagement = 1) > 0
            THEN count(*) FILTER (WHERE high_engagement = 0) / count(*) FILTER (WHERE high_engagement = 1) END AS pos_weight
FROM eng WHERE split = 'train'
"""

TOP_CORRELATIONS_SQL = f"""WITH {ENGAGEMENT_SQL.strip()},
t AS (
  SELECT *, editorial_readability_score + editorial_headline_score AS editorial_total_score
  FROM eng WHERE split = 'train'
), c AS (
""" + "UNION ALL\n".join(
    f"  SELECT '{f}' AS feature, {_pearson_sql(f, 'high_engagement')} AS correlation FROM t\n" for f in CORRELATED_FEATURES
) + """)
SELECT CAST(row_number() OVER (ORDER BY abs(correlation) DESC, feature ASC) AS INTEGER) AS rank, feature, correlation
FROM c WHERE correlation IS NOT NULL ORDER BY rank LIMIT 10
"""

OPTIMAL_SPECS_SQL = f"""WITH ranges AS ({RANGE_PERFORMANCE_SQL.strip()}),
best AS (
  SELECT dimension, bin, mean_ctr, row_number() OVER (PARTITION BY dimension ORDER BY mean_ctr DESC, lo ASC) AS r
  FROM ranges
), defaults(dimension, default_bin) AS (VALUES ('words', '8-12'), ('length', '50-70'), ('ease', '50-70'))
SELECT d.dimension, coalesce(b.bin, d.default_bin) AS bin, coalesce(b.mean_ctr, 0.04) AS mean_ctr,
       b.bin IS NULL AS is_default
FROM defaults d LEFT JOIN (SELECT * FROM best WHERE r = 1) b USING (dimension)
"""

CTR_BOX_STATS_SQL = f"""WITH {ENGAGEMENT_SQL.strip()},
rows AS (
  SELECT ctr, CASE WHEN title_word_count > 0 AND title_word_count <= 10 THEN '(0, 10]'
                   WHEN title_word_count > 10 AND title_word_count <= 20 THEN '(10, 20]'
                   WHEN title_word_count > 20 AND title_word_count <= 30 THEN '(20, 30]'
                   WHEN title_word_count > 30 AND title_word_count <= 40 THEN '(30, 40]'
                   WHEN title_word_count > 40 AND title_word_count <= 50 THEN '(40, 50]' END AS bin
  FROM eng WHERE split = 'train' AND ctr IS NOT NULL
), q AS (
  SELECT bin, quantile_cont(ctr, 0.25) AS q1, quantile_cont(ctr, 0.5) AS median, quantile_cont(ctr, 0.75) AS q3
  FROM rows WHERE bin IS NOT NULL GROUP BY bin
), f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT bin, q1, median, q3, min(ctr) FILTER (WHERE ctr >= lo) AS whisker_low,
       max(ctr) FILTER (WHERE ctr <= hi) AS whisker_high,
       CAST(count(*) FILTER (WHERE ctr < lo OR ctr > hi) AS BIGINT) AS outliers, CAST(count(*) AS BIGINT) AS count
FROM rows JOIN f USING (bin) GROUP BY bin, q1, median, q3
"""

_HIGH_ROWS_SQL = f"""{ENGAGEMENT_SQL.strip()},
train AS (SELECT * FROM eng WHERE split = 'train'),
cut AS (SELECT quantile_cont(ctr, 0.9) AS cutoff FROM train),
high AS (SELECT train.* FROM train, cut WHERE ctr >= cutoff),
best AS (SELECT list(title ORDER BY ctr DESC, news_id ASC)[1:10] AS top_titles FROM high)"""

HIGH_PERFORMERS_SQL = f"""WITH {_HIGH_ROWS_SQL}
SELECT any_value(cutoff) AS cutoff, CAST(count(*) AS BIGINT) AS count, avg(ctr) AS mean_ctr,
       quantile_cont(title_word_count, 0.5) AS median_words, quantile_cont(title_length, 0.5) AS median_length,
       avg(title_reading_ease) AS mean_ease, avg(has_question) AS question_rate, avg(has_number) AS number_rate,
       avg(has_colon) AS colon_rate, any_value(top_titles) AS top_titles
FROM high, cut, best
"""

PROVEN_STARTERS_SQL = f"""WITH {_HIGH_ROWS_SQL},
firsts AS (
  SELECT regexp_replace(lower(regexp_extract(coalesce(title, ''), '^[{WS}]*([^{WS}]+)', 1)),
                        '^[.,!?";]+|[.,!?";]+$', '', 'g') AS starter
  FROM (SELECT unnest(top_titles) AS title FROM best)
)
SELECT starter, CAST(count(*) AS BIGINT) AS n FROM firsts
WHERE regexp_full_match(starter, '\\p{{L}}+') AND length(starter) > 2 GROUP BY starter
"""
